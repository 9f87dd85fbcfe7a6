"""Wide-column cell tables and key-value hashes, kept as long Spark tables.

A wide-column table is stored one row per cell version:
``row_key, family, qualifier, value, version``. The current value of a cell is
the value of its greatest version (``max_by``); an upsert adds versions, so
applying the same writes twice changes nothing.

A hash is stored one row per entry: ``hash, field, value``. Loading lines into
it keeps, per field, the value of the last line in line order.

Both formats read ``key,value`` lines split like Java's ``String.split(",")``:
trailing empty fields are dropped, further fields are ignored, and a line with
fewer than two fields is bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import comma_tokens, field
from eddy.functions.time import epoch_ms

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]
CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT"


def parse_pairs(df: DataFrame, text: Column | str, *, key: str = "field_key", value: str = "field_value") -> DataFrame:
    """Add ``key``, ``value`` (first two comma fields, untrimmed) and ``ok``.

    Bad lines (fewer than two fields) get ``ok = false`` and null parts.
    """
    return (
        df.withColumn("_eddy_parts", comma_tokens(text))
        .withColumn("ok", F.coalesce(F.size("_eddy_parts") >= 2, F.lit(False)))
        .withColumn(key, F.when(F.col("ok"), field(F.col("_eddy_parts"), 0)))
        .withColumn(value, F.when(F.col("ok"), field(F.col("_eddy_parts"), 1)))
        .drop("_eddy_parts")
    )


def current_cells(cells: DataFrame, *, keys: tuple[str, ...] = ("row_key", "family", "qualifier")) -> DataFrame:
    """The newest version of every cell: one row per ``keys`` with ``value`` and ``version``."""
    return cells.groupBy(*keys).agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version")
    )


def scan_family(cells: DataFrame, family: str, *, as_of: int | None = None) -> DataFrame:
    """Newest version of each cell of one family, optionally as it stood at version ``as_of``.

    The family filter is pushed into the Parquet scan.
    """
    rows = cells.where(F.col("family") == family)
    if as_of is not None:
        rows = rows.where(F.col("version") <= F.lit(as_of))
    return current_cells(rows, keys=("row_key", "qualifier")).select("row_key", "qualifier", "value", "version")


def join_row_values(current: DataFrame, order: list[str]) -> DataFrame:
    """Per ``row_key``: the cell values joined with commas in ``order`` (byte order), and ``n_cells``.

    Values are not quoted; names are not written. A row's cells are one bounded
    group, sorted as a small array.
    """
    ordered = F.sort_array(F.collect_list(F.struct(*order, "value")))
    return current.groupBy("row_key").agg(
        F.array_join(F.transform(ordered, lambda x: x["value"]), ",").alias("line"),
        F.count(F.lit(1)).alias("n_cells"),
    )


def parse_puts(puts: DataFrame, text: str = "line") -> DataFrame:
    """Parse ``row_key,value`` put lines: adds ``row_key``, ``value``, ``ok`` and ``reason``.

    ``reason`` is ``too_few_fields`` or ``empty_row_key`` for bad lines, else null.
    """
    parsed = parse_pairs(puts, text, key="row_key", value="value")
    reason = F.when(~F.col("ok"), "too_few_fields").when(F.col("row_key") == "", "empty_row_key")
    return parsed.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def puts_as_versions(good_puts: DataFrame, *, family: str, qualifier: str, order: list[str]) -> DataFrame:
    """Each good put as a cell version at ``put_time`` in epoch ms.

    Several puts to one cell in the same millisecond keep the one last in
    ``order`` (for example ``put_id``).
    """
    version = epoch_ms("put_time")
    staged = good_puts.select(
        "row_key",
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        "value",
        version.alias("version"),
        F.struct(*order).alias("_eddy_order"),
    )
    return staged.groupBy("row_key", "family", "qualifier", "version").agg(
        F.max_by("value", "_eddy_order").alias("value")
    ).select(*CELL_COLUMNS)


def upsert_versions(cells: DataFrame, new_versions: DataFrame) -> DataFrame:
    """All versions after adding ``new_versions``; a new version replaces an equal old one."""
    old = cells.select(*CELL_COLUMNS, F.lit(0).alias("_eddy_rank"))
    new = new_versions.select(*CELL_COLUMNS, F.lit(1).alias("_eddy_rank"))
    return (
        old.unionByName(new)
        .groupBy("row_key", "family", "qualifier", "version")
        .agg(F.max_by("value", "_eddy_rank").alias("value"))
        .select(*CELL_COLUMNS)
    )


def last_value_per_field(pairs: DataFrame, order: list[str], *, extra: list[str] = ()) -> DataFrame:
    """Per ``field_key``, the ``field_value`` of the row last in ``order`` (plus ``extra`` columns)."""
    last = F.max_by(F.struct("field_value", *extra), F.struct(*order))
    return pairs.groupBy("field_key").agg(last.alias("_eddy_last")).select("field_key", "_eddy_last.*")


def to_hash_entries(
    df: DataFrame, *, hash_name: Column | str, field_col: Column | str, value_col: Column | str
) -> DataFrame:
    """Map rows to hash entries ``hash, field, value`` with the caller's columns.

    Plain strings name columns; wrap a constant hash name in ``F.lit``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (hash_name, field_col, value_col)]
    return df.select(cols[0].alias("hash"), cols[1].alias("field"), cols[2].alias("value"))


def upsert_hash(entries: DataFrame, updates: DataFrame, hash_name: str) -> DataFrame:
    """Hash entries after setting ``updates`` (``field``, ``value``) in hash ``hash_name``.

    Adds ``source``: ``import`` for updated or new fields, ``existing`` otherwise.
    """
    new = updates.select(F.lit(hash_name).alias("hash"), "field", "value", F.lit("import").alias("source"))
    old = entries.select("hash", "field", "value", F.lit("existing").alias("source"))
    kept = old.join(new.select("hash", "field"), ["hash", "field"], "left_anti")
    return kept.unionByName(new)
