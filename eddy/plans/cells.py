"""Queries over the wide-column table (``cells``) and its pending puts (``cell_puts``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import comma_tokens
from eddy.functions.time import epoch_ms
from eddy.operators import keyed_tables as K
from eddy.session import configure, new_work_path
from eddy.sinks.tables import write_table
from eddy.sinks.text import write_lines
from eddy.sources.tables import open_cell_table
from eddy.tables import CELL_PUTS, CELLS, read_table, table_path

INFO = "cf_info"
NAME = "name"
# 2026-03-02 00:05 UTC in epoch milliseconds.
DEFAULT_AS_OF = 1772409900000
PUT_ORDER = ["put_time", "put_id"]


def cell_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide-column table of ``base_dir``, created empty if it is missing."""
    configure(spark)
    return open_cell_table(spark, table_path(base_dir, CELLS))


def _puts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CELL_PUTS)


def wide_column_scan(spark: SparkSession, base_dir: str, family: str = INFO) -> DataFrame:
    """Newest version of each cell of one column family (an absent table reads as empty)."""
    return K.scan_family(cell_table(spark, base_dir), family)


WIDE_COLUMN_SCAN_SQL = """
SELECT row_key, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cells WHERE family = 'cf_info' GROUP BY row_key, qualifier
"""


def wide_column_scan_as_of(
    spark: SparkSession, base_dir: str, family: str = INFO, as_of: int = DEFAULT_AS_OF
) -> DataFrame:
    """One column family as it stood at version time ``as_of`` (epoch ms)."""
    return K.scan_family(cell_table(spark, base_dir), family, as_of=as_of)


WIDE_COLUMN_SCAN_AS_OF_SQL = """
SELECT row_key, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM cells WHERE family = 'cf_info' AND version <= 1772409900000 GROUP BY row_key, qualifier
"""


def row_value_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row's current cell values, across families, joined with commas."""
    current = K.current_cells(cell_table(spark, base_dir))
    return K.join_row_values(current, ["family", "qualifier"])


ROW_VALUE_CONCAT_SQL = """
WITH c AS (
  SELECT row_key, family, qualifier, arg_max(value, version) AS value
  FROM cells GROUP BY row_key, family, qualifier)
SELECT row_key, string_agg(value, ',' ORDER BY family COLLATE "binary", qualifier COLLATE "binary") AS line,
       count(*) AS n_cells
FROM c GROUP BY row_key
"""


def family_export(cells: DataFrame, family: str = INFO) -> DataFrame:
    """Per row key, the current values of one family joined in qualifier byte order."""
    return K.join_row_values(K.scan_family(cells, family), ["qualifier"]).select("row_key", "line")


def job_wide_column_export(spark: SparkSession, base_dir: str, family: str = INFO, out: str | None = None) -> DataFrame:
    """Export one comma-joined line of current ``family`` values per row; lines go to a text sink."""
    export = family_export(cell_table(spark, base_dir), family)
    root = out or new_work_path(spark, "wide-column-export")
    table = write_table(export, f"{root}/table")
    write_lines(table, f"{root}/lines")
    return table


JOB_WIDE_COLUMN_EXPORT_SQL = """
WITH c AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM cells WHERE family = 'cf_info' GROUP BY row_key, qualifier)
SELECT row_key, string_agg(value, ',' ORDER BY qualifier COLLATE "binary") AS line FROM c GROUP BY row_key
"""


def project_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the ``(row_key, line)`` export pairs, keep only the line."""
    return family_export(cell_table(spark, base_dir)).select("line")


PROJECT_VALUE_SQL = """
WITH c AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value
  FROM cells WHERE family = 'cf_info' GROUP BY row_key, qualifier)
SELECT string_agg(value, ',' ORDER BY qualifier COLLATE "binary") AS line FROM c GROUP BY row_key
"""


def profiles(cells: DataFrame, family: str = INFO) -> DataFrame:
    """One typed row per row key from the current cells of ``family``.

    Qualifiers are matched exactly and a missing cell gives null. ``age`` is null unless it is
    one to three digits; ``tags`` are the non-empty pieces between commas. ``updated_ms`` is the
    newest version of any cell of the row. All columns come out of one aggregation, so a row's
    cells are shuffled once and shrink to one partial row per task before that.
    """

    def current(qualifier: str) -> Column:
        return F.max_by("value", F.when(F.col("qualifier") == qualifier, F.col("version")))

    rows = cells.where(F.col("family") == family).groupBy("row_key").agg(
        current("name").alias("name"),
        current("age").alias("age"),
        current("city").alias("city"),
        current("Zip").alias("zip"),
        current("email").alias("email"),
        current("tags").alias("tags"),
        F.max("version").alias("updated_ms"),
    )
    age = F.when(F.col("age").rlike(r"\A[0-9]{1,3}\z"), F.col("age").cast("int"))
    return rows.withColumn("age", age).withColumn("tags", comma_tokens("tags", drop_empty=True))


def job_cells_to_profiles(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the profile table: who each row key of ``cf_info`` is, in typed columns."""
    return write_table(profiles(cell_table(spark, base_dir)), out or new_work_path(spark, "profiles"))


JOB_CELLS_TO_PROFILES_SQL = """
WITH c AS (
  SELECT row_key, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM cells WHERE family = 'cf_info' GROUP BY row_key, qualifier),
p AS (
  SELECT row_key, max(value) FILTER (WHERE qualifier = 'name') AS name, max(value) FILTER (WHERE qualifier = 'age') AS age,
         max(value) FILTER (WHERE qualifier = 'city') AS city, max(value) FILTER (WHERE qualifier = 'Zip') AS zip,
         max(value) FILTER (WHERE qualifier = 'email') AS email, max(value) FILTER (WHERE qualifier = 'tags') AS tags,
         max(version) AS updated_ms
  FROM c GROUP BY row_key)
SELECT row_key, name, CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN age::INT END AS age, city, zip, email,
       list_filter(string_split(tags, ','), lambda t: t <> '') AS tags, updated_ms
FROM p
"""


def cell_puts_quarantine(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Put lines that cannot be loaded, with the reason; written to a quarantine table."""
    bad = K.parse_puts(_puts(spark, base_dir)).where(~F.col("ok"))
    quarantine = bad.select("put_id", "line", "put_time", "reason")
    return write_table(quarantine, out or new_work_path(spark, "cell-puts-quarantine"))


# Put lines in DuckDB, split like the cell loader: trailing empty fields dropped.
_PUT_PARTS = """
WITH p AS (
  SELECT put_id, line, put_time,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
  FROM cell_puts),
good AS (
  SELECT parts[1] AS row_key, parts[2] AS value, put_time, put_id, epoch_us(put_time) // 1000 AS version
  FROM p WHERE len(parts) >= 2 AND parts[1] <> '')
"""

CELL_PUTS_QUARANTINE_SQL = (
    _PUT_PARTS
    + """
SELECT put_id, line, put_time, CASE WHEN len(parts) < 2 THEN 'too_few_fields' ELSE 'empty_row_key' END AS reason
FROM p WHERE len(parts) < 2 OR parts[1] = ''
"""
)


def _good_put_versions(puts: DataFrame) -> DataFrame:
    good = K.parse_puts(puts).where(F.col("ok"))
    return K.puts_as_versions(good, family=INFO, qualifier=NAME, order=["put_id"])


def wide_column_upsert(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Add each good put as a new version of ``cf_info:name``; older versions stay.

    Returns the cell table written after the upsert, one row per cell version.
    Writing the same puts to the same ``out`` again replaces it with the same
    table.
    """
    cells = cell_table(spark, base_dir).dropDuplicates()
    table = K.upsert_versions(cells, _good_put_versions(_puts(spark, base_dir)))
    written = write_table(table, out or new_work_path(spark, "cells-upserted"), mode="overwrite")
    return written.select("row_key", "family", "qualifier", "version", "value")


WIDE_COLUMN_UPSERT_SQL = (
    _PUT_PARTS
    + """,
pv AS (
  SELECT row_key, 'cf_info' AS family, 'name' AS qualifier, version, arg_max(value, put_id) AS value
  FROM good GROUP BY row_key, version),
old AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells)
SELECT * FROM pv
UNION ALL
SELECT * FROM old o WHERE NOT EXISTS (
  SELECT 1 FROM pv WHERE pv.row_key = o.row_key AND pv.family = o.family
                     AND pv.qualifier = o.qualifier AND pv.version = o.version)
"""
)


def load_puts(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Current cells after loading put lines into ``cf_info:name``.

    Among puts to one row the latest ``(put_time, put_id)`` wins; it is written
    at version ``put_time`` in ms and replaces the cell if it is not older.
    """
    good = K.parse_puts(puts).where(F.col("ok"))
    last = good.groupBy("row_key").agg(
        F.max_by(F.struct("value", "put_time"), F.struct(*PUT_ORDER)).alias("_eddy_last")
    )
    versions = last.select(
        "row_key",
        F.lit(INFO).alias("family"),
        F.lit(NAME).alias("qualifier"),
        F.col("_eddy_last.value").alias("value"),
        epoch_ms("_eddy_last.put_time").alias("version"),
    )
    return K.current_cells(K.upsert_versions(cells, versions)).select(*K.CELL_COLUMNS)


def job_wide_column_load(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Parse put lines, quarantine bad ones, upsert the rest into ``cf_info:name``; report current cells.

    Writes ``<out>/quarantine`` (bad lines) and ``<out>/cells`` (the cell table).
    """
    puts = _puts(spark, base_dir)
    root = out or new_work_path(spark, "wide-column-load")
    bad = K.parse_puts(puts).where(~F.col("ok")).select("put_id", "line", "put_time", "reason")
    write_table(bad, f"{root}/quarantine")
    return write_table(load_puts(cell_table(spark, base_dir), puts), f"{root}/cells")


JOB_WIDE_COLUMN_LOAD_SQL = (
    _PUT_PARTS
    + """,
last AS (
  SELECT row_key, arg_max(value, (put_time, put_id)) AS value,
         epoch_us(max(put_time)) // 1000 AS version
  FROM good GROUP BY row_key),
allv AS (
  SELECT row_key, family, qualifier, value, version, 0 AS r FROM cells
  UNION ALL
  SELECT row_key, 'cf_info', 'name', value, version, 1 FROM last)
SELECT row_key, family, qualifier, arg_max(value, (version, r)) AS value, max(version) AS version
FROM allv GROUP BY row_key, family, qualifier
"""
)
