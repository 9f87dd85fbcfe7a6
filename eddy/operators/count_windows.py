"""Count windows: windows of N consecutive records of a key, in arrival order.

Spark has no count window, so each record is first numbered within its key by
the bucketed running count of ``eddy.operators.prefix`` (no task ever holds a
whole key). The windows are then ordinary groups:

* tumbling, size N: record ``r`` belongs to window ``(r - 1) div N + 1``; only
  windows holding N records are complete and emitted;
* sliding, size N and slide S: a window ends at every record number ``k`` that
  is a multiple of S and covers records ``max(1, k - N + 1) .. k``. Each record
  is sent to the (at most ``ceil(N / S)``) windows that cover it, and a window
  exists only when the key reached record ``k``, i.e. when it holds
  ``min(k, N)`` records;
* global: as tumbling, with all keys numbered together.

All three end in a grouped aggregate with a partial (map-side) step, so a hot
key is pre-summed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.prefix import ROWS_PER_PART, row_numbers

_RN = "_eddy_rn"


def number_records(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[Column | str],
    bucket: Column | None = None,
    name: str = _RN,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Number each key's records 1, 2, ... along ``order``."""
    return row_numbers(df, keys=keys, order=order, bucket=bucket, name=name, rows_per_part=rows_per_part)


def tumbling(
    numbered: DataFrame,
    *,
    keys: list[str],
    size: int,
    aggs: list[Column],
    rn: str = _RN,
) -> DataFrame:
    """Complete tumbling count windows: ``keys``, ``window_no`` and ``aggs``."""
    grouped = numbered.withColumn("window_no", F.floor((F.col(rn) - 1) / size).cast("long") + 1)
    out = grouped.groupBy(*keys, "window_no").agg(*aggs, F.count(F.lit(1)).alias("_eddy_n"))
    return out.where(F.col("_eddy_n") == size).drop("_eddy_n")


def sliding(
    numbered: DataFrame,
    *,
    keys: list[str],
    size: int,
    slide: int,
    aggs: list[Column],
    rn: str = _RN,
) -> DataFrame:
    """Sliding count windows ending at every ``slide``-th record of a key.

    Returns ``keys``, ``record_no`` (the window's last record), ``n`` (records
    in it, fewer than ``size`` for the first windows) and ``aggs``.
    """
    r = F.col(rn)
    first_end = F.ceil(r / slide).cast("long") * slide
    last_end = r + (size - 1)
    ends = F.when(first_end <= last_end, F.sequence(first_end, last_end, F.lit(slide).cast("long")))
    spread = numbered.withColumn("record_no", F.explode(ends))
    out = spread.groupBy(*keys, "record_no").agg(*aggs, F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") == F.least(F.col("record_no"), F.lit(size)))
