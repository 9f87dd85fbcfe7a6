"""Running totals per key.

A running reduce emits the key's new total after every input record. When
every record adds one, the emitted totals of a key seen ``c`` times are exactly
``1..c`` whatever the arrival order, so they can be generated from the final
counts. Generation goes through bounded chunks, spread over tasks, so a token
seen a billion times never becomes one array or one task.

For sums of arbitrary values in a fixed order see ``eddy.operators.prefix``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest run of totals generated as one array.
CHUNK = 4096


def running_totals_from_counts(
    counts: DataFrame, *, key: str, count: str, before: str | None = None, chunk: int = CHUNK
) -> DataFrame:
    """Rows ``(key, total)`` for every total ``1..count`` of each key, or for those after ``before``."""
    n = F.col(count).cast("long")
    known = F.col(before).cast("long") if before else F.lit(0).cast("long")
    last_chunk = F.floor((n - known - 1) / chunk).cast("long")
    chunks = counts.where(n > known).select(
        key,
        n.alias("_eddy_c"),
        known.alias("_eddy_known"),
        F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)).alias("_eddy_chunk"),
    )
    spread = chunks.repartition(key, "_eddy_chunk")
    lo = F.col("_eddy_known") + F.col("_eddy_chunk") * chunk + 1
    hi = F.least(F.col("_eddy_c"), F.col("_eddy_known") + (F.col("_eddy_chunk") + 1) * chunk)
    return spread.select(key, F.explode(F.sequence(lo, hi)).alias("total"))
