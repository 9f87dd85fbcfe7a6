"""Gap-based sessions over event time, without sending a key's rows to one task.

A key's sorted event times form one session until the next time is at least
``gap`` after the previous one. Spark's ``session_window`` does this by sorting
each key in a single task, which stalls on a hot key. Here the rows are first
reduced to one row per distinct ``(keys, time)`` (a partial aggregate, so
copies and bursts cost nothing downstream), and then two running aggregates
along time, split into time buckets, place each distinct time in its session:

1. ``previous`` = the greatest earlier time of the key; a time starts a session
   when there is none or when it is at least ``gap`` behind;
2. ``session_start`` = the greatest session-start time at or before it.

Grouping by ``(keys, session_start)`` then summarises each session. The
distinct times with their start marks are written to a table in the shared
folder between the two passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import duration_us
from eddy.operators.prefix import PART, ROWS_PER_PART, Running, bucket_of, in_ordered_parts, running_aggregates
from eddy.sinks.tables import materialize


def session_starts(times: DataFrame, *, keys: list[str], ts: str, gap: str, bucket: Column) -> DataFrame:
    """Add ``session_start`` to a frame holding each ``(keys, ts)`` at most once.

    ``bucket`` is a time bucket of ``ts`` (never decreasing in time) that splits
    each key.
    """
    order = [F.col(ts)]
    prev = running_aggregates(
        times,
        keys=keys,
        order=order,
        bucket=bucket,
        measures=[Running("_eddy_prev", "max", ts)],
        inclusive=False,
    )
    behind_us = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_eddy_prev"))
    starts = prev.withColumn(
        "_eddy_start",
        F.when(F.col("_eddy_prev").isNull() | (behind_us >= F.lit(duration_us(gap))), F.col(ts)),
    ).drop("_eddy_prev")
    # The second pass reads its input twice (window and bucket totals); reading
    # it from a written table keeps the first pass from running again.
    starts = materialize(starts, "session-starts")
    return running_aggregates(
        starts,
        keys=keys,
        order=order,
        bucket=bucket,
        measures=[Running("session_start", "max", "_eddy_start")],
        inclusive=True,
    ).drop("_eddy_start")


def session_summary(
    df: DataFrame,
    *,
    keys: list[str],
    ts: str,
    value: str,
    gap: str = "30 seconds",
    bucket_width: str | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Per key and session: ``session_start``, ``session_end`` (last time + gap),
    ``n`` rows and ``total`` of non-null ``value`` (0 if none).

    Rows with a null ``ts`` are skipped. Keys are split into time buckets of
    ``bucket_width``, or, by default, parts of similar size once there are more
    than ``rows_per_part`` of them.
    """
    per_time = (
        df.where(F.col(ts).isNotNull())
        .groupBy(*keys, ts)
        .agg(F.count(F.lit(1)).alias("_eddy_n"), F.sum(value).alias("_eddy_total"))
    )
    if not bucket_width:
        per_time = in_ordered_parts(per_time, [*keys, ts], rows_per_part=rows_per_part)
    bucket = bucket_of(ts, duration_us(bucket_width)) if bucket_width else F.col(PART)
    placed = session_starts(per_time, keys=keys, ts=ts, gap=gap, bucket=bucket)
    gap_us = duration_us(gap)
    return placed.groupBy(*keys, "session_start").agg(
        F.timestamp_micros(F.unix_micros(F.max(ts)) + F.lit(gap_us)).alias("session_end"),
        F.sum("_eddy_n").cast("long").alias("n"),
        F.coalesce(F.sum("_eddy_total"), F.lit(0)).cast("long").alias("total"),
    )
