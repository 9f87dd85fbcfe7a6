"""Queries over keyed device readings (``keyed_events``).

Arrival order is ``(arrival_time, event_id)``. Redelivered copies of an event
arrive again later with the same ``event_id``; unless a query says otherwise
they are ordinary records. ``device_id`` is compared exactly as given.

Every query is a function ``(spark, base_dir) -> DataFrame``. Where DuckDB can
state the same result over the raw table, the SQL sits beside the query as a
``*_SQL`` constant and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import render_tuple
from eddy.functions.time import diff_ms, epoch_ms, format_utc
from eddy.operators import count_windows
from eddy.operators.prefix import ROWS_PER_PART, Running, running_aggregates
from eddy.operators.sessions import session_summary
from eddy.operators.watermarks import mark_late, minus, running_max_time, with_watermark_seen, with_window
from eddy.session import new_work_path
from eddy.sinks.tables import write_table
from eddy.sinks.text import read_lines, write_lines
from eddy.tables import KEYED_EVENTS, read_table

ARRIVAL = ("arrival_time", "event_id")
EVENT_WINDOW = "3 seconds"
WATERMARK_DELAY = "10 seconds"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, KEYED_EVENTS)


def _sum0(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


# ---------------------------------------------------------------- dedup


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: its earliest delivery, plus ``deliveries``."""
    first = F.min(F.struct("arrival_time", "device_id", "event_time", "reading", "note"))
    return events.groupBy("event_id").agg(
        first.alias("_eddy_first"), F.count(F.lit(1)).alias("deliveries")
    ).select(
        "event_id",
        "_eddy_first.device_id",
        "_eddy_first.event_time",
        "_eddy_first.arrival_time",
        "_eddy_first.reading",
        "_eddy_first.note",
        "deliveries",
    )


def event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapse redelivered events to their first arrival, counting deliveries."""
    return first_deliveries(_events(spark, base_dir))


EVENT_DEDUP_SQL = """
SELECT event_id, device_id, event_time, arrival_time, reading, note, deliveries
FROM (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries,
         row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, device_id NULLS FIRST,
                            event_time NULLS FIRST, reading NULLS FIRST, note NULLS FIRST) AS rn
  FROM keyed_events)
WHERE rn = 1
"""


def dedup_window_summary(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Per device and event-time window, summarise readings of distinct events."""
    distinct_events = first_deliveries(_events(spark, base_dir)).where(F.col("event_time").isNotNull())
    windowed = with_window(distinct_events, "event_time", size)
    return windowed.groupBy("device_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("reading").alias("readings"),
        _sum0("reading").alias("total"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


DEDUP_WINDOW_SUMMARY_SQL = """
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, device_id NULLS FIRST,
                                 event_time NULLS FIRST, reading NULLS FIRST, note NULLS FIRST) AS rn
    FROM keyed_events)
  WHERE rn = 1)
SELECT device_id, to_timestamp(epoch_us(event_time) // 60000000 * 60) AS window_start,
       count(*) AS n, count(reading) AS readings, coalesce(sum(reading), 0)::BIGINT AS total,
       min(reading) AS min_reading, max(reading) AS max_reading,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM first WHERE event_time IS NOT NULL
GROUP BY device_id, epoch_us(event_time) // 60000000
"""


# ---------------------------------------------------------------- time windows


def window_summary(spark: SparkSession, base_dir: str, size: str = EVENT_WINDOW) -> DataFrame:
    """Per device and event-time window: count, earliest and latest time, bounds."""
    timed = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    return (
        with_window(timed, "event_time", size)
        .groupBy("device_id", "window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


WINDOW_SUMMARY_SQL = """
SELECT device_id, to_timestamp(epoch_us(event_time) // 3000000 * 3) AS window_start,
       to_timestamp(epoch_us(event_time) // 3000000 * 3 + 3) AS window_end,
       count(*) AS n, min(event_time) AS first_time, max(event_time) AS last_time
FROM keyed_events WHERE event_time IS NOT NULL
GROUP BY device_id, epoch_us(event_time) // 3000000
"""


def window_sorted_times(spark: SparkSession, base_dir: str, size: str = EVENT_WINDOW) -> DataFrame:
    """Per device and event-time window, every event time sorted ascending."""
    timed = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    return (
        with_window(timed, "event_time", size)
        .groupBy("device_id", "window_start")
        .agg(F.sort_array(F.collect_list("event_time")).alias("times"))
    )


WINDOW_SORTED_TIMES_SQL = """
SELECT device_id, to_timestamp(epoch_us(event_time) // 3000000 * 3) AS window_start,
       list(event_time ORDER BY event_time) AS times
FROM keyed_events WHERE event_time IS NOT NULL
GROUP BY device_id, epoch_us(event_time) // 3000000
"""


def window_sum(spark: SparkSession, base_dir: str, size: str = "2 seconds") -> DataFrame:
    """Per device and event-time window: sum of readings and the first arrival's id."""
    timed = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    return (
        with_window(timed, "event_time", size)
        .groupBy("device_id", "window_start", "window_end")
        .agg(
            _sum0("reading").alias("total"),
            F.count(F.lit(1)).alias("n"),
            F.min_by("event_id", F.struct(*ARRIVAL)).alias("first_event_id"),
        )
    )


WINDOW_SUM_SQL = """
SELECT device_id, to_timestamp(epoch_us(event_time) // 2000000 * 2) AS window_start,
       to_timestamp(epoch_us(event_time) // 2000000 * 2 + 2) AS window_end,
       coalesce(sum(reading), 0)::BIGINT AS total, count(*) AS n,
       arg_min(event_id, (arrival_time, event_id)) AS first_event_id
FROM keyed_events WHERE event_time IS NOT NULL
GROUP BY device_id, epoch_us(event_time) // 2000000
"""


def _arrival_window_counts(events: DataFrame, size: str, slide: str | None) -> DataFrame:
    return (
        with_window(events, "arrival_time", size, slide)
        .groupBy("device_id", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"), _sum0("reading").alias("total"))
    )


def processing_time_window(spark: SparkSession, base_dir: str, size: str = "2 seconds") -> DataFrame:
    """Per device, rows and sum of readings per tumbling window of arrival time."""
    return _arrival_window_counts(_events(spark, base_dir), size, None)


PROCESSING_TIME_WINDOW_SQL = """
SELECT device_id, to_timestamp(epoch_us(arrival_time) // 2000000 * 2) AS window_start,
       to_timestamp(epoch_us(arrival_time) // 2000000 * 2 + 2) AS window_end,
       count(*) AS n, coalesce(sum(reading), 0)::BIGINT AS total
FROM keyed_events GROUP BY device_id, epoch_us(arrival_time) // 2000000
"""


def sliding_time_window(
    spark: SparkSession, base_dir: str, size: str = "5 seconds", slide: str = "2 seconds"
) -> DataFrame:
    """Per device, rows and sum of readings per sliding window of arrival time."""
    return _arrival_window_counts(_events(spark, base_dir), size, slide)


SLIDING_TIME_WINDOW_SQL = """
WITH spread AS (
  SELECT device_id, reading, (epoch_us(arrival_time) // 2000000 - o.i) * 2000000 AS ws,
         epoch_us(arrival_time) AS t
  FROM keyed_events CROSS JOIN (VALUES (0), (1), (2)) AS o(i))
SELECT device_id, to_timestamp(ws // 1000000) AS window_start,
       to_timestamp(ws // 1000000 + 5) AS window_end,
       count(*) AS n, coalesce(sum(reading), 0)::BIGINT AS total
FROM spread WHERE t < ws + 5000000 GROUP BY device_id, ws
"""


def window_assignment_trace(
    spark: SparkSession, base_dir: str, size: str = "2 seconds", slide: str | None = None, out: str | None = None
) -> DataFrame:
    """Audit table: for each event, the bounds of every arrival-time window it enters."""
    trace = with_window(_events(spark, base_dir), "arrival_time", size, slide).select(
        "event_id", "arrival_time", "device_id", "window_start", "window_end"
    )
    return write_table(trace, out or new_work_path(spark, "window-assignment-trace"))


WINDOW_ASSIGNMENT_TRACE_SQL = """
SELECT event_id, arrival_time, device_id,
       to_timestamp(epoch_us(arrival_time) // 2000000 * 2) AS window_start,
       to_timestamp(epoch_us(arrival_time) // 2000000 * 2 + 2) AS window_end
FROM keyed_events
"""


def session_window_summary(spark: SparkSession, base_dir: str, gap: str = "30 seconds") -> DataFrame:
    """Per device, sessions of event time split by gaps of at least ``gap``."""
    return session_summary(
        _events(spark, base_dir),
        keys=["device_id"],
        ts="event_time",
        value="reading",
        gap=gap,
        rows_per_part=ROWS_PER_PART,
    )


SESSION_WINDOW_SUMMARY_SQL = """
WITH t AS (
  SELECT device_id, event_time, reading,
         lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS prev
  FROM keyed_events WHERE event_time IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) >= 30000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY event_time
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t)
SELECT device_id, min(event_time) AS session_start,
       max(event_time) + INTERVAL 30 SECOND AS session_end,
       count(*) AS n, coalesce(sum(reading), 0)::BIGINT AS total
FROM s GROUP BY device_id, sid
"""


# ---------------------------------------------------------------- running and count windows


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, the running sum of readings after every event in arrival order."""
    readings = _events(spark, base_dir).where(F.col("reading").isNotNull()).select(*ARRIVAL, "device_id", "reading")
    summed = running_aggregates(
        readings,
        keys=["device_id"],
        order=list(ARRIVAL),
        measures=[Running("total", "sum", "reading")],
        rows_per_part=ROWS_PER_PART,
    )
    return summed.select("event_id", "arrival_time", "device_id", F.col("total").cast("long").alias("total"))


RUNNING_REDUCE_SQL = """
SELECT event_id, arrival_time, device_id,
       sum(reading) OVER (PARTITION BY device_id ORDER BY arrival_time, event_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS total
FROM keyed_events WHERE reading IS NOT NULL
"""


def _numbered(events: DataFrame, keys: list[str]) -> DataFrame:
    events = events.select(*ARRIVAL, "device_id", "reading")
    return count_windows.number_records(events, keys=keys, order=list(ARRIVAL), rows_per_part=ROWS_PER_PART)


def count_window_tumbling(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Per device, sum of readings over each complete block of ``size`` arrivals."""
    numbered = _numbered(_events(spark, base_dir), ["device_id"])
    return count_windows.tumbling(
        numbered,
        keys=["device_id"],
        size=size,
        aggs=[_sum0("reading").alias("total"), F.min_by("event_id", "_eddy_rn").alias("first_event_id")],
    )


COUNT_WINDOW_TUMBLING_SQL = """
WITH r AS (
  SELECT device_id, event_id, reading,
         row_number() OVER (PARTITION BY device_id ORDER BY arrival_time, event_id) AS rn
  FROM keyed_events)
SELECT device_id, (rn - 1) // 5 + 1 AS window_no, coalesce(sum(reading), 0)::BIGINT AS total,
       arg_min(event_id, rn) AS first_event_id
FROM r GROUP BY device_id, (rn - 1) // 5 HAVING count(*) = 5
"""


def count_window_sliding(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per device, at every ``slide``-th arrival, the sum over its last ``size`` events."""
    numbered = _numbered(_events(spark, base_dir), ["device_id"])
    out = count_windows.sliding(
        numbered, keys=["device_id"], size=size, slide=slide, aggs=[_sum0("reading").alias("total")]
    )
    return out.select("device_id", "record_no", "total", "n")


COUNT_WINDOW_SLIDING_SQL = """
WITH r AS (
  SELECT device_id,
         row_number() OVER w AS rn,
         coalesce(sum(coalesce(reading, 0)) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0)::BIGINT AS total,
         count(*) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n
  FROM keyed_events WINDOW w AS (PARTITION BY device_id ORDER BY arrival_time, event_id))
SELECT device_id, rn AS record_no, total, n FROM r WHERE rn % 2 = 0
"""


def count_window_global(spark: SparkSession, base_dir: str, size: int = 5) -> DataFrame:
    """Sum of readings over each block of ``size`` arrivals of all devices together."""
    numbered = _numbered(_events(spark, base_dir), [])
    return count_windows.tumbling(
        numbered,
        keys=[],
        size=size,
        aggs=[F.min_by("device_id", "_eddy_rn").alias("device_id"), _sum0("reading").alias("total")],
    )


COUNT_WINDOW_GLOBAL_SQL = """
WITH r AS (
  SELECT device_id, reading, row_number() OVER (ORDER BY arrival_time, event_id) AS rn
  FROM keyed_events)
SELECT (rn - 1) // 5 + 1 AS window_no, arg_min(device_id, rn) AS device_id,
       coalesce(sum(reading), 0)::BIGINT AS total
FROM r GROUP BY (rn - 1) // 5 HAVING count(*) = 5
"""


# ---------------------------------------------------------------- watermarks and late data


def bounded_watermark(spark: SparkSession, base_dir: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Each event's time and the bounded-lateness watermark in force when it arrives."""
    timed = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    seen = with_watermark_seen(timed, delay=delay, rows_per_part=ROWS_PER_PART)
    return seen.select("event_id", "arrival_time", "event_time", "watermark")


BOUNDED_WATERMARK_SQL = """
SELECT event_id, arrival_time, event_time,
       max(event_time) OVER (ORDER BY arrival_time, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark
FROM keyed_events WHERE event_time IS NOT NULL
"""


def watermark_trace(
    spark: SparkSession, base_dir: str, delay: str = WATERMARK_DELAY, out: str | None = None
) -> DataFrame:
    """Audit table: each event's time, the running maximum and the watermark, both including it."""
    timed = _events(spark, base_dir).where(F.col("event_time").isNotNull())
    traced = running_max_time(timed, inclusive=True, name="max_time", rows_per_part=ROWS_PER_PART)
    trace = traced.select(
        "event_id",
        "arrival_time",
        "device_id",
        "event_time",
        "max_time",
        minus(F.col("max_time"), delay).alias("watermark"),
    ).select(
        "*",
        epoch_ms("event_time").alias("event_ms"),
        epoch_ms("max_time").alias("max_ms"),
        epoch_ms("watermark").alias("watermark_ms"),
    )
    return write_table(trace, out or new_work_path(spark, "watermark-trace"))


WATERMARK_TRACE_SQL = """
WITH t AS (
  SELECT event_id, arrival_time, device_id, event_time,
         max(event_time) OVER (ORDER BY arrival_time, event_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_time
  FROM keyed_events WHERE event_time IS NOT NULL)
SELECT *, max_time - INTERVAL 10 SECOND AS watermark,
       epoch_us(event_time) // 1000 AS event_ms, epoch_us(max_time) // 1000 AS max_ms,
       epoch_us(max_time) // 1000 - 10000 AS watermark_ms
FROM t
"""

# Per-record lateness in DuckDB: the watermark a record sees and its 3 s window.
_LATE_CTE = """
WITH seen AS (
  SELECT *, epoch_us(event_time) // 3000000 * 3000000 AS ws,
         epoch_us(max(event_time) OVER (ORDER BY arrival_time, event_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 10000000 AS wm
  FROM keyed_events WHERE event_time IS NOT NULL),
marked AS (
  SELECT *, coalesce(ws + 3000000 - 1000 <= wm, false) AS late FROM seen)
"""


LATE_RECORDS_SQL = (
    _LATE_CTE
    + """
SELECT event_id, arrival_time, device_id, event_time, make_timestamptz(wm) AS watermark FROM marked WHERE late
"""
)


def _marked(spark: SparkSession, base_dir: str, size: str = EVENT_WINDOW, delay: str = WATERMARK_DELAY):
    return mark_late(_events(spark, base_dir), size=size, delay=delay, rows_per_part=ROWS_PER_PART)


def late_data_filter(
    spark: SparkSession, base_dir: str, size: str = EVENT_WINDOW, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Keep only events whose event-time window is still open when they arrive."""
    kept = _marked(spark, base_dir, size, delay).where(~F.col("late"))
    return kept.select("event_id", "arrival_time", "device_id", "event_time", "window_start")


LATE_DATA_FILTER_SQL = (
    _LATE_CTE
    + """
SELECT event_id, arrival_time, device_id, event_time, to_timestamp(ws // 1000000) AS window_start
FROM marked WHERE NOT late
"""
)


def late_rows_report(
    spark: SparkSession,
    base_dir: str,
    size: str = EVENT_WINDOW,
    delay: str = WATERMARK_DELAY,
    side_output: str | None = None,
) -> DataFrame:
    """Per device and window, the records dropped as late and how far behind they were.

    The late records themselves are written to ``side_output`` (a Parquet
    table) and the report is computed from that table.
    """
    late = _marked(spark, base_dir, size, delay).where(F.col("late"))
    side = write_table(
        late.select("event_id", "arrival_time", "device_id", "event_time", "window_start", "watermark"),
        side_output or new_work_path(spark, "late-records"),
    )
    return side.groupBy("device_id", "window_start").agg(
        F.count(F.lit(1)).alias("late_n"),
        F.max(diff_ms("watermark", "event_time")).alias("max_behind_ms"),
    )


LATE_ROWS_REPORT_SQL = (
    _LATE_CTE
    + """
SELECT device_id, to_timestamp(ws // 1000000) AS window_start, count(*) AS late_n,
       max(wm - epoch_us(event_time)) // 1000 AS max_behind_ms
FROM marked WHERE late GROUP BY device_id, ws
"""
)


def event_lateness_profile(
    spark: SparkSession, base_dir: str, size: str = EVENT_WINDOW, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Per device: events, how many arrived behind the watermark or late, worst delay."""
    marked = _marked(spark, base_dir, size, delay)
    behind = F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False))
    return marked.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(behind, 1)).alias("behind"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max(diff_ms("arrival_time", "event_time")).alias("max_delay_ms"),
    )


EVENT_LATENESS_PROFILE_SQL = (
    _LATE_CTE
    + """
SELECT device_id, count(*) AS n, count(*) FILTER (WHERE epoch_us(event_time) < wm) AS behind,
       count(*) FILTER (WHERE late) AS late,
       max(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000))::BIGINT AS max_delay_ms
FROM marked GROUP BY device_id
"""
)


def event_time_window(
    spark: SparkSession, base_dir: str, size: str = EVENT_WINDOW, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Per device and event-time window, count and sum of readings of records not late."""
    kept = _marked(spark, base_dir, size, delay).where(~F.col("late"))
    return kept.groupBy("device_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), _sum0("reading").alias("total")
    )


EVENT_TIME_WINDOW_SQL = (
    _LATE_CTE
    + """
SELECT device_id, to_timestamp(ws // 1000000) AS window_start,
       to_timestamp(ws // 1000000 + 3) AS window_end,
       count(*) AS n, coalesce(sum(reading), 0)::BIGINT AS total
FROM marked WHERE NOT late GROUP BY device_id, ws
"""
)


def event_time_report(kept: DataFrame) -> DataFrame:
    """Summarise kept records per device and window and render the report line.

    The line reads ``(device),n,first,last,window_start,window_end`` with times
    as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC.
    """
    summary = kept.groupBy("device_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    line = F.concat_ws(
        ",",
        F.concat(F.lit("("), F.col("device_id"), F.lit(")")),
        F.col("n").cast("string"),
        format_utc("first_time"),
        format_utc("last_time"),
        format_utc("window_start"),
        format_utc("window_end"),
    )
    return summary.withColumn("line", line)


def job_event_time_report(
    spark: SparkSession,
    base_dir: str,
    size: str = EVENT_WINDOW,
    delay: str = WATERMARK_DELAY,
    out: str | None = None,
) -> DataFrame:
    """Event-time report: per device and window, count, first and last time.

    Records are replayed in arrival order under a bounded watermark; late ones
    are dropped. The report is written as a Parquet table and its lines as a
    text sink next to it (``<out>/lines``).
    """
    # The report's watermark starts at the epoch, not at the first record.
    marked = mark_late(_events(spark, base_dir), size=size, delay=delay, rows_per_part=ROWS_PER_PART, seen_before_us=0)
    kept = marked.where(~F.col("late"))
    root = out or new_work_path(spark, "event-time-report")
    report = write_table(
        event_time_report(kept).select(
            "device_id", "window_start", "window_end", "n", "first_time", "last_time", "line"
        ),
        f"{root}/table",
    )
    write_lines(report, f"{root}/lines")
    return report


JOB_EVENT_TIME_REPORT_SQL = (
    _LATE_CTE
    + """
SELECT device_id, to_timestamp(ws // 1000000) AS window_start,
       to_timestamp(ws // 1000000 + 3) AS window_end, count(*) AS n,
       min(event_time) AS first_time, max(event_time) AS last_time,
       '(' || device_id || '),' || count(*) || ',' ||
       strftime(min(event_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') || ',' ||
       strftime(max(event_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') || ',' ||
       strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S.%g') || ',' ||
       strftime(make_timestamp(ws + 3000000), '%Y-%m-%d %H:%M:%S.%g') AS line
FROM marked WHERE NOT late GROUP BY device_id, ws
"""
)


def watermark_lag_profile(
    spark: SparkSession, base_dir: str, size: str = "1 minute", delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Per window of arrival time: how far the watermark trails arrivals, and what it drops.

    For sizing the lateness delay: ``n`` rows with an event time arrived in the
    window, ``behind`` of them were behind the watermark they saw, ``late`` of
    them were dropped by the 3-second window rule, ``watermark_end`` is the
    watermark after the window's last arrival and ``watermark_lag_ms`` how far
    it trails that arrival (whole milliseconds, rounded down).
    """
    marked = _marked(spark, base_dir, EVENT_WINDOW, delay)
    seen_max = F.greatest(F.col("watermark") + F.expr(f"INTERVAL {delay}"), F.col("event_time"))
    per_row = marked.select(
        F.window("arrival_time", size).start.alias("window_start"),
        "arrival_time",
        "late",
        F.coalesce(F.col("event_time") < F.col("watermark"), F.lit(False)).alias("behind"),
        minus(seen_max, delay).alias("watermark_after"),
    )
    summary = per_row.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("behind"), 1)).alias("behind"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.max("watermark_after").alias("watermark_end"),
        F.max("arrival_time").alias("_eddy_last_arrival"),
    )
    return summary.select(
        "window_start",
        "n",
        "behind",
        "late",
        "watermark_end",
        diff_ms("_eddy_last_arrival", "watermark_end").alias("watermark_lag_ms"),
    )


WATERMARK_LAG_PROFILE_SQL = (
    _LATE_CTE
    + """
SELECT to_timestamp(epoch_us(arrival_time) // 60000000 * 60) AS window_start, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(event_time) < wm) AS behind,
       count(*) FILTER (WHERE late) AS late,
       make_timestamptz(max(greatest(coalesce(wm + 10000000, epoch_us(event_time)), epoch_us(event_time))) - 10000000)
         AS watermark_end,
       floor((max(epoch_us(arrival_time))
        - max(greatest(coalesce(wm + 10000000, epoch_us(event_time)), epoch_us(event_time))) + 10000000) / 1000)::BIGINT
         AS watermark_lag_ms
FROM marked GROUP BY epoch_us(arrival_time) // 60000000
"""
)


# ---------------------------------------------------------------- rendering and sinks


def prefix_row_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make ``row_key,value`` put lines from each event's device id and reading."""
    ev = _events(spark, base_dir)
    line = F.concat(F.col("device_id"), F.lit(","), F.col("reading").cast("string"))
    return ev.select("event_id", "arrival_time", line.alias("line"))


PREFIX_ROW_KEY_SQL = """
SELECT event_id, arrival_time, device_id || ',' || CAST(reading AS VARCHAR) AS line FROM keyed_events
"""


def render_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Render each event as a tuple line ``(device_id,reading)``."""
    return _events(spark, base_dir).select(render_tuple("device_id", "reading").alias("line"))


RENDER_RECORDS_SQL = """
SELECT '(' || device_id || ',' || coalesce(CAST(reading AS VARCHAR), 'null') || ')' AS line FROM keyed_events
"""


def text_file_sink(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write per-device row counts as ``(device_id,n)`` lines to a new folder; read them back.

    Writing to an existing path fails and leaves it unchanged.
    """
    counts = _events(spark, base_dir).groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    path = out or new_work_path(spark, "device-counts")
    write_lines(counts.select(render_tuple("device_id", "n").alias("line")), path)
    return read_lines(spark, path)


TEXT_FILE_SINK_SQL = """
SELECT '(' || device_id || ',' || count(*) || ')' AS line FROM keyed_events GROUP BY device_id
"""


def approx_delay_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per device, approximate median, 90th and 99th percentile of arrival delay (ms).

    ``percentile_approx`` merges per-partition quantile summaries, so a hot
    device is summarised in parallel; the rank error is at most ``n / accuracy``.
    """
    delays = (
        _events(spark, base_dir)
        .where(F.col("event_time").isNotNull())
        .select("device_id", diff_ms("arrival_time", "event_time").alias("delay"))
    )
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_eddy_q")).select(
        "device_id",
        "n",
        F.col("_eddy_q")[0].cast("long").alias("p50"),
        F.col("_eddy_q")[1].cast("long").alias("p90"),
        F.col("_eddy_q")[2].cast("long").alias("p99"),
    )
