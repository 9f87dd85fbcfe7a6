"""Count windows, time-window boundaries, watermarks and late data on small fixtures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eddy.functions.time import time_bucket
from eddy.operators import count_windows
from eddy.operators.prefix import Running, running_aggregates
from eddy.operators.sessions import session_summary
from eddy.operators.watermarks import mark_late, with_window
from eddy.plans.events import event_time_report

UTC = dt.timezone.utc


def _ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


# Arrival order a:1 b:100 a:2 a:3 a:4 b:200 a:5 ... with distinct values to expose ordering mistakes.
COUNT_ROWS = [
    ("a", 1), ("b", 100), ("a", 2), ("a", 3), ("a", 4), ("b", 200), ("a", 5), ("a", 6),
    ("a", 7), ("a", 8), ("a", 9), ("b", 300), ("a", 10), ("a", 11), ("a", 12), ("c", 7),
]


def _count_frame(spark, bucket_ms: int = 3):
    rows = [(i + 1, k, n, _ts(i)) for i, (k, n) in enumerate(COUNT_ROWS)]
    df = spark.createDataFrame(rows, "seq long, key string, n long, ts timestamp")
    # A tiny bucket width makes every group span several buckets.
    bucket = (F.unix_micros("ts") / (bucket_ms * 1000)).cast("long")
    return df, bucket


def test_count_window_tumbling_fixture(spark):
    df, bucket = _count_frame(spark)
    numbered = count_windows.number_records(df, keys=["key"], order=["seq"], bucket=bucket)
    out = count_windows.tumbling(numbered, keys=["key"], size=5, aggs=[F.sum("n").alias("total")])
    assert sorted((r.key, r.window_no, r.total) for r in out.collect()) == [("a", 1, 15), ("a", 2, 40)]


def test_count_window_sliding_fixture(spark):
    df, bucket = _count_frame(spark)
    numbered = count_windows.number_records(df, keys=["key"], order=["seq"], bucket=bucket)
    out = count_windows.sliding(numbered, keys=["key"], size=5, slide=2, aggs=[F.sum("n").alias("total")])
    got = sorted((r.key, r.record_no, r.total) for r in out.collect())
    assert got == [("a", 2, 3), ("a", 4, 10), ("a", 6, 20), ("a", 8, 30), ("a", 10, 40), ("a", 12, 50), ("b", 2, 300)]


def test_sliding_with_slide_equal_size_is_tumbling(spark):
    df, bucket = _count_frame(spark)
    numbered = count_windows.number_records(df, keys=["key"], order=["seq"], bucket=bucket)
    slid = count_windows.sliding(numbered, keys=["key"], size=5, slide=5, aggs=[F.sum("n").alias("total")])
    tumbled = count_windows.tumbling(numbered, keys=["key"], size=5, aggs=[F.sum("n").alias("total")])
    assert sorted((r.key, r.record_no // 5, r.total) for r in slid.collect()) == sorted(
        (r.key, r.window_no, r.total) for r in tumbled.collect()
    )


def test_count_window_global_fixture(spark):
    df, bucket = _count_frame(spark)
    numbered = count_windows.number_records(df, keys=[], order=["seq"], bucket=bucket)
    out = count_windows.tumbling(
        numbered, keys=[], size=5, aggs=[F.min_by("key", "_eddy_rn").alias("key"), F.sum("n").alias("total")]
    )
    assert sorted((r.window_no, r.key, r.total) for r in out.collect()) == [(1, "a", 110), (2, "b", 226), (3, "a", 342)]


def test_running_sum_across_buckets_matches_plain_cumsum(spark):
    df, bucket = _count_frame(spark, bucket_ms=2)
    out = running_aggregates(df, keys=["key"], order=["seq"], bucket=bucket, measures=[Running("total", "sum", "n")])
    got = sorted((r.seq, r.total) for r in out.collect())
    want, acc = [], {}
    for i, (k, n) in enumerate(COUNT_ROWS):
        acc[k] = acc.get(k, 0) + n
        want.append((i + 1, acc[k]))
    assert got == want


def test_time_window_boundaries(spark):
    df = spark.createDataFrame([(_ts(ms),) for ms in (10000, 10999, 11000, 11999, 12000)], "ts timestamp")
    tumbling = with_window(df, "ts", "2 seconds").select(F.unix_millis("ts").alias("ms"), F.unix_millis("window_start").alias("s"))
    assert sorted(tuple(r) for r in tumbling.collect()) == [
        (10000, 10000), (10999, 10000), (11000, 10000), (11999, 10000), (12000, 12000)
    ]
    sliding = with_window(df, "ts", "5 seconds", "2 seconds").groupBy(F.unix_millis("ts").alias("ms")).agg(
        F.sort_array(F.collect_list(F.unix_millis("window_start"))).alias("starts")
    )
    assert {r.ms: r.starts for r in sliding.collect()} == {
        10000: [6000, 8000, 10000], 10999: [6000, 8000, 10000], 11000: [8000, 10000],
        11999: [8000, 10000], 12000: [8000, 10000, 12000],
    }


# Out-of-order events with a 10 s delay and 3 s windows; seq is the arrival order.
LATE_ROWS = [(1, "a", 1000), (2, "a", 2500), (3, "b", 4000), (4, "a", 12000), (5, "a", 500),
             (6, "a", 13000), (7, "a", 2000), (8, "b", 17000), (9, "a", 1500)]


def _late_frame(spark):
    rows = [(seq, k, _ts(ms), _ts(seq * 100)) for seq, k, ms in LATE_ROWS]
    return spark.createDataFrame(rows, "event_id long, device_id string, event_time timestamp, arrival_time timestamp")


def test_per_record_late_rule_fixture(spark):
    marked = mark_late(_late_frame(spark), bucket_width="300 milliseconds")
    late = {r.event_id: r.late for r in marked.collect()}
    assert [seq for seq, flag in sorted(late.items()) if flag] == [7, 9]


def test_event_time_report_fixture(spark):
    kept = mark_late(_late_frame(spark), bucket_width="300 milliseconds").where(~F.col("late"))
    report = {r.line for r in event_time_report(kept).collect()}
    assert "(a),3,1970-01-01 00:00:00.500,1970-01-01 00:00:02.500,1970-01-01 00:00:00.000,1970-01-01 00:00:03.000" in report
    assert len(report) == 4


def test_sessions_split_on_gap_and_merge_ties(spark):
    rows = [("d", _ts(ms), 1) for ms in (0, 0, 29_999, 59_998, 89_998, 200_000)] + [("e", _ts(5), None)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v long")
    out = session_summary(df, keys=["k"], ts="ts", value="v", gap="30 seconds", bucket_width="20 seconds")
    got = sorted((r.k, r.session_start.timestamp(), r.n, r.total) for r in out.collect())
    assert got == [("d", 0.0, 4, 4), ("d", 89.998, 1, 1), ("d", 200.0, 1, 1), ("e", 0.005, 1, 0)]


def test_bucket_is_epoch_aligned(spark):
    df = spark.createDataFrame([(_ts(2999),), (_ts(3000),)], "ts timestamp")
    assert [r.b for r in df.select(time_bucket("ts", "3 seconds").alias("b")).collect()] == [0, 1]


def test_running_count_with_null_order_times(spark):
    rows = [(i, _ts(i * 1000) if i % 4 else None) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp")
    out = running_aggregates(df, keys=[], order=["ts", "seq"], measures=[Running("rn", "count")], rows_per_part=3)
    got = [r.seq for r in out.orderBy("rn").collect()]
    nulls = [i for i in range(1, 41) if i % 4 == 0]
    assert got == nulls + [i for i in range(1, 41) if i % 4]
