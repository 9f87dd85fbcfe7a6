"""Results do not depend on partitioning or bucket width (property tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddy.operators.prefix import PART, Running, bucket_of, in_ordered_parts, running_aggregates
from eddy.operators.watermarks import mark_late

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "hot", None]),
        st.integers(0, 60_000),
        st.one_of(st.none(), st.integers(-20, 20)),
        st.one_of(st.none(), st.integers(0, 90_000)),
    ),
    min_size=1,
    max_size=60,
)


def _frame(spark, data, partitions):
    # Arrival times rise with the row index; event times may be late, early or missing.
    records = [
        (i, key, EPOCH + dt.timedelta(milliseconds=arrive + i), value,
         None if et is None else EPOCH + dt.timedelta(milliseconds=et))
        for i, (key, arrive, value, et) in enumerate(data)
    ]
    df = spark.createDataFrame(records, "event_id long, k string, arrival_time timestamp, v long, event_time timestamp")
    return df.repartition(partitions)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, partitions=st.integers(1, 5), width_ms=st.sampled_from([1, 7, 250, 5000, 10**9]))
def test_running_sum_matches_sequential_model(spark, data, partitions, width_ms):
    df = _frame(spark, data, partitions)
    out = running_aggregates(
        df, keys=["k"], order=["arrival_time", "event_id"], bucket=bucket_of("arrival_time", width_ms * 1000),
        measures=[Running("total", "sum", "v"), Running("rn", "count")],
    )
    got = {r.event_id: (r.total, r.rn) for r in out.collect()}
    ordered = sorted(
        ((EPOCH + dt.timedelta(milliseconds=a + i), i, k, v) for i, (k, a, v, _) in enumerate(data)), key=lambda t: t[:2]
    )
    sums, counts, want = {}, {}, {}
    for _, i, k, v in ordered:
        counts[k] = counts.get(k, 0) + 1
        if v is not None:
            sums[k] = sums.get(k, 0) + v
        want[i] = (sums.get(k), counts[k])
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, partitions=st.integers(1, 5), width_ms=st.sampled_from([3, 500, 10**9]))
def test_late_rule_matches_sequential_model(spark, data, partitions, width_ms):
    df = _frame(spark, data, partitions)
    marked = mark_late(df, size="3 seconds", delay="10 seconds", bucket_width=f"{width_ms} milliseconds")
    got = {r.event_id: r.late for r in marked.collect()}
    seen, want = None, {}
    for i, (_, arrive, _, et) in sorted(enumerate(data), key=lambda t: (t[1][1] + t[0], t[0])):
        if et is None:
            continue
        window_end = (et // 3000 + 1) * 3000
        want[i] = seen is not None and window_end - 1 <= seen - 10_000
        seen = et if seen is None else max(seen, et)
    assert got == want


def test_bursts_are_spread_over_parts_of_similar_size(spark):
    """Twenty thousand rows over an hour, and ten thousand more at one single instant."""
    spread = spark.range(0, 20000).select("id", (F.lit(1_772_409_600_000_000) + F.col("id") * 180_000).alias("us"))
    burst = spark.range(20000, 30000).select("id", F.lit(1_772_411_400_000_000).alias("us"))
    df = spread.unionByName(burst).select("id", F.timestamp_micros("us").alias("ts"))
    parts = in_ordered_parts(df, ["ts", "id"], rows_per_part=1000)
    sizes = [row["count"] for row in parts.groupBy(PART).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 30000 / 8
    ordered = [row[PART] for row in parts.orderBy("ts", "id").collect()]
    assert ordered == sorted(ordered)
    running = running_aggregates(df, keys=[], order=["ts", "id"], measures=[Running("rn", "count")], rows_per_part=1000)
    assert [row.rn for row in running.orderBy("ts", "id").collect()] == list(range(1, 30001))


session_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(0, 400_000)), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1,
    max_size=50,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@example(data=[("a", 0, None), ("a", 0, 0)], partitions=1, width_ms=7)
@given(data=session_rows, partitions=st.integers(1, 4), width_ms=st.sampled_from([7, 20_000, 10**9]))
def test_sessions_match_sequential_model(spark, data, partitions, width_ms):
    from eddy.operators.sessions import session_summary

    records = [(k, None if t is None else EPOCH + dt.timedelta(milliseconds=t), v) for k, t, v in data]
    df = spark.createDataFrame(records, "k string, ts timestamp, v long").repartition(partitions)
    out = session_summary(df, keys=["k"], ts="ts", value="v", gap="30 seconds", bucket_width=f"{width_ms} milliseconds")
    got = sorted(
        (r.k, (r.session_start - EPOCH.replace(tzinfo=None)) // dt.timedelta(milliseconds=1), r.n, r.total)
        for r in out.collect()
    )
    want = []
    for key in ("a", "b"):
        rows = sorted(((t, v) for k, t, v in data if k == key and t is not None), key=lambda row: row[0])
        session = None
        for t, v in rows:
            if session is None or t - session["last"] >= 30_000:
                session = {"k": key, "start": t, "last": t, "n": 0, "total": 0}
                want.append(session)
            session["last"] = t
            session["n"] += 1
            session["total"] += v or 0
    assert got == sorted((s["k"], s["start"], s["n"], s["total"]) for s in want)


count_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.one_of(st.none(), st.integers(-9, 9))), min_size=1, max_size=45
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=count_rows, partitions=st.integers(1, 4), per_part=st.sampled_from([3, 10**6]))
def test_count_windows_match_sequential_model(spark, data, partitions, per_part):
    from pyspark.sql import functions as F

    from eddy.operators import count_windows

    records = [(i, k, EPOCH + dt.timedelta(milliseconds=i), v) for i, (k, v) in enumerate(data)]
    df = spark.createDataFrame(records, "seq long, k string, ts timestamp, v long").repartition(partitions)
    keyed = count_windows.number_records(df, keys=["k"], order=["seq"], rows_per_part=per_part)
    total = F.coalesce(F.sum("v"), F.lit(0)).alias("total")
    tumbling = {(r.k, r.window_no): r.total for r in count_windows.tumbling(keyed, keys=["k"], size=3, aggs=[total]).collect()}
    sliding = {
        (r.k, r.record_no): (r.total, r.n)
        for r in count_windows.sliding(keyed, keys=["k"], size=3, slide=2, aggs=[total]).collect()
    }
    overall = count_windows.number_records(df, keys=[], order=["seq"], rows_per_part=per_part)
    global_ = {r.window_no: r.total for r in count_windows.tumbling(overall, keys=[], size=3, aggs=[total]).collect()}

    per_key = {}
    for k, v in data:
        per_key.setdefault(k, []).append(v or 0)
    want_tumbling = {(k, w + 1): sum(vs[3 * w : 3 * w + 3]) for k, vs in per_key.items() for w in range(len(vs) // 3)}
    want_sliding = {
        (k, j): (sum(vs[max(0, j - 3) : j]), min(j, 3)) for k, vs in per_key.items() for j in range(2, len(vs) + 1, 2)
    }
    values = [v or 0 for _, v in data]
    want_global = {w + 1: sum(values[3 * w : 3 * w + 3]) for w in range(len(values) // 3)}
    assert (tumbling, sliding, global_) == (want_tumbling, want_sliding, want_global)
