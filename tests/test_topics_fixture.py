"""Topic sources and decoders on a small hand-built archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eddy.operators import topics as T
from eddy.operators.keyed_tables import to_hash_entries
from eddy.plans import topics

UTC = dt.timezone.utc


def _archive(spark):
    def ts(ms):
        return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)

    rows = [
        (None, bytearray(b"a,b"), "collect", 0, 0, ts(1000), 0),
        (None, bytearray(b'{"k": 69}'), "collect", 0, 1, ts(3000), 0),
        (None, bytearray(b"{bad"), "collect", 0, 2, ts(2000), 0),
        (None, bytearray(b"a\xff"), "collect", 1, 0, ts(1500), 0),
        (None, None, "other", 0, 0, ts(4000), 0),
        (None, bytearray(b"a,b"), "collect", 0, 0, ts(1000), 0),
    ]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


def test_subscribe_collapses_copies(spark):
    assert T.subscribe(_archive(spark), ["collect"]).count() == 4
    assert T.subscribe(_archive(spark), ["collect", "other"]).count() == 5


def test_start_from_timestamp_picks_an_offset_not_a_time_filter(spark):
    archive = _archive(spark)
    positions = T.start_positions_by_mode(archive, "collect", "timestamp", timestamp_ms=2500)
    got = sorted((r.partition, r.offset) for r in T.read_from_positions(archive.where("topic = 'collect'"), positions).collect())
    assert got == [(0, 1), (0, 2)]


def test_earliest_and_latest(spark):
    archive = _archive(spark)
    earliest = T.start_positions_by_mode(archive, "collect", "earliest")
    latest = T.start_positions_by_mode(archive, "collect", "latest")
    assert T.read_from_positions(archive.where("topic = 'collect'"), earliest).count() == 4
    assert T.read_from_positions(archive.where("topic = 'collect'"), latest).count() == 0


def test_decode_and_json(spark):
    decoded = {(r.partition, r.offset): r.value_text for r in T.decode_text(T.subscribe(_archive(spark), ["collect"])).collect()}
    assert decoded[(1, 0)] == "a�"
    ks = {r.offset: r.k for r in _archive(spark).where("partition = 0").select("offset", T.json_object_k("value").alias("k")).collect()}
    assert ks == {0: None, 1: 69, 2: None}


def test_hash_entries_take_caller_columns(spark):
    df = spark.createDataFrame([("u1", "ann")], "user string, name string")
    out = to_hash_entries(df, hash_name=F.lit("display_names"), field_col="user", value_col=F.upper("name"))
    assert [tuple(r) for r in out.collect()] == [("display_names", "u1", "ANN")]


def test_metric_join_parses_each_value_once(spark, scratch_dir):
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    # Made-up records of one key.
    rows = [(b"a", b"x", "wordfeed", 0, 0, at, 0), (b"a", b'{"k": 7}', "metrics.json", 0, 1, at, 0)]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/topic_records.parquet")
    joined = topics.job_topic_metric_join(spark, scratch_dir)
    assert [row["k"] for row in joined.collect()] == [7]
    # The parsed values are read back, so neither counting nor sorting parses them again.
    plan = joined._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "parsejson" not in plan.replace("_", "")
