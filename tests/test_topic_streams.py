"""Following topics as a stream, compacting them, and auditing their offsets, on made-up records."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from eddy.operators import topics as T
from eddy.operators.offsets import offset_runs, unseen, with_runs
from eddy.plans import topics as plans
from eddy.streaming import jobs, topic_cells, topic_reader
from eddy.streaming.runner import LIVE_TRIGGER

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
PARTS = [("a", 0), ("a", 1), ("b.c", 0)]


def made_up(spark, ids):
    """Records whose content follows from their id; offsets are minutes, but every fifth is half an hour late."""
    rows = []
    for topic, partition, offset in ids:
        minutes = offset - 30 * (offset % 5 == 4)
        value = None if offset % 7 == 3 else bytearray(f"{topic}-{offset}".encode())
        rows.append((bytearray(b"k%d" % (offset % 6)) if offset % 4 else None, value, topic, partition, offset, START + dt.timedelta(minutes=minutes), 0))
    return spark.createDataFrame(rows, topic_reader.RECORD)


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_a_walk_over_all_offsets(spark, seed):
    rng = random.Random(seed)
    ids = [(*part, offset) for part in PARTS for offset in range(300) if rng.random() < rng.choice([0.5, 0.97, 1])]
    ids += [("a", 0, offset) for offset in range(900, 960)] + rng.choices(ids, k=50)
    want = []
    for part in PARTS:
        offsets = sorted({i[2] for i in ids if i[:2] == part})
        starts = [o for o in offsets if o - 1 not in offsets]
        for start in starts:
            end = next(o for o in range(start, 2000) if o + 1 not in offsets)
            earlier = [o for o in offsets if o < start]
            want.append((*part, start, end, sum(i[:2] == part and start <= i[2] <= end for i in ids), start - earlier[-1] - 1 if earlier else 0))
    records = made_up(spark, ids)
    for size in (8, 64, 1 << 16):
        assert spark_rows(offset_runs(records, size)) == sorted(want, key=repr)


def test_read_offsets_are_known_again(spark):
    seen = with_runs(spark.createDataFrame([], topic_reader.RUNS), made_up(spark, [("a", 0, o) for o in (0, 1, 2, 5, 7, 8)]), 4)
    more = made_up(spark, [("a", p, o) for p in (0, 1) for o in range(10)])
    fresh = unseen(more, seen, 4)
    assert {(r.partition, r.offset) for r in fresh.collect()} == {(0, o) for o in (3, 4, 6, 9)} | {(1, o) for o in range(10)}
    runs = {(r.partition, r.first_offset, r.last_offset) for r in with_runs(seen, fresh, 4).collect()}
    assert runs == {(p, first, last) for p in (0, 1) for first, last in ((0, 3), (4, 7), (8, 9))}


def test_a_restarted_reader_goes_on_and_skips_replays(spark, scratch_dir):
    def land(ids):
        made_up(spark, ids).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")

    def read(start):
        feed = jobs.stream_parquet(spark, f"{scratch_dir}/feed", topic_reader.RECORD, files_per_batch=1)
        topic_reader.read_topics(feed, ["a"], start, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", trigger=LIVE_TRIGGER)

    land([(*part, offset) for part in PARTS for offset in range(20)])
    before = spark.read.parquet(f"{scratch_dir}/feed")
    read(T.start_positions_by_mode(before, ["a"], "timestamp", timestamp_ms=int((START + dt.timedelta(minutes=12)).timestamp() * 1000)))
    land([("a", 0, offset) for offset in range(10, 30)])  # half of it a replay
    land([("a", 0, offset) for offset in range(15, 35)] + [("a", 2, 0), ("b.c", 0, 20)])
    read(T.start_positions_by_mode(before, ["a"], "earliest"))  # too late: the first start counts
    rows = topic_reader.records_read(spark, f"{scratch_dir}/out").collect()
    found = sorted((r.partition, r.offset, r.start_offset) for r in rows)
    assert found == [(0, o, 12) for o in range(12, 35)] + [(1, o, 12) for o in range(12, 20)] + [(2, 0, 0)]


def test_a_repeated_batch_leaves_each_record_once(spark, scratch_dir):
    records = made_up(spark, [(*part, offset) for part in PARTS for offset in range(150)])
    records.where("offset < 90").coalesce(1).write.parquet(f"{scratch_dir}/feed")
    feed = lambda: jobs.stream_parquet(spark, f"{scratch_dir}/feed", topic_reader.RECORD, files_per_batch=1)
    topic_reader.write_hourly_files(feed(), scratch_dir, f"{scratch_dir}/first")
    records.where("offset >= 60").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    topic_reader.write_hourly_files(feed(), scratch_dir, f"{scratch_dir}/first")
    # A lost checkpoint makes the job do both batches again over the files already there.
    topic_reader.write_hourly_files(feed(), scratch_dir, f"{scratch_dir}/second")
    rows = topic_reader.read_hourly_files(spark, scratch_dir)
    assert spark_rows(rows.select(*T.RECORD_COLUMNS)) == spark_rows(records.select(*T.RECORD_COLUMNS))
    assert rows.where("feed <> topic or hour <> date_format(timestamp, 'yyyy-MM-dd-HH')").isEmpty()
    assert topic_reader.hourly_file_report(spark, scratch_dir).agg(F.sum("n")).first()[0] == 450


def test_metrics_are_read_once_from_the_stream(spark, scratch_dir):
    """Replays, null keys and bad values included, each record of a micro-batch is read a single time."""
    # Made-up metrics; the second file repeats half of the first one.
    values = [b'{"k": 5, "src": "x"}', b'{"k": 7}', b"not json", None]
    rows = [(bytearray(b"r%d" % (i % 3)) if i % 5 else None, v and bytearray(v), "m", 0, i, START + dt.timedelta(minutes=i), 0) for i, v in enumerate(values * 10)]
    for part in (rows[:20] + rows[:3], rows[10:]):
        spark.createDataFrame(part, topic_reader.RECORD).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    feed = jobs.stream_parquet(spark, f"{scratch_dir}/feed", topic_reader.RECORD, files_per_batch=1).mapInArrow(counted, topic_reader.RECORD)
    topic_cells.metrics_to_cells(feed, scratch_dir, f"{scratch_dir}/checkpoint")
    assert read.value == 23 + 30
    good = [(i, row) for i, row in enumerate(rows) if row[0] and i % 4 < 2]
    newest = {(row[0].decode(), name): value for i, row in good for name, value in (("k", "57"[i % 4]), ("src", "x")) if name == "k" or i % 4 == 0}
    assert {(r.row_key, r.qualifier): r.value for r in topic_cells.loaded_cells(spark, scratch_dir).collect()} == newest
    assert sorted(r.offset for r in topic_cells.quarantined(spark, scratch_dir).collect()) == sorted({*range(40)} - {i for i, _ in good})


def test_compacting_again_changes_nothing(spark):
    records = made_up(spark, [(*part, offset) for part in PARTS for offset in range(40)] * 2)
    once = T.compacted(records)
    assert once.where("key is null").count() == 30 and once.where("value is null and key is not null").isEmpty()
    again = spark_rows(once)
    assert spark_rows(T.compacted(once)) == again
    assert spark_rows(T.compacted(once.unionByName(records.withColumn("superseded", F.lit(0).cast("long"))))) == again


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_archive_queries_equal_reference_sql(spark, data_root, folder):
    base_dir = f"{data_root}/{folder}"
    assert_same(plans.topic_archive_coverage(spark, base_dir), plans.TOPIC_ARCHIVE_COVERAGE_SQL, base_dir)
    assert_same(plans.job_topic_compaction(spark, base_dir), plans.JOB_TOPIC_COMPACTION_SQL, base_dir)
