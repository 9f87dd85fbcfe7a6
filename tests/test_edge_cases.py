"""Cases at the edges: late files, long separator runs, far dates, equal milliseconds."""

import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eddy.functions.text import comma_tokens, words
from eddy.functions.time import epoch_ms
from eddy.operators import keyed_tables
from eddy.plans import events
from eddy.sinks.text import read_lines, write_lines
from eddy.streaming import jobs


def test_windows_count_lines_of_a_file_that_lands_late(spark, scratch_dir):
    schema, now = "line string, received_at timestamp", datetime(2026, 3, 2, 12)
    for at in (now, now + timedelta(minutes=1), now - timedelta(minutes=10)):
        spark.createDataFrame([("word", at)], schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        time.sleep(1.1)  # files are read in the order of their times
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
    jobs.word_window_counts(lines, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", size="2 seconds", trigger={"availableNow": True})
    assert jobs.word_window_counts_result(spark, f"{scratch_dir}/out").agg(F.sum("n")).first()[0] == 3


def test_long_inner_runs_split_in_linear_time(spark):
    rows = spark.createDataFrame([("a" + "," * 100_000 + "b", "a" + "-" * 100_000 + "b--"), (",,", "--"), ("", ""), (None, None)], "c string, w string")
    began = time.time()
    found = rows.select(F.size(comma_tokens("c")).alias("n"), words("w").alias("w")).collect()
    assert time.time() - began < 10
    assert [row.n for row in found[:3]] == [100_001, 0, 1]
    assert [row.w for row in found] == [["a", "b"], [], [""], None]


def test_milliseconds_of_far_dates(spark):
    micros = [253_000_000_000_000_000 + step * 999_983 for step in range(2000)]
    found = spark.createDataFrame([(m,) for m in micros], "m long").select("m", epoch_ms(F.timestamp_micros("m")).alias("ms")).collect()
    assert all(row.ms == row.m // 1000 for row in found)


def test_greater_put_id_wins_within_a_millisecond(spark):
    at = datetime(2026, 3, 2)
    puts = spark.createDataFrame([(1, "r,first", at + timedelta(microseconds=900)), (2, "r,second", at)], "put_id long, line string, put_time timestamp")
    good = keyed_tables.parse_puts(puts).where("ok")
    versions = keyed_tables.puts_as_versions(good, family="f", qualifier="q", order=["put_id"])
    assert [row.value for row in versions.collect()] == ["second"]


def test_lines_keep_carriage_returns(spark, scratch_dir):
    write_lines(spark.createDataFrame([("B\rob",), ("end\r",)], "line string"), f"{scratch_dir}/lines")
    assert sorted(row.line for row in read_lines(spark, f"{scratch_dir}/lines").collect()) == ["B\rob", "end\r"]


def test_report_drops_a_first_record_from_before_the_epoch(spark, scratch_dir):
    row = (1, "dev", datetime(1969, 12, 31), datetime(2026, 3, 2), 5, None)
    schema = "event_id long, device_id string, event_time timestamp, arrival_time timestamp, reading long, note string"
    spark.createDataFrame([row], schema).write.parquet(f"{scratch_dir}/keyed_events.parquet")
    assert events.job_event_time_report(spark, scratch_dir).count() == 0
