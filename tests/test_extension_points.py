"""Operators accept the caller's own Columns, aggregates, sources and sinks."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from eddy.functions.text import comma_tokens
from eddy.operators import count_windows
from eddy.operators.prefix import Running, running_aggregates
from eddy.operators.watermarks import with_window
from eddy.sinks.clients import write_with_client

UTC = dt.timezone.utc


def _events(spark):
    rows = [(i, "k" if i % 3 else "j", dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(seconds=i), i) for i in range(1, 13)]
    return spark.createDataFrame(rows, "seq long, key string, ts timestamp, n long")


def test_scalar_user_function_feeds_a_running_sum(spark):
    @F.pandas_udf("long")
    def doubled(v: pd.Series) -> pd.Series:
        return v * 2

    out = running_aggregates(
        _events(spark), keys=["key"], order=["seq"], bucket=F.floor(F.col("seq") / 4).cast("long"),
        measures=[Running("total", "sum", doubled("n"))],
    )
    last = {r.key: r.total for r in out.groupBy("key").agg(F.max("total").alias("total")).collect()}
    assert last == {"k": 2 * sum(i for i in range(1, 13) if i % 3), "j": 2 * sum(i for i in range(1, 13) if i % 3 == 0)}


def test_table_function_output_feeds_token_counts(spark):
    def split_rows(frames):
        for pdf in frames:
            yield pdf.assign(value=pdf["text"].str.upper())

    src = spark.createDataFrame([("a,b",), ("b,,",)], "text string")
    upper = src.mapInPandas(split_rows, "text string, value string")
    tokens = upper.select(F.explode(comma_tokens("value")).alias("token")).groupBy("token").count()
    assert sorted(tuple(r) for r in tokens.collect()) == [("A", 1), ("B", 2)]


def test_user_aggregate_in_count_windows(spark):
    numbered = count_windows.number_records(_events(spark), keys=["key"], order=["seq"], bucket=F.lit(0))
    out = count_windows.tumbling(numbered, keys=["key"], size=4, aggs=[F.max("n").alias("top"), F.collect_list("n").alias("ns")])
    got = sorted((r.key, r.window_no, r.top) for r in out.collect())
    assert got == [("j", 1, 12), ("k", 1, 5), ("k", 2, 11)]


def test_whole_window_function_per_key_and_window(spark):
    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": [pdf["key"].iloc[0]], "window_start": [pdf["window_start"].iloc[0]],
                             "spread": [int(pdf["n"].max() - pdf["n"].min())]})

    windowed = with_window(_events(spark), "ts", "6 seconds")
    out = windowed.groupBy("key", "window_start").applyInPandas(spread, "key string, window_start timestamp, spread long")
    assert out.count() == windowed.select("key", "window_start").distinct().count()


def test_user_data_source_feeds_windows(spark):
    from pyspark.sql.datasource import DataSource, DataSourceReader

    # A made-up source for the test: three fixed readings.
    class Readings(DataSource):
        @classmethod
        def name(cls):
            return "made_up_readings"

        def schema(self):
            return "key string, ms long"

        def reader(self, schema):
            return ReadingsReader()

    class ReadingsReader(DataSourceReader):
        def read(self, partition):
            yield ("a", 1000)
            yield ("a", 2500)
            yield ("b", 4000)

    spark.dataSource.register(Readings)
    df = spark.read.format("made_up_readings").load().withColumn("ts", F.timestamp_millis("ms"))
    out = with_window(df, "ts", "3 seconds").groupBy("key", "window_start").count()
    assert sorted((r.key, r["count"]) for r in out.collect()) == [("a", 2), ("b", 1)]


def test_client_sink_writes_every_row_once(spark, scratch_dir):
    class FileClient:
        """A made-up client for the test: appends JSON lines to a file of its own."""

        def __init__(self, folder):
            self.handle = open(os.path.join(folder, f"{uuid.uuid4().hex}.jsonl"), "w")

        def write(self, rows):
            for row in rows:
                self.handle.write(json.dumps(row) + "\n")

        def close(self):
            self.handle.close()

    df = spark.range(0, 1000, numPartitions=4).select(F.col("id").alias("field"), (F.col("id") * 2).alias("value"))
    write_with_client(df, lambda: FileClient(scratch_dir), batch_size=64)
    written = []
    for path in glob.glob(os.path.join(scratch_dir, "*.jsonl")):
        with open(path) as handle:
            written += [json.loads(line) for line in handle]
    assert sorted((r["field"], r["value"]) for r in written) == [(i, 2 * i) for i in range(1000)]
