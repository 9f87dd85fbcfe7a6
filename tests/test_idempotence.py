"""Last running values equal totals, and replayed upserts change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import spark_rows
from eddy.operators import keyed_tables as K
from eddy.plans import cells, events, hashes
from eddy.tables import read_table


def test_last_running_sum_equals_total(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    running = events.running_reduce(spark, d)
    last = running.groupBy("device_id").agg(F.max_by("total", F.struct("arrival_time", "event_id")).alias("t"))
    totals = read_table(spark, d, "keyed_events").where("reading IS NOT NULL").groupBy("device_id").agg(
        F.sum("reading").alias("t")
    )
    assert spark_rows(last) == spark_rows(totals)


def test_cell_upsert_twice_changes_nothing(spark, data_root):
    d = os.path.join(data_root, "odd")
    base = cells.cell_table(spark, d).dropDuplicates()
    puts = read_table(spark, d, "cell_puts")
    good = K.parse_puts(puts).where(F.col("ok"))
    versions = K.puts_as_versions(good, family="cf_info", qualifier="name", order=["put_time", "put_id"])
    once = K.upsert_versions(base, versions)
    twice = K.upsert_versions(once, versions)
    assert spark_rows(once) == spark_rows(twice)
    loaded_once = cells.load_puts(base, puts)
    assert spark_rows(loaded_once) == spark_rows(cells.load_puts(loaded_once, puts))


def test_hash_load_twice_changes_nothing(spark, data_root):
    d = os.path.join(data_root, "odd")
    entries = read_table(spark, d, "hash_entries")
    lines = read_table(spark, d, "hash_lines")
    once = hashes.load_hash(entries, lines).select("hash", "field", "value")
    twice = hashes.load_hash(once, lines).select("hash", "field", "value")
    assert spark_rows(once) == spark_rows(twice)
