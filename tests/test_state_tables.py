"""Tables kept up to date by streams do not depend on how the stream is cut; rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import brute as B
from compare import spark_rows
from eddy.session import configure
from eddy.sources.text import stream_text_lines
from eddy.streaming import jobs, topic_cells, topic_reader

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
EVENTS = "event_id BIGINT, device_id STRING, event_time TIMESTAMP, arrival_time TIMESTAMP, reading BIGINT"

#: Made-up record values: good ones, and ones that break one rule each.
VALUES = [
    b'{"k": 1, "src": "a"}', b' {"k":-9223372036854775808,"src":7}\n', b'{"k":2,"src":"a","src":"b"}', b'{"k":3,"x":1,"x":2,"src":"c"}',
    b'{"k":4,"K":5,"src":null}', b'{"k":6,"src":""}', b'{"k":7,"x":1,"x":2,"src":8}', b'{"k":8,"m":{"src":"inner"}}',
    None, b"", b"[]", b'{"k":1,"k":1}', b'{"k":1.0}', b'{"k":1e2}', b'{"k":"1"}', b'{"k":9223372036854775808}',
    b'{"K":1}', b'{"k":1} {}', b'{"k":1', b'{"k":1,"src":"\xff"}',
]
KEYS = [b"row", b"Row", b"r\xc3\xb6w", b"", b"row\xff", None]


def land(df, folder, files):
    """Write the rows as several files of a feed."""
    for i in range(files):
        df.where(F.col("file") == i).drop("file").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files", [1, 4])
def test_device_status_is_the_same_for_all_cuts(spark, scratch_dir, files):
    rng = random.Random(files)
    at = lambda seconds: START + dt.timedelta(seconds=seconds)
    rows = [
        (i % 150, rng.choice(["a", "a ", "A", None]), rng.choice([None, at(rng.randrange(20))]), at(i), rng.choice([None, 1, 2, 3]))
        for i in range(200)
    ] + [(900, "silent", None, at(5), 1), (901, "silent", at(7), at(3), None)]
    want = []
    for device in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == device]
        newest = max(((r[2], r[0], r[4]) for r in own if r[2] and r[4] is not None), default=(None, None, None))
        want.append((device, *newest, max(r[3] for r in own)))
    events = spark.createDataFrame(rows, EVENTS).withColumn("file", F.pmod(F.hash("event_id", "arrival_time"), F.lit(files)))
    for _ in range(2):  # the second start finds nothing new
        land(events, f"{scratch_dir}/feed", files) if _ == 0 else None
        feed = jobs.stream_parquet(spark, f"{scratch_dir}/feed", EVENTS, files_per_batch=1)
        jobs.device_status(feed, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    got = jobs.device_status_result(spark, f"{scratch_dir}/out")
    assert spark_rows(got) == spark_rows(spark.createDataFrame(want, got.schema))


def test_records_become_cells_or_are_set_aside_once(spark, scratch_dir):
    configure(spark)
    rng = random.Random(5)
    rows = []
    for offset in range(240):
        key = KEYS[offset // 20 % len(KEYS)] if offset < 120 else b"row"
        value = VALUES[offset % 20]
        time = START + dt.timedelta(microseconds=rng.randrange(5000))
        rows.append((key and bytearray(key), value if value is None else bytearray(value), "m", offset % 3, offset, time, 0))
    cells, bad = {}, set()
    for key, value, _, partition, offset, time, _ in rows:
        k = B.json_k(value, 64)
        if key not in (b"row", b"Row", b"r\xc3\xb6w") or k is None:
            bad.add(offset)
            continue
        order = (B.micros(time) // 1000, partition, offset)
        src = B.json_member(value, "src")
        for name, text in (("k", str(k)), ("src", src if isinstance(src, str) else None)):
            if text is not None:
                cell = (bytes(key).decode(), "cf_info", name)
                cells[cell] = max(cells.get(cell, ((-1,), "")), (order, text))
    replayed = spark.createDataFrame(rows + rows[50:130], topic_reader.RECORD)
    land(replayed.withColumn("file", (F.rand(3) * 4).cast("int")), f"{scratch_dir}/feed", 4)
    for checkpoint in ("first", "second"):  # without its checkpoint the job reads everything again
        feed = jobs.stream_parquet(spark, f"{scratch_dir}/feed", topic_reader.RECORD, files_per_batch=1)
        topic_cells.metrics_to_cells(feed, f"{scratch_dir}/out", f"{scratch_dir}/{checkpoint}")
        got = spark_rows(topic_cells.loaded_cells(spark, f"{scratch_dir}/out"))
        assert got == sorted(((*cell, text, order[0]) for cell, (order, text) in cells.items()), key=repr)
        aside = topic_cells.quarantined(spark, f"{scratch_dir}/out").collect()
        assert sorted(r.offset for r in aside) == sorted(bad)


def test_lines_are_stamped_by_the_clock_and_all_windows_reported(spark, scratch_dir):
    configure(spark)
    started = dt.datetime.now(dt.timezone.utc).timestamp()
    for i in range(3):
        lines = [("same",), (" same",), ("",), (f"only {i}",), ("same",)]
        spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(f"{scratch_dir}/feed")
        feed = stream_text_lines(spark, f"{scratch_dir}/feed", files_per_batch=1)
        jobs.line_arrival_report(feed, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    report = jobs.event_time_report_result(spark, f"{scratch_dir}/out").collect()
    counts = {}
    for r in report:
        counts[r.device_id] = counts.get(r.device_id, 0) + r.n
        times = [B.micros(t) / 1e6 for t in (r.window_start, r.first_time, r.last_time, r.window_end)]
        assert times == sorted(times) and times[3] - times[0] == 3 and times[0] % 3 == 0
        assert started - 0.001 <= times[1] and times[2] <= dt.datetime.now(dt.timezone.utc).timestamp()
        assert r.line.startswith(f"({r.device_id}),{r.n},20")
    assert counts == {"same": 6, " same": 3, "": 3, "only 0": 1, "only 1": 1, "only 2": 1}
