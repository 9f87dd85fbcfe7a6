"""Time helpers round toward negative infinity and stay exact to the microsecond."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eddy.functions.time import diff_ms, duration_us, epoch_ms, floor_div, format_utc, shift_ms

UTC = dt.timezone.utc


def test_floor_div_and_differences(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 2, 0, 0, 1, 500, tzinfo=UTC), dt.datetime(2026, 3, 2, 0, 0, 3, 0, tzinfo=UTC))],
        "a timestamp, b timestamp",
    )
    row = df.select(
        diff_ms("a", "b").alias("neg"),
        diff_ms("b", "a").alias("pos"),
        epoch_ms("a").alias("ms"),
        floor_div(F.lit(-7).cast("long"), 2).alias("fd"),
        format_utc(shift_ms("a", -1)).alias("text"),
    ).first()
    assert row.neg == -2000  # -1999.5 ms rounds down
    assert row.pos == 1999
    assert row.ms == 1772409601000
    assert row.fd == -4
    assert row.text == "2026-03-02 00:00:00.999"


def test_durations():
    assert duration_us("3 seconds") == 3_000_000
    assert duration_us("1 minute") == 60_000_000
    assert duration_us("250 milliseconds") == 250_000
    assert duration_us(10_000) == 10_000_000
