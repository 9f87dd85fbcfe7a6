"""Event time, bounded-lateness watermarks and late data, replayed over a table.

A bounded-lateness watermark is the greatest event time seen so far minus a
fixed delay. A record is *late* when the event-time window it belongs to has
already closed under the watermark in force when it arrives: when the window's
end minus one millisecond is at or before that watermark. A record behind the
watermark is still kept while its window is open.

On a live stream Spark advances the watermark once per micro-batch, so which
rows it drops depends on where batches are cut (see ``eddy.streaming``). Over
a recorded table the rule above is applied per record, which is deterministic:
the watermark a record sees is a running maximum along arrival order, computed
with the bucketed prefix of ``eddy.operators.prefix`` so that no single task
holds the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.time import duration_us, time_bucket
from eddy.operators.prefix import ROWS_PER_PART, Running, running_aggregates

DEFAULT_DELAY = "10 seconds"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_max_time(
    df: DataFrame,
    *,
    event_time: str = "event_time",
    order: tuple[str, ...] = ("arrival_time", "event_id"),
    order_time: str = "arrival_time",
    inclusive: bool,
    name: str = "max_time",
    bucket_width: str | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add ``name``: the greatest ``event_time`` of earlier rows (and this one if inclusive).

    Rows with a null ``event_time`` do not raise the maximum. The arrival order
    is split into buckets of ``bucket_width``, or, by default, into parts of
    similar size once there are more than ``rows_per_part`` rows.
    """
    return running_aggregates(
        df,
        keys=[],
        order=[F.col(c) for c in order],
        bucket=time_bucket(order_time, bucket_width) if bucket_width else None,
        rows_per_part=rows_per_part,
        measures=[Running(name, "max", event_time)],
        inclusive=inclusive,
    )


def with_watermark_seen(
    df: DataFrame,
    *,
    event_time: str = "event_time",
    order: tuple[str, ...] = ("arrival_time", "event_id"),
    order_time: str = "arrival_time",
    delay: str = DEFAULT_DELAY,
    name: str = "watermark",
    bucket_width: str | None = None,
    rows_per_part: int = ROWS_PER_PART,
    seen_before_us: int | None = None,
) -> DataFrame:
    """Add ``name``: the watermark in force when each row arrives.

    That is the greatest event time among earlier rows minus ``delay``; null for
    the first row, which sees no watermark yet. ``seen_before_us`` is the
    greatest event time (epoch microseconds) of rows that came before ``df``
    altogether, for example in earlier micro-batches of a stream.
    """
    seen = running_max_time(
        df,
        event_time=event_time,
        order=order,
        order_time=order_time,
        inclusive=False,
        name="_eddy_seen_max",
        bucket_width=bucket_width,
        rows_per_part=rows_per_part,
    )
    seen_max = F.col("_eddy_seen_max")
    if seen_before_us is not None:
        seen_max = F.greatest(seen_max, F.timestamp_micros(F.lit(seen_before_us)))
    return seen.withColumn(name, minus(seen_max, delay)).drop("_eddy_seen_max")


def minus(ts: Column, delay: str) -> Column:
    """A timestamp moved back by a duration, exact to the microsecond."""
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(duration_us(delay)))


def window_closed(window_end: Column | str, watermark: Column | str) -> Column:
    """True when a window ending at ``window_end`` has fired under ``watermark``.

    The last instant of the window is its end minus one millisecond; the window
    fires once the watermark reaches it. A null watermark closes nothing.
    """
    last_ms = F.unix_micros(_col(window_end)) - F.lit(1000)
    return F.coalesce(last_ms <= F.unix_micros(_col(watermark)), F.lit(False))


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window(s) of ``ts``.

    With a slide shorter than the size a row is repeated once per window.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (
        df.withColumn("_eddy_w", w)
        .withColumn("window_start", F.col("_eddy_w.start"))
        .withColumn("window_end", F.col("_eddy_w.end"))
        .drop("_eddy_w")
    )


def mark_late(
    df: DataFrame,
    *,
    event_time: str = "event_time",
    order: tuple[str, ...] = ("arrival_time", "event_id"),
    order_time: str = "arrival_time",
    size: str = "3 seconds",
    delay: str = DEFAULT_DELAY,
    bucket_width: str | None = None,
    rows_per_part: int = ROWS_PER_PART,
    seen_before_us: int | None = None,
) -> DataFrame:
    """Add ``window_start``, ``window_end``, ``watermark`` and boolean ``late``.

    Rows with a null event time are removed first: they have no window and do
    not move the watermark.
    """
    timed = df.where(F.col(event_time).isNotNull())
    seen = with_watermark_seen(
        timed,
        event_time=event_time,
        order=order,
        order_time=order_time,
        delay=delay,
        bucket_width=bucket_width,
        rows_per_part=rows_per_part,
        seen_before_us=seen_before_us,
    )
    windowed = with_window(seen, event_time, size)
    return windowed.withColumn("late", window_closed("window_end", "watermark"))


def drop_late(df: DataFrame, **kwargs) -> DataFrame:
    """Keep only rows whose window is still open when they arrive."""
    return mark_late(df, **kwargs).where(~F.col("late"))
