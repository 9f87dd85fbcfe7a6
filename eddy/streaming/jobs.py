"""Streaming jobs: landing folders and topic archives in, upserted tables out.

Each job takes a streaming DataFrame (see :func:`stream_parquet` and
``eddy.sources.text.stream_text_lines``), an output folder and a checkpoint
folder, runs with the given trigger and writes every micro-batch through an
idempotent ``foreachBatch`` sink. A matching ``*_result`` function reads the
final table back: either the union of all emitted rows (append jobs) or the
latest emission per key (update jobs).

Restarting a job with the same checkpoint resumes it: offsets, keyed state and
deduplication state are restored, so totals continue rather than restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eddy.functions.text import comma_tokens, decode_utf8, drop_line_break_cr, words
from eddy.functions.time import epoch_ms, format_utc
from eddy.operators import count_windows as count_windows_ops
from eddy.operators import keyed_tables as K
from eddy.operators.prefix import Running, running_aggregates
from eddy.operators.running import running_totals_from_counts
from eddy.operators.topics import RECORD_ID
from eddy.operators.watermarks import mark_late, with_window
from eddy.sinks.tables import latest_per_key, path_exists, read_batches, write_batch
from eddy.sources.text import number_lines
from eddy.streaming import state
from eddy.streaming.runner import batch_writer, run
from eddy.streaming.topic_reader import each_record_once

ARRIVAL = ["arrival_time", "event_id"]


def stream_parquet(spark: SparkSession, folder: str, schema, *, files_per_batch: int | None = None) -> DataFrame:
    """Watch a folder of Parquet files; each new file is read once, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


# ---------------------------------------------------------------- counts kept between micro-batches


def _counted(batch: DataFrame, root: str, batch_id: int, key: str) -> DataFrame:
    """Count a micro-batch's rows per key on top of the table that the batch before left in ``root``.

    Returns the new table: every key with its ``total`` and what it was ``before`` this batch.
    It is written by as many tasks as its size asks for. Spark's own keyed state has a fixed
    number of partitions instead, and each writes files of its own in every micro-batch.
    """
    schema = f"{key} STRING, before BIGINT, total BIGINT"
    none = F.lit(0).cast("long")
    known = read_batches(batch.sparkSession, root, schema).where(F.col("batch") == batch_id - 1)
    added = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    both = known.select(key, F.col("total").alias("before"), none.alias("n")).unionByName(added.withColumn("before", none))
    sums = both.groupBy(key).agg(F.sum("before").alias("before"), F.sum("n").alias("n"))
    write_batch(sums.select(key, "before", (F.col("before") + F.col("n")).alias("total")), root, batch_id)
    return batch.sparkSession.read.schema(schema).parquet(f"{root}/batch={batch_id}")


def _last_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """A table that each micro-batch writes as a whole, as the last one left it."""
    tables = read_batches(spark, root, schema)
    last = tables.agg(F.max("batch")).first()[0]
    return tables.where(F.col("batch") == last).drop("batch")


# ---------------------------------------------------------------- landed text files


LINE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"


def line_stream(lines: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None):
    """Record every line of every landed file: ``file_name``, ``line_no``, ``value``.

    ``lines`` comes from ``stream_text_lines`` over a folder partitioned by
    ``file_name``. Lines are numbered per file inside each micro-batch; a file
    never spans two batches.
    """

    def numbered(batch: DataFrame) -> DataFrame:
        return number_lines(batch).select("file_name", "line_no", "value")

    return run(lines, batch_writer(out, numbered), checkpoint, trigger=trigger)


def line_stream_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, LINE_SCHEMA).drop("batch")


def word_totals(lines: DataFrame, out: str, checkpoint: str, *, text: str = "value", trigger: dict | None = None):
    """Running word totals over landed lines; each micro-batch brings the table of totals up to date."""
    occurrences = lines.select(F.explode(words(text)).alias("word"))
    return run(occurrences, lambda batch, batch_id: _counted(batch, out, batch_id, "word"), checkpoint, trigger=trigger)


def word_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return _last_table(spark, out, "word STRING, total BIGINT").withColumnRenamed("total", "n")


WORD_WINDOW_SCHEMA = "word STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, line STRING"


def word_window_counts(
    records: DataFrame,
    out: str,
    checkpoint: str,
    *,
    size: str,
    slide: str | None = None,
    clock: str = "received_at",
    delay: str | None = None,
    trigger: dict | None = None,
):
    """Word counts per window of the ``clock`` column, emitted as they change.

    Every line counts, however late its file lands. Where lines are known to
    arrive within ``delay``, giving it lets Spark drop the state of windows that
    can no longer change, and with it any line later than that.
    """
    window = F.window(clock, size, slide) if slide else F.window(clock, size)
    records = records.withWatermark(clock, delay) if delay else records
    timed = records.select(clock, F.explode(words("line")).alias("word"))
    counted = (
        timed.groupBy("word", window.alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "word",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
            F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n"), F.lit(")")).alias("line"),
        )
    )
    return run(counted, batch_writer(out), checkpoint, output_mode="update", trigger=trigger)


def word_window_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, WORD_WINDOW_SCHEMA, ["word", "window_start"]).select(
        "word", "window_start", "window_end", "n", "line"
    )


WORD_BLOCK_SCHEMA = "word STRING, window_no BIGINT, n BIGINT, line STRING"


def word_blocks(
    lines: DataFrame, out: str, checkpoint: str, *, size: int = 5, text: str = "value", trigger: dict | None = None
):
    """Emit ``(word,size)`` each time a word completes another block of ``size`` occurrences.

    The words' totals are kept in ``<out>/totals``, so a block may span micro-batches.
    """

    def emit(batch: DataFrame, batch_id: int) -> None:
        blocks = [F.floor(F.col(c) / size).cast("long").alias(c) for c in ("before", "total")]
        counts = _counted(batch, f"{out}/totals", batch_id, "word").select("word", *blocks)
        completed = running_totals_from_counts(counts, key="word", count="total", before="before")
        line = F.concat(F.lit("("), F.col("word"), F.lit(f",{size})"))
        rows = completed.select("word", F.col("total").alias("window_no"), F.lit(size).cast("long").alias("n"), line.alias("line"))
        write_batch(rows, f"{out}/blocks", batch_id)

    return run(lines.select(F.explode(words(text)).alias("word")), emit, checkpoint, trigger=trigger)


def word_blocks_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/blocks", WORD_BLOCK_SCHEMA).drop("batch")


# ---------------------------------------------------------------- topic records


def _run_on_tokens(
    records: DataFrame, on_tokens: Callable[[DataFrame, int], None], seen: str, checkpoint: str, *, topic: str, dedupe: bool, trigger: dict | None
):
    """Hand the tokens of each micro-batch's new records to ``on_tokens``.

    Replayed archive copies share (topic, partition, offset); the runs of offsets read so
    far are kept in ``seen``. A live topic delivers each offset once: pass dedupe=False
    there and keep none.
    """

    def split(rows: DataFrame, batch_id: int) -> None:
        on_tokens(rows.select(F.explode(comma_tokens(decode_utf8("value"))).alias("token")), batch_id)

    rows = records.where(F.col("topic") == topic).select(*(RECORD_ID if dedupe else []), "value")
    return run(rows, each_record_once(split, seen) if dedupe else split, checkpoint, trigger=trigger)


def token_totals(
    records: DataFrame,
    out: str,
    checkpoint: str,
    *,
    topic: str = "wordfeed",
    dedupe: bool = True,
    trigger: dict | None = None,
):
    """Streaming token frequencies; each micro-batch brings the table of totals up to date.

    Replayed copies of a record, known by ``(topic, partition, offset)``, are dropped.
    """
    count = lambda tokens, batch_id: _counted(tokens, f"{out}/totals", batch_id, "token")
    return _run_on_tokens(records, count, f"{out}/seen", checkpoint, topic=topic, dedupe=dedupe, trigger=trigger)


def token_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return _last_table(spark, f"{out}/totals", "token STRING, total BIGINT").withColumnRenamed("total", "n")


TOKEN_RUNNING_SCHEMA = "token STRING, total BIGINT, line STRING"


def token_running_totals(
    records: DataFrame,
    out: str,
    checkpoint: str,
    *,
    topic: str = "wordfeed",
    dedupe: bool = True,
    trigger: dict | None = None,
):
    """Running token counts: every token occurrence emits ``(token,total)``.

    The totals are kept in ``<out>/totals``, so a restarted job continues from the
    saved totals instead of starting again at 1.
    """

    def emit(tokens: DataFrame, batch_id: int) -> None:
        counts = _counted(tokens, f"{out}/totals", batch_id, "token")
        totals = running_totals_from_counts(counts, key="token", count="total", before="before")
        line = F.concat(F.lit("("), F.col("token"), F.lit(","), F.col("total"), F.lit(")"))
        write_batch(totals.select("token", "total", line.alias("line")), f"{out}/emitted", batch_id)

    return _run_on_tokens(records, emit, f"{out}/seen", checkpoint, topic=topic, dedupe=dedupe, trigger=trigger)


def token_running_totals_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/emitted", TOKEN_RUNNING_SCHEMA).drop("batch")


# ---------------------------------------------------------------- keyed events


RUNNING_SCHEMA = "event_id BIGINT, arrival_time TIMESTAMP, device_id STRING, total BIGINT"


def running_reduce(events: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None):
    """Per device, the running sum of readings emitted for every record with a reading."""
    sums = (
        events.where(F.col("reading").isNotNull())
        .select("event_id", "arrival_time", "device_id", "reading")
        .groupBy("device_id")
        .applyInPandasWithState(
            state.running_sum(ARRIVAL, "reading", ["event_id", "arrival_time", "device_id"]),
            RUNNING_SCHEMA,
            "total BIGINT",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return run(sums, batch_writer(out), checkpoint, trigger=trigger)


def running_reduce_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, RUNNING_SCHEMA).drop("batch")


COUNT_WINDOW_SCHEMA = "device_id STRING, window_no BIGINT, total BIGINT, first_event_id BIGINT"


def count_windows(events: DataFrame, out: str, checkpoint: str, *, size: int = 5, trigger: dict | None = None):
    """Tumbling windows of ``size`` records per device; incomplete windows wait in state."""
    windows = (
        events.select("event_id", "arrival_time", "device_id", "reading")
        .groupBy("device_id")
        .applyInPandasWithState(
            state.count_windows(ARRIVAL, "reading", "event_id", size, "device_id"),
            COUNT_WINDOW_SCHEMA,
            "count BIGINT, partial BIGINT, first_id BIGINT",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return run(windows, batch_writer(out), checkpoint, trigger=trigger)


def count_windows_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, COUNT_WINDOW_SCHEMA).drop("batch")


SLIDING_COUNT_SCHEMA = "device_id STRING, record_no BIGINT, total BIGINT, n BIGINT"


def sliding_count_windows(
    events: DataFrame, out: str, checkpoint: str, *, size: int = 5, slide: int = 2, trigger: dict | None = None
):
    """Per device, at every ``slide``-th record, the sum of readings over its last ``size`` records.

    The device's record count and last ``size - 1`` readings are keyed state,
    so windows that span micro-batches come out the same as in one batch.
    """
    windows = (
        events.select("event_id", "arrival_time", "device_id", "reading")
        .groupBy("device_id")
        .applyInPandasWithState(
            state.sliding_count_windows(ARRIVAL, "reading", size, slide, "device_id"),
            SLIDING_COUNT_SCHEMA,
            "count BIGINT, tail ARRAY<BIGINT>",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return run(windows, batch_writer(out), checkpoint, trigger=trigger)


def sliding_count_windows_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, SLIDING_COUNT_SCHEMA).drop("batch")


GLOBAL_TAIL_SCHEMA = "event_id BIGINT, arrival_time TIMESTAMP, device_id STRING, reading BIGINT"
GLOBAL_DONE_SCHEMA = "done BIGINT"
GLOBAL_WINDOW_SCHEMA = "window_no BIGINT, device_id STRING, total BIGINT"
GLOBAL_TAIL_COLUMNS = ["event_id", "arrival_time", "device_id", "reading"]


def global_count_windows(events: DataFrame, out: str, checkpoint: str, *, size: int = 5, trigger: dict | None = None):
    """Windows of ``size`` consecutive records of all devices together, on a stream.

    Each micro-batch numbers its records in arrival order (bucketed, as in
    batch) after the rows of the previous batch's incomplete last window, which
    are carried in ``<out>/tail``; ``<out>/done`` holds how many records were
    already placed in complete windows. Complete windows go to
    ``<out>/windows``. Every write replaces its batch's folder.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = batch_id - 1
        done = 0
        tail = spark.createDataFrame([], GLOBAL_TAIL_SCHEMA)
        if batch_id > 0 and path_exists(spark, f"{out}/done/batch={previous}"):
            row = spark.read.schema(GLOBAL_DONE_SCHEMA).parquet(f"{out}/done/batch={previous}").first()
            done = row["done"] if row else 0
            tail = spark.read.schema(GLOBAL_TAIL_SCHEMA).parquet(f"{out}/tail/batch={previous}")
        rows = tail.unionByName(batch.select("event_id", "arrival_time", "device_id", "reading"))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        numbered = running_aggregates(
            rows,
            keys=[],
            order=ARRIVAL,
            measures=[Running("_eddy_rn", "count")],
        ).withColumn("_eddy_rn", F.col("_eddy_rn") + F.lit(done))
        numbered = numbered.persist(StorageLevel.MEMORY_AND_DISK)
        total_rows = done + rows.count()
        complete_upto = total_rows // size * size
        windows = count_windows_ops.tumbling(
            numbered.where(F.col("_eddy_rn") <= complete_upto),
            keys=[],
            size=size,
            aggs=[
                F.min_by("device_id", "_eddy_rn").alias("device_id"),
                F.coalesce(F.sum("reading"), F.lit(0)).cast("long").alias("total"),
            ],
        )
        write_batch(windows.select("window_no", "device_id", "total"), f"{out}/windows", batch_id)
        rest = numbered.where(F.col("_eddy_rn") > complete_upto).select(*GLOBAL_TAIL_COLUMNS)
        write_batch(rest, f"{out}/tail", batch_id)
        write_batch(spark.createDataFrame([(complete_upto,)], GLOBAL_DONE_SCHEMA), f"{out}/done", batch_id)
        numbered.unpersist()
        rows.unpersist()

    return run(events, process, checkpoint, trigger=trigger)



def global_count_windows_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/windows", GLOBAL_WINDOW_SCHEMA).drop("batch")


WINDOW_COUNT_SCHEMA = "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, total BIGINT"


def _window_counts(events: DataFrame, clock: str, size: str, delay: str | None) -> DataFrame:
    # Group by the window struct itself: that keeps the link to the watermark,
    # so Spark can close windows and drop their state.
    return (
        (events.withWatermark(clock, delay) if delay else events)
        .groupBy("device_id", F.window(clock, size).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("reading"), F.lit(0)).cast("long").alias("total"))
        .select("device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "total")
    )


def arrival_window_counts(
    events: DataFrame,
    out: str,
    checkpoint: str,
    *,
    size: str = "2 seconds",
    delay: str | None = None,
    trigger: dict | None = None,
):
    """Per device and window of arrival time, rows and sum of readings, emitted on change.

    Update mode emits every window a micro-batch touched; the result table keeps
    the latest emission per window, which equals the complete count. Without a
    ``delay`` every event counts, however late; with one, older windows close.
    """
    counts = _window_counts(events, "arrival_time", size, delay)
    return run(counts, batch_writer(out), checkpoint, output_mode="update", trigger=trigger)


def window_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, WINDOW_COUNT_SCHEMA, ["device_id", "window_start"]).select(
        "device_id", "window_start", "window_end", "n", "total"
    )


def event_time_windows(
    events: DataFrame,
    out: str,
    checkpoint: str,
    *,
    size: str = "3 seconds",
    delay: str = "10 seconds",
    trigger: dict | None = None,
):
    """Native event-time windows per device, each emitted once when the watermark closes it.

    Spark advances the watermark between micro-batches and drops rows behind
    it, so the exact rows kept depend on where batches are cut; windows still
    open when input ends stay in state until later input closes them.
    """
    counts = _window_counts(events.where(F.col("event_time").isNotNull()), "event_time", size, delay)
    return run(counts, batch_writer(out), checkpoint, output_mode="append", trigger=trigger)


def event_time_windows_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out, WINDOW_COUNT_SCHEMA).drop("batch")


REPORT_PART_SCHEMA = (
    "device_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, n BIGINT, "
    "first_time TIMESTAMP, last_time TIMESTAMP"
)
SEEN_SCHEMA = "max_us BIGINT"


def _seen_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """Greatest event time (epoch us) recorded by the batches before ``batch_id``.

    Each batch records the running maximum, and batch ids are consecutive, so
    the previous batch's row is enough; all rows are read only if it is missing.
    """
    previous = f"{root}/batch={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, previous):
        row = spark.read.schema(SEEN_SCHEMA).parquet(previous).agg(F.max("max_us")).first()
    elif path_exists(spark, root):
        row = read_batches(spark, root, SEEN_SCHEMA).where(F.col("batch") < batch_id).agg(F.max("max_us")).first()
    else:
        return None
    return row[0] if row else None


def _window_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("device_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )


def event_time_report(
    events: DataFrame,
    out: str,
    checkpoint: str,
    *,
    size: str = "3 seconds",
    delay: str = "10 seconds",
    trigger: dict | None = None,
):
    """Event-time report over a stream with the exact per-record late-data rule.

    Each micro-batch sees the watermark every record would see in a one-record-
    at-a-time replay: the running maximum of event time along arrival order
    inside the batch, seeded with the greatest event time of all earlier
    batches (kept as a one-row table per batch). Late records are dropped and
    written to ``<out>/late``; kept records are summarised per device and
    window into ``<out>/windows``. Every write replaces its batch's folder, so
    a retried batch changes nothing, and the result does not depend on where
    the batches were cut.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read several times below (sizing, marking, three writes).
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        before = _seen_before(spark, f"{out}/seen", batch_id)
        # Before any record the watermark stands at the epoch less the delay.
        marked = mark_late(batch, size=size, delay=delay, seen_before_us=max(before or 0, 0))
        write_batch(
            marked.where(F.col("late")).select("event_id", "arrival_time", "device_id", "event_time", "watermark"),
            f"{out}/late",
            batch_id,
        )
        kept = marked.where(~F.col("late"))
        write_batch(_window_parts(kept), f"{out}/windows", batch_id)
        batch_max = batch.agg(F.max(F.unix_micros("event_time")).alias("m")).first()["m"]
        known = [v for v in (before, batch_max) if v is not None]
        seen_rows = [(max(known),)] if known else []
        write_batch(spark.createDataFrame(seen_rows, SEEN_SCHEMA), f"{out}/seen", batch_id)
        batch.unpersist()

    return run(events, process, checkpoint, trigger=trigger)


LATE_SCHEMA = "event_id BIGINT, arrival_time TIMESTAMP, device_id STRING, event_time TIMESTAMP, watermark TIMESTAMP"


def late_rows_result(spark: SparkSession, out: str) -> DataFrame:
    """The late records the report job dropped, with the watermark each one saw."""
    return read_batches(spark, f"{out}/late", LATE_SCHEMA).drop("batch")


def event_time_report_result(spark: SparkSession, out: str) -> DataFrame:
    """Merge the per-batch window summaries and render the report line."""
    parts = read_batches(spark, f"{out}/windows", REPORT_PART_SCHEMA)
    merged = parts.groupBy("device_id", "window_start", "window_end").agg(
        F.sum("n").cast("long").alias("n"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    line = F.concat_ws(
        ",",
        F.concat(F.lit("("), F.col("device_id"), F.lit(")")),
        F.col("n").cast("string"),
        format_utc("first_time"),
        format_utc("last_time"),
        format_utc("window_start"),
        format_utc("window_end"),
    )
    return merged.withColumn("line", line)


def line_arrival_report(
    lines: DataFrame, out: str, checkpoint: str, *, text: str = "value", time: str | None = None,
    size: str = "3 seconds", trigger: dict | None = None,
):
    """Count landed lines per text and time window, by the wall clock or by a ``time`` column.

    Without a time column a line's time is the clock at the start of the micro-batch that reads
    it. Spark keeps that time in the checkpoint, so a batch that is tried again stamps its
    lines as before. The stamps never fall behind a watermark, and no line is dropped as late.
    Each micro-batch writes what it adds to its windows; :func:`event_time_report_result`
    merges them into one report line per text and window, those still open included.
    """
    at = F.col(time) if time else F.current_timestamp()
    stamped = lines.select(F.col(text).alias("device_id"), at.alias("event_time"))

    def windows(batch: DataFrame) -> DataFrame:
        return _window_parts(with_window(batch, "event_time", size))

    return run(stamped, batch_writer(f"{out}/windows", windows), checkpoint, trigger=trigger)


STATUS_SCHEMA = "device_id STRING, newest STRUCT<event_time: TIMESTAMP, event_id: BIGINT, reading: BIGINT>, last_arrival TIMESTAMP"


def device_status(events: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None):
    """Keep a table of devices: the newest reading by event time, and the last arrival of anything.

    Each micro-batch is reduced to a row per device and merged into the table as the batch
    before left it, so the table grows with the devices and not with their events. Both orders
    are plain maxima: late events, copies and the cuts between batches change nothing.
    """

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("device_id").agg(F.max("newest").alias("newest"), F.max("last_arrival").alias("last_arrival"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = F.col("event_time").isNotNull() & F.col("reading").isNotNull()
        newest = F.when(known, F.struct("event_time", "event_id", "reading"))
        seen = batch.select("device_id", newest.alias("newest"), F.col("arrival_time").alias("last_arrival"))
        before = read_batches(batch.sparkSession, out, STATUS_SCHEMA).where(F.col("batch") == batch_id - 1)
        write_batch(merged(before.drop("batch").unionByName(merged(seen))), out, batch_id)

    return run(events, upsert, checkpoint, trigger=trigger)


def device_status_result(spark: SparkSession, out: str) -> DataFrame:
    """The table of devices as the last micro-batch left it."""
    return _last_table(spark, out, STATUS_SCHEMA).select("device_id", "newest.*", "last_arrival")


# ---------------------------------------------------------------- keyed tables


CHANGE_SCHEMA = (
    "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT, "
    "put_time TIMESTAMP, put_id BIGINT"
)
QUARANTINE_SCHEMA = "put_id BIGINT, line STRING, put_time TIMESTAMP, reason STRING"


def puts_to_cells(puts: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None):
    """Upsert streamed put lines into ``cf_info:name``; bad lines go to a quarantine table.

    Each micro-batch writes ``<out>/quarantine/batch=<id>`` and the batch's
    last put per row as new cell versions to ``<out>/changes/batch=<id>``.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = K.parse_puts(batch).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(
            parsed.where(~F.col("ok")).select("put_id", "line", "put_time", "reason"), f"{out}/quarantine", batch_id
        )
        last = (
            parsed.where(F.col("ok"))
            .groupBy("row_key")
            .agg(F.max_by(F.struct("value", "put_time", "put_id"), F.struct("put_time", "put_id")).alias("p"))
        )
        changes = last.select(
            "row_key",
            F.lit("cf_info").alias("family"),
            F.lit("name").alias("qualifier"),
            F.col("p.value").alias("value"),
            epoch_ms("p.put_time").alias("version"),
            F.col("p.put_time").alias("put_time"),
            F.col("p.put_id").alias("put_id"),
        )
        write_batch(changes, f"{out}/changes", batch_id)
        parsed.unpersist()

    return run(puts, upsert, checkpoint, trigger=trigger)


def puts_to_cells_result(spark: SparkSession, cells: DataFrame, out: str) -> DataFrame:
    """Current cells: base cells plus all streamed changes, newest version winning."""
    base = cells.select(
        *K.CELL_COLUMNS,
        F.lit(0).alias("rank"),
        F.lit(None).cast("timestamp").alias("put_time"),
        F.lit(None).cast("long").alias("put_id"),
    )
    changes = read_batches(spark, f"{out}/changes", CHANGE_SCHEMA).select(
        *K.CELL_COLUMNS, F.lit(1).alias("rank"), "put_time", "put_id"
    )
    order = F.struct("version", "rank", "put_time", "put_id")
    return (
        base.unionByName(changes)
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max_by(F.struct("value", "version"), order).alias("c"))
        .select("row_key", "family", "qualifier", "c.value", "c.version")
    )


def quarantine_result(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop("batch")


HASH_UPDATE_SCHEMA = "field STRING, value STRING, file_name STRING, line_no BIGINT"


def file_to_hash(lines: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None):
    """Load streamed import files into a hash: each batch keeps its last good line per field.

    ``lines`` comes from ``stream_text_lines`` over a folder partitioned by
    ``file_name``; line order within a file is restored per micro-batch.
    """

    def updates(batch: DataFrame) -> DataFrame:
        numbered = number_lines(batch)
        parsed = K.parse_pairs(numbered, drop_line_break_cr("value")).where(F.col("ok"))
        last = K.last_value_per_field(parsed, ["file_name", "line_no"], extra=["file_name", "line_no"])
        return last.select(F.col("field_key").alias("field"), F.col("field_value").alias("value"), "file_name", "line_no")

    return run(lines, batch_writer(out, updates), checkpoint, trigger=trigger)


def file_to_hash_result(spark: SparkSession, entries: DataFrame, out: str, hash_name: str) -> DataFrame:
    """Hash entries after applying all streamed updates, last line per field winning."""
    rows = read_batches(spark, out, HASH_UPDATE_SCHEMA)
    last = rows.groupBy("field").agg(F.max_by("value", F.struct("file_name", "line_no")).alias("value"))
    return K.upsert_hash(entries, last, hash_name)
