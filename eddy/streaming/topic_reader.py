"""Reading topics as a stream: every record once, from a chosen position, across restarts.

A feed may deliver a record again, long after the first time. Instead of every record
id, the reader keeps the runs of offsets it has read (see ``eddy.operators.offsets``), so
what it remembers grows with the gaps in a topic and not with its records. Each micro-batch
writes the runs as they stand after it; a batch that is tried again starts from those of
the batch before and writes the same rows to the same place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.offsets import PARTITION, unseen, with_runs
from eddy.operators.topics import RECORD_COLUMNS, distinct_records
from eddy.sinks.tables import path_exists, read_batches, write_batch
from eddy.streaming.runner import LIVE_TRIGGER, run

RUNS = "topic STRING, partition INT, block BIGINT, first_offset BIGINT, last_offset BIGINT"
RECORD = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
#: Offsets of one partition that go to one file of an hour.
OFFSETS_PER_FILE = 1_000_000


def each_record_once(
    write: Callable[[DataFrame, int], None], seen: str, parse: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``write`` the records no earlier batch had.

    ``seen`` is the folder for the runs of offsets read so far. ``write`` must replace
    what an earlier attempt at the same batch has written. With ``parse``, which adds columns
    to the records, they are kept until the batch is done: the stream is read and parsed
    once, however often ``write`` uses them.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        before = read_batches(batch.sparkSession, seen, RUNS).where(F.col("batch") == batch_id - 1).drop("batch")
        fresh = unseen(batch, before)
        records = distinct_records(fresh, fresh.columns).select(fresh.columns)
        if parse:
            fresh = records = parse(records).persist(StorageLevel.MEMORY_AND_DISK)
        write(records, batch_id)
        write_batch(with_runs(before, fresh), seen, batch_id)
        if parse:
            records.unpersist()

    return on_batch


def kept_positions(positions: DataFrame, path: str) -> DataFrame:
    """Start positions as they were when first asked for; a restart does not choose anew."""
    if not path_exists(positions.sparkSession, f"{path}/_SUCCESS"):
        positions.write.mode("overwrite").parquet(path)
    return positions.sparkSession.read.schema(positions.schema).parquet(path)


def read_topics(
    records: DataFrame, topics: Iterable[str], positions: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None
):
    """Read the named topics from a stream of records, each partition from its start offset on.

    ``positions`` has ``topic, partition, start_offset``; it counts at the first start only,
    later ones go on from the checkpoint. A partition that appears later is read from offset
    0. The trigger is by default a micro-batch, and with it a checkpoint, every 5 seconds.
    """
    start = kept_positions(positions, f"{out}/positions")
    wanted = records.where(F.col("topic").isin(list(topics))).join(start, PARTITION, "left")
    wanted = wanted.withColumn("start_offset", F.coalesce("start_offset", F.lit(0).cast("long"))).where("offset >= start_offset")
    write = lambda rows, batch_id: write_batch(rows.select(*RECORD_COLUMNS, "start_offset"), f"{out}/records", batch_id)
    return run(wanted, each_record_once(write, f"{out}/seen"), checkpoint, trigger=trigger or LIVE_TRIGGER)


def records_read(spark: SparkSession, out: str) -> DataFrame:
    """All records that ``read_topics`` has written, with the start offset of their partition."""
    return read_batches(spark, f"{out}/records", f"{RECORD}, start_offset BIGINT").drop("batch")


def write_hourly_files(records: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None):
    """Write each record to the folder of its topic and of the UTC hour of its timestamp.

    The folders are ``feed=<topic>/hour=<yyyy-MM-dd-HH>``. Within them each micro-batch has a
    folder of its own, which a repeated attempt replaces, so files are complete and final.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        placed = rows.select(*RECORD_COLUMNS, F.col("topic").alias("feed"), F.date_format("timestamp", "yyyy-MM-dd-HH").alias("hour"), F.lit(batch_id).alias("batch"))
        spread = placed.repartition("feed", "hour", "partition", F.expr(f"offset div {OFFSETS_PER_FILE}"))
        spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "hour", "batch").parquet(f"{out}/files")

    return run(records, each_record_once(write, f"{out}/seen"), checkpoint, trigger=trigger or LIVE_TRIGGER)


def read_hourly_files(spark: SparkSession, out: str) -> DataFrame:
    """The records in the hourly folders, with their ``feed`` and ``hour``."""
    schema = f"{RECORD}, feed STRING, hour STRING, batch BIGINT"
    if not path_exists(spark, f"{out}/files"):
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).parquet(f"{out}/files").drop("batch")


def hourly_file_report(spark: SparkSession, out: str) -> DataFrame:
    """What every hourly folder holds: records, partitions, bytes of values, first and last time."""
    hours = read_hourly_files(spark, out).groupBy("topic", F.to_timestamp("hour", "yyyy-MM-dd-HH").alias("hour_start"))
    return hours.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("partition").alias("partitions"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
