"""Loading topic records into a wide-column table, with a quarantine for those that do not fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.time import epoch_ms
from eddy.operators.keyed_tables import CELL_COLUMNS, CELL_SCHEMA
from eddy.operators.topics import RECORD_COLUMNS, json_object_k, json_object_string
from eddy.sinks.tables import read_batches, write_batch
from eddy.streaming.runner import LIVE_TRIGGER, run
from eddy.streaming.topic_reader import RECORD, each_record_once

FAMILY = "cf_info"
CELL = ["row_key", "family", "qualifier"]
#: What decides between two writes to a cell, greatest last.
ORDER = ["version", "partition", "offset"]


def parse_metrics(records: DataFrame) -> DataFrame:
    """Add the row key and members of each record, and the ``reason`` why a bad one cannot be loaded.

    A good record has a non-empty key of valid UTF-8 and a JSON object with one 64-bit integer
    ``k``. Its ``src`` is null unless it is a single string.
    """
    key = F.col("key").cast("string")
    key = F.when(F.is_valid_utf8(key) & (key != ""), key)
    parsed = records.withColumns({"row_key": key, "k": json_object_k("value", 64), "src": json_object_string("value", "src")})
    return parsed.withColumn("reason", F.when(F.col("row_key").isNull(), "bad_key").when(F.col("k").isNull(), "bad_value"))


def _newest(writes: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("value", *ORDER), F.struct(*ORDER)).alias("newest")
    return writes.groupBy(*CELL).agg(newest).select(*CELL, "newest.*")


def metrics_to_cells(records: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None):
    """Write ``k`` and ``src`` of each good record to the row named by its key, bad records to a quarantine.

    Each record counts once, however often the stream delivers it. A micro-batch replaces its
    own folders under ``<out>/cells`` and ``<out>/quarantine`` when it is tried again, and holds
    one write per cell, so a key with very many records stays small.
    """

    def write(parsed: DataFrame, batch_id: int) -> None:
        write_batch(parsed.where("reason is not null").select(*RECORD_COLUMNS, "reason"), f"{out}/quarantine", batch_id)
        members = F.create_map(F.lit("k"), F.col("k").cast("string"), F.lit("src"), F.col("src"))
        writes = parsed.where("reason is null").select(
            "row_key", F.lit(FAMILY).alias("family"), F.explode(members).alias("qualifier", "value"),
            epoch_ms("timestamp").alias("version"), "partition", "offset",
        )
        write_batch(_newest(writes.where("value is not null")), f"{out}/cells", batch_id)

    return run(records, each_record_once(write, f"{out}/seen", parse_metrics), checkpoint, trigger=trigger or LIVE_TRIGGER)


def loaded_cells(spark: SparkSession, out: str) -> DataFrame:
    """Each cell written so far, with its newest value and that value's version."""
    writes = read_batches(spark, f"{out}/cells", f"{CELL_SCHEMA}, partition INT, offset BIGINT")
    return _newest(writes).select(*CELL_COLUMNS)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The records that could not be loaded, each once, with the reason."""
    return read_batches(spark, f"{out}/quarantine", f"{RECORD}, reason STRING").drop("batch")
