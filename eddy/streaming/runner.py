"""Running Structured Streaming queries with checkpoints and idempotent batch sinks.

Every job writes through ``foreachBatch``: each micro-batch is written to its
own folder ``<out>/batch=<id>`` with overwrite, so a batch retried after a
failure replaces its earlier attempt instead of adding to it. Offsets and
operator state live in the checkpoint folder; restarting a job with the same
checkpoint resumes after the last committed batch.

Triggers: jobs default to ``availableNow``, which processes what has landed so
far and stops when caught up; ``LIVE_TRIGGER`` keeps a job running with a
micro-batch, and so a checkpoint, every 5 seconds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eddy.sinks.tables import write_batch

# Micro-batch (and so checkpoint) cadence of live jobs.
LIVE_TRIGGER = {"processingTime": "5 seconds"}
# Process everything available now, in as many micro-batches as the source limits allow, then stop.
CATCH_UP_TRIGGER = {"availableNow": True}


def batch_writer(out: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) batch to ``out/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch) if transform else batch, out, batch_id)

    return write


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a checkpoint and a ``foreachBatch`` sink."""
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or LIVE_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    trigger: dict | None = None,
    timeout_s: float | None = None,
) -> StreamingQuery:
    """Start a query, let it read everything that is there, and stop it.

    The default trigger ends by itself once caught up. One that would go on for ever is
    stopped when its source has nothing left; to keep it running, use ``start``.
    """
    query = start(stream, on_batch, checkpoint, output_mode=output_mode, trigger=trigger or CATCH_UP_TRIGGER)
    if timeout_s is None and trigger and "processingTime" in trigger:
        query.processAllAvailable()
        query.stop()
    elif timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
    if query.exception():
        raise query.exception()
    return query
