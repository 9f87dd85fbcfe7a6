"""Writing rows through a caller's client, one connection per partition.

For stores without a Spark connector: the caller supplies a function that
opens a client with ``write(rows)`` and ``close()``. Each partition opens one
client, sends its rows in batches and closes it, also on failure. Reduce rows
to one per key before writing (for example with ``eddy.operators.keyed_tables``)
so that a store receives each key once per job or micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame


class Client(Protocol):
    def write(self, rows: list[dict]) -> None: ...

    def close(self) -> None: ...


def write_with_client(df: DataFrame, open_client: Callable[[], Client], *, batch_size: int = 500) -> None:
    """Send every row of ``df`` to a client opened once per partition, in batches."""

    def per_partition(rows) -> None:
        client = open_client()
        try:
            batch = []
            for row in rows:
                batch.append(row.asDict())
                if len(batch) >= batch_size:
                    client.write(batch)
                    batch = []
            if batch:
                client.write(batch)
        finally:
            client.close()

    df.foreachPartition(per_partition)


def client_batch_writer(open_client: Callable[[], Client], *, batch_size: int = 500):
    """A ``foreachBatch`` function that writes each micro-batch through the client."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_with_client(batch, open_client, batch_size=batch_size)

    return write
