"""Loading the input tables of a folder by name.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy:
Catalyst prunes the columns a query does not use and pushes filters into the
scan, so loaders never select columns themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.session import configure

TOPIC_RECORDS = "topic_records"
TOPIC_OFFSETS = "topic_offsets"
KEYED_EVENTS = "keyed_events"
TEXT_LINES = "text_lines"
CELLS = "cells"
CELL_PUTS = "cell_puts"
HASH_LINES = "hash_lines"
HASH_ENTRIES = "hash_entries"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with the session pinned to UTC."""
    configure(spark)
    return spark.read.parquet(table_path(base_dir, name))
