"""Long-form keyed tables (wide-column cells, hash entries) as Parquet folders.

Opening a table that does not exist yet creates it empty, so a first scan reads
no rows instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators.keyed_tables import CELL_SCHEMA
from eddy.sinks.tables import path_exists

HASH_SCHEMA = "hash STRING, field STRING, value STRING, updated_ms BIGINT"


def open_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, creating it empty with ``schema`` if missing."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)


def open_cell_table(spark: SparkSession, path: str) -> DataFrame:
    """The wide-column cell table at ``path`` (one row per cell version)."""
    return open_table(spark, path, CELL_SCHEMA)


def open_hash_table(spark: SparkSession, path: str) -> DataFrame:
    """The hash table at ``path`` (one row per hash and field)."""
    return open_table(spark, path, HASH_SCHEMA)
