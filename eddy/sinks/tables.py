"""Parquet table sinks: audit tables, side outputs and idempotent batch writes.

Writing an intermediate result to a table in the shared folder and reading it
back both keeps the written rows and cuts the lineage, so a lost executor
recomputes from the table rather than from the raw input.

Streaming jobs write each micro-batch to ``<root>/batch=<id>``. A retried
batch overwrites its own folder, so replays never duplicate rows. An upsert
table is then the latest emission per key across batch folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import new_work_path


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and continue from it.

    Used between passes that would otherwise recompute their whole input.
    """
    return write_table(df, new_work_path(df.sparkSession, purpose))


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to ``root/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch`` id (empty if none)."""
    full = f"{schema}, batch BIGINT"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def latest_per_key(spark: SparkSession, root: str, schema: str, keys: list[str]) -> DataFrame:
    """Upsert view of batch folders: per key, the row of the latest batch."""
    rows = read_batches(spark, root, schema)
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = F.max_by(F.struct(*values), "batch")
    return rows.groupBy(*keys).agg(latest.alias("_eddy_latest")).select(*keys, "_eddy_latest.*")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system.

    Asks the Hadoop file system directly when the JVM is at hand; a remote
    (Spark Connect) session instead lists the path through a file scan.
    """
    try:
        context = spark.sparkContext
        jvm = context._jvm
    except Exception:
        context = jvm = None
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).exists(hadoop_path)
    try:
        spark.read.format("binaryFile").load(path).limit(0).collect()
        return True
    except Exception:
        return False
