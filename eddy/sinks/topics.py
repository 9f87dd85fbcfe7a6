"""Topic sinks: value-only records, to a live topic or to a Parquet topic archive.

Records are shaped as Spark's Kafka sink expects them: ``topic``, ``key`` and
``value`` (binary). A live topic needs Spark's Kafka connector on the class
path; an archive is a Parquet folder of the same columns, appended to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_record(df: DataFrame, topic: str, value: Column | str, key: Column | str | None = None) -> DataFrame:
    """Shape rows as ``topic, key, value`` records; strings are encoded as UTF-8."""
    v = F.col(value) if isinstance(value, str) else value
    if dict(df.select(v.alias("v")).dtypes)["v"] == "string":
        v = F.encode(v, "UTF-8")
    if key is None:
        k = F.lit(None).cast("binary")
    else:
        k = F.col(key) if isinstance(key, str) else key
        k = F.encode(k, "UTF-8") if dict(df.select(k.alias("k")).dtypes)["k"] == "string" else k
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), v.cast("binary").alias("value"))


def publish_values(records: DataFrame, archive: str) -> DataFrame:
    """Append records to a Parquet topic archive and return the archive read back."""
    records.write.mode("append").parquet(archive)
    return records.sparkSession.read.parquet(archive)


def publish_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records to a live Kafka cluster (needs the Kafka connector package)."""
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
