"""Unbroken runs of record offsets.

The offsets of a topic partition number more than one task should sort. So they are cut
into blocks of ``BLOCK`` offsets. Runs are found within each block; only those that touch
a block's border can go on in the next one, and these, two per block at most, are then
stitched together along the partition.

A run is ``first_offset`` to ``last_offset`` of one ``topic`` and ``partition``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 16
PARTITION = ["topic", "partition"]


def block_of(offset: str = "offset", size: int = BLOCK) -> Column:
    """The number of the block that an offset lies in."""
    return F.expr(f"{offset} div {size}")


def joined_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Join runs that follow each other without a gap, among runs equal in ``within``.

    Rows and ``previous``, the offset present before a run, are carried along if there.
    """
    along = Window.partitionBy(*within).orderBy("first_offset")
    follows = F.lag("last_offset").over(along) == F.col("first_offset") - 1
    numbered = runs.withColumn("_eddy_new", F.when(follows, 0).otherwise(1)).withColumn("_eddy_run", F.sum("_eddy_new").over(along))
    carried = {"archive_rows": F.sum("archive_rows"), "previous": F.min_by("previous", "first_offset")}
    return (
        numbered.groupBy(*within, "_eddy_run")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            *(total.alias(name) for name, total in carried.items() if name in runs.columns),
        )
        .drop("_eddy_run")
    )


def block_runs(records: DataFrame, size: int = BLOCK) -> DataFrame:
    """The runs within each block, with ``archive_rows`` (copies counted) and the offset present before.

    One shuffle by block, of the record ids alone, serves counting and ordering.
    """
    within = [*PARTITION, "block"]
    placed = records.select(*PARTITION, "offset", block_of(size=size).alias("block")).repartition(*within)
    offsets = placed.groupBy(*within, "offset").agg(F.count(F.lit(1)).alias("archive_rows"))
    before = F.lag("offset").over(Window.partitionBy(*within).orderBy("offset"))
    single = offsets.select(*within, F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"), "archive_rows", before.alias("previous"))
    return joined_runs(single, within)


def offset_runs(records: DataFrame, size: int = BLOCK) -> DataFrame:
    """Every unbroken run of offsets, with its archive rows and how many offsets are missing before it."""
    runs = block_runs(records, size)
    # The first run of a block comes after the last offset of an earlier block that has any.
    ends = runs.groupBy(*PARTITION, "block").agg(F.max("last_offset").alias("end"))
    ends = ends.select(*PARTITION, "block", F.lag("end").over(Window.partitionBy(*PARTITION).orderBy("block")).alias("earlier"))
    runs = runs.join(ends, [*PARTITION, "block"]).withColumn("previous", F.coalesce("previous", "earlier"))
    at_border = (F.col("first_offset") % size == 0) | (F.col("last_offset") % size == size - 1)
    columns = [*PARTITION, "first_offset", "last_offset", "archive_rows", "previous"]
    stitched = joined_runs(runs.where(at_border).select(columns), PARTITION).select(columns)
    missing = F.coalesce(F.col("first_offset") - F.col("previous") - 1, F.lit(0))
    return runs.where(~at_border).select(columns).union(stitched).select(*columns[:-1], missing.alias("missing_before"))


def unseen(records: DataFrame, seen: DataFrame, size: int = BLOCK) -> DataFrame:
    """Records whose offset lies in none of the ``seen`` runs, which are cut at block borders."""
    runs = seen.select(*PARTITION, F.col("block").alias("_eddy_block"), "first_offset", "last_offset").alias("seen")
    own = records.withColumn("_eddy_block", block_of(size=size)).alias("own")
    same = [F.col(f"own.{name}") == F.col(f"seen.{name}") for name in (*PARTITION, "_eddy_block")]
    inside = F.col("own.offset").between(F.col("seen.first_offset"), F.col("seen.last_offset"))
    return own.join(runs, [*same, inside], "left_anti").drop("_eddy_block")


def with_runs(seen: DataFrame, records: DataFrame, size: int = BLOCK) -> DataFrame:
    """The ``seen`` runs and those of ``records``, which lie outside them, joined within each block."""
    columns = [*PARTITION, "block", "first_offset", "last_offset"]
    return joined_runs(seen.select(columns).union(block_runs(records, size).select(columns)), columns[:3]).select(columns)
