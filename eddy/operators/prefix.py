"""Running aggregates along an order, split into buckets so no task holds a whole key.

A running sum, count or maximum "in arrival order" is a window frame
``UNBOUNDED PRECEDING .. CURRENT ROW``. Written directly, Spark sends every row
of a key (or, with no key, every row of the table) to one task and sorts it
there. A hot device or a global watermark would then run on one core.

This operator splits the order into buckets of a coarse, monotone bucket value
(for example the arrival second) and combines two cheap parts:

1. *within*: the running aggregate inside each ``(keys, bucket)`` group, a
   window partitioned by keys and bucket, so a hot key spreads over buckets;
2. *before*: the aggregate of all earlier buckets of the key. Each bucket is
   reduced to one row (a partial aggregate before the shuffle), and the running
   aggregate over that small table is joined back on ``(keys, bucket)``.

The join and the inner window share one hash partitioning, so the large input
is shuffled once. The bucket table has one row per non-empty (key, bucket) and
is broadcast only when adaptive execution measures it as small.

Unless the caller has such a bucket value, the rows are first put in order by keys
and order and cut into parts of similar size (:func:`in_ordered_parts`), and the
number of the part is the bucket, so the window over one bucket stays bounded
whatever the rows look like.

Only associative aggregates with an identity are supported: sum, count, max,
min. The bucket value must never decrease along the order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.sinks.tables import materialize

PART = "_eddy_part"
#: Rows that one task sorts anyway; so many need no cutting.
ROWS_PER_PART = 1_000_000
_BUCKET = "_eddy_bucket"
_KEY = "_eddy_key"

_PART_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_MERGE_AGG = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``value``.

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``. ``count`` with no value
    counts rows.
    """

    name: str
    kind: str
    value: Column | str | None = None

    def input_col(self) -> Column:
        if self.value is None:
            return F.lit(1)
        return F.col(self.value) if isinstance(self.value, str) else self.value


def running_aggregates(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[Column | str],
    measures: list[Running],
    bucket: Column | None = None,
    inclusive: bool = True,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add one column per measure: its running value along ``order`` per key.

    Without a ``bucket`` the rows are cut into ordered parts; they are then written
    once, so leave out columns that nobody needs.

    ``inclusive`` counts the current row; otherwise only rows before it, and a
    key's first row gets null (0 for ``count``).
    """
    for m in measures:
        if m.kind not in _PART_AGG:
            raise ValueError(f"unsupported running aggregate {m.kind!r}")

    cut = bucket is None
    if cut:
        df, bucket = in_ordered_parts(df, [*keys, *order], rows_per_part=rows_per_part), F.col(PART)

    # Keys and bucket each travel as a struct, which is never null: null keys
    # match each other, the join adds no filter of its own, and the window and
    # the join share one hash partitioning. Null buckets sort first.
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    staged = df.withColumn(_KEY, key).withColumn(_BUCKET, F.struct(bucket.alias("b")))
    parts = [_KEY, _BUCKET]
    ordered = Window.partitionBy(*parts).orderBy(*order)
    upto_row = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = ordered.rowsBetween(Window.unboundedPreceding, -1)
    for m in measures:
        agg = _PART_AGG[m.kind](m.input_col())
        staged = staged.withColumn(f"_eddy_inc_{m.name}", agg.over(upto_row))
        if not inclusive:
            staged = staged.withColumn(f"_eddy_exc_{m.name}", agg.over(before_row))

    # Bucket totals come straight from the input: a map-side partial aggregate
    # leaves one row per key and bucket per task before its (small) shuffle.
    totals = (
        df.withColumn(_KEY, key)
        .withColumn(_BUCKET, F.struct(bucket.alias("b")))
        .groupBy(*parts)
        .agg(*[_PART_AGG[m.kind](m.input_col()).alias(f"_eddy_t_{m.name}") for m in measures])
    )
    before_w = Window.partitionBy(_KEY).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        *parts,
        *[_MERGE_AGG[m.kind](f"_eddy_t_{m.name}").over(before_w).alias(f"_eddy_b_{m.name}") for m in measures],
    )
    joined = staged.join(before, on=parts, how="left")
    for m in measures:
        prior = F.col(f"_eddy_b_{m.name}")
        inner = F.col(f"_eddy_inc_{m.name}") if inclusive else F.col(f"_eddy_exc_{m.name}")
        if m.kind in ("sum", "count"):
            merged = F.when(prior.isNull() & inner.isNull(), F.lit(None)).otherwise(
                F.coalesce(prior, F.lit(0)) + F.coalesce(inner, F.lit(0))
            )
            if m.kind == "count":
                merged = F.coalesce(merged, F.lit(0)).cast("long")
        elif m.kind == "max":
            merged = F.greatest(prior, inner)
        else:
            merged = F.least(prior, inner)
        joined = joined.withColumn(m.name, merged)
    helpers = [_KEY, _BUCKET] + [f"_eddy_{part}_{m.name}" for m in measures for part in ("inc", "exc", "b")]
    return joined.drop(*helpers, *([PART] if cut else []))


def row_numbers(
    df: DataFrame,
    *,
    keys: list[str],
    order: list[Column | str],
    bucket: Column | None = None,
    name: str = "rn",
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Number rows 1, 2, ... along ``order`` within each key (bucketed, as above)."""
    return running_aggregates(
        df, keys=keys, order=order, bucket=bucket, measures=[Running(name, "count")], rows_per_part=rows_per_part
    )


def bucket_of(ts: str, width_us: int) -> Column:
    """Epoch-aligned bucket number of ``ts`` for buckets ``width_us`` wide."""
    micros = F.unix_micros(F.col(ts))
    return ((micros - F.pmod(micros, F.lit(width_us))) / F.lit(width_us)).cast("long")


def in_ordered_parts(df: DataFrame, order: list[Column | str], *, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``df`` with its rows cut into parts of similar size along ``order``; ``PART`` holds the part's number.

    Spark's range partitioning draws the borders from a sample of the rows, so bursts, hot
    keys and many rows at one instant are spread as long as ``order`` tells the rows apart.
    The result is written once: sampling again could draw other borders. There are as many
    parts as the session has shuffle partitions, or fewer if they would hold less than
    ``rows_per_part`` rows; up to that number the rows are one part as they are.
    """
    parts = min(-(-df.count() // rows_per_part), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if parts <= 1:
        return df.withColumn(PART, F.lit(0))
    return materialize(df.repartitionByRange(parts, *order).withColumn(PART, F.spark_partition_id()), "ordered-parts")
