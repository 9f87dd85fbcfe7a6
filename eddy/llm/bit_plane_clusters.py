"""Centroid clustering of 64-component vectors by counting bits.

A vector of small integers is stored as its bit planes: one 64-bit number per binary
digit, holding that digit of all 64 components. The inner product of two vectors is then
a sum over pairs of planes: the number of bits set in both, times the weights of the two
digits. All products and distances are exact integers, in an eighth of the space of the
vectors.

Centroids are few, so they travel with the tasks. Each round sums up the vectors of each
cluster within the tasks first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.bit_slices import quantised
from eddy.llm.components import stored

COMPONENTS = 64
CLUSTERS = 16
ROUNDS = 3
#: Binary digits, with the sign, up to which sums of 64 products fit a 64-bit number.
MOST_DIGITS = 28


# --- bit planes ------------------------------------------------------------


def to_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes ``[vector, digit]`` of integers ``[vector, component]``, in two's complement."""
    digits = 1 + int(np.where(values < 0, ~values, values).max(initial=0)).bit_length()
    if digits > MOST_DIGITS:
        raise ValueError(f"components need {digits} binary digits; at most {MOST_DIGITS} are possible")
    bits = (values[:, None, :] >> np.arange(digits)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def digit_weights(digits: int) -> np.ndarray:
    """What each digit counts in two's complement: the last one is negative."""
    weights = 1 << np.arange(digits, dtype=np.int64)
    weights[-1] *= -1
    return weights


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers ``[vector, component]`` of bit planes."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return np.einsum("vdc,d->vc", bits, digit_weights(planes.shape[1]))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, both given as bit planes."""

    def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.int64)
        for i, left in enumerate(digit_weights(a.shape[-1])):
            for j, right in enumerate(digit_weights(b.shape[-1])):
                total += np.bitwise_count(a[..., i] & b[..., j]) * (left * right)
        return total

    return products(vectors, vectors)[:, None] - 2 * products(vectors[:, None], centroids[None]) + products(centroids, centroids)


# --- Spark jobs ------------------------------------------------------------


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            planes = to_planes(np.asarray(batch.column("vector").flatten(), np.int64).reshape(-1, COMPONENTS))
            offsets = pa.array(np.arange(len(planes) + 1) * planes.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(planes.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), lists], ["vec_id", "planes"])


def pack(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and bit planes of ``vectors`` (``vec_id``, ``vector`` of integers), written to the work folder.

    Vectors that are null, hold a null, or have not exactly 64 components take no part.
    """
    whole = F.expr(f"size(vector) = {COMPONENTS} and not exists(vector, x -> x is null)")
    rows = vectors.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    return stored(rows.mapInArrow(_pack, "vec_id long, planes array<long>"), "bit-planes")


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a batch with their planes, nearest centroid and distance, for each number of digits."""
    lists = batch.column("planes")
    digits = np.asarray(lists.value_lengths(), np.int64)
    for width in np.unique(digits):
        rows = np.flatnonzero(digits == width)
        planes = np.asarray(lists.take(pa.array(rows)).flatten(), np.int64).view(np.uint64).reshape(-1, width)
        distances = squared_distances(planes, centroids)
        nearest = distances.argmin(axis=1)  # the first of equals
        yield rows, planes, nearest, distances[np.arange(len(rows)), nearest]


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and cluster, the number of vectors (as component -1) and the sum of each component."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for batch in batches:
            for _, planes, nearest, _ in _nearest(batch, centroids):
                np.add.at(sums[:, 0], nearest, 1)
                np.add.at(sums[:, 1:], nearest, from_planes(planes))
        cluster, component = np.nonzero(sums)
        columns = [pa.array(cluster), pa.array(component - 1), pa.array(sums[cluster, component])]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "component", "total"])

    return summed


def refine(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assign all vectors and move each centroid to their mean, rounded down; one without vectors stays."""
    sums = packed.mapInArrow(_sums(to_planes(centroids)), "cluster long, component long, total long")
    totals = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
    for row in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():  # 65 per centroid at most
        totals[row["cluster"], row["component"] + 1] = row["total"]
    counts = totals[:, :1]
    return np.where(counts > 0, totals[:, 1:] // np.maximum(counts, 1), centroids)


def assign(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, the number of the nearest centroid (the smaller one of equals) and the squared distance to it."""
    planes = to_planes(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, nearest, distance in _nearest(batch, planes):
                ids = batch.column("vec_id").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return packed.mapInArrow(assigned, "vec_id long, cluster int, distance long")


def cluster(vectors: DataFrame, first: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``vectors`` (``vec_id``, ``vector``) from the centroids ``first``: the assignment and the last centroids."""
    packed = pack(vectors)
    for _ in range(rounds):
        first = refine(packed, first)
    return assign(packed, first), first


def drawn_centroids(vectors: DataFrame, count: int = CLUSTERS) -> np.ndarray:
    """``count`` vectors drawn by the SHA-256 of ``1:<vec_id>``, in that order; fewer if there are not as many."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.orderBy(drawn, "vector").limit(count).select("vector").collect()
    return np.array([row["vector"] for row in rows], np.int64).reshape(-1, COMPONENTS)


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster the embeddings around 16 centroids; with each vector, how tight its cluster and all clusters are."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").where(F.size("embedding") == COMPONENTS)
    rows = rows.select("vec_id", quantised("embedding").alias("vector")).where("vector is not null")
    first = drawn_centroids(rows)
    if not len(first):
        none = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], none)
    assigned, centroids = cluster(rows, first)
    assigned = stored(assigned, "clusters")
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
