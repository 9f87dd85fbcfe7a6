"""Exact top-k inner products on a bit-sliced index.

Vectors become small integers, and an index block stores, for each component, one
bitmap per binary digit over the block's rows. A query adds up the bitmaps of its
components with full adders, which gives the scores of all rows at once, again as
one bitmap per digit. Reading these from the most significant digit down leaves
the k best rows; rows that tie at the boundary go by smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 64
TOP = 20
QUERY_STEP = 20
ROWS_PER_BLOCK = 1 << 16
#: Queries that share one copy of an index block. The block is the larger part by far: megabytes against kilobytes.
QUERIES_PER_BLOCK = 512


# --- bitmaps ---------------------------------------------------------------


def to_slices(values: np.ndarray, digits: int) -> np.ndarray:
    """Bitmaps ``[component, digit, word]`` of non-negative integers ``[row, component]``."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), np.int64)
    padded[: len(values)] = values
    bits = (padded.T[:, None, :] >> np.arange(digits)[None, :, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64)


def add_slices(weights: np.ndarray, slices: np.ndarray) -> list[np.ndarray]:
    """The digits of ``sum(weight * component)`` for every row, weights being non-negative."""
    component, shift = np.nonzero(weights[:, None] >> np.arange(int(weights.max(initial=0)).bit_length()) & 1)
    carries: list[np.ndarray] = []
    total = []
    while carries or len(total) < shift.max(initial=-1) + slices.shape[1]:
        digit = len(total) - shift
        there = (digit >= 0) & (digit < slices.shape[1])
        stack = np.concatenate([slices[component[there], digit[there]], *carries])
        carries = []
        while len(stack) > 1:  # full adders turn three bitmaps of a digit into a sum and a carry
            if len(stack) == 2:
                carries.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
                break
            third = len(stack) // 3
            rest = len(stack) - 3 * third
            a, b, c = (stack[rest + i * third : rest + (i + 1) * third] for i in range(3))
            carry = a & b
            a ^= b
            b[:] = a & c
            carry |= b
            a ^= c
            carries.append(carry)
            stack = stack[: rest + third]
        total.append(stack[0] if len(stack) else np.zeros(slices.shape[2], np.uint64))
    return total


def select_top(total: list[np.ndarray], rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of rows surely among the ``k`` greatest, and of rows that tie for the places left."""
    sure, open_rows = np.zeros_like(rows), rows
    for digit in reversed(total):
        more = open_rows & digit
        found = int(np.bitwise_count(sure | more).sum())
        if found > k:
            open_rows = more
        else:
            sure, open_rows = sure | more, open_rows & ~digit
            if found == k:
                return sure, np.zeros_like(rows)
    return sure, open_rows


def set_rows(bitmap: np.ndarray) -> np.ndarray:
    """Numbers of the set bits, rising."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


# --- the index and the search ----------------------------------------------

INDEX = "dimension int, ids binary, low long, digits int, slices binary"


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index row per dimension and ``ROWS_PER_BLOCK`` vectors of a partition."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    vectors = table.column("vector").combine_chunks()
    sizes, all_ids = np.asarray(vectors.value_lengths(), np.int64), np.asarray(table.column("vec_id"), np.int64)
    for dimension in np.unique(sizes):
        of = np.flatnonzero(sizes == dimension)
        of = of[np.argsort(all_ids[of], kind="stable")]
        for start in range(0, len(of), ROWS_PER_BLOCK):
            part = of[start : start + ROWS_PER_BLOCK]
            values = np.asarray(vectors.take(pa.array(part)).flatten(), np.int64).reshape(len(part), dimension)
            low = int(values.min(initial=0))
            digits = max(1, int(values.max(initial=0) - low).bit_length())
            yield pa.RecordBatch.from_pydict({
                "dimension": pa.array([dimension], pa.int32()),
                "ids": pa.array([all_ids[part].tobytes()]),
                "low": pa.array([low], pa.int64()),
                "digits": pa.array([digits], pa.int32()),
                "slices": pa.array([to_slices(values - low, digits).tobytes()]),
            })


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            ids = np.frombuffer(pair["ids"], np.int64)
            width = -(-len(ids) // 64)
            slices = np.frombuffer(pair["slices"], np.uint64).reshape(pair["dimension"], pair["digits"], width)
            there = to_slices(np.ones((len(ids), 1), np.int64), 1)[0, 0]
            slices = np.concatenate([slices, ~slices])
            found = [_top_rows(q, ids, slices, there, pair["low"], k) for q in pair["queries"]]
            counts = [len(rows) for rows, _ in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([q["vec_id"] for q in pair["queries"]], counts), pa.int64()),
                    pa.array(np.concatenate([ids[rows] for rows, _ in found]), pa.int64()),
                    pa.array(np.concatenate([scores for _, scores in found]), pa.int64()),
                ],
                ["query_id", "vec_id", "score"],
            )

    return search


def _top_rows(query: dict, ids: np.ndarray, slices: np.ndarray, there: np.ndarray, low: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the block with the query's ``k`` best scores, and these scores.

    A weight is written with the digits 1, 0 and -1, of which few are not 0: 7 is 8 - 1.
    What is to be subtracted adds the complement of its component's bitmaps instead, so
    that every sum is one of non-negative numbers. The complements follow in ``slices``.
    """
    weights = np.asarray(query["vector"], np.int64)
    half = weights >> 1
    plus, minus = weights + half & ~half, half & ~(weights + half)
    total = add_slices(np.concatenate([plus, minus]), slices)
    own = np.zeros(len(there) * 64, np.uint8)
    own[np.flatnonzero(ids == query["vec_id"])] = 1
    sure, ties = select_top(total, there & ~np.packbits(own, bitorder="little").view(np.uint64), k)
    first = set_rows(sure)
    rows = np.concatenate([first, set_rows(ties)[: k - len(first)]])  # rows stand in order of their ids
    scores = np.zeros(len(rows), np.int64)
    for digit, bitmap in enumerate(total):
        scores += (bitmap[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << digit
    most = (1 << slices.shape[1]) - 1
    return rows, scores - int(minus.sum()) * most + low * int(weights.sum())


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` greatest inner products of each query with all vectors but its own.

    Both frames have ``vec_id`` and ``vector`` (integers). Vectors meet only those
    of their own length. Rows with a null id, vector or component take no part.
    """
    whole = "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"
    rows = vectors.select("vec_id", "vector").where(whole)
    index = rows.repartition(-(-rows.count() // ROWS_PER_BLOCK) or 1).mapInArrow(_index_blocks, INDEX)
    asked = queries.select("vec_id", "vector").where(whole).withColumn("dimension", F.size("vector"))
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(-(-asked.count() // QUERIES_PER_BLOCK) or 1))
    asked = asked.groupBy("dimension", blocks.alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    pairs = asked.join(index, "dimension").repartition(spark_tasks(vectors.sparkSession))
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def spark_tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def quantised(vector: str, scale: int = SCALE) -> F.Column:
    """Each component times ``scale``, rounded down; null where a component is null or not finite."""
    finite = f"not exists({vector}, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return F.when(F.expr(finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the greatest integer inner product."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", quantised("embedding").alias("vector"))
    return top_inner_products(rows, rows.where(F.col("vec_id") % QUERY_STEP == 0))
