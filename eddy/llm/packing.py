"""Packing token sequences of documents into as few fixed-length rows as possible.

Bin completion with branch and bound: around the largest piece still unpacked,
enumerate the fillings of the rest of the row that no other filling dominates,
and prune branches whose waste already rules out a better packing. Only piece
lengths matter, and there are at most ``capacity`` of them, so the search runs
on the counts per length and a filling is applied to as many pieces at once as
the counts allow. Its size does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.byte_pairs import END_ID, REMEMBERED, encoder, vocabulary_path
from eddy.llm.documents import read_documents, slices
from eddy.session import new_work_path

CAPACITY = 1024
#: Text encoded at once. Parts whose ids are passed on take more memory, so they are smaller.
PART_BYTES = 1 << 24
PART_BYTES_WITH_IDS = 1 << 21
#: Chunks remembered while ids are passed on, for the same reason.
REMEMBERED_WITH_IDS = 100_000

#: A filling (lengths of a row's pieces) and how many rows it is used for.
Filling = tuple[tuple[int, ...], int]


# --- the plan --------------------------------------------------------------


def best_fit(counts: np.ndarray) -> list[Filling]:
    """Best-fit packing by falling length; ``counts[n]`` pieces have length ``n``."""
    capacity = len(counts) - 1
    open_rows: dict[int, dict[tuple[int, ...], int]] = {capacity: {}}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r, rows in open_rows.items() if r >= length and rows), default=None)
            if room is None:
                each = capacity // length
                rows, rest = divmod(left, each)
                for fill, n in (((length,) * each, rows), ((length,) * rest, 1 if rest else 0)):
                    if n:
                        own = open_rows.setdefault(capacity - sum(fill), {})
                        own[fill] = own.get(fill, 0) + n
                break
            fill, n = next(iter(open_rows[room].items()))
            used = min(n, left)
            left -= used
            open_rows[room][fill] -= used
            if not open_rows[room][fill]:
                del open_rows[room][fill]
            longer = (*fill, length)
            own = open_rows.setdefault(room - length, {})
            own[longer] = own.get(longer, 0) + used
    return [(fill, n) for rows in open_rows.values() for fill, n in rows.items()]


def completions(counts: np.ndarray, room: int, spare: int) -> Iterator[tuple[int, ...]]:
    """Fillings of ``room`` that leave at most ``spare`` of it, least waste first, then longer pieces first.

    They have any number of pieces and are found one by one, as the search asks for
    them. Dominated ones are left out: a piece that fills the room alone could stand
    in place of any other filling, and no piece may be left that still fits.
    """
    if room and counts[room]:
        yield (room,)
        return
    sizes = (np.flatnonzero(counts[1 : room + 1]) + 1).tolist()
    there = [int(counts[size]) for size in sizes]
    sums = [1]  # bit s of sums[i]: pieces of the i shortest lengths can add up to s
    for size, n in zip(sizes, there, strict=True):
        reached, left, step = sums[-1], min(n, room // size), 1
        while left:
            taken = min(step, left)
            reached |= reached << taken * size
            left, step = left - taken, 2 * step
        sums.append(reached & (2 << room) - 1)

    def adding_up(kinds: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        while kinds and sums[kinds] >> total & 1:
            kinds -= 1
            size = sizes[kinds]
            for n in range(min(there[kinds], total // size), 0, -1):
                if sums[kinds] >> total - n * size & 1:
                    for rest in adding_up(kinds, total - n * size):
                        yield (size,) * n + rest

    for total in range(room, max(room - spare, 0) - 1, -1):
        for fill in adding_up(len(sizes), total):
            if not any(size <= room - total and n > fill.count(size) for size, n in zip(sizes, there, strict=True)):
                yield fill


def _times(counts: np.ndarray, fill: tuple[int, ...]) -> int:
    """For how many rows the counts allow a filling."""
    return min(int(counts[n]) // fill.count(n) for n in set(fill))


def lower_bound(counts: np.ndarray) -> int:
    """Rows that any packing needs.

    Pieces over half a row lie apart, and fill only so much beside them; and no row
    holds more pieces than the shortest ones that fit together.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    best = -(-int(np.dot(counts, sizes)) // capacity)
    shortest = np.repeat(sizes[1:], np.minimum(counts[1:], capacity // sizes[1:]))
    most = int(np.searchsorted(np.cumsum(shortest), capacity, side="right"))
    best = max(best, -(-int(counts[1:].sum()) // max(most, 1)))
    for small in range(capacity // 2 + 1):  # leaving out all pieces shorter than ``small``
        half, full = capacity // 2 + 1, max(capacity - small + 1, capacity // 2 + 1)
        room = int(np.dot(counts[half:full], capacity - sizes[half:full]))
        rest = int(np.dot(counts[small:half], sizes[small:half])) - room
        best = max(best, int(counts[half:].sum()) + max(0, -(-rest // capacity)))
    return best


def plan(counts: np.ndarray, steps: int = 20_000) -> list[Filling]:
    """Fillings that use every piece once, in as few rows as the search finds.

    Best-fit gives the first incumbent. The search ends when a packing meets the
    lower bound or after ``steps``
    branches, and returns the best packing seen.
    """
    capacity = len(counts) - 1
    total = int(np.dot(counts, np.arange(capacity + 1)))
    bound = lower_bound(counts)
    best = best_fit(counts)
    fewest = sum(n for _, n in best)
    state = counts.copy()
    path: list[Filling] = []
    waste, allowed = 0, (fewest - 1) * capacity - total
    branches = [_branches(state, allowed)]
    while branches and fewest > bound and steps:
        steps -= 1
        fill, fewer = next(branches[-1], (None, 0))
        if fill is None:
            branches.pop()
            if path:
                undone, n = path.pop()
                waste -= n * (capacity - sum(undone))
                for length in undone:
                    state[length] += n
            continue
        n, lost = _times(state, fill), capacity - sum(fill)
        if lost:
            n = min(n, (allowed - waste) // lost)
        n -= fewer
        if n <= 0:
            continue
        for length in fill:
            state[length] -= n
        waste += n * lost
        path.append((fill, n))
        if state.any():
            branches.append(_branches(state, allowed - waste))
            continue
        rows = sum(k for _, k in path)
        if rows < fewest:
            best, fewest = list(path), rows
            allowed = (fewest - 1) * capacity - total
        branches.append(iter(()))
    return best


def _branches(state: np.ndarray, spare: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """The fillings to try around the largest piece left, and for how many rows fewer than the counts allow."""
    largest = int(np.flatnonzero(state)[-1]) if state.any() else 0
    if not largest:
        return
    around = state.copy()
    around[largest] -= 1
    for fewer in range(int(state[largest])):
        for rest in completions(around, len(state) - 1 - largest, spare):
            yield (largest, *rest), fewer


def row_places(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs over their ranks.

    The pieces of ``length`` with ranks from ``rank`` on go to rows ``row``,
    ``row + 1``, ... at ``offset``, until the next run of that length begins.
    """
    runs, row = [], 0
    used: dict[int, int] = {}
    for fill, n in fillings:
        offset = 0
        for length in fill:
            rank = used.get(length, 0)
            runs.append((length, rank, row, offset))
            used[length] = rank + n
            offset += length
        row += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "row", "offset"), table.T, strict=True))


# --- the job ---------------------------------------------------------------

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"


def _pieces(vocabulary: str, end_id: int, capacity: int, with_ids: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        own = encoder(vocabulary, REMEMBERED_WITH_IDS if with_ids else REMEMBERED)
        for batch in (part for whole in batches for part in slices(whole, "text", PART_BYTES_WITH_IDS if with_ids else PART_BYTES)):
            ids, counts = own.encode(batch.column("text"), end_id)
            n = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            first = counts - (n - 1) * capacity  # the shorter piece comes first
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[row], capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            ends = np.cumsum(length)
            raw = memoryview(ids.astype(np.uint32).tobytes())
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start),
                "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - k) : 4 * e]) for e, k in zip(ends, length, strict=True)], pa.int64()),
                "task": pa.array(np.full(len(row), task), pa.int32()),
                "task_rank": pa.array(rank),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return cut


def _placed(places: dict[str, np.ndarray]) -> Callable:
    """A column function from a piece's length and rank to its row and offset."""
    keys = places["length"] << 48 | places["rank"]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = np.asarray(length, np.int64), np.asarray(rank, np.int64)
        run = np.searchsorted(keys, length << 48 | rank, side="right") - 1
        rows = places["row"][run] + rank - places["rank"][run]
        return pa.StructArray.from_arrays([pa.array(rows), pa.array(places["offset"][run])], ["sequence_id", "offset"])

    return place


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Pack the token ids of every document into rows of at most ``capacity`` ids.

    Each row of ``docs`` (``doc_id``, ``text``) is one document, repeated ids
    included; an empty text is its end id alone. Documents longer than a row are
    cut into full pieces, the first of which may be shorter. Returns a row per
    piece with its place; ``with_ids`` adds the ids themselves.
    """
    spark = docs.sparkSession
    path = new_work_path(spark, "packed-pieces")
    schema = PIECE + (", ids array<int>" if with_ids else "")
    cut = _pieces(vocabulary or vocabulary_path(), end_id, capacity, with_ids)
    docs.select("doc_id", "text").mapInArrow(cut, schema).write.parquet(path)
    pieces = spark.read.schema(schema).parquet(path)

    lengths = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths:
        counts[length] = n
    places = row_places(plan(counts))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = pieces.groupBy("length", "task").count()
    before = tasks.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"])
    placed = ranked.withColumn("place", _placed(places)("length", F.col("before") + F.col("task_rank")))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"]
    return placed.select(*kept, *(["ids"] if with_ids else []))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into rows of 1,024 token ids: each piece's checksum, row and offset."""
    return pack_documents(read_documents(spark, base_dir))
