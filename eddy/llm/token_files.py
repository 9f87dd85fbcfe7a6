"""Token-id files compressed with a Re-Pair grammar, readable from any position.

A token file is a Parquet folder with one row per block of documents. Within a
block the most frequent pairs of neighbouring ids are replaced by new symbols,
again and again; the row stores the rules, how many ids each rule stands for,
and the remaining sequence. The stored lengths say which symbols cover a wanted
range, so a reader copies out only those.

Documents stand in ascending id order (null ids first, equal ids by text), both
within a block and from block to block. An empty text is the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.llm.byte_pairs import END_ID, encoder, vocabulary_path
from eddy.llm.documents import ragged_positions, read_documents, slices
from eddy.session import new_work_path

BLOCK = (
    "shard int, block int, n_tokens long, doc_ids array<long>, doc_tokens array<int>, "
    "first_rule int, rules binary, rule_tokens binary, symbols binary"
)


# --- the grammar -----------------------------------------------------------


def frequent_pairs(symbols: np.ndarray, least: int, most: int) -> np.ndarray:
    """Up to ``most`` pairs seen ``least`` times or more, as ``left << 32 | right``, none overlapping another.

    Taken by falling count. A symbol ends some chosen pairs or begins some, never
    both, so replacing all pairs at once equals replacing them one by one.
    """
    keys = np.sort(symbols[:-1] << 32 | symbols[1:])
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    counts = np.diff(np.append(starts, len(keys)))
    often = np.flatnonzero(counts >= least)
    often = often[np.argsort(-counts[often], kind="stable")]
    lefts, rights, chosen = set(), set(), []
    for key in keys[starts[often[: 8 * most]]].tolist():
        left, right = key >> 32, key & 0xFFFFFFFF
        if left in rights or right in lefts or left == right:
            continue
        lefts.add(left)
        rights.add(right)
        chosen.append(key)
        if len(chosen) == most:
            break
    return np.sort(np.array(chosen, np.int64))


def replace_pairs(symbols: np.ndarray, pairs: np.ndarray, first: int) -> np.ndarray:
    """Put symbol ``first + i`` for each occurrence of the i-th pair."""
    size = int(symbols.max()) + 1
    begins, ends = np.zeros(size, bool), np.zeros(size, bool)
    begins[pairs >> 32], ends[pairs & 0xFFFFFFFF] = True, True
    at = np.flatnonzero(begins[symbols[:-1]] & ends[symbols[1:]])
    keys = symbols[at] << 32 | symbols[at + 1]
    rule = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
    found = pairs[rule] == keys
    at, rule = at[found], rule[found]
    out = symbols.copy()
    out[at] = first + rule
    kept = np.ones(len(out), bool)
    kept[at + 1] = False
    return out[kept]


def compress(ids: np.ndarray, least: int = 32, most: int = 4096, passes: int = 8) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair a sequence of ids.

    Returns the first rule's symbol, the rules as rows ``(left, right)``, the ids
    each rule stands for, and the remaining symbols. It ends when no pair is seen
    ``least`` times, or after ``passes`` passes.
    """
    symbols = ids.astype(np.int64)
    first = int(symbols.max()) + 1 if len(symbols) else 0
    rules, lengths = np.zeros((0, 2), np.int64), np.ones(first, np.int64)
    for _ in range(passes):
        pairs = frequent_pairs(symbols, least, most) if len(symbols) > 1 else symbols[:0]
        if not len(pairs):
            break
        symbols = replace_pairs(symbols, pairs, first + len(rules))
        sides = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)
        rules = np.concatenate([rules, sides])
        lengths = np.concatenate([lengths, lengths[sides].sum(axis=1)])
    return first, rules, lengths[first:], symbols


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for."""
    while len(symbols) and int(symbols.max()) >= first:
        ruled = symbols >= first
        sizes = np.where(ruled, 2, 1)
        ends = np.cumsum(sizes)
        out = np.repeat(symbols, sizes)
        sides = rules[symbols[ruled] - first]
        out[ends[ruled] - 2], out[ends[ruled] - 1] = sides[:, 0], sides[:, 1]
        symbols = out
    return symbols


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a block, expanding only the symbols that cover them."""
    first = block["first_rule"]
    symbols = np.frombuffer(block["symbols"], np.uint32).astype(np.int64)
    rules = np.frombuffer(block["rules"], np.uint32).astype(np.int64).reshape(-1, 2)
    lengths = np.concatenate([np.ones(first, np.int64), np.frombuffer(block["rule_tokens"], np.uint32)])
    sizes = lengths[symbols]
    ends = np.cumsum(sizes)
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped = int(ends[low - 1]) if low else 0
    # Each rule is expanded once; the symbols then copy their ids from there.
    ids = expand(first, rules, np.arange(len(lengths))).astype(np.uint32)
    copied = ragged_positions((np.cumsum(lengths) - lengths)[symbols[low:high]], sizes[low:high])
    return ids[copied][start - skipped : stop - skipped]


# --- files -----------------------------------------------------------------


def _blocks(vocabulary: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in slices(whole, "text")):
            ids, counts = encoder(vocabulary).encode(batch.column("text"), end_id)
            first, rules, lengths, symbols = compress(ids)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()),
                "block": pa.array([block], pa.int32()),
                "n_tokens": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                "doc_tokens": pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                "first_rule": pa.array([first], pa.int32()),
                "rules": pa.array([rules.astype(np.uint32).tobytes()]),
                "rule_tokens": pa.array([lengths.astype(np.uint32).tobytes()]),
                "symbols": pa.array([symbols.astype(np.uint32).tobytes()]),
            })
            block += 1

    return compressed


def write_token_file(docs: DataFrame, path: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write the ids to ``path``, ordered by ``doc_id`` across the whole file."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(_blocks(vocabulary or vocabulary_path(), end_id), BLOCK)
    blocks.write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ids = decode_range(block, 0, block["n_tokens"])
            ends = np.cumsum(np.asarray(block["doc_tokens"], np.int64))
            starts = ends - np.asarray(block["doc_tokens"], np.int64)
            raw = memoryview(ids.tobytes())
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": pa.array(starts + block["block_start"]),
                "n_tokens": pa.array(ends - starts),
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)], pa.int64()),
            })


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: per document its position among all ids, their number and their CRC-32."""
    blocks = spark.read.schema(BLOCK).parquet(path)
    earlier = (Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # a row per writing task
    shards = shards.select("shard", F.sum("n").over(Window.orderBy("shard").rowsBetween(*earlier)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(*earlier)
    starts = blocks.select("shard", "block", F.sum("n_tokens").over(within).alias("in_shard")).join(shards, "shard")
    start = F.coalesce("in_shard", F.lit(0)) + F.coalesce("shard_start", F.lit(0))
    placed = blocks.join(starts.select("shard", "block", start.alias("block_start")), ["shard", "block"])
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to a compressed token file and report each as read back from it."""
    path = new_work_path(spark, "token-file")
    write_token_file(read_documents(spark, base_dir), path)
    return read_token_digests(spark, path)
