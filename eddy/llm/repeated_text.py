"""Removing passages that the corpus repeats byte for byte.

A passage of ``length`` bytes that occurs twice is removed wherever it occurs. Not
every position has to travel to find them. Each document picks anchors by content
alone: the grams of ``GRAM`` bytes whose hash is smallest among their neighbours,
so that every passage holds one, at the same place in each copy. Only anchors that
occur twice matter; their surroundings meet by gram, the gram itself shrunk to one
byte. There a suffix array by two-stage sorting brings equal passages together,
and the common prefixes of neighbours tell which are repeated.

A passage shared by many documents that go on differently has an anchor with as many
surroundings. Those are split by where a passage may start and by the bytes that all
passages starting there contain, so that no task has to hold them together. The bytes
they share are then known by a hash, and only the few beyond them are sorted.

Texts are known by their MD5, so copies, repeated ids and missing ids need no care.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import stored
from eddy.llm.documents import read_documents, string_buffers, text_parts
from eddy.llm.suffixes import equal_prefixes, suffix_array

LENGTH = 400
GRAM = 200
#: Distinct surroundings of a gram that one task sorts together; more are split.
CROWD = 2_000
#: Blocks of passage starts that crowded surroundings are split into at a time.
BLOCKS = 6
#: Bytes that UTF-8 never holds: one for the shared gram, one between surroundings.
ANCHOR, BREAK = 0xFF, 0xFE
MULTIPLIER = 0x9E3779B97F4A7C15 | 1


# --- anchors ---------------------------------------------------------------


def gram_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A 63-bit hash of the ``size`` bytes from each position on."""
    if len(raw) < size:
        return np.zeros(0, np.int64)
    values = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    powers = np.cumprod(np.full(len(raw), MULTIPLIER, np.uint64))
    inverse = np.cumprod(np.full(len(raw), pow(MULTIPLIER, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
    mixed = (sums[size:] - sums[:-size]) * inverse[: len(raw) - size + 1]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(32)) >> np.uint64(1)).astype(np.int64)


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def anchors(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors; each passage of ``length`` bytes holds one."""
    width = length - GRAM + 1
    hashes = gram_hashes(raw, GRAM)
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = sliding(hashes, width, np.minimum)
    edge = np.full(width - 1, -1, np.int64)
    at = np.flatnonzero(sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return at, hashes[at]


def _anchors(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_parts(batch.column("text")):
                raw, ends = string_buffers(part)
                own = [anchors(raw[a:b], length) for a, b in zip(ends, ends[1:], strict=False)]
                key = batch.column("key").slice(start, len(part)).take(pa.array(np.repeat(np.arange(len(part)), [len(at) for at, _ in own])))
                at, gram = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*own, strict=True))
                yield pa.RecordBatch.from_arrays([key, pa.array(at), pa.array(gram)], ["key", "at", "gram"])
                start += len(part)

    return found


def _surroundings(length: int):
    """The bytes around each anchor that passages with it can reach."""
    reach = length - GRAM

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for part in range(len(batch)) for row in batch.slice(part, 1).to_pylist()):
            raw = row["text"].encode()
            at = [found["at"] for found in row["found"]]
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([row["key"]] * len(at), pa.binary()),
                "at": pa.array(at, pa.int64()),
                "gram": pa.array([found["gram"] for found in row["found"]], pa.int64()),
                "left": pa.array([raw[max(0, a - reach) : a] for a in at], pa.binary()),
                "right": pa.array([raw[a + GRAM : a + GRAM + reach] for a in at], pa.binary()),
            })

    return cut


# --- repeated passages -----------------------------------------------------


def repeated_starts(grams: np.ndarray, lefts: list[bytes], rights: list[bytes], several: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Runs ``(row, first, last)`` of passage starts, counted back from the anchor, that occur elsewhere.

    ``several`` tells which surroundings occur more than once as they are.
    """
    short = length - GRAM + 1
    mark, stop = bytes([ANCHOR]), bytes([BREAK])
    text = np.frombuffer(b"".join(part for pair in zip(lefts, rights, strict=True) for part in (pair[0], mark, pair[1], stop)), np.uint8)
    before, after = (np.array([len(part) for part in side], np.int64) for side in (lefts, rights))
    anchor = np.cumsum(before + after + 2) - after - 2
    # Passages start on the left. What follows the anchor is sorted once per row, and its rank stands for it.
    ranks = np.unique(np.array(rights, f"S{short}"), return_inverse=True)[1].tolist()
    ranked = b"".join(part for left, rank in zip(lefts, ranks, strict=True) for part in (left, mark, rank.to_bytes(4, "big")))
    array = suffix_array(np.frombuffer(ranked, np.uint8), short + 4)
    ends = np.cumsum(before + 5)
    row = np.repeat(np.arange(len(ends)), before + 5)[array]
    back = ends[row] - 5 - array
    whole = back >= np.maximum(short - 1 - after, 0)[row]
    array, row = (anchor[row] - back)[whole], row[whole]
    joined = equal_prefixes(text, array[:-1], array[1:], short)
    passage = np.cumsum(np.concatenate([[0], ~joined])) if len(array) else array
    order = np.lexsort((grams[row], passage))  # equal surroundings of different grams are no match
    array, row, passage = array[order], row[order], passage[order]
    first = np.flatnonzero(np.concatenate([[len(array) > 0], (passage[1:] != passage[:-1]) | (grams[row][1:] != grams[row][:-1])]))
    counts = np.diff(np.append(first, len(array)))
    repeated = (np.repeat(counts, counts) > 1) | several[row]
    back = np.sort(row[repeated] << 20 | anchor[row[repeated]] - array[repeated])
    opens = np.concatenate([[len(back) > 0], np.diff(back) != 1])
    heads = np.flatnonzero(opens)
    last = back[np.append(heads[1:], len(back)) - 1] if len(back) else back
    return [(int(a >> 20), int(a & 0xFFFFF), int(b & 0xFFFFF)) for a, b in zip(back[heads], last, strict=True)]


def _repeats(length: int, rows_at_once: int = CROWD):
    """Find repeated passages among rows that come in order of their gram.

    Grams are solved together up to ``rows_at_once`` rows; a gram with more stands alone.
    """

    def solve(table: pa.Table) -> pa.RecordBatch:
        grams = np.asarray(table.column("gram"))
        runs = repeated_starts(grams, table.column("left").to_pylist(), table.column("right").to_pylist(), np.asarray(table.column("several"), bool), length)
        rows = pa.array([run[0] for run in runs], pa.int64())
        sides = [pa.array([run[i] for run in runs], pa.int64()) for i in (1, 2)]
        return pa.RecordBatch.from_arrays([table.column(name).combine_chunks().take(rows) for name in ("gram", "around")] + sides, ["gram", "around", "nearest", "farthest"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            grams = np.asarray(held.column("gram"))
            cut = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0  # the last gram may go on in the next batch
            yield from (solve(held.slice(start, stop - start)) for start, stop in together(grams[:cut], rows_at_once))
            held = held.slice(cut)
        if held is not None:
            yield from (solve(held.slice(start, stop - start)) for start, stop in together(np.asarray(held.column("gram")), rows_at_once))

    return found


def together(grams: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut sorted grams into parts of up to ``most`` rows that keep equal grams together; a larger group stands alone."""
    borders = np.append(np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)]), len(grams))
    start = 0
    while start < len(grams):
        after = int(np.searchsorted(borders, start, side="right"))
        stop = int(borders[max(after, np.searchsorted(borders, start + most, side="right") - 1)])
        yield start, stop
        start = stop


def start_blocks(rows: DataFrame, width: int, length: int) -> DataFrame:
    """Split surroundings into blocks of ``width`` passage starts, counted back from the anchor.

    All passages of a block contain the bytes next to the anchor. These go into the new
    ``gram``, so equal passages still meet, and only the bytes beyond them stay: a passage
    has ``GRAM + width - 1`` bytes then. ``first`` counts the bytes taken from the left side.
    """
    starts = length - GRAM + 1
    at = F.explode(F.sequence(F.lit(0), F.lit(starts - 1), F.lit(width)))
    blocks = rows.select("whole_gram", "whole", "a", "b", "gram", "left", "right", "first", at.alias("at"))
    blocks = blocks.withColumn("at", F.least("at", F.lit(starts - width)))  # the last block is as wide as the others
    blocks = blocks.withColumn("rest", F.lit(starts - width) - F.col("at")).where("octet_length(left) >= at and octet_length(right) >= rest")
    shared = F.expr("xxhash64(gram, at, substring(left, -at, at), substring(right, 1, rest))")
    left, right = F.expr(f"substring(left, -at - {width - 1}, {width - 1})"), F.expr(f"substring(right, rest + 1, {width - 1})")
    blocks = blocks.select("whole_gram", "whole", "a", "b", shared.alias("gram"), left.alias("left"), right.alias("right"), (F.col("first") + F.col("at")).alias("first"))
    return blocks.withColumn("around", F.xxhash64("left", "right"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans covered by passages that occur elsewhere, as ``(key, spans)``; ``texts`` has ``key`` and ``text``."""
    found = texts.mapInArrow(_anchors(length), "key binary, at long, gram long")
    found = stored(found, "anchors")
    place = F.xxhash64("key", "at")
    twice = found.groupBy("gram").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b").select("gram")
    wanted = found.join(twice, "gram").groupBy("key").agg(F.collect_set(F.struct("at", "gram")).alias("found"))
    rows = texts.join(wanted, "key").mapInArrow(_surroundings(length), "key binary, at long, gram long, left binary, right binary")
    around = stored(rows.withColumn("around", F.xxhash64("left", "right")), "surroundings")

    found, size = None, length
    rows = around.select("gram", "around", "left", "right", place.alias("a"), place.alias("b"), F.lit(0).alias("first"))
    rows = rows.withColumns({"whole_gram": F.col("gram"), "whole": F.col("around")})
    while True:
        sizes = rows.select("gram", "around").distinct().groupBy("gram").count()
        crowded = stored(sizes.where(F.col("count") > CROWD).select("gram"), "crowded-grams")  # at most one in CROWD rows
        calm = rows.join(F.broadcast(crowded), "gram", "left_anti")
        distinct = calm.groupBy("gram", "around", "left", "right").agg((F.min("a") != F.max("b")).alias("several"))
        ordered = distinct.repartition("gram").sortWithinPartitions("gram")
        repeats = ordered.mapInArrow(_repeats(size), "gram long, around long, nearest long, farthest long")
        if found is None:
            found = repeats
        else:
            own = calm.select("whole_gram", "whole", "gram", "around", "first").join(repeats, ["gram", "around"])
            found = found.union(own.selectExpr("whole_gram", "whole", "first + nearest", "first + farthest"))
        if crowded.isEmpty():  # as it is at the latest with blocks of one start, which hold equal bytes only
            break
        merged = rows.join(F.broadcast(crowded), "gram").groupBy("whole_gram", "whole", "gram", "left", "right", "first")
        merged = stored(merged.agg(F.min("a").alias("a"), F.max("b").alias("b")), "crowded-surroundings")
        width = -(-(size - GRAM + 1) // BLOCKS)
        rows, size = start_blocks(merged, width, size), GRAM + width - 1
    runs = found.groupBy("gram", "around").agg(F.collect_list(F.struct("nearest", "farthest")).alias("runs"))
    moved = F.expr(f"transform(runs, run -> struct(at - run.farthest as start, at - run.nearest + {length} as end))")
    spans = around.select("key", "at", "gram", "around").join(runs, ["gram", "around"]).select("key", moved.alias("spans"))
    spans = spans.groupBy("key").agg(F.flatten(F.collect_set("spans")).alias("spans"))

    copies = texts.groupBy("key", F.octet_length("text").cast("long").alias("size")).count().where(f"count > 1 and size >= {length}")
    whole = copies.select("key", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))).alias("spans"))
    return whole.union(spans.join(whole, "key", "left_anti"))


def cut_out(raw: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside the union of the spans, and the number of runs taken out."""
    kept, done, runs = [], 0, 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] > done or not runs:
            kept.append(raw[done : span["start"]])
            runs += 1
        done = max(done, span["end"])
    return b"".join([*kept, raw[done:]]), runs


def without_spans(text: str, spans: str) -> Column:
    """Cut a column of spans out of a text column; rows without spans stay whole."""

    @F.arrow_udf("struct<kept: binary, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        done = [cut_out(value.encode(), own or []) for value, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True)]
        kept, runs = pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.int64())
        return pa.StructArray.from_arrays([kept, runs], ["kept", "n_spans"])

    return cut(text, spans)


def whole_characters(kept: str | Column) -> Column:
    """UTF-8 bytes as text, without characters that a cut has left in part."""

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        return pa.array([None if value is None else value.decode("utf-8", "ignore") for value in values.to_pylist()], pa.string())

    return decoded(kept)


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """Add the struct column ``without_repeats``: the bytes of ``text`` that stay, and the runs removed.

    Keeps every row and column. A null text counts as empty; texts shorter than
    ``length`` bytes stay whole, and of a passage no copy stays.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(filled)).alias("key"), filled.alias("text"))
    spans = repeated_spans(keyed.select("key", "text"), length)
    joined = keyed.join(spans, "key", "left")
    return joined.select("row.*", without_spans("text", "spans").alias("without_repeats"))


def repeat_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing every passage of 400 bytes that occurs twice does to each document."""
    cut = remove_repeats(read_documents(spark, base_dir))
    size, kept = F.octet_length("text").cast("long"), F.col("without_repeats.kept")
    return cut.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length(kept)).alias("n_removed"),
        F.col("without_repeats.n_spans").alias("n_spans"), F.sha2(kept, 256).alias("kept_sha256"),
    )
