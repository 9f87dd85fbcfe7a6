"""Removing passages that a document with a smaller id already has, word for word.

A passage is a window of ``WINDOW`` words. Windows are the edges of a De Bruijn graph:
each leads from its first words to its last ones, and the next window of the text goes on
from there. An edge is steady if every text that has it comes from the same edge and goes
on to the same one. Steady edges in a row form one path: whoever has one of them has all.
So texts are cut around the other edges only, and a path is counted once per text instead
of once per window. Its first source tells in which documents it is a repetition.

Windows that no other text has stay out of the graph from the start: a window can only
recur in texts that also hold its least run of half as many words, by hash, so only windows
whose least run occurs in several texts become edges.

Copies of a whole text count as one text, known by its MD5; windows by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.components import stored
from eddy.llm.documents import joined_words, ragged_positions, read_documents, string_buffers, text_parts
from eddy.llm.repeated_text import gram_hashes, sliding
from eddy.llm.repetition import word_hashes, word_spans

WINDOW = 50
PART_BYTES = 1 << 20


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, the text of each, which windows lie in one text, and each window's least gram."""
    raw, ends = string_buffers(texts)
    starts, stops = word_spans(raw, ends)
    words, owner = word_hashes(raw, starts, stops), np.searchsorted(ends, starts, side="right") - 1
    if len(words) < length:
        return words, owner, np.zeros(0, bool), np.zeros(0, np.int64)
    size = (length + 1) // 2
    least = sliding(gram_hashes(words, size), length - size + 1, np.minimum)
    return words, owner, owner[: len(words) - length + 1] == owner[length - 1 :], least


def _grams(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text, the least grams of its windows."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_parts(batch.column("text"), PART_BYTES):
                _, owner, whole, least = _windows(part, length)
                at = np.flatnonzero(whole)
                new = np.concatenate([[True], (np.diff(least[at]) != 0) | (np.diff(owner[at]) != 0)])[: len(at)]
                at = at[new]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[at], np.arange(len(part) + 1)), pa.int32()), pa.array(least[at]))
                yield pa.RecordBatch.from_arrays([*(batch.column(name).slice(start, len(part)) for name in ("key", "source")), lists], ["key", "source", "grams"])
                start += len(part)

    return found


STRETCH = "key binary, source long, at long, edges array<long>"


def _stretches(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of neighbouring windows whose least gram several texts have, as hashes of the windows."""

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        words, owner, whole, least = _windows(part.column("text"), length)
        grams = np.unique(np.asarray(part.column("grams").flatten(), np.int64))
        slot = np.minimum(np.searchsorted(grams, least), max(len(grams) - 1, 0))
        wanted = whole & (grams[slot] == least) if len(grams) else np.zeros(len(whole), bool)
        texts = owner[: len(wanted)]
        joined = wanted[1:] & wanted[:-1] & (texts[1:] == texts[:-1])
        first = np.flatnonzero(wanted & ~np.concatenate([[False], joined])[: len(wanted)])
        count = np.flatnonzero(wanted & ~np.append(joined, False)[: len(wanted)]) - first + 1
        edges = gram_hashes(words, length)[ragged_positions(first, count)]
        rows = owner[first]
        return pa.RecordBatch.from_arrays(
            [
                part.column("key").take(pa.array(rows)),
                part.column("source").take(pa.array(rows)),
                pa.array(first - np.searchsorted(owner, rows)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32()), pa.array(edges)),
            ],
            ["key", "source", "at", "edges"],
        )

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_parts(batch.column("text"), PART_BYTES):
                yield cut(batch.slice(start, len(part)))
                start += len(part)

    return found


def paths(stretches: DataFrame) -> DataFrame:
    """Cut stretches around edges that are not steady: ``key, source, at, windows`` of each path, and its ``head`` and ``tail``."""
    stretch = F.xxhash64("key", "at").alias("stretch")
    steps = stretches.select("edges", F.posexplode("edges").alias("place", "edge"))
    way = F.xxhash64(F.get("edges", F.col("place") - 1), F.get("edges", F.col("place") + 1))
    ways = steps.select("edge", way.alias("way")).groupBy("edge").agg(F.min("way").alias("a"), F.max("way").alias("b"))
    steps = stretches.select(stretch, F.posexplode("edges").alias("place", "edge"))
    cuts = steps.join(ways.where("a <> b").select("edge"), "edge", "left_semi").groupBy("stretch").agg(F.collect_set("place").alias("cuts"))

    whole = stretches.withColumn("stretch", stretch).join(cuts, "stretch", "left")
    ends = "array_union(array(0, size(edges)), coalesce(flatten(transform(cuts, place -> array(place, place + 1))), array()))"
    pieces = whole.withColumn("ends", F.array_sort(F.expr(ends))).select("*", F.expr("posexplode(slice(ends, 1, size(ends) - 1))").alias("number", "first"))
    pieces = pieces.withColumn("last", F.expr("ends[number + 1]"))
    return pieces.select(
        "key", "source", (F.col("at") + F.col("first")).alias("at"), (F.col("last") - F.col("first")).alias("windows"),
        F.expr("edges[first]").alias("head"), F.expr("edges[last - 1]").alias("tail"),
    )


def repeated_passages(texts: DataFrame, length: int = WINDOW) -> DataFrame:
    """Passages that a text with a smaller ``source`` also has; ``texts`` has ``key``, ``source`` and ``text``.

    Rows with equal ``key`` are copies. There is a row per distinct text of at least ``length``
    words that has copies or such passages: its ``key``, its least source ``first``, and ``spans``
    with each passage's first word ``at``, its number of ``words`` and where it occurs first,
    ``first_source`` and a word number ``first_at`` there (null if only its copies matter).
    """
    grams = stored(texts.mapInArrow(_grams(length), "key binary, source long, grams array<long>").where("size(grams) > 0"), "window-grams")
    firsts = stored(grams.groupBy("key").agg(F.min("source").alias("first"), F.max("source").alias("last")), "distinct-texts")
    each = grams.select(F.xxhash64("key").alias("id"), F.explode("grams").alias("gram"))
    several = each.groupBy("gram").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("gram")
    wanted = each.join(several, "gram").groupBy("id").agg(F.collect_set("gram").alias("grams"))
    wanted = firsts.select("key", F.col("first").alias("source"), F.xxhash64("key").alias("id")).join(wanted, "id").drop("id")
    rows = texts.join(wanted, ["key", "source"]).select("key", "source", "grams", "text")
    cut = stored(paths(stored(rows.mapInArrow(_stretches(length), STRETCH), "window-stretches")), "window-paths")

    path = ["head", "tail", "windows"]
    sources = cut.groupBy(*path).agg(F.min("source").alias("first_source"), F.max("source").alias("last"), F.min_by("at", "source").alias("first_at"))
    found = cut.join(sources.where("first_source < last").drop("last"), path).where("first_source < source")
    span = F.struct("at", (F.col("windows") + (length - 1)).alias("words"), "first_source", "first_at")
    spans = found.groupBy("key").agg(F.collect_set(span).alias("spans"))
    return firsts.join(spans, "key", "left").where("spans is not null or first < last").drop("last")


def without_words(text: str | Column, spans: str | Column, everything: str | Column) -> Column:
    """``n_words``, ``n_removed`` and ``kept`` of texts without some spans of words, or without any word.

    ``spans`` lists ``at`` and ``words`` of each span; null is an empty list.
    """

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept: string>")
    def cut(texts: pa.Array, spans: pa.Array, everything: pa.Array) -> pa.Array:
        start, parts = 0, []
        for part in text_parts(texts, PART_BYTES) if len(texts) else [texts]:
            own, gone = spans.slice(start, len(part)), np.asarray(everything.slice(start, len(part)).to_numpy(zero_copy_only=False), bool)
            start += len(part)
            raw, ends = string_buffers(part)
            starts, stops = word_spans(raw, ends)
            owner = np.searchsorted(ends, starts, side="right") - 1
            counts = np.bincount(owner, minlength=len(part))
            flat = own.flatten()
            row = np.repeat(np.arange(len(part)), np.asarray(own.value_lengths().fill_null(0), np.int64))
            first = np.asarray(flat.field("at"), np.int64) + (np.cumsum(counts) - counts)[row]
            turns = np.zeros(len(starts) + 1, np.int64)
            np.add.at(turns, first, 1)
            np.add.at(turns, first + np.asarray(flat.field("words"), np.int64), -1)
            kept = (np.cumsum(turns[:-1]) == 0) & ~gone[owner]
            left = np.bincount(owner[kept], minlength=len(part))
            text = joined_words(raw, starts[kept], stops[kept], owner[kept], len(part))
            parts.append(pa.StructArray.from_arrays([pa.array(counts), pa.array(counts - left), text], ["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(parts)

    return cut(text, spans, everything)


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``length`` words that a document with a smaller id also has.

    ``docs`` has ``doc_id`` and ``text``; there is a row per row, with ``doc_id`` and the struct
    ``cut`` of ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.
    A null text counts as empty. Rows without an id count as coming after all others, and
    none of them before another; rows that share an id take nothing from each other.
    """
    filled = F.coalesce("text", F.lit(""))
    source = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    rows = docs.select("doc_id", source.alias("source"), F.unhex(F.md5(filled)).alias("key"), filled.alias("text"))
    found = repeated_passages(rows.select("key", "source", "text"), length)
    marked = rows.join(found, "key", "left")
    copied = F.coalesce(F.col("source") > F.col("first"), F.lit(False))
    return marked.select("doc_id", without_words("text", "spans", copied).alias("cut"))


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing every passage of 50 words that an earlier document has does to each document."""
    cut = remove_repeated_passages(read_documents(spark, base_dir))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.kept").cast("binary"), 256).alias("kept_sha256"))
