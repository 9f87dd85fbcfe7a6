"""Text probabilities by prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts with the bytes seen after each. A byte is
predicted by the longest known context; where that has not seen it, the model
pays for an escape and asks the next shorter one, leaving out the bytes that the
longer context has already ruled out. An escape weighs as much as the context
has distinct successors.

A prediction depends only on the byte and the few before it, its gram. So Spark
counts the grams of the training text together with those to be scored, and works
out one prediction per distinct gram from the full counts. Scoring tasks hold those
of the most frequent grams in a table; the others are found by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import stored
from eddy.llm.documents import string_buffers, text_parts

#: Bytes of context, and a byte that UTF-8 never holds to mark both ends of a text.
ORDER = 5
MARK = 0xFF
UNSEEN = float(-np.log10(256))
#: Bytes of text whose grams a task counts at a time.
PART_BYTES = 1 << 20
#: Predictions that scoring tasks hold themselves.
FREQUENT_GRAMS = 1 << 20


def marked_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts parted by ``ORDER`` marks; the positions a model predicts (bytes and one end) and their texts."""
    raw, ends = string_buffers(texts)
    sizes = np.diff(ends)
    out = np.full(len(raw) + ORDER * (len(texts) + 1), MARK, np.uint8)
    out[np.arange(len(raw)) + ORDER * (np.repeat(np.arange(len(texts)), sizes) + 1)] = raw
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    return out, np.arange(len(owner)) + ORDER + (ORDER - 1) * owner, owner


def grams(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each position's byte with the ``ORDER`` bytes before it, as one number."""
    joined = np.zeros(len(data) - ORDER, np.int64)
    for back in range(ORDER, -1, -1):
        joined = joined << 8 | data[ORDER - back : len(data) - back]
    return joined[at - ORDER]


@dataclass
class GramTable:
    """Predictions by gram: a hash table, at most half full, that goes on to the next slot where one is taken."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> GramTable:
        size = 1 << (2 * len(keys)).bit_length()
        table = cls(np.full(size, -1, np.int64), np.zeros(size))
        left, at = np.arange(len(keys)), table.slots(keys)
        while len(left):
            free = table.keys[at] < 0
            table.keys[at[free]] = keys[left[free]]
            placed = table.keys[at] == keys[left]
            table.values[at[placed]] = values[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) % size
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ mixed >> np.uint64(32)) & np.uint64(len(self.keys) - 1)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, NaN where the table has none."""
        found = np.full(len(keys), np.nan)
        left, at = np.arange(len(keys)), self.slots(keys)
        while len(left):
            own = self.keys[at]
            same = own == keys[left]
            found[left[same]] = self.values[at[same]]
            on = ~same & (own >= 0)
            left, at = left[on], (at[on] + 1) & (len(self.keys) - 1)
        return found

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum of the predictions held for each text; the other grams and the ends of each text's run of them."""
        data, at, owner = marked_bytes(texts)
        keys = grams(data, at)
        found = self.find(keys)
        other = np.flatnonzero(np.isnan(found))
        sums = np.bincount(owner, np.nan_to_num(found), len(texts))
        return sums, keys[other], np.searchsorted(owner[other], np.arange(len(texts) + 1))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct grams of each few megabytes of text, with their counts."""
    for batch in batches:
        for part in text_parts(batch.column("text"), PART_BYTES):
            data, at, _ = marked_bytes(part)
            found = np.sort(grams(data, at))
            first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
            counts = np.diff(np.append(first, len(found)))
            yield pa.RecordBatch.from_arrays([pa.array(found[first]), pa.array(counts)], ["gram", "n"])


def predictions(texts: DataFrame, training: DataFrame) -> DataFrame:
    """``(gram, asked, score)`` for each distinct gram of ``texts``: how often it occurs, and the
    log10 probability of its last byte after the others, by the model of ``training``.

    Both frames have a column ``text`` without nulls.
    """
    none = F.lit(0).cast("long")
    known = training.select("text").mapInArrow(_count_grams, "gram long, n long").select("gram", "n", none.alias("asked"))
    asked = texts.select("text").mapInArrow(_count_grams, "gram long, n long").select("gram", none.alias("n"), F.col("n").alias("asked"))
    longest = known.union(asked).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))

    # Each byte after each context of up to ORDER bytes; n is 0 where only ``texts`` have it.
    levels = F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("level")
    suffix = F.expr("gram & (shiftleft(1L, 8 * (level + 1)) - 1)")
    edges = longest.select("gram", "n", "asked", levels).groupBy("level", suffix.alias("key")).agg(F.sum("n").alias("n"), F.sum("asked").alias("asked"))
    edges = stored(edges, "byte-contexts")
    outer = edges.select((F.col("level") + 1).alias("level"), F.col("key").alias("shorter"), F.col("n").alias("outer_n"))
    edges = edges.withColumn("shorter", F.expr("key & (shiftleft(1L, 8 * level) - 1)")).join(outer, ["level", "shorter"], "left")
    edges = edges.withColumn("context", F.expr("shiftright(key, 8)"))

    nodes = edges.groupBy("level", "context").agg(
        F.sum("n").alias("total"), F.count_if(F.col("n") > 0).alias("kinds"), F.sum(F.when(F.col("n") > 0, F.col("outer_n"))).alias("excluded")
    )
    outer = nodes.select((F.col("level") + 1).alias("level"), F.col("context").alias("shorter"), F.col("total").alias("outer_total"), F.col("kinds").alias("outer_kinds"))
    nodes = nodes.withColumn("shorter", F.expr("context & (shiftleft(1L, 8 * (level - 1)) - 1)")).join(outer, ["level", "shorter"], "left").drop("shorter")

    new = F.col("outer_kinds") - F.col("kinds")
    rest = F.col("outer_total") - F.col("excluded") + new
    seen, seen_outside = F.col("n") > 0, F.col("outer_n") > 0
    weight, outer_weight = F.col("total") + F.col("kinds"), F.col("outer_total") + F.col("outer_kinds")
    wanted = edges.where(f"n = 0 or level = {ORDER} and asked > 0").join(nodes, ["level", "context"])
    wanted = stored(wanted.select(
        "level", "key", "shorter", "asked", seen.alias("seen"), (F.col("total") > 0).alias("known"),
        # What this context gives, what the next shorter one gives after an escape, and what that gives when asked first.
        F.when(seen, F.log10("n") - F.log10(weight)).otherwise(F.coalesce(F.log10("kinds") - F.log10(weight), F.lit(0.0))).alias("own"),
        F.coalesce(F.when(seen_outside, F.log10("outer_n") - F.log10(rest)).when(new > 0, F.log10(new) - F.log10(rest)), F.lit(0.0)).alias("escaped"),
        F.coalesce(F.when(seen_outside, F.log10("outer_n") - F.log10(outer_weight)), F.lit(0.0)).alias("outside"),
    ), "byte-predictions")

    # Bytes that a context has not seen, from the shortest context on; ``below`` has those the next shorter one has not seen either.
    below = None
    for level in range(ORDER + 1):
        here = wanted.where((F.col("level") == level) & ~F.col("seen"))
        if below is None:
            after, first = F.lit(UNSEEN), F.lit(UNSEEN)
        else:
            here = here.join(below, "shorter", "left")
            after = F.col("escaped") + F.coalesce("below_after", F.lit(0.0))
            first = F.col("outside") + F.coalesce("below_first", F.lit(0.0))
        first = F.when(F.col("known"), F.col("own") + after).otherwise(first)
        here = here.select("key", "asked", after.alias("after"), first.alias("first"))
        below = here.select(F.col("key").alias("shorter"), F.col("after").alias("below_after"), F.col("first").alias("below_first"))
    direct = wanted.where(F.col("seen")).select(F.col("key").alias("gram"), "asked", F.col("own").alias("score"))
    return stored(direct.union(here.select("key", "asked", "first")), "gram-scores")


def frequent_grams(predicted: DataFrame, most: int) -> GramTable:
    """The predictions asked most often, ``most`` or fewer: none left out is asked more often than one of them."""
    band = F.floor(4 * F.log2("asked"))
    bands = sorted(predicted.groupBy(band.alias("band")).count().collect(), reverse=True)  # at most four per power of two
    room = np.cumsum([row["count"] for row in bands]) <= most
    if not room.any():
        return GramTable.of(np.zeros(0, np.int64), np.zeros(0))
    held = predicted.where(band >= bands[int(room.sum()) - 1]["band"]).select("gram", "score").toArrow()
    return GramTable.of(np.asarray(held.column("gram")), np.asarray(held.column("score")))
