"""Quality rules on repetition within a text, from a suffix array over its words.

Sorting all suffixes puts repeated passages next to each other; where neighbours
share a common prefix, that passage is repeated. The union of all such passages
gives the share of the text that is repetition, the longest prefix its longest
repeat. Suffixes of many texts are sorted at once; none reaches into the next.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.documents import read_documents, string_buffers, text_parts

SYMBOLS = "#*$%&|<>"
#: Length in words of the windows that count as repeated words.
WINDOW = 8
MIN_WORDS = 20
#: Repeats shorter than this many words are ordinary phrases.
SHORTEST_REPEAT = 5
MAX_COVERED = 0.3
MAX_REPEAT = 50

_INDEX_BITS = 22


# --- words -----------------------------------------------------------------


def is_space(raw: np.ndarray) -> np.ndarray:
    """Bytes that part words: the space and the controls 9 to 13."""
    return (raw == 32) | ((raw >= 9) & (raw <= 13))


def word_spans(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; no word crosses a text's end."""
    inside = ~is_space(raw)
    before = np.concatenate([[False], inside[:-1]]) if len(raw) else inside
    cut = ends[:-1][ends[:-1] < len(raw)]
    before[cut] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.append(~inside[1:], True) if len(raw) else inside
    after[cut[cut > 0] - 1] = True
    return starts, np.flatnonzero(inside & after) + 1


def word_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    place = np.zeros(len(raw), np.int64)
    place[starts[0] :] = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    longest = int(lengths.max())
    powers = np.cumprod(np.full(longest + 1, 0x9E3779B97F4A7C15, np.uint64))
    terms = (raw.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, longest)]
    terms[is_space(raw)] = 0
    return np.add.reduceat(terms, starts)


# --- suffix array ----------------------------------------------------------


def _ranks(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order ``at`` by ``keys`` and give equal keys the position of their first in that order."""
    if keys.max(initial=0) >> (62 - _INDEX_BITS) or len(keys) >> _INDEX_BITS:
        order = np.argsort(keys, kind="stable")
    else:  # sorting keys that carry their index is several times faster
        order = np.sort(keys << _INDEX_BITS | np.arange(len(keys))) & ((1 << _INDEX_BITS) - 1)
    ranked = keys[order]
    new = np.flatnonzero(np.concatenate([[len(keys) > 0], ranked[1:] != ranked[:-1]]))
    return at[order], np.repeat(new, np.diff(np.append(new, len(keys))))


def repeated_lengths(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from it on that its text holds elsewhere too.

    Suffixes are sorted by prefix doubling: each pass doubles the words compared
    and keeps only suffixes that still equal another. The ranks of all passes then
    give the common prefix of neighbours in the suffix array.
    """
    size = len(words)
    longest = np.zeros(size, np.int64)
    if size < 2:
        return longest
    # Words of one text that stand alone in it end every passage.
    _, codes = np.unique(words, return_inverse=True)
    at, first = _ranks(owner.astype(np.int64) * (int(codes.max()) + 1) + codes, np.arange(size))
    rank = np.empty(size, np.int64)
    rank[at] = first
    suffixes = rank.copy()
    levels, step = [rank], 1
    while True:
        shared = np.bincount(suffixes, minlength=size)[suffixes] > 1
        open_at = np.flatnonzero(shared)
        if not len(open_at):
            break
        ahead = open_at + step
        following = np.where((ahead < size) & (owner[np.minimum(ahead, size - 1)] == owner[open_at]), levels[-1][np.minimum(ahead, size - 1)] + 1, 0)
        group = suffixes[open_at]
        ordered, place = ranks_in_groups(group, following, open_at)
        suffixes = suffixes.copy()
        suffixes[ordered] = place
        levels.append(suffixes)
        step *= 2
    array = np.empty(size, np.int64)
    array[suffixes] = np.arange(size)
    left, right = array[:-1], array[1:]
    common = _common_prefixes(levels, owner, left, right)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def ranks_in_groups(group: np.ndarray, following: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank suffixes within their groups by what follows; ranks are positions in the suffix array."""
    order = np.lexsort((following, group))
    group, following = group[order], following[order]
    new = np.concatenate([[True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])])
    heads = np.flatnonzero(new)
    opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    inside = heads - opens[np.searchsorted(opens, heads, side="right") - 1]
    return at[order], np.repeat(group[heads] + inside, np.diff(np.append(heads, len(group))))


def _common_prefixes(levels: list[np.ndarray], owner: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Words that each pair of suffixes has in common, from the ranks of all passes."""
    size = len(owner)
    common = np.zeros(len(left), np.int64)
    live = np.flatnonzero(levels[0][left] == levels[0][right])
    a, b = left[live].copy(), right[live].copy()
    text = owner[a]
    for power in range(len(levels) - 1, -1, -1):
        inside = (a < size) & (b < size)
        x, y = np.minimum(a, size - 1), np.minimum(b, size - 1)
        same = inside & (owner[x] == text) & (owner[y] == text) & (levels[power][x] == levels[power][y]) & (x != y)
        moved = np.where(same, 1 << power, 0)
        a, b = a + moved, b + moved
        common[live] += moved
    return common


# --- rules -----------------------------------------------------------------


@dataclass(frozen=True)
class RepetitionLimits:
    """Texts beyond these limits are rejected; lengths are in words."""

    shortest_repeat: int = SHORTEST_REPEAT
    max_covered: float = MAX_COVERED
    max_repeat: int = MAX_REPEAT


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie in the union of the spans."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def _per_text(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[ends])


def text_measures(texts: pa.Array, shortest_repeat: int = SHORTEST_REPEAT) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    raw, ends = string_buffers(texts)
    starts, stops = word_spans(raw, ends)
    owner = np.searchsorted(ends, starts, side="right") - 1
    words = np.searchsorted(owner, np.arange(len(texts) + 1))
    repeats = repeated_lengths(word_hashes(raw, starts, stops), owner)
    windows = np.flatnonzero(repeats >= WINDOW)
    passages = np.flatnonzero(repeats >= shortest_repeat)
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True
    lines = ([line for line in text.split("\n") if line.strip(" \t\n\v\f\r")] for text in texts.to_pylist())
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner, repeats)
    return {
        "n_words": np.diff(words),
        "word_chars": _per_text(~is_space(raw) & (raw & 0xC0 != 0x80), ends),
        "n_symbols": _per_text(symbol[raw], ends),
        "n_dup_lines": np.array([len(own) - len(set(own)) for own in lines], np.int64),
        "n_repeat_words": _per_text(covered(windows, np.full(len(windows), WINDOW), len(starts)), words),
        "n_covered": _per_text(covered(passages, repeats[passages], len(starts)), words),
        "longest_repeat": longest,
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat")


def measures(text: Column | str, shortest_repeat: int = SHORTEST_REPEAT) -> Column:
    """A struct of counts for a text column; a null or empty text counts nothing.

    ``n_covered`` is the number of words in repeats of ``shortest_repeat`` words
    or more, ``longest_repeat`` the length of the longest.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in MEASURES) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        parts = [text_measures(part, shortest_repeat) for part in text_parts(texts.fill_null(""), 1 << 22)]
        columns = [np.concatenate([np.zeros(0, np.int64), *(part[name] for part in parts)]) for name in MEASURES]
        return pa.StructArray.from_arrays([pa.array(own, pa.int64()) for own in columns], list(MEASURES))

    return measured(text)


def repetition_ok(limits: RepetitionLimits = RepetitionLimits(), of: str = "") -> Column:
    """Whether the measures (columns, or fields of the struct ``of``) keep within the limits."""
    words, repeated, longest = (F.col(f"{of}.{name}" if of else name) for name in ("n_words", "n_covered", "longest_repeat"))
    return (repeated <= limits.max_covered * words) & (longest <= limits.max_repeat)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict for every document: too short, too repetitive, or kept."""
    found = read_documents(spark, base_dir).select("doc_id", measures("text").alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = found.withColumn("base_failed", failed).withColumn("kept", ~failed & repetition_ok())
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_covered", "longest_repeat")
