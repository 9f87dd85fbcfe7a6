"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a longest stretch of words that repeats with its smallest period at least
``PERIODS`` times. Whatever a run's period, it holds a whole block of a fitting power of
two in length that occurs again one period later. So at each scale the text is cut into
blocks, and each block is laid over the words that follow it: the squared differences at
all distances come from one convolution, done with exact integers modulo a prime, and
are zero where the block occurs again. These distances are tried word by word and extended
to both sides, which also rules out sums that are zero by chance.

Stretches that a run of a shorter period covers are left out at greater scales, where
they could only give multiples of that period.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eddy.llm.documents import joined_words, string_buffers, text_parts
from eddy.llm.repetition import word_hashes, word_spans

LEAST_LENGTH = 24
PERIODS = 3
#: A prime with roots of unity for blocks of up to 2**26 words, and a generator of its group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Array elements that one step of the convolution works on, unless a single block has more.
ELEMENTS = 1 << 18
RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


# --- convolution -----------------------------------------------------------


@lru_cache(maxsize=128)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def _reduced(sums: np.ndarray) -> np.ndarray:
    """Numbers below twice the prime, modulo the prime."""
    return np.minimum(sums, sums - np.uint64(PRIME))  # a negative difference wraps round to a huge number


def number_transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result stands in bit-reversed order."""
    shape, size = rows.shape, rows.shape[1]
    while size > 1:
        halves = rows.reshape(-1, 2, size // 2)
        low, high = halves[:, 0], halves[:, 1]
        rows = np.stack([_reduced(low + high), (low + np.uint64(PRIME) - high) * _roots(size, False) % np.uint64(PRIME)], axis=1)
        size //= 2
    return rows.reshape(shape)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """Undo ``number_transform``."""
    shape, size = rows.shape, 2
    while size <= shape[1]:
        halves = rows.reshape(-1, 2, size // 2)
        low, high = halves[:, 0], halves[:, 1] * _roots(size, True) % np.uint64(PRIME)
        rows = np.stack([_reduced(low + high), _reduced(low + np.uint64(PRIME) - high)], axis=1)
        size *= 2
    return rows.reshape(shape) * np.uint64(pow(shape[1], -1, PRIME)) % np.uint64(PRIME)


def _occurrences(values: np.ndarray, at: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks at ``at`` and distances from ``low`` up to ``high`` at which their squared differences are zero."""
    width = high - low + block - 1
    size = 1 << (width - 1).bit_length()
    step = max(1, ELEMENTS // size)
    starts, distances = [at[:0]], [at[:0]]
    for part in (at[i : i + step] for i in range(0, len(at), step)):
        blocks, windows = np.zeros((2, len(part), size), np.uint64)
        blocks[:, :block] = values[part[:, None] + np.arange(block - 1, -1, -1)]
        windows[:, :width] = values[np.minimum(part[:, None] + low + np.arange(width), len(values) - 1)]
        products = inverse_transform(number_transform(blocks) * number_transform(windows) % np.uint64(PRIME))[:, block - 1 : width]
        squares = np.cumsum(windows[:, :width] * windows[:, :width] % np.uint64(PRIME), axis=1)
        sums = squares[:, block - 1 :].copy()
        sums[:, 1:] -= squares[:, : width - block]
        own = (blocks * blocks % np.uint64(PRIME)).sum(axis=1, keepdims=True)
        row, shift = np.nonzero((sums + own + np.uint64(2) * (np.uint64(PRIME) - products)) % np.uint64(PRIME) == 0)
        starts.append(part[row])
        distances.append(shift + low)
    return np.concatenate(starts), np.concatenate(distances)


# --- runs ------------------------------------------------------------------


def _agree(words: np.ndarray, at: np.ndarray, distance: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each place, how many of the ``steps`` from it on hold the word that stands ``distance`` later."""
    count = np.zeros(len(at), np.int64)
    most = max(1, ELEMENTS // len(steps))
    for i in range(0, len(at), most):
        here = np.clip(at[i : i + most, None] + steps, 0, len(words) - 1)
        there = np.minimum(here + distance[i : i + most, None], len(words) - 1)
        differ = words[here] != words[there]
        count[i : i + most] = np.where(differ.any(axis=1), differ.argmax(axis=1), len(steps))
    return count


def _extended(words: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of the stretches around blocks that occur again at a distance."""
    forward = np.arange(block)
    real = _agree(words, at, distance, forward) == block
    order = np.lexsort((at[real], distance[real]))
    at, distance = at[real][order], distance[real][order]
    new = np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(at) != block)])[: len(at)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    period = distance[first]
    left = _agree(words, at[first] - 1, period, -forward)
    right = _agree(words, at[last] + block, period, forward)
    # Neighbouring blocks that agree as well were left out for belonging to a shorter period.
    whole = (left < block) & (right < block)
    start = at[first] - left
    return np.stack([start, at[last] + block + right - start + period, period], axis=1)[whole]


def find_runs(words: np.ndarray, longest: int, least_length: int = LEAST_LENGTH) -> np.ndarray:
    """All runs in a sequence of numbers as rows ``(start, length, period)``, by start, then period.

    The first and the last number, and any that part two texts, occur only once.
    ``longest`` is the length of the longest text.
    """
    size = len(words)
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    gap = np.full(size, size)  # words until the same word comes again
    gap[order[:-1][same]] = np.diff(order)[same]
    values = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
    values %= np.uint64(PRIME)

    runs = np.zeros((0, 3), np.int64)
    covered = np.zeros(size, np.int64)  # how far the runs that began reach
    low, block = 1, 1 << ((least_length + 1) // PERIODS).bit_length() - 1
    while PERIODS * low <= longest:
        high = 2 * block
        widest = gap[: size - size % block].reshape(-1, block).max(axis=1)
        at = np.flatnonzero(widest < high) * block
        at = at[covered[at] < at + high - 1 + block]
        at, distance = _occurrences(values, at, block, low, high)
        new = covered[at] < at + distance + block
        found = _extended(words, at[new], distance[new], block)
        found = found[found[:, 1] >= np.maximum(least_length, PERIODS * found[:, 2])]
        runs = np.concatenate([runs, found])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.concatenate([[True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)])[: len(runs)]]
        covered[:] = 0
        np.maximum.at(covered, runs[:, 0], runs[:, 0] + runs[:, 1])
        covered = np.maximum.accumulate(covered)
        low, block = high, high
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array, least_length: int) -> pa.StructArray:
    raw, ends = string_buffers(texts)
    starts, stops = word_spans(raw, ends)
    owner = np.searchsorted(ends, starts, side="right") - 1
    counts = np.bincount(owner, minlength=len(texts))
    kinds, codes = np.unique(word_hashes(raw, starts, stops), return_inverse=True)
    # One number of its own stands before each text and one after the last.
    place = np.arange(len(starts)) + owner + 1
    words = np.arange(len(starts) + len(texts) + 1) + len(kinds)
    words[place] = codes
    heads = np.cumsum(counts + 1) - counts
    runs = find_runs(words, int(counts.max(initial=0)), least_length)

    row = np.searchsorted(heads, runs[:, 0], side="right") - 1
    turns = np.zeros(len(words) + 1, np.int64)
    np.add.at(turns, runs[:, 0] + runs[:, 2], 1)
    np.add.at(turns, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(turns)[place] == 0
    runs = pa.StructArray.from_arrays([pa.array(side) for side in (runs[:, 0] - heads[row], runs[:, 1], runs[:, 2])], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), runs)
    return pa.StructArray.from_arrays([pa.array(counts), runs, joined_words(raw, starts[kept], stops[kept], owner[kept], len(texts))], ["n_words", "runs", "collapsed"])


def periodic_runs(text: str | Column, least_length: int = LEAST_LENGTH) -> Column:
    """The periodic runs of each text, and the text with each run collapsed to its first period.

    A run is a stretch of at least ``least_length`` words, and of ``PERIODS`` of its smallest
    periods, that no neighbouring word extends. Returns ``n_words``, ``runs`` (``start``
    as word number from 0, ``length`` and ``period`` in words) by start, then period, and
    ``collapsed``: the words outside the later periods of all runs, joined by one space.
    A null text counts as empty: no words, no runs, and an empty text.
    """

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        parts = [_collapse(part, least_length) for part in text_parts(texts.fill_null(""), 1 << 20)]
        return pa.concat_arrays(parts or [_collapse(texts.cast(pa.string()), least_length)])

    return found(text)


def strongest(runs: str | Column) -> Column:
    """The run with the most periods, exactly compared; of equal ones the first. Null without runs."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, lambda best, run: F.when(better(best, run), run).otherwise(best))
