"""Suffix arrays by two-stage sorting.

A suffix is either smaller than the one that starts a byte later, or greater.
Only the smaller ones are sorted directly. One scan over the buckets of first
bytes, from the smallest on, then puts each greater suffix in place: it follows
the order of the suffixes that start a byte after it.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the suffix after them; the last is not."""
    if not len(text):
        return np.zeros(0, bool)
    turns = np.flatnonzero(text[1:] != text[:-1])
    run = np.searchsorted(turns, np.arange(len(text)))
    rising = np.append(text[turns] < text[turns + 1], False)
    return rising[run]


def sort_directly(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes at ``at`` by their first ``depth`` bytes, zeros standing after the end."""
    if not len(at):
        return at
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, depth)[at]
    return at[np.argsort(rows.view(f"S{depth}").ravel(), kind="stable")]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of a byte array, ordered by their first ``depth`` bytes."""
    size = len(text)
    smaller = smaller_than_next(text)
    totals = np.bincount(text, minlength=256)
    greater = np.bincount(text[~smaller], minlength=256)
    heads = np.cumsum(totals) - totals
    array = np.full(size, -1, np.int64)
    direct = sort_directly(text, np.flatnonzero(smaller), depth)
    within = np.arange(len(direct)) - np.searchsorted(text[direct], text[direct])
    array[heads[text[direct]] + greater[text[direct]] + within] = direct
    tails = heads.copy()
    if size:
        array[tails[text[-1]]] = size - 1
        tails[text[-1]] += 1
    for byte in np.flatnonzero(totals):
        start, stop = heads[byte], tails[byte]
        while start < stop:  # suffixes that repeat their first byte induce others of this bucket
            _induce(text, array, tails, smaller, array[start:stop])
            start, stop = stop, tails[byte]
        _induce(text, array, tails, smaller, array[heads[byte] + greater[byte] : heads[byte] + totals[byte]])
    return array


def _induce(text: np.ndarray, array: np.ndarray, tails: np.ndarray, smaller: np.ndarray, sorted_part: np.ndarray) -> None:
    """Append the greater suffixes one byte before a sorted part to their buckets, in its order."""
    before = sorted_part[sorted_part > 0] - 1
    before = before[~smaller[before]]
    if not len(before):
        return
    first = text[before]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    within = np.arange(len(first)) - np.searchsorted(first, first)
    array[tails[first] + within] = before
    tails += np.bincount(first, minlength=256)


def equal_prefixes(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the common prefix of the suffixes at ``a`` and ``b`` has ``length`` bytes or more."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8).view("<u8")[:, 0]
    counted = np.uint64((1 << 8 * min(length, 8)) - 1)
    equal = np.ones(len(a), bool)
    for step in (*range(0, length - 8, 8), max(length - 8, 0)):
        live = np.flatnonzero(equal)
        equal[live] = (words[a[live] + step] ^ words[b[live] + step]) & counted == 0
    return equal
