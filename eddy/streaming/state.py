"""Keyed state processors for ``applyInPandasWithState``.

Each processor gets one key's rows of a micro-batch (as pandas frames) and the
key's state from earlier batches, emits result rows and saves the new state.
Rows of one batch are put in the key's order (``order`` columns) first; order
across batches is the order in which the source delivers them. State never
expires, as in a reduce that runs forever; a key's state is a few numbers.

These run in Python workers, fed by Arrow batches, only for the per-key step
that Spark's built-in streaming operators cannot express: an output row per
input record carrying a running value.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd

# Spark's Arrow serializer concatenates empty frames when a key has no output,
# which pandas reports as a FutureWarning in every Python worker; the results
# are not affected, so the message is muted where these processors run.
warnings.filterwarnings(
    "ignore", message="The behavior of DataFrame concatenation with empty or all-NA entries", category=FutureWarning
)

# Rows in one frame of generated output.
ROWS_PER_FRAME = 16384


def _concat(frames: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = list(frames)
    return pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]


def running_sum(order: list[str], value: str, passthrough: list[str], out: str = "total"):
    """Emit, per record, the key's running sum of ``value`` (nulls add nothing).

    State: ``(total,)``. Output columns: key columns, ``passthrough``, ``out``.
    """

    def process(key, frames, state):
        rows = _concat(frames).sort_values(order, kind="stable")
        before = state.get[0] if state.exists else 0
        sums = before + rows[value].fillna(0).astype("int64").cumsum()
        state.update((int(sums.iloc[-1]),))
        frame = rows[passthrough].copy()
        frame[out] = sums.to_numpy()
        yield frame

    return process


def count_windows(order: list[str], value: str, first: str, size: int, key_name: str):
    """Tumbling count windows of ``size`` records per key, carried across batches.

    State: ``(count, partial_total, first_of_window)``. Emits one row per window
    completed in this batch: key, ``window_no``, ``total``, ``first_<first>``.
    """

    def process(key, frames, state):
        rows = _concat(frames).sort_values(order, kind="stable")
        count, partial, first_id = state.get if state.exists else (0, 0, None)
        values = rows[value].fillna(0).astype("int64").to_numpy()
        ids = rows[first].astype("int64").to_numpy()
        # Record positions continue from the state; window w holds positions w*size+1 .. (w+1)*size.
        windows = (count + np.arange(len(values), dtype="int64")) // size
        base = count // size
        local = windows - base
        sums = np.zeros(int(local.max()) + 1 if len(local) else 0, dtype="int64")
        np.add.at(sums, local, values)
        firsts = np.full(len(sums), -1, dtype="int64")
        present, first_index = np.unique(local, return_index=True)
        firsts[present] = ids[first_index]
        if count % size:
            sums[0] += partial
            firsts[0] = first_id
        total_after = count + len(values)
        complete = (base + np.arange(len(sums)) + 1) * size <= total_after
        if total_after % size:
            state.update((total_after, int(sums[-1]), int(firsts[-1])))
        else:
            state.update((total_after, 0, None))
        yield pd.DataFrame(
            {
                key_name: [key[0]] * int(complete.sum()),
                "window_no": (base + np.nonzero(complete)[0] + 1).astype("int64"),
                "total": sums[complete],
                f"first_{first}": firsts[complete],
            }
        )

    return process


def sliding_count_windows(order: list[str], value: str, size: int, slide: int, key_name: str):
    """Sliding count windows per key: at every ``slide``-th record, the sum of the last ``size``.

    State: ``(count, tail)`` where ``tail`` holds the key's last ``size - 1``
    values. Emits key, ``record_no``, ``total`` and ``n`` (records in the window,
    fewer than ``size`` for the first windows).
    """

    def process(key, frames, state):
        rows = _concat(frames).sort_values(order, kind="stable")
        count, tail = state.get if state.exists else (0, [])
        tail = list(tail or [])
        values = np.concatenate([np.array(tail, dtype="int64"), rows[value].fillna(0).astype("int64").to_numpy()])
        sums = np.concatenate([[0], np.cumsum(values)])
        first_no = count - len(tail) + 1
        ends = np.arange(-(-(count + 1) // slide) * slide, count + len(rows) + 1, slide, dtype="int64")
        end_idx = ends - first_no + 1
        start_idx = np.maximum(end_idx - size, 0)
        n = np.minimum(ends, size)
        state.update((count + len(rows), [int(x) for x in values[-(size - 1):]] if size > 1 else []))
        yield pd.DataFrame(
            {
                key_name: [key[0]] * len(ends),
                "record_no": ends,
                "total": (sums[end_idx] - sums[start_idx]).astype("int64"),
                "n": n.astype("int64"),
            }
        )

    return process


def _numbered(key_name: str, key, name: str, first: int, last: int) -> Iterator[pd.DataFrame]:
    """Rows ``(key, first) .. (key, last)`` in frames of bounded size, so a frequent key needs no more memory."""
    for start in range(first, max(last, first) + 1, ROWS_PER_FRAME):
        numbers = np.arange(start, min(start + ROWS_PER_FRAME, last + 1), dtype="int64")
        yield pd.DataFrame({key_name: [key[0]] * len(numbers), name: numbers})


def occurrence_totals(key_name: str):
    """Running count per key emitting one row per occurrence: totals ``before+1 .. before+k``.

    State: ``(count,)``. Output columns: key, ``total``.
    """

    def process(key, frames, state):
        seen = sum(len(f) for f in frames)
        before = state.get[0] if state.exists else 0
        state.update((before + seen,))
        yield from _numbered(key_name, key, "total", before + 1, before + seen)

    return process


def completed_blocks(key_name: str, size: int):
    """Count occurrences per key and emit each block of ``size`` completed in this batch.

    State: ``(count,)``. Output columns: key, ``window_no``.
    """

    def process(key, frames, state):
        seen = sum(len(f) for f in frames)
        before = state.get[0] if state.exists else 0
        after = before + seen
        state.update((after,))
        yield from _numbered(key_name, key, "window_no", before // size + 1, after // size)

    return process
