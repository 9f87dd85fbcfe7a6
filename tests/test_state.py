"""Keyed state processors give the same rows whatever the micro-batch cuts."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from eddy.streaming import state


class _State:
    """A stand-in for Spark's GroupState, made up for the test."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), max_size=40)
cuts = st.lists(st.integers(1, 7), min_size=1, max_size=40)


def _batches(vals, sizes):
    i = 0
    for k in sizes * (len(vals) + 1):
        if i >= len(vals):
            return
        part = vals[i : i + k]
        yield pd.DataFrame(
            {"seq": range(i, i + len(part)), "v": pd.array(part, dtype="Int64"), "event_id": range(i + 1, i + len(part) + 1)}
        )
        i += k


@settings(max_examples=200, deadline=None)
@given(vals=values, sizes=cuts, size=st.integers(1, 6))
def test_count_windows_do_not_depend_on_cuts(vals, sizes, size):
    process, memory, got = state.count_windows(["seq"], "v", "event_id", size, "k"), _State(), []
    for batch in _batches(vals, sizes):
        for out in process(("x",), iter([batch]), memory):
            got += [tuple(map(int, r)) for r in out[["window_no", "total", "first_event_id"]].itertuples(index=False)]
    want = [
        (w + 1, sum(v or 0 for v in vals[w * size : (w + 1) * size]), w * size + 1) for w in range(len(vals) // size)
    ]
    assert got == want


@settings(max_examples=200, deadline=None)
@given(vals=values, sizes=cuts)
def test_running_sum_does_not_depend_on_cuts(vals, sizes):
    process, memory, got = state.running_sum(["seq"], "v", ["event_id"]), _State(), []
    for batch in _batches(vals, sizes):
        for out in process(("x",), iter([batch]), memory):
            got += [int(t) for t in out["total"]]
    running, want = 0, []
    for v in vals:
        running += v or 0
        want.append(running)
    assert got == want


@settings(max_examples=200, deadline=None)
@given(counts=st.lists(st.integers(1, 12), max_size=20), size=st.integers(1, 6))
def test_occurrence_totals_and_blocks(counts, size):
    totals, blocks, t_state, b_state = state.occurrence_totals("w"), state.completed_blocks("w", size), _State(), _State()
    got_totals, got_blocks = [], []
    for c in counts:
        frame = pd.DataFrame({"w": ["x"] * c})
        for out in totals(("x",), iter([frame]), t_state):
            got_totals += list(out["total"])
        for out in blocks(("x",), iter([frame]), b_state):
            got_blocks += list(out["window_no"])
    n = sum(counts)
    assert got_totals == list(range(1, n + 1))
    assert got_blocks == list(range(1, n // size + 1))


@settings(max_examples=200, deadline=None)
@given(vals=values, sizes=cuts, size=st.integers(1, 6), slide=st.integers(1, 4))
def test_sliding_count_windows_do_not_depend_on_cuts(vals, sizes, size, slide):
    process, memory, got = state.sliding_count_windows(["seq"], "v", size, slide, "k"), _State(), []
    for batch in _batches(vals, sizes):
        for out in process(("x",), iter([batch]), memory):
            got += [tuple(map(int, r)) for r in out[["record_no", "total", "n"]].itertuples(index=False)]
    plain = [v or 0 for v in vals]
    want = [(k, sum(plain[max(0, k - size) : k]), min(k, size)) for k in range(slide, len(vals) + 1, slide)]
    assert got == want


def test_a_frequent_key_comes_in_bounded_frames():
    rows = pd.DataFrame({"w": ["a"] * 50_000})
    for process, last in ((state.occurrence_totals("w"), 50_000), (state.completed_blocks("w", 2), 25_000)):
        frames = list(process(("a",), iter([rows]), _State()))
        assert max(map(len, frames)) <= state.ROWS_PER_FRAME
        assert pd.concat(frames).iloc[:, 1].tolist() == list(range(1, last + 1))
