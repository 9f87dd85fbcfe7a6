"""Queries without reference SQL, checked against plain-Python models on small tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pytest

import brute as B
from compare import norm, spark_rows
from eddy.plans import cells, events, text, topics

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def base_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _sorted(items):
    return sorted((tuple(norm(v) for v in r) for r in items), key=repr)


def test_explode_comma_tokens(spark, base_dir):
    assert spark_rows(topics.explode_comma_tokens(spark, base_dir)) == _sorted(B.wordfeed_tokens(base_dir))


def test_keyed_totals(spark, base_dir):
    counts = collections.Counter(t[3] for t in B.wordfeed_tokens(base_dir))
    assert spark_rows(topics.keyed_totals(spark, base_dir)) == _sorted(counts.items())


def test_topic_word_count_rows_are_totals_one_to_count(spark, base_dir, scratch_dir):
    counts = collections.Counter(t[3] for t in B.wordfeed_tokens(base_dir))
    want = [(tok, i, f"({tok},{i})") for tok, c in counts.items() for i in range(1, c + 1)]
    got = topics.job_topic_word_count(spark, base_dir, out=os.path.join(scratch_dir, "wc"))
    assert spark_rows(got) == _sorted(want)


def test_trending_tokens(spark, base_dir):
    size = 300_000_000
    windows = collections.defaultdict(collections.Counter)
    for r in B.distinct_records(base_dir, "wordfeed"):
        if r["value"] is not None:
            windows[B.micros(r["timestamp"]) // size].update(t for t in B.decode(r["value"]).split(",") if t)
    want = []
    for w, counts in windows.items():
        ranked = sorted(counts.items(), key=lambda c: (-c[1], c[0].encode()))[:10]
        for i, (token, n) in enumerate(ranked, 1):
            before = windows[w - 1][token] if w - 1 in windows else 0
            want.append((("ts", w * size), ("ts", (w + 1) * size), i, token, n, norm(n / counts.total()), before))
    assert spark_rows(topics.job_trending_tokens(spark, base_dir)) == sorted(want, key=repr)


def test_topic_decode_string(spark, base_dir):
    want = [
        (r["topic"], r["partition"], r["offset"], B.decode(r["key"]), B.decode(r["value"]))
        for r in B.distinct_records(base_dir)
    ]
    assert spark_rows(topics.topic_decode_string(spark, base_dir)) == _sorted(want)


def test_json_k_window_sum(spark, base_dir):
    agg = collections.defaultdict(lambda: [0, 0, 0])
    for r in B.distinct_records(base_dir, "metrics.json"):
        w = B.micros(r["timestamp"]) // 60_000_000 * 60_000_000
        k = B.json_k(r["value"])
        agg[w][0] += 1
        if k is not None:
            agg[w][1] += 1
            agg[w][2] += k
    want = [(("ts", w), n, valid, s) for w, (n, valid, s) in agg.items()]
    assert spark_rows(topics.json_k_window_sum(spark, base_dir)) == sorted(want, key=repr)


def test_topic_decode_json_k_matches_rule(spark, base_dir):
    got = {(r.partition, r.offset): r.k_int for r in topics.topic_decode_json(spark, base_dir).collect()}
    want = {(r["partition"], r["offset"]): B.json_k(r["value"]) for r in B.distinct_records(base_dir, "metrics.json")}
    assert got == want


def _relative_errors(pairs):
    return [abs(est - exact) / exact for exact, est in pairs if exact]


def _assert_sketch_bound(pairs):
    errors = _relative_errors(pairs)
    assert max(errors, default=0) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_distinct_keys_per_topic(spark, base_dir):
    exact = collections.defaultdict(lambda: [0, set()])
    for r in B.distinct_records(base_dir):
        if r["key"] is None:
            continue
        w = B.micros(r["timestamp"]) // 3_600_000_000
        exact[(r["topic"], w)][0] += 1
        exact[(r["topic"], w)][1].add(bytes(r["key"]))
    got = {(r.topic, B.micros(r.window_start) // 3_600_000_000): (r.n, r.approx_keys)
           for r in topics.approx_distinct_keys_per_topic(spark, base_dir).collect()}
    assert set(got) == set(exact)
    assert all(got[k][0] == v[0] for k, v in exact.items())
    _assert_sketch_bound([(len(v[1]), got[k][1]) for k, v in exact.items()])


def test_approx_distinct_words_per_window(spark, base_dir):
    exact = collections.defaultdict(lambda: [0, set()])
    for r in B.rows(base_dir, "text_lines"):
        w = B.micros(r["received_at"]) // 60_000_000
        exact[w][0] += 1
        exact[w][1].update(B.words(r["line"]))
    got = {B.micros(r.window_start) // 60_000_000: (r.lines, r.approx_words)
           for r in text.approx_distinct_words_per_window(spark, base_dir).collect()}
    assert set(got) == set(exact)
    assert all(got[w][0] == v[0] for w, v in exact.items())
    _assert_sketch_bound([(len(v[1]), got[w][1]) for w, v in exact.items()])


def test_approx_delay_quantiles_rank_bound(spark, base_dir):
    delays = collections.defaultdict(list)
    for r in B.rows(base_dir, "keyed_events"):
        if r["event_time"] is not None:
            delays[r["device_id"]].append(B.floor_div(B.micros(r["arrival_time"]) - B.micros(r["event_time"]), 1000))
    got = {r.device_id: r for r in events.approx_delay_quantiles(spark, base_dir).collect()}
    assert set(got) == set(delays)
    for dev, values in delays.items():
        values.sort()
        n = len(values)
        row = got[dev]
        assert row.n == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= slack


def test_approx_heavy_tokens_bounds(spark, base_dir):
    counts = collections.Counter(t[3] for t in B.wordfeed_tokens(base_dir))
    total = sum(counts.values())
    got = {r.token: r.approx_n for r in topics.approx_heavy_tokens(spark, base_dir).collect()}
    for tok, c in counts.items():
        if c >= 0.001 * total:
            assert tok in got
        if c < 0.0005 * total:
            assert tok not in got
    assert all(abs(got[t] - counts[t]) <= 0.0005 * total for t in got)


def test_explode_words(spark, base_dir):
    want = [
        (r["file_name"], r["line_no"], pos, w, 1)
        for r in B.rows(base_dir, "text_lines")
        for pos, w in enumerate(B.words(r["line"]))
    ]
    assert spark_rows(text.explode_words(spark, base_dir)) == _sorted(want)


def test_delimited_stream_source(spark, base_dir):
    files = collections.defaultdict(dict)
    for r in B.rows(base_dir, "text_lines"):
        files[r["file_name"]][(r["line_no"], r["line"])] = r["line"]
    want = []
    for name, lines in files.items():
        content = "\n".join(v for _, v in sorted(lines.items()))
        parts = content.split("\\W+")
        if parts[-1] == "":
            parts.pop()
        want += [(name, i + 1, p) for i, p in enumerate(parts)]
    assert spark_rows(text.delimited_stream_source(spark, base_dir)) == _sorted(want)


def _puts(base_dir):
    good, bad = [], []
    for r in B.rows(base_dir, "cell_puts"):
        parsed = B.parse_pairs(r["line"])
        if parsed is None:
            bad.append((r["put_id"], r["line"], r["put_time"], "too_few_fields"))
        elif parsed[0] == "":
            bad.append((r["put_id"], r["line"], r["put_time"], "empty_row_key"))
        else:
            good.append((parsed[0], parsed[1], r["put_time"], r["put_id"]))
    return good, bad


def test_cell_puts_quarantine(spark, base_dir, scratch_dir):
    _, bad = _puts(base_dir)
    got = cells.cell_puts_quarantine(spark, base_dir, out=os.path.join(scratch_dir, "q"))
    assert spark_rows(got) == _sorted(bad)


def _cells(base_dir):
    return {(r["row_key"], r["family"], r["qualifier"], r["version"]): r["value"] for r in B.rows(base_dir, "cells")}


def test_wide_column_upsert(spark, base_dir, scratch_dir):
    good, _ = _puts(base_dir)
    table = dict(_cells(base_dir))
    best = {}
    for row_key, value, put_time, put_id in good:
        cell = (row_key, "cf_info", "name", B.micros(put_time) // 1000)
        if cell not in best or put_id > best[cell][1]:
            best[cell] = (value, put_id)
    table.update({cell: v for cell, (v, _) in best.items()})
    want = [(rk, f, q, ver, v) for (rk, f, q, ver), v in table.items()]
    got = cells.wide_column_upsert(spark, base_dir, out=os.path.join(scratch_dir, "u"))
    assert spark_rows(got) == _sorted(want)


def test_job_wide_column_load(spark, base_dir, scratch_dir):
    good, _ = _puts(base_dir)
    current = {}
    for (rk, f, q, ver), v in _cells(base_dir).items():
        if (rk, f, q) not in current or ver > current[(rk, f, q)][1]:
            current[(rk, f, q)] = (v, ver)
    last = {}
    for row_key, value, put_time, put_id in good:
        if row_key not in last or (put_time, put_id) > last[row_key][1:]:
            last[row_key] = (value, put_time, put_id)
    for row_key, (value, put_time, _) in last.items():
        ver = B.micros(put_time) // 1000
        cell = (row_key, "cf_info", "name")
        if cell not in current or ver >= current[cell][1]:
            current[cell] = (value, ver)
    want = [(rk, f, q, v, ver) for (rk, f, q), (v, ver) in current.items()]
    got = cells.job_wide_column_load(spark, base_dir, out=os.path.join(scratch_dir, "l"))
    assert spark_rows(got) == _sorted(want)


def test_word_blocks_and_window_counts(spark, base_dir):
    from eddy.tables import read_table

    lines = read_table(spark, base_dir, "text_lines")
    counts = collections.Counter(w for r in B.rows(base_dir, "text_lines") for w in B.words(r["line"]))
    want = [(w, i, 5, f"({w},5)") for w, c in counts.items() for i in range(1, c // 5 + 1)]
    assert spark_rows(text.word_count_blocks(lines)) == _sorted(want)
    per_window = collections.Counter()
    for r in B.rows(base_dir, "text_lines"):
        start = B.micros(r["received_at"]) // 2_000_000 * 2_000_000
        for w in B.words(r["line"]):
            per_window[(w, start)] += 1
    want = [(w, ("ts", s), ("ts", s + 2_000_000), n, f"({w},{n})") for (w, s), n in per_window.items()]
    assert spark_rows(text.word_window_counts(lines, "2 seconds")) == sorted(want, key=repr)


@pytest.mark.parametrize("rows_per_part", [300, 1_000_000])
def test_job_topic_metric_join(spark, base_dir, rows_per_part):
    metrics = {}
    for r in B.distinct_records(base_dir, "metrics.json"):
        k = B.json_k(r["value"], 64)
        if r["key"] is not None and k is not None:
            metrics.setdefault(bytes(r["key"]), []).append((r["timestamp"], r["partition"], r["offset"], k))
    want = []
    for r in B.distinct_records(base_dir, "wordfeed"):
        if r["key"] is None:
            continue
        near = [m for m in metrics.get(bytes(r["key"]), []) if dt.timedelta() <= r["timestamp"] - m[0] <= dt.timedelta(minutes=10)]
        time, partition, offset, k = max(near, default=(None,) * 4)
        want.append((r["partition"], r["offset"], bytes(r["key"]), norm(r["timestamp"]), k, partition, offset, norm(time)))
    assert spark_rows(topics.job_topic_metric_join(spark, base_dir, rows_per_part=rows_per_part)) == sorted(want, key=repr)
