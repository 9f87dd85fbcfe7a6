"""Each query with reference SQL equals DuckDB's result over the same tables.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import inspect
import os

import pytest


from compare import duck_rows, spark_rows
from eddy.plans import cells, events, hashes, text, topics

MODULES = [events, topics, cells, hashes, text]


def _is_query(module, name: str) -> bool:
    fn = getattr(module, name, None)
    return callable(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]


def _cases():
    """Every ``NAME_SQL`` constant that sits beside a query function ``name``."""
    for module in MODULES:
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if _is_query(module, name):
                    yield pytest.param(module, name, getattr(module, attr), id=name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", list(_cases()))
def test_query_matches_reference_sql(spark, data_root, folder, module, name, sql):
    base_dir = os.path.join(data_root, folder)
    got = spark_rows(getattr(module, name)(spark, base_dir))
    want = duck_rows(sql, base_dir)
    assert len(got) == len(want)
    assert got == want


PREFIX_QUERIES = [
    "running_reduce", "count_window_tumbling", "count_window_sliding", "count_window_global",
    "bounded_watermark", "watermark_trace", "late_data_filter", "late_rows_report",
    "event_lateness_profile", "event_time_window", "job_event_time_report", "session_window_summary",
]


@pytest.mark.parametrize("name", PREFIX_QUERIES)
def test_small_buckets_give_the_same_result(spark, data_root, monkeypatch, name):
    """With more than 150 rows the input is cut into parts, and keys span several."""
    monkeypatch.setattr(events, "ROWS_PER_PART", 150)
    base_dir = os.path.join(data_root, "sf0.01")
    got = spark_rows(getattr(events, name)(spark, base_dir))
    assert got == duck_rows(getattr(events, name.upper() + "_SQL"), base_dir)


def test_lag_history_with_small_buckets(spark, data_root):
    base_dir = os.path.join(data_root, "sf0.01")
    got = spark_rows(topics.topic_lag_history(spark, base_dir, rows_per_part=40))
    assert got == duck_rows(topics.TOPIC_LAG_HISTORY_SQL, base_dir)
