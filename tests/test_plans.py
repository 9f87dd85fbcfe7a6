"""Plan shape: batch operators stay in the JVM, and no full input meets a single task.

A single-partition exchange is allowed only above an aggregate (for example the
small per-bucket table of a running aggregate), never directly over a scan.
"""

from __future__ import annotations

import os

import pytest

from eddy.plans import cells, events, hashes, text, topics

BATCH_QUERIES = [
    (events, "running_reduce"),
    (events, "count_window_tumbling"),
    (events, "count_window_sliding"),
    (events, "count_window_global"),
    (events, "bounded_watermark"),
    (events, "late_data_filter"),
    (events, "event_time_window"),
    (events, "event_lateness_profile"),
    (events, "session_window_summary"),
    (events, "window_sum"),
    (events, "approx_delay_quantiles"),
    (topics, "keyed_totals"),
    (topics, "topic_start_position"),
    (topics, "json_k_window_sum"),
    (topics, "approx_heavy_tokens"),
    (topics, "topic_partition_lag"),
    (cells, "row_value_concat"),
    (cells, "wide_column_scan"),
    (hashes, "job_file_to_hash"),
    (text, "delimited_stream_source"),
    (text, "approx_distinct_words_per_window"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_over_raw_rows(plan: str) -> bool:
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1 :]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "HashAggregate" in below or "ObjectHashAggregate" in below or "Window" in below:
                break
            if "Scan" in below:
                return True
    return False


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_batch_plan_shape(spark, data_root, monkeypatch, module, name):
    # Small buckets give the small table the many-bucket plan that large inputs get;
    # an input that fits one bucket is rightly handled by one task.
    monkeypatch.setattr(events, "ROWS_PER_PART", 50)
    df = getattr(module, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not _single_partition_over_raw_rows(plan), plan


def test_scan_prunes_columns_and_pushes_family_filter(spark, data_root):
    df = cells.wide_column_scan(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,cf_info)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<row_key:string,family:string,qualifier:string,value:string,version:bigint>" in scan


def _full_exchanges_over_scans(plan: str) -> int:
    """Exchanges whose input is raw scanned rows (no partial aggregate in between)."""
    lines = plan.splitlines()
    count = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for below in lines[i + 1 :]:
            if len(below) - len(below.lstrip(" :+-")) <= depth:
                break
            if "HashAggregate" in below or "Exchange" in below:
                break
            if "FileScan" in below:
                count += 1
                break
    return count


def test_running_aggregate_shuffles_input_once(spark, data_root, monkeypatch):
    monkeypatch.setattr(events, "ROWS_PER_PART", 50)
    df = events.running_reduce(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert _full_exchanges_over_scans(plan) == 1, plan
    assert "partial_sum" in plan


def test_token_queries_read_only_the_columns_they_use(spark, data_root):
    from eddy.plans import topics as topic_plans

    plan = _plan(topic_plans.keyed_totals(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in scan
    assert "PushedFilters: [IsNotNull(topic), In(topic, [wordfeed])]" in scan or "EqualTo(topic,wordfeed)" in scan


def test_archive_queries_shrink_records_before_removing_copies(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for query in (topics.topic_window_counts, topics.json_k_window_sum):
        plan = query(spark, base)._jdf.queryExecution().optimizedPlan().toString()
        copies = next(line for line in plan.splitlines()[::-1] if "Aggregate [" in line)
        assert "value#" not in copies
    plan = topics.topic_start_position(spark, base)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [") < plan.index("Join Inner") and "offset#" in plan[plan.index("Join Inner"):].splitlines()[0]
