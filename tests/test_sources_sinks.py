"""Sources and sinks: missing tables, refused paths, line positions across file splits."""

from __future__ import annotations

import os

import pytest

from eddy.session import LISTING_TASKS_KEY, configure
from eddy.sinks.text import read_lines, write_lines
from eddy.sources.tables import open_cell_table
from eddy.sources.text import read_text_lines, stream_text_lines


def test_missing_cell_table_is_created_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cells")
    assert open_cell_table(spark, path).count() == 0
    assert os.path.isdir(path)
    assert open_cell_table(spark, path).columns == ["row_key", "family", "qualifier", "value", "version"]


def test_text_sink_refuses_an_existing_path(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines")
    df = spark.createDataFrame([("(a,1)",), ("(b,2)",)], "line string")
    write_lines(df, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_lines(df, path)
    assert sorted(os.listdir(path)) == before
    assert sorted(r.line for r in read_lines(spark, path).collect()) == ["(a,1)", "(b,2)"]


def test_line_numbers_across_many_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    lines = [f"line {i}\twith text {'x' * (i % 97)}" for i in range(20000)]
    lines[5] = ""
    lines[7] = "ends with cr\r"
    with open(os.path.join(folder, "big.txt"), "w", newline="") as handle:
        handle.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "small.txt"), "w", newline="") as handle:
        handle.write("one\r\ntwo\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        got = read_text_lines(spark, folder).select("file_path", "line_no", "value").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    big = sorted((r.line_no, r.value) for r in got if r.file_path.endswith("big.txt"))
    want = [(i + 1, v[:-1] if v.endswith("\r") else v) for i, v in enumerate(lines)]
    assert big == want
    assert sorted((r.line_no, r.value) for r in got if r.file_path.endswith("small.txt")) == [(1, "one"), (2, "two")]


def test_delimited_files_split_on_a_literal_separator(spark, scratch_dir):
    from eddy.sources.text import read_delimited_records

    folder = os.path.join(scratch_dir, "delimited")
    os.makedirs(folder)
    # \W+ below is four literal characters; records keep their newlines.
    with open(os.path.join(folder, "a.txt"), "w", newline="") as handle:
        handle.write("a b\\W+c\nd\\W+")
    got = sorted((r.rec_no, r.value) for r in read_delimited_records(spark, folder, "\\W+").collect())
    assert got == [(1, "a b"), (2, "c\nd")]


def test_export_of_a_missing_cell_table_is_empty(spark, scratch_dir):
    from eddy.plans import cells

    out = cells.job_wide_column_export(spark, scratch_dir, out=os.path.join(scratch_dir, "export"))
    assert out.count() == 0
    assert os.path.isdir(os.path.join(scratch_dir, "cells.parquet"))
    assert read_lines(spark, os.path.join(scratch_dir, "export", "lines")).count() == 0


def test_folder_names_stay_text(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    stream = stream_text_lines(spark, str(landing), folder_columns=("file_name",))
    assert dict(stream.dtypes)["file_name"] == "string"
    (landing / "file_name=0001").mkdir()
    (landing / "file_name=0001" / "part.txt").write_text("one\ntwo\n")
    lines = read_text_lines(spark, str(landing), folder_columns=("file_name",))
    assert sorted(map(tuple, lines.select("file_name", "line_no", "value").collect())) == [("0001", 1, "one"), ("0001", 2, "two")]
    seen = []
    run = stream.writeStream.foreachBatch(lambda batch, _: seen.extend(batch.select("file_name", "value").collect()))
    run.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sorted(map(tuple, seen)) == [("0001", "one"), ("0001", "two")]


def test_many_files_are_looked_up_by_few_tasks(spark):
    session = spark.newSession()
    session.conf.unset(LISTING_TASKS_KEY)
    assert int(configure(session).conf.get(LISTING_TASKS_KEY)) < 100
    session.conf.set(LISTING_TASKS_KEY, "7")
    assert configure(session).conf.get(LISTING_TASKS_KEY) == "7"
