"""Counts that streams keep between micro-batches; all rows are made up."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from compare import spark_rows
from eddy.operators.running import running_totals_from_counts
from eddy.sources.text import stream_text_lines
from eddy.streaming import jobs

#: Files of made-up lines; words span the files, and one file adds none.
FILES = ["a b a\n" * 4, "\n".join(["c", "a", "b b"]) + "\n", "--\n", "a a c\n" * 3]


def _stream(spark, folder, job):
    """Land the files in two steps and read each as a micro-batch, with a restart between the steps."""
    os.makedirs(f"{folder}/landing")
    for i, text in enumerate(FILES):
        with open(f"{folder}/landing/{i}.txt", "w") as out:
            out.write(text)
        os.utime(f"{folder}/landing/{i}.txt", (1_700_000_000 + i,) * 2)
        if i % 2:
            job(stream_text_lines(spark, f"{folder}/landing", files_per_batch=1), f"{folder}/out", f"{folder}/checkpoint")
    # Keyed state would add files for each of its partitions to every micro-batch.
    assert not os.path.exists(f"{folder}/checkpoint/state")


def _words():
    return collections.Counter(w for text in FILES for w in text.split() if w != "--")


def test_blocks_span_micro_batches(spark, scratch_dir):
    _stream(spark, scratch_dir, jobs.word_blocks)
    want = [(w, i, 5, f"({w},5)") for w, n in _words().items() for i in range(1, n // 5 + 1)]
    assert spark_rows(jobs.word_blocks_result(spark, f"{scratch_dir}/out")) == sorted(want, key=repr)


def test_totals_are_kept_between_micro_batches(spark, scratch_dir):
    _stream(spark, scratch_dir, jobs.word_totals)
    got = jobs.word_totals_result(spark, f"{scratch_dir}/out")
    assert got.columns == ["word", "n"]
    assert spark_rows(got) == sorted(_words().items(), key=repr)


def test_tokens_of_replayed_records_count_once(spark, scratch_dir):
    for i, offsets in enumerate([range(6), range(3, 9), range(9)]):
        rows = [("wordfeed", 0, o, bytearray(b"a,b" if o % 2 else b"a")) for o in offsets] + [("other", 0, 50 + i, bytearray(b"a"))]
        records = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, value BINARY")
        records.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        for job in (jobs.token_totals, jobs.token_running_totals):
            feed = jobs.stream_parquet(spark, f"{scratch_dir}/feed", records.schema, files_per_batch=1)
            job(feed, f"{scratch_dir}/{job.__name__}", f"{scratch_dir}/{job.__name__}-checkpoint")
            assert not os.path.exists(f"{scratch_dir}/{job.__name__}-checkpoint/state")
    assert spark_rows(jobs.token_totals_result(spark, f"{scratch_dir}/token_totals")) == [("a", 9), ("b", 4)]
    want = [(t, i, f"({t},{i})") for t, n in (("a", 9), ("b", 4)) for i in range(1, n + 1)]
    assert spark_rows(jobs.token_running_totals_result(spark, f"{scratch_dir}/token_running_totals")) == sorted(want, key=repr)


def test_running_totals_go_on_after_those_before(spark):
    counts = spark.createDataFrame([("a", 0, 9), ("b", 5, 12), ("c", 4, 4), ("d", 3, 4)], "k STRING, before BIGINT, n BIGINT")
    got = running_totals_from_counts(counts, key="k", count="n", before="before", chunk=3)
    want = counts.where("n > before").select("k", F.explode(F.sequence(F.col("before") + 1, "n")))
    assert spark_rows(got) == spark_rows(want)
