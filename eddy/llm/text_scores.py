"""Scoring documents by how well a model of the other documents predicts them.

Each document gets its log10 probability under the byte model of
``partial_matching`` and, as a plain yardstick, under smoothed word frequencies.
Both cover all training text: what is frequent travels to the tasks as tables of
limited size, the rest of a document's words and byte contexts meet their counts
and predictions in a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import partial_matching
from eddy.llm.documents import fold, read_documents, string_buffers, text_parts
from eddy.llm.repetition import word_hashes, word_spans
from eddy.session import new_work_path

#: Bytes of text that a task works on at a time.
PART_BYTES = 1 << 20
HELD_OUT_FOLDS = 5
FREQUENT_WORDS = 1 << 17
#: Stands for the end of a text among word hashes.
END = 0


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, the letters A to Z in lower case, and the text it is in."""
    raw, ends = string_buffers(texts)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    starts, stops = word_spans(raw, ends)
    hashes = word_hashes(raw, starts, stops).view(np.int64)
    return hashes, np.searchsorted(ends, starts, side="right") - 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_parts(batch.column("text"), PART_BYTES):
            words, counts = np.unique(hashed_words(part)[0], return_counts=True)
            words, counts = np.append(words, END), np.append(counts, len(part))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


def _score(held: Broadcast[partial_matching.GramTable], frequent: np.ndarray, logs: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score texts; words that are not ``frequent`` (sorted, with their ``logs``) and grams that are not ``held`` are handed on."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_parts(batch.column("text"), PART_BYTES):
                size = len(part)
                words, owner = hashed_words(part)
                words, owner = np.append(words, np.full(size, END)), np.append(owner, np.arange(size))
                at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
                known = frequent[at] == words
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(owner[rare], kind="stable")]
                ends = np.searchsorted(owner[rare], np.arange(size + 1))
                score, grams, gram_ends = held.value.scores(part)
                yield pa.RecordBatch.from_pydict({
                    "row": batch.column("row").slice(start, size),
                    "doc_id": batch.column("doc_id").slice(start, size),
                    "n_tokens": pa.array(np.bincount(owner, minlength=size)),
                    "known": pa.array(np.bincount(owner[known], minlength=size)),
                    "logs": pa.array(np.bincount(owner[known], logs[at[known]], size), pa.float64()),
                    "score": pa.array(score, pa.float64()),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[rare])),
                    "grams": pa.ListArray.from_arrays(pa.array(gram_ends, pa.int32()), pa.array(grams)),
                })
                start += size

    return scored


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) by models of the texts of ``training``.

    ``score`` is the byte model's log10 probability of the text. ``base_score`` adds
    up ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over its words and its end, where c
    is a word's count among the N training words and V the number of distinct ones.
    An empty or null text has its end alone; without training rows every count is 0.
    """
    spark = docs.sparkSession
    words_path, scores_path = new_work_path(spark, "word-counts"), new_work_path(spark, "text-scores")
    texts = training.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted.write.parquet(words_path)
    counts = spark.read.schema("word long, n long").parquet(words_path)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = np.log10(total + 0.5 * (distinct + 1))

    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    frequent = top["word"].to_numpy(np.int64) if len(top) else np.array([np.iinfo(np.int64).min])
    logs = np.log10(top["n"].to_numpy(float) + 0.5) - scale if len(top) else np.zeros(1)

    schema = "row long, doc_id long, n_tokens long, known long, logs double, score double, rare array<long>, grams array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    predicted = partial_matching.predictions(rows, texts)
    held = spark.sparkContext.broadcast(partial_matching.frequent_grams(predicted, partial_matching.FREQUENT_GRAMS))
    rows.mapInArrow(_score(held, frequent, logs), schema).write.parquet(scores_path)
    scored = spark.read.schema(schema).parquet(scores_path)

    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - F.lit(float(scale))).alias("more_logs")
    )
    grams = scored.select("row", F.explode("grams").alias("gram")).join(predicted, "gram").groupBy("row").agg(F.sum("score").alias("more_score"))
    both = scored.drop("rare", "grams").join(rare, "row", "left").join(grams, "row", "left")
    return both.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by models of the documents outside the held-out fold."""
    docs = read_documents(spark, base_dir)
    held_out = fold("doc_id", HELD_OUT_FOLDS) == 1
    scored = score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
