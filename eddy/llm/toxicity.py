"""Toxicity scores from character n-grams weighted by naive Bayes log-count ratios.

A document is the set of its character n-grams, hashed into buckets. For each
bucket the share of toxic documents that hold it, over the share of others, gives
a log-count ratio; a logistic regression over features scaled by these ratios
makes the score. N-grams catch inflected and misspelt forms of a word.

The model is fitted on at most ``max_rows`` labelled rows, taken in the order of a
hash of their id, so its cost does not grow with the corpus. Every document is
then scored, over its whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.documents import fold, read_documents, text_parts
from eddy.session import new_work_path

SIZES = (3, 4, 5)
BUCKET_BITS = 20
MAX_ROWS = 20_000
MAX_FEATURES = 4_096
THRESHOLD = 0.7
HELD_OUT_FOLDS = 3


@dataclass
class ToxicityModel:
    """The weight of each bucket (mostly zero) and the intercept of the log odds."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; an empty text has the intercept's."""
        logits = np.full(len(texts), self.intercept)
        for row, bucket in distinct_buckets(texts, self.weights != 0):
            np.add.at(logits, row, self.weights[bucket])
        return chance(logits)


def chance(logits: np.ndarray) -> np.ndarray:
    """Probability of log odds, which are held within what a double can tell from 0 and 1."""
    return 1 / (1 + np.exp(-np.clip(logits, -36, 36)))


def distinct_buckets(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, bucket)`` once for each bucket that a text's n-grams fall into, limited to ``wanted`` buckets."""
    done = 0
    for part in text_parts(texts, 1 << 22):
        lowered = [text.lower() for text in part.to_pylist()]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        rows = np.repeat(np.arange(len(lowered), dtype=np.int32), [len(text) for text in lowered])
        found = []
        state = np.zeros(len(codes), np.uint32)
        for size in range(1, max(SIZES) + 1):
            stop = len(codes) - size + 1
            if stop <= 0:
                break
            state = state[:stop] * np.uint32(0x01000193) + codes[size - 1 :]
            if size not in SIZES:
                continue
            bucket = (state ^ np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
            whole = rows[:stop] == rows[size - 1 :]
            at = np.flatnonzero(whole if wanted is None else whole & wanted[bucket])
            found.append(rows[at].astype(np.int64) << BUCKET_BITS | bucket[at])
        keys = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
        yield (keys >> BUCKET_BITS) + done, keys & ((1 << BUCKET_BITS) - 1)
        done += len(lowered)


# --- fitting ---------------------------------------------------------------


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per bucket and label within a task."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        labels = np.asarray(batch.column("label"), np.int64)
        for row, bucket in distinct_buckets(batch.column("text")):
            for label in (0, 1):
                counts[label] += np.bincount(bucket[labels[row] == label], minlength=1 << BUCKET_BITS)
    there = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(own[there]) for own in counts)], ["bucket", "clean", "toxic"])


def _held_features(bucket_of: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Which of the chosen buckets each document holds."""
    wanted = np.zeros(1 << BUCKET_BITS, bool)
    wanted[bucket_of] = True

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buckets = (np.concatenate(own) for own in zip(*distinct_buckets(batch.column("text"), wanted), strict=True))
            ends = np.searchsorted(rows, np.arange(len(batch) + 1))
            features = pa.array(np.searchsorted(bucket_of, buckets), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), features)], ["label", "features"]
            )

    return held


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression on sparse features, by adaptive gradient steps."""
    base = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    weights, intercept = np.zeros(width), float(base)
    first, second = np.zeros(width + 1), np.zeros(width + 1)
    for turn in range(1, 401):
        logits = np.bincount(rows, values * weights[columns], len(labels)) + intercept
        error = chance(logits) - labels
        slope = np.append(np.bincount(columns, values * error[rows], width) + penalty * weights, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.05 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - float(move[-1])
    return weights, intercept


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit on labelled documents: ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label`` (0 or 1).

    Rows with a null id or label are left out; of repeated ids the highest label
    counts. Without both labels the model gives every text the same score.
    """
    spark = docs.sparkSession
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    path = new_work_path(spark, "toxicity-sample")
    sampled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    sampled.select("label", "text").write.parquet(path)
    sample = spark.read.schema("label int, text string").parquet(path)

    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not (clean and toxic):
        return ToxicityModel(weights, float(np.log((toxic + 1) / (clean + 1))))

    counts = sample.mapInArrow(_count_buckets, "bucket long, clean long, toxic long").groupBy("bucket")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
    spread = F.abs(F.col("toxic") / toxic - F.col("clean") / clean)
    best = counts.select("bucket", ratio.alias("ratio"), (F.abs(ratio) * spread).alias("evidence"))
    rows = sorted(best.orderBy(F.desc("evidence"), "bucket").limit(max_features).select("bucket", "ratio").collect())
    buckets, ratios = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows])

    held = sample.mapInArrow(_held_features(buckets), "label int, features array<int>").toPandas()
    features = [np.asarray(own, np.int64) for own in held["features"]]
    columns = np.concatenate(features)
    owner = np.repeat(np.arange(len(features)), [len(own) for own in features])
    own, intercept = fit_logistic(owner, columns, ratios[columns], held["label"].to_numpy(), len(buckets))
    weights[buckets] = own * ratios
    return ToxicityModel(weights, intercept)


# --- scoring ---------------------------------------------------------------


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Toxicity of a text column, from 0 to 1. A null text scores like an empty one."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.fill_null("")))

    return scored(text)


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id`` and the toxicity label of the labelled documents."""
    return spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out fold."""
    docs = read_documents(spark, base_dir)
    model = fit(docs, read_labels(spark, base_dir).where(fold("doc_id", HELD_OUT_FOLDS) != 1))
    scored = docs.select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 1).alias("held_out"), toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
