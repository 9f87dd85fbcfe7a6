"""Reading the ``documents`` table and small helpers the operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than the space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of the documents table; a null text reads as empty."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def fold(column: str, modulus: int) -> F.Column:
    """The fold of a row: crc32 of the id as text, modulo ``modulus`` (null ids count as empty text)."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without nulls, and the offsets of its values in them."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)


def text_parts(texts: pa.Array, max_bytes: int = 1 << 24) -> Iterator[pa.Array]:
    """Cut an array of texts into parts of about ``max_bytes``; a longer text stands alone."""
    ends = string_buffers(texts)[1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield texts.slice(start, stop - start)
        start = stop


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Cut a batch where ``text_parts`` cuts its texts."""
    start = 0
    for part in text_parts(batch.column(column), max_bytes):
        yield batch.slice(start, len(part))
        start += len(part)


def joined_words(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The given words of each text, joined by one space; a text without any is empty."""
    more = np.append(owner[1:] == owner[:-1], False)[: len(starts)]  # a word of the same text follows, so a byte does
    steps = np.zeros(len(raw) + 2, np.int8)
    np.add.at(steps, starts, 1)
    np.add.at(steps, stops + more, -1)
    out = np.append(raw, np.uint8(32))
    out[stops[more]] = 32
    out = out[np.cumsum(steps[:-1], dtype=np.int8).astype(bool)]
    sizes = np.bincount(owner, stops - starts + more, texts).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(out))).cast(pa.string())
