"""From raw documents to packed training rows.

Toxic documents go, one document of each group of near copies stays, passages that
the corpus repeats are cut out, personal data is masked, and what is left is packed
into rows of token ids. Each stage reads what the stage before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import near_duplicates, packing, personal_data, repeated_text, toxicity
from eddy.llm.components import stored


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text and its length; other columns stay."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that a model of the labelled ones does not find toxic."""
    model = toxicity.fit(docs, toxicity.read_labels(spark, base_dir))
    return docs.where(toxicity.toxicity(model, "text") < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages out that occur more than once in the corpus."""
    cut = repeated_text.remove_repeats(docs)
    text = repeated_text.whole_characters(F.col("without_repeats.kept"))
    return _with_text(cut, text).drop("without_repeats")


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    field = personal_data.fit_on(docs.select("text"))
    return _with_text(docs, personal_data.redacted(field, "text"))


def pack_rows(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents' token ids into rows of 1,024."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_rows),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), "corpus")
    return docs
