"""Queries over landed text lines (``text_lines``).

``text_lines`` holds one row per line of the files landed in a folder:
``file_name``, ``line_no``, ``line`` and ``received_at`` (the processing time
at which the line arrived).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import words
from eddy.functions.time import epoch_ms
from eddy.operators.running import running_totals_from_counts
from eddy.operators.watermarks import with_window
from eddy.sources.text import records_from_lines
from eddy.tables import TEXT_LINES, read_table

# Record separator of the delimited stream: the four characters \W+, literally.
DEFAULT_SEPARATOR = "\\W+"


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TEXT_LINES)


def line_words(lines: DataFrame, text: str = "line") -> DataFrame:
    """One row per word of each line: ``pos`` (from 0), ``word`` and ``n = 1``."""
    return lines.select("*", F.posexplode(words(text)).alias("pos", "word")).withColumn("n", F.lit(1).cast("long"))


def explode_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``(word, 1)`` row per word of each landed line."""
    return line_words(_lines(spark, base_dir)).select("file_name", "line_no", "pos", "word", "n")


# Words of each landed line in DuckDB: an empty line is one empty word; else the
# final run of non-word characters is dropped and the rest split on such runs.
LINE_WORDS_SQL = r"""
WITH x AS (
  SELECT file_name, line_no, received_at,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split_regex(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS words
  FROM text_lines)
SELECT file_name, line_no, received_at, i AS pos, words[i + 1] AS word FROM x, range(len(words)) r(i)
"""

EXPLODE_WORDS_SQL = (
    "SELECT file_name, line_no, pos, word, 1 AS n FROM (" + LINE_WORDS_SQL + ")"
)


def stamp_arrival_time(spark: SparkSession, base_dir: str, clock: str = "received_at") -> DataFrame:
    """Pair each line, as its key, with its arrival time from the ``clock`` column."""
    return _lines(spark, base_dir).select(
        F.col("line").alias("key"), F.col(clock).alias("ts"), epoch_ms(clock).alias("ms")
    )


STAMP_ARRIVAL_TIME_SQL = """
SELECT line AS key, received_at AS ts, epoch_us(received_at) // 1000 AS ms FROM text_lines
"""


def delimited_stream_source(spark: SparkSession, base_dir: str, separator: str = DEFAULT_SEPARATOR) -> DataFrame:
    """Split each landed file's content into records on a literal separator string."""
    distinct_lines = _lines(spark, base_dir).select("file_name", "line_no", "line").distinct()
    return records_from_lines(distinct_lines, separator)


DELIMITED_STREAM_SOURCE_SQL = r"""
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM text_lines),
c AS (SELECT file_name, string_agg(line, chr(10) ORDER BY line_no, line) AS content FROM d GROUP BY file_name),
s AS (SELECT file_name, string_split(content, '\W+') AS parts FROM c),
t AS (SELECT file_name, i + 1 AS rec_no, parts[i + 1] AS value, len(parts) AS n FROM s, range(len(parts)) r(i))
SELECT file_name, rec_no, value FROM t WHERE NOT (rec_no = n AND value = '')
"""


def word_window_counts(lines: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Occurrences of each word per window of ``received_at``, with a ``(word,n)`` line."""
    counted = (
        with_window(line_words(lines), "received_at", size, slide)
        .groupBy("word", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.withColumn("line", F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n"), F.lit(")")))


def word_count_blocks(lines: DataFrame, size: int = 5) -> DataFrame:
    """Each completed block of ``size`` occurrences of a word: ``window_no``, ``n``, ``line``.

    A word seen ``c`` times completes blocks ``1..c div size`` whatever the line
    order, so blocks are generated from the word counts.
    """
    counts = line_words(lines).groupBy("word").agg(F.floor(F.count(F.lit(1)) / size).alias("_eddy_blocks"))
    blocks = running_totals_from_counts(counts, key="word", count="_eddy_blocks").withColumnRenamed(
        "total", "window_no"
    )
    line = F.concat(F.lit("("), F.col("word"), F.lit(f",{size})"))
    return blocks.select("word", "window_no", F.lit(size).cast("long").alias("n"), line.alias("line"))


def approx_distinct_words_per_window(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Per window of processing time: lines, and an estimate of distinct words (HyperLogLog++).

    Each line is exploded with its position; position 0 (or no word at all)
    stands for the line itself, so lines and words are counted in one pass.
    """
    lines = with_window(_lines(spark, base_dir), "received_at", size)
    exploded = lines.select("window_start", F.posexplode_outer(words("line")).alias("pos", "word"))
    return exploded.groupBy("window_start").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("lines"),
        F.approx_count_distinct("word", 0.01).alias("approx_words"),
    )
