"""Queries over key-value import lines (``hash_lines``) and hash contents (``hash_entries``).

Import lines read ``field,value`` and are ordered by ``(file_name, line_no)``;
a later line for a field replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import drop_line_break_cr
from eddy.operators import keyed_tables as K
from eddy.session import new_work_path
from eddy.sinks.tables import write_table
from eddy.sinks.text import read_lines, write_lines
from eddy.tables import HASH_ENTRIES, HASH_LINES, read_table

DISPLAY_NAMES = "display_names"
LINE_ORDER = ["file_name", "line_no"]


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, HASH_LINES)


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, HASH_ENTRIES)


def parse_key_value(spark: SparkSession, base_dir: str, drop_bad: bool = False) -> DataFrame:
    """Split ``field,value`` lines into their first two fields, flagging short lines.

    With ``drop_bad`` the short lines are left out instead of flagged.
    """
    parsed = K.parse_pairs(_lines(spark, base_dir), "line").select(
        "file_name", "line_no", "field_key", "field_value", "ok"
    )
    return parsed.where(F.col("ok")) if drop_bad else parsed


PARSE_KEY_VALUE_SQL = """
WITH p AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts,
         regexp_replace(line, ',+$', '') = '' AND line <> '' AS only_commas
  FROM hash_lines)
SELECT file_name, line_no,
       CASE WHEN NOT only_commas AND len(parts) >= 2 THEN parts[1] END AS field_key,
       CASE WHEN NOT only_commas AND len(parts) >= 2 THEN parts[2] END AS field_value,
       NOT only_commas AND len(parts) >= 2 AS ok
FROM p
"""


def last_line_values(lines: DataFrame, text) -> DataFrame:
    """Per field, the value and position of its last good line."""
    good = K.parse_pairs(lines, text).where(F.col("ok"))
    return K.last_value_per_field(good, LINE_ORDER, extra=LINE_ORDER)


def hash_upsert(
    spark: SparkSession, base_dir: str, hash_name: str = DISPLAY_NAMES, out: str | None = None
) -> DataFrame:
    """Reduce import lines to the last value per field, as written into one hash.

    The result is written with overwrite semantics, so replaying the same lines
    gives the same table.
    """
    last = last_line_values(_lines(spark, base_dir), drop_line_break_cr("line")).select(
        F.lit(hash_name).alias("hash"),
        F.col("field_key").alias("field"),
        F.col("field_value").alias("value"),
        "file_name",
        "line_no",
    )
    return write_table(last, out or new_work_path(spark, "hash-upsert"), mode="overwrite")


HASH_UPSERT_SQL = r"""
WITH p AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, ',*\r?$', ''), ',') AS parts
  FROM hash_lines WHERE regexp_replace(line, ',*\r?$', '') <> '')
SELECT 'display_names' AS hash, parts[1] AS field,
       arg_max(parts[2], (file_name, line_no)) AS value,
       arg_max(file_name, (file_name, line_no)) AS file_name,
       arg_max(line_no, (file_name, line_no)) AS line_no
FROM p WHERE len(parts) >= 2 GROUP BY parts[1]
"""


def hash_export(
    spark: SparkSession, base_dir: str, hash_name: str = DISPLAY_NAMES, out: str | None = None
) -> DataFrame:
    """Export one hash as ``field,value`` lines to a text sink; return the lines read back."""
    entries = _entries(spark, base_dir).where(F.col("hash") == hash_name)
    path = out or new_work_path(spark, "hash-export")
    write_lines(entries.select(F.concat(F.col("field"), F.lit(","), F.col("value")).alias("line")), path)
    return read_lines(spark, path)


HASH_EXPORT_SQL = """
SELECT field || ',' || value AS line FROM hash_entries WHERE hash = 'display_names'
"""


def load_hash(entries: DataFrame, lines: DataFrame, hash_name: str = DISPLAY_NAMES) -> DataFrame:
    """Hash entries after loading import lines into ``hash_name``, last line winning.

    A carriage return ending a line belongs to its line break and is dropped
    before splitting.
    """
    last = last_line_values(lines, drop_line_break_cr("line")).select(
        F.col("field_key").alias("field"), F.col("field_value").alias("value")
    )
    return K.upsert_hash(entries, last, hash_name)


def job_file_to_hash(
    spark: SparkSession, base_dir: str, hash_name: str = DISPLAY_NAMES, out: str | None = None
) -> DataFrame:
    """Load ``field,value`` import lines into a hash and report every entry with its source.

    The hash table after the load is written to ``out`` and read back.
    """
    loaded = load_hash(_entries(spark, base_dir), _lines(spark, base_dir), hash_name)
    return write_table(loaded, out or new_work_path(spark, "hash-load"))


JOB_FILE_TO_HASH_SQL = """
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM hash_lines),
p AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS parts
  FROM l WHERE line <> '' AND regexp_replace(line, ',+$', '') <> ''),
u AS (
  SELECT parts[1] AS field, arg_max(parts[2], (file_name, line_no)) AS value
  FROM p WHERE len(parts) >= 2 GROUP BY parts[1])
SELECT e.hash, e.field, e.value, 'existing' AS source FROM hash_entries e
WHERE NOT (e.hash = 'display_names' AND e.field IN (SELECT field FROM u))
UNION ALL
SELECT 'display_names', field, value, 'import' FROM u
"""
