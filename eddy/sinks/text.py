"""Text sinks: one record per line, written in parallel part files.

A text sink refuses an existing path, so a finished export is never mixed with
a second one. Writers run in parallel; a single output file is produced only
when the caller asks for it (``single_file=True``), since funnelling all rows
through one task does not scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, line: Column | str = "line", *, single_file: bool = False) -> None:
    """Write column ``line`` as text lines to a new folder; fail if ``path`` exists."""
    col = F.col(line) if isinstance(line, str) else line
    out = df.select(col.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """Read every line of the text files under ``path`` (line feeds removed, carriage returns kept)."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", name)
