"""Text sources: files read one record per line, with the line's position kept.

DataFrames have no arrival order, so the order of lines is taken from where
each line sits: its file, the file split it was read from, and its place in
that split (``monotonically_increasing_id`` grows along a split as it is read).
These are selected directly on the scan, before any shuffle, and turned into
1-based line numbers per file by counting lines within each split and adding
the counts of earlier splits, so a large file is numbered by many tasks.

Lines are split on ``\\n`` only. A carriage return before it belongs to the
line break (CRLF files) and is removed; a carriage return anywhere else is an
ordinary character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.text import drop_line_break_cr
from eddy.operators.prefix import Running, running_aggregates

def _positioned(lines: DataFrame) -> DataFrame:
    return lines.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_eddy_block"),
    )


def number_lines(positioned: DataFrame) -> DataFrame:
    """Turn scan positions into ``line_no`` (from 1) within each file.

    Call it on a batch DataFrame straight after the scan (in ``foreachBatch``
    for streams): the read position within a split is taken here, before any
    shuffle can reorder rows. Lines are counted per file split and the counts
    of earlier splits are added, so a large file is numbered by many tasks.
    """
    seq = positioned.withColumn("_eddy_seq", F.monotonically_increasing_id())
    numbered = running_aggregates(
        seq,
        keys=["file_path"],
        order=["_eddy_block", "_eddy_seq"],
        bucket=F.col("_eddy_block"),
        measures=[Running("line_no", "count")],
    )
    return numbered.drop("_eddy_block", "_eddy_seq")


def _text_schema(folder_columns: tuple[str, ...]) -> str:
    return ", ".join(f"`{name}` string" for name in ("value", *folder_columns))


def read_text_lines(
    spark: SparkSession, path: str, *, keep_cr: bool = False, folder_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Read text files under ``path``: ``file_path``, ``line_no``, ``value`` and any
    partition columns of the folder layout.

    Columns named in ``folder_columns`` are text, so a folder ``file_name=0001``
    keeps its zeros; without them Spark guesses the types.
    A final carriage return (CRLF files) is removed from ``value`` unless ``keep_cr``.
    """
    reader = spark.read.option("lineSep", "\n")
    if folder_columns:
        reader = reader.schema(_text_schema(folder_columns))
    lines = _positioned(reader.text(path))
    if not keep_cr:
        lines = lines.withColumn("value", drop_line_break_cr("value"))
    return number_lines(lines)


def stream_text_lines(
    spark: SparkSession,
    path: str,
    *,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
    keep_cr: bool = False,
    folder_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Watch a landing folder: each new file is read once, oldest first.

    Returns a streaming DataFrame of ``value`` (the line; a final carriage
    return is removed unless ``keep_cr``),
    ``file_path``, the scan position columns and the folder's partition columns
    (those named in ``folder_columns`` as text, also while the folder is empty).
    Number lines per file with :func:`number_lines` inside ``foreachBatch``: a
    file is never split across micro-batches.

    Limit a micro-batch by ``bytes_per_batch`` where many small files land: each batch
    has a fixed cost, and a limit by ``files_per_batch`` makes as many batches as files.
    """
    reader = spark.readStream.option("lineSep", "\n").option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    if folder_columns:
        reader = reader.schema(_text_schema(folder_columns))
    lines = _positioned(reader.text(path))
    return lines if keep_cr else lines.withColumn("value", drop_line_break_cr("value"))


def read_delimited_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read files under ``path`` as records ended by a literal separator string.

    Spark matches ``lineSep`` literally, so ``\\W+`` is four characters, not a
    pattern; newlines stay inside records. Adds ``file_path`` and ``rec_no``
    (from 1, per file) next to ``value``.
    """
    raw = spark.read.option("lineSep", separator).text(path)
    return number_lines(_positioned(raw)).withColumnRenamed("line_no", "rec_no")


def stream_delimited_records(
    spark: SparkSession, path: str, separator: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Watch a landing folder and read each new file as separator-ended records.

    Number records per file with :func:`number_lines` inside ``foreachBatch``.
    """
    reader = spark.readStream.option("lineSep", separator).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return _positioned(reader.text(path))


def literal_pattern(separator: str) -> str:
    """A regular expression matching ``separator`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in separator)


def split_records(content: DataFrame, separator: str, *, text: str = "content") -> DataFrame:
    """Split each row's ``text`` into records on a literal separator.

    A trailing empty record (content ending in the separator, or empty content)
    is dropped, as a reader emits the remainder only when it is non-empty.
    Adds ``rec_no`` (from 1) and ``value``; newlines stay inside records.
    """
    parts = F.split(F.col(text), literal_pattern(separator), -1)
    exploded = content.select("*", F.size(parts).alias("_eddy_n"), F.posexplode(parts).alias("_eddy_pos", "value"))
    keep = ~((F.col("_eddy_pos") == F.col("_eddy_n") - 1) & (F.col("value") == ""))
    return (
        exploded.where(keep)
        .withColumn("rec_no", (F.col("_eddy_pos") + 1).cast("long"))
        .drop("_eddy_n", "_eddy_pos", text)
    )


# Lines per bucket when counting separators along a file (see operators.prefix).
LINES_PER_BUCKET = 4096


def records_from_lines(
    lines: DataFrame,
    separator: str,
    *,
    file: str = "file_name",
    line_no: str = "line_no",
    text: str = "line",
) -> DataFrame:
    """Split files, given as numbered lines, into records on a literal separator.

    Same result as joining each file's lines with newlines and calling
    :func:`split_records`, without ever holding a whole file in one row or one
    task: each line is cut into pieces at the separator, a piece's record
    number is the count of separators before it in the file (a running sum over
    lines, bucketed by line number), and the pieces of a record are joined
    with newlines. The separator must not contain a newline.
    """
    if "\n" in separator:
        raise ValueError("records_from_lines needs a separator without a newline")
    parts = F.split(F.col(text), literal_pattern(separator), -1)
    pieces = lines.select(file, line_no, text, parts.alias("_eddy_parts")).withColumn(
        "_eddy_seps", F.size("_eddy_parts") - 1
    )
    # Lines are ordered by number, then by text for two lines with one number.
    counted = running_aggregates(
        pieces,
        keys=[file],
        order=[line_no, text],
        bucket=F.floor(F.col(line_no) / LINES_PER_BUCKET).cast("long"),
        measures=[Running("_eddy_before", "sum", "_eddy_seps")],
        inclusive=False,
    )
    exploded = counted.select(
        file,
        line_no,
        text,
        (F.coalesce("_eddy_before", F.lit(0)) + F.lit(1)).alias("_eddy_first"),
        F.posexplode("_eddy_parts").alias("_eddy_j", "_eddy_piece"),
    ).withColumn("rec_no", (F.col("_eddy_first") + F.col("_eddy_j")).cast("long"))
    ordered = F.sort_array(F.collect_list(F.struct(line_no, text, "_eddy_piece")))
    records = exploded.groupBy(file, "rec_no").agg(
        F.array_join(F.transform(ordered, lambda x: x["_eddy_piece"]), "\n").alias("value")
    )
    last = pieces.groupBy(file).agg((F.sum("_eddy_seps") + 1).alias("_eddy_last"))
    keep = ~((F.col("rec_no") == F.col("_eddy_last")) & (F.col("value") == ""))
    return records.join(last, file).where(keep).select(file, "rec_no", "value")
