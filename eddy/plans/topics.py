"""Queries over the topic archive (``topic_records``) and consumer offsets (``topic_offsets``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators import topics as T
from eddy.operators.as_of import join_newest_before
from eddy.operators.offsets import offset_runs
from eddy.operators.prefix import ROWS_PER_PART, Running, running_aggregates
from eddy.operators.running import running_totals_from_counts
from eddy.session import new_work_path
from eddy.sinks.tables import materialize, write_table
from eddy.sinks.text import write_lines
from eddy.sinks.topics import publish_values, topic_record
from eddy.tables import TOPIC_OFFSETS, TOPIC_RECORDS, read_table

WORDFEED = "wordfeed"
JSON_TOPIC = "metrics.json"


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TOPIC_RECORDS)


def _offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TOPIC_OFFSETS)


def _wordfeed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.explode_tokens(T.subscribe(_records(spark, base_dir), [WORDFEED], ["value"]))


def topic_source(spark: SparkSession, base_dir: str, topics: tuple[str, ...] = (WORDFEED,)) -> DataFrame:
    """Records of the subscribed topics, one row per record, columns unchanged."""
    return T.subscribe(_records(spark, base_dir), topics).select(*T.RECORD_COLUMNS)


TOPIC_SOURCE_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_records WHERE topic IN ('wordfeed')
"""


def topic_dedup_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collapse archive copies to one row per record, counting the copies."""
    return T.count_copies(_records(spark, base_dir)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "copies"
    )


TOPIC_DEDUP_REDELIVERED_SQL = """
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", any_value(timestampType) AS timestampType,
       count(*) AS copies
FROM topic_records GROUP BY topic, "partition", "offset"
"""


def topic_start_position(
    spark: SparkSession, base_dir: str, group: str = "wordcount-v1", topic: str = WORDFEED
) -> DataFrame:
    """Records read when each partition starts at the group's saved offset, else at latest."""
    records = _records(spark, base_dir).where(F.col("topic") == topic)
    positions = T.start_positions(records, _offsets(spark, base_dir), group, topic)
    return T.read_from_positions(records, positions)


TOPIC_START_POSITION_SQL = """
WITH b AS (
  SELECT "partition", min("offset") AS lo, max("offset") + 1 AS hi
  FROM topic_records WHERE topic = 'wordfeed' GROUP BY "partition"),
s AS (
  SELECT "partition", arg_max("offset", committed_at) AS saved
  FROM topic_offsets WHERE group_id = 'wordcount-v1' AND topic = 'wordfeed' GROUP BY "partition"),
p AS (
  SELECT b."partition", CASE WHEN s.saved BETWEEN b.lo AND b.hi THEN s.saved ELSE b.hi END AS start_offset
  FROM b LEFT JOIN s ON b."partition" = s."partition"),
r AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'wordfeed')
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestampType, p.start_offset
FROM r JOIN p ON r."partition" = p."partition" WHERE r."offset" >= p.start_offset
"""


def topic_decode_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record key and value bytes as text, invalid UTF-8 replaced by U+FFFD."""
    decoded = T.decode_text(T.distinct_records(_records(spark, base_dir), ["key", "value"]))
    return decoded.select("topic", "partition", "offset", "key_text", "value_text")


# Fields of metrics.json values; members not listed are ignored.
METRICS_SCHEMA = "k BIGINT, src STRING, ts BIGINT, tags ARRAY<STRING>, meta STRUCT<retry: INT, note: STRING>"


def topic_decode_json(spark: SparkSession, base_dir: str, schema: str = METRICS_SCHEMA) -> DataFrame:
    """Parse metrics.json values as JSON objects into typed columns with record metadata.

    ``parsed`` is false for values that are not a JSON object (malformed,
    truncated, arrays, invalid UTF-8); their typed columns are null. ``k_int``
    is ``k`` only when it is a well-formed 32-bit integer member.
    """
    records = T.subscribe(_records(spark, base_dir), [JSON_TOPIC])
    is_object = T.is_json_object("value")
    fields = F.from_json(F.when(is_object, F.col("value").cast("string")), schema)
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        is_object.alias("parsed"),
        fields.alias("fields"),
        T.json_object_k("value").cast("int").alias("k_int"),
    ).select("*", "fields.*").drop("fields")


def topic_window_counts(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Per topic and window of record time: records, tombstones, value bytes, distinct keys."""
    # Only the length of a value takes part in removing copies.
    sized = _records(spark, base_dir).withColumn("bytes", F.octet_length("value"))
    records = T.with_window_start(T.distinct_records(sized, ["key", "bytes", "timestamp"]), "timestamp", size)
    return records.groupBy("topic", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("bytes").isNull(), 1)).alias("tombstones"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.countDistinct("key").alias("keys"),
    )


TOPIC_WINDOW_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
SELECT topic, to_timestamp(epoch_us("timestamp") // 60000000 * 60) AS window_start,
       count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes, count(DISTINCT key) AS keys
FROM r GROUP BY topic, epoch_us("timestamp") // 60000000
"""


def json_k_window_sum(spark: SparkSession, base_dir: str, size: str = "1 minute") -> DataFrame:
    """Per window of record time, sum the integer member ``k`` of well-formed metrics.json values."""
    # Only the parsed member takes part in removing copies.
    parsed = _records(spark, base_dir).withColumn("k", T.json_object_k("value"))
    records = T.with_window_start(T.subscribe(parsed, [JSON_TOPIC], ["k", "timestamp"]), "timestamp", size)
    return records.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("k").alias("valid"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("sum_k"),
    )


def topic_partition_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group, topic and partition: saved offset, log end and lag."""
    offsets = _offsets(spark, base_dir)
    groups = offsets.select("group_id", "topic").distinct()
    # Copies repeat an offset, so least and greatest offsets need no deduplication.
    bounds = T.partition_bounds(_records(spark, base_dir))
    commits = T.latest_commits(offsets)
    rows = groups.join(bounds, "topic").join(commits, ["group_id", "topic", "partition"], "left")
    state = (
        F.when(F.col("committed").isNull(), "none")
        .when(F.col("committed") > F.col("end_offset"), "ahead")
        .when(F.col("committed") < F.col("start_offset"), "expired")
        .otherwise("ok")
    )
    return rows.select(
        "group_id",
        "topic",
        "partition",
        "start_offset",
        "end_offset",
        "committed",
        (F.col("end_offset") - F.col("committed")).alias("lag"),
        state.alias("state"),
    )


TOPIC_PARTITION_LAG_SQL = """
WITH g AS (SELECT DISTINCT group_id, topic FROM topic_offsets),
b AS (SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset
      FROM topic_records GROUP BY topic, "partition"),
c AS (SELECT group_id, topic, "partition", arg_max("offset", committed_at) AS committed
      FROM topic_offsets GROUP BY group_id, topic, "partition")
SELECT g.group_id, g.topic, b."partition", b.start_offset, b.end_offset, c.committed,
       b.end_offset - c.committed AS lag,
       CASE WHEN c.committed IS NULL THEN 'none' WHEN c.committed > b.end_offset THEN 'ahead'
            WHEN c.committed < b.start_offset THEN 'expired' ELSE 'ok' END AS state
FROM g JOIN b ON g.topic = b.topic
LEFT JOIN c ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = b."partition"
"""


def topic_lag_history(spark: SparkSession, base_dir: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Per consumer commit: the partition's log end when it was made, and the lag then.

    An as-of join written as one ordered pass: records and commits of a
    partition are merged in time order (records first on equal times), and a
    running maximum of record offsets, split into parts so that a hot
    partition spreads over many tasks, gives each commit the log end it saw:
    one more than the greatest offset of a record timestamped at or before it.
    """
    records = _records(spark, base_dir).select(
        "topic",
        "partition",
        F.col("timestamp").alias("ts"),
        F.lit(0).alias("kind"),
        F.col("offset").alias("record_offset"),
        F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("long").alias("committed"),
    )
    commits = _offsets(spark, base_dir).select(
        "topic",
        "partition",
        F.col("committed_at").alias("ts"),
        F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("record_offset"),
        "group_id",
        F.col("offset").alias("committed"),
    )
    merged = records.unionByName(commits)
    seen = running_aggregates(
        merged,
        keys=["topic", "partition"],
        order=["ts", "kind", "record_offset", "group_id"],
        measures=[Running("_eddy_seen", "max", "record_offset")],
        rows_per_part=rows_per_part,
    )
    log_end = F.col("_eddy_seen") + 1
    return seen.where(F.col("kind") == 1).select(
        "group_id",
        "topic",
        "partition",
        F.col("ts").alias("committed_at"),
        "committed",
        log_end.alias("log_end"),
        (log_end - F.col("committed")).alias("lag"),
    )


TOPIC_LAG_HISTORY_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp" FROM topic_records),
e AS (
  SELECT c.group_id, c.topic, c."partition", c.committed_at, c."offset" AS committed,
         (SELECT max(r."offset") + 1 FROM r
          WHERE r.topic = c.topic AND r."partition" = c."partition" AND r."timestamp" <= c.committed_at) AS log_end
  FROM topic_offsets c)
SELECT group_id, topic, "partition", committed_at, committed, log_end, log_end - committed AS lag FROM e
"""


def approx_distinct_keys_per_topic(spark: SparkSession, base_dir: str, size: str = "1 hour") -> DataFrame:
    """Per topic and window of record time: records with a key and an estimate of distinct keys.

    HyperLogLog++ sketches are merged across partitions, so the estimate costs
    a fixed amount of memory per group whatever the number of keys.
    """
    keyed = T.distinct_records(_records(spark, base_dir), ["key", "timestamp"]).where(F.col("key").isNotNull())
    return (
        T.with_window_start(keyed, "timestamp", size)
        .groupBy("topic", "window_start")
        .agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("key", 0.01).alias("approx_keys"))
    )


def explode_comma_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``(token, 1)`` row per comma-separated token of each wordfeed record value."""
    return _wordfeed_tokens(spark, base_dir).select("partition", "offset", "pos", "token", "n")


def keyed_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies: total occurrences of each token across the wordfeed topic."""
    return T.token_totals(_wordfeed_tokens(spark, base_dir))


def approx_heavy_tokens(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up at least ``share`` of all token occurrences, with their counts.

    Counting every token is a partial-aggregated group-by whose output is the
    vocabulary, so the counts are exact (well inside any approximate bound). The
    total number of occurrences is one aggregate row, read first and applied as
    a threshold.
    """
    tokens = _wordfeed_tokens(spark, base_dir)
    total = tokens.agg(F.count(F.lit(1)).alias("all")).first()["all"]
    heavy = T.token_totals(tokens).where(F.col("n") >= F.lit(total * share))
    return heavy.select("token", F.col("n").alias("approx_n"))


def job_topic_word_count(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Running token counts from the wordfeed topic, one ``(token,total)`` line per occurrence.

    For a token seen ``c`` times the running count emits the totals ``1..c``;
    which occurrence carries which total does not change the rows, so the
    totals are generated from the counts in bounded chunks rather than by
    sorting a token's occurrences. The lines are written to a text sink.
    """
    counts = keyed_totals(spark, base_dir)
    rows = running_totals_from_counts(counts, key="token", count="n").select(
        "token", "total", F.concat(F.lit("("), F.col("token"), F.lit(","), F.col("total"), F.lit(")")).alias("line")
    )
    root = out or new_work_path(spark, "topic-word-count")
    table = write_table(rows, f"{root}/table")
    write_lines(table, f"{root}/lines")
    return table


def trending(tokens: DataFrame, *, size: str, k: int) -> DataFrame:
    """The ``k`` most frequent tokens of each time window, with their counts in the window before.

    ``tokens`` has ``token`` and ``timestamp``, one row per occurrence. Ties are ranked by token
    in byte order. ``share`` is the token's part of all occurrences in its window. Occurrences
    are counted before anything is ranked, and each task passes on only the best ``k`` of a
    window, so neither a frequent token nor a full window gathers in one task.
    """
    span = F.window("timestamp", size)
    counts = tokens.groupBy(span.alias("span"), "token").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.select("span.start", "span.end", "token", "n"), "token-counts")
    order = Window.partitionBy("start", "end").orderBy(F.desc("n"), "token")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = counts.groupBy("start").agg(F.sum("n").alias("all"))
    before = counts.select(F.col("end").alias("start"), "token", F.col("n").alias("prev_n"))
    return top.join(totals, "start").join(before, ["start", "token"], "left").select(
        F.col("start").alias("window_start"),
        F.col("end").alias("window_end"),
        "rank",
        "token",
        "n",
        (F.col("n") / F.col("all")).alias("share"),
        F.coalesce("prev_n", F.lit(0).cast("long")).alias("prev_n"),
    )


def job_trending_tokens(
    spark: SparkSession, base_dir: str, size: str = "5 minutes", k: int = 10, drop_empty: bool = True
) -> DataFrame:
    """What the wordfeed topic talks about: the most frequent tokens per window of record time."""
    records = T.subscribe(_records(spark, base_dir), [WORDFEED], ["value", "timestamp"])
    return trending(T.explode_tokens(records, drop_empty=drop_empty), size=size, k=k)


def job_topic_metric_join(
    spark: SparkSession, base_dir: str, within: str = "10 minutes", rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """With each keyed wordfeed record, the newest ``k`` that its key sent on metrics.json in the time before.

    Keys are compared as bytes. Records whose value has no integer member ``k`` of 64 bits
    are no partners. Of metrics at one instant that of the greater partition, then offset, counts.
    """
    records = _records(spark, base_dir).where("key is not null")
    words = T.subscribe(records, [WORDFEED], ["key", "timestamp"]).select("partition", "offset", "key", "timestamp")
    metrics = T.subscribe(records.withColumn("k", T.json_object_k("value", 64)), [JSON_TOPIC], ["key", "timestamp", "k"])
    # Both sides are written before they are counted, cut and sorted, and before metrics without k
    # go: the filter would be moved to the scan and parse every value several times more.
    words = materialize(words, "keyed-words")
    metrics = materialize(metrics.select("key", "timestamp", "partition", "offset", "k"), "metrics").where("k is not null")
    joined = join_newest_before(
        words, metrics, keys=["key"], time="timestamp", rank=["partition", "offset"], within=within, rows_per_part=rows_per_part
    )
    return joined.select(
        *words.columns,
        F.col("match.k").alias("k"),
        F.col("match.partition").alias("metric_partition"),
        F.col("match.offset").alias("metric_offset"),
        F.col("match.timestamp").alias("metric_time"),
    )


def topic_archive_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each partition's unbroken runs of offsets and the gaps before them, to find lost records."""
    return offset_runs(_records(spark, base_dir))


TOPIC_ARCHIVE_COVERAGE_SQL = """
WITH o AS (SELECT topic, "partition", "offset" AS o, count(*) AS n FROM topic_records GROUP BY ALL),
r AS (SELECT *, o - row_number() OVER (PARTITION BY topic, "partition" ORDER BY o) AS run FROM o),
g AS (SELECT topic, "partition", min(o) AS first_offset, max(o) AS last_offset, sum(n)::BIGINT AS archive_rows
      FROM r GROUP BY topic, "partition", run)
SELECT *, coalesce(first_offset - lag(last_offset) OVER (PARTITION BY topic, "partition" ORDER BY first_offset) - 1, 0) AS missing_before
FROM g
"""


def job_topic_compaction(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write an archive with only the latest record of each key, deleted keys left out; return what was written."""
    return write_table(T.compacted(_records(spark, base_dir)), out or new_work_path(spark, "compacted-topics"))


JOB_TOPIC_COMPACTION_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
k AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset") - 1 AS earlier,
             lead("offset") OVER (PARTITION BY topic, "partition", key ORDER BY "offset") AS later FROM r)
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       CASE WHEN key IS NULL THEN 0 ELSE earlier END AS superseded
FROM k WHERE key IS NULL OR (later IS NULL AND value IS NOT NULL)
"""


def topic_sink(spark: SparkSession, base_dir: str, topic: str = "write", out: str | None = None) -> DataFrame:
    """Publish wordfeed values unchanged to ``topic`` as value-only records; return what was written."""
    values = T.subscribe(_records(spark, base_dir), [WORDFEED], ["value"]).where(F.col("value").isNotNull())
    path = out or new_work_path(spark, "topic-archive")
    return publish_values(topic_record(values, topic, "value"), path)


TOPIC_SINK_SQL = """
SELECT 'write' AS topic, NULL::BLOB AS key, value
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records)
WHERE topic = 'wordfeed' AND value IS NOT NULL
"""
