"""Operators on topic records shaped like Spark's Kafka rows.

A record has ``key, value, topic, partition, offset, timestamp, timestampType``
and is named by ``(topic, partition, offset)``. An archive of a topic may hold
replayed copies of a record; they are collapsed before anything is counted.
Offsets order records only within one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import comma_tokens, decode_utf8

RECORD_ID = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def distinct_records(records: DataFrame, columns: list[str] | tuple[str, ...] = tuple(RECORD_COLUMNS)) -> DataFrame:
    """One row per ``(topic, partition, offset)``, with the record id and ``columns``.

    An archive copy repeats a whole record, so the distinct rows over the id
    and any other record columns are the distinct records. Grouping by columns
    needs no aggregation buffer, so Spark deduplicates by hash, collapsing
    copies map-side before the shuffle; naming only the columns a query uses
    keeps the others out of the scan.
    """
    keep = list(dict.fromkeys([*RECORD_ID, *columns]))
    return records.select(*keep).distinct()


def subscribe(
    records: DataFrame,
    topics: list[str] | tuple[str, ...],
    columns: list[str] | tuple[str, ...] = tuple(RECORD_COLUMNS),
) -> DataFrame:
    """Records of the named topics (matched exactly), copies collapsed."""
    return distinct_records(records.where(F.col("topic").isin(list(topics))), columns)


def count_copies(records: DataFrame) -> DataFrame:
    """One row per record with ``copies`` = how many archive rows carry it.

    Copies repeat the whole record, so grouping by all record columns counts
    them with a hash aggregate.
    """
    return records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def latest_commits(offsets: DataFrame) -> DataFrame:
    """The saved position per ``(group_id, topic, partition)``: the offset of its latest commit."""
    return offsets.groupBy("group_id", "topic", "partition").agg(
        F.max_by("offset", "committed_at").alias("committed")
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: least offset and log end (greatest offset plus one)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def _of_topics(topics: str | list[str] | tuple[str, ...]) -> Column:
    return F.col("topic").isin([topics] if isinstance(topics, str) else list(topics))


def start_positions(records: DataFrame, offsets: DataFrame, group: str, topic: str | list[str] | tuple[str, ...]) -> DataFrame:
    """Start offset per partition of ``topic``, one or several, for consumer ``group``.

    The saved offset is used when it lies within ``[least offset, log end]``;
    otherwise (missing or out of range) the partition starts at its log end,
    the position a consumer reset to ``latest`` takes.
    """
    bounds = partition_bounds(records.where(_of_topics(topic)))
    saved = latest_commits(offsets.where((F.col("group_id") == group) & _of_topics(topic)))
    joined = bounds.join(saved.drop("group_id"), ["topic", "partition"], "left")
    in_range = (F.col("committed") >= F.col("start_offset")) & (F.col("committed") <= F.col("end_offset"))
    return joined.select(
        "topic",
        "partition",
        F.when(F.coalesce(in_range, F.lit(False)), F.col("committed"))
        .otherwise(F.col("end_offset"))
        .alias("start_offset"),
    )


def start_positions_by_mode(
    records: DataFrame,
    topic: str | list[str] | tuple[str, ...],
    mode: str,
    *,
    offsets: DataFrame | None = None,
    group: str | None = None,
    timestamp_ms: int | None = None,
) -> DataFrame:
    """Start offset per partition of ``topic``, one or several, for a consumer start mode.

    * ``earliest``: the least offset of each partition;
    * ``latest``: the log end, so only later records would be read;
    * ``timestamp``: the first offset whose record timestamp is at or after
      ``timestamp_ms`` (a start offset, not a filter on time), else the log end;
    * ``group``: the group's saved offset when in range, else the log end.
    """
    rows = records.where(_of_topics(topic))
    bounds = partition_bounds(rows)
    if mode == "earliest":
        return bounds.select("topic", "partition", F.col("start_offset"))
    if mode == "latest":
        return bounds.select("topic", "partition", F.col("end_offset").alias("start_offset"))
    if mode == "timestamp":
        since = F.timestamp_millis(F.lit(timestamp_ms))
        first = rows.where(F.col("timestamp") >= since).groupBy("topic", "partition").agg(
            F.min("offset").alias("_eddy_first")
        )
        return bounds.join(first, ["topic", "partition"], "left").select(
            "topic", "partition", F.coalesce("_eddy_first", "end_offset").alias("start_offset")
        )
    if mode == "group":
        return start_positions(records, offsets, group, topic)
    raise ValueError(f"unknown start mode {mode!r}")


def compacted(records: DataFrame) -> DataFrame:
    """The latest record of each key in each partition, and every record without a key.

    Among the records of a topic and partition with equal key bytes the one with the greatest
    offset stays; if its value is null, the key was deleted and nothing stays. Copies count
    once. ``superseded`` is how many records of the key have a smaller offset. Records that were
    compacted before may be compacted again, alone or with those they came from: the same
    stay, and a count that a record brings along is kept if it is the greater one.
    """
    before = F.col("superseded") if "superseded" in records.columns else F.lit(0).cast("long")
    rows = records.select(*RECORD_COLUMNS, before.alias("before"))
    # Keys meet without their values, reduced within the tasks, so a frequent key is one row per task.
    offsets = rows.where("key is not null").groupBy("topic", "partition", "key", "offset").agg(F.max("before").alias("before"))
    latest = offsets.groupBy("topic", "partition", "key").agg(
        F.max("offset").alias("offset"), (F.count(F.lit(1)) - 1).alias("earlier"), F.max_by("before", "offset").alias("before")
    )
    latest = latest.select(*RECORD_ID, F.greatest("earlier", "before").alias("superseded"))
    joined = rows.drop("before").join(latest, RECORD_ID, "left")
    stays = F.col("key").isNull() | (F.col("superseded").isNotNull() & F.col("value").isNotNull())
    kept = joined.where(stays).withColumn("superseded", F.coalesce("superseded", F.lit(0).cast("long")))
    return distinct_records(kept, [*RECORD_COLUMNS, "superseded"]).select(*RECORD_COLUMNS, "superseded")


def read_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Distinct records at or after each partition's start offset, with ``start_offset``.

    ``positions`` has one row per partition, so adaptive execution broadcasts it
    when its measured size is small.
    """
    joined = records.join(positions, ["topic", "partition"], "inner")
    wanted = joined.where(F.col("offset") >= F.col("start_offset"))
    return distinct_records(wanted, [*RECORD_COLUMNS, "start_offset"]).select(*RECORD_COLUMNS, "start_offset")


def decode_text(records: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: key and value as UTF-8, invalid bytes replaced."""
    return records.withColumn("key_text", decode_utf8("key")).withColumn("value_text", decode_utf8("value"))


def explode_tokens(records: DataFrame, value: Column | str = "value", *, drop_empty: bool = False) -> DataFrame:
    """One row per comma-separated token of each decoded value: ``pos``, ``token``, ``n = 1``.

    Null values give no tokens. With ``drop_empty`` empty tokens give no rows either, and
    ``pos`` counts the others.
    """
    tokens = comma_tokens(decode_utf8(value), drop_empty=drop_empty)
    return records.select("*", F.posexplode(tokens).alias("pos", "token")).withColumn(
        "n", F.lit(1).cast("long")
    )


def token_totals(tokens: DataFrame) -> DataFrame:
    """Total occurrences per token (partial sums before the shuffle absorb hot tokens)."""
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def with_window_start(df: DataFrame, ts: str, size: str) -> DataFrame:
    return df.withColumn("window_start", F.window(ts, size).start)


def json_object_k(value: Column | str, bits: int = 32) -> Column:
    """The integer member ``k``, of up to ``bits`` bits, of a JSON object held in bytes, else null.

    The value must be valid UTF-8 whose text, after surrounding white space, is
    one JSON object with a single member named ``k`` (exact case) holding an
    integer literal in that range. Quoted numbers, null, fractions, exponents,
    a second ``k`` and malformed or truncated text give null; other members may repeat.
    """
    first, ok = _single_object(value)
    k_type = F.schema_of_variant(F.try_variant_get(first, "$.k", "variant"))
    k_value = F.when(ok & (k_type == F.lit("BIGINT")), F.try_variant_get(first, "$.k", "bigint"))
    k_value = F.when(first.isNotNull(), k_value).otherwise(_k_among_repeated(_json_text(value)))
    return F.when(k_value.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1), k_value)


def json_object_string(value: Column | str, name: str) -> Column:
    """The text of member ``name`` of a JSON object held in bytes, else null.

    Null unless the object has a single top-level member of that name (exact case) and it is
    a string. Other members may repeat.
    """
    first, _ = _single_object(value)
    member = F.try_variant_get(first, f"$.{name}", "variant")
    listed = F.concat(F.lit("["), _json_text(value), F.lit("]"))
    names = F.map_keys(F.get(F.from_json(listed, "array<map<string, string>>", STRICT_JSON), F.lit(0)))
    typed = F.get(F.from_json(listed, f"array<struct<`{name}`: variant>>", STRICT_JSON), F.lit(0))[name]
    repeated = F.when(F.size(F.filter(names, lambda n: n == name)) == 1, typed)
    found = F.when(first.isNotNull(), member).otherwise(repeated)
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def _k_among_repeated(text: Column) -> Column:
    """The integer member ``k`` of an object in which names may repeat, which the variant parser refuses.

    Read once within brackets and once within braces: text after the object can fit one of them, not both.
    """
    listed = F.concat(F.lit("["), text, F.lit("]"))
    members = F.from_json(listed, "array<map<string, string>>", STRICT_JSON)
    inside = F.from_json(F.concat(F.lit('{"o":'), text, F.lit("}")), "o map<string, string>", STRICT_JSON)["o"]
    names = F.filter(F.map_keys(F.get(members, F.lit(0))), lambda name: name == "k")
    single = (F.size(members) == 1) & inside.isNotNull() & (F.size(names) == 1)
    return F.when(single, F.get(F.from_json(listed, "array<struct<k: bigint>>", STRICT_JSON), F.lit(0))["k"])


def _json_text(value: Column | str) -> Column:
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), F.btrim(text, F.lit(" \t\r\n")))


def _single_object(value: Column | str) -> tuple[Column, Column]:
    """Parse once: the first JSON value of the text, and whether the text is exactly one object.

    Wrapping the text in brackets makes the parser see trailing content as a
    second element, which must then be absent; the parser also rejects
    duplicate member names.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), _json_text(value), F.lit("]")))
    first = F.try_variant_get(parsed, "$[0]", "variant")
    single = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    is_object = F.startswith(F.schema_of_variant(first), F.lit("OBJECT<"))
    return first, F.coalesce(single & is_object, F.lit(False))


def is_json_object(value: Column | str) -> Column:
    """True when bytes hold valid UTF-8 text that is exactly one JSON object.

    Surrounding JSON white space is allowed; trailing text, a second value,
    duplicate member names and malformed text are not.
    """
    return _single_object(value)[1]
