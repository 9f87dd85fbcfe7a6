"""Splitting, tokens, words, rendering and UTF-8 decoding on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eddy.functions.text import comma_tokens, decode_utf8, render_tuple, split_fields, words
from eddy.sources.text import literal_pattern, split_records


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def java_split(text: str, sep_regex: str) -> list[str]:
    """Brute-force model of Java's String.split: trailing empty fields dropped."""
    import re

    if text == "":
        return [""]
    parts = re.split(sep_regex, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


COMMA_CASES = ["a,b,a", "a,,b", ",a", "a,b,,", "", ",,", " a , b ", "x", "a,b\n", "é,,ü,"]


def test_comma_tokens_follow_java_split(spark):
    got = _apply(spark, COMMA_CASES, comma_tokens)
    assert got == [java_split(v, ",") for v in COMMA_CASES]


def test_comma_tokens_fixture(spark):
    got = _apply(spark, ["a,b,a", "a,,b", ",a", "a,b,,", "", ",,"], comma_tokens)
    assert got == [["a", "b", "a"], ["a", "", "b"], ["", "a"], ["a", "b"], [""], []]


WORD_CASES = [" a, b", "café au_lait!", "Über Hi hi", ",,", "", "tab\there\r", "a\\W+b", "x", "  ", "__ a"]


def test_empty_tokens_and_words_can_be_left_out(spark):
    for expr, pattern in ((comma_tokens, ","), (words, r"[^A-Za-z0-9_]+")):
        got = _apply(spark, COMMA_CASES, lambda text: expr(text, drop_empty=True))
        assert got == [[part for part in java_split(case, pattern) if part] for case in COMMA_CASES]


def test_words_follow_java_split_on_ascii_non_word(spark):
    got = _apply(spark, WORD_CASES, words)
    assert got == [java_split(v, r"[^A-Za-z0-9_]+") for v in WORD_CASES]


def test_words_fixture(spark):
    got = _apply(spark, [" a, b", "café au_lait!", "Über Hi hi", ",,", ""], words)
    assert got == [["", "a", "b"], ["caf", "au_lait"], ["", "ber", "Hi", "hi"], [], [""]]


def test_null_text_gives_null_fields(spark):
    df = spark.createDataFrame([(None,)], "v string")
    assert df.select(split_fields("v").alias("p")).first().p is None


def test_render_tuple_prints_null(spark):
    df = spark.createDataFrame([("dev-1", 17), ("dev-2", None)], "k string, n long")
    assert [r.l for r in df.select(render_tuple("k", "n").alias("l")).collect()] == ["(dev-1,17)", "(dev-2,null)"]


@pytest.mark.parametrize(
    "raw",
    [b"a\xff", b"tri\xff\xfeshi", b"\xe6\x9d", b"\xe6\x9dx", b"ok", b"", b"\xc3\xbcber", b"\xed\xa0\x80x"],
)
def test_decode_utf8_matches_replacement_decoding(spark, raw):
    df = spark.createDataFrame([(bytearray(raw),)], "v binary")
    assert df.select(decode_utf8("v").alias("s")).first().s == raw.decode("utf-8", errors="replace")


def test_literal_separator_split(spark):
    # The separator is matched literally: \W+ is four characters, not a pattern.
    content = spark.createDataFrame(
        [("f1", "a b\\W+c"), ("f2", "x\\W+"), ("f3", ""), ("f4", "p\\W+\\W+q\nr")], "file_name string, content string"
    )
    got = sorted(tuple(r) for r in split_records(content, "\\W+").select("file_name", "rec_no", "value").collect())
    assert got == [("f1", 1, "a b"), ("f1", 2, "c"), ("f2", 1, "x"), ("f4", 1, "p"), ("f4", 2, ""), ("f4", 3, "q\nr")]
    assert literal_pattern("a.b") == "a\\.b"
