"""Text Column expressions: field splitting, tokens, words and rendering.

Splitting follows the rules of Java's ``String.split(regex)``, which the
record formats here were written for, and differs from Spark's ``split`` in
one way: trailing empty fields are dropped. So ``"a,b,,"`` gives ``a, b``,
``",,"`` gives nothing and the empty string gives one empty field. Leading and
inner empty fields are kept. All of it stays inside the JVM as regular
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator of token records and of key,value lines.
COMMA = ","
# A run of characters other than ASCII letters, digits and underscore. Java's
# \W is ASCII-only, so "café" gives the word "caf".
NON_WORD_RUN = r"\W+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, pattern: str = COMMA) -> Column:
    """Split on a regular expression, dropping trailing empty fields.

    Returns ``array<string>``: ``[""]`` for an empty string, ``[]`` when the
    text holds only separators, null for null.
    """
    text = _col(text)
    if pattern != COMMA:
        parts = F.split(text, pattern, -1)
        trailing = F.array_position(F.reverse(F.transform(parts, lambda part: part != "")), True) - 1
        kept = F.when(trailing >= 0, F.slice(parts, 1, (F.size(parts) - trailing).cast("int")))
        empty = F.array().cast("array<string>")
        return F.when(text == "", F.array(F.lit(""))).when(text.isNotNull(), F.coalesce(kept, empty))
    stripped = F.rtrim(text, F.lit(COMMA))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def _non_empty(parts: Column) -> Column:
    return F.filter(parts, lambda part: part != "")


def comma_tokens(text: Column | str, *, drop_empty: bool = False) -> Column:
    """Comma-separated tokens; space-padded ones are kept, and empty ones unless ``drop_empty``."""
    tokens = split_fields(text, COMMA)
    return _non_empty(tokens) if drop_empty else tokens


def words(text: Column | str, *, drop_empty: bool = False) -> Column:
    """Words between runs of non-word characters, case kept.

    A leading run gives an empty first word, unless ``drop_empty``; a trailing run gives none.
    """
    found = split_fields(text, NON_WORD_RUN)
    return _non_empty(found) if drop_empty else found


def drop_line_break_cr(text: Column | str) -> Column:
    """Remove one final carriage return, which belongs to a CRLF line break."""
    return F.regexp_replace(_col(text), "\r\\z", "")


def field(parts: Column, index: int) -> Column:
    """The field at ``index`` (0-based), or null when the array is shorter."""
    return F.get(parts, index)


def render_tuple(*cols: Column | str) -> Column:
    """Render values the way a tuple prints: ``(a,1)``; null prints as null."""
    rendered = [F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *rendered), F.lit(")"))


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))
