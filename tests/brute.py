"""Plain-Python models of the queries, for checking results on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def rows(base_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base_dir, f"{table}.parquet")).to_pylist()


def micros(ts: dt.datetime) -> int:
    """Epoch microseconds; naive values (as Spark returns them) are UTC."""
    d = (ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)) - EPOCH
    return d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds


def java_split(text: str, sep_regex: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split(sep_regex, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def words(text: str) -> list[str]:
    return java_split(text, r"[^A-Za-z0-9_]+")


def distinct_records(base_dir: str, topic: str | None = None) -> list[dict]:
    seen = {}
    for r in rows(base_dir, "topic_records"):
        if topic is None or r["topic"] == topic:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def wordfeed_tokens(base_dir: str) -> list[tuple]:
    out = []
    for r in distinct_records(base_dir, "wordfeed"):
        text = decode(r["value"])
        if text is None:
            continue
        for pos, tok in enumerate(java_split(text, ",")):
            out.append((r["partition"], r["offset"], pos, tok, 1))
    return out


def json_k(value, bits: int = 32) -> int | None:
    """The one member k of a JSON object, if it is an integer of up to ``bits`` bits, else None."""
    k = json_member(value, "k")
    return k if type(k) is int and -(2 ** (bits - 1)) <= k < 2 ** (bits - 1) else None


def json_member(value, name: str):
    """The one member ``name`` of a JSON object, else None."""
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None
    pairs_seen = []

    def hook(pairs):
        pairs_seen.append(pairs)
        return dict(pairs)

    try:
        obj = json.loads(text.strip(" \t\r\n"), object_pairs_hook=hook)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    top = pairs_seen[-1]
    found = [v for k, v in top if k == name]
    return found[0] if len(found) == 1 else None


def parse_pairs(line: str):
    parts = java_split(line, ",")
    return (parts[0], parts[1]) if len(parts) >= 2 else None


def floor_div(a: int, b: int) -> int:
    return math.floor(a / b) if abs(a) > 2**52 else a // b
