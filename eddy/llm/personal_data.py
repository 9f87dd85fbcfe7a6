"""Personal data in text: checked patterns, completed by a skip-chain random field.

Patterns find e-mail and IP addresses, card and phone numbers. A conditional
random field then labels the tokens that could be such data at all: those with a
digit or an at sign. Neighbouring tokens share a potential, and so do distant
ones that repeat the same characters, so a number that is recognised in one place
is recognised where the document repeats it in another form. Loopy message
passing settles the labels. Spans of the patterns always stay.

The field learns from the patterns' own spans on at most ``max_rows`` documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.documents import read_documents

KINDS = ("email", "ip", "card", "phone")
#: Label of a token outside any personal data; the kinds follow it.
OTHER = 0
MAX_ROWS = 20_000
SURE = 0.95

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match begins a run of digits, as the greedy match before it took all of its own.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*")
DIGITS = re.compile(r"[0-9]")
NOT_KEY = re.compile(r"[^0-9A-Za-z@]+")

Span = tuple[str, int, int]


# --- patterns --------------------------------------------------------------


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign back over the local part and on over the domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    """Whether a number's check digit fits."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the patterns by start, then kind."""
    spans = [("email", *span) for span in _emails(text)]
    if DIGITS.search(text):
        for found in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found[0].split(".")):
                spans.append(("ip", *found.span()))
        for found in CARD.finditer(text):
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *found.span()))
        for found in PHONE.finditer(text):
            if 10 <= len(DIGITS.findall(found[0])) <= 15:
                spans.append(("phone", *found.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


# --- the random field ------------------------------------------------------


@dataclass
class Graph:
    """Tokens of many documents with their features, and the pairs that share potentials."""

    owner: np.ndarray
    spans: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def token_features(token: str) -> list[float]:
    """What a token looks like; none of it tells whether a number passes a check."""
    digits = len(DIGITS.findall(token))
    dots, marks = token.count("."), token.count("-") + token.count("(") + token.count(")")
    letters = sum(map(str.isalpha, token))
    sizes = [float(low <= digits <= high) for low, high in ((0, 1), (2, 3), (4, 6), (7, 7), (8, 12), (13, 19), (20, 1 << 40))]
    return [1.0, *sizes, float("@" in token), float(token[0] == "+"), float(token[0] == "("), float(dots == 3), float(dots in (1, 2)), float(marks > 0), float(0 < letters <= 3), float(letters > 3)]


WIDTH = len(token_features("0"))


def build_graph(texts: list[str]) -> Graph:
    """Neighbours a single space apart form chains; each token also meets its last repetition in the document."""
    owner, spans, features, chain, skip = [], [], [], [], []
    for row, text in enumerate(texts):
        seen: dict[str, int] = {}
        last_end = -2
        for found in TOKEN.finditer(text):
            node, token = len(owner), found[0]
            if found.start() == last_end + 1:
                chain.append((node - 1, node))
            key = NOT_KEY.sub("", token)
            if len(key) >= 3 and seen.get(key, node - 1) != node - 1:
                skip.append((seen[key], node))
            seen[key] = node
            last_end = found.end()
            owner.append(row)
            spans.append((found.start(), found.start() + len(token.rstrip(".,;:!?"))))
            features.append(token_features(token))
    bounds, near, far = (np.array(rows, np.int64).reshape(-1, 2) for rows in (spans, chain, skip))
    return Graph(np.array(owner, np.int64), bounds, np.array(features, float).reshape(-1, WIDTH), near, far)


@dataclass
class SkipChainField:
    """Log potentials: features by label, and label by label for chain and skip pairs."""

    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def beliefs(self, graph: Graph, passes: int = 10) -> np.ndarray:
        """Probability of each label for each token, by damped loopy message passing."""
        own = graph.features @ self.weights
        pairs = np.concatenate([graph.chain, graph.skip])
        tables = np.concatenate([np.repeat(self.chain[None], len(graph.chain), 0), np.repeat(self.skip[None], len(graph.skip), 0)])
        source = np.concatenate([pairs[:, 0], pairs[:, 1]])
        target = np.concatenate([pairs[:, 1], pairs[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        reverse = np.roll(np.arange(len(source)), len(pairs))
        messages = np.zeros((len(source), own.shape[1]))
        for _ in range(passes if len(source) else 0):
            gathered = own.copy()
            np.add.at(gathered, target, messages)
            sent = (gathered[source] - messages[reverse])[:, :, None] + tables
            sent = np.logaddexp.reduce(sent, axis=1)
            messages = 0.5 * messages + 0.5 * (sent - np.logaddexp.reduce(sent, axis=1, keepdims=True))
        gathered = own.copy()
        np.add.at(gathered, target, messages)
        return np.exp(gathered - np.logaddexp.reduce(gathered, axis=1, keepdims=True))


def pattern_labels(graph: Graph, found: list[list[Span]]) -> np.ndarray:
    """Each token's label by the pattern span it lies in."""
    labels = np.zeros(len(graph.owner), np.int64)
    for node, (row, (start, end)) in enumerate(zip(graph.owner, graph.spans, strict=True)):
        for kind, low, high in found[row]:
            if low < end and start < high:
                labels[node] = 1 + KINDS.index(kind)
                break
    return labels


def _pair_potentials(labels: np.ndarray, pairs: np.ndarray, prior: float) -> np.ndarray:
    """How much more often two labels meet than by chance; ``prior`` adds agreeing pairs."""
    size = len(KINDS) + 1
    joint = np.full((size, size), 0.1) + prior * np.eye(size)
    np.add.at(joint, (labels[pairs[:, 0]], labels[pairs[:, 1]]), 1)
    joint /= joint.sum()
    return np.log(joint / joint.sum(axis=1, keepdims=True) / joint.sum(axis=0, keepdims=True))


def fit(texts: list[str]) -> SkipChainField:
    """Fit each kind of potential on its own, with the patterns' spans as labels."""
    graph = build_graph(texts)
    labels = pattern_labels(graph, [pattern_spans(text) for text in texts])
    weights = np.zeros((WIDTH, len(KINDS) + 1))
    shapes, shape_of = np.unique(graph.features, axis=0, return_inverse=True)  # few tokens look different
    wanted = np.zeros((len(shapes), weights.shape[1]))
    np.add.at(wanted, (shape_of.ravel(), labels), 1)
    seen, total = wanted.sum(axis=1, keepdims=True), max(len(labels), 1)
    for _ in range(2000 if len(labels) else 0):
        logits = shapes @ weights
        chance = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        weights -= shapes.T @ (seen * chance - wanted) / total + 1e-4 * weights
    return SkipChainField(weights, _pair_potentials(labels, graph.chain, 1), _pair_potentials(labels, graph.skip, 1))


def fit_on(docs: DataFrame, max_rows: int = MAX_ROWS) -> SkipChainField:
    """Fit on up to ``max_rows`` texts with a digit or at sign, in the order of a hash of the text.

    Only the surroundings of such tokens matter, so lines without one stay out.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[0-9@]"))
    some = docs.select(F.array_join(lines, "\n").alias("text")).where("text <> ''")
    rows = some.select("text", F.xxhash64("text").alias("h")).orderBy("h", "text").limit(max_rows).select("text").collect()
    return fit([row.text for row in rows])


def find_spans(field: SkipChainField, texts: list[str]) -> list[list[Span]]:
    """Pattern spans of each text, then the field's where no pattern span lies."""
    found = [pattern_spans(text) for text in texts]
    graph = build_graph(texts)
    if not len(graph.owner):
        return found
    beliefs = field.beliefs(graph)
    labels = np.where(beliefs.max(axis=1) >= SURE, beliefs.argmax(axis=1), OTHER)
    taken = pattern_labels(graph, found) > 0
    joined = {int(b) for _, b in graph.chain}
    added: list[tuple[int, Span]] = []
    last = -2
    for node in np.flatnonzero((labels != OTHER) & ~taken).tolist():
        row, kind = int(graph.owner[node]), KINDS[labels[node] - 1]
        start, end = map(int, graph.spans[node])
        if last == node - 1 and node in joined and added[-1][1][0] == kind:
            start = added.pop()[1][1]
        added.append((row, (kind, start, end)))
        last = node
    for row, span in added:
        found[row] = sorted([*found[row], span], key=lambda span: (span[1], KINDS.index(span[0])))
    return found


# --- columns ---------------------------------------------------------------

SPANS = "array<struct<kind: string, start: int, end: int, pattern: boolean>>"


def personal_data(field: SkipChainField, text: Column | str) -> Column:
    """Spans of personal data in a text column, in code points; ``pattern`` tells the patterns' own.

    An empty or null text has none.
    """

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        values = texts.fill_null("").to_pylist()
        rows = []
        for text, spans in zip(values, find_spans(field, values), strict=True):
            own = set(pattern_spans(text)) if spans else ()
            rows.append([{"kind": k, "start": a, "end": b, "pattern": (k, a, b) in own} for k, a, b in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())])
        return pa.array(rows, pa.list_(kind))

    return found(text)


def redacted(field: SkipChainField, text: Column | str) -> Column:
    """The text with each span of personal data replaced by its kind, as in ``[email]``; null stays null."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        out = []
        for value, spans in zip(values, find_spans(field, [v or "" for v in values]), strict=True):
            parts, done = [], 0
            for kind, start, end in spans:
                if end > done:
                    parts += [value[done : max(start, done)], f"[{kind}]" if start >= done else ""]
                    done = end
            out.append("".join([*parts, value[done:]]) if spans else value)
        return pa.array(out, pa.string())

    return replaced(text)


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def _count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find personal data in every document: counts per kind and a digest of the patterns' spans, and all spans."""
    docs = read_documents(spark, base_dir)
    found = docs.select("doc_id", personal_data(fit_on(docs), "text").alias("found"))
    based = F.filter("found", lambda span: span["pattern"])
    counts = [_count_of(based, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(based), 256).alias("base_sha256"), _written(F.col("found")).alias("spans"))
