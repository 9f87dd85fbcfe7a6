"""Personal data, toxicity, repetition and text scores on small made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eddy.llm import partial_matching, personal_data, repetition, text_scores, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for found in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", found[0])
            bad = {
                "email": False,
                "ip": any(int(part) > 255 for part in found[0].split(".")) if kind == "ip" else False,
                "card": not (14 <= len(digits) <= 19 and personal_data.luhn(digits)) if digits else True,
                "phone": not 10 <= len(digits) <= 15,
            }[kind]
            if not bad:
                spans.append((kind, *found.span()))
    return sorted(spans, key=lambda span: (span[1], personal_data.KINDS.index(span[0])))


def test_patterns_equal_plain_search():
    random.seed(1)
    # Made-up addresses and numbers.
    signs = ["1", "4", "0", "255", "256", ".", "-", " ", "+", "@", "a", "B.c", "é", "(", ")", "4111111111111111", "+1 555 123 4567", "x@y.z", "\n"]
    for _ in range(20_000):
        text = "".join(random.choices(signs, k=random.randrange(14)))
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_field_finds_a_number_repeated_in_another_form(spark):
    # Made-up phone numbers.
    rows = [(f"call +1 ({200 + i}) 555-{1000 + i} or see version {i}.0 of {i}",) for i in range(300)]
    field = personal_data.fit_on(spark.createDataFrame(rows, "text string"))
    text = "call +1 (988) 555-2485, again (988) 555-2485. Version 2.0"
    assert personal_data.find_spans(field, [text, ""]) == [[("phone", 5, 22), ("phone", 30, 44)], []]
    odd = spark.createDataFrame([(text,), (None,), ("",)], "text string").select(personal_data.redacted(field, "text").alias("t"))
    assert [row.t for row in odd.collect()] == ["call [phone], again [phone]. Version 2.0", None, ""]


def test_toxicity_on_held_out_rows(spark):
    random.seed(0)
    words, bad = ["river", "stone", "window", "garden", "paper"], ["grumbol", "grumbola", "vextish"]  # made-up insults
    rows = []
    for i in range(600):
        own = random.choices(words, k=20) + (random.choices(bad, k=2) if i % 4 == 0 else [])
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs.select("doc_id", "text"), docs.where("doc_id < 400").select("doc_id", "label"))
    scores = model.scores(pa.array([text for _, text, _ in rows[400:]]))
    assert [int(score >= toxicity.THRESHOLD) for score in scores] == [label for *_, label in rows[400:]]
    odd = docs.selectExpr("doc_id", "cast(null as string) text").limit(2).select(toxicity.toxicity(model, "text").alias("s")).collect()
    assert all(0 <= row.s < toxicity.THRESHOLD for row in odd)
    unlabelled = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "label").limit(0))
    assert unlabelled.scores(pa.array(["", "grumbol"])).tolist() == [0.5, 0.5]


def plain_measures(text):
    words = WORD.findall(text)
    size = len(words)
    longest = [0] * size
    for i in range(size):
        for j in range(size):
            same = 0
            while i != j and max(i, j) + same < size and words[i + same] == words[j + same]:
                same += 1
            longest[i] = max(longest[i], same)
    union = lambda least, length: len({at for i in range(size) if longest[i] >= least for at in range(i, i + length(i))})
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": size, "word_chars": sum(map(len, words)), "n_symbols": sum(sign in "#*$%&|<>" for sign in text),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": union(8, lambda i: 8), "n_covered": union(5, lambda i: longest[i]),
        "longest_repeat": max(longest, default=0),
    }


def test_repetition_equals_plain_comparison():
    random.seed(2)
    texts = ["", " ", "\n\n", "é " * 30, "la\n" * 50]
    texts += [random.choice([" ", "\n", " \t"]).join(random.choices(signs, k=random.randrange(60))) for signs in ("ab", "ab#é\n", "abcdefgh") for _ in range(60)]
    found = repetition.text_measures(pa.array(texts))
    for at, text in enumerate(texts):
        assert {name: int(own[at]) for name, own in found.items()} == plain_measures(text)


def test_text_scores(spark):
    rows = [(i, text) for i, text in enumerate(["the cat sat", "The cat ran", "a dog sat", "", None, "unseen words here"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = Counter(word for _, text in rows[:5] for word in [*(text or "").lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for row in text_scores.score_documents(docs, docs.where("doc_id < 5")).collect():
        tokens = [*(rows[row.doc_id][1] or "").lower().split(), None]
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (distinct + 1))) for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[token] > 0 for token in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    untrained = text_scores.score_documents(docs, docs.limit(0)).collect()
    assert all(np.isfinite(row.score) and row.n_known == 0 for row in untrained)


def plain_predictions(training, texts, order=partial_matching.ORDER):
    """Log10 probability of each text by partial matching with exclusion, from plain dictionaries."""
    marks = bytes([partial_matching.MARK]) * order
    steps = lambda text: ((marks + text + marks[:1], at) for at in range(order, order + len(text) + 1))
    after = {}
    for text in training:
        for data, at in steps(text):
            for size in range(order + 1):
                own = after.setdefault(data[at - size : at], {})
                own[data[at]] = own.get(data[at], 0) + 1
    for text in texts:
        total = 0.0
        for data, at in steps(text):
            ruled_out = {}
            for size in range(order, -1, -1):
                own = {byte: n for byte, n in after.get(data[at - size : at], {}).items() if byte not in ruled_out}
                weight = sum(own.values()) + len(own)
                if data[at] in own:
                    total += math.log10(own[data[at]] / weight)
                    break
                total += math.log10(len(own) / weight) if own else 0
                ruled_out |= own
            else:
                total -= math.log10(256)
        yield total


@pytest.mark.parametrize("held", [partial_matching.FREQUENT_GRAMS, 500])
def test_byte_scores_use_every_context(spark, monkeypatch, held):
    monkeypatch.setattr(partial_matching, "FREQUENT_GRAMS", held)
    random.seed(4)
    signs = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 é"
    texts = ["".join(random.choices(signs, k=4000)) for _ in range(60)] + ["", "abc", "a" * 300, "a" * 200 + "~"]
    texts += [text[:900] + "#" + text[1000:1100] for text in texts[:9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.score for row in text_scores.score_documents(docs, docs.where("doc_id < 63")).collect()}
    raw = [text.encode() for text in texts]
    assert [found[at] for at in range(len(texts))] == pytest.approx(list(plain_predictions(raw[:63], raw)), rel=1e-6)
