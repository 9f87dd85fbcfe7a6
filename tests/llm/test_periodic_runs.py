"""Periodic runs against a search of all periods."""

import random

import numpy as np

from eddy.llm import periodic_runs as P


def plain_runs(words, least=24):
    """Every maximal stretch of each period, shorter periods first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i + period - start
                if length >= max(least, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def sample(rng):
    """Words in which stretches with periods are put, some within others, some touching."""
    words = []
    while rng.random() < 0.8:
        unit = rng.choices("abc", k=rng.randrange(1, rng.choice([3, 10, 60])))
        if rng.random() < 0.3:
            unit = unit * rng.randrange(1, 20) + rng.choices("abcd", k=3)
        words += (unit * 30)[: rng.randrange(1, 5 * len(unit) + 30)]
        words += rng.choices("abcdefgh", k=rng.randrange(4))
    return words


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(4)
    samples = [sample(rng) for _ in range(400)]
    rows = [(i, rng.choice([" ", "\n", " \t "]).join(words)) for i, words in enumerate(samples)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "  \n"), (902, "a " * 23), (903, "é b " * 40)], "doc_id long, text string")
    out = docs.select("doc_id", "text", P.periodic_runs("text").alias("found")).select("*", P.strongest("found.runs").alias("best")).collect()
    assert len(out) == len(samples) + 5
    for row in out:
        words = (row.text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [word for word in words if word]
        runs = plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.found.n_words == len(words)
        assert [tuple(run) for run in row.found.runs] == runs
        assert row.found.collapsed == " ".join(word for i, word in enumerate(words) if i not in gone)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        assert (row.best and tuple(row.best)) == best


def test_a_long_text_of_one_word_has_one_run():
    words = np.concatenate([[5], np.zeros(200_000, np.int64), [6]])
    assert P.find_runs(words, 200_000).tolist() == [[1, 200_000, 1]]


def test_long_periods_are_found():
    rng = np.random.default_rng(0)
    unit = rng.integers(0, 50, 3_000)
    text = np.concatenate([rng.integers(0, 50, 777), np.tile(unit, 4)[:9_500], rng.integers(50, 60, 100)])
    words = np.concatenate([[1_000], text, [1_001]])
    found = P.find_runs(words, len(text))
    start = found[0, 0]
    assert found.tolist() == [[start, 778 + 9_500 - start, 3_000]] and 770 <= start <= 778


def test_transforms_undo_each_other():
    rows = np.random.default_rng(1).integers(0, P.PRIME, (3, 64)).astype(np.uint64)
    assert (P.inverse_transform(P.number_transform(rows)) == rows).all()
