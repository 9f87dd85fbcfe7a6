"""Removing passages of earlier documents against a look-up of all windows."""

import random

from eddy.llm.compacted_passages import remove_repeated_passages


def plain(rows, length):
    """``(doc_id, words, words left)`` with every window looked up in all documents."""
    rows = [(i, [word for word in (text or "").replace("\n", " ").split(" ") if word]) for i, text in rows]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, words in rows:
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            first[window] = min(first.get(window, order(i)), order(i))
    for i, words in rows:
        gone = {at + step for at in range(len(words) - length + 1) if first[tuple(words[at : at + length])] < order(i) for step in range(length)}
        yield i, len(words), len(gone), " ".join(word for at, word in enumerate(words) if at not in gone)


def found(spark, rows, length):
    docs = spark.createDataFrame([(*row, 1, b"k") for row in rows], "doc_id long, text string, source int, key binary")
    return sorted((repr((row.doc_id, *row.cut)) for row in remove_repeated_passages(docs, length).collect()))


def test_passages_equal_a_look_up_of_all_windows(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["é", "x,"]
    base = rng.choices(words, k=900)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a " * 300), (4, "b " + "a " * 90), (5, "a " * 11), (6, "a " * 11), (None, "a " * 60), (None, "a " * 70), (3, "a " * 300)]
    for i in range(10, 90):
        text = []
        for _ in range(rng.randrange(1, 5)):
            at = rng.randrange(850)
            piece = base[at : at + rng.randrange(90)]
            text += [rng.choice(words) if rng.random() < 0.02 else word for word in piece] * rng.choice([1, 1, 1, 3])
        rows.append((i, rng.choice([" ", "\n"]).join(text)))
    rows += [(i + 200, text) for i, text in rows[12:40]]
    rng.shuffle(rows)
    for length in (12, 50):
        assert found(spark, rows, length) == sorted(map(repr, plain(rows, length)))


def test_no_rows(spark):
    assert found(spark, [], 50) == []
    assert found(spark, [(1, None), (2, "only a few words")], 50) == ["(1, 0, 0, '')", "(2, 4, 0, 'only a few words')"]
