"""Near duplicates, repeated passages, top-k search and the pipeline against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eddy.llm import bit_slices, repeated_text, suffixes
from eddy.llm.components import connected_components


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 203), 200)}


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(0)
    for _ in range(200):
        text = rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)).astype(np.uint8)
        assert suffixes.suffix_array(text, 100).tolist() == sorted(range(len(text)), key=lambda at: text[at:].tobytes())


def test_repeated_passages_equal_brute_force(spark):
    random.seed(5)
    base = "".join(random.choices("abcde é", k=3000))
    texts = ["", None, "a" * 1000, "ab" * 450, base, base, base[100:900], "x" + base[100:900] + "y", base[:399], "z" * 399]
    texts += [base[at : at + random.randrange(300, 700)] + random.choice(["q", base[:450]]) for at in range(0, 2000, 90)]
    raw = [(text or "").encode() for text in texts]
    counts = Counter(own[i : i + 400] for own in raw for i in range(len(own) - 399))
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, spans string")
    found = {row.doc_id: row.without_repeats for row in repeated_text.remove_repeats(docs).collect()}
    for at, own in enumerate(raw):
        gone = {i + step for i in range(len(own) - 399) if counts[own[i : i + 400]] > 1 for step in range(400)}
        assert bytes(found[at].kept) == bytes(byte for i, byte in enumerate(own) if i not in gone)
        assert found[at].n_spans == sum(i - 1 not in gone for i in gone)


def test_crowded_passages_are_split(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", 8)
    random.seed(6)
    letters = lambda size: "".join(random.choices("abcdefgh é", k=size))
    shared = letters(500)
    texts = [letters(random.randrange(300)) + shared + letters(random.randrange(300)) for _ in range(60)]
    texts += [shared[:420] + letters(300), shared[60:], letters(900), shared[30:] + texts[0][-90:]]
    raw = [text.encode() for text in texts]
    counts = Counter(own[i : i + 400] for own in raw for i in range(len(own) - 399))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.without_repeats for row in repeated_text.remove_repeats(docs).collect()}
    for at, own in enumerate(raw):
        gone = {i + step for i in range(len(own) - 399) if counts[own[i : i + 400]] > 1 for step in range(400)}
        assert bytes(found[at].kept) == bytes(byte for i, byte in enumerate(own) if i not in gone)

    # One gram with a different continuation in every row: few distinct rows are left to a group.
    rows = [(7, i, i, i, 7, b"l" * 200, b"r" * 100 + bytes([i]) * 100, 0, 200) for i in range(100)]
    rows = spark.createDataFrame(rows, "whole_gram long, whole long, a long, b long, gram long, left binary, right binary, first int, last int")
    groups = repeated_text.start_blocks(rows, 1, 400).select("gram", "around").distinct().groupBy("gram").count()
    assert groups.where("count > 1").isEmpty()


def test_split_surroundings_carry_only_what_differs(spark):
    """All blocks of a surrounding together hold about as many bytes as it did, whatever their number."""
    rows = [(7, i, i, i, 7, b"l" * 200, b"r" * 199 + bytes([i]), 0) for i in range(5)] + [(7, 9, 9, 9, 7, b"", b"r" * 200, 0), (7, 10, 10, 10, 7, b"l" * 9, b"r", 0)]
    rows = spark.createDataFrame(rows, "whole_gram long, whole long, a long, b long, gram long, left binary, right binary, first int")
    for width in (34, 15, 1):
        blocks = repeated_text.start_blocks(rows, width, 400)
        sizes = blocks.groupBy("whole").agg(F.sum(F.octet_length("left") + F.octet_length("right")).alias("size"), F.max("first").alias("last"))
        found = {row.whole: (row["size"] <= 2 * 201 + 2 * width, row["last"]) for row in sizes.collect()}
        assert found == {i: (True, 201 - width) for i in range(5)} | {9: (True, 0)}


def test_sorting_covers_passage_starts_only(monkeypatch):
    """Passages are found as by comparing all of them, and bytes behind the anchor are not sorted again."""
    random.seed(8)
    sorted_bytes = []
    monkeypatch.setattr(repeated_text, "suffix_array", lambda text, depth: sorted_bytes.append(len(text)) or suffixes.suffix_array(text, depth))
    for width in (1, 2, 7, 30):
        part = lambda: bytes(random.choices(b"\0a", k=random.choice([width - 1, width - 1, random.randrange(width)])))
        rows = sorted({(random.randrange(4), part(), part()) for _ in range(300)})
        several = np.array([random.random() < 0.1 for _ in rows])
        passages = {}
        for row, (gram, left, right) in enumerate(rows):
            for back in range(max(0, width - 1 - len(right)), len(left) + 1):
                passages.setdefault((gram, back, left[len(left) - back :], right[: width - 1 - back]), []).append((row, back))
        want = {at for same in passages.values() for at in same if len(same) > 1 or several[at[0]]}
        grams, lefts, rights = zip(*rows, strict=True)
        runs = repeated_text.repeated_starts(np.array(grams), lefts, rights, several, repeated_text.GRAM + width - 1)
        assert {(row, back) for row, first, last in runs for back in range(first, last + 1)} == want
        assert sorted_bytes.pop() <= sum(len(left) + 5 for left in lefts)


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 9, (300, 5))
    vectors[50:90] = vectors[0]  # ties
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(900, None), (901, [1, None, 2, 3, 4]), (None, [1] * 5), (902, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = bit_slices.top_inner_products(frame, frame.where("vec_id % 20 = 0"), k=7).collect()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        best = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert own == [(rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]


def test_bitmaps_of_weighted_sums():
    """Sums and their top rows are exact for any signs and sizes of weights, a query of zeros included."""
    rng = np.random.default_rng(2)
    for high in (1, 2, 40, 1 << 27):
        vectors = rng.integers(-high, high, (130, 6))
        slices = bit_slices.to_slices(vectors + high, (2 * high).bit_length())
        there = bit_slices.to_slices(np.ones((130, 1), np.int64), 1)[0, 0]
        for weights in (*rng.integers(-high, high, (8, 6)), np.zeros(6, np.int64)):
            scores = vectors @ weights
            query = {"vec_id": 7, "vector": weights.tolist()}
            rows, found = bit_slices._top_rows(query, np.arange(130), np.concatenate([slices, ~slices]), there, -high, 9)
            best = [i for i in np.lexsort((np.arange(130), -scores)) if i != 7][:9]
            assert dict(zip(rows.tolist(), found.tolist(), strict=True)) == {int(i): int(scores[i]) for i in best}


def test_few_bitmaps_are_added(monkeypatch):
    """7 is added as 8 - 1, so a weight needs two additions and not three."""
    added = []
    monkeypatch.setattr(bit_slices, "add_slices", lambda weights, slices: added.append(int(np.bitwise_count(weights).sum())) or [slices[0, 0]])
    slices = bit_slices.to_slices(np.arange(64)[:, None], 6)
    bit_slices._top_rows({"vec_id": 1, "vector": [7]}, np.arange(64), np.concatenate([slices, ~slices]), slices[0, 0], 0, 3)
    assert added == [2]


def test_surroundings_are_sorted_in_bounded_parts():
    grams = np.repeat([3, 5, 6, 9, 12], [4, 1, 30, 2, 3])
    assert list(repeated_text.together(grams, 6)) == [(0, 5), (5, 35), (35, 40)]
    assert list(repeated_text.together(grams[:0], 6)) == []


def test_a_repeated_row_stays_once_and_whole(spark, sf0001):
    # Made-up text, long enough to count as a repeated passage.
    text, other = (" ".join(f"{word}{i}" for i in range(150)) for word in ("one", "two"))
    row = spark.read.parquet(f"{sf0001}/documents.parquet").limit(1)
    rows = [(1, text), (1, text), (7, text + " more"), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").crossJoin(row.drop("doc_id", "text")).select(row.columns)
    for stage in (corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
    assert sorted((row.doc_id or 0, row.text) for row in docs.collect()) == [(0, other), (1, text)]


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_the_columns(spark, sf0001, empty):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0 if empty else 100)
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
    assert (corpus_pipeline.pack_rows(spark, docs, sf0001).count() == 0) == empty
