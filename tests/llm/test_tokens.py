"""Token files, packing and pieces against the tokenizer libraries, on odd texts."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eddy.llm import byte_pairs, packing, pieces, token_files

SCHEMA = "doc_id long, text string, ids string"
TEXTS = ["", None, " ", "a  b", "one two three", "one two three", "\n a b ", "it's 12,5 %", "日本 é ﬁ\t<s>", "<|endoftext|> x", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(None, "no id", None), (3, "again", None)]
    return spark.createDataFrame(rows, SCHEMA)


def library_ids(text):
    own = Tokenizer.from_file(byte_pairs.vocabulary_path())
    return np.array([*own.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_ids_of_random_texts_are_those_of_the_library():
    """Made-up texts of letters, digits, contractions, marks, controls and wide characters."""
    rng, library = random.Random(4), Tokenizer.from_file(byte_pairs.vocabulary_path())
    parts = [*"abZ09_.,'-<|>", "'s", "'ll", "'S", " ", " ", " ", " ", "\n", "\t", "\x0b", "\x1c", "\x00", "\x7f", "\x85", "\xa0", "\u200b", "é", "日", "Ġ", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(20_000)]
    ids, counts = byte_pairs.encoder(byte_pairs.vocabulary_path()).encode(pa.array(texts), 2)
    found = np.split(ids, np.cumsum(counts)[:-1])
    for text, own in zip(texts, found, strict=True):
        assert own.tolist() == [*library.encode(text, add_special_tokens=False).ids, 2], text


def test_an_encoder_forgets_chunks_beyond_its_capacity():
    own = byte_pairs.encoder(byte_pairs.vocabulary_path(), 100)
    for start in range(0, 2000, 50):
        texts = [" ".join(f"w{i}" for i in range(start, start + 50)), "", "a  b <|endoftext|>", "w1"]
        ids, counts = own.encode(pa.array(texts), 2)
        assert ids.tolist() == np.concatenate([library_ids(text) for text in texts]).tolist()
        assert counts.tolist() == [len(library_ids(text)) for text in texts]
        assert len(own.slots) < 200


def test_token_file_reads_back_in_id_order(spark, docs, scratch_dir):
    token_files.write_token_file(docs, f"{scratch_dir}/ids")
    found = sorted(token_files.read_token_digests(spark, f"{scratch_dir}/ids").collect(), key=lambda row: row.start)
    ordered = sorted(docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0, row.text or ""))
    start = 0
    for row, doc in zip(found, ordered, strict=True):
        ids = library_ids(doc.text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_decodes_any_range():
    ids = np.random.default_rng(0).integers(0, 9, 5000)
    first, rules, lengths, symbols = token_files.compress(ids, least=4)
    assert len(symbols) < len(ids) / 2
    block = {"first_rule": first, "symbols": symbols.astype(np.uint32).tobytes(), "rules": rules.astype(np.uint32).tobytes(), "rule_tokens": lengths.astype(np.uint32).tobytes()}
    for start, stop in [(0, 5000), (0, 1), (17, 1234), (4999, 5000), (7, 7)]:
        assert token_files.decode_range(block, start, stop).tolist() == ids[start:stop].tolist()


def test_pieces_fill_rows_without_gaps(docs):
    rows = packing.pack_documents(docs, capacity=64, with_ids=True).collect()
    assert sum(row.length for row in rows) == sum(len(library_ids(doc.text)) for doc in docs.collect())
    places = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    ends = {}
    for sequence, offset, length in places:
        assert offset == ends.get(sequence, 0) and offset + length <= 64
        ends[sequence] = offset + length
    long = sorted((row for row in rows if row.doc_id == 10), key=lambda row: row.piece)
    assert [i for row in long for i in row.ids] == library_ids(TEXTS[10]).tolist()
    assert all(row.length == 64 for row in long[1:])


def test_plan_uses_every_piece_and_meets_the_bound():
    random.seed(0)
    for sizes in ([6, 4, 4, 3, 3], [1], [], [random.randint(1, 100) for _ in range(400)]):
        counts = np.bincount(sizes, minlength=101) if sizes else np.zeros(101, int)
        plan = packing.plan(counts)
        used = np.zeros(101, int)
        for fill, rows in plan:
            assert sum(fill) <= 100
            np.add.at(used, list(fill), rows)
        assert (used == counts).all()
        fewest = -(-sum(sizes) // 100)
        for small in range(51):  # pieces over half a row, and what finds no room beside them
            large = [size for size in sizes if size > 50]
            room = sum(100 - size for size in large if size <= 100 - small)
            fewest = max(fewest, len(large) + max(0, -(-(sum(size for size in sizes if small <= size <= 50) - room) // 100)))
        assert fewest <= sum(rows for _, rows in plan) <= fewest + 1


def test_plan_fills_rows_with_many_pieces():
    rng = np.random.default_rng(0)
    for sizes, fewest in (([206] * 2000 + [204] * 3000, 1000), (rng.integers(180, 229, 20_000), 4000)):
        counts, used = np.bincount(sizes, minlength=1025), np.zeros(1025, int)
        plan = packing.plan(counts)
        for fill, rows in plan:
            assert sum(fill) <= 1024
            np.add.at(used, list(fill), rows)
        assert (used == counts).all() and sum(rows for _, rows in plan) == fewest


def test_pieces_equal_the_library():
    own, library = pieces.encoder(pieces.model_path()), SentencePieceProcessor(model_file=pieces.model_path())
    random.seed(1)
    signs = [" ", "  ", "the", "ing", "a", "\n", "é", "梦", "\U0001f600", "▁", "12", ".", "<s>", "\x00", "x" * 20, "=="]
    texts = ["", " ", " " * 90, *("".join(random.choices(signs, k=random.randrange(14))) for _ in range(3000))]
    ids, counts = own.encode(pa.array(texts), own.end_id)
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts, strict=True):
        found = ids[end - count : end].tolist()
        assert found == [*library.encode(text), 2]
        assert own.decode(found) == library.decode(found)


def test_piece_columns(docs):
    library = SentencePieceProcessor(model_file=pieces.model_path())
    rows = docs.select("text", pieces.encode("text").alias("own")).select("text", "own", pieces.decode("own").alias("back"))
    for row in rows.collect():
        assert row.own == [*library.encode(row.text or ""), 2]
        assert hashlib.sha256(row.back.encode()).digest() == hashlib.sha256(library.decode(row.own).encode()).digest()
    assert docs.limit(0).select(pieces.encode("text")).count() == 0


def test_parts_that_carry_their_ids_are_smaller(monkeypatch):
    monkeypatch.setattr(packing.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(6), pa.int64()), "text": pa.array(["word " * 200_000] * 6)})
    kept, parts = ([*packing._pieces(byte_pairs.vocabulary_path(), 2, 1024, ids)(iter([batch]))] for ids in (False, True))
    assert len(kept) == 1 and len(parts) == 3
    assert sum((p.column("task_rank").to_pylist() for p in parts), []) == kept[0].column("task_rank").to_pylist()
