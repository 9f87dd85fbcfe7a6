"""Exact SentencePiece BPE ids by backtracking, and the way back to text.

Merging pairs in order of score gives each text one id sequence, and a sequence
is that one exactly when every two neighbours, merged anew from characters, come
out as themselves. So instead of merging whole texts, the encoder walks from one
longest vocabulary match (found by an Aho-Corasick automaton) to the next, checks
only neighbours, and steps back to a shorter match where they disagree. A bit
per position remembers where no continuation exists, so none is tried twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eddy.llm.chunks import ChunkEncoder
from eddy.llm.documents import read_documents, text_parts

#: The model file within the folder that ``TOKENIZER_DIR`` names.
MODEL = "piece_bpe_32k.model"
#: Bytes of text that are encoded and decoded at a time.
PART_BYTES = 1 << 23
#: How pieces write the space.
SPACE = "▁"
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")

_encoders: dict[str, PieceEncoder] = {}


def model_path(folder: str | None = None) -> str:
    """Path of the model file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class PieceEncoder(ChunkEncoder):
    """Encoder and decoder for BPE models with byte fallback that put a space before the text.

    No piece joins text across the start of a run of spaces. Texts that begin
    with a space or hold two in a row, or the space sign itself, are encoded
    whole; others by distinct words.
    """

    unsafe = f"^$|^ |  |{SPACE}"

    def __init__(self, path: str, capacity: int = 600_000):
        super().__init__(capacity)
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.end_id = model.eos_id()
        self.texts = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.values = {i: value for value, i in self.bytes.items()}
        self.surfaces = ["" if model.is_control(i) else text.replace(SPACE, " ") for i, text in enumerate(self.texts)]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.scores = {self.texts[i]: model.get_score(i) for i in plain}
        self.agree: dict[tuple[int, int], bool] = {}  # of up to ``capacity`` pairs
        self.matcher = ahocorasick.Automaton()
        reached = {self.texts[i]: i for i in plain if self.merge(self.texts[i]) == [self.texts[i]]}
        for text, i in reached.items():
            self.matcher.add_word(text, i)
        self.matcher.make_automaton()
        self.shorter = [next((reached[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in reached), -1) for t in self.texts]
        self.sizes = [len(t) for t in self.texts]

    def merge(self, text: str) -> list[str]:
        """Merge characters pair by pair, best score first and leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores.get(a + b, -np.inf), at) for at, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            worst, at = min(scored)
            if worst == np.inf:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces, merged anew from their characters, come out as these two."""
        known = self.agree.get((left, right))
        if known is None:
            if len(self.agree) >= self.capacity:
                self.agree.clear()
            a, b = self.texts[left], self.texts[right]
            known = self.agree[left, right] = self.merge(a + b) == [a, b]
        return known

    def encode_chunk(self, chunk: str) -> list[int]:
        return self._walk(SPACE + chunk[1:]) if chunk else []

    def first_chunk(self, word: str) -> str:
        return " " + word if word else ""

    def encode_text(self, text: str) -> list[int]:
        spaced = SPACE + text.replace(" ", SPACE) if text else ""
        return [i for chunk in CHUNK.findall(spaced) for i in self._walk(chunk)]

    def _walk(self, text: str) -> list[int]:
        longest = [-1] * len(text)
        sizes, shorter = self.sizes, self.shorter
        for end, piece in self.matcher.iter(text):
            start = end + 1 - sizes[piece]
            if longest[start] < 0 or sizes[longest[start]] < sizes[piece]:
                longest[start] = piece
        if -1 in longest:
            return self._walk_known(text, longest)
        return self._path(longest)

    def _walk_known(self, text: str, longest: list[int]) -> list[int]:
        """Characters outside the vocabulary become bytes; nothing merges across them."""
        ids: list[int] = []
        start = 0
        for at, char in enumerate(text):
            if char not in self.scores and longest[at] < 0:
                ids += self._path(longest[start:at])
                ids += [self.bytes[value] for value in char.encode()]
                start = at + 1
        return ids + self._path(longest[start:])

    def _path(self, longest: list[int]) -> list[int]:
        """The piece sequence in which all neighbours are compatible."""
        sizes, shorter, agree = self.sizes, self.shorter, self.agree
        path: list[int] = []
        at, size = 0, len(longest)
        failed = bytearray(size // 8 + 1)
        piece = longest[0] if size else -1
        while at < size:
            end = at + sizes[piece]
            if not failed[end >> 3] >> (end & 7) & 1:
                fits = not path or agree.get((path[-1], piece))
                if fits is None:
                    fits = self.compatible(path[-1], piece)
                if fits:
                    path.append(piece)
                    at = end
                    piece = longest[at] if at < size else -1
                    continue
            piece = shorter[piece]
            while piece < 0:
                failed[at >> 3] |= 1 << (at & 7)
                last = path.pop()
                at -= sizes[last]
                piece = shorter[last]
        return path

    def decode(self, ids: list[int]) -> str:
        """Text of an id sequence, without the space that encoding puts before it."""
        parts = [self.surfaces[i] for i in ids]
        if not self.values.keys().isdisjoint(ids):
            parts = list(self._with_bytes(ids))
        return "".join(parts)[1:] if ids and self.texts[ids[0]][:1] == SPACE else "".join(parts)

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """Texts of lists of ids, none of them null or empty.

        Bytes below 128 are characters of their own; only lists with others are decoded one by one.
        """
        ids, ends = np.asarray(lists.flatten()), np.asarray(lists.offsets, np.int64)
        surfaces = [chr(self.values[i]) if self.values.get(i, 128) < 128 else text for i, text in enumerate(self.surfaces)]
        joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, pa.array(surfaces).take(pa.array(ids))), "")
        spaced = np.array([text[:1] == SPACE for text in self.texts])[ids[ends[:-1]]]
        texts = pc.if_else(pa.array(spaced), pc.utf8_slice_codeunits(joined, 1), joined)
        with_bytes = np.add.reduceat(np.isin(ids, [i for i, value in self.values.items() if value > 127]), ends[:-1], dtype=np.int64) > 0
        singly = [self.decode(lists[int(row)].as_py()) for row in np.flatnonzero(with_bytes)]
        return pc.replace_with_mask(texts, pa.array(with_bytes), pa.array(singly, pa.string()))

    def _with_bytes(self, ids: list[int]) -> Iterator[str]:
        held = bytearray()
        for i in ids:
            if i in self.values:
                held.append(self.values[i])
                continue
            yield held.decode("utf-8", "replace")
            held.clear()
            yield self.surfaces[i]
        yield held.decode("utf-8", "replace")


def encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder for a model file; what it has learnt serves later tasks."""
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode(text: Column | str, path: str | None = None) -> Column:
    """Ids of a text column, closed by the end id. A null text gives the end id alone, like an empty one."""
    path = path or model_path()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        own = encoder(path)
        done = [own.encode(part, own.end_id) for part in text_parts(texts.fill_null(""))]
        ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *(counts for _, counts in done)]))
        ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in done)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    return encoded(text)


def decode(ids: Column | str, path: str | None = None) -> Column:
    """Text of a column of ids; null stays null."""
    path = path or model_path()

    @F.arrow_udf("string")
    def decoded(values: pa.Array) -> pa.Array:
        own = encoder(path)
        return pa.array([None if row is None else own.decode(row) for row in values.to_pylist()], pa.string())

    return decoded(ids)


def encode_and_decode(text: Column | str, path: str | None = None) -> Column:
    """``ids`` of a text column, as ``encode`` gives them, and the ``text`` they decode to."""
    path = path or model_path()

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def coded(texts: pa.Array) -> pa.Array:
        own, parts = encoder(path), []
        for part in text_parts(texts.fill_null(""), PART_BYTES) if len(texts) else [texts.cast(pa.string())]:
            ids, counts = own.encode(part, own.end_id)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(ids))
            parts.append(pa.StructArray.from_arrays([lists, own.decode_lists(lists)], ["ids", "text"]))
        return pa.concat_arrays(parts)

    return coded(text)


def piece_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: the number of ids, and digests of the ids and of the decoded text."""
    both = read_documents(spark, base_dir).select("doc_id", encode_and_decode("text").alias("coded"))
    return both.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )
