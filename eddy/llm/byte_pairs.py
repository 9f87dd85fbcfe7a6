"""Byte-level BPE ids of whole texts, by the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

from eddy.llm.chunks import ChunkEncoder

#: The vocabulary file within the folder that ``TOKENIZER_DIR`` names.
VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: How byte-level vocabularies write the space.
SPACE = "\u0120"
#: How they write the other ASCII bytes that do not print.
BYTE_LETTERS = {byte: 256 + at for at, byte in enumerate([*range(33), 127])}
#: The split of byte-level tokenizers, for text in ASCII.
ASCII_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
#: Chunks encoded as one text.
JOINED = 4096

#: Distinct chunks a worker remembers unless told otherwise.
REMEMBERED = 600_000

_encoders: dict[tuple[str, int], BytePairEncoder] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class BytePairEncoder(ChunkEncoder):
    """The tokenizer splits a text before every space that follows other text.

    A space after white space may belong to a longer run, and the strings of special
    tokens have ids of their own, so texts with either go to the tokenizer whole.
    """

    def __init__(self, path: str, capacity: int = REMEMBERED):
        self.pieces: dict[str, bytes] = {}
        super().__init__(capacity)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.unsafe = "|".join([r"[\pZ\pC] ", *special])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Whether a token begins with a space.
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _clear(self) -> None:
        super()._clear()
        if len(self.pieces) > self.capacity:
            self.pieces = {}

    def encode_chunk(self, chunk: str) -> list[int]:
        return self.encode_text(chunk)

    def encode_chunks(self, chunks: list[str]) -> Iterator[tuple[list[str], np.ndarray | list[int], np.ndarray]]:
        """Chunks that begin with their only space are encoded as one text, and their ids told apart by it."""
        plain, other, alone = [], [], []
        for chunk in chunks:
            joins = chunk[:1] == " " and chunk[-1] != " " and chunk[-1].isprintable()
            (alone if not joins else plain if chunk.isascii() else other).append(chunk)
        for kind, encode in ((plain, self._encode_ascii), (other, self.encode_text)):
            for start in range(0, len(kind), JOINED):
                batch = kind[start : start + JOINED]
                ids = np.asarray(encode("".join(batch)), np.int32)
                begins = np.flatnonzero(self.spaced[ids])
                yield batch, ids, np.diff(np.append(begins, len(ids)))
        if alone:
            yield from super().encode_chunks(alone)

    def _encode_ascii(self, text: str) -> np.ndarray:
        """Ids of a text in ASCII, each distinct piece of the tokenizer's split given to its model once."""
        known, found = self.pieces, ASCII_PIECE.findall(text)
        for piece in set(found).difference(known):
            letters = piece.replace(" ", SPACE) if piece.isprintable() else piece.translate(BYTE_LETTERS)
            known[piece] = array("i", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, found)), np.int32)

    def encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def encoder(path: str, capacity: int = REMEMBERED) -> BytePairEncoder:
    """This Python worker's encoder for a vocabulary file; what it has learnt serves later tasks."""
    if (path, capacity) not in _encoders:
        _encoders[path, capacity] = BytePairEncoder(path, capacity)
    return _encoders[path, capacity]
