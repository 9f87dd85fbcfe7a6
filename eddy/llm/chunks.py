"""Encoding texts through their distinct chunks.

A tokenizer that never joins text across a space gives a text the ids of its
space-separated chunks, one after the other. Words repeat far more often than
they are new, so each distinct chunk is encoded once per Python worker and the
ids of whole batches are then gathered with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class ChunkEncoder:
    """Encode batches of texts, remembering the ids of up to ``capacity`` distinct chunks.

    Subclasses state how one chunk is encoded. ``unsafe`` is a pattern for texts
    in which a space is no certain boundary; those are encoded whole.
    """

    unsafe: str

    def __init__(self, capacity: int = 600_000):
        self.capacity = capacity
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.int32)
        self.borders = np.zeros(1 << 16, np.int64)
        self.used = 0

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a chunk that begins with a space or stands at the start of a text."""
        raise NotImplementedError

    def first_chunk(self, word: str) -> str:
        """The chunk of a text's first word."""
        return word

    def encode_text(self, text: str) -> list[int]:
        """Ids of a whole text in which spaces are no certain boundaries."""
        raise NotImplementedError

    def encode_chunks(self, chunks: list[str]) -> Iterator[tuple[list[str], list[int], np.ndarray]]:
        """The chunks in batches of any order: with each the ids of all its chunks and the number of ids of each."""
        coded = [self.encode_chunk(chunk) for chunk in chunks]
        yield chunks, [i for ids in coded for i in ids], np.fromiter(map(len, coded), np.int32, len(coded))

    def _slots_of(self, chunks: list[str]) -> np.ndarray:
        known = self.slots
        new = list(dict.fromkeys(chunk for chunk in chunks if chunk not in known))
        if new:
            for batch, ids, lengths in self.encode_chunks(new):
                self._remember(batch, ids, lengths)
        return np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))

    def _remember(self, chunks: list[str], ids: list[int], lengths: np.ndarray) -> None:
        slot, end = len(self.slots), self.used + len(ids)
        while slot + len(chunks) >= len(self.borders):
            self.borders = np.concatenate([self.borders, np.zeros_like(self.borders)])
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : end] = ids
        self.borders[slot + 1 : slot + len(chunks) + 1] = self.used + np.cumsum(lengths)
        self.used = end
        self.slots.update(zip(chunks, range(slot, slot + len(chunks)), strict=True))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and the number of ids of each text."""
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        if len(self.slots) > self.capacity:
            self._clear()
        whole = np.asarray(pc.match_substring_regex(texts, self.unsafe).to_numpy(zero_copy_only=False), bool)
        plain = pc.if_else(pa.array(whole), "", texts) if whole.any() else texts
        words = pc.split_pattern(plain, " ")
        ends = np.asarray(words.offsets, np.int64)
        coded = words.flatten().dictionary_encode()
        slots = self._slots_of([" " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)])[np.asarray(coded.indices)]
        firsts, ends = ends[:-1] - ends[0], ends[1:] - ends[0]
        slots[firsts] = self._slots_of([self.first_chunk(w) for w in words.flatten().take(pa.array(firsts)).to_numpy(zero_copy_only=False)])
        # The end id and the texts encoded whole are further chunks, for these texts only.
        own = [self.encode_text(text) for text in texts.filter(pa.array(whole)).to_pylist()]
        slots[firsts[whole]] = len(self.slots) + 1 + np.arange(len(own))
        slots = np.insert(slots, ends, len(self.slots))
        return self._joined(slots, ends + np.arange(1, len(ends) + 1), [[end_id], *own])

    def _joined(self, slots: np.ndarray, ends: np.ndarray, more: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in ``slots``, and how many each run up to the next of ``ends`` has.

        The chunks ``more`` stand behind the known ones.
        """
        ids = np.concatenate([self.ids[: self.used], *(np.asarray(chunk, np.int32) for chunk in more)])
        borders = np.append(self.borders[: len(self.slots) + 1], self.used + np.cumsum([len(chunk) for chunk in more]))
        # Arrow copies each chunk's bytes at once; positions of single ids would take far more memory than the ids.
        chunks = pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(ids.itemsize * borders), pa.py_buffer(ids)])
        _, offsets, data = chunks.take(pa.array(slots)).buffers()
        closed = np.frombuffer(offsets, np.int64)[ends] // ids.itemsize
        return np.frombuffer(data, np.int32, closed[-1]), np.diff(closed, prepend=0)
