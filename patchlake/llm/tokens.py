"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

Running a BPE tokenizer over every word costs far more than looking words up.
A text is cut only where every tokenizer of this kind cuts as well: before white
space that follows a word, after a single line break, and between a letter and a
full stop or comma. The ids of the pieces, joined, are therefore the ids of the text.
Cuts are found on bytes, and Arrow finds the distinct pieces of many texts at once.
"""

from __future__ import annotations

import functools
import os
from itertools import chain

import numpy as np
import pyarrow as pa

from patchlake.llm import text_arrays as ta

#: Distinct pieces remembered by a worker, about 100 MB.
MOST_PIECES = 700_000

_SPACE, _LETTER, _STOP = (np.isin(np.arange(256), list(x)) for x in (ta.WHITESPACE, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", b".,"))


def _ends_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the characters that end at these bytes are certainly no white space."""
    last, before, first = data[at], data[at - 1], data[at - 2]
    # Wider white space begins with these bytes, as do a few other characters.
    maybe = (before == 0xC2) | (np.isin(before, (0x80, 0x81, 0x9A)) & np.isin(first, (0xE1, 0xE2, 0xE3)))
    return np.where(last < 0x80, ~_SPACE[last], ~maybe)


def piece_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin that lie one after the other in ``data``, from the offsets ``rows`` on."""
    space = np.flatnonzero(_SPACE[data])
    space = space[space > 0]
    space = space[_ends_word(data, space - 1)]
    broken = space[(data[space] != 0x20) & (space + 1 < len(data))] + 1
    broken = broken[((data[broken] < 0x80) & ~_SPACE[data[broken]]) | (data[broken] == 0xC3)]
    stop = np.flatnonzero(_STOP[data])
    stop = stop[stop > 0]
    last = data[stop - 1]
    stop = stop[_LETTER[last] | ((data[stop - 2] == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))]
    starts = np.zeros(len(data) + 1, bool)
    for found in (space, broken, stop, rows):
        starts[found] = True
    return np.flatnonzero(starts[:-1])


class _Places(dict):
    """Numbers each key when it is first looked up."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        self[piece] = place = len(self)
        self.new.append(piece)
        return place


class TextEncoder:
    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.places, self.used = _Places(), 0
        self.start, self.size, self.ids = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(4096, np.uint32)

    def _learn(self) -> None:
        new, self.places.new = self.places.new, []
        for at in range(0, len(new), 10_000):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in new[at : at + 10_000]], add_special_tokens=False)]
            size = np.fromiter(map(len, encoded), np.int64, len(encoded))
            first, end = len(self.places) - len(new) + at, self.used + int(size.sum())
            if len(self.places) > len(self.size):
                self.start, self.size = (np.resize(x, 2 * len(self.places)) for x in (self.start, self.size))
            if end > len(self.ids):
                self.ids = np.resize(self.ids, 2 * end)
            self.ids[self.used : end] = np.fromiter(chain.from_iterable(encoded), np.uint32, end - self.used)
            self.size[first : first + len(size)] = size
            self.start[first : first + len(size)] = self.used + np.cumsum(size) - size
            self.used = end

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; null is empty."""
        if len(self.places) > MOST_PIECES:
            self._forget()
        data, rows = ta.text_buffer(texts if isinstance(texts, (pa.Array, pa.ChunkedArray)) else pa.array(texts, pa.large_string()))
        starts = piece_starts(data, rows)
        offsets = np.append(starts, len(data))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        ends, text = (np.frombuffer(b or b"", kind) for b, kind in zip(pieces.dictionary.buffers()[1:], (np.int64, np.uint8), strict=True))
        text, ends = text.tobytes(), ends[: len(pieces.dictionary) + 1].tolist()
        distinct = np.fromiter((self.places[text[a:b]] for a, b in zip(ends, ends[1:], strict=False)), np.int64, len(pieces.dictionary))
        self._learn()
        place = distinct[pieces.indices.to_numpy()]
        size = self.size[place]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(ends[-1]) + np.repeat(self.start[place] - ends[:-1], size)
        return self.ids[at], np.diff(ends[np.searchsorted(starts, rows)])


def encoder(path: str) -> TextEncoder:
    """One encoder per worker process, which keeps what it learnt between tasks."""
    pa.default_memory_pool().release_unused()  # earlier tasks of this worker may have left much of it
    return _kept_encoder(path)


_kept_encoder = functools.cache(TextEncoder)


def with_end(ids: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with ``end`` after each text's, and each text's end offset."""
    return np.insert(ids, np.cumsum(sizes), end), np.cumsum(sizes + 1)
