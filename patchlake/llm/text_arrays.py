"""Words and word windows of whole Arrow string columns, found with numpy.

A column's texts lie one after the other in one byte buffer, so splitting,
hashing and comparing words are array operations over many documents at once.
ASCII separators never occur inside a UTF-8 character, so words can be found
on bytes. Hashes are 64 bits wide, from a random multiplier per position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer single document is handled alone.
SLICE_BYTES = 1 << 19

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_weights = np.zeros(0, np.uint64)


class Words(NamedTuple):
    """Words in text order: byte range in ``data``, row and 64-bit hash."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray
    rows: int


def multipliers(n: int) -> np.ndarray:
    """The first n odd 64-bit multipliers of a fixed random sequence."""
    global _weights
    if len(_weights) < n:
        size = max(n, 2 * len(_weights), 1024)
        _weights = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
    return _weights[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column and each row's offsets in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(column: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """The maximal runs of bytes outside ``separators``, with A-Z lower-cased on demand."""
    data, at = text_buffer(column)
    if lower:
        data = _LOWER[data]
    table = np.ones(256, bool)
    table[list(separators)] = False
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edge = at[(at > 0) & (at < len(data))]  # a row's text ends here
    first[edge] = inside[edge]
    last[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(at, start, side="right") - 1
    if not len(start):
        return Words(data, start, end, row, np.zeros(0, np.uint64), len(at) - 1)
    longest = int((end - start).max())
    place = np.arange(start[0], len(data), dtype=np.int64)
    place -= np.repeat(start, np.diff(np.append(start, len(data))))
    np.minimum(place, longest, out=place)
    values = (data[start[0] :].astype(np.uint64) + np.uint64(1)) * multipliers(longest + 1)[place]
    values[~inside[start[0] :]] = 0
    code = mix(np.add.reduceat(values, start - start[0]))
    return Words(data, start, end, row, code, len(at) - 1)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words within a row."""
    n = len(words.code) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    code = np.zeros(n, np.uint64)
    for k, m in enumerate(multipliers(size)):
        code += words.code[k : k + n] * m
    whole = words.row[:n] == words.row[size - 1 :]
    return np.flatnonzero(whole), mix(code[whole] + np.uint64(size))


def covered(first: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in one of the runs that begin at ``first``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + size, -1)
    return np.cumsum(change[:-1]) > 0


def word_counts(words: Words, chosen: np.ndarray | None = None) -> np.ndarray:
    """Words per row, of all or of the chosen ones."""
    row = words.row if chosen is None else words.row[chosen]
    return np.bincount(row, minlength=words.rows).astype(np.int64)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)
