"""Elias-Fano coding of non-decreasing integers, with a select structure.

Of each value the low bits are stored as they are, and the high bits as gaps
in a bit vector: about 2 + log2(range / count) bits a value. The position of
every ``STEP``-th set bit is kept, so select() scans a short stretch only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STEP = 256


class EliasFano(NamedTuple):
    n: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    sample: np.ndarray

    def select(self, i: int, n: int = 1) -> np.ndarray:
        """The n values from place i on, found from the nearest sampled position."""
        if not n:
            return np.zeros(0, np.int64)
        at, behind = int(self.sample[i // STEP]), (i + n - 1) // STEP + 1
        stop = int(self.sample[behind]) if behind < len(self.sample) else 8 * len(self.high)
        bits = np.unpackbits(self.high[at // 8 : -(-stop // 8)], bitorder="little")
        bits[: at % 8] = 0
        ones = np.flatnonzero(bits)[i % STEP : i % STEP + n] + at // 8 * 8
        return ones - np.arange(i, i + n) << self.low_bits | _unpack(self.low, self.low_bits, i, n)

    def parts(self) -> list[np.ndarray]:
        """Header and arrays, as they are written one after the other."""
        head = np.array([self.n, self.low_bits, len(self.low), len(self.high), len(self.sample)], "<i8")
        return [head, self.low, self.high, self.sample]


def encode(values: np.ndarray) -> EliasFano:
    """values: non-decreasing, none negative."""
    values = np.asarray(values, np.int64)
    n = len(values)
    low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
    low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
    ones = (values >> low_bits) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    return EliasFano(n, low_bits, np.packbits(low.reshape(-1), bitorder="little"), np.packbits(high, bitorder="little"), ones[::STEP].astype("<i8"))


def decode(data: bytes, at: int = 0) -> tuple[EliasFano, int]:
    """What parts() made, read from ``at`` on, and where it ends."""
    n, low_bits, *sizes = np.frombuffer(data, "<i8", 5, at).tolist()
    at, out = at + 40, []
    for size, kind in zip(sizes, (np.uint8, np.uint8, "<i8"), strict=True):
        out.append(np.frombuffer(data, kind, size, at))
        at += out[-1].nbytes
    return EliasFano(n, low_bits, *out), at


def _unpack(low: np.ndarray, bits: int, first: int, n: int) -> np.ndarray:
    if not bits:
        return np.zeros(n, np.int64)
    begin = first * bits
    found = np.unpackbits(low[begin // 8 : -(-(begin + n * bits) // 8)], bitorder="little")[begin % 8 :][: n * bits]
    return found.reshape(n, bits).astype(np.int64) @ (np.int64(1) << np.arange(bits, dtype=np.int64))
