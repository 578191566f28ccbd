"""Pack documents into sequences that cost a training step about the same.

A sequence's cost is linear in its tokens plus quadratic in the length of each
document in it, since attention looks at pairs of tokens of one document.
Documents go from the longest to the shortest to the sequence of the lowest
cost that still has room for them. One that fits nowhere is cut: it fills up
the sequence with the most room, and its rest is placed like a document.

Each task packs the documents that it has just encoded, ``BUFFER`` ids at a
time, so no text or id is shuffled and memory stays bounded. A buffer gets
exactly the room that it needs: full sequences, then short ones whose lengths
are powers of two, which need no padding either. Rows of similar length that
lie together are packed together; for an even mix, shuffle such a table first.

A null or empty text has only its end id. Documents longer than a sequence
are cut into full ones and a rest. Rows with equal ids are packed apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm import tokens

CAPACITY = 1024
#: Ids packed at once.
BUFFER = 1 << 22
#: What attention between two tokens costs, as a share of all other work for one token: 1 / (12 * width) for a model of width 1024.
PAIR_COST = 1 / 12_288

_PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def balance(sizes: np.ndarray, capacity: int = CAPACITY, pair_cost: float = PAIR_COST) -> np.ndarray:
    """Rows of (document, start, length, sequence, offset) for documents of these sizes."""
    whole, rest = np.divmod(np.asarray(sizes, np.int64), capacity)
    long = np.repeat(np.arange(len(whole)), whole)
    nth = np.arange(len(long)) - np.repeat(np.cumsum(whole) - whole, whole)
    full = np.stack([long, nth * capacity, np.full(len(long), capacity), np.arange(len(long)), np.zeros(len(long), np.int64)], axis=1)

    sequences, last = divmod(int(rest.sum()), capacity)
    rooms = [capacity] * sequences + [1 << b for b in reversed(range(capacity.bit_length())) if last >> b & 1]
    # Sequences by free ids, the cheapest of each first.
    by_free: list[list[tuple[float, int]]] = [[] for _ in range(capacity + 1)]
    cheapest = np.full(capacity + 1, np.inf)
    for i, room in enumerate(rooms):
        heappush(by_free[room], (0.0, i))
        cheapest[room] = 0.0
    placed = []
    for doc in np.argsort(-rest, kind="stable").tolist():
        start, left = int(whole[doc]) * capacity, int(rest[doc])
        while left:
            free = left + int(cheapest[left:].argmin())
            if cheapest[free] == np.inf:
                free = int(np.flatnonzero(cheapest[:left] < np.inf)[-1])
            length = min(left, free)
            cost, sequence = heappop(by_free[free])
            cheapest[free] = by_free[free][0][0] if by_free[free] else np.inf
            placed.append((doc, start, length, len(long) + sequence, rooms[sequence] - free))
            if free > length:
                heappush(by_free[free - length], (cost + length + pair_cost * length * length, sequence))
                cheapest[free - length] = by_free[free - length][0][0]
            start, left = start + length, left - length
    return np.concatenate([full, np.array(placed, np.int64).reshape(-1, 5)])


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, pair_cost: float = PAIR_COST, buffer: int = BUFFER) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset) of every piece of docs (doc_id, text).

    ids holds the piece's token ids as little-endian unsigned 32-bit integers.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        names, ids, sizes, held = [], [], [], 0
        opened = TaskContext.get().partitionId() << 40

        def packed() -> pa.RecordBatch:
            nonlocal names, ids, sizes, held, opened
            size, data = np.concatenate(sizes), np.concatenate(ids).astype("<u4").tobytes()
            doc, start, length, sequence, offset = balance(size, capacity, pair_cost).T
            at = ((np.cumsum(size) - size)[doc] + start) * 4
            pieces = [data[a:b] for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
            columns = [pa.concat_arrays(names).take(pa.array(doc)), start, length, pa.array(pieces, pa.binary()), size[doc], sequence + opened, offset]
            opened += int(sequence.max()) + 1
            names, ids, sizes, held = [], [], [], 0
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in ta.slices(batches):
            found, ends = tokens.with_end(*encoder.encode(batch["text"]), end_id)
            names.append(batch["doc_id"])
            ids.append(found)
            sizes.append(np.diff(np.concatenate([[0], ends])))
            held += len(found)
            if held >= buffer:
                yield packed()
        if held:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(place, _PACKED)
