"""Pack documents into training sequences of a fixed length, best fit first.

Documents longer than a sequence are cut, the rest is placed whole. The
packing runs in supersteps, from the longest documents to the shortest. In
each, all documents of one length ask for the smallest gaps that hold them;
their rank decides which document gets which gap, the gaps shrink, and new
sequences are opened for those that found none.

Equal documents and equal gaps are kept as runs (size, count), so the state
has at most as many sizes as a sequence has tokens, however large the corpus
is. The documents themselves are range-sorted and ranked by Spark, and each
task finds the places of its own documents in the sorted runs.

A null or empty text has only its end id. Rows with equal ids are packed apart.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm import tokens
from patchlake.llm.staging import stage, with_rank

CAPACITY = 2048


class Run(NamedTuple):
    """Documents of a length, from rank ``rank`` on: ``each`` per sequence from ``sequence`` on."""

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): whole documents, or pieces of ``capacity`` ids after a shorter first one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        for batch in ta.slices(batches):
            ids, ends = tokens.with_end(*encoder.encode(batch["text"]), end_id)
            data, sizes = ids.astype("<u4").tobytes(), np.diff(np.concatenate([[0], ends]))
            n = -(-sizes // capacity)
            row, piece = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            short = (sizes - 1) % capacity + 1
            start = np.where(piece > 0, short[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, short[row])
            at = ((ends - sizes)[row] + start) * 4
            crc = [zlib.crc32(memoryview(data)[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Where the documents of each length go, for the number of documents of each length."""
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free ids: runs of sequences as (first, count)
    sizes: list[int] = []  # the keys of gaps, sorted
    opened = 0

    def add_gap(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in gaps:
                bisect.insort(sizes, free)
            gaps.setdefault(free, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, count = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            else:
                free, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = min(free // length, left)
            full = min(count, left // each)
            runs.append(Run(length, rank, each, first, capacity - free))
            add_gap(free - each * length, first, full)
            add_gap(free, first + full, count - full) if free < capacity else None
            rank, left = rank + full * each, left - full * each
            if free == capacity and full < count:  # the last new sequence gets what is left
                runs.append(Run(length, rank, left, first + full, 0))
                add_gap(capacity - left * length, first + full, 1)
                left = 0
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """pieces with sequence_id and offset; needs doc_id, piece and length."""
    # A range sort looks at its input twice, so the texts are encoded before it.
    ranked = with_rank(stage(pieces, "pieces"), "length", "doc_id", "piece")
    counts = {r.length: r.n for r in pieces_by_length(ranked).collect()}  # at most ``capacity`` rows
    shorter, before = {}, 0
    for length in sorted(counts):
        shorter[length] = before
        before += counts[length]
    # A run begins at a rank in the whole order, so that one search finds a document's run.
    runs = sorted(r._replace(rank=r.rank + shorter[r.length]) for r in best_fit(counts, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(np.array(runs, np.int64).reshape(-1, 5))

    def find(rank: pa.Array) -> pa.Array:
        plan, rank = shared.value, rank.to_numpy()
        length, first, each, sequence, offset = plan[np.searchsorted(plan[:, 1], rank, side="right") - 1].T
        nth = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], ["sequence_id", "offset"])

    found = F.arrow_udf(find, "sequence_id long, offset long").asNondeterministic()("rank")
    return ranked.withColumn("rank", found).select(*pieces.columns, "rank.*")


def pieces_by_length(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("length").agg(F.count("*").alias("n"))
