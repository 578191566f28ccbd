"""Token ids as flat binary files that a training job can map into memory.

A file holds the ids of its documents one after the other, then the documents'
end offsets and ids in Elias-Fano coding, then where that index begins and how
wide an id is. Documents lie in ascending order of doc_id over all files.

Tasks write each file in one pass under a name of their own. The manifest,
which Spark writes when all tasks are done, names the files that count, so a
lost or repeated task leaves no trace in the result.

A reader finds the documents of each stretch of ids by selecting from that
coding; no file's offsets are ever expanded as a whole.

A null text is empty, documents with equal ids stay side by side, and those
without an id come first. A very long text is encoded alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchlake.llm import elias_fano, tokens
from patchlake.llm import text_arrays as ta
from patchlake.llm.staging import stage

_TAIL = np.dtype([("index", "<i8"), ("unnamed", "<i8"), ("least_id", "<i8"), ("width", "<i8"), ("magic", "S8")])
_MAGIC = b"TOKENS01"
_READ_IDS = 1 << 20


def open_folder(folder: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder, given as a path or a uri."""
    return FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (LocalFileSystem(), folder)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode docs (doc_id, text) into files in ``folder``; returns their manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        encoder = tokens.encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        name, ends, names, unnamed, total = f"{shard:06d}-{uuid.uuid4().hex}.tokens", [], [], 0, 0
        with system.open_output_stream(f"{path}/{name}") as out:
            for batch in ta.slices(batches):
                ids, end = tokens.with_end(*encoder.encode(batch["text"]), end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                ends.append(end + total)
                total += len(ids)
                unnamed += batch["doc_id"].null_count
                names.append(batch["doc_id"].drop_null().to_numpy())
            if not total:
                return
            named = np.concatenate(names)
            least = int(named[0]) if len(named) else 0
            for part in (*elias_fano.encode(np.concatenate(ends)).parts(), *elias_fano.encode(named - least).parts()):
                out.write(part.tobytes())
            out.write(np.array([(total * width, unnamed, least, width, _MAGIC)], _TAIL).tobytes())
        yield pa.RecordBatch.from_pylist([{"shard": shard, "file": name, "n_docs": sum(map(len, ends)), "n_tokens": total}])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The text breaks ties, so that even one id with very many rows is spread out.
    dealt = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stage(dealt.mapInArrow(write, "shard long, file string, n_docs long, n_tokens long"), "token-manifest")


def read_tokens(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from the files alone.

    start counts the ids of all documents before; the checksum is over the ids
    as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for file, start in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            with system.open_input_file(f"{path}/{file}") as f:
                for names, ends, ids in documents(f):
                    data, cuts = ids.astype("<u4").tobytes(), (np.concatenate([[0], ends]) * 4).tolist()
                    crc = [zlib.crc32(memoryview(data)[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
                    sizes = np.diff(np.concatenate([[0], ends]))
                    yield pa.RecordBatch.from_arrays([names, pa.array(start + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    start += int(ends[-1])

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))  # one row a file
    return files.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents(file: pa.NativeFile) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, end offsets and token ids, about ``_READ_IDS`` ids at a time."""
    size = file.size()
    tail = np.frombuffer(file.read_at(_TAIL.itemsize, size - _TAIL.itemsize), _TAIL)[0]
    if tail["magic"] != _MAGIC:
        raise ValueError("not a token file")
    index = file.read_at(size - _TAIL.itemsize - int(tail["index"]), int(tail["index"]))
    ends, at = elias_fano.decode(index)
    coded_names, _ = elias_fano.decode(index, at)
    unnamed, least_id, width = (int(tail[k]) for k in ("unnamed", "least_id", "width"))
    first, begin = 0, 0
    while first < ends.n:
        # The last document that ends within reach, by halving; at least one.
        last, too_far = first + 1, ends.n + 1
        while too_far - last > 1:
            middle = (last + too_far) // 2
            last, too_far = (middle, too_far) if ends.select(middle - 1)[0] <= begin + _READ_IDS else (last, middle)
        found = ends.select(first, last - first)
        without_name = min(max(unnamed - first, 0), last - first)
        named = coded_names.select(first + without_name - unnamed, last - first - without_name) + least_id
        end = int(found[-1])
        ids = np.frombuffer(file.read_at((end - begin) * width, begin * width), f"<u{width}")
        yield pa.concat_arrays([pa.nulls(without_name, pa.int64()), pa.array(named, pa.int64())]), found - begin, ids
        first, begin = last, end
