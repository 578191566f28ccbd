"""Write pages as a WARC archive, and read archives in parallel byte ranges.

Every record is a gzip member of its own. A task that reads a range looks for
the bytes that begin a member, accepts a place only if what it inflates to
begins like a WARC record, and owns the records that start in its range, up to
their end beyond it. So a file of any size is read by many tasks.

Of pages with equal payloads of ``LEAST_BYTES`` or more, the one with the
largest page_id is stored; the others are revisit records that refer to it and
keep its length and digest in their headers. A null html is an empty payload.
Pages without an id refer to others, but are never referred to.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm.staging import stage
from patchlake.llm.token_files import open_folder

LEAST_BYTES = 1000
RANGE_BYTES = 64 << 20
_MEMBER = b"\x1f\x8b\x08"
_BLOCK = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def mark_repeats(pages: DataFrame) -> DataFrame:
    """pages (page_id, url, html) with digest and refers_to, the page that holds the same payload."""
    raw = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    known = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(raw).alias("digest"), F.octet_length(raw).alias("n_bytes"))
    repeated = known.where(F.col("n_bytes") >= LEAST_BYTES).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1 and kept is not null")
    joined = known.join(stage(repeated.select("digest", "kept"), "repeated-payloads"), "digest", "left")
    return joined.withColumn("refers_to", F.when(F.coalesce("page_id", F.lit(-1 << 62)) < F.col("kept"), F.col("kept"))).drop("kept", "n_bytes")


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write marked pages into files below ``folder``; returns (file, n_bytes) of those that count."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in ta.slices(batches, "html"):
                for page in batch.to_pylist():
                    out.write(_member(page))
            size = out.tell()
        yield pa.RecordBatch.from_pylist([{"file": name, "n_bytes": size}])

    return stage(pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "file string, n_bytes long"), "archive-files")


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _member(page: dict) -> bytes:
    payload, again = (page["html"] or "").encode(), page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if again else http + payload
    head = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": _name(page["page_id"]),
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        **({"WARC-Refers-To": _name(page["refers_to"]), "WARC-Profile": _PROFILE} if again else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(4, zlib.DEFLATED, 31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def members(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The inflated records that start in a byte range."""
    data, at = bytearray(file.read_at(end - start, start)), 0

    def inflate(at: int) -> tuple[bytes, int] | None:
        unpack, out = zlib.decompressobj(31), []
        try:
            while not unpack.eof:
                if at + _BLOCK > len(data):
                    data.extend(file.read_at(_BLOCK, start + len(data)))
                if not (block := bytes(data[at : at + _BLOCK])):
                    return None  # cut off
                out.append(unpack.decompress(block))
                at += len(block)
                if len(out) == 1 and not out[0].startswith(b"WARC/1."):
                    return None
        except zlib.error:
            return None
        return b"".join(out), at - len(unpack.unused_data)

    while True:
        at = data.find(_MEMBER, at)
        if at < 0 or at >= end - start:
            if at < 0 and start + len(data) == end:  # a member may begin in the last two bytes
                data.extend(file.read_at(2, end))
                at = data.find(_MEMBER, max(0, end - start - 2))
                if 0 <= at < end - start:
                    continue
            return
        if found := inflate(at):
            record, at = found
            yield record
        else:
            at += 1


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda k: int(v) if (v := fields.get(k, "").removeprefix("<urn:x-page:").rstrip(">")) else None
    length = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(length),
        "payload_digest": digest,
        "payload": payload,
    }


def read_archive(files: DataFrame, folder: str, range_bytes: int = RANGE_BYTES, payload: bool = True) -> DataFrame:
    """One row per record of the files (file, n_bytes) below ``folder``; a revisit's payload is empty."""
    schema = _RECORD.append(pa.field("payload", pa.binary())) if payload else _RECORD

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for part in (r for b in batches for r in b.to_pylist()):
            with system.open_input_file(f"{path}/{part['file']}") as f:
                rows, size = [], 0
                for record in members(f, part["start"], min(part["start"] + range_bytes, part["n_bytes"])):
                    rows.append(_parse(record))
                    size += len(record)
                    if size > ta.SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = files.where("n_bytes > 0").select("file", "n_bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    kinds = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, kinds + (", payload binary" if payload else ""))
