"""Find and remove benchmark passages in training documents.

Every run of ``window`` consecutive words of a benchmark item (the whole item
if it is shorter) goes into a hash set, which is broadcast; tasks slide over
the words of whole documents, look each window up and compare the words of a
hit. A set beyond ``BLOCK_ROWS`` windows is broadcast in several blocks of
that size, one pass over the documents each, so memory stays bounded.

Words are runs of letters, digits and non-ASCII characters, with A-Z
lower-cased. Null and wordless texts are clean. A null item id counts as "".
Every row is judged by itself, so repeated rows get equal results. A very long
text is scanned alone, in memory of some 40 times its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm.staging import stage

WINDOW = 13
#: Windows broadcast at once: about 200 bytes each in a Python worker.
BLOCK_ROWS = 500_000

_SPANS = "array<struct<first:int,after:int>>"
_FOUND = f"n_words long, spans {_SPANS}, items array<string>"


def _joined(words: ta.Words, first: int, size: int) -> bytes:
    return b" ".join(words.data[words.start[i] : words.end[i]].tobytes() for i in range(first, first + size))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(item, gram, size, code) of every window of every item, each once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            words, ids = ta.find_words(batch["text"], ta.NOT_ALPHANUMERIC), batch["item"].to_pylist()
            n = ta.word_counts(words)
            out = []
            for size in range(1, window + 1):
                first, code = ta.windows(words, size)
                fits = n[words.row[first]] == size if size < window else np.ones(len(first), bool)
                out += [(ids[words.row[i]], _joined(words, i, size), size, c) for i, c in zip(first[fits], code[fits].view(np.int64).tolist(), strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema)

    schema = pa.schema([("item", pa.string()), ("gram", pa.binary()), ("size", pa.int32()), ("code", pa.int64())])
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("string").alias("text"))
    return named.mapInArrow(cut, "item string, gram binary, size int, code long").distinct()


def _scan(block: list, spark: SparkSession) -> Column:
    """n_words, spans and items of a text, what the windows of a block hit added to the spans and items so far."""
    grams: dict[bytes, list[str]] = {}
    codes: dict[int, set[int]] = {}
    for r in block:
        grams.setdefault(bytes(r.gram), []).append(r.item)
        codes.setdefault(r.size, set()).add(r.code)
    sorted_codes = {k: np.sort(np.array(list(v), np.int64).view(np.uint64)) for k, v in codes.items()}
    shared = spark.sparkContext.broadcast((grams, sorted_codes))
    found_type = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))), ("items", pa.list_(pa.string()))])

    def look_up(texts: pa.Array, old_spans: pa.Array, old_items: pa.Array) -> pa.Array:
        grams, codes = shared.value
        out = [pa.array([], found_type)]
        for batch in ta.slices([pa.RecordBatch.from_arrays([texts, old_spans, old_items], ["text", "spans", "items"])]):
            words = ta.find_words(batch["text"], ta.NOT_ALPHANUMERIC)
            n = ta.word_counts(words)
            begins = np.cumsum(n) - n
            spans, items = batch["spans"].to_pylist(), [set(x) for x in batch["items"].to_pylist()]
            for size, known in codes.items():
                first, code = ta.windows(words, size)
                place = np.minimum(np.searchsorted(known, code), len(known) - 1)
                for i in first[known[place] == code].tolist():
                    if found := grams.get(_joined(words, i, size)):
                        row = words.row[i]
                        items[row].update(found)
                        at = int(i - begins[row])
                        spans[row].append({"first": at, "after": at + size})
            columns = [n, [_merged(x) for x in spans], [sorted(x) for x in items]]
            out.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, found_type, strict=True)], fields=list(found_type)))
        return pa.concat_arrays(out)

    # Not deterministic in name only: the planner then runs it once per row.
    return F.arrow_udf(look_up, _FOUND).asNondeterministic()("text", "spans", "items")


def _merged(spans: list[dict]) -> list[dict]:
    """Sorted spans, those that touch or overlap joined."""
    out: list[dict] = []
    for s in sorted(spans, key=lambda s: s["first"]):
        if out and s["first"] <= out[-1]["after"]:
            out[-1]["after"] = max(out[-1]["after"], s["after"])
        else:
            out.append(dict(s))
    return out


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """docs (with a string column text) plus n_words, spans of hit words and items.

    docs must not have columns of those three names.
    """
    grams = stage(item_windows(items, window), "benchmark-windows")
    blocks = max(1, -(-grams.count() // block_rows))
    columns, none = docs.columns, F.array()
    docs = docs.withColumns({"spans": none.cast(_SPANS), "items": none.cast("array<string>")})
    for b in range(blocks):
        part = grams.where(F.pmod(F.xxhash64("gram", "item"), F.lit(blocks)) == b)
        docs = docs.select(*columns, _scan(part.collect(), docs.sparkSession).alias("found")).select(*columns, "found.*")
        if b + 1 < blocks:
            docs = stage(docs, "scanned")
    return docs


def hit_words() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["after"] - s["first"])


def is_contaminated(share: int = 20) -> Column:
    """At least one word in ``share`` lies in a benchmark passage."""
    return (hit_words() > 0) & (hit_words() * share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """docs without the contaminated ones; the others stay as they are."""
    whole = docs.select(F.col("text").cast("string").alias("text"), F.struct("*").alias("doc"))
    return find_contamination(whole, items).where(~is_contaminated()).select("doc.*")


def remove_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """docs with every benchmark passage cut out of its text, spans of words and what lies between them."""

    @F.pandas_udf("string")
    def cut(text, spans):
        import pandas as pd

        words = ta.find_words(pa.array(text, pa.string()), ta.NOT_ALPHANUMERIC)
        begins = np.searchsorted(words.row, np.arange(words.rows))
        _, offsets = ta.text_buffer(pa.array(text, pa.string()))
        out = []
        for i, (t, found) in enumerate(zip(text, spans, strict=True)):
            if t is None or not len(found):
                out.append(t)
                continue
            raw, at, kept = t.encode(), 0, []
            for s in found:
                kept.append(raw[at : words.start[begins[i] + s["first"]] - offsets[i]])
                at = words.end[begins[i] + s["after"] - 1] - offsets[i]
            out.append(b"".join([*kept, raw[at:]]).decode())
        return pd.Series(out, dtype=object)

    whole = docs.select(F.col("text").cast("string").alias("text"), F.struct("*").alias("doc"))
    found = find_contamination(whole, items)
    return found.select(F.col("doc").withField("text", cut("text", "spans")).alias("doc")).select("doc.*")
