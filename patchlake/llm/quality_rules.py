"""Quality rules whose thresholds follow each language and source.

A first pass measures every document and keeps one mergeable quantile sketch
(KLL) per language, source and measure. A threshold is the group's median plus
``TOLERANCE`` times its lower spread, so what counts as odd depends on what is
usual there. It is blended with the threshold of the group's language, and that
with the corpus's, which count as much as ``PRIOR_DOCS`` documents, so a small
group follows what is usual around it. The second pass measures again and
filters by the joined thresholds: no text is shuffled or stored.

A null text has no words, and a document without words fails. A null language
or source is a group of its own. Every row is judged by itself, so repeated
rows get equal results. A very long text is measured alone, in memory of some
40 times its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm.staging import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
LEAST_WORDS, REPEAT_PERCENT = 20, 30
PRIOR_DOCS = 200
TOLERANCE = 6.0
#: What is measured, and the least spread a group is taken to have.
MEASURES = {"symbol_share": 0.004, "line_share": 0.1, "repeat_share": 0.04, "capital_share": 0.05, "mark_share": 0.05}

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_IS_SYMBOL, _IS_CAPITAL = _flags(SYMBOLS), _flags(bytes(range(65, 91)))
_IS_MARK = _flags(bytes(x for x in ta.NOT_ALPHANUMERIC if x > 32)) & ~_IS_SYMBOL
_STARTS_CHAR = np.array([b & 0xC0 != 0x80 for b in range(256)])


def _repeats(row: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry: does its row hold an equal one, and does an earlier one exist."""
    key = ta.mix(code ^ ta.mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    any_other, earlier = np.zeros(len(key), bool), np.zeros(len(key), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] |= same
    any_other[order[:-1]] |= same
    return any_other, earlier


def _measure(texts: pa.Array) -> list[np.ndarray]:
    data, at = ta.text_buffer(texts)
    words = ta.find_words(texts, ta.WHITESPACE, lower=False)
    row_sum = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    lines = ta.find_words(texts, b"\n", lower=False)
    n_before = np.concatenate([[0], np.cumsum(in_word)])
    full = n_before[lines.end] > n_before[lines.start]
    line_row = lines.row[full]
    _, again = _repeats(line_row, lines.code[full])
    first, code = ta.windows(words, REPEAT_WINDOW)
    twice, _ = _repeats(words.row[first], code)
    repeated = ta.covered(first[twice], REPEAT_WINDOW, len(words.code))
    return [
        ta.word_counts(words),
        row_sum(_STARTS_CHAR[data] & in_word),
        row_sum(_IS_SYMBOL[data]),
        np.bincount(line_row[again], minlength=words.rows),
        ta.word_counts(words, repeated),
        np.bincount(line_row, minlength=words.rows),
        row_sum(_IS_CAPITAL[data]),
        row_sum(_IS_MARK[data]),
    ]


def _text_counts(texts: pa.Array) -> pa.Array:
    parts = [_measure(b["text"]) for b in ta.slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
    columns = [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0)] * len(_COUNTS)
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], _COUNTS)


def text_counts(text: Column) -> Column:
    """The counts of a text, as a struct."""
    # Not deterministic in name only: the planner then runs it once per row.
    return F.arrow_udf(_text_counts, ", ".join(f"{c} long" for c in _COUNTS)).asNondeterministic()(text)


def _shares(counts: Column) -> dict[str, Column]:
    of = lambda part, whole: F.when(counts[whole] > 0, counts[part] / counts[whole])
    return {
        "symbol_share": of("n_symbols", "word_chars"),
        "line_share": of("n_dup_lines", "n_lines"),
        "repeat_share": of("n_repeat_words", "n_words"),
        "capital_share": of("n_capitals", "word_chars"),
        "mark_share": of("n_marks", "word_chars"),
    }


def thresholds(docs: DataFrame) -> DataFrame:
    """(lang, source, one column per measure): the highest value that is kept."""
    counted = docs.select(_key("lang"), _key("source"), text_counts(F.col("text").cast("string")).alias("c"))
    shares = counted.select("lang", "source", *(x.alias(k) for k, x in _shares(F.col("c")).items()))
    groups = stage(shares.groupBy("lang", "source").agg(F.count("symbol_share").alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in MEASURES)), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in MEASURES)]
    by_lang, whole = groups.groupBy("lang").agg(*merged), groups.agg(*merged)
    renamed = lambda df, p: df.select(*(F.col(c).alias(c if c in ("lang", "source") else p + c) for c in df.columns))
    wide = groups.join(renamed(by_lang, "lang_"), "lang").crossJoin(renamed(whole, "all_"))

    def cut(k: str, least: float) -> Column:
        def own(prefix: str) -> Column:
            at = lambda q: F.kll_sketch_get_quantile_double(F.col(prefix + k), F.lit(q))
            return at(0.5) + TOLERANCE * F.greatest(at(0.5) - at(0.1), F.lit(least))

        found = F.when(F.col("all_n") > 0, own("all_"))
        for prefix in ("lang_", ""):
            n = F.col(f"{prefix}n")
            found = F.when(n > 0, (n * own(prefix) + PRIOR_DOCS * found) / (n + PRIOR_DOCS)).otherwise(found)
        return found.alias(f"most_{k}")

    return stage(wide.select("lang", "source", *(cut(k, v) for k, v in MEASURES.items())), "quality-thresholds")


def _key(name: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias(name)


def judge(docs: DataFrame) -> DataFrame:
    """(doc, counts, base_failed, kept) for each row of docs, the row as a struct."""
    limits = thresholds(docs)
    rows = docs.select(F.struct("*").alias("doc"), _key("lang"), _key("source"), text_counts(F.col("text").cast("string")).alias("counts"))
    n = F.col("counts.n_words")
    failed = (n < LEAST_WORDS) | (100 * F.col("counts.n_repeat_words") > REPEAT_PERCENT * n)
    usual = F.lit(True)
    for k, share in _shares(F.col("counts")).items():
        usual &= F.coalesce(share <= F.col(f"most_{k}"), F.lit(True))
    return rows.join(limits, ["lang", "source"]).select("doc", "counts", failed.alias("base_failed"), (~failed & usual).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of docs that pass, unchanged."""
    return judge(docs).where("kept").select("doc.*")
