"""Choose training documents that read like a target set, by importance resampling.

Two generative models say how often a hashed word, word pair or symbol run
occurs in a document, and how long documents are: one from documents labelled
as good, one from all. A document's weight is the ratio of its likelihoods,
and documents are drawn without replacement by adding Gumbel noise to the log
weight and keeping the top k. Unless given, k is the sum of the weights, each
counted as 1 at most.

Every n-gram of a text counts, by a smoothed ratio: most n-grams say nothing
of quality, so a ratio moves away from 1 only as far as the counts make it
likely that this one does (``DIFFERENT``). Without that, the noise of hundreds
of rare n-grams outweighs the few that matter. A text is left out of the counts
that it is weighed by, so labelled texts have no advantage.

A null or wordless text has only its length: its weight is how much more often
good documents are wordless than others, 0 if they never are. Without labelled
documents all weights are 1. Rows that repeat a document with its id get the
same weight and noise, so they are drawn together.

``MOST_LABELLED`` bounds the labelled documents that the target model is
fitted on. The raw model, the weights and the draw cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm.staging import stage, with_rank

#: Buckets for each kind of n-gram.
BUCKETS = 1 << 18
#: Behind these lies a bucket for each binary order of a text's length.
LENGTHS = 3 * BUCKETS
WIDTH = LENGTHS + 64
MOST_LABELLED = 50_000
#: The share of n-grams that good documents are taken to use more or less often than others.
DIFFERENT = 0.01
#: How many documents the prior of such an n-gram's rate counts for.
PRIOR = 2.0
SEED = 7

_NOT_SYMBOLS = bytes(set(range(256)) - set(ta.NOT_ALPHANUMERIC) | set(ta.WHITESPACE))


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every distinct n-gram of each text, and of its length."""
    words, symbols = ta.find_words(texts, ta.NOT_ALPHANUMERIC), ta.find_words(texts, _NOT_SYMBOLS)
    first, pairs = ta.windows(words, 2)
    buckets = [(codes % np.uint64(BUCKETS)).astype(np.int64) + k * BUCKETS for k, codes in enumerate((words.code, pairs, symbols.code))]
    keys = np.unique(np.concatenate([words.row, words.row[first], symbols.row]) * LENGTHS + np.concatenate(buckets))
    row, bucket = np.divmod(keys, LENGTHS)
    _, order = np.frexp(np.bincount(row, minlength=len(texts)))
    return np.concatenate([row, np.arange(len(texts))]), np.concatenate([bucket, LENGTHS + order])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _is_in(ids: np.ndarray, doc_id: pa.Array) -> np.ndarray:
    return np.isin(doc_id.fill_null(0).to_numpy(), ids) & doc_id.is_valid().to_numpy(zero_copy_only=False)


def _smoothed(target: np.ndarray, raw: np.ndarray, share: float) -> np.ndarray:
    """Log ratios of n-grams that ``target`` of ``raw`` documents with them are good, when ``share`` of all are."""
    gamma = np.vectorize(lgamma, otypes=[float])
    beta = lambda a, b: gamma(a) + gamma(b) - gamma(a + b)
    pairs, at = np.unique(target * (raw.max() + 1) + raw, return_inverse=True)
    good, n = np.divmod(pairs, raw.max() + 1)
    a, b = PRIOR * share, PRIOR * (1 - share)
    alike = good * log(share) + (n - good) * log(1 - share)
    differs = beta(good + a, n - good + b) - beta(a, b)
    chance = 1 / (1 + np.exp(np.minimum(alike - differs, 500)) * (1 - DIFFERENT) / DIFFERENT)
    return np.log(1 - chance + chance * (good + a) / (n + PRIOR) / share)[at]


def log_ratios(docs: DataFrame, ids: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket, for texts outside the target (row 0) and in it (row 1); ids: the target's."""
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, raw = np.zeros(WIDTH, np.int64), np.zeros(WIDTH, np.int64)
        for batch in ta.slices(batches):
            row, bucket = _ngrams(batch["text"])
            raw += np.bincount(bucket, minlength=WIDTH)
            target += np.bincount(bucket[_is_in(shared.value, batch["doc_id"])[row]], minlength=WIDTH)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(target[seen]), pa.array(raw[seen])], ["bucket", "target", "raw"])

    parts = _texts(docs).mapInArrow(count, "bucket long, target long, raw long")
    total = stage(parts.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("raw").alias("raw")), "ngram-counts").toArrow()  # at most WIDTH rows
    target, raw = np.zeros(WIDTH, np.int64), np.zeros(WIDTH, np.int64)
    target[total["bucket"].to_numpy()], raw[total["bucket"].to_numpy()] = total["target"].to_numpy(), total["raw"].to_numpy()
    n_good, n_all = int(target[LENGTHS:].sum()), int(raw[LENGTHS:].sum())
    if n_good in (0, n_all):
        return np.zeros((2, WIDTH))
    others = np.maximum(raw - 1, 0)
    ratios = np.stack([_smoothed(np.minimum(target, others), others, n_good / n_all), _smoothed(np.maximum(target - 1, 0), others, n_good / n_all)])
    if raw[LENGTHS]:
        ratios[:, LENGTHS] = log(target[LENGTHS] / raw[LENGTHS] * n_all / n_good) if target[LENGTHS] else -np.inf
    return ratios


def log_weight(docs: DataFrame, good: DataFrame) -> Column:
    """The log weight of a row (doc_id, text), for models fitted on docs and the ids of good ones."""
    chosen = good.where("doc_id is not null").select(F.col("doc_id").cast("long")).orderBy(F.xxhash64("doc_id")).limit(MOST_LABELLED)
    ids = np.array(sorted({r.doc_id for r in chosen.collect()}), np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((ids, log_ratios(docs, ids)))

    def weigh(doc_id: pa.Array, texts: pa.Array) -> pa.Array:
        ids, ratios = shared.value
        out = []
        for batch in ta.slices([pa.RecordBatch.from_arrays([doc_id, texts], ["doc_id", "text"])]):
            row, bucket = _ngrams(batch["text"])
            in_target = _is_in(ids, batch["doc_id"]).astype(np.int64)
            out.append(np.bincount(row, ratios[in_target[row], bucket], minlength=len(batch)))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return F.arrow_udf(weigh, "double").asNondeterministic()(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def resample(docs: DataFrame, good: DataFrame, size: int | None = None) -> DataFrame:
    """(doc_id, log_weight) of the documents drawn: ``size``, or as many as their weights, of 1 at most, add up to."""
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.lit(SEED), "doc_id", "text").alias("draw"), log_weight(docs, good).alias("log_weight"))
    uniform = (F.shiftright("draw", 11) + (1 << 52) + 0.5) / (1 << 53)
    # Staged, as the sort reads its input twice.
    keyed = stage(weighed.select("doc_id", "log_weight", (-F.log(-F.log(uniform)) + F.col("log_weight")).alias("key")), "weighed")
    ranked = with_rank(keyed, F.desc("key"), "doc_id")
    if size is None:
        size = round(ranked.agg(F.sum(F.least(F.exp("log_weight"), F.lit(1.0)))).first()[0] or 0)
    return ranked.where(F.col("rank") < size).select("doc_id", "log_weight")
