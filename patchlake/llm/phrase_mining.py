"""Find phrases whose words occur together more often than apart.

A phrase lies within a piece of text between punctuation marks or line breaks.
All phrases of up to ``longest`` words are counted in each language:

1. Tasks count hashes of words and word pairs, then of longer phrases whose
   pairs are all frequent. A phrase is no more frequent than its parts, so none
   is lost. What is frequent goes to the tasks as a bitmap of a fixed size; when
   that fills up at very many phrases, more is counted, with the same result.
2. With each count comes the group of documents (by a hash of their text) that
   has the phrase first. One more pass reads the words of each frequent phrase
   from the documents of its group alone.

The counts form a stream that is read in two orders. In prefix order a phrase
lies behind its first words, in suffix order behind its last words, so merge
joins of the sorted streams give the counts of both parts for every cut and of
every phrase's longer forms.

Words are what spaces and tabs separate, with A-Z lower-cased. A null text has
no words, and a null language is ``und``. Repeated rows count as often as they
occur. A very long text is handled alone, in memory of some 40 times its size.
Phrases are told apart by 64-bit hashes: with 10^9 different phrases, the
chance that a given one is counted with another is about 1 in 10^10.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm.staging import stage

LONGEST, LEAST = 4, 30
#: A phrase goes if a longer one has this share of its occurrences, in percent.
WITHIN_LONGER = 80
SCORE_UNIT = 2_000_000

#: Bits of the map of frequent hashes: 8 MB.
MAP_BITS = 1 << 26
#: Hashes that a task counts at once.
_HELD = 1 << 20
#: Groups of documents, as a power of two.
_GROUP_BITS = 16

_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS_PIECE = np.array([b in _ENDS for b in range(256)])


def _find_words(batch: pa.RecordBatch) -> tuple[ta.Words, np.ndarray]:
    """Words with the number of their piece as row, and the row of the batch that each is in."""
    words = ta.find_words(batch["text"], b" \t" + _ENDS)
    pieces = np.cumsum(_ENDS_PIECE[words.data], dtype=np.int64)[words.start] if len(words.start) else words.row
    return words._replace(row=words.row + pieces), words.row


def _phrases(batch: pa.RecordBatch, sizes: range, frequent: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, ta.Words, np.ndarray]]:
    """For each size, first words and hashes of the phrases whose pairs are all in the map; their words and rows."""
    words, row = _find_words(batch)
    langs = batch["lang_code"].to_numpy().view(np.uint64)
    coded = lambda first, code: ta.mix(code ^ langs[row[first]])
    usable = None
    if frequent is not None:
        first, code = ta.windows(words, 2)
        usable = np.zeros(len(words.code), bool)
        usable[first] = _in_map(frequent, coded(first, code))
    for size in sizes:
        first, code = ta.windows(words, size)
        if usable is not None and size > 2:
            keep = usable[first]
            for k in range(1, size - 1):
                keep &= usable[first + k]
            first, code = first[keep], code[keep]
        yield size, first, coded(first, code), words, row


def _owned(code: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Another hash of a phrase for each group of documents; only the last MAP_BITS matter."""
    return code ^ (group.astype(np.uint64) << np.uint64(10))


def _in_map(members: np.ndarray, code: np.ndarray) -> np.ndarray:
    bit = code % np.uint64(MAP_BITS)
    return (members[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _map_of(codes: DataFrame, code: Column) -> np.ndarray:
    """The bitmap of the last bits of all hashes."""
    bit = F.shiftright(code.bitwiseAND(MAP_BITS - 1), 6).alias("at")
    # At most MAP_BITS / 64 rows.
    found = codes.select(bit, code.alias("code")).groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, cast(code & 63 as int))")).alias("bits")).toArrow()
    members = np.zeros(MAP_BITS // 64, np.uint64)
    members[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return members


def _frequent(docs: DataFrame, sizes: range, least: int, pairs: np.ndarray | None) -> DataFrame:
    """(code, n, doc_group) of all phrases of these sizes that occur ``least`` times or more."""
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, groups, held = [], [], 0

        def counted() -> pa.RecordBatch:
            code, at, times = np.unique(np.concatenate(codes), return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(times), pa.array(np.concatenate(groups)[at])], ["code", "n", "doc_group"])

        for batch in ta.slices(batches):
            group = batch["doc_group"].to_numpy()
            for _, first, code, _, row in _phrases(batch, sizes, shared.value):
                codes.append(code)
                groups.append(group[row[first]])
                held += len(code)
            if held >= _HELD:
                yield counted()
                codes, groups, held = [], [], 0
        if held:
            yield counted()

    counts = docs.drop("lang").mapInArrow(count, "code long, n long, doc_group int").groupBy("code").agg(F.sum("n").alias("n"), F.min("doc_group").alias("doc_group"))
    return stage(counts.where(F.col("n") >= least), "frequent-phrases")


def _spell(docs: DataFrame, longest: int, frequent: np.ndarray, owners: np.ndarray) -> DataFrame:
    """(code, lang, size, phrase, n): words of frequent phrases; with size 0, the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, owners))
    schema = pa.schema([("code", pa.int64()), ("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, owners = shared.value
        for batch in ta.slices(batches):
            langs, group, out = batch["lang"].to_pylist(), batch["doc_group"].to_numpy(), []
            for size, first, code, words, row in _phrases(batch, range(1, longest + 1), frequent):
                if size == 1:
                    n = np.bincount(row, minlength=len(langs)).tolist()
                    out += [(None, lang, 0, "", sum(k for k, x in zip(n, langs, strict=True) if x == lang)) for lang in set(langs)]
                mine = _in_map(frequent, code)
                first, code = first[mine], code[mine]
                mine = _in_map(owners, _owned(code, group[row[first]]))
                code, at = np.unique(code[mine], return_index=True)
                for c, i in zip(code.view(np.int64).tolist(), first[mine][at].tolist(), strict=True):
                    phrase = b" ".join(words.data[words.start[j] : words.end[j]].tobytes() for j in range(i, i + size))
                    out.append((c, langs[row[i]], size, phrase.decode(), 0))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    return docs.mapInArrow(spell, "code long, lang string, size int, phrase string, n long")


def count_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, size, phrase, n) of phrases that occur ``least`` times or more; the phrase of no words counts all words."""
    text, lang = F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    group = F.xxhash64(text).bitwiseAND((1 << _GROUP_BITS) - 1).cast("int")
    texts = docs.select(text.alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_code"), group.alias("doc_group"))
    short = _frequent(texts, range(1, 3), least, None)
    pairs = _map_of(short, F.col("code"))
    counts = short.unionByName(_frequent(texts, range(3, longest + 1), least, pairs))
    owners = _map_of(counts, F.col("code").bitwiseXOR(F.shiftleft(F.col("doc_group").cast("long"), 10)))
    spelt = stage(_spell(texts, longest, _map_of(counts, F.col("code")), owners), "phrase-words")
    phrases = spelt.where("size > 0").groupBy("code").agg(F.min(F.struct("lang", "size", "phrase")).alias("x")).join(counts, "code")
    words = spelt.where("size = 0").groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stage(phrases.select("x.*", "n").unionByName(words), "phrase-counts")


def _words(phrase: str, n: Column) -> Column:
    """The first n words, or the last -n."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n)


def score_phrases(counts: DataFrame, within: int = WITHIN_LONGER) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases that are no mere part of a longer one.

    Cutting a phrase of count a in two parts of counts l and r gives the score
    SCORE_UNIT * a / (l + r), rounded down; the cut of the lowest score counts.
    """
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("head", _words("phrase", F.col("k"))).withColumn("tail", _words("phrase", F.col("k") - F.col("size")))
    stream = lambda part, n: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)).hint("merge")
    cuts = cuts.join(stream("head", "l"), ["lang", "head"]).join(stream("tail", "r"), ["lang", "tail"])
    score = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(8,0)") * exact("a"), exact("l") + exact("r"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # Longer phrases have no more occurrences than those between, so one word more is enough.
    parts = F.array(_words("phrase", F.col("size") - 1), _words("phrase", F.lit(1) - F.col("size")))
    longer = phrases.where("size >= 3").select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = best.join(longer.hint("merge"), ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * exact("longer") < within * exact("a")))
    words = counts.where("size = 0").select("lang", "n")  # one row a language
    return alone.join(words, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(scored: DataFrame, most: int = 2000) -> DataFrame:
    """The first phrases of each language with their rank, from 1."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
