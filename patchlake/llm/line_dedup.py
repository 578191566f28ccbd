"""Remove lines that repeat an earlier line, exactly or with one word changed.

Two lines within one edit of a word share a deletion variant: the line with
one of its words left out, or the whole of the shorter line. Every variant is
a hashed key, lines with equal keys meet in a join, and the edit is verified
on their words. The earliest line stays, in order of (doc_id, line number).

Only lines that can have such a partner get variants: with one edit, either
the first or the last half of the words stays as it is, so one of the halves
must occur in another line. Equal lines are merged before all of this, so a
line that fills a third of the corpus counts once.

Words are what single spaces separate. In lines of under ``LEAST_WORDS`` words
one word often makes all the difference, so these go only when they repeat an
earlier line exactly. So do lines without spaces, however long they are. Blank
lines stay. A null text has no lines. A document without an id is left as it is, and so are rows that
repeat a whole document with its id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlake.llm.staging import stage, staged, with_rank

#: Words of a line that may differ from an earlier one by a word.
LEAST_WORDS = 10


def _words_in(text: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(" "))) + 1


def _half_keys(text: Column, n: Column) -> list[Column]:
    """Keys of the first and last words that must be equal in one of two near lines.

    The shorter of the two has n or n - 1 words, so halves are taken for both.
    """
    keys = []
    for shorter in (n, n - 1):
        half = F.floor((shorter - 1) / 2).cast("int")
        for side, count in ((0, half), (1, -half)):
            keys.append(F.xxhash64(F.lit(side), half, F.call_function("substring_index", text, F.lit(" "), count)))
    return keys


def _variants(lines: DataFrame) -> DataFrame:
    """(rank, without, key): keys of each line (rank, words) without its word 0, 1, ..., and of the whole line.

    The key is the XOR of a hash for each word and its place. Behind the
    left-out word, places move up by one. Running totals over a line's words
    give all its keys in one pass, however long the line is.
    """
    words = lines.repartition("rank").select("rank", F.posexplode("words").alias("i", "word"))
    words = words.select("rank", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"))
    line = Window.partitionBy("rank")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here"))
    behind = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(so_far))
    keyed = words.select("rank", "i", before.bitwiseXOR(behind).alias("key"), F.bit_xor("here").over(line).alias("whole"))
    shorter = F.struct(F.col("i").alias("without"), "key")
    whole = F.struct(F.lit(None).cast("int").alias("without"), F.col("whole").alias("key"))
    return keyed.select("rank", F.inline(F.when(F.col("i") == 0, F.array(shorter, whole)).otherwise(F.array(shorter))))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, n, code_a, code_b, half_0 .. half_3) of every line that is not blank; no text.

    Halves are null where no edit is allowed.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(r"[^ \t-\r]")).withColumn("n", _words_in("text"))
    halves = [F.when(F.col("n") >= LEAST_WORDS, k).alias(f"half_{i}") for i, k in enumerate(_half_keys(F.col("text"), F.col("n")))]
    # 128 bits keep unequal lines apart in a corpus of any size.
    codes = [F.xxhash64("text").alias("code_a"), F.xxhash64(F.lit("b"), "text").alias("code_b")]
    return lines.select("doc_id", "line", "n", *codes, *halves)


def _near_candidates(distinct: DataFrame) -> DataFrame:
    """(doc_id, line) of the distinct lines that share a half with another."""
    halves = distinct.select("doc_id", "line", F.explode(F.array_distinct(F.array(*(f"half_{i}" for i in range(4))))).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1").select("half")
    return halves.join(shared, "half").select("doc_id", "line").distinct()


def _with_words(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(rank, doc_id, line, words): the words of chosen lines, each document split once."""
    wanted = lines.groupBy("doc_id").agg(F.collect_set(F.struct("line", "rank")).alias("wanted"))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(wanted, "doc_id")
    words = lambda all_, w: F.struct(w["rank"].alias("rank"), w["line"].alias("line"), F.split(F.get(all_, w["line"]), " ").alias("words"))
    pick = F.transform(F.array(F.split("text", "\\n")), lambda all_: F.transform("wanted", lambda w: words(all_, w)))
    return found.select("doc_id", F.explode(pick[0]).alias("x")).select("doc_id", "x.*").where("words is not null").dropDuplicates(["rank"])


@staged("near-repeats")
def _near_repeats(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, line, first): distinct lines with an earlier line within one edit."""
    # Lines are numbered in order, so that the smallest number is the earliest line.
    candidates = stage(_near_candidates(distinct), "candidate-lines")  # the sort reads its input twice
    words = stage(_with_words(with_rank(candidates, "doc_id", "line"), docs), "near-lines")
    variants = stage(_variants(words.select("rank", "words")), "line-variants")
    shared = variants.groupBy("key").agg(F.min("rank").alias("low"), F.max("rank").alias("high")).where("low < high").select("key")
    variants = stage(variants.join(stage(shared, "shared-keys"), "key"), "shared-variants")
    # A whole line is near every line that becomes it by losing a word; lines that
    # lose the word of the same place are near each other. So the earliest of each
    # group is a partner for all of it, and no pairs within a group are needed.
    cut, whole = variants.where("without is not null"), variants.where("without is null")
    by_place = cut.groupBy("key", "without").agg(F.min("rank").alias("first"), F.count("*").alias("n")).where("n > 1")
    longer = cut.groupBy("key").agg(F.min(F.struct("rank", "without")).alias("longest"))
    pairs = [
        cut.join(by_place, ["key", "without"]).select("rank", "first", "without", F.col("without").alias("first_without")),
        cut.join(whole.select("key", F.col("rank").alias("first")), "key").select("rank", "first", "without", F.lit(None).cast("int").alias("first_without")),
        whole.join(longer, "key").select("rank", F.col("longest.rank").alias("first"), "without", F.col("longest.without").alias("first_without")),
    ]
    near = reduce(DataFrame.unionByName, pairs).where(F.col("first") < F.col("rank"))
    best = stage(near.groupBy("rank").agg(F.min(F.struct("first", "without", "first_without")).alias("x")).select("rank", "x.*"), "near-pairs")
    earlier = words.select(F.col("rank").alias("first"), F.struct("doc_id", "line").alias("first_place"), F.col("words").alias("first_words"))
    both = words.join(best, "rank").join(earlier, "first")
    left = lambda words, i: F.when(F.col(i).isNull(), F.col(words)).otherwise(F.filter(words, lambda _, k: k != F.col(i)))
    return both.where(left("words", "without") == left("first_words", "first_without")).select("doc_id", "line", F.col("first_place").alias("first"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, first_doc_id, first_line, edits, code): lines that go, and the earlier line each repeats."""
    lines = _lines(docs)
    facts = ["code_a", "code_b", "n", *(f"half_{i}" for i in range(4))]
    merged = stage(lines.groupBy(*facts).agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies")), "distinct-lines")
    several = merged.where("copies > 1").select("code_a", "code_b", "first")
    here = F.struct("doc_id", "line")
    exact = lines.select("doc_id", "line", "code_a", "code_b").join(several, ["code_a", "code_b"]).where(here > F.col("first"))
    near = _near_repeats(merged.where(F.col("n") >= LEAST_WORDS).select("first.*", *facts), docs)
    found = exact.select("doc_id", "line", "first", F.lit(0).alias("edits")).unionByName(near.withColumn("edits", F.lit(1)))
    return found.select("doc_id", "line", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"), "edits")


@staged("lines-that-go")
def _lines_to_drop(docs: DataFrame) -> DataFrame:
    return repeated_lines(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_gone"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs without repeated lines; documents that thereby lose all their words go too.

    The other columns stay as they are, but for n_chars, which is counted anew.
    """
    joined = docs.join(_lines_to_drop(docs), docs["doc_id"].cast("long") == F.col("_id"), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return cleaned.where("_gone is null or text rlike '[^ \\\\t-\\\\r]'").select(*docs.columns)
