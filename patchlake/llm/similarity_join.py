"""Link documents whose sets of word shingles are similar, and group them.

The method is a token-group matrix: similar documents are put into small
groups, the matrix says which tokens occur in each group, and a document is
compared only with the groups that share enough of its tokens.

1. Documents with equal shingle sets are merged and count once.
2. Each set is described by its keys: the first of its shingles in an order that all
   sets share, those of very many documents last, as measured by a count sketch.
   Linked sets differ so little that their keys must have some in common
   (``count_keys``), so no link is missed. A set has a fifth of its shingles as
   keys for a similarity of 0.9, three tenths for 0.8.
3. Sets of about equal size with the same most frequent key are a family, so that
   nearly all near copies of a text are in one. It is cut into blocks
   of about ``BLOCK`` shingles, which one task can hold, and these into groups of
   about ``GROUP`` sets.
4. A group opens another if the unions of their keys share as many as two linked
   sets must, and their sets are not of too different sizes.
5. A task holds one block, compares its sets with each other and with those of
   the smaller blocks' groups that it has been opened to, and keeps links that
   connect what is not connected yet. So a set goes once to its own block and
   once to each larger one, however many near copies these hold.

Within a block only differences are compared. Its core is what most of its sets
have; two sets differ by what each differs from the core, less twice what these
differences share. So near copies cost no more than their few differences.

Similarity is exact: the shared shingles over those of both. Words are
separated by white space, with A-Z lower-cased; a text of fewer words than a
shingle is one shingle, and one without words is linked with nothing. Rows of
equal doc_id count as one document; those without an id are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlake.llm import text_arrays as ta
from patchlake.llm.components import components
from patchlake.llm.staging import stage, staged

GROUP, BLOCK = 64, 1 << 20
#: Percent of its shingles that a set has as keys beyond the fewest with which linked sets share one.
#: More of them cost more rows, but then linked sets share more keys and fewer others are compared.
EXTRA = 10
#: Keys are matched in so many parts, one after the other, so that only one part of them is in shuffle files.
PARTS = 4
#: Counters of the sketch, and by how much a common shingle exceeds the mean.
COUNTERS, COMMON = 1 << 18, 3


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, sorted by row and hash."""
    words = ta.find_words(texts, ta.WHITESPACE)
    n = ta.word_counts(words)
    row, code = [], []
    for k in range(1, size + 1):
        first, found = ta.windows(words, k)
        at = words.row[first]
        whole = slice(None) if k == size else n[at] == k
        row.append(at[whole])
        code.append(found[whole])
    row, code = np.concatenate(row), np.concatenate(code)
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    return row[new], code[new]


def count_keys(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many keys a set of n shingles has, and how many of them any set linked with it has too.

    Linked sets share at least ``percent`` of the shingles of each. If both keep
    their first ones, all but that share and ``extra`` more, the first ``extra``
    shared shingles are among those of both. The smaller set decides how many.
    """
    extra = lambda size: np.maximum(size * EXTRA // 100, 1)
    shared = -(-n * percent // 100)
    return np.minimum(n - shared + extra(n), n), np.minimum(extra(shared), n)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def common_counters(docs: DataFrame, size: int) -> np.ndarray:
    """Which counters of the sketch belong to shingles of very many documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in ta.slices(batches):
            _, code = shingle_sets(batch["text"], size)
            total += np.bincount((code % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], ["counter", "n"])

    counts = stage(_texts(docs).select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")), "shingle-counts")
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / COUNTERS
    common = np.zeros(COUNTERS, bool)
    common[[r.counter for r in counts.where(F.col("n") > max(COMMON * mean, 8 * COMMON)).select("counter").collect()]] = True
    return common


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, code_a, code_b, least, keys_0, ...): the set's size, its own 128-bit code, how many keys linked sets share, and its keys by part."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(common_counters(docs, size)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(shared.value).astype(bool)
        for batch in ta.slices(batches):
            row, code = shingle_sets(batch["text"], size)
            n = np.bincount(row, minlength=len(batch))
            ends = np.cumsum(n)
            sums = []
            for salt in (1, 2):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ta.mix(code * np.uint64(2) + np.uint64(salt)), dtype=np.uint64)])
                sums.append(pa.array((total[ends] - total[ends - n]).view(np.int64)))
            n_keys, least = count_keys(n, percent)
            ordered = code[np.argsort(2 * row + common[(code % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")]
            first = np.arange(len(row)) - (ends - n)[row] < n_keys[row]
            keys, owner = ordered[first], row[first]
            parts = []
            for k in range(PARTS):
                own = keys % np.uint64(PARTS) == k
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[own], minlength=len(batch)))])
                parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[own].view(np.int64))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), *sums, pa.array(least), *parts], ["doc_id", "n_shingles", "code_a", "code_b", "least", *names])

    names = [f"keys_{k}" for k in range(PARTS)]
    return _texts(docs).mapInArrow(describe, f"doc_id long, n_shingles long, code_a long, code_b long, least long, {', '.join(f'{name} array<long>' for name in names)}")


def _several_keys(described: DataFrame, sets: DataFrame, part: int) -> DataFrame:
    """(key, node, least, sets): the keys of one part that several sets have."""
    # Both uses of the keys read the same columns of ``described``, so that Spark shuffles them once.
    listed = described.select("row", F.col(f"keys_{part}").alias("keys")).join(sets.select("row", "node", "least"), "row")
    keys = listed.select("node", "least", F.explode("keys").alias("key"))
    several = keys.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    return stage(keys.join(several, "key"), "several-keys")


def _shared_keys(described: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, least, key, sets, rare): the keys that several sets have; every link shows in a rare one."""
    several = reduce(DataFrame.unionByName, [_several_keys(described, sets, part) for part in range(PARTS)])
    # Linked sets share at least ``least`` keys, so one of them is among all but the
    # last ``least - 1`` keys of each, in any order common to all sets. From the rarest
    # key on, most sets have only keys of their own there and need no comparison.
    of_node = Window.partitionBy("node")  # the keys of one text
    placed = several.withColumn("place", F.row_number().over(of_node.orderBy("sets", "key")))
    return placed.withColumn("rare", F.col("place") <= F.count("*").over(of_node) - F.col("least") + 1).drop("place")


def _families(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, least, n_shingles, scale, family) of each set that may be linked; linked sets are at most one scale apart."""
    found = keys.groupBy("node", "least").agg(F.max(F.struct("sets", "key")).alias("most"), F.max("rare").alias("rare")).where("rare")
    # The small addend keeps rounding from putting sets of just the least similarity two scales apart.
    scale = F.floor(F.log("n_shingles") / (log(100 / percent) + 1e-9)).alias("scale")
    sized = found.join(sets.select("node", "n_shingles"), "node").select("node", "least", "n_shingles", scale, "most.key")
    return stage(sized.withColumn("family", F.xxhash64("key", "scale")).drop("key"), "families")


def _groups(families: DataFrame) -> DataFrame:
    """(node, least, scale, block, group): where each set is compared."""
    sizes = families.groupBy("family").agg(F.sum("n_shingles").alias("volume"), F.count("*").alias("sets"))
    place = lambda salt, n: F.pmod(F.xxhash64(F.lit(salt), "node"), F.ceil(n))
    blocks = F.ceil(F.col("volume") / BLOCK)
    block = F.xxhash64("family", place("block", blocks)).alias("block")
    placed = families.join(sizes, "family").select("node", "least", "scale", block, place("group", F.col("sets") / blocks / GROUP).alias("at"))
    return stage(placed.withColumn("group", F.xxhash64("block", "at")).drop("at"), "groups")


def _units(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """(unit, node, member): the sets that one task compares; members with all others, the rest with members."""
    # The token-group matrix: one row for each group, with the keys that its sets share with any others.
    tokens = keys.select("node", "key").join(groups.select("node", "group", "least"), "node")
    matrix = stage(tokens.groupBy("group").agg(F.collect_set("key").alias("tokens"), F.min("least").alias("least")), "token-groups")
    probes = stage(keys.where("rare").select("node", "key").join(groups.select("node", "group", "block", "scale"), "node").drop("node").distinct(), "rare-token-groups")
    named = lambda df: df.select([F.col(c).alias(c if c == "key" else f"other_{c}") for c in df.columns])
    met = probes.join(named(probes), "key").where("group < other_group and block != other_block and abs(scale - other_scale) <= 1").drop("key", "scale", "other_scale").distinct()
    bounded = stage(met, "met-groups").join(matrix, "group").join(named(matrix), "other_group")
    both = F.size(F.array_intersect("tokens", "other_tokens"))
    opened = stage(bounded.where(both >= F.greatest("least", "other_least")).select("group", "block", "other_group", "other_block"), "opened-groups")

    sizes = groups.groupBy("block").agg(F.count("*").alias("n"))
    sized = opened.join(sizes, "block").join(sizes.toDF("other_block", "other_n"), "other_block")
    larger = F.struct("n", "block") > F.struct(F.col("other_n").alias("n"), F.col("other_block").alias("block"))
    asking = sized.select(F.when(larger, F.col("block")).otherwise(F.col("other_block")).alias("asked"), F.when(larger, F.col("other_group")).otherwise(F.col("group")).alias("group")).distinct()
    asks = stage(asking.join(groups.select("group", "node"), "group").select("asked", "node"), "asking-sets")
    # A block that very many sets ask is held by several tasks.
    busy = asks.groupBy(F.col("asked").alias("block")).agg(F.count("*").alias("asks"))
    tasks = sizes.join(busy, "block", "left").where("n > 1 or asks > 0").select("block", F.greatest(F.lit(1), F.ceil(F.col("asks") / F.greatest("n", F.lit(1000)))).alias("tasks"))
    unit = lambda block, at: F.xxhash64(F.lit("unit"), block, at.cast("long")).alias("unit")
    members = groups.join(tasks, "block").select("block", "node", F.explode(F.sequence(F.lit(1).cast("long"), "tasks")).alias("at"))
    others = asks.join(tasks, F.col("asked") == F.col("block")).withColumn("at", F.pmod(F.xxhash64("node"), "tasks") + 1)
    return stage(members.select(unit("block", F.col("at")), "node", F.lit(True).alias("member")).unionByName(others.select(unit("block", F.col("at")), "node", F.lit(False).alias("member"))), "units")


def _full_sets(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of chosen documents, the hashes as bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            row, code = shingle_sets(batch["text"], size)
            ends = np.cumsum(np.bincount(row, minlength=len(batch))) * 8
            data = code.tobytes()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)], pa.binary())], ["node", "shingles"])

    return _texts(docs).join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id").mapInArrow(cut, "node long, shingles binary")


class Block:
    """Sets held by a task, which others are compared with by their differences from what most of them have."""

    def __init__(self, names: list[int], sets: list[np.ndarray], percent: int) -> None:
        tokens, n = np.unique(np.concatenate(sets), return_counts=True)
        self.names, self.sets, self.percent, self.core = np.array(names), sets, percent, tokens[2 * n > len(sets)]
        different = [self._differences(s) for s in sets]
        sizes = np.array([len(d) for d in different])
        self.excess = self._excess(sizes, np.array([len(s) for s in sets]))
        tokens, owner = np.concatenate(different), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(tokens)
        self.tokens, self.owner = tokens[order], owner[order]
        self.joined = np.arange(len(sets))

    def _differences(self, own: np.ndarray) -> np.ndarray:
        return np.setxor1d(own, self.core, assume_unique=True)

    def _excess(self, different: np.ndarray | int, size: np.ndarray | int) -> np.ndarray | int:
        # 100 * both >= percent * either, with both = (a + b - d) / 2 and either = (a + b + d) / 2
        # for sizes a, b and d differences, is (100 + percent) * d <= (100 - percent) * (a + b).
        return (100 + self.percent) * different - (100 - self.percent) * size

    def links(self, name: int, own: np.ndarray) -> list[tuple[int, int]]:
        """Links of a set to members, one for each part of the block that is not connected yet."""
        different = self._differences(own)
        first, last = np.searchsorted(self.tokens, different), np.searchsorted(self.tokens, different, side="right")
        n = last - first
        at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        shared = np.bincount(self.owner[at], minlength=len(self.names))
        near = np.flatnonzero(self.excess + self._excess(len(different), len(own)) <= 2 * (100 + self.percent) * shared)
        labels, one_each = np.unique(self.joined[near], return_index=True)
        if len(labels) > 1:
            self.joined[np.isin(self.joined, labels)] = labels[0]
        return [(name, int(self.names[i])) for i in near[one_each] if self.names[i] != name]

    def links_within(self) -> list[tuple[int, int]]:
        return [link for name, own in zip(self.names.tolist(), self.sets, strict=True) for link in self.links(name, own)]


def _compare(docs: DataFrame, units: DataFrame, size: int, percent: int) -> DataFrame:
    """The links (a, b) found in each unit (unit, node, member)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, names, sets, block, found = None, [], [], None, []

        def hold() -> Block:
            held = Block(names, sets, percent)
            found.extend(held.links_within())
            return held

        def taken() -> pa.RecordBatch:
            columns = [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["a", "b"])

        for batch in batches:
            for u, node, member, data in zip(*(batch[c].to_pylist() for c in ("unit", "node", "member", "shingles")), strict=True):
                if u != unit:
                    if names and block is None:
                        hold()
                    unit, names, sets, block = u, [], [], None
                own = np.frombuffer(data, np.uint64)
                if member:  # these come first
                    names.append(node)
                    sets.append(own)
                else:
                    block = block or hold()
                    found += block.links(node, own)
            yield taken()
        if names and block is None:
            hold()
        yield taken()

    full = units.join(stage(_full_sets(docs, units, size), "full-sets"), "node")
    return full.repartition("unit").sortWithinPartitions("unit", F.desc("member")).mapInArrow(compare, "a long, b long")


@staged("set-components")
def _name_sets(docs: DataFrame, described: DataFrame, size: int, percent: int) -> DataFrame:
    """(code_a, code_b, component) of the sets that several documents have or that are linked."""
    known = described.where("n_shingles > 0 and doc_id is not null")
    # The keys stay where they are; ``row`` says which document's keys stand for the set.
    merged = known.groupBy("code_a", "code_b").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("copies"), F.first("least").alias("least"), F.first("n_shingles").alias("n_shingles"))
    sets = stage(merged.select("code_a", "code_b", F.col("first.doc_id").alias("node"), "first.row", "copies", "least", "n_shingles"), "distinct-sets")
    keys = stage(_shared_keys(described, sets), "shared-keys")
    units = _units(keys, _groups(_families(keys, sets, percent)))
    found = components(_compare(docs, units, size, percent))
    grouped = sets.join(found, "node", "left").where("copies > 1 or component is not null")
    return grouped.select("code_a", "code_b", F.coalesce("component", "node").alias("component"))


def link(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row; the component is the smallest doc_id that links reach."""
    described = stage(_describe(docs, shingle, percent).withColumn("row", F.monotonically_increasing_id()), "described")
    names = _name_sets(docs, described, shingle, percent)
    # A document without words has the code of the empty set, which no group has.
    return described.select("doc_id", "n_shingles", "code_a", "code_b").join(names, ["code_a", "code_b"], "left").select("doc_id", "n_shingles", _component().alias("component_id"))


def _component() -> Column:
    return F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))


@staged("near-copies")
def _later_copies(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    return link(docs, shingle, percent).where("component_id < doc_id").select(F.col("doc_id").alias("_later")).distinct()


def keep_first(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """docs without those linked to one of a smaller doc_id."""
    return docs.join(_later_copies(docs, shingle, percent), docs["doc_id"].cast("long") == F.col("_later"), "left_anti")
