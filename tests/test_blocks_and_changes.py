"""Reports and snapshots that keep large texts and word lists in place."""

from __future__ import annotations

import random

import pytest

from patchlake.plans import reports
from patchlake.sources import mirror


@pytest.fixture(scope="module")
def mirrors(spark):
    """A made-up mirror and feed: every kind of change, late and repeated rows, null text."""
    base = {"a/CVE-1.json": "one", "a/CVE-2.json": "two", "a/CVE-3.json": "three", "a/CVE-4.json": None, "delta.json": "d", "a/CVE-9.json": "nine"}
    feed = [
        ("a/CVE-1.json", 2, "modified", "ONE"), ("a/CVE-1.json", 1, "deleted", None),
        ("a/CVE-2.json", 3, "deleted", None), ("a/CVE-2.json", 3, "deleted", None),
        ("a/CVE-3.json", 4, "modified", "three"), ("a/CVE-4.json", 5, "modified", "four"),
        ("a/CVE-5.json", 6, "added", "five"), ("a/CVE-6.json", 7, "added", "six"), ("a/CVE-6.json", 8, "deleted", None),
        ("delta.json", 9, "modified", "D"),
    ]
    return (
        spark.createDataFrame(list(base.items()), "path string, raw string"),
        spark.createDataFrame(feed, "path string, revision long, change string, raw string"),
    )


@pytest.mark.parametrize("slots", [1, 2, 1 << 20])
def test_snapshot_and_changes_for_any_number_of_slots(mirrors, monkeypatch, slots):
    monkeypatch.setattr(mirror, "PATH_SLOTS", slots)
    base, feed = mirrors
    got = sorted(tuple(r) for r in mirror.apply_changes(base, feed).collect())
    assert got == [
        ("a/CVE-1.json", "ONE", 2), ("a/CVE-3.json", "three", 4), ("a/CVE-4.json", "four", 5),
        ("a/CVE-5.json", "five", 6), ("a/CVE-9.json", "nine", None), ("delta.json", "D", 9),
    ]
    got = sorted(tuple(r) for r in mirror.changed_records(base, feed).collect())
    assert got == [
        ("a/CVE-1.json", "modified", "ONE"), ("a/CVE-2.json", "deleted", None),
        ("a/CVE-4.json", "modified", "four"), ("a/CVE-5.json", "added", "five"),
    ]


def test_words_pair_alike_for_any_block_size(spark):
    rng = random.Random(5)
    line = lambda: [" ".join("x" * rng.randint(1, 9) for _ in range(rng.choice([0, 1, 3, 40]))) for _ in range(rng.randint(0, 3))]
    hunks = [(f"{rng.randrange(16**6):06x}", p, line(), line()) for _ in range(20) for p in range(2)]
    table = spark.createDataFrame(hunks, "file_id string, hunk_pos int, removed_lines array<string>, added_lines array<string>")
    side = lambda i: [len(w) for h in sorted(hunks) for text in h[i] for w in text.split()]
    want = dict.fromkeys(range(50), 0)
    for r, a in zip(side(2), side(3)):
        if a <= 2 * r:
            want[min(49, 25 * a // r)] += 1
    for block_words in (1, 7, 4096):
        got = {r["bin"]: r["pairs"] for r in reports.word_length_ratio_corpus(table, block_words).collect()}
        assert got == want, block_words
