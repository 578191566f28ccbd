"""Round trip: hunks of diffs made by difflib give back the original lines."""

from __future__ import annotations

import difflib
import random

from patchlake.operators import patches as patch_ops

WORDS = ["int", "x", "=", "0;", "return", "if", "(p)", "{", "}", "-- note", "+1", "\\t", "é", " "]


def _text(rng, n):
    # Random lines made up for the test; some lines start with '-' or '+'.
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, 4))) + "\n" for _ in range(n)]


def _cases(count=40, seed=7):
    rng = random.Random(seed)
    cases = []
    for i in range(count):
        old = _text(rng, rng.randint(0, 25))
        new = list(old)
        for _ in range(rng.randint(1, 6)):
            op = rng.choice(["add", "del", "edit"])
            pos = rng.randint(0, len(new))
            if op == "add" or not new:
                new.insert(pos, _text(rng, 1)[0])
            elif op == "del":
                new.pop(min(pos, len(new) - 1))
            else:
                new[min(pos, len(new) - 1)] = _text(rng, 1)[0]
        body = "".join(difflib.unified_diff(old, new, "a/f.c", "b/f.c", n=rng.randint(0, 3)))
        if not body:
            continue
        diff = "diff --git a/f.c b/f.c\nindex 1..2 100644\n" + body
        cases.append((f"u{i}", diff, old, new))
    return cases


def test_hunks_give_back_the_original_lines(spark):
    cases = _cases()
    df = spark.createDataFrame([(u, d, None) for u, d, _, _ in cases], "url string, diff string, patch string")
    lm = spark.createDataFrame([("c", "C")], "ext string, language string")
    parsed = patch_ops.parse_commits(df)
    assert parsed.filter("reason is not null").count() == 0
    files = patch_ops.file_rows(parsed, lm)
    hunks = {(r["file_id"], r["hunk_pos"]): r for r in patch_ops.hunks_of(files).collect()}
    fid = {r["url"]: r["file_id"] for r in files.collect()}
    for url, _, old, new in cases:
        pos = 0
        while (fid[url], pos) in hunks:
            h = hunks[(fid[url], pos)]
            s = h["source_start"] - (1 if h["source_length"] else 0)
            t = h["target_start"] - (1 if h["target_length"] else 0)
            assert h["code_before"] == "".join(old[s : s + h["source_length"]])
            assert h["code_after"] == "".join(new[t : t + h["target_length"]])
            pos += 1
        assert pos > 0
