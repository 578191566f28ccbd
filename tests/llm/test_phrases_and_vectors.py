"""Balanced packing, phrase mining and whitening against plain-Python versions."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from patchlake.llm import balanced_packing, elias_fano, host_reputation, phrase_mining, queries, similarity_join, whitening

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id long, text string, lang string, ids string, n string, size string"


@pytest.fixture(scope="module")
def strange(spark):
    """Made-up rows: nulls, blanks, ties, repeated rows, a long text and clashing column names."""
    long_text = " ".join(f"w{i % 977} v{i % 31}" for i in range(60_000))
    rows = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "é" * 30), (5, "a b"), (5, "a b"), (6, "a b c"), (None, "a b c"), (8, long_text), (8, long_text)]
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in rows], SCHEMA)


def token_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_sequences(pieces, texts, capacity):
    """Each id lies in one piece, sequences have no holes and need no padding."""
    of, by_doc, by_sequence = token_ids(), defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert by_doc.keys() == texts.keys()
    for doc, found in by_doc.items():
        ids, at = of(texts[doc]), 0
        for r in sorted(found, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for found in by_sequence.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at == capacity or at < capacity and at & (at - 1) == 0


def test_balanced_sequences_hold_every_id_once(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    check_sequences(queries.balanced_sequences(spark, odd).collect(), texts, 1024)


def test_balanced_packing_of_strange_and_no_rows(spark, strange):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for buffer in (1, 1 << 22):
        got = balanced_packing.pack(strange.coalesce(1), tokenizer, 0, buffer=buffer).collect()
        wanted = Counter()
        for r in strange.collect():
            wanted[r.doc_id] += len(token_ids()(r.text))
        found = Counter()
        for r in got:
            found[r.doc_id] += r.length
            assert len(r.ids) == 4 * r.length
        assert found == wanted
    assert balanced_packing.pack(strange.where("false"), tokenizer, 0).count() == 0


def test_balance_evens_out_costs():
    sizes = np.random.default_rng(1).integers(1, 900, 3000)
    placed = balanced_packing.balance(sizes, 1024, pair_cost=0.01)
    cost = lambda rows: np.bincount(rows[:, 3], rows[:, 2] + 0.01 * rows[:, 2] ** 2)
    full = np.bincount(placed[:, 3], placed[:, 2]) == 1024
    # In the given order, cut wherever a sequence ends.
    ends = np.cumsum(sizes)
    cuts = np.unique(np.concatenate([[0], ends, np.arange(0, ends[-1], 1024)]))
    plain = np.stack([cuts[:-1], cuts[:-1], np.diff(cuts), cuts[:-1] // 1024, cuts[:-1] % 1024], axis=1)
    assert cost(placed)[full].std() < 0.8 * cost(plain)[:-1].std()
    assert len(placed) < len(plain)


def collocations(rows, longest, least, most):
    """All counts held in memory, and every phrase compared with every longer one."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    kept = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    inside = set()
    for (lang, *words), a in kept.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i : i + n])
                if 100 * a >= 80 * kept[part]:
                    inside.add(part)
    out = defaultdict(list)
    for (lang, *words), a in kept.items():
        if (lang, *words) not in inside:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            out[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for lang, found in out.items() for i, (s, a, p, x, y) in enumerate(sorted(found)[:most])}


def test_collocations_equal_plain_counts(spark, odd, sf001):
    for folder in (odd, sf001):
        rows = [(r.lang, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert {tuple(r) for r in queries.collocations(spark, folder).collect()} == collocations(rows, 4, 30, 2000)


def test_phrases_of_strange_and_no_rows(spark, strange):
    rows = [(r.lang, r.text) for r in strange.collect()]
    for docs, want in ((strange, collocations(rows, 3, 2, 50)), (strange.where("false"), set())):
        scored = phrase_mining.score_phrases(phrase_mining.count_phrases(docs, longest=3, least=2))
        top = phrase_mining.top_phrases(scored, 50).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        assert {tuple(r) for r in top.collect()} == want


def test_whitened_embeddings_are_exact_and_independent(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    good = [r for r in rows if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)]
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in r.embedding] for r in good], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = Counter((r.vec_id, int(d)) for r, d in zip(good, ((n * x - sums) ** 2).sum(axis=1), strict=True))
    got = queries.whitened_embeddings(spark, odd).collect()
    variances = np.sort(np.linalg.eigvalsh(np.cov(x.astype(float).T, bias=True)))[::-1]
    for k in range(1, 9):
        mine = [r for r in got if r.component == k]
        assert Counter((r.vec_id, r.deviation) for r in mine) == deviation
        assert {r.n for r in mine} == {n}
        assert mine[0].explained == pytest.approx(variances[k - 1] / variances.sum(), rel=1e-6)
    assert len(got) == 8 * n and got[0].identity_error < 1e-6


def test_cross_products_are_exact_for_any_range():
    for high in (1, 2, 1 << 20, 1 << 55):
        x = np.random.default_rng(high % 97).integers(-high, high, (131, 5))
        assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_of_strange_and_no_vectors(spark):
    """Made-up vectors: nulls, other lengths, values that are no numbers, repeats and a constant dimension."""
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0, 5.0]), (1, [1.0, 2.0, 5.0]), (2, [3.0, 1.0, 5.0]), (None, [0.0, 1.0, 5.0]), (3, None), (4, []), (5, [1.0]), (6, [1.0, None, 2.0]), (7, [nan, 1.0, 1.0]), (8, [inf, 1.0, 1.0]), (9, [1e300, 1.0, 1.0])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, whitened string")
    fitted = whitening.fit(vectors)
    white = whitening.whiten(vectors, fitted)
    got = white.collect()
    assert fitted.n == 4 and sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 2]
    assert {len(r.whitened) for r in got} == {2}  # the constant dimension adds no component
    assert whitening.identity_error(white, 2).first()[0] < 1e-9
    same = vectors.where("vec_id = 1")
    assert [len(r.whitened) for r in whitening.whiten(same, whitening.fit(same)).collect()] == [0, 0]
    assert whitening.fit(vectors.where("false")) is None and whitening.whiten(vectors, None).count() == 0


def test_select_gives_any_run_of_coded_values():
    for step in (0, 1, 3, 1000):
        values = np.cumsum(np.random.default_rng(step).integers(0, step + 1, 3000))
        coded, _ = elias_fano.decode(b"".join(p.tobytes() for p in elias_fano.encode(values).parts()))
        for first, n in ((0, 3000), (0, 1), (255, 2), (256, 256), (511, 700), (2999, 1), (5, 0)):
            assert coded.select(first, n).tolist() == values[first : first + n].tolist()


def test_pages_with_clashing_columns_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "h", 0.5, "n"), (2, None, None, None, None)], "page_id int, url string, host string, bound double, n string")
    outcomes = spark.createDataFrame([("a.net", 1)] * 50, "host string, bad int")
    got = host_reputation.judge(pages, outcomes)
    assert got.columns == ["page_id", "url", "bound", "n", "host", "path", "rule", "verdict"]
    assert {(r.page_id, r.host, r.bound, r.verdict) for r in got.collect()} == {(1, "a.net", 0.5, "block"), (2, "", None, "block")}
    assert host_reputation.judge(pages.where("false"), outcomes).count() == 0


def test_blocks_find_the_links_that_connect_near_copies():
    # Made up: 300 copies of one text, each with its own changes, most of them just too different to be linked.
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 60, 200, np.uint64)
    sets = []
    for _ in range(300):
        own = base.copy()
        own[rng.choice(200, rng.integers(3, 9), replace=False)] = rng.integers(0, 1 << 60, 1, np.uint64)
        sets.append(np.unique(own))
    joined = list(range(300))
    for a in range(300):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= 95 * (len(sets[a]) + len(sets[b]) - both):
                joined = [joined[b] if x == joined[a] else x for x in joined]
    found = list(range(300))
    held = similarity_join.Block(list(range(200)), sets[:200], 95)
    rest = similarity_join.Block(list(range(200, 300)), sets[200:], 95)
    for a, b in [*held.links_within(), *rest.links_within(), *(x for i in range(200, 300) for x in held.links(i, sets[i]))]:
        found = [found[b] if x == found[a] else x for x in found]
    groups = lambda names: {frozenset(np.flatnonzero(np.array(names) == x).tolist()) for x in names}
    assert groups(found) == groups(joined) and 1 < len(groups(joined)) < 300
