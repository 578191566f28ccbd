"""Document operators against plain-Python versions, on the odd tables and on made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchlake.llm import best_fit_packing, decontamination, importance_resampling, line_dedup, queries, quality_rules, similarity_join, staging, token_files
from patchlake.plans.workspace import run_dir

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def strange(spark):
    """Made-up rows: nulls, blanks, ties, repeated rows, a long text and a clashing column name."""
    long_text = " ".join(f"w{i % 977} v{i % 31}" for i in range(60_000))
    rows = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "é" * 30), (5, "a b"), (5, "a b"), (6, "a b c"), (7, "A b\x00c"), (None, "a b c"), (8, long_text), (9, long_text + " x")]
    return spark.createDataFrame([(i, t, None, None, None, "kept") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer

    def load(name):
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids

    return load


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_token_files_hold_every_document_in_order(spark, odd, texts, encode):
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.token_offsets(spark, odd).collect()}
    of, start, want = encode("word_bpe_49k.json"), 0, {}
    for i in sorted(texts):
        ids = [*of(texts[i]), 2]
        want[i] = (start, len(ids), crc(ids))
        start += len(ids)
    assert got == want


def test_token_files_of_strange_and_no_rows(spark, strange):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for docs, n in ((strange, 12), (strange.where("false"), 0)):
        folder = run_dir(spark, "test-tokens")
        read = token_files.read_tokens(token_files.write_tokens(docs, folder, tokenizer, 2), folder).orderBy("start").collect()
        assert len(read) == n
        assert [r.doc_id for r in read] == sorted((r.doc_id for r in read), key=lambda i: (i is not None, i))


def contamination(text, items):
    w, hit, found = words(text), set(), set()
    for name, item in items:
        g = words(item)
        size = min(13, len(g))
        grams = {tuple(g[i : i + size]) for i in range(len(g) - size + 1)} if size else set()
        for i in range(len(w) - size + 1):
            if tuple(w[i : i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)


def test_contamination_equals_a_scan_of_all_items(spark, odd, texts):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    got = queries.contaminated_documents(spark, odd).collect()
    assert any(r.contaminated for r in got)
    for r in got:
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == contamination(texts[r.doc_id], items)


def test_contamination_by_short_items_in_blocks(spark, strange):
    items = [(1, "A, b"), (2, "b c"), (2, "b c"), (3, None), (None, "w5 v5 w6 v6")]  # made up
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = strange.drop("n_words")
    for block_rows in (500_000, 1):
        got = decontamination.find_contamination(rows, table, block_rows=block_rows).select("doc_id", "text", "n_words", decontamination.hit_words().alias("hit"), "items").collect()
        assert len(got) == 12
        for r in got:
            n, hit, found, *_ = contamination(r.text, [("" if k is None else k, t) for k, t in set(items)])
            assert (r.n_words, r.hit, len(r["items"])) == (n, hit, found)
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(strange, table).collect()}
    assert cut[6] == "" and cut[2] == "" and cut[1] is None
    assert decontamination.drop_contaminated(strange, table).columns == strange.columns


def test_quality_counts_equal_plain_python(spark, odd, texts):
    for r in queries.quality_verdicts(spark, odd).collect():
        text = texts[r.doc_id] or ""
        w, seen, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        grams = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        n = Counter(grams)
        repeated = {k for i, g in enumerate(grams) if n[g] > 1 for k in range(i, i + 8)}
        failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), again, len(repeated))
        assert r.base_failed == failed and not (failed and r.kept)


def test_quality_keeps_clean_and_drops_symbol_text(spark):
    clean = [(i, " ".join(f"word{(i * j) % 997}" for j in range(1, 60)) + ".", "en", "a") for i in range(300)]  # made up
    bad = [(1000, " ".join(f"word{j}*** |" for j in range(60)), "en", "a"), (1001, None, "en", None)]
    docs = spark.createDataFrame(clean + bad, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == set(range(1, 300))
    assert quality_rules.keep_good(docs.where("false")).count() == 0


def test_packing_is_whole_and_tight(spark, odd, texts, encode):
    of, pieces = encode("byte_bpe_50k.json"), {}
    for r in queries.packed_sequences(spark, odd).collect():
        pieces.setdefault(r.doc_id, []).append(r)
    assert pieces.keys() == texts.keys()
    places = {}
    for i, found in pieces.items():
        ids, at = [*of(texts[i]), 0], 0
        for k, r in enumerate(sorted(found, key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, crc(ids[at : at + r.length]))
            assert len(ids) <= 2048 or k == 0 or r.length == 2048
            at += r.length
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert at == len(ids)
    total = 0
    for found in places.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048
        total += at
    assert len(places) <= -(-total // 2048) * 1.02 + 1


def test_packing_of_strange_and_no_rows(spark, strange):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = best_fit_packing.pack(best_fit_packing.cut_documents(strange, tokenizer, 0))
    assert packed.where("piece = 0").count() == 12
    assert best_fit_packing.pack(best_fit_packing.cut_documents(strange.where("false"), tokenizer, 0)).count() == 0


def shingles(text, size):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()}


def linked(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((root(a), root(b)))
                    group[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_similar_documents_equal_all_pairs(spark, odd, texts):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.similar_documents(spark, odd).collect()}
    assert got == linked(texts, 3, 90)


def test_large_family_of_near_copies(spark):
    # Made up: copies of one text with ever more words changed, so that links form chains.
    base = [f"w{i}" for i in range(120)]
    texts = {}
    for i in range(400):
        own = list(base)
        for k in range(i % 9):
            own[(i * 7 + k * 13) % 120] = f"x{i}-{k}"
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, percent in ((5, 80), (3, 90)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.link(docs, size, percent).collect()}
        assert got == linked(texts, size, percent)


def test_similarity_of_strange_and_no_rows(spark, strange):
    got = {(r.doc_id, r.component_id) for r in similarity_join.link(strange).collect()}
    assert got == {(None, None), *((i, i) for i in range(1, 9)), (9, 8)}
    assert similarity_join.link(strange.where("false")).count() == 0
    assert similarity_join.keep_first(strange).count() == 11


def near(a, b):
    """One word changed, added or left out at most."""
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    first = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[first + (len(a) == len(b)) :] == b[first + 1 :])


def test_repeated_lines_equal_all_pairs(spark, odd, texts):
    lines = sorted((i, k, line) for i, t in texts.items() for k, line in enumerate((t or "").split("\n")) if WORD.search(line))
    halves, seen, gone = {}, set(), set()
    for i, k, line in lines:
        if line in seen:
            gone.add((i, k))
        seen.add(line)
        if line.count(" ") < line_dedup.LEAST_WORDS - 1:
            continue
        w = line.split(" ")
        keys = [(s, n, tuple(w[:n] if s else w[-n:])) for m in (len(w), len(w) - 1) for n in [(m - 1) // 2] for s in (0, 1)]
        if any(near(line, other) for key in keys for other in halves.get(key, ())):
            gone.add((i, k))
        for key in set(keys):
            halves.setdefault(key, set()).add(line)
    got = queries.repeated_lines(spark, odd).collect()
    assert {(r.doc_id, r.line) for r in got} == gone
    assert all((r.first_doc_id, r.first_line) < (r.doc_id, r.line) for r in got)


def test_lines_within_one_word(spark):
    base = "one two three four five six seven eight nine ten eleven"  # made up
    lines = [base, base.replace("four ", ""), base.replace("six", "SIX"), base + " twelve", base.replace("two", "2").replace("nine", "9"), "one two", "one two"]
    docs = spark.createDataFrame([(i, x, 0) for i, x in enumerate(lines)] + [(None, base, 0), (20, base + "\nnew", 0), (21, base, 0)], "doc_id long, text string, n_chars int")
    assert {r.doc_id: r.edits for r in line_dedup.repeated_lines(docs).collect()} == {1: 1, 2: 1, 3: 1, 6: 0, 20: 0, 21: 0}
    kept = {(r.doc_id, r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {(None, base, 0), (0, base, 0), (4, lines[4], 0), (5, "one two", 0), (20, "new", 3)}
    assert line_dedup.drop_repeated_lines(docs.where("false")).count() == 0


def test_short_and_unspaced_lines_go_only_as_exact_repeats(spark):
    texts = ["Read more\n \n同じ行がここにもある。", "Read less\n \na\tb\tc", "Read more\n \n同じ行がここにもある。\na\tb\tc\na\tb\td"]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.line, r.first_doc_id, r.first_line, r.edits) for r in line_dedup.repeated_lines(docs).collect()}
    assert found == {(2, 0, 0, 0, 0), (2, 2, 0, 2, 0), (2, 3, 1, 2, 0)}
    assert {r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {*texts[:2], " \na\tb\td"}


def test_line_dedup_of_strange_rows(spark, strange):
    assert line_dedup.drop_repeated_lines(strange).columns == strange.columns


def test_resampling_leaves_out_what_good_text_avoids(spark, strange):
    # Made up: every fifth document has a word that no labelled good one has.
    docs = spark.createDataFrame([(i, " ".join(f"w{(i * k) % 89}" for k in range(1, 40)) + " vile" * (i % 5 == 0)) for i in range(3000)], "doc_id long, text string")
    drawn = {r.doc_id for r in importance_resampling.resample(docs, docs.where("doc_id % 5 > 0 and doc_id % 2 = 0")).collect()}
    assert sum(i % 5 == 0 for i in drawn) <= 30
    assert sum(i % 5 > 0 for i in drawn) >= 2370
    assert importance_resampling.resample(docs, docs, size=10).count() == 10
    assert importance_resampling.resample(strange, strange.where("false")).count() == 12
    assert importance_resampling.resample(strange.where("false"), docs).count() == 0


def test_resampling_weighs_rare_words_and_blank_texts(spark):
    # Made up: in a small part of the texts, bad ones use words that are too rare to stand out one by one.
    texts = [" ".join(f"w{(i * k) % 89}" for k in range(1, 40)) + "".join(f" vile{(i // 50 + k) % 12}" for k in range(6)) * (i % 50 == 0) for i in range(3000)]
    docs = spark.createDataFrame([*enumerate(texts), (3000, None), (3001, ""), (3002, " \n")], "doc_id long, text string")
    drawn = {r.doc_id for r in importance_resampling.resample(docs, docs.where("doc_id % 50 > 0 and doc_id % 3 = 0 and doc_id < 3000")).collect()}
    assert sum(i % 50 == 0 for i in drawn) <= 15
    assert not drawn & {3000, 3001, 3002}
    assert len(drawn) >= 2600


def test_linked_sets_share_keys_in_any_order():
    rng = np.random.default_rng(5)
    for percent in (50, 80, 90, 100):
        for _ in range(400):
            n = int(rng.integers(1, 300))
            both = rng.permutation(n)  # made up: b lacks some of these, a others, as many as the similarity allows
            away = n - -(-n * percent // 100)
            cut = int(rng.integers(0, away + 1))
            a, b = np.sort(both[cut:]), np.sort(both[: n - (away - cut)])
            (n_a, least_a), (n_b, least_b) = (similarity_join.count_keys(len(x), percent) for x in (a, b))
            assert len(np.intersect1d(a[:n_a], b[:n_b])) >= max(least_a, least_b) >= 1


def test_links_at_the_threshold_between_texts_of_common_passages(spark):
    # Made up: every text is a passage that many have, and words of its own, of which its partner lacks some.
    texts = {}
    for i in range(300):
        passage = [f"p{i % 3}-{k}" for k in range(60 + i % 7)]
        own = [f"o{i}-{k}" for k in range(40)]
        texts[2 * i] = " ".join(passage + own)
        texts[2 * i + 1] = " ".join(passage + own[: 40 - (i % 30)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, percent in ((5, 80), (3, 90)):
        expected = linked(texts, size, percent)
        assert 300 < len({group for _, group in expected.values()}) < 600
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.link(docs, size, percent).collect()} == expected


def test_shingle_keys_are_kept_once_and_matched_in_parts(spark, monkeypatch):
    # Made up: texts of random words, of which some are near copies.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 1 << 40, 2000)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, *(f"{t} more" for t in texts[:9])])), "doc_id long, text string")
    keys = 69 * int(similarity_join.count_keys(np.array([1996]), 80)[0][0])
    numbers, joined = [], []

    def stage(df, name):
        table = staging.stage(df, name)
        if name != "full-sets":  # whole sets of the few that are compared
            numbers.append(sum(table.select(F.sum(F.size(c))).first()[0] or 0 for c, t in table.dtypes if t == "array<bigint>" and c != "tokens"))
        if name == "several-keys":
            joined.append(table.count())
        return table

    monkeypatch.setattr(similarity_join, "stage", stage)
    found = {r.doc_id: r.component_id for r in similarity_join.link(docs).collect()}
    assert found == {i: i % 60 for i in range(69)}
    assert 0.99 * keys < sum(numbers) < 1.01 * keys
    assert max(joined) < sum(joined) / 3
