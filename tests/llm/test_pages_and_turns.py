"""Archive, host and conversation operators on the odd tables and on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from patchlake.llm import host_reputation, preference_format, queries, web_archive
from patchlake.plans.workspace import run_dir


def test_archive_round_trip(spark, odd):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    kept = {}
    for i, x in pages.items():
        kept[x] = max(i, kept.get(x, i))
    for r in queries.archived_pages(spark, odd).collect():
        x = pages[r.page_id]
        first = kept[x] if len(x) >= 1000 and kept[x] != r.page_id else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to, r.record_type) == (len(x), hashlib.sha1(x).hexdigest(), first, "response" if first is None else "revisit")


def test_archive_is_read_alike_in_ranges_of_any_size(spark):
    trap = "\x1f\x8b\x08" * 3  # made up: bytes that look like the start of a record
    long_text = "é<p>\r\n\r\n" * 400
    rows = [(1, None, None), (2, "http://a.example/ b\n", trap), (3, None, long_text), (4, "x", long_text), (None, "y", long_text), (5, "z", ""), (5, "z", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    folder = run_dir(spark, "test-archive")
    files = web_archive.write_archive(web_archive.mark_repeats(pages), folder)
    size = files.first().n_bytes
    whole = web_archive.read_archive(files, folder).collect()
    assert len(whole) == 7 and {r.payload.decode() for r in whole if r.page_id == 4} == {long_text}
    assert {(r.page_id, r.refers_to) for r in whole if r.record_type == "revisit"} == {(3, 4), (None, 4)}
    for step in (7, 100, size - 1, size):
        again = web_archive.read_archive(files, folder, range_bytes=step).collect()
        assert sorted(again, key=str) == sorted(whole, key=str)
    none = pages.where("false")
    assert web_archive.read_archive(web_archive.write_archive(web_archive.mark_repeats(none), folder), folder).count() == 0


def test_url_parts_and_rules(spark):
    cases = {  # made-up urls
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.org?q=/": ("x.org", "", None, None),
        "s://x.com/de/a://b": ("x.com", "/de/a:", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    cases["s://x.com/de/a://b"] = ("x.com", "/de/a://b", "com/de/", "block")
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    host, path = host_reputation.host_of(F.col("url")), host_reputation.path_of(F.col("url"))
    parts = urls.select("url", host.alias("host"), path.alias("path"))
    for r in parts.select("*", host_reputation.rule_for(F.col("host"), F.col("path")).alias("r")).collect():
        assert (r.host, r.path, r.r and r.r.rule, r.r and r.r.verdict) == cases[r.url]


def test_reputation_shrinks_small_hosts(spark):
    # Made up: one host with many bad pages, one with a single bad page, many good ones.
    rows = [("bad.a.net", 1)] * 60 + [("new.b.net", 1)] + [(f"h{i}.c{i % 7}.net", 0) for i in range(200)] + [("x.co.uk", None)]
    outcomes = spark.createDataFrame(rows, "host string, bad int")
    found = {r.host: r for r in host_reputation.reputation(outcomes).collect()}
    assert found["bad.a.net"].bound > host_reputation.MOST_BAD > found["new.b.net"].bound
    pages = spark.createDataFrame([(1, "http://bad.a.net/x"), (2, "http://new.b.net/x"), (3, None)], "page_id long, url string")
    assert {r.page_id: r.verdict for r in host_reputation.judge(pages, outcomes).collect()} == {1: "block", 2: "allow", 3: "allow"}
    assert {r.verdict for r in host_reputation.judge(pages, outcomes.where("false")).collect()} == {"allow"}


def test_hosts_without_outcomes_are_judged_by_the_level_above(spark):
    # Made up: all known hosts of one domain and of one suffix are bad.
    rows = [(f"h{i}.bad.net", 1) for i in range(40)] + [(f"h{i}.c{i}.net", 0) for i in range(200)] + [(f"h{i}.d{i}.evil", 1) for i in range(60)]
    outcomes = spark.createDataFrame(rows, "host string, bad int")
    urls = {"http://new.bad.net/": "block", "http://bad.net/": "block", "http://new.c1.net/": "allow", "http://new.net/": "allow", "http://new.evil/": "block", "http://new.info/": "allow"}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.verdict for r in host_reputation.judge(pages, outcomes).collect()} == urls
    all_bad = outcomes.where("bad = 1")
    assert {r.verdict for r in host_reputation.judge(pages, all_bad).collect()} == {"block"}


def test_domains_under_listed_suffixes(spark):
    def levels(hosts, *suffixes):
        found = host_reputation.levels_of(F.col("host"), *suffixes)
        rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", found["suffix"].alias("s"), found["domain"].alias("d"))
        return {r.host: (r.s, r.d) for r in rows.collect()}

    assert levels(["a.b.co.in", "x.com.sg", "a.b.com", ""]) == {"a.b.co.in": ("co.in", "b.co.in"), "x.com.sg": ("com.sg", "x.com.sg"), "a.b.com": ("com", "b.com"), "": ("", "")}
    listed = ["com", "ck", "*.ck", "!www.ck", "city.kobe.jp", *(f"s{i}.com" for i in range(9000))]
    want = {"a.b.c.ck": ("c.ck", "b.c.ck"), "a.www.ck": ("ck", "www.ck"), "a.b.city.kobe.jp": ("city.kobe.jp", "b.city.kobe.jp"), "a.b.s77.com": ("s77.com", "b.s77.com")}
    assert levels(want, listed) == want


def test_preferences_share_the_prompt(spark):
    turns = "conv_id long, turn int, role string, text string"
    # Made-up chat turns.
    good = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", None), (3, 0, "user", "a"), (4, 0, "user", "b")]
    bad = [(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (1, 2, "user", "why"), (2, 0, "user", None), (3, 0, None, "a")]
    found = {r.conv_id: r for r in preference_format.format_preferences(spark.createDataFrame(good, turns), spark.createDataFrame(bad, turns)).collect()}
    assert found.keys() == {1, 2, 3}
    assert found[1].prompt == "<|user|>\nhi<|end|>\n"
    assert [tuple(x) for x in found[1].chosen] == [("<|assistant|>\n", False), ("hello<|end|>\n", True)]
    assert [x.trained for x in found[1].rejected] == [False, True, False, False]
    assert (found[2].n_shared, found[2].chosen, found[2].rejected) == (1, [], [])
    assert (found[3].n_shared, found[3].prompt, len(found[3].chosen)) == (0, "", 2)
