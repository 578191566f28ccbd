"""Edge cases of the operators on small inputs made up for these tests."""

from __future__ import annotations

import json

import pytest

from patchlake.operators import links as link_ops
from patchlake.operators import patches as patch_ops
from patchlake.operators import records as record_ops


def _record(cve_id="CVE-2021-0001", **cna):
    doc = {"cveMetadata": {"cveId": cve_id, "state": "PUBLISHED"}, "containers": {"cna": cna}}
    return json.dumps(doc, indent=2)


def _flat(spark, rows):
    df = spark.createDataFrame(rows, "path string, raw string")
    return {r["cveId"]: r for r in record_ops.flatten_records(record_ops.parse_records(df)).collect()}


COMMIT = {"url": "https://github.com/acme/reader/commit/0a1b2c3"}


# Host rules, one URL per row: (url, vcs, repo, hash).
URL_CASES = [
    ("https://github.com/o/r/commit/0a1b2c3", "GitHub", "https://github.com/o/r", "0a1b2c3"),
    ("https://github.com/o/r/commit/0a1b2c3?w=1#diff-9", "GitHub", "https://github.com/o/r", "0a1b2c3"),
    ("https://github.com/o/r/commit/0a1b2c3.patch", "GitHub", "https://github.com/o/r", "0a1b2c3.patch"),
    ("https://github.com/o/r/commit/", "GitHub", "https://github.com/o/r", ""),
    ("https://github.com/o/r/pull/7/commits/0a1b2c3", "GitHub", "https://github.com/o/r", None),
    ("https://github.com/o", "GitHub", None, None),
    ("https://gitlab.com/o/r/-/commit/0a1b2c3", "GitLab", "https://gitlab.com/o/r", "0a1b2c3"),
    ("https://gitlab.com/o/r/commit/0a1b2c3", "GitLab", "https://gitlab.com/o/r", None),
    ("https://gitlab.com/o/r/-/issues/12", "GitLab", "https://gitlab.com/o/r", "12"),
    ("https://gitlab.com/o/sub/r/-/commit/0a1b2c3", "GitLab", "https://gitlab.com/o/sub", "commit"),
    ("https://bitbucket.org/o/r/commits/0a1b2c3", "Bitbucket", "https://bitbucket.org/o/r", "0a1b2c3"),
    ("https://git.example.org/r/commit/?id=0a1b2c3", None, None, None),
    ("HTTPS://github.com/o/r/commit/abc;x=1", "GitHub", "https://github.com/o/r", "abc"),
    (None, None, None, None),
]


def test_classify_links(spark):
    refs = spark.createDataFrame(
        [("CVE-1", i, u) for i, (u, *_rest) in enumerate(URL_CASES)], "cveId string, ref_pos int, references string"
    )
    got = {r["ref_pos"]: (r["vcs"], r["repo"], r["hash"]) for r in link_ops.classify_links(refs).collect()}
    for i, (_, vcs, repo, h) in enumerate(URL_CASES):
        assert got[i] == (vcs, repo, h), URL_CASES[i][0]


def test_commit_links_keep_first_position_per_hash(spark):
    cve = spark.createDataFrame(
        [("CVE-1", ["https://x.org/a", "https://github.com/o/r/commit/abc", "https://github.com/o/r/commit/abc?w=1"]),
         ("CVE-2", ["https://github.com/o/r/commit/abc"])],
        "cveId string, references array<string>",
    )
    got = sorted((r["cveId"], r["ref_pos"], r["references"]) for r in link_ops.links_of(cve).collect())
    assert got == [("CVE-1", 1, "https://github.com/o/r/commit/abc"), ("CVE-2", 0, "https://github.com/o/r/commit/abc")]


def test_record_fields(spark):
    raw = _record(
        title="Overflow",
        STATE="S",
        descriptions=[{"lang": "en", "value": "A"}, {"lang": "fr"}],
        references=[{"url": "https://x.org/1"}, COMMIT],
        problemTypes=[{"descriptions": [{"cweId": "CWE-787"}, {"description": "n/a"}]}],
        impacts={"capecId": "CAPEC-100"},
        metrics=[{"format": "CVSS", "cvssV3_1": {"baseScore": 7.5}}, {"cvssV3_1": {"baseScore": 9.0}}],
    )
    raw = raw.replace('"cveMetadata": {', '"cveMetadata": {"datePublished": "2021-03-04",', 1)
    r = _flat(spark, [("cves/CVE-2021-0001.json", raw)])["CVE-2021-0001"]
    assert r["meta_title"] == "Overflow" and r["meta_state"] == "S"
    assert r["descriptions"] == ["A", None]
    assert r["references"] == ["https://x.org/1", COMMIT["url"]]
    assert r["problemTypes"] == ["CWE-787"]
    assert r["impacts"] == ["CAPEC-100"]
    assert str(r["datePublished"]) == "2021-03-04 00:00:00"


@pytest.mark.parametrize(
    "problem, want",
    [(None, None), ([], None), ([{}], ["unknown"]), ([{"descriptions": [{"description": "text"}]}], ["unknown"]),
     ([{"descriptions": [{"cweId": "CWE-79"}, {"cweId": "CWE-79"}]}], ["CWE-79", "CWE-79"])],
)
def test_problem_types(spark, problem, want):
    cna = {"references": [COMMIT]}
    if problem is not None:
        cna["problemTypes"] = problem
    assert _flat(spark, [("a.json", _record(**cna))])["CVE-2021-0001"]["problemTypes"] == want


@pytest.mark.parametrize(
    "impacts, want", [([], None), ([{"x": 1}], []), ([{"capecId": "A"}, {"capecId": "B"}], ["A", "B"])]
)
def test_impacts(spark, impacts, want):
    raw = _record(references=[COMMIT], impacts=impacts)
    assert _flat(spark, [("a.json", raw)])["CVE-2021-0001"]["impacts"] == want


def test_rejects_and_qualification(spark):
    legacy = _record(references=[{"url": "https://x.org"}], x_legacyV4Record={"references": {"reference_data": [COMMIT]}})
    rows = [
        ("ok.json", _record(references=[COMMIT])),
        ("truncated.json", _record(references=[COMMIT])[:40]),
        ("empty.json", ""),
        ("array.json", "[1, 2]"),
        ("noid.json", json.dumps({"cveMetadata": {}, "containers": {"cna": {"references": [COMMIT]}}})),
        ("numid.json", json.dumps({"cveMetadata": {"cveId": 7}, "containers": {"cna": {}}})),
        ("legacy.json", legacy.replace("CVE-2021-0001", "CVE-2021-0002")),
        ("nolink.json", _record(references=[{"url": "https://x.org"}]).replace("CVE-2021-0001", "CVE-2021-0003")),
        ("notes.md", "not considered"),
    ]
    parsed = record_ops.parse_records(spark.createDataFrame(rows, "path string, raw string"))
    rejects = dict((r["path"], r["reason"]) for r in record_ops.record_rejects(parsed).collect())
    assert rejects == {
        "truncated.json": "malformed",
        "empty.json": "malformed",
        "array.json": "malformed",
        "noid.json": "no_id",
        "numid.json": "no_id",
    }
    bearing = {r["path"]: r["commit_urls"] for r in record_ops.commit_bearing(parsed).collect()}
    assert bearing == {"ok.json": [COMMIT["url"]], "legacy.json": [COMMIT["url"]]}
    cve = record_ops.flatten_records(parsed)
    reasons = {r["cveId"]: r["reason"] for r in link_ops.linkless_records(cve).collect()}
    assert reasons == {"CVE-2021-0002": "no_commit_reference"}


def test_greatest_path_wins(spark):
    a = _record(title="old", references=[COMMIT])
    b = _record(title="new", references=[COMMIT])
    assert _flat(spark, [("a/x.json", a), ("b/x.json", b)])["CVE-2021-0001"]["meta_title"] == "new"


def test_metrics_long_and_wide(spark):
    raw = _record(
        references=[COMMIT],
        metrics=[
            {"format": "CVSS", "cvssV3_1": {"baseScore": 10.0, "baseSeverity": "CRITICAL"}},
            {"cvssV3_1": {"baseScore": 5.5}, "other": {"type": "x"}},
        ],
    )
    parsed = record_ops.parse_records(spark.createDataFrame([("a.json", raw)], "path string, raw string"))
    cve = record_ops.flatten_records(parsed, keep=("metrics_text",))
    long = sorted((r["pos"], r["name"], r["value"]) for r in record_ops.record_metrics(cve).collect())
    assert long == [
        (0, "cvssV3_1_baseScore", "10.0"),
        (0, "cvssV3_1_baseSeverity", "CRITICAL"),
        (0, "format", "CVSS"),
        (1, "cvssV3_1_baseScore", "5.5"),
        (1, "other_type", "x"),
    ]
    wide = record_ops.wide_metrics(cve).first()
    assert wide["cvssV3_1_baseScore"] == 10.0 and wide["format"] == "CVSS" and wide["cvssV2_0_baseScore"] is None


# A small git diff, made up for the tests.
DIFF = (
    "diff --git a/src/read.c b/src/read.c\n"
    "index 1111111..2222222 100644\n"
    "--- a/src/read.c\n"
    "+++ b/src/read.c\n"
    "@@ -10,3 +10,4 @@ int read_name(char *s)\n"
    " char buf[8];\n"
    "-strcpy(buf, s);\n"
    "+strncpy(buf, s, 7);\n"
    "+buf[7] = 0;\n"
    " return 0;\n"
)

MORE = (
    "diff --git a/db/init.sql b/db/init.sql\n"
    "--- a/db/init.sql\n"
    "+++ b/db/init.sql\n"
    "@@ -1 +1 @@\n"
    "--- old comment\r\n"
    "+-- new comment\r\n"
    "\\ No newline at end of file\n"
    "diff --git a/old name.py b/new name.py\n"
    "similarity index 90%\n"
    "rename from old name.py\n"
    "rename to new name.py\n"
    "diff --git a/logo.png b/logo.png\n"
    "Binary files a/logo.png and b/logo.png differ\n"
    "diff --git a/run.sh b/run.sh\n"
    "old mode 100644\n"
    "new mode 100755\n"
)


def _parse(spark, rows):
    df = spark.createDataFrame(rows, "url string, diff string, patch string")
    lm = spark.createDataFrame([("c", "C"), ("h", "C"), ("sql", "SQL"), ("py", "Python")], "ext string, language string")
    parsed = patch_ops.parse_commits(df)
    nested = patch_ops.file_rows(parsed, lm)
    return parsed, nested, patch_ops.hunks_of(nested)


def test_hunk_of_the_example(spark):
    _, files, hunks = _parse(spark, [("u", DIFF, "Subject: [PATCH] Fix overflow\n in reader\n")])
    f = files.first()
    assert (f["file"], f["programming_language"], f["message"]) == ("src/read.c", "C", "[PATCH] Fix overflow")
    h = hunks.first()
    assert (h["source_start"], h["source_length"], h["target_start"], h["target_length"]) == (10, 3, 10, 4)
    assert h["section_header"] == "int read_name(char *s)"
    assert h["hunk_length"] == 5
    assert h["removed_lines"] == ["strcpy(buf, s);\n"]
    assert h["added_lines"] == ["strncpy(buf, s, 7);\n", "buf[7] = 0;\n"]
    assert h["code_before"] == "char buf[8];\nstrcpy(buf, s);\nreturn 0;\n"
    assert h["code_after"] == "char buf[8];\nstrncpy(buf, s, 7);\nbuf[7] = 0;\nreturn 0;\n"


def test_file_kinds(spark):
    _, files, hunks = _parse(spark, [("u", MORE, None)])
    got = {r["file_pos"]: (r["source_file"], r["target_file"], r["file"], r["is_binary_file"], r["message"]) for r in files.collect()}
    assert got == {
        0: ("a/db/init.sql", "b/db/init.sql", "db/init.sql", False, "unknown"),
        1: ("a/old name.py", "b/new name.py", "new name.py", False, "unknown"),
        2: ("a/logo.png", "b/logo.png", "logo.png", True, "unknown"),
        3: ("a/run.sh", "b/run.sh", "run.sh", False, "unknown"),
    }
    h = hunks.collect()
    assert len(h) == 1
    assert (h[0]["source_length"], h[0]["target_length"], h[0]["hunk_length"]) == (1, 1, 3)
    assert h[0]["removed_lines"] == ["-- old comment\r\n"] and h[0]["added_lines"] == ["-- new comment\r\n"]


def test_commit_rejects(spark):
    short = DIFF.rsplit(" return 0;\n", 1)[0]
    rows = [
        ("missing", None, None),
        ("empty", "", None),
        ("html", "<!DOCTYPE html>\n<html></html>\n", None),
        ("short", MORE + short, None),
        ("good", DIFF, None),
    ]
    parsed, files, _ = _parse(spark, rows)
    reasons = {r["url"]: r["reason"] for r in patch_ops.patch_rejects(parsed).collect()}
    assert reasons == {"missing": "missing", "empty": "missing", "html": "not_a_diff", "short": "malformed"}
    assert {r["url"] for r in files.collect()} == {"good"}


def test_blank_body_line_is_context(spark):
    diff = DIFF.replace(" return 0;\n", "\n").replace("@@ -10,3 +10,4 @@", "@@ -10,3 +10,4 @@")
    parsed, _, hunks = _parse(spark, [("u", diff, None)])
    assert parsed.first()["reason"] is None
    assert hunks.first()["code_before"].endswith("strcpy(buf, s);\n\n")


def test_a_record_is_one_complete_object(spark):
    """Made-up documents, some of them broken."""
    meta = '"cveMetadata": {"cveId": "CVE-1", "state": "A"}'
    whole = '{%s, "containers": {"cna": {"references": [{"url": "http://x/commit/1"}]}}}' % meta
    cases = {
        whole: None,
        f"\n{whole} ": None,
        f"{whole} {whole}": "malformed",
        f"{whole}, {whole}": "malformed",
        whole + "}": "malformed",
        whole[:-1]: "malformed",
        f"[{whole}]": "malformed",
        "": "malformed",
        '"text"': "malformed",
        "{}": "no_id",
        '{"cveMetadata": {"cveId": 5}}': "no_id",
        '{"cveMetadata": "CVE-1"}': "no_id",
        '{%s, "containers": []}' % meta: None,
        '{%s, "containers": {"cna": "text"}}' % meta: None,
        '{"cveMetadata": {"cveId": "CVE-1", "state": "A", "state": "A"}}': None,
    }
    files = spark.createDataFrame([(f"{i}.json", raw) for i, raw in enumerate(cases)], "path string, raw string")
    parsed = record_ops.parse_records(files)
    got = {r.raw: (r.reject, r.cveId) for r in parsed.select("raw", "reject", "cveId").collect()}
    assert got == {raw: (reason, None if reason else "CVE-1") for raw, reason in cases.items()}
    assert {r.state for r in record_ops.record_columns(parsed.filter("reject is null")).collect()} == {"A"}
