"""Reports against direct Python/numpy computations over the model tables."""

from __future__ import annotations

import collections
import math
import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from patchlake.plans import queries as q
from tests import model

WORD = re.compile(r"[^ \t\n\r\f\x0b]+")


def _rows(path, cols):
    return [tuple(r[c] for c in cols) for r in pq.read_table(path, columns=cols).to_pylist()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def m(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    files = _rows(f"{d}/cve_files.parquet", ["path", "raw"])
    diffs = _rows(f"{d}/commit_diffs.parquet", ["url", "diff", "patch"])
    lang = dict(_rows(f"{d}/language_map.parquet", ["ext", "language"]))
    cve = model.flatten(files)
    links = model.commit_links(cve)
    pfiles, hunks, rejects = model.patch_tables(links, diffs, lang)
    return dict(d=d, files=files, cve=cve, links=links, pfiles=pfiles, hunks=hunks, rejects=rejects)


def _top(counter, k=10, null_first=True):
    def key(item):
        name, n = item
        return (-n, (0, "") if name is None else (1, name))

    return sorted(counter.items(), key=key)[:k]


def test_top_projects(spark, m):
    c = collections.Counter(r[4] for r in m["links"])
    top = _top(c)
    total = sum(n for _, n in top)
    want = [(r, r.rsplit("/", 1)[-1], n, 100.0 * n / total) for r, n in top]
    got = [tuple(r) for r in q.top_projects(spark, m["d"]).collect()]
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(math.isclose(g[3], w[3]) for g, w in zip(got, want))


def test_top_weaknesses(spark, m):
    c = collections.Counter(None if r["problemTypes"] is None else ",".join(r["problemTypes"]) for r in m["cve"].values())
    assert [tuple(r) for r in q.top_weaknesses(spark, m["d"]).collect()] == _top(c)


def test_top_cwe_ids(spark, m):
    c = collections.Counter(x for r in m["cve"].values() for x in set(r["problemTypes"] or []))
    assert [tuple(r) for r in q.top_cwe_ids(spark, m["d"]).collect()] == _top(c)


def test_language_share(spark, m):
    top = _top(collections.Counter(h[3] for h in m["hunks"]))
    got = [tuple(r) for r in q.language_share(spark, m["d"]).collect()]
    assert [g[:2] for g in got] == top
    total = sum(n for _, n in top)
    assert all(math.isclose(g[2], 100.0 * g[1] / total) for g in got)


def _inliers(hunks):
    lengths = np.array([h[10] for h in hunks], dtype=float)
    q1, q3 = np.percentile(lengths, [25, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return [(h[0], h[1], h[10]) for h in hunks if lo <= h[10] <= hi]


def test_hunk_length_inliers(spark, m):
    got = sorted(tuple(r) for r in q.hunk_length_inliers(spark, m["d"]).collect())
    assert got == sorted(_inliers(m["hunks"]))


def test_length_histogram(spark, m):
    v = [x[2] for x in _inliers(m["hunks"])]
    lo, hi = min(v), max(v)
    counts = collections.Counter(0 if hi == lo else min(99, (x - lo) * 100 // (hi - lo)) for x in v)
    nb = 1 if hi == lo else 100
    got = {r["bin"]: r["hunks"] for r in q.length_histogram(spark, m["d"]).collect()}
    assert got == {b: counts.get(b, 0) for b in range(nb)}


def _words(lines):
    return WORD.findall("\n".join(lines))


def _ratio_bins(pairs):
    c = collections.Counter()
    for r, a in pairs:
        if a <= 2 * r:
            c[min(49, 25 * a // r)] += 1
    return {b: c.get(b, 0) for b in range(50)}


def test_word_length_ratio(spark, m):
    pairs = []
    for h in m["hunks"]:
        rw, aw = _words(h[12]), _words(h[11])
        pairs += [(len(x), len(y)) for x, y in zip(rw, aw)]
    got = {r["bin"]: r["pairs"] for r in q.word_length_ratio(spark, m["d"]).collect()}
    assert got == _ratio_bins(pairs)


def test_word_length_ratio_corpus(spark, m):
    ordered = sorted(m["hunks"], key=lambda h: (h[0], h[1]))
    rw = [len(w) for h in ordered for w in _words(h[12])]
    aw = [len(w) for h in ordered for w in _words(h[11])]
    got = {r["bin"]: r["pairs"] for r in q.word_length_ratio_corpus(spark, m["d"]).collect()}
    assert got == _ratio_bins(zip(rw, aw))


def test_word_count_summary(spark, m):
    got = {r["side"]: r for r in q.word_count_summary(spark, m["d"]).collect()}
    for side, idx in (("removed_lines", 12), ("added_lines", 11)):
        counts = np.array([len(_words(h[idx])) for h in m["hunks"]], dtype=float)
        t = np.percentile(counts, 95)
        kept = counts[counts <= t]
        r = got[side]
        assert r["count"] == len(kept)
        assert math.isclose(r["mean"], kept.mean())
        assert math.isclose(r["std"], kept.std(ddof=1))
        assert r["min"] == kept.min() and r["max"] == kept.max()
        for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
            assert math.isclose(r[name], np.percentile(kept, p))


def test_coverage_and_yearly(spark, m):
    corpus = [p for p, _ in m["files"] if p.endswith(".json") and "cve" in p.rsplit("/", 1)[-1][:-5].lower()]
    got = q.coverage(spark, m["d"]).first()
    assert got["total"] == len(corpus) and got["stored"] == len(m["cve"])

    def year(i):
        parts = i.split("-")
        return parts[1] if len(parts) >= 2 else None

    t = collections.Counter(year(p.rsplit("/", 1)[-1][:-5]) for p in corpus)
    s = collections.Counter(year(c) for c in m["cve"])
    t.pop(None, None)
    s.pop(None, None)
    want = sorted((y, t.get(y, 0), s.get(y, 0)) for y in set(t) | set(s))
    assert sorted(tuple(r) for r in q.yearly_coverage(spark, m["d"]).collect()) == want


def test_largest_commits(spark, m):
    per = {}
    fid_url = {f[2]: f[0] for f in m["pfiles"]}
    for f in m["pfiles"]:
        per.setdefault(f[0], [0, 0, 0, 0])[0] += 1
    for h in m["hunks"]:
        p = per[fid_url[h[0]]]
        p[1] += 1
        p[2] += len(h[11])
        p[3] += len(h[12])
    want = sorted(per.items(), key=lambda kv: (-(kv[1][2] + kv[1][3]), kv[0]))[:10]
    got = [(r[0], list(r[1:])) for r in q.largest_commits(spark, m["d"]).collect()]
    assert got == [(u, v) for u, v in want]


def _classified(cve):
    rows = []
    for cid, rec in cve.items():
        for pos, url in enumerate(rec["references"] or []):
            rows.append((cid, pos, url) + model.split_url(url))
    return rows


def test_link_hosts(spark, m):
    refs = collections.Counter(r[3] for r in _classified(m["cve"]))
    want = {}
    for vcs, n in refs.items():
        ls = [r for r in m["links"] if r[3] == vcs]
        want[vcs] = (n, len(ls), len({(r[4], r[5]) for r in ls}), len({r[0] for r in ls}))
    got = {r[0]: tuple(r[1:]) for r in q.link_hosts(spark, m["d"]).collect()}
    assert got == want


def _landed(d):
    return {u: (diff, patch) for u, diff, patch in _rows(f"{d}/commit_diffs.parquet", ["url", "diff", "patch"])}


def test_fetch_backlog_and_attach(spark, m):
    landed = _landed(m["d"])
    by_url = collections.defaultdict(list)
    for r in m["links"]:
        by_url[r[2]].append(r)
    want = sorted((u, rs[0][3], rs[0][4], len({r[0] for r in rs})) for u, rs in by_url.items() if u not in landed)
    assert sorted(tuple(r) for r in q.fetch_backlog(spark, m["d"]).collect()) == want
    att = {r[0]: tuple(r[1:]) for r in q.attach_patches(spark, m["d"]).collect()}
    assert att == {
        u: (u in landed, *(landed[u] if u in landed else (None, None)), len(rs)) for u, rs in by_url.items()
    }


def test_project_fetch_status(spark, m):
    landed = _landed(m["d"])
    rejected = {u for u, _ in m["rejects"]}
    files_per_url = collections.Counter(f[0] for f in m["pfiles"])
    fid_url = {f[2]: f[0] for f in m["pfiles"]}
    hunks_per_url = collections.Counter(fid_url[h[0]] for h in m["hunks"])
    repo_urls = collections.defaultdict(set)
    for r in m["links"]:
        repo_urls[r[4]].add(r[2])
    want = {}
    for repo, urls in repo_urls.items():
        want[repo] = (
            len(urls),
            sum(u in landed for u in urls),
            sum(u in landed and u not in rejected for u in urls),
            sum(files_per_url[u] for u in urls),
            sum(hunks_per_url[u] for u in urls),
        )
    got = {r[0]: tuple(r[1:]) for r in q.project_fetch_status(spark, m["d"]).collect()}
    assert got == want


def test_record_fix_sizes(spark, m):
    files_per_url = collections.Counter(f[0] for f in m["pfiles"])
    fid_url = {f[2]: f[0] for f in m["pfiles"]}
    per_url = collections.defaultdict(lambda: [0, 0, 0])
    for h in m["hunks"]:
        s = per_url[fid_url[h[0]]]
        s[0] += 1
        s[1] += len(h[11])
        s[2] += len(h[12])
    by_cve = collections.defaultdict(list)
    for r in m["links"]:
        by_cve[r[0]].append(r[2])
    want = {}
    for cid, urls in by_cve.items():
        parsed = {u for u in urls if files_per_url[u] > 0}
        want[cid] = (
            len(urls),
            len(parsed),
            sum(files_per_url[u] for u in parsed),
            sum(per_url[u][0] for u in parsed),
            sum(per_url[u][1] for u in parsed),
            sum(per_url[u][2] for u in parsed),
        )
    got = {r[0]: tuple(r[1:]) for r in q.record_fix_sizes(spark, m["d"]).collect()}
    assert got == want


def test_wide_metrics_first_occurrence(spark, m):
    first = collections.defaultdict(dict)
    for cid, pos, name, value in sorted(model.record_metrics(m["files"]), key=lambda r: (r[0], r[1])):
        first[cid].setdefault(name, value)
    got = {r["cveId"]: r for r in q.wide_metrics(spark, m["d"]).collect()}
    assert set(got) == set(m["cve"])
    for cid, r in got.items():
        f = first.get(cid, {})
        assert r["format"] == f.get("format")
        assert r["cvssV3_1_baseSeverity"] == f.get("cvssV3_1_baseSeverity")
        score = f.get("cvssV3_1_baseScore")
        try:
            want = float(score) if score is not None else None
        except ValueError:
            want = None
        assert r["cvssV3_1_baseScore"] == want


def _distinct_counts(rows):
    """From (key, a, b) rows: the numbers of distinct a and b for each key."""
    found = collections.defaultdict(lambda: (set(), set()))
    for key, a, b in rows:
        found[key][0].add(a)
        found[key][1].add(b)
    return {key: (len(a), len(b)) for key, (a, b) in found.items()}


def test_dataset_summary(spark, m):
    lists = {None if r["problemTypes"] is None else tuple(r["problemTypes"]) for r in m["cve"].values()}
    want = {
        "cve_rows": len(m["cve"]), "repository_rows": len(m["links"]), "patch_rows": len(m["pfiles"]), "hunk_rows": len(m["hunks"]),
        "cve_columns": 11, "repository_columns": 6, "patch_columns": 9, "hunk_columns": 15,
        "projects": len({r[4] for r in m["links"]} - {None}), "cwe_lists": len(lists),
    }
    assert {r["metric"]: r["value"] for r in q.dataset_summary(spark, m["d"]).collect()} == want


def test_top_languages(spark, m):
    assert [tuple(r) for r in q.top_languages(spark, m["d"]).collect()] == _top(collections.Counter(f[7] for f in m["pfiles"]))


def test_language_override(spark, m):
    table = dict(_rows(f"{m['d']}/language_map.parquet", ["ext", "language"]))
    want = sorted((f[2], f[5], str(model.language(f[5], table, {"cc": "C++", "rs": "Rust", "S": "Assembly"}))) for f in m["pfiles"])
    assert sorted((r[0], r[1], str(r[2])) for r in q.language_override(spark, m["d"]).collect()) == want


def test_explode_references(spark, m):
    want = sorted((c, p, str(u)) for c, r in m["cve"].items() for p, u in enumerate(r["references"] or []))
    assert sorted((r[0], r[1], str(r[2])) for r in q.explode_references(spark, m["d"]).collect()) == want


def test_fix_pairs(spark, m):
    want = sorted((h[0], h[1], h[13], h[14]) for h in m["hunks"] if h[3] == "C")
    assert sorted(tuple(r) for r in q.fix_pairs(spark, m["d"]).collect()) == want


def test_changed_lines_by_language(spark, m):
    want = {}
    for language in {h[3] for h in m["hunks"]}:
        of = [h for h in m["hunks"] if h[3] == language]
        want[language] = (len({h[0] for h in of}), len(of), sum(len(h[11]) for h in of), sum(len(h[12]) for h in of))
    assert {r[0]: tuple(r[1:]) for r in q.changed_lines_by_language(spark, m["d"]).collect()} == want


def test_shared_commits(spark, m):
    citing = collections.defaultdict(set)
    for cve, _, _, _, repo, commit in m["links"]:
        citing[repo, commit].add(cve)
    want = {k: (len(v), sorted(v)) for k, v in citing.items() if len(v) > 1}
    assert {(r[0], r[1]): (r[2], r[3]) for r in q.shared_commits(spark, m["d"]).collect()} == want


def test_yearly_fix_links(spark, m):
    rows = [(r[0].split("-")[1], r[0], (r[4], r[5])) for r in m["links"] if "-" in r[0]]
    links = collections.Counter(r[0] for r in rows)
    want = {y: (records, links[y], commits) for y, (records, commits) in _distinct_counts(rows).items()}
    assert {r["year"]: (r["records"], r["links"], r["commits"]) for r in q.yearly_fix_links(spark, m["d"]).collect()} == want


def test_languages_of_weaknesses_and_projects(spark, m):
    files = collections.defaultdict(list)
    for f in m["pfiles"]:
        files[f[0]].append((f[2], f[7]))
    weak, projects = [], []
    for cve, _, url, _, repo, _ in m["links"]:
        for file_id, language in files[url]:
            projects.append(((repo, language), file_id, url))
            weak += [((cwe, language), file_id, cve) for cwe in m["cve"][cve]["problemTypes"] or [None]]
    assert {(r[0], r[1]): (r[2], r[3]) for r in q.weakness_languages(spark, m["d"]).collect()} == _distinct_counts(weak)
    assert {(r[0], r[1]): (r[2], r[3]) for r in q.project_languages(spark, m["d"]).collect()} == _distinct_counts(projects)


def test_yearly_trends(spark, m):
    yearly = sorted(tuple(r) for r in q.yearly_coverage(spark, m["d"]).collect())
    totals = [t for _, t, _ in yearly]
    slope, intercept = np.polyfit(range(len(yearly)), totals, 1)
    for i, r in enumerate(sorted(q.yearly_trend(spark, m["d"]).collect())):
        assert (r["year"], r["position"], r["total"]) == (yearly[i][0], i, totals[i])
        assert math.isclose(r["fitted"], intercept + slope * i, rel_tol=1e-6, abs_tol=1e-6) and math.isclose(r["slope"], slope, rel_tol=1e-6)
    digits = [(int(y), t, s) for y, t, s in yearly if re.fullmatch("[0-9]+", y)]
    years = np.array([y for y, _, _ in digits], dtype=float)
    lines = [np.polyfit(years - years.mean(), [d[i] for d in digits], 1) for i in (1, 2)]
    for r in q.yearly_trend_by_year(spark, m["d"]).collect():
        for (slope, middle), fitted, got in zip(lines, (r["total_fitted"], r["stored_fitted"]), (r["total_slope"], r["stored_slope"])):
            assert math.isclose(got, slope, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(fitted, middle + slope * (int(r["year"]) - years.mean()), rel_tol=1e-6, abs_tol=1e-6)


@pytest.fixture(scope="module")
def latest(m):
    newest = {}
    for path, revision, change, raw in _rows(f"{m['d']}/cve_changes.parquet", ["path", "revision", "change", "raw"]):
        if path not in newest or revision > newest[path][0]:
            newest[path] = (revision, change, raw)
    files = [f for f in m["files"] if f[0] not in newest]
    files += [(path, raw) for path, (_, change, raw) in newest.items() if change != "deleted"]
    cve = model.flatten(files)
    return dict(files=files, cve=cve, links=model.commit_links(cve))


def test_changed_and_stale_records(spark, m, latest):
    old, new = dict(m["files"]), dict(latest["files"])
    want = {}
    for path in set(old) | set(new):
        if path.endswith(".json") and "CVE" in path and (path not in old or path not in new or old[path] != new[path]):
            want[path] = ("added" if path not in old else "deleted" if path not in new else "modified", new.get(path))
    assert {r["path"]: (r["change"], r["raw"]) for r in q.changed_records(spark, m["d"]).collect()} == want
    stale = {r["cveId"]: r["reason"] for r in q.stale_records(spark, m["d"]).collect()}
    assert set(stale) == set(m["cve"]) - set(latest["cve"])


def test_changes_of_links(spark, m, latest):
    old, new = ({(r[0], r[5]): (r[2], r[1]) for r in links} for links in (m["links"], latest["links"]))
    want = {}
    for key in set(old) | set(new):
        if old.get(key) != new.get(key):
            want[key] = ("added" if key not in old else "removed" if key not in new else "moved", new.get(key, old.get(key))[0])
    assert {(r[0], r[1]): (r[2], r[3]) for r in q.link_changes(spark, m["d"]).collect()} == want
    landed = {r[0] for r in _rows(f"{m['d']}/commit_diffs.parquet", ["url"])}
    assert sorted(r["url"] for r in q.unreferenced_patches(spark, m["d"]).collect()) == sorted(landed - {r[2] for r in latest["links"]})
