"""The Spark jobs against the plain-Python model on whole small tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from patchlake.plans import queries as q
from tests import model


def _rows(path, cols):
    t = pq.read_table(path, columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


def _freeze(v):
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    return v


def _spark_rows(df):
    return sorted((tuple(_freeze(x) for x in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    files = _rows(f"{d}/cve_files.parquet", ["path", "raw"])
    diffs = _rows(f"{d}/commit_diffs.parquet", ["url", "diff", "patch"])
    lang = dict(_rows(f"{d}/language_map.parquet", ["ext", "language"]))
    cve = model.flatten(files)
    links = model.commit_links(cve)
    return d, files, diffs, lang, cve, links


def test_record_rejects(spark, data):
    d, files, *_ = data
    assert _spark_rows(q.record_rejects(spark, d)) == sorted(model.record_rejects(files), key=repr)


def test_flatten_records(spark, data):
    d, _, _, _, cve, _ = data
    got = {r["cveId"]: r.asDict() for r in q.flatten_records(spark, d).collect()}
    assert set(got) == set(cve)
    for cid, want in cve.items():
        assert got[cid] == want, cid


def test_commit_links(spark, data):
    d, _, _, _, _, links = data
    assert _spark_rows(q.commit_links(spark, d)) == sorted(links, key=repr)


def test_commit_links_strict(spark, data):
    d, _, _, _, cve, _ = data
    assert _spark_rows(q.commit_links_strict(spark, d)) == sorted(model.commit_links(cve, strict=True), key=repr)


def test_patch_tables(spark, data):
    d, _, diffs, lang, _, links = data
    files, hunks, rejects = model.patch_tables(links, diffs, lang)
    assert _spark_rows(q.patch_rejects(spark, d)) == sorted(rejects, key=repr)
    assert _spark_rows(q.patch_files(spark, d)) == sorted(files, key=repr)
    assert _spark_rows(q.patch_hunks(spark, d)) == sorted(hunks, key=repr)


def test_commit_messages(spark, data):
    d, _, diffs, *_ = data
    want = sorted({(u, model.subject(p)) for u, _, p in diffs}, key=repr)
    assert _spark_rows(q.commit_messages(spark, d)) == want


def _json_or_text(v):
    import json

    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except (TypeError, ValueError):
        return v


def test_record_extras(spark, data):
    import json

    d, files, *_ = data
    got = sorted((r[0], r[1], _json_or_text(r[2])) for r in q.record_extras(spark, d).collect())
    want = sorted((c, k, json.dumps(v, sort_keys=True)) for c, k, v in model.record_extras(files))
    assert got == want


def test_record_metrics(spark, data):
    d, files, *_ = data
    got = sorted(((r[0], r[1], r[2], _json_or_text(r[3])) for r in q.record_metrics(spark, d).collect()), key=repr)
    want = sorted(((c, p, n, _json_or_text(v)) for c, p, n, v in model.record_metrics(files)), key=repr)
    assert got == want


def test_records_per_assigner(spark, data):
    d, files, *_ = data
    got = {r[0]: (r[1], r[2], r[3]) for r in q.records_per_assigner(spark, d).collect()}
    assert got == model.records_per_assigner(files)
