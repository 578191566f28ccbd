"""Stored tables over time: deliveries, compaction, competing writers and metrics."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from patchlake.functions import diff_text
from patchlake.operators import records as record_ops
from patchlake.plans import jobs, tablestore
from patchlake.plans import queries as q
from patchlake.plans.dataset import FixData
from patchlake.plans.workspace import run_dir


def _same(a, b):
    text = lambda df: df.select(*[F.to_json(F.struct(c)).alias(c) for c in sorted(df.columns)])
    a, b = text(a), text(b)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_compaction_keeps_all_rows_in_one_part(spark, small):
    root, data = run_dir(spark, "test-compact"), FixData(spark, small)
    rows = {r.table: r for r in q.compact_tables(spark, small, root).collect()}
    after = tablestore.current_version(spark, root)
    assert set(rows) == set(jobs.OUTPUT_TABLES) and {r.parts_after for r in rows.values()} == {1}
    for name, want in (("cve", data.latest.cve), ("repository", data.latest.links), ("patch_collection", data.latest.patch_files)):
        for version in (after - 1, after):
            _same(tablestore.read_table(spark, root, name, version), want)
        assert rows[name].rows == want.count()
    jobs.refresh_tables(spark, root, data.changes, data.landed, data.language_map)
    assert tablestore.current_version(spark, root) == after  # nothing new

    # Parts that appends have piled up become one.
    tablestore.publish(spark, root, {"cve": spark.read.parquet(f"{small}/language_map.parquet").limit(0).select(F.lit("x").alias("cveId"))}, carry=("cve",))
    (cve,) = [r for r in tablestore.compact(spark, root).collect() if r.table == "cve"]
    assert (cve.parts_before, cve.parts_after, cve.rows) == (2, 1, rows["cve"].rows)


def test_the_second_of_two_writers_fails(spark, monkeypatch):
    root, first, second = run_dir(spark, "test-writers"), spark.range(3), spark.range(5)
    tablestore.publish(spark, root, {"t": first})
    commit = tablestore._commit

    def other_first(*args):
        monkeypatch.setattr(tablestore, "_commit", commit)
        tablestore.publish(spark, root, {"t": first.limit(1)})
        commit(*args)

    monkeypatch.setattr(tablestore, "_commit", other_first)
    with pytest.raises(tablestore.VersionTaken):
        tablestore.publish(spark, root, {"t": second})
    assert tablestore.current_version(spark, root) == 1 and tablestore.read_table(spark, root, "t").count() == 1


def test_stored_metrics_follow_the_records(spark, small):
    root, latest = run_dir(spark, "test-metrics"), FixData(spark, small).latest
    _same(q.refresh_with_metrics(spark, small, root), record_ops.wide_metrics(latest.cve_with_metrics))
    _same(tablestore.read_table(spark, root, "metrics"), record_ops.record_metrics(latest.cve_with_metrics))


def test_mail_times(spark):
    utc = lambda *x: datetime.datetime(*x, tzinfo=datetime.UTC).timestamp()
    cases = {  # made-up mail headers
        "From x\nDate: Sun, 3 Sep 2023 19:35:13 +0200\nDate: Mon, 4 Sep 2023 00:00:00 +0000\n": utc(2023, 9, 3, 17, 35, 13),
        "Date: Xyz, 03 Sep 2023 19:35:13 -0130 \r\n": utc(2023, 9, 3, 21, 5, 13),
        "Date: Sun, 31 Feb 2023 19:35:13 +0200": None,
        "Date: yesterday\nDate: Sun, 3 Sep 2023 19:35:13 +0200": None,
        " Date: Sun, 3 Sep 2023 19:35:13 +0200": None,
        "x\rDate: Sun, 3 Sep 2023 19:35:13 +0200": None,
        "": None,
        None: None,
    }
    table = spark.createDataFrame([(p,) for p in cases], "patch string")
    got = table.select("patch", F.unix_seconds(diff_text.mail_time(F.col("patch"))).alias("t")).collect()
    assert {r.patch: r.t for r in got} == cases


def test_lead_times_take_the_first_dated_commit(spark, odd):
    data = FixData(spark, odd)
    times = {r.url: r.t for r in data.landed.select("url", diff_text.mail_time(F.col("patch")).alias("t")).collect() if r.t}
    published = {r.cveId: r.datePublished for r in data.cve.collect()}
    first = {}
    for r in data.links.collect():
        if r.references in times and published[r.cveId]:
            first[r.cveId] = min(times[r.references], first.get(r.cveId, times[r.references]))
    got = {r.cveId: (r.first_fix_at, r.lead_days) for r in q.fix_lead_time(spark, odd).collect()}
    assert got == {k: (t, pytest.approx((published[k] - t).total_seconds() / 86400)) for k, t in first.items()}


def _files_by_bucket(spark, root, name):
    found = tablestore.read_table(spark, root, name).inputFiles()
    return {b: {f for f in found if f"{tablestore.BUCKET}={b}/" in f} for b in range(tablestore.BUCKETS)}


def test_a_refresh_writes_only_the_buckets_of_changed_rows(spark, small):
    root, data = run_dir(spark, "test-buckets"), FixData(spark, small)
    jobs.build_tables(spark, data.record_files, data.landed, data.language_map, root)
    names = ("cve", "metrics", "repository", "record_candidates", "record_rejects", "mirror_paths", "patch_collection", "hunk_collection", "patch_rejects")
    before = {n: _files_by_bucket(spark, root, n) for n in names}
    changed = data.links.join(data.patch_files.select(F.col("url").alias("references")), "references").orderBy("cveId").first()
    path = data.record_files.filter(F.col("path").endswith(f"/{changed.cveId}.json")).first().path
    deletion = spark.createDataFrame([(path, 10**9, "deleted", None)], "path string, revision long, change string, raw string")
    jobs.refresh_tables(spark, root, deletion, data.landed, data.language_map)
    for name in names:
        after = _files_by_bucket(spark, root, name)
        rewritten = {b for b in after if after[b] != before[name][b]}
        if name in ("cve", "repository", "record_candidates", "mirror_paths"):
            assert len(rewritten) == 1, name
        assert len(rewritten) < tablestore.BUCKETS / 2, (name, rewritten)
    left = data.over(data.record_files.filter(F.col("path") != path))
    for name, want in (("cve", left.cve), ("repository", left.links), ("patch_collection", left.patch_files), ("hunk_collection", left.patch_hunks), ("patch_rejects", left.patch_rejects)):
        _same(tablestore.read_table(spark, root, name), want)
        assert tablestore.table_counts(spark, root, [name]).first()["rows"] == want.count()
