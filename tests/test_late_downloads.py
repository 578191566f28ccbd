"""Downloads that arrive after the build, without any change to the records."""

import os

import pytest
from pyspark.sql import functions as F

from patchlake.functions.json_text import iso_utc_timestamp
from patchlake.operators import patches, records
from patchlake.plans import jobs, tablestore
from patchlake.plans.workspace import run_dir

TABLES = ("patch_collection", "hunk_collection", "patch_rejects")


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(spark, root):
    return {t: sorted(map(str, tablestore.read_table(spark, root, t).collect())) for t in TABLES}


def test_refresh_takes_in_new_and_retried_downloads(spark, small):
    read = lambda name: spark.read.parquet(f"{small}/{name}.parquet")
    files, landed, languages = read("cve_files"), read("commit_diffs"), read("language_map")
    part = F.pmod(F.xxhash64("url"), F.lit(3))
    # A third has not arrived, and a third failed at first.
    first = landed.where(part > 0).withColumn("diff", F.when(part == 1, F.col("diff")))
    late, fresh = run_dir(spark, "late"), run_dir(spark, "fresh")
    jobs.build_tables(spark, files, first, languages, late)
    jobs.build_tables(spark, files, landed, languages, fresh)
    assert _rows(spark, late) != _rows(spark, fresh)
    no_changes = read("cve_changes").where("false")
    jobs.refresh_tables(spark, late, no_changes, landed, languages)
    assert _rows(spark, late) == _rows(spark, fresh)


def test_dates_and_records_do_not_depend_on_the_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark.createDataFrame([("2021-05-03",)], "t string").select(F.unix_timestamp(iso_utc_timestamp(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == 1620000000
    texts = ["{'cveMetadata': {'cveId': 'CVE-1'}}", '{"cveMetadata": {"cveId": "CVE-1"}, "x": NaN}', '{"cveMetadata": {"cveId": "CVE-1"}}']  # made up
    files = spark.createDataFrame([(f"{i}.json", t) for i, t in enumerate(texts)], "path string, raw string")
    assert {r.path: r.reject for r in records.parse_records(files).select("path", "reject").collect()} == {"0.json": "malformed", "1.json": "malformed", "2.json": None}


def test_only_linked_downloads_are_shuffled(spark):
    links = spark.createDataFrame([("u1",), ("u3",), (None,)], "references string")
    landed = spark.createDataFrame([("u1", "", "p"), ("u1", "d", "p"), ("u2", "d", "p"), (None, "d", "p")], "url string, diff string, patch string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = patches.linked_landed(links, landed)
        assert [tuple(r) for r in found.collect()] == [("u1", "d", "p")]
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
