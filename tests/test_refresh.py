"""The incremental refresh and its streaming form end equal to a fresh build."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from patchlake.plans import jobs, tablestore
from patchlake.plans.dataset import FixData
from patchlake.plans.workspace import shared_dir
from patchlake.sources import tables
from patchlake.streaming import feeds

TABLES = ["cve", "repository", "patch_collection", "hunk_collection", "record_rejects", "patch_rejects"]


def _root(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _as_comparable(df):
    return df.select(*[F.to_json(F.struct(c)).alias(c) if "array" in t else F.col(c) for c, t in df.dtypes])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(spark, request):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    data = FixData(spark, d)
    fresh = _root(spark, "fresh")
    jobs.build_tables(spark, data.latest_snapshot.select("path", "raw"), data.landed, data.language_map, fresh)
    return d, data, fresh


def test_refresh_equals_build_of_latest(spark, built):
    d, data, fresh = built
    root = _root(spark, "refresh")
    jobs.build_tables(spark, data.record_files, data.landed, data.language_map, root)
    jobs.refresh_tables(spark, root, data.changes, data.landed, data.language_map)
    for t in TABLES:
        _same(_as_comparable(tablestore.read_table(spark, root, t)), _as_comparable(tablestore.read_table(spark, fresh, t)))
    # Applying the same feed again publishes nothing new.
    v = tablestore.current_version(spark, root)
    jobs.refresh_tables(spark, root, data.changes, data.landed, data.language_map)
    assert tablestore.current_version(spark, root) == v


def test_stream_equals_build_of_latest(spark, built):
    d, data, fresh = built
    base = _root(spark, "stream")
    root, ckpt = f"{base}/tables", f"{base}/ckpt"
    jobs.build_tables(spark, data.record_files, data.landed, data.language_map, root)
    feeds.stream_refresh(spark, tables.stream_path(d, "cve_changes"), root, ckpt, data.landed, data.language_map)
    v = tablestore.current_version(spark, root)
    # A restart from the checkpoint finds nothing new to apply.
    feeds.stream_refresh(spark, tables.stream_path(d, "cve_changes"), root, ckpt, data.landed, data.language_map)
    assert tablestore.current_version(spark, root) == v
    for t in TABLES:
        _same(_as_comparable(tablestore.read_table(spark, root, t)), _as_comparable(tablestore.read_table(spark, fresh, t)))


def test_stream_patches_equals_batch(spark, built):
    d, data, _ = built
    base = _root(spark, "patches")
    hunks = feeds.stream_patches(
        spark, tables.stream_path(d, "commit_diffs"), data.links, data.language_map, f"{base}/t", f"{base}/c"
    )
    _same(_as_comparable(hunks), _as_comparable(data.patch_hunks))
    root = f"{base}/t"
    _same(tablestore.read_table(spark, root, "patch_rejects"), data.patch_rejects)
    _same(tablestore.read_table(spark, root, "patch_collection"), data.patch_files)


def test_stream_over_many_batches(spark, built):
    """The feed landing as several files, in landing order, one file per micro-batch."""
    d, data, fresh = built
    base = _root(spark, "batches")
    landing = f"{base}/landing"
    # Split the feed into files by landing day, so late and repeated rows fall in other batches.
    feed = data.changes.withColumn("day", F.to_date("landed_at"))
    days = [r["day"] for r in feed.select("day").distinct().orderBy("day").collect()]
    step = max(1, len(days) // 6)
    for i in range(0, len(days), step):
        chunk = feed.filter(F.col("day").isin(days[i : i + step])).drop("day")
        chunk.coalesce(1).write.parquet(f"{landing}/part-{i:05d}")
    root, ckpt = f"{base}/tables", f"{base}/ckpt"
    jobs.build_tables(spark, data.record_files, data.landed, data.language_map, root)
    feeds.stream_refresh(
        spark, f"{landing}/*", root, ckpt, data.landed, data.language_map, max_files_per_trigger=1
    )
    assert tablestore.current_version(spark, root) > 1
    for t in TABLES:
        _same(_as_comparable(tablestore.read_table(spark, root, t)), _as_comparable(tablestore.read_table(spark, fresh, t)))
