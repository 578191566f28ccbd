"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet`` (see
``sources.tables``). These functions are the entry points a scheduler calls;
the logic lives in ``operators`` and ``plans.reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.operators import links as link_ops
from patchlake.operators import patches as patch_ops
from patchlake.operators import records as record_ops
from patchlake.plans import reports
from patchlake.plans.dataset import FixData
from patchlake.sources import mirror, tables

# Record-level -----------------------------------------------------------------


def record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record files that cannot be read: invalid JSON or no string cveId."""
    return record_ops.record_rejects(FixData(spark, data_dir).parsed)


def commit_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records citing a commit URL anywhere in the document, with those URLs."""
    return record_ops.commit_bearing(FixData(spark, data_dir).parsed).select("path", "cveId", "commit_urls")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cve table."""
    return FixData(spark, data_dir).cve


def record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_ops.record_metrics(FixData(spark, data_dir).cve_with_metrics)


def wide_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_ops.wide_metrics(FixData(spark, data_dir).cve_with_metrics)


def record_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_ops.record_extras(FixData(spark, data_dir).parsed)


def export_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cve table with its chosen metric columns, without all-null columns."""
    from patchlake.plans.export import drop_empty_columns

    d = FixData(spark, data_dir)
    cve = d.cve_with_metrics
    wide = record_ops.wide_metrics(cve)
    return drop_empty_columns(cve.drop("metrics_text").join(wide, "cveId", "left"))


def corpus_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).corpus


def records_per_assigner(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.records_per_assigner(record_ops.assigner_name(FixData(spark, data_dir).parsed))


def linkless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.linkless_records(FixData(spark, data_dir).cve)


# Snapshots --------------------------------------------------------------------


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).latest_snapshot


def snapshot_at_revision(spark: SparkSession, data_dir: str, revision: int = 1000) -> DataFrame:
    return FixData(spark, data_dir).snapshot_at(revision)


def changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return mirror.changed_records(d.record_files, d.changes)


def stale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cve rows a full refresh removes, with the reason."""
    d = FixData(spark, data_dir)
    old = record_ops.flatten_records(d.parsed, keep=("path",))
    new_ids = d.latest.cve.select("cveId")
    gone = old.select("cveId", "path").join(new_ids, "cveId", "left_anti")
    latest = record_ops.parse_records(d.latest_snapshot.select("path", "raw")).select(
        "path", F.col("reject").alias("latest_reject"), F.lit(True).alias("present")
    )
    j = gone.join(latest, "path", "left")
    reason = (
        F.when(F.col("present").isNull(), "deleted")
        .when(F.col("latest_reject").isNotNull(), "invalid")
        .otherwise("no_commit_url")
    )
    return j.select("cveId", "path", reason.alias("reason"))


# Links ------------------------------------------------------------------------


def explode_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).references


def classify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).classified


def commit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).links


def commit_links_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_ops.commit_links(FixData(spark, data_dir).classified, strict=True)


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return link_ops.link_changes(d.links, d.latest.links)


def shared_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shared_commits(FixData(spark, data_dir).links)


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.link_hosts(FixData(spark, data_dir).classified)


def yearly_fix_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_fix_links(FixData(spark, data_dir).links)


# Landed commits -----------------------------------------------------------------


def attach_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return patch_ops.attach_patches(d.links, d.landed)


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return patch_ops.fetch_backlog(d.links, d.landed)


def commit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return patch_ops.commit_messages(tables.landed_diffs(spark, data_dir))


def unreferenced_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    linked = d.latest.links.select(F.col("references").alias("url"))
    return patch_ops.landed_once(d.landed.select("url", "fetched_at")).join(linked, "url", "left_anti")


def patch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).patch_rejects


def patch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).patch_files


def patch_hunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return FixData(spark, data_dir).patch_hunks


LANGUAGE_OVERRIDES = {"cc": "C++", "rs": "Rust", "S": "Assembly"}


def language_override(spark: SparkSession, data_dir: str, overrides: dict[str, str] | None = None) -> DataFrame:
    d = FixData(spark, data_dir)
    files = patch_ops.file_rows(d.commits, d.language_map, overrides or LANGUAGE_OVERRIDES)
    return files.select("file_id", "file", "programming_language")


# Reports ----------------------------------------------------------------------


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.dataset_summary(d.cve, d.links, d.patch_files, d.patch_hunks)


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.approx_dataset_summary(d.cve, d.links)


def top_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_weaknesses(FixData(spark, data_dir).cve)


def top_cwe_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cwe_ids(FixData(spark, data_dir).cve)


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_languages(FixData(spark, data_dir).patch_files)


def language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.language_share(FixData(spark, data_dir).patch_hunks)


def top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_projects(FixData(spark, data_dir).links)


def approx_top_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top projects for very large link tables.

    Counting per repository is a partial (map-side) aggregation whose shuffle is
    bounded by partitions x distinct repositories, so the exact counts are
    already the cheap plan; they satisfy the approximate bounds trivially.
    """
    return reports.top_projects(FixData(spark, data_dir).links)


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.coverage(d.corpus, d.cve)


def yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.yearly_coverage(d.corpus, d.cve)


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend(yearly_coverage(spark, data_dir))


def yearly_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend_by_year(yearly_coverage(spark, data_dir))


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.severity_distribution(wide_metrics(spark, data_dir))


def changed_lines_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.changed_lines_by_language(FixData(spark, data_dir).patch_hunks)


def largest_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.largest_commits(d.patch_files, d.patch_hunks)


def record_fix_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.record_fix_sizes(d.links, d.patch_files, d.patch_hunks)


def project_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.project_fetch_status(d.links, d.landed, d.patch_rejects, d.patch_files, d.patch_hunks)


def weakness_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.weakness_languages(d.cve, d.links, d.patch_files)


def project_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FixData(spark, data_dir)
    return reports.project_languages(d.links, d.patch_files)


def fix_pairs(spark: SparkSession, data_dir: str, languages=("C",)) -> DataFrame:
    return reports.fix_pairs(FixData(spark, data_dir).patch_hunks, languages)


def hunk_length_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hunk_length_inliers(FixData(spark, data_dir).patch_hunks)


def approx_hunk_length_inliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hunk_length_inliers(FixData(spark, data_dir).patch_hunks, approx=True)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.length_histogram(hunk_length_inliers(spark, data_dir))


def word_length_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.word_length_ratio(FixData(spark, data_dir).patch_hunks)


def word_length_ratio_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.word_length_ratio_corpus(FixData(spark, data_dir).patch_hunks)


def word_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.word_count_summary(FixData(spark, data_dir).patch_hunks)


def approx_word_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.word_count_summary(FixData(spark, data_dir).patch_hunks, approx=True)


# Jobs that write tables ---------------------------------------------------------


def _build(spark: SparkSession, data_dir: str, root: str, with_patches: bool = True) -> DataFrame:
    from patchlake.plans import jobs

    d = FixData(spark, data_dir)
    return jobs.build_tables(spark, d.record_files, d.landed, d.language_map, root, with_patches)


def build_fix_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds the cve, repository, patch, hunk and reject tables from scratch."""
    from patchlake.plans.workspace import run_dir

    return _build(spark, data_dir, root or run_dir(spark, "build"))


def refresh_fix_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds over the base mirror, then applies the whole change feed as one refresh."""
    from patchlake.plans import jobs
    from patchlake.plans.workspace import run_dir

    root = root or run_dir(spark, "refresh")
    d = FixData(spark, data_dir)
    if tablestore_version(spark, root) is None:
        _build(spark, data_dir, root)
    return jobs.refresh_tables(spark, root, d.changes, d.landed, d.language_map)


def tablestore_version(spark: SparkSession, root: str):
    from patchlake.plans import tablestore

    return tablestore.current_version(spark, root)


def _stream_setup(spark: SparkSession, data_dir: str, name: str, with_patches: bool):
    from patchlake.plans.workspace import run_dir

    base = run_dir(spark, name)
    root, checkpoint = f"{base}/tables", f"{base}/checkpoint"
    _build(spark, data_dir, root, with_patches)
    return root, checkpoint


def stream_refresh_fix_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh driven by the change feed read as a stream, until caught up."""
    from patchlake.streaming import feeds

    d = FixData(spark, data_dir)
    root, checkpoint = _stream_setup(spark, data_dir, "stream-refresh", True)
    return feeds.stream_refresh(
        spark, tables.stream_path(data_dir, "cve_changes"), root, checkpoint, d.landed, d.language_map
    )


def stream_commit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repository table kept current from the change feed read as a stream."""
    from patchlake.plans import tablestore
    from patchlake.streaming import feeds

    root, checkpoint = _stream_setup(spark, data_dir, "stream-links", False)
    feeds.stream_refresh(
        spark, tables.stream_path(data_dir, "cve_changes"), root, checkpoint, None, None, with_patches=False
    )
    return tablestore.read_table(spark, root, "repository")


def stream_yearly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly coverage report kept current from the change feed read as a stream."""
    from patchlake.plans import tablestore
    from patchlake.streaming import feeds

    root, checkpoint = _stream_setup(spark, data_dir, "stream-coverage", False)
    feeds.stream_refresh(
        spark, tables.stream_path(data_dir, "cve_changes"), root, checkpoint, None, None, with_patches=False
    )
    paths = tablestore.read_table(spark, root, "mirror_paths").filter("present").select("path")
    cve = tablestore.read_table(spark, root, "cve", cols=["cveId"])
    return reports.yearly_coverage(mirror.corpus_ids(paths), cve)


def stream_patch_hunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """File and hunk tables kept current while downloads land, read as a stream."""
    from patchlake.plans.workspace import run_dir
    from patchlake.streaming import feeds

    d = FixData(spark, data_dir)
    base = run_dir(spark, "stream-patches")
    return feeds.stream_patches(
        spark,
        tables.stream_path(data_dir, "commit_diffs"),
        d.links,
        d.language_map,
        f"{base}/tables",
        f"{base}/checkpoint",
    )


def upsert_cve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the changed record versions into the stored cve table by cveId.

    The stored table is published first; the merge is written as a new version
    beside it and read back, so the version being read is never overwritten.
    """
    from patchlake.plans import tablestore
    from patchlake.plans.workspace import run_dir

    root = run_dir(spark, "upsert")
    d = FixData(spark, data_dir)
    tablestore.publish(spark, root, {"cve": d.cve})
    stored = tablestore.read_table(spark, root, "cve")
    changed = mirror.changed_records(d.record_files, d.changes).filter(F.col("change") != "deleted")
    batch = record_ops.flatten_records(record_ops.parse_records(changed.select("path", "raw")))
    tablestore.publish(spark, root, {"cve": tablestore.upsert_rows(stored, batch, "cveId")})
    return tablestore.read_table(spark, root, "cve")


def notebook_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole analysis: build the tables, then compute and save every report.

    Reports read the stored tables (pruned Parquet scans), not the raw inputs.
    Returns ``(report, rows)`` for every saved report.
    """
    from patchlake.plans import tablestore
    from patchlake.plans.workspace import run_dir

    base = run_dir(spark, "notebook")
    root = f"{base}/tables"
    _build(spark, data_dir, root)

    def t(name):
        return tablestore.read_table(spark, root, name)

    cve, links, files, hunks = t("cve"), t("repository"), t("patch_collection"), t("hunk_collection")
    corpus = mirror.corpus_ids(tables.record_files(spark, data_dir))
    yearly = reports.yearly_coverage(corpus, cve)
    inliers = reports.hunk_length_inliers(hunks)
    out = {
        "dataset_summary": reports.dataset_summary(cve, links, files, hunks),
        "top_weaknesses": reports.top_weaknesses(cve),
        "top_cwe_ids": reports.top_cwe_ids(cve),
        "top_languages": reports.top_languages(files),
        "language_share": reports.language_share(hunks),
        "top_projects": reports.top_projects(links),
        "word_length_ratio": reports.word_length_ratio(hunks),
        "word_length_ratio_corpus": reports.word_length_ratio_corpus(hunks),
        "word_count_summary": reports.word_count_summary(hunks),
        "coverage": reports.coverage(corpus, cve),
        "yearly_coverage": yearly,
        "yearly_trend": reports.yearly_trend(yearly),
        "yearly_trend_by_year": reports.yearly_trend_by_year(yearly),
        "fix_pairs": reports.fix_pairs(hunks),
        "hunk_length_inliers": inliers,
        "length_histogram": reports.length_histogram(inliers),
    }
    for name, df in out.items():
        df.write.parquet(f"{base}/reports/{name}")
    return spark.createDataFrame(
        [(name, spark.read.parquet(f"{base}/reports/{name}").count()) for name in out], "report string, rows bigint"
    )


# History of the mirror ---------------------------------------------------------


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record version, parsed once and stored, since its readers need it several times."""
    from patchlake.operators import history
    from patchlake.plans.jobs import Staging
    from patchlake.plans.workspace import run_dir

    d = FixData(spark, data_dir)
    return Staging(spark, run_dir(spark, "history"))(history.record_versions(d.record_files, d.changes), "versions")


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of each cve row, with the revisions that began and ended it."""
    from patchlake.operators import history

    return history.record_history(_versions(spark, data_dir))


def replay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cve and repository tables after each mirror revision."""
    from patchlake.operators import history

    versions = _versions(spark, data_dir)
    return history.sizes_by_revision(versions, history.published_spans(versions), FixData(spark, data_dir).changes)


def replay_revisions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cve, repository, patch and hunk tables after each mirror revision."""
    from patchlake.operators import history

    versions, d = _versions(spark, data_dir), FixData(spark, data_dir)
    return history.sizes_by_revision(versions, history.published_spans(versions), d.changes, d.landed)


# Upkeep of stored tables -------------------------------------------------------


def compact_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Applies the change feed month by month, then rewrites every table as one part."""
    from patchlake.plans import jobs, tablestore
    from patchlake.plans.workspace import run_dir

    root = root or run_dir(spark, "compact")
    d = FixData(spark, data_dir)
    _build(spark, data_dir, root)
    month = F.date_trunc("month", "landed_at")
    for delivery in d.changes.select(month.alias("month")).distinct().orderBy("month").collect():  # one row a month
        jobs.refresh_tables(spark, root, d.changes.filter(month.eqNullSafe(F.lit(delivery["month"]))), d.landed, d.language_map)
    return tablestore.compact(spark, root).filter(F.col("table").isin(*jobs.OUTPUT_TABLES))


def refresh_with_metrics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Builds and refreshes the tables, then reads the chosen metrics of every record from them alone."""
    from patchlake.plans import tablestore
    from patchlake.plans.workspace import run_dir

    root = root or run_dir(spark, "metrics")
    refresh_fix_tables(spark, data_dir, root)
    return record_ops.widen_stored_metrics(tablestore.read_table(spark, root, "cve"), tablestore.read_table(spark, root, "metrics"))


def fix_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long before each record's publication its first fixing commit was made."""
    d = FixData(spark, data_dir)
    return patch_ops.fix_lead_times(d.cve, d.links, d.landed)
