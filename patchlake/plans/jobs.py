"""The full build and the incremental refresh of the fix tables.

Tables live under a table root as published versions (``plans.tablestore``).
Besides the six output tables the root keeps ``metrics``, the metric rows of
every stored record, and two internal state tables that make the refresh
incremental:

* ``record_candidates``: every valid commit-bearing record *file* with its cve
  columns. The cve table is the greatest path per cveId among them, so when a
  file changes only the cveIds it touched are recomputed, and a cveId whose
  winning file is deleted falls back to the next file that carries it.
* ``mirror_paths``: every path of the mirror with the revision last applied to
  it and whether it is present (deletions are kept as tombstones), so a late or
  replayed feed row never overrides a newer version.

A refresh reads the current version, applies only feed rows newer than the
stored revision of their path, and publishes a new version of every table
together. Tables are kept in buckets, of which it writes only those with changed
rows. Rerunning it with no new rows changes nothing; a crash before
publishing leaves the previous version in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.operators import links as link_ops
from patchlake.operators import patches as patch_ops
from patchlake.operators import records as record_ops
from patchlake.plans import tablestore
from patchlake.sources import mirror

OUTPUT_TABLES = ("cve", "repository", "patch_collection", "hunk_collection", "record_rejects", "patch_rejects")
RECORD_TABLES = ("cve", "repository", "record_rejects")

# Tables are kept in buckets of these columns.
_KEYS = {
    "cve": "cveId",
    "metrics": "cveId",
    "repository": "cveId",
    "record_candidates": "cveId",
    "record_rejects": "path",
    "mirror_paths": "path",
    "patch_collection": "url",
    "hunk_collection": "file_id",
    "patch_rejects": "url",
}

_CANDIDATE_COLUMNS = ["path", *schemas.CVE_COLUMNS, "metrics_text"]


class Staging:
    """Intermediates of one run, written once under ``<root>/_staging/<run>``.

    Several tables are derived from one expensive pass (record parsing, commit
    parsing) without recomputing it, and the lineage is cut at each stage.
    The directory belongs to this run alone; it is removed when the run ends.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/_staging/{tablestore.new_run_id()}"

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.dir}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def remove(self) -> None:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.dir)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(hadoop_path, True)


def _record_state(parsed_files: DataFrame, stage: Staging, tag: str) -> tuple[DataFrame, DataFrame]:
    """(candidates, rejects) of parsed record files, staged once."""
    parsed = record_ops.parse_records(parsed_files)
    rows = parsed.select("path", "reject", "cveId", "commit_urls", "doc")
    candidates_df = record_ops.record_columns(record_ops.commit_bearing(rows)).select(*_CANDIDATE_COLUMNS)
    rejects_df = record_ops.record_rejects(rows)
    both = candidates_df.select(F.lit(None).cast("string").alias("reason"), *_CANDIDATE_COLUMNS).unionByName(
        rejects_df.select("path", "reason"), allowMissingColumns=True
    )
    staged = stage(both, f"{tag}_records")
    candidates = staged.filter(F.col("reason").isNull()).select(*_CANDIDATE_COLUMNS)
    rejects = staged.filter(F.col("reason").isNotNull()).select("path", "reason")
    return candidates, rejects


def _patch_state(links: DataFrame, landed: DataFrame, language_map: DataFrame, stage: Staging, tag: str):
    """(files, hunks, rejects) of the linked landed commits, parsed once."""
    commits = stage(patch_ops.parse_commits(patch_ops.linked_landed(links, landed)), f"{tag}_commits")
    nested = patch_ops.file_rows(commits, language_map)
    files = nested.select(*schemas.FILE_COLUMNS)
    hunks = patch_ops.hunks_of(nested)
    return files, hunks, patch_ops.patch_rejects(commits)


def build_tables(
    spark: SparkSession,
    files: DataFrame,
    landed: DataFrame | None,
    language_map: DataFrame | None,
    root: str,
    with_patches: bool = True,
    others: dict[str, DataFrame] | None = None,
    buckets: int = tablestore.BUCKETS,
) -> DataFrame:
    """Builds every table from scratch and publishes them as a new version.

    ``files`` is the record mirror ``(path, raw)``; ``landed`` the downloaded
    diffs. The tables of ``others`` are published with the rest. Later refreshes
    rewrite single ``buckets`` of the tables (see ``tablestore.publish``). Never
    reads earlier output, so a rerun gives the same tables.
    Returns ``(table, rows)`` of the published tables.
    """
    stage = Staging(spark, root)
    candidates, rejects = _record_state(files, stage, "build")
    winners = stage(record_ops.keep_greatest_path(candidates), "winners")
    cve = winners.select(*schemas.CVE_COLUMNS)
    repository = link_ops.links_of(cve)
    out = {
        **(others or {}),
        "cve": cve,
        "metrics": record_ops.record_metrics(winners),
        "repository": repository,
        "record_rejects": rejects,
        "record_candidates": candidates,
        "mirror_paths": files.select(
            "path", F.lit(None).cast("long").alias("revision"), F.lit(True).alias("present")
        ),
    }
    if with_patches:
        p_files, p_hunks, p_rejects = _patch_state(repository, landed, language_map, stage, "build")
        out.update({"patch_collection": p_files, "hunk_collection": p_hunks, "patch_rejects": p_rejects})
    tablestore.publish(spark, root, out, keys=_KEYS, buckets=buckets)
    stage.remove()
    names = OUTPUT_TABLES if with_patches else RECORD_TABLES
    return tablestore.table_counts(spark, root, names)


def build_from_folder(spark: SparkSession, folder: str, landed: DataFrame, language_map: DataFrame, root: str) -> DataFrame:
    """Builds every table from the record files below a folder: ``(path, cveId, outcome)`` of each file.

    The outcomes are published with the tables, as ``file_outcomes``.
    """
    stage = Staging(spark, root)
    files = stage(mirror.scan_record_dir(spark, folder), "scanned")
    outcomes = record_ops.file_outcomes(record_ops.parse_records(files))
    build_tables(spark, files, landed, language_map, root, others={"file_outcomes": outcomes})
    stage.remove()
    return tablestore.read_table(spark, root, "file_outcomes")


def pending_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Newest feed row per path that is newer than what the tables hold for it."""
    latest = mirror.latest_versions(changes)
    held = tablestore.read_table(spark, root, "mirror_paths").select("path", F.col("revision").alias("held"))
    return (
        latest.join(held, "path", "left")
        .filter(F.col("held").isNull() | (F.col("revision") > F.col("held")))
        .drop("held")
    )


def refresh_tables(
    spark: SparkSession,
    root: str,
    changes: DataFrame,
    landed: DataFrame | None,
    language_map: DataFrame | None,
    with_patches: bool = True,
) -> DataFrame:
    """Applies a batch of feed rows to the published tables and publishes the result.

    Only records whose files changed are parsed; cve rows of the cveIds they
    touch are replaced or removed, their link rows follow, patches are parsed
    for newly linked landed URLs and dropped for URLs no record links any more.
    Returns ``(table, rows)`` after the refresh.
    """
    def read(name):
        return tablestore.read_table(spark, root, name)

    names = OUTPUT_TABLES if with_patches else RECORD_TABLES
    stage = Staging(spark, root)
    pending = stage(pending_changes(spark, root, changes), "pending")
    nothing_changed = pending.limit(1).count() == 0
    if nothing_changed and not (with_patches and _downloads_waiting(spark, root, landed)):
        stage.remove()
        return tablestore.table_counts(spark, root, names)
    # Late rows are older than what an earlier run has applied.
    revisions = (pending.agg(F.max("revision")).first()[0], tablestore.current_revision(spark, root))
    max_rev = max((r for r in revisions if r is not None), default=None)
    changed_paths = pending.select("path")
    present = pending.filter(F.col("change") != "deleted").select("path", "raw")
    new_candidates, new_rejects = _record_state(present, stage, "refresh")

    def rewrite(name, gone, rows, keys=None):
        return tablestore.rewrite(spark, root, name, gone, rows, keys)

    before = read("record_candidates").join(changed_paths, "path", "left_semi").select("cveId")
    touched = stage(before.unionByName(new_candidates.select("cveId")).distinct(), "touched")
    candidates = rewrite("record_candidates", changed_paths, new_candidates, touched)
    winners = stage(record_ops.keep_greatest_path(candidates.rows.join(touched, "cveId", "left_semi")), "winners")
    new_links = link_ops.links_of(winners)
    repository = read("repository").join(touched, "cveId", "left_anti").unionByName(new_links)
    old_rejects = read("record_rejects").select("path").join(changed_paths, "path", "left_semi")
    present_now = pending.select("path", "revision", (F.col("change") != "deleted").alias("present"))
    out = {
        "cve": rewrite("cve", touched, winners.select(*schemas.CVE_COLUMNS), touched),
        "metrics": rewrite("metrics", touched, record_ops.record_metrics(winners), touched),
        "repository": rewrite("repository", touched, new_links, touched),
        "record_rejects": rewrite("record_rejects", old_rejects, new_rejects),
        "record_candidates": candidates,
        "mirror_paths": rewrite("mirror_paths", changed_paths, present_now, changed_paths),
    }
    if with_patches:
        out.update(_refresh_patches(spark, root, repository, landed, language_map, stage))
    tablestore.publish(spark, root, out, revision=max_rev)
    stage.remove()
    return tablestore.table_counts(spark, root, names)


def parsed_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs whose download was parsed or is of no use; failed downloads may still arrive."""
    files = tablestore.read_table(spark, root, "patch_collection", cols=["url"])
    rejects = tablestore.read_table(spark, root, "patch_rejects").filter(F.col("reason") != patch_ops.MISSING)
    return files.unionByName(rejects.select("url")).distinct()


def _downloads_waiting(spark: SparkSession, root: str, landed: DataFrame | None) -> bool:
    """True if a linked download with a diff has not been parsed yet."""
    if landed is None:
        return False
    linked = tablestore.read_table(spark, root, "repository").select(F.col("references").alias("url"))
    arrived = landed.filter(F.col("diff") != "").select("url").join(linked, "url", "left_semi")
    return bool(arrived.join(parsed_urls(spark, root), "url", "left_anti").head(1))


def _refresh_patches(spark, root, repository, landed, language_map, stage) -> dict[str, tablestore.Rewrite]:
    def read(name):
        return tablestore.read_table(spark, root, name)

    linked = repository.select(F.col("references").alias("url")).distinct()
    processed = parsed_urls(spark, root)
    dropped = stage(processed.join(linked, "url", "left_anti"), "dropped")
    dropped_files = read("patch_collection").join(dropped, "url", "left_semi").select("file_id")
    new_links = repository.join(processed.withColumnRenamed("url", "references"), "references", "left_anti")
    n_files, n_hunks, n_rejects = _patch_state(new_links, landed, language_map, stage, "refresh")
    # Failed downloads were tried again with what has landed since; those that failed again stay as they are.
    old_rejects = read("patch_rejects")
    still = old_rejects.join(n_rejects, ["url", "reason"], "left_semi").select("url")
    retried = old_rejects.filter(F.col("reason") == patch_ops.MISSING).select("url").join(still, "url", "left_anti")
    settled = retried.unionByName(old_rejects.select("url").join(dropped, "url", "left_semi"))
    return {
        "patch_collection": tablestore.rewrite(spark, root, "patch_collection", dropped, n_files),
        "hunk_collection": tablestore.rewrite(
            spark, root, "hunk_collection", dropped_files, n_hunks, dropped_files.unionByName(n_files.select("file_id"))
        ),
        "patch_rejects": tablestore.rewrite(
            spark, root, "patch_rejects", settled, n_rejects.join(still, "url", "left_anti")
        ),
    }
