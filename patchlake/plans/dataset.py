"""The tables of one data directory, computed lazily from its inputs.

``FixData`` wires the operators together: records -> cve -> links, and
linked landed diffs -> parsed commits -> files and hunks. Nothing runs until an
action; each property is a DataFrame that Catalyst plans as a whole, so only
the columns a report uses are read and parsed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from patchlake import schemas
from patchlake.operators import links as link_ops
from patchlake.operators import patches as patch_ops
from patchlake.operators import records as record_ops
from patchlake.sources import mirror, tables


class FixData:
    """Inputs and derived tables over one record mirror and one table of landed diffs.

    ``files`` may be replaced (for example by a snapshot of the mirror) with
    ``over(files)``, which keeps the same landed diffs and language map.
    """

    def __init__(self, spark: SparkSession, data_dir: str, files: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._files = files

    def over(self, files: DataFrame) -> "FixData":
        return FixData(self.spark, self.data_dir, files)

    # Inputs ---------------------------------------------------------------
    @cached_property
    def record_files(self) -> DataFrame:
        return self._files if self._files is not None else tables.record_files(self.spark, self.data_dir)

    @cached_property
    def changes(self) -> DataFrame:
        return tables.record_changes(self.spark, self.data_dir)

    @cached_property
    def landed(self) -> DataFrame:
        return tables.landed_diffs(self.spark, self.data_dir)

    @cached_property
    def language_map(self) -> DataFrame:
        return tables.language_map(self.spark, self.data_dir)

    # Snapshots ------------------------------------------------------------
    @cached_property
    def latest_snapshot(self) -> DataFrame:
        return mirror.apply_changes(tables.record_files(self.spark, self.data_dir), self.changes)

    def snapshot_at(self, revision: int) -> DataFrame:
        return mirror.apply_changes(tables.record_files(self.spark, self.data_dir), self.changes, revision)

    @cached_property
    def latest(self) -> "FixData":
        return self.over(self.latest_snapshot.select("path", "raw"))

    # Records --------------------------------------------------------------
    @cached_property
    def parsed(self) -> DataFrame:
        return record_ops.parse_records(self.record_files)

    @cached_property
    def cve(self) -> DataFrame:
        return record_ops.flatten_records(self.parsed)

    @cached_property
    def cve_with_metrics(self) -> DataFrame:
        return record_ops.flatten_records(self.parsed, keep=("metrics_text",))

    @cached_property
    def corpus(self) -> DataFrame:
        return mirror.corpus_ids(self.record_files)

    # Links ----------------------------------------------------------------
    @cached_property
    def references(self) -> DataFrame:
        return link_ops.explode_references(self.cve)

    @cached_property
    def classified(self) -> DataFrame:
        return link_ops.classify_links(self.references)

    @cached_property
    def links(self) -> DataFrame:
        return link_ops.commit_links(self.classified)

    # Patches --------------------------------------------------------------
    @cached_property
    def commits(self) -> DataFrame:
        """Linked URLs with downloaded text, parsed at commit level."""
        return patch_ops.parse_commits(patch_ops.linked_landed(self.links, self.landed))

    @cached_property
    def files_with_hunks(self) -> DataFrame:
        return patch_ops.file_rows(self.commits, self.language_map)

    @cached_property
    def patch_files(self) -> DataFrame:
        return self.files_with_hunks.select(*schemas.FILE_COLUMNS)

    @cached_property
    def patch_hunks(self) -> DataFrame:
        return patch_ops.hunks_of(self.files_with_hunks)

    @cached_property
    def patch_rejects(self) -> DataFrame:
        return patch_ops.patch_rejects(self.commits)
