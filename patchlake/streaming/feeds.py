"""Streaming versions of the refresh and of patch parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.operators import patches as patch_ops
from patchlake.plans import jobs, tablestore


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def change_stream(spark: SparkSession, changes_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RECORD_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(changes_path)


def stream_refresh(
    spark: SparkSession,
    changes_path: str,
    root: str,
    checkpoint: str,
    landed: DataFrame | None,
    language_map: DataFrame | None,
    with_patches: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the tables under ``root`` current from the change feed, batch by batch.

    Each micro-batch is applied as a refresh: feed rows older than (or equal
    to) the revision already applied for their path change nothing, so a batch
    replayed after a crash, a repeated row or a late row never overrides a
    newer version. Returns ``(table, rows)`` after the last batch.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        jobs.refresh_tables(batch.sparkSession, root, batch, landed, language_map, with_patches)

    _run(change_stream(spark, changes_path, max_files_per_trigger), apply, checkpoint)
    names = jobs.OUTPUT_TABLES if with_patches else jobs.RECORD_TABLES
    return tablestore.table_counts(spark, root, names)


APPENDED_TABLES = ("patch_collection", "hunk_collection")


def stream_patches(
    spark: SparkSession,
    landed_path: str,
    links: DataFrame,
    language_map: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parses downloads as they land into the file, hunk and reject tables.

    Rows for URLs no link cites are skipped, and a URL already parsed (a
    repeated delivery or a replayed batch) is parsed only once. Each batch
    appends its rows as a new part of the tables. A failed download is listed
    as a reject until it arrives. Returns the hunk table.
    """
    linked = links.select(F.col("references").alias("url")).distinct()
    if tablestore.current_version(spark, root) is None:
        empty = spark.createDataFrame([], schemas.LANDED_DIFFS).select("url", "diff", "patch")
        parsed = patch_ops.parse_commits(empty)
        nested = patch_ops.file_rows(parsed, language_map)
        tablestore.publish(
            spark,
            root,
            {
                "patch_collection": nested.select(*schemas.FILE_COLUMNS),
                "hunk_collection": patch_ops.hunks_of(nested),
                "patch_rejects": patch_ops.patch_rejects(parsed),
            },
            revision=-1,
        )

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = jobs.parsed_urls(session, root)
        fresh = (
            patch_ops.landed_once(batch.select("url", "diff", "patch"))
            .join(linked, "url", "left_semi")
            .join(seen, "url", "left_anti")
        )
        stage = jobs.Staging(session, root)
        parsed = stage(patch_ops.parse_commits(fresh), "commits")
        nested = patch_ops.file_rows(parsed, language_map)
        old_rejects = tablestore.read_table(session, root, "patch_rejects")
        tablestore.publish(
            session,
            root,
            {
                "patch_collection": nested.select(*schemas.FILE_COLUMNS),
                "hunk_collection": patch_ops.hunks_of(nested),
                "patch_rejects": old_rejects.join(parsed.select("url"), "url", "left_anti").unionByName(patch_ops.patch_rejects(parsed)),
            },
            revision=batch_id,
            carry=APPENDED_TABLES,
        )
        stage.remove()

    reader = spark.readStream.schema(schemas.LANDED_DIFFS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    _run(reader.parquet(landed_path), apply, checkpoint)
    return tablestore.read_table(spark, root, "hunk_collection")
