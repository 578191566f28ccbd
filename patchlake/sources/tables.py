"""Loading the input tables of a data directory.

A data directory holds one Parquet dataset per table, named ``<table>.parquet``:
``cve_files`` (the record mirror), ``cve_changes`` (its change feed),
``commit_diffs`` (downloaded commit text) and ``language_map``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str, cols: list[str] | None = None) -> DataFrame:
    """One input table, whole or projected (the projection reaches the Parquet scan)."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*cols) if cols else df


def record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "cve_files", ["path", "raw"])


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "cve_changes")


def landed_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "commit_diffs")


def language_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "language_map", ["ext", "language"])


def stream_path(data_dir: str, name: str) -> str:
    """A path a file stream can watch for one input table.

    File streams watch directories; the exact-name glob ``{<table>.parquet}``
    works whether the table is a single file or a directory of files.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
