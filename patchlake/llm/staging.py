"""Intermediate tables in the cluster's shared folder.

Writing a table and reading it back cuts the lineage, survives the loss of
executors, lets Spark run each costly step once, and gives the planner real
sizes, so that it broadcasts a side only when that side is small.

Shuffle files are removed as soon as the table that they served is written,
and a ``staged`` function removes the tables that only led to its result.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchlake.plans.workspace import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that stage() made within the innermost staged function.
_folders: ContextVar[list[str] | None] = ContextVar("folders", default=None)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stage(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    folder = run_dir(spark, name)
    with _shuffles_removed(spark):
        df.write.parquet(f"{folder}/{name}")
    if (made := _folders.get()) is not None:
        made.append(folder)
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")


def staged(name: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Make a function stage the table it returns, then remove those it staged on the way."""

    def wrap(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(build)
        def run(*args: object, **options: object) -> DataFrame:
            made: list[str] = []
            token = _folders.set(made)
            try:
                result = build(*args, **options)
            finally:
                _folders.reset(token)
            result = stage(result, name)
            context = result.sparkSession.sparkContext
            for folder in made:
                path = context._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            return result

        return run

    return wrap


def with_rank(df: DataFrame, *order: str | Column, name: str = "rank") -> DataFrame:
    """df plus each row's place (from 0) in the global order, by a distributed sort."""
    spark = df.sparkSession
    # The id's upper bits are the partition, the lower 33 the place in it.
    ordered = stage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)
    sizes = sorted((r._part, r["count"]) for r in ordered.groupBy(part.alias("_part")).count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    starts = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=False)], "_part long, _before long")  # one row a partition
    placed = ordered.withColumn("_part", part).join(starts, "_part")
    return placed.withColumn(name, F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_before")
