"""Versioned Parquet table sets, published together.

A table root holds one directory per written version (``v<n>_<run>``) with one
Parquet dataset per table, and a manifest dataset ``_manifest`` with one row
per part of a table of a published version, naming where it lives. Each version
has one manifest file, which appears when all tables are written, so a failure
in any table leaves no partial set, and of two writers at once only the first
publishes. Readers take the highest published version. Versions being read are
never overwritten.

A table may be kept in buckets by the hash of a key. A version that changes some
rows then writes only their buckets; for all others it names the parts of the
version before, so a small change costs little however large the table is.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("table", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("revision", T.LongType(), True),
        T.StructField("location", T.StringType(), False),
        T.StructField("columns", T.StringType(), True),  # the part's schema as JSON
        T.StructField("key", T.StringType(), True),
        T.StructField("bucket_count", T.IntegerType(), True),
        # Rows of each bucket that this version takes from the part; null if it has none.
        T.StructField("buckets", T.MapType(T.IntegerType(), T.LongType()), True),
    ]
)
BUCKET = "_bucket"
BUCKETS = 16


class Rewrite(NamedTuple):
    """All rows of some buckets of a stored table; its other buckets stay as they are.

    Without ``buckets`` the rows are the whole table.
    """

    rows: DataFrame
    buckets: list[int] | None


def _manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def table_dir(root: str, version: int, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/v{version}_{run_id}/{name}"


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """All published (version, table, rows, revision) rows; empty if none."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root))
    except Exception as exc:  # the manifest does not exist before the first publish
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def current_version(spark: SparkSession, root: str) -> int | None:
    row = manifest(spark, root).agg(F.max("version").alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def current_revision(spark: SparkSession, root: str) -> int | None:
    v = current_version(spark, root)
    if v is None:
        return None
    row = manifest(spark, root).filter(F.col("version") == v).agg(F.max("revision").alias("r")).first()
    return None if row["r"] is None else int(row["r"])


def _parts(spark: SparkSession, root: str, version: int | None, name: str) -> list:
    v = current_version(spark, root) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no published tables under {root}")
    parts = manifest(spark, root).filter((F.col("version") == v) & (F.col("table") == name)).collect()
    if not parts:
        raise FileNotFoundError(f"table {name} is not in version {v} under {root}")
    return parts


def read_table(
    spark: SparkSession, root: str, name: str, version: int | None = None, cols=None, buckets: list[int] | None = None
) -> DataFrame:
    """A table of the current (or a given) published version, whole or projected.

    With ``buckets`` only these are read, if the table is kept in buckets.
    """
    paths, parts = [], _parts(spark, root, version, name)
    for part in parts:
        if part["buckets"] is None:
            paths.append(part["location"])
        else:
            paths += [f"{part['location']}/{BUCKET}={b}" for b in sorted(part["buckets"]) if buckets is None or b in buckets]
    schema = T.StructType.fromJson(json.loads(max((p["columns"] for p in parts), key=len)))
    df = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return df.select(*cols) if cols else df


def _bucket(key: str, count: int) -> Column:
    return F.pmod(F.hash(F.col(key)), F.lit(count)).cast("int")


def rewrite(spark: SparkSession, root: str, name: str, gone: DataFrame, rows: DataFrame, keys: DataFrame | None = None) -> Rewrite:
    """Removes the rows that match ``gone``, a table of one column, and adds ``rows``.

    ``keys`` has the key of every row that goes or comes; without it, ``gone``
    holds keys. Only the buckets of these keys are read and written.
    """
    part = _parts(spark, root, None, name)[0]
    buckets = None
    if part["key"] is not None:
        if keys is None:
            keys = gone.select(part["key"]).unionByName(rows.select(part["key"]))
        touched = keys.select(_bucket(part["key"], part["bucket_count"]).alias("b")).distinct()
        buckets = sorted(r["b"] for r in touched.collect())  # at most one row a bucket
    kept = read_table(spark, root, name, buckets=buckets).join(gone, gone.columns[0], "left_anti")
    return Rewrite(kept.unionByName(rows), buckets)


def _write(spark: SparkSession, df: DataFrame, path: str, key: str | None, count: int | None) -> dict[int, int] | int:
    """Writes one part; returns its rows, by bucket if it has a key."""
    if key is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path).count()
    # Rebalancing gathers each bucket's rows in few files and splits the large ones.
    df.withColumn(BUCKET, _bucket(key, count)).hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(path)
    counts = spark.read.schema(f"{BUCKET} int").parquet(path).groupBy(BUCKET).count()
    return {r[BUCKET]: r["count"] for r in counts.collect()}


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame | Rewrite],
    revision: int | None = None,
    carry: tuple[str, ...] = (),
    keys: dict[str, str] | None = None,
    buckets: int = BUCKETS,
) -> int:
    """Writes every table as a new version, then publishes them together.

    Each table is written to its own directory of the new version; only after
    all writes succeed are the manifest rows appended. A table named in
    ``carry`` keeps the parts it has in the current version and gets the given
    DataFrame as one more part, so appends write only the new rows. A
    ``Rewrite`` replaces some buckets and keeps the others. Tables named in
    ``keys`` are kept in so many ``buckets`` by that column from now on; choose
    the number so that a bucket of the largest table holds about a gigabyte.
    Returns the new version.
    """
    current = current_version(spark, root)
    version = 0 if current is None else current + 1
    run_id = new_run_id()
    held: dict[str, list] = {}
    for part in manifest(spark, root).filter(F.col("version") == F.lit(current)).collect():
        held.setdefault(part["table"], []).append(part)
    rows = [(version, name, p["rows"], revision, *p[4:]) for name in carry for p in held.get(name, [])]
    for name, df in tables.items():
        key, count = ((keys or {}).get(name), buckets)
        if key is None and name in held:
            key, count = held[name][0]["key"], held[name][0]["bucket_count"]
        if isinstance(df, Rewrite):
            df, replaced = df
            if replaced is not None:
                for p in held[name]:
                    left = {b: n for b, n in p["buckets"].items() if b not in replaced}
                    if left or not replaced:
                        rows.append((version, name, sum(left.values()), revision, *p[4:8], left))
                if not replaced:
                    continue
        path = table_dir(root, version, name, run_id)
        written = _write(spark, df, path, key, count)
        by_bucket = written if key else None
        total = sum(written.values()) if key else written
        rows.append((version, name, total, revision, path, df.schema.json(), key, count if key else None, by_bucket))
    _commit(spark, root, version, rows, f"{root.rstrip('/')}/v{version}_{run_id}/_manifest")
    return version


class VersionTaken(RuntimeError):
    """Another writer has published this version first."""


def _commit(spark: SparkSession, root: str, version: int, rows: list[tuple], staged: str) -> None:
    """Writes the manifest rows aside, then moves the file to where only one writer can put it."""
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(staged)
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    source = hadoop.Path(staged)
    fs = source.getFileSystem(context._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop.Path(_manifest_path(root)))
    (written,) = [s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")]
    target = fs.makeQualified(hadoop.Path(f"{_manifest_path(root)}/version-{version}.parquet"))
    never_replace = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    never_replace[0] = getattr(hadoop, "Options$Rename").NONE
    try:
        hadoop.FileContext.getFileContext(target.toUri(), context._jsc.hadoopConfiguration()).rename(written, target, never_replace)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error):
            raise VersionTaken(f"version {version} under {root} was published by another writer") from error
        raise


def compact(spark: SparkSession, root: str) -> DataFrame:
    """Publishes a version in which every table is one part with the same rows.

    Returns ``(table, rows, parts_before, parts_after)``. The version before
    stays as it is, and later refreshes continue from the new one.
    """
    before = current_version(spark, root)
    parts = manifest(spark, root).filter(F.col("version") == before).groupBy("table").agg(F.count("*").alias("parts_before"))
    names = [r["table"] for r in parts.collect()]
    tables = {name: read_table(spark, root, name, before) for name in names}
    after = publish(spark, root, tables, revision=current_revision(spark, root))
    written = manifest(spark, root).filter(F.col("version") == after).groupBy("table").agg(F.sum("rows").alias("rows"), F.count("*").alias("parts_after"))
    return written.join(parts, "table").select("table", "rows", "parts_before", "parts_after")


def table_counts(spark: SparkSession, root: str, names=None) -> DataFrame:
    """``(table, rows)`` of the current published version."""
    v = current_version(spark, root)
    m = manifest(spark, root).filter(F.col("version") == F.lit(v))
    if names:
        m = m.filter(F.col("table").isin(*names))
    return m.groupBy("table").agg(F.sum("rows").cast("long").alias("rows"))


def upsert_rows(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    A keyed replace: an anti-join on the key, then a union by column name.
    Applying the same batch twice gives the same result.
    """
    kept = existing.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)
