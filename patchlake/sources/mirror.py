"""Record mirrors as ``(path, raw)`` tables: directory scans, snapshots and change sets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchlake.plans.workspace import stored


#: Text that a task of a directory scan holds at once, and the files that it reads.
_SCAN_BYTES = 1 << 24
_SCAN_FILES = 10_000


def scan_record_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Every ``*.json`` file below a directory as one row ``(path, raw)``.

    ``path`` is relative to ``directory``. Files that are empty, or vanish during
    the scan, have empty text; names that begin with a dot or an underscore are
    left out. Tasks list the folders, level by level, and read the files, so that
    their number is bounded by no single machine. With one file per record, opening
    them dominates; compact the result to Parquet once and read that instead.
    """
    context = spark.sparkContext
    root = context._jvm.org.apache.hadoop.fs.Path(directory)
    uri = root.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(root).toUri()
    try:
        system, top = (LocalFileSystem(), uri.getPath()) if uri.getScheme() == "file" else FileSystem.from_uri(uri.toString())
    except (pa.ArrowInvalid, OSError):  # a store that only Spark can open
        return _scan_by_source(spark, directory, uri.getPath())
    top = top.rstrip("/")

    def is_hidden(name: str) -> bool:
        """Whether Spark's own readers skip a file or folder of this name."""
        return name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (f for batch in batches for f in batch["path"].to_pylist()):
            found = [i for i in system.get_file_info(FileSelector(f"{top}/{folder}")) if not is_hidden(i.base_name)]
            paths = [f"{folder}{i.base_name}" + "/" * (i.type == FileType.Directory) for i in found]
            kept = [p for p in paths if p.endswith(("/", ".json"))]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.string())], ["path"])

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, texts, held = [], [], 0
        for path in (p for batch in batches for p in batch["path"].to_pylist()):
            try:
                with system.open_input_stream(f"{top}/{path}") as file:
                    text = file.read()
            except FileNotFoundError:
                text = b""
            paths.append(path)
            texts.append(text)
            held += len(text)
            if held >= _SCAN_BYTES or len(paths) == _SCAN_FILES:
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(texts, pa.binary())], ["path", "raw"])
                paths, texts, held = [], [], 0
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(texts, pa.binary())], ["path", "raw"])

    tasks = context.defaultParallelism
    files, folders, is_folder = None, spark.createDataFrame([("",)], "path string"), F.col("path").endswith("/")
    while folders is not None:
        level = stored(folders.repartition(tasks, "path").mapInArrow(entries, "path string"), "listing")
        files = level.filter(~is_folder) if files is None else files.unionByName(level.filter(~is_folder))
        folders = level.filter(is_folder) if level.filter(is_folder).head(1) else None
    tasks = max(tasks, files.count() // _SCAN_FILES)
    return files.repartition(tasks, "path").mapInArrow(contents, "path string, raw binary").select("path", F.col("raw").cast("string").alias("raw"))


def _scan_by_source(spark: SparkSession, directory: str, root_path: str) -> DataFrame:
    """The same rows by Spark's file sources, which list all files in the driver."""
    options = {"ignoreMissingFiles": "true", "recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
    files = spark.read.options(**options).text(directory, wholetext=True)

    def relative(file: Column) -> Column:
        # The file's name is an encoded URI; a plus sign in it stands for itself.
        encoded = F.regexp_replace(file, "^[^:/]+:(//[^/]*)?", "")
        located = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
        return F.substr(located, F.lit(len(root_path.rstrip("/")) + 2)).alias("path")

    # Spark lists empty files but reads no row from them.
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "file string").select(relative(F.col("file")))
    filled = spark.read.options(**options).format("binaryFile").load(directory).select(relative(F.col("_metadata.file_path")))
    empty = listed.join(filled, "path", "left_anti").select("path", F.lit("").alias("raw"))
    return files.select(relative(F.col("_metadata.file_path")), F.col("value").alias("raw")).unionByName(empty)


def latest_versions(changes: DataFrame, max_revision: int | None = None) -> DataFrame:
    """The newest feed row per path: ``(path, revision, change, raw)``.

    Rows equal in (path, revision) are copies, so any one of them may stand for
    the group. Landing order plays no part. With ``max_revision`` only rows at or
    below it take part.
    """
    if max_revision is not None:
        changes = changes.filter(F.col("revision") <= F.lit(max_revision))
    w = Window.partitionBy("path").orderBy(F.col("revision").desc())
    return (
        changes.select("path", "revision", "change", "raw")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .drop("_rn")
    )


# Keys are matched against a broadcast set of at most so many hash values.
PATH_SLOTS = 1 << 20


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PATH_SLOTS))


def rows_by_key(rows: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    """The rows whose key may be (``left_semi``) or is not (``left_anti``) in another table.

    Decided where the rows are read, so their text is not shuffled. A few rows
    without a match share a hash value with a key and count as "may be".
    """
    slots = keys.select(_slot(F.col(key)).alias("_slot")).distinct()
    return rows.withColumn("_slot", _slot(F.col(key))).join(F.broadcast(slots), "_slot", how).drop("_slot")


def _by_feed(base: DataFrame, feed: DataFrame, how: str) -> DataFrame:
    """The base files whose path may be or is not in the feed."""
    return rows_by_key(base.select("path", F.col("raw").alias("base_raw")), feed, "path", how)


def apply_changes(base: DataFrame, changes: DataFrame, max_revision: int | None = None) -> DataFrame:
    """The mirror after applying the feed: ``(path, raw, revision)``.

    A path whose newest row is 'deleted' is absent; otherwise it carries that
    row's text. Paths without changes keep their base text and a null revision.
    """
    latest = latest_versions(changes, max_revision)
    joined = _by_feed(base, changes, "left_semi").join(latest, "path", "full_outer")
    changed = joined.filter(F.col("change").isNull() | (F.col("change") != "deleted")).select(
        "path",
        F.when(F.col("revision").isNull(), F.col("base_raw")).otherwise(F.col("raw")).alias("raw"),
        "revision",
    )
    unchanged = _by_feed(base, changes, "left_anti")
    return changed.unionByName(
        unchanged.select("path", F.col("base_raw").alias("raw"), F.lit(None).cast("long").alias("revision"))
    )


def is_record_path(path):
    """Paths the change detection looks at: ending in '.json' and containing 'CVE'."""
    return path.endswith(".json") & path.contains("CVE")


def changed_records(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Record files that the feed adds to, modifies in or deletes from the base mirror.

    Only paths ending in '.json' and containing 'CVE' (case-sensitive) count. A
    path whose text is unchanged is absent. Output ``(path, change, raw)`` with
    the new text, null for deletions.
    """
    feed = changes.filter(is_record_path(F.col("path")))
    latest = latest_versions(feed).select("path", "raw", (F.col("change") != "deleted").alias("present"))
    old = _by_feed(base, feed, "left_semi").withColumn("known", F.lit(True))
    known, present = F.coalesce("known", F.lit(False)), F.col("present")
    change = (
        F.when(~known & present, "added")
        .when(known & ~present, "deleted")
        .when(known & ~F.col("base_raw").eqNullSafe(F.col("raw")), "modified")
    )
    joined = latest.join(old, "path", "left").select("path", change.alias("change"), F.when(present, F.col("raw")).alias("raw"))
    return joined.filter(F.col("change").isNotNull())


def corpus_ids(files: DataFrame) -> DataFrame:
    """The whole corpus by file name: ``(path, cveId, year)``; contents are not read.

    A file counts when its path ends in '.json' and its stem contains 'cve' in
    any letter case. ``cveId`` is the stem; ``year`` the text between its first
    and second '-' (null with fewer than two '-'-separated parts).
    """
    name = F.substring_index(F.col("path"), "/", -1)
    stem = F.regexp_replace(name, r"\.json\z", "")
    return (
        files.select("path")
        .filter(F.col("path").endswith(".json"))
        .select("path", stem.alias("cveId"))
        .filter(F.lower("cveId").contains("cve"))
        .select("path", "cveId", F.get(F.split("cveId", "-", -1), 1).alias("year"))
    )
