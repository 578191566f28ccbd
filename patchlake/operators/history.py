"""How the published records changed from one mirror revision to the next.

Every file version holds from its revision until the next one of its path. A
record is published from the greatest path whose current version carries it,
so a sweep over the versions of each record finds the spans in which each one
is the published row. Sums of the gains and losses at the ends of these spans
give table sizes for every revision, without building any snapshot.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.operators import links as link_ops
from patchlake.operators import patches as patch_ops
from patchlake.operators import records as record_ops

#: Revision of the base snapshot, and the end of what is current.
BASE, OPEN = -(1 << 62), 1 << 62


def record_versions(files: DataFrame, changes: DataFrame) -> DataFrame:
    """``(path, revision, until)`` and the cve columns of each version of a commit-bearing record file.

    Repeated feed rows count once, and landing order plays no part.
    """
    base = files.select("path", F.lit(BASE).alias("revision"), "raw")
    feed = changes.select("path", "revision", F.when(F.col("change") != "deleted", F.col("raw")).alias("raw"))
    parsed = record_ops.parse_records(base.unionByName(feed), keep=("revision",))
    bears = F.col("reject").isNull() & (F.size("commit_urls") > 0)
    rows = record_ops.record_columns(parsed.withColumn("bears", bears), keep=("revision", "bears"))
    until = F.coalesce(F.lead("revision").over(Window.partitionBy("path").orderBy("revision")), F.lit(OPEN))
    return rows.withColumn("until", until).filter("bears and revision < until").select("path", "revision", "until", *schemas.CVE_COLUMNS)


def published_spans(versions: DataFrame) -> DataFrame:
    """``(cveId, path, revision, since, until)``: when each file version is its record's published row.

    Each record's versions are read in order of revision; only those that hold
    at the same time are kept in memory. One version may have several spans.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, now, out = None, BASE, []
        current: list[tuple[str, int, int]] = []  # (path, revision, until), the greatest path last

        def publish_until(end: int) -> None:
            nonlocal now
            while current and now < end:
                path, revision, until = current[-1]
                if until <= now:
                    current.pop()
                    continue
                last = min(until, end)
                out.append((record, path, revision, now, last))
                now = last

        def taken() -> pa.RecordBatch:
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, ["cveId", "path", "revision", "since", "until"])

        for batch in batches:
            for key, path, revision, until in zip(*(batch[c].to_pylist() for c in ("cveId", "path", "revision", "until")), strict=True):
                publish_until(revision if key == record else OPEN)
                if key != record:
                    record, current = key, []
                now = revision
                insort(current, (path, revision, until))
            yield taken()
        publish_until(OPEN)
        yield taken()

    spans = versions.select("cveId", "path", "revision", "until").repartition("cveId").sortWithinPartitions("cveId", "revision", "path")
    return spans.mapInArrow(sweep, "cveId string, path string, revision long, since long, until long")


def record_history(versions: DataFrame) -> DataFrame:
    """Every published version of each cve row: the cve columns, ``revision`` and ``until_revision``.

    ``revision`` is null for rows of the base snapshot, ``until_revision`` for
    current rows. Neighbouring spans with equal rows are one version.
    """
    row = F.struct(*schemas.CVE_COLUMNS).alias("row")
    spans = published_spans(versions).join(versions.select("path", "revision", row), ["path", "revision"])
    record = Window.partitionBy("cveId").orderBy("since")
    goes_on = (F.lag("until").over(record) == F.col("since")) & F.lag("row").over(record).eqNullSafe(F.col("row"))
    numbered = spans.withColumn("is_new", ~F.coalesce(goes_on, F.lit(False))).withColumn("nth", F.sum(F.col("is_new").cast("int")).over(record))
    last = F.max("until").over(Window.partitionBy("cveId", "nth"))
    versions_of = numbered.withColumn("last", last).filter("is_new")
    return versions_of.select(
        "row.cveId",
        F.nullif("since", F.lit(BASE)).alias("revision"),
        F.nullif("last", F.lit(OPEN)).alias("until_revision"),
        *(f"row.{c}" for c in schemas.CVE_COLUMNS if c != "cveId"),
    )


def _ends(spans: DataFrame, **counts: int) -> DataFrame:
    """A gain of each count where a span begins and a loss where it ends."""
    both = F.array(F.struct(F.col("since").alias("revision"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("revision"), F.lit(-1).alias("sign")))
    kept = [c for c in spans.columns if c not in ("since", "until")]
    return spans.select(*kept, F.inline(both)).select(*kept, "revision", *((F.col("sign") * n).alias(name) for name, n in counts.items()))


def _patch_sizes(links: DataFrame, landed: DataFrame) -> DataFrame:
    """``(url, file_rows, hunk_rows)`` of each linked commit with a usable diff."""
    commits = patch_ops.parse_commits(patch_ops.linked_landed(links, landed))
    hunks = F.aggregate("files", F.lit(0), lambda n, f: n + F.size(f["hunks"]))
    return commits.select("url", "reason", F.size("files").alias("file_rows"), hunks.alias("hunk_rows")).filter("reason is null").drop("reason")


def sizes_by_revision(versions: DataFrame, spans: DataFrame, changes: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """``(revision, changed_paths, cve_rows, link_rows)`` after each revision of the feed.

    With ``landed`` also ``file_rows, hunk_rows``: a commit's files and hunks
    count once while any published record links it.
    """
    version = F.struct("path", "revision")
    links = link_ops.links_of(versions.select(version.alias("cveId"), "references"))
    linked = spans.select(version.alias("version"), "since", "until").join(links.select(F.col("cveId").alias("version"), F.col("references").alias("url")), "version")
    gains = [_ends(spans.select("since", "until"), cve_rows=1), _ends(linked.select("since", "until"), link_rows=1)]
    sizes = ["cve_rows", "link_rows"]
    if landed is not None:
        by_url = _ends(linked.select("url", "since", "until"), links=1).groupBy("url", "revision").agg(F.sum("links").alias("more"))
        now = F.sum("more").over(Window.partitionBy("url").orderBy("revision"))
        turned = by_url.select("url", "revision", ((now > 0).cast("int") - (now - F.col("more") > 0).cast("int")).alias("turned")).filter("turned != 0")
        sized = turned.join(_patch_sizes(links, landed), "url")
        gains.append(sized.select("revision", *((F.col("turned") * F.col(c)).alias(c) for c in ("file_rows", "hunk_rows"))))
        sizes += ["file_rows", "hunk_rows"]
    # One row a revision from here on.
    total = changes.groupBy("revision").agg(F.count_distinct("path").alias("changed_paths"))
    for gain in gains:
        total = total.unionByName(gain.groupBy("revision").agg(*(F.sum(c).alias(c) for c in gain.columns if c != "revision")), allowMissingColumns=True)
    merged = total.groupBy("revision").agg(*(F.sum(c).alias(c) for c in ("changed_paths", *sizes)))
    so_far = Window.orderBy("revision")
    running = merged.select("revision", "changed_paths", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in sizes))
    return running.filter("changed_paths is not null")
