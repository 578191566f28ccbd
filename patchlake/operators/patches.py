"""Landed commit text to the patch (file) and hunk tables.

A commit is parsed once, at commit level, into a nested value: its files,
each with its header and its hunks. The all-or-nothing check (a commit with
one inconsistent hunk yields nothing) then runs over that nested value per
row, so rejecting needs no shuffle; files and hunks are two explodes of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.functions import diff_text
from patchlake.functions.language import UNKNOWN, extension, override_map
from patchlake.sources.mirror import rows_by_key

MISSING = "missing"
NOT_A_DIFF = "not_a_diff"
MALFORMED = "malformed"


def landed_once(landed: DataFrame) -> DataFrame:
    """One row per downloaded URL.

    Repeated deliveries are identical copies, but a download that failed may
    arrive later; then the row with a diff counts.
    """
    if "diff" not in landed.columns:
        return landed.dropDuplicates(["url"])
    failed = (F.col("diff").isNull() | (F.col("diff") == "")).alias("failed")
    others = F.struct(*(c for c in landed.columns if c != "url"))
    best = landed.groupBy("url").agg(F.min_by(others, failed).alias("row"))
    return best.select(*("url" if c == "url" else F.col(f"row.{c}").alias(c) for c in landed.columns))


def linked_urls(links: DataFrame) -> DataFrame:
    """Distinct commit URLs of a link table with their link row counts: ``(url, links)``."""
    return links.groupBy(F.col("references").alias("url")).agg(F.count(F.lit(1)).alias("links"))


def attach_patches(links: DataFrame, landed: DataFrame) -> DataFrame:
    """Each distinct linked URL with its downloaded text, if any.

    ``(url, landed, diff, patch, links)``; URLs not downloaded yet have
    ``landed = false`` and null text. Both sides are keyed by url after their
    aggregations, so the join reuses that partitioning.
    """
    got = landed_once(landed).select("url", "diff", "patch", F.lit(True).alias("_landed"))
    return (
        linked_urls(links)
        .join(got, "url", "left")
        .select(
            "url",
            F.coalesce("_landed", F.lit(False)).alias("landed"),
            "diff",
            "patch",
            "links",
        )
    )


def fetch_backlog(links: DataFrame, landed: DataFrame) -> DataFrame:
    """Linked URLs with no downloaded row yet: ``(url, vcs, repo, records)``.

    A downloaded row with a null diff counts as downloaded.
    """
    have = landed.select("url")
    todo = links.join(have, links["references"] == have["url"], "left_anti")
    return todo.groupBy(F.col("references").alias("url")).agg(
        F.first("vcs", ignorenulls=True).alias("vcs"),
        F.first("repo", ignorenulls=True).alias("repo"),
        F.count_distinct("cveId").alias("records"),
    )


def commit_messages(landed: DataFrame) -> DataFrame:
    """``(url, message)``: the patch's subject line, or 'unknown'."""
    return landed_once(landed.select("url", "patch")).select("url", diff_text.subject(F.col("patch")).alias("message"))


def fix_lead_times(cve: DataFrame, links: DataFrame, landed: DataFrame) -> DataFrame:
    """Days from each record's first fixing commit to its publication, negative if the fix came later.

    ``(cveId, first_fix_at, datePublished, lead_days)``; records without a
    publication date or a dated commit have no row.
    """
    dated = landed.select(F.col("url").alias("references"), diff_text.mail_time(F.col("patch")).alias("made_at")).filter("made_at is not null")
    first = links.select("cveId", "references").join(dated, "references").groupBy("cveId").agg(F.min("made_at").alias("first_fix_at"))
    days = (F.unix_micros("datePublished") - F.unix_micros("first_fix_at")) / F.lit(86_400_000_000)
    found = cve.select("cveId", "datePublished").filter("datePublished is not null").join(first, "cveId")
    return found.select("cveId", "first_fix_at", "datePublished", days.alias("lead_days"))


def _is_inconsistent(h: Column) -> Column:
    f = h["fields"]
    return F.coalesce(
        (f["before_count"] != f["source_length"]) | (f["after_count"] != f["target_length"]),
        F.lit(True),
    )


def parse_commits(landed: DataFrame) -> DataFrame:
    """Commit-level parse: ``(url, reason, message, files)``.

    ``reason`` is null for a usable diff, else 'missing' (null or empty),
    'not_a_diff' (no 'diff --git ' line) or 'malformed' (a hunk whose context
    plus removed lines, or context plus added lines, differ from its header).
    ``files`` is an array of ``struct(file_pos, header, hunks)`` where each hunk
    is ``struct(hunk, fields)``.
    """
    step1 = landed.select(
        "url",
        F.when(F.col("diff").isNull() | (F.col("diff") == ""), F.lit(MISSING))
        .when(~diff_text.has_section(F.col("diff")), F.lit(NOT_A_DIFF))
        .alias("pre_reason"),
        diff_text.subject(F.col("patch")).alias("message"),
        F.transform(diff_text.sections(F.col("diff")), diff_text.section_parts).alias("parts"),
    )
    step2 = step1.select(
        "url",
        "pre_reason",
        "message",
        F.transform(
            "parts",
            lambda p, i: F.struct(
                i.alias("file_pos"),
                F.get(p, 0).alias("header"),
                F.transform(
                    F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))),
                    lambda h: F.struct(h.alias("hunk"), diff_text.hunk_fields(h).alias("fields")),
                ).alias("hunks"),
            ),
        ).alias("files"),
    )
    bad = F.exists("files", lambda f: F.exists(f["hunks"], _is_inconsistent))
    return step2.select(
        "url",
        F.coalesce(F.col("pre_reason"), F.when(bad, F.lit(MALFORMED))).alias("reason"),
        "message",
        "files",
    )


def patch_rejects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("url", "reason")


def _labelled(files: DataFrame, language_map: DataFrame, overrides: dict[str, str] | None) -> DataFrame:
    """Adds ``programming_language`` by file extension.

    The map is joined, not collected: the planner broadcasts it when its
    statistics put it under the broadcast threshold and shuffles otherwise.
    """
    lm = language_map.select(F.col("ext").alias("_ext"), F.col("language").alias("_label"))
    j = files.withColumn("_ext_key", extension(F.col("file"))).join(lm, F.col("_ext_key") == F.col("_ext"), "left")
    label = F.col("_label")
    if overrides:
        label = F.coalesce(F.try_element_at(override_map(overrides), F.col("_ext_key")), label)
    return j.withColumn("programming_language", F.coalesce(label, F.lit(UNKNOWN))).drop("_ext", "_label", "_ext_key")


def file_rows(parsed: DataFrame, language_map: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """Files of usable commits, with their hunks still nested in ``hunks``."""
    # A filter on ``reason`` would copy the whole parse below the explode; a test of
    # the exploded value leaves it in one place.
    usable = F.when(F.col("reason").isNull(), F.col("files"))
    f = parsed.select("url", "message", F.explode_outer(usable).alias("f")).filter(F.col("f").isNotNull())
    paths = diff_text.file_paths(F.col("f.header"))
    files = f.select(
        "url",
        F.col("f.file_pos").alias("file_pos"),
        F.substring(F.sha2(F.concat(F.col("url"), F.lit("#"), F.col("f.file_pos").cast("string")), 256), 1, 16).alias("file_id"),
        paths["source_file"].alias("source_file"),
        paths["target_file"].alias("target_file"),
        paths["file"].alias("file"),
        paths["is_binary_file"].alias("is_binary_file"),
        "message",
        F.col("f.hunks").alias("hunks"),
    )
    return _labelled(files, language_map, overrides)


def patch_files(parsed: DataFrame, language_map: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """The patch table: one row per changed file of each usable commit."""
    return file_rows(parsed, language_map, overrides).select(*schemas.FILE_COLUMNS)


def hunks_of(files_with_hunks: DataFrame) -> DataFrame:
    """The hunk table from file rows that still carry their nested hunks."""
    h = files_with_hunks.select(
        "file_id", "file", "programming_language", F.posexplode("hunks").alias("hunk_pos", "h")
    )
    fields = F.col("h.fields")
    return h.select(
        "file_id",
        "hunk_pos",
        "file",
        "programming_language",
        fields["source_start"].alias("source_start"),
        fields["source_length"].alias("source_length"),
        fields["target_start"].alias("target_start"),
        fields["target_length"].alias("target_length"),
        fields["section_header"].alias("section_header"),
        F.col("h.hunk").alias("hunk"),
        fields["hunk_length"].alias("hunk_length"),
        fields["added_lines"].alias("added_lines"),
        fields["removed_lines"].alias("removed_lines"),
        fields["code_before"].alias("code_before"),
        fields["code_after"].alias("code_after"),
    )


def patch_hunks(parsed: DataFrame, language_map: DataFrame) -> DataFrame:
    return hunks_of(file_rows(parsed, language_map))


def linked_landed(links: DataFrame, landed: DataFrame) -> DataFrame:
    """Downloaded rows whose URL some link cites, once per URL.

    Rows of other URLs are dropped where they are read, so their text is not shuffled.
    """
    urls = links.select(F.col("references").alias("url")).distinct()
    return landed_once(rows_by_key(landed.select("url", "diff", "patch"), urls, "url", "left_semi")).join(urls, "url", "left_semi")
