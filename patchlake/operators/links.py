"""Record references to commit links (the repository table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchlake import schemas
from patchlake.functions import urls


def explode_references(cve: DataFrame) -> DataFrame:
    """One row per record and reference URL: ``(cveId, ref_pos, references)``.

    ``ref_pos`` is the 0-based position in the record's own list; a null list
    gives no rows and a null element a row with a null URL.
    """
    return cve.select("cveId", F.posexplode("references").alias("ref_pos", "references"))


def classify_links(refs: DataFrame) -> DataFrame:
    """Adds ``vcs, repo, hash`` from the URL alone (see ``functions.urls``)."""
    return urls.with_url_parts(refs.select("cveId", "ref_pos", "references"), "references").select(
        *schemas.LINK_COLUMNS
    )


def commit_links(classified: DataFrame, strict: bool = False) -> DataFrame:
    """The repository table: one row per (cveId, hash), the smallest ref_pos kept.

    A record citing one commit twice gives one row; a commit cited by two
    records gives two. With ``strict`` only hashes of 7-64 hex digits count.
    The window is clustered by cveId, which the cve table is already
    partitioned on, so no further shuffle is needed.
    """
    rows = classified.filter(F.col("hash").isNotNull())
    if strict:
        rows = rows.filter(urls.is_strict_hash(F.col("hash")))
    w = Window.partitionBy("cveId", "hash").orderBy("ref_pos")
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(*schemas.LINK_COLUMNS)


def links_of(cve: DataFrame, strict: bool = False) -> DataFrame:
    return commit_links(classify_links(explode_references(cve)), strict=strict)


def has_link(references: Column) -> Column:
    """Whether some reference of a list survives the host rules with a hash."""
    return F.coalesce(F.exists(references, lambda u: urls.url_parts(u)["hash"].isNotNull()), F.lit(False))


def linkless_records(cve: DataFrame) -> DataFrame:
    """cve records with no commit link, and why: ``(cveId, reason)``.

    'no_commit_reference' when no reference mentions 'commit' (or there are
    none), else 'unparsed_link'. Decided per record, without a join.
    """
    mentions = F.coalesce(F.exists("references", lambda u: u.contains("commit")), F.lit(False))
    return cve.filter(~has_link(F.col("references"))).select(
        "cveId", F.when(mentions, "unparsed_link").otherwise("no_commit_reference").alias("reason")
    )


def link_changes(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Links added, removed or moved between two link tables, by (cveId, hash)."""
    o = old_links.select("cveId", "hash", F.col("references").alias("old_ref"), F.col("ref_pos").alias("old_pos"))
    n = new_links.select("cveId", "hash", F.col("references").alias("new_ref"), F.col("ref_pos").alias("new_pos"))
    j = o.join(n, ["cveId", "hash"], "full_outer")
    only_new = F.col("old_pos").isNull()
    only_old = F.col("new_pos").isNull()
    moved = ~F.col("old_ref").eqNullSafe(F.col("new_ref")) | (F.col("old_pos") != F.col("new_pos"))
    change = F.when(only_new, "added").when(only_old, "removed").when(moved, "moved")
    return j.select(
        "cveId",
        "hash",
        change.alias("change"),
        F.when(only_old, F.col("old_ref")).otherwise(F.col("new_ref")).alias("references"),
    ).filter(F.col("change").isNotNull())
