"""Splitting reference URLs into forge type, repository and commit hash.

A URL is read as ``scheme://netloc/path``; the query, fragment and any
``;params`` of the last path segment are dropped. ``p`` is the path split on
'/', so ``p[0]`` is empty. Host rules, tried in order on the netloc
(substring, case-sensitive):

  github.com     -> GitHub,    hash p[4] when p[3] == 'commit'
  gitlab.com     -> GitLab,    hash p[5] whatever precedes it
  bitbucket.org  -> Bitbucket, hash p[4] when p[3] == 'commits'

For those hosts the repository is ``lower(scheme)://netloc/p[1]/p[2]``; with
fewer than three path elements both repository and hash are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host substrings and their forge labels, in the order they are tried.
FORGE_HOSTS = (("github.com", "GitHub"), ("gitlab.com", "GitLab"), ("bitbucket.org", "Bitbucket"))

URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"

# A commit hash that looks like a commit ID: 7 to 64 hexadecimal digits.
STRICT_HASH = r"^[0-9a-fA-F]{7,64}$"


def _clean(url: Column) -> Column:
    # Leading control characters and spaces are ignored, as are tabs and line breaks.
    return F.regexp_replace(F.regexp_replace(url, r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")


def url_parts(url: Column) -> Column:
    """struct(vcs, repo, hash) for one URL column; all null for a null URL."""
    u = _clean(url)
    scheme = F.regexp_extract(u, URL_PARTS, 1)
    netloc = F.when(u.rlike(URL_PARTS), F.regexp_extract(u, URL_PARTS, 2))
    path = F.regexp_replace(F.regexp_extract(u, URL_PARTS, 3), r";[^/]*$", "")
    p = F.split(path, "/", -1)
    vcs = None
    for host, label in FORGE_HOSTS:
        cond = netloc.contains(host)
        vcs = F.when(cond, F.lit(label)) if vcs is None else vcs.when(cond, F.lit(label))
    enough = F.size(p) >= 3
    repo = F.when(
        vcs.isNotNull() & enough,
        F.concat(F.lower(scheme), F.lit("://"), netloc, F.lit("/"), F.get(p, 1), F.lit("/"), F.get(p, 2)),
    )
    commit_hash = F.when(
        enough,
        F.when((vcs == "GitHub") & (F.get(p, 3) == "commit"), F.get(p, 4))
        .when(vcs == "GitLab", F.get(p, 5))
        .when((vcs == "Bitbucket") & (F.get(p, 3) == "commits"), F.get(p, 4)),
    )
    return F.struct(vcs.alias("vcs"), repo.alias("repo"), commit_hash.alias("hash"))


def with_url_parts(df, url: str):
    """Adds ``vcs, repo, hash`` for the URL column ``url``, in stages.

    Same result as ``url_parts``, but every intermediate (cleaned URL, scheme,
    netloc, path segments) is its own projection, so each regular expression
    runs once per row and the generated code stays small.
    """
    df = df.withColumn("_u", _clean(F.col(url)))
    df = df.withColumns(
        {
            "_scheme": F.lower(F.regexp_extract("_u", URL_PARTS, 1)),
            "_netloc": F.when(F.col("_u").rlike(URL_PARTS), F.regexp_extract("_u", URL_PARTS, 2)),
            "_p": F.split(F.regexp_replace(F.regexp_extract("_u", URL_PARTS, 3), r";[^/]*$", ""), "/", -1),
        }
    )
    vcs = None
    for host, label in FORGE_HOSTS:
        cond = F.col("_netloc").contains(host)
        vcs = F.when(cond, F.lit(label)) if vcs is None else vcs.when(cond, F.lit(label))
    df = df.withColumns({"vcs": vcs, "_enough": F.size("_p") >= 3})
    p = F.col("_p")
    repo = F.when(
        F.col("vcs").isNotNull() & F.col("_enough"),
        F.concat(F.col("_scheme"), F.lit("://"), F.col("_netloc"), F.lit("/"), F.get(p, 1), F.lit("/"), F.get(p, 2)),
    )
    commit_hash = F.when(
        F.col("_enough"),
        F.when((F.col("vcs") == "GitHub") & (F.get(p, 3) == "commit"), F.get(p, 4))
        .when(F.col("vcs") == "GitLab", F.get(p, 5))
        .when((F.col("vcs") == "Bitbucket") & (F.get(p, 3) == "commits"), F.get(p, 4)),
    )
    return df.withColumns({"repo": repo, "hash": commit_hash}).drop("_u", "_scheme", "_netloc", "_p", "_enough")


def is_strict_hash(commit_hash: Column) -> Column:
    return commit_hash.rlike(STRICT_HASH)


def short_name(repo: Column) -> Column:
    """The text after the last '/' of a repository URL."""
    return F.substring_index(repo, "/", -1)
