"""DuckDB SQL stating the answers of some queries over the input tables.

Each constant computes one query's result from the input tables registered
as views under their names (cve_files, cve_changes, commit_diffs,
language_map). The tests compare the Spark query with it.
"""

# corpus_ids: files ending in .json whose stem contains 'cve' in any case.
CORPUS_IDS = r"""
WITH f AS (
  SELECT path, regexp_replace(split_part(path, '/', -1), '\.json$', '') AS stem
  FROM cve_files WHERE path LIKE '%.json'
)
SELECT path, stem AS cveId,
       CASE WHEN len(string_split(stem, '-')) >= 2 THEN string_split(stem, '-')[2] END AS year
FROM f WHERE lower(stem) LIKE '%cve%'
"""

# latest_snapshot: newest revision per path wins; 'deleted' removes the path.
LATEST_SNAPSHOT = r"""
WITH newest AS (
  SELECT path, revision, change, raw FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY revision DESC) AS rn FROM cve_changes
  ) WHERE rn = 1
)
SELECT coalesce(b.path, n.path) AS path,
       CASE WHEN n.path IS NULL THEN b.raw ELSE n.raw END AS raw,
       n.revision AS revision
FROM cve_files b FULL OUTER JOIN newest n ON b.path = n.path
WHERE n.change IS NULL OR n.change <> 'deleted'
"""

# snapshot_at_revision with r = 1000.
SNAPSHOT_AT_REVISION = LATEST_SNAPSHOT.replace(
    "FROM cve_changes", "FROM cve_changes WHERE revision <= 1000"
)

# commit_messages: first 'Subject: ' line with at least one character.
COMMIT_MESSAGES = r"""
SELECT url,
       coalesce(nullif(regexp_extract(patch, '(?m)^Subject: ([^\n]+)', 1), ''), 'unknown') AS message
FROM (SELECT DISTINCT url, patch FROM commit_diffs)
"""

ORACLES = {
    "corpus_ids": CORPUS_IDS,
    "latest_snapshot": LATEST_SNAPSHOT,
    "snapshot_at_revision": SNAPSHOT_AT_REVISION,
    "commit_messages": COMMIT_MESSAGES,
}
