"""patchlake: vulnerability records and their fixing commits as Spark tables.

The package turns a mirror of CVE record files and a table of downloaded
commit diffs into four tables (cve, repository, patch_collection,
hunk_collection) plus reject tables, keeps them current from a change feed,
and computes the dataset reports, all as DataFrame operations.

Layout:
  functions/  Column expressions (JSON text, URLs, diff text, words, languages)
  sources/    Readers for record mirrors, change feeds, landed diffs, stored tables
  operators/  DataFrame -> DataFrame transformations (records, links, patches, stats)
  plans/      Reports, the full build and the incremental refresh
  streaming/  Structured Streaming versions of the refresh
"""

__version__ = "0.1.0"
