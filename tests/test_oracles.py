"""Queries that SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from patchlake.plans import oracles
from patchlake.plans import queries as q

QUERIES = {
    "corpus_ids": q.corpus_ids,
    "latest_snapshot": q.latest_snapshot,
    "snapshot_at_revision": q.snapshot_at_revision,
    "commit_messages": q.commit_messages,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_against_duckdb(spark, which, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    con = duckdb.connect()
    for t in ("cve_files", "cve_changes", "commit_diffs", "language_map"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = sorted(tuple(r) for r in con.execute(oracles.ORACLES[name]).fetchall())
    got = sorted(tuple(r) for r in QUERIES[name](spark, d).collect())
    assert got == want
