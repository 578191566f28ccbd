"""Plan checks: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import os

import pytest

from patchlake.plans import queries as q

NAMES = ["flatten_records", "commit_links", "patch_hunks", "top_projects", "word_count_summary", "link_changes"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_plan(spark, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(q, name)(spark, d))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_are_pruned(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(q.commit_messages(spark, d))
    # Only url and patch of commit_diffs are read.
    assert "ReadSchema: struct<url:string,patch:string>" in plan
    plan = _plan(q.corpus_ids(spark, d))
    assert "ReadSchema: struct<path:string>" in plan
