"""Plans stay in the JVM and push their filters into the scans."""

import inspect

import pytest

from shoresh.plans import accounts, browse_log, graph, lexicon, lookups, sessions, statistics

BATCH_JOBS = [f for m in (lexicon, lookups, accounts, browse_log, statistics, sessions)
              for name, f in inspect.getmembers(m, inspect.isfunction)
              if f.__module__ == m.__name__ and not name.startswith("_")
              and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_no_python_in_the_plan(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_prefix_reaches_both_scans(spark, folder):
    plan = lexicon.roots_by_prefix(spark, folder, prefix="אב")._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(root,אב)" in plan
    assert "StringStartsWith(parent,אב)" in plan


def test_count_side_reads_only_parent(spark, folder):
    plan = lexicon.roots_by_parent(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<parent:string>" in plan


def test_graph_jobs_have_no_python(spark, folder):
    plan = graph.root_depths(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[f.__name__ for f in BATCH_JOBS])
def test_no_cross_or_nested_loop_join(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
