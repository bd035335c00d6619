"""Every batch job's physical plan is made of JVM operators: no Python UDF,
pandas or Arrow evaluation nodes, and the landed-table scans prune columns."""

from __future__ import annotations

import inspect

import pytest

from cranklog import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF", "MapInArrow")
SKIP = {"convert_runs", "ingest_runs", "refresh_details", "incremental_history", "query_export"}
NAMES = sorted(
    n[: -len("_job")]
    for n, fn in inspect.getmembers(jobs, inspect.isfunction)
    if n.endswith("_job") and not n.startswith("stream_") and n[: -len("_job")] not in SKIP
)


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_nodes(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [p for p in PYTHON_NODES if p in plan]


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.top_accounts_job(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<run_id:bigint,list:string,position:int,user_id:string>" in plan
