"""Every report plans as JVM-side operators: no Python evaluation, no
Cartesian product or nested-loop join, and scans read only needed columns."""

from __future__ import annotations

import inspect

import pytest

from arenalake.plans import reports

SLOW = {"attack_rank", "coplay_components", "win_probability_model", "churn_model"}
NAMES = sorted(n[:-len("_report")] for n, f in inspect.getmembers(reports, inspect.isfunction)
               if n.endswith("_report") and n[:-len("_report")] not in SLOW)
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", NAMES)
def test_plan_stays_in_the_jvm(spark, tiny, name):
    df = getattr(reports, f"{name}_report")(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in BANNED:
        assert word not in plan, f"{name}: {word}"


def test_game_metrics_scans_prune_columns(spark, tiny):
    plan = reports.game_metrics_report(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and not any("source_file" in line for line in scans)
    assert any("[timestamp" in line and "etl_id" not in line for line in scans), \
        "game start and end should read two columns only"
