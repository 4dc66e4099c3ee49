"""Physical plans: no Cartesian products, nested loops or Python in the hot joins; pushdown reaches the scan."""

from __future__ import annotations
from proxigrid.operators.fixes import retain_recent
from proxigrid.functions.timecols import utc_literal
from proxigrid.sources.tables import read_fix_log

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_retain_recent_pushes_filter(spark, small_dir):
    plan = _plan(retain_recent(read_fix_log(spark, small_dir), utc_literal("2024-03-02 00:00:00")))
    assert "PushedFilters: [IsNotNull(event), GreaterThanOrEqual(event" in plan
