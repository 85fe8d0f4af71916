"""Plan shape: boundaries broadcast, filters pushed to the scan, no Python in the plan."""

from trailgate.plans import changes
from trailgate.plans.snapshot import Snapshot


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_locations_to_add_plan(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plan = _plan(changes.locations_to_add(spark, root))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "IsNull(status)" in plan


def test_movement_plan_broadcasts_the_index(spark, data_dir):
    s = Snapshot(spark, f"{data_dir}/sf0.001")
    assert s.fence.broadcast
    plan = _plan(s.movements_to_remove())
    assert plan.count("BroadcastExchange") >= 3
    assert "EvalPython" not in plan
