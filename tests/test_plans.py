"""Physical plans: no Python in the hot path, no pairwise joins, and look-back
filters that reach the Parquet scan."""

import pytest

from clubpulse.plans import reports

READ_REPORTS = [name for name in dir(reports)
                if callable(getattr(reports, name)) and not name.startswith("_")
                and getattr(getattr(reports, name), "__module__", "") == reports.__name__
                and name not in ("tables", "churn_risk", "no_show_prediction")]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_REPORTS)
def test_no_python_and_no_pairwise_join(spark, small_dir, name):
    plan = plan_text(getattr(reports, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_lookback_pushed_to_scan(spark, small_dir):
    df = reports.weekly_compliance(spark, small_dir)
    scan = [line for line in plan_text(df).splitlines() if "checkins.parquet" in line][0]
    pushed = scan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(status,A)" in pushed and "GreaterThanOrEqual(ts," in pushed


def test_projection_pruned(spark, small_dir):
    plan = plan_text(reports.weekly_checkins(spark, small_dir))
    scan = [line for line in plan.splitlines() if "checkins.parquet" in line][0]
    assert "note" not in scan
