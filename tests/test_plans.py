"""Physical plans: the properties that keep the jobs cheap at large scale."""

from __future__ import annotations

import pytest

from runway.plans import serving, tracking


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["decode_requests", "encode_responses", "predict_proba"])
def test_scoring_runs_without_python_or_shuffle(spark, sf_small, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(serving, job)(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_leaderboard_limits_each_experiment_before_the_shuffle(spark, sf_small):
    plan = _plan(tracking.experiment_leaderboard(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_latest_values_aggregate_map_side(spark, sf_small):
    plan = _plan(tracking.run_summary(spark, sf_small))
    assert "partial_max_by" in plan
