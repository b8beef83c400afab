"""Run-log and registry jobs against reference SQL, plus the latest-call rules."""

from __future__ import annotations

import pytest

from runway.operators import registry, runs
from runway.plans import tracking as jobs
from tests.oracle import assert_same

CASES = [
    ("experiment_overview", jobs.EXPERIMENT_OVERVIEW_SQL),
    ("registered_models", jobs.REGISTERED_MODELS_SQL),
    ("latest_model_version", jobs.LATEST_VERSIONS_SQL),
    ("latest_version_by_stage", jobs.LATEST_VERSIONS_BY_STAGE_SQL),
    ("resolve_artifacts", jobs.ARTIFACT_PATHS_SQL),
    ("fetch_latest_model", jobs.LATEST_MODEL_FILES_SQL),
    ("orphan_versions", jobs.ORPHAN_VERSIONS_SQL),
    ("run_summary", jobs.RUN_SUMMARY_SQL),
    ("model_lineage", jobs.MODEL_LINEAGE_SQL),
    ("run_metric_history", jobs.METRIC_HISTORY_SQL),
    ("best_run_per_experiment", jobs.BEST_RUNS_SQL),
    ("experiment_leaderboard", jobs.LEADERBOARD_SQL),
    ("runs_search", jobs.RUNS_SEARCH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_sql(spark, sf_small, odd_dir, name, sql):
    for folder in (sf_small, odd_dir):
        assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def test_run_log_dedup_is_idempotent(spark, odd_dir, scratch):
    out = jobs.run_log_dedup(spark, odd_dir, scratch + "/log", loads=3)
    assert_same(out, odd_dir, jobs.DISTINCT_CALLS_SQL)


def test_latest_call_wins_by_ts_then_seq(spark):
    log = spark.createDataFrame([
        ("r1", "param", "a", "old", None, None, 1, 1),
        ("r1", "param", "a", "new", None, None, 2, 2),
        ("r1", "param", "a", "tie-low", None, None, 3, 3),
        ("r1", "param", "a", "tie-high", None, None, 3, 4),
        ("r1", "metric", "m", None, 0.5, 1, 1, 5),
        ("r1", "metric", "m", None, 0.5, 1, 1, 5),
    ], "run_id string, kind string, key string, value string, num_value double, step bigint, "
       "ts int, seq bigint").selectExpr("*", "timestamp_seconds(ts) as t").drop("ts") \
        .withColumnRenamed("t", "ts")
    out = runs.run_maps(log).collect()[0]
    assert out["params"] == {"a": "tie-high"}
    assert out["metrics"] == {"m": 0.5}
    assert out["tags"] == {}


def test_version_order_is_numeric(spark):
    v = spark.createDataFrame([("m", 2, "r", "s3://b/7/r/artifacts/model"),
                               ("m", 10, "r", "s3://b/7/r/artifacts/model")],
                              "name string, version int, run_id string, source string")
    assert registry.latest_model_version(v).collect()[0]["version"] == 10
    res = registry.resolve_model(v).collect()[0]
    assert res["experiment_id"] == "7"
    assert res["model_path"] == "/7/r/artifacts/model/model.pkl"
