"""Experiment tracking as tables: runs and the log of their tags, params and metrics.

``run_log`` holds one row per logging call (``kind`` tag, param or metric). A key
logged several times keeps the value of the latest call, by ``ts`` then ``seq``;
exact repeats of a call (same ``seq``) change nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window, functions as F

from runway.functions.latest import latest, real

KINDS = ("tag", "param", "metric")


def latest_values(run_log: DataFrame) -> DataFrame:
    """One row per (run_id, kind, key): the latest ``value`` and ``num_value``."""
    return (run_log.groupBy("run_id", "kind", "key")
            .agg(latest(F.struct("value", "num_value")).alias("v"))
            .select("run_id", "kind", "key", F.col("v.value").alias("value"),
                    F.col("v.num_value").alias("num_value")))


def _kind_map(kind: str, value_col: str):
    entry = F.when(F.col("kind") == kind, F.struct(F.col("key"), F.col(value_col)))
    return F.map_from_entries(F.collect_list(entry))


def run_maps(run_log: DataFrame) -> DataFrame:
    """One row per run_id with ``tags``, ``params`` (text) and ``metrics`` (double) maps.

    A run without entries of a kind gets an empty map. The per-run collection holds
    one entry per distinct key, since repeated calls were already reduced.
    """
    return (latest_values(run_log).groupBy("run_id").agg(
        _kind_map("tag", "value").alias("tags"),
        _kind_map("param", "value").alias("params"),
        _kind_map("metric", "num_value").alias("metrics")))


def run_summary(run_log: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per logged run: its experiment (NULL if unknown) and latest tags, params, metrics."""
    maps = run_maps(run_log)
    exp = runs.select("run_id", "experiment_id")
    return (maps.join(exp, "run_id", "left")
            .select("experiment_id", "run_id", "tags", "params", "metrics"))


def run_metric_history(run_log: DataFrame) -> DataFrame:
    """Per run and metric key: points, distinct steps, first and last value, least and greatest.

    First and last follow (step, ts, seq). Least and greatest skip NaN. Exact repeated
    calls share a ``seq`` and are counted once.
    """
    order = F.struct("step", "ts", "seq")
    return (run_log.where(F.col("kind") == "metric").groupBy("run_id", "key").agg(
        F.count_distinct("seq").alias("points"),
        F.count_distinct("step").alias("steps"),
        F.min_by("num_value", order).alias("first_value"),
        F.max_by("num_value", order).alias("last_value"),
        F.min(real("num_value")).alias("min_value"),
        F.max(real("num_value")).alias("max_value"),
    ).select("run_id", "key", F.col("points").cast("bigint"), F.col("steps").cast("bigint"),
             "first_value", "last_value", "min_value", "max_value"))


def metric_values(run_log: DataFrame, metric: str) -> DataFrame:
    """Latest value of one metric key per run: (run_id, value)."""
    return (run_log.where((F.col("kind") == "metric") & (F.col("key") == metric))
            .groupBy("run_id").agg(latest("num_value").alias("value")))


def _candidates(runs: DataFrame, run_log: DataFrame, metric: str) -> DataFrame:
    vals = metric_values(run_log, metric).where(F.col("value").isNotNull() & ~F.isnan("value"))
    active = runs.where(F.col("lifecycle_stage") == "active").select(
        "experiment_id", "run_id", "run_name", "start_time")
    return active.join(vals, "run_id")


def best_run_per_experiment(runs: DataFrame, run_log: DataFrame,
                            metric: str = "training_accuracy_score") -> DataFrame:
    """The active run with the highest value of ``metric`` in each experiment.

    Ties go to the earlier start_time, then the lower run_id. Picked with one mergeable
    ``min_by`` per experiment, so a large experiment is reduced map-side.
    """
    cand = _candidates(runs, run_log, metric)
    best = F.min_by(F.struct("run_id", "run_name", "value"),
                    F.struct(-F.col("value"), F.col("start_time"), F.col("run_id")))
    return (cand.groupBy("experiment_id").agg(best.alias("b"))
            .select("experiment_id", "b.run_id", "b.run_name", "b.value"))


def experiment_leaderboard(runs: DataFrame, run_log: DataFrame,
                           metric: str = "training_accuracy_score", k: int = 10) -> DataFrame:
    """The top ``k`` active runs of each experiment by ``metric``, ranked 1..k.

    ``row_number() <= k`` lets Spark keep only k rows per experiment in each task
    before the shuffle (window group limit), so a large experiment stays cheap.
    """
    cand = _candidates(runs, run_log, metric)
    w = Window.partitionBy("experiment_id").orderBy(
        F.col("value").desc(), F.col("start_time").asc(), F.col("run_id").asc())
    return (cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("experiment_id", F.col("rank").cast("int"), "run_id", "run_name", "value"))


def runs_search(runs: DataFrame, run_log: DataFrame, experiment_id: str,
                params: Mapping[str, str] | None = None, tags: Mapping[str, str] | None = None,
                status: str = "FINISHED", lifecycle_stage: str = "active") -> DataFrame:
    """Runs of ``experiment_id`` whose latest param and tag values equal the given text."""
    wanted = [("param", k, v) for k, v in (params or {}).items()] + \
             [("tag", k, v) for k, v in (tags or {}).items()]
    base = runs.where((F.col("experiment_id") == experiment_id) & (F.col("status") == status)
                      & (F.col("lifecycle_stage") == lifecycle_stage))
    out = base.select("run_id", "run_name", "user_id", "start_time")
    if not wanted:
        return out
    cond = None
    for kind, key, _ in wanted:
        c = (F.col("kind") == kind) & (F.col("key") == key)
        cond = c if cond is None else cond | c
    lv = latest_values(run_log.where(cond))
    hit = None
    for kind, key, val in wanted:
        c = (F.col("kind") == kind) & (F.col("key") == key) & (F.col("value") == val)
        hit = c if hit is None else hit | c
    matched = (lv.where(hit).groupBy("run_id").agg(F.count(F.lit(1)).alias("hits"))
               .where(F.col("hits") == len(wanted)).select("run_id"))
    return out.join(matched, "run_id", "left_semi")


def experiment_overview(runs: DataFrame) -> DataFrame:
    """Per experiment: runs by lifecycle stage and status, distinct users, first and last start."""
    def n(cond):
        return F.count(F.when(cond, F.lit(1)))
    return runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        n(F.col("lifecycle_stage") == "active").alias("active"),
        n(F.col("lifecycle_stage") == "deleted").alias("deleted"),
        n(F.col("status") == "FINISHED").alias("finished"),
        n(F.col("status") == "FAILED").alias("failed"),
        n(F.col("status") == "RUNNING").alias("running"),
        n(F.col("status") == "KILLED").alias("killed"),
        F.count_distinct("user_id").alias("users"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    ).select("experiment_id", *[F.col(c).cast("bigint") for c in
                                ("runs", "active", "deleted", "finished", "failed", "running",
                                 "killed", "users")], "first_start", "last_start")


def dedup_calls(run_log: DataFrame) -> DataFrame:
    """Each logging call once: retried calls repeat their ``seq`` with identical values."""
    return run_log.dropDuplicates(["seq"])
