"""Experiment-run and model-registry jobs over a folder of tables.

Tables: ``runs``, ``run_log`` (one row per logging call) and ``model_versions``.
Each job is a function of ``(spark, tables_dir)``; the SQL constants state what a job
returns, in plain SQL over the same tables, and tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runway.operators import registry, runs as runs_ops
from runway.plans.artifacts import fetch_files
from runway.session import new_work_dir
from runway.sources import keyed
from runway.sources.tables import read_table

# Latest logging call per (run, kind, key), used by several statements below.
_LATEST_CALLS = """
latest AS (
  SELECT run_id, kind, key, value, num_value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, kind, key ORDER BY ts DESC, seq DESC) AS rn
    FROM run_log) WHERE rn = 1)
"""

EXPERIMENT_OVERVIEW_SQL = """
SELECT experiment_id, count(*)::BIGINT AS runs,
  count(*) FILTER (WHERE lifecycle_stage = 'active')::BIGINT AS active,
  count(*) FILTER (WHERE lifecycle_stage = 'deleted')::BIGINT AS deleted,
  count(*) FILTER (WHERE status = 'FINISHED')::BIGINT AS finished,
  count(*) FILTER (WHERE status = 'FAILED')::BIGINT AS failed,
  count(*) FILTER (WHERE status = 'RUNNING')::BIGINT AS running,
  count(*) FILTER (WHERE status = 'KILLED')::BIGINT AS killed,
  count(DISTINCT user_id)::BIGINT AS users,
  min(start_time) AS first_start, max(start_time) AS last_start
FROM runs GROUP BY experiment_id
"""

REGISTERED_MODELS_SQL = """
SELECT name, count(DISTINCT version)::BIGINT AS versions,
  count(DISTINCT version) FILTER (WHERE status = 'READY')::BIGINT AS ready_versions,
  max(version) AS latest_version,
  max(version) FILTER (WHERE current_stage = 'Production') AS production_version,
  max(last_updated_time) AS last_updated
FROM model_versions GROUP BY name
"""

LATEST_VERSIONS_SQL = """
SELECT DISTINCT name, version, run_id, source FROM model_versions m
WHERE version = (SELECT max(version) FROM model_versions x WHERE x.name = m.name)
"""

LATEST_VERSIONS_BY_STAGE_SQL = """
SELECT DISTINCT name, current_stage, version, run_id, source, status FROM model_versions m
WHERE version = (SELECT max(version) FROM model_versions x
                 WHERE x.name = m.name AND x.current_stage = m.current_stage)
"""

_EXPERIMENT_OF_SOURCE = """CASE
  WHEN regexp_matches(source, '^s3://[^/]*/([^/]+)') THEN regexp_extract(source, '^s3://[^/]*/([^/]+)', 1)
  WHEN regexp_matches(source, '^artifacts:/([^/]+)') THEN regexp_extract(source, '^artifacts:/([^/]+)', 1)
END"""

ARTIFACT_PATHS_SQL = f"""
WITH v AS (SELECT DISTINCT name, version, run_id, {_EXPERIMENT_OF_SOURCE} AS experiment_id
           FROM model_versions)
SELECT name, version, run_id, experiment_id, f.file,
       '/' || experiment_id || '/' || run_id || '/artifacts/model/' || f.file AS path
FROM v, (VALUES ('model.pkl'), ('requirements.txt')) f(file)
"""

LATEST_MODEL_FILES_SQL = f"""
WITH v AS (SELECT DISTINCT name, version, run_id, {_EXPERIMENT_OF_SOURCE} AS experiment_id
           FROM model_versions m
           WHERE version = (SELECT max(version) FROM model_versions x WHERE x.name = m.name))
SELECT name, version, run_id, experiment_id,
       '/' || experiment_id || '/' || run_id || '/artifacts/model/model.pkl' AS model_path,
       '/' || experiment_id || '/' || run_id || '/artifacts/model/requirements.txt' AS requirements_path
FROM v
"""

ORPHAN_VERSIONS_SQL = """
SELECT * FROM (
  SELECT v.name, v.version, v.run_id, CASE
    WHEN v.run_id IS NULL THEN 'no_run_id'
    WHEN r.run_id IS NULL THEN 'run_missing'
    WHEN r.lifecycle_stage = 'deleted' THEN 'run_deleted'
    WHEN r.status <> 'FINISHED' THEN 'run_unfinished' END AS problem
  FROM (SELECT DISTINCT name, version, run_id FROM model_versions) v
  LEFT JOIN runs r ON v.run_id = r.run_id)
WHERE problem IS NOT NULL
"""

RUN_SUMMARY_SQL = f"""
WITH {_LATEST_CALLS},
maps AS (
  SELECT run_id,
    map_from_entries(coalesce(list({{'k': key, 'v': value}}) FILTER (WHERE kind = 'tag'), [])) AS tags,
    map_from_entries(coalesce(list({{'k': key, 'v': value}}) FILTER (WHERE kind = 'param'), [])) AS params,
    map_from_entries(coalesce(list({{'k': key, 'v': num_value}}) FILTER (WHERE kind = 'metric'), [])) AS metrics
  FROM latest GROUP BY run_id)
SELECT r.experiment_id, m.run_id, m.tags, m.params, m.metrics
FROM maps m LEFT JOIN runs r ON m.run_id = r.run_id
"""

MODEL_LINEAGE_SQL = f"""
WITH {_LATEST_CALLS},
maps AS (
  SELECT run_id,
    map_from_entries(coalesce(list({{'k': key, 'v': value}}) FILTER (WHERE kind = 'param'), [])) AS params,
    map_from_entries(coalesce(list({{'k': key, 'v': num_value}}) FILTER (WHERE kind = 'metric'), [])) AS metrics
  FROM latest GROUP BY run_id),
v AS (SELECT DISTINCT name, version, run_id FROM model_versions)
SELECT v.name, v.version, v.run_id, r.experiment_id, r.status AS run_status, r.lifecycle_stage,
  CASE WHEN v.run_id IS NOT NULL THEN coalesce(m.params, MAP {{}}) END AS params,
  CASE WHEN v.run_id IS NOT NULL THEN coalesce(m.metrics, MAP {{}}) END AS metrics
FROM v LEFT JOIN runs r ON v.run_id = r.run_id LEFT JOIN maps m ON v.run_id = m.run_id
"""

METRIC_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM run_log WHERE kind = 'metric'),
o AS (SELECT *,
  row_number() OVER (PARTITION BY run_id, key ORDER BY step ASC NULLS FIRST, ts, seq) AS a,
  row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC NULLS LAST, ts DESC, seq DESC) AS b
  FROM m)
SELECT run_id, key, count(*)::BIGINT AS points, count(DISTINCT step)::BIGINT AS steps,
  max(num_value) FILTER (WHERE a = 1) AS first_value,
  max(num_value) FILTER (WHERE b = 1) AS last_value,
  min(num_value) FILTER (WHERE isfinite(num_value) OR isinf(num_value)) AS min_value,
  max(num_value) FILTER (WHERE isfinite(num_value) OR isinf(num_value)) AS max_value
FROM o GROUP BY run_id, key
"""

_CANDIDATE_RUNS = """
v AS (SELECT run_id, num_value AS value FROM (
        SELECT run_id, num_value,
               row_number() OVER (PARTITION BY run_id ORDER BY ts DESC, seq DESC) AS rn
        FROM run_log WHERE kind = 'metric' AND key = 'training_accuracy_score')
      WHERE rn = 1 AND (isfinite(num_value) OR isinf(num_value))),
c AS (SELECT r.experiment_id, r.run_id, r.run_name, r.start_time, v.value
      FROM runs r JOIN v ON r.run_id = v.run_id WHERE r.lifecycle_stage = 'active'),
rk AS (SELECT *, row_number() OVER (PARTITION BY experiment_id
                                    ORDER BY value DESC, start_time, run_id) AS rank FROM c)
"""

BEST_RUNS_SQL = f"""
WITH {_CANDIDATE_RUNS}
SELECT experiment_id, run_id, run_name, value FROM rk WHERE rank = 1
"""

LEADERBOARD_SQL = f"""
WITH {_CANDIDATE_RUNS}
SELECT experiment_id, rank::INT AS rank, run_id, run_name, value FROM rk WHERE rank <= 10
"""

RUNS_SEARCH_SQL = """
WITH l AS (
  SELECT run_id, kind, key, value FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, kind, key ORDER BY ts DESC, seq DESC) AS rn
    FROM run_log WHERE (kind = 'param' AND key = 'max_depth') OR (kind = 'tag' AND key = 'estimator_name'))
  WHERE rn = 1),
m AS (SELECT run_id FROM l
      WHERE (kind = 'param' AND key = 'max_depth' AND value = '5')
         OR (kind = 'tag' AND key = 'estimator_name' AND value = 'DecisionTreeClassifier')
      GROUP BY run_id HAVING count(*) = 2)
SELECT r.run_id, r.run_name, r.user_id, r.start_time FROM runs r JOIN m ON r.run_id = m.run_id
WHERE r.experiment_id = '1' AND r.status = 'FINISHED' AND r.lifecycle_stage = 'active'
"""

DISTINCT_CALLS_SQL = "SELECT DISTINCT * FROM run_log"


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def experiment_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of every experiment by lifecycle stage and status, users and start times."""
    return runs_ops.experiment_overview(_t(spark, tables_dir, "runs"))


def registered_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered model name with version counts, latest and production versions."""
    return registry.registered_models(_t(spark, tables_dir, "model_versions"))


def latest_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest (highest integer) version of every model name."""
    return registry.latest_model_version(_t(spark, tables_dir, "model_versions"))


def latest_version_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every model name in each registry stage."""
    return registry.latest_version_by_stage(_t(spark, tables_dir, "model_versions"))


def resolve_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment and storage paths of both stored files of every model version."""
    return registry.resolve_artifacts(_t(spark, tables_dir, "model_versions"))


def fetch_latest_model(spark: SparkSession, tables_dir: str, version: int | None = None,
                       artifact_root: str | None = None, dest: str | None = None) -> DataFrame:
    """Resolve every model name to ``version`` (default its latest) and locate its files.

    With ``artifact_root`` and ``dest``, the two files of each resolved version are
    copied from the artifact store to ``dest``; versions with a missing file are printed.
    """
    resolved = registry.resolve_model(_t(spark, tables_dir, "model_versions"), version)
    if artifact_root and dest:
        missing = fetch_files(resolved, artifact_root, dest)
        for row in missing:
            print(f"missing files for {row['name']} version {row['version']}: {row['missing']}")
    return resolved


def orphan_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model versions whose training run is missing, deleted or unfinished."""
    return registry.orphan_versions(_t(spark, tables_dir, "model_versions"),
                                    _t(spark, tables_dir, "runs"))


def model_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model version with its run's experiment, status, params and metrics."""
    return registry.model_lineage(_t(spark, tables_dir, "model_versions"),
                                  _t(spark, tables_dir, "runs"), _t(spark, tables_dir, "run_log"))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per logged run with its latest tags, params and metrics as maps."""
    return runs_ops.run_summary(_t(spark, tables_dir, "run_log"), _t(spark, tables_dir, "runs"))


def run_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged history of every metric of every run, summarised."""
    return runs_ops.run_metric_history(_t(spark, tables_dir, "run_log"))


def best_run_per_experiment(spark: SparkSession, tables_dir: str,
                            metric: str = "training_accuracy_score") -> DataFrame:
    """The best active run of each experiment by ``metric`` (higher is better)."""
    return runs_ops.best_run_per_experiment(_t(spark, tables_dir, "runs"),
                                            _t(spark, tables_dir, "run_log"), metric)


def experiment_leaderboard(spark: SparkSession, tables_dir: str,
                           metric: str = "training_accuracy_score", k: int = 10) -> DataFrame:
    """The top ``k`` active runs of every experiment by ``metric``."""
    return runs_ops.experiment_leaderboard(_t(spark, tables_dir, "runs"),
                                           _t(spark, tables_dir, "run_log"), metric, k)


def runs_search(spark: SparkSession, tables_dir: str, experiment_id: str = "1",
                params: dict | None = None, tags: dict | None = None) -> DataFrame:
    """Finished active runs of an experiment whose latest params and tags equal the given text."""
    params = {"max_depth": "5"} if params is None else params
    tags = {"estimator_name": "DecisionTreeClassifier"} if tags is None else tags
    return runs_ops.runs_search(_t(spark, tables_dir, "runs"), _t(spark, tables_dir, "run_log"),
                                experiment_id, params, tags)


def run_log_dedup(spark: SparkSession, tables_dir: str, table: str | None = None,
                  loads: int = 2) -> DataFrame:
    """Merge the run log into a stored log keyed by ``seq``, ``loads`` times; read it back.

    Each load appends only calls whose ``seq`` is not stored yet, so repeated loads
    (retries, reruns after a stop) add nothing.
    """
    log = _t(spark, tables_dir, "run_log")
    table = table or new_work_dir(spark, "run-log")
    for _ in range(loads):
        keyed.append_new_keys(spark, log, table, ["seq"])
    return spark.read.schema(log.schema).parquet(table)


def read_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log with each logging call once."""
    return runs_ops.dedup_calls(_t(spark, tables_dir, "run_log"))

