"""Scoring jobs: requests answered with registered trees, samples scored, trees evaluated.

Each job is a function of ``(spark, tables_dir)``. Jobs that take a stored model use
``model_name`` and ``version``; left out, they use the first model name in
alphabetical order at its highest stored version.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F

from runway.functions import trees as T
from runway.operators import drift, registry, scoring, serving, stored_trees
from runway.session import new_work_dir
from runway.sources import parquet
from runway.sources.tables import read_table

SCORE_SCHEMA = ("sample_id bigint, dataset string, model_name string, version int, "
                "probability array<double>, prediction_index int, prediction_label int")

REQUEST_SUMMARY_SQL = """
SELECT request_id, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_min(deployment, ts) AS deployment, arg_min(payload, ts) AS payload,
       count(*)::BIGINT AS deliveries
FROM requests GROUP BY request_id
"""

DAILY_REQUESTS_SQL = """
SELECT deployment, CAST(ts AS DATE) AS day, count(*)::BIGINT AS requests,
       count(DISTINCT request_id)::BIGINT AS distinct_ids
FROM requests GROUP BY ALL
"""


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def default_model(nodes: DataFrame) -> tuple[str, int]:
    """The first stored model name alphabetically, at its highest stored version."""
    row = (nodes.groupBy("model_name").agg(F.max("version").alias("version"))
           .orderBy("model_name").limit(1).collect())
    if not row:
        raise ValueError("no stored trees")
    return row[0]["model_name"], row[0]["version"]


class StoredTree(NamedTuple):
    """One stored model version: its nodes (``scoring_nodes``) and classes, without key columns."""

    model_name: str
    version: int
    nodes: DataFrame
    classes: DataFrame


def stored_tree(spark: SparkSession, tables_dir: str, model_name: str | None = None,
                version: int | None = None) -> StoredTree | None:
    """One stored tree, or None; the version defaults to the highest registered one."""
    nodes = _t(spark, tables_dir, "tree_nodes")
    if model_name is None:
        model_name, version = default_model(nodes)
    if version is None:
        mv = _t(spark, tables_dir, "model_versions").where(F.col("name") == model_name)
        version = mv.agg(F.max("version")).collect()[0][0]
    chosen = (F.col("model_name") == model_name) & (F.col("version") == F.lit(version))
    nodes = nodes.where(chosen).drop(*T.MODEL)
    if nodes.isEmpty():
        return None
    classes = _t(spark, tables_dir, "tree_classes").where(chosen).drop(*T.MODEL)
    return StoredTree(model_name, version, T.scoring_nodes(nodes, classes, []), classes)


def _served(spark, tables_dir):
    return serving.resolve_served_models(_t(spark, tables_dir, "model_versions"),
                                         _t(spark, tables_dir, "tree_nodes"),
                                         _t(spark, tables_dir, "tree_classes"))


def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's JSON matrix as one row per feature vector, or one error row."""
    return serving.decode_requests(_t(spark, tables_dir, "requests"))


def encode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A JSON response (probabilities per matrix row, or an error) for every request."""
    scored = serving.score_requests(_t(spark, tables_dir, "requests"), _served(spark, tables_dir))
    return serving.encode_responses(scored)


def batch_serve_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer all requests in one batch; write responses, with failed requests quarantined.

    One pass writes ``out_dir/outcome=ok`` and ``out_dir/outcome=error``: together the
    response table, and the error part (which keeps the request payload) the quarantine.
    """
    requests = _t(spark, tables_dir, "requests")
    scored = serving.score_requests(requests, _served(spark, tables_dir))
    out = scored.select(
        "request_id", "ts", "deployment", "version", serving.response_json(scored).alias("response"),
        F.when(F.col("error").isNotNull(), F.col("payload")).alias("payload"),
        F.when(F.col("error").isNull(), "ok").otherwise("error").alias("outcome"))
    out_dir = out_dir or new_work_dir(spark, "responses")
    parquet.overwrite_partitioned(out, out_dir, "outcome")
    return spark.read.schema(out.schema).parquet(out_dir).select("request_id", "ts", "deployment", "version", "response")


def replay_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which predictions change between each deployment's previous and newest model version."""
    classes = _t(spark, tables_dir, "tree_classes")
    rollouts = serving.resolve_rollouts(_t(spark, tables_dir, "model_versions"), _t(spark, tables_dir, "tree_nodes"), classes)
    return serving.replay_versions(_t(spark, tables_dir, "requests"), rollouts, classes)


def request_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and faulty requests per deployment and fault kind."""
    return serving.request_validation_report(_t(spark, tables_dir, "requests"))


def request_dedup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Collapse retried deliveries into one record per request, merged into a stored table.

    The table holds each delivery by request and arrival, so batches may come in any order,
    overlap, or be loaded again.
    """
    deliveries = serving.request_deliveries(_t(spark, tables_dir, "requests"))
    table = table or new_work_dir(spark, "requests-dedup")
    deliveries.write.mode("append").parquet(table)
    return serving.merge_deliveries(spark.read.schema(deliveries.schema).parquet(table))


def request_feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature values received per deployment and day."""
    return serving.request_feature_profile(_t(spark, tables_dir, "requests"))


def model_drift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each deployment's requests of a day are from the training set of its serving model."""
    latest = registry.latest_model_version(_t(spark, tables_dir, "model_versions")).select("name", "version")
    datasets = _t(spark, tables_dir, "model_datasets").groupBy("name", "version").agg(F.max("dataset").alias("dataset"))
    models = latest.join(datasets, ["name", "version"], "left").select(F.col("name").alias("deployment"), "version", "dataset")
    return drift.daily_distances(_t(spark, tables_dir, "requests"), models,
                                 scoring.training_rows(_t(spark, tables_dir, "samples")), scoring.FEATURES)


def distinct_requests_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct requests per deployment and day."""
    return serving.distinct_requests_approx(_t(spark, tables_dir, "requests"))


def prediction_distribution_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of each predicted class per deployment."""
    scored = serving.score_requests(_t(spark, tables_dir, "requests"), _served(spark, tables_dir))
    return serving.prediction_distribution_daily(scored)


def predict_proba(spark: SparkSession, tables_dir: str, model_name: str | None = None,
                  version: int | None = None) -> DataFrame:
    """Every sample scored by one stored tree."""
    tree = stored_tree(spark, tables_dir, model_name, version)
    if tree is None:
        raise ValueError(f"no stored tree for {model_name} version {version}")
    return scoring.predict_proba(_t(spark, tables_dir, "samples"), tree.nodes)


def score_registered(spark: SparkSession, tables_dir: str, model_name: str | None = None,
                     version: int | None = None) -> DataFrame:
    """Samples scored with a registered model, by name and optional version.

    A version without a stored tree yields no rows.
    """
    if model_name is None:
        model_name = default_model(_t(spark, tables_dir, "tree_nodes"))[0]
    tree = stored_tree(spark, tables_dir, model_name, version)
    if tree is None:
        return spark.createDataFrame([], SCORE_SCHEMA)
    scored = scoring.predict_proba(_t(spark, tables_dir, "samples"), tree.nodes)
    return scored.select("sample_id", "dataset", F.lit(tree.model_name).alias("model_name"),
                         F.lit(tree.version).cast("int").alias("version"), "probability",
                         "prediction_index", "prediction_label")


def _scored_training(spark, tables_dir, model_name, version):
    tree = stored_tree(spark, tables_dir, model_name, version)
    if tree is None:
        raise ValueError(f"no stored tree for {model_name} version {version}")
    rows = scoring.single_rows(_t(spark, tables_dir, "samples"))
    return scoring.score_weighted(rows, tree.nodes, tree.classes), tree


def classification_metrics(spark: SparkSession, tables_dir: str, model_name: str | None = None,
                           version: int | None = None) -> DataFrame:
    """Accuracy, weighted precision, recall, F1 and log loss of a stored tree per training set."""
    scored, _ = _scored_training(spark, tables_dir, model_name, version)
    return scoring.classification_metrics(scored)


def confusion_matrix(spark: SparkSession, tables_dir: str, model_name: str | None = None,
                     version: int | None = None) -> DataFrame:
    """True against predicted labels of a stored tree per training set."""
    scored, _ = _scored_training(spark, tables_dir, model_name, version)
    return scoring.confusion_matrix(scored)


def roc_auc(spark: SparkSession, tables_dir: str, model_name: str | None = None,
            version: int | None = None) -> DataFrame:
    """One-versus-rest ROC AUC per class of a stored tree per training set."""
    scored, tree = _scored_training(spark, tables_dir, model_name, version)
    return scoring.roc_auc(scored, tree.classes)


def compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model version ranked within its name by accuracy, then log loss."""
    rows = scoring.weighted_rows(_t(spark, tables_dir, "samples"))
    return scoring.compare_models(rows, _t(spark, tables_dir, "tree_nodes"), _t(spark, tables_dir, "tree_classes"))


def tree_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaves of every stored tree with class probabilities and predicted label."""
    return stored_trees.tree_leaves(_t(spark, tables_dir, "tree_nodes"),
                                    _t(spark, tables_dir, "tree_classes"))


def tree_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Structural faults of every stored tree."""
    return stored_trees.tree_validate(_t(spark, tables_dir, "tree_nodes"),
                                      _t(spark, tables_dir, "tree_classes"),
                                      _t(spark, tables_dir, "model_versions"))
