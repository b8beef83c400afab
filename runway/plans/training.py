"""Training jobs over the ``samples`` table: features, label encoding, splits, trees, runs.

Training rows are samples whose x1, x2 and label are neither NULL nor NaN; repeats
count each time. Each job is a function of ``(spark, tables_dir)``; the SQL constants
state what a job returns in plain SQL over the same tables, and tests compare them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from runway.functions.trees import scoring_nodes
from runway.operators import features as feats
from runway.operators import scoring, serving, splits, tree, tuning
from runway.operators.joins import sized_broadcast
from runway.plans import runs_store
from runway.session import materialize, new_work_dir
from runway.sources.tables import read_table

# Hyper-parameters of the tree, as recorded with a tracked run.
TREE_PARAMS = {"max_depth": "5", "criterion": "gini", "min_samples_leaf": "3",
               "min_samples_split": "10"}

SERVED_ROWS = ("request_id bigint, ts timestamp, deployment string, version int, row_index int, "
               "probability array<double>, prediction_label int")

# NaN tests are written as "neither finite nor infinite": some DuckDB builds get isnan()
# wrong outside aggregate filters.
_TRAINING_ROWS = """
t AS (SELECT * FROM samples WHERE (isfinite(x1) OR isinf(x1)) AND (isfinite(x2) OR isinf(x2))
      AND label IS NOT NULL)
"""

FEATURE_VECTORS_SQL = """
SELECT sample_id, dataset, [CAST(x1 AS DOUBLE), CAST(x2 AS DOUBLE)] AS features FROM samples
"""

LINEAR_TARGET_SQL = "SELECT sample_id, dataset, 1 * x1 + 2 * x2 + 3 AS y FROM samples"

LABEL_INDEX_SQL = f"""
WITH {_TRAINING_ROWS}
SELECT dataset, label,
       (row_number() OVER (PARTITION BY dataset ORDER BY label) - 1)::INT AS class_index,
       n::BIGINT AS n
FROM (SELECT dataset, label, count(*) AS n FROM t GROUP BY dataset, label)
"""

CLASS_SHARES_SQL = f"""
WITH {_TRAINING_ROWS},
c AS (SELECT dataset, label, count(*) AS n FROM t GROUP BY dataset, label),
p AS (SELECT dataset, label, n, n / sum(n) OVER (PARTITION BY dataset) AS p FROM c)
SELECT dataset, label, n::BIGINT AS n, p, 1 - sum(p * p) OVER (PARTITION BY dataset) AS gini FROM p
"""

ROOT_SPLIT_GAINS_SQL = f"""
WITH {_TRAINING_ROWS},
v AS (SELECT dataset, 0 AS feature, x1 AS v, label FROM t
      UNION ALL SELECT dataset, 1, x2, label FROM t),
th AS (SELECT dataset, feature,
              (v + lead(v) OVER (PARTITION BY dataset, feature ORDER BY v)) / 2 AS threshold
       FROM (SELECT DISTINCT dataset, feature, v FROM v)),
c AS (SELECT th.dataset, th.feature, th.threshold, v.label,
             count(*) FILTER (WHERE v.v <= th.threshold) AS l,
             count(*) FILTER (WHERE v.v > th.threshold) AS r
      FROM th JOIN v ON th.dataset = v.dataset AND th.feature = v.feature
      WHERE th.threshold IS NOT NULL GROUP BY ALL),
c2 AS (SELECT *, sum(l) OVER w AS nl, sum(r) OVER w AS nr FROM c
       WINDOW w AS (PARTITION BY dataset, feature, threshold)),
g AS (SELECT dataset, feature, threshold, any_value(nl) AS nl, any_value(nr) AS nr,
             1 - sum(((l + r) / (nl + nr)) ^ 2) AS g_all,
             1 - sum((l / nl) ^ 2) AS g_l,
             1 - sum((r / nr) ^ 2) AS g_r
      FROM c2 GROUP BY dataset, feature, threshold)
SELECT dataset, feature, threshold, nl::BIGINT AS n_left, nr::BIGINT AS n_right,
       g_all - nl / (nl + nr) * g_l - nr / (nl + nr) * g_r AS gain,
       nl >= 3 AND nr >= 3 AS allowed
FROM g
"""

BEST_ROOT_SPLIT_SQL = f"""
SELECT dataset, feature, threshold, gain, n_left, n_right FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset
                               ORDER BY round(gain, 12) DESC, feature, threshold) AS rk
  FROM ({ROOT_SPLIT_GAINS_SQL}) WHERE allowed)
WHERE rk = 1
"""

ROW_CHECKS_SQL = """
SELECT sample_id, dataset, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM (SELECT sample_id, dataset, CASE
        WHEN x1 IS NULL OR x2 IS NULL THEN 'null_feature'
        WHEN NOT (isfinite(x1) OR isinf(x1)) OR NOT (isfinite(x2) OR isinf(x2)) THEN 'nan_feature'
        WHEN label IS NULL THEN 'null_label' END AS reason FROM samples)
"""


def _samples(spark, tables_dir):
    return read_table(spark, tables_dir, "samples")


def _training(spark, tables_dir):
    return scoring.training_rows(_samples(spark, tables_dir))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positional feature vector [x1, x2] of every sample."""
    return feats.assemble_features(_samples(spark, tables_dir))


def linear_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target y = x1 + 2*x2 + 3 of every sample."""
    return feats.linear_target(_samples(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels of each training set numbered in ascending order."""
    return feats.encode_labels(_training(spark, tables_dir))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class counts, shares and Gini impurity of each training set."""
    return feats.class_distribution(_training(spark, tables_dir))


def _root_candidates(spark, tables_dir):
    rows = _training(spark, tables_dir)
    classes = feats.encode_labels(rows)
    k = classes.agg(F.max("class_index")).collect()[0][0]
    data = feats.with_class_index(rows, classes)
    return splits.split_candidates(data, ["dataset"], scoring.FEATURES, "class_index",
                                   (k or 0) + 1, min_leaf=3)


def split_gain_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate root split of each training set with its Gini gain."""
    return _root_candidates(spark, tables_dir).select(
        "dataset", "feature", "threshold", "n_left", "n_right", "gain", "allowed")


def best_gini_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best root split of each training set over x1 and x2."""
    return splits.best_splits(_root_candidates(spark, tables_dir), ["dataset"]).select(
        "dataset", "feature", "threshold", "gain", "n_left", "n_right")


def tree_fit(spark: SparkSession, tables_dir: str, max_depth: int = 5, min_leaf: int = 3,
             min_split: int = 10) -> DataFrame:
    """One Gini tree per training set (depth 5, 3 rows per leaf, 10 rows to split)."""
    nodes, _ = tree.fit_trees(_training(spark, tables_dir), max_depth=max_depth,
                              min_leaf=min_leaf, min_split=min_split)
    return nodes.select(*tree.NODE_COLUMNS)


def tree_fit_binned(spark: SparkSession, tables_dir: str, max_bins: int = 32) -> DataFrame:
    """The Gini tree with thresholds limited to approximate quantile bin edges per feature."""
    nodes, _ = tree.fit_trees(_training(spark, tables_dir), max_bins=max_bins)
    return nodes.select(*tree.NODE_COLUMNS)


def tree_fit_mllib(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree per training set from Spark MLlib's binned learner."""
    return tree.fit_trees_mllib(_training(spark, tables_dir))


def _fit_and_score(spark, rows):
    nodes, classes = tree.fit_trees(rows)
    trees = scoring_nodes(tree.with_children(nodes), classes, ["dataset"])
    return nodes, classes, scoring.score_weighted(scoring.single_rows(rows), trees, classes, ["dataset"])


def train_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the tree on each training set and report its metrics on the same rows."""
    _, _, scored = _fit_and_score(spark, _training(spark, tables_dir))
    return scoring.classification_metrics(scored)


def training_rows_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each sample marked valid or rejected; rejected rows are written to a quarantine folder."""
    checked = feats.training_rows_validate(_samples(spark, tables_dir))
    out_dir = out_dir or new_work_dir(spark, "samples-quarantine")
    checked.where(F.col("status") == "rejected").write.mode("overwrite").parquet(out_dir)
    return checked


def feature_quantile_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate decile edges of x1, x2 and x3 per training set."""
    return feats.feature_quantile_bins(_samples(spark, tables_dir))


def tune_tree(spark: SparkSession, tables_dir: str, depths: Sequence[int] = (3, 5, 8),
              leaf_sizes: Sequence[int] = (1, 3, 5), folds: int = 5) -> DataFrame:
    """Depth and leaf size of each training set's tree, ranked by cross-validated accuracy."""
    rows = _training(spark, tables_dir).withColumn("fold", F.pmod("sample_id", F.lit(folds)))
    return tuning.cross_validated(rows, depths, leaf_sizes)


# What a run logs about its tree, by the names that the tracking tables use.
LOGGED_METRICS = {"training_accuracy_score": "accuracy", "training_precision_score": "weighted_precision",
                  "training_recall_score": "weighted_recall", "training_f1_score": "weighted_f1",
                  "training_log_loss": "log_loss"}


def train_and_record(rows: DataFrame, models: DataFrame, versions: DataFrame, store: str, experiment_id: str) -> tuple[DataFrame, DataFrame]:
    """Fit a tree on each training set in ``rows`` and record it for the ``models`` (name, dataset) that use it.

    ``versions`` holds the versions that the names have already. Models whose training set has no rows are
    skipped. Returns the new versions (see ``runs_store.next_versions``) and each training set's metrics.
    """
    nodes, classes, scored = _fit_and_score(rows.sparkSession, rows)
    metrics = materialize(scoring.classification_metrics(scored).select(
        "dataset", *(F.col(column).alias(name) for name, column in LOGGED_METRICS.items())), "metrics")
    fitted = runs_store.next_versions(models.join(metrics.select("dataset"), "dataset", "left_semi"), versions, experiment_id)
    runs_store.record_models(fitted, store, TREE_PARAMS, metrics, nodes, classes)
    return fitted, metrics


def train_and_log_run(spark: SparkSession, tables_dir: str, dataset: str = "baseline",
                      store: str | None = None, experiment_id: str = "0",
                      model_name: str | None = None) -> DataFrame:
    """Train on one training set and record a tracked run, its log and a registered model.

    Records go to ``store`` (see ``runs_store``), all of them or none.
    """
    store = store or new_work_dir(spark, "tracking")
    rows = _training(spark, tables_dir).where(F.col("dataset") == dataset)
    if rows.isEmpty():
        raise ValueError(f"no training rows in dataset {dataset!r}")
    models = spark.createDataFrame([(model_name or f"{dataset}-tree", dataset)], "name string, dataset string")
    fitted, metrics = train_and_record(rows, models, runs_store.known_versions(spark, store), store, experiment_id)

    def as_map(pairs):
        return F.create_map(*(F.lit(x) if isinstance(x, str) else x for pair in pairs for x in pair))

    return fitted.join(metrics, "dataset").select(
        "run_id", "experiment_id", as_map(TREE_PARAMS.items()).alias("params"),
        as_map((name, F.col(name)) for name in LOGGED_METRICS).alias("metrics"))


def serving_datasets(model_datasets: DataFrame) -> DataFrame:
    """(name, dataset): the training set of each name's highest version."""
    return model_datasets.groupBy("name").agg(F.max_by("dataset", "version").alias("dataset"))


def retrain_and_serve(spark: SparkSession, tables_dir: str, store: str | None = None, experiment_id: str = "0") -> DataFrame:
    """Retrain every model, register it as its next version, and answer the requests with what the registry returns.

    All trees are fitted in the same passes over ``samples``. The versions and their trees are then
    read back from ``store``. One row per matrix row of each valid request to a retrained model.
    """
    store = store or new_work_dir(spark, "registry")
    models = materialize(serving_datasets(read_table(spark, tables_dir, "model_datasets")), "retrained")
    rows = _training(spark, tables_dir).join(sized_broadcast(models.select("dataset").distinct()), "dataset", "left_semi")
    registered = read_table(spark, tables_dir, "model_versions").select(*runs_store.VERSION_COLUMNS)
    train_and_record(rows, models, registered.union(runs_store.known_versions(spark, store)), store, experiment_id)

    versions = runs_store.known_versions(spark, store)
    if versions.isEmpty():
        return spark.createDataFrame([], SERVED_ROWS)
    nodes, classes = runs_store.load_models(spark, store, versions)
    served = serving.resolve_served_models(versions, nodes, classes)
    requests = read_table(spark, tables_dir, "requests").join(sized_broadcast(served.select("deployment")), "deployment", "left_semi")
    answers = serving.scored_rows(serving.score_requests(requests, served)).where("error is null")
    labels = classes.select(F.col("model_name").alias("deployment"), F.col("class_index").alias("prediction_index"), F.col("label").alias("prediction_label"))
    return answers.join(sized_broadcast(labels), ["deployment", "prediction_index"], "left").select(
        "request_id", "ts", "deployment", "version", "row_index", "probability", "prediction_label")
