"""Recording trained trees as tracked runs and registered model versions.

A store folder holds the tables ``runs``, ``run_log``, ``tree_nodes``, ``tree_classes`` and
``model_versions`` in the layout that the tracking and serving jobs read, so it can be passed to
them as their tables folder. Each tree is also stored under its run's artifact path,
``artifacts/<experiment>/<run>/artifacts/model``, from where ``load_models`` takes it.

All records of one training are one commit (``runway.sources.commits``), made after the
artifacts are in place: a stop at any moment leaves no version without its run or files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from runway.functions.trees import MODEL
from runway.operators import registry
from runway.operators.joins import sized_broadcast
from runway.operators.tree import with_children
from runway.session import materialize
from runway.sources.commits import committed_folders, write_commit
from runway.sources.keyed import _fs

FILES = ("nodes.parquet", "classes.parquet")
VERSION_COLUMNS = ("name", "version", "run_id", "source")


def known_versions(spark: SparkSession, store: str) -> DataFrame:
    """Registered versions in ``store``: name, version, run_id and source; none in a new store."""
    folders = committed_folders(spark, store, "model_versions")
    if not folders:
        return spark.createDataFrame([], "name string, version int, run_id string, source string")
    return spark.read.parquet(*folders).select(*VERSION_COLUMNS)


def next_versions(models: DataFrame, versions: DataFrame, experiment_id: str) -> DataFrame:
    """``models`` (name, dataset) with a new run_id each and the version after the highest in ``versions``.

    Written once, because run ids are random.
    """
    highest = versions.groupBy("name").agg(F.max("version").alias("highest"))
    return materialize(models.join(highest, "name", "left").select(
        "name", "dataset", (F.coalesce("highest", F.lit(0)) + 1).cast("int").alias("version"),
        F.replace(F.expr("uuid()"), F.lit("-"), F.lit("")).alias("run_id"), F.lit(experiment_id).alias("experiment_id")), "new-versions")


def _artifact_folder(experiment_id: str, run_id: str) -> str:
    return f"{experiment_id}/{run_id}/artifacts/model"


def _store_artifacts(rows: DataFrame, models: DataFrame, store: str, file: str) -> None:
    """Write each run's rows to its artifact path: one job for all runs, then a rename per run."""
    staged = f"{store}/_staging/{uuid.uuid4().hex}"
    rows.repartition("run_id").write.partitionBy("run_id").parquet(staged)
    for run in models.select("run_id", "experiment_id").collect():
        fs, source = _fs(rows.sparkSession, f"{staged}/run_id={run.run_id}")
        _, target = _fs(rows.sparkSession, f"{store}/artifacts/{_artifact_folder(run.experiment_id, run.run_id)}/{file}")
        fs.mkdirs(target.getParent())
        if not fs.rename(source, target):
            raise OSError(f"could not store {file} of run {run.run_id}")


def _call(kind: str, key: str, value: Column | None = None, number: Column | None = None) -> Column:
    step = F.lit(0 if number is not None else None).cast("bigint")
    return F.struct(F.lit(kind).alias("kind"), F.lit(key).alias("key"), (F.lit(None) if value is None else value).cast("string").alias("value"),
                    (F.lit(None) if number is None else number).cast("double").alias("num_value"), step.alias("step"))


def record_models(models: DataFrame, store: str, params: dict[str, str], metrics: DataFrame, nodes: DataFrame,
                  classes: DataFrame, user_id: str = "runway") -> None:
    """Record a FINISHED run and a READY version for each of ``models`` (see ``next_versions``).

    ``nodes`` and ``classes`` are fitted trees by dataset; ``metrics`` has one row per dataset,
    with a column for each metric.
    """
    spark = models.sparkSession
    now = spark.range(1).select(F.current_timestamp()).first()[0]
    own = sized_broadcast(models)
    key = [F.col("name").alias("model_name"), "version"]
    trees = materialize(with_children(nodes).join(own, "dataset").select("run_id", *key, *with_children(nodes).drop("dataset").columns), "new-trees")
    labels = materialize(classes.join(own, "dataset").select("run_id", *key, "class_index", "label"), "new-classes")
    for rows, file in zip((trees, labels), FILES):
        _store_artifacts(rows, models, store, file)

    names = [c for c in metrics.columns if c != "dataset"]
    calls = [_call("tag", "mlflow.runName", F.concat(F.lit("train-"), "dataset")), _call("tag", "estimator_name", F.lit("DecisionTreeClassifier")),
             _call("tag", "dataset", F.col("dataset")), *(_call("param", k, F.lit(v)) for k, v in params.items()),
             *(_call("metric", k, number=F.col(k)) for k in names)]
    # Calls are numbered by time and run, so that two runs never share a number.
    run_number = F.row_number().over(Window.orderBy("run_id")) - 1
    base = F.unix_micros(F.lit(now)) * 1_000 + run_number * len(calls)
    log = models.join(metrics, "dataset").select("run_id", base.alias("base"), F.posexplode(F.array(*calls)).alias("i", "call")).select(
        "run_id", "call.*", F.lit(now).alias("ts"), (F.col("base") + F.col("i")).alias("seq"))
    folder = F.concat_ws("/", F.lit("artifacts:"), "experiment_id", "run_id", F.lit("artifacts/model"))
    versions = models.select(
        "name", "version", F.lit(now).alias("creation_time"), F.lit(now).alias("last_updated_time"), F.lit("None").alias("current_stage"),
        F.concat(F.lit("trained on "), "dataset").alias("description"), F.lit(user_id).alias("user_id"), folder.alias("source"), "run_id",
        F.lit("READY").alias("status"))
    runs = models.select(
        "run_id", "experiment_id", F.concat(F.lit("train-"), "dataset").alias("run_name"), F.lit(user_id).alias("user_id"),
        F.lit("FINISHED").alias("status"), F.lit(now).alias("start_time"), F.lit(now).alias("end_time"), F.lit("active").alias("lifecycle_stage"),
        F.concat_ws("/", F.lit(f"{store}/artifacts"), "experiment_id", "run_id", F.lit("artifacts")).alias("artifact_uri"))
    write_commit({"tree_nodes": trees.drop("run_id"), "tree_classes": labels.drop("run_id"), "run_log": log, "model_versions": versions, "runs": runs},
                 store, uuid.uuid4().hex)


def load_models(spark: SparkSession, store: str, versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and classes of each name's latest version, read from the path that its source names."""
    latest = registry.latest_model_version(versions).select("run_id", registry.experiment_of(F.col("source")).alias("experiment_id")).collect()
    folders = [f"{store}/artifacts/{_artifact_folder(v.experiment_id, v.run_id)}" for v in latest]
    nodes, classes = (spark.read.parquet(*(f"{folder}/{file}" for folder in folders)) for file in FILES)
    return nodes, classes.select(*MODEL, "class_index", "label")
