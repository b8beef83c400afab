"""Model registry as a table: versions, stages, artifacts and the runs behind them.

``model_versions`` has one row per (name, version); rows repeated exactly count once.
"Latest" is the highest integer version (10 is above 2). Picks use mergeable
``max_by`` aggregates rather than windows, so a name with many versions is reduced
map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from runway.operators import runs as runs_ops

# Files stored with every model version, under <experiment>/<run>/artifacts/model/.
MODEL_FILES = ("model.pkl", "requirements.txt")


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (name, version): repeated rows of a version are copies."""
    return versions.dropDuplicates(["name", "version"])


def latest_model_version(versions: DataFrame) -> DataFrame:
    """Per name, the row with the highest version: name, version, run_id, source."""
    pick = F.max_by(F.struct("version", "run_id", "source"), F.col("version"))
    return (versions.groupBy("name").agg(pick.alias("v"))
            .select("name", "v.version", "v.run_id", "v.source"))


def latest_version_by_stage(versions: DataFrame) -> DataFrame:
    """Per name and stage present, the row with the highest version in that stage."""
    pick = F.max_by(F.struct("version", "run_id", "source", "status"), F.col("version"))
    return (versions.groupBy("name", "current_stage").agg(pick.alias("v"))
            .select("name", "current_stage", "v.version", "v.run_id", "v.source", "v.status"))


def registered_models(versions: DataFrame) -> DataFrame:
    """Per name: distinct versions, READY versions, latest and production versions, last update."""
    return versions.groupBy("name").agg(
        F.count_distinct("version").alias("versions"),
        F.count_distinct(F.when(F.col("status") == "READY", F.col("version"))).alias("ready_versions"),
        F.max("version").alias("latest_version"),
        F.max(F.when(F.col("current_stage") == "Production", F.col("version"))).alias("production_version"),
        F.max("last_updated_time").alias("last_updated"),
    ).select("name", F.col("versions").cast("bigint"), F.col("ready_versions").cast("bigint"),
             "latest_version", "production_version", "last_updated")


def experiment_of(source: Column) -> Column:
    """Experiment id named by a model source.

    ``s3://<bucket>/<experiment>/<run>/artifacts/model`` gives the segment after the
    bucket, ``artifacts:/<experiment>/...`` the first segment; ``runs:/`` sources and
    NULL give NULL.
    """
    s3 = r"^s3://[^/]*/([^/]+)"
    art = r"^artifacts:/([^/]+)"
    return (F.when(source.rlike(s3), F.regexp_extract(source, s3, 1))
            .when(source.rlike(art), F.regexp_extract(source, art, 1)))


def artifact_path(experiment_id: Column, run_id: Column, file: Column) -> Column:
    """``/<experiment>/<run>/artifacts/model/<file>``; NULL when a part is NULL."""
    return F.concat(F.lit("/"), experiment_id, F.lit("/"), run_id, F.lit("/artifacts/model/"), file)


def resolve_artifacts(versions: DataFrame) -> DataFrame:
    """One row per distinct (name, version) and stored file, with experiment and path."""
    files = F.explode(F.array(*[F.lit(f) for f in MODEL_FILES]))
    v = distinct_versions(versions).select(
        "name", "version", "run_id", experiment_of(F.col("source")).alias("experiment_id"))
    return (v.select("*", files.alias("file"))
            .withColumn("path", artifact_path(F.col("experiment_id"), F.col("run_id"), F.col("file")))
            .select("name", "version", "run_id", "experiment_id", "file", "path"))


def resolve_model(versions: DataFrame, version: int | None = None) -> DataFrame:
    """Each name at ``version`` (default its highest), with the paths of its two files."""
    if version is None:
        chosen = latest_model_version(versions)
    else:
        chosen = (distinct_versions(versions).where(F.col("version") == version)
                  .select("name", "version", "run_id", "source"))
    exp = experiment_of(F.col("source"))
    return chosen.select(
        "name", "version", "run_id", exp.alias("experiment_id"),
        artifact_path(exp, F.col("run_id"), F.lit(MODEL_FILES[0])).alias("model_path"),
        artifact_path(exp, F.col("run_id"), F.lit(MODEL_FILES[1])).alias("requirements_path"))


def orphan_versions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Versions whose run is missing, deleted or unfinished, with the first problem found."""
    r = runs.select(F.col("run_id").alias("_rid"), "lifecycle_stage", "status")
    v = distinct_versions(versions).select("name", "version", "run_id")
    j = v.join(r, v["run_id"] == r["_rid"], "left")
    problem = (F.when(F.col("run_id").isNull(), "no_run_id")
               .when(F.col("_rid").isNull(), "run_missing")
               .when(F.col("lifecycle_stage") == "deleted", "run_deleted")
               .when(F.col("status") != "FINISHED", "run_unfinished"))
    return (j.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("name", "version", "run_id", "problem"))


def model_lineage(versions: DataFrame, runs: DataFrame, run_log: DataFrame) -> DataFrame:
    """Each distinct version with its run's experiment, status, stage, params and metrics.

    Maps are empty when the run logged nothing and NULL when the version has no run_id.
    """
    v = distinct_versions(versions).select("name", "version", "run_id")
    r = runs.select(F.col("run_id").alias("_rid"), "experiment_id",
                    F.col("status").alias("run_status"), "lifecycle_stage")
    logged_runs = run_log.join(v.select(F.col("run_id")).distinct(), "run_id", "left_semi")
    maps = runs_ops.run_maps(logged_runs).select(
        F.col("run_id").alias("_mid"), "params", "metrics")
    j = (v.join(r, v["run_id"] == r["_rid"], "left")
         .join(maps, v["run_id"] == maps["_mid"], "left"))
    empty_s = F.create_map().cast("map<string,string>")
    empty_d = F.create_map().cast("map<string,double>")
    has_run = F.col("run_id").isNotNull()
    return j.select(
        "name", "version", "run_id", "experiment_id", "run_status", "lifecycle_stage",
        F.when(has_run, F.coalesce("params", empty_s)).alias("params"),
        F.when(has_run, F.coalesce("metrics", empty_d)).alias("metrics"))
