"""Session helpers: a configured local session and the shared work folder.

Jobs that write intermediate or output tables put them under the session's checkpoint
directory (``spark.checkpoint.dir``), which on a cluster must name a shared file system.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here assumes: UTC timestamps and adaptive execution (runtime
# coalescing of shuffle partitions and splitting of skewed join partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "runway",
                  extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session with the settings the jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a local master without one, a fresh temporary folder is set as the checkpoint
    directory. On a cluster the setting is required, because a machine-local folder
    is not visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="runway-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the work root (not created until written)."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the work root and read it back.

    This cuts the lineage (later stages, and recovery after a lost executor, start from
    the stored table) and costs one job, where ``checkpoint()`` runs the plan twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when it has fewer partitions.

    For CPU-heavy per-row work on small inputs (a few files, one row group each). A
    large input already has more partitions than cores and is returned unchanged, so
    no shuffle is added at scale. Streaming inputs are returned unchanged.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
