"""Gini classification trees fitted on Spark, one tree per training set, level by level.

The training columns are written once, with classes numbered and features binned if
asked. Each level reads them, reduces them to class histograms per (dataset, node,
feature, value) with map-side partial aggregation, and picks each node's best split from
running sums over the histogram (see ``splits``): three shuffles per level. A level's
nodes are a small table (at most 2^depth rows per dataset) in the work folder; joining
it moves each row to its node of the next level. Neither rows nor nodes reach the driver.

Rules: a node is a leaf if it is pure, at ``max_depth``, has fewer than ``min_split``
rows, or has no split leaving ``min_leaf`` rows on each side; otherwise it takes its
best split, even at gain 0. Node i has children 2i+1 (left) and 2i+2.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, functions as F

from runway.operators import features as feats
from runway.operators import splits
from runway.operators.joins import sized_broadcast
from runway.operators.scoring import FEATURES
from runway.session import materialize, new_work_dir

# Histogram rows above which running sums are bucketed, and the most buckets per group.
MAX_WINDOW_ROWS = 2_000_000
MAX_BUCKETS = 4_096

NODE_COLUMNS = ["dataset", "node_id", "depth", "feature", "threshold", "gain", "n_rows",
                "class_counts", "is_leaf"]


def _bin_features(data: DataFrame, features: Sequence[str], max_bins: int) -> DataFrame:
    """Replace each feature value by the upper edge of its approximate-quantile bin.

    Edges are per dataset and feature; a value above every edge keeps +inf, the last bin.
    """
    qs = [i / max_bins for i in range(1, max_bins)]
    edges = data.groupBy("dataset").agg(*[
        F.array_sort(F.array_distinct(F.percentile_approx(F.col(f).cast("double"),
                                                          [float(q) for q in qs], 10_000)))
        .alias(f"_edges_{f}") for f in features])
    out = data.join(sized_broadcast(edges, 1_000_000), "dataset")
    for f in features:
        upper = F.get(F.filter(f"_edges_{f}", lambda e: e >= F.col(f)), F.lit(0))
        out = out.withColumn(f, F.coalesce(upper, F.lit(float("inf"))))
    return out.drop(*[f"_edges_{f}" for f in features])


def next_nodes(rows: DataFrame, level: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows of the level's inner nodes, each moved to its child node of the next level."""
    splits = level.where("not is_leaf").select("dataset", F.col("node_id").alias("node"), F.struct("feature", "threshold").alias("_split"))
    below = F.get(F.array(*features), F.col("_split.feature")) <= F.col("_split.threshold")
    child = 2 * F.col("node") + F.when(below, 1).otherwise(2)
    return rows.join(sized_broadcast(splits), ["dataset", "node"]).withColumn("node", child).drop("_split")


def buckets_needed(data: DataFrame, features: Sequence[str], max_window_rows: int) -> int | None:
    """Buckets per node-feature group, or None when every group fits one window task."""
    long = data.select("dataset", F.explode(F.array(*[
        F.struct(F.lit(i).alias("f"), F.col(f).alias("v")) for i, f in enumerate(features)]))
        .alias("e"))
    widest = (long.groupBy("dataset", "e.f").agg(F.approx_count_distinct("e.v", 0.02).alias("d"))
              .agg(F.max("d")).collect()[0][0]) or 0
    widest = int(widest * 1.1) + 1
    if widest <= max_window_rows:
        return None
    return min(MAX_BUCKETS, -(-widest // max_window_rows) * 2)


def fit_trees(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = "label",
              max_depth: int = 5, min_leaf: int = 3, min_split: int = 10,
              max_bins: int | None = None,
              max_window_rows: int = MAX_WINDOW_ROWS) -> tuple[DataFrame, DataFrame]:
    """Fit one tree per ``dataset`` on training rows; returns (nodes, classes).

    ``rows`` must already exclude NULL or NaN features and labels. With ``max_bins``,
    candidate thresholds are limited to approximate quantile edges per feature.

    A node-feature group of a level's histogram has at most as many rows as the feature
    has distinct values in the dataset. When that bound (estimated once, before the
    first level) exceeds ``max_window_rows``, running sums are taken per value bucket
    with offsets: exact, and no group lands whole in one task.
    """
    spark = rows.sparkSession
    classes = materialize(feats.encode_labels(rows, label), "tree-classes")
    last_class = classes.agg(F.max("class_index")).first()[0]
    if last_class is None:
        empty = spark.createDataFrame([], "dataset string, node_id int, depth int, feature int, "
                                          "threshold double, gain double, n_rows bigint, "
                                          "class_counts array<bigint>, is_leaf boolean")
        return empty, classes
    K = last_class + 1
    data = feats.with_class_index(rows, classes, label).select(
        "dataset", *[F.col(f).cast("double").alias(f) for f in features], "class_index")
    if max_bins:
        data = _bin_features(data, features, max_bins)
    # Each level reads these narrow rows again, not their source.
    data = materialize(data, "tree-rows")
    keys = ["dataset", "node"]
    buckets = buckets_needed(data, features, max_window_rows)
    active = data.withColumn("node", F.lit(0))
    levels = []
    for depth in range(max_depth + 1):
        hist = splits.value_histogram(active, keys, features, "class_index", K)
        level = splits.level_splits(hist, keys, K, depth, max_depth, min_leaf, min_split,
                                    binned=bool(max_bins), buckets=buckets)
        level = materialize(level.withColumnRenamed("node", "node_id"), f"tree-level-{depth}")
        levels.append(level)
        if level.where("not is_leaf").isEmpty():
            break
        active = next_nodes(active, level, features)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    sizes = classes.groupBy("dataset").agg(F.count(F.lit(1)).cast("int").alias("_k"))
    counts = F.slice("class_counts", F.lit(1), F.col("_k"))
    out = out.join(sized_broadcast(sizes), "dataset").select(
        "dataset", F.col("node_id").cast("int").alias("node_id"), "depth", "feature", "threshold",
        "gain", F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_rows"),
        counts.alias("class_counts"), "is_leaf")
    return out, classes


def with_children(nodes: DataFrame) -> DataFrame:
    """Fitted nodes with explicit left_id and right_id, as stored trees have them."""
    inner = ~F.col("is_leaf")
    return nodes.select(
        "dataset", "node_id", "depth", "feature", "threshold",
        F.when(inner, 2 * F.col("node_id") + 1).cast("int").alias("left_id"),
        F.when(inner, 2 * F.col("node_id") + 2).cast("int").alias("right_id"),
        "n_rows", "class_counts")


def as_stored_tree(nodes: DataFrame, model_name: str, version: int) -> DataFrame:
    """Fitted nodes of one training set in the stored-tree layout."""
    return with_children(nodes).drop("dataset").select(
        F.lit(model_name).alias("model_name"), F.lit(version).cast("int").alias("version"), "*")


def fit_trees_mllib(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = "label",
                    max_depth: int = 5, min_leaf: int = 3, max_bins: int = 32,
                    parallel_fits: int = 4) -> DataFrame:
    """Fit each dataset's tree with Spark MLlib's binned learner; node tables in one frame.

    MLlib bins continuous features (``max_bins``), merges sibling leaves that predict
    the same class and has no minimum split size, so its trees can differ from
    ``fit_trees``. Labels are encoded per dataset first (class index ascending).
    """
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    classes = feats.encode_labels(rows, label)
    data = feats.with_class_index(rows, classes, label)
    data = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        data.withColumn("_label", F.col("class_index").cast("double")))
    datasets = sorted(r["dataset"] for r in classes.select("dataset").distinct().collect())

    def fit_one(ds):
        part = data.where(F.col("dataset") == ds)
        model = DecisionTreeClassifier(
            featuresCol="_features", labelCol="_label", impurity="gini", maxDepth=max_depth,
            minInstancesPerNode=min_leaf, maxBins=max_bins, seed=0).fit(part)
        return _mllib_nodes(rows.sparkSession, model, ds)

    # Each fit is a series of Spark jobs; fitting several training sets at once keeps
    # the cluster busy while one fit waits on its driver-side steps.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_fits, len(datasets)))) as pool:
        parts = list(pool.map(fit_one, datasets))
    out = parts[0]
    for nodes in parts[1:]:
        out = out.unionByName(nodes)
    return out


def _mllib_nodes(spark, model, dataset: str) -> DataFrame:
    """The node table of a fitted MLlib tree, read from the model's saved ``data`` folder."""
    path = new_work_dir(spark, "mllib-tree")
    model.write().save(path)
    data = spark.read.parquet(path + "/data")
    leaf = F.col("leftChild") < 0
    return data.select(
        F.lit(dataset).alias("dataset"), F.col("id").cast("int").alias("node_id"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature"),
        F.when(~leaf, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.when(~leaf, F.col("gain")).alias("gain"),
        F.col("rawCount").cast("bigint").alias("n_rows"),
        F.transform("impurityStats", lambda c: F.round(c).cast("bigint")).alias("class_counts"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_id"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_id"))
