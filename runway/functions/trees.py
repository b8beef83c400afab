"""Stored decision trees as data: rows follow a tree's nodes by joins.

A stored tree is two small tables: nodes ``(model_name, version, node_id, depth,
feature, threshold, left_id, right_id, n_rows, class_counts)`` and classes
``(model_name, version, class_index, label)``. A node whose ``feature`` is NULL is a
leaf. Scoring walks from node 0: ``x[feature] <= threshold`` goes to ``left_id``,
otherwise (or with a NULL threshold) to ``right_id``.

Trees are never read back or written into a query's plan. ``score`` takes rows with one
feature vector each and joins them with the node table once per tree level, so a plan grows
with the depth of the trees only. ``packed_trees`` and ``walk`` serve rows that hold
several vectors: there a tree is one row with an array of nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from runway.operators.joins import bounded_rows
from runway.session import materialize

MODEL = ("model_name", "version")
RESULTS = ("probability", "prediction_index", "prediction_label")


def argmax_index(counts) -> Column:
    """0-based index of the largest element, ties to the lowest index."""
    return F.array_position(counts, F.array_max(counts)).cast("int") - 1


def scoring_nodes(nodes: DataFrame, classes: DataFrame, keys: Sequence[str] = MODEL) -> DataFrame:
    """The nodes of all trees with each leaf's result, written once to the work folder.

    ``keys`` name the tree of a node; without keys, ``nodes`` holds one tree. Repeated rows
    are copies. A leaf without rows or class counts has a NULL result.
    """
    keys = list(keys)
    counted = F.col("feature").isNull() & (F.size("class_counts") > 0) & (F.col("n_rows") != 0)
    results = nodes.dropDuplicates([*keys, "node_id"]).select(
        *keys, "node_id", "depth", "feature", F.col("threshold").cast("double").alias("threshold"),
        "left_id", "right_id", F.size("class_counts").alias("n_classes"),
        F.when(counted, F.transform("class_counts", lambda c: c / F.col("n_rows"))).alias("probability"),
        F.when(counted, argmax_index(F.col("class_counts"))).alias("prediction_index"))
    labels = classes.dropDuplicates([*keys, "class_index"]).select(
        *keys, F.col("class_index").alias("prediction_index"), F.col("label").alias("prediction_label"))
    return materialize(results.join(labels, [*keys, "prediction_index"], "left"), "trees")


def valid_features(x: Sequence[Column]) -> Column:
    ok = F.lit(True)
    for c in x:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    return ok


def score(rows: DataFrame, trees: DataFrame, x: Sequence[Column], keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` with the probability, prediction_index and prediction_label of the leaf they reach.

    ``trees`` comes from ``scoring_nodes``; ``keys`` are the columns by which a row names its
    tree. Results are NULL for a NULL or NaN feature and for a walk that reaches no stored leaf.
    """
    on = [*keys, "_node"]
    levels = trees.where("feature is not null").agg(F.max(F.coalesce("depth", F.lit(0)) + 1)).first()[0] or 0
    near = F.broadcast if bounded_rows(trees) else (lambda table: table)
    splits = near(trees.where("feature is not null").select(
        *keys, F.col("node_id").alias("_node"), F.struct("feature", "threshold", "left_id", "right_id").alias("_split")))
    leaves = near(trees.where("feature is null").select(*keys, F.col("node_id").alias("_node"), *RESULTS))
    split = F.col("_split")
    following = (F.when(split.isNull(), F.col("_node"))
                 .when(F.get(F.array(*x), split["feature"]) <= split["threshold"], split["left_id"])
                 .otherwise(split["right_id"]))
    rows = rows.withColumn("_node", F.when(valid_features(x), F.lit(0)))
    for _ in range(levels):
        rows = rows.join(splits, on, "left").withColumn("_node", following).drop("_split")
    return rows.join(leaves, on, "left").drop("_node")


def packed_trees(trees: DataFrame, keys: Sequence[str] = MODEL) -> DataFrame:
    """One row per tree: keys and ``tree``, a struct with its nodes as an array (see ``walk``)."""
    keys = list(keys)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("node_id")) - 1
    placed = trees.withColumn("at", place)

    def children(side: str) -> DataFrame:
        return placed.select(*keys, F.col("node_id").alias(f"{side}_id"), F.col("at").alias(side))

    linked = placed.join(children("left"), [*keys, "left_id"], "left").join(children("right"), [*keys, "right_id"], "left")
    node = F.struct("at", "feature", "threshold", "left", "right", "probability", "prediction_index")
    root = F.col("node_id") == 0
    return linked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(node)).alias("nodes"), F.min(F.when(root, F.col("at"))).alias("root"),
        F.max(F.coalesce("depth", F.lit(0)) + 1).alias("levels"),
        F.coalesce(F.max(F.when(root, F.col("n_classes"))), F.max("n_classes")).alias("n_classes"),
    ).select(*keys, F.struct("nodes", "root", "levels", "n_classes").alias("tree"))


def walk(tree: Column, x: Column) -> Column:
    """The node of a packed tree where the feature array ``x`` ends; NULL if it leaves the tree."""
    def step(at: Column, _: Column) -> Column:
        node = F.get(tree["nodes"], at)
        return (F.when(node["feature"].isNull(), at)
                .when(F.get(x, node["feature"]) <= node["threshold"], node["left"]).otherwise(node["right"]))

    return F.get(tree["nodes"], F.aggregate(F.sequence(F.lit(1), tree["levels"]), tree["root"], step))


def log_loss_term(p: Column) -> Column:
    """``-ln(max(p, 1e-15))`` with a missing probability counted as 0."""
    return -F.log(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(1e-15)))
