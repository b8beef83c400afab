"""Checks and views over the stored tree tables (``tree_nodes``, ``tree_classes``).

These run as ordinary distributed DataFrame jobs over the node table (joins on
(model_name, version, node_id)); nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from runway.functions.trees import argmax_index

KEY = ["model_name", "version"]


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """One row per (model_name, version, node_id): repeated rows are copies."""
    return nodes.dropDuplicates(KEY + ["node_id"])


def tree_leaves(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Every stored leaf with its class probabilities and predicted label."""
    leaves = distinct_nodes(nodes).where(F.col("feature").isNull())
    leaves = leaves.select(
        *KEY, "node_id", "depth", "n_rows",
        F.transform("class_counts", lambda c: F.try_divide(c.cast("double"), F.col("n_rows")))
        .alias("probability"),
        argmax_index(F.col("class_counts")).alias("class_index"))
    labels = classes.dropDuplicates(KEY + ["class_index"]).select(*KEY, "class_index", "label")
    return (leaves.join(labels, KEY + ["class_index"], "left")
            .select(*KEY, "node_id", "depth", "n_rows", "probability",
                    F.col("label").alias("predicted_label")))


def tree_validate(nodes: DataFrame, classes: DataFrame, versions: DataFrame) -> DataFrame:
    """Structural faults of stored trees, one row per (model, version, node, fault).

    Faults: ``no_tree`` (READY version without nodes), ``no_root``, ``missing_child``,
    ``count_mismatch`` (n_rows against the class counts, or an internal node against
    the element-wise sum of its children) and ``class_mismatch`` (class_counts length
    against the number of stored classes).
    """
    n = distinct_nodes(nodes)
    ids = n.select(*KEY, "node_id")
    null_node = F.lit(None).cast("int").alias("node_id")

    ready = (versions.where(F.col("status") == "READY")
             .select(F.col("name").alias("model_name"), "version").distinct())
    no_tree = (ready.join(ids.select(*KEY).distinct(), KEY, "left_anti")
               .select(*KEY, null_node, F.lit("no_tree").alias("fault")))

    trees = ids.select(*KEY).distinct()
    roots = ids.where(F.col("node_id") == 0).select(*KEY).distinct()
    no_root = (trees.join(roots, KEY, "left_anti")
               .select(*KEY, F.lit(0).alias("node_id"), F.lit("no_root").alias("fault")))

    left = n.select(*KEY, F.col("node_id").alias("left_id"), F.col("node_id").alias("l_id"),
                    F.col("class_counts").alias("l_counts"))
    right = n.select(*KEY, F.col("node_id").alias("right_id"), F.col("node_id").alias("r_id"),
                     F.col("class_counts").alias("r_counts"))
    j = n.join(left, KEY + ["left_id"], "left").join(right, KEY + ["right_id"], "left")
    internal = F.col("feature").isNotNull()
    missing = internal & (F.col("l_id").isNull() | F.col("r_id").isNull())
    missing_child = j.where(missing).select(*KEY, "node_id", F.lit("missing_child").alias("fault"))

    total = F.aggregate("class_counts", F.lit(0).cast("bigint"), lambda a, x: a + x)
    child_sum = F.zip_with("l_counts", "r_counts", lambda a, b: a + b)
    both = internal & F.col("l_counts").isNotNull() & F.col("r_counts").isNotNull()
    same_len = ((F.size("l_counts") == F.size("r_counts"))
                & (F.size("l_counts") == F.size("class_counts")))
    bad_counts = ((F.col("n_rows") != total)
                  | (both & ~same_len)
                  | (both & same_len & (F.col("class_counts") != child_sum)))
    count_mismatch = j.where(bad_counts).select(*KEY, "node_id", F.lit("count_mismatch").alias("fault"))

    k = (classes.dropDuplicates(KEY + ["class_index"]).groupBy(*KEY)
         .agg(F.count(F.lit(1)).alias("k")))
    class_mismatch = (n.join(k, KEY, "left")
                      .where(F.coalesce(F.col("k"), F.lit(0)) != F.size("class_counts"))
                      .select(*KEY, "node_id", F.lit("class_mismatch").alias("fault")))

    return (no_tree.unionByName(no_root).unionByName(missing_child)
            .unionByName(count_mismatch).unionByName(class_mismatch).distinct())
