"""Cross-validation of a tree's depth and leaf size, for all limits and folds in the same passes.

Greedy trees with the same smallest leaf are prefixes of each other, so one deep tree
stands for all depths. Trees of different folds mostly take the same splits near the root: a
place in them is named by the splits that lead there, and rows are counted once per place
and fold. What a tree learns from at a place is the sum over all folds but its own; what it
is judged by is the count of its own fold. No row is ever scored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from runway.functions.trees import argmax_index, log_loss_term
from runway.operators import features as feats
from runway.operators import splits
from runway.operators.joins import sized_broadcast
from runway.operators.scoring import FEATURES
from runway.operators.tree import MAX_WINDOW_ROWS, buckets_needed
from runway.session import materialize

TREE = ["dataset", "fold", "min_leaf"]
RESULT = "dataset string, max_depth int, min_leaf int, n bigint, accuracy double, log_loss double, rank int"


def _side(path: Column, split: Column, below: Column) -> Column:
    return F.xxhash64(path, split["feature"], split["threshold"], below)


def _judged(level: DataFrame, held: DataFrame, depth: int, depths: Sequence[int]) -> DataFrame:
    """Held-out rows of the nodes at which trees of each depth end: max_depth, rows, hits and loss."""
    ends = [F.when(F.col("is_leaf") if d > depth else F.lit(True), F.lit(d)) for d in depths if d >= depth]
    nodes = level.join(held, ["dataset", "path", "fold"])
    total = F.aggregate("class_counts", F.lit(0).cast("bigint"), lambda a, x: a + x)
    loss = F.aggregate(F.zip_with("held", "class_counts", lambda h, c: h * log_loss_term(c / F.col("total"))), F.lit(0.0), lambda a, x: a + x)
    return nodes.withColumn("total", total).select(
        "dataset", "min_leaf", F.explode(F.array_compact(F.array(*ends))).alias("max_depth"),
        F.aggregate("held", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("rows"),
        F.get("held", argmax_index(F.col("class_counts"))).alias("hits"), loss.alias("loss"))


def cross_validated(rows: DataFrame, depths: Sequence[int], leaf_sizes: Sequence[int], features: Sequence[str] = FEATURES,
                    label: str = "label", min_split: int = 10, max_window_rows: int = MAX_WINDOW_ROWS) -> DataFrame:
    """Score every pair of limits on each ``dataset`` of training rows that carry their ``fold``.

    A fold is left out if its dataset has no other rows. Returns dataset, max_depth, min_leaf, n (rows scored),
    accuracy, log_loss and rank: 1 for the highest accuracy, ties to the lower depth, then to the larger leaves.
    """
    spark = rows.sparkSession
    classes = materialize(feats.encode_labels(rows, label), "tree-classes")
    last_class = classes.agg(F.max("class_index")).first()[0]
    if last_class is None:
        return spark.createDataFrame([], RESULT)
    K = last_class + 1
    data = materialize(feats.with_class_index(rows, classes, label).select(
        "dataset", "fold", *(F.col(f).cast("double").alias(f) for f in features), "class_index"), "tree-rows")
    buckets = buckets_needed(data, features, max_window_rows)
    folds = data.select("dataset", "fold").distinct()
    sizes = F.explode(F.array(*map(F.lit, leaf_sizes)))
    trees = materialize(folds.select("dataset", "fold", sizes.alias("min_leaf"), F.lit(0).cast("bigint").alias("path")), "tree-places")
    active, judged = data.withColumn("path", F.lit(0).cast("bigint")), []
    counts = [f"c{k}" for k in range(K)]
    for depth in range(max(depths) + 1):
        by_fold = materialize(splits.value_histogram(active, ["dataset", "path", "fold"], features, "class_index", K), "fold-histogram")
        own = by_fold.where("f = 0").groupBy("dataset", "path", "fold").agg(F.array(*(F.sum(c) for c in counts)).alias("held"))
        places = sized_broadcast(trees.select(F.col("dataset").alias("d"), F.col("path").alias("p"), F.col("fold").alias("out"), "min_leaf"))
        others = (F.col("dataset") == F.col("d")) & (F.col("path") == F.col("p")) & (F.col("fold") != F.col("out"))
        learned = by_fold.join(places, others).groupBy("dataset", "path", F.col("out").alias("fold"), "min_leaf", "f", "v").agg(*(F.sum(c).alias(c) for c in counts))
        level = materialize(splits.level_splits(learned, [*TREE, "path"], K, depth, max(depths), "min_leaf", min_split, buckets=buckets), f"tuning-level-{depth}")
        judged.append(_judged(level, own, depth, depths))
        inner = level.where("not is_leaf").select(*TREE, "path", F.struct("feature", "threshold").alias("split"))
        if inner.isEmpty():
            break
        trees = materialize(inner.select(*TREE, F.explode(F.array(*(_side(F.col("path"), F.col("split"), F.lit(below)) for below in (True, False)))).alias("path")), "tree-places")
        # A row goes on once for each different split of its place, however many trees take it.
        taken = sized_broadcast(inner.select("dataset", "path", "split").distinct())
        below = F.get(F.array(*features), F.col("split.feature")) <= F.col("split.threshold")
        active = active.join(taken, ["dataset", "path"]).withColumn("path", _side(F.col("path"), F.col("split"), below)).drop("split")
    result = judged[0]
    for part in judged[1:]:
        result = result.union(part)
    order = Window.partitionBy("dataset").orderBy(F.desc("accuracy"), "max_depth", F.desc("min_leaf"))
    return result.groupBy("dataset", "max_depth", "min_leaf").agg(
        F.sum("rows").alias("n"), (F.sum("hits") / F.sum("rows")).alias("accuracy"), (F.sum("loss") / F.sum("rows")).alias("log_loss")
    ).withColumn("rank", F.row_number().over(order).cast("int"))
