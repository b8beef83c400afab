"""A tree that tells late arrivals from what is known before departure.

The tree is stored with the names of its features in their order, so it can score any table that has them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from runway.functions.trees import log_loss_term, score, scoring_nodes
from runway.operators import tree
from runway.session import new_work_dir
from runway.sources.commits import write_commit
from runway.sources.tables import read_table

FEATURES = ("day_of_week", "scheduled_departure", "scheduled_time", "distance")
LATE_MINUTES = 15
LAST_TRAINING_MONTH = 9


class NamedTree(NamedTuple):
    """A stored tree: its nodes (as ``scoring_nodes`` gives them) and the columns that it reads."""

    nodes: DataFrame
    features: list[str]

    def scored(self, rows: DataFrame) -> DataFrame:
        """``rows`` with probability, prediction_index and prediction_label."""
        return score(rows, self.nodes, [F.col(f).cast("double") for f in self.features])


def store_tree(nodes: DataFrame, classes: DataFrame, features: Sequence[str], store: str) -> None:
    """Store one fitted tree (see ``tree.fit_trees``) with its classes and feature names, all or nothing."""
    names = nodes.sparkSession.createDataFrame(list(enumerate(features)), "feature int, name string")
    write_commit({"nodes": tree.with_children(nodes).drop("dataset"), "classes": classes.select("class_index", "label"), "features": names}, store, "tree")


def load_tree(spark: SparkSession, store: str) -> NamedTree:
    nodes, classes, names = (read_table(spark, store, name) for name in ("nodes", "classes", "features"))
    return NamedTree(scoring_nodes(nodes, classes, []), [r.name for r in names.orderBy("feature").collect()])


def arrived_flights(flights: DataFrame) -> DataFrame:
    """Distinct flights that arrived, with ``late`` (0 or 1)."""
    return flights.where("arrival_delay is not null").distinct().withColumn("late", (F.col("arrival_delay") >= LATE_MINUTES).cast("int"))


def judged_by_month(flights: DataFrame, late_share: Column) -> DataFrame:
    """Per month: flights, late ones, accuracy, log loss and AUC of ``late_share`` as the chance of being late.

    Flights are reduced to counts per month and chance first; a tree gives as many chances as it has leaves.
    """
    counts = flights.select("month", "late", late_share.alias("p")).groupBy("month", "p").agg(
        F.sum("late").alias("late"), F.sum(1 - F.col("late")).alias("on_time"))
    lower = Window.partitionBy("month").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("below", F.coalesce(F.sum("on_time").over(lower), F.lit(0)))
    late, on_time, all_rows = F.sum("late"), F.sum("on_time"), F.sum(F.col("late") + F.col("on_time"))
    hits = F.sum(F.when(F.col("p") > 0.5, F.col("late")).otherwise(F.col("on_time")))
    loss = F.sum(F.col("late") * log_loss_term(F.col("p")) + F.col("on_time") * log_loss_term(1 - F.col("p")))
    wins = F.sum(F.col("late") * (F.col("below") + F.col("on_time") / 2))
    return counts.groupBy("month").agg(
        all_rows.cast("bigint").alias("flights"), late.cast("bigint").alias("late"), (hits / all_rows).alias("accuracy"),
        (loss / all_rows).alias("log_loss"), F.when((late > 0) & (on_time > 0), wins / late / on_time).alias("auc"))


def train_delay_model(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Train on months 1 to 9, store the tree in ``store``, and judge the stored tree on each later month.

    Without flights to train on, no flight counts as likely to be late.
    """
    store = store or new_work_dir(spark, "delay-tree")
    flights = arrived_flights(read_table(spark, tables_dir, "flights"))
    past = flights.where(F.col("month") <= LAST_TRAINING_MONTH).select(F.lit("flights").alias("dataset"), *FEATURES, "late")
    nodes, classes = tree.fit_trees(past, FEATURES, "late")
    store_tree(nodes, classes, FEATURES, store)
    model = load_tree(spark, store)
    late_class = read_table(spark, store, "classes").where("label = 1").select("class_index").first()
    later = model.scored(flights.where(F.col("month") > LAST_TRAINING_MONTH))
    share = F.get("probability", F.lit(late_class.class_index)) if late_class else F.lit(0.0)
    return judged_by_month(later, F.coalesce(share, F.lit(0.0)))
