"""Distance between the features that requests bring and those that a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from runway.functions.dates import utc_date
from runway.functions.payloads import with_parsed_payload
from runway.operators.joins import sized_broadcast
from runway.operators.splits import running_counts_of_any_size
from runway.session import materialize, spread


def _values(rows: DataFrame, keys: Sequence[str], values: Column) -> DataFrame:
    """Rows per (keys, feature number ``f``, value ``v``), as ``c0``."""
    return rows.select(*keys, F.posexplode(values).alias("f", "v")).groupBy(*keys, "f", "v").agg(F.count(F.lit(1)).alias("c0"))


def daily_distances(requests: DataFrame, models: DataFrame, training: DataFrame, features: Sequence[str],
                    max_window_rows: int = 2_000_000) -> DataFrame:
    """Kolmogorov-Smirnov distance per deployment, UTC day and feature.

    ``models`` has one row per served name: deployment, version, dataset. ``training`` holds
    the training rows: dataset and ``features``. The distance is the largest difference between the shares of
    request rows and of training rows with a value up to v, over all v; NULL without training rows.

    Shares of requests only change at request values, so the training distribution is looked up there, for all
    days of all deployments at once: request values are merged into the
    training histogram with count 0, and running counts over it are taken in ranges where a
    group is large. What is joined and summed are histograms, never rows.
    """
    parsed = with_parsed_payload(spread(requests), "payload", len(features))
    days = parsed.select("deployment", utc_date("ts").alias("day"), "parsed.matrix").where("matrix is not null").select(
        "deployment", "day", F.explode("matrix").alias("x"))
    received = materialize(_values(days, ["deployment", "day"], F.col("x")), "received-values")
    served = sized_broadcast(models)
    asked = received.join(served.where("dataset is not null"), "deployment").select("dataset", "f", "v", F.lit(0).cast("bigint").alias("c0"))
    used = training.join(sized_broadcast(models.select("dataset").distinct()), "dataset", "left_semi")
    known = _values(used, ["dataset"], F.array(*(F.col(f).cast("double") for f in features)))
    merged = materialize(known.union(asked).groupBy("dataset", "f", "v").agg(F.sum("c0").alias("c0")), "training-values")

    def shares(histogram: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        running = running_counts_of_any_size(histogram, keys, 1, max_window_rows)
        return running.select(*keys, "f", "v", (F.col("l0") / F.col("t0")).alias(f"{name}_upto"),
                              ((F.col("l0") - F.col("c0")) / F.col("t0")).alias(f"{name}_below"), F.col("t0").alias(f"{name}_rows"))

    trained = shares(merged.join(sized_broadcast(known.select("dataset").distinct()), "dataset", "left_semi"), ["dataset"], "trained")
    both = shares(received, ["deployment", "day"], "received").join(served, "deployment", "left").join(trained, ["dataset", "f", "v"], "left")
    apart = F.greatest(F.abs(F.col("received_upto") - F.col("trained_upto")), F.abs(F.col("received_below") - F.col("trained_below")))
    return both.groupBy("deployment", "day").agg(
        F.first("version").alias("version"), F.first("dataset").alias("dataset"), F.max("received_rows").cast("bigint").alias("rows"),
        *(F.max(F.when(F.col("f") == i, apart)).alias(f"distance_{name}") for i, name in enumerate(features)))
