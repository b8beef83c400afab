"""Training-set preparation: feature vectors, targets, label encoding, class shares, checks.

Per-dataset summaries are aggregations with map-side partial aggregation, so a
dataset that holds most of the rows is reduced inside each task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from runway.operators.joins import sized_broadcast
from runway.operators.scoring import FEATURES


def assemble_features(samples: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """sample_id, dataset and ``features``: the positional array of the feature columns."""
    return samples.select("sample_id", "dataset",
                          F.array(*[F.col(f).cast("double") for f in features]).alias("features"))


def linear_target(samples: DataFrame, features: Sequence[str] = FEATURES,
                  weights: Sequence[float] = (1.0, 2.0), bias: float = 3.0) -> DataFrame:
    """sample_id, dataset and ``y`` = weights . features + bias (NULL in, NULL out; NaN stays)."""
    vec = F.array(*[F.col(f).cast("double") for f in features])
    w = F.array(*[F.lit(float(x)) for x in weights])
    dot = F.aggregate(F.zip_with(vec, w, lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)
    return samples.select("sample_id", "dataset", (dot + F.lit(float(bias))).alias("y"))


def encode_labels(rows: DataFrame, label: str = "label") -> DataFrame:
    """Per dataset, its distinct labels in ascending order as class_index 0..k-1, with counts."""
    counts = rows.groupBy("dataset", label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("dataset").orderBy(F.col(label))
    return counts.select("dataset", F.col(label).alias("label"),
                         (F.row_number().over(order) - 1).cast("int").alias("class_index"),
                         F.col("n").cast("bigint"))


def class_distribution(rows: DataFrame, label: str = "label") -> DataFrame:
    """Per dataset and label: n, share p and the dataset's Gini impurity 1 - sum(p^2)."""
    counts = rows.groupBy("dataset", label).agg(F.count(F.lit(1)).alias("n"))
    ds = Window.partitionBy("dataset")
    p = F.col("n") / F.sum("n").over(ds)
    out = counts.select("dataset", F.col(label).alias("label"), F.col("n").cast("bigint"), p.alias("p"))
    return out.withColumn("gini", 1.0 - F.sum(F.col("p") * F.col("p")).over(ds))


def training_rows_validate(samples: DataFrame) -> DataFrame:
    """Each sample with ``status`` and the first failing ``reason`` (x3 is not checked)."""
    null_f = F.col("x1").isNull() | F.col("x2").isNull()
    nan_f = F.isnan("x1") | F.isnan("x2")
    reason = (F.when(null_f, "null_feature").when(nan_f, "nan_feature")
              .when(F.col("label").isNull(), "null_label"))
    return samples.select("sample_id", "dataset",
                          F.when(reason.isNull(), "valid").otherwise("rejected").alias("status"),
                          reason.alias("reason"))


def feature_quantile_bins(samples: DataFrame, features: Sequence[str] = ("x1", "x2", "x3"),
                          quantiles: Sequence[float] = tuple(i / 10 for i in range(1, 10)),
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile edges of each feature per dataset (NULL and NaN skipped).

    ``percentile_approx`` keeps a mergeable sketch per group, with rank error about
    n / accuracy; each edge is a value that occurs in the data.
    """
    long = samples.select("dataset", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features
    ])).alias("e")).select("dataset", "e.feature", "e.v")
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    edges = long.groupBy("dataset", "feature").agg(
        F.percentile_approx("v", qs, accuracy).alias("edges"))
    return edges.select("dataset", "feature", F.posexplode("edges").alias("i", "value")).select(
        "dataset", "feature", F.element_at(qs, F.col("i") + 1).alias("q"), "value")


def with_class_index(rows: DataFrame, classes: DataFrame, label: str = "label") -> DataFrame:
    """Rows with the class_index of their label within their dataset (classes is small)."""
    idx = classes.select("dataset", F.col("label").alias(label), "class_index")
    return rows.join(sized_broadcast(idx, 1_000_000), ["dataset", label])
