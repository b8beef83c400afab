"""Scoring training samples with stored trees, and the evaluation metrics of a tree.

Samples carry positional features ``x1`` (index 0) and ``x2`` (index 1) and a class
``label``. Training rows are those whose x1, x2 and label are neither NULL nor NaN;
repeats count each time.

Metrics score every training row in a projection and then count results, so that only
(dataset, label, prediction) counts are shuffled, never the features. Comparing many trees
scores each distinct feature vector once instead: rows are first grouped with their count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from runway.functions import trees as T
from runway.operators.joins import sized_broadcast

FEATURES = ("x1", "x2")


def training_rows(samples: DataFrame, features: Sequence[str] = FEATURES,
                  label: str = "label") -> DataFrame:
    """Samples whose features and label are neither NULL nor NaN."""
    ok = F.col(label).isNotNull()
    for f in features:
        ok = ok & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return samples.where(ok)


def single_rows(samples: DataFrame, features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    """Training rows (dataset, features..., label), each with weight ``w`` = 1."""
    return training_rows(samples, features, label).select("dataset", *features, label, F.lit(1).cast("bigint").alias("w"))


def weighted_rows(samples: DataFrame, features: Sequence[str] = FEATURES,
                  label: str = "label") -> DataFrame:
    """Training rows grouped by (dataset, features..., label) with their count ``w``."""
    return (training_rows(samples, features, label)
            .groupBy("dataset", *features, label).agg(F.count(F.lit(1)).alias("w")))


def predict_proba(samples: DataFrame, trees: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Each sample with probability, prediction_index and prediction_label from one tree (``scoring_nodes``)."""
    rows = samples.select("sample_id", "dataset", *features)
    return T.score(rows, trees, [F.col(f) for f in features]).select("sample_id", "dataset", *T.RESULTS)


def score_weighted(rows: DataFrame, trees: DataFrame, classes: DataFrame, keys: Sequence[str] = (),
                   features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    """Weighted rows with ``probability``, ``predicted`` label, and index and probability of their own class.

    ``keys`` are the columns by which a row names its tree; without keys there is one tree.
    """
    own = classes.groupBy(*keys, F.col("label").alias(label)).agg(F.min("class_index").alias("true_index"))
    scored = T.score(rows, trees, [F.col(f) for f in features], keys).join(sized_broadcast(own), [*keys, label], "left")
    return scored.select(
        *[k for k in keys if k != "dataset"], "dataset", F.col(label).alias("label"), "w", "probability",
        F.col("prediction_label").alias("predicted"), "true_index",
        F.get("probability", F.col("true_index")).alias("p_true"))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Per dataset: n, accuracy, weighted precision, recall and F1, and log loss.

    Per class c (seen as a label or a prediction): precision = correct c / predicted c
    (0 if none predicted), recall = correct c / labelled c, F1 = 2PR/(P+R) (0 if P+R = 0);
    the weighted means weight c by its share of labelled rows.

    Each weighted row is counted once for its true class and once for its predicted
    class, so one aggregation per (dataset, class) gives labelled, predicted and correct
    counts; the per-dataset means and the log loss follow in a second aggregation.
    """
    correct = F.col("label") == F.col("predicted")
    w = F.col("w")
    zero = F.lit(0).cast("bigint")
    as_true = F.struct(F.col("label").alias("cls"), w.alias("actual"), zero.alias("pred"),
                       F.when(correct, w).otherwise(zero).alias("tp"),
                       (w * T.log_loss_term(F.col("p_true"))).alias("ll"), w.alias("n"))
    as_pred = F.struct(F.col("predicted").alias("cls"), zero.alias("actual"), w.alias("pred"),
                       zero.alias("tp"), F.lit(0.0).alias("ll"), zero.alias("n"))
    per = (scored.select("dataset", F.explode(F.array(as_true, as_pred)).alias("e"))
           .where(F.col("e.cls").isNotNull() | (F.col("e.n") > 0))
           .groupBy("dataset", F.col("e.cls").alias("cls"))
           .agg(F.sum("e.actual").alias("actual"), F.sum("e.pred").alias("pred"),
                F.sum("e.tp").alias("tp"), F.sum("e.ll").alias("ll"), F.sum("e.n").alias("n")))
    p = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    r = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(0.0)
    f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(0.0)
    out = per.groupBy("dataset").agg(
        F.sum("n").alias("n"), F.sum("tp").alias("hits"), F.sum("ll").alias("ll"),
        F.sum(F.col("actual") * p).alias("wp"), F.sum(F.col("actual") * r).alias("wr"),
        F.sum(F.col("actual") * f1).alias("wf"))
    return out.select(
        "dataset", F.col("n").cast("bigint"),
        (F.col("hits") / F.col("n")).alias("accuracy"),
        (F.col("wp") / F.col("n")).alias("weighted_precision"),
        (F.col("wr") / F.col("n")).alias("weighted_recall"),
        (F.col("wf") / F.col("n")).alias("weighted_f1"),
        (F.col("ll") / F.col("n")).alias("log_loss"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Per dataset, label and predicted label: rows, and their share of the label's rows."""
    conf = scored.groupBy("dataset", "label", F.col("predicted").alias("predicted_label")).agg(
        F.sum("w").cast("bigint").alias("n"))
    per_label = Window.partitionBy("dataset", "label")
    return conf.withColumn("share", F.col("n") / F.sum("n").over(per_label))


def roc_auc(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """One-versus-rest ROC AUC per dataset and class of one model (ties count one half).

    Rows are reduced to (dataset, class, score) counts before the running sum, so the
    window only sees distinct scores (a tree has one score per leaf).
    """
    exploded = scored.select("dataset", "w", "true_index", F.posexplode("probability").alias("class_index", "s"))
    pos = F.col("class_index") == F.col("true_index")
    by_score = exploded.groupBy("dataset", "class_index", "s").agg(
        F.sum(F.when(pos, F.col("w")).otherwise(0)).alias("pos"),
        F.sum(F.when(pos, 0).otherwise(F.col("w"))).alias("neg"))
    below = Window.partitionBy("dataset", "class_index").orderBy("s").rowsBetween(
        Window.unboundedPreceding, -1)
    by_score = by_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    agg = by_score.groupBy("dataset", "class_index").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("U"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N")))
    labels = classes.dropDuplicates(["class_index"]).select("class_index", F.col("label").alias("class_label"))
    return agg.join(labels, "class_index", "left").select(
        "dataset", "class_index", "class_label", F.col("P").cast("bigint").alias("support"), auc.alias("auc"))


def compare_models(rows: DataFrame, nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Accuracy and log loss of every stored tree on ``rows``, ranked within each model name.

    Every tree is asked about every weighted row; the answers are summed per tree inside
    each task before anything is shuffled.
    """
    trees = T.scoring_nodes(nodes, classes)
    models = trees.select(*T.MODEL).distinct()
    scored = score_weighted(rows.crossJoin(sized_broadcast(models)), trees, classes, T.MODEL)
    hit = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
    out = scored.groupBy(*T.MODEL).agg(
        F.sum("w").cast("bigint").alias("n"),
        (F.sum(F.when(hit, F.col("w")).otherwise(0)) / F.sum("w")).alias("accuracy"),
        (F.sum(F.col("w") * T.log_loss_term(F.col("p_true"))) / F.sum("w")).alias("log_loss"))
    w = Window.partitionBy("model_name").orderBy(
        F.col("accuracy").desc(), F.col("log_loss").asc(), F.col("version").desc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))
