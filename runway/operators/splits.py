"""Gini split search from class histograms (level-wise, as in PLANET).

For each node (a group of rows) and feature, rows are reduced to a histogram of
class counts per distinct feature value. A running sum over the values in order
gives the class counts left of every candidate threshold; the right side is the
node total minus the left. Only the histogram, never the rows, reaches the window,
and the histogram is built with map-side partial aggregation.

Gini of a row set is ``1 - sum_c (n_c / n)^2``; a split's gain is the node's Gini
minus the size-weighted Gini of its two sides; ``x <= threshold`` goes left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from runway.operators.joins import sized_broadcast
from runway.session import materialize


def gini_sql(counts: Sequence[str], n: str) -> str:
    """SQL for ``1 - sum((c / n)^2)`` over class count expressions; NULL when n = 0.

    Built as text so that a wide class set is one expression, not thousands of calls.
    """
    shares = " + ".join(f"(CAST({c} AS DOUBLE) / CAST({n} AS DOUBLE)) * "
                        f"(CAST({c} AS DOUBLE) / CAST({n} AS DOUBLE))" for c in counts)
    return f"(CASE WHEN {n} > 0 THEN 1.0D - ({shares}) END)"


def split_sql(n_classes: int) -> tuple[str, str, str, str]:
    """SQL for the rows left, right and in total of a split, and its gain, from left counts ``l{k}`` and totals ``t{k}``."""
    left, total = [f"l{k}" for k in range(n_classes)], [f"t{k}" for k in range(n_classes)]
    right = [f"({t} - {l})" for t, l in zip(total, left)]
    n_left, n_all = f"({' + '.join(left)})", f"({' + '.join(total)})"
    n_right = f"({n_all} - {n_left})"
    gain = (f"{gini_sql(total, n_all)}"
            f" - CAST({n_left} AS DOUBLE) / CAST({n_all} AS DOUBLE) * {gini_sql(left, n_left)}"
            f" - CAST({n_right} AS DOUBLE) / CAST({n_all} AS DOUBLE) * {gini_sql(right, n_right)}")
    return n_left, n_right, n_all, gain


def value_histogram(rows: DataFrame, keys: Sequence[str], features: Sequence[str],
                    class_col: str, n_classes: int) -> DataFrame:
    """Class counts ``c0..c{K-1}`` per (keys, feature index ``f``, value ``v``)."""
    long = rows.select(*keys, F.col(class_col).alias("_cls"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("f"), F.col(name).cast("double").alias("v"))
        for i, name in enumerate(features)])).alias("_e"))
    return long.groupBy(*keys, F.col("_e.f").alias("f"), F.col("_e.v").alias("v")).agg(
        *[F.expr(f"count(CASE WHEN _cls = {k} THEN 1 END)").alias(f"c{k}") for k in range(n_classes)])


def split_candidates(rows: DataFrame, keys: Sequence[str], features: Sequence[str],
                     class_col: str, n_classes: int, min_leaf: int = 3,
                     max_window_rows: int = 2_000_000) -> DataFrame:
    """Every candidate split of every node: (keys, feature, threshold, n_left, n_right, gain, allowed).

    Thresholds are midpoints between adjacent distinct values. A feature with more than
    ``max_window_rows`` distinct values in a node is summed in value ranges, over several tasks.
    """
    hist = materialize(value_histogram(rows, keys, features, class_col, n_classes), "split-histogram")
    n_left, n_right, _, gain = split_sql(n_classes)
    threshold = (F.col("v") + F.col("v_next")) / 2.0
    enough = F.expr(f"{n_left} >= {int(min_leaf)} AND {n_right} >= {int(min_leaf)}")
    return running_counts_of_any_size(hist, keys, n_classes, max_window_rows).where("v_next is not null").select(
        *keys, F.col("f").cast("int").alias("feature"), threshold.alias("threshold"),
        F.expr(n_left).cast("bigint").alias("n_left"), F.expr(n_right).cast("bigint").alias("n_right"),
        F.expr(gain).alias("gain"), (enough & (threshold < float("inf"))).alias("allowed"))


def best_splits(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per node, the allowed split with the largest gain.

    Ties: gain rounded to 12 decimals, then the lower feature index, then the lower
    threshold. Picked by one mergeable ``min_by`` per node.
    """
    order = F.struct(-F.round("gain", 12), F.col("feature"), F.col("threshold"))
    pick = F.min_by(F.struct("feature", "threshold", "gain", "n_left", "n_right"), order)
    return (candidates.where("allowed").groupBy(*keys).agg(pick.alias("b"))
            .select(*keys, "b.feature", "b.threshold", "b.gain", "b.n_left", "b.n_right"))


def running_counts(hist: DataFrame, keys: Sequence[str], n_classes: int) -> DataFrame:
    """Per histogram row: its counts, next value ``v_next``, left counts ``l{k}`` and node totals ``t{k}``.

    One window per (keys, feature), ordered by value. Use when every such group is of
    bounded size (see ``running_counts_bucketed`` otherwise). The window columns are
    written as SQL so that a wide class set is one call.
    """
    part = ", ".join(f"`{k}`" for k in keys) + ", f"
    ordered = f"PARTITION BY {part} ORDER BY v"
    running = f"{ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    exprs = ([*[f"`{k}`" for k in keys], "f", "v", f"lead(v) OVER ({ordered}) AS v_next"]
             + [f"c{k}" for k in range(n_classes)]
             + [f"sum(c{k}) OVER ({running}) AS l{k}" for k in range(n_classes)]
             + [f"sum(c{k}) OVER (PARTITION BY {part}) AS t{k}" for k in range(n_classes)])
    return hist.selectExpr(*exprs)


def running_counts_bucketed(hist: DataFrame, keys: Sequence[str], n_classes: int,
                            buckets: int) -> DataFrame:
    """``running_counts`` for large groups, exactly, without a whole group in one task.

    Each (keys, feature) group is cut into ``buckets`` value ranges at approximate
    quantiles of its distinct values. Running sums are taken inside each bucket; the
    totals of the buckets before it (a small table: one row per bucket) are added as
    offsets, and the first value of the next bucket completes ``v_next``.
    """
    K = range(n_classes)
    g = [*keys, "f"]
    qs = [i / buckets for i in range(1, buckets)]
    bounds = hist.groupBy(*g).agg(F.percentile_approx("v", qs, 10_000).alias("_bounds"))
    tagged = (hist.join(sized_broadcast(bounds, 1_000_000), g)
              .withColumn("_b", F.size(F.filter("_bounds", lambda x: x < F.col("v"))))
              .drop("_bounds"))
    in_bucket = Window.partitionBy(*g, "_b").orderBy("v")
    local = tagged.select(
        *g, "_b", "v", *[f"c{k}" for k in K], F.lead("v").over(in_bucket).alias("_next"),
        *[F.sum(f"c{k}").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
          .alias(f"_l{k}") for k in K])
    per_bucket = tagged.groupBy(*g, "_b").agg(
        F.min("v").alias("_first"), *[F.sum(f"c{k}").alias(f"_s{k}") for k in K])
    across = Window.partitionBy(*g).orderBy("_b")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *g, "_b", F.lead("_first").over(across).alias("_after"),
        *[F.coalesce(F.sum(f"_s{k}").over(before), F.lit(0)).alias(f"_o{k}") for k in K],
        *[F.sum(f"_s{k}").over(Window.partitionBy(*g)).alias(f"t{k}") for k in K])
    j = local.join(offsets, [*g, "_b"])
    return j.select(
        *g, "v", *[f"c{k}" for k in K], F.coalesce("_next", "_after").alias("v_next"),
        *[(F.col(f"_l{k}") + F.col(f"_o{k}")).alias(f"l{k}") for k in K],
        *[F.col(f"t{k}") for k in K])


def running_counts_of_any_size(hist: DataFrame, keys: Sequence[str], n_classes: int, max_window_rows: int = 2_000_000) -> DataFrame:
    """``running_counts`` of a stored histogram, in value ranges if its largest group is too large for a task."""
    largest = hist.groupBy(*keys, "f").count().agg(F.max("count")).first()[0] or 0
    if largest <= max_window_rows:
        return running_counts(hist, keys, n_classes)
    return running_counts_bucketed(hist, keys, n_classes, min(4_096, -(-largest // max_window_rows) * 2))


def level_splits(hist: DataFrame, keys: Sequence[str], n_classes: int, depth: int,
                 max_depth: int, min_leaf: int | str, min_split: int, binned: bool = False,
                 buckets: int | None = None) -> DataFrame:
    """Node statistics and best split of every node of one tree level, from its histogram.

    Running left counts and node totals come from ``running_counts`` (or, with
    ``buckets``, ``running_counts_bucketed``); one aggregation per node then keeps the
    totals and the best allowed split (gain rounded to 12 decimals, lower feature,
    lower threshold). A node is a leaf when it is pure, at ``max_depth``, has fewer
    than ``min_split`` rows, or has no allowed split. ``min_leaf`` may name one of the keys:
    then each node has its own limit. Columns: keys, depth, feature,
    threshold, gain, class_counts (``n_classes`` wide), is_leaf.
    """
    K = range(n_classes)
    if buckets:
        cum = running_counts_bucketed(hist, keys, n_classes, buckets)
    else:
        # Groups are bounded here, so one shuffle by node serves both the per-feature
        # window and the per-node pick below (hashing on a subset of their keys).
        cum = running_counts(hist.repartition(*keys), keys, n_classes)
    n_left, n_right, n_all, gain = split_sql(n_classes)
    classes_present = "(" + " + ".join(f"CASE WHEN t{k} > 0 THEN 1 ELSE 0 END" for k in K) + ")"
    splittable = (f"{depth} < {max_depth} AND {n_all} >= {int(min_split)} AND {classes_present} > 1"
                  f" AND v_next IS NOT NULL AND {n_left} >= {min_leaf}"
                  f" AND {n_right} >= {min_leaf}")
    threshold = "v" if binned else "(v + v_next) / 2.0D"
    # All rows are at most infinity, so such a threshold would split nothing off.
    splittable += f" AND {threshold} < double('Infinity')"
    cand = cum.select(
        *keys, "f",
        F.expr("CASE WHEN f = 0 THEN array(" + ", ".join(f"CAST(t{k} AS BIGINT)" for k in K)
               + ") END").alias("totals"),
        F.expr(f"CASE WHEN {splittable} THEN named_struct('feature', CAST(f AS INT), "
               f"'threshold', {threshold}, 'gain', {gain}) END").alias("s"))
    order = F.when(F.col("s").isNotNull(), F.struct(
        -F.round("s.gain", 12), F.col("s.feature"), F.col("s.threshold")))
    agg = cand.groupBy(*keys).agg(
        F.first("totals", ignorenulls=True).alias("class_counts"),
        F.min_by("s", order).alias("best"))
    return agg.select(
        *keys, F.lit(depth).alias("depth"), F.col("best.feature").alias("feature"),
        F.col("best.threshold").alias("threshold"), F.col("best.gain").alias("gain"),
        "class_counts", F.col("best").isNull().alias("is_leaf"))
