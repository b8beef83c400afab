"""Training jobs against reference SQL and a plain-Python CART."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from runway.functions import trees as T
from runway.operators import scoring, splits, tree
from runway.plans import serving
from runway.plans import training as jobs
from tests import brute
from tests.oracle import assert_same, norm

CASES = [
    ("assemble_features", jobs.FEATURE_VECTORS_SQL),
    ("linear_target", jobs.LINEAR_TARGET_SQL),
    ("encode_labels", jobs.LABEL_INDEX_SQL),
    ("class_distribution", jobs.CLASS_SHARES_SQL),
    ("split_gain_table", jobs.ROOT_SPLIT_GAINS_SQL),
    ("best_gini_split", jobs.BEST_ROOT_SPLIT_SQL),
    ("training_rows_validate", jobs.ROW_CHECKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_sql(spark, sf_small, odd_dir, name, sql):
    for folder in (sf_small, odd_dir):
        assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def _gini(counts, n):
    return 1.0 - sum((c / n) * (c / n) for c in counts)


def cart(rows, k, max_depth=5, min_leaf=3, min_split=10):
    """Exact CART on (x1, x2, class_index) rows, by the same rules; {node_id: tuple}."""
    nodes = {}

    def grow(nid, depth, rs):
        counts = [0] * k
        for r in rs:
            counts[r[2]] += 1
        n = len(rs)
        best = None
        if depth < max_depth and n >= min_split and sum(1 for c in counts if c) > 1:
            parent = _gini(counts, n)
            for f in (0, 1):
                vals = sorted({r[f] for r in rs})
                for a, b in zip(vals, vals[1:]):
                    t = (a + b) / 2.0
                    left = [r for r in rs if r[f] <= t]
                    right = [r for r in rs if r[f] > t]
                    if len(left) < min_leaf or len(right) < min_leaf:
                        continue
                    lc, rc = [0] * k, [0] * k
                    for r in left:
                        lc[r[2]] += 1
                    for r in right:
                        rc[r[2]] += 1
                    gain = (parent - len(left) / n * _gini(lc, len(left))
                            - len(right) / n * _gini(rc, len(right)))
                    key = (-round(gain, 12), f, t)
                    if best is None or key < best[0]:
                        best = (key, f, t, gain, left, right)
        if best is None:
            nodes[nid] = (depth, None, None, None, n, tuple(counts), True)
            return
        _, f, t, gain, left, right = best
        nodes[nid] = (depth, f, t, gain, n, tuple(counts), False)
        grow(2 * nid + 1, depth + 1, left)
        grow(2 * nid + 2, depth + 1, right)

    grow(0, 0, rows)
    return nodes


def _python_trees(folder):
    per = defaultdict(list)
    for s in brute.table(folder, "samples"):
        if s["label"] is None or any(v is None or math.isnan(v) for v in (s["x1"], s["x2"])):
            continue
        per[s["dataset"]].append((s["x1"], s["x2"], s["label"]))
    out = {}
    for ds, rows in per.items():
        labels = sorted({r[2] for r in rows})
        idx = {lab: i for i, lab in enumerate(labels)}
        out[ds] = (cart([(a, b, idx[c]) for a, b, c in rows], len(labels)), labels, rows)
    return out


def _spark_nodes(df):
    return {(r["dataset"], r["node_id"]): (r["depth"], r["feature"], norm(r["threshold"]),
                                           norm(r["gain"]), r["n_rows"], tuple(r["class_counts"]),
                                           r["is_leaf"]) for r in df.collect()}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_tree_fit_matches_python_cart(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    want = {(ds, nid): (d, f, norm(t), norm(g), n, c, leaf)
            for ds, (nodes, _, _) in _python_trees(folder).items()
            for nid, (d, f, t, g, n, c, leaf) in nodes.items()}
    assert _spark_nodes(jobs.tree_fit(spark, folder)) == want


def test_train_evaluate_matches_python(spark, sf_small):
    got = {r["dataset"]: tuple(norm(v) for v in r[1:]) for r in jobs.train_evaluate(spark, sf_small).collect()}
    want = {}
    for ds, (nodes, labels, rows) in _python_trees(sf_small).items():
        t = {"nodes": {}, "labels": dict(enumerate(labels))}
        for nid, (d, f, th, g, n, c, leaf) in nodes.items():
            t["nodes"][nid] = {"node_id": nid, "feature": None if leaf else f, "threshold": th,
                               "left_id": 2 * nid + 1, "right_id": 2 * nid + 2, "n_rows": n,
                               "class_counts": list(c)}
        want[ds] = tuple(norm(v) for v in brute.metrics(rows, t))
    assert got == want


def _one_feature(spark, xs_labels, dataset="d"):
    # Made-up training rows with one informative feature.
    return spark.createDataFrame([(dataset, float(x), 0.0, lab) for x, lab in xs_labels],
                                 "dataset string, x1 double, x2 double, label int")


def test_too_few_rows_to_split(spark):
    rows = _one_feature(spark, [(x, 1 if x > 3 else 0) for x in range(1, 7)])
    nodes, _ = tree.fit_trees(rows)
    out = nodes.collect()
    assert len(out) == 1 and out[0]["is_leaf"] and out[0]["class_counts"] == [3, 3]
    nodes, _ = tree.fit_trees(rows, min_split=6)
    root = [r for r in nodes.collect() if r["node_id"] == 0][0]
    assert (root["feature"], root["threshold"], root["gain"]) == (0, 3.5, 0.5)


def test_siblings_with_one_majority_class_stay_split(spark):
    rows = _one_feature(spark, [(1, 0)] * 6 + [(2, 0)] * 4 + [(2, 1)] * 2)
    nodes, _ = tree.fit_trees(rows)
    got = {r["node_id"]: r["class_counts"] for r in nodes.collect()}
    assert got == {0: [10, 2], 1: [6, 0], 2: [4, 2]}


def test_golden_four_rows_give_one_leaf(spark):
    rows = spark.createDataFrame([("g", 1.0, 1.0, 6), ("g", 1.0, 2.0, 8), ("g", 2.0, 2.0, 9),
                                  ("g", 2.0, 3.0, 11)], "dataset string, x1 double, x2 double, label int")
    nodes, classes = tree.fit_trees(rows)
    assert [r["label"] for r in classes.orderBy("class_index").collect()] == [6, 8, 9, 11]
    req = spark.createDataFrame([("g", 2.0, 1.0)], "dataset string, x1 double, x2 double")
    trees = T.scoring_nodes(tree.with_children(nodes), classes, ["dataset"])
    scored = T.score(req, trees, [F.col("x1"), F.col("x2")], ["dataset"]).collect()
    assert scored[0]["probability"] == [0.25, 0.25, 0.25, 0.25]


def test_quantile_bins_hold_rank_rule(spark, sf_small):
    got = jobs.feature_quantile_bins(spark, sf_small).collect()
    values = defaultdict(list)
    for s in brute.table(sf_small, "samples"):
        for f in ("x1", "x2", "x3"):
            v = s[f]
            if v is not None and not math.isnan(v):
                values[(s["dataset"], f)].append(v)
    assert len(got) == 9 * len(values)
    for r in got:
        vs = sorted(values[(r["dataset"], r["feature"])])
        n = len(vs)
        lo = sum(1 for v in vs if v < r["value"]) + 1
        hi = sum(1 for v in vs if v <= r["value"])
        target = r["q"] * n
        assert hi >= lo and not (hi < target - 0.01 * n - 1 or lo > target + 0.01 * n + 1)


def test_binned_and_mllib_trees_are_well_formed(spark, sf_small):
    binned = jobs.tree_fit_binned(spark, sf_small).collect()
    by_ds = defaultdict(dict)
    for r in binned:
        by_ds[r["dataset"]][r["node_id"]] = r
    for nodes in by_ds.values():
        for nid, r in nodes.items():
            assert r["n_rows"] == sum(r["class_counts"])
            if not r["is_leaf"]:
                kids = nodes[2 * nid + 1]["class_counts"], nodes[2 * nid + 2]["class_counts"]
                assert [a + b for a, b in zip(*kids)] == r["class_counts"]
    mllib = jobs.tree_fit_mllib(spark, sf_small).collect()
    assert {r["dataset"] for r in mllib} == set(by_ds)


def test_train_and_log_run_records_everything(spark, sf_small, scratch):
    store = scratch + "/store"
    row = jobs.train_and_log_run(spark, sf_small, store=store).collect()[0]
    assert row["params"] == jobs.TREE_PARAMS
    ev = {r["dataset"]: r for r in jobs.train_evaluate(spark, sf_small).collect()}["baseline"]
    assert norm(row["metrics"]["training_accuracy_score"]) == norm(ev["accuracy"])
    assert norm(row["metrics"]["training_log_loss"]) == norm(ev["log_loss"])
    runs = spark.read.parquet(store + "/runs.parquet").collect()
    assert [r["run_id"] for r in runs] == [row["run_id"]] and runs[0]["status"] == "FINISHED"
    mv = spark.read.parquet(store + "/model_versions.parquet").collect()
    assert mv[0]["run_id"] == row["run_id"] and row["run_id"] in mv[0]["source"]
    log = spark.read.parquet(store + "/run_log.parquet")
    assert log.where("kind = 'metric'").count() == 5 and log.where("kind = 'param'").count() == 4
    assert spark.read.parquet(store + "/tree_nodes.parquet").count() > 0


def test_bucketed_running_sums_give_the_same_tree(spark, sf_small):
    rows = scoring.training_rows(spark.read.parquet(sf_small + "/samples.parquet"))
    plain, _ = tree.fit_trees(rows)
    bucketed, _ = tree.fit_trees(rows, max_window_rows=3)
    assert _spark_nodes(bucketed) == _spark_nodes(plain)


def test_second_run_gets_next_version(spark, sf_small, scratch):
    store = scratch + "/store2"
    a = jobs.train_and_log_run(spark, sf_small, store=store).collect()[0]["run_id"]
    b = jobs.train_and_log_run(spark, sf_small, store=store).collect()[0]["run_id"]
    mv = {r["run_id"]: r["version"] for r in spark.read.parquet(store + "/model_versions.parquet").collect()}
    assert mv == {a: 1, b: 2}
    assert spark.read.parquet(store + "/runs.parquet").count() == 2
    assert spark.read.parquet(store + "/tree_nodes.parquet").select("version").distinct().count() == 2


def test_registered_model_scores_like_the_fitted_tree(spark, sf_small, scratch):
    store = scratch + "/store3"
    jobs.train_and_log_run(spark, sf_small, store=store)
    stored = serving.stored_tree(spark, store, "baseline-tree").nodes
    samples = spark.read.parquet(sf_small + "/samples.parquet").where("dataset = 'baseline'")
    nodes, classes = tree.fit_trees(scoring.training_rows(samples))
    fitted = T.scoring_nodes(tree.with_children(nodes), classes, [])
    from_store, from_fit = (
        {r["sample_id"]: (norm(r["probability"]), r["prediction_label"]) for r in scoring.predict_proba(samples, t).collect()}
        for t in (stored, fitted))
    assert from_store == from_fit


def test_split_candidates_of_large_groups_are_the_same(spark, sf_small):
    rows = scoring.training_rows(spark.read.parquet(f"{sf_small}/samples.parquet")).withColumn("cls", F.col("label") % 3)
    whole, in_ranges = (sorted(map(tuple, splits.split_candidates(rows, ["dataset"], ["x1", "x2"], "cls", 3, max_window_rows=n).collect()))
                        for n in (2_000_000, 7))
    assert whole and whole == in_ranges
