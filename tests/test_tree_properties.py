"""Properties of tree fitting on generated training sets."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from runway.functions import trees as T
from runway.operators import tree
from tests.oracle import norm
from tests.test_training import cart

# Generated training rows: small whole-number features, a few labels, two datasets.
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6), st.integers(0, 3),
                          st.sampled_from([1, 2, 5])), min_size=1, max_size=60)


def _fit(spark, rows, **kw):
    df = spark.createDataFrame([(d, float(x1), float(x2), lab) for d, x1, x2, lab in rows],
                               "dataset string, x1 double, x2 double, label int")
    nodes, classes = tree.fit_trees(df, **kw)
    return nodes, classes, df


def _as_dict(nodes):
    return {(r["dataset"], r["node_id"]): (r["depth"], r["feature"], norm(r["threshold"]),
                                           norm(r["gain"]), r["n_rows"], tuple(r["class_counts"]),
                                           r["is_leaf"]) for r in nodes.collect()}


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_generated_sets_match_brute_force(spark, rows):
    nodes, _, _ = _fit(spark, rows, min_split=4, min_leaf=1, max_depth=3)
    want = {}
    for ds in {r[0] for r in rows}:
        part = [(float(x1), float(x2), lab) for d, x1, x2, lab in rows if d == ds]
        labels = sorted({r[2] for r in part})
        idx = {lab: i for i, lab in enumerate(labels)}
        got = cart([(a, b, idx[c]) for a, b, c in part], len(labels), max_depth=3, min_leaf=1, min_split=4)
        for nid, (d, f, t, g, n, c, leaf) in got.items():
            want[(ds, nid)] = (d, f, norm(t), norm(g), n, c, leaf)
    assert _as_dict(nodes) == want


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS)
def test_partitioning_changes_nothing_and_probabilities_sum_to_one(spark, rows):
    nodes, classes, df = _fit(spark, rows)
    spread_nodes, _ = tree.fit_trees(df.repartition(7))
    assert _as_dict(spread_nodes) == _as_dict(nodes)
    for r in nodes.collect():
        if r["is_leaf"]:
            assert r["n_rows"] == sum(r["class_counts"])
        else:
            assert r["depth"] < 5 and r["n_rows"] >= 10
    trees = T.scoring_nodes(tree.with_children(nodes), classes, ["dataset"])
    for r in T.score(df, trees, [F.col("x1"), F.col("x2")], ["dataset"]).collect():
        assert abs(sum(r["probability"]) - 1.0) < 1e-9
