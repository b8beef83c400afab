"""The delay tree against a plain-Python evaluation, and the stored tree on new flights."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from runway.plans import delays
from tests import brute


def _late_share(nodes, flight):
    at = nodes[0]
    while at["feature"] is not None:
        at = nodes[at["left_id"] if flight[delays.FEATURES[at["feature"]]] <= at["threshold"] else at["right_id"]]
    return at["class_counts"][1] / at["n_rows"]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_months_are_judged_by_the_stored_tree(spark, data_root, scratch, size):
    folder, store = f"{data_root}/{size}", scratch + "/tree"
    got = {r.month: tuple(r)[1:] for r in delays.train_delay_model(spark, folder, store).collect()}
    nodes = {r["node_id"]: r.asDict() for r in delays.read_table(spark, store, "nodes").collect()}
    flights = [dict(f) for f in {tuple(f.items()) for f in brute.table(folder, "flights")} if dict(f)["arrival_delay"] is not None]
    past = [f for f in flights if f["month"] <= 9]
    assert nodes[0]["n_rows"] == len(past) and nodes[0]["class_counts"][1] == sum(f["arrival_delay"] >= 15 for f in past)
    months = defaultdict(list)
    for f in flights:
        if f["month"] > 9:
            months[f["month"]].append((f["arrival_delay"] >= 15, _late_share(nodes, f)))
    want = {}
    for month, rows in months.items():
        late = [p for y, p in rows if y]
        on_time = [p for y, p in rows if not y]
        loss = sum(-math.log(max(p if y else 1 - p, 1e-15)) for y, p in rows) / len(rows)
        want[month] = (len(rows), len(late), pytest.approx(sum((p > 0.5) == y for y, p in rows) / len(rows)), pytest.approx(loss),
                       pytest.approx(brute.auc(late, on_time)) if late and on_time else None)
    assert got == want


def test_stored_tree_scores_tables_by_column_name(spark, sf_small, scratch):
    delays.train_delay_model(spark, sf_small, scratch + "/tree")
    model = delays.load_tree(spark, scratch + "/tree")
    assert model.features == list(delays.FEATURES)
    new = spark.createDataFrame([(500, 90, 800, 3, "new"), (None, 90, 800, 3, "no distance")],
                                "distance int, scheduled_time int, scheduled_departure int, day_of_week int, note string")
    shares = {r.note: r.probability for r in model.scored(new).collect()}
    assert sum(shares["new"]) == pytest.approx(1) and shares["no distance"] is None
