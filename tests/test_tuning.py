"""Cross-validated tree limits against trees grown fold by fold in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from runway.plans import training as jobs
from tests import brute
from tests.test_training import cart


def _plain_scores(folder, depths, sizes):
    per = defaultdict(list)
    for s in brute.table(folder, "samples"):
        if s["label"] is not None and not any(v is None or math.isnan(v) for v in (s["x1"], s["x2"])):
            per[s["dataset"]].append((s["x1"], s["x2"], s["label"], s["sample_id"] % 5))
    want = {}
    for dataset, rows in per.items():
        labels = sorted({r[2] for r in rows})
        scored = []
        for depth in depths:
            for size in sizes:
                n = hits = loss = 0
                for fold in range(5):
                    known = [(a, b, labels.index(c)) for a, b, c, f in rows if f != fold]
                    if not known:
                        continue
                    nodes = cart(known, len(labels), depth, size)
                    for a, b, c, f in rows:
                        if f == fold:
                            at = 0
                            while not nodes[at][6]:
                                at = 2 * at + (1 if (a, b)[nodes[at][1]] <= nodes[at][2] else 2)
                            counts = nodes[at][5]
                            n += 1
                            hits += counts.index(max(counts)) == labels.index(c)
                            loss -= math.log(max(counts[labels.index(c)] / sum(counts), 1e-15))
                if n:
                    scored.append((-hits / n, depth, -size, n, loss / n))
        for rank, (accuracy, depth, size, n, loss) in enumerate(sorted(scored), 1):
            want[dataset, depth, -size] = (n, pytest.approx(-accuracy), pytest.approx(loss), rank)
    return want


def test_limits_match_trees_grown_fold_by_fold(spark, sf_small):
    got = {(r.dataset, r.max_depth, r.min_leaf): tuple(r)[3:] for r in jobs.tune_tree(spark, sf_small).collect()}
    assert got == _plain_scores(sf_small, (3, 5, 8), (1, 3, 5))


def test_limits_on_odd_rows_and_without_rows(spark, odd_dir):
    got = {(r.dataset, r.max_depth, r.min_leaf): tuple(r)[3:] for r in jobs.tune_tree(spark, odd_dir, (2,), (3,)).collect()}
    assert got == _plain_scores(odd_dir, (2,), (3,))
    rows = jobs._training(spark, odd_dir).where("false").selectExpr("*", "0 as fold")
    assert jobs.tuning.cross_validated(rows, (2,), (3,)).count() == 0
