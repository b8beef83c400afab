"""Drift of request features against plain-Python distances."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest

from runway.operators import drift, scoring
from runway.plans import serving as jobs
from tests import brute


def _distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in a + b)


def _plain_drift(folder):
    latest = brute.latest_versions(folder)
    datasets = {(r["name"], r["version"]): r["dataset"] for r in brute.table(folder, "model_datasets")}
    training = defaultdict(list)
    for r in brute.table(folder, "samples"):
        if r["label"] is not None and all(r[f] is not None and not math.isnan(r[f]) for f in ("x1", "x2")):
            training[r["dataset"]].append((r["x1"], r["x2"]))
    days = defaultdict(list)
    for r in brute.table(folder, "requests"):
        matrix, error = brute.decode(r["payload"])
        if error is None:
            days[r["deployment"], r["ts"].astimezone(dt.timezone.utc).date()] += matrix
    want = {}
    for (deployment, day), rows in days.items():
        version = latest.get(deployment)
        dataset = datasets.get((deployment, version))
        known = training.get(dataset)
        far = [round(_distance([r[i] for r in rows], [k[i] for k in known]), 9) if known else None for i in (0, 1)]
        want[deployment, day] = (version, dataset, len(rows), *far)
    return want


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_drift_matches_plain_distances(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = {(r.deployment, r.day): (r.version, r.dataset, r.rows, *(None if d is None else round(d, 9) for d in (r.distance_x1, r.distance_x2)))
           for r in jobs.model_drift_daily(spark, folder).collect()}
    assert got == _plain_drift(folder)


def test_large_groups_are_summed_in_ranges(spark, sf_small, monkeypatch):
    plain = sorted(map(tuple, jobs.model_drift_daily(spark, sf_small).collect()))
    whole = drift.daily_distances
    monkeypatch.setattr(drift, "daily_distances", lambda *args: whole(*args, max_window_rows=2))
    assert sorted(map(tuple, jobs.model_drift_daily(spark, sf_small).collect())) == plain


def _plain_replay(folder):
    trees = brute.load_trees(folder)
    registered = {(v["name"], v["version"]) for v in brute.table(folder, "model_versions")}
    versions = defaultdict(list)
    for name, version in sorted(registered & set(trees)):
        versions[name].append(version)
    counts, totals = Counter(), Counter()
    for r in brute.table(folder, "requests"):
        stored = versions.get(r["deployment"], [])
        matrix, error = brute.decode(r["payload"])
        if error is None and len(stored) > 1:
            for x in matrix:
                found = [brute.walk(trees[r["deployment"], v], x) for v in stored[-2:]]
                counts[r["deployment"], *stored[-2:], *(f and f[2] for f in found)] += 1
                totals[r["deployment"]] += 1
    return {key: (n, n / totals[key[0]]) for key, n in counts.items()}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_replay_counts_changed_predictions(spark, data_root, size):
    folder = f"{data_root}/{size}"
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.replay_versions(spark, folder).collect()}
    want = _plain_replay(folder)
    assert want and got == want
