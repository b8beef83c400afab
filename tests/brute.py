"""Plain-Python versions of the scoring rules, used to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _no_constants(tok):
    raise ValueError(tok)


def decode(payload, width: int = 2):
    """(matrix, error) of one request body."""
    if payload is None:
        return None, "malformed"
    try:
        doc = json.loads(payload, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return None, "malformed"
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
        return None, "malformed"
    rows = doc["data"].get("ndarray")
    if not isinstance(rows, list):
        return None, "malformed"
    for r in rows:
        if not isinstance(r, list):
            return None, "malformed"
        for c in r:
            if isinstance(c, bool) or not isinstance(c, (int, float)):
                return None, "malformed"
    if not rows:
        return None, "empty"
    if any(len(r) != width for r in rows):
        return None, "wrong_width"
    return [[float(c) for c in r] for r in rows], None


def load_trees(folder: str) -> dict:
    trees: dict = defaultdict(lambda: {"nodes": {}, "labels": {}})
    for n in table(folder, "tree_nodes"):
        trees[(n["model_name"], n["version"])]["nodes"][n["node_id"]] = n
    for c in table(folder, "tree_classes"):
        key = (c["model_name"], c["version"])
        if key in trees:
            trees[key]["labels"][c["class_index"]] = c["label"]
    return dict(trees)


def walk(tree: dict, x):
    """(probability, prediction_index, prediction_label) or None."""
    if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in x):
        return None
    node = tree["nodes"].get(0)
    seen = set()
    while node is not None and node["feature"] is not None:
        if node["node_id"] in seen:
            return None
        seen.add(node["node_id"])
        nxt = node["left_id"] if x[node["feature"]] <= node["threshold"] else node["right_id"]
        node = tree["nodes"].get(nxt)
    if node is None or not node["n_rows"]:
        return None
    counts = node["class_counts"]
    probs = [c / node["n_rows"] for c in counts]
    best = max(range(len(counts)), key=lambda i: (counts[i], -i))
    return probs, best, tree["labels"].get(best)


def latest_versions(folder: str) -> dict:
    best = {}
    for v in table(folder, "model_versions"):
        if v["name"] not in best or v["version"] > best[v["name"]]:
            best[v["name"]] = v["version"]
    return best


def metrics(rows, tree):
    """accuracy, weighted precision, recall, F1 and log loss of ``tree`` on (x1, x2, label) rows."""
    n = len(rows)
    pairs = []
    ll = 0.0
    label_index = {lab: i for i, lab in tree["labels"].items()}
    for x1, x2, label in rows:
        probs, _, pred = walk(tree, [x1, x2])
        pairs.append((label, pred))
        i = label_index.get(label)
        p = probs[i] if i is not None else 0.0
        ll += -math.log(max(p, 1e-15))
    actual = Counter(a for a, _ in pairs)
    predicted = Counter(p for _, p in pairs)
    tp = Counter(a for a, p in pairs if a == p)
    wp = wr = wf = 0.0
    for c in set(actual) | set(predicted):
        prec = tp[c] / predicted[c] if predicted[c] else 0.0
        rec = tp[c] / actual[c] if actual[c] else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        w = actual[c] / n
        wp, wr, wf = wp + w * prec, wr + w * rec, wf + w * f1
    acc = sum(1 for a, p in pairs if a == p) / n
    return n, acc, wp, wr, wf, ll / n


def auc(scores_pos, scores_neg):
    if not scores_pos or not scores_neg:
        return None
    wins = 0.0
    for a in scores_pos:
        for b in scores_neg:
            wins += 1.0 if a > b else 0.5 if a == b else 0.0
    return wins / (len(scores_pos) * len(scores_neg))
