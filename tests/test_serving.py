"""Request decoding, tree scoring and evaluation against plain-Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import Window, functions as F

from runway.operators import scoring, serving, stored_trees
from runway.plans import serving as jobs
from tests import brute
from tests.oracle import assert_same, norm

# Made-up request bodies covering each validation rule.
PAYLOADS = [
    ('{"data":{"ndarray":[[2,1],[1,1]]}}', [[2.0, 1.0], [1.0, 1.0]], None),
    ('{"data":{"ndarray":[]}}', None, "empty"),
    ('{"data":{"ndarray":[[9]]}}', None, "wrong_width"),
    ('{"data":{"ndarray":[["x",1]]}}', None, "malformed"),
    ('not json', None, "malformed"),
    (None, None, "malformed"),
    ('{"data":{"ndarray":[[1,null]]}}', None, "malformed"),
    ('{"data":{"ndarray":[["2",1]]}}', None, "malformed"),
    ('{"data":{"ndarray":[[true,1]]}}', None, "malformed"),
    ('{"data":{"ndarray":[1,2]}}', None, "malformed"),
    ('{"data":{"ndarray":[[1,2],[3]', None, "malformed"),
    ('{"data":{"ndarray":[[1,"x"],[3]]}}', None, "malformed"),
    ('{"data":{"ndarray":[[1,2],[3]]}}', None, "wrong_width"),
    ('{"data": {"names": ["a", "b"], "ndarray": [[ 1e0 , 2.50 ]]}}', [[1.0, 2.5]], None),
    ('[[1,2]]', None, "malformed"),
]


def test_payload_rules(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)],
                               "request_id long, payload string").withColumn(
        "ts", F.current_timestamp())
    out = serving.decode_requests(df).collect()
    by_id = defaultdict(list)
    for r in out:
        by_id[r["request_id"]].append(r)
    for i, (_, matrix, error) in enumerate(PAYLOADS):
        rows = sorted(by_id[i], key=lambda r: -1 if r["row_index"] is None else r["row_index"])
        if error:
            assert [(r["error"], r["row_index"], r["features"]) for r in rows] == [(error, None, None)], i
        else:
            assert [r["features"] for r in rows] == matrix, i
            assert [r["row_index"] for r in rows] == list(range(len(matrix)))


def test_decode_matches_python(spark, odd_dir):
    got = Counter((r["request_id"], r["row_index"], tuple(r["features"] or ()), r["error"])
                  for r in jobs.decode_requests(spark, odd_dir).collect())
    want = Counter()
    for q in brute.table(odd_dir, "requests"):
        matrix, err = brute.decode(q["payload"])
        if err:
            want[(q["request_id"], None, (), err)] += 1
        else:
            for i, row in enumerate(matrix):
                want[(q["request_id"], i, tuple(row), None)] += 1
    assert got == want


def test_responses_match_python(spark, odd_dir):
    trees = brute.load_trees(odd_dir)
    latest = brute.latest_versions(odd_dir)
    want = Counter()
    for q in brute.table(odd_dir, "requests"):
        matrix, err = brute.decode(q["payload"])
        v = latest.get(q["deployment"])
        tree = trees.get((q["deployment"], v))
        if err is None and tree is None:
            err = "no_model"
        if err:
            resp = {"error": err}
        else:
            k = len(tree["nodes"][0]["class_counts"])
            resp = {"data": {"names": [f"t:{i}" for i in range(k)],
                             "ndarray": [(brute.walk(tree, row) or [None])[0] for row in matrix]},
                    "meta": {"requestPath": {q["deployment"]: f"{q['deployment']}:{v}"}}}
        want[(q["request_id"], json.dumps(resp, sort_keys=True))] += 1
    got = Counter((r["request_id"], json.dumps(json.loads(r["response"]), sort_keys=True))
                  for r in jobs.encode_responses(spark, odd_dir).collect())
    assert got == want


def test_predict_proba_matches_python(spark, odd_dir):
    tree_key = jobs.default_model(spark.read.parquet(odd_dir + "/tree_nodes.parquet"))
    tree = brute.load_trees(odd_dir)[tree_key]
    want = Counter()
    for s in brute.table(odd_dir, "samples"):
        r = brute.walk(tree, [s["x1"], s["x2"]])
        want[(s["sample_id"], norm(r[0]) if r else None, r[1] if r else None, r[2] if r else None)] += 1
    got = Counter((r["sample_id"], norm(r["probability"]), r["prediction_index"], r["prediction_label"])
                  for r in jobs.predict_proba(spark, odd_dir).collect())
    assert got == want


def _training(folder):
    rows = defaultdict(list)
    for s in brute.table(folder, "samples"):
        if s["label"] is None or any(v is None or math.isnan(v) for v in (s["x1"], s["x2"])):
            continue
        rows[s["dataset"]].append((s["x1"], s["x2"], s["label"]))
    return rows


def test_metrics_match_python(spark, odd_dir):
    key = jobs.default_model(spark.read.parquet(odd_dir + "/tree_nodes.parquet"))
    tree = brute.load_trees(odd_dir)[key]
    got = {r["dataset"]: tuple(norm(v) for v in r[1:])
           for r in jobs.classification_metrics(spark, odd_dir).collect()}
    want = {ds: tuple(norm(v) for v in brute.metrics(rows, tree))
            for ds, rows in _training(odd_dir).items()}
    assert got == want


def test_roc_auc_and_confusion_match_python(spark, sf_small):
    key = jobs.default_model(spark.read.parquet(sf_small + "/tree_nodes.parquet"))
    tree = brute.load_trees(sf_small)[key]
    k = len(tree["nodes"][0]["class_counts"])
    want_auc, want_conf = {}, Counter()
    for ds, rows in _training(sf_small).items():
        scored = [(label, brute.walk(tree, [x1, x2])) for x1, x2, label in rows]
        for label, (_, _, pred) in scored:
            want_conf[(ds, label, pred)] += 1
        for ci in range(k):
            lab = tree["labels"].get(ci)
            pos = [p[0][ci] for label, p in scored if label == lab]
            neg = [p[0][ci] for label, p in scored if label != lab]
            want_auc[(ds, ci)] = (lab, len(pos), norm(brute.auc(pos, neg)))
    got_auc = {(r["dataset"], r["class_index"]): (r["class_label"], r["support"], norm(r["auc"]))
               for r in jobs.roc_auc(spark, sf_small).collect()}
    assert got_auc == want_auc
    got_conf = Counter({(r["dataset"], r["label"], r["predicted_label"]): r["n"]
                        for r in jobs.confusion_matrix(spark, sf_small).collect()})
    assert got_conf == want_conf


def test_compare_models_matches_single_tree_metrics(spark, odd_dir):
    nodes = spark.read.parquet(odd_dir + "/tree_nodes.parquet")
    classes = spark.read.parquet(odd_dir + "/tree_classes.parquet")
    rows = scoring.weighted_rows(spark.read.parquet(odd_dir + "/samples.parquet"))
    got = {(r["model_name"], r["version"]): (r["n"], norm(r["accuracy"]), norm(r["log_loss"]))
           for r in scoring.compare_models(rows, nodes, classes).collect()}
    bt = brute.load_trees(odd_dir)
    all_rows = [r for rs in _training(odd_dir).values() for r in rs]
    assert set(got) == set(bt)
    for key in sorted(bt)[:5]:
        n, acc, _, _, _, ll = brute.metrics(all_rows, bt[key])
        assert got[key] == (n, norm(acc), norm(ll))


def test_tree_leaves_match_python(spark, odd_dir):
    trees = brute.load_trees(odd_dir)
    want = Counter()
    for (m, v), t in trees.items():
        for nid, n in t["nodes"].items():
            if n["feature"] is None:
                counts = n["class_counts"]
                best = max(range(len(counts)), key=lambda i: (counts[i], -i))
                want[(m, v, nid, norm([c / n["n_rows"] for c in counts]), t["labels"].get(best))] += 1
    got = Counter((r["model_name"], r["version"], r["node_id"], norm(r["probability"]),
                   r["predicted_label"]) for r in jobs.tree_leaves(spark, odd_dir).collect())
    assert got == want


def test_tree_validate_finds_each_fault(spark):
    # A made-up tree store: m/1 is sound, m/2 has faults, m/3 is registered without nodes.
    nodes = spark.createDataFrame([
        ("m", 1, 0, 0, 0, 1.5, 1, 2, 4, [2, 2]), ("m", 1, 1, 1, None, None, None, None, 2, [2, 0]),
        ("m", 1, 2, 1, None, None, None, None, 2, [0, 2]),
        ("m", 2, 0, 0, 0, 1.5, 1, 9, 4, [2, 2]), ("m", 2, 1, 1, None, None, None, None, 3, [1, 1]),
        ("m", 4, 5, 0, None, None, None, None, 1, [1, 0, 0]),
    ], "model_name string, version int, node_id int, depth int, feature int, threshold double, "
       "left_id int, right_id int, n_rows bigint, class_counts array<bigint>")
    classes = spark.createDataFrame([("m", v, i, 10 + i) for v in (1, 2, 3, 4) for i in range(2)],
                                    "model_name string, version int, class_index int, label int")
    versions = spark.createDataFrame([("m", v, "READY") for v in (1, 2, 3, 4)],
                                     "name string, version int, status string")
    got = {(r["version"], r["node_id"], r["fault"])
           for r in stored_trees.tree_validate(nodes, classes, versions).collect()}
    assert got == {(2, 0, "missing_child"), (2, 1, "count_mismatch"),
                   (3, None, "no_tree"), (4, 0, "no_root"), (4, 5, "class_mismatch")}


def test_request_reports(spark, odd_dir):
    assert_same(jobs.request_dedup(spark, odd_dir), odd_dir, jobs.REQUEST_SUMMARY_SQL)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in
             __import__("tests.oracle", fromlist=["duck"]).duck(odd_dir)
             .execute(jobs.DAILY_REQUESTS_SQL).fetchall()}
    for r in jobs.distinct_requests_approx(spark, odd_dir).collect():
        n, d = exact[(r["deployment"], r["day"])]
        assert r["requests"] == n
        assert abs(r["distinct_ids"] - d) <= max(0.05 * d, 1 if d < 20 else 0)


def test_validation_report_totals(spark, odd_dir):
    rep = jobs.request_validation_report(spark, odd_dir).collect()
    want = Counter()
    rows = Counter()
    for q in brute.table(odd_dir, "requests"):
        m, err = brute.decode(q["payload"])
        want[(q["deployment"], err or "ok")] += 1
        rows[(q["deployment"], err or "ok")] += len(m) if m else 0
    assert {(r["deployment"], r["status"]): (r["requests"], r["matrix_rows"]) for r in rep} == \
        {k: (v, rows[k]) for k, v in want.items()}


def test_request_parts_merge_like_all_at_once(spark, odd_dir, scratch):
    requests = spark.read.parquet(f"{odd_dir}/requests.parquet")
    # Retries of a request are split over both parts; copies of one delivery stay together.
    part_of = F.dense_rank().over(Window.orderBy("ts")) % 2
    for part in range(2):
        (requests.withColumn("part", part_of).where(F.col("part") == part).drop("part")
         .write.parquet(f"{scratch}/{part}/requests.parquet"))
    for part in (1, 0, 1):  # the later part again
        merged = jobs.request_dedup(spark, f"{scratch}/{part}", f"{scratch}/table")
    assert_same(merged, odd_dir, jobs.REQUEST_SUMMARY_SQL)


def test_registered_model_scores_as_its_stored_tree(spark, sf_small):
    columns = ["sample_id", "dataset", "probability", "prediction_index", "prediction_label"]
    scored = jobs.score_registered(spark, sf_small).select(columns)
    direct = jobs.predict_proba(spark, sf_small).select(columns)
    assert scored.count() > 0
    assert scored.exceptAll(direct).count() == direct.exceptAll(scored).count() == 0


def test_batch_responses_equal_encoded_ones(spark, sf_small):
    columns = ["request_id", "ts", "response"]
    stored = jobs.batch_serve_requests(spark, sf_small).select(columns)
    direct = jobs.encode_responses(spark, sf_small).select(columns)
    assert stored.count() > 0
    assert stored.exceptAll(direct).count() == direct.exceptAll(stored).count() == 0


def test_versions_are_ranked_by_accuracy_then_log_loss(spark, sf_small):
    by_name = {}
    for row in jobs.compare_model_versions(spark, sf_small).collect():
        by_name.setdefault(row["model_name"], []).append(row)
    assert by_name
    for rows in by_name.values():
        ranked = sorted((r for r in rows if r["accuracy"] is not None), key=lambda r: r["rank"])
        order = [(-r["accuracy"], r["log_loss"]) for r in ranked]
        assert order == sorted(order)


def test_feature_profile_and_prediction_shares_match_python(spark, odd_dir):
    trees = brute.load_trees(odd_dir)
    latest = brute.latest_versions(odd_dir)
    prof = defaultdict(list)
    preds = Counter()
    for q in brute.table(odd_dir, "requests"):
        matrix, err = brute.decode(q["payload"])
        if err:
            continue
        day = q["ts"].date()
        prof[(q["deployment"], day)].extend(matrix)
        tree = trees.get((q["deployment"], latest.get(q["deployment"])))
        if tree is not None:
            for row in matrix:
                res = brute.walk(tree, row)
                preds[(q["deployment"], day, res[1] if res else None)] += 1
    want = {k: (len(v), norm(sum(r[0] for r in v) / len(v)), min(r[0] for r in v), max(r[0] for r in v),
                norm(sum(r[1] for r in v) / len(v)), min(r[1] for r in v), max(r[1] for r in v))
            for k, v in prof.items()}
    got = {(r["deployment"], r["day"]): (r["rows"], norm(r["mean_x1"]), r["min_x1"], r["max_x1"],
                                         norm(r["mean_x2"]), r["min_x2"], r["max_x2"])
           for r in jobs.request_feature_profile(spark, odd_dir).collect()}
    assert got == want
    totals = Counter()
    for (d, day, _), n in preds.items():
        totals[(d, day)] += n
    want_share = {k: (n, norm(n / totals[k[:2]])) for k, n in preds.items()}
    got_share = {(r["deployment"], r["day"], r["prediction_index"]): (r["rows"], norm(r["share"]))
                 for r in jobs.prediction_distribution_daily(spark, odd_dir).collect()}
    assert got_share == want_share


def test_tree_validate_matches_python(spark, odd_dir):
    trees = brute.load_trees(odd_dir)
    k = Counter()
    for c in {(c["model_name"], c["version"], c["class_index"]) for c in brute.table(odd_dir, "tree_classes")}:
        k[c[:2]] += 1
    want = set()
    ready = {(v["name"], v["version"]) for v in brute.table(odd_dir, "model_versions") if v["status"] == "READY"}
    for key in ready - set(trees):
        want.add((*key, None, "no_tree"))
    for (m, v), t in trees.items():
        nodes = t["nodes"]
        if 0 not in nodes:
            want.add((m, v, 0, "no_root"))
        for nid, n in nodes.items():
            internal = n["feature"] is not None
            kids = [n["left_id"], n["right_id"]]
            if internal and any(c not in nodes for c in kids):
                want.add((m, v, nid, "missing_child"))
            bad = n["n_rows"] != sum(n["class_counts"])
            if internal and all(c in nodes for c in kids if c is not None) and None not in kids:
                a, b = nodes[kids[0]]["class_counts"], nodes[kids[1]]["class_counts"]
                if len(a) == len(b):
                    bad = bad or [x + y for x, y in zip(a, b)] != n["class_counts"]
                else:
                    bad = True
            if bad:
                want.add((m, v, nid, "count_mismatch"))
            if len(n["class_counts"]) != k[(m, v)]:
                want.add((m, v, nid, "class_mismatch"))
    got = {(r["model_name"], r["version"], r["node_id"], r["fault"])
           for r in jobs.tree_validate(spark, odd_dir).collect()}
    assert got == want


def test_many_models_are_served_as_data(spark):
    """2,000 trees of 127 nodes over [0, 64): leaf k of model m counts k + 1 and m + 1 rows."""
    node = spark.range(2_000).select(F.col("id").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(126))).alias("node_id"))
    node = node.withColumn("depth", F.floor(F.log2(F.col("node_id") + 1)).cast("int"))
    place = F.col("node_id") + 1 - F.pow(F.lit(2), F.col("depth"))
    inner = F.col("depth") < 6
    counts = F.array((place + 1).cast("long"), F.col("m") + 1)
    nodes = node.select(
        F.concat(F.lit("m"), "m").alias("model_name"), F.lit(1).alias("version"), "node_id", "depth",
        F.when(inner, 0).alias("feature"), F.when(inner, (2 * place + 1) * 64 / F.pow(F.lit(2), F.col("depth") + 1)).alias("threshold"),
        F.when(inner, 2 * F.col("node_id") + 1).alias("left_id"), F.when(inner, 2 * F.col("node_id") + 2).alias("right_id"),
        (counts[0] + counts[1]).alias("n_rows"), counts.alias("class_counts"))
    classes = spark.createDataFrame([], "model_name string, version int, class_index int, label int")
    versions = nodes.select(F.col("model_name").alias("name"), "version", F.lit("r").alias("run_id"), F.lit("s").alias("source")).distinct()
    served = serving.resolve_served_models(versions, nodes, classes)
    requests = spark.range(4_000).select(
        F.col("id").alias("request_id"), F.current_timestamp().alias("ts"), F.concat(F.lit("m"), F.col("id") % 2_000).alias("deployment"),
        F.concat(F.lit('{"data":{"ndarray":[['), F.col("id") % 64 + 0.5, F.lit(",0]]}}")).alias("payload"))
    scored = serving.score_requests(requests, served)
    assert len(scored._jdf.queryExecution().analyzed().toString()) < 100_000
    rows = serving.scored_rows(scored).collect()
    assert len(rows) == 4_000
    for r in rows:
        k, m = r["request_id"] % 64, r["request_id"] % 2_000
        assert r["error"] is None and norm(r["probability"][0]) == norm((k + 1) / (k + m + 2))


def test_leaves_that_name_children_miss_none(spark):
    nodes = spark.createDataFrame([("m", 1, 0, 0, None, None, 7, 8, 2, [2])], "model_name string, version int, node_id int, depth int, feature int, "
                                  "threshold double, left_id int, right_id int, n_rows bigint, class_counts array<bigint>")
    classes = spark.createDataFrame([("m", 1, 0, 5)], "model_name string, version int, class_index int, label int")
    versions = spark.createDataFrame([("m", 1, "READY")], "name string, version int, status string")
    assert stored_trees.tree_validate(nodes, classes, versions).count() == 0


def test_request_batches_add_up_and_may_overlap(spark, sf_small, scratch):
    requests = spark.read.parquet(sf_small + "/requests.parquet")
    for name, part in (("first", "request_id % 2 = 0"), ("second", "request_id % 3 = 0 or request_id % 2 = 1")):
        requests.where(part).write.parquet(f"{scratch}/{name}/requests.parquet")
    for name in ("first", "second", "second"):
        merged = jobs.request_dedup(spark, f"{scratch}/{name}", scratch + "/stored")
    assert sorted(map(str, merged.collect())) == sorted(map(str, jobs.request_dedup(spark, sf_small).collect()))
