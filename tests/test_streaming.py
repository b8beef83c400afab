"""Streaming request jobs: stream output equals batch output, also across a restart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import Window, functions as F

from runway.operators import serving
from runway.streaming import requests as streams
from tests.oracle import duck, norm


def _served(spark, folder):
    return serving.resolve_served_models(
        spark.read.parquet(folder + "/model_versions.parquet"),
        spark.read.parquet(folder + "/tree_nodes.parquet"),
        spark.read.parquet(folder + "/tree_classes.parquet"))


def _write_slices(spark, folder, target, slices, which):
    """Write the requests table to ``target`` as numbered slices in arrival (ts) order."""
    rows = spark.read.parquet(folder + "/requests.parquet")
    n = rows.count()
    ordered = rows.withColumn("_s", F.ntile(slices).over(Window.orderBy("ts")) - 1)
    for s in which:
        (ordered.where(F.col("_s") == s).drop("_s").coalesce(1)
         .write.mode("append").parquet(target))
    return n


def _key(r):
    return (r["request_id"], r["row_index"], norm(r["probability"]), r["prediction_index"],
            r["error"], r["version"])


def test_stream_score_equals_batch_across_restart(spark, sf_small, scratch):
    served = _served(spark, sf_small)
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    _write_slices(spark, sf_small, source, 4, [0, 1])
    streams.stream_score(streams.request_stream(spark, source, max_files_per_trigger=1), served,
                         sink, ckpt, available_now=True).awaitTermination()
    first = spark.read.parquet(sink).count()
    _write_slices(spark, sf_small, source, 4, [2, 3])
    streams.stream_score(streams.request_stream(spark, source, max_files_per_trigger=1), served,
                         sink, ckpt, available_now=True).awaitTermination()
    got = Counter(_key(r) for r in spark.read.parquet(sink).collect())
    batch = serving.scored_rows(serving.score_requests(
        spark.read.parquet(sf_small + "/requests.parquet"), served))
    want = Counter(_key(r) for r in batch.collect())
    assert 0 < first < sum(want.values())
    assert got == want


def test_delays_cover_every_scored_row_across_a_restart(spark, sf_small, scratch):
    served = _served(spark, sf_small)
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    for part in ([0, 1], [2], []):
        _write_slices(spark, sf_small, source, 3, part)
        streams.timed_score(streams.request_stream(spark, source, max_files_per_trigger=1), served, sink, ckpt, available_now=True).awaitTermination()
    delays = {r.batch_id: r for r in streams.read_score_delays(spark, sink).collect()}
    scores = spark.read.parquet(sink + "/scores")
    want = {r.batch_id: r for r in scores.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.count("error").alias("errors"), F.max("ts").alias("last")).collect()}
    assert len(want) == 3 and {b: (r.rows, r.errors) for b, r in delays.items()} == {b: (r.rows, r.errors) for b, r in want.items()}
    assert scores.drop("batch_id").count() == serving.scored_rows(serving.score_requests(spark.read.parquet(sf_small + "/requests.parquet"), served)).count()
    for b, r in delays.items():
        assert r.least_delay == pytest.approx((r.stored_at - want[b]["last"]).total_seconds(), abs=1e-3)
        assert r.least_delay <= r.median_delay <= r.greatest_delay


def test_payload_log_has_request_and_response_once(spark, sf_small, scratch):
    served = _served(spark, sf_small)
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "log", "ckpt"))
    n = _write_slices(spark, sf_small, source, 3, [0, 1, 2])
    for _ in range(2):  # the second run finds nothing new and must add nothing
        streams.payload_log(streams.request_stream(spark, source, max_files_per_trigger=1), served,
                            sink, ckpt, available_now=True).awaitTermination()
    log = streams.read_payload_log(spark, sink)
    assert log.count() == 2 * n
    requests = Counter((r["request_id"], r["payload"]) for r in
                       spark.read.parquet(sf_small + "/requests.parquet").collect())
    assert Counter((r["request_id"], r["payload"]) for r in
                   log.where("direction = 'request'").collect()) == requests
    responses = Counter((r["request_id"], r["response"]) for r in serving.encode_responses(
        serving.score_requests(spark.read.parquet(sf_small + "/requests.parquet"), served)).collect())
    assert Counter((r["request_id"], r["payload"]) for r in
                   log.where("direction = 'response'").collect()) == responses


def test_rate_windows_count_every_row(spark, sf_small, scratch):
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "rates", "ckpt"))
    _write_slices(spark, sf_small, source, 4, [0, 1, 2, 3])
    streams.request_rate_windows(streams.request_stream(spark, source, max_files_per_trigger=1),
                                 sink, ckpt, available_now=True).awaitTermination()
    got = Counter({(r["deployment"], norm(r["window_start"])): r["requests"]
                   for r in streams.read_rate_windows(spark, sink).collect()})
    want = Counter({(d, norm(w)): n for d, w, n in duck(sf_small).execute(
        "SELECT deployment, date_trunc('minute', ts AT TIME ZONE 'UTC'), count(*) FROM requests "
        "GROUP BY ALL").fetchall()})
    assert got == want


def test_rate_windows_keep_rows_up_to_six_hours_late(spark, scratch):
    # Made-up arrivals: a row 5 hours behind the newest still counts; 30 hours does not.
    source, sink, ckpt = (os.path.join(scratch, p) for p in ("in", "rates", "ckpt"))
    schema = streams.REQUEST_SCHEMA
    batches = [
        [(1, "2025-03-01 10:00:10", "d", None)],
        [(2, "2025-03-01 20:00:00", "d", None)],
        [(3, "2025-03-01 15:00:30", "d", None), (4, "2025-02-28 14:00:00", "d", None)],
        [(5, "2025-03-01 10:00:40", "d", None)],
    ]
    for rows in batches:
        (spark.createDataFrame(rows, "request_id long, ts string, deployment string, payload string")
         .withColumn("ts", F.to_timestamp("ts")).select(*[c.split()[0] for c in schema.split(", ")])
         .coalesce(1).write.mode("append").parquet(source))
    streams.request_rate_windows(streams.request_stream(spark, source, max_files_per_trigger=1),
                                 sink, ckpt, available_now=True).awaitTermination()
    got = {str(r["window_start"]): r["requests"] for r in streams.read_rate_windows(spark, sink).collect()}
    assert got["2025-03-01 15:00:00"] == 1
    assert got["2025-03-01 20:00:00"] == 1
    assert "2025-02-28 14:00:00" not in got
