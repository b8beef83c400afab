"""Outages of deployments against a plain walk through the requests."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from runway.operators import serving
from runway.operators.outages import outages
from runway.sources.tables import read_table
from runway.streaming import requests as streams
from tests import brute


def _plain_outages(rows):
    """From (deployment, ts, request_id, error) rows."""
    found = []
    for deployment, own in groupby(sorted(rows, key=lambda r: r[:3]), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[3] is not None)]
        for run, after in zip(runs, [*runs[1:], None]):
            if run[0][3] is not None:
                found.append((deployment, run[0][1], run[0][2], run[-1][1], len(run), run[0][3], after and after[0][1]))
    return found


def _collected(df):
    return sorted(map(tuple, df.select("deployment", F.unix_micros("first_ts"), "first_request_id", F.unix_micros("last_ts"),
                                       "requests", "first_error", F.unix_micros("recovered_ts")).collect()))


def _micros(ts):
    return (ts - dt.datetime(1970, 1, 1, tzinfo=ts.tzinfo)) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_outages_survive_a_restart(spark, data_root, scratch, size):
    folder = f"{data_root}/{size}"
    latest, trees = brute.latest_versions(folder), brute.load_trees(folder)
    rows = []
    for r in brute.table(folder, "requests"):
        error = brute.decode(r["payload"])[1]
        known = (r["deployment"], latest.get(r["deployment"])) in trees
        rows.append((r["deployment"], _micros(r["ts"]), r["request_id"], error or (None if known else "no_model")))
    requests = read_table(spark, folder, "requests")
    served = serving.resolve_served_models(*(read_table(spark, folder, t) for t in ("model_versions", "tree_nodes", "tree_classes")))
    for part in (0, 1):  # the second query goes on from the first one's checkpoint, with rows between those seen
        requests.where(F.abs(F.hash("request_id")) % 2 == part).write.mode("append").parquet(f"{scratch}/in")
        streams.log_outcomes(streams.request_stream(spark, f"{scratch}/in"), served, f"{scratch}/out", f"{scratch}/ckpt",
                             available_now=True).awaitTermination()
    want = _plain_outages(rows)
    assert want and _collected(streams.read_outages(spark, f"{scratch}/out")) == sorted(want, key=lambda r: r[:3])


def test_outages_across_hours(spark):
    # Made-up outcomes at minutes of a day: runs over several hours, hours without requests, runs within an hour.
    for failing in ([5, 50, 70, 130, 400], [0, 10, 30, 50, 59], [61, 62, 64], list(range(0, 500, 10)), []):
        minutes = sorted({*failing, 20, 40, 63, 200, 410} if len(failing) < 10 else failing)
        rows = [("a", m * 60_000_000, m, "malformed" if m in failing else None) for m in minutes]
        df = spark.createDataFrame(rows, "deployment string, us bigint, request_id bigint, error string")
        assert _collected(outages(df.withColumn("ts", F.timestamp_micros("us")))) == _plain_outages(rows)
