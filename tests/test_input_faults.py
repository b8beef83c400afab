"""Inputs that are legal but unusual: quoting, trailing text, infinities, repeated keys, empty results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from runway.functions.payloads import with_parsed_payload
from runway.operators import reports, scoring, tree
from runway.plans import enrichment


def test_text_after_the_payload_is_malformed(spark):
    good = '{"data":{"ndarray":[[1,2]]}}'
    rows = [(good,), (good + " trailing junk",), (good + "," + good,), ("",), (None,), (" " + good + "\n",)]
    out = with_parsed_payload(spark.createDataFrame(rows, "payload string"), "payload").select("payload", "parsed.error").collect()
    assert [r.error for r in out] == [None, "malformed", "malformed", "malformed", "malformed", None]


def test_trees_fit_on_infinite_and_continuous_values(spark):
    rows = [("d", float("inf") if i % 4 == 0 else -float("inf") if i % 4 == 1 else i / 7, (i * 37 % 101) / 3, int(i % 4 == 0)) for i in range(200)]
    data = spark.createDataFrame(rows, "dataset string, x1 double, x2 double, label int")
    nodes, _ = tree.fit_trees(data)
    root = nodes.where("node_id = 0").first()
    assert root.n_rows == 200 and not root.is_leaf
    assert nodes.where(F.col("threshold") == float("inf")).count() == 0
    nodes, _ = tree.fit_trees(data, max_bins=16)
    assert nodes.where("node_id = 0").first().n_rows == 200


def test_delay_reports_count_each_flight_once(spark):
    flights = spark.createDataFrame(
        [("B1", "ORD", "JFK", 2025, 1, 2, 20, 30, 10, 5, 15, 0, 0)] * 3,
        "airline string, origin_airport string, destination_airport string, year int, month int, day int, departure_delay int, "
        "arrival_delay int, airline_delay int, weather_delay int, late_aircraft_delay int, cancelled int, diverted int")
    airlines = spark.createDataFrame([("B1", "Blue"), ("B1", "Blue Air")], "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([("ORD", "Chicago", "IL"), ("ORD", "Chicago", "XX")], "IATA_CODE string, CITY string, STATE string")
    assert [r.flights for r in reports.route_delay_summary(flights, airlines, airports).collect()] == [3]
    assert [(r.delayed_flights, r.airline_delay) for r in reports.delay_causes(flights).collect()] == [(3, 30)]
    assert [(r.departures, r.delayed, r.state) for r in reports.airport_daily_delays(flights, airports).collect()] == [(3, 3, "IL")]


def test_metrics_never_shuffle_features(spark, sf_small):
    from runway.plans import serving
    plan = serving.classification_metrics(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and ("x1" in line or "x2" in line)]


def test_quarantine_of_no_flights(spark, sf_small, scratch):
    for name in ("flights", "airlines", "airports"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        (rows.where(F.lit(False)) if name == "flights" else rows).write.parquet(f"{scratch}/{name}.parquet")
    assert enrichment.flights_quarantine(spark, scratch).count() == 0
    assert enrichment.enrich_replace_days(spark, scratch).count() == 0
