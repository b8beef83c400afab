"""Enrichment joins and audits against reference SQL, plus the join rules on hand-made rows."""

from __future__ import annotations

import pytest

from runway.operators import connections
from runway.operators.joins import bounded_rows
from runway.plans import enrichment as jobs
from tests.oracle import assert_same

CASES = [
    ("star_enrich", jobs.ENRICHED_FLIGHTS_SQL),
    ("broadcast_lookup", jobs.FLIGHTS_WITH_AIRLINE_SQL),
    ("role_playing_join", jobs.FLIGHTS_WITH_AIRPORTS_SQL),
    ("prefix_columns", jobs.PREFIXED_AIRPORTS_SQL),
    ("flights_dedup", jobs.DISTINCT_FLIGHTS_SQL),
    ("enrich_match_audit", jobs.ROLE_MATCH_AUDIT_SQL),
    ("dimension_key_audit", jobs.DIMENSION_KEY_PROBLEMS_SQL),
    ("delay_causes", jobs.DELAY_CAUSES_SQL),
    ("airport_daily_delays", jobs.AIRPORT_DAILY_DELAYS_SQL),
]


def test_missed_connections_match_sql(spark, sf_small, sf_mid, odd_dir):
    for folder in (sf_small, sf_mid, odd_dir):
        assert_same(jobs.missed_connections(spark, folder), folder, jobs.MISSED_CONNECTIONS_SQL)


def test_connections_over_midnight_and_at_their_limits(spark):
    # Made-up flights: one arrival at 00:10 on 1 March, and onward flights 29, 30, 240 and 241 minutes later.
    day = (2024, 2, 29)
    rows = [(*day, "QA", "AAA", "HUB", 2300, 10, 0, 0), (*day, "QA", "AAA", "HUB", 2300, 10, 0, 0),
            (2024, 3, 1, "QA", "HUB", "BBB", 39, 200, 0, 0), (2024, 3, 1, "QA", "HUB", "BBB", 40, 200, 0, 0),
            (2024, 3, 1, "QA", "HUB", "BBB", 410, 600, None, None), (2024, 3, 1, "QA", "HUB", "BBB", 411, 600, 0, 0),
            (2024, 3, 1, "QA", "HUB", "AAA", 100, 200, 0, 0), (2024, 3, 1, "QB", "HUB", "BBB", 100, 200, 0, 0),
            (2024, 2, 30, "QA", "HUB", "CCC", 100, 200, 0, 0)]
    flights = spark.createDataFrame(rows, "year int, month int, day int, airline string, origin_airport string, "
                                          "destination_airport string, scheduled_departure int, scheduled_arrival int, "
                                          "departure_delay int, arrival_delay int")
    assert [tuple(r) for r in connections.missed_connections(flights).collect()] == [("QA", "HUB", 2, 1, 0.5)]


def test_connections_count_copies_once_and_read_flights_once(spark):
    # Made-up flights: arrivals that are copies, or differ only in their number or in which of two columns is NULL.
    inbound, onward = ("QA", "AAA", "HUB", 800, 900, 0, 0), ("QA", "HUB", "BBB", 1000, 1100, 0, 0)
    rows = [(2024, 3, 1, *inbound, *last) for last in ((1, 5), (1, 5), (2, 5), (None, 5), (5, None), (5, None), (None, None))]
    rows += [(2024, 3, 1, *onward, 7, None)] * 2 + [(2024, 3, 1, None, *onward[1:], 7, None)]
    rows += [(2024, 3, 1, "QA", "HUB", "CCC", 1000, None, None, 0, 7, None)]
    flights = spark.createDataFrame(rows, "year int, month int, day int, airline string, origin_airport string, "
                                          "destination_airport string, scheduled_departure int, scheduled_arrival int, "
                                          "departure_delay int, arrival_delay int, flight_number int, taxi_out int")
    found = connections.missed_connections(flights)
    assert [tuple(r) for r in found.collect()] == [("QA", "HUB", 10, 5, 0.5)]
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_route_delay_summary_matches_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same(jobs.route_delay_summary(spark, folder), folder, jobs.ROUTE_DELAYS_SQL)


@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_sql(spark, sf_small, odd_dir, name, sql):
    for folder in (sf_small, odd_dir):
        assert_same(getattr(jobs, name)(spark, folder), folder, sql)


def test_preview_is_first_five_in_full_order(spark, odd_dir):
    assert_same(jobs.flights_preview(spark, odd_dir, show_schema=False), odd_dir,
                jobs.FLIGHTS_PREVIEW_SQL)


def test_quarantine_matches_sql(spark, odd_dir, scratch):
    out = jobs.flights_quarantine(spark, odd_dir, scratch + "/q")
    assert_same(out, odd_dir, jobs.QUARANTINE_SQL)


def test_star_enrich_plan_has_no_shuffle(spark, sf_small):
    plan = jobs.star_enrich(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def _fixture(spark):
    # Hand-made flights covering each join rule.
    flights = spark.createDataFrame([
        (1, 1, "QA", "AAA", "BBB"), (2, 15, "QB", "BBB", "AAA"), (3, 30, "QA", "AAA", "AAA"),
        (4, 31, "ZZ", "AAA", "BBB"), (5, 2, "QA", "10001", "BBB"), (6, 3, "QA", "AAA", None),
        (7, None, "QB", "AAA", "BBB"), (8, 4, "qa", "AAA", "BBB"), (9, 5, "QA", "DUP", "DUP"),
    ], "id int, day int, airline string, origin_airport string, destination_airport string")
    airlines = spark.createDataFrame([("QA", "Alpha"), ("QB", "Beta")], "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame([("AAA", "A"), ("BBB", "B"), ("DUP", "D1"), ("DUP", "D2")],
                                     "IATA_CODE string, AIRPORT string")
    return flights, airlines, airports


def test_size_check_counts_rows_and_bytes(spark):
    rows = spark.createDataFrame([("a" * 50, ["b"], 1), (None, None, 2)], "`odd.name` string, tags array<string>, n int")
    assert bounded_rows(rows, 2, 100)
    assert not bounded_rows(rows, 1, 100)
    assert not bounded_rows(rows, 2, 49)
    assert bounded_rows(rows.where("n > 2"), 0, 0)
