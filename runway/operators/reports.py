"""Delay reports over flights.

Each counts every flight once: flights are aggregated first (with map-side partial
aggregation, so a hub airport or a large carrier is reduced inside each task), and names
are then attached from one row per dimension key. Codes without a dimension row stay, with
null names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from runway.operators.joins import sized_broadcast


def _named(totals: DataFrame, code: str, dimension: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add columns ``names`` (new name: dimension column) of the first dimension row of each code."""
    first = dimension.groupBy(F.col("IATA_CODE").alias("_code")).agg(
        F.min(F.struct(*names.values())).alias("_first"))
    joined = totals.join(sized_broadcast(first), F.col(code) == F.col("_code"), "left")
    return joined.withColumns({new: F.col(f"_first.{old}") for new, old in names.items()}).drop("_code", "_first")


def route_delay_summary(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Per carrier, origin, destination and month: flights, cancellations, diversions,
    mean departure and arrival delay (of flights that report one) and the share of
    arrivals 15 minutes late or more, with the carrier name and both cities."""
    late = F.when(F.col("arrival_delay").isNotNull(), (F.col("arrival_delay") >= 15).cast("int"))
    measures = ["flights", "cancelled", "diverted", "mean_departure_delay", "mean_arrival_delay", "late_arrival_share"]
    totals = flights.groupBy("airline", "origin_airport", "destination_airport", "year", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").cast("bigint").alias("cancelled"),
        F.sum("diverted").cast("bigint").alias("diverted"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.avg("arrival_delay").alias("mean_arrival_delay"),
        F.avg(late).alias("late_arrival_share"))
    totals = _named(totals, "airline", airlines, {"airline_name": "AIRLINE"})
    totals = _named(totals, "origin_airport", airports, {"origin_city": "CITY", "_state": "STATE"}).drop("_state")
    totals = _named(totals, "destination_airport", airports, {"destination_city": "CITY", "_state": "STATE"}).drop("_state")
    return totals.select("airline", "airline_name", "origin_airport", "origin_city", "destination_airport",
                         "destination_city", "year", "month", *measures)


def delay_causes(flights: DataFrame) -> DataFrame:
    """Per carrier and month: delayed arrivals (15 minutes or more) and the minutes and
    shares of delay attributed to the airline, the weather and late aircraft."""
    delayed = flights.where(F.col("arrival_delay") >= 15)
    parts = ("airline_delay", "weather_delay", "late_aircraft_delay")
    agg = delayed.groupBy("airline", "year", "month").agg(
        F.count(F.lit(1)).alias("delayed_flights"),
        *[F.coalesce(F.sum(p), F.lit(0)).cast("bigint").alias(p) for p in parts])
    total = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    return agg.select("airline", "year", "month", "delayed_flights", *parts,
                      *[F.when(total > 0, F.col(p) / total).alias(p.replace("_delay", "_share"))
                        for p in parts])


def airport_daily_delays(flights: DataFrame, airports: DataFrame, threshold: int = 15) -> DataFrame:
    """Per origin airport (with its city and state) and day: departures flown, those
    delayed by ``threshold`` minutes or more, and their share. Rows without a day or
    a departure delay (cancelled flights) are left out."""
    flown = flights.where(F.col("day").isNotNull() & F.col("departure_delay").isNotNull())
    totals = flown.groupBy("origin_airport", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(F.when(F.col("departure_delay") >= threshold, F.lit(1))).alias("delayed"))
    return _named(totals, "origin_airport", airports, {"city": "CITY", "state": "STATE"}).select(
        "origin_airport", "city", "state", "year", "month", "day", "departures", "delayed",
        (F.col("delayed") / F.col("departures")).alias("delayed_share"))
