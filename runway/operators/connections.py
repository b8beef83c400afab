"""Connections between flights of one airline, and how many of them delays and cancellations broke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

DAY = 24 * 60


def _minute(hhmm: str) -> Column:
    """Minutes after midnight of a time written as hhmm."""
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def timed_flights(flights: DataFrame) -> DataFrame:
    """Each flight once, with its planned departure and arrival in minutes since 1970.

    Flights without both airports, or without a date that exists, are left out. An arrival
    planned for an earlier time of day than the departure is on the next day.

    Rows equal in every column are one flight. To compare them, only the columns returned here are
    shuffled, with a 64-bit hash of the whole row that stands for the others. As hashing skips NULLs,
    the hash also covers which columns are NULL. Two flights would be mistaken for copies only if they
    agreed in airline, airports, times and delays and also in the hash.
    """
    zero = F.lit(0)
    midnight = F.unix_date(F.try_make_timestamp(F.col("year"), F.col("month"), F.col("day"), zero, zero, zero).cast("date")) * DAY
    overnight = F.when(F.col("scheduled_arrival") < F.col("scheduled_departure"), DAY).otherwise(0)
    complete = flights.where(F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull())
    row = [flights[c] for c in flights.columns]
    return (complete
            .select("airline", "origin_airport", "destination_airport", "departure_delay", "arrival_delay",
                    (midnight + _minute("scheduled_departure")).alias("departs"),
                    (midnight + _minute("scheduled_arrival") + overnight).alias("arrives"),
                    F.xxhash64(*row, *[c.isNull() for c in row]).alias("row_hash"))
            .where("departs is not null").distinct().drop("row_hash"))


def airport_calls(timed: DataFrame) -> DataFrame:
    """Two rows per flight: its departure from one airport and its arrival at the other (``far`` is the other end)."""
    return timed.select("airline", F.stack(
        F.lit(2),
        F.lit(True), F.col("origin_airport"), F.col("destination_airport"), F.col("departs"), F.col("departure_delay"),
        F.lit(False), F.col("destination_airport"), F.col("origin_airport"), F.col("arrives"), F.col("arrival_delay"),
    ).alias("leaves", "airport", "far", "minute", "delay"))


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 240) -> DataFrame:
    """Per airline and connecting airport: planned connections, those missed, and their share.

    A connection is an onward flight planned ``shortest`` to ``longest`` minutes after an arrival that
    doesn't lead back. It is missed when either flight reports no delay (cancelled, diverted) or fewer
    than ``shortest`` minutes remained.

    Flights meet by airport and span of time, so a flight is compared with those of a few hours only
    and a hub is spread over as many keys as it has such spans.

    Both sides of the join are picked from the same rows, which Spark therefore reads and shuffles once.
    """
    calls = airport_calls(timed_flights(flights))
    span = longest - shortest + 1
    place = lambda minute: F.floor(minute / span)
    onward = calls.where("leaves").select("airline", "airport", F.col("far").alias("to"), F.col("minute").alias("departs"),
                                          F.col("delay").alias("departure_delay"), place(F.col("minute")).alias("span"))
    first, last = F.col("arrives") + shortest, F.col("arrives") + longest
    inbound = (calls.where("not leaves")
               .select("airline", "airport", F.col("far").alias("from"), F.col("minute").alias("arrives"), F.col("delay").alias("arrival_delay"))
               .withColumn("span", F.explode(F.sequence(place(first), place(last)))))
    pairs = (inbound.join(onward, ["airline", "airport", "span"])
             .where(F.col("departs").between(first, last) & (F.col("to") != F.col("from"))))
    left = F.col("departs") + F.col("departure_delay") - F.col("arrives") - F.col("arrival_delay")
    totals = pairs.groupBy("airline", "airport").agg(
        F.count(F.lit(1)).alias("connections"), F.count_if(F.coalesce(left < shortest, F.lit(True))).alias("missed"))
    return totals.withColumn("missed_share", F.col("missed") / F.col("connections"))
