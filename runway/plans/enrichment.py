"""Enrichment jobs over a folder of tables (flights, airlines, airports).

Each job is a function of ``(spark, tables_dir)`` that returns a DataFrame. The SQL
constants state, in plain SQL over the same tables, what a job returns; tests compare
the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runway.operators import audit, connections, enrich, reports
from runway.sources import parquet
from runway.sources.tables import read_table
from runway.session import new_work_dir

AIRPORT_COLUMNS = ("IATA_CODE", "AIRPORT", "CITY", "STATE", "COUNTRY", "LATITUDE", "LONGITUDE")


def _airport_cols(alias: str, prefix: str) -> str:
    return ", ".join(f"{alias}.{c} AS {prefix}{c}" for c in AIRPORT_COLUMNS)


ENRICHED_FLIGHTS_SQL = f"""
SELECT f.*, a.IATA_CODE AS AL_IATA_CODE, a.AIRLINE AS AL_AIRLINE,
       {_airport_cols('o', 'ORIG_')}, {_airport_cols('d', 'DEST_')}
FROM flights f
JOIN airlines a ON f.airline = a.IATA_CODE
JOIN airports o ON f.origin_airport = o.IATA_CODE
JOIN airports d ON f.destination_airport = d.IATA_CODE
"""

FLIGHTS_WITH_AIRLINE_SQL = """
SELECT f.*, a.IATA_CODE AS AL_IATA_CODE, a.AIRLINE AS AL_AIRLINE
FROM flights f JOIN airlines a ON f.airline = a.IATA_CODE
"""

FLIGHTS_WITH_AIRPORTS_SQL = f"""
SELECT f.*, {_airport_cols('o', 'ORIG_')}, {_airport_cols('d', 'DEST_')}
FROM flights f
JOIN airports o ON f.origin_airport = o.IATA_CODE
JOIN airports d ON f.destination_airport = d.IATA_CODE
"""

PREFIXED_AIRPORTS_SQL = f"SELECT {_airport_cols('a', 'ORIG_')} FROM airports a"

FLIGHTS_PREVIEW_SQL = """
SELECT * FROM flights ORDER BY ALL ASC NULLS FIRST LIMIT 5
"""

DISTINCT_FLIGHTS_SQL = """
SELECT *, count(*) AS copies FROM flights GROUP BY ALL
"""

CACHED_REUSE_SQL = f"""
SELECT count(*) AS rows_written, count(*) AS rows_counted FROM ({ENRICHED_FLIGHTS_SQL})
"""

ENRICHED_DAYS_SQL = f"""
SELECT * FROM ({ENRICHED_FLIGHTS_SQL}) WHERE day BETWEEN 1 AND 31
"""

ROLE_MATCH_AUDIT_SQL = """
WITH keys AS (
  SELECT 'airline' AS role, airline AS key, 'airline' AS dim FROM flights
  UNION ALL SELECT 'origin', origin_airport, 'airport' FROM flights
  UNION ALL SELECT 'destination', destination_airport, 'airport' FROM flights),
dims AS (
  SELECT DISTINCT 'airline' AS dim, IATA_CODE AS k FROM airlines WHERE IATA_CODE IS NOT NULL
  UNION SELECT DISTINCT 'airport', IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL),
norms AS (
  SELECT DISTINCT 'airline' AS dim, upper(regexp_replace(IATA_CODE, '^\\s+|\\s+$', '', 'g')) AS nk
  FROM airlines WHERE IATA_CODE IS NOT NULL
  UNION SELECT DISTINCT 'airport', upper(regexp_replace(IATA_CODE, '^\\s+|\\s+$', '', 'g'))
  FROM airports WHERE IATA_CODE IS NOT NULL),
flagged AS (
  SELECT k.role, k.key,
         k.key IS NOT NULL AND EXISTS (SELECT 1 FROM dims d WHERE d.dim = k.dim AND d.k = k.key) AS m,
         EXISTS (SELECT 1 FROM norms n WHERE n.dim = k.dim
                 AND n.nk = upper(regexp_replace(k.key, '^\\s+|\\s+$', '', 'g'))) AS fix
  FROM keys k)
SELECT role, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_key,
       count(*) FILTER (WHERE m)::BIGINT AS matched,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT m)::BIGINT AS unmatched,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT m AND fix)::BIGINT AS fixable,
       count(DISTINCT key) FILTER (WHERE key IS NOT NULL AND NOT m)::BIGINT AS distinct_unmatched
FROM flagged GROUP BY role
"""

DIMENSION_KEY_PROBLEMS_SQL = """
WITH keys AS (
  SELECT 'airlines' AS dimension, IATA_CODE AS key FROM airlines
  UNION ALL SELECT 'airports', IATA_CODE FROM airports),
counted AS (
  SELECT dimension, key, count(*) AS occurrences,
         upper(regexp_replace(key, '^\\s+|\\s+$', '', 'g')) AS normal_key
  FROM keys GROUP BY dimension, key),
withn AS (
  SELECT *, CASE WHEN key IS NOT NULL THEN count(key) OVER (PARTITION BY dimension, normal_key) END AS kn
  FROM counted)
SELECT dimension, key, occurrences::BIGINT AS occurrences, normal_key,
       CASE WHEN key IS NULL THEN 'null' WHEN occurrences > 1 THEN 'repeated'
            WHEN key <> normal_key THEN 'not_normal' WHEN kn > 1 THEN 'collides' END AS problem
FROM withn
WHERE key IS NULL OR occurrences > 1 OR key <> normal_key OR kn > 1
"""

QUARANTINE_SQL = """
SELECT f.* EXCLUDE (reason),
  CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason
FROM (
  SELECT f.*, CASE
    WHEN airline IS NULL OR origin_airport IS NULL OR destination_airport IS NULL THEN 'null_key'
    WHEN day IS NULL OR day < 1 OR day > 31 THEN 'bad_day'
    WHEN NOT EXISTS (SELECT 1 FROM airlines a WHERE a.IATA_CODE = f.airline) THEN 'unknown_airline'
    WHEN NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.origin_airport)
      OR NOT EXISTS (SELECT 1 FROM airports a WHERE a.IATA_CODE = f.destination_airport)
      THEN 'unknown_airport'
    WHEN origin_airport = destination_airport THEN 'same_airport'
  END AS reason
  FROM flights f) f
"""


_ONE_AIRPORT = """SELECT DISTINCT ON (IATA_CODE) IATA_CODE, CITY, STATE FROM airports
    ORDER BY IATA_CODE, CITY NULLS FIRST, STATE NULLS FIRST"""

ROUTE_DELAYS_SQL = f"""
SELECT f.airline, a.AIRLINE AS airline_name, origin_airport, o.CITY AS origin_city,
       destination_airport, d.CITY AS destination_city, year, month, flights, cancelled, diverted,
       mean_departure_delay, mean_arrival_delay, late_arrival_share
FROM (SELECT airline, origin_airport, destination_airport, year, month, count(*)::BIGINT AS flights,
             sum(cancelled)::BIGINT AS cancelled, sum(diverted)::BIGINT AS diverted,
             avg(departure_delay) AS mean_departure_delay, avg(arrival_delay) AS mean_arrival_delay,
             avg(CASE WHEN arrival_delay IS NOT NULL THEN (arrival_delay >= 15)::INT END) AS late_arrival_share
      FROM flights GROUP BY ALL) f
LEFT JOIN (SELECT IATA_CODE, min(AIRLINE) AS AIRLINE FROM airlines GROUP BY 1) a ON a.IATA_CODE = f.airline
LEFT JOIN ({_ONE_AIRPORT}) o ON o.IATA_CODE = origin_airport
LEFT JOIN ({_ONE_AIRPORT}) d ON d.IATA_CODE = destination_airport
"""

DELAY_CAUSES_SQL = """
SELECT * EXCLUDE (t), CASE WHEN t > 0 THEN airline_delay / t END AS airline_share,
       CASE WHEN t > 0 THEN weather_delay / t END AS weather_share,
       CASE WHEN t > 0 THEN late_aircraft_delay / t END AS late_aircraft_share
FROM (SELECT airline, year, month, count(*)::BIGINT AS delayed_flights,
             coalesce(sum(airline_delay), 0)::BIGINT AS airline_delay,
             coalesce(sum(weather_delay), 0)::BIGINT AS weather_delay,
             coalesce(sum(late_aircraft_delay), 0)::BIGINT AS late_aircraft_delay,
             coalesce(sum(airline_delay), 0) + coalesce(sum(weather_delay), 0) + coalesce(sum(late_aircraft_delay), 0) AS t
      FROM flights WHERE arrival_delay >= 15 GROUP BY airline, year, month)
"""

AIRPORT_DAILY_DELAYS_SQL = f"""
SELECT origin_airport, CITY AS city, STATE AS state, year, month, day, departures, delayed,
       delayed / departures AS delayed_share
FROM (SELECT origin_airport, year, month, day, count(*)::BIGINT AS departures,
             count(*) FILTER (WHERE departure_delay >= 15)::BIGINT AS delayed
      FROM flights WHERE day IS NOT NULL AND departure_delay IS NOT NULL GROUP BY ALL)
LEFT JOIN ({_ONE_AIRPORT}) ON IATA_CODE = origin_airport
"""


MISSED_CONNECTIONS_SQL = """
WITH timed AS (
    SELECT *, (try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) - DATE '1970-01-01') * 1440 AS midnight,
           scheduled_departure // 100 * 60 + scheduled_departure % 100 AS leaves,
           scheduled_arrival // 100 * 60 + scheduled_arrival % 100
               + CASE WHEN scheduled_arrival < scheduled_departure THEN 1440 ELSE 0 END AS lands
    FROM (SELECT DISTINCT * FROM flights)
    WHERE day IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL),
pairs AS (
    SELECT i.airline, i.destination_airport AS airport,
           o.midnight + o.leaves + o.departure_delay - i.midnight - i.lands - i.arrival_delay AS remaining
    FROM timed i JOIN timed o ON i.airline = o.airline AND i.destination_airport = o.origin_airport
    WHERE o.destination_airport <> i.origin_airport
      AND o.midnight + o.leaves - i.midnight - i.lands BETWEEN 30 AND 240)
SELECT airline, airport, count(*)::BIGINT AS connections,
       count(*) FILTER (remaining IS NULL OR remaining < 30)::BIGINT AS missed, missed / connections AS missed_share
FROM pairs GROUP BY airline, airport
"""

def _tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "flights"), read_table(spark, tables_dir, "airlines"),
            read_table(spark, tables_dir, "airports"))


def star_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with airline (AL_), origin (ORIG_) and destination (DEST_) attributes."""
    flights, airlines, airports = _tables(spark, tables_dir)
    return enrich.star_enrich(flights, airlines, airports)


def broadcast_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with the attributes of their airline (inner join on the carrier code)."""
    flights, airlines, _ = _tables(spark, tables_dir)
    return enrich.broadcast_lookup(flights, airlines, "airline", "IATA_CODE", "AL_")


def role_playing_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with airports joined twice, as origin (ORIG_) and destination (DEST_)."""
    flights, _, airports = _tables(spark, tables_dir)
    return enrich.role_playing_join(flights, airports, enrich.AIRPORT_ROLES)


def prefix_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports with every column renamed to ORIG_<name>."""
    return enrich.prefix_columns(read_table(spark, tables_dir, "airports"), "ORIG_")


def flights_preview(spark: SparkSession, tables_dir: str, n: int = 5,
                    show_schema: bool = True) -> DataFrame:
    """The first ``n`` flights in a repeatable order; prints the schema."""
    flights = read_table(spark, tables_dir, "flights")
    if show_schema:
        flights.printSchema()
    return audit.ordered_preview(flights, n)


def enrich_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per join role, how many flights the enrichment keeps and drops, and why."""
    flights, airlines, airports = _tables(spark, tables_dir)
    return audit.enrich_match_audit(flights, airlines, airports)


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys that are NULL, repeated, not normalised or colliding."""
    _, airlines, airports = _tables(spark, tables_dir)
    return audit.dimension_key_audit([("airlines", airlines), ("airports", airports)])


def flights_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct flights row with its number of copies."""
    return audit.count_copies(read_table(spark, tables_dir, "flights"))


def flights_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate flights; write valid rows and rejected rows (with reason) in one pass.

    The output folder holds ``status=valid`` (the clean data set) and ``status=rejected``
    (the quarantine). Returns the written rows read back.
    """
    flights, airlines, airports = _tables(spark, tables_dir)
    labelled = audit.flights_quarantine(flights, airlines, airports)
    out_dir = out_dir or new_work_dir(spark, "flights-quarantine")
    parquet.overwrite_partitioned(labelled, out_dir, "status")
    return spark.read.schema(labelled.schema).parquet(out_dir).select(*labelled.columns)


def parquet_overwrite(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Replace the Parquet data set at ``target`` with the enriched flights; read it back."""
    enriched = star_enrich(spark, tables_dir)
    parquet.overwrite(enriched, target)
    return spark.read.parquet(target)


def cached_reuse(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the enriched flights and count them, computing the joins once.

    The write counts its own rows through an observation, and the stored result
    serves the second action; the storage is released afterwards.
    """
    enriched = star_enrich(spark, tables_dir)
    target = target or new_work_dir(spark, "enriched")
    with parquet.cached_reuse(enriched) as stored:
        written = parquet.write_counted(stored, target)
        counted = stored.count()
    return spark.createDataFrame([(written, counted)], "rows_written bigint, rows_counted bigint")


def enrich_replace_days(spark: SparkSession, tables_dir: str, target: str | None = None,
                        days=range(1, 32)) -> DataFrame:
    """Rebuild the enriched rows of ``days`` in a day-partitioned data set at ``target``.

    Other days in the folder stay as they are. Returns the folder's rows after the run.
    """
    enriched = star_enrich(spark, tables_dir)
    target = target or new_work_dir(spark, "enriched-by-day")
    parquet.replace_partitions(enriched, target, "day", list(days))
    return spark.read.schema(enriched.schema).parquet(target).select(*enriched.columns)


def route_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays, cancellations and diversions per carrier, route and month."""
    return reports.route_delay_summary(*_tables(spark, tables_dir))


def delay_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes by cause per carrier and month."""
    return reports.delay_causes(read_table(spark, tables_dir, "flights"))


def airport_daily_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of departures delayed 15 minutes or more per origin airport and day."""
    flights, _, airports = _tables(spark, tables_dir)
    return reports.airport_daily_delays(flights, airports)


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned connections per airline and airport, and how many delays and cancellations broke."""
    return connections.missed_connections(read_table(spark, tables_dir, "flights"))
