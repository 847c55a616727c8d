"""Jobs that build delay-distance matrices from the flight lines, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import distance, flights, matrix
from tarmac.plans import inputs
from tarmac.plans.series_jobs import CODES_CTE, DOMAIN_CTE, EVENTS_CTE, SERIES_CTE
from tarmac.session import fresh_dir
from tarmac.sources.text import (
    MATRIX_SCHEMA,
    SERIES_SCHEMA,
    TERMS_SCHEMA,
    read_codes_text,
    read_csv_text,
    write_csv_text,
    write_lines,
)

DAY_SLOT = ("year", "month", "day")


def _snapped_floor_sql(x: str, scale: str = "1") -> str:
    """SQL for the truncation of ``x * scale`` used by the distance, snapping near-integers."""
    v = f"(({x}) * {scale})"
    return f"(CASE WHEN abs({v} - round({v})) <= greatest(1.0, abs({v})) * 1e-12 THEN round({v}) ELSE floor({v}) END)"


# Dense definition: every slot of the series times every pair of domain codes,
# zero-filled, keeping rows where a side is non-zero.
_DENSE_TERMS = """
inside AS (SELECT s.* FROM series s WHERE s.airport IN (SELECT airport FROM domain)),
slots AS (SELECT DISTINCT year, month, day, hour FROM series),
grid AS (
  SELECT sl.year, sl.month, sl.day, sl.hour, da.airport AS a, db.airport AS b
  FROM slots sl CROSS JOIN domain da JOIN domain db ON da.airport < db.airport
),
terms AS (
  SELECT g.year, g.month, g.day, g.hour, g.a, g.b,
         coalesce(xa.mean_delay, 0.0) AS x, coalesce(xb.mean_delay, 0.0) AS y
  FROM grid g
  LEFT JOIN inside xa ON xa.year = g.year AND xa.month = g.month AND xa.day = g.day AND xa.hour = g.hour AND xa.airport = g.a
  LEFT JOIN inside xb ON xb.year = g.year AND xb.month = g.month AND xb.day = g.day AND xb.hour = g.hour AND xb.airport = g.b
  WHERE coalesce(xa.mean_delay, 0.0) <> 0 OR coalesce(xb.mean_delay, 0.0) <> 0
)"""

PAIR_DELAY_TERMS_SQL = (
    "WITH" + SERIES_CTE + "," + DOMAIN_CTE.format(list_name="domain_all") + "," + _DENSE_TERMS + """
SELECT year, month, day, hour, a, b, (x - y) * (x - y) AS sq_diff FROM terms"""
)

PAIR_DELAY_TERMS_TOP40_SQL = (
    "WITH" + SERIES_CTE + "," + DOMAIN_CTE.format(list_name="domain_top40") + "," + _DENSE_TERMS + """
SELECT year, month, day, hour, a, b, (x - y) * (x - y) AS sq_diff FROM terms"""
)

DISTANCE_MATRIX_FROM_TERMS_SQL = (
    "WITH" + SERIES_CTE + "," + DOMAIN_CTE.format(list_name="domain_all") + "," + _DENSE_TERMS + f"""
SELECT a, b, sqrt(CAST(sum({_snapped_floor_sql('(x - y) * (x - y)')}) AS DOUBLE)) AS distance
FROM terms GROUP BY a, b"""
)

PAIR_TERMS_PER_SLOT_SQL = (
    "WITH" + SERIES_CTE + "," + DOMAIN_CTE.format(list_name="domain_all") + "," + _DENSE_TERMS + """,
per_slot AS (SELECT year, month, day, hour, count(*) AS terms FROM terms GROUP BY ALL),
nz AS (
  SELECT year, month, day, hour, count(*) AS nonzero FROM inside WHERE mean_delay <> 0 GROUP BY ALL
)
SELECT p.year, p.month, p.day, p.hour, nz.nonzero, p.terms
FROM per_slot p JOIN nz USING (year, month, day, hour)"""
)

# The flights-to-matrix chain with the airport list as the domain.
_FLIGHT_DOMAIN = CODES_CTE + """,
domain AS (SELECT DISTINCT code AS airport FROM codes WHERE code IS NOT NULL AND code <> '')"""

FLIGHTS_TO_DISTANCE_MATRIX_SQL = (
    "WITH" + SERIES_CTE + "," + _FLIGHT_DOMAIN + "," + _DENSE_TERMS + f"""
SELECT a, b, sqrt(CAST(sum({_snapped_floor_sql('(x - y) * (x - y)')}) AS DOUBLE)) AS distance
FROM terms GROUP BY a, b"""
)

# The staged chain ends in the same matrix as the one-job chain.
STAGED_TEXT_OUTPUTS_SQL = FLIGHTS_TO_DISTANCE_MATRIX_SQL

DISTANCE_MATRIX_PRECISE_SQL = (
    "WITH" + SERIES_CTE + "," + _FLIGHT_DOMAIN + "," + _DENSE_TERMS + f"""
SELECT a, b, sqrt(CAST(sum({_snapped_floor_sql('(x - y) * (x - y)', '1000000')}) AS DOUBLE) / 1000000.0) AS distance
FROM terms GROUP BY a, b"""
)

_MATRIX_CTE = "WITH" + SERIES_CTE + "," + _FLIGHT_DOMAIN + "," + _DENSE_TERMS + f""",
matrix AS (
  SELECT a, b, sqrt(CAST(sum({_snapped_floor_sql('(x - y) * (x - y)')}) AS DOUBLE)) AS distance
  FROM terms GROUP BY a, b
)"""

CLOSEST_AIRPORT_PAIRS_SQL = _MATRIX_CTE + """
SELECT CAST(row_number() OVER (ORDER BY distance, a, b) AS INTEGER) AS rank, a, b, distance
FROM matrix ORDER BY distance, a, b LIMIT 10"""

NEAREST_AIRPORTS_SQL = _MATRIX_CTE + """,
edges AS (SELECT a AS airport, b AS neighbour, distance FROM matrix
          UNION ALL SELECT b, a, distance FROM matrix),
ranked AS (
  SELECT airport, CAST(row_number() OVER (PARTITION BY airport ORDER BY distance, neighbour) AS INTEGER) AS rank,
         neighbour, distance FROM edges
)
SELECT airport, rank, neighbour, distance FROM ranked WHERE rank <= 5"""

HUB_SIMILARITY_SQL = _MATRIX_CTE + """,
hub AS (
  SELECT origin AS hub FROM flight_records
  WHERE origin IS NOT NULL
    AND NOT (coalesce(lower(origin) = 'origin', false) OR coalesce(lower(dest) = 'dest', false))
  GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
)
SELECT hub, b AS other, distance FROM matrix JOIN hub ON a = hub
UNION ALL
SELECT hub, a AS other, distance FROM matrix JOIN hub ON b = hub"""

MATRIX_DISTANCE_SUMMARY_SQL = _MATRIX_CTE + """
SELECT (SELECT count(*) FROM matrix) AS pairs,
       (SELECT count(DISTINCT c) FROM (SELECT a AS c FROM matrix UNION ALL SELECT b FROM matrix)) AS airports,
       (SELECT min(distance) FROM matrix) AS min_distance,
       (SELECT max(distance) FROM matrix) AS max_distance,
       (SELECT avg(distance) FROM matrix) AS mean_distance"""

DAILY_SERIES_DISTANCE_MATRIX_SQL = "WITH" + EVENTS_CTE + "," + _FLIGHT_DOMAIN + f""",
daily AS (
  SELECT year, month, day, airport, sum(delay) / count(*) AS v FROM ev GROUP BY year, month, day, airport
),
slots AS (SELECT DISTINCT year, month, day FROM daily),
grid AS (
  SELECT sl.year, sl.month, sl.day, da.airport AS a, db.airport AS b
  FROM slots sl CROSS JOIN domain da JOIN domain db ON da.airport < db.airport
),
terms AS (
  SELECT g.a, g.b, coalesce(xa.v, 0.0) AS x, coalesce(xb.v, 0.0) AS y
  FROM grid g
  LEFT JOIN daily xa ON xa.year = g.year AND xa.month = g.month AND xa.day = g.day AND xa.airport = g.a
  LEFT JOIN daily xb ON xb.year = g.year AND xb.month = g.month AND xb.day = g.day AND xb.airport = g.b
  WHERE coalesce(xa.v, 0.0) <> 0 OR coalesce(xb.v, 0.0) <> 0
)
SELECT a, b, sqrt(CAST(sum({_snapped_floor_sql('(x - y) * (x - y)')}) AS DOUBLE)) AS distance
FROM terms GROUP BY a, b"""

YEARLY_DISTANCE_MATRIX_SQL = "WITH" + SERIES_CTE + "," + _FLIGHT_DOMAIN + f""",
slots AS (SELECT DISTINCT year, month, day, hour FROM series),
grid AS (
  SELECT sl.year, sl.month, sl.day, sl.hour, da.airport AS a, db.airport AS b
  FROM slots sl CROSS JOIN domain da JOIN domain db ON da.airport < db.airport
),
terms AS (
  SELECT g.year, g.a, g.b, coalesce(xa.mean_delay, 0.0) AS x, coalesce(xb.mean_delay, 0.0) AS y
  FROM grid g
  LEFT JOIN series xa ON xa.year = g.year AND xa.month = g.month AND xa.day = g.day AND xa.hour = g.hour AND xa.airport = g.a
  LEFT JOIN series xb ON xb.year = g.year AND xb.month = g.month AND xb.day = g.day AND xb.hour = g.hour AND xb.airport = g.b
  WHERE coalesce(xa.mean_delay, 0.0) <> 0 OR coalesce(xb.mean_delay, 0.0) <> 0
)
SELECT year, a, b, sqrt(CAST(sum({_snapped_floor_sql('(x - y) * (x - y)')}) AS DOUBLE)) AS distance
FROM terms GROUP BY year, a, b"""


def pair_delay_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None, list_name: str = inputs.DOMAIN_ALL) -> DataFrame:
    """Squared differences of hourly means for every domain pair and hour with a non-zero side.

    The terms are written as headerless CSV and read back.  Columns: year,
    month, day, hour, a, b, sq_diff.
    """
    out = out_dir or fresh_dir(spark, f"pair_delay_terms_{list_name}")
    series = inputs.hourly_series(spark, tables_dir)
    domain = inputs.code_list(spark, tables_dir, list_name)
    write_csv_text(distance.pair_terms(series, domain), out)
    return read_csv_text(spark, out, TERMS_SCHEMA)


def pair_delay_terms_top40(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair terms over the 40-airport domain list."""
    return pair_delay_terms(spark, tables_dir, out_dir, inputs.DOMAIN_TOP40)


def pair_terms_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of pair terms each hour slot produces, from its count of non-zero domain airports."""
    series = inputs.hourly_series(spark, tables_dir)
    domain = inputs.code_list(spark, tables_dir, inputs.DOMAIN_ALL)
    return distance.terms_per_slot(series, domain)


def distance_matrix_from_terms(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delay distance per pair from the written pair terms, itself written as ``a,b,distance`` text.

    Reads the terms back from their text folder, truncates each term, sums
    per pair and takes the square root.
    """
    out = out_dir or fresh_dir(spark, "distance_matrix_from_terms")
    terms = pair_delay_terms(spark, tables_dir, f"{out}/terms")
    write_csv_text(distance.matrix_from_terms(terms), f"{out}/matrix")
    return read_csv_text(spark, f"{out}/matrix", MATRIX_SCHEMA)


def flight_matrix(spark: SparkSession, tables_dir: str, digits: int = 0) -> DataFrame:
    """The delay-distance matrix of the airport list, straight from the flight lines."""
    records = inputs.flight_records(spark, tables_dir)
    series = flights.hourly_delay(flights.delay_events(records), with_parts=True)
    return distance.distance_matrix(series, flights.airport_list(records), digits=digits)


def flights_to_distance_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw flight lines to the airport delay-distance matrix in one job; the matrix is written as a table.

    One plan runs every stage: parse and validate the lines, unpivot the
    delay events, average per airport-hour, and combine per-airport norms
    with the co-non-zero slots into the distance of every pair.
    """
    out = out_dir or fresh_dir(spark, "flights_to_distance_matrix")
    flight_matrix(spark, tables_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def distance_matrix_precise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the flight matrix, with every squared difference truncated to six decimals."""
    return flight_matrix(spark, tables_dir, digits=6)


def daily_series_distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport delay-distance matrix with days as the time slot."""
    records = inputs.flight_records(spark, tables_dir)
    daily = flights.delay_events(records).groupBy(*DAY_SLOT, "airport").agg(F.avg("delay").alias("mean_delay"))
    return distance.distance_matrix(daily, flights.airport_list(records), slot_cols=DAY_SLOT)


def yearly_distance_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport delay-distance matrix of every calendar year, over the airport list of all rows.

    The year is one more key of the same plan: norms are per (year,
    airport), the self join is on the slot, which contains the year, and
    pairs are formed per year among the domain codes.
    """
    records = inputs.flight_records(spark, tables_dir)
    series = flights.hourly_delay(flights.delay_events(records), with_parts=True)
    domain = flights.airport_list(records)
    return distance.distance_matrix_by(series, domain, "year")


def closest_airport_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten airport pairs with the most similar hourly weather-delay histories."""
    return matrix.closest_pairs(flight_matrix(spark, tables_dir), 10)


def nearest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every airport, the five other airports with the most similar delay history."""
    return matrix.nearest_neighbours(flight_matrix(spark, tables_dir), 5)


def hub_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay distance from the busiest origin airport to every other airport."""
    records = inputs.flight_records(spark, tables_dir)
    origins = flights.without_headers(records).where(F.col("origin").isNotNull())
    hub = origins.groupBy("origin").agg(F.count(F.lit(1)).alias("n")).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("origin"))).alias("w")
    ).select(F.col("w.origin").alias("hub"))
    return matrix.pairs_with(flight_matrix(spark, tables_dir), hub)


def matrix_distance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair count, airport count and distance range of the flight matrix."""
    return matrix.matrix_summary(flight_matrix(spark, tables_dir))


def staged_text_outputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chain as four stages handing over headerless text folders.

    airport list -> hourly series -> pair terms -> matrix; each stage reads
    the previous folder back with its schema.  Writers refuse an existing
    folder, so rerunning into the same place fails instead of overwriting.
    """
    out = out_dir or fresh_dir(spark, "staged_text_outputs")
    records = inputs.flight_records(spark, tables_dir)
    write_lines(flights.airport_list(records), "airport", f"{out}/airports")
    write_csv_text(flights.hourly_delay(flights.delay_events(records)), f"{out}/series")
    domain = read_codes_text(spark, f"{out}/airports", "airport")
    series = read_csv_text(spark, f"{out}/series", SERIES_SCHEMA)
    write_csv_text(distance.pair_terms(series, domain), f"{out}/terms")
    terms = read_csv_text(spark, f"{out}/terms", TERMS_SCHEMA)
    write_csv_text(distance.matrix_from_terms(terms), f"{out}/matrix")
    return read_csv_text(spark, f"{out}/matrix", MATRIX_SCHEMA)
