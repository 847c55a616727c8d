"""Jobs from raw flight lines to delay events, the hourly series and reports over them.

The SQL constants state each result over the raw tables in plain SQL, as an
independent definition the tests compare the Spark plans with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import distance, flights
from tarmac.plans import inputs
from tarmac.session import fresh_dir
from tarmac.sources.text import SERIES_SCHEMA, read_codes_text, read_csv_text, write_csv_text, write_lines

# Delay events of the raw lines, as a common table expression named ``ev``.
EVENTS_CTE = """
base AS (
  SELECT source_file, line_no, year, month, day_of_month AS day, origin, dest,
         try_cast(trim(crs_dep_time) AS INTEGER) AS dep,
         try_cast(trim(crs_arr_time) AS INTEGER) AS arr,
         try_cast(trim(weather_delay) AS DOUBLE) AS wd
  FROM flight_records
  WHERE year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL
    AND try_cast(trim(crs_dep_time) AS INTEGER) IS NOT NULL
),
parsed AS (
  SELECT *, CASE WHEN wd IS NULL OR isnan(wd) OR isinf(wd) THEN 0.0 ELSE wd END AS delay FROM base
),
ev AS (
  SELECT source_file, line_no, 'dep' AS kind, year, month, day, CAST(dep // 100 AS INTEGER) AS hour,
         origin AS airport, delay
  FROM parsed WHERE origin IS NOT NULL AND origin <> ''
  UNION ALL
  SELECT source_file, line_no, 'arr' AS kind, year, month, day, CAST(arr // 100 AS INTEGER) AS hour,
         dest AS airport, delay
  FROM parsed WHERE arr IS NOT NULL AND dest IS NOT NULL AND dest <> ''
)"""

# Hourly series ``series`` built on ``ev``.
SERIES_CTE = EVENTS_CTE + """,
series AS (
  SELECT year, month, day, hour, airport, sum(delay) / count(*) AS mean_delay
  FROM ev GROUP BY year, month, day, hour, airport
)"""

# Codes of the non-header lines, as ``codes``.
CODES_CTE = """
codes AS (
  SELECT origin AS code FROM flight_records
  WHERE NOT (coalesce(lower(origin) = 'origin', false) OR coalesce(lower(dest) = 'dest', false))
  UNION ALL
  SELECT dest AS code FROM flight_records
  WHERE NOT (coalesce(lower(origin) = 'origin', false) OR coalesce(lower(dest) = 'dest', false))
)"""

AIRPORT_LIST_SQL = "WITH" + CODES_CTE + """
SELECT DISTINCT code AS airport FROM codes WHERE code IS NOT NULL AND code <> ''"""

FLIGHT_DELAY_EVENTS_SQL = "WITH" + EVENTS_CTE + """
SELECT source_file, line_no, kind, year, month, day, hour, airport, delay FROM ev"""

HOURLY_WEATHER_DELAY_SQL = "WITH" + SERIES_CTE + """
SELECT year, month, day, hour, airport, mean_delay FROM series"""

AIRPORT_EVENT_COUNTS_SQL = "WITH" + EVENTS_CTE + """
SELECT airport,
       count(*) FILTER (WHERE kind = 'dep') AS departures,
       count(*) FILTER (WHERE kind = 'arr') AS arrivals,
       count(*) FILTER (WHERE delay <> 0) AS nonzero,
       sum(delay) AS total_delay
FROM ev GROUP BY airport"""

AIRPORT_HOUR_OF_DAY_PROFILE_SQL = "WITH" + EVENTS_CTE + """
SELECT airport, hour, count(*) AS events, sum(delay) / count(*) AS mean_delay
FROM ev GROUP BY airport, hour"""

DAILY_WEATHER_DELAY_SQL = "WITH" + EVENTS_CTE + """
SELECT year, month, day, airport, count(*) AS events, sum(delay) AS total_delay,
       sum(delay) / count(*) AS mean_delay
FROM ev GROUP BY year, month, day, airport"""

MONTHLY_WEATHER_DELAY_SQL = "WITH" + EVENTS_CTE + """
SELECT year, month, airport, count(*) AS events, count(*) FILTER (WHERE delay > 0) AS delayed,
       sum(delay) AS total_delay, (count(*) FILTER (WHERE delay > 0)) / count(*) AS delayed_share
FROM ev GROUP BY year, month, airport"""

TOP_WEATHER_DELAY_SLOTS_SQL = "WITH" + SERIES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, year, month, day, hour, airport) AS INTEGER) AS rank,
       year, month, day, hour, airport, mean_delay
FROM series ORDER BY mean_delay DESC, year, month, day, hour, airport LIMIT 20"""

SERIES_SPARSITY_BY_AIRPORT_SQL = "WITH" + SERIES_CTE + """
SELECT airport, count(*) AS slots, count(*) FILTER (WHERE mean_delay <> 0) AS nonzero,
       CAST(sum(CASE WHEN abs(mean_delay * mean_delay - round(mean_delay * mean_delay))
                          <= greatest(1.0, mean_delay * mean_delay) * 1e-12
                     THEN round(mean_delay * mean_delay) ELSE floor(mean_delay * mean_delay) END) AS BIGINT)
         AS squared_sum
FROM series GROUP BY airport"""

AIRPORT_CODE_ANOMALIES_SQL = "WITH" + CODES_CTE + """
SELECT code, count(*) AS lines FROM codes
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM airports)
GROUP BY code"""

APPROX_DISTINCT_AIRPORTS_SQL = "WITH" + CODES_CTE + """
SELECT count(DISTINCT code) AS airports FROM codes WHERE code IS NOT NULL AND code <> ''"""

DOMAIN_CTE = """
domain AS (
  SELECT DISTINCT replace(replace(line, chr(13), ''), chr(10), '') AS airport
  FROM code_lists
  WHERE list_name = '{list_name}' AND replace(replace(line, chr(13), ''), chr(10), '') <> ''
)"""

DOMAIN_ZERO_FILLED_SERIES_SQL = "WITH" + SERIES_CTE + "," + DOMAIN_CTE.format(list_name="domain_all") + """,
slots AS (SELECT DISTINCT year, month, day, hour FROM series)
SELECT s.year, s.month, s.day, s.hour, d.airport, coalesce(x.mean_delay, 0.0) AS value
FROM slots s CROSS JOIN domain d
LEFT JOIN series x ON x.year = s.year AND x.month = s.month AND x.day = s.day AND x.hour = s.hour
                  AND x.airport = d.airport"""

CLUSTER_DELAY_PROFILE_SQL = "WITH" + SERIES_CTE + """,
labels AS (SELECT DISTINCT members AS cluster FROM cluster_lines),
members AS (
  SELECT DISTINCT cluster, member FROM (SELECT cluster, unnest(string_split(cluster, ',')) AS member FROM labels)
  WHERE member <> ''
)
SELECT m.cluster, s.hour, count(*) AS rows, sum(s.mean_delay) / count(*) AS mean_delay
FROM members m JOIN series s ON s.airport = m.member
GROUP BY m.cluster, s.hour"""


def airport_list(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every airport code seen as origin or destination, written one per line and read back.

    Columns: airport.
    """
    out = out_dir or fresh_dir(spark, "airport_list")
    write_lines(inputs.airport_domain(spark, tables_dir), "airport", out)
    return read_codes_text(spark, out, "airport")


def flight_delay_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival delay events of every raw line, with hour buckets."""
    return inputs.events(spark, tables_dir)


def hourly_weather_delay(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean weather delay per airport and scheduled hour, written as headerless CSV and read back.

    Columns: year, month, day, hour, airport, mean_delay.
    """
    out = out_dir or fresh_dir(spark, "hourly_weather_delay")
    write_csv_text(inputs.hourly_series(spark, tables_dir), out)
    return read_csv_text(spark, out, SERIES_SCHEMA)


def airport_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure and arrival events per airport and how many carry a non-zero delay."""
    return flights.airport_event_counts(inputs.events(spark, tables_dir))


def airport_hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weather delay per airport and hour of day over the whole period."""
    return flights.hour_of_day_profile(inputs.events(spark, tables_dir))


def daily_weather_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather-delay totals and means per airport."""
    return flights.daily_delay(inputs.events(spark, tables_dir))


def monthly_weather_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly weather-delay figures per airport with the share of delayed events."""
    return flights.monthly_delay(inputs.events(spark, tables_dir))


def top_weather_delay_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty airport-hours with the highest mean weather delay."""
    return flights.top_delay_slots(inputs.hourly_series(spark, tables_dir), 20)


def series_sparsity_by_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour slots per airport in the series, how many are non-zero, and the truncated sum of squares."""
    return flights.series_sparsity(inputs.hourly_series(spark, tables_dir))


def airport_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used in flight lines that are not in the airports table, with line counts."""
    return flights.airport_code_anomalies(inputs.flight_records(spark, tables_dir), inputs.airports(spark, tables_dir))


def approx_distinct_airports(spark: SparkSession, tables_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of distinct airport codes, from a mergeable HLL sketch.

    The sketch is built per partition and merged, so no task sees all codes.
    Below a few thousand distinct values the sketch keeps every hashed code
    and the estimate is exact; above, its relative standard error is about
    1.6% at the default ``lg_config_k`` of 12.
    """
    codes = flights.endpoint_codes(inputs.flight_records(spark, tables_dir))
    return codes.agg(F.hll_sketch_estimate(F.hll_sketch_agg("code", lg_config_k)).alias("airports"))


def approx_hourly_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of each airport's non-zero hourly means.

    ``percentile_approx`` keeps a mergeable quantile summary per airport with
    rank error at most ``n / accuracy``; the count ``n`` is exact.
    """
    series = inputs.hourly_series(spark, tables_dir).where(F.col("mean_delay") != 0)
    q = F.percentile_approx("mean_delay", [0.5, 0.9], accuracy)
    return series.groupBy("airport").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "airport", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def series_text_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hourly series as text lines ``year,month,day,hour,airport,mean``, in the original order.

    Within each written file, rows are ordered by year, month, day
    descending, airport, hour descending; the sort happens per partition, so
    no global ordering shuffle is needed.  Means print as the shortest text
    that reads back to the same double.  Returns the written lines.
    """
    out = out_dir or fresh_dir(spark, "series_text_export")
    series = inputs.hourly_series(spark, tables_dir)
    ordered = series.sortWithinPartitions(
        F.col("year"), F.col("month"), F.col("day").desc(), F.col("airport"), F.col("hour").desc()
    )
    line = F.concat_ws(
        ",", "year", "month", "day", "hour", "airport", F.col("mean_delay").cast("string")
    ).alias("line")
    write_lines(ordered.select(line), "line", out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def domain_zero_filled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly series on the domain list, with 0.0 for domain airports absent in a slot."""
    series = inputs.hourly_series(spark, tables_dir)
    domain = inputs.code_list(spark, tables_dir, inputs.DOMAIN_ALL)
    return distance.zero_filled_series(series, domain).select(
        "year", "month", "day", "hour", "airport", "value"
    )


def cluster_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly weather delay of each given cluster's members by hour of day.

    Each distinct member counts once per cluster.  Columns: cluster, hour, rows, mean_delay.
    """
    series = inputs.hourly_series(spark, tables_dir)
    members = inputs.cluster_members(spark, tables_dir).distinct()
    joined = series.join(members.withColumnRenamed("member", "airport"), "airport")
    return joined.groupBy("cluster", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("mean_delay").alias("mean_delay")
    )
