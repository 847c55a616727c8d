"""Jobs that check, deduplicate and version raw lines, and clean the small line-oriented inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import is_header_line, parse_int_text
from tarmac.operators import codes, flights, matrix
from tarmac.operators.flights import VERSION_ORDER
from tarmac.plans import inputs
from tarmac.plans.series_jobs import SERIES_CTE
from tarmac.session import fresh_dir
from tarmac.sources.tables import FLIGHT_COLUMNS, FLIGHT_RECORDS_DDL
from tarmac.streaming.logs import BATCH, append_batch, before, read_log

_HEADER_SQL = "(coalesce(lower(origin) = 'origin', false) OR coalesce(lower(dest) = 'dest', false))"

FLIGHT_LINE_VALIDATION_SQL = f"""
SELECT DISTINCT source_file, line_no,
  CASE WHEN {_HEADER_SQL} THEN 'header'
       WHEN year IS NULL OR month IS NULL OR day_of_month IS NULL
            OR try_cast(trim(crs_dep_time) AS INTEGER) IS NULL THEN 'bad_key'
       WHEN try_cast(trim(crs_arr_time) AS INTEGER) IS NULL THEN 'no_arrival'
       ELSE 'ok' END AS status,
  coalesce(try_cast(trim(weather_delay) AS DOUBLE) IS NOT NULL
           AND NOT isnan(try_cast(trim(weather_delay) AS DOUBLE))
           AND NOT isinf(try_cast(trim(weather_delay) AS DOUBLE)), false) AS delay_parsed
FROM flight_records"""

FLIGHT_RECORDS_DEDUP_SQL = "SELECT DISTINCT * FROM flight_records"

FLIGHT_RECORDS_CURRENT_SQL = """
SELECT * EXCLUDE (version_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC)
         AS version_rank
  FROM flight_records WHERE flight_id IS NOT NULL
) WHERE version_rank = 1"""

HOURLY_WEATHER_DELAY_CURRENT_SQL = (
    "WITH current_lines AS (" + FLIGHT_RECORDS_CURRENT_SQL + "),"
    + SERIES_CTE.replace("FROM flight_records", "FROM current_lines")
    + """
SELECT year, month, day, hour, airport, mean_delay FROM series"""
)

RESTATED_FLIGHTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM flight_records WHERE flight_id IS NOT NULL),
ranked AS (
  SELECT flight_id, weather_delay,
         row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at, source_file, line_no) AS r_first,
         row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS r_last,
         count(*) OVER (PARTITION BY flight_id) AS versions
  FROM lines
),
ends AS (
  SELECT flight_id, versions,
         max(CASE WHEN r_first = 1 THEN weather_delay END) AS first_delay,
         max(CASE WHEN r_last = 1 THEN weather_delay END) AS latest_delay
  FROM ranked WHERE versions >= 2 GROUP BY flight_id, versions
)
SELECT flight_id, versions, first_delay, latest_delay, first_delay IS DISTINCT FROM latest_delay AS changed FROM ends"""

DUPLICATE_LINE_REPORT_SQL = """
WITH c AS (SELECT source_file, line_no, count(*) AS copies FROM flight_records GROUP BY source_file, line_no)
SELECT source_file, count(*) FILTER (WHERE copies > 1) AS repeated_lines,
       CAST(sum(copies) - count(*) AS BIGINT) AS extra_copies
FROM c GROUP BY source_file HAVING count(*) FILTER (WHERE copies > 1) > 0"""

LATE_FILE_REPORT_SQL = f"""
WITH per_file AS (
  SELECT source_file,
         count(DISTINCT line_no) FILTER (WHERE flight_date IS NOT NULL AND NOT {_HEADER_SQL}) AS flights,
         min(flight_date) FILTER (WHERE flight_date IS NOT NULL AND NOT {_HEADER_SQL}) AS min_date,
         max(flight_date) FILTER (WHERE flight_date IS NOT NULL AND NOT {_HEADER_SQL}) AS max_date,
         max(ingested_at) AS ingested_at
  FROM flight_records GROUP BY source_file
)
SELECT source_file, flights, min_date, max_date, ingested_at,
       CAST(floor((epoch(ingested_at) - epoch(CAST(max_date AS DATE))) / 86400) AS INTEGER) AS lag_days
FROM per_file"""

_CLEAN_LINES = """
clean AS (
  SELECT list_name, line_no, replace(replace(line, chr(13), ''), chr(10), '') AS code FROM code_lists
),
firsts AS (
  SELECT list_name, code, CAST(min(line_no) AS INTEGER) AS first_line FROM clean WHERE code <> ''
  GROUP BY list_name, code
)"""

CODE_LIST_CLEAN_SQL = "WITH" + _CLEAN_LINES + """
SELECT list_name, code, first_line FROM firsts"""

SEED_MEDOIDS_ORDERED_SQL = "WITH" + _CLEAN_LINES + """
SELECT list_name, CAST(row_number() OVER (PARTITION BY list_name ORDER BY first_line) AS INTEGER) AS pos,
       code AS medoid
FROM firsts WHERE starts_with(list_name, 'seeds_')"""

CLUSTER_MEMBERS_SQL = """
WITH labels AS (SELECT DISTINCT members AS cluster FROM cluster_lines)
SELECT cluster, member FROM (SELECT cluster, unnest(string_split(cluster, ',')) AS member FROM labels)
WHERE member <> ''"""

# The matrix file folded to one distance per unordered pair, as ``pairs``.
MATRIX_PAIRS_CTE = """
folded AS (
  SELECT least(a, b) AS a, greatest(a, b) AS b, distance,
         row_number() OVER (PARTITION BY least(a, b), greatest(a, b) ORDER BY source_file DESC, line_no DESC) AS r
  FROM matrix_lines WHERE a <> b
),
pairs AS (SELECT a, b, distance FROM folded WHERE r = 1)"""

MATRIX_CURRENT_PAIRS_SQL = "WITH" + MATRIX_PAIRS_CTE + """
SELECT a, b, distance FROM pairs"""

PAIR_DISTANCE_LOOKUP_SQL = "WITH" + MATRIX_PAIRS_CTE + """,
ents AS (SELECT a AS code FROM pairs UNION SELECT b FROM pairs)
SELECT x.code AS a, y.code AS b, coalesce(p.distance, 0.0) AS distance, p.distance IS NOT NULL AS present
FROM ents x JOIN ents y ON x.code < y.code
LEFT JOIN pairs p ON p.a = x.code AND p.b = y.code"""


def flight_line_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every distinct raw line; rejected lines go to a quarantine table.

    Writes ``status`` (one row per line), ``quarantine`` (the header and
    bad_key lines, all columns, one copy each) and ``status_counts`` under
    the output folder, and returns the status table.  A line's status depends
    only on its content, so the quarantine filter runs on the raw rows and
    only the few rejected lines are deduplicated.
    """
    out = out_dir or fresh_dir(spark, "flight_line_validation")
    records = inputs.flight_records(spark, tables_dir)
    flights.line_status(records).write.mode("errorifexists").parquet(f"{out}/status")
    status = spark.read.parquet(f"{out}/status")
    bad_key = (
        F.col("year").isNull()
        | F.col("month").isNull()
        | F.col("day_of_month").isNull()
        | parse_int_text("crs_dep_time").isNull()
    )
    rejected = records.where(is_header_line("origin", "dest") | bad_key)
    flights.distinct_lines(rejected).write.mode("errorifexists").parquet(f"{out}/quarantine")
    status.groupBy("status").agg(F.count(F.lit(1)).alias("lines")).write.mode("errorifexists").parquet(
        f"{out}/status_counts"
    )
    return status


def flight_records_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One copy of every raw line, all columns, written as a parquet table and read back."""
    out = out_dir or fresh_dir(spark, "flight_records_dedup")
    flights.distinct_lines(inputs.flight_records(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_load_into(spark: SparkSession, table_dir: str, load: DataFrame, load_id: int) -> None:
    """Merge one load into the current-flight table at ``table_dir``.

    Only lines newer than the version that earlier loads left for their flight
    are written.  A load that is merged again takes the place of its first
    attempt, whatever that held.
    """
    log = before(read_log(spark, table_dir, load.schema), load_id).select("flight_id", *VERSION_ORDER)
    # Only the flights of this load are looked up in the table.
    held = flights.current_versions(log.join(load.select("flight_id"), "flight_id", "left_semi"))
    append_batch(flights.newer_versions(flights.current_versions(load), held), table_dir, load_id)


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-flight table: one row per flight, its latest merged version.

    Every load holds a flight once at most.  The few keys of versions that
    another load has replaced are found without the other columns and written
    to a table of their own; while that is small, leaving them out moves no
    whole lines.
    """
    log = read_log(spark, table_dir, spark.createDataFrame([], FLIGHT_RECORDS_DDL).schema)
    newest_first = Window.partitionBy("flight_id").orderBy(*[F.col(c).desc() for c in [*VERSION_ORDER, BATCH]])
    versions = log.select("flight_id", *VERSION_ORDER, BATCH).withColumn("age", F.row_number().over(newest_first))
    replaced = fresh_dir(spark, "replaced-versions")
    versions.where("age > 1").select("flight_id", BATCH).write.parquet(replaced)
    replaced_keys = spark.read.schema(f"flight_id long, {BATCH} long").parquet(replaced)
    return log.join(replaced_keys, ["flight_id", BATCH], "left_anti").select(*FLIGHT_COLUMNS)


def flight_records_current(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, merges: int = 4
) -> DataFrame:
    """Current table of flights: one row per flight_id, its latest delivered line, all columns.

    The lines are merged into the table in the order of their load times, in
    ``merges`` loads of about equal size; each merge upserts by flight_id, so
    the table after the last merge holds the latest version of every flight.
    """
    out = out_dir or fresh_dir(spark, "flight_records_current")
    lines = inputs.flight_records(spark, tables_dir).where(F.col("flight_id").isNotNull())
    shares = [k / merges for k in range(1, merges)]
    cuts = lines.agg(F.percentile_approx(F.unix_micros("ingested_at"), shares)).first()[0] if shares else None
    bounds = [None, *[F.timestamp_micros(F.lit(cut)) for cut in sorted(set(cuts or []))], None]
    for load_id, (low, high) in enumerate(zip(bounds, bounds[1:])):
        load = lines if low is None else lines.where(F.col("ingested_at") > low)
        load = load if high is None else load.where(F.col("ingested_at") <= high)
        merge_load_into(spark, f"{out}/current", load, load_id)
    return read_current_table(spark, f"{out}/current")


def hourly_weather_delay_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean weather delay per airport over the current version of each flight."""
    current = flights.current_versions(inputs.flight_records(spark, tables_dir))
    return flights.hourly_delay(flights.delay_events(current))


def restated_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights delivered in more than one version, with the first and latest weather-delay text."""
    return flights.restated_flights(inputs.flight_records(spark, tables_dir))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines delivered more than once, with copy counts per file."""
    return flights.duplicate_line_report(inputs.flight_records(spark, tables_dir))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every loaded file, how late it arrived relative to the flights it holds."""
    return flights.late_file_report(inputs.flight_records(spark, tables_dir))


def code_list_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-code-per-line input files as clean code sets with their first line."""
    return codes.clean_code_lists(inputs.code_lists(spark, tables_dir))


def seed_medoids_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered seed medoids of every seed list."""
    return codes.seed_medoids(inputs.code_lists(spark, tables_dir))


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster lines exploded into ``(cluster, member)`` rows."""
    return inputs.cluster_members(spark, tables_dir)


def matrix_current_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix file as one distance per unordered pair, later lines overriding earlier ones."""
    return inputs.given_matrix(spark, tables_dir)


def pair_distance_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every pair of matrix airports, 0.0 when the matrix lacks the pair."""
    return matrix.pair_lookup(inputs.given_matrix(spark, tables_dir))
