"""Parquet input tables.

Tables are read by name from a folder holding ``<name>.parquet``.  Readers
return the whole table; Catalyst prunes columns and pushes filters into the
scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AIRPORT_TABLES = ("flight_records", "airports", "code_lists", "cluster_lines", "matrix_lines", "matrix_text", "export_lines")

# Column order of a raw flight line, as delivered.
FLIGHT_COLUMNS = (
    "source_file", "line_no", "ingested_at", "flight_id", "flight_date", "year", "quarter",
    "month", "day_of_month", "day_of_week", "carrier", "tail_num", "flight_num", "origin",
    "origin_city", "origin_state", "dest", "dest_city", "dest_state", "crs_dep_time", "dep_time",
    "dep_delay", "taxi_out", "taxi_in", "crs_arr_time", "arr_time", "arr_delay", "cancelled",
    "cancellation_code", "diverted", "crs_elapsed_time", "actual_elapsed_time", "air_time",
    "distance_miles", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay", "remarks",
)

FLIGHT_RECORDS_DDL = (
    "source_file string, line_no bigint, ingested_at timestamp, flight_id bigint, "
    "flight_date string, year int, quarter int, month int, day_of_month int, day_of_week int, "
    "carrier string, tail_num string, flight_num int, origin string, origin_city string, "
    "origin_state string, dest string, dest_city string, dest_state string, crs_dep_time string, "
    "dep_time string, dep_delay double, taxi_out double, taxi_in double, crs_arr_time string, "
    "arr_time string, arr_delay double, cancelled int, cancellation_code string, diverted int, "
    "crs_elapsed_time int, actual_elapsed_time double, air_time double, distance_miles int, "
    "carrier_delay double, weather_delay string, nas_delay double, security_delay double, "
    "late_aircraft_delay double, remarks string"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flight lines with the declared schema, so a stream and a batch read agree."""
    return spark.read.schema(FLIGHT_RECORDS_DDL).parquet(table_path(tables_dir, "flight_records"))
