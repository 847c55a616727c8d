"""The cleaned inputs every job starts from, read from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import codes, flights, matrix
from tarmac.sources.tables import read_flight_records, read_table

DOMAIN_ALL = "domain_all"
DOMAIN_TOP40 = "domain_top40"
QUERIES_NEW = "queries_new"
SEED_LISTS = ("seeds_k4", "seeds_k8", "seeds_k12")


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_flight_records(spark, tables_dir)


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.delay_events(flight_records(spark, tables_dir))


def hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flights.hourly_delay(events(spark, tables_dir))


def airport_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport list of the flight records, as a domain: ``(airport)``."""
    return flights.airport_list(flight_records(spark, tables_dir))


def code_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_lists")


def code_list(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """Clean codes of one list as ``(airport)``."""
    return codes.code_set(code_lists(spark, tables_dir), list_name, "airport")


def seeds(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    """Ordered seeds ``(pos, medoid)`` of one list."""
    return codes.seeds_of(code_lists(spark, tables_dir), list_name)


def seed_list(spark: SparkSession, tables_dir: str, list_name: str) -> list[tuple[int, str]]:
    """Ordered seeds of one list on the driver; a seed list is a short input file."""
    return [(int(r["pos"]), str(r["medoid"])) for r in seeds(spark, tables_dir, list_name).orderBy("pos").collect()]


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codes.cluster_members(read_table(spark, tables_dir, "cluster_lines"))


def given_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matrix file folded to one distance per unordered pair, later lines winning."""
    return matrix.current_pairs(read_table(spark, tables_dir, "matrix_lines"))


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports")


def queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The query airports to classify."""
    return code_list(spark, tables_dir, QUERIES_NEW)
