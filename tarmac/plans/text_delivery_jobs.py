"""Jobs whose inputs are delivered as text, kept line by line in tables with file and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import classify, kmedoids, matrix
from tarmac.operators.seeding import greedy_medoids
from tarmac.plans import inputs
from tarmac.plans.classify_jobs import RADIUS, VOTE_CTE
from tarmac.plans.cluster_jobs import fit_medoids, write_fit
from tarmac.session import fresh_dir, materialize
from tarmac.sources.export_text import csv_records, typed_flights
from tarmac.sources.tables import read_table
from tarmac.sources.text import write_lines

SEEDS = "seeds_k12"
CHOSEN_MEDOIDS = 12
FLIGHT_FIELDS = ["source_file", "year", "month", "day", "origin", "dest", "crs_dep_time", "crs_arr_time", "weather_delay"]

_TEXT_PAIRS_CTE = """
fields AS (
  SELECT source_file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM matrix_text
),
ordered AS (
  SELECT least(f[1], f[2]) AS a, greatest(f[1], f[2]) AS b, try_cast(f[3] AS DOUBLE) AS distance,
         row_number() OVER (PARTITION BY least(f[1], f[2]), greatest(f[1], f[2])
                            ORDER BY source_file DESC, line_no DESC) AS r
  FROM fields WHERE try_cast(f[3] AS DOUBLE) IS NOT NULL AND f[1] <> f[2]
),
pairs AS (SELECT a, b, distance FROM ordered WHERE r = 1)"""

MATRIX_FROM_TEXT_FILES_SQL = "WITH" + _TEXT_PAIRS_CTE + """
SELECT a, b, distance FROM pairs"""

CLASSIFY_FROM_TEXT_FILES_SQL = "WITH" + _TEXT_PAIRS_CTE + VOTE_CTE + """
SELECT airport, cluster, votes FROM best"""


def matrix_from_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered matrix files as one current distance per airport pair."""
    return matrix.pairs_from_text(read_table(spark, tables_dir, "matrix_text"))


def cluster_from_text_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Airports clustered by k-medoids on the delivered matrix files, from the delivered seeds.

    Rounds go on until one changes no medoid.  Writes the medoids one per
    line, the member lines of the clusters and the number of rounds.
    """
    out = out_dir or fresh_dir(spark, "cluster_from_text_files")
    pairs = materialize(matrix_from_text_files(spark, tables_dir))
    seeds = inputs.seed_list(spark, tables_dir, SEEDS)
    entities = kmedoids.entity_frame(pairs, kmedoids.medoid_frame(spark, seeds))
    fitted = fit_medoids(spark, pairs, seeds, entities, max_iter=None, materialized=True)
    write_fit(spark, fitted, out)
    return fitted.assignment


def classify_from_text_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Query airports labelled by radius vote on the delivered matrix files; also written as report lines."""
    out = out_dir or fresh_dir(spark, "classify_from_text_files")
    labels = materialize(
        classify.radius_classify(
            inputs.queries(spark, tables_dir),
            inputs.cluster_members(spark, tables_dir),
            matrix_from_text_files(spark, tables_dir),
            RADIUS,
        )
    )
    write_lines(classify.report_lines(labels), "line", out)
    return labels


def choose_seed_medoids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Twelve starting medoids, each the best addition to those before it; also written one per line."""
    out = out_dir or fresh_dir(spark, "choose_seed_medoids")
    edges = materialize(kmedoids.directed_edges(matrix_from_text_files(spark, tables_dir)))
    rows = greedy_medoids(edges, CHOSEN_MEDOIDS)
    chosen = spark.createDataFrame(rows, "pos int, medoid string, total_cost double")
    write_lines(chosen.coalesce(1).orderBy("pos"), "medoid", out, single_file=True)
    return chosen


def ontime_export_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered export text as typed flights; records that are no flights go to a quarantine table."""
    out = out_dir or fresh_dir(spark, "ontime_export_load")
    parsed = materialize(typed_flights(csv_records(read_table(spark, tables_dir, "export_lines"))))
    parsed.where("usable").select(*FLIGHT_FIELDS).write.parquet(f"{out}/flights")
    parsed.where("NOT usable").select("source_file", "line_no", "record").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/flights")
