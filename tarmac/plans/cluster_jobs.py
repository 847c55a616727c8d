"""K-medoids jobs over the given matrix file or over the matrix built from flight lines.

A fit reads the matrix in every round, so it is materialized once with a
reliable checkpoint.  Rounds can be persisted to a folder, one subfolder per
round holding ``pos,medoid,changed`` lines, which lets a stopped fit resume
from its last completed round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from tarmac.operators import classify, distance, flights, kmedoids
from tarmac.operators.kmedoids import START, FitResult
from tarmac.plans import inputs
from tarmac.plans.hygiene_jobs import MATRIX_PAIRS_CTE
from tarmac.plans.matrix_jobs import flight_matrix
from tarmac.session import fresh_dir, materialize
from tarmac.sources.text import write_csv_text, write_lines

SEEDS = "seeds_k8"
MAX_ROUNDS = 20

ROUND_SCHEMA = StructType(
    [StructField("pos", IntegerType()), StructField("medoid", StringType()), StructField("changed", BooleanType())]
)

# One standard round from seeds_k8 over the matrix file, in SQL.
_STANDARD_ROUND_CTE = MATRIX_PAIRS_CTE + """,
clean AS (
  SELECT list_name, line_no, replace(replace(line, chr(13), ''), chr(10), '') AS code FROM code_lists
),
seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS pos, code AS medoid FROM (
    SELECT code, min(line_no) AS first_line FROM clean WHERE list_name = 'seeds_k8' AND code <> '' GROUP BY code
  )
),
ents AS (SELECT a AS airport FROM pairs UNION SELECT b FROM pairs UNION SELECT medoid FROM seeds),
dist AS (
  SELECT e.airport, s.pos, s.medoid, coalesce(p.distance, 0.0) AS distance
  FROM ents e CROSS JOIN seeds s
  LEFT JOIN pairs p ON p.a = least(e.airport, s.medoid) AND p.b = greatest(e.airport, s.medoid)
),
assigned AS (
  SELECT airport, medoid, pos, distance FROM (
    SELECT d.*, row_number() OVER (
      PARTITION BY airport
      ORDER BY CASE WHEN airport = medoid THEN 0 ELSE 1 END, distance, pos DESC) AS r
    FROM dist d
    WHERE airport = medoid OR airport NOT IN (SELECT medoid FROM seeds)
  ) WHERE r = 1
),
member_pairs AS (
  SELECT x.pos, x.medoid, x.airport AS candidate, y.airport AS other,
         coalesce(p.distance, 0.0) AS distance
  FROM assigned x JOIN assigned y ON x.pos = y.pos AND x.airport <> y.airport
  LEFT JOIN pairs p ON p.a = least(x.airport, y.airport) AND p.b = greatest(x.airport, y.airport)
),
costs AS (
  SELECT a.pos, a.medoid, a.airport AS candidate,
         coalesce((SELECT sum(CAST(m.distance AS DECIMAL(38,18))) FROM member_pairs m
                   WHERE m.pos = a.pos AND m.candidate = a.airport), 0) AS exact_cost
  FROM assigned a
)"""

MEDOID_ASSIGNMENT_SQL = "WITH" + _STANDARD_ROUND_CTE + """
SELECT airport, medoid, pos, distance FROM assigned"""

MEDOID_CANDIDATE_COSTS_SQL = "WITH" + _STANDARD_ROUND_CTE + """
SELECT pos, medoid, candidate, CAST(exact_cost AS DOUBLE) AS cost FROM costs"""

KMEDOIDS_STEP_STANDARD_SQL = "WITH" + _STANDARD_ROUND_CTE + """,
ranked AS (
  SELECT c.*, count(*) OVER (PARTITION BY pos) AS members,
         row_number() OVER (PARTITION BY pos ORDER BY exact_cost,
                            CASE WHEN candidate = medoid THEN 0 ELSE 1 END, candidate) AS r
  FROM costs c
)
SELECT pos, medoid AS old_medoid, candidate AS medoid, CAST(exact_cost AS DOUBLE) AS cost, members,
       candidate <> medoid AS changed
FROM ranked WHERE r = 1"""


@dataclass
class Fitted:
    """A finished fit with its final assignment ``(airport, medoid, pos, distance)``."""

    result: FitResult
    assignment: DataFrame


def _round_dir(store: str, r: int) -> str:
    return f"{store}/round_{r:04d}"


def write_round(spark: SparkSession, store: str, r: int, medoids: list[tuple[int, str]], changed: set[int]) -> None:
    """Persist the medoids after round ``r`` (0 is the seeds) as ``pos,medoid,changed`` lines."""
    rows = [(p, m, p in changed) for p, m in medoids]
    frame = spark.createDataFrame(rows, ROUND_SCHEMA).coalesce(1).orderBy("pos")
    write_csv_text(frame, _round_dir(store, r))


def read_rounds(spark: SparkSession, store: str) -> dict[int, list[tuple[int, str, bool]]]:
    """Every completed round in ``store``: round number to its ``(pos, medoid, changed)`` rows.

    Only committed output is visible to the read, so a round interrupted
    while being written does not count.
    """
    try:
        df = spark.read.schema(ROUND_SCHEMA).csv(f"{store}/round_*").select(
            "*", F.regexp_extract(F.col("_metadata.file_path"), r"round_(\d+)", 1).cast("int").alias("round")
        )
        rows = df.collect()
    except AnalysisException:
        return {}
    out: dict[int, list[tuple[int, str, bool]]] = {}
    for row in rows:
        out.setdefault(int(row["round"]), []).append((int(row["pos"]), str(row["medoid"]), bool(row["changed"])))
    return {r: sorted(v) for r, v in out.items()}


def fit_medoids(
    spark: SparkSession,
    matrix: DataFrame,
    seeds: list[tuple[int, str]],
    entities: DataFrame,
    rules: str = "standard",
    max_iter: int | None = MAX_ROUNDS,
    store: str | None = None,
    resume: bool = False,
    materialized: bool = False,
) -> Fitted:
    """Fit k-medoids, optionally persisting every round to ``store`` and resuming from it.

    On resume the last completed round is read back; when its medoids
    changed nothing the fit is already converged, otherwise the rounds
    continue from it, so no round is repeated or skipped.
    """
    if not materialized:
        matrix = materialize(matrix)
    entities = materialize(entities)
    start, current, done = 0, sorted(seeds), None
    if store is not None:
        rounds = read_rounds(spark, store) if resume else {}
        if rounds:
            start = max(rounds)
            current = [(p, m) for p, m, _ in rounds[start]]
            if start > 0 and not any(c for _, _, c in rounds[start]):
                done = FitResult(current, start, True, [current])
        else:
            write_round(spark, store, 0, current, {p for p, _ in current})

    def persist(r: int, meds: list[tuple[int, str]], changed: bool) -> None:
        if store is not None:
            before = dict(previous[-1])
            write_round(spark, store, r, meds, {p for p, m in meds if before.get(p) != m} if changed else set())
        previous.append(meds)

    previous = [current]
    result = done or kmedoids.fit(spark, entities, current, matrix, rules, max_iter, persist, start)
    final = kmedoids.medoid_frame(spark, result.medoids)
    assignment = kmedoids.assign(entities, final, matrix, "standard" if rules == "standard" else rules)
    return Fitted(result, assignment.select("airport", "medoid", "pos", "distance"))


def _given_fit(spark: SparkSession, tables_dir: str, list_name: str = SEEDS, **kw) -> Fitted:
    matrix = inputs.given_matrix(spark, tables_dir)
    seeds = inputs.seed_list(spark, tables_dir, list_name)
    entities = kmedoids.entity_frame(matrix, kmedoids.medoid_frame(spark, seeds))
    return fit_medoids(spark, matrix, seeds, entities, **kw)


def _given_round_inputs(spark: SparkSession, tables_dir: str, with_seeds: bool = True):
    matrix = inputs.given_matrix(spark, tables_dir)
    seeds = inputs.seeds(spark, tables_dir, SEEDS)
    entities = kmedoids.entity_frame(matrix, seeds if with_seeds else None)
    return matrix, seeds, entities


def medoid_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seeds_k8 medoid of every matrix airport under the standard rules."""
    matrix, seeds, entities = _given_round_inputs(spark, tables_dir)
    return kmedoids.assign(entities, seeds, matrix, "standard").select("airport", "medoid", "pos", "distance")


def medoid_candidate_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every candidate medoid within its cluster after the standard assignment."""
    matrix, seeds, entities = _given_round_inputs(spark, tables_dir)
    assignment = kmedoids.assign(entities, seeds, matrix, "standard")
    costs = kmedoids.candidate_costs(kmedoids.candidates(assignment, seeds, "standard"), matrix)
    return costs.join(seeds, "pos").select("pos", "medoid", "candidate", "cost")


def kmedoids_step_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One standard k-medoids round from the seeds_k8 medoids."""
    matrix, seeds, entities = _given_round_inputs(spark, tables_dir)
    return kmedoids.step(entities, seeds, matrix, "standard")


def kmedoids_step_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-medoids round under the legacy rules, from the seeds_k8 medoids."""
    matrix, seeds, entities = _given_round_inputs(spark, tables_dir, with_seeds=False)
    return kmedoids.step(entities, seeds, matrix, "legacy").select("pos", "old_medoid", "medoid", "cost", "changed")


def write_fit(spark: SparkSession, fitted: Fitted, out: str) -> None:
    """Final medoids one per line, cluster member lines, and a rounds/converged report."""
    meds = kmedoids.medoid_frame(spark, fitted.result.medoids).coalesce(1).orderBy("pos")
    write_lines(meds, "medoid", f"{out}/medoids", single_file=True)
    lines = classify.cluster_label_lines(fitted.assignment).coalesce(1).orderBy("pos")
    write_lines(lines, "line", f"{out}/clusters", single_file=True)
    report = spark.createDataFrame(
        [(fitted.result.rounds, fitted.result.converged)], "rounds int, converged boolean"
    )
    write_csv_text(report.coalesce(1), f"{out}/report")


def kmedoids_fit_standard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standard k-medoids from seeds_k8 on the matrix file, repeated until no medoid changes (at most 20 rounds).

    Writes the final medoids one per line, the cluster member lines and the
    rounds/converged report; returns the final assignment.
    """
    out = out_dir or fresh_dir(spark, "kmedoids_fit_standard")
    fitted = _given_fit(spark, tables_dir, store=f"{out}/rounds")
    write_fit(spark, fitted, out)
    return fitted.assignment


def kmedoids_fit_legacy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy-rule rounds from seeds_k8, until no change or 20 rounds; each round in its own folder.

    Columns: pos, medoid, rounds, converged.
    """
    out = out_dir or fresh_dir(spark, "kmedoids_fit_legacy")
    matrix = inputs.given_matrix(spark, tables_dir)
    seeds = inputs.seed_list(spark, tables_dir, SEEDS)
    fitted = fit_medoids(
        spark, matrix, seeds, kmedoids.entity_frame(matrix), rules="legacy", store=f"{out}/rounds"
    )
    res = fitted.result
    rows = [(p, m, res.rounds, res.converged) for p, m in res.medoids]
    return spark.createDataFrame(rows, "pos int, medoid string, rounds int, converged boolean")


def kmedoids_resume_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None, stop_after: int = 1) -> DataFrame:
    """Stop the standard fit after round ``stop_after``, then resume it from the persisted rounds.

    The first run is capped at ``stop_after`` rounds and writes every round;
    the second run finds the last completed round in the same folder and
    continues from it.  Returns the final assignment of the resumed run.
    """
    out = out_dir or fresh_dir(spark, "kmedoids_resume_after_stop")
    store = f"{out}/rounds"
    _given_fit(spark, tables_dir, store=store, max_iter=stop_after)
    fitted = _given_fit(spark, tables_dir, store=store, resume=True)
    write_fit(spark, fitted, f"{out}/final")
    return fitted.assignment


def kmedoids_total_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and summed member-to-medoid distance of every final standard cluster."""
    fitted = _given_fit(spark, tables_dir)
    return kmedoids.total_cost(fitted.assignment).select("pos", "medoid", "members", "cost")


def kmedoids_seed_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard fits for seeds_k4, seeds_k8 and seeds_k12, run in the same rounds and compared by total cost."""
    matrix = materialize(inputs.given_matrix(spark, tables_dir))
    seeds = {name: inputs.seed_list(spark, tables_dir, name) for name in inputs.SEED_LISTS}
    starts = kmedoids.start_frame(spark, seeds)
    in_matrix = kmedoids.entity_frame(matrix).crossJoin(starts.select(START).distinct())
    entities = materialize(in_matrix.unionByName(starts.select(START, F.col("medoid").alias("airport"))).distinct())
    results = kmedoids.fit_together(spark, entities, seeds, matrix, max_iter=MAX_ROUNDS)
    final = kmedoids.start_frame(spark, {name: result.medoids for name, result in results.items()})
    costs = kmedoids.total_cost(kmedoids.assign(entities, final, matrix)).groupBy(START).agg(F.sum("cost").alias("cost"))
    total = {r[START]: r["cost"] for r in costs.collect()}
    rows = [(name, len(seeds[name]), r.rounds, r.converged, float(total.get(name) or 0.0)) for name, r in results.items()]
    return spark.createDataFrame(rows, "list_name string, k int, rounds int, converged boolean, total_cost double")


def medoid_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silhouette of every airport in the final standard clustering from seeds_k8."""
    fitted = _given_fit(spark, tables_dir)
    return kmedoids.silhouette(fitted.assignment, materialize(inputs.given_matrix(spark, tables_dir)))


def cluster_membership_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Member lists of the fitted clusters in the cluster-line format, also written one line per cluster."""
    out = out_dir or fresh_dir(spark, "cluster_membership_lists")
    fitted = _given_fit(spark, tables_dir)
    lines = classify.cluster_label_lines(fitted.assignment)
    write_lines(lines.orderBy("pos"), "line", out)
    return lines


def flight_clusters(spark: SparkSession, tables_dir: str, list_name: str = "seeds_k4") -> tuple[Fitted, DataFrame]:
    """Standard k-medoids over the flight matrix, from ``list_name``; returns the fit and the matrix."""
    records = inputs.flight_records(spark, tables_dir)
    matrix = materialize(flight_matrix(spark, tables_dir))
    seeds = inputs.seed_list(spark, tables_dir, list_name)
    entities = flights.airport_list(records).unionByName(
        kmedoids.medoid_frame(spark, seeds).select(F.col("medoid").alias("airport"))
    ).distinct()
    return fit_medoids(spark, matrix, seeds, entities, materialized=True), matrix


def flights_to_clusters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Airports clustered by weather-delay history: flight matrix, then standard k-medoids from seeds_k4.

    Writes the final medoids and the cluster member lines; returns the final assignment.
    """
    out = out_dir or fresh_dir(spark, "flights_to_clusters")
    fitted, _ = flight_clusters(spark, tables_dir)
    write_fit(spark, fitted, out)
    return fitted.assignment


def cluster_stability_by_year(spark: SparkSession, tables_dir: str, list_name: str = "seeds_k4") -> DataFrame:
    """Standard k-medoids on every year's delay matrix from the same seeds, compared year to year.

    The matrices of all years are built in one grouped plan, and all years are
    fitted in the same rounds.  One row per year: rounds, converged,
    total_cost (summed member-to-medoid distance) and same_medoid_share, the
    share of airports assigned to the same medoid as in the previous year
    (null for the first year).
    """
    records = inputs.flight_records(spark, tables_dir)
    series = flights.hourly_delay(flights.delay_events(records), with_parts=True)
    domain = materialize(flights.airport_list(records))
    yearly = distance.distance_matrix_by(series, domain, "year")
    yearly = materialize(yearly.select(F.col("year").cast("string").alias(START), "a", "b", "distance"))
    seeds = inputs.seed_list(spark, tables_dir, list_name)
    years = sorted((r[START] for r in yearly.select(START).distinct().collect()), key=int)
    starts = kmedoids.start_frame(spark, {year: seeds for year in years})
    codes = domain.unionByName(starts.select(F.col("medoid").alias("airport"))).distinct()
    entities = materialize(codes.crossJoin(starts.select(START).distinct()))
    results = kmedoids.fit_together(spark, entities, {year: seeds for year in years}, yearly, max_iter=MAX_ROUNDS)
    final = kmedoids.start_frame(spark, {year: result.medoids for year, result in results.items()})
    assignment = materialize(kmedoids.assign(entities, final, yearly))
    costs = kmedoids.total_cost(assignment).groupBy(START).agg(F.sum("cost").alias("total_cost"))
    earlier = spark.createDataFrame(list(zip(years[1:], years)), f"{START} string, earlier string")
    previous = assignment.select(F.col(START).alias("earlier"), "airport", F.col("medoid").alias("medoid_before"))
    same = F.avg((F.col("medoid") == F.col("medoid_before")).cast("double")).alias("same_medoid_share")
    shares = assignment.join(earlier, START).join(previous, ["earlier", "airport"]).groupBy(START).agg(same)
    rounds = [(year, result.rounds, result.converged) for year, result in results.items()]
    return (
        spark.createDataFrame(rounds, f"{START} string, rounds int, converged boolean")
        .join(costs, START, "left")
        .join(shares, START, "left")
        .select(F.col(START).cast("int").alias("year"), "rounds", "converged", F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"), "same_medoid_share")
    )
