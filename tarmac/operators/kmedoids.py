"""K-medoids clustering over a distance matrix.

Entities are codes, the matrix is an edge table ``(a, b, distance)`` with
``a < b``, and a pair missing from the matrix counts as distance 0.  Medoids
are an ordered table ``(pos, medoid)``; order breaks ties.

One round assigns every entity to its nearest medoid, then elects in every
cluster the candidate with the smallest summed distance to the rest of the
cluster.  Two rule sets exist:

``standard``
    A medoid stays in its own cluster; every other entity joins the nearest
    medoid (ties to the highest position).  The cheapest candidate wins, ties
    kept by the incumbent, else the smallest code.  k never shrinks and the
    total cost never rises, so the rounds end.
``legacy``
    Every entity, medoids included, joins the nearest medoid other than
    itself, so a medoid sits in another medoid's cluster while still being a
    candidate in its own.  On a cost tie the incumbent loses and the largest
    other code wins.  A medoid nobody joined disappears, and a code elected by
    two clusters is kept at the lower position.  These rules can cycle.

Every round is a distributed query.  Assignment joins the matrix with the table
of medoids and aggregates per entity; costs stream the matrix through the
candidate table and aggregate per candidate.  Only the new medoids return to the
driver between rounds, as a table whose size the planner knows, so the plan
stays the same for any number of them.  Costs are summed as decimals, so the
election does not depend on summation order.

Several fits can run in the same rounds.  Medoids and entities then have a
column ``start`` that names the fit, and so has the matrix if every fit has its
own; results come with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Holds a double's digits down to 1e-18; sums of such values are exact in any order.
EXACT = "decimal(38,18)"
RULES = ("standard", "legacy")

# Names the fit a row belongs to, where several run together.
START = "start"
MEDOID_SCHEMA = StructType([StructField("pos", IntegerType(), False), StructField("medoid", StringType(), False)])


def _check_rules(rules: str) -> None:
    if rules not in RULES:
        raise ValueError(f"rules must be one of {RULES}, not {rules!r}")


def exact_sum(distance: F.Column) -> F.Column:
    """Sum of doubles that is the same for every order of the rows, as a decimal."""
    return F.sum(distance.cast(EXACT)).cast(EXACT)


def medoid_frame(spark: SparkSession, medoids: list[tuple[int, str]]) -> DataFrame:
    """A medoid table from ``(pos, code)`` pairs held by the driver (k rows), as local data of known size."""
    positions, codes = [int(p) for p, _ in medoids], [str(m) for _, m in medoids]
    table = pa.table({"pos": pa.array(positions, pa.int32()), "medoid": pa.array(codes, pa.string())})
    return spark.createDataFrame(table, MEDOID_SCHEMA)


def entity_frame(matrix: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """All codes of the matrix, plus the seed codes when given: ``(airport)``."""
    ends = matrix.select(F.explode(F.array("a", "b")).alias("airport"))
    if seeds is not None:
        ends = ends.unionByName(seeds.select(F.col("medoid").alias("airport")))
    return ends.distinct()


def _medoid_table(spark: SparkSession, medoids) -> DataFrame:
    return medoid_frame(spark, medoids) if isinstance(medoids, list) else medoids


def _start(df: DataFrame) -> list[str]:
    """The column that names the fit, if ``df`` has it."""
    return [START] if START in df.columns else []


def directed_edges(matrix: DataFrame) -> DataFrame:
    """Every edge in both directions, ``(entity, other, distance)``, from one pass over the matrix."""
    both = F.array(
        F.struct(F.col("a").alias("entity"), F.col("b").alias("other"), F.col("distance")),
        F.struct(F.col("b").alias("entity"), F.col("a").alias("other"), F.col("distance")),
    )
    return matrix.select(*_start(matrix), F.inline(both))


def assign(entities: DataFrame, medoids, matrix: DataFrame, rules: str = "standard") -> DataFrame:
    """Nearest medoid of every entity: ``(airport, pos, medoid, distance)``.

    Distances to medoids come from the edges touching a medoid; a medoid with
    no edge to the entity is at distance 0.  Ties go to the highest position.
    Under ``standard`` a medoid is assigned to itself at distance 0; under
    ``legacy`` an entity never picks itself.  ``medoids`` is a medoid table or
    a list of ``(pos, code)``.
    """
    _check_rules(rules)
    medoids = _medoid_table(entities.sparkSession, medoids)
    start = _start(medoids)
    none = F.lit(None)
    linked = directed_edges(matrix).join(medoids.withColumnRenamed("medoid", "other"), [*_start(matrix), "other"])
    rows = (
        linked.select(*start, F.col("entity").alias("airport"), "pos", "distance", none.cast("int").alias("own"))
        .unionByName(entities.select(*start, "airport"), allowMissingColumns=True)
        .unionByName(medoids.select(*start, F.col("medoid").alias("airport"), F.col("pos").alias("own")), allowMissingColumns=True)
    )
    per_entity = rows.groupBy(*start, "airport").agg(
        # smallest distance first, then the highest position
        F.min(F.when(F.col("pos").isNotNull(), F.struct("distance", (-F.col("pos")).alias("neg_pos")))).alias("best"),
        F.collect_set("pos").alias("linked"),
        F.max("own").alias("own"),
        F.count_if(F.col("own").isNull()).alias("rows"),
    )
    # One row per fit with all its positions; entities without an edge to one of them are at distance 0.
    positions = medoids.groupBy(*start).agg(F.collect_list("pos").alias("all"))
    per_entity = per_entity.where("rows > 0")
    placed = per_entity.join(positions, start) if start else per_entity.crossJoin(positions)
    own = F.col("own")
    unlinked = F.array_except("all", "linked")
    if rules == "legacy":
        unlinked = F.array_except(unlinked, F.array(F.coalesce(own, F.lit(-1))))
    zero_pick = F.array_max(unlinked)
    zero_best = F.when(zero_pick.isNotNull(), F.struct(F.lit(0.0).alias("distance"), (-zero_pick).alias("neg_pos")))
    best = F.least(F.col("best"), zero_best)
    if rules == "standard":
        best = F.when(own.isNotNull(), F.struct(F.lit(0.0).alias("distance"), (-own).alias("neg_pos"))).otherwise(best)
    picked = placed.select(*start, "airport", best.alias("pick")).where(F.col("pick").isNotNull())
    pos = (-F.col("pick.neg_pos")).cast("int").alias("pos")
    chosen = picked.select(*start, "airport", pos, F.col("pick.distance").alias("distance"))
    return chosen.join(medoids, [*start, "pos"]).select(*start, "airport", "pos", "medoid", "distance")


def candidates(assignment: DataFrame, medoids, rules: str = "standard") -> DataFrame:
    """Candidates of every cluster: its medoid plus the entities assigned to it, ``(pos, candidate)``.

    Under ``legacy`` only clusters that received an entity have candidates.
    """
    _check_rules(rules)
    cluster = [*_start(assignment), "pos"]
    members = assignment.select(*cluster, F.col("airport").alias("candidate"))
    if rules == "standard":
        return members
    medoids = _medoid_table(assignment.sparkSession, medoids)
    incumbents = members.select(*cluster).distinct().join(medoids.withColumnRenamed("medoid", "candidate"), cluster)
    return members.unionByName(incumbents).distinct()


def candidate_costs(cands: DataFrame, matrix: DataFrame) -> DataFrame:
    """Summed distance of every candidate to the other candidates of its cluster.

    Columns: pos, candidate, exact_cost (decimal), cost.  Edges
    inside a cluster are found by matching both endpoints of every matrix edge
    to the candidate table on the same position, so no member x member product
    is formed.  The candidate table has one row per entity, so adaptive
    execution broadcasts it and the matrix is streamed without a shuffle;
    missing pairs add 0 and a lone candidate costs 0.
    """
    cluster = [*_start(cands), "pos"]
    ca = cands.select(*cluster, F.col("candidate").alias("a"))
    cb = cands.select(*cluster, F.col("candidate").alias("b"))
    inner = matrix.join(ca, [*_start(matrix), "a"]).join(cb, ["b", *cluster])
    sides = inner.select(*cluster, F.explode(F.array("a", "b")).alias("candidate"), "distance")
    zero = cands.select(*cluster, "candidate", F.lit(0.0).alias("distance"))
    sums = sides.unionByName(zero).groupBy(*cluster, "candidate").agg(exact_sum(F.col("distance")).alias("exact_cost"))
    return sums.withColumn("cost", F.col("exact_cost").cast("double"))


def elect(costs: DataFrame, medoids, rules: str = "standard") -> DataFrame:
    """New medoid of every cluster: ``(pos, old_medoid, medoid, cost, members, changed)``.

    Top-1 per cluster is a grouped min over a struct, which aggregates
    partially before the shuffle, so one large cluster never lands whole in a
    single task.
    """
    _check_rules(rules)
    start = _start(costs)
    medoids = _medoid_table(costs.sparkSession, medoids)
    scored = costs.join(medoids.withColumnRenamed("medoid", "old_medoid"), [*start, "pos"])
    incumbent = (F.col("candidate") == F.col("old_medoid")).cast("int")
    if rules == "standard":
        # lowest cost, then the incumbent, then the smallest code
        key = F.struct(F.col("exact_cost"), (1 - incumbent).alias("tie"), F.col("candidate"))
        agg = F.min(key)
    else:
        # lowest cost, then any non-incumbent, then the largest code
        key = F.struct((-F.col("exact_cost")).alias("neg_cost"), (-incumbent).alias("tie"), F.col("candidate"))
        agg = F.max(key)
    won = scored.groupBy(*start, "pos", "old_medoid").agg(agg.alias("w"), F.count(F.lit(1)).alias("members"))
    cost = F.col("w.exact_cost") if rules == "standard" else -F.col("w.neg_cost")
    out = won.select(
        *start,
        "pos",
        "old_medoid",
        F.col("w.candidate").alias("medoid"),
        cost.cast("double").alias("cost"),
        "members",
    ).withColumn("changed", F.col("medoid") != F.col("old_medoid"))
    if rules == "legacy":
        # Clusters that elect the same code merge; the merged one changed if any of them did.
        merged = out.groupBy(*start, "medoid").agg(F.min("pos").alias("pos"), F.max("changed").alias("changed"))
        out = out.drop("changed").join(merged, [*start, "medoid", "pos"])
    return out.select(*start, "pos", "old_medoid", "medoid", "cost", "members", "changed")


def step(entities: DataFrame, medoids, matrix: DataFrame, rules: str = "standard") -> DataFrame:
    """One k-medoids round: ``(pos, old_medoid, medoid, cost, members, changed)``.

    ``medoids`` is a medoid table or a list of ``(pos, code)``.
    """
    medoids = _medoid_table(entities.sparkSession, medoids)
    assignment = assign(entities, medoids, matrix, rules)
    costs = candidate_costs(candidates(assignment, medoids, rules), matrix)
    return elect(costs, medoids, rules)


@dataclass
class FitResult:
    """Outcome of a k-medoids fit: final medoids as ``(pos, code)``, rounds run and convergence."""

    medoids: list[tuple[int, str]]
    rounds: int
    converged: bool
    history: list[list[tuple[int, str]]]


def fit(
    spark: SparkSession,
    entities: DataFrame,
    seeds: list[tuple[int, str]],
    matrix: DataFrame,
    rules: str = "standard",
    max_iter: int | None = 20,
    on_round=None,
    start_round: int = 0,
) -> FitResult:
    """Repeat ``step`` from ``seeds`` until a round changes no medoid or ``max_iter`` rounds ran (``None``: no limit).

    ``matrix`` and ``entities`` should be materialized by the caller, since
    every round reads them.  ``on_round(r, medoids, changed)`` is called after
    each completed round, for example to persist the medoids; ``start_round``
    resumes a fit whose rounds up to that number already completed with
    ``seeds`` as their result.
    """
    _check_rules(rules)
    current = sorted((int(p), str(m)) for p, m in seeds)
    history = [current]
    rounds, converged = start_round, False
    while current and (max_iter is None or rounds < max_iter):
        result = step(entities, current, matrix, rules).select("pos", "medoid", "changed").collect()
        rounds += 1
        new = sorted((int(r["pos"]), str(r["medoid"])) for r in result)
        changed = any(bool(r["changed"]) for r in result)
        if on_round is not None:
            on_round(rounds, new, changed)
        history.append(new)
        current = new
        if not changed:
            converged = True
            break
    return FitResult(current, rounds, converged, history)


def fit_together(
    spark: SparkSession,
    entities: DataFrame,
    seeds: dict[str, list[tuple[int, str]]],
    matrix: DataFrame,
    rules: str = "standard",
    max_iter: int = 20,
) -> dict[str, FitResult]:
    """One fit per entry of ``seeds``, all in the same rounds; each equals ``fit`` from its seeds.

    ``entities`` has the columns ``start`` (a key of ``seeds``) and ``airport``.
    ``matrix`` serves all fits, or has a column ``start`` too.  A fit that has
    converged takes no part in later rounds.
    """
    current = {start: sorted((int(p), str(m)) for p, m in meds) for start, meds in seeds.items()}
    results = {start: FitResult(meds, 0, False, [meds]) for start, meds in current.items()}
    running = {start for start, meds in current.items() if meds}
    for _ in range(max_iter):
        if not running:
            break
        medoids = start_frame(spark, {start: results[start].medoids for start in running})
        rows = step(entities.where(F.col(START).isin(*running)), medoids, matrix, rules).collect()
        for start in list(running):
            mine = [r for r in rows if r[START] == start]
            result = results[start]
            result.medoids = sorted((int(r["pos"]), str(r["medoid"])) for r in mine)
            result.history.append(result.medoids)
            result.rounds += 1
            result.converged = not any(r["changed"] for r in mine)
            if result.converged or not result.medoids:
                running.remove(start)
    return results


def start_frame(spark: SparkSession, medoids: dict[str, list[tuple[int, str]]]) -> DataFrame:
    """The medoids of several fits in one table: ``(start, pos, medoid)``."""
    rows = [(start, int(p), str(m)) for start, meds in medoids.items() for p, m in meds]
    starts, positions, codes = zip(*rows) if rows else ((), (), ())
    table = pa.table({START: pa.array(starts, pa.string()), "pos": pa.array(positions, pa.int32()), "medoid": pa.array(codes, pa.string())})
    return spark.createDataFrame(table, StructType([StructField(START, StringType(), False), *MEDOID_SCHEMA.fields]))


def total_cost(assignment: DataFrame) -> DataFrame:
    """Per-cluster size and summed distance of the members to their medoid."""
    return assignment.groupBy(*_start(assignment), "pos", "medoid").agg(
        F.count(F.lit(1)).alias("members"),
        exact_sum(F.col("distance")).cast("double").alias("cost"),
    )


def silhouette(assignment: DataFrame, matrix: DataFrame) -> DataFrame:
    """Silhouette of every entity under ``assignment`` (missing pairs at distance 0).

    For entity i, ``a`` is its mean distance to the other members of its
    cluster and ``b`` the smallest mean distance to the members of another
    cluster; the silhouette is ``(b - a) / max(a, b)``, 0 for a lone member
    or when both are 0.  Distance sums per (entity, cluster) come from the
    matrix edges, and missing pairs add 0, so dividing by cluster sizes gives
    the means without forming member pairs.  A cluster the entity has no edge
    into has mean 0, which makes ``b`` 0.
    """
    member = assignment.select("airport", "pos", "medoid")
    sizes = member.groupBy("pos").agg(F.count(F.lit(1)).alias("size"))
    k = sizes.count()
    ends = matrix.select(F.col("a").alias("i"), F.col("b").alias("j"), "distance").unionByName(
        matrix.select(F.col("b").alias("i"), F.col("a").alias("j"), "distance")
    )
    to_cluster = (
        ends.join(member.select(F.col("airport").alias("j"), F.col("pos").alias("cpos")), "j")
        .groupBy("i", "cpos")
        .agg(F.sum("distance").alias("dsum"))
        .join(sizes.select(F.col("pos").alias("cpos"), "size"), "cpos")
    )
    own = member.select(F.col("airport").alias("i"), F.col("pos").alias("own_pos"), "medoid").join(
        sizes.select(F.col("pos").alias("own_pos"), F.col("size").alias("own_size")), "own_pos"
    )
    linked = own.join(to_cluster, "i", "left")
    same = F.col("cpos") == F.col("own_pos")
    other = F.col("cpos") != F.col("own_pos")
    per = linked.groupBy("i", "own_pos", "medoid", "own_size").agg(
        F.sum(F.when(same, F.col("dsum"))).alias("own_sum"),
        F.min(F.when(other, F.col("dsum") / F.col("size"))).alias("b_linked"),
        F.count(F.when(other, F.lit(1))).alias("others_linked"),
    )
    a = F.when(F.col("own_size") > 1, F.coalesce(F.col("own_sum"), F.lit(0.0)) / (F.col("own_size") - 1)).otherwise(
        F.lit(0.0)
    )
    b = F.when(F.col("others_linked") < F.lit(k - 1), F.lit(0.0)).otherwise(F.col("b_linked"))
    scored = per.select("i", "medoid", "own_size", a.alias("a"), b.alias("b"))
    denom = F.greatest("a", "b")
    sil = (
        F.when((F.col("own_size") <= 1) | F.col("b").isNull() | (denom == 0), F.lit(0.0))
        .otherwise((F.col("b") - F.col("a")) / denom)
    )
    return scored.select(F.col("i").alias("airport"), "medoid", sil.alias("silhouette"))
