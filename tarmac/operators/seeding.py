"""Starting medoids chosen from a distance matrix, one at a time by total cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.kmedoids import exact_sum


def greedy_medoids(edges: DataFrame, k: int) -> list[tuple[int, str, float]]:
    """Up to ``k`` medoids as ``(pos, medoid, total_cost)``, each the best addition to those before it.

    ``edges`` holds every matrix edge in both directions (``kmedoids.directed_edges``)
    and should be materialized.  The total cost is the sum over all entities
    of the distance to the nearest chosen medoid, where a missing pair has
    distance 0; ties go to the smallest code.

    An entity costs something only while it has an edge to every medoid chosen
    so far, so each step joins just those entities to their edges and sums per
    candidate.  One row per step reaches the driver.
    """
    chosen: list[tuple[int, str, float]] = []
    codes: list[str] = []
    # A candidate without such an edge costs nothing, so every code takes part with a zero.
    zero = edges.select(F.col("other").alias("candidate"), F.lit(0.0).alias("cost"))
    while len(chosen) < k:
        if codes:
            near = (
                edges.where(F.col("other").isin(codes) & ~F.col("entity").isin(codes))
                .groupBy("entity")
                .agg(F.min("distance").alias("nearest"), F.count(F.lit(1)).alias("links"))
                .where(F.col("links") == len(codes))
            )
            costs = edges.join(near, "entity").select(
                F.col("other").alias("candidate"), F.least("distance", "nearest").alias("cost")
            )
        else:
            costs = edges.select(F.col("other").alias("candidate"), F.col("distance").alias("cost"))
        totals = costs.unionByName(zero).where(~F.col("candidate").isin(codes)).groupBy("candidate")
        best = (
            totals.agg(exact_sum(F.col("cost")).alias("total"))
            .agg(F.min(F.struct("total", "candidate")).alias("best"))
            .first()["best"]
        )
        if best is None:
            break
        codes.append(best["candidate"])
        chosen.append((len(codes), best["candidate"], float(best["total"])))
    return chosen
