"""Distance-matrix tables: loading a matrix file, pair lookups and matrix reports.

A matrix is an edge table ``(a, b, distance)`` with ``a < b`` in binary
order and no diagonal: an undirected weighted graph over entity codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import canonical_pair, parse_number


def current_pairs(matrix_lines: DataFrame) -> DataFrame:
    """One distance per unordered pair; the last line by ``(source_file, line_no)`` wins.

    Self pairs are ignored and ``b, a`` lines are folded onto ``a, b``.
    """
    lo, hi = canonical_pair("a", "b")
    lines = matrix_lines.where(F.col("a") != F.col("b")).select(
        lo.alias("a"), hi.alias("b"), "distance", "source_file", "line_no"
    )
    return lines.groupBy("a", "b").agg(
        F.max_by("distance", F.struct("source_file", "line_no")).alias("distance")
    )


def matrix_entities(matrix: DataFrame, column: str = "airport") -> DataFrame:
    """Every code appearing in a matrix, once."""
    return matrix.select(F.explode(F.array("a", "b")).alias(column)).distinct()


def both_directions(matrix: DataFrame) -> DataFrame:
    """Each edge as two directed rows ``(src, dst, distance)``."""
    return matrix.select(F.col("a").alias("src"), F.col("b").alias("dst"), "distance").unionByName(
        matrix.select(F.col("b").alias("src"), F.col("a").alias("dst"), "distance")
    )


def pair_lookup(matrix: DataFrame) -> DataFrame:
    """Every pair ``a < b`` of matrix entities with its distance, 0.0 when absent; ``present`` flags it.

    The output is all N(N-1)/2 pairs by definition.  The entity list has one
    row per code, so the pair enumeration is a theta join of that list with
    itself; edges are then matched by an equi join on the pair.
    """
    ents = matrix_entities(matrix, "code")
    pairs = ents.alias("l").join(ents.alias("r"), F.col("l.code") < F.col("r.code")).select(
        F.col("l.code").alias("a"), F.col("r.code").alias("b")
    )
    joined = pairs.join(matrix.withColumn("present", F.lit(True)), ["a", "b"], "left")
    return joined.select(
        "a", "b", F.coalesce("distance", F.lit(0.0)).alias("distance"), F.coalesce("present", F.lit(False)).alias("present")
    )


def lookup_distance(pairs: DataFrame, x: str, y: str, matrix: DataFrame, out: str = "distance") -> DataFrame:
    """Attach the symmetric distance of columns ``x`` and ``y`` to ``pairs``; a missing pair is 0.0.

    Equal codes get 0.0 too.
    """
    lo, hi = canonical_pair(x, y)
    keyed = pairs.withColumn("_lo", lo).withColumn("_hi", hi)
    edges = matrix.select(F.col("a").alias("_lo"), F.col("b").alias("_hi"), F.col("distance").alias(out))
    return keyed.join(edges, ["_lo", "_hi"], "left").withColumn(out, F.coalesce(F.col(out), F.lit(0.0))).drop("_lo", "_hi")


def nearest_neighbours(matrix: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` nearest other airports of every matrix airport, ranked by distance then code."""
    edges = both_directions(matrix)
    w = Window.partitionBy("src").orderBy("distance", "dst")
    ranked = edges.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("src").alias("airport"), "rank", F.col("dst").alias("neighbour"), "distance")


def closest_pairs(matrix: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` closest pairs, ranked by distance then a then b."""
    order = [F.col("distance").asc(), F.col("a").asc(), F.col("b").asc()]
    top = matrix.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "a", "b", "distance")


def pairs_with(matrix: DataFrame, hub: DataFrame) -> DataFrame:
    """Edges touching the single code in ``hub(hub)``: ``(hub, other, distance)``."""
    left = matrix.join(hub, F.col("a") == F.col("hub")).select("hub", F.col("b").alias("other"), "distance")
    right = matrix.join(hub, F.col("b") == F.col("hub")).select("hub", F.col("a").alias("other"), "distance")
    return left.unionByName(right)


def matrix_summary(matrix: DataFrame) -> DataFrame:
    """Pair count, distinct codes and distance range of a matrix, as one row."""
    # Each edge is seen twice, once per endpoint; the distance statistics use
    # only the first copy, the code count uses both.
    ends = matrix.select(
        "distance", F.posexplode(F.array("a", "b")).alias("end", "code")
    )
    first = F.col("end") == 0
    return ends.agg(
        F.count_if(first).alias("pairs"),
        F.count_distinct("code").alias("airports"),
        F.min(F.when(first, F.col("distance"))).alias("min_distance"),
        F.max(F.when(first, F.col("distance"))).alias("max_distance"),
        F.avg(F.when(first, F.col("distance"))).alias("mean_distance"),
    )


def pairs_from_text(lines: DataFrame) -> DataFrame:
    """One distance per unordered pair from numbered text lines ``code,code,distance``.

    ``lines`` has ``source_file``, ``line_no`` and ``line``.  A carriage return
    that ends a line is dropped and codes are kept as written.  Empty lines and
    lines without a distance set nothing; of the others the last one wins.
    """
    fields = F.split(F.regexp_replace("line", "\r$", ""), ",")
    typed = lines.select(
        "source_file",
        "line_no",
        F.get(fields, F.lit(0)).alias("a"),
        F.get(fields, F.lit(1)).alias("b"),
        parse_number(F.get(fields, F.lit(2))).alias("distance"),
    )
    return current_pairs(typed.where(F.col("distance").isNotNull()))
