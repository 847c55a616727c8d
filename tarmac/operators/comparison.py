"""How an entity's delays compare with those of its cluster, and with where it lies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.kmedoids import EXACT


def against_peers(daily: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each member's daily mean beside the plain mean of the other members of its cluster.

    ``daily`` has ``year``, ``month``, ``day``, ``airport`` and ``mean_delay``;
    ``clusters`` has ``cluster`` and ``member``, where a repeated member counts
    once.  Adds ``peers``, the other members with a value on that date, and
    ``peer_delay``, null without peers.  A date of a cluster holds at most one
    row per member.
    """
    members = clusters.select("cluster", F.col("member").alias("airport")).distinct()
    date = Window.partitionBy("cluster", "year", "month", "day")
    own = F.col("mean_delay").cast(EXACT)
    # Exact sums, so that taking the own value out leaves nothing of it.
    others = (F.sum(own).over(date) - own).cast("double")
    peers = F.count(F.lit(1)).over(date) - 1
    return daily.join(members, "airport").select(
        "cluster", "airport", "year", "month", "day", "mean_delay", peers.alias("peers"),
        F.when(peers > 0, others / peers).alias("peer_delay"),
    )


def arc(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two positions in degrees, on a sphere of radius 1."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    h = F.pow(F.sin((lat1 - lat2) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon1 - lon2) / 2), 2)
    return 2 * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def distance_and_geography(matrix: DataFrame, places: DataFrame) -> DataFrame:
    """Per entity, the Pearson correlation of matrix distance and great-circle distance over its pairs.

    ``places`` has ``code``, ``latitude`` and ``longitude``; entities without a
    position are left out.  Columns: ``airport``, ``pairs``, ``correlation``
    (null if either distance never varies).
    """
    known = places.select("code", "latitude", "longitude").dropna()
    first = known.select(F.col("code").alias("a"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"))
    second = known.select(F.col("code").alias("b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"))
    flown = arc(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    pairs = matrix.join(first, "a").join(second, "b").select("a", "b", F.col("distance").alias("x"), flown.alias("y"))
    varies = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        pairs.select(F.explode(F.array("a", "b")).alias("airport"), "x", "y")
        .groupBy("airport")
        .agg(F.count(F.lit(1)).alias("pairs"), F.when(varies, correlation).alias("correlation"))
    )
