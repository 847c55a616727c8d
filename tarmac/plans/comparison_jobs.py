"""Jobs that set delays and labels beside something known: cluster peers, the map, the airport's own cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import classify, comparison, flights
from tarmac.plans import inputs
from tarmac.plans.classify_jobs import RADIUS
from tarmac.plans.hygiene_jobs import MATRIX_PAIRS_CTE
from tarmac.plans.matrix_jobs import FLIGHTS_TO_DISTANCE_MATRIX_SQL, flight_matrix
from tarmac.plans.series_jobs import EVENTS_CTE

_MEMBERS_CTE = """
members AS (
  SELECT DISTINCT cluster, member FROM (
    SELECT members AS cluster, unnest(string_split(members, ',')) AS member FROM cluster_lines
  ) WHERE member <> ''
)"""

DELAY_AGAINST_CLUSTER_PEERS_SQL = "WITH" + EVENTS_CTE + "," + _MEMBERS_CTE + """,
daily AS (
  SELECT m.cluster, e.airport, year, month, day, sum(delay) / count(*) AS mean_delay
  FROM ev e JOIN members m ON m.member = e.airport GROUP BY ALL
)
SELECT x.cluster, x.airport, x.year, x.month, x.day, x.mean_delay,
       count(y.airport) AS peers, avg(y.mean_delay) AS peer_delay
FROM daily x LEFT JOIN daily y
  ON (x.cluster, x.year, x.month, x.day) = (y.cluster, y.year, y.month, y.day) AND x.airport <> y.airport
GROUP BY ALL"""

DELAY_SIMILARITY_AND_GEOGRAPHY_SQL = "WITH matrix AS (" + FLIGHTS_TO_DISTANCE_MATRIX_SQL + """),
places AS (
  SELECT code, radians(latitude) AS lat, radians(longitude) AS lon FROM airports
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
  SELECT m.a, m.b, m.distance AS x,
         acos(least(1, greatest(-1, sin(p.lat) * sin(q.lat) + cos(p.lat) * cos(q.lat) * cos(p.lon - q.lon)))) AS y
  FROM matrix m JOIN places p ON p.code = m.a JOIN places q ON q.code = m.b
),
ends AS (SELECT a AS airport, x, y FROM pairs UNION ALL SELECT b, x, y FROM pairs)
SELECT airport, count(*) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ends GROUP BY airport"""

CLASSIFIER_HOLDOUT_CHECK_SQL = "WITH" + MATRIX_PAIRS_CTE + "," + _MEMBERS_CTE + """,
listed AS (
  SELECT cluster, unnest(string_split(cluster, ',')) AS member FROM (SELECT DISTINCT members AS cluster FROM cluster_lines)
),
codes AS (SELECT DISTINCT member AS airport FROM members),
votes AS (
  SELECT c.airport, l.cluster, count(p.a) AS votes
  FROM codes c CROSS JOIN listed l
  LEFT JOIN pairs p ON p.a = least(c.airport, l.member) AND p.b = greatest(c.airport, l.member) AND p.distance <= 5000
  GROUP BY c.airport, l.cluster
),
best AS (
  SELECT airport, cluster AS predicted FROM (
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY votes DESC, cluster) AS r FROM votes
  ) WHERE r = 1
)
SELECT m.cluster, b.predicted, count(*) AS airports
FROM members m JOIN best b ON b.airport = m.member GROUP BY m.cluster, b.predicted"""


def delay_against_cluster_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather delay of every clustered airport beside that of the others in its cluster."""
    daily = flights.daily_delay(inputs.events(spark, tables_dir))
    return comparison.against_peers(daily, inputs.cluster_members(spark, tables_dir))


def delay_similarity_and_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every airport, how closely its delay distances follow its distances on the map."""
    return comparison.distance_and_geography(flight_matrix(spark, tables_dir), inputs.airports(spark, tables_dir))


def classifier_holdout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the radius vote of the other members gives an airport back its own cluster."""
    clusters = inputs.cluster_members(spark, tables_dir)
    own = clusters.select("cluster", F.col("member").alias("airport")).distinct()
    labels = classify.radius_classify(own.select("airport"), clusters, inputs.given_matrix(spark, tables_dir), RADIUS)
    predicted = labels.select("airport", F.col("cluster").alias("predicted"))
    return own.join(predicted, "airport").groupBy("cluster", "predicted").agg(F.count(F.lit(1)).alias("airports"))
