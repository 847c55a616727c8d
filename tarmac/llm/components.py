"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``, both of one sortable type).

    ``root`` is the smallest node that can be reached.  Links to oneself,
    repeated links and links with a null are allowed and change nothing,
    except that a node linked only to itself is its own root.

    Every round lets each node point all its larger neighbours, then all its
    smaller ones, to the smallest node it knows.  Chains halve in length, so
    the rounds grow with the logarithm of the longest chain.  Minima are taken
    by grouped aggregation before the joins, so a hub's links are never
    gathered in one task.
    """
    links = stored(links.select("a", "b").dropna(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = stored(_descending(links), "links")
    state = _state(edges)
    while True:
        edges = stored(_point_smaller(_point_larger(edges)), "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )


def _descending(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return (
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.pmod(F.xxhash64("b", "a"), F.lit(1 << 20)))).first()
    return tuple(row)


def _point_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours now point to the smallest node of its neighbourhood."""
    smallest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = edges.withColumnRenamed("b", "node").join(smallest, "node", "left")
    own = smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return moved.select("a", F.coalesce("low", "node").alias("b")).union(own).distinct()


def _point_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours now point to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    joined = edges.join(smallest, "a")
    return _descending(joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest))
