"""Allow and block rules for page urls, matched by a sorted sweep over reversed hosts.

A rule names a host and a path prefix.  It covers the host and all its
subdomains, for paths that start with the prefix.  Written back to front
(``com.example.www.``), the hosts a rule covers form one interval of the sort
order, and intervals of different rules are either nested or disjoint.  A
sweep through the sorted hosts therefore only needs the stack of rules that
are open at each point; a host takes over the stack of the last boundary
before it, and its urls pick the longest rule on the stack whose path prefix
fits.  Everything runs on Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Sorts after every continuation of a reversed host that ends in a dot.
AFTER = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: subdomains share their parent's prefix."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_boundaries(rules: DataFrame) -> DataFrame:
    """The points where the set of open rules changes: ``at`` and the ``stack`` open from there on.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows with a null are
    ignored and repeated rules count once.  A stack holds the rules of one
    chain of parent domains, so it is as deep as a host has labels, times the
    path prefixes given for each.
    """
    rules = rules.select("host", "path", "verdict").dropna().groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    rules = rules.select(
        reversed_host(F.translate("host", UPPER, LOWER)).alias("opens"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.concat("host", "path").alias("rule"),
            F.col("path").alias("prefix"),
            F.col("verdict").alias("verdict"),
        ).alias("entry"),
    )
    points = rules.select(F.explode(F.array("opens", F.concat("opens", F.lit(AFTER)))).alias("at")).distinct()
    # Every boundary lies below the parents of its own host; looking those up by equality finds the open rules.
    labels = F.split(F.regexp_replace("at", rf"\.{AFTER}?$", ""), r"\.")
    depth = F.size(labels) - F.when(F.endswith("at", F.lit(AFTER)), 1).otherwise(0)
    parents = F.transform(
        F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>")),
        lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")),
    )
    open_at = points.select("at", F.explode_outer(parents).alias("opens")).join(rules, "opens", "left")
    return open_at.groupBy("at").agg(F.sort_array(F.collect_list("entry"), asc=False).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", lanes: int | None = None) -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rule`` is the longest rule (host and path together) that fits, written
    as host and path; without one it is null and ``verdict`` is ``default``.
    A url that is null or has no ``://`` has an empty host and path and fits
    no rule.  Other columns are ignored, repeated rows are kept.

    Only distinct hosts are swept, so a host with very many pages costs no
    more than any other.  ``lanes`` sweeps run side by side, each over its
    share of the hosts and all rule boundaries; by default as many as the
    session has shuffle partitions.
    """
    lanes = lanes or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    no_stack = F.lit(None).cast("array<struct<length:int,rule:string,prefix:string,verdict:string>>")
    hosts = pages.select("host").distinct().select(
        F.pmod(F.xxhash64("host"), F.lit(lanes)).cast("int").alias("lane"),
        reversed_host(F.col("host")).alias("at"),
        F.lit(1).alias("is_host"),
        "host",
        no_stack.alias("stack"),
    )
    bounds = rule_boundaries(rules).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
        "at",
        F.lit(0).alias("is_host"),
        F.lit(None).cast("string").alias("host"),
        F.col("stack").cast("array<struct<length:int,rule:string,prefix:string,verdict:string>>").alias("stack"),
    )
    sweep = Window.partitionBy("lane").orderBy("at", "is_host").rowsBetween(Window.unboundedPreceding, 0)
    swept = (
        hosts.unionByName(bounds)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .filter("is_host = 1")
        .select("host", "stack")
    )
    fits = F.get(F.filter("stack", lambda r: F.startswith(F.col("path"), r["prefix"])), F.lit(0))
    return (
        pages.join(swept, "host", "left")
        .withColumn("found", fits)
        .select(
            "page_id", "host", "path", F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
        )
    )
