"""Small line-oriented inputs: code lists, ordered seed medoids and cluster member lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import strip_line_breaks


def clean_code_lists(code_lists: DataFrame) -> DataFrame:
    """Each list's distinct codes: CR/LF removed, empty lines dropped, blanks and case kept.

    Columns: list_name, code, first_line (smallest line number holding the code).
    """
    cleaned = code_lists.select("list_name", "line_no", strip_line_breaks("line").alias("code"))
    return (
        cleaned.where(F.col("code") != "")
        .groupBy("list_name", "code")
        .agg(F.min("line_no").cast("int").alias("first_line"))
    )


def code_set(code_lists: DataFrame, list_name: str, column: str = "airport") -> DataFrame:
    """The clean codes of one list, once each: ``(column)``."""
    one = code_lists.where(F.col("list_name") == list_name)
    return clean_code_lists(one).select(F.col("code").alias(column))


def seed_medoids(code_lists: DataFrame, prefix: str = "seeds_") -> DataFrame:
    """Ordered seeds of every list named ``prefix*``: ``(list_name, pos, medoid)``, pos 1-based.

    Later repeats of a code are dropped; positions follow the first line of each code.
    """
    firsts = clean_code_lists(code_lists.where(F.col("list_name").startswith(prefix)))
    w = Window.partitionBy("list_name").orderBy("first_line")
    return firsts.select(
        "list_name", F.row_number().over(w).cast("int").alias("pos"), F.col("code").alias("medoid")
    )


def seeds_of(code_lists: DataFrame, list_name: str) -> DataFrame:
    """Ordered seeds of one list: ``(pos, medoid)``."""
    seeds = seed_medoids(code_lists.where(F.col("list_name") == list_name))
    return seeds.select("pos", "medoid")


def cluster_members(cluster_lines: DataFrame) -> DataFrame:
    """``(cluster, member)``, one row per member occurrence of every distinct cluster line.

    The raw line is the cluster's label; lines repeated under other ids are one
    cluster.  Pieces are kept as written; empty pieces are dropped.
    """
    labels = cluster_lines.select(F.col("members").alias("cluster")).distinct()
    pieces = labels.select("cluster", F.explode(F.split("cluster", ",")).alias("member"))
    return pieces.where(F.col("member") != "")
