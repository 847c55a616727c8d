"""Pairwise delay distance between the sparse series of a set of entities.

A series is long-form ``(slot..., entity, value)``; an entity without a row in
a slot has value 0 there.  The distance of entities ``a`` and ``b`` is

    sqrt( sum over slots t of trunc((a_t - b_t)^2) )

where every term is truncated on its own (``digits`` decimals, 0 by
default), so a term below one unit adds nothing.  A pair is part of the
matrix exactly when at least one of the two has a non-zero value somewhere.

The matrix is computed without enumerating slots x pairs.  With
``f(x) = trunc(x^2)`` and ``N(a) = sum_t f(a_t)``,

    S(a, b) = N(a) + N(b) + sum over slots where both are non-zero of
              [ f(a_t - b_t) - f(a_t) - f(b_t) ]

because a slot where only one side is non-zero contributes exactly that
side's ``f``.  Only rows that are non-zero in the same slot meet in the self
join, and every ``f`` is an integer count of units, so the sum is exact and
independent of row order.  Slots are the join key; a slot holds at most one
row per entity, and adaptive execution splits a join partition that grows
too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import truncated_square, truncated_units

HOUR_SLOT = ("year", "month", "day", "hour")


def co_nonzero_pairs(rows: DataFrame, slot_cols: Sequence[str], code: str = "code", blocks: int = 1) -> DataFrame:
    """Self join of ``rows`` on the slot, keeping each pair of distinct codes once (``l.code < r.code``).

    With ``blocks > 1`` every slot is split into ``blocks * blocks`` groups:
    a row on the left goes to the block of its code paired with every right
    block, and the other way round, so each pair meets in exactly one group.
    A slot crowded with entities is then spread over many tasks, at the cost
    of sending every row ``blocks`` times.  Columns are prefixed ``l.`` and ``r.``.
    """
    slot_cols = list(slot_cols)
    if blocks <= 1:
        l, r = rows.alias("l"), rows.alias("r")
        return l.join(r, slot_cols).where(F.col(f"l.{code}") < F.col(f"r.{code}"))
    block = F.pmod(F.xxhash64(F.col(code)), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    l = rows.withColumn("_bl", block).withColumn("_br", every).alias("l")
    r = rows.withColumn("_br", block).withColumn("_bl", every).alias("r")
    return l.join(r, [*slot_cols, "_bl", "_br"]).where(F.col(f"l.{code}") < F.col(f"r.{code}"))


def restrict_to_domain(series: DataFrame, domain: DataFrame, entity: str = "airport") -> DataFrame:
    """Keep series rows whose entity is in ``domain(entity)``."""
    return series.join(domain.select(entity).distinct(), entity, "left_semi")


def zero_filled_series(
    series: DataFrame, domain: DataFrame, slot_cols: Sequence[str] = HOUR_SLOT, entity: str = "airport", value: str = "mean_delay"
) -> DataFrame:
    """Every slot present in ``series`` times every domain entity, 0.0 where the entity has no row.

    The output has one row per slot and domain entity by definition.  The
    codes with a row are gathered into one set per slot (at most one entry per
    domain entity), so only the series moves in the shuffle.  The codes a slot
    lacks are then unpacked where its set lies.
    """
    slot_cols = list(slot_cols)
    dom = domain.select(entity).distinct()
    present = restrict_to_domain(series, dom, entity).select(
        *slot_cols, entity, F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("value")
    )
    known = series.select(*slot_cols, entity).join(dom.withColumn("_known", F.lit(True)), entity, "left")
    busy = known.groupBy(*slot_cols).agg(F.collect_set(F.when(F.col("_known"), F.col(entity))).alias("_busy"))
    idle = busy.crossJoin(_code_list(dom, entity)).select(*slot_cols, F.explode(_codes_outside(F.col("_busy"))).alias(entity))
    return present.unionByName(idle.withColumn("value", F.lit(0.0)))


def _code_list(domain: DataFrame, entity: str) -> DataFrame:
    """One row with all codes of the domain, ``_codes``."""
    return domain.agg(F.collect_set(entity).alias("_codes"))


def _codes_outside(codes: Column) -> Column:
    """The domain codes that are not among ``codes``, found by hashing: one step per code, not one per pair."""
    return F.array_except("_codes", codes)


def pair_terms(
    series: DataFrame,
    domain: DataFrame,
    slot_cols: Sequence[str] = HOUR_SLOT,
    entity: str = "airport",
    value: str = "mean_delay",
    slot_blocks: int = 1,
) -> DataFrame:
    """Squared differences per slot for every domain pair ``a < b`` with a non-zero side.

    Columns: slot columns, a, b, sq_diff.  Two kinds of rows make up the
    output: pairs where only one side is non-zero (the other side is any
    domain entity without a non-zero value in the slot), and pairs where both
    sides are non-zero, found by a self join on the slot.  The output has
    about (non-zero rows x domain) rows by definition.
    """
    slot_cols = list(slot_cols)
    dom = domain.select(F.col(entity).alias("other")).distinct()
    nonzero = (
        restrict_to_domain(series, domain, entity)
        .where(F.col(value) != 0)
        .select(*slot_cols, F.col(entity).alias("ent"), F.col(value).alias("x"))
    )
    # The codes without a value in a slot are listed once per slot and travel
    # with its rows, so each row is unpacked into exactly its terms.
    busy = nonzero.groupBy(*slot_cols).agg(F.collect_set("ent").alias("_busy"))
    idle = busy.crossJoin(_code_list(dom, "other")).select(*slot_cols, _codes_outside(F.col("_busy")).alias("_idle"))
    one_sided = (
        nonzero.join(idle, slot_cols)
        .select(*slot_cols, "ent", "x", F.explode("_idle").alias("other"))
        .select(
            *slot_cols,
            F.least("ent", "other").alias("a"),
            F.greatest("ent", "other").alias("b"),
            (F.col("x") * F.col("x")).alias("sq_diff"),
        )
    )
    both = co_nonzero_pairs(nonzero, slot_cols, "ent", slot_blocks)
    two_sided = both.select(
        *slot_cols,
        F.col("l.ent").alias("a"),
        F.col("r.ent").alias("b"),
        ((F.col("l.x") - F.col("r.x")) * (F.col("l.x") - F.col("r.x"))).alias("sq_diff"),
    )
    return one_sided.unionByName(two_sided)


def matrix_from_terms(terms: DataFrame, digits: int = 0) -> DataFrame:
    """Distance per pair from its terms: ``sqrt(sum(trunc(sq_diff)))``, one row per pair with a term."""
    units = terms.groupBy("a", "b").agg(F.sum(truncated_units(F.col("sq_diff"), digits)).alias("_units"))
    return units.select("a", "b", _distance_from_units(F.col("_units"), digits).alias("distance"))


def _distance_from_units(units: Column, digits: int) -> Column:
    return F.sqrt(units.cast("double") / F.lit(float(10**digits)))


def distance_matrix(
    series: DataFrame,
    domain: DataFrame,
    slot_cols: Sequence[str] = HOUR_SLOT,
    entity: str = "airport",
    value: str = "mean_delay",
    digits: int = 0,
    group_cols: Sequence[str] = (),
    slot_blocks: int = 1,
) -> DataFrame:
    """Delay distance of every domain pair ``a < b`` where either side has a non-zero value.

    Equal to ``matrix_from_terms(pair_terms(series, domain), digits)`` but
    computed from per-entity norms plus the co-non-zero slots only.  With
    ``group_cols`` (a subset of the slot columns, such as the year) one
    matrix is computed per group, over the same domain.  ``slot_blocks``
    splits crowded slots in the self join (see ``co_nonzero_pairs``).  With a
    column ``parts`` in the series (see ``truncated_square``) terms are
    truncated by exact arithmetic.
    Columns: group columns, a, b, distance.
    """
    slot_cols, group = list(slot_cols), list(group_cols)
    dom = domain.select(F.col(entity).alias("code")).distinct()
    # The domain may be derived from raw lines; using one frame for it here and
    # for the pairs below lets both read the same shuffled result.
    parts = ["parts"] if "parts" in series.columns else []
    nonzero = (
        series.where(F.col(value) != 0)
        .withColumnRenamed(entity, "code")
        .join(dom, "code", "left_semi")
        .select(
            *slot_cols,
            "code",
            F.col(value).alias("x"),
            *parts,
            truncated_square(F.col(value), digits=digits, x_parts=F.col("parts") if parts else None).alias("fx"),
        )
    )
    norms = nonzero.groupBy(*group, "code").agg(F.sum("fx").alias("norm"))

    both = [F.col(f"{side}.parts") for side in ("l", "r")] if parts else []
    apart = truncated_square(F.col("l.x"), F.col("r.x"), digits, *both)
    correction = (
        co_nonzero_pairs(nonzero, slot_cols, "code", slot_blocks)
        .select(
            *group,
            F.col("l.code").alias("a"),
            F.col("r.code").alias("b"),
            (apart - F.col("l.fx") - F.col("r.fx")).alias("delta"),
        )
        .groupBy(*group, "a", "b")
        .agg(F.sum("delta").alias("correction"))
    )

    return matrix_from_sums(norms, correction, dom, group, digits)


def matrix_from_sums(
    norms: DataFrame, corrections: DataFrame, domain: DataFrame, group_cols: Sequence[str] = (), digits: int = 0
) -> DataFrame:
    """Distances from the sums behind them: ``sqrt(norm(a) + norm(b) + correction(a, b))``.

    ``norms`` (``code``, ``norm``) has the codes with a non-zero value,
    ``corrections`` (``a``, ``b``, ``correction``) the pairs whose correction is
    not zero, and ``domain`` (``code``) all codes, each once.
    """
    group = list(group_cols)
    # Every entity with a non-zero value meets every other domain code; a pair
    # of two such entities is kept once, from its smaller code.
    active = norms.select(*group, F.col("code").alias("p"), F.col("norm").alias("norm_p"))
    others = domain.select(F.col("code").alias("q"))
    pq = active.join(others, F.col("p") != F.col("q")).join(
        norms.select(*group, F.col("code").alias("q"), F.col("norm").alias("norm_q")), [*group, "q"], "left"
    )
    pq = pq.where(F.col("norm_q").isNull() | (F.col("p") < F.col("q")))
    pairs = pq.select(
        *group,
        F.least("p", "q").alias("a"),
        F.greatest("p", "q").alias("b"),
        (F.col("norm_p") + F.coalesce(F.col("norm_q"), F.lit(0))).alias("base"),
    )
    joined = pairs.join(corrections, [*group, "a", "b"], "left")
    units = F.col("base") + F.coalesce(F.col("correction"), F.lit(0))
    return joined.select(*group, "a", "b", _distance_from_units(units, digits).alias("distance"))


def distance_matrix_by(series: DataFrame, domain: DataFrame, *group_cols: str, **kwargs) -> DataFrame:
    """One distance matrix per value of ``group_cols``; see ``distance_matrix``."""
    return distance_matrix(series, domain, group_cols=group_cols, **kwargs)


def terms_per_slot(
    series: DataFrame, domain: DataFrame, slot_cols: Sequence[str] = HOUR_SLOT, entity: str = "airport", value: str = "mean_delay"
) -> DataFrame:
    """Number of pair terms each slot produces, from its count ``m`` of non-zero domain entities.

    With ``N`` domain entities a slot gives ``m(N - m) + m(m - 1)/2`` terms,
    which is computed here without producing the terms.  Columns: slot
    columns, nonzero, terms.
    """
    slot_cols = list(slot_cols)
    n_domain = domain.select(entity).distinct().count()
    per_slot = (
        restrict_to_domain(series, domain, entity)
        .where(F.col(value) != 0)
        .groupBy(*slot_cols)
        .agg(F.count(F.lit(1)).alias("nonzero"))
    )
    m, n = F.col("nonzero"), F.lit(n_domain)
    return per_slot.select(*slot_cols, "nonzero", (m * (n - m) + m * (m - 1) / 2).cast("long").alias("terms"))
