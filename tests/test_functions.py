"""Column expressions: parsing, header detection, hour buckets and truncation."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    canonical_pair,
    hour_bucket,
    is_header_line,
    mean_parts,
    parse_delay,
    parse_int_text,
    strip_line_breaks,
    truncated_square,
    truncated_units,
)


def test_parse_int_text_trims_and_rejects_non_integers(spark):
    values = ["0905", " 905", "905 ", "NA", "", None, "2400", "9.5", "x1"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_int_text("s")).collect()]
    assert got == [905, 905, 905, None, None, None, 2400, None, None]


def test_parse_delay_counts_non_finite_and_text_as_zero(spark):
    values = ["16.00", " 16.00", "NaN", "NA", "", None, "-1.00", "Infinity", "-Infinity", "abc", "0.00"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_delay("s")).collect()]
    assert got == [16.0, 16.0, 0.0, 0.0, 0.0, 0.0, -1.0, 0.0, 0.0, 0.0, 0.0]


def test_hour_bucket_keeps_hour_24(spark):
    df = spark.createDataFrame([(v,) for v in [0, 59, 100, 905, 2359, 2400]], "t int")
    got = [r[0] for r in df.select(hour_bucket(F.col("t"))).collect()]
    assert got == [0, 0, 1, 9, 23, 24]


def test_header_line_detection_ignores_case_and_nulls(spark):
    rows = [("Origin", "Dest"), ("BOS", "dest"), ("origin", None), ("BOS", "JFK"), (None, None), ("ORIGINS", "DEST ")]
    df = spark.createDataFrame(rows, "o string, d string")
    got = [r[0] for r in df.select(is_header_line("o", "d")).collect()]
    assert got == [True, True, True, False, False, False]


def test_strip_line_breaks_keeps_blanks_and_case(spark):
    df = spark.createDataFrame([("RXA\r",), (" ZLB ",), ("a\r\nb",), ("",)], "s string")
    got = [r[0] for r in df.select(strip_line_breaks("s")).collect()]
    assert got == ["RXA", " ZLB ", "ab", ""]


def test_canonical_pair_uses_binary_order(spark):
    df = spark.createDataFrame([("b", "A"), ("A", "b"), ("BOS", "BOS ")], "x string, y string")
    lo, hi = canonical_pair("x", "y")
    assert [tuple(r) for r in df.select(lo, hi).collect()] == [("A", "b"), ("A", "b"), ("BOS", "BOS ")]


def test_truncated_units_snaps_near_integers_only(spark):
    near_nine = (10 / 3 - 1 / 3) ** 2
    values = [0.5625, 6.25, 156.25, 0.999999, near_nine, 8.999999999999998, 2.25]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got0 = [r[0] for r in df.select(truncated_units(F.col("x"))).collect()]
    assert got0 == [0, 6, 156, 0, 9, 9, 2]
    got6 = [r[0] for r in df.select(truncated_units(F.col("x"), 6)).collect()]
    assert got6 == [562500, 6250000, 156250000, 999999, 9000000, 9000000, 2250000]
    assert math.isclose(near_nine, 9.0)


def _near_roots(k: int, most: int) -> list[tuple[int, int]]:
    """Fractions ``p / q`` whose squares come closest to ``k``, by continued fractions."""
    found, (p0, p), (q0, q), m, d, a = [], (0, 1), (1, 0), 0, 1, math.isqrt(k)
    while True:
        p0, p, q0, q = p, a * p + p0, q, a * q + q0
        if q > most:
            return found
        found.append((p, q))
        m = d * a - m
        d = (k - m * m) // d
        a = (math.isqrt(k) + m) // d


@pytest.mark.parametrize("digits", [0, 3, 6])
def test_truncated_square_equals_fractions(spark, digits):
    """Means of up to 900 delays, among them pairs whose squared difference just misses a whole number."""
    pick = random.Random(7)

    def mean() -> tuple[int, int]:
        n = pick.randint(1, 900)
        return pick.choice((0, pick.randint(0, 6000 * n), 100 * n * pick.randint(0, 90), 25 * pick.randint(0, 9 * n))), n

    rows = [(*mean(), *mean()) for _ in range(5000)]
    for k in (2, 3, 5, 7, 11, 1999, 3601, 9999):
        rows += [(100 * p + 700 * q, q, 700, 1) for p, q in _near_roots(k, 3000)]
    means = spark.createDataFrame(rows, "a long, n long, b long, m long").selectExpr("*", "a / 100d s", "b / 100d t")
    columns = means.selectExpr("*", "s / n x", "t / m y").withColumns(
        {"p": mean_parts(F.col("s"), F.col("n")), "q": mean_parts(F.col("t"), F.col("m"))}
    )
    square = truncated_square(F.col("x"), F.col("y"), digits, F.col("p"), F.col("q"))
    for row in columns.select("a", "n", "b", "m", square.alias("found")).collect():
        exact = Fraction(row["a"], 100 * row["n"]) - Fraction(row["b"], 100 * row["m"])
        assert row["found"] == math.floor(exact * exact * 10**digits), row
