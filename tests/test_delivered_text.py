"""Inputs delivered as text lines, against Python's CSV reader and brute force."""

from __future__ import annotations

import csv
import io
import random

import pytest
from conftest import rows_of

from tarmac.operators.kmedoids import directed_edges
from tarmac.operators.matrix import pairs_from_text
from tarmac.operators.seeding import greedy_medoids
from tarmac.sources.export_text import FIELD_COUNT, csv_records, typed_flights

LINES = "source_file string, line_no long, line string"


def _record(rng: random.Random) -> str:
    """A made-up export record; remarks hold line breaks, quotes and text that looks like a record."""
    fields = [""] * FIELD_COUNT
    fields[0], fields[2], fields[3] = "2008", str(rng.randint(1, 12)), " 7"
    fields[14], fields[23] = '"BOS"', '"ORD "'
    fields[29], fields[40] = rng.choice(['"0905"', "NA", " 905"]), rng.choice(["1100", ""])
    fields[57] = rng.choice(["16.00", "NA", "16d", "-Infinity", ""])
    fields[61] = rng.choice(["", '"a, ""b"""', '"one\n\n2008,1,1,1\nfour"', '"""\n"""', '"\n"'])
    return ",".join(fields[: rng.choice([FIELD_COUNT, FIELD_COUNT, 20])]) if not fields[61] else ",".join(fields)


@pytest.mark.parametrize("block_lines", [2, 7, 10_000])
def test_records_equal_those_of_a_csv_reader(spark, block_lines):
    rng = random.Random(block_lines)
    rows, want = [], []
    for name, ending in (("x.csv", "\n"), ("y.csv", "\r\n")):
        text = "\n".join(_record(rng) for _ in range(60))
        want += [(name, *r) for r in csv.reader(io.StringIO(text, newline=""))]
        rows += [(name, n, line + ending[:-1]) for n, line in enumerate(text.split("\n"), start=1)]
    records = csv_records(spark.createDataFrame(rows, LINES), block_lines)
    got = [(r["source_file"], *next(csv.reader(io.StringIO(r["record"], newline="")))) for r in records.collect()]
    assert sorted(got) == sorted(want)

    def number(text: str) -> int | None:
        return int(text) if text.strip().isdigit() else None

    flights = typed_flights(records).where("usable")
    expected = [
        (f[1 + 0], number(f[1 + 2]), number(f[1 + 29]), number(f[1 + 40]), 16.0 if f[1 + 57] == "16.00" else 0.0)
        for f in want
        if len(f) > 41 and number(f[1 + 29]) is not None
    ]
    found = rows_of(flights, "year", "month", "crs_dep_time", "crs_arr_time", "weather_delay")
    assert [(str(y), *rest) for y, *rest in found] == sorted(expected, key=lambda r: [(v is not None, v) for v in r])
    assert {(r["origin"], r["dest"]) for r in flights.collect()} == {("BOS", "ORD ")}


def test_no_lines_give_no_records(spark):
    assert typed_flights(csv_records(spark.createDataFrame([], LINES))).count() == 0


def test_last_whole_matrix_line_wins(spark):
    lines = ["A,B,1.5", "B,A,2.5\r", "A,B", "A,B,", "", "A,A,7", "B,C,3"]
    rows = [("m0", n, line) for n, line in enumerate(lines)] + [("m1", 0, "C,B,0.25")]
    assert rows_of(pairs_from_text(spark.createDataFrame(rows, LINES)), "a", "b", "distance") == [
        ("A", "B", 2.5), ("B", "C", 0.25),
    ]


def test_chosen_medoids_equal_brute_force(spark):
    rng = random.Random(5)
    codes = [f"C{i}" for i in range(9)]
    pairs = {(a, b): float(rng.randint(0, 6)) for a in codes for b in codes if a < b and rng.random() < 0.9}
    matrix = spark.createDataFrame([(a, b, d) for (a, b), d in pairs.items()], "a string, b string, distance double")

    def cost(medoids: list[str]) -> float:
        return sum(min(pairs.get((min(c, m), max(c, m)), 0.0) for m in medoids) for c in codes)

    want: list[tuple[int, str, float]] = []
    while len(want) < len(codes):
        before = [m for _, m, _ in want]
        total, best = min((cost([*before, c]), c) for c in codes if c not in before)
        want.append((len(want) + 1, best, total))
    assert greedy_medoids(directed_edges(matrix).cache(), 20) == want
