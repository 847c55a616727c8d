"""Flight lines to airport list, events, hourly series, pair terms and distances, on a hand-made set.

The nine flights below are invented.  They exercise a delay charged to both
ends, empty and non-numeric delays counting as zero, an overnight arrival
that keeps its date, hour 24, a bad arrival time dropping one event and a
bad departure time dropping both, plus an embedded header line.
"""

from __future__ import annotations

import math

import pytest
from conftest import flight_lines, rows_of
from pyspark.sql import functions as F

from tarmac.operators import distance, flights


def _made_up_flights(spark):
    base = {"year": 2008, "month": 1}
    rows = [
        {"origin": "Origin", "dest": "Dest", "crs_dep_time": "CRSDepTime", "crs_arr_time": "CRSArrTime", "weather_delay": "WeatherDelay", "flight_date": "FlightDate"},
        {**base, "day_of_month": 1, "origin": "BOS", "dest": "JFK", "crs_dep_time": "0905", "crs_arr_time": "1010", "weather_delay": "30.00"},
        {**base, "day_of_month": 1, "origin": "BOS", "dest": "ORD", "crs_dep_time": "0959", "crs_arr_time": "1130", "weather_delay": ""},
        {**base, "day_of_month": 1, "origin": "JFK", "dest": "ORD", "crs_dep_time": "1000", "crs_arr_time": "1145", "weather_delay": "5.00"},
        {**base, "day_of_month": 1, "origin": "ORD", "dest": "JFK", "crs_dep_time": "0910", "crs_arr_time": "1159", "weather_delay": "15.00"},
        {**base, "day_of_month": 1, "origin": "ORD", "dest": "BOS", "crs_dep_time": "2330", "crs_arr_time": "0115", "weather_delay": "10.00"},
        {**base, "day_of_month": 1, "origin": "SFO", "dest": "LAX", "crs_dep_time": "2400", "crs_arr_time": "0120", "weather_delay": None, "cancelled": 1},
        {**base, "day_of_month": 2, "origin": "JFK", "dest": "BOS", "crs_dep_time": "0800", "crs_arr_time": "", "weather_delay": "0.50"},
        {**base, "day_of_month": 2, "origin": "DEN", "dest": "BOS", "crs_dep_time": "", "crs_arr_time": "1200", "weather_delay": "99.00"},
        {**base, "day_of_month": 2, "origin": "SFO", "dest": "LAX", "crs_dep_time": "0800", "crs_arr_time": "0930", "weather_delay": "NA"},
    ]
    return flight_lines(spark, rows)


EXPECTED_SERIES = [
    (2008, 1, 1, 1, "BOS", 10.0),
    (2008, 1, 1, 1, "LAX", 0.0),
    (2008, 1, 1, 9, "BOS", 15.0),
    (2008, 1, 1, 9, "ORD", 15.0),
    (2008, 1, 1, 10, "JFK", 17.5),
    (2008, 1, 1, 11, "JFK", 15.0),
    (2008, 1, 1, 11, "ORD", 2.5),
    (2008, 1, 1, 23, "ORD", 10.0),
    (2008, 1, 1, 24, "SFO", 0.0),
    (2008, 1, 2, 8, "JFK", 0.5),
    (2008, 1, 2, 8, "SFO", 0.0),
    (2008, 1, 2, 9, "LAX", 0.0),
]

# Squared distances of every present pair, at 0 and at 6 digits.
EXPECTED_SQUARES = {
    ("BOS", "DEN"): (325, 325.0),
    ("BOS", "LAX"): (325, 325.0),
    ("BOS", "SFO"): (325, 325.0),
    ("BOS", "JFK"): (856, 856.5),
    ("BOS", "ORD"): (206, 206.25),
    ("DEN", "JFK"): (531, 531.5),
    ("JFK", "LAX"): (531, 531.5),
    ("JFK", "SFO"): (531, 531.5),
    ("DEN", "ORD"): (331, 331.25),
    ("LAX", "ORD"): (331, 331.25),
    ("ORD", "SFO"): (331, 331.25),
    ("JFK", "ORD"): (787, 787.75),
}


@pytest.fixture()
def made_up(spark):
    return _made_up_flights(spark)


def test_airport_list_keeps_every_code_once(made_up):
    assert rows_of(flights.airport_list(made_up), "airport") == [(c,) for c in ["BOS", "DEN", "JFK", "LAX", "ORD", "SFO"]]


def test_events_and_hourly_series(made_up):
    events = flights.delay_events(made_up)
    assert events.count() == 15
    assert events.where(F.col("airport") == "DEN").count() == 0
    series = flights.hourly_delay(events)
    assert rows_of(series, "year", "month", "day", "hour", "airport", "mean_delay") == sorted(EXPECTED_SERIES)


def test_pair_terms_count_and_values(made_up):
    series = flights.hourly_delay(flights.delay_events(made_up))
    terms = distance.pair_terms(series, flights.airport_list(made_up))
    got = rows_of(terms, "year", "month", "day", "hour", "a", "b", "sq_diff")
    assert len(got) == 38
    assert (2008, 1, 1, 9, "BOS", "ORD", 0.0) in got
    assert (2008, 1, 1, 11, "JFK", "ORD", 156.25) in got
    per_hour = {}
    for row in got:
        per_hour[row[:4]] = per_hour.get(row[:4], 0) + 1
    assert [per_hour[(2008, 1, 1, h)] for h in (1, 9, 10, 11, 23)] == [5, 9, 5, 9, 5]
    assert per_hour[(2008, 1, 2, 8)] == 5


@pytest.mark.parametrize("digits", [0, 6])
def test_sparse_matrix_matches_expected_and_terms(made_up, digits):
    series = flights.hourly_delay(flights.delay_events(made_up))
    domain = flights.airport_list(made_up)
    sparse = {(r.a, r.b): r.distance for r in distance.distance_matrix(series, domain, digits=digits).collect()}
    dense = {(r.a, r.b): r.distance for r in distance.matrix_from_terms(distance.pair_terms(series, domain), digits).collect()}
    assert sparse.keys() == EXPECTED_SQUARES.keys()
    assert dense.keys() == EXPECTED_SQUARES.keys()
    for pair, squares in EXPECTED_SQUARES.items():
        want = math.sqrt(squares[0 if digits == 0 else 1])
        assert sparse[pair] == pytest.approx(want, rel=1e-12)
        assert dense[pair] == sparse[pair]


def test_terms_below_one_unit_keep_the_pair_present(spark):
    # X has 0.75 in four slots and Y nothing: each term truncates to 0.
    series = spark.createDataFrame(
        [(2008, 1, 1, h, "X", 0.75) for h in range(4)], "year int, month int, day int, hour int, airport string, mean_delay double"
    )
    domain = spark.createDataFrame([("X",), ("Y",)], "airport string")
    coarse = distance.distance_matrix(series, domain).collect()
    fine = distance.distance_matrix(series, domain, digits=6).collect()
    assert [(r.a, r.b, r.distance) for r in coarse] == [("X", "Y", 0.0)]
    assert [(r.a, r.b, r.distance) for r in fine] == [("X", "Y", 1.5)]


def test_all_zero_pairs_are_absent_and_case_matters(spark):
    series = spark.createDataFrame(
        [(2008, 1, 1, 5, "bos", 3.0), (2008, 1, 1, 5, "BOS", 0.0), (2008, 1, 1, 6, "LAX", 0.0)],
        "year int, month int, day int, hour int, airport string, mean_delay double",
    )
    domain = spark.createDataFrame([("bos",), ("BOS",), ("LAX",)], "airport string")
    got = sorted((r.a, r.b, r.distance) for r in distance.distance_matrix(series, domain).collect())
    assert got == [("BOS", "bos", 3.0), ("LAX", "bos", 3.0)]


def test_terms_per_slot_formula_matches_the_terms(made_up):
    series = flights.hourly_delay(flights.delay_events(made_up))
    domain = flights.airport_list(made_up)
    counted = distance.pair_terms(series, domain).groupBy("year", "month", "day", "hour").count()
    formula = distance.terms_per_slot(series, domain)
    got = rows_of(formula, "year", "month", "day", "hour", "terms")
    assert got == rows_of(counted, "year", "month", "day", "hour", "count")


def test_grouped_matrix_equals_matrix_per_group(made_up, spark):
    series = flights.hourly_delay(flights.delay_events(made_up))
    shifted = series.withColumn("year", F.when(F.col("day") == 2, F.lit(2009)).otherwise(F.col("year")))
    domain = flights.airport_list(made_up)
    by_year = distance.distance_matrix_by(shifted, domain, "year")
    for year in (2008, 2009):
        one = distance.distance_matrix(shifted.where(F.col("year") == year), domain)
        assert rows_of(by_year.where(F.col("year") == year), "a", "b", "distance") == rows_of(one, "a", "b", "distance")
