"""Line hygiene on made-up lines: validation status, dedup, current versions and restatements."""

from __future__ import annotations

import datetime

from conftest import flight_lines, rows_of

from tarmac.operators import flights
from tarmac.plans.hygiene_jobs import merge_load_into, read_current_table

T1 = datetime.datetime(2008, 1, 3)
T2 = datetime.datetime(2008, 5, 1)


def _lines(spark):
    base = {"year": 2008, "month": 1, "day_of_month": 1, "origin": "BOS", "dest": "JFK", "crs_dep_time": "0905", "crs_arr_time": "1010"}
    rows = [
        {"source_file": "made_up_a.csv", "line_no": 1, "ingested_at": T1, "origin": "Origin", "dest": "Dest"},
        {**base, "source_file": "made_up_a.csv", "line_no": 2, "ingested_at": T1, "flight_id": 1, "weather_delay": "10.00"},
        {**base, "source_file": "made_up_a.csv", "line_no": 2, "ingested_at": T1, "flight_id": 1, "weather_delay": "10.00"},
        {**base, "source_file": "made_up_a.csv", "line_no": 3, "ingested_at": T1, "flight_id": 2, "crs_arr_time": "NA", "weather_delay": "NaN"},
        {**base, "source_file": "made_up_a.csv", "line_no": 4, "ingested_at": T1, "flight_id": 3, "crs_dep_time": " 905", "day_of_month": None},
        {**base, "source_file": "made_up_rev01.csv", "line_no": 1, "ingested_at": T2, "flight_id": 1, "weather_delay": "12.00"},
    ]
    return flight_lines(spark, rows)


def test_line_status(spark):
    got = rows_of(flights.line_status(_lines(spark)), "source_file", "line_no", "status", "delay_parsed")
    assert got == [
        ("made_up_a.csv", 1, "header", False),
        ("made_up_a.csv", 2, "ok", True),
        ("made_up_a.csv", 3, "no_arrival", False),
        ("made_up_a.csv", 4, "bad_key", False),
        ("made_up_rev01.csv", 1, "ok", True),
    ]


def test_dedup_restatements_and_duplicate_report(spark):
    lines = _lines(spark)
    assert flights.distinct_lines(lines).count() == 5
    restated = rows_of(flights.restated_flights(lines), "flight_id", "versions", "first_delay", "latest_delay", "changed")
    assert restated == [(1, 2, "10.00", "12.00", True)]
    report = rows_of(flights.duplicate_line_report(lines), "source_file", "repeated_lines", "extra_copies")
    assert report == [("made_up_a.csv", 1, 1)]


def test_merging_loads_in_order_equals_current_versions(spark, scratch_dir):
    lines = _lines(spark).where("flight_id is not null")
    first = lines.where("source_file = 'made_up_a.csv'")
    second = lines.where("source_file = 'made_up_rev01.csv'")
    table = f"{scratch_dir}/current"
    merge_load_into(spark, table, first, 0)
    merge_load_into(spark, table, second, 1)
    before = rows_of(spark.read.parquet(table), "flight_id", "source_file", "line_no")
    merge_load_into(spark, table, second, 2)
    merge_load_into(spark, table, first, 3)
    assert rows_of(spark.read.parquet(table), "flight_id", "source_file", "line_no") == before
    got = rows_of(read_current_table(spark, table), "flight_id", "source_file", "weather_delay")
    assert got == rows_of(flights.current_versions(lines), "flight_id", "source_file", "weather_delay")
    assert (1, "made_up_rev01.csv", "12.00") in got
