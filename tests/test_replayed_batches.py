"""A batch that is executed again replaces what its first attempt wrote."""

from __future__ import annotations

import datetime
import re
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from conftest import flight_lines, rows_of

from tarmac.operators import distance, kmedoids
from tarmac.plans.hygiene_jobs import merge_load_into, read_current_table

SCHEMA = StructType([StructField("x", LongType())])


def _flight(flight_id: int, minutes: str, hour: int = 9, origin: str = "BOS", dest: str = "JFK", day: int = 1) -> dict:
    """A made-up flight line."""
    return {
        "line_no": flight_id, "flight_id": flight_id, "ingested_at": datetime.datetime(2008, 1, 3 + day), "year": 2008, "month": 1,
        "day_of_month": day, "origin": origin, "dest": dest, "crs_dep_time": f"{hour}00", "crs_arr_time": f"{hour}30",
        "weather_delay": minutes,
    }


def test_a_retried_load_replaces_its_first_attempt(spark, scratch_dir):
    table = f"{scratch_dir}/current"
    rows = [_flight(k, "5.00") for k in range(1, 9)]
    merge_load_into(spark, table, flight_lines(spark, rows[:4]), 0)  # breaks off half way
    merge_load_into(spark, table, flight_lines(spark, rows), 0)
    assert rows_of(read_current_table(spark, table), "flight_id") == [(k,) for k in range(1, 9)]
    restated = flight_lines(spark, [{**_flight(2, "7.00", day=2), "source_file": "made_up_rev01.csv"}])
    merge_load_into(spark, table, restated, 1)
    merge_load_into(spark, table, restated, 1)
    current = read_current_table(spark, table)
    assert current.columns == flight_lines(spark, rows).columns
    assert [r["weather_delay"] for r in current.orderBy("flight_id").collect()] == ["5.00", "7.00"] + ["5.00"] * 6


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reading_the_current_table_moves_no_whole_lines(spark, scratch_dir):
    table = f"{scratch_dir}/current"
    merge_load_into(spark, table, flight_lines(spark, [_flight(k, "5.00") for k in range(1, 9)]), 0)
    merge_load_into(spark, table, flight_lines(spark, [{**_flight(2, "7.00", day=2), "source_file": "made_up_rev01.csv"}]), 1)
    current = read_current_table(spark, table)
    assert "hashpartitioning" not in _plan(current)
    assert current.count() == 8


def test_merged_clusters_count_as_changed(spark):
    """Clusters 1 and 2 both elect C, which was the medoid of cluster 1 alone."""
    costs = spark.createDataFrame(
        [(pos, code, Decimal(cost), float(cost)) for pos, code, cost in ((1, "C", 1), (1, "X", 5), (2, "C", 1), (2, "B", 4))],
        "pos int, candidate string, exact_cost decimal(38,18), cost double",
    )
    elected = kmedoids.elect(costs, [(1, "C"), (2, "B")], "legacy").collect()
    assert [(r["pos"], r["medoid"], r["changed"]) for r in elected] == [(1, "C", True)]
