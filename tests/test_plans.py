"""Physical plans: no Python in the hot path, filters and columns pushed to the scan, no pair grid."""

from __future__ import annotations

import pytest
from conftest import data_root

from tarmac.plans import cluster_jobs, matrix_jobs, series_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def tables():
    return f"{data_root()}/sf0.001"


def test_matrix_plan_stays_in_the_jvm_and_prunes_the_scan(spark, tables):
    plan = _plan(matrix_jobs.flight_matrix(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "CartesianProduct" not in plan
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day_of_month)]" in plan
    assert "ReadSchema: struct<year:int,month:int,day_of_month:int,origin:string,dest:string,crs_dep_time:string" in plan
    assert "remarks" not in plan


def test_matrix_self_join_is_on_the_slot_only(spark, tables):
    plan = matrix_jobs.flight_matrix(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    # The only join on slot columns is the co-non-zero self join; no slot x pair grid exists.
    joins = [line for line in plan.split("\n") if "Join " in line]
    on_slot = [line for line in joins if "(year#" in line and "(hour#" in line]
    assert len(on_slot) == 1
    assert "Join Inner" in on_slot[0]


@pytest.mark.parametrize(
    "job",
    [
        series_jobs.airport_event_counts,
        series_jobs.top_weather_delay_slots,
        cluster_jobs.kmedoids_step_standard,
    ],
)
def test_no_python_udfs(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "EvalPython" not in plan and "InPandas" not in plan


def test_top_slots_use_an_ordered_limit(spark, tables):
    plan = _plan(series_jobs.top_weather_delay_slots(spark, tables))
    assert "TakeOrderedAndProject" in plan
