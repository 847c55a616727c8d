"""Yearly k-medoids stability against fits on each year's own matrix."""

from __future__ import annotations

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from tarmac.operators import distance, flights, kmedoids
from tarmac.plans import inputs
from tarmac.plans.cluster_jobs import cluster_stability_by_year, fit_medoids


def test_yearly_fits_match_fits_on_each_year(spark):
    tables = f"{data_root()}/sf0.001"
    got = {r.year: r for r in cluster_stability_by_year(spark, tables).collect()}
    records = inputs.flight_records(spark, tables)
    series = flights.hourly_delay(flights.delay_events(records))
    domain = flights.airport_list(records)
    seeds = inputs.seed_list(spark, tables, "seeds_k4")
    entities = domain.unionByName(kmedoids.medoid_frame(spark, seeds).select(F.col("medoid").alias("airport"))).distinct()
    years = sorted(r.year for r in series.select("year").where(F.col("mean_delay") != 0).distinct().collect())
    assert sorted(got) == years
    previous = None
    for year in years:
        matrix = distance.distance_matrix(series.where(F.col("year") == year), domain)
        fitted = fit_medoids(spark, matrix, seeds, entities)
        cost = kmedoids.total_cost(fitted.assignment).agg(F.sum("cost")).collect()[0][0]
        assert got[year].rounds == fitted.result.rounds
        assert got[year].converged == fitted.result.converged
        assert got[year].total_cost == pytest.approx(cost, abs=1e-6)
        medoids = {r.airport: r.medoid for r in fitted.assignment.collect()}
        if previous is None:
            assert got[year].same_medoid_share is None
        else:
            same = sum(medoids[a] == previous[a] for a in medoids) / len(medoids)
            assert got[year].same_medoid_share == pytest.approx(same)
        previous = medoids
