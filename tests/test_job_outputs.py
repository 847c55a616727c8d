"""Files the jobs write beside their result tables: medoid lists, round folders, cluster lines, quarantine."""

from __future__ import annotations

import glob
import os

from conftest import data_root
from pyspark.sql import functions as F

from tarmac.plans import cluster_jobs, hygiene_jobs
from tarmac.plans.cluster_jobs import read_rounds


def _lines(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path) as f:
            out.extend(line.rstrip("\n") for line in f if line.strip())
    return out


def test_standard_fit_writes_medoids_clusters_and_report(spark, scratch_dir):
    out = f"{scratch_dir}/fit"
    assignment = cluster_jobs.kmedoids_fit_standard(spark, f"{data_root()}/sf0.001", out)
    rows = assignment.collect()
    medoids = _lines(f"{out}/medoids")
    by_pos = {r.pos: r.medoid for r in rows}
    assert medoids == [by_pos[p] for p in sorted(by_pos)]
    clusters = _lines(f"{out}/clusters")
    assert len(clusters) == len(medoids)
    members = sorted(code for line in clusters for code in line.split(","))
    assert members == sorted(r.airport for r in rows)
    rounds, converged = _lines(f"{out}/report")[0].split(",")
    stored = read_rounds(spark, f"{out}/rounds")
    assert sorted(stored) == list(range(int(rounds) + 1))
    assert converged in ("true", "false")


def test_legacy_fit_writes_one_folder_per_round(spark, scratch_dir):
    out = f"{scratch_dir}/legacy"
    result = cluster_jobs.kmedoids_fit_legacy(spark, f"{data_root()}/sf0.001", out).collect()
    rounds = result[0].rounds
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{out}/rounds/round_*"))
    assert folders == [f"round_{r:04d}" for r in range(rounds + 1)]
    last = read_rounds(spark, f"{out}/rounds")[rounds]
    assert sorted((p, m) for p, m, _ in last) == sorted((r.pos, r.medoid) for r in result)


def test_validation_quarantines_rejected_lines_and_counts_statuses(spark, scratch_dir):
    out = f"{scratch_dir}/validation"
    status = hygiene_jobs.flight_line_validation(spark, f"{data_root()}/sf0.001", out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    rejected = status.where(F.col("status").isin("header", "bad_key"))
    assert sorted(tuple(r) for r in quarantine.select("source_file", "line_no").collect()) == sorted(
        tuple(r) for r in rejected.select("source_file", "line_no").collect()
    )
    counts = {r.status: r.lines for r in spark.read.parquet(f"{out}/status_counts").collect()}
    assert sum(counts.values()) == status.count()
    assert counts.get("header", 0) > 0
