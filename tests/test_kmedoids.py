"""K-medoids rounds and fits on entities placed on a line, plus a brute-force check on random matrices."""

from __future__ import annotations

import itertools
import random

import pytest
from conftest import rows_of

from tarmac.operators import kmedoids
from tarmac.plans.cluster_jobs import fit_medoids, read_rounds

POSITIONS = {"A": 0, "B": 1, "C": 3, "D": 10, "E": 12, "F": 15, "G": 16}


@pytest.fixture()
def line_matrix(spark):
    rows = [(a, b, float(abs(POSITIONS[a] - POSITIONS[b]))) for a, b in itertools.combinations(sorted(POSITIONS), 2)]
    return spark.createDataFrame(rows, "a string, b string, distance double")


def _seeds(spark, codes):
    return kmedoids.medoid_frame(spark, list(enumerate(codes, start=1)))


def _fit(spark, matrix, codes, rules, max_iter=6):
    seeds = list(enumerate(codes, start=1))
    entities = kmedoids.entity_frame(matrix, kmedoids.medoid_frame(spark, seeds) if rules == "standard" else None)
    return kmedoids.fit(spark, entities, seeds, matrix, rules, max_iter)


@pytest.mark.parametrize(
    "codes, rules, history, converged, rounds",
    [
        ("AD", "standard", ["BE", "BE"], True, 2),
        ("AB", "standard", ["AD", "BE", "BE"], True, 3),
        ("ABG", "standard", ["ABE", "ABE"], True, 2),
        ("D", "standard", ["D"], True, 1),
        ("D", "legacy", ["D"], True, 1),
        ("AD", "legacy", ["CE", "BE", "CE", "BE"], False, 4),
        ("ABG", "legacy", ["BCF", "BCE", "BCF", "BCE"], False, 4),
    ],
)
def test_fit_histories(spark, line_matrix, codes, rules, history, converged, rounds):
    result = _fit(spark, line_matrix, list(codes), rules, max_iter=4)
    got = ["".join(m for _, m in meds) for meds in result.history[1:]]
    assert got == history
    assert result.converged is converged
    assert result.rounds == rounds


def test_legacy_first_round_costs(spark, line_matrix):
    seeds = _seeds(spark, ["A", "D"])
    entities = kmedoids.entity_frame(line_matrix)
    assignment = kmedoids.assign(entities, seeds, line_matrix, "legacy")
    costs = kmedoids.candidate_costs(kmedoids.candidates(assignment, seeds, "legacy"), line_matrix)
    got = rows_of(costs, "pos", "candidate", "cost")
    want = [(1, "A", 14.0), (1, "B", 12.0), (1, "C", 12.0), (1, "D", 26.0),
            (2, "A", 53.0), (2, "D", 23.0), (2, "E", 21.0), (2, "F", 24.0), (2, "G", 27.0)]
    assert got == want


def test_standard_step_costs_and_members(spark, line_matrix):
    seeds = _seeds(spark, ["A", "D"])
    entities = kmedoids.entity_frame(line_matrix, seeds)
    got = rows_of(kmedoids.step(entities, seeds, line_matrix), "pos", "old_medoid", "medoid", "cost", "members", "changed")
    assert got == [(1, "A", "B", 3.0, 3, True), (2, "D", "E", 9.0, 4, True)]


def test_single_medoid_has_no_phantom_cluster(spark, line_matrix):
    seeds = _seeds(spark, ["D"])
    entities = kmedoids.entity_frame(line_matrix)
    got = rows_of(kmedoids.step(entities, seeds, line_matrix, "legacy"), "pos", "medoid", "cost", "changed")
    assert got == [(1, "D", 39.0, False)]


def test_missing_pair_counts_zero_and_ties_go_to_last_medoid(spark):
    # P has no pair with either medoid, so both are at distance 0: the later one wins.
    matrix = spark.createDataFrame([("M1", "M2", 5.0), ("M1", "Q", 1.0), ("M2", "Q", 1.0)], "a string, b string, distance double")
    seeds = _seeds(spark, ["M1", "M2"])
    entities = spark.createDataFrame([("M1",), ("M2",), ("Q",), ("P",)], "airport string")
    got = rows_of(kmedoids.assign(entities, seeds, matrix), "airport", "pos", "distance")
    assert got == [("M1", 1, 0.0), ("M2", 2, 0.0), ("P", 2, 0.0), ("Q", 2, 1.0)]


def _brute_round(codes, dist, medoids):
    """One standard round, written out directly from the definition."""
    def d(x, y):
        return 0.0 if x == y else dist.get((min(x, y), max(x, y)), 0.0)

    meds = dict(medoids)
    assign = {}
    for e in codes:
        own = [p for p, m in meds.items() if m == e]
        if own:
            assign[e] = own[0]
            continue
        assign[e] = min(meds, key=lambda p: (d(e, meds[p]), -p))
    new = []
    for p, m in sorted(meds.items()):
        members = [e for e in codes if assign[e] == p]
        cost = {c: sum(round(d(c, o) * 1e6) for o in members if o != c) for c in members}
        best = min(members, key=lambda c: (cost[c], c != m, c))
        new.append((p, best))
    return new


def test_fit_matches_brute_force_on_random_matrices(spark):
    rng = random.Random(7)
    for trial in range(3):
        codes = [f"E{i:02d}" for i in range(12)]
        dist = {}
        for a, b in itertools.combinations(codes, 2):
            if rng.random() < 0.85:
                dist[(a, b)] = float(rng.randint(0, 40))
        matrix = spark.createDataFrame([(a, b, v) for (a, b), v in dist.items()], "a string, b string, distance double")
        seeds = [(1, codes[0]), (2, codes[5]), (3, codes[9])]
        entities = spark.createDataFrame([(c,) for c in codes], "airport string")
        result = kmedoids.fit(spark, entities, seeds, matrix, "standard", 10)
        expected, current = [], seeds
        for _ in range(10):
            nxt = _brute_round(codes, dist, current)
            expected.append(nxt)
            if nxt == current:
                break
            current = nxt
        assert result.history[1:] == expected, trial


def test_resume_continues_from_the_last_round(spark, line_matrix, scratch_dir):
    seeds = [(1, "A"), (2, "B")]
    entities = kmedoids.entity_frame(line_matrix, kmedoids.medoid_frame(spark, seeds))
    store = f"{scratch_dir}/rounds"
    first = fit_medoids(spark, line_matrix, seeds, entities, max_iter=1, store=store)
    assert first.result.rounds == 1 and not first.result.converged
    assert sorted(read_rounds(spark, store)) == [0, 1]
    resumed = fit_medoids(spark, line_matrix, seeds, entities, store=store, resume=True)
    whole = fit_medoids(spark, line_matrix, seeds, entities)
    assert resumed.result.rounds == whole.result.rounds == 3
    assert resumed.result.medoids == whole.result.medoids
    assert sorted(read_rounds(spark, store)) == [0, 1, 2, 3]
    assert rows_of(resumed.assignment, "airport", "medoid", "pos", "distance") == rows_of(
        whole.assignment, "airport", "medoid", "pos", "distance"
    )
    again = fit_medoids(spark, line_matrix, seeds, entities, store=store, resume=True)
    assert again.result.rounds == 3 and again.result.converged
    assert sorted(read_rounds(spark, store)) == [0, 1, 2, 3]


def test_silhouette_and_total_cost(spark, line_matrix):
    seeds = _seeds(spark, ["B", "E"])
    entities = kmedoids.entity_frame(line_matrix, seeds)
    assignment = kmedoids.assign(entities, seeds, line_matrix)
    costs = rows_of(kmedoids.total_cost(assignment), "pos", "medoid", "members", "cost")
    assert costs == [(1, "B", 3, 3.0), (2, "E", 4, 9.0)]
    sil = {r.airport: r.silhouette for r in kmedoids.silhouette(assignment, line_matrix).collect()}
    # A: own cluster B, C at 1 and 3 -> a = 2; other cluster D, E, F, G -> b = 13.25
    assert sil["A"] == pytest.approx((13.25 - 2.0) / 13.25)
    assert set(sil) == set(POSITIONS)


def test_silhouette_matches_brute_force(spark):
    rng = random.Random(11)
    codes = [f"S{i:02d}" for i in range(10)]
    dist = {(a, b): float(rng.randint(1, 30)) for a, b in itertools.combinations(codes, 2) if rng.random() < 0.6}
    labels = {c: rng.choice([1, 2, 3]) for c in codes}
    labels["S00"], labels["S01"], labels["S02"] = 1, 2, 3
    lone = "S09"
    labels[lone] = 4

    def d(x, y):
        return dist.get((min(x, y), max(x, y)), 0.0)

    want = {}
    for c in codes:
        own = [o for o in codes if labels[o] == labels[c] and o != c]
        if not own:
            want[c] = 0.0
            continue
        a = sum(d(c, o) for o in own) / len(own)
        b = min(
            sum(d(c, o) for o in codes if labels[o] == k) / sum(1 for o in codes if labels[o] == k)
            for k in set(labels.values()) - {labels[c]}
        )
        want[c] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    matrix = spark.createDataFrame([(a, b, v) for (a, b), v in dist.items()], "a string, b string, distance double")
    assignment = spark.createDataFrame(
        [(c, labels[c], f"M{labels[c]}", 0.0) for c in codes], "airport string, pos int, medoid string, distance double"
    )
    got = {r.airport: r.silhouette for r in kmedoids.silhouette(assignment, matrix).collect()}
    assert got.keys() == want.keys()
    for c in codes:
        assert got[c] == pytest.approx(want[c], abs=1e-12), c


@pytest.mark.parametrize("rules", ["standard", "legacy"])
def test_fits_in_the_same_rounds_equal_single_fits(spark, rules):
    """Made-up sparse matrices, one for all fits or one each; the starts need different numbers of rounds."""
    pick = random.Random(11)
    codes = [f"C{k:02d}" for k in range(14)]
    pairs = [(a, b) for a in codes for b in codes if a < b]
    edges = [(s, a, b, float(pick.randint(1, 40))) for s in ("x", "y", "z") for a, b in pairs if pick.random() < 0.9]
    own = spark.createDataFrame(edges, "start string, a string, b string, distance double")
    seeds = {"x": [(1, "C00"), (2, "C01")], "y": [(1, "C05"), (2, "C06"), (3, "OUT")], "z": [(4, "C13")]}
    entities = spark.createDataFrame([(s, c) for s in seeds for c in [*codes, "OUT"]], "start string, airport string")
    shared = own.where("start = 'x'").drop("start")
    for matrix in (own, shared):
        together = kmedoids.fit_together(spark, entities, seeds, matrix, rules, max_iter=6)
        for start, medoids in seeds.items():
            mine = matrix.where(f"start = '{start}'").drop("start") if matrix is own else matrix
            alone = kmedoids.fit(spark, entities.where(f"start = '{start}'").drop("start"), medoids, mine, rules, 6)
            assert together[start] == alone


def test_thousands_of_medoids_leave_the_plan_as_it_is(spark):
    codes = [f"M{k:04d}" for k in range(3000)]
    matrix = spark.createDataFrame([("E1", c, 5.0) for c in codes[1:]], "a string, b string, distance double")
    entities = spark.createDataFrame([("E1",), ("M0007",)], "airport string")

    def assigned(count: int):
        return kmedoids.assign(entities, list(enumerate(codes[:count], start=1)), matrix)

    found = {r["airport"]: (r["medoid"], r["distance"]) for r in assigned(3000).collect()}
    assert found["E1"] == ("M0000", 0.0) and found["M0007"] == ("M0007", 0.0)
    plans = [assigned(n)._jdf.queryExecution().optimizedPlan().toString() for n in (2, 3000)]
    assert len(plans[1].splitlines()) == len(plans[0].splitlines())
