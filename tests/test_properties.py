"""Properties of the distance matrix on random sparse series."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators import distance

CODES = ["A", "B", "C", "D", "a", "B "]

cells = st.dictionaries(
    keys=st.tuples(st.integers(0, 5), st.sampled_from(CODES)),
    values=st.one_of(st.just(0.0), st.integers(-3, 40).map(float), st.sampled_from([0.5, 0.75, 2.5, 1 / 3, 10 / 3])),
    max_size=25,
)


def _series(spark, data):
    rows = [(2008, 1, 1, hour, code, value) for (hour, code), value in data.items()]
    return spark.createDataFrame(rows, "year int, month int, day int, hour int, airport string, mean_delay double")


def _dense(data, domain, digits):
    """The definition: every slot, every pair, zero-filled, each term truncated."""
    import math

    slots = sorted({h for h, _ in data})
    out = {}
    for i, a in enumerate(sorted(domain)):
        for b in sorted(domain)[i + 1 :]:
            total, present = 0, False
            for h in slots:
                x, y = data.get((h, a), 0.0), data.get((h, b), 0.0)
                if x == 0 and y == 0:
                    continue
                present = True
                scaled = (x - y) ** 2 * 10**digits
                near = round(scaled)
                total += near if abs(scaled - near) <= max(1.0, abs(scaled)) * 1e-12 else math.floor(scaled)
            if present:
                out[(a, b)] = math.sqrt(total / 10**digits)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=cells, digits=st.sampled_from([0, 6]), parts=st.integers(1, 4), blocks=st.sampled_from([1, 3]))
def test_sparse_matrix_equals_dense_definition(spark, data, digits, parts, blocks):
    series = _series(spark, data).repartition(parts)
    domain = spark.createDataFrame([(c,) for c in CODES[:5]], "airport string")
    matrix = distance.distance_matrix(series, domain, digits=digits, slot_blocks=blocks)
    got = {(r.a, r.b): r.distance for r in matrix.collect()}
    want = _dense(data, CODES[:5], digits)
    assert got.keys() == want.keys()
    for pair, value in want.items():
        assert abs(got[pair] - value) <= 1e-9 * max(1.0, value)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=cells)
def test_explicit_zero_rows_change_nothing(spark, data):
    domain = spark.createDataFrame([(c,) for c in CODES], "airport string")
    base = {(r.a, r.b): r.distance for r in distance.distance_matrix(_series(spark, data), domain).collect()}
    padded = dict(data)
    for code in CODES:
        padded.setdefault((5, code), 0.0)
    more = {(r.a, r.b): r.distance for r in distance.distance_matrix(_series(spark, padded), domain).collect()}
    assert base == more


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=cells)
def test_split_slots_give_the_same_terms(spark, data):
    series = _series(spark, data)
    domain = spark.createDataFrame([(c,) for c in CODES], "airport string")
    cols = ["year", "month", "day", "hour", "a", "b", "sq_diff"]
    plain = sorted(tuple(r) for r in distance.pair_terms(series, domain).select(*cols).collect())
    split = sorted(tuple(r) for r in distance.pair_terms(series, domain, slot_blocks=4).select(*cols).collect())
    assert plain == split
