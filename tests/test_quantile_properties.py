"""Exact quantiles equal a full sort on random inputs, through both the direct and the
bracket-refinement paths."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from propensa.operators.quantiles import quantile_values, span_pieces, stack_columns

VALUES = st.lists(
    st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1,
    max_size=300,
)
PROBS = (0.0, 0.05, 0.5, 0.7, 0.8, 0.95, 0.99, 1.0)


def _sorted_quantile(values, p):
    s = sorted(v for v in values if v is not None)
    if not s:
        return None
    pos = p * (len(s) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(s) - 1)
    return s[lo] if pos == lo else s[lo] + (s[hi] - s[lo]) * (pos - lo)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=VALUES)
def test_matches_full_sort(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    long_df = stack_columns(df, ["x"])
    direct = quantile_values(long_df, 1, PROBS)
    refined = quantile_values(long_df, 1, PROBS, max_direct=16)
    for p in PROBS:
        want = _sorted_quantile(values, p)
        if want is None:
            assert direct[(0, p)] is None and refined[(0, p)] is None
        else:
            assert math.isclose(direct[(0, p)], want, rel_tol=1e-12, abs_tol=1e-9)
            assert refined[(0, p)] == direct[(0, p)]


def test_large_spans_are_counted_in_few_pieces(spark):
    df = spark.range(50_000).selectExpr("0 as gid", "(id - 20000) * 37.25D as v")
    pieces = span_pieces(df, [(0, -math.inf, math.nan, True), (0, 0.0, 37250.0, True), (0, 0.0, 372.5, False)]).collect()
    of = lambda span: sorted((r["first"], r["last"], r["n"]) for r in pieces if r["span"] == span)
    assert [sum(n for _, _, n in of(span)) for span in range(3)] == [50_000, 1001, 11]
    assert len(of(0)) < 4_500 and len(of(2)) == 11
    assert all(last < first for (_, last, _), (first, _, _) in zip(of(0), of(0)[1:]))
    assert quantile_values(df, 1, PROBS, max_direct=10) == quantile_values(df, 1, PROBS)


def test_infinite_values_end_the_search(spark):
    values = [-math.inf] * 40 + [float(i) for i in range(20)] + [math.inf] * 40
    df = spark.createDataFrame([(0, v) for v in values], "gid int, v double")
    assert quantile_values(df, 1, [0.0, 0.5, 1.0], max_direct=5) == {(0, 0.0): -math.inf, (0, 0.5): 9.5, (0, 1.0): math.inf}
