"""Correlations of columns that are constant, hold too few pairs, or are not numbers."""

from __future__ import annotations

import pytest

from podium.operators.profile import correlation_matrix


def test_undefined_correlations_are_null(spark):
    rows = [(1.0, 2.0, None, 4.0), (1.0, 3.0, 5.0, 6.5), (1.0, float("nan"), None, 1.0)]
    df = spark.createDataFrame(rows, "same double, b double, once double, d double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, df.columns).collect()}
    assert len(got) == 16
    defined = {pair: r for pair, r in got.items() if r is not None}
    assert defined == {("b", "b"): 1.0, ("d", "d"): 1.0, ("b", "d"): pytest.approx(1.0), ("d", "b"): pytest.approx(1.0)}
