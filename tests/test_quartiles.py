"""Quartiles found between the edges of a sketch equal those of the sorted values."""

from __future__ import annotations

import numpy as np

from podium.operators import distributions


def test_quartiles_of_long_and_short_columns(spark):
    rng = np.random.default_rng(8)
    columns = {"ids": rng.permutation(60_000) * 3.0, "hot": np.repeat([5.0, 7.0], [15_001, 20_002]), "one": np.array([4.0]),
               "short": rng.normal(size=9_999), "pair": np.array([1.0, 2.0]), "even": rng.normal(size=10_001)}
    rows = spark.createDataFrame([(c, float(v)) for c, values in columns.items() for v in values], "column_name string, value double")
    got = {r.column_name: r for r in distributions.spread_quartile_stats(rows, "column_name").collect()}
    for name, values in columns.items():
        r = got[name]
        assert np.allclose([r.n, r.q1, r.median, r.q3, r._min, r._max],
                           [len(values), *np.quantile(values, [0.25, 0.5, 0.75]), values.min(), values.max()]), name
