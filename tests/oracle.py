"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("athlete_events", "noc_regions", "summer_medals", "winter_medals", "entry_feed")


def duck(data_dir: str):
    """A DuckDB connection with each input table registered as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def assert_same(spark_df, con, sql, digits=6, ordered=False):
    """The Spark rows equal the SQL rows as a multiset (or in order), floats rounded."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.sql(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        w = [tuple(_norm(v, digits) for v in r) for r in want]
        assert g == w, f"first difference: {next((a, b) for a, b in zip(g, w) if a != b)}"
        return
    g, w = rows_of(got, digits), rows_of(want, digits)
    if g != w:
        extra = list((g - w).items())[:5]
        missing = list((w - g).items())[:5]
        raise AssertionError(f"spark-only rows {extra}; sql-only rows {missing}")
