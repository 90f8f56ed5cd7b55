"""The enriched output kept current by deliveries, and merges of entries with null keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium import jobs
from tests.oracle import rows_of


def same(got, want):
    assert rows_of(map(tuple, got.collect())) == rows_of(map(tuple, want.select(*got.columns).collect()))


def test_report_of_the_feed(spark, small_dir):
    rows = jobs.fill_values_after_feed(spark, small_dir).collect()
    groups = {(r.Sex, r.Sport) for r in jobs._athletes(spark, small_dir).collect() if r.Sex in ("M", "F") and r.Sport}
    assert len(rows) >= 2 * len(groups) + 1 and len({(r.measure, r.Sex, r.Sport) for r in rows}) == len(rows)
    assert any(r.observed_after != r.observed_before for r in rows)
