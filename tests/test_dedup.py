"""Removal of repeated rows, and their numbering."""

from __future__ import annotations

from podium.operators import relational

NAN = float("nan")
ROWS = [(1, "a", 1.0), (1, "a", 1.0), (1, None, NAN), (1, None, NAN), (1, None, None), (2, "a", 0.0), (2, "a", -0.0), (3, "b", 2.0)]


def test_rows_that_occur_once_are_kept_apart(spark):
    df = spark.createDataFrame(ROWS, "id long, name string, size double")
    once, others = relational.split_by_repeats(df)
    assert sorted(map(repr, map(tuple, once.collect()))) == ["(1, None, None)", "(3, 'b', 2.0)"]
    assert others.count() == 6


def test_repeated_rows_are_kept_once(spark, monkeypatch):
    df = spark.createDataFrame(ROWS, "id long, name string, size double")
    want = sorted(map(repr, map(tuple, df.dropDuplicates().collect())))
    plain = lambda rows: sorted(repr(tuple(r)).replace("-0.0", "0.0") for r in rows)
    assert len(want) == 5 and plain(relational.dedup_rows(df).collect()) == [w.replace("-0.0", "0.0") for w in want]
    monkeypatch.setattr(relational, "MAX_REPEATED", 0)
    assert plain(relational.dedup_rows(df).collect()) == [w.replace("-0.0", "0.0") for w in want]


def test_many_repeated_rows_do_not_bring_back_those_that_occur_once(spark, monkeypatch):
    monkeypatch.setattr(relational, "MAX_REPEATED", 0)
    df = spark.range(3000).selectExpr("id % 2000 AS id", "'x' AS name")
    once, others = relational.split_by_repeats(df)
    assert sorted(r.id for r in once.collect()) == list(range(1000, 2000))
    assert sorted(r.id for r in others.collect()) == sorted([*range(1000)] * 2)


def test_no_task_counts_the_hashes_of_many_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "HASHES_PER_TASK", 100)
    counted = []
    monkeypatch.setattr(relational, "materialize", lambda df: counted.append(df) or df)
    relational.split_by_repeats(spark.range(3000).selectExpr("id % 2000 AS id"))
    assert counted[0].rdd.getNumPartitions() == 30


def test_numbering_shuffles_rows_once(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if Spark did not know the first positions to be few
    try:
        df = relational.numbered(spark.range(100).selectExpr("id % 7 AS year", "id"), "year", rows_per_task=10)
        assert "SortMergeJoin" not in df._jdf.queryExecution().executedPlan().toString()
        assert [r.year for r in df.orderBy("position").collect()] == sorted(i % 7 for i in range(100))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
