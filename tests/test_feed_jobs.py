"""Feed parsing, the ingestion stream and the merged tables equal their SQL statements."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.sources import feed_sql
from podium.sources.tables import read_table
from podium.streaming import  streams_sql
from tests.oracle import assert_same, duck

CASES = [
    (jobs.feed_csv_parse, feed_sql.FEED_CSV_PARSE_SQL),
    (jobs.feed_quarantine, feed_sql.FEED_QUARANTINE_SQL),
    (jobs.feed_file_summary, feed_sql.FEED_FILE_SUMMARY_SQL),
    (jobs.stream_ingest_entries, feed_sql.STREAM_INGEST_ENTRIES_SQL),
    (jobs.stream_late_lines, feed_sql.STREAM_LATE_LINES_SQL),
    (jobs.stream_entries_per_window, feed_sql.STREAM_ENTRIES_PER_WINDOW_SQL),
    (jobs.feed_upsert_latest, feed_sql.FEED_UPSERT_LATEST_SQL),
    (jobs.stream_medals_by_noc, feed_sql.STREAM_MEDALS_BY_NOC_SQL),
    (jobs.merge_feed_into_athletes, feed_sql.MERGE_FEED_INTO_ATHLETES_SQL),
    (jobs.athlete_etl_incremental, streams_sql.ATHLETE_ETL_INCREMENTAL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} not found")
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _split_feed_by_arrival(spark, data_dir, folder, parts):
    """Write the feed as ``parts`` Parquet files in arrival order, older files with older times."""
    lines = read_table(spark, data_dir, "entry_feed")
    ordered = lines.withColumn("_t", F.unix_micros(F.col("arrived_at").cast("timestamp")))
    bounds = ordered.select(F.percentile("_t", F.array(*[F.lit(i / parts) for i in range(1, parts)]))).first()[0]
    edges = [None, *bounds, None]
    base = time.time() - 3600
    os.makedirs(folder)
    for i in range(parts):
        chunk = ordered
        if edges[i] is not None:
            chunk = chunk.where(F.col("_t") >= edges[i])
        if edges[i + 1] is not None:
            chunk = chunk.where(F.col("_t") < edges[i + 1])
        stage = os.path.join(folder + "-stage", str(i))
        chunk.drop("_t").coalesce(1).write.parquet(stage)
        part = next(p for p in os.listdir(stage) if p.endswith(".parquet"))
        target = os.path.join(folder, f"feed-{i:03d}.parquet")
        shutil.copyfile(os.path.join(stage, part), target)
        os.utime(target, (base + i * 10, base + i * 10))


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in (
    jobs.stream_ingest_entries, jobs.stream_entries_per_window, jobs.athlete_etl_incremental)])
def test_a_feed_stored_as_a_folder_is_ingested_whole(spark, small_dir, tmp_path, job, sql):
    for name in ("athlete_events", "noc_regions", "summer_medals", "winter_medals", "entry_feed"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same(job(spark, str(tmp_path)), duck(small_dir), sql)
