"""Monitoring the delivered feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.sources import feed
from podium.streaming import feed_tables


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, header lines, byte-order mark, rejected lines, replayed lines, arrival span.

    Replayed lines are the valid lines of the file that replay removal drops,
    counted as the file's valid lines minus its first deliveries. Both sides
    are per-file aggregates, so only small results are joined.
    """
    parsed = feed.parse_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.bool_or(F.col("has_bom")).alias("has_bom"),
        F.count_if(F.col("kind") == "invalid").alias("bad_lines"),
        F.count_if(F.col("kind") == "valid").alias("_valid"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))
    valid = parsed.where(F.col("kind") == "valid").select(*feed_tables.FEED_COLUMNS, "line")
    kept = (feed_tables.first_deliveries(valid).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("_kept")))
    return (per_file.join(kept, "file_name", "left")
            .select("file_name", "lines", "header_lines", "has_bom", "bad_lines",
                    (F.col("_valid") - F.coalesce(F.col("_kept"), F.lit(0))).alias("replayed_lines"),
                    "first_arrival", "last_arrival"))
