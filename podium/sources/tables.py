"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet with its declared schema.

    Declaring the schema skips inference; column pruning and filters still
    reach the Parquet scan.
    """
    return read_path(spark, table_path(data_dir, name), name)


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from ``path`` (Parquet) with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)
