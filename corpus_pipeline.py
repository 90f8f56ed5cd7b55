"""Preparing a corpus for training: each stage takes the documents that the one before it kept.

Every stage but the last returns the columns of the input documents. The tables
``documents`` and ``labels`` lie as Parquet in one folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import near, packing, quality, repeats, secrets
from podium.session import stored
from podium.sources.tables import table_path

# Texts are near duplicates if they share so many percent of their runs of so many words.
NEAR_PERCENT = 80
NEAR_WORDS = 5


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars set to the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text passes the limits and the isolation forest."""
    return quality.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, and of repeated rows one."""
    return near.keep_one_per_group(docs, percent=NEAR_PERCENT, shingle_words=NEAR_WORDS)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that repeat; one with no word left goes."""
    return _measured(repeats.remove_repeats(docs)).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return _measured(secrets.mask_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result but the last is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
