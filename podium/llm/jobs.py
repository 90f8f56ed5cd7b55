"""Ready-made jobs over a folder of corpus tables, with production parameters.

Each takes ``(spark, data_dir)`` and covers its whole table. Vocabulary files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from podium.llm import (encoding, licences, near, neighbours, packing, pages, planes, quality, ranking, repeats, resampling,
                        scoring, secrets)
from podium.session import new_run_dir
from podium.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token-id files and read back: where each lies and its checksum."""
    path = new_run_dir(spark, "token-files")
    planes.write_token_files(_table(spark, data_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return planes.read_token_files(spark, path)


def byte_level_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded with the many-language ranks and decoded again."""
    return encoding.rank_round_trip(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality statistics and verdict of every document."""
    return quality.judge_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    return secrets.scan(_table(spark, data_dir, "documents"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    return licences.scan(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    return repeats.removal_report(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near.similar_groups(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark text best."""
    return ranking.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn the more likely the more their words are like those of the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by a language model learnt from four fifths of them."""
    return scoring.score_texts(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
