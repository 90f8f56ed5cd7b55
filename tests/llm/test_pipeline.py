"""The corpus pipeline on the small tables and on odd rows."""

from __future__ import annotations

import os
from collections import defaultdict

import corpus_pipeline
from podium.session import stored


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert docs.schema == source.schema, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 3
    assert docs.where("n_chars != length(text)").count() == 0
    assert docs.join(source, "doc_id", "left_anti").count() == 0


def test_a_text_with_a_fifth_more_appended_is_a_near_duplicate(spark):
    words = [f"w{i}" for i in range(104)]  # 100 runs of five words; the next texts have 80 and 79 of them
    rows = [(1, " ".join(words[:104])), (2, " ".join(words[:84])), (3, " ".join(words[20:103])), (4, "a b c d e f g h"),
            (5, "a b c d e f g h i"), (6, "a b c d e f g i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {1, 3, 4, 6}


def test_run_packs_what_is_left(spark, data_root):
    used = defaultdict(int)
    for r in corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).collect():
        used[r.sequence_id] += r.length
    assert used and max(used.values()) <= 2048


def test_every_stage_takes_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(30).unionByName(docs.limit(3)).unionByName(
        spark.createDataFrame([(None, None, None, None, None), (None, "", "", "", 0), (1, None, None, None, None)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, folder).count() <= 10 * odd.count(), name
        assert stage(spark, odd.limit(0), folder).count() == 0, name
