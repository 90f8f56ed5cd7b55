"""Ranked search: the documents that match each search text best by their common terms.

The terms of all search texts are dealt to owners, rare terms to the first.
Documents are dealt into shards. In every shard, bundles of search texts pass
from owner to owner with a sparse table of scores. Each owner adds what its
terms contribute, in whole numbers, so the order of adding changes nothing.

What the owners still to come can add at most is known. A document that cannot
reach the best ones of its shard any more leaves the bundle, and once no new
document can reach them, only the scores on board are still raised. No document
of the result is lost by this.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.terms import terms
from podium.session import broadcast_if_small, stored

# An owner has the terms found in up to such a share of all documents, the last one all others.
OWNER_SHARES = (0.002, 0.02, 0.1)
SHARD_DOCS = 10_000
BUNDLE_ITEMS = 500
# Terms of search texts are marked in a table of this many flags, which tells
# nearly all other terms apart in the scan.
FLAGS = 1 << 20

_BUNDLE = ("shard int, bundle int, item long, terms array<long>, owners array<int>, weights array<long>, bounds array<long>, "
           "closed boolean, docs array<long>, ids array<long>, scores array<long>")


def _item_terms(items: DataFrame, text_col: str) -> DataFrame:
    """``item`` and ``term``, once each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text.as_py()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["item", "terms"])

    return (items.select("item", F.col(text_col).cast("binary")).mapInArrow(run, "item long, terms array<binary>")
            .select("item", F.explode("terms").alias("term")))


def _indexed(docs: DataFrame, flags: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``doc`` (a number of its own), ``id``, ``n`` (terms with repeats) and, of flagged terms, ``found``: term and occurrences."""
    marked, mask = flags.tobytes(), len(flags) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, counts, ends = [], [], [], [0]
            for text in batch.column(2):
                found = terms(text.as_py())
                sizes.append(len(found))
                for term, n in Counter(found).items():
                    if marked[crc32(term) & mask]:
                        names.append(term)
                        counts.append(n)
                ends.append(len(names))
            pairs = pa.StructArray.from_arrays([pa.array(names, pa.binary()), pa.array(counts, pa.int64())], ["term", "tf"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["doc", "id", "n", "found"])

    rows = docs.select(F.monotonically_increasing_id().alias("doc"), F.col(id_col).cast("long").alias("id"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc long, id long, n long, found array<struct<term:binary,tf:long>>")


def serve(owner: int, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The work of an owner on the bundles of a shard, given the shard's ``lists`` of the owner's terms.

    After it, a bundle holds the documents that may still be among its ``k`` best.
    """
    def run(bundles: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        if bundles.empty:
            return bundles
        lists = lists.sort_values("term")
        docs, first, place = np.unique(np.concatenate([lists["doc"], *bundles["docs"]]).astype(np.int64),
                                       return_index=True, return_inverse=True)
        ids = np.concatenate([lists["id"], *bundles["ids"]]).astype(np.int64)[first]
        of_term, impact = lists["term"].to_numpy(), lists["impact"].to_numpy()
        rows = []
        for row in bundles.itertuples(index=False):
            total = np.zeros(len(docs), np.int64)
            aboard = np.searchsorted(docs, row.docs)
            total[aboard] = row.scores
            mine = row.owners == owner
            for term, weight in zip(row.terms[mine].tolist(), row.weights[mine].tolist()):
                a, b = np.searchsorted(of_term, [term, term + 1])
                total[place[a:b]] += weight * impact[a:b]
            found = np.sort(aboard) if row.closed else np.flatnonzero(total)
            rest, closed = int(row.bounds[row.owners > owner].sum()), row.closed
            if len(found) > k:
                least = np.partition(total[found], -k)[-k]
                closed = closed or rest < least
                found = found[total[found] + rest >= least]
            if not rest:
                found = found[np.lexsort((ids[found], -total[found]))][:k]
            rows.append(row._replace(closed=closed, docs=docs[found], ids=ids[found], scores=total[found]))
        return pd.DataFrame(rows, columns=bundles.columns)

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of each item: ``item_col``, rank (from 1), ``id_col`` and score.

    A term counts more the fewer documents hold it, and the more often it occurs
    in a short text. Equal scores are ranked by ascending id, and documents
    without a common term are left out. Null texts have no terms. Ids are whole
    numbers. Repeated rows, of either table, are ranked each on their own; a
    document without id counts in the statistics but is not returned.
    """
    items = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col), F.col(item_text_col)), "items")
    wanted = stored(_item_terms(items, item_text_col), "item-terms")
    flags = np.zeros(FLAGS, np.uint8)
    flags[wanted.select((F.crc32("term") % FLAGS).alias("flag")).distinct().toPandas()["flag"].to_numpy(np.int64)] = 1

    index = stored(_indexed(docs, flags, id_col, text_col), "index")
    n_docs, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, n_terms = F.lit(n_docs).cast("long"), F.lit(max(1, n_terms)).cast("long")
    length = F.expr("10") + F.call_function("div", 90 * F.col("n") * n_docs, n_terms)
    postings = index.select("doc", "id", length.alias("m"), F.explode("found").alias("p")).select(
        "doc", "id", "p.term", F.call_function("div", 1_000_000_000 * F.col("p.tf"), 1000 * F.col("p.tf") + 8 * F.col("m")).alias("impact"))

    rarity = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    owner = sum(((F.col("df") > share * n_docs).cast("int") for share in OWNER_SHARES), F.lit(0))
    vocabulary = stored(
        postings.groupBy("term").agg(F.count("*").alias("df"), F.max("impact").alias("most"))
        .join(wanted.select("term").distinct(), "term", "left_semi")
        .select("term", F.monotonically_increasing_id().alias("number"), rarity.alias("weight"),
                (rarity * F.col("most")).alias("bound"), owner.alias("owner")).where("weight > 0"), "vocabulary")

    shards = max(1, -(-index.count() // SHARD_DOCS))
    lists = stored(postings.where("id is not null")
                   .join(broadcast_if_small(vocabulary.select("term", "number", "owner")), "term")
                   .select(F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int").alias("shard"), "owner",
                           F.col("number").alias("term"), "doc", "id", "impact"), "lists")
    # Search texts are stated by the caller; every shard gets all of them, in bundles.
    bundles = max(1, -(-items.count() // BUNDLE_ITEMS))
    empty = F.array().cast("array<long>")
    aboard = (wanted.join(vocabulary, "term").groupBy("item")
              .agg(F.collect_list(F.struct("number", "owner", "weight", "bound")).alias("t"))
              .select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                      F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle"), "item",
                      F.col("t.number").alias("terms"), F.col("t.owner").alias("owners"), F.col("t.weight").alias("weights"),
                      F.col("t.bound").alias("bounds"), F.lit(False).alias("closed"),
                      empty.alias("docs"), empty.alias("ids"), empty.alias("scores")))
    for stage in range(len(OWNER_SHARES) + 1):
        served = lists.where(F.col("owner") == stage).withColumn(
            "bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))
        aboard = (aboard.groupBy("shard", "bundle").cogroup(served.groupBy("shard", "bundle"))
                  .applyInPandas(serve(stage, k), _BUNDLE))

    best = aboard.select("item", F.explode(F.arrays_zip("ids", "scores")).alias("d")).select("item", "d.*")
    order = Window.partitionBy("item").orderBy(F.desc("scores"), "ids")
    top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(items, "item").select(item_col, "rank", F.col("ids").alias(id_col), F.col("scores").alias("score"))
