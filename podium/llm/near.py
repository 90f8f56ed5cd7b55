"""Near-duplicate documents: groups linked by the Jaccard similarity of their word n-grams.

A text's set holds the hashes of its distinct n-grams. Equal sets are one node.
Similar sets differ in few elements, so when both are dealt into small slices by
hash, some slices hold the same elements. Nodes that share such a slice are
gathered, and inside each gathering an exact T-occurrence search over inverted
lists finds who is similar enough.

A gathering too large for a task is split into blocks that all get the same few
hubs, which connect most of a large group of near duplicates. Links that are
still missing lie between sets of different components. Similar sets share one
of their first elements in any common order (prefix filter), so with rare
elements first, only sets that share such an element are searched together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm import sketch
from podium.llm.overlap import SetIndex
from podium.llm.windows import WORD, mixed, window_hashes, word_hashes
from podium.operators.components import components
from podium.session import stored

PERCENT = 85
SHINGLE_WORDS = 4
# Rows whose keys, hundreds for each, are passed on together.
DESCRIBED_ROWS = 1_000
# Sets searched together by one task, and hubs that all blocks of a gathering share.
BLOCK_SETS = 2_000
HUBS = 8
# One set in so many tells which elements are common, from at most so many elements.
SAMPLED = 64
SAMPLED_ELEMENTS = 50_000_000
# Elements in a slice on average and at least, and slices of a set at least: it
# is dealt out again and again until it has so many. Below 85 percent similar sets
# have fewer slices alike, so more are needed.
SLICE_ELEMENTS = 6
LEAST_ELEMENTS = 3
SLICES = 100
SLICES_BELOW_85 = 150


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; all words are one run if fewer."""
    words = word_hashes(WORD.findall((text or "").encode().lower().decode()))
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def set_key(elements: np.ndarray) -> int:
    """A signed 64-bit hash of a set."""
    return int(mixed(np.array([mixed(elements).sum(dtype=np.uint64) + np.uint64(len(elements))])).view(np.int64)[0])


def packed(elements: np.ndarray) -> bytes:
    """The lowest 48 bits of each element, plenty to tell the elements of two sets apart."""
    return elements.view(np.uint16).reshape(-1, 4)[:, :3].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The elements of ``packed``."""
    return np.pad(np.frombuffer(data, np.uint16).reshape(-1, 3), ((0, 0), (0, 1))).view(np.uint64).ravel()


def small_sets(percent: int) -> range:
    """Sizes of sets that differ from similar ones in one element at most; smaller sets are similar to equal ones alone.

    The last size is the first that may also differ in two.
    """
    apart = max(1, 100 - percent)
    return range(-(-percent // apart), -(-2 * percent // apart) + 1)


def _levels(size: int, percent: int) -> set[int]:
    """Into how many slices, a power of two, a set of ``size`` and any similar one may be dealt."""
    slices = lambda n: 1 << max(1, round(math.log2(n / SLICE_ELEMENTS)))
    return {slices(-(-percent * size // 100)), slices(100 * size // percent)}


def slice_keys(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of which two similar sets have some in common, and other sets hardly ever.

    Sets in ``small_sets`` have a key for all elements and for all but each one.
    For larger sets, the elements in each slice make a key. Sets at the threshold
    of 85 percent differ in less than 0.18 elements for each one they have, which
    leaves more than a fifth of at least ``SLICES`` slices alike; at 80 percent it
    is more than an eighth of ``SLICES_BELOW_85``. That none is would happen about
    once in 10 ** 9 such pairs, and far less often for closer ones.
    """
    n, keys, small = len(elements), [], small_sets(percent)
    least = SLICES if percent >= 85 else SLICES_BELOW_85
    if n in small:
        own = mixed(elements)
        keys.append(np.append(own.sum(dtype=np.uint64) - own, own.sum(dtype=np.uint64)))
    if n >= small[-1]:
        for slices in _levels(n, percent):
            deals = -(-least // slices)
            own = mixed(elements + np.arange(1, deals + 1, dtype=np.uint64)[:, None])
            at = (own >> np.uint64(65 - slices.bit_length())).astype(np.int64) + slices * np.arange(deals)[:, None]
            sums = np.zeros(deals * slices, np.uint64)
            np.add.at(sums, at.ravel(), own.ravel())
            keys.append(sums[np.bincount(at.ravel(), minlength=len(sums)) >= LEAST_ELEMENTS])
    return mixed(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


def _described(docs: DataFrame, id_col: str, text_col: str, percent: int, size: int) -> DataFrame:
    """Each row's id, set size and node; where keys may be shared, these, once per node and batch; and the text's hash."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text"), F.xxhash64(text_col).alias("hash"))

    def keys_of(batch: pa.RecordBatch) -> np.ndarray:
        found = [slice_keys(shingles(text.as_py(), size), percent) for text in batch.column(0)]
        return np.concatenate(found) if found else np.empty(0, np.uint64)

    repeated, _ = sketch.count_hashes(texts, keys_of, ["_text"])
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for at in range(0, batch.num_rows, DESCRIBED_ROWS):
                part, rows = batch.slice(at, DESCRIBED_ROWS), []
                for text in part.column(1):
                    elements = shingles(text.as_py(), size)
                    node, keys = set_key(elements), None
                    if node not in seen:
                        keys = slice_keys(elements, percent)
                        keys = keys[shared.value(keys)].view(np.int64)
                        seen.add(node)
                    rows.append((len(elements), node, keys if keys is not None and len(keys) else None))
                sizes, nodes, keys = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(keys, pa.list_(pa.int64()))], ["id", "hash", "size", "node", "keys"])

    kind = texts.schema["id"].dataType.simpleString()
    described = stored(texts.mapInArrow(run, f"id {kind}, hash long, size long, node long, keys array<long>"), "described")
    shared.destroy()
    return described


def _sets(docs: DataFrame, members: DataFrame, text_col: str, size: int) -> DataFrame:
    """``hash`` and the packed set of every text that is a member of a gathering.

    A sketch of the members' hashes tells the texts apart in the scan, so only
    their sets are made and moved.
    """
    twice = members.select("hash", F.explode(F.array(F.lit(0), F.lit(1))))
    wanted, _ = sketch.count_hashes(twice, lambda b: mixed(b.column(0).to_numpy().view(np.uint64)), ["hash"],
                                    2 * members.count())
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            first = first[shared.value(mixed(hashes.view(np.uint64)))]
            sets = [packed(shingles(batch.column(1)[i].as_py(), size)) for i in first.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first)), pa.array(sets, pa.binary())],
                                             ["hash", "elements"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("_text"))
    sets = stored(texts.mapInArrow(run, "hash long, elements binary"), "sets")
    shared.destroy()
    return sets.dropDuplicates(["hash"])


def _gathered(described: DataFrame) -> DataFrame:
    """``node`` and ``root`` of all nodes that share keys, directly or through others.

    Every node of a key is linked with the key's least node, found over the one
    shuffle that brings equal keys together. Rows that do not fit in memory go to disk.
    """
    shared = described.where("keys is not null").select("node", F.explode("keys").alias("key"))
    least = F.min("node").over(Window.partitionBy("key"))
    return components(shared.select(F.col("node").alias("a"), least.alias("b")).where("a != b"))


def _search(sets: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of each block.

    ``placed`` says which block of which gathering (root) gets which node's set.
    Sets with ``asked`` are searched among all others of their block;
    without any, all are.
    """
    def run(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in part.groupby(["root", "block"]):
            block = block.sort_values("asked").drop_duplicates("node", keep="last")
            nodes, asked = block["node"].to_numpy(), np.flatnonzero(block["asked"])
            index = SetIndex([unpacked(e) for e in block["elements"]], percent)
            found += [(nodes[a], nodes[b]) for a, b in index.links(asked.tolist() if len(asked) else None)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    placed = stored(placed, "placed")
    tasks = max(1, -(-placed.count() // BLOCK_SETS))
    return stored(sets.join(placed, "hash").drop("hash")
                  .withColumn("task", F.pmod(F.xxhash64("root", "block"), F.lit(tasks)))
                  .groupBy("task").applyInPandas(run, "a long, b long"), "links")


def first_elements(elements: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first elements of a set, rare ones before ``common`` ones, of which similar sets have one in common."""
    return elements[np.lexsort((elements, common))][:len(elements) - -(-percent * len(elements) // 100) + 1]


def _across(sets: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Where to search for links between components of split gatherings, as ``_search`` takes it.

    ``large`` has the root, node, hash and label (component) of their members;
    ``asked`` is true outside the gathering's largest component, where every
    missing link has an end. Sets that share a first element are dealt into a
    grid: each cell has some of the asked sets and some of all.
    """
    spark = sets.sparkSession
    total = sets.agg(F.sum(F.length("elements") / 6)).first()[0] or 0
    one_in = max(SAMPLED, math.ceil(total / SAMPLED_ELEMENTS))
    sample = sets.where(F.pmod(F.xxhash64("hash", F.lit(2)), F.lit(one_in)) == 0)

    def joined(arrays: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(arrays) if arrays else np.empty(0, np.uint64)

    common, _ = sketch.count_hashes(sample, lambda b: joined([mixed(unpacked(e.as_py())) for e in b.column(0)]), ["elements"])
    shared = spark.sparkContext.broadcast(common)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [mixed(unpacked(e.as_py())) for e in batch.column(1)]
            rows = [first_elements(row, shared.value(row), percent).view(np.int64) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["hash", "firsts"])

    wanted = large.select("hash").distinct()
    found = stored(sets.join(wanted, "hash", "left_semi").select("hash", "elements")
                   .mapInArrow(firsts, "hash long, firsts array<long>"), "firsts")
    shared.destroy()
    repeated, _ = sketch.count_hashes(
        found, lambda b: joined([np.array(row.as_py(), np.int64).view(np.uint64) for row in b.column(0)]), ["firsts"])
    again = spark.sparkContext.broadcast(repeated)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(row.as_py(), np.int64) for row in batch.column(1)]
            rows = [row[again.value(row.view(np.uint64))] for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["hash", "firsts"])

    members = stored(found.mapInArrow(kept, "hash long, firsts array<long>").join(large, "hash")
                     .select("root", "node", "hash", "label", "asked", F.explode("firsts").alias("element")), "sharing")
    again.destroy()
    parts = lambda n: F.ceil(n / F.lit(BLOCK_SETS)).cast("int")
    # Elements of the very same sets are searched once.
    places = (members.groupBy("root", "element")
              .agg(F.count("*").alias("n"), F.count_if("asked").alias("n_asked"), F.bit_xor(F.xxhash64("node")).alias("same"),
                   F.min("label").alias("low"), F.max("label").alias("high"))
              .where("low != high").groupBy("root", "n", "n_asked", "same").agg(F.min("element").alias("element"))
              .select("root", "element", parts(F.col("n")).alias("columns"), parts(F.col("n_asked")).alias("rows")))
    placed = members.join(places, ["root", "element"])
    at = lambda parts: F.pmod(F.xxhash64("node", F.lit(3)), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    cell = [F.xxhash64("root", "element").alias("root"), (F.col("row") * F.col("columns") + F.col("column")).alias("block"),
            "node", "hash"]
    return (placed.withColumn("column", at("columns")).withColumn("row", every("rows")).select(*cell, F.lit(False).alias("asked"))
            .unionByName(placed.where("asked").withColumn("row", at("rows")).withColumn("column", every("columns"))
                         .select(*cell, F.lit(True).alias("asked"))))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                   shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col``, n_shingles and component_id, the smallest id among all rows linked with a row, for every row.

    Two rows are linked if their sets are at least ``percent`` percent similar
    (80 or more). A text without words has an empty set and is linked with
    nothing. Rows with null ids take part; a group of them alone has a null component_id.
    """
    described = _described(docs, id_col, text_col, percent, shingle_words)
    gathered = stored(_gathered(described), "gathered")
    texts = described.where("keys is not null").groupBy("node").agg(F.min("hash").alias("hash"))
    blocks = gathered.groupBy("root").agg(F.ceil(F.count("*") / F.lit(BLOCK_SETS)).cast("int").alias("blocks"))
    members = stored(gathered.join(blocks, "root").join(texts, "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "members")
    sets = _sets(docs, members, text_col, shingle_words)
    in_block = members.select("root", "block", "node", "hash", F.lit(False).alias("asked"))

    # Hubs are the members with the smallest hashes: every block gets the same.
    large = members.where("blocks > 1")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    hubs = (large.groupBy("root", "blocks", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(HUBS)).alias("nth"))
            .agg(F.min_by(F.struct("node", "hash"), F.xxhash64("node")).alias("hub"))
            .select("root", every_block, "hub.node", "hub.hash", F.lit(False).alias("asked")))
    links = _search(sets, in_block.unionByName(hubs), percent)

    if not large.isEmpty():
        labels = (large.join(components(links).withColumnRenamed("root", "label"), "node", "left")
                  .withColumn("label", F.coalesce("label", "node")))
        sizes = labels.groupBy("root", "label").count()
        largest = sizes.groupBy("root").agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.count("*").alias("labels"))
        open_ones = stored(labels.join(largest.where("labels > 1"), "root")
                           .select("root", "node", "hash", "label", (F.col("label") != F.col("largest")).alias("asked")), "open")
        if not open_ones.isEmpty():
            links = links.unionByName(_search(sets, _across(sets, open_ones, percent), percent))

    roots = components(links)
    rows = described.select("id", "size", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rows.where("size > 0").groupBy("root").agg(F.min("id").alias("least"))
    return rows.join(least, "root", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT,
                       shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The row of each near-duplicate group with the smallest id, with all its columns.

    Rows are told apart by id and text; of rows alike in both, one stays.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    groups = similar_groups(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text",
                            percent, shingle_words)
    first = groups.where("key = component_id").select("key").distinct()
    # Keys may hold a null id, which a join on the struct would not match.
    same = F.xxhash64("key").alias("hash")
    return (rows.select("doc", same).join(first.select(same), "hash", "left_semi").dropDuplicates(["hash"])
            .select("doc.*"))
