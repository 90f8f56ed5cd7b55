"""Renaming, appending, ranking, numbering and deduplication of rows.

Sorts put nulls last, and "first" always needs an explicit order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import broadcast_if_small, materialize, stored

# Hashes of repeated rows that are broadcast at most, about 100 MB in a task's memory.
MAX_REPEATED = 2_000_000
# With more, one bit of a bitmap marks each. It has so many words of 64 bits, which take as much memory.
BITMAP_WORDS = 1 << 21
# Hashes that a task counts, in about 130 MB.
HASHES_PER_TASK = 500_000


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping of old to new names."""
    return df.withColumnsRenamed(dict(mapping))


def union_by_name(first: DataFrame, second: DataFrame, source_col: str | None = None) -> DataFrame:
    """Append ``second`` to ``first`` by column name, duplicates kept.

    With ``source_col``, each row carries 0 when it came from ``first`` and 1
    from ``second``, so a later "keep first" can honour the append order.
    """
    if source_col:
        first = first.withColumn(source_col, F.lit(0))
        second = second.withColumn(source_col, F.lit(1))
    return first.unionByName(second, allowMissingColumns=True)


def top_k(df: DataFrame, value: str, key: str, k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``value``; ties go to the smaller ``key``.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    a merge of k rows per partition, so no full sort happens. ``rank`` is 1..k.
    """
    order = [F.desc_nulls_last(value), F.asc_nulls_last(key)]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col),
                      *df.columns)


def split_by_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that surely occur once, and all others.

    Only a hash of each row is shuffled to find those that occur again. Where
    these are too many to broadcast, a bitmap stands for them, and the few rows
    that share a bit with one count as others too. ``df`` is computed once for
    the hashes and once for each part, so it must give the same rows each time.
    """
    hashed = F.xxhash64(*df.columns)
    # Spark would merge small partitions until a task has millions of these short rows.
    tasks = max(1, -(-df.count() // HASHES_PER_TASK))
    # Counted after the shuffle: before it, hardly any hash would be there twice.
    repeated = materialize(df.select(hashed.alias("_repeated")).repartition(tasks, "_repeated")
                           .groupBy("_repeated").count().where("count > 1").select("_repeated"))
    same = hashed == F.col("_repeated")
    if repeated.count() > MAX_REPEATED:
        word = lambda h: F.shiftright(h, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1))
        place = lambda h: h.bitwiseAND(F.lit(63)).cast("int")
        repeated = materialize(repeated.groupBy(word(F.col("_repeated")).alias("_word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place(F.col("_repeated")))).alias("_bits")))
        same = (word(hashed) == F.col("_word")) & (F.getbit("_bits", place(hashed)) == 1)
    repeated = F.broadcast(repeated)
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (null equals null); rows that occur once are not shuffled."""
    once, others = split_by_repeats(df)
    # Shuffled first, so that no task holds all rows of its input to look for copies among them.
    return once.unionByName(others.repartition(*df.columns).dropDuplicates())


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order_by``.

    Written as an aggregate of ``min_by`` over a struct of the row, so each key
    group is reduced map-side before the shuffle, with no per-key sort.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order_by)
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.min_by(row, ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def join_keys(df: DataFrame, others: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Rows of ``df`` with (``left_semi``) or without (``left_anti``) a row of equal ``keys`` in ``others``; null equals null."""
    right = others.select(*[F.col(k).alias(f"_key_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return df.join(right, same, how)


def numbered(df: DataFrame, by: str, position: str = "position", rows_per_task: int = 1_000_000) -> DataFrame:
    """``df`` with ``position`` 1 to n in ascending order of ``by``, nulls last; equal values in any order.

    The rows of each value are split into parts of bounded size, the parts'
    sizes give every part its first position, and rows are numbered inside
    their part, so no task sorts the whole table. The first positions are
    broadcast if they are small, so that rows are shuffled once.
    """
    rows = stored(df, "numbered")
    parts = max(1, -(-rows.count() // rows_per_task))
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    sizes = rows.groupBy(by, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(F.asc_nulls_last(by), "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = broadcast_if_small(sizes.select(F.col(by).alias("_by"), F.col("_part").alias("_p"),
                                             F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(by, "_part").orderBy(*df.columns))
    placed = rows.withColumn("_nth", inside).join(
        starts, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_part") == F.col("_p")))
    return placed.select(*df.columns, (F.col("_start") + F.col("_nth")).alias(position))
