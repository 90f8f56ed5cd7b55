"""Value repair: constants, sentinels, lookups, overrides, patches and row-identity merges.

Lookups are joins against a small table with one row per key. Overrides and
patches are literal ``CASE`` expressions, so they cost nothing beyond a
projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import broadcast_lookup


def fill_constant(df: DataFrame, col: str, value) -> DataFrame:
    """Nulls of ``col`` become ``value``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def unique_lookup(lookup: DataFrame, key: str, value: str) -> DataFrame:
    """A (key, value) lookup with one row per key.

    When a key repeats, its greatest value is kept, so the result does not
    depend on row order. A ``_hit`` column marks that the key was found.
    """
    return (lookup.groupBy(key).agg(F.max(value).alias(value))
            .withColumn("_hit", F.lit(True)))


def lookup_overwrite(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str,
                     lookup_value: str, target: str, on_miss: str | None = None,
                     null_text: str | None = None) -> DataFrame:
    """Replace every value of ``target`` with the lookup value of the row's key.

    An absent key gives ``on_miss``; a found value equal to ``null_text``
    gives null. The lookup is reduced to one row per key and broadcast when its
    size is proven small, otherwise shuffle-joined.
    """
    small = unique_lookup(lookup.select(lookup_key, lookup_value), lookup_key, lookup_value)
    small = broadcast_lookup(small.withColumnsRenamed({lookup_key: "_lk", lookup_value: "_lv"}))
    found = F.col("_lv")
    if null_text is not None:
        found = F.nullif(found, F.lit(null_text))
    new = F.when(F.col("_hit"), found).otherwise(F.lit(on_miss))
    joined = df.join(small, df[key] == small["_lk"], "left")
    return joined.select(*[new.alias(c) if c == target else F.col(c) for c in df.columns])


def override_expr(col: str | Column, key: str | Column, mapping: Mapping[str, str]) -> Column:
    """``col`` replaced by a literal for each listed key, unchanged elsewhere."""
    c = F.col(col) if isinstance(col, str) else col
    k = F.col(key) if isinstance(key, str) else key
    if not mapping:
        return c
    expr = None
    for key_value, new_value in mapping.items():
        expr = (F.when(k == F.lit(key_value), F.lit(new_value)) if expr is None
                else expr.when(k == F.lit(key_value), F.lit(new_value)))
    return expr.otherwise(c)


def override_by_key(df: DataFrame, target: str, key: str, mapping: Mapping[str, str]) -> DataFrame:
    """Set ``target`` to a literal for listed keys, whatever it held."""
    return df.withColumn(target, override_expr(target, key, mapping))


def invert_lookup(lookup: DataFrame, key: str, value: str, na_text: str | None = None) -> DataFrame:
    """Value-to-key lookup read backwards from a key-to-value table.

    Where several keys share a value the greatest key wins, which is the last
    one of a table sorted by key. Null values, and ``na_text``, are left out.
    """
    rows = lookup.where(F.col(value).isNotNull())
    if na_text is not None:
        rows = rows.where(F.col(value) != F.lit(na_text))
    return rows.groupBy(value).agg(F.max(key).alias(key))


def fill_from_lookup(df: DataFrame, target: str, by: str, lookup: DataFrame,
                     lookup_key: str, lookup_value: str, on_miss: str | None = None) -> DataFrame:
    """Fill only the missing values of ``target`` with the lookup value of ``by``.

    A row whose ``by`` is absent from the lookup gets ``on_miss``. Present
    values are never changed.
    """
    small = broadcast_lookup(
        unique_lookup(lookup.select(lookup_key, lookup_value), lookup_key, lookup_value)
        .withColumnsRenamed({lookup_key: "_lk", lookup_value: "_lv"}))
    joined = df.join(small, df[by] == small["_lk"], "left")
    filled = F.when(F.col(target).isNotNull(), F.col(target)).when(
        F.col("_hit"), F.col("_lv")).otherwise(F.lit(on_miss))
    return joined.select(*[filled.alias(c) if c == target else F.col(c) for c in df.columns])


def conditional_patch(df: DataFrame, target: str, by: str, mapping: Mapping[str, str],
                      only_where: Column) -> DataFrame:
    """Set ``target`` from ``mapping[by]`` only on rows meeting ``only_where``."""
    patched = override_expr(target, by, mapping)
    return df.withColumn(target, F.when(only_where, patched).otherwise(F.col(target)))


def combine_first(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Patch ``left`` from ``right`` by a unique key.

    One row per key found in either table. Each other column takes the left
    value when a left row exists and its value is not null, otherwise the
    right value. Columns of only one side are kept as they are.
    """
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    l = left.select(*keys, *[F.col(c).alias(f"_l_{c}") for c in lcols])
    r = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in rcols])
    joined = l.join(r, list(keys), "full")
    out = [F.col(k) for k in keys]
    for c in lcols + [c for c in rcols if c not in lcols]:
        if c in lcols and c in rcols:
            out.append(F.coalesce(F.col(f"_l_{c}"), F.col(f"_r_{c}")).alias(c))
        elif c in lcols:
            out.append(F.col(f"_l_{c}").alias(c))
        else:
            out.append(F.col(f"_r_{c}").alias(c))
    return joined.select(*out)
