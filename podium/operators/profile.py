"""Profiles of a table: missing values, distinct values, category counts,
correlations and group sizes.

Each profile is one aggregate whose result is small; several columns are
profiled in the same pass by unpivoting them to (column_name, value) pairs or
by one aggregate expression per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.expressions import is_missing, nan_to_null


def _is_fractional(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (null, or NaN in floating columns): (column_name, nulls)."""
    cols = list(cols or df.columns)
    counts = df.agg(*[F.count_if(is_missing(c, _is_fractional(df, c))).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "nulls")


def count_distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-missing values per column, and the same plus one when any value is missing.

    Rows are turned into (column, value) pairs, which are deduplicated map-side,
    so no row is carried along once per column. A number's text is exact.
    """
    cols = list(cols or df.columns)
    # Adding zero makes the two floating zeros one value.
    values = df.select(*[(nan_to_null(c) + F.lit(0.0)).alias(c) if _is_fractional(df, c) else F.col(c) for c in cols])
    counts = _as_text_pairs(values, cols).distinct().groupBy("column_name").agg(
        F.count("value").alias("distinct_values"), F.count(F.lit(1)).alias("distinct_with_missing"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, cols))).alias("column_name"))
    return names.join(counts, "column_name", "left").fillna(0)


def _as_text_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One (column_name, value) row per input row and column, values as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value")


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of each column, null included: (column_name, value)."""
    return _as_text_pairs(df, cols).distinct()


def category_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per non-null value of each column: (column_name, value, rows).

    Counting combines map-side, so a value held by a third of the rows costs
    one partial count per task.
    """
    return (_as_text_pairs(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, over rows where both are present.

    One pass computes the co-moments of all pairs with ``regr_sxx``,
    ``regr_syy`` and ``regr_sxy``, which skip rows with a null on either
    side. r is null for fewer than two rows or a constant column; the
    diagonal is 1 where defined, for which a column's range is enough.
    """
    cols = list(cols)
    aggs = []
    v = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(v[b], v[a]).alias(f"n{i}"), F.regr_sxx(v[b], v[a]).alias(f"xx{i}"),
                 F.regr_syy(v[b], v[a]).alias(f"yy{i}"), F.regr_sxy(v[b], v[a]).alias(f"xy{i}")]
    aggs += [f(v[c]).alias(f"{name}{i}") for i, c in enumerate(cols) for f, name in ((F.min, "min"), (F.max, "max"))]
    row = df.agg(*aggs)
    out = [F.struct(F.lit(c).alias("col_a"), F.lit(c).alias("col_b"),
                    F.when(F.col(f"min{i}") < F.col(f"max{i}"), F.lit(1.0)).alias("r")) for i, c in enumerate(cols)]
    for i, (a, b) in enumerate(pairs):
        defined = (F.col(f"n{i}") >= 2) & (F.col(f"xx{i}") > 0) & (F.col(f"yy{i}") > 0)
        r = F.col(f"xy{i}") / F.sqrt(F.col(f"xx{i}") * F.col(f"yy{i}"))
        # least and greatest skip nulls, so an undefined r must not reach them.
        r = F.when(defined, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r")
        out += [F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), r) for x, y in ((a, b), (b, a))]
    return row.select(F.inline(F.array(*out)))


def group_count(df: DataFrame, keys: Sequence[str], col: str | None = None,
                name: str = "rows", drop_null_keys: bool = True) -> DataFrame:
    """Rows (or non-null values of ``col``) per group; null keys dropped as pandas does."""
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    value = F.count(F.col(col)) if col else F.count(F.lit(1))
    return df.groupBy(*keys).agg(value.alias(name))


def largest_groups(counts: DataFrame, value: str) -> DataFrame:
    """Groups whose count equals the maximum count, ties all kept.

    The maximum is a one-row aggregate of the (small) grouped result, joined
    back by value.
    """
    top = counts.agg(F.max(value).alias(value))
    return counts.join(F.broadcast(top), value, "left_semi")
