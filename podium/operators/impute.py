"""Mean imputation: global, per group, and level by level up a group hierarchy.

The big table is read twice at most: one aggregate builds per-group sums and
counts, and one join puts the fill values back. The level-by-level logic runs
on the small table of group statistics, never on the rows themselves, so its
cost does not grow with the number of rows or of groups filled.

Missing means null or NaN. Fill values are means rounded half to even to
whole numbers; observed values are never changed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.expressions import is_missing, nan_to_null, round_half_even
from podium.session import broadcast_if_small


def measure_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Rows, sums and non-missing counts of ``cols`` per group of ``keys``.

    Columns: the keys, ``_n`` (rows), and ``_s_<col>`` / ``_k_<col>`` per column.
    Partial aggregation combines rows map-side, so a hot group costs no more
    than a small one.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        v = nan_to_null(c)
        aggs += [F.sum(v).alias(f"_s_{c}"), F.count(v).alias(f"_k_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def level_fills(stats: DataFrame, cols: Sequence[str], levels: Sequence[Sequence[str]],
                eligible: Column, rounding: bool = True) -> DataFrame:
    """Fill value per finest group and column, level by level.

    ``levels`` go from fine to coarse; each lists grouping keys that are a
    subset of the keys of ``stats``. At each level a group's mean is taken over
    its present values including the fills of earlier levels, and an eligible
    finest group with missing values and no fill yet takes it. Returns the
    keys of ``stats`` and ``_fill_<col>`` per column (null: not filled).
    """
    st = stats.withColumn("_elig", F.coalesce(eligible, F.lit(False)))
    for c in cols:
        st = st.withColumns({f"_cs_{c}": F.col(f"_s_{c}"), f"_ck_{c}": F.col(f"_k_{c}"),
                             f"_fill_{c}": F.lit(None).cast("double")})
    for i, level in enumerate(levels):
        w = Window.partitionBy(*level) if level else Window.partitionBy()
        means = {}
        for c in cols:
            total = F.sum(f"_cs_{c}").over(w)
            count = F.sum(f"_ck_{c}").over(w)
            mean = F.when(count > 0, total / count)
            means[f"_m{i}_{c}"] = round_half_even(mean) if rounding else mean
        st = st.withColumns(means)
        updates = {}
        for c in cols:
            mean = F.col(f"_m{i}_{c}")
            take = (F.col("_elig") & F.col(f"_fill_{c}").isNull()
                    & (F.col("_n") > F.col(f"_k_{c}")) & mean.isNotNull())
            updates[f"_fill_{c}"] = F.when(take, mean).otherwise(F.col(f"_fill_{c}"))
            updates[f"_cs_{c}"] = F.when(
                take, F.col(f"_s_{c}") + (F.col("_n") - F.col(f"_k_{c}")) * mean
            ).otherwise(F.col(f"_cs_{c}"))
            updates[f"_ck_{c}"] = F.when(take, F.col("_n")).otherwise(F.col(f"_ck_{c}"))
        st = st.withColumns(updates)
    keys = [c for c in stats.columns if not c.startswith("_")]
    return st.select(*keys, *[F.col(f"_fill_{c}") for c in cols])


def apply_fills(df: DataFrame, fills: DataFrame, keys: Sequence[str], cols: Sequence[str],
                missing_as_null: bool = True) -> DataFrame:
    """Put fill values into the missing cells of ``df``, matching groups null-safely.

    ``fills`` holds one row per group. It is broadcast when its row count is
    proven small and shuffle-joined otherwise. With ``missing_as_null`` an
    unfilled NaN is output as null; otherwise it stays as it was.
    """
    if keys:
        renamed = fills.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                               *[F.col(f"_fill_{c}") for c in cols])
        small = broadcast_if_small(renamed)
        cond = [df[k].eqNullSafe(small[f"_g_{k}"]) for k in keys]
        joined = df.join(small, cond, "left")
        fill_of = {c: F.col(f"_fill_{c}") for c in cols}
    else:
        # A global statistic is one row: it becomes a literal, with no join at all.
        row = fills.select(*[F.col(f"_fill_{c}") for c in cols]).first()
        joined = df
        fill_of = {c: F.lit(row[f"_fill_{c}"] if row else None).cast("double") for c in cols}
    out = []
    for c in df.columns:
        if c in cols:
            fill = fill_of[c]
            if missing_as_null:
                out.append(F.coalesce(nan_to_null(c), fill).alias(c))
            else:
                out.append(F.when(is_missing(c) & fill.isNotNull(), fill).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def impute_hierarchical_mean(df: DataFrame, cols: Sequence[str], levels: Sequence[Sequence[str]],
                             eligible: Column | None = None, missing_as_null: bool = True) -> DataFrame:
    """Fill ``cols`` with rounded group means, moving to coarser levels where a group has none.

    ``levels[0]`` is the finest grouping; by default only rows whose finest
    keys are all non-null are filled. A coarser mean includes the fills made
    at finer levels, so it is the mean of the column as it stands at that point.
    """
    keys = list(levels[0])
    if eligible is None:
        eligible = F.lit(True)
        for k in keys:
            eligible = eligible & F.col(k).isNotNull()
    stats = measure_stats(df, keys, cols)
    fills = level_fills(stats, cols, levels, eligible)
    return apply_fills(df, fills, keys, cols, missing_as_null)
