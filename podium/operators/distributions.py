"""Distribution statistics behind box plots, histograms, density curves and pair plots.

Inputs are unpivoted to long form (group keys..., column_name, value) with
missing values dropped, so one aggregate serves every column. Parameters that
depend on a whole column (quartiles, bin widths, bandwidths) come from a first
aggregate; they are one row per column or group and are joined back (or, for
a fixed list of columns, inlined as literals), then a second pass counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.expressions import nan_to_null
from podium.session import broadcast_if_small, materialize

GRID_POINTS = 200
MAX_BINS = 50


def long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = (),
                name: str = "column_name") -> DataFrame:
    """(keys..., column_name, value) for every present value of ``cols`` (NaN is missing)."""
    wide = df.select(*keys, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return (wide.unpivot(list(keys), list(cols), name, "value")
            .where(F.col("value").isNotNull()))


def quartile_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, q1, median, q3 per group; quantile p sits at position p*(n-1), interpolated linearly.

    Spark's exact ``percentile`` keeps one count per distinct value, so its
    memory follows the number of distinct values, not of rows.
    """
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"),
                                    F.min("value").alias("_min"), F.max("value").alias("_max"))
            .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"), "_min", "_max"))


def spread_quartile_stats(long: DataFrame, key: str, accuracy: int = 10_000) -> DataFrame:
    """``quartile_stats`` for columns with any number of distinct values, such as ids.

    A sketch brackets each quartile between two values few ranks apart. The
    values below a bracket are only counted, and only those inside it are
    sorted, so no task holds more than a few in ``accuracy`` of the values.
    """
    n = F.count(F.lit(1))
    sizes = long.groupBy(key).agg(n.alias("n"), F.min("value").alias("_min"), F.max("value").alias("_max"))
    points = materialize(sizes.select("*", F.explode(F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("p")))
    sketch = long.groupBy(key).agg(F.percentile_approx(
        "value", [p + step * 3 / accuracy for p in (0.25, 0.5, 0.75) for step in (-1, 1)], accuracy).alias("edges"))
    at = (F.col("p") * 8 - 2).cast("int")
    # The ranks wanted are those on both sides of p * (n - 1), from 0; in a short
    # column the sketch may be off by whole ranks, and all values are taken.
    short = F.col("n") <= accuracy
    wanted = F.broadcast(materialize(points.join(sketch, key).select(  # three rows for each column
        key, "n", "_min", "_max", "p", (F.col("p") * (F.col("n") - 1)).alias("position"),
        F.when(short, F.col("_min")).otherwise(F.get("edges", at)).alias("lo"),
        F.when(short, F.col("_max")).otherwise(F.get("edges", at + 1)).alias("hi"))))
    found = long.join(wanted, key).where(F.col("value") <= F.col("hi"))
    inside = F.when(F.col("value") >= F.col("lo"), F.col("value"))
    counts = found.groupBy(key, "p", "position", inside.alias("value")).agg(n.alias("rows"))
    up_to = F.sum("rows").over(Window.partitionBy(key, "p").orderBy(F.asc_nulls_first("value")))
    value_at = lambda rank: F.min(F.when((F.col("value").isNotNull()) & (F.col("up_to") > rank), F.col("value")))
    low, high = value_at(F.floor("position")), value_at(F.ceil("position"))
    share = F.first("position") - F.floor(F.first("position"))
    quartiles = (counts.withColumn("up_to", up_to).groupBy(key, "p").agg((low + (high - low) * share).alias("q"))
                 .groupBy(key).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q")).toDF(key, "q1", "median", "q3"))
    return sizes.join(quartiles, key).select(key, "n", "q1", "median", "q3", "_min", "_max")


def box_stats(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers and outlier counts per group of ``keys`` over long-form values.

    whisker_low is the smallest value >= q1 - 1.5*iqr, whisker_high the largest
    value <= q3 + 1.5*iqr; outliers are the values beyond them, counted and
    never removed.
    """
    q = quartile_stats(long, keys).withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumns({"_lo": F.col("q1") - 1.5 * F.col("_iqr"), "_hi": F.col("q3") + 1.5 * F.col("_iqr")})
    small = broadcast_if_small(q)
    v = F.col("value")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = (long.join(small.select(*keys, "_lo", "_hi"), list(keys))
                .groupBy(*keys).agg(F.min(F.when(inside, v)).alias("whisker_low"),
                                    F.max(F.when(inside, v)).alias("whisker_high"),
                                    F.count_if(~inside).alias("outliers")))
    return small.join(whiskers, list(keys)).select(
        *keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def approx_quartiles(long: DataFrame, keys: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """n exactly, and q1, median, q3 as values of the column within rank error ``1/accuracy``.

    ``percentile_approx`` keeps a fixed-size sketch per group, so memory does
    not grow with the data.
    """
    q = F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return (long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def bin_rule(stats: DataFrame) -> DataFrame:
    """Histogram bins from n, quartiles, min and max: adds ``bins``, ``start`` and ``width``.

    Bin width h = 2*iqr*n^(-1/3) (Freedman-Diaconis), B = min(50, ceil(range/h)),
    or min(50, floor(sqrt(n))) when h is 0, and at least 1. A constant column
    spans [v - 0.5, v + 0.5].
    """
    n = F.col("n").cast("double")
    h = 2.0 * (F.col("q3") - F.col("q1")) * F.pow(n, F.lit(-1.0 / 3.0))
    span = F.col("_max") - F.col("_min")
    b = F.when(h == 0, F.least(F.lit(MAX_BINS), F.floor(F.sqrt(n))))
    b = b.otherwise(F.least(F.lit(MAX_BINS), F.ceil(span / h)))
    bins = F.greatest(b.cast("int"), F.lit(1))
    flat = F.col("_max") == F.col("_min")
    return stats.withColumn("bins", bins).withColumns({
        "start": F.when(flat, F.col("_min") - 0.5).otherwise(F.col("_min")),
        "width": F.when(flat, F.lit(1.0)).otherwise(span) / F.col("bins").cast("double"),
    })


def bin_of(value: Column, start: Column, width: Column, bins: Column) -> Column:
    """Bin number 1..bins of ``value``; the maximum falls in the last bin; null stays null.

    ``least`` skips nulls, so a missing value is guarded explicitly.
    """
    return F.when(value.isNotNull(), F.least(bins, (F.floor((value - start) / width) + 1).cast("int")))


def histogram(long: DataFrame, keys: Sequence[str] = ("column_name",)) -> DataFrame:
    """Equal-width histogram per group with empty bins included.

    Columns: keys, bin, bin_lo, bin_hi, rows, density (rows / (n * width)).
    """
    params = broadcast_if_small(bin_rule(quartile_stats(long, keys)).select(*keys, "n", "bins", "start", "width"))
    counted = (long.join(params, list(keys))
               .select(*keys, bin_of(F.col("value"), F.col("start"), F.col("width"), F.col("bins")).alias("bin"))
               .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = params.select(*keys, "n", "start", "width",
                         F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    out = grid.join(counted, [*keys, "bin"], "left").fillna(0, subset=["rows"])
    lo = F.col("start") + (F.col("bin") - 1).cast("double") * F.col("width")
    return out.select(*keys, "bin", lo.alias("bin_lo"), (lo + F.col("width")).alias("bin_hi"),
                      F.col("rows").cast("long").alias("rows"),
                      (F.col("rows") / (F.col("n") * F.col("width"))).alias("density"))


def kde_params(long: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bandwidth h = s * n^(-1/5) (s the sample deviation) and the grid ends min-3h, max+3h.

    Groups with n < 2 or s = 0 have no density and are left out.
    """
    st = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
                                 F.min("value").alias("_min"), F.max("value").alias("_max"))
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    st = st.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", h)
    return st.withColumns({"lo": F.col("_min") - 3 * F.col("h"), "hi": F.col("_max") + 3 * F.col("h")})


def _grid_x(j: Column) -> Column:
    step = (F.col("hi") - F.col("lo")) / float(GRID_POINTS - 1)
    return F.when(j == GRID_POINTS - 1, F.col("hi")).otherwise(F.col("lo") + j.cast("double") * step)


def _density_on_grid(weighted: DataFrame, params: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum weighted Gaussian kernels of (keys, value, weight) rows at every grid point."""
    j = F.explode(F.sequence(F.lit(0), F.lit(GRID_POINTS - 1))).alias("point")
    spread = weighted.join(params.select(*keys, "n", "h", "lo", "hi"), list(keys)).select(
        *keys, "value", "weight", "n", "h", "lo", "hi", j)
    x = _grid_x(F.col("point"))
    z = (x - F.col("value")) / F.col("h")
    contrib = F.col("weight") * F.exp(-0.5 * z * z)
    summed = spread.groupBy(*keys, "point").agg(F.sum(contrib).alias("_sum"))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return summed.join(params, list(keys)).select(
        *keys, F.col("point").cast("int").alias("point"), _grid_x(F.col("point")).alias("x"),
        (F.col("_sum") / norm).alias("density"))


def kde(long: DataFrame, keys: Sequence[str] = ("column_name",)) -> DataFrame:
    """Gaussian kernel density on a 200-point grid per group, exact.

    Values are first reduced to (value, count), so the work is distinct values
    times 200 rather than rows times 200.
    """
    params = broadcast_if_small(kde_params(long, keys))
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return _density_on_grid(counts, params, keys)


def approx_kde(long: DataFrame, keys: Sequence[str] = ("column_name",), per_bandwidth: int = 50) -> DataFrame:
    """Kernel density on the same grid from linearly binned values.

    Each value splits its weight between the two nearest nodes of a mesh with
    ``per_bandwidth`` nodes per bandwidth, so the work is bounded by the mesh
    size whatever the number of rows or distinct values; the error is of order
    (1/per_bandwidth)^2 of the peak density.
    """
    params = broadcast_if_small(kde_params(long, keys))
    delta = F.col("h") / float(per_bandwidth)
    pos = (F.col("value") - F.col("_min")) / delta
    node = F.floor(pos)
    frac = pos - node
    parts = F.array(F.struct(node.alias("node"), (1 - frac).alias("w")),
                    F.struct((node + 1).alias("node"), frac.alias("w")))
    binned = (long.join(params.select(*keys, "h", "_min"), list(keys))
              .select(*keys, "h", "_min", F.inline(parts))
              .groupBy(*keys, "node").agg(F.sum("w").alias("weight")))
    nodes = (binned.join(params.select(*keys, "h", "_min"), list(keys))
             .select(*keys, (F.col("_min") + F.col("node") * F.col("h") / float(per_bandwidth)).alias("value"),
                     "weight"))
    return _density_on_grid(nodes, params, keys)


def pair_bins(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Two-dimensional bin counts of every ordered pair of different columns.

    Each column is binned by the histogram rule over all its present values.
    The rule's parameters are one row per column, so they are read to the
    driver and inlined as literals. Each row then emits its unordered pairs,
    which are counted map-side and mirrored.
    """
    cols = list(cols)
    params = {r["column_name"]: r for r in
              bin_rule(spread_quartile_stats(long_values(df, cols), "column_name")).collect()}
    binned = {}
    for c in cols:
        p = params.get(c)
        v = nan_to_null(F.col(c).cast("double"))
        binned[c] = (bin_of(v, F.lit(p["start"]), F.lit(p["width"]), F.lit(p["bins"]))
                     if p else F.lit(None).cast("int"))
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      binned[a].alias("bin_a"), binned[b].alias("bin_b"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    counted = (df.select(F.inline(F.array(*pairs)))
               .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
               .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("rows")))
    mirrored = counted.select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"),
                              F.col("bin_b").alias("bin_a"), F.col("bin_a").alias("bin_b"), "rows")
    return counted.unionByName(mirrored)
