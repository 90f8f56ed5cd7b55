"""Models fitted from distributed sufficient statistics.

A linear model's normal equations need only sums of products of its
features, which one aggregate collects map-side. A factor with many levels is
taken out first by centring the rows of each level on the cluster, so only a
small linear system is solved on the driver, whatever the number of levels.
The classifier uses Spark ML's logistic regression, which also trains by tree
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.expressions import nan_to_null
from podium.session import materialize


def _solve(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Least-squares coefficients; a singular system gets the minimum-norm solution."""
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def fit_within_groups(train: DataFrame, y: str, xs: Sequence[str], group: str) -> tuple[np.ndarray, DataFrame]:
    """Least-squares fit of ``y`` on ``xs`` with an intercept for every value of ``group``.

    Taking each group's means off its rows removes the intercepts, so the
    system solved on the driver has one row per ``x``, however many groups
    there are. Returns the slopes and the means of ``y`` and ``xs`` per group.
    """
    columns = [y, *xs]
    means = materialize(train.groupBy(group).agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns]))
    centred = train.join(means, group).select(*[(F.col(c) - F.col(f"_mean_{c}")).alias(c) for c in columns])
    sums = centred.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{i}_{j}")
                         for i, a in enumerate(xs) for j, b in enumerate(columns)]).first()
    system = np.array([[sums[f"{i}_{j}"] or 0.0 for j in range(len(columns))] for i in range(len(xs))])
    return _solve(system[:, 1:], system[:, 0]), means


def height_regression_impute(athletes: DataFrame, sexes: Sequence[str] = ("M", "F")) -> DataFrame:
    """Predicted heights where Height is missing, from weight, sex and sport.

    Height = a + b*Weight + s(Sex) + t(Sport) is fitted on raw rows with Height
    and Weight present, Sex in ``sexes`` and a Sport. One row per distinct
    (Sex, Sport, Weight) among rows with missing Height, present Weight, Sex
    in ``sexes`` and a Sport seen in training.
    """
    flags = {f"_is_{sex}": (F.col("Sex") == sex).cast("double") for sex in sexes[1:]}
    rows = athletes.select("Sex", "Sport", nan_to_null("Height").alias("Height"),
                           nan_to_null("Weight").alias("Weight")).withColumns(flags)
    rows = rows.where(F.col("Sex").isin(*sexes) & F.col("Sport").isNotNull() & F.col("Weight").isNotNull())
    xs = ["Weight", *flags]
    slopes, means = fit_within_groups(rows.where(F.col("Height").isNotNull()), "Height", xs, "Sport")
    predicted = F.col("_mean_Height")
    for slope, x in zip(slopes, xs):
        predicted = predicted + F.lit(float(slope)) * (F.col(x) - F.col(f"_mean_{x}"))
    wanted = rows.where(F.col("Height").isNull()).select("Sex", "Sport", *xs).distinct()
    return wanted.join(means, "Sport").select("Sex", "Sport", "Weight", predicted.alias("height_pred"))


# Chained imputation ------------------------------------------------------

def _normal_equation_sums(y: str, xs: Sequence[str], weight: Column | None = None,
                          prefix: str = "") -> list[Column]:
    """Aggregates of sum(z_i * z_j) and sum(z_i * y) for z = (1, xs...), over rows where ``weight`` holds."""
    z = [F.lit(1.0)] + [F.col(c) for c in xs]
    aggs = []
    cond = weight if weight is not None else F.lit(True)
    for i in range(len(z)):
        for j in range(i, len(z)):
            aggs.append(F.sum(F.when(cond, z[i] * z[j])).alias(f"{prefix}zz_{i}_{j}"))
        aggs.append(F.sum(F.when(cond, z[i] * F.col(y))).alias(f"{prefix}zy_{i}"))
    return aggs


def _system(row, k: int, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    a = np.zeros((k, k))
    b = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = row[f"{prefix}zz_{i}_{j}"] or 0.0
        b[i] = row[f"{prefix}zy_{i}"] or 0.0
    return a, b


def chained_impute(df: DataFrame, cols: Sequence[str], tol: float = 0.01, patience: int = 20) -> DataFrame:
    """Impute ``cols`` jointly: each is regressed on the others, in turn, until the fills settle.

    Missing values (null or NaN) start at the column mean. Each sweep fits
    ``col ~ 1 + others`` on rows where ``col`` was observed, using the current
    fills of the others, and replaces that column's fills with predictions.
    It ends when no fill moves by more than ``tol``. If the largest move has not
    become smaller for ``patience`` sweeps, the fills do not settle and an
    ArithmeticError is raised. Observed values never change; columns with fewer observed rows
    than coefficients keep their mean fill.

    Rows with every column observed never change, so their sums are taken
    once, in one pass for all columns. Only incomplete rows are rewritten:
    each column's fit is one aggregate over them, the largest move of the
    sweep is carried in a column and read with the next aggregate, and the
    rows are checkpointed once per sweep to keep the lineage short.
    """
    cols = list(cols)
    flags = {c: f"_obs_{c}" for c in cols}
    base = df.withColumns({c: nan_to_null(c) for c in cols}).withColumns(
        {flags[c]: F.col(c).isNotNull() for c in cols})
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(flags[c])
    first = base.agg(*[F.avg(c).alias(c) for c in cols],
                     *[a for c in cols for a in _normal_equation_sums(
                         c, [o for o in cols if o != c], complete, prefix=f"{c}_")]).first()
    work = materialize(base.where(~complete).withColumns(
        {**{c: F.coalesce(F.col(c), F.lit(first[c])) for c in cols}, "_moved": F.lit(0.0)}))
    least, since = float("inf"), 0
    while True:
        for c in cols:
            xs = [o for o in cols if o != c]
            k = len(xs) + 1
            row = work.agg(*_normal_equation_sums(c, xs, F.col(flags[c]))).first()
            a1, b1 = _system(first, k, prefix=f"{c}_")
            a2, b2 = _system(row, k)
            if np.trace(a1 + a2) == 0 or (a1 + a2)[0, 0] < k:
                continue
            beta = _solve(a1 + a2, b1 + b2)
            pred = F.lit(float(beta[0]))
            for i, o in enumerate(xs):
                pred = pred + F.lit(float(beta[i + 1])) * F.col(o)
            new = F.when(F.col(flags[c]), F.col(c)).otherwise(pred)
            work = work.withColumns({"_moved": F.greatest("_moved", F.abs(new - F.col(c))), c: new})
        work = materialize(work)
        moved = work.agg(F.max("_moved").alias("d")).first()["d"] or 0.0
        work = work.withColumn("_moved", F.lit(0.0))
        if moved <= tol:
            break
        least, since = (moved, 0) if moved < least else (least, since + 1)
        if since >= patience:
            raise ArithmeticError(f"the fills of {cols} do not settle: one still moves by {moved}")
    keep = [c for c in df.columns]
    return base.where(complete).select(*keep).unionByName(work.select(*keep))


# Classification ----------------------------------------------------------

def medal_classifier(enriched: DataFrame, features: Sequence[str], label: Column):
    """Fit a logistic regression of ``label`` on ``features``; missing features take training means.

    Returns the fitted pipeline model; its output adds ``p_medal``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, VectorAssembler

    data = enriched.withColumn("_label", label.cast("double")).withColumns(
        {f: F.col(f).cast("double") for f in features})
    filled = [f"_f_{f}" for f in features]
    stages = [
        Imputer(inputCols=list(features), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="_features", handleInvalid="keep"),
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=1e-4,
                           probabilityCol="_prob", rawPredictionCol="_raw", predictionCol="_pred"),
    ]
    return Pipeline(stages=stages).fit(data), data


def score(model, data: DataFrame) -> DataFrame:
    """Rows of ``data`` with ``p_medal``, the predicted probability of the positive class."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(data)
    return scored.withColumn("p_medal", vector_to_array("_prob")[1])


