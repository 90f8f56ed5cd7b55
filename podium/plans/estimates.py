"""Approximate summaries for very large tables, and model-based imputation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium import presets
from podium.operators import models, relational
from podium.session import broadcast_if_small, materialize

# Groups whose sketch estimate is below this are recounted exactly; far above
# the sketch's error at that size, so every group with fewer distinct values
# than about 950 is exact.
EXACT_BELOW = 1000


def approx_distinct_by_group(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                             exact_below: int = EXACT_BELOW) -> DataFrame:
    """Exact rows and estimated distinct ``value`` per ``group``.

    A HyperLogLog++ sketch per group (``approx_count_distinct``) gives the
    estimate with relative standard error ``rsd`` in fixed memory. Groups
    whose estimate is small are recounted exactly; their distinct values are
    few by definition, so that pass shuffles little.
    """
    rows = df.where(F.col(group).isNotNull())
    est = broadcast_if_small(rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("entries"), F.approx_count_distinct(value, rsd).alias("_est")))
    small = est.where(F.col("_est") < exact_below).select(group)
    exact = (rows.join(small, group, "left_semi").groupBy(group)
             .agg(F.count_distinct(value).alias("_exact")))
    return (est.join(exact, group, "left")
            .select(group, "entries", F.coalesce("_exact", "_est").cast("long").alias("athletes")))


def approx_distinct_athletes_by_sport(athletes: DataFrame) -> DataFrame:
    """Entries and estimated distinct athletes per Sport."""
    return approx_distinct_by_group(athletes, "Sport", "ID")


def approx_top_teams(athletes: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """The ``k`` teams with most raw medal rows.

    Counting per team combines map-side, so the shuffle carries one partial
    count per team and task whatever the table size; the counts are exact,
    which is within any allowed error, and the top-k merges k rows per task.
    """
    counts = (athletes.where(F.col("Medal").isNotNull() & F.col("Team").isNotNull())
              .groupBy("Team").agg(F.count(F.lit(1)).alias("medal_rows")))
    return relational.top_k(counts, "medal_rows", "Team", k).select("Team", "medal_rows")


def height_regression_impute(athletes: DataFrame) -> DataFrame:
    """Predicted heights for missing ones from weight, sex and sport."""
    return models.height_regression_impute(athletes, presets.SEXES)


def chained_impute_measures(athletes: DataFrame) -> DataFrame:
    """Raw entries with Age, Height and Weight imputed jointly by chained regressions."""
    return models.chained_impute(athletes, list(presets.MEASURES))


CLASSIFIER_FEATURES = ["Sex_F", "Sex_M", "Age", "Height", "Weight", "BMI", "Total_Medals_Per_Year"]


def medal_label(df: DataFrame):
    """1 for an entry with a medal, else 0."""
    return (~F.col("Medal").eqNullSafe(F.lit(presets.MISSING_TEXT)) & F.col("Medal").isNotNull()).cast("int")


def medal_win_classifier(enriched: DataFrame) -> DataFrame:
    """Each enriched entry's modelled chance of a medal, next to whether it won one.

    The enriched rows are written once (a checkpoint) before fitting: the
    mean imputation, the optimizer's passes and the scoring then read that
    copy instead of rerunning the whole transform each time.
    """
    columns = ["ID", "Name", "Games", "Event", "Team", "NOC", "Medal", *CLASSIFIER_FEATURES]
    enriched = materialize(enriched.select(*columns))
    model, data = models.medal_classifier(enriched, CLASSIFIER_FEATURES, medal_label(enriched))
    scored = models.score(model, data)
    return scored.select("ID", "Name", "Games", "Event", "Team", "NOC",
                         F.col("_label").cast("int").alias("medal"), "p_medal")
