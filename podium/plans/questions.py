"""Ranking questions over the cleaned and the enriched entries.

"Entries" and "medals" count rows: an athlete in three events counts three
times and a relay medal once per member. Every ranking breaks ties on the
smaller key text, and each top-k runs as a per-partition top-k and a merge of
k rows per partition, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium import presets
from podium.operators import profile, relational
from podium.session import materialize


def sport_sizes(clean: DataFrame) -> DataFrame:
    """Rows per non-null Sport: (Sport, entries)."""
    return profile.group_count(clean, ["Sport"], name="entries")


def largest_sports(clean: DataFrame) -> DataFrame:
    """Every Sport whose number of entries equals the largest, ties kept."""
    return profile.largest_groups(sport_sizes(clean), "entries").select("Sport", "entries")


def top_medal_rows_in_largest_sport(clean: DataFrame, key: str, k: int = presets.TOP_K) -> DataFrame:
    """In the largest sport, the ``k`` values of ``key`` with most medal rows (Medal not 'None').

    One aggregate by sport and ``key`` gives both the sports' sizes (the
    smallest Sport text wins a tie) and the ranking inside the largest.
    """
    medal = ~F.col("Medal").eqNullSafe(F.lit(presets.MISSING_TEXT))
    counts = materialize(clean.where(F.col("Sport").isNotNull()).groupBy("Sport", key).agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(medal).alias("medal_rows")))
    largest = (counts.groupBy("Sport").agg(F.sum("entries").alias("entries"))
               .orderBy(F.desc("entries"), F.asc("Sport")).limit(1).select("Sport").collect())
    in_sport = counts.where(F.col("Sport") == F.lit(largest[0]["Sport"] if largest else None))
    ranked = in_sport.where((F.col("medal_rows") > 0) & F.col(key).isNotNull()).select(key, "medal_rows")
    return relational.top_k(ranked, "medal_rows", key, k)


def top_teams_in_largest_sport(clean: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """In the sport with most entries, the ``k`` teams with most medal rows."""
    return top_medal_rows_in_largest_sport(clean, "Team", k)


def top_athletes_in_largest_sport(clean: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """In the sport with most entries, the ``k`` names with most medal rows; namesakes merge."""
    return top_medal_rows_in_largest_sport(clean, "Name", k)


def top_sports_by_bmi(enriched: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """The ``k`` sports with the highest mean BMI; sports with no BMI are left out."""
    means = (enriched.where(F.col("Sport").isNotNull()).groupBy("Sport")
             .agg(F.avg("BMI").alias("mean_bmi")).where(F.col("mean_bmi").isNotNull()))
    return relational.top_k(means, "mean_bmi", "Sport", k)


def top_teams_in_year(enriched: DataFrame, year: int = presets.DEFAULT_YEAR, k: int = presets.TOP_K) -> DataFrame:
    """The ``k`` teams with most entries in ``year`` (rows with a tally total), as the source job counts."""
    counts = (enriched.where((F.col("Year") == year) & F.col("Team").isNotNull())
              .groupBy("Team").agg(F.count("Total_Medals_Per_Year").alias("entries")))
    return relational.top_k(counts, "entries", "Team", k)


def top_teams_by_medal_tally_in_year(enriched: DataFrame, year: int = presets.DEFAULT_YEAR,
                                     k: int = presets.TOP_K) -> DataFrame:
    """The ``k`` teams with most tallied medals in ``year``, each (Team, NOC) tally counted once."""
    tallies = (enriched.where((F.col("Year") == year) & F.col("Team").isNotNull()
                              & F.col("Total_Medals_Per_Year").isNotNull())
               .select("Team", "NOC", "Total_Medals_Per_Year").distinct())
    sums = tallies.groupBy("Team").agg(F.sum("Total_Medals_Per_Year").cast("long").alias("medals"))
    return relational.top_k(sums, "medals", "Team", k)


def top_teams_by_male_entries(clean: DataFrame, k: int = presets.TOP_K) -> DataFrame:
    """The ``k`` teams with most male entries."""
    counts = (clean.where((F.col("Sex_M") == 1) & F.col("Team").isNotNull())
              .groupBy("Team").agg(F.count(F.lit(1)).alias("entries")))
    return relational.top_k(counts, "entries", "Team", k)
