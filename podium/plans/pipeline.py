"""The batch pipeline: clean entries, repair tally codes, build the medal table,
integrate, and add features.

Each stage is a function of DataFrames, so the chain is one lazy plan. Apart
from small statistics that are materialized to prove their size, the big
table is read once for its statistics and once for the output, and shuffled
only by the duplicate-row removal; lookups and tallies are broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium import presets, schemas
from podium.functions.expressions import bmi, row_total
from podium.operators import encode, impute, relational, repair
from podium.session import broadcast_lookup, materialize

MEASURES = list(presets.MEASURES)
FILL_KEYS = ["Sex", "Sport"]


def fill_statistics(athletes: DataFrame) -> DataFrame:
    """Fill values of Age, Height and Weight per (Sex, Sport) group.

    Age takes the mean of the whole column. Height and Weight take the mean of
    the row's (Sex, Sport) group, or when that group has no value, the mean
    of its Sex over all rows after the group fills. Only rows with Sex M or F
    and a Sport are filled. All means use every raw row, duplicates included.
    """
    return fills_of(materialize(impute.measure_stats(athletes, FILL_KEYS, MEASURES)))


def fills_of(stats: DataFrame) -> DataFrame:
    """``fill_statistics`` from the sums and counts of each (Sex, Sport) group."""
    keys = FILL_KEYS
    age = impute.level_fills(stats, ["Age"], [[]], F.lit(True))
    eligible = F.col("Sex").isin(*presets.SEXES) & F.col("Sport").isNotNull()
    body = impute.level_fills(stats, ["Height", "Weight"], [keys, ["Sex"]], eligible)
    cond = [age[k].eqNullSafe(body[k]) for k in keys]
    return age.join(body, cond, "inner").select(
        *[age[k] for k in keys], "_fill_Age", "_fill_Height", "_fill_Weight")


def impute_measures(athletes: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Raw entries with Age, Height and Weight filled; unfilled missing values become null.

    The fill values are those of ``athletes`` unless ``fills`` gives them.
    """
    fills = fill_statistics(athletes) if fills is None else fills
    return impute.apply_fills(athletes, fills, FILL_KEYS, MEASURES, missing_as_null=True)


def clean_athletes(athletes: DataFrame, regions: DataFrame,
                   team_overrides: Mapping[str, str] = presets.TEAM_OVERRIDES,
                   fills: DataFrame | None = None) -> DataFrame:
    """Cleaned athlete entries.

    In order: impute Age, Height and Weight; Medal null becomes 'None'; Team is
    replaced by the region of NOC ('None' for an absent code, null for region
    text 'NA'); Team overrides by code; Sex becomes Sex_F and Sex_M; rows equal
    in every column are kept once. Means are taken before duplicates go, and
    the duplicates go after Team is replaced, so rows that differed only in
    Team collapse.
    """
    df = impute_measures(athletes, fills)
    df = repair.fill_constant(df, "Medal", presets.MISSING_TEXT)
    df = repair.lookup_overwrite(df, regions, "NOC", "NOC", "region", "Team",
                                 on_miss=presets.MISSING_TEXT, null_text=presets.NA_TEXT)
    df = repair.override_by_key(df, "Team", "NOC", team_overrides)
    df = encode.one_hot(df, "Sex", ["F", "M"])
    return relational.dedup_rows(df).select(*schemas.CLEAN_COLUMNS)


def repair_medal_codes(summer: DataFrame, regions: DataFrame,
                       patches: Mapping[str, str] = presets.CODE_PATCHES) -> DataFrame:
    """Summer tallies with missing country codes recovered.

    A null Country_Code becomes the code whose region equals Country_Name
    exactly; where several codes share the region the greatest wins, and no
    match gives 'None'. Then only those 'None' codes are patched by name.
    Present codes never change.
    """
    inverse = repair.invert_lookup(regions, "NOC", "region", na_text=presets.NA_TEXT)
    df = summer.withColumn("_was_null", F.col("Country_Code").isNull())
    df = repair.fill_from_lookup(df, "Country_Code", "Country_Name", inverse, "region", "NOC",
                                 on_miss=presets.MISSING_TEXT)
    df = repair.conditional_patch(
        df, "Country_Code", "Country_Name", patches,
        only_where=F.col("_was_null") & (F.col("Country_Code") == F.lit(presets.MISSING_TEXT)))
    return df.drop("_was_null")


def _tallies(repaired_summer: DataFrame, winter: DataFrame) -> DataFrame:
    both = relational.union_by_name(repaired_summer.withColumn("Season", F.lit("Summer")),
                                    winter.withColumn("Season", F.lit("Winter")),
                                    source_col="_source")
    return relational.rename_columns(both, {"Country_Code": "NOC"})


def medal_table(repaired_summer: DataFrame, winter: DataFrame) -> DataFrame:
    """One tally per (NOC, Year) from the summer rows followed by the winter rows.

    The key has no season, so in a year with both Games one tally must lose:
    the summer row wins over the winter row, then the smallest Country_Name.
    """
    t = _tallies(repaired_summer, winter)
    order = [F.col("_source"), F.col("Country_Name"), F.col("Gold"), F.col("Silver"), F.col("Bronze")]
    kept = relational.dedup_by_key(t.select("NOC", "Year", "_source", "Country_Name", "Gold", "Silver",
                                            "Bronze"), ["NOC", "Year"], order)
    return kept.select("NOC", "Year", "Gold", "Silver", "Bronze")


def season_aware_medal_table(repaired_summer: DataFrame, winter: DataFrame) -> DataFrame:
    """One tally per (NOC, Year, Season); within a key the smallest Country_Name wins."""
    t = _tallies(repaired_summer, winter)
    order = [F.col("Country_Name"), F.col("Gold"), F.col("Silver"), F.col("Bronze")]
    kept = relational.dedup_by_key(t.select("NOC", "Year", "Season", "Country_Name", "Gold", "Silver",
                                            "Bronze"), ["NOC", "Year", "Season"], order)
    return kept.select("NOC", "Year", "Season", "Gold", "Silver", "Bronze")


def add_region(clean: DataFrame, regions: DataFrame,
               region_overrides: Mapping[str, str] = presets.REGION_OVERRIDES) -> DataFrame:
    """Add Region: the region of NOC (null when absent or 'NA'), then overrides by code."""
    df = clean.withColumn("Region", F.lit(None).cast("string"))
    df = repair.lookup_overwrite(df, regions, "NOC", "NOC", "region", "Region",
                                 on_miss=None, null_text=presets.NA_TEXT)
    return repair.override_by_key(df, "Region", "NOC", region_overrides)


def join_tallies(df: DataFrame, medals: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of entries to a tally table unique on ``keys``; tallies renamed per year.

    The tally table is broadcast when its size is proven small, so the entries
    are not shuffled.
    """
    tallies = medals.select(*keys, *[F.col(m).alias(f"Team_{m}_Per_Year") for m in presets.MEDALS])
    small = broadcast_lookup(tallies)
    return df.join(small, keys, "inner").select(*df.columns, *schemas.TALLY_COLUMNS)


def integrate_athletes(clean: DataFrame, regions: DataFrame, medals: DataFrame,
                       region_overrides: Mapping[str, str] = presets.REGION_OVERRIDES) -> DataFrame:
    """Cleaned entries with Region and the tally of their (NOC, Year); entries without one are dropped."""
    return join_tallies(add_region(clean, regions, region_overrides), medals, ["NOC", "Year"])


def integrate_season_aware(clean: DataFrame, regions: DataFrame, medals_by_season: DataFrame,
                           region_overrides: Mapping[str, str] = presets.REGION_OVERRIDES) -> DataFrame:
    """As ``integrate_athletes`` with the tally of the entry's own season."""
    return join_tallies(add_region(clean, regions, region_overrides), medals_by_season,
                        ["NOC", "Year", "Season"])


def engineer_features(integrated: DataFrame) -> DataFrame:
    """Add Total_Medals_Per_Year (null if a part is null) and BMI (kg/cm², unrounded)."""
    return integrated.withColumns({
        "Total_Medals_Per_Year": row_total(*schemas.TALLY_COLUMNS),
        "BMI": bmi("Weight", "Height"),
    }).select(*schemas.ENRICHED_COLUMNS)


def enrich(athletes: DataFrame, regions: DataFrame, summer: DataFrame, winter: DataFrame,
           season_aware: bool = False) -> DataFrame:
    """The whole transform from the four inputs to the enriched entries."""
    clean = clean_athletes(athletes, regions)
    repaired = repair_medal_codes(summer, regions)
    if season_aware:
        integrated = integrate_season_aware(clean, regions, season_aware_medal_table(repaired, winter))
    else:
        integrated = integrate_athletes(clean, regions, medal_table(repaired, winter))
    return engineer_features(integrated)
