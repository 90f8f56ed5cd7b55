"""Data checks before and after integration: unresolved codes, missing tallies,
duplicates, disagreements and rule violations. Each check is an aggregate or
an anti join whose result is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium import presets
from podium.functions.expressions import is_missing
from podium.operators import relational
from podium.session import broadcast_lookup


def _lookup(regions: DataFrame) -> DataFrame:
    """Code to region, one row per code, 'NA' kept as text."""
    return broadcast_lookup(regions.groupBy("NOC").agg(F.max("region").alias("region")))


def nocs_without_region(athletes: DataFrame, regions: DataFrame) -> DataFrame:
    """Codes of entries that the lookup lacks or maps to 'NA', with their raw row counts."""
    per_code = athletes.groupBy("NOC").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_code.join(_lookup(regions).withColumn("_in", F.lit(True)), "NOC", "left")
    unresolved = F.col("_in").isNull() | (F.col("region") == F.lit(presets.NA_TEXT)) | F.col("region").isNull()
    return joined.where(unresolved).select(
        "NOC", "rows", F.coalesce(F.col("_in"), F.lit(False)).alias("in_lookup"))


def keys_without_tally(clean: DataFrame, medals: DataFrame) -> DataFrame:
    """(NOC, Year) pairs of cleaned entries with no medal tally, with their row counts."""
    pairs = clean.groupBy("NOC", "Year").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.join(broadcast_lookup(medals.select("NOC", "Year")), ["NOC", "Year"], "left_anti")


def duplicate_entry_groups(athletes: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once (null equals null, NaN equals NaN), with copies."""
    cols = athletes.columns
    _, repeated = relational.split_by_repeats(athletes)
    return (repeated.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*cols, "copies"))


def team_noc_mismatch(athletes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per (NOC, Team): raw rows whose Team is null or differs from the region of their code.

    Only codes found in the lookup with a region other than 'NA' are checked.
    """
    lookup = _lookup(regions).where(F.col("region").isNotNull() & (F.col("region") != F.lit(presets.NA_TEXT)))
    joined = athletes.select("NOC", "Team").join(lookup, "NOC", "inner")
    mismatch = F.col("Team").isNull() | (F.col("Team") != F.col("region"))
    return (joined.where(mismatch).groupBy("NOC", "Team")
            .agg(F.first("region").alias("region"), F.count(F.lit(1)).alias("rows")))


def medal_key_collisions(summer: DataFrame, winter: DataFrame) -> DataFrame:
    """(Year, NOC) pairs tallied in both files, with both tallies side by side."""
    s = summer.where(F.col("Country_Code").isNotNull()).select(
        "Year", F.col("Country_Code").alias("NOC"), F.col("Gold").alias("summer_gold"),
        F.col("Silver").alias("summer_silver"), F.col("Bronze").alias("summer_bronze"))
    w = winter.select("Year", F.col("Country_Code").alias("NOC"), F.col("Gold").alias("winter_gold"),
                      F.col("Silver").alias("winter_silver"), F.col("Bronze").alias("winter_bronze"))
    return s.join(w, ["Year", "NOC"], "inner")


def _count_rows(df: DataFrame, name: str, where: Column | None = None) -> DataFrame:
    value = F.count_if(where) if where is not None else F.count(F.lit(1))
    return df.agg(F.lit(name).alias("check"), value.cast("long").alias("violations"))


def _extra_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.lit(name).alias("check"),
                       F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("violations"))


def input_validation_report(athletes: DataFrame, regions: DataFrame, summer: DataFrame,
                            winter: DataFrame) -> DataFrame:
    """Rows breaking each basic expectation of the four inputs: (check, violations).

    Checks over the athlete table share one aggregate, so it is read once for
    them, plus once for the unknown-code anti join.
    """
    games = F.concat(F.col("Year").cast("string"), F.lit(" "), F.col("Season"))
    athlete_checks = athletes.agg(
        F.count_if(~F.coalesce(F.col("Sex").isin(*presets.SEXES), F.lit(False))).alias("sex_invalid"),
        F.count_if(F.col("Medal").isNotNull() & ~F.col("Medal").isin(*presets.MEDALS)).alias("medal_invalid"),
        F.count_if(~F.coalesce(F.col("Season").isin(*presets.SEASONS), F.lit(False))).alias("season_invalid"),
        F.count_if(~F.col("Games").eqNullSafe(games)).alias("games_mismatch"),
        F.count_if(F.isnan("Age") | F.isnan("Height") | F.isnan("Weight")).alias("nan_measure"),
    ).unpivot([], ["sex_invalid", "medal_invalid", "season_invalid", "games_mismatch", "nan_measure"],
              "check", "violations")
    known = broadcast_lookup(regions.select("NOC").where(F.col("NOC").isNotNull()).distinct())
    unknown = athletes.select("NOC").join(known, "NOC", "left_anti")
    parts = [
        _extra_rows(regions, ["NOC"], "noc_duplicate"),
        _count_rows(regions, "region_missing",
                    F.col("region").isNull() | (F.col("region") == F.lit(presets.NA_TEXT))),
        _extra_rows(winter, ["Year", "Country_Code"], "winter_key_duplicate"),
        _count_rows(summer, "summer_code_missing", F.col("Country_Code").isNull()),
        athlete_checks.select("check", F.col("violations").cast("long")),
        _count_rows(unknown, "noc_unknown"),
    ]
    return reduce(DataFrame.unionByName, parts)


def medal_rows_vs_tally(clean: DataFrame, medals: DataFrame) -> DataFrame:
    """Per medal-table key, the tallied medals next to the cleaned entries with a medal."""
    rows = (clean.where(~F.col("Medal").eqNullSafe(F.lit(presets.MISSING_TEXT)))
            .groupBy("NOC", "Year").agg(F.count(F.lit(1)).alias("medal_rows")))
    tally = medals.select("NOC", "Year", (F.col("Gold").cast("long") + F.col("Silver") + F.col("Bronze"))
                          .alias("tally_total"))
    return (tally.join(rows, ["NOC", "Year"], "left")
            .select("NOC", "Year", "tally_total", F.coalesce("medal_rows", F.lit(0)).alias("medal_rows")))


def integration_checks(clean: DataFrame, integrated: DataFrame, repaired: DataFrame,
                       medals: DataFrame) -> DataFrame:
    """Counts after integration: rows kept and dropped, unresolved teams, regions and codes.

    Each input is aggregated once for all of its counts, and the one-row
    results are unpivoted to (check, value) rows and stacked. Pass a stored
    ``clean`` table (and ``integrated`` built from it) so that the cleaning
    runs once.
    """
    def unpivot(counts: DataFrame) -> DataFrame:
        return counts.unpivot([], counts.columns, "check", "value").select(
            "check", F.col("value").cast("long").alias("value"))

    rows = F.count(F.lit(1))
    sized = (clean.select(F.lit(1).alias("_sign"))
             .unionByName(integrated.select(F.lit(-1).alias("_sign"))))
    keys = clean.select("NOC", "Year").distinct()
    parts = [
        clean.agg(rows.alias("clean_rows")),
        integrated.agg(rows.alias("integrated_rows")),
        sized.agg(F.coalesce(F.sum("_sign"), F.lit(0)).alias("dropped_rows")),
        integrated.agg(F.count_if(F.col("Team").isNull()).alias("team_null"),
                       F.count_if(F.col("Region").isNull()).alias("region_null"),
                       F.count_if(F.col("Team") == F.lit(presets.MISSING_TEXT)).alias("team_none")),
        keys_without_tally(clean, medals).agg(rows.alias("keys_without_tally")),
        repaired.agg(F.count_if(F.col("Country_Code") == F.lit(presets.MISSING_TEXT)).alias("codes_unresolved")),
        medals.join(keys, ["NOC", "Year"], "left_anti").agg(rows.alias("tallies_unmatched")),
    ]
    return reduce(DataFrame.unionByName, [unpivot(p) for p in parts])


def extract_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table_name, column_name): present and missing values.

    Missing is null, NaN in floating columns, or the text 'NA' in the region
    column of the lookup. One aggregate per table.
    """
    parts = []
    for name, df in tables.items():
        aggs = []
        for f in df.schema.fields:
            frac = f.dataType.typeName() in ("double", "float")
            miss = is_missing(f.name, frac)
            if name == "noc_regions" and f.name == "region":
                miss = miss | (F.col(f.name) == F.lit(presets.NA_TEXT))
            aggs.append(F.count_if(miss).alias(f.name))
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        cols = [f.name for f in df.schema.fields]
        parts.append(counts.unpivot(["_rows"], cols, "column_name", "missing").select(
            F.lit(name).alias("table_name"), "column_name",
            (F.col("_rows") - F.col("missing")).alias("present"), F.col("missing").cast("long")))
    return reduce(DataFrame.unionByName, parts)


