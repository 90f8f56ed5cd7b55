"""Summaries of athletes, participation, medals and body measures.

Where exact duplicates must go before a per-athlete summary, the rows are
hash-partitioned by ID once: that single shuffle serves both the duplicate
removal and the grouping by ID (or by any keys that include ID).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import presets
from podium.functions.expressions import nan_to_null, round_half_even
from podium.operators import impute, relational, repair
from podium.plans import pipeline
from podium.session import broadcast_if_small


def distinct_rows_by_id(athletes: DataFrame) -> DataFrame:
    """Raw entries with exact copies removed, left hash-partitioned by ID.

    Spark accepts a partitioning on a subset of the grouping keys, so the
    duplicate removal and later aggregates by ID (or keys containing ID)
    need no further shuffle of the rows.
    """
    return athletes.repartition("ID").dropDuplicates()


def athlete_career_summary(athletes: DataFrame) -> DataFrame:
    """Per athlete ID: smallest Name, entries, Games attended, first and last year, medals by colour."""
    rows = distinct_rows_by_id(athletes)
    medal = F.col("Medal")
    return rows.groupBy("ID").agg(
        F.min("Name").alias("Name"),
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("Games").alias("games"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
        F.count_if(medal == "Gold").alias("gold"),
        F.count_if(medal == "Silver").alias("silver"),
        F.count_if(medal == "Bronze").alias("bronze"),
    )


def participation_by_year_sex(athletes: DataFrame) -> DataFrame:
    """Entries and distinct athletes per (Year, Season, Sex) over distinct raw rows.

    Rows are first counted per (Year, Season, Sex, ID) inside the ID
    partitioning, then the small per-athlete counts are summed per group.
    """
    per_athlete = (distinct_rows_by_id(athletes)
                   .groupBy("Year", "Season", "Sex", "ID").agg(F.count(F.lit(1)).alias("_e")))
    return per_athlete.groupBy("Year", "Season", "Sex").agg(
        F.sum("_e").cast("long").alias("entries"), F.count(F.lit(1)).alias("athletes"))


def region_medal_totals(medals: DataFrame, regions: DataFrame) -> DataFrame:
    """All-time medal sums per region of the medal table; unresolved codes form one null region."""
    lookup = regions.select("NOC", "region")
    with_region = medals.withColumn("region", F.lit(None).cast("string"))
    with_region = repair.lookup_overwrite(with_region, lookup, "NOC", "NOC", "region", "region",
                                          on_miss=None, null_text=presets.NA_TEXT)
    return with_region.groupBy("region").agg(
        F.sum("Gold").cast("long").alias("gold"),
        F.sum("Silver").cast("long").alias("silver"),
        F.sum("Bronze").cast("long").alias("bronze"),
        (F.sum("Gold").cast("long") + F.sum("Silver") + F.sum("Bronze")).alias("total"),
        F.count_distinct("Year").alias("years"),
        F.count_distinct("NOC").alias("codes"),
    )


def sport_body_profile(enriched: DataFrame) -> DataFrame:
    """Entries and mean age, height, weight and BMI per (Sport, Sex) of the enriched entries."""
    sexed = enriched.where(F.col("Sport").isNotNull() & ((F.col("Sex_F") + F.col("Sex_M")) == 1))
    sexed = sexed.withColumn("Sex", F.when(F.col("Sex_F") == 1, F.lit("F")).otherwise(F.lit("M")))
    return sexed.groupBy("Sport", "Sex").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("Age").alias("mean_age"), F.avg("Height").alias("mean_height"),
        F.avg("Weight").alias("mean_weight"), F.avg("BMI").alias("mean_bmi"))


def sport_mean_measures(athletes: DataFrame) -> DataFrame:
    """Rows and rounded mean Height and Weight per (Sex, Sport), Sex M or F, Sport present."""
    rows = athletes.where(F.col("Sex").isin(*presets.SEXES) & F.col("Sport").isNotNull())
    return rows.groupBy("Sex", "Sport").agg(
        F.count(F.lit(1)).alias("rows"),
        round_half_even(F.avg(nan_to_null("Height"))).alias("mean_height"),
        round_half_even(F.avg(nan_to_null("Weight"))).alias("mean_weight"))


def namesakes(athletes: DataFrame) -> DataFrame:
    """Names held by two or more IDs: distinct IDs, entries and medal rows per name."""
    per_id = athletes.groupBy("Name", "ID").agg(F.count(F.lit(1)).alias("_e"),
                                               F.count("Medal").alias("_m"))
    return (per_id.groupBy("Name").agg(F.count(F.lit(1)).alias("ids"),
                                       F.sum("_e").cast("long").alias("entries"),
                                       F.sum("_m").cast("long").alias("medal_rows"))
            .where(F.col("ids") >= 2))


def hierarchical_impute_levels(athletes: DataFrame) -> DataFrame:
    """Raw entries with Height and Weight filled from (Sex, Sport, Event) up to (Sex).

    Each level's mean includes the fills of the levels before it. Only rows
    with Sex M or F and a Sport and an Event are filled; all others, and
    observed values, are left as they are.
    """
    levels = [["Sex", "Sport", "Event"], ["Sex", "Sport"], ["Sex"]]
    eligible = F.col("Sex").isin(*presets.SEXES) & F.col("Sport").isNotNull() & F.col("Event").isNotNull()
    return impute.impute_hierarchical_mean(athletes, ["Height", "Weight"], levels, eligible,
                                           missing_as_null=False)


def imputation_shift_check(athletes: DataFrame) -> DataFrame:
    """Per (measure, Sex): rows, observed and filled counts, and mean and spread before and after."""
    measures = list(presets.MEASURES)
    before = athletes.withColumns({f"_b_{m}": nan_to_null(m) for m in measures})
    after = pipeline.impute_measures(before)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"_b_{m}").alias("b"), F.col(m).alias("a"))
                      for m in measures])
    long = after.select("Sex", F.inline(pairs))
    return long.groupBy("measure", "Sex").agg(
        F.count(F.lit(1)).alias("rows"), F.count("b").alias("observed"), F.count("a").alias("filled"),
        F.avg("b").alias("mean_before"), F.stddev_samp("b").alias("sd_before"),
        F.avg("a").alias("mean_after"), F.stddev_samp("a").alias("sd_after"))


def invert_noc_lookup(regions: DataFrame) -> DataFrame:
    """Region to code; where several codes share a region the greatest code wins."""
    return repair.invert_lookup(regions, "NOC", "region", na_text=presets.NA_TEXT).select("region", "NOC")


def lookup_head(regions: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` lookup rows with the smallest codes, numbered; region 'NA' shown as null."""
    top = regions.orderBy(F.asc_nulls_last("NOC")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.asc_nulls_last("NOC"))).cast("int").alias("position"),
                      "NOC", F.nullif(F.col("region"), F.lit(presets.NA_TEXT)).alias("region"), "notes")


def combine_tallies(summer: DataFrame, winter: DataFrame) -> DataFrame:
    """Summer tallies patched with winter ones by (Year, code): summer values win, keys of both kept."""
    left = summer.where(F.col("Country_Code").isNotNull())
    out = repair.combine_first(left, winter, ["Year", "Country_Code"])
    return out.select("Year", "Country_Code", "Host_country", "Host_city", "Country_Name",
                      "Gold", "Silver", "Bronze")


def drop_incomplete_tallies(summer: DataFrame) -> DataFrame:
    """Summer tallies with no null in any column."""
    return summer.dropna(how="any")



def host_games(summer: DataFrame, winter: DataFrame) -> DataFrame:
    """(Year, Season, City, host): the host region of every Games named in the tallies.

    The tallies repeat the host on each country's row; one row per Games
    remains, the greatest host text should two rows of a Games disagree.
    """
    def hosts(tally: DataFrame, season: str) -> DataFrame:
        return tally.select("Year", F.lit(season).alias("Season"), F.col("Host_city").alias("City"),
                            "Host_country")

    return (hosts(summer, "Summer").unionByName(hosts(winter, "Winter"))
            .groupBy("Year", "Season", "City").agg(F.max("Host_country").alias("host")))


def host_advantage(clean: DataFrame, summer: DataFrame, winter: DataFrame) -> DataFrame:
    """Medal rows per entry of each region at the Games it hosted, against its other Games.

    An entry is at home when its Team (the region of its code) is the host
    region of its Games. Only regions with home entries are listed. The table
    of Games is small and broadcast after its size is checked, so the entries
    are aggregated by Team without being shuffled for the join.
    """
    games = broadcast_if_small(host_games(summer, winter))
    rows = clean.where(F.col("Team").isNotNull()).join(games, ["Year", "Season", "City"], "left")
    home = F.coalesce(F.col("Team") == F.col("host"), F.lit(False))
    medal = ~F.col("Medal").eqNullSafe(F.lit(presets.MISSING_TEXT)) & F.col("Medal").isNotNull()
    counts = rows.groupBy("Team").agg(
        F.count_if(home).alias("home_entries"), F.count_if(home & medal).alias("home_medal_rows"),
        F.count_if(~home).alias("away_entries"), F.count_if(~home & medal).alias("away_medal_rows"))

    def rate(medals: str, entries: str):
        return F.when(F.col(entries) > 0, F.col(medals) / F.col(entries))

    return counts.where(F.col("home_entries") > 0).select(
        "Team", "home_entries", "home_medal_rows", rate("home_medal_rows", "home_entries").alias("home_rate"),
        "away_entries", "away_medal_rows", rate("away_medal_rows", "away_entries").alias("away_rate"))


def medal_share_by_decade(medals: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's tallied medals per decade and its share of all medals of that decade.

    Codes resolve to regions as in the all-time totals; unresolved codes form
    one null region. The medal table has one row per code and year, so the
    decade totals are a window over a table that does not grow with entries.
    """
    lookup = regions.select("NOC", "region")
    with_region = medals.withColumn("region", F.lit(None).cast("string"))
    with_region = repair.lookup_overwrite(with_region, lookup, "NOC", "NOC", "region", "region",
                                          on_miss=None, null_text=presets.NA_TEXT)
    decade = (F.floor(F.col("Year") / 10) * 10).cast("int")
    per_region = with_region.groupBy(decade.alias("decade"), "region").agg(
        (F.sum("Gold").cast("long") + F.sum("Silver") + F.sum("Bronze")).alias("medals"))
    total = F.sum("medals").over(Window.partitionBy("decade"))
    return per_region.select("decade", "region", "medals",
                             F.when(total > 0, F.col("medals") / total).alias("share"))


def first_medal_year(clean: DataFrame) -> DataFrame:
    """Per Team (the region of the entry's code) and medal colour: the first Games it was won at.

    Columns: Team, Medal, first_year, first_games (the smaller text when a
    year held both Games), medal_rows. Medal rows are first counted per
    Games with a hash aggregate, combined map-side, so a team holding a third
    of all medals costs one partial row per task and Games; the earliest Games
    is then picked from those counts, one row per Games.
    """
    won = clean.where(F.col("Medal").isin(*presets.MEDALS) & F.col("Team").isNotNull())
    per_games = won.groupBy("Team", "Medal", "Year", "Games").agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min(F.struct(F.col("Year"), F.col("Games")))
    return per_games.groupBy("Team", "Medal").agg(
        first.alias("_first"), F.sum("_rows").cast("long").alias("medal_rows")).select(
        "Team", "Medal", F.col("_first.Year").alias("first_year"), F.col("_first.Games").alias("first_games"),
        "medal_rows")


def medal_rate_by_age_band(athletes: DataFrame, band_years: int = 5) -> DataFrame:
    """Medal rows per entry by Sex and age band, over raw entries with a recorded age.

    Exact copies are removed first; imputed ages are not used, so the rates
    show how winning varies with the ages actually recorded. Columns: Sex,
    age_band (first year of the band), entries, medal_rows, medal_rate.
    """
    age = nan_to_null("Age")
    rows = (relational.dedup_rows(athletes)
            .where(age.isNotNull() & F.col("Sex").isNotNull())
            .select("Sex", (F.floor(age / band_years) * band_years).cast("int").alias("age_band"),
                    F.col("Medal").isNotNull().alias("_won")))
    counts = rows.groupBy("Sex", "age_band").agg(F.count(F.lit(1)).alias("entries"),
                                                 F.count_if("_won").alias("medal_rows"))
    return counts.withColumn("medal_rate", F.col("medal_rows") / F.col("entries"))


def medal_standings(entries: DataFrame) -> DataFrame:
    """Medals and rank of every code at every Games, each event's medal of a colour counted once.

    A team medal has one row per member, so (Games, code, event, colour) is made
    distinct first; codes with equal medals share a rank.
    """
    won = (entries.where(F.col("Medal").isin(*presets.MEDALS)).select("Games", "NOC", "Event", "Medal")
           .dropna().distinct().groupBy("Games", "NOC").agg(
               *[F.count_if(F.col("Medal") == m).alias(m.lower()) for m in presets.MEDALS]))
    order = Window.partitionBy("Games").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return won.select("Games", F.rank().over(order).alias("rank"), "NOC", "gold", "silver", "bronze",
                      (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"))
