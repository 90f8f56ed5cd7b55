"""Careers of athletes, and the strength of the countries they compete for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import presets
from podium.functions.expressions import nan_to_null
from podium.operators import outliers
from podium.operators.strength import strengths


def retained_athletes(athletes: DataFrame) -> DataFrame:
    """Per Games (Season, Year), how many of its athletes compete at the next Games of that season.

    A Games that was not held has no rows and is passed over.
    """
    entries = athletes.select("Season", "Year", "ID").distinct()
    following = (entries.select("Season", "Year").distinct()
                 .withColumn("next_year", F.lead("Year").over(Window.partitionBy("Season").orderBy("Year"))))
    again = entries.select("Season", F.col("Year").alias("next_year"), "ID", F.lit(1).alias("again"))
    counted = (entries.join(F.broadcast(following), ["Season", "Year"])  # one row for each Games ever held
               .join(again, ["Season", "next_year", "ID"], "left")
               .groupBy("Season", "Year", "next_year").agg(F.count("*").alias("athletes"), F.count("again").alias("found")))
    retained = F.when(F.col("next_year").isNotNull(), F.col("found"))
    return counted.select("Season", "Year", "next_year", "athletes", retained.alias("retained"),
                          (retained / F.col("athletes")).alias("share"))


def career_survival(athletes: DataFrame) -> DataFrame:
    """Per Sport and length in years at which careers ended, the estimated share of careers that last longer.

    A career (ID, Sport) that reaches the Sport's last Games may go on. It counts
    among those at risk up to its length, and never as ended (Kaplan-Meier).
    """
    careers = (athletes.where("Sport is not null").groupBy("Sport", "ID")
               .agg(F.max("Year").alias("last"), (F.max("Year") - F.min("Year")).alias("years")))
    last = careers.groupBy("Sport").agg(F.max("last").alias("sport_last"))
    lengths = (careers.join(F.broadcast(last), "Sport").groupBy("Sport", "years")  # one row for each sport
               .agg(F.count("*").alias("n"), F.count_if(F.col("last") < F.col("sport_last")).alias("ended")))
    by_length = Window.partitionBy("Sport").orderBy("years")
    at_risk = F.sum("n").over(by_length.rowsBetween(0, Window.unboundedFollowing))
    steps = lengths.withColumn("at_risk", at_risk).where("ended > 0")
    shares = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(by_length)
    return steps.select("Sport", "years", "at_risk", "ended",
                        F.aggregate(shares, F.lit(1.0), lambda a, b: a * b).alias("surviving"))


def unusual_bodies(athletes: DataFrame) -> DataFrame:
    """Bodies whose Age, Height and Weight together are unusual for their Sex and Sport."""
    measures = list(presets.MEASURES)
    bodies = (athletes.select("ID", "Year", "Sex", "Sport", *[nan_to_null(c).alias(c) for c in measures])
              .where(F.col("Sex").isin(*presets.SEXES)).dropna().distinct())
    return outliers.unusual_rows(bodies, ["Sex", "Sport"], measures)


def team_strength(athletes: DataFrame) -> DataFrame:
    """Wins, losses and strength of every NOC, from each event's medals.

    In an event a code counts by its best medal, and beats those with a lesser
    one or none. What is gathered is a win count for each pair of codes.
    """
    place = F.coalesce(*[F.when(F.col("Medal") == m, i) for i, m in enumerate(presets.MEDALS)], F.lit(len(presets.MEDALS)))
    results = athletes.groupBy("Games", "Event", "NOC").agg(F.min(place).alias("place"))
    winners = results.where(F.col("place") < len(presets.MEDALS)).withColumnsRenamed({"NOC": "winner", "place": "better"})
    pairs = (winners.join(results, ["Games", "Event"]).where("better < place")
             .groupBy("winner", F.col("NOC").alias("loser")).count().toPandas())
    codes = sorted(row[0] for row in athletes.select("NOC").distinct().collect())
    at = {code: i for i, code in enumerate(codes)}
    wins = np.zeros((len(codes), len(codes)))
    wins[pairs["winner"].map(at).to_numpy(int), pairs["loser"].map(at).to_numpy(int)] = pairs["count"]
    rows = zip(codes, wins.sum(1).astype(int).tolist(), wins.sum(0).astype(int).tolist(), strengths(wins).tolist())
    return athletes.sparkSession.createDataFrame(list(rows), "NOC string, wins long, losses long, strength double")
