"""Athletes as persons: one id for each, and measures filled from their own entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import presets, schemas
from podium.functions.expressions import nan_to_null
from podium.operators.components import components


def resolve_athlete_ids(athletes: DataFrame) -> DataFrame:
    """``person_id`` for every ID: the least id of the person registered under it.

    Ids are one person if an entry of each has the same name (whatever its case
    and spacing), sex and code, and birth years at most one apart. In order of
    birth year only neighbours need a link, so no group's pairs are formed.
    """
    name = F.lower(F.trim(F.regexp_replace("Name", r"(?U)\s+", " ")))
    born = F.col("Year") - nan_to_null("Age")
    entries = (athletes.select("ID", name.alias("name"), "Sex", "NOC", born.alias("born"))
               .where((F.col("name") != "") & F.col("Sex").isNotNull() & F.col("born").isNotNull()).distinct())
    by_birth = Window.partitionBy("name", "Sex", "NOC").orderBy("born", "ID")
    links = (entries.select(F.col("ID").alias("a"), F.lag("ID").over(by_birth).alias("b"),
                            (F.col("born") - F.lag("born").over(by_birth)).alias("apart"))
             .where("apart <= 1 and a != b").select("a", "b"))
    ids = athletes.select("ID").distinct()
    return ids.join(components(links).withColumnRenamed("node", "ID"), "ID", "left").select(
        "ID", F.coalesce("root", "ID").alias("person_id"))


def fill_from_own_entries(athletes: DataFrame) -> DataFrame:
    """Missing Age, Height and Weight taken from the same athlete's entry nearest in Year.

    Of two equally near years the earlier counts, and of several values in a year
    the least. An age moves by the years between. What the athlete never had
    recorded stays null.
    """
    measures = list(presets.MEASURES)
    rows = athletes.withColumns({c: nan_to_null(c) for c in measures})
    years = rows.groupBy("ID", "Year").agg(*[F.min(c).alias(f"_{c}") for c in measures])
    order = Window.partitionBy("ID").orderBy("Year")
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    found = {}
    for c in measures:
        seen = F.when(F.col(f"_{c}").isNotNull(), F.struct(F.col("Year").alias("year"), F.col(f"_{c}").alias("value")))
        last, first = F.last(seen, True).over(before), F.first(seen, True).over(after)
        nearer = F.when(first.isNull() | (F.col("Year") - last["year"] <= first["year"] - F.col("Year")), last).otherwise(first)
        found[f"_own_{c}"] = nearer["value"] + (F.col("Year") - nearer["year"] if c == "Age" else F.lit(0))
    own = years.select("ID", "Year", *[value.alias(name) for name, value in found.items()])
    # Rows that miss nothing are not shuffled.
    complete = F.lit(True)
    for c in measures:
        complete = complete & F.col(c).isNotNull()
    filled = rows.where(~complete).join(own, ["ID", "Year"], "left").withColumns({c: F.coalesce(c, f"_own_{c}") for c in measures})
    return rows.where(complete).unionByName(filled.select(*rows.columns)).select(*schemas.ATHLETE_COLUMNS)
