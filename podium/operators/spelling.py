"""Matching misspelt texts with a list of known ones, by edit distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EDITS = 2


def plain(text: Column) -> Column:
    """Lower case without outer white space."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def _shortened(text: Column, edits: int) -> Column:
    """``text`` and every text it becomes when up to ``edits`` of its characters are left out, each once."""
    found = every = F.array(text)
    for _ in range(edits):
        one_less = lambda t: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(t)), lambda i: i > 0),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
        found = F.array_distinct(F.flatten(F.transform(found, one_less)))
        every = F.concat(every, found)
    return F.array_distinct(every)


def nearest_spellings(names: DataFrame, known: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``name``, the ``match`` of ``known`` with the fewest edits, and ``distance``, for every row of ``names``.

    Both tables have one column of distinct texts. Case and outer white space do
    not count. Of several equally near matches each has a row; a name that needs
    more than ``edits`` edits has one row without a match.

    Texts at most n edits apart are equal once up to n characters are left out
    of each. So the texts shortened in all such ways are joined, and only pairs
    that share one are compared.
    """
    name, match = names.columns[0], known.columns[0]
    known = known.select(F.col(match).alias("match"), plain(F.col(match)).alias("right")).where("match is not null")
    longest = known.agg(F.max(F.length("right"))).first()[0] or 0
    names = names.select(F.col(name).alias("name"), plain(F.col(name)).alias("left"))
    left = (names.where(F.length("left") <= longest + edits).select("left").distinct()
            .select("left", F.explode(_shortened(F.col("left"), edits)).alias("short")))
    right = known.select("right").distinct().select("right", F.explode(_shortened(F.col("right"), edits)).alias("short"))
    near = (left.join(right, "short").select("left", "right").distinct()
            .withColumn("distance", F.levenshtein("left", "right")).where(F.col("distance") <= edits)
            .withColumn("least", F.min("distance").over(Window.partitionBy("left"))).where("distance = least"))
    return names.join(near.join(known, "right").select("left", "match", "distance"), "left", "left").select(
        "name", "match", "distance")
