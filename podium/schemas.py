"""Declared schemas of the input tables and of the enriched output."""

from __future__ import annotations

from pyspark.sql import types as T

ATHLETE_COLUMNS = [
    "ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC", "Games",
    "Year", "Season", "City", "Sport", "Event", "Medal",
]

ATHLETE_EVENTS = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Sex", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("Height", T.DoubleType()),
    T.StructField("Weight", T.DoubleType()),
    T.StructField("Team", T.StringType()),
    T.StructField("NOC", T.StringType()),
    T.StructField("Games", T.StringType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("Season", T.StringType()),
    T.StructField("City", T.StringType()),
    T.StructField("Sport", T.StringType()),
    T.StructField("Event", T.StringType()),
    T.StructField("Medal", T.StringType()),
])

NOC_REGIONS = T.StructType([
    T.StructField("NOC", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MEDALS = T.StructType([
    T.StructField("Year", T.IntegerType()),
    T.StructField("Host_country", T.StringType()),
    T.StructField("Host_city", T.StringType()),
    T.StructField("Country_Name", T.StringType()),
    T.StructField("Country_Code", T.StringType()),
    T.StructField("Gold", T.IntegerType()),
    T.StructField("Silver", T.IntegerType()),
    T.StructField("Bronze", T.IntegerType()),
])

ENTRY_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("emitted_at", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "athlete_events": ATHLETE_EVENTS,
    "noc_regions": NOC_REGIONS,
    "summer_medals": MEDALS,
    "winter_medals": MEDALS,
    "entry_feed": ENTRY_FEED,
}

CLEAN_COLUMNS = [c for c in ATHLETE_COLUMNS if c != "Sex"] + ["Sex_F", "Sex_M"]
TALLY_COLUMNS = ["Team_Gold_Per_Year", "Team_Silver_Per_Year", "Team_Bronze_Per_Year"]
INTEGRATED_COLUMNS = CLEAN_COLUMNS + ["Region"] + TALLY_COLUMNS
ENRICHED_COLUMNS = INTEGRATED_COLUMNS + ["Total_Medals_Per_Year", "BMI"]

ENRICHED = T.StructType(
    [f for f in ATHLETE_EVENTS.fields if f.name != "Sex"]
    + [T.StructField("Sex_F", T.IntegerType()), T.StructField("Sex_M", T.IntegerType()),
       T.StructField("Region", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in TALLY_COLUMNS]
    + [T.StructField("Total_Medals_Per_Year", T.IntegerType()), T.StructField("BMI", T.DoubleType())]
)
