"""Domain constants of the athlete job, passed as arguments to generic operators.

They describe the input data, not the operators: codes the region lookup lacks
or leaves as 'NA', and the country names the reversed lookup cannot resolve.
"""

from __future__ import annotations

# Header line of the athlete CSV files, in column order.
ATHLETE_HEADER = "ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal"

# Team text for codes that the region lookup lacks (QSP) or maps to 'NA'.
TEAM_OVERRIDES = {
    "QSP": "Quispar",
    "XRF": "Refugee Athletes Team",
    "XTV": "Tavalu Isles",
    "UNK": "Unknown",
}

# Region text for the same codes; the refugee team has no single region.
REGION_OVERRIDES = {
    "QSP": "Quispar",
    "XRF": "Refugee Athletes Team/Undefined",
    "XTV": "Tavalu Isles",
    "UNK": "Unknown",
}

# Country codes for tally names that the reversed region lookup leaves as 'None'.
CODE_PATCHES = {
    "United Kavaria": "KVR",
    "Greater Lumenia": "LMN",
    "Free Orvalis": "ORV",
    "New Tessek": "TSK",
    "Zubrava Union": "ZBR",
}

# Text that stands for "no region" in the lookup, and for "not found" after a lookup.
NA_TEXT = "NA"
MISSING_TEXT = "None"

MEDALS = ("Gold", "Silver", "Bronze")
SEXES = ("M", "F")
SEASONS = ("Summer", "Winter")
MEASURES = ("Age", "Height", "Weight")
NUMERIC_COLUMNS = ("ID", "Age", "Height", "Weight", "Year")
DEFAULT_YEAR = 2016
TOP_K = 20
