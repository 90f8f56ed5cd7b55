"""DuckDB SQL stating what the report, check and ranking jobs return, over the
input tables registered as views of their names. Tests compare the Spark jobs
with it. Stage building blocks come from ``pipeline_sql``.
"""

from podium.plans.pipeline_sql import BLOCKS, with_ctes

_DISTINCT_RAW = "dr AS (SELECT DISTINCT * FROM athlete_events)"

ATHLETE_CAREER_SUMMARY_SQL = with_ctes(_DISTINCT_RAW) + """
SELECT ID, min(Name) AS Name, count(*) AS entries, count(DISTINCT Games) AS games,
       min(Year) AS first_year, max(Year) AS last_year,
       count(*) FILTER (WHERE Medal = 'Gold') AS gold, count(*) FILTER (WHERE Medal = 'Silver') AS silver,
       count(*) FILTER (WHERE Medal = 'Bronze') AS bronze
FROM dr GROUP BY ID"""

PARTICIPATION_BY_YEAR_SEX_SQL = with_ctes(_DISTINCT_RAW) + """
SELECT Year, Season, Sex, count(*) AS entries, count(DISTINCT ID) AS athletes
FROM dr GROUP BY Year, Season, Sex"""

REGION_MEDAL_TOTALS_SQL = with_ctes(BLOCKS["repaired"], BLOCKS["medals"]) + """
SELECT CASE WHEN n.region = 'NA' THEN NULL ELSE n.region END AS region,
       sum(m.Gold) AS gold, sum(m.Silver) AS silver, sum(m.Bronze) AS bronze,
       sum(m.Gold) + sum(m.Silver) + sum(m.Bronze) AS total,
       count(DISTINCT m.Year) AS years, count(DISTINCT m.NOC) AS codes
FROM medals m LEFT JOIN noc_regions n ON m.NOC = n.NOC
GROUP BY 1"""

_ENRICHED = with_ctes(BLOCKS["raw"], BLOCKS["fills"], BLOCKS["clean"], BLOCKS["repaired"],
                      BLOCKS["medals"], BLOCKS["region"], BLOCKS["integrated"])

SPORT_BODY_PROFILE_SQL = _ENRICHED + """
SELECT Sport, CASE WHEN Sex_F = 1 THEN 'F' ELSE 'M' END AS Sex, count(*) AS entries,
       avg(Age) AS mean_age, avg(Height) AS mean_height, avg(Weight) AS mean_weight, avg(BMI) AS mean_bmi
FROM enriched WHERE Sport IS NOT NULL AND Sex_F + Sex_M = 1
GROUP BY 1, 2"""

SPORT_MEAN_MEASURES_SQL = with_ctes(BLOCKS["raw"]) + """
SELECT Sex, Sport, count(*) AS rows, round_even(avg(Height), 0) AS mean_height,
       round_even(avg(Weight), 0) AS mean_weight
FROM raw WHERE Sex IN ('M', 'F') AND Sport IS NOT NULL
GROUP BY Sex, Sport"""

NAMESAKES_SQL = """
SELECT Name, count(DISTINCT ID) AS ids, count(*) AS entries, count(Medal) AS medal_rows
FROM athlete_events GROUP BY Name HAVING count(DISTINCT ID) >= 2"""

_LEVEL_FILL = """
s1_{c} AS (
  SELECT Sex, Sport, Event, count(*) AS n, sum({c}) AS s, count({c}) AS k,
         (Sex IN ('M', 'F') AND Sport IS NOT NULL AND Event IS NOT NULL) AS elig
  FROM raw GROUP BY Sex, Sport, Event
),
l1_{c} AS (
  SELECT *, CASE WHEN elig AND n > k AND k > 0 THEN round_even(s / k, 0) END AS f1 FROM s1_{c}
),
a1_{c} AS (
  SELECT *, CASE WHEN f1 IS NOT NULL THEN s + (n - k) * f1 ELSE s END AS cs1,
         CASE WHEN f1 IS NOT NULL THEN n ELSE k END AS ck1 FROM l1_{c}
),
m2_{c} AS (
  SELECT Sex, Sport, CASE WHEN sum(ck1) > 0 THEN round_even(sum(cs1) / sum(ck1), 0) END AS m2
  FROM a1_{c} GROUP BY Sex, Sport
),
l2_{c} AS (
  SELECT a.*, CASE WHEN a.elig AND a.n > a.k AND a.f1 IS NULL THEN m.m2 END AS f2
  FROM a1_{c} a JOIN m2_{c} m ON a.Sex IS NOT DISTINCT FROM m.Sex AND a.Sport IS NOT DISTINCT FROM m.Sport
),
a2_{c} AS (
  SELECT *, CASE WHEN f2 IS NOT NULL THEN s + (n - k) * f2 ELSE cs1 END AS cs2,
         CASE WHEN f2 IS NOT NULL THEN n ELSE ck1 END AS ck2 FROM l2_{c}
),
m3_{c} AS (
  SELECT Sex, CASE WHEN sum(ck2) > 0 THEN round_even(sum(cs2) / sum(ck2), 0) END AS m3
  FROM a2_{c} GROUP BY Sex
),
fill_{c} AS (
  SELECT a.Sex, a.Sport, a.Event,
         coalesce(a.f1, a.f2, CASE WHEN a.elig AND a.n > a.k THEN m.m3 END) AS fill
  FROM a2_{c} a JOIN m3_{c} m ON a.Sex IS NOT DISTINCT FROM m.Sex
)"""

HIERARCHICAL_IMPUTE_LEVELS_SQL = with_ctes(
    BLOCKS["raw"], _LEVEL_FILL.format(c="Height"), _LEVEL_FILL.format(c="Weight")) + """
SELECT t.ID, t.Name, t.Sex, t.Age,
       CASE WHEN (t.Height IS NULL OR isnan(t.Height)) AND fh.fill IS NOT NULL THEN fh.fill ELSE t.Height END
         AS Height,
       CASE WHEN (t.Weight IS NULL OR isnan(t.Weight)) AND fw.fill IS NOT NULL THEN fw.fill ELSE t.Weight END
         AS Weight,
       t.Team, t.NOC, t.Games, t.Year, t.Season, t.City, t.Sport, t.Event, t.Medal
FROM athlete_events t
LEFT JOIN fill_Height fh ON t.Sex IS NOT DISTINCT FROM fh.Sex AND t.Sport IS NOT DISTINCT FROM fh.Sport
     AND t.Event IS NOT DISTINCT FROM fh.Event
LEFT JOIN fill_Weight fw ON t.Sex IS NOT DISTINCT FROM fw.Sex AND t.Sport IS NOT DISTINCT FROM fw.Sport
     AND t.Event IS NOT DISTINCT FROM fw.Event"""

IMPUTATION_SHIFT_CHECK_SQL = with_ctes(BLOCKS["raw"], BLOCKS["fills"]) + """,
before_after AS (
  SELECT r.Sex, r.Age AS ba, coalesce(r.Age, (SELECT fa FROM age)) AS aa, r.Height AS bh,
         coalesce(r.Height, f.fh) AS ah, r.Weight AS bw, coalesce(r.Weight, f.fw) AS aw
  FROM raw r LEFT JOIN fills f ON r.Sex IS NOT DISTINCT FROM f.Sex AND r.Sport IS NOT DISTINCT FROM f.Sport
),
pairs AS (
  SELECT 'Age' AS measure, Sex, ba AS b, aa AS a FROM before_after
  UNION ALL SELECT 'Height', Sex, bh, ah FROM before_after
  UNION ALL SELECT 'Weight', Sex, bw, aw FROM before_after
)
SELECT measure, Sex, count(*) AS rows, count(b) AS observed, count(a) AS filled,
       avg(b) AS mean_before, stddev_samp(b) AS sd_before, avg(a) AS mean_after, stddev_samp(a) AS sd_after
FROM pairs GROUP BY measure, Sex"""

INVERT_NOC_LOOKUP_SQL = """
SELECT region, max(NOC) AS NOC FROM noc_regions
WHERE region IS NOT NULL AND region <> 'NA' GROUP BY region"""

LOOKUP_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY NOC) AS INTEGER) AS position, NOC,
       CASE WHEN region = 'NA' THEN NULL ELSE region END AS region, notes
FROM noc_regions ORDER BY NOC LIMIT 60"""

COMBINE_TALLIES_SQL = """
WITH l AS (SELECT * FROM summer_medals WHERE Country_Code IS NOT NULL)
SELECT coalesce(l.Year, w.Year) AS Year, coalesce(l.Country_Code, w.Country_Code) AS Country_Code,
       coalesce(l.Host_country, w.Host_country) AS Host_country, coalesce(l.Host_city, w.Host_city) AS Host_city,
       coalesce(l.Country_Name, w.Country_Name) AS Country_Name, coalesce(l.Gold, w.Gold) AS Gold,
       coalesce(l.Silver, w.Silver) AS Silver, coalesce(l.Bronze, w.Bronze) AS Bronze
FROM l FULL JOIN winter_medals w ON l.Year = w.Year AND l.Country_Code = w.Country_Code"""

DROP_INCOMPLETE_TALLIES_SQL = """
SELECT * FROM summer_medals
WHERE Year IS NOT NULL AND Host_country IS NOT NULL AND Host_city IS NOT NULL AND Country_Name IS NOT NULL
  AND Country_Code IS NOT NULL AND Gold IS NOT NULL AND Silver IS NOT NULL AND Bronze IS NOT NULL"""

NOCS_WITHOUT_REGION_SQL = """
SELECT a.NOC, count(*) AS rows, bool_or(n.NOC IS NOT NULL) AS in_lookup
FROM athlete_events a LEFT JOIN noc_regions n ON a.NOC = n.NOC
WHERE n.NOC IS NULL OR n.region = 'NA' OR n.region IS NULL
GROUP BY a.NOC"""

_CLEAN_AND_MEDALS = with_ctes(BLOCKS["raw"], BLOCKS["fills"], BLOCKS["clean"], BLOCKS["repaired"],
                              BLOCKS["medals"])

KEYS_WITHOUT_TALLY_SQL = _CLEAN_AND_MEDALS + """
SELECT c.NOC, c.Year, count(*) AS rows FROM clean c
WHERE NOT EXISTS (SELECT 1 FROM medals m WHERE m.NOC = c.NOC AND m.Year = c.Year)
GROUP BY c.NOC, c.Year"""

DUPLICATE_ENTRY_GROUPS_SQL = """
SELECT *, count(*) AS copies FROM athlete_events GROUP BY ALL HAVING count(*) > 1"""

TEAM_NOC_MISMATCH_SQL = """
SELECT a.NOC, a.Team, n.region, count(*) AS rows
FROM athlete_events a JOIN noc_regions n ON a.NOC = n.NOC
WHERE n.region IS NOT NULL AND n.region <> 'NA' AND (a.Team IS NULL OR a.Team <> n.region)
GROUP BY a.NOC, a.Team, n.region"""

MEDAL_KEY_COLLISIONS_SQL = """
SELECT s.Year, s.Country_Code AS NOC, s.Gold AS summer_gold, s.Silver AS summer_silver,
       s.Bronze AS summer_bronze, w.Gold AS winter_gold, w.Silver AS winter_silver, w.Bronze AS winter_bronze
FROM summer_medals s JOIN winter_medals w ON s.Year = w.Year AND s.Country_Code = w.Country_Code"""

INPUT_VALIDATION_REPORT_SQL = """
SELECT 'noc_duplicate' AS "check", (SELECT count(*) - count(DISTINCT coalesce(NOC, chr(0))) FROM noc_regions)
  AS violations
UNION ALL SELECT 'region_missing', (SELECT count(*) FROM noc_regions WHERE region IS NULL OR region = 'NA')
UNION ALL SELECT 'winter_key_duplicate',
  (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT Year, Country_Code FROM winter_medals)) FROM winter_medals)
UNION ALL SELECT 'summer_code_missing', (SELECT count(*) FROM summer_medals WHERE Country_Code IS NULL)
UNION ALL SELECT 'sex_invalid', (SELECT count(*) FROM athlete_events WHERE Sex IS NULL OR Sex NOT IN ('M', 'F'))
UNION ALL SELECT 'medal_invalid',
  (SELECT count(*) FROM athlete_events WHERE Medal IS NOT NULL AND Medal NOT IN ('Gold', 'Silver', 'Bronze'))
UNION ALL SELECT 'season_invalid',
  (SELECT count(*) FROM athlete_events WHERE Season IS NULL OR Season NOT IN ('Summer', 'Winter'))
UNION ALL SELECT 'games_mismatch',
  (SELECT count(*) FROM athlete_events WHERE Games IS DISTINCT FROM (CAST(Year AS VARCHAR) || ' ' || Season))
UNION ALL SELECT 'nan_measure',
  (SELECT count(*) FROM athlete_events WHERE isnan(Age) OR isnan(Height) OR isnan(Weight))
UNION ALL SELECT 'noc_unknown',
  (SELECT count(*) FROM athlete_events a WHERE NOT EXISTS (SELECT 1 FROM noc_regions n WHERE n.NOC = a.NOC))"""

INTEGRATION_CHECKS_SQL = _ENRICHED + """,
kw AS (
  SELECT c.NOC, c.Year FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM medals m WHERE m.NOC = c.NOC AND m.Year = c.Year)
  GROUP BY c.NOC, c.Year
)
SELECT 'clean_rows' AS "check", (SELECT count(*) FROM clean) AS value
UNION ALL SELECT 'integrated_rows', (SELECT count(*) FROM integrated)
UNION ALL SELECT 'dropped_rows', (SELECT count(*) FROM clean) - (SELECT count(*) FROM integrated)
UNION ALL SELECT 'team_null', (SELECT count(*) FROM integrated WHERE Team IS NULL)
UNION ALL SELECT 'region_null', (SELECT count(*) FROM integrated WHERE Region IS NULL)
UNION ALL SELECT 'team_none', (SELECT count(*) FROM integrated WHERE Team = 'None')
UNION ALL SELECT 'keys_without_tally', (SELECT count(*) FROM kw)
UNION ALL SELECT 'codes_unresolved', (SELECT count(*) FROM repaired WHERE Country_Code = 'None')
UNION ALL SELECT 'tallies_unmatched',
  (SELECT count(*) FROM medals m WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.NOC = m.NOC AND c.Year = m.Year))"""

MEDAL_ROWS_VS_TALLY_SQL = _CLEAN_AND_MEDALS + """
SELECT m.NOC, m.Year, CAST(m.Gold AS BIGINT) + m.Silver + m.Bronze AS tally_total,
       (SELECT count(*) FROM clean c WHERE c.NOC = m.NOC AND c.Year = m.Year AND c.Medal <> 'None')
         AS medal_rows
FROM medals m"""

_LARGEST = """
sizes AS (SELECT Sport, count(*) AS entries FROM clean WHERE Sport IS NOT NULL GROUP BY Sport),
top_sport AS (SELECT Sport FROM sizes ORDER BY entries DESC, Sport LIMIT 1)"""

LARGEST_SPORTS_SQL = _CLEAN_AND_MEDALS + "," + _LARGEST + """
SELECT Sport, entries FROM sizes WHERE entries = (SELECT max(entries) FROM sizes)"""


def _ranked(source: str, key: str, value: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {value} DESC, {key}) AS INTEGER) AS rank, {key}, {value} "
            f"FROM ({source}) ORDER BY {value} DESC, {key} LIMIT 20")


TOP_TEAMS_IN_LARGEST_SPORT_SQL = _CLEAN_AND_MEDALS + "," + _LARGEST + "\n" + _ranked(
    "SELECT Team, count(*) AS medal_rows FROM clean WHERE Sport = (SELECT Sport FROM top_sport) "
    "AND Medal IS DISTINCT FROM 'None' AND Team IS NOT NULL GROUP BY Team", "Team", "medal_rows")

TOP_ATHLETES_IN_LARGEST_SPORT_SQL = _CLEAN_AND_MEDALS + "," + _LARGEST + "\n" + _ranked(
    "SELECT Name, count(*) AS medal_rows FROM clean WHERE Sport = (SELECT Sport FROM top_sport) "
    "AND Medal IS DISTINCT FROM 'None' AND Name IS NOT NULL GROUP BY Name", "Name", "medal_rows")

TOP_TEAMS_BY_MALE_ENTRIES_SQL = _CLEAN_AND_MEDALS + "\n" + _ranked(
    "SELECT Team, count(*) AS entries FROM clean WHERE Sex_M = 1 AND Team IS NOT NULL GROUP BY Team",
    "Team", "entries")

TOP_SPORTS_BY_BMI_SQL = _ENRICHED + "\n" + _ranked(
    "SELECT Sport, avg(BMI) AS mean_bmi FROM enriched WHERE Sport IS NOT NULL GROUP BY Sport "
    "HAVING avg(BMI) IS NOT NULL", "Sport", "mean_bmi")

TOP_TEAMS_IN_YEAR_SQL = _ENRICHED + "\n" + _ranked(
    "SELECT Team, count(Total_Medals_Per_Year) AS entries FROM enriched WHERE Year = 2016 "
    "AND Team IS NOT NULL GROUP BY Team", "Team", "entries")

TOP_TEAMS_BY_MEDAL_TALLY_IN_YEAR_SQL = _ENRICHED + "\n" + _ranked(
    "SELECT Team, CAST(sum(Total_Medals_Per_Year) AS BIGINT) AS medals FROM (SELECT DISTINCT Team, NOC, "
    "Total_Medals_Per_Year FROM enriched WHERE Year = 2016 AND Team IS NOT NULL "
    "AND Total_Medals_Per_Year IS NOT NULL) GROUP BY Team", "Team", "medals")

_TABLE_COLUMNS = {
    "athlete_events": ["ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC", "Games", "Year",
                       "Season", "City", "Sport", "Event", "Medal"],
    "noc_regions": ["NOC", "region", "notes"],
    "summer_medals": ["Year", "Host_country", "Host_city", "Country_Name", "Country_Code", "Gold", "Silver",
                      "Bronze"],
    "winter_medals": ["Year", "Host_country", "Host_city", "Country_Name", "Country_Code", "Gold", "Silver",
                      "Bronze"],
}


def _missing_in(table: str, col: str) -> str:
    cond = f"{col} IS NULL"
    if col in ("Age", "Height", "Weight"):
        cond += f" OR isnan({col})"
    if table == "noc_regions" and col == "region":
        cond += f" OR {col} = 'NA'"
    return cond


EXTRACT_STAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE NOT ({_missing_in(t, c)})) "
    f"AS present, count(*) FILTER (WHERE {_missing_in(t, c)}) AS missing FROM {t}"
    for t, cols in _TABLE_COLUMNS.items() for c in cols)

STAGE_JSON_ROUNDTRIP_SQL = "SELECT * FROM athlete_events"

HOST_ADVANTAGE_SQL = _CLEAN_AND_MEDALS + """,
hosts AS (
  SELECT Year, Season, City, max(Host_country) AS host FROM (
    SELECT Year, 'Summer' AS Season, Host_city AS City, Host_country FROM summer_medals
    UNION ALL
    SELECT Year, 'Winter' AS Season, Host_city AS City, Host_country FROM winter_medals)
  GROUP BY Year, Season, City),
r AS (
  SELECT c.Team, coalesce(c.Team = h.host, false) AS home,
         (c.Medal IS DISTINCT FROM 'None' AND c.Medal IS NOT NULL) AS medal
  FROM clean c LEFT JOIN hosts h ON c.Year = h.Year AND c.Season = h.Season AND c.City = h.City
  WHERE c.Team IS NOT NULL),
counts AS (
  SELECT Team, count(*) FILTER (WHERE home) AS home_entries,
         count(*) FILTER (WHERE home AND medal) AS home_medal_rows,
         count(*) FILTER (WHERE NOT home) AS away_entries,
         count(*) FILTER (WHERE NOT home AND medal) AS away_medal_rows
  FROM r GROUP BY Team)
SELECT Team, home_entries, home_medal_rows,
       CASE WHEN home_entries > 0 THEN home_medal_rows / home_entries END AS home_rate,
       away_entries, away_medal_rows,
       CASE WHEN away_entries > 0 THEN away_medal_rows / away_entries END AS away_rate
FROM counts WHERE home_entries > 0"""

MEDAL_SHARE_BY_DECADE_SQL = with_ctes(BLOCKS["repaired"], BLOCKS["medals"]) + """,
per_region AS (
  SELECT CAST(floor(m.Year / 10) * 10 AS INTEGER) AS decade,
         CASE WHEN n.region = 'NA' THEN NULL ELSE n.region END AS region,
         sum(m.Gold) + sum(m.Silver) + sum(m.Bronze) AS medals
  FROM medals m LEFT JOIN noc_regions n ON m.NOC = n.NOC
  GROUP BY 1, 2)
SELECT decade, region, medals,
       CASE WHEN sum(medals) OVER (PARTITION BY decade) > 0
            THEN medals / sum(medals) OVER (PARTITION BY decade) END AS share
FROM per_region"""

FIRST_MEDAL_YEAR_SQL = _CLEAN_AND_MEDALS + """
SELECT Team, Medal, min(Year) AS first_year,
       min(Games) FILTER (WHERE Year = first_year_of_group) AS first_games, count(*) AS medal_rows
FROM (SELECT *, min(Year) OVER (PARTITION BY Team, Medal) AS first_year_of_group FROM clean
      WHERE Medal IN ('Gold', 'Silver', 'Bronze') AND Team IS NOT NULL)
GROUP BY Team, Medal"""

MEDAL_RATE_BY_AGE_BAND_SQL = with_ctes(_DISTINCT_RAW) + """
SELECT Sex, CAST(floor(Age / 5) * 5 AS INTEGER) AS age_band, count(*) AS entries,
       count(Medal) AS medal_rows, count(Medal) / count(*) AS medal_rate
FROM dr WHERE Age IS NOT NULL AND NOT isnan(Age) AND Sex IS NOT NULL
GROUP BY 1, 2"""
