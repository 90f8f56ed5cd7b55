"""DuckDB SQL stating what the pipeline stages return, over the raw tables
registered as views under their own names. Tests compare the Spark stages with it.
"""

_RAW = """
raw AS (
  SELECT ID, Name, Sex,
         CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
         CASE WHEN isnan(Height) THEN NULL ELSE Height END AS Height,
         CASE WHEN isnan(Weight) THEN NULL ELSE Weight END AS Weight,
         Team, NOC, Games, Year, Season, City, Sport, Event, Medal
  FROM athlete_events
)"""

_FILLS = """
stats AS (
  SELECT Sex, Sport, count(*) AS n,
         sum(Height) AS sh, count(Height) AS kh, sum(Weight) AS sw, count(Weight) AS kw
  FROM raw GROUP BY Sex, Sport
),
grp AS (
  SELECT *, (Sex IN ('M', 'F') AND Sport IS NOT NULL) AS elig,
         CASE WHEN kh > 0 THEN round_even(sh / kh, 0) END AS gh,
         CASE WHEN kw > 0 THEN round_even(sw / kw, 0) END AS gw
  FROM stats
),
by_sex AS (
  SELECT Sex,
         sum(CASE WHEN elig AND gh IS NOT NULL THEN sh + (n - kh) * gh ELSE sh END) AS th,
         sum(CASE WHEN elig AND gh IS NOT NULL THEN n ELSE kh END) AS ch,
         sum(CASE WHEN elig AND gw IS NOT NULL THEN sw + (n - kw) * gw ELSE sw END) AS tw,
         sum(CASE WHEN elig AND gw IS NOT NULL THEN n ELSE kw END) AS cw
  FROM grp GROUP BY Sex
),
fills AS (
  SELECT g.Sex, g.Sport,
         CASE WHEN g.elig THEN coalesce(g.gh, CASE WHEN s.ch > 0 THEN round_even(s.th / s.ch, 0) END) END AS fh,
         CASE WHEN g.elig THEN coalesce(g.gw, CASE WHEN s.cw > 0 THEN round_even(s.tw / s.cw, 0) END) END AS fw
  FROM grp g JOIN by_sex s ON g.Sex IS NOT DISTINCT FROM s.Sex
),
age AS (SELECT round_even(avg(Age), 0) AS fa FROM raw),
imputed AS (
  SELECT r.ID, r.Name, r.Sex, coalesce(r.Age, (SELECT fa FROM age)) AS Age,
         coalesce(r.Height, f.fh) AS Height, coalesce(r.Weight, f.fw) AS Weight,
         r.Team, r.NOC, r.Games, r.Year, r.Season, r.City, r.Sport, r.Event, r.Medal
  FROM raw r LEFT JOIN fills f
    ON r.Sex IS NOT DISTINCT FROM f.Sex AND r.Sport IS NOT DISTINCT FROM f.Sport
)"""

_CLEAN = """
clean AS (
  SELECT DISTINCT i.ID, i.Name, i.Age, i.Height, i.Weight,
         CASE i.NOC WHEN 'QSP' THEN 'Quispar' WHEN 'XRF' THEN 'Refugee Athletes Team'
                    WHEN 'XTV' THEN 'Tavalu Isles' WHEN 'UNK' THEN 'Unknown'
              ELSE CASE WHEN n.NOC IS NULL THEN 'None' WHEN n.region = 'NA' THEN NULL ELSE n.region END
         END AS Team,
         i.NOC, i.Games, i.Year, i.Season, i.City, i.Sport, i.Event,
         coalesce(i.Medal, 'None') AS Medal,
         CAST(CASE WHEN i.Sex = 'F' THEN 1 ELSE 0 END AS INTEGER) AS Sex_F,
         CAST(CASE WHEN i.Sex = 'M' THEN 1 ELSE 0 END AS INTEGER) AS Sex_M
  FROM imputed i LEFT JOIN noc_regions n ON i.NOC = n.NOC
)"""

_REPAIRED = """
inverse AS (
  SELECT region, max(NOC) AS code FROM noc_regions
  WHERE region IS NOT NULL AND region <> 'NA' GROUP BY region
),
repaired AS (
  SELECT s.Year, s.Host_country, s.Host_city, s.Country_Name,
         CASE WHEN s.Country_Code IS NOT NULL THEN s.Country_Code
              WHEN v.code IS NOT NULL THEN v.code
              ELSE CASE s.Country_Name WHEN 'United Kavaria' THEN 'KVR' WHEN 'Greater Lumenia' THEN 'LMN'
                       WHEN 'Free Orvalis' THEN 'ORV' WHEN 'New Tessek' THEN 'TSK'
                       WHEN 'Zubrava Union' THEN 'ZBR' ELSE 'None' END
         END AS Country_Code,
         s.Gold, s.Silver, s.Bronze
  FROM summer_medals s LEFT JOIN inverse v ON s.Country_Name = v.region
)"""

_MEDALS = """
tallies AS (
  SELECT Country_Code AS NOC, Year, 0 AS src, 'Summer' AS Season, Country_Name, Gold, Silver, Bronze FROM repaired
  UNION ALL
  SELECT Country_Code AS NOC, Year, 1 AS src, 'Winter' AS Season, Country_Name, Gold, Silver, Bronze FROM winter_medals
),
medals AS (
  SELECT NOC, Year, Gold, Silver, Bronze FROM (
    SELECT *, row_number() OVER (PARTITION BY NOC, Year
                                 ORDER BY src, Country_Name, Gold, Silver, Bronze) AS rn
    FROM tallies) WHERE rn = 1
),
medals_by_season AS (
  SELECT NOC, Year, Season, Gold, Silver, Bronze FROM (
    SELECT *, row_number() OVER (PARTITION BY NOC, Year, Season
                                 ORDER BY Country_Name, Gold, Silver, Bronze) AS rn
    FROM tallies) WHERE rn = 1
)"""

_REGION = """
with_region AS (
  SELECT c.*,
         CASE c.NOC WHEN 'QSP' THEN 'Quispar' WHEN 'XRF' THEN 'Refugee Athletes Team/Undefined'
                    WHEN 'XTV' THEN 'Tavalu Isles' WHEN 'UNK' THEN 'Unknown'
              ELSE CASE WHEN n.region = 'NA' THEN NULL ELSE n.region END END AS Region
  FROM clean c LEFT JOIN noc_regions n ON c.NOC = n.NOC
)"""

_INTEGRATED = """
integrated AS (
  SELECT w.*, m.Gold AS Team_Gold_Per_Year, m.Silver AS Team_Silver_Per_Year,
         m.Bronze AS Team_Bronze_Per_Year
  FROM with_region w JOIN medals m ON w.NOC = m.NOC AND w.Year = m.Year
),
enriched AS (
  SELECT *, Team_Gold_Per_Year + Team_Silver_Per_Year + Team_Bronze_Per_Year AS Total_Medals_Per_Year,
         CASE WHEN Height = 0 THEN NULL ELSE Weight / (Height * Height) * 10000 END AS BMI
  FROM integrated
)"""


def with_ctes(*parts: str) -> str:
    """A WITH clause made of the named building blocks, in order."""
    return "WITH " + ",".join(p.strip("\n") for p in parts)


CLEAN_ATHLETES_SQL = with_ctes(_RAW, _FILLS, _CLEAN) + "\nSELECT * FROM clean"

REPAIR_MEDAL_CODES_SQL = with_ctes(_REPAIRED) + "\nSELECT * FROM repaired"

MEDAL_TABLE_SQL = with_ctes(_REPAIRED, _MEDALS) + "\nSELECT * FROM medals"

SEASON_AWARE_MEDAL_TABLE_SQL = with_ctes(_REPAIRED, _MEDALS) + "\nSELECT * FROM medals_by_season"

INTEGRATE_ATHLETES_SQL = (with_ctes(_RAW, _FILLS, _CLEAN, _REPAIRED, _MEDALS, _REGION, _INTEGRATED)
                          + "\nSELECT * EXCLUDE (Total_Medals_Per_Year, BMI) FROM enriched")

ENGINEER_FEATURES_SQL = (with_ctes(_RAW, _FILLS, _CLEAN, _REPAIRED, _MEDALS, _REGION, _INTEGRATED)
                         + "\nSELECT * FROM enriched")

ENRICHED_SEASON_AWARE_SQL = with_ctes(_RAW, _FILLS, _CLEAN, _REPAIRED, _MEDALS, _REGION) + """,
integrated AS (
  SELECT w.*, m.Gold AS Team_Gold_Per_Year, m.Silver AS Team_Silver_Per_Year,
         m.Bronze AS Team_Bronze_Per_Year
  FROM with_region w JOIN medals_by_season m ON w.NOC = m.NOC AND w.Year = m.Year AND w.Season = m.Season
)
SELECT *, Team_Gold_Per_Year + Team_Silver_Per_Year + Team_Bronze_Per_Year AS Total_Medals_Per_Year,
       CASE WHEN Height = 0 THEN NULL ELSE Weight / (Height * Height) * 10000 END AS BMI
FROM integrated"""

# Building blocks for SQL of queries that read the pipeline's stages.
BLOCKS = {"raw": _RAW, "fills": _FILLS, "clean": _CLEAN, "repaired": _REPAIRED,
          "medals": _MEDALS, "region": _REGION, "integrated": _INTEGRATED}
