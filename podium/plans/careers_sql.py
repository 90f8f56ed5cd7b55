"""SQL statements of the career reports, over views named after the input tables."""

RETAINED_ATHLETES_SQL = """
WITH entries AS (SELECT DISTINCT Season, Year, ID FROM athlete_events),
games AS (SELECT Season, Year, (SELECT min(l.Year) FROM entries l WHERE l.Season = g.Season AND l.Year > g.Year) AS next_year
          FROM (SELECT DISTINCT Season, Year FROM entries) g)
SELECT g.Season, g.Year, g.next_year, count(*) AS athletes,
       CASE WHEN g.next_year IS NOT NULL THEN count(n.ID) END AS retained,
       CASE WHEN g.next_year IS NOT NULL THEN count(n.ID) / count(*) END AS share
FROM games g JOIN entries e ON e.Season = g.Season AND e.Year = g.Year
LEFT JOIN entries n ON n.Season = g.Season AND n.Year = g.next_year AND n.ID = e.ID
GROUP BY g.Season, g.Year, g.next_year
"""

CAREER_SURVIVAL_SQL = """
WITH careers AS (
  SELECT Sport, ID, max(Year) - min(Year) AS years,
         max(Year) < max(max(Year)) OVER (PARTITION BY Sport) AS ended
  FROM athlete_events WHERE Sport IS NOT NULL GROUP BY Sport, ID),
steps AS (
  SELECT Sport, years, count(*) FILTER (ended) AS ended,
         (SELECT count(*) FROM careers o WHERE o.Sport = c.Sport AND o.years >= c.years) AS at_risk
  FROM careers c GROUP BY Sport, years)
SELECT Sport, years, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY Sport ORDER BY years) AS surviving
FROM steps WHERE ended > 0
"""
