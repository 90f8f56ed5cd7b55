"""DuckDB SQL stating what parsing the entry feed returns, over the raw
``entry_feed`` table. Tests compare the Spark parser with it.
"""

_HEADER = "ID,Name,Sex,Age,Height,Weight,Team,NOC,Games,Year,Season,City,Sport,Event,Medal"
_NAMES = _HEADER.split(",")
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_CTE = f"""
stripped AS (
  SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l2
  FROM entry_feed
),
split AS (
  SELECT *, regexp_replace(l2, '^' || chr(65279), '') = '{_HEADER}' AS is_header,
         list_transform(regexp_extract_all(',' || l2, ',((?:"(?:[^"]|"")*"|[^,])*)', 1),
           lambda f: CASE WHEN regexp_matches(f, '^"(?:[^"]|"")*"')
                     THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                          || substring(f, length(regexp_extract(f, '^"(?:[^"]|"")*"')) + 1)
                     ELSE f END) AS uq
  FROM stripped
),
fields AS (
  SELECT *, len(uq) AS n,
         list_transform(uq, lambda u: CASE WHEN u IN ('', 'NA', 'nan') THEN NULL ELSE u END) AS fs
  FROM split
),
classified AS (
  SELECT *,
    CASE WHEN is_header THEN NULL
         WHEN n <> 15 THEN 'field_count'
         WHEN NOT (fs[1] IS NOT NULL AND regexp_full_match(fs[1], '[+-]?[0-9]+')
                   AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL) THEN 'bad_id'
         WHEN NOT ((fs[10] IS NOT NULL AND regexp_full_match(fs[10], '[+-]?[0-9]+')
                    AND TRY_CAST(fs[10] AS INTEGER) IS NOT NULL)
                   AND (fs[4] IS NULL OR (regexp_full_match(fs[4], '{_NUMBER}') AND TRY_CAST(fs[4] AS DOUBLE) IS NOT NULL))
                   AND (fs[5] IS NULL OR (regexp_full_match(fs[5], '{_NUMBER}') AND TRY_CAST(fs[5] AS DOUBLE) IS NOT NULL))
                   AND (fs[6] IS NULL OR (regexp_full_match(fs[6], '{_NUMBER}') AND TRY_CAST(fs[6] AS DOUBLE) IS NOT NULL)))
              THEN 'bad_number'
    END AS reason
  FROM fields
),
parsed AS (
  SELECT feed_id, file_name, line_no, emitted_at, arrived_at, line,
         CAST(fs[1] AS BIGINT) AS ID, fs[2] AS Name, fs[3] AS Sex, CAST(fs[4] AS DOUBLE) AS Age,
         CAST(fs[5] AS DOUBLE) AS Height, CAST(fs[6] AS DOUBLE) AS Weight, fs[7] AS Team, fs[8] AS NOC,
         fs[9] AS Games, CAST(fs[10] AS INTEGER) AS Year, fs[11] AS Season, fs[12] AS City, fs[13] AS Sport,
         fs[14] AS Event, fs[15] AS Medal
  FROM classified WHERE NOT is_header AND reason IS NULL
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line, emitted_at ORDER BY arrived_at, feed_id) AS rn FROM parsed
  ) WHERE rn = 1
)"""

_ENTRY = ", ".join(_NAMES)

FEED_CSV_PARSE_SQL = ("WITH " + PARSED_CTE.strip() +
                      f"\nSELECT feed_id, file_name, line_no, emitted_at, arrived_at, {_ENTRY} FROM parsed")

FEED_QUARANTINE_SQL = ("WITH " + PARSED_CTE.strip() +
                       "\nSELECT feed_id, file_name, line_no, reason, line FROM classified "
                       "WHERE NOT is_header AND reason IS NOT NULL")

FEED_FILE_SUMMARY_SQL = "WITH " + PARSED_CTE.strip() + """
SELECT c.file_name, count(*) AS lines, count(*) FILTER (WHERE c.is_header) AS header_lines,
       bool_or(starts_with(c.line, chr(65279))) AS has_bom,
       count(*) FILTER (WHERE NOT c.is_header AND c.reason IS NOT NULL) AS bad_lines,
       count(*) FILTER (WHERE NOT c.is_header AND c.reason IS NULL)
         - coalesce(max(k.kept), 0) AS replayed_lines,
       min(c.arrived_at) AS first_arrival, max(c.arrived_at) AS last_arrival
FROM classified c LEFT JOIN (SELECT file_name, count(*) AS kept FROM kept GROUP BY file_name) k
  ON c.file_name = k.file_name
GROUP BY c.file_name"""

STREAM_INGEST_ENTRIES_SQL = ("WITH " + PARSED_CTE.strip() +
                             f"\nSELECT feed_id, file_name, line_no, emitted_at, arrived_at, {_ENTRY} FROM kept")

STREAM_LATE_LINES_SQL = "WITH " + PARSED_CTE.strip() + """
SELECT feed_id, emitted_at, arrived_at, date_diff('microsecond', emitted_at, arrived_at) / 1e6 AS delay_seconds
FROM kept WHERE date_diff('microsecond', emitted_at, arrived_at) > 3600 * 1e6"""

STREAM_ENTRIES_PER_WINDOW_SQL = "WITH " + PARSED_CTE.strip() + """
SELECT date_trunc('hour', emitted_at) AS window_start, count(*) AS entries, count(Medal) AS medal_entries
FROM kept WHERE date_diff('microsecond', emitted_at, arrived_at) <= 3600 * 1e6
GROUP BY 1"""

_LATEST = """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ID, Games, Event
                                 ORDER BY emitted_at DESC, arrived_at DESC, feed_id DESC) AS rn2 FROM kept
  ) WHERE rn2 = 1
)"""

FEED_UPSERT_LATEST_SQL = "WITH " + PARSED_CTE.strip() + _LATEST + f"""
SELECT {_ENTRY}, emitted_at, feed_id FROM latest"""

STREAM_MEDALS_BY_NOC_SQL = "WITH " + PARSED_CTE.strip() + _LATEST + """
SELECT NOC, count(*) FILTER (WHERE Medal = 'Gold') AS gold, count(*) FILTER (WHERE Medal = 'Silver') AS silver,
       count(*) FILTER (WHERE Medal = 'Bronze') AS bronze,
       count(*) FILTER (WHERE Medal IN ('Gold', 'Silver', 'Bronze')) AS total
FROM latest WHERE Medal IS NOT NULL GROUP BY NOC"""

MERGED_CTE = PARSED_CTE + _LATEST + f""",
merged AS (
  SELECT a.* FROM athlete_events a
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ID = a.ID AND l.Games = a.Games AND l.Event = a.Event)
  UNION ALL
  SELECT {_ENTRY} FROM latest
)"""

MERGE_FEED_INTO_ATHLETES_SQL = "WITH " + MERGED_CTE.strip() + "\nSELECT * FROM merged"

FEED_CORRECTION_LOG_SQL = "WITH " + PARSED_CTE.strip() + """,
versions AS (
  SELECT *, row_number() OVER w AS nth, lag(Height) OVER w AS old_height, lag(Weight) OVER w AS old_weight,
         lag(Medal) OVER w AS old_medal
  FROM kept WINDOW w AS (PARTITION BY ID, Games, Event ORDER BY emitted_at, arrived_at, feed_id)
)
SELECT ID, Games, Event,
       row_number() OVER (PARTITION BY ID, Games, Event ORDER BY emitted_at, arrived_at, feed_id) AS change_no,
       feed_id, emitted_at, old_height, Height, old_weight, Weight, old_medal, Medal
FROM versions
WHERE nth > 1 AND (Height IS DISTINCT FROM old_height OR Weight IS DISTINCT FROM old_weight
                   OR Medal IS DISTINCT FROM old_medal)"""

FEED_MERGE_PREVIEW_SQL = "WITH " + PARSED_CTE.strip() + _LATEST + """,
compared AS (
  SELECT l.ID, l.Games, l.Event, count(a.feed_side) AS copies, list_filter([""" + ", ".join(
    f"CASE WHEN bool_or(a.feed_side IS NOT NULL AND a.{c} IS DISTINCT FROM l.{c}) THEN '{c}' END"
    for c in _NAMES if c not in ("ID", "Games", "Event")) + """], lambda c: c IS NOT NULL) AS changed_columns
  FROM latest l LEFT JOIN (SELECT *, 1 AS feed_side FROM athlete_events) a
    ON a.ID = l.ID AND a.Games IS NOT DISTINCT FROM l.Games AND a.Event IS NOT DISTINCT FROM l.Event
  GROUP BY l.ID, l.Games, l.Event
)
SELECT ID, Games, Event, CASE WHEN copies = 0 THEN 'insert' WHEN copies = 1 AND len(changed_columns) = 0 THEN 'unchanged'
                              ELSE 'update' END AS action, copies, changed_columns::VARCHAR
FROM compared"""

CURRENT_MEDAL_STANDINGS_SQL = "WITH " + MERGED_CTE.strip() + """,
won AS (
  SELECT Games, NOC, count(DISTINCT Event) FILTER (WHERE Medal = 'Gold') AS gold,
         count(DISTINCT Event) FILTER (WHERE Medal = 'Silver') AS silver,
         count(DISTINCT Event) FILTER (WHERE Medal = 'Bronze') AS bronze
  FROM merged WHERE Games IS NOT NULL AND NOC IS NOT NULL GROUP BY Games, NOC
)
SELECT Games, rank() OVER (PARTITION BY Games ORDER BY gold DESC, silver DESC, bronze DESC) AS rank, NOC,
       gold, silver, bronze, gold + silver + bronze AS total
FROM won WHERE gold + silver + bronze > 0"""
