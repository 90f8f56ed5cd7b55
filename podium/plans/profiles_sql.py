"""DuckDB SQL stating what the profile and distribution jobs return, over the
raw ``athlete_events`` table. Tests compare the Spark jobs with it.
"""

ATHLETE_COLUMNS = ["ID", "Name", "Sex", "Age", "Height", "Weight", "Team", "NOC", "Games",
                   "Year", "Season", "City", "Sport", "Event", "Medal"]
DOUBLE_COLUMNS = ["Age", "Height", "Weight"]
NUMERIC_COLUMNS = ["ID", "Age", "Height", "Weight", "Year"]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in DOUBLE_COLUMNS else f"({c} IS NULL)"


def _present(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in DOUBLE_COLUMNS else c


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS nulls FROM athlete_events"
    for c in ATHLETE_COLUMNS)

COUNT_DISTINCT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {_present(c)}) AS distinct_values, "
    f"count(DISTINCT {_present(c)}) + CASE WHEN count(*) FILTER (WHERE {_missing(c)}) > 0 THEN 1 ELSE 0 END "
    f"AS distinct_with_missing FROM athlete_events"
    for c in ATHLETE_COLUMNS)

DISTINCT_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM athlete_events"
    for c in ["Sex", "Season", "Medal", "NOC", "Team"])

CATEGORY_FREQUENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM athlete_events "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ["Medal", "Sex", "NOC", "Team"])


def _corr(a: str, b: str) -> str:
    x = f"CAST({_present(a)} AS DOUBLE)"
    y = f"CAST({_present(b)} AS DOUBLE)"
    defined = f"regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0"
    value = "1.0" if a == b else f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {defined} THEN {value} END AS r "
            f"FROM athlete_events")


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(_corr(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS)


def _long(cols, name="column_name", keys="") -> str:
    return "\n  UNION ALL\n  ".join(
        f"SELECT {keys}'{c}' AS {name}, CAST({c} AS DOUBLE) AS value FROM athlete_events "
        f"WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))" for c in cols)


_BOX = """
q AS (
  SELECT {k}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY {k}
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT {fk}, f.n, f.q1, f.median, f.q3,
       min(l.value) FILTER (WHERE l.value >= f.lo AND l.value <= f.hi) AS whisker_low,
       max(l.value) FILTER (WHERE l.value >= f.lo AND l.value <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE l.value < f.lo OR l.value > f.hi) AS outliers
FROM long l JOIN f USING ({k})
GROUP BY {fk}, f.n, f.q1, f.median, f.q3"""

BOX_STATS_SQL = ("WITH long AS (\n  " + _long(DOUBLE_COLUMNS) + "\n)," +
                 _BOX.format(k="column_name", fk="f.column_name"))

BOX_STATS_BY_SPORT_SEX_SQL = (
    "WITH long AS (\n  " + _long(["Height", "Weight"], "measure", "Sport, Sex, ").replace(
        "FROM athlete_events WHERE", "FROM athlete_events WHERE Sport IS NOT NULL AND Sex IS NOT NULL AND")
    + "\n)," + _BOX.format(k="Sport, Sex, measure", fk="f.Sport, f.Sex, f.measure"))

_BINS = """
st AS (
  SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
         min(value) AS mn, max(value) AS mx
  FROM long GROUP BY column_name
),
hw AS (SELECT *, 2.0 * (q3 - q1) * pow(CAST(n AS DOUBLE), -1.0 / 3.0) AS h FROM st),
b AS (
  SELECT *, CAST(greatest(CASE WHEN h = 0 THEN least(50, floor(sqrt(CAST(n AS DOUBLE))))
                               ELSE least(50, ceil((mx - mn) / h)) END, 1) AS INTEGER) AS bins
  FROM hw
),
g AS (
  SELECT *, CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS start,
         (CASE WHEN mx = mn THEN 1.0 ELSE mx - mn END) / bins AS width
  FROM b
)"""

HISTOGRAM_SQL = "WITH long AS (\n  " + _long(DOUBLE_COLUMNS) + "\n)," + _BINS + """,
c AS (
  SELECT l.column_name, least(g.bins, CAST(floor((l.value - g.start) / g.width) AS INTEGER) + 1) AS bin,
         count(*) AS rows
  FROM long l JOIN g USING (column_name) GROUP BY ALL
),
grid AS (SELECT column_name, n, start, width, CAST(unnest(range(1, bins + 1)) AS INTEGER) AS bin FROM g)
SELECT grid.column_name, grid.bin, start + (grid.bin - 1) * width AS bin_lo,
       start + (grid.bin - 1) * width + width AS bin_hi, coalesce(c.rows, 0) AS rows,
       coalesce(c.rows, 0) / (n * width) AS density
FROM grid LEFT JOIN c ON grid.column_name = c.column_name AND grid.bin = c.bin"""

KDE_SQL = "WITH long AS (\n  " + _long(DOUBLE_COLUMNS) + "\n)," + """
p AS (
  SELECT column_name, count(*) AS n, stddev_samp(value) AS s, min(value) AS mn, max(value) AS mx
  FROM long GROUP BY column_name HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
p2 AS (SELECT *, s * pow(CAST(n AS DOUBLE), -0.2) AS h FROM p),
p3 AS (SELECT *, mn - 3 * h AS lo, mx + 3 * h AS hi FROM p2),
grid AS (SELECT column_name, n, h, lo, hi, CAST(unnest(range(0, 200)) AS INTEGER) AS point FROM p3),
gx AS (SELECT *, CASE WHEN point = 199 THEN hi ELSE lo + point * ((hi - lo) / 199) END AS x FROM grid),
vc AS (SELECT column_name, value, count(*) AS w FROM long GROUP BY ALL)
SELECT gx.column_name, gx.point, gx.x,
       sum(vc.w * exp(-0.5 * ((gx.x - vc.value) / gx.h) * ((gx.x - vc.value) / gx.h)))
         / (gx.n * gx.h * sqrt(2 * pi())) AS density
FROM gx JOIN vc USING (column_name)
GROUP BY gx.column_name, gx.point, gx.x, gx.n, gx.h"""


def _pair(a: str, b: str) -> str:
    ba = f"least(ga.bins, CAST(floor((CAST(t.{a} AS DOUBLE) - ga.start) / ga.width) AS INTEGER) + 1)"
    bb = f"least(gb.bins, CAST(floor((CAST(t.{b} AS DOUBLE) - gb.start) / gb.width) AS INTEGER) + 1)"
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, {ba} AS bin_a, {bb} AS bin_b, count(*) AS rows "
            f"FROM athlete_events t, g ga, g gb WHERE ga.column_name = '{a}' AND gb.column_name = '{b}' "
            f"AND t.{a} IS NOT NULL AND NOT isnan(CAST(t.{a} AS DOUBLE)) "
            f"AND t.{b} IS NOT NULL AND NOT isnan(CAST(t.{b} AS DOUBLE)) GROUP BY ALL")


PAIR_GRID_SQL = ("WITH long AS (\n  " + _long(NUMERIC_COLUMNS) + "\n)," + _BINS + "\n"
                 + "\nUNION ALL\n".join(_pair(a, b) for a in NUMERIC_COLUMNS for b in NUMERIC_COLUMNS if a != b))
