"""DuckDB SQL stating what the dashboard jobs return for a given ``as_of``.

Built on the ``incidents`` CTE of :mod:`crashlake.plans.landing_sql`; used as
test oracles.
"""

from crashlake.plans.dashboards import DEFAULT_AS_OF
from crashlake.plans.landing_sql import INCIDENTS_CTE

# Lookback tokens and months; factor aliases and their descriptions.
LOOKBACKS = [("1m", 1), ("6m", 6), ("1y", 12), ("2y", 24)]
ALIASES = [
    ("passing", "Passing Too Closely"),
    ("following", "Following Too Closely"),
    ("inattention", "Driver Inattention/Distraction"),
]


def _periods(as_of: str) -> str:
    d = f"DATE '{as_of}'"
    return (
        f"periods AS (SELECT {d} AS as_of, CAST(date_trunc('month', {d}) AS DATE) AS cur, "
        f"CAST(date_trunc('month', {d}) - INTERVAL 1 MONTH AS DATE) AS past_lo, "
        f"CAST(date_trunc('month', {d}) - INTERVAL 1 DAY AS DATE) AS past_hi)"
    )


def kpi_sql(as_of: str, kpi: str) -> str:
    measure = {
        "accidents": "count(*)",
        "injured": "coalesce(sum(number_of_persons_injured), 0)",
        "killed": "coalesce(sum(number_of_persons_killed), 0)",
    }[kpi]
    return f"""WITH {INCIDENTS_CTE}, {_periods(as_of)}
SELECT
  (SELECT CAST({measure} AS BIGINT) FROM incidents, periods WHERE crash_date BETWEEN cur AND as_of) AS current,
  (SELECT CAST({measure} AS BIGINT) FROM incidents, periods WHERE crash_date BETWEEN past_lo AND past_hi) AS past"""


def kpi_peak_time_sql(as_of: str) -> str:
    return f"""WITH {INCIDENTS_CTE}, {_periods(as_of)},
per AS (SELECT crash_date >= cur AS is_cur, CAST(hour(event_ts) AS INTEGER) AS h, count(*) AS n
        FROM incidents, periods WHERE crash_date BETWEEN past_lo AND as_of GROUP BY ALL)
SELECT (SELECT h FROM per WHERE is_cur ORDER BY n DESC, h LIMIT 1) AS current,
       (SELECT h FROM per WHERE NOT is_cur ORDER BY n DESC, h LIMIT 1) AS past"""


def _change(current: str, past: str) -> str:
    d = f"({current} - {past})"
    return (
        f"CASE WHEN {past} IS NULL OR {past} = 0 THEN 0.0 "
        f"ELSE sign({d}) * ((abs({d}) * 20000 + {past}) // (2 * {past})) / 100.0 END"
    )


def kpi_change_sql(as_of: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{k}' AS kpi, current, past FROM ({kpi_sql(as_of, k)})" for k in ("accidents", "injured", "killed")
    )
    return f"""SELECT kpi, current, past, CAST({_change('current', 'past')} AS DOUBLE) AS pct_change,
  CASE WHEN past IS NULL THEN NULL WHEN current > past THEN 'up' ELSE 'down' END AS direction
FROM ({parts})"""


def kpi_board_sql(as_of: str) -> str:
    return f"""{kpi_change_sql(as_of)}
UNION ALL
SELECT 'peak_time', CAST(current AS BIGINT), CAST(past AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR)
FROM ({kpi_peak_time_sql(as_of)})"""


CASUALTIES_OVER_TIME_SQL = f"""WITH {INCIDENTS_CTE},
monthly AS (SELECT CAST(date_trunc('month', crash_date) AS DATE) AS bucket, count(*) AS n,
                   coalesce(sum(number_of_persons_injured), 0) AS inj, coalesce(sum(number_of_persons_killed), 0) AS kil
            FROM incidents GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MONTH)) AS DATE) AS bucket FROM monthly)
SELECT cal.bucket, CAST(coalesce(n, 0) AS BIGINT) AS accident_count, CAST(coalesce(inj, 0) AS BIGINT) AS total_injured,
  CAST(coalesce(kil, 0) AS BIGINT) AS total_killed
FROM cal LEFT JOIN monthly USING (bucket)"""

ACCIDENTS_OVER_TIME_SQL = f"SELECT bucket, accident_count FROM ({CASUALTIES_OVER_TIME_SQL})"


def _period_start(period: str, d: str) -> str:
    return {
        "day": d,
        "week": f"CAST(date_trunc('week', {d}) AS DATE)",
        "month": f"CAST(date_trunc('month', {d}) AS DATE)",
        "year": f"CAST(date_trunc('year', {d}) AS DATE)",
    }[period]


def top_factor_sql(period: str, as_of: str) -> str:
    d = f"DATE '{as_of}'"
    return f"""WITH {INCIDENTS_CTE},
f AS (SELECT unnest(list_distinct(contributing_factors)) AS factor_name FROM incidents
      WHERE crash_date BETWEEN {_period_start(period, d)} AND {d})
SELECT factor_name, CAST(count(*) AS BIGINT) AS accident_count FROM f WHERE factor_name IS NOT NULL
GROUP BY ALL ORDER BY accident_count DESC, factor_name LIMIT 1"""


def factor_board_sql(as_of: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{p}' AS period, * FROM ({top_factor_sql(p, as_of)})" for p in ("day", "week", "month", "year")
    )


def _calendar(interval: str, as_of: str) -> str:
    months = dict(LOOKBACKS)[interval]
    d = f"DATE '{as_of}'"
    first = f"CAST({d} - INTERVAL {months} MONTH + INTERVAL 1 DAY AS DATE)"
    if interval == "1m":
        return f"SELECT CAST(unnest(generate_series({first}, {d}, INTERVAL 1 DAY)) AS DATE) AS bucket"
    return (
        f"SELECT CAST(unnest(generate_series(CAST(date_trunc('month', {first}) AS DATE), "
        f"CAST(date_trunc('month', {d}) AS DATE), INTERVAL 1 MONTH)) AS DATE) AS bucket"
    )


def _qualifying(interval: str, factor: str, as_of: str) -> str:
    months = dict(LOOKBACKS)[interval]
    desc = dict(ALIASES).get(factor, factor)
    d = f"DATE '{as_of}'"
    return (
        f"SELECT * FROM incidents WHERE crash_date > CAST({d} - INTERVAL {months} MONTH AS DATE) "
        f"AND crash_date <= {d} AND list_contains(contributing_factors, '{desc}')"
    )


def factor_trend_sql(interval: str, factor: str, as_of: str) -> str:
    bucket = "crash_date" if interval == "1m" else "CAST(date_trunc('month', crash_date) AS DATE)"
    return f"""WITH {INCIDENTS_CTE},
q AS ({_qualifying(interval, factor, as_of)}),
c AS (SELECT {bucket} AS bucket, count(*) AS n FROM q GROUP BY ALL),
cal AS ({_calendar(interval, as_of)})
SELECT cal.bucket, CAST(coalesce(n, 0) AS BIGINT) AS accident_count FROM cal LEFT JOIN c USING (bucket)"""


def factor_peak_times_sql(interval: str, factor: str, as_of: str) -> str:
    return f"""WITH {INCIDENTS_CTE},
q AS ({_qualifying(interval, factor, as_of)}),
c AS (SELECT CAST(hour(event_ts) AS INTEGER) AS hour_of_day, count(*) AS n FROM q GROUP BY ALL),
hours AS (SELECT CAST(range AS INTEGER) AS hour_of_day FROM range(24))
SELECT hours.hour_of_day, CAST(coalesce(n, 0) AS BIGINT) AS accident_count FROM hours LEFT JOIN c USING (hour_of_day)"""


def factor_trend_matrix_sql(as_of: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{i}' AS interval, '{a}' AS factor, * FROM ({factor_trend_sql(i, a, as_of)})"
        for i, _ in LOOKBACKS
        for a, _ in ALIASES
    )


KPI_ACCIDENTS_SQL = kpi_sql(DEFAULT_AS_OF, "accidents")
KPI_INJURED_SQL = kpi_sql(DEFAULT_AS_OF, "injured")
KPI_KILLED_SQL = kpi_sql(DEFAULT_AS_OF, "killed")
KPI_PEAK_TIME_SQL = kpi_peak_time_sql(DEFAULT_AS_OF)
KPI_CHANGE_SQL = kpi_change_sql(DEFAULT_AS_OF)
KPI_BOARD_SQL = kpi_board_sql(DEFAULT_AS_OF)
TOP_FACTOR_OF_DAY_SQL = top_factor_sql("day", DEFAULT_AS_OF)
TOP_FACTOR_OF_WEEK_SQL = top_factor_sql("week", DEFAULT_AS_OF)
TOP_FACTOR_OF_MONTH_SQL = top_factor_sql("month", DEFAULT_AS_OF)
TOP_FACTOR_OF_YEAR_SQL = top_factor_sql("year", DEFAULT_AS_OF)
FACTOR_BOARD_SQL = factor_board_sql(DEFAULT_AS_OF)
FACTOR_TREND_SQL = factor_trend_sql("1m", "passing", DEFAULT_AS_OF)
FACTOR_PEAK_TIMES_SQL = factor_peak_times_sql("1m", "passing", DEFAULT_AS_OF)
FACTOR_TREND_MATRIX_SQL = factor_trend_matrix_sql(DEFAULT_AS_OF)

_PARTY = [f"number_of_{p}_{k}" for p in ("pedestrians", "cyclist", "motorist") for k in ("injured", "killed")]

PARTY_CASUALTIES_BY_MONTH_SQL = f"""WITH {INCIDENTS_CTE},
monthly AS (SELECT CAST(date_trunc('month', crash_date) AS DATE) AS bucket,
                   {', '.join(f'sum({m}) AS {m}' for m in _PARTY)} FROM incidents GROUP BY ALL),
cal AS (SELECT CAST(unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 MONTH)) AS DATE) AS bucket FROM monthly)
SELECT cal.bucket, {', '.join(f"CAST(coalesce({m}, 0) AS BIGINT) AS {m.replace('number_of_', '')}" for m in _PARTY)}
FROM cal LEFT JOIN monthly USING (bucket)"""

BOROUGH_OVERVIEW_SQL = f"""WITH {INCIDENTS_CTE},
base AS (SELECT borough, CAST(date_trunc('month', crash_date) AS DATE) AS bucket, count(*) AS incidents,
                coalesce(sum(number_of_persons_injured), 0) AS total_injured,
                coalesce(sum(number_of_persons_killed), 0) AS total_killed
         FROM incidents GROUP BY ALL),
f AS (SELECT borough, CAST(date_trunc('month', crash_date) AS DATE) AS bucket,
             unnest(list_distinct(contributing_factors)) AS factor_name FROM incidents),
fc AS (SELECT borough, bucket, factor_name, count(*) AS n FROM f WHERE factor_name IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM fc QUALIFY row_number() OVER (PARTITION BY borough, bucket ORDER BY n DESC, factor_name) = 1)
SELECT base.borough, base.bucket, CAST(incidents AS BIGINT) AS incidents, CAST(total_injured AS BIGINT) AS total_injured,
  CAST(total_killed AS BIGINT) AS total_killed, factor_name AS top_factor, CAST(n AS BIGINT) AS top_factor_count
FROM base LEFT JOIN top USING (borough, bucket)"""
