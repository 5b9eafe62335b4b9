"""DuckDB SQL stating what the bulk-landing jobs return.

Each constant is a standalone query over views named after the input tables
(``crash_records``). They restate the rules independently of the Spark code and
serve as test oracles.
"""

from crashlake.schemas import COUNT_FIELDS, FACTOR_SLOTS, RECORD_FIELDS, VEHICLE_SLOTS

_US, _RS = "chr(31)", "chr(30)"


def _key(tag: str, *cols: str) -> str:
    parts = " || ".join([f"'{tag}'"] + [f"{_US} || coalesce(CAST({c} AS VARCHAR), {_RS})" for c in cols])
    h = f"md5({parts})"
    return (
        f"(substr({h},1,8) || '-' || substr({h},9,4) || '-' || substr({h},13,4) || '-' || "
        f"substr({h},17,4) || '-' || substr({h},21,12))"
    )


def _count(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN 0 ELSE "
        f"TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1), '') AS INTEGER) END"
    )


def _leading(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)', 1), '') AS INTEGER)"


def _unknown(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' THEN 'UNKNOWN' ELSE {c} END"


def _packed(cols) -> str:
    return f"list_filter([{', '.join(cols)}], lambda x: x IS NOT NULL AND x <> '')"


EVENT_TS = (
    "CASE WHEN regexp_matches(crash_date, '^\\d{4}-\\d{2}-\\d{2}(T|$)') "
    "AND regexp_matches(crash_time, '^\\d{1,2}:\\d{2}$') "
    "THEN CAST(try_strptime(substr(crash_date, 1, 10) || ' ' || crash_time, '%Y-%m-%d %H:%M') AS TIMESTAMP) END"
)

STATUS = (
    "CASE WHEN crash_date IS NULL OR crash_date = '' OR crash_time IS NULL OR crash_time = '' "
    f"THEN 'missing_date_or_time' WHEN ({EVENT_TS}) IS NULL THEN 'bad_timestamp' ELSE 'admitted' END"
)

_TIE = ", ".join(f"{c} NULLS FIRST" for c in RECORD_FIELDS[1:])

# Projection from the 28 raw text columns plus ``event_ts`` to the typed incident.
TYPED_COLUMNS = f"""collision_id, {_key('incident', 'collision_id')} AS incident_id, event_ts,
         CAST(event_ts AS DATE) AS crash_date, crash_time,
         {_unknown('borough')} AS borough, NULLIF(zip_code, '') AS zip_code,
         {_unknown('on_street_name')} AS on_street_name, {_unknown('off_street_name')} AS off_street_name,
         {_unknown('cross_street_name')} AS cross_street_name,
         {_packed(VEHICLE_SLOTS)} AS vehicle_types, {_packed(FACTOR_SLOTS)} AS contributing_factors,
         {', '.join(f'{_count(c)} AS {c}' for c in COUNT_FIELDS)}"""

# Typed incidents of the bulk landing, as a CTE named ``incidents`` (with lineage).
INCIDENTS_CTE = f"""
typed_records AS (SELECT *, {EVENT_TS} AS event_ts FROM crash_records),
kept_records AS (
  SELECT * FROM typed_records WHERE event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY collision_id
          ORDER BY landed_at, {_TIE}, source_file NULLS FIRST) = 1
),
incidents AS (
  SELECT {TYPED_COLUMNS},
         landed_at, source_file
  FROM kept_records
)"""

_INCIDENT_COLS = (
    "collision_id, incident_id, event_ts, crash_date, crash_time, borough, zip_code, on_street_name, "
    "off_street_name, cross_street_name, vehicle_types, contributing_factors, " + ", ".join(COUNT_FIELDS)
)

NORMALIZE_INCIDENTS_SQL = f"WITH {INCIDENTS_CTE} SELECT {_INCIDENT_COLS} FROM incidents"

BUILD_EVENT_TIME_SQL = f"SELECT collision_id, source_file, {EVENT_TS} AS event_ts FROM crash_records"

COERCE_CASUALTY_COUNTS_SQL = (
    "SELECT collision_id, source_file, "
    + ", ".join(f"{_count(c)} AS {c}" for c in COUNT_FIELDS)
    + " FROM crash_records"
)

PACK_VEHICLE_FACTOR_SLOTS_SQL = (
    f"SELECT collision_id, source_file, {_packed(VEHICLE_SLOTS)} AS vehicle_types, "
    f"{_packed(FACTOR_SLOTS)} AS contributing_factors FROM crash_records"
)

FILL_LOCATION_DEFAULTS_SQL = (
    f"SELECT collision_id, source_file, {_unknown('borough')} AS borough, NULLIF(zip_code, '') AS zip_code, "
    f"{_unknown('on_street_name')} AS on_street_name, {_unknown('off_street_name')} AS off_street_name, "
    f"{_unknown('cross_street_name')} AS cross_street_name FROM crash_records"
)

ASSIGN_INCIDENT_KEYS_SQL = f"""WITH {INCIDENTS_CTE}
SELECT collision_id, incident_id,
  {_key('location', 'borough', 'zip_code', 'on_street_name', 'cross_street_name', 'off_street_name')} AS location_id,
  CASE WHEN len(vehicle_types) > 0 THEN {_key('vehicle', 'vehicle_types[1]', '1')} END AS vehicle_type_id,
  CASE WHEN len(contributing_factors) > 0 THEN {_key('factor', 'contributing_factors[1]', '1')} END AS cont_factors_id
FROM incidents"""

ADMIT_RECORDS_SQL = f"SELECT collision_id, source_file, landed_at, {STATUS} AS status FROM crash_records"

RECONCILE_INJURIES_SQL = f"""SELECT collision_id, source_file, number_of_persons_injured, number_of_pedestrians_injured,
  number_of_cyclist_injured, number_of_motorist_injured
FROM crash_records
WHERE NOT coalesce({_leading('number_of_persons_injured')} = {_leading('number_of_pedestrians_injured')}
  + {_leading('number_of_cyclist_injured')} + {_leading('number_of_motorist_injured')}, false)"""

_ALL_LANDING = ", ".join(RECORD_FIELDS[1:] + ["source_file", "landed_at"])

AUDIT_PRIMARY_KEYS_SQL = f"""SELECT collision_id, CAST(sum(copies) AS BIGINT) AS occurrences,
  CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT collision_id, {_ALL_LANDING}, count(*) AS copies FROM crash_records
      GROUP BY ALL)
GROUP BY collision_id HAVING sum(copies) > 1 OR collision_id IS NULL"""

CONFLICTING_DELIVERIES_SQL = f"""SELECT collision_id, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(count(DISTINCT ({', '.join(RECORD_FIELDS)})) AS BIGINT) AS versions,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM crash_records GROUP BY collision_id HAVING count(*) > 1"""

LANDING_LAG_REPORT_SQL = f"""WITH {INCIDENTS_CTE},
lagged AS (
  SELECT date_trunc('month', crash_date)::DATE AS bucket, crash_date,
         CAST(timezone('UTC', landed_at) AS DATE) AS landed_day
  FROM incidents)
SELECT bucket, CAST(count(*) AS BIGINT) AS incidents,
  CAST(count(*) FILTER (WHERE landed_day - crash_date <= 10) AS BIGINT) AS within_10_days,
  CAST(count(*) FILTER (WHERE landed_day > last_day(crash_date)) AS BIGINT) AS after_month_end,
  CAST(max(landed_day - crash_date) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY bucket"""

INCIDENTS_BY_BOROUGH_MONTH_SQL = f"""WITH {INCIDENTS_CTE}
SELECT borough, CAST(year(crash_date) AS INTEGER) AS year, CAST(month(crash_date) AS INTEGER) AS month,
  CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured,
  CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed
FROM incidents GROUP BY ALL"""

INCIDENTS_BY_BOROUGH_HOUR_SQL = f"""WITH {INCIDENTS_CTE}
SELECT borough, CAST(hour(event_ts) AS INTEGER) AS hour_of_day, CAST(year(event_ts) AS INTEGER) AS year,
  CAST(month(event_ts) AS INTEGER) AS month, CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week,
  CAST(count(incident_id) AS BIGINT) AS total_incidents,
  CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured,
  CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed
FROM incidents GROUP BY ALL"""

VEHICLE_TYPE_INCIDENTS_SQL = f"""WITH {INCIDENTS_CTE},
occ AS (SELECT unnest(vehicle_types) AS vehicle_type,
               CAST(unnest(range(1, len(vehicle_types) + 1)) AS INTEGER) AS vehicle_position,
               number_of_persons_killed
        FROM incidents WHERE len(vehicle_types) > 0)
SELECT vehicle_type, vehicle_position, CAST(count(*) AS BIGINT) AS total_incidents,
  CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed
FROM occ GROUP BY ALL"""

TOP_STREETS_BY_INJURIES_SQL = f"""WITH {INCIDENTS_CTE},
totals AS (SELECT on_street_name, CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured
           FROM incidents WHERE on_street_name IS NOT NULL AND on_street_name <> '' GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_injured DESC NULLS LAST, on_street_name) AS INTEGER) AS rank,
  on_street_name, total_injured
FROM totals ORDER BY rank LIMIT 10"""

FILTER_LOCATED_SQL = (
    "SELECT collision_id, source_file, borough, on_street_name FROM crash_records "
    "WHERE borough IS NOT NULL AND on_street_name IS NOT NULL"
)

FILTER_NAMED_STREET_SQL = (
    "SELECT collision_id, source_file, on_street_name FROM crash_records "
    "WHERE on_street_name IS NOT NULL AND on_street_name <> ''"
)

FILTER_HAS_VEHICLES_SQL = f"WITH {INCIDENTS_CTE} SELECT collision_id, vehicle_types FROM incidents WHERE len(vehicle_types) > 0"

FILTER_KNOWN_FACTORS_SQL = " UNION ALL ".join(
    f"SELECT collision_id, source_file, {i + 1} AS factor_position, {c} AS factor_description "
    f"FROM crash_records WHERE {c} IS NOT NULL"
    for i, c in enumerate(FACTOR_SLOTS)
)

DIM_DATE_SQL = f"""WITH {INCIDENTS_CTE}
SELECT DISTINCT event_ts AS date_id, CAST(event_ts AS DATE) AS crash_date,
  CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week, CAST(month(event_ts) AS INTEGER) AS month,
  CAST(hour(event_ts) AS INTEGER) AS hour_of_day, CAST(year(event_ts) AS INTEGER) AS year
FROM incidents"""

DIM_LOCATION_SQL = f"""WITH {INCIDENTS_CTE},
addr AS (SELECT DISTINCT borough, zip_code, on_street_name, cross_street_name, off_street_name FROM incidents)
SELECT {_key('location', 'borough', 'zip_code', 'on_street_name', 'cross_street_name', 'off_street_name')} AS location_id,
  borough, zip_code, on_street_name, cross_street_name, off_street_name FROM addr"""


def _dim_items(items: str, value: str, position: str, tag: str, key: str) -> str:
    return f"""WITH {INCIDENTS_CTE},
pairs AS (SELECT DISTINCT * FROM (
  SELECT unnest({items}) AS {value}, CAST(unnest(range(1, len({items}) + 1)) AS INTEGER) AS {position}
  FROM incidents) WHERE {value} IS NOT NULL)
SELECT {_key(tag, value, position)} AS {key}, {value}, {position} FROM pairs"""


DIM_VEHICLE_SQL = _dim_items("vehicle_types", "vehicle_type", "vehicle_position", "vehicle", "vehicle_id")
DIM_CONTRIBUTING_FACTOR_SQL = _dim_items(
    "contributing_factors", "factor_description", "factor_position", "factor", "factor_id"
)

FACT_INCIDENTS_SQL = f"""WITH {INCIDENTS_CTE}
SELECT collision_id, incident_id, event_ts AS date_id,
  {_key('location', 'borough', 'zip_code', 'on_street_name', 'cross_street_name', 'off_street_name')} AS location_id,
  CASE WHEN len(vehicle_types) > 0 THEN {_key('vehicle', 'vehicle_types[1]', '1')} END AS vehicle_id,
  CASE WHEN len(contributing_factors) > 0 THEN {_key('factor', 'contributing_factors[1]', '1')} END AS contributing_factor_id,
  {', '.join(COUNT_FIELDS)}, 1 AS number_of_incidents
FROM incidents"""

JOIN_STAR_SQL = f"""WITH {INCIDENTS_CTE}
SELECT collision_id, event_ts AS date_id, CAST(hour(event_ts) AS INTEGER) AS hour_of_day,
  CAST(dayofweek(event_ts) + 1 AS INTEGER) AS day_of_week, borough, zip_code, on_street_name,
  vehicle_types[1] AS vehicle_type, CASE WHEN len(vehicle_types) > 0 THEN 1 END AS vehicle_position,
  contributing_factors[1] AS factor_description, number_of_persons_injured, number_of_persons_killed
FROM incidents"""

ZIP_VEHICLES_FACTORS_SQL = f"""WITH {INCIDENTS_CTE},
n AS (SELECT collision_id, vehicle_types, contributing_factors,
             least(len(vehicle_types), len(contributing_factors)) AS n FROM incidents)
SELECT collision_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS position,
  vehicle_types[unnest(range(1, n + 1))] AS vehicle_type,
  contributing_factors[unnest(range(1, n + 1))] AS factor_description
FROM n WHERE n > 0"""

BACKFILL_CRASH_RECORDS_SQL = f"""WITH judged AS (SELECT *, {STATUS} AS status FROM crash_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY collision_id, status
                               ORDER BY landed_at, {_TIE}, source_file NULLS FIRST) AS rn
  FROM judged)
SELECT source_file, collision_id,
  CASE WHEN status <> 'admitted' THEN status WHEN rn = 1 THEN 'loaded' ELSE 'duplicate' END AS outcome
FROM ranked"""

REFRESH_SUMMARIES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for table, sql in [
        ("mv_incidents_by_borough_month", INCIDENTS_BY_BOROUGH_MONTH_SQL),
        ("mv_top_streets_by_injuries", TOP_STREETS_BY_INJURIES_SQL),
        ("mv_vehicle_type_incidents", VEHICLE_TYPE_INCIDENTS_SQL),
        ("mv_incidents_by_borough_hour", INCIDENTS_BY_BOROUGH_HOUR_SQL),
    ]
)

_VERSION_ORDER = f"PARTITION BY collision_id ORDER BY landed_at, {_TIE}"

_VERSIONS_CTE = f"""deliveries AS (
  SELECT DISTINCT {', '.join(RECORD_FIELDS)}, landed_at, {EVENT_TS} AS event_ts FROM crash_records),
compared AS (SELECT *, row({', '.join(RECORD_FIELDS)}) AS content FROM deliveries WHERE event_ts IS NOT NULL),
changed AS (SELECT *, row_number() OVER ({_VERSION_ORDER}) = 1
                   OR content IS DISTINCT FROM lag(content) OVER ({_VERSION_ORDER}) AS is_new FROM compared)"""

COLLISION_HISTORY_SQL = f"""WITH {_VERSIONS_CTE}
SELECT collision_id, CAST(row_number() OVER ({_VERSION_ORDER}) AS INTEGER) AS version, landed_at AS valid_from,
  lead(landed_at) OVER ({_VERSION_ORDER}) AS valid_to, event_ts, {_unknown('borough')} AS borough,
  {_count('number_of_persons_injured')} AS number_of_persons_injured,
  {_count('number_of_persons_killed')} AS number_of_persons_killed
FROM changed WHERE is_new"""

#: The last version of each revised collision, beside the casualties first reported.
REVISED_COLLISIONS_SQL = f"""WITH {_VERSIONS_CTE},
versions AS (SELECT collision_id, CAST(row_number() OVER ({_VERSION_ORDER}) AS INTEGER) AS version, event_ts,
    {_unknown('borough')} AS borough, {_unknown('on_street_name')} AS on_street_name,
    {_count('number_of_persons_injured')} AS injured, {_count('number_of_persons_killed')} AS killed
  FROM changed WHERE is_new),
latest AS (SELECT collision_id, max(version) AS version FROM versions GROUP BY collision_id HAVING max(version) > 1)
SELECT collision_id, version, v.event_ts, v.borough, v.on_street_name, f.injured AS previous_injured,
  v.injured AS number_of_persons_injured, f.killed AS previous_killed, v.killed AS number_of_persons_killed
FROM latest JOIN versions v USING (collision_id, version)
JOIN versions f ON f.collision_id = latest.collision_id AND f.version = 1"""

CRASH_HOTSPOTS_SQL = f"""WITH {INCIDENTS_CTE},
positions AS (SELECT TRY_CAST(latitude AS DECIMAL(9,6)) AS lat, TRY_CAST(longitude AS DECIMAL(9,6)) AS lon FROM kept_records),
cells AS (SELECT CAST(floor(lat * 100) AS INTEGER) AS y, CAST(floor(lon * 100) AS INTEGER) AS x, count(*) AS c
          FROM positions WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) GROUP BY ALL),
overall AS (SELECT count(*) AS n, avg(c) AS m, stddev_pop(c) AS d FROM cells),
near AS (SELECT a.y, a.x, a.c, sum(b.c) AS s, count(*) AS w FROM cells a
         JOIN cells b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1 GROUP BY ALL)
SELECT CAST(y / 100.0 AS DECIMAL(5,2)) AS cell_latitude, CAST(x / 100.0 AS DECIMAL(5,2)) AS cell_longitude,
  c AS incidents, CASE WHEN n > 1 AND d > 0 AND n > w
    THEN round((s - m * w) / (d * sqrt((n * w - w * w) / (n - 1))), 4) END AS gi_star
FROM near, overall"""

PUBLISH_INCIDENT_MESSAGES_SQL = f"""WITH {INCIDENTS_CTE}
SELECT incident_id, CAST(to_json(struct_pack(
  incident_id := incident_id,
  timestamp := strftime(event_ts, '%Y-%m-%dT%H:%M:00Z'),
  crash_date := strftime(crash_date, '%Y-%m-%d'),
  crash_time := crash_time,
  location_id := {_key('location', 'borough', 'zip_code', 'on_street_name', 'cross_street_name', 'off_street_name')},
  borough := borough, zip_code := zip_code, on_street_name := on_street_name,
  off_street_name := off_street_name, cross_street_name := cross_street_name,
  vehicle_type_id := CASE WHEN len(vehicle_types) > 0 THEN {_key('vehicle', 'vehicle_types[1]', '1')} END,
  vehicle_types := vehicle_types,
  cont_factors_id := CASE WHEN len(contributing_factors) > 0 THEN {_key('factor', 'contributing_factors[1]', '1')} END,
  contributing_factors := contributing_factors,
  {', '.join(f'{c} := {c}' for c in COUNT_FIELDS)}
)) AS VARCHAR) AS value
FROM incidents"""
