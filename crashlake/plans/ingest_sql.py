"""DuckDB SQL stating what the poll, intake and topic jobs return.

Uses DuckDB's JSON functions over views named after the input tables
(``api_pages``, ``intake_posts``, ``crash_messages``, ``crash_records``); used as
test oracles.
"""

from crashlake.plans.landing_sql import (
    DIM_CONTRIBUTING_FACTOR_SQL,
    DIM_DATE_SQL,
    DIM_LOCATION_SQL,
    DIM_VEHICLE_SQL,
    EVENT_TS,
    FACT_INCIDENTS_SQL,
    REFRESH_SUMMARIES_SQL,
    TYPED_COLUMNS,
    _count,
    _key,
    _leading,
    _packed,
    _unknown,
)
from crashlake.schemas import COUNT_FIELDS, FACTOR_SLOTS, MESSAGE_FIELDS, RECORD_FIELDS, VEHICLE_SLOTS

_FIELDS = ", ".join(f"json_extract_string(rec, '$.{c}') AS {c}" for c in RECORD_FIELDS)
_TIE = ", ".join(f"{c} NULLS FIRST" for c in RECORD_FIELDS[1:])

PAGE_RECORDS_CTE = f"""
good_pages AS (
  SELECT page_id, fetched_at, json_extract(body, '$[*]') AS recs FROM api_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
page_records AS (
  SELECT page_id, fetched_at, position, rec, {_FIELDS} FROM (
    SELECT page_id, fetched_at, CAST(unnest(range(1, len(recs) + 1)) AS INTEGER) AS position,
           unnest(recs) AS rec FROM good_pages))"""

INGEST_API_PAGES_SQL = f"""WITH {PAGE_RECORDS_CTE},
admitted AS (SELECT *, {EVENT_TS} AS event_ts FROM page_records),
first AS (SELECT * FROM admitted WHERE event_ts IS NOT NULL AND collision_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY fetched_at, page_id, position) = 1),
typed AS (SELECT {TYPED_COLUMNS}, page_id AS first_page_id FROM first)
SELECT collision_id, incident_id, first_page_id, event_ts, crash_date, borough, on_street_name,
  vehicle_types, contributing_factors, number_of_persons_injured, number_of_persons_killed FROM typed"""


def _present_or(key: str, default: str) -> str:
    return f"CASE WHEN json_exists(rec, '$.{key}') THEN json_extract_string(rec, '$.{key}') ELSE {default} END"


def _flat_count(key: str) -> str:
    text = f"json_extract_string(rec, '$.{key}')"
    return (
        f"CASE WHEN json_exists(rec, '$.{key}') THEN "
        f"TRY_CAST(NULLIF(regexp_extract({text}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER) ELSE 0 END"
    )


FLATTEN_INCIDENTS_SQL = f"""WITH {PAGE_RECORDS_CTE}
SELECT page_id, position,
  {_present_or('crash_date', "''")} || 'T' || {_present_or('crash_time', "'00:00'")} || ':00Z' AS timestamp,
  {_present_or('crash_date', "''")} AS crash_date, {_present_or('crash_time', "'00:00'")} AS crash_time,
  {_present_or('borough', "'UNKNOWN'")} AS borough,
  TRY_CAST(json_extract_string(rec, '$.latitude') AS DECIMAL(9,6)) AS latitude,
  TRY_CAST(json_extract_string(rec, '$.longitude') AS DECIMAL(9,6)) AS longitude,
  {_present_or('on_street_name', "'UNKNOWN'")} AS street_name,
  {_flat_count('number_of_persons_injured')} AS injured_persons,
  {_flat_count('number_of_persons_killed')} AS killed_persons,
  {_present_or('vehicle_type_code1', "'UNKNOWN'")} AS vehicle_type
FROM page_records"""

POLL_PAGE_OVERLAP_SQL = f"""WITH {PAGE_RECORDS_CTE},
canon AS (SELECT page_id, fetched_at, position, collision_id, CAST(rec AS JSON) AS j FROM page_records),
per_page AS (SELECT collision_id, page_id, fetched_at, arg_max(j, position) AS last_j
             FROM canon GROUP BY ALL),
prior AS (SELECT collision_id, page_id,
                 lag(page_id) OVER (PARTITION BY collision_id ORDER BY fetched_at, page_id) AS prev_page,
                 lag(last_j) OVER (PARTITION BY collision_id ORDER BY fetched_at, page_id) AS prev_j
          FROM per_page),
flagged AS (SELECT c.page_id, prev_page IS NULL AS is_new,
                   prev_page IS NOT NULL AND json(c.j) <> json(prev_j) AS is_revised
            FROM canon c LEFT JOIN prior p USING (collision_id, page_id)),
counts AS (SELECT page_id, count(*) AS rc, count(*) FILTER (WHERE is_new) AS nc,
                  count(*) FILTER (WHERE is_revised) AS vc FROM flagged GROUP BY ALL)
SELECT g.page_id, g.fetched_at, CAST(coalesce(rc, 0) AS INTEGER) AS record_count,
  CAST(coalesce(nc, 0) AS INTEGER) AS new_count, CAST(coalesce(vc, 0) AS INTEGER) AS revised_count
FROM good_pages g LEFT JOIN counts USING (page_id)"""


def _has_text(x: str, key: str) -> str:
    return (
        f"(coalesce(json_type({x}, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), false) "
        f"AND coalesce(json_extract_string({x}, '$.{key}'), '') <> '')"
    )


ENVELOPES_CTE = f"""
parsed_posts AS (SELECT post_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM intake_posts),
envelopes AS (
  SELECT post_id, received_at,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data[*]')
         WHEN json_type(j) = 'OBJECT' THEN [CAST(j AS JSON)] END AS recs
  FROM parsed_posts),
judged AS (
  SELECT *, list_transform(recs, lambda x: CASE WHEN json_type(x) <> 'OBJECT' THEN 'not_an_object'
      WHEN NOT ({_has_text('x', 'crash_date')} AND {_has_text('x', 'crash_time')}) THEN 'missing_date_or_time' END) AS errs
  FROM envelopes),
verdicts AS (
  SELECT post_id, received_at, recs,
    CASE WHEN recs IS NULL THEN 'bad_envelope'
         WHEN list_position(list_transform(errs, lambda e: e IS NOT NULL), true) IS NOT NULL THEN 'refused'
         ELSE 'accepted' END AS status,
    list_position(list_transform(errs, lambda e: e IS NOT NULL), true) AS err_pos, errs
  FROM judged),
carried AS (
  SELECT post_id, received_at, status, CAST(unnest(range(1, len(recs) + 1)) AS INTEGER) AS position, unnest(recs) AS rec
  FROM verdicts WHERE recs IS NOT NULL)"""

ADMIT_INTAKE_POSTS_SQL = f"""WITH {ENVELOPES_CTE}
SELECT post_id, status,
  CAST(CASE WHEN status = 'accepted' THEN len(recs) ELSE 0 END AS INTEGER) AS accepted_count,
  CASE WHEN status = 'bad_envelope' THEN 'bad_envelope' WHEN status = 'refused' THEN errs[err_pos] END AS first_error,
  CAST(CASE WHEN status = 'refused' THEN err_pos END AS INTEGER) AS error_position
FROM verdicts"""

_CHECKED_COUNTS = RECORD_FIELDS[10:18]
_REQUIRED = (
    ["crash_date", "crash_time", "borough", "on_street_name", "off_street_name", "cross_street_name"]
    + _CHECKED_COUNTS
    + ["contributing_factor_vehicle_1", "contributing_factor_vehicle_2", "contributing_factor_vehicle_3",
       "collision_id", "vehicle_type_code1", "vehicle_type_code2", "vehicle_type_code_3"]
)


def _rec_leading(key: str) -> str:
    return _leading(f"json_extract_string(rec, '$.{key}')")


_RULES = (
    ["WHEN json_type(rec) <> 'OBJECT' THEN 'not_an_object'"]
    + [f"WHEN NOT json_exists(rec, '$.{k}') THEN 'missing:{k}'" for k in _REQUIRED]
    + [
        "WHEN NOT coalesce(json_type(rec, '$.crash_date') = 'VARCHAR' AND "
        "regexp_matches(json_extract_string(rec, '$.crash_date'), '^\\d{4}-\\d{2}-\\d{2}T'), false) THEN 'bad_date'",
        "WHEN NOT coalesce(regexp_matches(json_extract_string(rec, '$.crash_time'), '^\\d{1,2}:\\d{2}$'), false) "
        "THEN 'bad_time'",
    ]
    + [
        f"WHEN NOT (coalesce(json_type(rec, '$.{k}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) OR "
        f"coalesce(json_type(rec, '$.{k}') = 'VARCHAR' AND "
        f"regexp_matches(json_extract_string(rec, '$.{k}'), '^\\s*[+-]?[0-9]'), false)) THEN 'not_numeric:{k}'"
        for k in _CHECKED_COUNTS
    ]
    + [
        f"WHEN NOT coalesce({_rec_leading('number_of_persons_injured')} = "
        f"{_rec_leading('number_of_pedestrians_injured')} + {_rec_leading('number_of_cyclist_injured')} + "
        f"{_rec_leading('number_of_motorist_injured')}, false) THEN 'injury_mismatch'"
    ]
)

VALIDATE_STRICT_SQL = f"""WITH {ENVELOPES_CTE}
SELECT post_id, position, CASE {' '.join(_RULES)} ELSE 'valid' END AS reason FROM carried"""

def intake_record_columns() -> str:
    """Accepted records as the intake service types them."""
    return f"""SELECT post_id, position, {_key('intake', 'post_id', 'position')} AS incident_id, {EVENT_TS} AS event_ts,
  {_unknown('borough')} AS borough, NULLIF(zip_code, '') AS zip_code, {_unknown('on_street_name')} AS on_street_name,
  {_packed(VEHICLE_SLOTS)} AS vehicle_types, {_packed(FACTOR_SLOTS)} AS contributing_factors,
  {_count('number_of_persons_injured')} AS number_of_persons_injured,
  {_count('number_of_persons_killed')} AS number_of_persons_killed
FROM (SELECT post_id, position, {_FIELDS} FROM carried WHERE status = 'accepted')"""


INGEST_INTAKE_POSTS_SQL = f"""WITH {ENVELOPES_CTE},
raw AS (SELECT post_id, position, {_FIELDS} FROM carried WHERE status = 'accepted')
SELECT post_id, position,
  {_key('intake', 'post_id', 'position')} AS incident_id,
  crash_date || 'T' || crash_time || ':00Z' AS timestamp,
  {_unknown('borough')} AS borough, {_unknown('on_street_name')} AS on_street_name,
  {_packed(VEHICLE_SLOTS)} AS vehicle_types, {_packed(FACTOR_SLOTS)} AS contributing_factors,
  {_count('number_of_persons_injured')} AS number_of_persons_injured,
  {_count('number_of_persons_killed')} AS number_of_persons_killed
FROM raw"""


def _count_ok(k: str) -> str:
    t = f"json_type(j, '$.{k}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND "
        f"TRY_CAST(json_extract_string(j, '$.{k}') AS INTEGER) IS NOT NULL))"
    )


def _list_ok(k: str) -> str:
    t = f"json_type(j, '$.{k}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} = 'ARRAY' AND "
        f"len(list_filter(json_type(j, '$.{k}[*]'), lambda t: t NOT IN ('VARCHAR', 'NULL'))) = 0))"
    )


def _message_field(k: str) -> str:
    if k in ("vehicle_types", "contributing_factors"):
        return f"from_json(json_extract(j, '$.{k}'), '[\"VARCHAR\"]') AS {k}"
    if k in COUNT_FIELDS:
        return f"TRY_CAST(json_extract_string(j, '$.{k}') AS INTEGER) AS {k}"
    return f"json_extract_string(j, '$.{k}') AS {k}"


DECODED_CTE = f"""
texts AS (SELECT kafka_partition, kafka_offset, kafka_ts, try(decode(msg_value)) AS txt FROM crash_messages),
objects AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM texts),
decoded_raw AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, {', '.join(_message_field(k) for k in MESSAGE_FIELDS)}
  FROM objects
  WHERE j IS NOT NULL AND {' AND '.join(_count_ok(k) for k in COUNT_FIELDS)}
    AND {_list_ok('vehicle_types')} AND {_list_ok('contributing_factors')}),
decoded AS (SELECT *, {EVENT_TS} AS event_ts FROM decoded_raw)"""

DECODE_INCIDENT_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT kafka_partition, kafka_offset, incident_id, event_ts, crash_date, crash_time, borough, on_street_name,
  vehicle_types, contributing_factors, number_of_persons_injured, number_of_persons_killed FROM decoded"""

MESSAGE_INCIDENTS_CTE = f"""{DECODED_CTE},
message_incidents AS (
  SELECT * REPLACE (CAST(event_ts AS DATE) AS crash_date) FROM decoded
  WHERE incident_id IS NOT NULL AND event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY kafka_ts, kafka_partition, kafka_offset) = 1)"""

MESSAGE_INCIDENTS_SQL = f"""WITH {MESSAGE_INCIDENTS_CTE}
SELECT incident_id, event_ts, crash_date, borough, zip_code, on_street_name, off_street_name, cross_street_name,
  vehicle_types, contributing_factors, number_of_persons_injured, number_of_persons_killed FROM message_incidents"""

MESSAGE_DUPLICATE_REPORT_SQL = f"""WITH {DECODED_CTE}
SELECT incident_id, CAST(count(*) AS BIGINT) AS deliveries,
  CAST(count(DISTINCT ({', '.join(MESSAGE_FIELDS)})) AS BIGINT) AS payloads,
  min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts
FROM decoded WHERE incident_id IS NOT NULL GROUP BY incident_id HAVING count(*) > 1"""

QUARANTINE_REPORT_SQL = f"""WITH {ENVELOPES_CTE}, {DECODED_CTE},
landing AS (SELECT CASE WHEN crash_date IS NULL OR crash_date = '' OR crash_time IS NULL OR crash_time = ''
                        THEN 'missing_date_or_time' WHEN ({EVENT_TS}) IS NULL THEN 'bad_timestamp' END AS reason
            FROM crash_records),
pages AS (SELECT CASE WHEN http_status <> 200 THEN 'bad_status'
                      WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false) THEN 'bad_body' END AS reason
          FROM api_pages),
posts AS (SELECT CASE WHEN status = 'bad_envelope' THEN 'bad_envelope' WHEN status = 'refused' THEN errs[err_pos] END
          AS reason FROM verdicts)
SELECT 'crash_records' AS source, reason, CAST(count(*) AS BIGINT) AS row_count FROM landing WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'api_pages', reason, count(*) FROM pages WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'intake_posts', reason, count(*) FROM posts WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'crash_messages', 'undecodable', count(*) FROM crash_messages
  WHERE (kafka_partition, kafka_offset) NOT IN (SELECT (kafka_partition, kafka_offset) FROM decoded)
  HAVING count(*) > 0"""

UNIFY_ALL_SOURCES_SQL = f"""WITH {PAGE_RECORDS_CTE}, {ENVELOPES_CTE},
candidates AS (
  SELECT {', '.join(RECORD_FIELDS)}, landed_at AS arrival, 0 AS source_rank, CAST(NULL AS BIGINT) AS source_id,
         CAST(NULL AS INTEGER) AS position FROM crash_records
  UNION ALL
  SELECT {', '.join(RECORD_FIELDS)}, fetched_at, 1, page_id, position FROM page_records
  UNION ALL
  SELECT {', '.join(f"json_extract_string(rec, '$.{c}')" for c in RECORD_FIELDS)}, received_at, 2, post_id, position
  FROM carried WHERE status = 'accepted'),
admitted AS (SELECT *, {EVENT_TS} AS event_ts FROM candidates),
best AS (SELECT * FROM admitted WHERE event_ts IS NOT NULL AND collision_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY collision_id
           ORDER BY arrival, source_rank, source_id NULLS FIRST, position NULLS FIRST, {_TIE}) = 1)
SELECT collision_id, ['bulk', 'poll', 'intake'][source_rank + 1] AS source, arrival AS first_seen_at, event_ts,
  {_unknown('borough')} AS borough, {_unknown('on_street_name')} AS on_street_name,
  {_count('number_of_persons_injured')} AS number_of_persons_injured,
  {_count('number_of_persons_killed')} AS number_of_persons_killed
FROM best"""

MESSAGE_ARRIVAL_LAG_SQL = f"""WITH {MESSAGE_INCIDENTS_CTE},
lagged AS (SELECT CAST(date_trunc('month', crash_date) AS DATE) AS bucket, crash_date,
                  CAST(timezone('UTC', kafka_ts) AS DATE) AS sent_day FROM message_incidents)
SELECT bucket, CAST(count(*) AS BIGINT) AS incidents,
  CAST(count(*) FILTER (WHERE sent_day - crash_date <= 1) AS BIGINT) AS within_1_day,
  CAST(count(*) FILTER (WHERE sent_day > last_day(crash_date)) AS BIGINT) AS after_month_end,
  CAST(max(sent_day - crash_date) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY bucket"""

CREATE_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for table, sql in [
        ("traffic_incidents", f"SELECT * FROM ({FLATTEN_INCIDENTS_SQL}) WHERE ({EVENT_TS}) IS NOT NULL"),
        ("dim_date", DIM_DATE_SQL),
        ("dim_location", DIM_LOCATION_SQL),
        ("dim_vehicle", DIM_VEHICLE_SQL),
        ("dim_contributing_factor", DIM_CONTRIBUTING_FACTOR_SQL),
        ("fact_incidents", FACT_INCIDENTS_SQL),
    ]
) + f" UNION ALL {REFRESH_SUMMARIES_SQL}"
