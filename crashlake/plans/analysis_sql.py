"""DuckDB SQL stating what the analyses return, by plain comparison of all pairs."""

from crashlake.operators.reconcile import CONTENT
from crashlake.plans.ingest_sql import MESSAGE_INCIDENTS_CTE
from crashlake.plans.landing_sql import COLLISION_HISTORY_SQL, EVENT_TS, INCIDENTS_CTE, TYPED_COLUMNS

# The position and known borough of each incident; an unusable position is NULL.
_LOCATED = f"""{INCIDENTS_CTE},
positions AS (
  SELECT collision_id, event_ts, upper(trim(borough, ' ' || chr(9) || chr(10) || chr(13))) AS name,
    TRY_CAST(latitude AS DECIMAL(9,6)) AS lat, TRY_CAST(longitude AS DECIMAL(9,6)) AS lon FROM kept_records),
located AS (
  SELECT collision_id, event_ts, CASE WHEN name NOT IN ('', 'UNKNOWN') THEN name END AS borough,
    CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) THEN CAST(lat * 1000000 AS HUGEINT) END AS y,
    CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0) THEN CAST(lon * 1000000 AS HUGEINT) END AS x
  FROM positions)"""

INFER_BOROUGHS_SQL = f"""WITH {_LOCATED},
found AS (
  SELECT a.collision_id, arg_min(b.collision_id, (625 * (a.y - b.y) * (a.y - b.y) + 361 * (a.x - b.x) * (a.x - b.x), b.collision_id)) AS neighbour_id
  FROM located a JOIN located b ON a.borough IS NULL AND b.borough IS NOT NULL AND a.y IS NOT NULL AND b.y IS NOT NULL GROUP BY 1)
SELECT l.collision_id, neighbour_id, n.borough FROM located l LEFT JOIN found USING (collision_id)
LEFT JOIN located n ON n.collision_id = neighbour_id WHERE l.borough IS NULL"""

SECONDARY_CRASHES_SQL = f"""WITH {_LOCATED}
SELECT b.collision_id, b.event_ts, arg_min(a.collision_id, (-epoch(a.event_ts), a.collision_id)) AS primary_id,
  CAST(min(date_diff('minute', a.event_ts, b.event_ts)) AS INTEGER) AS minutes_after, count(*) AS earlier_incidents
FROM located a JOIN located b ON a.event_ts < b.event_ts AND a.event_ts >= b.event_ts - INTERVAL 60 MINUTE
WHERE 625 * (a.y - b.y) * (a.y - b.y) + 361 * (a.x - b.x) * (a.x - b.x) <= 12656250000 GROUP BY 1, 2"""

RECONCILE_TOPIC_WITH_LANDING_SQL = f"""WITH {MESSAGE_INCIDENTS_CTE},
landed AS (SELECT {TYPED_COLUMNS} FROM (SELECT *, {EVENT_TS} AS event_ts FROM crash_records) WHERE event_ts IS NOT NULL),
matches AS (
  SELECT DISTINCT l.collision_id, m.incident_id FROM landed l JOIN message_incidents m
  ON {' AND '.join(f'l.{c} IS NOT DISTINCT FROM m.{c}' for c in CONTENT)})
SELECT collision_id, count(incident_id) AS topic_incidents
FROM (SELECT DISTINCT collision_id FROM landed) LEFT JOIN matches USING (collision_id) GROUP BY 1"""

FIGURES_AS_KNOWN_SQL = f"""WITH history AS ({COLLISION_HISTORY_SQL}),
days AS (SELECT CAST(unnest(generate_series(min(valid_from)::DATE::TIMESTAMP, max(valid_from)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS as_of FROM history),
known AS (
  SELECT as_of, count(*) AS accidents, sum(injured) AS injured, sum(killed) AS killed FROM (
    SELECT as_of, collision_id, arg_max(event_ts, version) AS ts, arg_max(coalesce(number_of_persons_injured, 0), version) AS injured,
      arg_max(coalesce(number_of_persons_killed, 0), version) AS killed
    FROM days JOIN history ON valid_from::DATE <= as_of GROUP BY 1, 2)
  WHERE ts::DATE BETWEEN date_trunc('month', as_of) AND as_of GROUP BY 1),
final AS (
  SELECT as_of, count(*) AS accidents, sum(number_of_persons_injured) AS injured, sum(number_of_persons_killed) AS killed
  FROM days JOIN history ON valid_to IS NULL AND event_ts::DATE BETWEEN date_trunc('month', as_of) AND as_of GROUP BY 1)
SELECT as_of, coalesce(k.accidents, 0) AS accidents_known, coalesce(f.accidents, 0) AS accidents_final,
  CAST(coalesce(k.injured, 0) AS BIGINT) AS injured_known, CAST(coalesce(f.injured, 0) AS BIGINT) AS injured_final,
  CAST(coalesce(k.killed, 0) AS BIGINT) AS killed_known, CAST(coalesce(f.killed, 0) AS BIGINT) AS killed_final
FROM days LEFT JOIN known k USING (as_of) LEFT JOIN final f USING (as_of)"""

# Counts every subset of every incident's items.
CRASH_PATTERNS_SQL = f"""WITH {INCIDENTS_CTE},
baskets AS (
  SELECT list_sort(list_concat(list_transform(list_distinct(vehicle_types), lambda x: 'a' || x),
                               list_transform(list_distinct(contributing_factors), lambda x: 'b' || x))) AS items, count(*) AS n
  FROM incidents GROUP BY 1),
subsets AS (
  SELECT n, list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS found
  FROM (SELECT n, items, unnest(range(1, CAST(1 << len(items) AS BIGINT))) AS mask FROM baskets)),
counts AS (SELECT found, CAST(sum(n) AS BIGINT) AS incidents FROM subsets GROUP BY 1),
frequent AS (SELECT *, (SELECT sum(n) FROM baskets) AS total FROM counts WHERE 1000 * incidents >= (SELECT sum(n) FROM baskets)),
chances AS (
  SELECT f.found, product(s.incidents / s.total) AS chance
  FROM (SELECT found, unnest(found) AS item FROM frequent) f JOIN frequent s ON s.found = [f.item] GROUP BY 1)
SELECT list_transform(list_filter(found, lambda x: x[1] = 'a'), lambda x: x[2:]) AS vehicle_types,
  list_transform(list_filter(found, lambda x: x[1] = 'b'), lambda x: x[2:]) AS contributing_factors,
  incidents, incidents / total / chance AS lift
FROM frequent JOIN chances USING (found) WHERE len(found) > 1"""

NOWCAST_INCIDENTS_SQL = f"""WITH {INCIDENTS_CTE},
delays AS (
  SELECT date_diff('month', crash_date, DATE '2025-06-30') AS age, greatest(date_diff('month', crash_date, landed_at::DATE), 0) AS delay
  FROM incidents WHERE crash_date <= DATE '2025-06-30' AND landed_at::DATE <= DATE '2025-06-30'),
months AS (SELECT unnest(range(0, max(age) + 1)) AS age FROM delays),
growth AS (
  SELECT m.age AS k, coalesce(count(*) FILTER (delay <= m.age + 1) / nullif(count(*) FILTER (delay <= m.age), 0), 1) AS g
  FROM months m JOIN delays d ON d.age > m.age GROUP BY 1),
landed AS (SELECT m.age, count(d.age) AS landed FROM months m LEFT JOIN delays d USING (age) GROUP BY 1)
SELECT CAST(DATE '2025-06-01' - to_months(CAST(age AS INTEGER)) AS DATE) AS bucket, landed,
  landed * coalesce((SELECT product(g) FROM growth WHERE k >= age), 1) AS expected FROM landed"""
