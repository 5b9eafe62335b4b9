"""Analyses against brute force over rows made up for the tests."""

import datetime as dt
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from crashlake.operators.nearby import infer_boroughs, nearest_join, secondary_crashes
from crashlake.operators.reconcile import match_topic
from crashlake.operators.trends import steady_runs
from crashlake.schemas import LANDING_SCHEMA


def spread_out_points(n, seed):
    """A dense town, its copies on a coarse grid (for ties), and a few far-off places."""
    random.seed(seed)
    town = [(40_700_000 + random.randint(-20_000, 20_000), -73_900_000 + random.randint(-20_000, 20_000)) for _ in range(n)]
    grid = [(40_700_000 + 1900 * random.randint(-5, 5), -73_900_000 + 2500 * random.randint(-5, 5)) for _ in range(n)]
    world = [(random.randint(-90_000_000, 90_000_000), random.randint(-180_000_000, 180_000_000)) for _ in range(n // 10)]
    return town + grid + world + [(0, 5), (-90_000_000, -180_000_000), (90_000_000, 180_000_000)]


def distance(a, b):
    return 625 * (a[0] - b[0]) ** 2 + 361 * (a[1] - b[1]) ** 2


def test_nearest_join_equals_brute_force(spark):
    places, targets = spread_out_points(150, 1), spread_out_points(120, 2)
    names = [(y, x, (str(random.randint(0, 999)), i)) for i, (y, x) in enumerate(targets)]
    given = spark.createDataFrame(places + places[:9] + [(None, None)], "y long, x long")
    found = nearest_join(given, spark.createDataFrame(names, "y long, x long, target struct<id: string, row: int>")).collect()
    want = {p: min((distance(p, (y, x)), name) for y, x, name in names)[1] for p in places}
    assert {(r.y, r.x): tuple(r.target) for r in found} == want and len(found) == len(want)


def test_boroughs_without_any_neighbour(spark):
    rows = [("1", None, "40.7", "-73.9"), ("2", " unknown\t", None, None), ("3", "QUEENS", "0.0", "0.0")]
    kept = spark.createDataFrame(rows, "collision_id string, borough string, latitude string, longitude string")
    assert sorted(map(tuple, infer_boroughs(kept).collect())) == [("1", None, None), ("2", None, None)]
    near = kept.union(spark.createDataFrame([("9", " Bronx\n", "-89.5", "179.0"), ("10", "BRONX", "-89.5", "179.0")], kept.schema))
    assert sorted(map(tuple, infer_boroughs(near).collect())) == [("1", "10", "BRONX"), ("2", None, None)]


def test_secondary_crashes_equal_brute_force(spark):
    """Also across midnight and cell borders, and at a crossing with very many crashes."""
    random.seed(5)
    start = dt.datetime(2024, 2, 29, 22, 30)
    rows = [(str(i), start + dt.timedelta(minutes=random.randint(0, 150)), y, x) for i, (y, x) in enumerate(spread_out_points(120, 3)[:240])]
    rows += [(str(1000 + i), start + dt.timedelta(minutes=i % 90), 40_700_000, -73_900_000) for i in range(400)]
    rows.append(("edge", start + dt.timedelta(minutes=60), 40_704_500, -73_900_000))
    kept = spark.createDataFrame([(i, t, str(y / 1e6), str(x / 1e6)) for i, t, y, x in rows], "collision_id string, event_ts timestamp_ntz, latitude string, longitude string")
    want = {}
    for i, t, *at in rows:
        before = [((t - u).seconds // 60, j) for j, u, *there in rows if dt.timedelta(0) < t - u <= dt.timedelta(hours=1) and distance(at, there) <= 112500**2]
        if before:
            want[i] = (min(before)[1], min(before)[0], len(before))
    assert {r.collision_id: (r.primary_id, r.minutes_after, r.earlier_incidents) for r in secondary_crashes(kept).collect()} == want


@pytest.fixture()
def landing(spark):
    """Builds raw deliveries from the few fields that a test cares about."""

    def build(*rows):
        blank = {f.name: None for f in LANDING_SCHEMA.fields}
        full = [blank | {"source_file": "f", "crash_time": "9:05", "landed_at": dt.datetime(2024, 3, 1)} | r for r in rows]
        return spark.createDataFrame([tuple(r[f.name] for f in LANDING_SCHEMA.fields) for r in full], LANDING_SCHEMA)

    return build


def test_topic_incidents_match_any_delivery(spark, landing):
    revised = {"collision_id": "1", "crash_date": "2024-03-01", "borough": "BRONX"}
    raw = landing(revised, revised | {"number_of_persons_injured": "2"}, revised | {"collision_id": "2"}, {"collision_id": "3", "crash_date": "2024-03-01"})
    from crashlake.operators.normalize import normalize_incidents

    typed = normalize_incidents(raw.where("collision_id = '1' and number_of_persons_injured is null")).drop("collision_id", "incident_id")
    topic = typed.withColumn("incident_id", F.explode(F.array(F.lit("a"), F.lit("b"))))
    topic = topic.union(topic.withColumns({"number_of_persons_injured": F.lit(2), "incident_id": F.concat("incident_id", F.lit("2"))}))
    topic = topic.union(topic.where("incident_id = 'a'").withColumns({"zip_code": F.lit(""), "incident_id": F.lit("odd")}))
    matched, unmatched = match_topic(raw, topic)
    assert sorted(map(tuple, matched.collect())) == [("1", 4), ("2", 2), ("3", 0)]
    assert [r.incident_id for r in unmatched.collect()] == ["odd"]


def test_runs_equal_trying_all_cuts():
    random.seed(6)
    for _ in range(150):
        counts = [random.randint(0, 4) + 6 * (k > random.randint(2, 9)) for k in range(random.randint(1, 12))]
        n = len(counts)
        charge = 3 * math.log(n) * sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / 2 / max(n - 1, 1)
        options = []
        for k in range(n // 3 if n >= 6 else 1):
            for cuts in combinations(range(3, n - 2), k):
                ends = [0, *cuts, n]
                runs = list(zip(ends, ends[1:]))
                if k and min(b - a for a, b in runs) < 3:
                    continue
                cost = sum((c - sum(counts[a:b]) / (b - a)) ** 2 for a, b in runs for c in counts[a:b])
                options.append((round(cost + charge * len(runs), 6), len(runs), runs))
        assert steady_runs(counts) == min(options)[2]


def test_planted_shifts_are_found():
    random.seed(7)
    noise = [random.randint(-3, 3) for _ in range(60)]
    assert steady_runs([40 + x for x in noise]) == [(0, 60)]
    assert steady_runs([40 + x + 15 * (i >= 24) - 25 * (i >= 45) for i, x in enumerate(noise)]) == [(0, 24), (24, 45), (45, 60)]
    assert steady_runs([5] * 30) == [(0, 30)]
