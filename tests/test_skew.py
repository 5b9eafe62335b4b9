"""Hot keys: one collision holding a third of the landing, one envelope
carrying thousands of records. Results stay exact and the plans reduce the
hot key before the shuffle. All rows are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from crashlake.operators import normalize as N
from crashlake.operators import summaries as S
from crashlake.schemas import INTAKE_POSTS_SCHEMA, LANDING_SCHEMA, RECORD_FIELDS
from crashlake.sources import intake as I

from .fixtures import landing_rows
from .oracle import plan_text

BASE = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _record(cid, day, injured):
    return {
        "collision_id": cid, "crash_date": f"2024-04-{day:02d}", "crash_time": "8:15",
        "borough": "QUEENS", "on_street_name": "HOT STREET", "number_of_persons_injured": str(injured),
        "vehicle_type_code1": "Sedan", "contributing_factor_vehicle_1": "Unspecified",
    }


def test_hot_collision_is_reduced_map_side(spark):
    rows = []
    for i in range(3000):  # the hot collision: many deliveries, the earliest lands at BASE + 5 days
        rows += landing_rows([_record("hot", 1 + i % 28, i % 5)], landed=BASE + dt.timedelta(days=5 + i % 40))
    for i in range(6000):
        rows += landing_rows([_record(f"c{i}", 1 + i % 28, 1)], landed=BASE + dt.timedelta(days=i % 50))
    raw = spark.createDataFrame(rows, LANDING_SCHEMA).repartition(8)
    inc = N.normalize_incidents(raw)
    assert inc.count() == 6001
    hot = inc.where("collision_id = 'hot'").first()
    # Ties on the earliest landing go to the smallest fields as text: crash_date 2024-04-01 first.
    earliest = [r for r in rows if r[0] == "hot" and r[-1] == BASE + dt.timedelta(days=5)]
    expected = min(earliest, key=lambda r: tuple((v is not None, v or "") for v in r[1:len(RECORD_FIELDS)]))
    assert str(hot.crash_date) == expected[1] and hot.number_of_persons_injured == int(expected[10])
    plan = plan_text(inc)
    assert "partial_min" in plan
    totals = S.incidents_by_borough_month(inc).first()
    assert totals.total_injured == 6000 + hot.number_of_persons_injured


def test_huge_envelope_is_judged_on_its_own_row(spark):
    records = [_record(str(i), 1 + i % 28, 0) for i in range(5000)]
    records[4321] = {"collision_id": "x"}
    posts = spark.createDataFrame(
        [(1, None, "application/json", json.dumps({"data": records})),
         (2, None, "application/json", json.dumps({"data": records[:4000]}))],
        INTAKE_POSTS_SCHEMA,
    )
    verdicts = {r.post_id: tuple(r)[1:] for r in I.admit_envelopes(posts).collect()}
    assert verdicts[1] == ("refused", 0, "missing_date_or_time", 4322)
    assert verdicts[2] == ("accepted", 4000, None, None)
    plan = plan_text(I.admit_envelopes(posts))
    assert "Exchange" not in plan
    assert I.unwrap_envelopes(posts).where(F.col("post_id") == 1).count() == 5000
