"""Which delivery a collision keeps, and how rows travel until it is known. All rows
are made up for the tests."""

import datetime as dt
import re

from pyspark.sql import functions as F

from crashlake.operators import normalize as N
from crashlake.plans.landing import incidents_by_borough_hour
from crashlake.plans.warehouse import landing_outcomes
from crashlake.schemas import LANDING_SCHEMA

from .fixtures import landing_rows
from .oracle import plan_text

BASE = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _landing(spark):
    rows = []
    for i in range(40):
        record = {"collision_id": f"c{i % 10 if i < 30 else 0}", "crash_date": "2024-04-01", "crash_time": "8:15", "number_of_persons_injured": str(i)}
        rows += landing_rows([record], landed=BASE + dt.timedelta(days=40 - i))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_rows_are_sent_before_they_are_sorted(spark):
    plan = plan_text(N.first_deliveries(_landing(spark)))
    assert "REPARTITION_BY_COL" in plan
    few = plan[: plan.index("REPARTITION_BY_COL")]
    assert re.search(r"SortAggregate", few)


def test_often_delivered_collisions_keep_the_same_row(spark, monkeypatch):
    raw = _landing(spark)
    usual = sorted(map(tuple, N.first_deliveries(raw).collect()), key=str)
    monkeypatch.setattr(N, "MANY_DELIVERIES", 5)
    assert sorted(map(tuple, N.first_deliveries(raw).collect()), key=str) == usual
    assert len(usual) == 10


def test_outcomes_need_one_wide_shuffle(spark):
    outcomes = landing_outcomes(_landing(spark))
    counts = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert counts == {"loaded": 10, "duplicate": 30}
    wide = [line for line in plan_text(outcomes).splitlines() if "HashAggregate(keys=" in line and "contributing_factor_vehicle_5" in line]
    assert not wide


def test_summary_is_computed_once(spark, small_dir):
    assert "crash_records" not in plan_text(incidents_by_borough_hour(spark, small_dir).select(F.col("borough")))
