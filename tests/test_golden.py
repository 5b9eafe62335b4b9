"""The hand-sized golden landing, with answers worked out by hand."""

import datetime as dt

from crashlake.operators import dashboard as D
from crashlake.operators import star as W
from crashlake.operators import summaries as S
from crashlake.operators.normalize import admit_records, normalize_incidents

from .fixtures import PTC, golden_landing

AS_OF = "2024-03-31"


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_admission_and_dedup(spark):
    raw = golden_landing(spark)
    statuses = {r.collision_id: r.status for r in admit_records(raw).collect()}
    assert statuses["6"] == "missing_date_or_time"
    inc = normalize_incidents(raw)
    assert sorted(r.collision_id for r in inc.collect()) == ["1", "2", "3", "4", "5"]
    one = inc.where("collision_id = '1'").first()
    assert one.event_ts == dt.datetime(2024, 3, 3, 9, 5)
    assert one.vehicle_types == ["Sedan", "Bike"] and one.contributing_factors == [PTC, PTC]
    three = inc.where("collision_id = '3'").first()
    assert three.borough == "UNKNOWN" and three.on_street_name == "UNKNOWN" and three.number_of_persons_injured == 3
    assert inc.where("collision_id = '4'").first().number_of_persons_injured is None


def test_summaries(spark):
    inc = normalize_incidents(golden_landing(spark))
    assert _rows(S.incidents_by_borough_month(inc), "borough", "year", "month", "total_injured", "total_killed") == [
        ("BRONX", 2024, 2, 4, 0), ("BROOKLYN", 2024, 3, 3, 1), ("QUEENS", 2024, 2, None, 0), ("UNKNOWN", 2024, 3, 3, 0)
    ]
    assert _rows(
        S.incidents_by_borough_hour(inc), "borough", "hour_of_day", "year", "month", "day_of_week",
        "total_incidents", "total_injured", "total_killed",
    ) == [
        ("BRONX", 17, 2024, 2, 5, 1, 4, 0), ("BROOKLYN", 9, 2024, 3, 1, 2, 3, 1),
        ("QUEENS", 0, 2024, 2, 5, 1, None, 0), ("UNKNOWN", 23, 2024, 3, 1, 1, 3, 0),
    ]
    assert _rows(S.vehicle_type_incidents(inc), "vehicle_type", "vehicle_position", "total_incidents", "total_killed") == [
        ("Bike", 2, 1, 0), ("Sedan", 1, 3, 0), ("Sedan", 2, 1, 0), ("Taxi", 1, 1, 1)
    ]
    top = [(r.rank, r.on_street_name, r.total_injured) for r in S.top_streets_by_injuries(inc).orderBy("rank").collect()]
    assert top == [(1, "GRAND CONCOURSE", 4), (2, "ATLANTIC AVENUE", 3), (3, "UNKNOWN", 3), (4, "MAIN STREET", None)]


def test_star_sizes(spark):
    inc = normalize_incidents(golden_landing(spark))
    for build in (W.dim_date, W.dim_location, W.dim_vehicle, W.dim_contributing_factor):
        assert build(inc).count() == 4
    zipped = W.zip_vehicles_factors(inc)
    assert _rows(zipped.where("collision_id = '1'"), "position", "vehicle_type", "factor_description") == [
        (1, "Sedan", PTC), (2, "Bike", PTC)
    ]


def test_dashboard_tiles(spark):
    inc = normalize_incidents(golden_landing(spark))
    change = {r.kpi: (r.current, r.past, r.pct_change, r.direction) for r in D.kpi_change(inc, AS_OF).collect()}
    assert change == {
        "accidents": (3, 2, 50.0, "up"), "injured": (6, 4, 50.0, "up"), "killed": (1, 0, 0.0, "up")
    }
    peak = D.kpi_peak_time(inc, AS_OF).first()
    assert (peak.current, peak.past) == (9, 0)
    top = D.top_factor(inc, "month", AS_OF).collect()
    assert [(r.factor_name, r.accident_count) for r in top] == [(PTC, 2)]
    board = {r.period: (r.factor_name, r.accident_count) for r in D.factor_board(inc, AS_OF).collect()}
    assert board["month"] == (PTC, 2) and "day" in board
    assert D.top_factor(inc, "day", "2024-03-30").count() == 0


def test_pct_change_rules(spark):
    df = spark.createDataFrame(
        [(3, 2), (2, 2), (1, 0), (0, 0), (5, None), (1, 3), (2, 3), (1005, 1000), (-1005, 1000)],
        "c bigint, p bigint",
    )
    got = [
        (r.pct, r.dir)
        for r in df.select(
            D.pct_change(df.c, df.p).alias("pct"), D.direction(df.c, df.p).alias("dir")
        ).collect()
    ]
    assert got == [
        (50.0, "up"), (0.0, "down"), (0.0, "up"), (0.0, "down"), (0.0, None), (-66.67, "down"),
        (-33.33, "down"), (0.5, "up"), (-200.5, "down"),
    ]


def test_factor_charts_zero_fill(spark):
    inc = normalize_incidents(golden_landing(spark))
    trend = D.factor_trend(inc, "1m", "passing", AS_OF).collect()
    assert len(trend) == 31  # 2024-03-01 .. 2024-03-31: the window starts after 2024-02-29
    assert {str(r.bucket): r.accident_count for r in trend if r.accident_count} == {"2024-03-03": 1, "2024-03-31": 1}
    peaks = D.factor_peak_times(inc, "1m", "following", AS_OF).collect()
    assert len(peaks) == 24 and sum(r.accident_count for r in peaks) == 1
    matrix = D.factor_trend_matrix(inc, AS_OF)
    assert matrix.select("interval", "factor").distinct().count() == 12
