"""Properties that hold on any input: nothing lost at admission, clean audits
on a built warehouse, summaries that roll up, answers independent of the
session time zone."""

from pyspark.sql import functions as F

from crashlake.operators import star as W
from crashlake.operators import summaries as S
from crashlake.operators.audits import audit_foreign_keys, audit_primary_keys
from crashlake.operators.normalize import admit_records, normalize_incidents
from crashlake.plans import dashboards, landing
from crashlake.sources.tables import read_landing

from .oracle import spark_rows


def test_admitted_plus_refused_is_the_input(spark, odd_dir):
    raw = read_landing(spark, odd_dir)
    statuses = admit_records(raw).groupBy("status").count().collect()
    assert sum(r["count"] for r in statuses) == raw.count()
    admitted = raw.count() - sum(r["count"] for r in statuses if r.status != "admitted")
    assert normalize_incidents(raw).count() <= admitted


def test_audits_are_clean_on_a_built_warehouse(spark, odd_dir):
    inc = normalize_incidents(read_landing(spark, odd_dir)).cache()
    dims = {
        "date_id": W.dim_date(inc),
        "location_id": W.dim_location(inc),
        "vehicle_id": W.dim_vehicle(inc),
        "contributing_factor_id": W.dim_contributing_factor(inc),
    }
    assert audit_foreign_keys(W.fact_incidents(inc), dims).count() == 0
    assert audit_primary_keys(inc, "collision_id").count() == 0
    assert audit_primary_keys(dims["location_id"], "location_id").count() == 0
    assert audit_primary_keys(dims["vehicle_id"], "vehicle_id").count() == 0
    # The raw landing does repeat keys.
    assert audit_primary_keys(read_landing(spark, odd_dir), "collision_id").count() > 0


def test_borough_hour_rolls_up_to_borough_month(spark, odd_dir):
    inc = normalize_incidents(read_landing(spark, odd_dir))
    month = S.incidents_by_borough_month(inc)
    rolled = S.incidents_by_borough_hour(inc).groupBy("borough", "year", "month").agg(
        F.sum("total_injured").alias("total_injured"),
        F.sum("total_killed").alias("total_killed"),
        F.sum("total_incidents").alias("n"),
    )
    assert spark_rows(rolled.select("borough", "year", "month", "total_injured", "total_killed")) == spark_rows(month)
    assert rolled.agg(F.sum("n")).first()[0] == inc.count()


def test_results_do_not_depend_on_the_session_zone(spark, small_dir):
    from crashlake.plans import ingest

    jobs = [landing.normalize_incidents, landing.incidents_by_borough_hour, landing.landing_lag_report,
            dashboards.kpi_board, dashboards.factor_board, dashboards.answer_dashboard_requests,
            ingest.publish_incident_messages, ingest.decode_incident_messages]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [spark_rows(j(spark, small_dir)) for j in jobs]
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        far = [spark_rows(j(spark, small_dir)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == far
