"""Warehouse loads rerun cleanly, and plans stay on the JVM without pair
explosions."""

from pyspark.sql import functions as F

from crashlake.plans import dashboards, ingest, landing, warehouse
from crashlake.sources.tables import read_landing
from crashlake.sources.warehouse import Warehouse

from .oracle import plan_text, spark_rows


def test_backfill_twice_leaves_the_same_tables(spark, small_dir):
    wh = Warehouse.for_dataset(spark, small_dir)
    first = spark_rows(warehouse.backfill_crash_records(spark, small_dir))
    inc1 = spark_rows(wh.read("incidents"))
    q1 = spark_rows(wh.read("quarantine_crash_records"))
    second = spark_rows(warehouse.backfill_crash_records(spark, small_dir))
    assert first == second
    assert spark_rows(wh.read("incidents")) == inc1
    assert spark_rows(wh.read("quarantine_crash_records")) == q1
    raw = read_landing(spark, small_dir)
    assert len(first) == raw.count()
    refused = [o for _, _, o in first if o in ("missing_date_or_time", "bad_timestamp")]
    assert len(q1) == len(refused)
    outcomes = {}
    for _, cid, outcome in first:
        outcomes.setdefault(cid, []).append(outcome)
    assert all(v.count("loaded") <= 1 for v in outcomes.values())
    stored = wh.read("incidents").drop("crash_year", "crash_month")
    assert spark_rows(stored.select(*sorted(stored.columns))) == spark_rows(
        landing.normalize_incidents(spark, small_dir).select(*sorted(stored.columns))
    )


def test_poll_incidents_stay_readable_after_the_next_run(spark, odd_dir):
    first = ingest.ingest_api_pages(spark, odd_dir)
    again = ingest.ingest_api_pages(spark, odd_dir)
    assert spark_rows(first) == spark_rows(again) != []


def test_merge_skips_stored_keys_and_reruns_cleanly(spark, small_dir, scratch_dir):
    from crashlake.operators.normalize import normalize_incidents

    wh = Warehouse(spark, scratch_dir)
    raw = read_landing(spark, small_dir)
    cut = F.lit("2024-01-01T00:00:00Z").cast("timestamp")
    wh.overwrite(normalize_incidents(raw.where(F.col("landed_at") < cut)), "incidents")
    batch = normalize_incidents(raw.where(F.col("landed_at") >= cut))
    added = warehouse.merge_incident_batch(wh, batch).count()
    again = warehouse.merge_incident_batch(wh, batch).count()
    assert again == 0 and added > 0
    whole = normalize_incidents(raw)
    assert spark_rows(wh.read("incidents").select(*whole.columns)) == spark_rows(whole)


def test_refresh_summaries_counts(spark, small_dir):
    counts = {r.table_name: r.row_count for r in warehouse.refresh_summaries(spark, small_dir).collect()}
    assert set(counts) == {
        "mv_incidents_by_borough_month", "mv_top_streets_by_injuries",
        "mv_vehicle_type_incidents", "mv_incidents_by_borough_hour",
    }
    assert counts["mv_top_streets_by_injuries"] == 10


def test_published_messages_round_trip(spark, small_dir):
    from crashlake.schemas import MESSAGE_FIELDS

    msgs = ingest.publish_incident_messages(spark, small_dir)
    first = msgs.first().value
    import json

    assert list(json.loads(first)) == MESSAGE_FIELDS
    parsed = msgs.select(F.from_json("value", "struct<incident_id:string, timestamp:string, borough:string, "
                                     "vehicle_types:array<string>, number_of_persons_injured:int>").alias("m"))
    inc = landing.normalize_incidents(spark, small_dir)
    back = parsed.select("m.incident_id", "m.borough", "m.vehicle_types", "m.number_of_persons_injured")
    assert spark_rows(back) == spark_rows(inc.select("incident_id", "borough", "vehicle_types", "number_of_persons_injured"))


def test_plans_have_no_python_and_no_pair_explosion(spark, small_dir):
    jobs = [
        landing.normalize_incidents(spark, small_dir),
        dashboards.kpi_board(spark, small_dir),
        dashboards.factor_board(spark, small_dir),
        dashboards.factor_trend_matrix(spark, small_dir),
        dashboards.answer_dashboard_requests(spark, small_dir),
        ingest.decode_incident_messages(spark, small_dir),
        ingest.unify_all_sources(spark, small_dir),
        warehouse.zip_vehicles_factors(spark, small_dir),
    ]
    for df in jobs:
        plan = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (bad, plan[:2000])


def test_landing_scan_prunes_columns(spark, small_dir):
    df = landing.filter_named_street(spark, small_dir)
    scan = plan_text(df)
    assert "ReadSchema: struct<collision_id:string,on_street_name:string,source_file:string>" in scan
    assert "PushedFilters: [IsNotNull(on_street_name), Not(EqualTo(on_street_name,))]" in scan


def test_dashboards_from_the_store_prune_partitions(spark, small_dir):
    for as_of in ("2025-06-30", "2024-01-03"):
        for job in (dashboards.kpi_board, dashboards.factor_board, dashboards.factor_trend_matrix,
                    dashboards.top_factor_of_week, dashboards.factor_peak_times):
            stored = job(spark, small_dir, as_of=as_of, from_store=True)
            assert spark_rows(stored) == spark_rows(job(spark, small_dir, as_of=as_of)), job.__name__
    plan = plan_text(dashboards.kpi_accidents(spark, small_dir, from_store=True))
    assert "PartitionFilters: [" in plan and "crash_year" in plan
