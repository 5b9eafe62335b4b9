"""Inputs at the edge of what each reader accepts, and merges into a loaded table."""

import json

import pytest
from pyspark.sql import functions as F

from crashlake.functions import injuries_agree
from crashlake.operators.dashboard import pct_change
from crashlake.operators.normalize import normalize_incidents
from crashlake.plans import dashboards, warehouse
from crashlake.schemas import API_PAGES_SCHEMA
from crashlake.sources.json_records import parse, text_field
from crashlake.sources.tables import read_landing
from crashlake.sources.warehouse import Warehouse
from crashlake.streaming.poll_stream import INCIDENTS, page_files_stream, run_poll_stream


@pytest.mark.parametrize(
    "text, value",
    [
        ('{"a": 1}', "1"),
        (' {"a": 1}\n', "1"),
        ('{"a": 1, "a": 2}', "2"),
        ('{"a": 1} xx', None),
        ('{"a": 1}{"a": 2}', None),
        ('{"a": 1},{"a": 2}', None),
        ('{"a": 1}] xx', None),
        ("", None),
        (None, None),
    ],
)
def test_text_must_hold_exactly_one_json_value(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(parse("t").alias("v")).select(text_field(F.col("v"), "a").alias("a"), F.col("v").isNull().alias("bad")).first()
    assert (row.a, row.bad) == (value, value is None)


@pytest.mark.parametrize(
    "total, parts, same",
    [
        ("2147483648", ("2147483647", "1", "0"), True),
        ("99999999999", ("99999999999", "0", "0"), True),
        ("3", ("2147483647", "1", "0"), False),
        ("n/a", ("0", "0", "0"), False),
    ],
)
def test_injury_totals_of_any_size(spark, total, parts, same):
    df = spark.createDataFrame([(total, *parts)], "t string, a string, b string, c string")
    assert df.select(injuries_agree("t", ["a", "b", "c"])).first()[0] is same


def test_change_rounds_half_away_from_zero_for_negative_totals(spark):
    df = spark.createDataFrame([(-31, -32), (31, 32), (3, 2), (1, 0)], "now long, past long")
    assert [r[0] for r in df.select(pct_change(F.col("now"), F.col("past"))).collect()] == [-3.13, -3.13, 50.0, 0.0]


def test_merge_into_a_loaded_table_is_read_back(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    rows = normalize_incidents(read_landing(spark, small_dir)).checkpoint()
    first = rows.agg(F.min("collision_id")).first()[0]
    stored = warehouse.crash_partitions(rows.where(F.col("collision_id") != first))
    wh.overwrite(stored, "incidents", partition_by=["crash_year", "crash_month"])
    added = warehouse.merge_incident_batch(wh, rows)
    assert [r.collision_id for r in added.collect()] == [first]
    assert wh.read("incidents").where(F.col("collision_id") == first).count() == 1
    assert warehouse.merge_incident_batch(wh, rows).count() == 0
    assert wh.read("incidents").count() == rows.count()


def test_poll_stream_goes_on_after_a_batch_of_bad_pages(spark, scratch_dir):
    # Pages made up for the test: an error page first, then one record.
    record = {"collision_id": "7", "crash_date": "2025-05-01T00:00:00.000", "crash_time": "9:05"}
    wh = Warehouse(spark, f"{scratch_dir}/tables")
    for number, body in enumerate(["[] <html>", json.dumps([record])]):
        page = spark.sql(f"SELECT {number}L AS page_id, current_timestamp() AS fetched_at, 'u' AS request_url, 200 AS http_status").withColumn("body", F.lit(body))
        page.select(*API_PAGES_SCHEMA.fieldNames()).write.mode("append").parquet(f"{scratch_dir}/pages")
        run_poll_stream(page_files_stream(spark, f"{scratch_dir}/pages"), wh, f"{scratch_dir}/checkpoint").awaitTermination()
    assert [r.collision_id for r in wh.read(INCIDENTS).collect()] == ["7"]


def test_a_row_landed_many_times_is_reported_in_full(spark, small_dir):
    row = normalize_incidents(read_landing(spark, small_dir)).select("collision_id").first()[0]
    copies = read_landing(spark, small_dir).where(F.col("collision_id") == row).limit(1).crossJoin(spark.range(25_000)).drop("id")
    counts = {r.outcome: r["count"] for r in warehouse.landing_outcomes(copies).groupBy("outcome").count().collect()}
    assert counts == {"loaded": 1, "duplicate": 24_999}


def test_a_period_keeps_the_first_delivery_even_if_it_lies_outside(spark, small_dir, scratch_dir):
    landed = read_landing(spark, small_dir)
    one = landed.where("crash_date = '2025-05-20T00:00:00.000' and crash_time = '0:00'").limit(1)
    one = one if one.count() else landed.limit(1).withColumns({"crash_date": F.lit("2025-05-20"), "crash_time": F.lit("0:00")})
    # Made up for the test: the collision was first delivered with a date long before the period.
    earlier = one.withColumns({"crash_date": F.lit("2024-01-02"), "landed_at": F.col("landed_at") - F.expr("interval 1 day")})
    one.union(earlier.select(*one.columns)).write.parquet(f"{scratch_dir}/crash_records.parquet")
    assert dashboards.kpi_accidents(spark, scratch_dir, "2025-05-31").first()["current"] in (0, None)
