"""The star-schema stream over a topic folder: several micro-batches, a stop
and restart from the checkpoint, a replayed batch, and equality with the batch
jobs over the same messages."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crashlake.operators import star as W
from crashlake.operators import summaries as S
from crashlake.schemas import TOPIC_SCHEMA
from crashlake.sources import messages as M
from crashlake.sources.tables import read_topic_archive
from crashlake.sources.warehouse import Warehouse
from crashlake.streaming import star_stream as SS
from crashlake.streaming import tables as TB
from crashlake.streaming.sources import topic_files_stream

from .oracle import spark_rows


def _stage(topic, folder, chunks, total=3):
    w = Window.partitionBy("kafka_partition").orderBy("kafka_offset")
    tagged = topic.withColumn("_chunk", F.ntile(total).over(w))
    for c in chunks:
        tagged.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def streamed(spark, odd_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    wh = Warehouse(spark, os.path.join(root, "warehouse"))
    source, checkpoint = os.path.join(root, "topic"), os.path.join(root, "checkpoint")
    topic = read_topic_archive(spark, odd_dir)
    _stage(topic, source, [1])
    SS.run_star_schema_stream(topic_files_stream(spark, source, 1), wh, checkpoint).awaitTermination()
    _stage(topic, source, [2, 3])
    SS.run_star_schema_stream(topic_files_stream(spark, source, 1), wh, checkpoint).awaitTermination()
    return wh, topic


def _batch_tables(topic):
    mi = M.message_incidents(M.decode_messages(topic))
    fact = W.fact_incidents(SS.incident_rows(mi).withColumn("collision_id", F.lit(None))).drop("collision_id", "vehicle_id")
    return {
        "mv_incidents_by_borough_month": S.incidents_by_borough_month(mi),
        "mv_top_streets_by_injuries": S.top_streets_by_injuries(mi),
        "mv_vehicle_type_incidents": S.vehicle_type_incidents(mi),
        "mv_incidents_by_borough_hour": S.incidents_by_borough_hour(mi),
        "dim_date": W.dim_date(mi),
        "dim_location": W.dim_location(mi),
        "dim_vehicle": W.dim_vehicle(mi),
        "dim_contributing_factor": W.dim_contributing_factor(mi),
        "fact_incidents": fact,
        "incidents": SS.incident_rows(mi),
    }


def test_stream_equals_batch(streamed):
    wh, topic = streamed
    batches = wh.read("incidents", None).select("batch_id").distinct().count()
    assert batches == 3
    for name, batch in _batch_tables(topic).items():
        stored = SS.stored(wh, name).select(*batch.columns)
        assert spark_rows(stored) == spark_rows(batch), name
    mi = M.message_incidents(M.decode_messages(topic))
    cols = ["incident_id", "event_ts", "borough", "vehicle_types", "number_of_persons_injured"]
    assert spark_rows(SS.stored(wh, "incidents").select(*cols)) == spark_rows(mi.select(*cols))
    assert SS.stored(wh, "quarantine_messages").count() == M.quarantined_messages(topic).count()


def test_fact_keys_join_dimensions(streamed):
    wh, _ = streamed
    fact = SS.stored(wh, "fact_incidents")
    assert fact.count() == fact.select("incident_id").distinct().count()
    for fk, dim, key in [
        ("date_id", "dim_date", "date_id"),
        ("location_id", "dim_location", "location_id"),
        ("vehicle_id", "dim_vehicle", "vehicle_id"),
        ("contributing_factor_id", "dim_contributing_factor", "factor_id"),
    ]:
        keys = SS.stored(wh, dim).select(F.col(key).alias(fk))
        assert fact.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti").count() == 0, fk


def test_replayed_batch_changes_nothing(spark, streamed):
    wh, topic = streamed
    names = list(SS.ALL_OUTPUTS) + ["incidents", "quarantine_messages"]
    before = {n: spark_rows(SS.stored(wh, n)) for n in names}
    # Run the last batch again with the same id and the same input.
    last = wh.read("incidents", None).agg(F.max("batch_id")).first()[0]
    w = Window.partitionBy("kafka_partition").orderBy("kafka_offset")
    chunk = topic.withColumn("_chunk", F.ntile(3).over(w)).where(F.col("_chunk") == 3).drop("_chunk")
    SS.StarSchemaBatch(wh)(chunk, last)
    after = {n: spark_rows(SS.stored(wh, n)) for n in names}
    assert before == after


def test_an_earlier_copy_that_arrives_late_replaces_the_stored_row(spark, scratch_dir):
    # Messages made up for the test: (batch, second, incident, borough, vehicles, injured).
    sent = [
        (0, 50, "a", "BRONX", ["Taxi"], 4),
        (0, 51, "b", "QUEENS", ["Sedan", None], None),
        (0, 52, "c", "QUEENS", [None, "Bus"], 0),
        (1, 40, "a", "QUEENS", ["Sedan"], None),
        (1, 59, "b", "BRONX", ["Van"], 9),
        (2, 30, "a", "BROOKLYN", [], 2),
        (2, 31, "d", "BRONX", ["Taxi"], 1),
        (3, 20, "d", "QUEENS", ["Taxi"], 1),
        (3, 21, "c", "BRONX", ["Sedan"], 3),
    ]
    rows = []
    for offset, (batch, second, incident, borough, vehicles, injured) in enumerate(sent):
        message = {
            "incident_id": incident, "crash_date": f"2024-0{batch + 1}-03", "crash_time": "9:05", "borough": borough,
            "on_street_name": f"{borough} ROAD", "vehicle_types": vehicles, "contributing_factors": vehicles,
            "number_of_persons_injured": injured,
        }
        sent_at = dt.datetime(2024, 5, 1, 6, 0, second, tzinfo=dt.timezone.utc)
        values = {"kafka_partition": 0, "kafka_offset": offset, "kafka_ts": sent_at, "msg_value": json.dumps(message).encode()}
        rows.append(tuple(values.get(name) for name in TOPIC_SCHEMA.fieldNames()))
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    wh = Warehouse(spark, scratch_dir)
    TB.create_missing_tables(wh)
    for batch in [0, 1, 2, 3, 3]:
        offsets = [n for n, message in enumerate(sent) if message[0] == batch]
        SS.StarSchemaBatch(wh)(topic.where(F.col("kafka_offset").isin(offsets)), batch)
        arrived = topic.where(F.col("kafka_offset") <= max(offsets))
        for name, expected in _batch_tables(arrived).items():
            assert spark_rows(SS.stored(wh, name).select(*expected.columns)) == spark_rows(expected), (batch, name)


def test_intake_stream_equals_the_batch_job(spark, odd_dir, tmp_path):
    from crashlake.plans.ingest import intake_messages
    from crashlake.sources import intake as I
    from crashlake.sources.tables import read_intake_posts
    from crashlake.streaming import intake_stream as IS

    posts = read_intake_posts(spark, odd_dir)
    source = str(tmp_path / "posts")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    checkpoint = str(tmp_path / "checkpoint")
    halves = posts.withColumn("_half", (F.col("post_id") % 2).cast("int"))
    halves.where("_half = 0").drop("_half").coalesce(1).write.parquet(source)
    IS.run_intake_stream(IS.intake_files_stream(spark, source, 1), wh, checkpoint).awaitTermination()
    halves.where("_half = 1").drop("_half").coalesce(1).write.mode("append").parquet(source)
    IS.run_intake_stream(IS.intake_files_stream(spark, source, 1), wh, checkpoint).awaitTermination()
    verdicts = wh.read(IS.VERDICTS).drop("batch_id")
    messages = wh.read(IS.MESSAGES).drop("batch_id")
    assert wh.read(IS.VERDICTS).select("batch_id").distinct().count() == 2
    assert spark_rows(verdicts) == spark_rows(I.admit_envelopes(posts))
    assert spark_rows(messages.select("post_id", "position", "value")) == spark_rows(
        intake_messages(posts).select("post_id", "position", "value")
    )
    # A replayed batch rewrites the same rows.
    before = spark_rows(wh.read(IS.MESSAGES))
    IS.IntakeBatch(wh)(spark.read.parquet(source).where(F.col("post_id") % 2 == 1), 1)
    assert spark_rows(wh.read(IS.MESSAGES)) == before


def test_poll_stream_equals_the_batch_job(spark, small_dir, tmp_path):
    from crashlake.plans.ingest import POLL_COLUMNS, ingest_api_pages
    from crashlake.sources.tables import read_api_pages
    from crashlake.streaming import poll_stream as PS

    pages = read_api_pages(spark, os.path.join(os.path.dirname(small_dir), "sf0.01"))
    source = str(tmp_path / "pages")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    checkpoint = str(tmp_path / "checkpoint")
    cut = pages.approxQuantile("page_id", [0.5], 0.0)[0]
    pages.where(F.col("page_id") <= cut).coalesce(1).write.parquet(source)
    PS.run_poll_stream(PS.page_files_stream(spark, source, 1), wh, checkpoint).awaitTermination()
    pages.where(F.col("page_id") > cut).coalesce(1).write.mode("append").parquet(source)
    PS.run_poll_stream(PS.page_files_stream(spark, source, 1), wh, checkpoint).awaitTermination()
    stored = wh.read(PS.INCIDENTS).select(*POLL_COLUMNS)
    batch = ingest_api_pages(spark, os.path.join(os.path.dirname(small_dir), "sf0.01"))
    assert wh.read(PS.INCIDENTS).select("batch_id").distinct().count() == 2
    assert spark_rows(stored) == spark_rows(batch)


def test_a_batch_in_memory_keeps_only_values_that_do_not_decode(spark):
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    # Made-up messages: two that decode, one cut short, one count sent as text and one empty.
    values = [b'{"incident_id": "a"}', b"{}", b'{"incident_id": ', b'{"number_of_persons_injured": "2"}', None]
    topic = spark.createDataFrame([(0, i, at, "t", None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    rows = SS.decoded_batch(topic).orderBy("kafka_offset").collect()
    assert [r._decodes for r in rows] == [True, True, False, False, False]
    assert [r.msg_value and bytes(r.msg_value) for r in rows] == [None, None, *values[2:]]
