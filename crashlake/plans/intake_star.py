"""From POSTed records to the star schema, without a broker in between."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.plans.ingest import intake_messages
from crashlake.plans.ingest_sql import ENVELOPES_CTE, intake_record_columns
from crashlake.sources.tables import read_intake_posts
from crashlake.sources.warehouse import Warehouse
from crashlake.streaming.sources import published_messages_stream
from crashlake.streaming.star_stream import run_star_schema_stream, stored


def run_intake_to_star(spark: SparkSession, data_dir: str, steps: int = 2) -> DataFrame:
    """Publish the messages of accepted posts to a folder, stream them into a star schema
    of their own, and return each fact with its dimensions and the post it came from.

    Posts are published in ``steps``. The stream drains what is there, stops, and goes on
    from its checkpoint after the next step.
    """
    posts = read_intake_posts(spark, data_dir)
    wh = Warehouse.for_dataset(spark, data_dir, "intake-star", uuid.uuid4().hex)
    topic, checkpoint = wh.path("_topic"), wh.path("_checkpoint")
    for step in range(steps):
        part = posts.where(F.pmod(F.xxhash64("post_id"), F.lit(steps)) == step)
        intake_messages(part).select("value").write.mode("append").text(topic)
        run_star_schema_stream(published_messages_stream(spark, topic), wh, checkpoint).awaitTermination()

    location = stored(wh, "dim_location").select("location_id", "borough", "zip_code", "on_street_name")
    vehicle = stored(wh, "dim_vehicle").select("vehicle_id", "vehicle_type")
    factor = stored(wh, "dim_contributing_factor").select(
        F.col("factor_id").alias("contributing_factor_id"), "factor_description"
    )
    return (
        stored(wh, "fact_incidents")
        .join(intake_messages(posts).select("post_id", "position", "incident_id"), "incident_id")
        .join(location, "location_id", "left")
        .join(vehicle, "vehicle_id", "left")
        .join(factor, "contributing_factor_id", "left")
        .select(
            "post_id", "position", "incident_id", "date_id", "borough", "zip_code", "on_street_name",
            "vehicle_type", "factor_description", "number_of_persons_injured", "number_of_persons_killed",
        )
    )


INTAKE_TO_STAR_SQL = f"""WITH {ENVELOPES_CTE},
published AS ({intake_record_columns()})
SELECT post_id, position, incident_id, event_ts AS date_id, borough, zip_code, on_street_name,
  vehicle_types[1] AS vehicle_type, contributing_factors[1] AS factor_description,
  number_of_persons_injured, number_of_persons_killed
FROM published WHERE event_ts IS NOT NULL"""
