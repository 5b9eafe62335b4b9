"""Match incidents of two sources by what they say, where they share no key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.normalize import typed_incident_columns, with_event_time
from crashlake.schemas import COUNT_FIELDS

#: What two deliveries of one incident have in common.
CONTENT = [
    "event_ts", "borough", "zip_code", "on_street_name", "off_street_name", "cross_street_name",
    "vehicle_types", "contributing_factors", *COUNT_FIELDS,
]


def content_key() -> Column:
    """A digest of an incident's content. Equal content has equal keys, NULL included;
    the JSON form keeps apart NULL, an empty text and a list's items."""
    fields = F.struct(F.col("event_ts").cast("string").alias("event_ts"), *CONTENT[1:])
    return F.sha2(F.to_json(fields, {"ignoreNullFields": "false"}), 256)


def match_topic(landing: DataFrame, topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Topic incidents per landed collision, and the topic incidents that match none.

    ``landing`` holds raw records, ``topic`` typed incidents with incident_id. An
    incident matches a collision if it equals any of its admitted deliveries, and may match
    several. Both sides are reduced to distinct content before they meet: mass copies of
    one incident are one row.
    """
    admitted = with_event_time(landing).where(F.col("event_ts").isNotNull()).select(*typed_incident_columns())
    deliveries = admitted.select("collision_id", content_key().alias("content")).distinct().checkpoint()
    told = topic.select("incident_id", content_key().alias("content")).checkpoint()
    counts = told.groupBy("content").agg(F.count("*").alias("incidents"))
    matched = deliveries.join(counts, "content", "left").groupBy("collision_id").agg(F.coalesce(F.sum("incidents"), F.lit(0)).alias("topic_incidents"))
    unmatched = told.join(deliveries.select("content").distinct(), "content", "left_anti").select("incident_id")
    return matched, topic.join(unmatched, "incident_id", "left_semi")
