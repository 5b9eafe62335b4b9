"""Column lists and schemas of the raw record, the incident and the topic message."""

from pyspark.sql import types as T

# The 28 fields of a raw collision record, in the order the open-data export writes them.
# Vehicle slots 1 and 2 have no underscore before the digit; slots 3-5 do.
RECORD_FIELDS = [
    "collision_id",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "on_street_name",
    "off_street_name",
    "cross_street_name",
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    "vehicle_type_code1",
    "vehicle_type_code2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "contributing_factor_vehicle_4",
    "contributing_factor_vehicle_5",
]

VEHICLE_SLOTS = RECORD_FIELDS[18:23]
FACTOR_SLOTS = RECORD_FIELDS[23:28]
LOCATION_TEXT = ["borough", "on_street_name", "off_street_name", "cross_street_name"]

# Casualty counts in incident-message order: persons, motorist, cyclist, pedestrians;
# injured before killed.
COUNT_FIELDS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
]

# The bulk landing: every record field is text, plus the file it came in and when it landed.
LANDING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("request_url", T.StringType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

INTAKE_POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("content_type", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# A message topic as Spark's Kafka source presents it, with the columns renamed.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
    ]
)

DASHBOARD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("factor", T.StringType(), True),
        T.StructField("as_of", T.DateType(), True),
    ]
)

# The 22 fields of an incident message, in the order they are written.
MESSAGE_TEXT_FIELDS = [
    "incident_id",
    "timestamp",
    "crash_date",
    "crash_time",
    "location_id",
    "borough",
    "zip_code",
    "on_street_name",
    "off_street_name",
    "cross_street_name",
    "vehicle_type_id",
]
MESSAGE_FIELDS = (
    MESSAGE_TEXT_FIELDS
    + ["vehicle_types", "cont_factors_id", "contributing_factors"]
    + COUNT_FIELDS
)
MESSAGE_ARRAY_FIELDS = ["vehicle_types", "contributing_factors"]

# The typed incident: the hub every summary, star table and dashboard reads.
INCIDENT_COLUMNS = [
    "collision_id",
    "incident_id",
    "event_ts",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "on_street_name",
    "off_street_name",
    "cross_street_name",
    "vehicle_types",
    "contributing_factors",
] + COUNT_FIELDS

# The incident message as a declared schema: 12 text fields, 2 lists of text and
# 8 integer counts, in message order.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.ArrayType(T.StringType())
            if name in MESSAGE_ARRAY_FIELDS
            else T.IntegerType()
            if name in COUNT_FIELDS
            else T.StringType(),
            True,
        )
        for name in MESSAGE_FIELDS
    ]
)
