"""Declared columns of the warehouse tables the streaming ETL maintains."""

from pyspark.sql import types as T

from crashlake.schemas import COUNT_FIELDS

S, I, L = T.StringType(), T.IntegerType(), T.LongType()


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BATCH = ("batch_id", L)

INCIDENTS = _schema(
    ("incident_id", S), ("event_ts", T.TimestampNTZType()), ("crash_date", T.DateType()),
    ("crash_date_text", S), ("timestamp", S), ("crash_time", S), ("location_id", S),
    ("borough", S), ("zip_code", S), ("on_street_name", S), ("off_street_name", S),
    ("cross_street_name", S), ("vehicle_type_id", S), ("vehicle_types", T.ArrayType(S)),
    ("cont_factors_id", S), ("contributing_factors", T.ArrayType(S)),
    *[(c, I) for c in COUNT_FIELDS],
    ("kafka_ts", T.TimestampType()), ("kafka_partition", I), ("kafka_offset", L),
    ("replaced_batch", L), BATCH,
)
DIM_DATE = _schema(
    ("date_id", T.TimestampNTZType()), ("crash_date", T.DateType()), ("day_of_week", I),
    ("month", I), ("hour_of_day", I), ("year", I), BATCH,
)
DIM_LOCATION = _schema(
    ("location_id", S), ("borough", S), ("zip_code", S), ("on_street_name", S),
    ("cross_street_name", S), ("off_street_name", S), BATCH,
)
DIM_VEHICLE = _schema(("vehicle_id", S), ("vehicle_type", S), ("vehicle_position", I), BATCH)
DIM_FACTOR = _schema(("factor_id", S), ("factor_description", S), ("factor_position", I), BATCH)
FACT = _schema(
    ("incident_id", S), ("date_id", T.TimestampNTZType()), ("location_id", S), ("vehicle_id", S),
    ("contributing_factor_id", S), *[(c, I) for c in COUNT_FIELDS], ("number_of_incidents", I), BATCH,
)
QUARANTINE = _schema(
    ("kafka_partition", I), ("kafka_offset", L), ("kafka_ts", T.TimestampType()),
    ("msg_value", T.BinaryType()), ("raw_text", S), ("reason", S), BATCH,
)
BOROUGH_MONTH = _schema(("borough", S), ("year", I), ("month", I), ("total_injured", L), ("total_killed", L))
TOP_STREETS = _schema(("rank", I), ("on_street_name", S), ("total_injured", L))
VEHICLE_TYPES = _schema(("vehicle_type", S), ("vehicle_position", I), ("total_incidents", L), ("total_killed", L))
BOROUGH_HOUR = _schema(
    ("borough", S), ("hour_of_day", I), ("year", I), ("month", I), ("day_of_week", I),
    ("total_incidents", L), ("total_injured", L), ("total_killed", L),
)

#: Keys of dimension rows that are no longer used, and the batch that stored them.
RETIRED = _schema(("row_key", S), ("row_batch", L), BATCH)

BATCH_TABLES = {
    "incidents": INCIDENTS,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "dim_vehicle": DIM_VEHICLE,
    "dim_contributing_factor": DIM_FACTOR,
    "fact_incidents": FACT,
    "quarantine_messages": QUARANTINE,
}
SUMMARY_TABLES = {
    "mv_incidents_by_borough_month": BOROUGH_MONTH,
    "mv_top_streets_by_injuries": TOP_STREETS,
    "mv_vehicle_type_incidents": VEHICLE_TYPES,
    "mv_incidents_by_borough_hour": BOROUGH_HOUR,
}


def create_missing_tables(wh):
    """Create every table that does not exist yet with its declared columns;
    return (table_name, columns) for all of them."""
    spark = wh.spark
    for name, schema in BATCH_TABLES.items():
        wh.create_if_missing(name, schema, partition_by=["batch_id"])
    for name, schema in SUMMARY_TABLES.items():
        wh.create_if_missing(name, schema)
    rows = [(n, ", ".join(f.name for f in s.fields)) for n, s in {**BATCH_TABLES, **SUMMARY_TABLES}.items()]
    return spark.createDataFrame(rows, "table_name string, columns string")
