"""From raw collision records to typed, deduplicated incidents.

The steps are the intake service's rules, applied table-wide:

* admission: a record needs a crash date and time that form a real wall-clock
  time (:func:`admission_status`);
* normalisation: location defaults, packed vehicle and factor lists, casualty
  counts as integers (:func:`typed_incident_columns`);
* deduplication: one incident per ``collision_id``, the earliest landing wins
  (:func:`normalize_incidents`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions import (
    casualty_count,
    event_time,
    null_if_empty,
    packed_slots,
    surrogate_key,
    unknown_if_blank,
)
from crashlake.functions.keys import first_item_key
from crashlake.schemas import (
    COUNT_FIELDS,
    FACTOR_SLOTS,
    LOCATION_TEXT,
    RECORD_FIELDS,
    VEHICLE_SLOTS,
)

#: A collision with more rows than this is reduced where its rows are read.
MANY_DELIVERIES = 10_000

ADMITTED = "admitted"
MISSING_DATE_OR_TIME = "missing_date_or_time"
BAD_TIMESTAMP = "bad_timestamp"


def admission_status(crash_date="crash_date", crash_time="crash_time") -> Column:
    d = F.col(crash_date) if isinstance(crash_date, str) else crash_date
    t = F.col(crash_time) if isinstance(crash_time, str) else crash_time
    return (
        F.when(d.isNull() | (d == "") | t.isNull() | (t == ""), F.lit(MISSING_DATE_OR_TIME))
        .when(event_time(d, t).isNull(), F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(ADMITTED))
    )


def with_event_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("event_ts", event_time("crash_date", "crash_time"))


def admit_records(raw: DataFrame) -> DataFrame:
    """Every raw row with its ``status``: admitted, or the refusal reason."""
    return raw.withColumn("status", admission_status())


def incident_key(collision_id="collision_id") -> Column:
    return surrogate_key("incident", collision_id)


def location_key() -> Column:
    return surrogate_key(
        "location", "borough", "zip_code", "on_street_name", "cross_street_name", "off_street_name"
    )


def fill_location_defaults(raw: DataFrame) -> DataFrame:
    """Location text with the intake defaults: 'UNKNOWN' for missing streets and
    borough, NULL for an empty ZIP code. Nothing is trimmed or case-folded."""
    cols = {c: unknown_if_blank(c) for c in LOCATION_TEXT}
    cols["zip_code"] = null_if_empty("zip_code")
    return raw.withColumns(cols)


def pack_vehicle_factor_slots(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "vehicle_types": packed_slots(VEHICLE_SLOTS),
            "contributing_factors": packed_slots(FACTOR_SLOTS),
        }
    )


def coerce_casualty_counts(raw: DataFrame) -> DataFrame:
    return raw.withColumns({c: casualty_count(c) for c in COUNT_FIELDS})


def typed_incident_columns(event_ts: str = "event_ts"):
    """Projection from raw text columns (plus ``event_ts``) to the incident."""
    return [
        F.col("collision_id"),
        incident_key().alias("incident_id"),
        F.col(event_ts).alias("event_ts"),
        F.to_date(F.col(event_ts)).alias("crash_date"),
        F.col("crash_time"),
        unknown_if_blank("borough").alias("borough"),
        null_if_empty("zip_code").alias("zip_code"),
        unknown_if_blank("on_street_name").alias("on_street_name"),
        unknown_if_blank("off_street_name").alias("off_street_name"),
        unknown_if_blank("cross_street_name").alias("cross_street_name"),
        packed_slots(VEHICLE_SLOTS).alias("vehicle_types"),
        packed_slots(FACTOR_SLOTS).alias("contributing_factors"),
    ] + [casualty_count(c).alias(c) for c in COUNT_FIELDS]


def earliest_delivery(admitted: DataFrame, order_cols, carry_cols) -> DataFrame:
    """One row per ``collision_id``: the row smallest in ``order_cols`` (then the
    raw fields as text, NULL first).

    ``min`` over a struct sorts its input. Rows are therefore sent first and sorted in
    the small shuffle partitions; sorting what a task scans would spill most of it. Only
    a collision delivered very often is reduced map-side before the shuffle, instead of
    landing whole in one task."""
    fields = list(order_cols) + [c for c in RECORD_FIELDS[1:]] + list(carry_cols)
    seen = set()
    unique = [c for c in fields if not (c in seen or seen.add(c))]
    often = admitted.groupBy("collision_id").count().where(F.col("count") > MANY_DELIVERIES).select("collision_id")
    few = admitted.join(F.broadcast(often), "collision_id", "left_anti").repartition("collision_id")
    many = admitted.join(F.broadcast(often), "collision_id", "left_semi")
    least = F.min(F.struct(*unique)).alias("r")
    best = few.groupBy("collision_id").agg(least).union(many.groupBy("collision_id").agg(least))
    return best.select("collision_id", *[F.col(f"r.{c}").alias(c) for c in unique])


def first_deliveries(raw: DataFrame) -> DataFrame:
    """The raw row that each admitted collision keeps, with its event time."""
    admitted = with_event_time(raw).where(F.col("event_ts").isNotNull())
    return earliest_delivery(admitted, ["landed_at"], ["source_file", "event_ts"])


def normalize_incidents(raw: DataFrame, lineage: bool = False) -> DataFrame:
    """Typed incidents, one per ``collision_id`` among admitted rows.

    A repeated collision keeps the admitted row with the earliest ``landed_at``;
    on a tie, the row whose fields compared as text in column order (NULL first)
    are smallest. With ``lineage`` the result also carries ``landed_at`` and
    ``source_file`` of the kept row.
    """
    kept = first_deliveries(raw)
    cols = typed_incident_columns()
    if lineage:
        cols = cols + [F.col("landed_at"), F.col("source_file")]
    return kept.select(*cols)


def assign_incident_keys(incidents: DataFrame) -> DataFrame:
    """Deterministic keys of an incident, its address, first vehicle and first factor."""
    return incidents.select(
        "collision_id",
        "incident_id",
        location_key().alias("location_id"),
        first_item_key("vehicle", "vehicle_types").alias("vehicle_type_id"),
        first_item_key("factor", "contributing_factors").alias("cont_factors_id"),
    )
