"""The star schema: four dimensions and the incident fact.

Keys are deterministic hashes of the natural columns (see
:mod:`crashlake.functions.keys`), so a dimension built in any run, batch or
stream, gives the same key to the same value and the fact joins without a
lookup. Dimensions are ``distinct`` projections, which Spark reduces map-side
before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.functions import surrogate_key
from crashlake.functions.keys import first_item_key
from crashlake.operators.normalize import location_key
from crashlake.schemas import COUNT_FIELDS, FACTOR_SLOTS

LOCATION_COLUMNS = ["borough", "zip_code", "on_street_name", "cross_street_name", "off_street_name"]


def date_attributes(ts: str = "event_ts"):
    c = F.col(ts)
    return [
        c.alias("date_id"),
        F.to_date(c).alias("crash_date"),
        F.dayofweek(c).alias("day_of_week"),
        F.month(c).alias("month"),
        F.hour(c).alias("hour_of_day"),
        F.year(c).alias("year"),
    ]


def dim_date(incidents: DataFrame) -> DataFrame:
    """One row per distinct crash minute; Sunday is day 1."""
    return incidents.select("event_ts").distinct().select(*date_attributes())


def dim_location(incidents: DataFrame) -> DataFrame:
    """One row per distinct filled address (NULL ZIP equal to NULL ZIP)."""
    return (
        incidents.select(*LOCATION_COLUMNS)
        .distinct()
        .select(location_key().alias("location_id"), *LOCATION_COLUMNS)
    )


def list_positions(incidents: DataFrame, items: str, value: str, position: str) -> DataFrame:
    return incidents.select(F.posexplode(items).alias("pos", value)).select(
        value, (F.col("pos") + 1).cast("int").alias(position)
    )


def dim_vehicle(incidents: DataFrame) -> DataFrame:
    """One row per distinct (vehicle type, 1-based position)."""
    pairs = list_positions(incidents, "vehicle_types", "vehicle_type", "vehicle_position")
    return pairs.distinct().select(
        surrogate_key("vehicle", "vehicle_type", "vehicle_position").alias("vehicle_id"),
        "vehicle_type",
        "vehicle_position",
    )


def dim_contributing_factor(incidents: DataFrame) -> DataFrame:
    """One row per distinct (factor description, 1-based position); NULL elements
    are dropped."""
    pairs = list_positions(
        incidents, "contributing_factors", "factor_description", "factor_position"
    ).where(F.col("factor_description").isNotNull())
    return pairs.distinct().select(
        surrogate_key("factor", "factor_description", "factor_position").alias("factor_id"),
        "factor_description",
        "factor_position",
    )


def fact_columns():
    return [
        F.col("event_ts").alias("date_id"),
        location_key().alias("location_id"),
        first_item_key("vehicle", "vehicle_types").alias("vehicle_id"),
        first_item_key("factor", "contributing_factors").alias("contributing_factor_id"),
    ]


def fact_incidents(incidents: DataFrame, *carried: str) -> DataFrame:
    """One row per incident: its four dimension keys, eight counts and a 1, then any
    ``carried`` columns of the incidents."""
    return incidents.select(
        "collision_id",
        "incident_id",
        *fact_columns(),
        *COUNT_FIELDS,
        F.lit(1).alias("number_of_incidents"),
        *carried,
    )


def zip_vehicles_factors(incidents: DataFrame) -> DataFrame:
    """Pair vehicles and factors by list position; the longer list's tail is lost.

    ``arrays_zip`` pads the shorter list with NULL, so positions beyond the
    shorter length are filtered out after one ``posexplode`` (two generators would
    emit every vehicle-factor pair instead).
    """
    zipped = incidents.select(
        "collision_id",
        F.least(F.size("vehicle_types"), F.size("contributing_factors")).alias("n"),
        F.posexplode(F.arrays_zip("vehicle_types", "contributing_factors")).alias("pos", "pair"),
    )
    return zipped.where(F.col("pos") < F.col("n")).select(
        "collision_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("pair.vehicle_types").alias("vehicle_type"),
        F.col("pair.contributing_factors").alias("factor_description"),
    )


def filter_located(raw: DataFrame) -> DataFrame:
    """Raw rows naming both a borough and an on-street; only NULL is missing."""
    return raw.dropna(subset=["borough", "on_street_name"])


def filter_known_factors(raw: DataFrame) -> DataFrame:
    """One row per raw factor slot (position = slot number), NULL descriptions dropped."""
    slots = F.array(
        *[
            F.struct(F.lit(i + 1).alias("factor_position"), F.col(c).alias("factor_description"))
            for i, c in enumerate(FACTOR_SLOTS)
        ]
    )
    return (
        raw.select("collision_id", "source_file", F.inline(slots))
        .where(F.col("factor_description").isNotNull())
        .select("collision_id", "source_file", "factor_position", "factor_description")
    )
