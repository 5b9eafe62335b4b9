"""The four running summaries kept beside the star schema.

Every summary groups the typed incidents; Spark aggregates partially on each
partition before the shuffle, so a hot borough or street only ever moves one
partial row per task. Sums skip NULL counts, and a group whose counts are all
NULL stays NULL.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CASUALTIES = ["number_of_persons_injured", "number_of_persons_killed"]

SUMMARY_TABLES = {
    "mv_incidents_by_borough_month": "incidents_by_borough_month",
    "mv_top_streets_by_injuries": "top_streets_by_injuries",
    "mv_vehicle_type_incidents": "vehicle_type_incidents",
    "mv_incidents_by_borough_hour": "incidents_by_borough_hour",
}


def borough_months(incidents: DataFrame) -> DataFrame:
    """Each incident's borough, year and month, with its casualties."""
    return incidents.select(
        "borough", F.year("crash_date").alias("year"), F.month("crash_date").alias("month"), *CASUALTIES
    )


def incidents_by_borough_month(incidents: DataFrame) -> DataFrame:
    return borough_months(incidents).groupBy("borough", "year", "month").agg(
        F.sum("number_of_persons_injured").alias("total_injured"),
        F.sum("number_of_persons_killed").alias("total_killed"),
    )


def borough_hours(incidents: DataFrame) -> DataFrame:
    """Each incident's borough, hour, year, month and weekday, with its casualties."""
    return incidents.select(
        "borough",
        F.hour("event_ts").alias("hour_of_day"),
        F.year("event_ts").alias("year"),
        F.month("event_ts").alias("month"),
        F.dayofweek("event_ts").alias("day_of_week"),
        *CASUALTIES,
    )


def incidents_by_borough_hour(incidents: DataFrame) -> DataFrame:
    return borough_hours(incidents).groupBy("borough", "hour_of_day", "year", "month", "day_of_week").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.sum("number_of_persons_injured").alias("total_injured"),
        F.sum("number_of_persons_killed").alias("total_killed"),
    )


def filter_has_vehicles(incidents: DataFrame) -> DataFrame:
    return incidents.where(F.size("vehicle_types") > 0)


def vehicle_occurrences(incidents: DataFrame) -> DataFrame:
    """One row per vehicle of an incident, with its 1-based position."""
    return filter_has_vehicles(incidents).select(
        F.posexplode("vehicle_types").alias("pos", "vehicle_type"), *CASUALTIES
    ).select("vehicle_type", (F.col("pos") + 1).cast("int").alias("vehicle_position"), *CASUALTIES)


def vehicle_type_incidents(incidents: DataFrame) -> DataFrame:
    """Occurrences and deaths per vehicle type and position. Each vehicle carries
    its incident's full death count, so totals do not add across positions."""
    return vehicle_occurrences(incidents).groupBy("vehicle_type", "vehicle_position").agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.sum("number_of_persons_killed").alias("total_killed"),
    )


def filter_named_street(df: DataFrame, column: str = "on_street_name") -> DataFrame:
    """Rows whose street is neither NULL nor ''; blanks and 'UNKNOWN' pass."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def named_streets(incidents: DataFrame) -> DataFrame:
    """The street of each incident that names one, with its casualties."""
    return filter_named_street(incidents).select("on_street_name", *CASUALTIES)


def rank_streets(totals: DataFrame, k: int = 10) -> DataFrame:
    """First ``k`` streets by total descending (NULLs last), then name ascending.

    ``orderBy(...).limit(k)`` plans as a top-k (TakeOrderedAndProject), which keeps
    only ``k`` rows per task; the rank is numbered over those ``k`` rows only.
    """
    order = [F.col("total_injured").desc_nulls_last(), F.col("on_street_name").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "on_street_name",
        "total_injured",
    )


def top_streets_by_injuries(incidents: DataFrame, k: int = 10) -> DataFrame:
    totals = named_streets(incidents).groupBy("on_street_name").agg(
        F.sum("number_of_persons_injured").alias("total_injured")
    )
    return rank_streets(totals, k)


def build_summaries(incidents: DataFrame) -> dict:
    return {
        "mv_incidents_by_borough_month": incidents_by_borough_month(incidents),
        "mv_top_streets_by_injuries": top_streets_by_injuries(incidents),
        "mv_vehicle_type_incidents": vehicle_type_incidents(incidents),
        "mv_incidents_by_borough_hour": incidents_by_borough_hour(incidents),
    }
