"""Jobs over the bulk landing of raw collision records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions import injuries_agree
from crashlake.operators import normalize as N
from crashlake.operators import summaries as S
from crashlake.operators import hotspots as H
from crashlake.operators.audits import audit_primary_keys as _audit_primary_keys
from crashlake.operators.history import collision_versions
from crashlake.schemas import COUNT_FIELDS, RECORD_FIELDS
from crashlake.sources.tables import read_landing
from crashlake.sources.warehouse import Warehouse


def incidents(spark: SparkSession, data_dir: str, lineage: bool = False) -> DataFrame:
    """The typed incidents of the bulk landing (not stored)."""
    return N.normalize_incidents(read_landing(spark, data_dir), lineage=lineage)


def normalize_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents(spark, data_dir)


def build_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_landing(spark, data_dir)
    return N.with_event_time(raw).select("collision_id", "source_file", "event_ts")


def coerce_casualty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_landing(spark, data_dir)
    return N.coerce_casualty_counts(raw).select("collision_id", "source_file", *COUNT_FIELDS)


def pack_vehicle_factor_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_landing(spark, data_dir)
    return N.pack_vehicle_factor_slots(raw).select(
        "collision_id", "source_file", "vehicle_types", "contributing_factors"
    )


def fill_location_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_landing(spark, data_dir)
    return N.fill_location_defaults(raw).select(
        "collision_id",
        "source_file",
        "borough",
        "zip_code",
        "on_street_name",
        "off_street_name",
        "cross_street_name",
    )


def assign_incident_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.assign_incident_keys(incidents(spark, data_dir))


def admit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit or refuse every landed row; refused rows go to the quarantine table."""
    raw = read_landing(spark, data_dir)
    wh = Warehouse.for_dataset(spark, data_dir)
    refused = N.admit_records(raw).where(F.col("status") != N.ADMITTED)
    wh.overwrite(refused.withColumnRenamed("status", "reason"), "quarantine_crash_records")
    return N.admit_records(raw).select("collision_id", "source_file", "landed_at", "status")


def reconcile_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose persons-injured total differs from pedestrians + cyclists +
    motorists; any unreadable operand is a mismatch. Deaths are not checked."""
    raw = read_landing(spark, data_dir)
    parts = ["number_of_pedestrians_injured", "number_of_cyclist_injured", "number_of_motorist_injured"]
    return raw.where(~injuries_agree("number_of_persons_injured", parts)).select(
        "collision_id",
        "source_file",
        "number_of_persons_injured",
        "number_of_pedestrians_injured",
        "number_of_cyclist_injured",
        "number_of_motorist_injured",
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _audit_primary_keys(read_landing(spark, data_dir), "collision_id")


def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions landed more than once, with how many different versions came.

    Rows are first reduced to distinct versions with their copy count and
    landing span, so a collision landed a million times reaches the final
    aggregate as a few rows.
    """
    raw = read_landing(spark, data_dir)
    versions = raw.groupBy(*RECORD_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("lo"),
        F.max("landed_at").alias("hi"),
    )
    per_key = versions.groupBy("collision_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_landed_at"),
        F.max("hi").alias("last_landed_at"),
    )
    return per_key.where(F.col("deliveries") > 1)


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash month: incidents, how many landed within 10 days, how many after
    the month ended (a month-end summary would miss them), and the longest lag."""
    inc = incidents(spark, data_dir, lineage=True)
    # landed_at is an instant; its UTC calendar day does not depend on the session zone.
    landed_day = F.to_date(
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("landed_at").cast("timestamp_ntz"))
    )
    lag = F.datediff(landed_day, F.col("crash_date"))
    return (
        inc.select(
            F.trunc("crash_date", "month").alias("bucket"),
            lag.alias("lag_days"),
            (landed_day > F.last_day("crash_date")).alias("late"),
        )
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("lag_days") <= 10).alias("within_10_days"),
            F.count_if("late").alias("after_month_end"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def _store_summary(spark: SparkSession, data_dir: str, table: str, df: DataFrame) -> DataFrame:
    """Replace the stored summary and return the summary itself, computed once. The
    returned frame does not read the stored files, so a later job replacing the table
    cannot pull them from under it."""
    df = df.checkpoint()
    Warehouse.for_dataset(spark, data_dir).overwrite(df, table)
    return df


def incidents_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_summary(
        spark, data_dir, "mv_incidents_by_borough_month",
        S.incidents_by_borough_month(incidents(spark, data_dir)),
    )


def incidents_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_summary(
        spark, data_dir, "mv_incidents_by_borough_hour",
        S.incidents_by_borough_hour(incidents(spark, data_dir)),
    )


def vehicle_type_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_summary(
        spark, data_dir, "mv_vehicle_type_incidents",
        S.vehicle_type_incidents(incidents(spark, data_dir)),
    )


def top_streets_by_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store_summary(
        spark, data_dir, "mv_top_streets_by_injuries",
        S.top_streets_by_injuries(incidents(spark, data_dir)),
    )


def filter_located(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlake.operators.star import filter_located as _f

    return _f(read_landing(spark, data_dir)).select(
        "collision_id", "source_file", "borough", "on_street_name"
    )


def filter_named_street(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.filter_named_street(read_landing(spark, data_dir)).select(
        "collision_id", "source_file", "on_street_name"
    )


def filter_has_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.filter_has_vehicles(incidents(spark, data_dir)).select("collision_id", "vehicle_types")


def filter_known_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    from crashlake.operators.star import filter_known_factors as _f

    return _f(read_landing(spark, data_dir))


def collision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each landed collision with the period it held,
    so that revised casualty figures can be read as of any time."""
    history = collision_versions(read_landing(spark, data_dir)).checkpoint()
    Warehouse.for_dataset(spark, data_dir).overwrite(history, "collision_history")
    return history.select(
        "collision_id", "version", "valid_from", "valid_to", "event_ts", "borough",
        "number_of_persons_injured", "number_of_persons_killed",
    )


def crash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells of 0.01 degree with their incidents and clustering score."""
    return H.hotspots(H.positions(N.first_deliveries(read_landing(spark, data_dir))))
