"""Loading the warehouse from the bulk landing: incidents, quarantine, star
schema and the summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions import event_time
from crashlake.operators import normalize as N
from crashlake.operators import star as W
from crashlake.operators.joins import join_star as _join_star
from crashlake.operators.summaries import build_summaries
from crashlake.plans.ingest import flat_incidents
from crashlake.plans.landing import incidents
from crashlake.schemas import RECORD_FIELDS
from crashlake.sources.tables import read_api_pages, read_landing
from crashlake.sources.warehouse import Warehouse, with_load_time

STAR_TABLES = ["dim_date", "dim_location", "dim_vehicle", "dim_contributing_factor", "fact_incidents"]
LOADED = "loaded"
DUPLICATE = "duplicate"
#: Copies of one landed row that are written out together.
COPIES_AT_ONCE = 10_000


def crash_partitions(df: DataFrame, date_col: str = "crash_date") -> DataFrame:
    return df.withColumns({"crash_year": F.year(date_col), "crash_month": F.month(date_col)})


def load_crash_records(spark: SparkSession, data_dir: str) -> None:
    """Overwrite the incidents table (partitioned by crash year and month) and the
    quarantine of refused rows from the whole bulk landing. A rerun, or a rerun after
    a stop part-way, leaves both as one clean run would."""
    raw = read_landing(spark, data_dir)
    wh = Warehouse.for_dataset(spark, data_dir)
    wh.overwrite(crash_partitions(N.normalize_incidents(raw)), "incidents", partition_by=["crash_year", "crash_month"])
    refused = raw.withColumn("reason", N.admission_status()).where(F.col("reason") != N.ADMITTED)
    wh.overwrite(refused.select(*RECORD_FIELDS, "source_file", "landed_at", "reason"), "quarantine_crash_records")


def landing_outcomes(raw: DataFrame) -> DataFrame:
    """Each landed row's fate: loaded, duplicate, or the reason it was refused.

    Rows are first counted by file, collision and status, so mass re-deliveries collapse
    map-side. The earliest admitted row of a collision is loaded once; every other
    admitted row is a duplicate, so it is enough to know the file that the loaded row
    came from. Rows are written out in chunks, so a row landed very often never forms one
    long list.
    """
    counts = raw.groupBy("source_file", "collision_id", N.admission_status().alias("status")).agg(F.count(F.lit(1)).alias("copies"))
    winners = N.first_deliveries(raw).select("source_file", "collision_id", F.lit(N.ADMITTED).alias("status"), F.lit(True).alias("has_winner"))
    same = [counts[c].eqNullSafe(winners[c]) for c in ("source_file", "collision_id", "status")]
    flagged = counts.join(winners, same, "left").select(*(counts[c] for c in counts.columns), "has_winner")
    chunks = flagged.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (copies - 1) div {COPIES_AT_ONCE})")))
    size = F.least(F.lit(COPIES_AT_ONCE), F.col("copies") - F.col("chunk") * COPIES_AT_ONCE).cast("int")
    other = F.when(F.col("status") == N.ADMITTED, F.lit(DUPLICATE)).otherwise(F.col("status"))
    first = F.when(F.col("has_winner") & (F.col("chunk") == 0), F.lit(LOADED)).otherwise(other)
    outcomes = F.concat(F.array(first), F.array_repeat(other, size - 1))
    return chunks.select("source_file", "collision_id", F.explode(outcomes).alias("outcome"))


def backfill_crash_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole bulk landing and report each landed row's fate."""
    load_crash_records(spark, data_dir)
    return landing_outcomes(read_landing(spark, data_dir))


def stored_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incidents table, loaded by :func:`load_crash_records` when missing."""
    wh = Warehouse.for_dataset(spark, data_dir)
    if not wh.exists("incidents"):
        load_crash_records(spark, data_dir)
    return wh.read("incidents").drop("crash_year", "crash_month")


def incidents_since(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Stored incidents with a crash date on or after ``since`` (all when None).

    The table is partitioned by crash year and month, so the bound becomes a
    partition filter and only the months that can hold matching incidents are
    read. The table is loaded from the landing when it does not exist yet.
    """
    inc = Warehouse.for_dataset(spark, data_dir)
    if not inc.exists("incidents"):
        load_crash_records(spark, data_dir)
    df = inc.read("incidents")
    if since is not None:
        y, m = since.year, since.month
        df = df.where(
            (F.col("crash_year") > y) | ((F.col("crash_year") == y) & (F.col("crash_month") >= m))
        ).where(F.col("crash_date") >= F.lit(since))
    return df.drop("crash_year", "crash_month")


def refresh_summaries(spark: SparkSession, data_dir: str, reload: bool = True) -> DataFrame:
    """Rebuild the four summary tables from the stored incidents and report the
    row count now stored in each. With ``reload`` (the default) the incidents
    table is first reloaded from the landing, so the summaries never reflect a
    table left by an older load; pass ``reload=False`` to refresh from what is
    stored."""
    if reload:
        load_crash_records(spark, data_dir)
    inc = stored_incidents(spark, data_dir)
    wh = Warehouse.for_dataset(spark, data_dir)
    counts = []
    for table, df in build_summaries(inc).items():
        wh.overwrite(df, table)
        counts.append((table, wh.read(table).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_date(incidents(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_location(incidents(spark, data_dir))


def dim_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_vehicle(incidents(spark, data_dir))


def dim_contributing_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_contributing_factor(incidents(spark, data_dir))


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimensions and the fact (partitioned by crash year and
    month) from one normalisation of the landing, checkpointed so the five
    writes do not repeat it. Returns the checkpointed incidents."""
    wh = Warehouse.for_dataset(spark, data_dir)
    inc = incidents(spark, data_dir).checkpoint()
    wh.overwrite(W.dim_date(inc), "dim_date")
    wh.overwrite(W.dim_location(inc), "dim_location")
    wh.overwrite(W.dim_vehicle(inc), "dim_vehicle")
    wh.overwrite(W.dim_contributing_factor(inc), "dim_contributing_factor")
    fact = crash_partitions(W.fact_incidents(inc), "date_id")
    wh.overwrite(fact, "fact_incidents", partition_by=["crash_year", "crash_month"])
    return inc


def fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return the fact rows."""
    return W.fact_incidents(build_star(spark, data_dir))


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return the fact joined with its dimensions.
    The dimensions are rebuilt from the same checkpointed incidents the writes
    used, so the result never reads files a later load may replace."""
    inc = build_star(spark, data_dir)
    return _join_star(
        W.fact_incidents(inc),
        W.dim_date(inc),
        W.dim_location(inc),
        W.dim_vehicle(inc),
        W.dim_contributing_factor(inc),
    )


def zip_vehicles_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.zip_vehicles_factors(incidents(spark, data_dir))


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the ten warehouse tables from the landed sources and report the rows that
    each holds: the flat polled incidents with a real crash time, the star schema and the
    four summaries. Tables are replaced whole, so a run after a stop part-way leaves what
    one clean run would."""
    wh = Warehouse.for_dataset(spark, data_dir)
    polled = flat_incidents(read_api_pages(spark, data_dir)).withColumn(
        "incident_timestamp", event_time("crash_date", "crash_time")
    )
    wh.overwrite(with_load_time(polled.where(F.col("incident_timestamp").isNotNull())), "traffic_incidents")
    inc = build_star(spark, data_dir)
    summaries = build_summaries(inc)
    for table, df in summaries.items():
        wh.overwrite(df, table)
    tables = ["traffic_incidents", *STAR_TABLES, *summaries]
    return spark.createDataFrame([(t, wh.read(t).count()) for t in tables], "table_name string, row_count bigint")


def merge_incident_batch(wh: Warehouse, batch: DataFrame, table: str = "incidents") -> DataFrame:
    """Append a batch of typed incidents to a stored incidents table, skipping
    collisions already stored (a stored collision keeps its stored row even if
    the batch holds a revision). Merging the same batch again, or again after an
    interrupted merge, changes nothing. Returns the rows this call appended."""
    months = ["crash_year", "crash_month"]
    if wh.exists(table):
        months = [c for c in months if c in wh.read(table).columns]
    batch = crash_partitions(batch) if months else batch
    return wh.append_new_keys(batch, table, ["collision_id"], months).drop(*months)
