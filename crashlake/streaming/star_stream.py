"""The streaming star-schema ETL.

One topic feeds the incidents table, the four dimensions, the fact and the
four summaries through a single checkpointed ``foreachBatch``, so the topic is
read once per micro-batch and the writes happen in a fixed order: quarantine,
incidents, dimensions, fact, summaries.

The tables equal the batch jobs over the same messages however the topic is cut
into micro-batches. When a later batch brings an earlier message of a stored
incident, that message replaces the stored row.

Rows are stored in the partition of their batch (``batch_id``), and a batch writes
only its own partitions. What it writes depends only on its input and on earlier
batches, so running it again after a failure or a restart changes nothing:

* an incident that replaces a stored one names its batch in ``replaced_batch``. The old
  row stays where it is, and :func:`stored` leaves it out, in the fact table too;
* a dimension row is stored by the first batch that meets its value. When a replacement
  takes its last use, it is listed in the dimension's table of retired rows;
* each summary keeps running totals per batch: those of the batch before, plus the
  new incidents, minus the replaced ones. They are as many as the summary's groups.
  Late messages add to old groups and nothing expires.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.keys import first_item_key
from crashlake.operators import star as W
from crashlake.operators import summaries as S
from crashlake.operators.normalize import location_key
from crashlake.schemas import COUNT_FIELDS
from crashlake.sources import messages as M
from crashlake.sources.warehouse import Warehouse, unseen_keys
from crashlake.streaming import tables as TB
from crashlake.streaming.merging import read_batches

ALL_OUTPUTS = frozenset(
    [
        "dim_date",
        "dim_location",
        "dim_vehicle",
        "dim_contributing_factor",
        "fact_incidents",
        "mv_incidents_by_borough_month",
        "mv_top_streets_by_injuries",
        "mv_vehicle_type_incidents",
        "mv_incidents_by_borough_hour",
    ]
)

#: The order in which copies of an incident take precedence.
ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]

#: Each dimension's builder and key.
DIMENSIONS = {
    "dim_date": (W.dim_date, "date_id"),
    "dim_location": (W.dim_location, "location_id"),
    "dim_vehicle": (W.dim_vehicle, "vehicle_id"),
    "dim_contributing_factor": (W.dim_contributing_factor, "factor_id"),
}

#: Each summary's rows and the columns that group them.
SUMMARIES = {
    "mv_incidents_by_borough_month": (S.borough_months, ["borough", "year", "month"]),
    "mv_vehicle_type_incidents": (S.vehicle_occurrences, ["vehicle_type", "vehicle_position"]),
    "mv_incidents_by_borough_hour": (
        S.borough_hours, ["borough", "hour_of_day", "year", "month", "day_of_week"]
    ),
    "mv_top_streets_by_injuries": (S.named_streets, ["on_street_name"]),
}

#: Running totals of a summary group. The known counts tell a total of 0 from one
#: that has no value at all.
TOTALS = ["total_incidents", "total_injured", "known_injured", "total_killed", "known_killed"]


def signed_totals(rows: DataFrame, keys, sign: int) -> DataFrame:
    """Totals that ``rows`` add to (``sign`` 1) or take from (-1) their groups."""

    def total(column: Column, name: str) -> Column:
        return (F.coalesce(column, F.lit(0)) * sign).cast("long").alias(name)

    return rows.groupBy(*keys).agg(
        total(F.count(F.lit(1)), "total_incidents"),
        total(F.sum("number_of_persons_injured"), "total_injured"),
        total(F.count("number_of_persons_injured"), "known_injured"),
        total(F.sum("number_of_persons_killed"), "total_killed"),
        total(F.count("number_of_persons_killed"), "known_killed"),
    )


def decoded_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch with its messages decoded, to be kept in memory. Only a message that
    does not decode keeps its value: the text of the others is several times larger than
    their fields, and one well compressed file can hold very many of them."""
    value = F.when(~F.col("_decodes"), F.col("msg_value")).alias("msg_value")
    return M.with_decoded(batch).select(*ARRIVAL, value, "_decodes", *M.MESSAGE_FIELDS, "event_ts")


def incident_rows(candidates: DataFrame) -> DataFrame:
    """Stored form of a message incident, with its dimension keys recomputed."""
    return candidates.select(
        "incident_id",
        "event_ts",
        "crash_date",
        "crash_date_text",
        "timestamp",
        "crash_time",
        location_key().alias("location_id"),
        "borough",
        "zip_code",
        "on_street_name",
        "off_street_name",
        "cross_street_name",
        first_item_key("vehicle", "vehicle_types", keep_null=True).alias("vehicle_type_id"),
        "vehicle_types",
        first_item_key("factor", "contributing_factors").alias("cont_factors_id"),
        "contributing_factors",
        *COUNT_FIELDS,
        *ARRIVAL,
    )


def current_rows(warehouse: Warehouse, name: str, batches: Column | None = None) -> DataFrame:
    """Rows of a table in the given batches (default: all) that none of them retired."""
    batches = F.lit(True) if batches is None else batches
    rows = read_batches(warehouse, name).where(batches)
    if name in DIMENSIONS:
        key, retired = DIMENSIONS[name][1], f"retired_{name}"
        if not warehouse.exists(retired):
            return rows
        gone = warehouse.read(retired, TB.RETIRED).where(batches)
    elif name in ("incidents", "fact_incidents"):
        key = "incident_id"
        gone = read_batches(warehouse, "incidents").where(batches & F.col("replaced_batch").isNotNull())
        gone = gone.select(F.col(key).alias("row_key"), F.col("replaced_batch").alias("row_batch"))
    else:
        return rows
    same = (rows[key].cast("string") == gone["row_key"]) & (rows["batch_id"] == gone["row_batch"])
    return rows.join(gone, same, "left_anti")


class StarSchemaBatch:
    """The ``foreachBatch`` function of the star-schema stream."""

    def __init__(self, warehouse: Warehouse, outputs=ALL_OUTPUTS):
        self.wh = warehouse
        self.outputs = frozenset(outputs)

    def _earlier(self, name: str, batch_id: int) -> DataFrame:
        return current_rows(self.wh, name, F.col("batch_id") < batch_id)

    def _write_batch(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        schema = TB.BATCH_TABLES[name]
        out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.wh.overwrite_partitions(out.select(*schema.fieldNames()), name, ["batch_id"])
        return self.wh.read(name, schema).where(F.col("batch_id") == batch_id)

    def _first_arrivals(self, offered: DataFrame, batch_id: int) -> DataFrame:
        """Offered incidents that are not stored yet, or arrived before the stored
        copy; ``replaced_batch`` then tells which batch stored that copy."""
        held = self._earlier("incidents", batch_id).select(
            "incident_id", F.struct(*ARRIVAL).alias("held_arrival"), F.col("batch_id").alias("replaced_batch")
        )
        held = held.join(offered.select("incident_id"), "incident_id", "left_semi")
        return (
            offered.join(held, "incident_id", "left")
            .where(F.col("replaced_batch").isNull() | (F.struct(*ARRIVAL) < F.col("held_arrival")))
            .drop("held_arrival")
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        staged = decoded_batch(batch).persist()
        try:
            self._process(staged, batch_id)
        finally:
            staged.unpersist()

    def _process(self, staged: DataFrame, batch_id: int) -> None:
        bad = staged.where(~F.col("_decodes")).select(
            "kafka_partition", "kafka_offset", "kafka_ts", "msg_value",
            F.col("msg_value").cast("string").alias("raw_text"), F.lit(M.UNDECODABLE).alias("reason"),
        )
        self._write_batch(bad, "quarantine_messages", batch_id)

        decoded = staged.where(F.col("_decodes"))
        offered = incident_rows(M.message_incidents(decoded))
        new = self._write_batch(self._first_arrivals(offered, batch_id), "incidents", batch_id)
        copies = new.where(F.col("replaced_batch").isNotNull()).select(
            "incident_id", F.col("replaced_batch").alias("batch_id")
        )
        if copies.isEmpty():
            self._refresh_star(new, None, batch_id)
            return
        earlier = self._earlier("incidents", batch_id)
        replaced = earlier.join(copies, ["incident_id", "batch_id"], "left_semi").persist()
        try:
            self._refresh_star(new, replaced, batch_id)
        finally:
            replaced.unpersist()

    def _refresh_star(self, new: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        # The dimension writes are independent Spark jobs; submitting them
        # together lets the scheduler fill idle executors. All finish before
        # the fact is written.
        self._together(
            [lambda n=n: self._refresh_dimension(n, new, replaced, batch_id)
             for n in DIMENSIONS if n in self.outputs or "fact_incidents" in self.outputs]
        )
        if "fact_incidents" in self.outputs:
            fact = new.select(
                "incident_id",
                F.col("event_ts").alias("date_id"),
                "location_id",
                F.col("vehicle_type_id").alias("vehicle_id"),
                F.col("cont_factors_id").alias("contributing_factor_id"),
                *COUNT_FIELDS,
                F.lit(1).alias("number_of_incidents"),
            )
            self._write_batch(fact, "fact_incidents", batch_id)

        self._together(
            [lambda n=n: self._refresh_summary(n, new, replaced, batch_id) for n in SUMMARIES if n in self.outputs]
        )

    def _refresh_dimension(self, name: str, new: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        build, key = DIMENSIONS[name]
        earlier = self._earlier(name, batch_id)
        self._write_batch(unseen_keys(build(new), earlier, [key]), name, batch_id)
        if replaced is not None:
            in_use = build(current_rows(self.wh, "incidents", F.col("batch_id") <= batch_id))
            unused = unseen_keys(build(replaced), in_use, [key]).select(key)
            retired = earlier.join(unused, key, "left_semi").select(
                F.col(key).cast("string").alias("row_key"),
                F.col("batch_id").alias("row_batch"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
            self.wh.overwrite_partitions(retired, f"retired_{name}", ["batch_id"])

    def _refresh_summary(self, name: str, new: DataFrame, replaced: DataFrame | None, batch_id: int) -> None:
        rows_of, keys = SUMMARIES[name]
        change = signed_totals(rows_of(new), keys, 1)
        before, after = f"_totals_{name}/{batch_id - 1}", f"_totals_{name}/{batch_id}"
        if self.wh.exists(before):
            totals = self.wh.read(before, change.schema)
        else:
            # The first batch, or the first one to keep this summary.
            totals = signed_totals(rows_of(self._earlier("incidents", batch_id)), keys, 1)
        totals = totals.unionByName(change)
        if replaced is not None:
            totals = totals.unionByName(signed_totals(rows_of(replaced), keys, -1))
        totals = totals.groupBy(*keys).agg(*[F.sum(t).alias(t) for t in TOTALS]).where("total_incidents > 0")
        self.wh.overwrite(totals, after)

        table = self.wh.read(after, change.schema).withColumns(
            {
                "total_injured": F.when(F.col("known_injured") > 0, F.col("total_injured")),
                "total_killed": F.when(F.col("known_killed") > 0, F.col("total_killed")),
            }
        )
        table = S.rank_streets(table) if name == "mv_top_streets_by_injuries" else table
        self.wh.overwrite(table.select(*TB.SUMMARY_TABLES[name].fieldNames()), name)

    @staticmethod
    def _together(jobs) -> None:
        """Run independent writes concurrently and re-raise the first failure."""
        if not jobs:
            return
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            for future in [pool.submit(job) for job in jobs]:
                future.result()


def run_star_schema_stream(stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                           outputs=ALL_OUTPUTS, available_now: bool = True):
    """Start the ETL over ``stream``; returns the StreamingQuery. Missing
    warehouse tables are created first."""
    TB.create_missing_tables(warehouse)
    writer = (
        stream.writeStream.foreachBatch(StarSchemaBatch(warehouse, outputs))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stored(warehouse: Warehouse, name: str) -> DataFrame:
    """The current rows of a table that the stream keeps, without their batch."""
    if name in TB.BATCH_TABLES:
        return current_rows(warehouse, name).drop("batch_id")
    return warehouse.read(name, TB.SUMMARY_TABLES[name])


class DecodeBatch:
    """``foreachBatch`` of the decode stream: decoded rows and quarantined
    messages, each in the batch's own partition."""

    DECODED = "decoded_messages"

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        staged = decoded_batch(batch).persist()
        try:
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            decoded = staged.where(F.col("_decodes")).select(
                "kafka_partition", "kafka_offset", "kafka_ts", *M.MESSAGE_FIELDS, "event_ts", tag
            )
            self.wh.overwrite_partitions(decoded, self.DECODED, ["batch_id"])
            bad = staged.where(~F.col("_decodes")).select(
                "kafka_partition", "kafka_offset", "kafka_ts", "msg_value",
                F.col("msg_value").cast("string").alias("raw_text"), F.lit(M.UNDECODABLE).alias("reason"), tag,
            )
            self.wh.overwrite_partitions(bad, "quarantine_messages", ["batch_id"])
        finally:
            staged.unpersist()


def run_decode_stream(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    warehouse.create_if_missing("quarantine_messages", TB.QUARANTINE, ["batch_id"])
    writer = stream.writeStream.foreachBatch(DecodeBatch(warehouse)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
