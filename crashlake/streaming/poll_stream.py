"""Poll pages as a stream: landed pages (or any streaming source with the page
columns) are split into records as they arrive. Each micro-batch quarantines
pages that yield nothing, stores its records, and appends the first delivery
of every collision no earlier batch stored to the poll incidents table. Pages
arrive in poll order, so the first stored delivery is the earliest. Every
table is written as the batch's own ``batch_id`` partition, so a replayed
batch or a restart from the checkpoint rewrites the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators import normalize as N
from crashlake.schemas import API_PAGES_SCHEMA
from crashlake.sources import pages as P
from crashlake.sources.warehouse import Warehouse, unseen_keys

QUARANTINE = "quarantine_api_pages"
RECORDS = "poll_records"
INCIDENTS = "poll_incidents"


def page_files_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed poll pages (Parquet files with the page columns) as a stream."""
    reader = spark.readStream.schema(API_PAGES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class PollBatch:
    """``foreachBatch`` of the poll-page stream."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def _write(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Store the batch's rows and read them back; there may be none."""
        out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.wh.overwrite_partitions(out, name, ["batch_id"])
        return self.wh.read(name, out.schema).where(F.col("batch_id") == batch_id).drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from crashlake.plans.ingest import _admitted, _earliest

        pages = batch.persist()
        try:
            self._write(P.page_quarantine(pages).drop("body"), QUARANTINE, batch_id)
            records = self._write(P.page_records(pages).drop("rec"), RECORDS, batch_id)
            first = _earliest(_admitted(records), ["fetched_at", "page_id", "position"])
            typed = first.select(*N.typed_incident_columns(), F.col("page_id").alias("first_page_id"))
            if self.wh.exists(INCIDENTS):
                earlier = self.wh.read(INCIDENTS).where(F.col("batch_id") < batch_id)
                typed = unseen_keys(typed, earlier, ["collision_id"])
            self._write(typed, INCIDENTS, batch_id)
        finally:
            pages.unpersist()


def run_poll_stream(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(PollBatch(warehouse)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
