"""The intake service as a stream: POST bodies land as files (or arrive from
any streaming source with the intake columns); each micro-batch stores every
post's verdict and publishes one incident message per record of an accepted
envelope. Both outputs are written as the batch's own ``batch_id`` partition,
so a replayed batch or a restart from the checkpoint rewrites the same rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.schemas import INTAKE_POSTS_SCHEMA
from crashlake.sources import intake as I
from crashlake.sources.warehouse import Warehouse

VERDICTS = "intake_verdicts"
MESSAGES = "intake_messages"


def intake_files_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed intake posts (Parquet files with the intake columns) as a stream."""
    reader = spark.readStream.schema(INTAKE_POSTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


class IntakeBatch:
    """``foreachBatch`` of the intake stream."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from crashlake.plans.ingest import intake_messages

        posts = batch.persist()
        try:
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            self.wh.overwrite_partitions(I.admit_envelopes(posts).select("*", tag), VERDICTS, ["batch_id"])
            self.wh.overwrite_partitions(intake_messages(posts).select("*", tag), MESSAGES, ["batch_id"])
        finally:
            posts.unpersist()


def run_intake_stream(stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(IntakeBatch(warehouse)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
