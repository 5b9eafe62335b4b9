"""Streaming sources for the incident topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.schemas import TOPIC_SCHEMA


def topic_files_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Archived topic files as a stream. New files are picked up on each
    trigger; ``files_per_trigger`` bounds the size of a micro-batch."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def published_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published to a folder as text, one JSON object a line, in the archive's
    columns. They carry the time at which their file was written, and no offset."""
    lines = spark.readStream.text(folder)
    known = {"kafka_ts": F.col("_metadata.file_modification_time"), "msg_value": F.col("value").cast("binary")}
    return lines.select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TOPIC_SCHEMA.fields]
    )


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The live topic through Spark's Kafka source, renamed to the archive's
    columns. A first run starts from the earliest offset; later runs resume
    from the checkpoint, and stop with an error if the broker no longer holds
    offsets that were not read yet."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
