"""Writers for a live message topic and for JDBC warehouse tables.

The Parquet warehouse (:mod:`crashlake.sources.warehouse`) is the default.
These writers serve deployments that publish incident messages to Kafka or
keep the star schema in a relational database. Both go through Spark's own
connectors; the Kafka connector package must be on the cluster's classpath.
"""

from pyspark.sql import DataFrame


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Write a ``value`` column (JSON text) to a topic as unkeyed messages."""
    (
        messages.selectExpr("CAST(value AS BINARY) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                       batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Replace a table's rows but keep its declared DDL (``truncate``), the
    way a summary table is refreshed."""
    out = df.repartition(partitions) if partitions else df
    (
        out.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                      batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append rows; pair with an anti-join on the table's key to stay
    idempotent (see :meth:`Warehouse.append_new_keys`)."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("append").option("batchsize", batch_size).jdbc(url, table, properties=properties or {})
