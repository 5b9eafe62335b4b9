"""Where and how the warehouse tables are stored.

The warehouse lives in a shared folder the whole cluster can reach. Its root is
taken from the session: ``crashlake.warehouse.dir`` when set, otherwise the
``spark.checkpoint.dir`` the cluster names. Each input dataset gets its own sub-folder, so loads
of different inputs never mix.

Writes are idempotent: summaries and full rebuilds overwrite, incremental loads
write one partition per batch (overwritten when the batch runs again) or append
only keys not yet stored.
"""

import hashlib
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _root(spark: SparkSession) -> str:
    for key in ("crashlake.warehouse.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")


def dataset_tag(data_dir: str) -> str:
    norm = posixpath.normpath(data_dir.rstrip("/"))
    digest = hashlib.md5(norm.encode("utf-8")).hexdigest()[:10]
    return f"{posixpath.basename(norm)}-{digest}"


class Warehouse:
    """A folder of Parquet tables, one sub-folder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_dataset(cls, spark: SparkSession, data_dir: str, *scope: str) -> "Warehouse":
        return cls(spark, posixpath.join(_root(spark), "crashlake", dataset_tag(data_dir), *scope))

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def sub(self, name: str) -> "Warehouse":
        return Warehouse(self.spark, self.path(name))

    def exists(self, name: str) -> bool:
        """True when the table can be read. A folder without data files, as an empty
        or interrupted load leaves it, counts as missing."""
        try:
            self.spark.read.parquet(self.path(name))
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False
        return True

    def read(self, name: str, schema=None) -> DataFrame:
        """The stored table; pass its ``schema`` when it may still be empty."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by=None) -> None:
        """Replace the whole table.

        A partitioned write is first rebalanced on its partition columns:
        adaptive execution then sizes the write tasks from the measured data,
        splitting a hot partition (one month holding a third of the rows)
        across tasks and merging small ones, instead of writing many small
        files per task or one huge file for the hot partition.
        """
        writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if partition_by and not self.exists(name):
            # Without rows there is no partition to hold the columns: keep one for them.
            unset = [f"{c}=__HIVE_DEFAULT_PARTITION__" for c in partition_by]
            columns = self.spark.createDataFrame([], df.schema).drop(*partition_by)
            columns.write.parquet(posixpath.join(self.path(name), *unset))

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by) -> None:
        """Replace only the partitions ``df`` holds; a rerun of a batch rewrites its
        own partition and leaves the others alone."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def create_if_missing(self, name: str, schema, partition_by=None) -> None:
        """Create an empty table with its declared columns when it does not exist."""
        if not self.exists(name):
            self.overwrite(self.spark.createDataFrame([], schema), name, partition_by)

    def append_new_keys(self, df: DataFrame, name: str, keys, partition_by=None) -> DataFrame:
        """Append the rows of ``df`` whose key is not stored yet and return them.

        ``partition_by`` must name the table's partition columns: Spark does not read
        files back that lie outside them. The new rows are checkpointed first, so the
        anti-join is settled before the table changes and the returned rows stay
        readable; running the same batch again appends nothing.
        """
        fresh = unseen_keys(df, self.read(name), list(keys)) if self.exists(name) else df
        fresh = fresh.checkpoint()
        writer = fresh.write.mode("append")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(self.path(name))
        return fresh


def unseen_keys(df: DataFrame, stored: DataFrame, keys) -> DataFrame:
    """Rows of ``df`` whose key ``stored`` does not hold (NULL equal to NULL).

    The stored keys are first narrowed to those the batch holds with a
    ``left_semi`` join, whose small right side (one micro-batch of keys) the
    planner can broadcast, so history is scanned but never shuffled. The
    anti-join then runs between the batch and that small set. (An anti-join
    straight against history would have to shuffle every stored key each
    batch, since the big side of an anti-join cannot be the broadcast one.)
    """
    batch_keys = df.select(*keys).distinct()
    known = stored.select(*keys)
    seen = known.join(batch_keys, [known[k].eqNullSafe(batch_keys[k]) for k in keys], "left_semi")
    return df.join(seen, [df[k].eqNullSafe(seen[k]) for k in keys], "left_anti")


def with_load_time(df: DataFrame) -> DataFrame:
    """Stamp rows with the time of this load (the table's ``created_at``)."""
    return df.withColumn("created_at", F.current_timestamp())
