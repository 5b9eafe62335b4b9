"""Reading inputs and keeping intermediate tables where every executor sees them."""

import os
import posixpath
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder. Python workers on this machine are also told
    where this package lies; on a cluster it is installed on the executors."""
    known = spark.sparkContext.environment.get("PYTHONPATH") or os.environ.get("PYTHONPATH", "")
    if PACKAGE_PARENT not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, PACKAGE_PARENT]))
    return spark.read.parquet(posixpath.join(data_dir.rstrip("/"), f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Where a local run names none, a
    folder of this machine is made and set; on a cluster that is an error, as its
    executors could not see such a folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="crashlake-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back. This cuts lineage, so
    a lost executor costs a task and not a recomputation, and it tells the
    planner the true size of small tables. ``rows_per_file`` (0: any number) lets
    many tasks share a table of few large rows."""
    spark = df.sparkSession
    path = posixpath.join(shared_dir(spark), "crashlake-llm", f"{name}-{uuid.uuid4().hex}")
    schema = df.schema
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()
