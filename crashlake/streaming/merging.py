"""Merging the small files that the star-schema stream leaves in its tables.

A micro-batch stores its rows in partitions of its own, so a long stream leaves many small
files. :class:`TableMerger` copies the rows of finished batches into one folder for a range
of batches and then adds a line to the table ``batch_merges``. Only that line makes readers
use the folder: they take merged ranges from it and later batches from the stream's own
partitions, so they find each row exactly once, whenever a merge runs or stops. A range
whose line was never written is ignored, and the next merge writes another folder.

One merger works on a warehouse at a time. The stream may run meanwhile.
"""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.sources.warehouse import Warehouse
from crashlake.streaming import tables as TB

LOG = "batch_merges"
LOG_COLUMNS = "table_name string, first_batch bigint, last_batch bigint, row_count bigint, folder string"


def merged_ranges(wh: Warehouse, name: str) -> list:
    """The merged ranges that make up a table now, the newest first. The log has one line
    for each merge."""
    try:
        log = wh.read(LOG, LOG_COLUMNS)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    ranges = []
    lines = log.where(F.col("table_name") == name).collect()
    for line in sorted(lines, key=lambda r: (-r.last_batch, r.first_batch)):
        if not ranges or line.last_batch < ranges[-1].first_batch:
            ranges.append(line)
    return ranges


def read_batches(wh: Warehouse, name: str) -> DataFrame:
    """All rows that the stream stored in a table, with their ``batch_id``."""
    schema = TB.BATCH_TABLES[name]
    rows, ranges = wh.read(name, schema), merged_ranges(wh, name)
    if ranges:
        rows = rows.where(F.col("batch_id") > ranges[0].last_batch)
    for merged in ranges:
        rows = rows.unionByName(wh.read(merged.folder, schema))
    return rows


class TableMerger:
    """Merges the tables of one warehouse, and removes what its own merges left behind."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self._made = {}

    def merge(self) -> None:
        """Merge the batches of every table but the newest, which may still be running."""
        newest = read_batches(self.wh, "incidents").agg(F.max("batch_id")).first()[0]
        for name in TB.BATCH_TABLES if newest else []:
            self._merge_table(name, newest - 1)

    def _merge_table(self, name: str, last: int) -> None:
        """Merge new batches together with earlier ranges that are not much larger. Ranges
        thus grow in size from new to old: few are left, and a row is seldom rewritten."""
        schema, ranges = TB.BATCH_TABLES[name], merged_ranges(self.wh, name)
        first = ranges[0].last_batch + 1 if ranges else 0
        rows = self.wh.read(name, schema).where(F.col("batch_id").between(first, last))
        count = rows.count()
        if not count:
            return
        for merged in ranges:
            if merged.row_count > 2 * count:
                break
            rows = rows.unionByName(self.wh.read(merged.folder, schema))
            first, count = merged.first_batch, count + merged.row_count
        folder = f"merged_{name}/{uuid.uuid4().hex}"
        self.wh.overwrite(rows.hint("rebalance"), folder)
        self._made[folder] = name
        line = self.wh.spark.createDataFrame([(name, first, last, count, folder)], LOG_COLUMNS)
        line.coalesce(1).write.mode("append").parquet(self.wh.path(LOG))

    def remove_superseded(self) -> None:
        """Remove folders that this merger wrote and later merged into others. Call it once
        no reader that started before the last merge is at work. The stream's own
        partitions stay."""
        jvm, conf = self.wh.spark._jvm, self.wh.spark._jsparkSession.sessionState().newHadoopConf()
        live = {r.folder for name in set(self._made.values()) for r in merged_ranges(self.wh, name)}
        for folder in self._made.keys() - live:
            path = jvm.org.apache.hadoop.fs.Path(self.wh.path(folder))
            path.getFileSystem(conf).delete(path, True)
            del self._made[folder]
