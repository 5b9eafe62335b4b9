"""Keep a corpus in shards of equal row counts, and change their number cheaply.

A shard is a row of files, ordered by the size of their documents. When shards are to
hold other numbers of rows, a minimum-cost flow decides how many rows leave which shard:
its sources are blocks of like-sized documents, its cost the bytes they would move. Only
the files that hold such rows are written again. A small table, the layout, tells which
files make up each shard and where in it their rows stand.
"""

import heapq
import posixpath
import uuid
from collections import defaultdict
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.storage import read_table, shared_dir, stored

FILE_SCHEMA = "doc_id long, text string, size long, shard int"


def min_cost_flow(arcs: list[tuple], source, sink) -> list[int]:
    """The flow on each arc (from, to, capacity, cost) of a cheapest largest flow, by
    shortest augmenting paths. Costs are not negative."""
    ends, room, cost, out = [], [], [], defaultdict(list)
    for a, b, capacity, price in arcs:
        for x, y, r, c in ((a, b, capacity, price), (b, a, 0, -price)):
            out[x].append(len(ends))
            ends.append(y)
            room.append(r)
            cost.append(c)
    potential, turn = defaultdict(int), count()
    while True:
        distance, via, queue, done = {source: 0}, {}, [(0, 0, source)], set()
        while queue:
            d, _, node = heapq.heappop(queue)
            if node in done:
                continue
            done.add(node)
            for arc in out[node]:
                if room[arc]:
                    there = d + cost[arc] + potential[node] - potential[ends[arc]]
                    if there < distance.get(ends[arc], there + 1):
                        distance[ends[arc]], via[ends[arc]] = there, arc
                        heapq.heappush(queue, (there, next(turn), ends[arc]))
        if sink not in distance:
            return [room[2 * k + 1] for k in range(len(arcs))]
        farthest = max(distance.values())
        for node in out:
            potential[node] += distance.get(node, farthest)
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = ends[via[node] ^ 1]
        amount = min(room[arc] for arc in path)
        for arc in path:
            room[arc] -= amount
            room[arc ^ 1] += amount


def planned_moves(blocks: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """Which rows move so that ``shards`` shards hold equal numbers, at most one apart.

    ``blocks`` has (shard, rows, bytes) for documents of like size, the smallest of a
    shard first. Returns (shard, first row, end row, new shard): a shard gives its first
    rows, which are its smallest."""
    total = sum(rows for _, rows, _ in blocks)
    arcs = []
    for k, (shard, rows, size) in enumerate(blocks):
        arcs.append(("in", ("block", k), rows, 0))
        arcs.append((("block", k), "moving", rows, max(1, round(size / rows))))
        if shard < shards:
            arcs.append((("block", k), shard, rows, 0))
    for shard in range(shards):
        arcs += [("moving", shard, total, 0), (shard, "out", total // shards, 0), (shard, "spare", 1, 0)]
    arcs.append(("spare", "out", total % shards, 0))
    flow = min_cost_flow(arcs, "in", "out")

    leaving, arriving = defaultdict(int), {}
    for (a, b, _, _), amount in zip(arcs, flow):
        if b == "moving":
            leaving[blocks[a[1]][0]] += amount
        elif a == "moving":
            arriving[b] = amount
    moves, open_ = [], sorted((shard, rows) for shard, rows in arriving.items() if rows)
    for shard, rows in sorted(leaving.items()):
        first = 0
        while first < rows:
            to, wanted = open_.pop(0)
            step = min(wanted, rows - first)
            moves.append((shard, first, first + step, to))
            first += step
            if wanted > step:
                open_.insert(0, (to, wanted - step))
    return moves


def _write_files(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as files of one shard each, ordered by size, and list the files."""
    order = ["shard", "size", "doc_id"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").option("compression", "zstd").parquet(path)
    written = rows.sparkSession.read.schema(FILE_SCHEMA).parquet(path)
    return written.groupBy(F.col("_metadata.file_path").alias("file"), "shard").agg(
        F.count("*").alias("rows"), F.sum("size").alias("bytes"), F.min(F.struct("size", "doc_id")).alias("least")
    )


def _layout(files: DataFrame) -> DataFrame:
    """Files with the place of their first row in the shard."""
    before = Window.partitionBy("shard").orderBy("least", "file").rowsBetween(Window.unboundedPreceding, -1)
    return stored(files.withColumn("first_slot", F.coalesce(F.sum("rows").over(before), F.lit(0))), "layout")


def _rows_of(layout: DataFrame) -> DataFrame:
    """The rows of all files in a layout, with shard and slot. The layout has a row per
    file, not per document, and is sent to every task."""
    files = [r.file for r in layout.select("file").collect()]
    spark = layout.sparkSession
    if not files:
        return spark.createDataFrame([], FILE_SCHEMA + ", slot long")
    rows = spark.read.schema("doc_id long, text string, size long").parquet(*files)
    rows = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = rows.join(F.broadcast(layout.select("file", "shard", "first_slot")), "file")
    return rows.select("doc_id", "text", "size", "shard", (F.col("first_slot") + F.col("row")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """Store documents in shards by a hash of their doc_id, below the new folder
    ``path``, and return the layout. Takes doc_id and text; other columns are ignored."""
    rows = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(shards)).cast("int").alias("shard"),
    )
    return _layout(_write_files(rows, path))


def reshard(layout: DataFrame, path: str, shards: int) -> DataFrame:
    """The layout of the same documents in ``shards`` shards whose row counts are at
    most one apart, moving as few bytes as that takes.

    Files with rows that move are written again below the new folder ``path``; all
    others stay where they are. Old files are left for readers of the old layout.
    """
    kind = F.floor(F.log2(F.col("bytes") / F.col("rows"))).alias("kind")
    blocks = layout.groupBy("shard", kind).agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")).orderBy("shard", "kind").collect()
    moves = planned_moves([(r.shard, r.rows, r.bytes) for r in blocks], shards) if blocks else []
    if not moves:
        return layout
    spark = layout.sparkSession
    leaving = spark.createDataFrame([(a, end) for a, _, end, _ in moves], "shard int, leaving long").groupBy("shard").agg(F.max("leaving").alias("leaving"))
    touched = stored(layout.join(F.broadcast(leaving), "shard").where("first_slot < leaving").drop("leaving"), "touched-files")
    planned = spark.createDataFrame(moves, "shard int, first long, end long, new_shard int")
    rows = _rows_of(touched).alias("r").join(F.broadcast(planned).alias("m"), F.expr("r.shard = m.shard and slot >= first and slot < end"), "left")
    rows = rows.select("doc_id", "text", "size", F.coalesce("new_shard", "r.shard").alias("shard"))
    files = layout.drop("first_slot").join(touched.select("file"), "file", "left_anti")
    return _layout(files.unionByName(_write_files(rows, path)))


def read_shards(layout: DataFrame) -> DataFrame:
    """doc_id, text, size (UTF-8 bytes and one more), shard and slot of every document.
    Slots count from 0 in each shard, without gaps. Null texts stay null, repeated rows
    and rows without a doc_id keep a slot each, and an empty table gives no rows."""
    return _rows_of(layout)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place documents in 16 shards by their id and even out the row counts; returns
    where each document ends up, read from the stored shards."""
    folder = posixpath.join(shared_dir(spark), "crashlake-llm", f"shards-{uuid.uuid4().hex}")
    layout = write_shards(read_table(spark, data_dir, "documents"), posixpath.join(folder, "first"), 16)
    layout = reshard(layout, posixpath.join(folder, "evened"), 16)
    return read_shards(layout).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
