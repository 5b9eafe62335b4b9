"""Exact search for the vectors with the largest inner product.

Vectors are dealt over shards of bounded size, and each shard has a ball tree. For
a block of queries the search opens the node with the highest possible score first
and drops a node for every query whose k-th best score it can't reach. Each query
block searches one shard to begin with; the k-th scores it finds there then limit
the search of all other shards.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.storage import read_table, stored

SCALE = 256
LEAF = 128
LOWEST = np.iinfo(np.int64).min


def scaled_matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 x) of all usable vectors, and which rows those are. Shorter vectors
    are filled up with zeros, which change no inner product."""
    rows = [None if v is None else np.array(v, float) for v in column.to_pylist()]
    good = np.array([v is not None and bool(np.isfinite(v).all()) for v in rows], bool)
    kept = [v for v, ok in zip(rows, good) if ok]
    out = np.zeros((len(kept), max(map(len, kept), default=0)))
    for row, v in zip(out, kept):
        row[: len(v)] = np.floor(SCALE * v)
    return out, good


class BallTree:
    """A binary tree over row ranges; every node is a ball around its rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.order, self.nodes = np.argsort(ids), []
        rows = rows[self.order]
        place = self._split(rows, np.arange(len(rows)), 0)
        self.rows, self.ids = rows[place], ids[self.order][place]

    def _split(self, rows: np.ndarray, members: np.ndarray, start: int) -> np.ndarray:
        center = rows[members].mean(axis=0)
        away = np.sqrt(((rows[members] - center) ** 2).sum(axis=1))
        node = len(self.nodes)
        self.nodes.append([center, float(away.max()), start, start + len(members), 0, 0])
        if len(members) <= LEAF:
            return np.sort(members)
        axis = rows[members[away.argmax()]] - center
        order = members[np.argsort(rows[members] @ axis, kind="stable")]
        half = len(order) // 2
        self.nodes[node][4] = len(self.nodes)
        left = self._split(rows, order[:half], start)
        self.nodes[node][5] = len(self.nodes)
        return np.concatenate([left, self._split(rows, order[half:], start + half)])

    def products(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """Exact integer inner products; those beyond 64 bits stop at their limits."""
        rows = self.rows[start:end, : queries.shape[1]]
        queries = queries[:, : rows.shape[1]]
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(rows.shape[1], 1)
        if largest < 2**53:
            return (queries @ rows.T).astype(np.int64)
        exact = [[sum(int(x) * int(y) for x, y in zip(q, r)) for r in rows] for q in queries]
        return np.array([[min(max(v, LOWEST + 1), 2**63 - 1) for v in row] for row in exact], np.int64).reshape(len(queries), len(rows))

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best rows (ids, scores) of each query that reach its floor, without
        the query itself; unused places have the lowest score."""
        best, found = np.full((len(ids), k), LOWEST), np.full((len(ids), k), np.iinfo(np.int64).max)
        length = np.sqrt((queries**2).sum(axis=1))
        width = min(queries.shape[1], self.rows.shape[1])

        def entry(node: int, live: np.ndarray) -> tuple:
            center, radius = self.nodes[node][:2]
            bound = queries[live, :width] @ center[:width] + length[live] * radius
            bound += np.abs(bound) * 1e-9 + 1
            return (-bound.max(initial=-np.inf), node, live, bound)

        heap = [entry(0, np.arange(len(ids)))]
        while heap:
            _, node, live, bound = heapq.heappop(heap)
            live = live[bound >= np.maximum(best[live, -1], floors[live]).astype(float)]
            if not len(live):
                continue
            _, _, start, end, left, right = self.nodes[node]
            if left:
                heapq.heappush(heap, entry(left, live))
                heapq.heappush(heap, entry(right, live))
                continue
            scores = self.products(queries[live], start, end)
            scores[ids[live][:, None] == self.ids[start:end]] = LOWEST
            scores[scores < floors[live][:, None]] = LOWEST
            reach = (scores >= best[live, -1:]).any(axis=1)
            live, scores = live[reach], scores[reach]
            scores = np.hstack([best[live], scores])
            names = np.hstack([found[live], np.broadcast_to(self.ids[start:end], (len(live), end - start))])
            top = _best(scores, names, k)
            best[live], found[live] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)
        return found, best


def _best(scores: np.ndarray, names: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k largest scores in each row, ties to the smaller name."""
    return np.lexsort((names, ~scores), axis=1)[:, :k]


def nearest_rows(vectors: DataFrame, is_query, k: int = 5, shard_rows: int = 16384, query_rows: int = 4096) -> DataFrame:
    """The k rows with the highest inner product of floor(256 x), for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on vec_id.
    Every row but the query itself is a candidate; ties go to the smaller vec_id.
    Null vectors and those with null or non-finite components take no part. Fewer
    than k candidates give fewer rows. Returns query_id, rank, vec_id and score.

    A vec_id that stands in several rows is searched once, with the smallest of its
    usable vectors; as a candidate each of its rows counts.
    """
    narrow = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("embedding is not null")
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is the largest
    queries = narrow.where(is_query).where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards = max(1, math.ceil(narrow.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))
    rows = narrow.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), block.alias("block"))
    schema = "query_id long, vec_id long, score long"

    def search(key: tuple, own: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        matrix, good = scaled_matrix(own.column("embedding"))
        wanted, usable = scaled_matrix(asked.column("query"))
        if good.any() and usable.any():
            ids = asked.column("query_id").to_numpy()[usable]
            floors = asked.column("floor").to_numpy()[usable]
            near, scores = BallTree(own.column("vec_id").to_numpy()[good], matrix).search(ids, wanted, floors, k)
            at, place = np.nonzero(scores > LOWEST)
            found = {"query_id": ids[at], "vec_id": near[at, place], "score": scores[at, place]}
        return pa.table(found, pa.schema([(c, pa.int64()) for c in found]))

    def searched(asked: DataFrame) -> DataFrame:
        """``asked`` names the shard that each query is sent to."""
        sides = (
            rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("shard", "block"),
            asked.select("query_id", "query", "floor", "shard", "block").groupBy("shard", "block"),
        )
        return sides[0].cogroup(sides[1]).applyInArrow(search, schema)

    first = stored(searched(queries.withColumns({"shard": F.col("block") % shards, "floor": F.lit(LOWEST)})), "first-shard")
    kth = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == k)
    others = F.expr(f"filter(sequence(0L, {shards - 1}L), s -> s != block % {shards})")
    again = queries.join(kth, "query_id", "left").withColumns(
        {"floor": F.coalesce("least", F.lit(LOWEST)), "shard": F.explode(others)}
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = first.union(searched(again)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every embedding whose vec_id is divisible by 50."""
    return nearest_rows(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
