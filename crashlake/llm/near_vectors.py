"""Find all pairs of embeddings whose cosine reaches a threshold, and their groups.

Pivots and cells separate little in many dimensions: most vectors would visit most
cells, each time as a copy that is sent and written. Here distinct vectors are packed
once into slices, and tasks read pairs of slices from where they are stored. Disk use
follows the input; the comparisons are all pairs of distinct vectors, as matrix products.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.llm.graph import Forest, components
from crashlake.llm.storage import read_table, stored

#: Slices of very long vectors hold fewer rows.
SLICE_BYTES = 4 << 20
#: Small files let many tasks share the pairs of slices.
SLICES_PER_FILE = 2


def unit_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _usable() -> Column:
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("embedding").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)


def linked_pairs(left: np.ndarray, right: np.ndarray, cosine: float, tile: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of a row in ``left`` and one in ``right``, each pair once, also where
    both are the same rows. Single precision finds them and double precision decides."""
    same = left is right
    rough = cosine - (left.shape[1] + 8) * 2.0**-23
    a, b = left.astype(np.float32), right.astype(np.float32)
    for start in range(0, len(left), tile):
        first = start if same else 0
        near = np.flatnonzero(a[start : start + tile] @ b[first:].T >= rough)
        i, j = near // (len(b) - first) + start, near % (len(b) - first) + first
        if same:
            i, j = i[i < j], j[i < j]
        for s in range(0, len(i), 1 << 14):
            x, y = i[s : s + (1 << 14)], j[s : s + (1 << 14)]
            yes = (left[x] * right[y]).sum(axis=1) >= cosine
            yield x[yes], y[yes]


def packed_slices(distinct: DataFrame, slice_rows: int) -> DataFrame:
    """Rows of vec_id, copies and embedding, many to a row: width and the three columns
    as little-endian numbers. All vectors of a slice have the same width."""
    kind = "<f4" if dict(distinct.dtypes)["embedding"] == "array<float>" else "<f8"

    def packed(width: int, rows: pa.Table) -> pa.RecordBatch:
        values = rows.column("embedding").combine_chunks().flatten().to_numpy().astype(kind)
        numbers = [rows.column(c).to_numpy().astype("<i8") for c in ("vec_id", "copies")]
        columns = [pa.array([width], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in (*numbers, values))]
        return pa.RecordBatch.from_arrays(columns, ["width", "vec_ids", "copies", "vectors"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, pa.Table] = {}
        for batch in batches:
            widths = pc.list_value_length(batch.column("embedding"))
            for width in widths.unique().to_pylist():
                rows = pa.Table.from_batches([batch.filter(pc.equal(widths, width))])
                rows = pa.concat_tables([waiting[width], rows]) if width in waiting else rows
                most = max(1, min(slice_rows, SLICE_BYTES // (width * np.dtype(kind).itemsize)))
                while rows.num_rows >= most:
                    yield packed(width, rows.slice(0, most))
                    rows = rows.slice(most)
                waiting[width] = rows
        yield from (packed(width, rows) for width, rows in waiting.items() if rows.num_rows)

    slices = distinct.select("vec_id", "copies", "embedding").mapInArrow(pack, "width int, vec_ids binary, copies binary, vectors binary")
    return slices.select(F.monotonically_increasing_id().alias("slice"), "*", F.lit(kind).alias("kind"))


def slice_links(slices: DataFrame, cosine: float) -> DataFrame:
    """Links within every pair of stored slices: vec_id, its number of links there, and
    the smallest vec_id that it reaches there."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            same = pair["slice"] == pair["other_slice"]
            sides = [""] if same else ["", "other_"]
            ids, copies = (np.concatenate([np.frombuffer(pair[s + c], "<i8") for s in sides]) for c in ("vec_ids", "copies"))
            units = [unit_rows(np.frombuffer(pair[s + "vectors"], pair["kind"]).reshape(-1, pair["width"]).astype(float)) for s in sides]
            order = np.argsort(ids, kind="stable")
            place = np.argsort(order)  # a group is known by its first row, so rows go by vec_id
            ids, copies = ids[order], copies[order]
            links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
            for i, j in linked_pairs(units[0], units[-1], cosine):
                i, j = place[i], place[j if same else j + len(units[0])]
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                by_row = np.argsort(i, kind="stable")
                for own, group in zip(*_groups(i[by_row], j[by_row])):
                    forest.join(np.append(group, own))
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"vec_id": ids[linked], "links": links[linked], "root": ids[forest.roots(linked)]})

    others = slices.select(*(F.col(c).alias(f"other_{c}") for c in ("slice", "width", "vec_ids", "copies", "vectors")))
    # This join reads both sides where they are stored: nothing is shuffled or broadcast.
    pairs = slices.join(others.hint("shuffle_replicate_nl"), (F.col("width") == F.col("other_width")) & (F.col("slice") <= F.col("other_slice")))
    return pairs.drop("other_width").mapInArrow(link, "vec_id long, links long, root long")


def link_vectors(vectors: DataFrame, cosine: float = 0.9, slice_rows: int = 4096) -> DataFrame:
    """Links and groups of near-equal vectors.

    Takes vec_id and embedding. Returns one row per input row: vec_id, n_links (other
    rows with a cosine of at least ``cosine``), component_id (the smallest vec_id
    reachable over links) and kept (whether that is its own). Null and zero vectors
    and those with null or non-finite components link with nothing; vectors of
    different lengths don't link. Equal vectors are compared once, for all copies. Rows
    that repeat a vec_id each count as a vector of their own.
    """
    single = dict(vectors.dtypes)["embedding"] == "array<float>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>" if single else "array<double>"))
    # Copies are known by a digest, so that whole vectors are sent only once.
    usable = vectors.where(_usable()).withColumn("digest", F.unhex(F.sha2(F.col("embedding").cast("string"), 256)))
    copies = [F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")]
    distinct = usable.groupBy("digest").agg(*copies, F.any_value("embedding").alias("embedding"))
    slices = stored(packed_slices(distinct, slice_rows), "vector-slices", rows_per_file=SLICES_PER_FILE)
    found = stored(slice_links(slices, cosine), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = components(found.select("vec_id", "root"))
    known = (
        usable.groupBy("digest").agg(*copies)
        .join(counts, "vec_id", "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    linked = usable.select("vec_id", "digest").join(known, "digest").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~_usable())
    return linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _groups(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Values by their key, of sorted keys."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.split(values, first[1:]) if len(first) else []


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of links at a cosine of 0.9, and its group."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
