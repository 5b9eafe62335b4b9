"""Pack documents into token sequences of a fixed size, leaving little room unused.

The plan is made over the histogram of lengths: at most as many counts as a
sequence has tokens, however many documents there are. Best fit decreasing then
places whole groups of equal lengths at once. Documents take the planned places
by joining on their length and their rank among documents of that length.
"""

import os
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.llm.storage import read_table, stored
from crashlake.llm.tokens import token_ids

RUN_SCHEMA = "length long, first_rank long, places long, first_sequence long, offset long"


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit decreasing over counts of lengths.

    Returns runs (length, first rank, places, first sequence, offset): the items of
    that length with ranks from ``first rank`` on go to consecutive sequences, each
    at the same offset. Sequences with equal room are kept as ranges.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    rooms: list[int] = []
    runs, sequences = [], 0

    def add(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in room:
                room[free] = []
                insort(rooms, free)
            room[free].append((first, count))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                opened = -(-left // (capacity // length))
                add(capacity, sequences, opened)
                sequences += opened
                continue
            free = rooms[at]
            first, count = room[free].pop()
            if not room[free]:
                del room[free], rooms[at]
            each = min(free // length, left)
            used = min(count, left // each)
            for k in range(each):
                runs.append((length, rank + k * used, used, first, capacity - free + k * length))
            rank, left = rank + each * used, left - each * used
            add(free - each * length, first, used)
            add(free, first + used, count - used)
    return runs


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty text is
    one end token. Only documents longer than a sequence are cut, into full pieces
    and a last one. Repeated rows are packed each for itself; an empty table gives
    no rows. Returns doc_id, piece, start (tokens of the document before the piece),
    length, ids (little-endian unsigned 32-bit), sequence_id and offset.
    """
    spark = docs.sparkSession
    pieces = stored(
        token_ids(docs, tokenizer_path, end_id)
        .select("*", F.explode(F.expr(f"sequence(0L, (n_tokens - 1) div {capacity})")).alias("piece"))
        .select(
            F.monotonically_increasing_id().alias("piece_id"),
            "doc_id",
            F.col("piece").cast("int"),
            (F.col("piece") * capacity).alias("start"),
            F.least(F.lit(capacity), F.col("n_tokens") - F.col("piece") * capacity).alias("length"),
            F.expr(f"substring(ids, cast(piece * {capacity * 4} + 1 as int), {capacity * 4})").alias("ids"),
        ),
        "pieces",
    )
    # A length that a third of all pieces share is numbered in many parts, which then follow each other.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = pieces.select("piece_id", "length", F.pmod(F.xxhash64("piece_id"), F.lit(parts)).alias("part"))
    sizes = stored(split.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("piece_id")) - 1
    ranked = split.withColumn("within", within).join(first, ["length", "part"])

    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    runs = spark.createDataFrame(best_fit_plan(counts, capacity), RUN_SCHEMA)
    rank = F.col("first") + F.col("within")
    places = ranked.join(
        F.broadcast(runs.withColumnRenamed("length", "run_length")),
        (F.col("length") == F.col("run_length")) & (rank >= F.col("first_rank")) & (rank < F.col("first_rank") + F.col("places")),
    ).select("piece_id", (F.col("first_sequence") + rank - F.col("first_rank")).alias("sequence_id"), "offset")
    return pieces.join(places, "piece_id").drop("piece_id")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096, with a checksum of them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
