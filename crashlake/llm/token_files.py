"""Token ids as compact binary blocks, written in document order and read back.

Format. Ids are replaced by their frequency rank, so that the 256 commonest take
one byte, the next 65,280 two, and so on up to four. Two control bits per id give
its number of bytes less one; four of them make a control byte, lowest bits first.
A block holds some consecutive documents: the control bytes in one value, the data
bytes in another, and the documents' ids and lengths. Blocks are rows of Parquet
files, ``blocks``; ``ranks`` beside it gives the id of each rank.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlake.llm.storage import read_table, shared_dir, stored
from crashlake.llm.text_arrays import slices
from crashlake.llm.tokens import token_ids

BLOCK_SCHEMA = "part int, block int, first_token long, tokens long, doc_ids binary, lengths binary, control binary, data binary"
#: Bytes of ids in a block of a file.
BLOCK_BYTES = 2 << 20
#: Bytes of each of the four values that a control byte describes.
VALUE_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    control[: len(values)] = extra
    control = control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_values(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The values again: a table gives four lengths per control byte at once."""
    sizes = VALUE_BYTES[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(sizes) - sizes
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = raw[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        values[longer] |= raw[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def _id_counts(kind: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in slices(batches, "ids", BLOCK_BYTES):
        found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
        if len(found) > len(total):
            total, found = found, total
        total[: len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Tokenize ``doc_id`` and ``text`` and write blocks in ascending doc_id order.

    A null or empty text is one end id; other columns are ignored; an empty table
    gives files without blocks.
    """
    spark = docs.sparkSession
    small = max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16
    kind = "<u2" if small else "<u4"  # ids take half the room on their way
    tokens = stored(token_ids(docs, tokenizer_path, end_id, kind), "token-ids")
    counts = tokens.select("ids").mapInArrow(partial(_id_counts, kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = [r.id for r in counts.orderBy(F.desc("n"), "id").collect()]  # one row per id of the vocabulary at most
    spark.createDataFrame(list(enumerate(by_rank)), "rank int, id long").coalesce(1).write.parquet(posixpath.join(path, "ranks"))
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0
        for number, batch in enumerate(slices(batches, "ids", BLOCK_BYTES)):
            ranks = rank_of[np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)]
            control, data = encode_values(ranks)
            doc_ids, lengths = (batch.column(c).to_numpy(zero_copy_only=False).astype("<i8").tobytes() for c in ("doc_id", "n_tokens"))
            row = [part, number, first, len(ranks), doc_ids, lengths, control, data]
            first += len(ranks)
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
            names = ["part", "block", "first_token", "tokens", "doc_ids", "lengths", "control", "data"]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = tokens.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "n_tokens")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(posixpath.join(path, "blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(posixpath.join(path, "blocks"))
    id_of = np.array([r.id for r in spark.read.parquet(posixpath.join(path, "ranks")).orderBy("rank").collect()], "<u4")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    parts = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = id_of[decode_values(row["control"], row["data"], row["tokens"])]
                doc_ids, lengths = (np.frombuffer(row[c], "<i8") for c in ("doc_ids", "lengths"))
                ends = np.cumsum(lengths)
                starts = row["part_start"] + row["first_token"] + ends - lengths
                raw = pa.array([ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(starts), pa.array(lengths), raw], ["doc_id", "start", "n_tokens", "ids"]
                )

    return blocks.join(parts, "part").mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token files, read them back, and give each document's
    place in the token stream with a checksum of the ids found there."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = posixpath.join(shared_dir(spark), "crashlake-llm", f"token-files-{uuid.uuid4().hex}")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    write_token_files(docs, path, os.path.join(folder, "byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
