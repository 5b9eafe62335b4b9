"""A fixed quarter of the documents that no model learns from."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def hash_order(doc_id: Column) -> Column:
    """An order that has nothing to do with the rows' content, for bounded samples."""
    return F.xxhash64(doc_id, F.lit(5))
