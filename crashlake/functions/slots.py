"""Packing the five vehicle and five factor columns of a record into lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def packed_slots(columns) -> Column:
    """The filled slots in order, dropping NULL and ``''`` and keeping repeats.

    The result is never NULL; positions count after removal.
    """
    return F.filter(
        F.array(*[F.col(c) if isinstance(c, str) else c for c in columns]),
        lambda v: v.isNotNull() & (v != ""),
    )
