"""Defaults the intake service applies to missing location text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def unknown_if_blank(c) -> Column:
    """NULL or ``''`` becomes ``'UNKNOWN'``; anything else is kept exactly."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit(UNKNOWN)).otherwise(col)


def null_if_empty(c) -> Column:
    """``''`` becomes NULL; anything else, blanks included, is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))
