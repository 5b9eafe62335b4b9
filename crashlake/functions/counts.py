"""Casualty counts read the way the intake service reads them."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading blanks, an optional sign, then a run of decimal digits.
LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"


def leading_integer(c, kind: str = "int") -> Column:
    """The leading optionally signed decimal integer of a text, as ``kind``.

    ``' 2'`` is 2, ``'2.7'`` is 2, ``'1e3'`` is 1, ``'0x1'`` is 0. Text with no
    such run, and values outside the range of ``kind``, give NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract(col, LEADING_INTEGER, 1).try_cast(kind)


def injuries_agree(total, parts) -> Column:
    """Whether a total's text equals the sum of its parts' texts, read as leading
    integers of any size; False when one of them can't be read."""
    wide = [leading_integer(c, "decimal(37,0)") for c in parts]
    same = leading_integer(total, "decimal(37,0)") == reduce(Column.__add__, wide)
    return F.coalesce(same, F.lit(False))


def casualty_count(c) -> Column:
    """A casualty count: NULL or ``''`` is 0, otherwise :func:`leading_integer`."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | (col == ""), F.lit(0)).otherwise(leading_integer(col))
