"""Deterministic surrogate keys.

A key is the MD5 of a table tag and the natural columns, joined by the unit
separator (chr 31), with NULL written as the record separator (chr 30), and
formatted 8-4-4-4-12 like a UUID. Equal natural values always give the same key,
so replays and reruns collapse instead of minting new identities.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "\u001f"
NULL_MARK = "\u001e"


def surrogate_key(tag: str, *columns) -> Column:
    parts = [F.lit(tag)] + [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARK))
        for c in columns
    ]
    digest = F.md5(F.concat_ws(FIELD_SEPARATOR, *parts))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def first_item_key(tag: str, items, keep_null: bool = False) -> Column:
    """Key of (first list item, position 1), or NULL for an empty list. A NULL item
    has a key only with ``keep_null``, where its dimension stores one."""
    arr = F.col(items) if isinstance(items, str) else items
    first = F.try_element_at(arr, F.lit(1))
    filled = F.size(arr) > 0 if keep_null else first.isNotNull()
    return F.when(filled, surrogate_key(tag, first, F.lit(1)))
