"""Integrity audits. Parquet enforces no keys, so constraints become queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOREIGN_KEYS = [
    ("date_id", "date_id"),
    ("location_id", "location_id"),
    ("vehicle_id", "vehicle_id"),
    ("contributing_factor_id", "factor_id"),
]


def audit_foreign_keys(fact: DataFrame, dims: dict, row_key: str = "collision_id") -> DataFrame:
    """One row per (fact row, foreign key) whose non-NULL key has no dimension row.

    ``dims`` maps a fact key column to its dimension DataFrame. Each check is a
    ``left_anti`` join on the one key column.
    """
    parts = []
    for fk, dim_key in FOREIGN_KEYS:
        keys = dims[fk].select(F.col(dim_key).alias(fk))
        missing = fact.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")
        parts.append(missing.select(row_key, F.lit(fk).alias("fk_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_primary_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows, plus NULL if any row has a NULL key.

    ``occurrences`` counts rows; ``distinct_rows`` counts different rows among
    them (all columns compared, NULL equal to NULL). Rows are first reduced to
    (distinct row, copies), a partial aggregate, so a key held by a third of the
    table reaches the second aggregate as one row per distinct version.
    """
    others = [c for c in df.columns if c != key]
    per_row = df.groupBy(key, *others).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy(key).agg(
        F.sum("copies").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_key.where((F.col("occurrences") > 1) | F.col(key).isNull())
