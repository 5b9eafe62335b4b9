"""Landed poll pages: one JSON array of up to 100 raw records per page.

A page with status 200 whose body parses as a JSON array yields its records,
numbered from 1 in body order; every other page is quarantined as
``bad_status`` or ``bad_body``. Each record keeps its JSON text (keys sorted,
so equal JSON values give equal text) beside its parsed fields; absent keys
read as NULL and the nested ``location`` object is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.sources.json_records import canonical, is_array, parse, record_columns


def classify_pages(pages: DataFrame) -> DataFrame:
    v = parse("body")
    return pages.withColumn("_v", v).withColumn(
        "page_status",
        F.when(F.col("http_status") != 200, F.lit("bad_status"))
        .when(~is_array(F.col("_v")), F.lit("bad_body"))
        .otherwise(F.lit("ok")),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of a good page: page_id, fetched_at, position,
    record_json and the 28 raw record fields as text."""
    # No filter ahead of the explode: a page that is not good has a NULL record
    # list and yields no rows, and the body is parsed once.
    classified = classify_pages(pages)
    records = F.when(F.col("page_status") == "ok", F.try_variant_get(F.col("_v"), "$", "array<variant>"))
    exploded = classified.select(
        "page_id",
        "fetched_at",
        F.posexplode(records).alias("pos", "rec"),
    )
    return exploded.select(
        "page_id",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("position"),
        canonical(F.col("rec")).alias("record_json"),
        F.col("rec"),
        *record_columns(F.col("rec")),
    )


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Pages that yield no records: non-200 status, or a body that is NULL or
    not a JSON array."""
    return (
        classify_pages(pages)
        .where(F.col("page_status") != "ok")
        .select("page_id", "fetched_at", "http_status", F.col("page_status").alias("reason"), "body")
    )
