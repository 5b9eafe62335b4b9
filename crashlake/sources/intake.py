"""Bodies POSTed to the intake endpoint.

A body is an envelope: a JSON object whose ``data`` member is an array carries
those records; any other JSON object is one record; anything else (an array, a
scalar, null, empty or unparseable text) is a bad envelope. An envelope is
accepted or refused as a whole: one record that is not an object, or that
lacks a crash date or time, refuses every record it came with.

The verdict of a post is computed on the post's own row with higher-order
array functions, so no shuffle is needed to accept or refuse an envelope, however many
records it carries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.sources.json_records import canonical, is_object, is_text_or_number, parse, text_field

BAD_ENVELOPE = "bad_envelope"
NOT_AN_OBJECT = "not_an_object"
MISSING_DATE_OR_TIME = "missing_date_or_time"


def _has_text(rec: Column, key: str) -> Column:
    """The key holds a JSON string or number whose text is not ''."""
    return is_text_or_number(rec, key) & (F.coalesce(text_field(rec, key), F.lit("")) != "")


def record_error(rec: Column) -> Column:
    return F.when(~is_object(rec), F.lit(NOT_AN_OBJECT)).when(
        ~(_has_text(rec, "crash_date") & _has_text(rec, "crash_time")), F.lit(MISSING_DATE_OR_TIME)
    )


def envelopes(posts: DataFrame) -> DataFrame:
    """Each post with its ``records`` (array of VARIANT, NULL for a bad
    envelope) and its verdict: status, accepted_count, first_error,
    error_position."""
    v = parse("body")
    data = F.try_variant_get(v, "$.data", "array<variant>")
    records = F.when(is_object(v), F.coalesce(data, F.array(v)))
    errors = F.transform(F.col("records"), record_error)
    first_bad = F.array_position(F.transform(errors, lambda e: e.isNotNull()), True).cast("int")
    with_records = posts.withColumn("records", records)
    return with_records.withColumns(
        {
            "error_position": F.when(first_bad > 0, first_bad),
        }
    ).withColumns(
        {
            "status": F.when(F.col("records").isNull(), F.lit(BAD_ENVELOPE))
            .when(F.col("error_position").isNotNull(), F.lit("refused"))
            .otherwise(F.lit("accepted")),
            "first_error": F.when(F.col("records").isNull(), F.lit(BAD_ENVELOPE)).otherwise(
                F.element_at(errors, F.col("error_position"))
            ),
        }
    ).withColumn(
        "accepted_count",
        F.when(F.col("status") == "accepted", F.size("records")).otherwise(F.lit(0)).cast("int"),
    )


def admit_envelopes(posts: DataFrame) -> DataFrame:
    """One row per post: status, accepted_count, first_error, error_position."""
    return envelopes(posts).select(
        "post_id", "status", "accepted_count", "first_error", "error_position"
    )


def unwrap_envelopes(posts: DataFrame) -> DataFrame:
    """One row per carried record (position from 1, record as JSON text with
    sorted keys), or one ``bad_envelope`` row with NULL position and record."""
    env = envelopes(posts)
    good = env.select("post_id", F.posexplode("records").alias("pos", "rec")).select(
        "post_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        canonical(F.col("rec")).alias("record"),
        F.lit(None).cast("string").alias("reason"),
    )
    bad = env.where(F.col("records").isNull()).select(
        "post_id",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("record"),
        F.lit(BAD_ENVELOPE).alias("reason"),
    )
    return good.unionByName(bad)


def accepted_records(posts: DataFrame) -> DataFrame:
    """Records of accepted posts as VARIANT, with post_id, received_at and position."""
    env = envelopes(posts)
    accepted = F.when(F.col("status") == "accepted", F.col("records"))
    return env.select(
        "post_id", "received_at", F.posexplode(accepted).alias("pos", "rec")
    ).select("post_id", "received_at", (F.col("pos") + 1).cast("int").alias("position"), "rec")


def carried_records(posts: DataFrame) -> DataFrame:
    """Every record of a well-formed envelope, accepted or not, as VARIANT."""
    env = envelopes(posts)
    return env.select("post_id", F.posexplode("records").alias("pos", "rec")).select(
        "post_id", (F.col("pos") + 1).cast("int").alias("position"), "rec"
    )
