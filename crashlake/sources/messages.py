"""Decoding the incident topic.

Messages are read against the declared :data:`MESSAGE_SCHEMA`. A message
decodes when its value is UTF-8 text of a JSON object in which every
present count is a JSON integer within ``int`` range and every present list
holds only strings or nulls. Anything else (empty, not JSON, truncated, null,
an array, counts sent as strings or too large, bytes that are not UTF-8) is
quarantined with its partition, offset and raw value, never counted.
``event_ts`` is rebuilt from the crash date and time text; the message's own
``timestamp`` text is kept but not trusted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions import casualty_count, event_time
from crashlake.schemas import COUNT_FIELDS, MESSAGE_ARRAY_FIELDS, MESSAGE_FIELDS, MESSAGE_SCHEMA, MESSAGE_TEXT_FIELDS
from crashlake.sources.json_records import is_object, is_text_or_number, json_type, parse, text_field

INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
STRING_LIST_TYPES = ["ARRAY<STRING>", "ARRAY<VOID>"]
UNDECODABLE = "undecodable"


def _count_ok(v: Column, key: str) -> Column:
    t = json_type(v, f"$.{key}")
    return (
        t.isNull()
        | (t == "VOID")
        | (t.isin(*INTEGER_TYPES) & F.try_variant_get(v, f"$.{key}", "int").isNotNull())
    )


def _list_ok(v: Column, key: str) -> Column:
    t = json_type(v, f"$.{key}")
    return t.isNull() | (t == "VOID") | t.isin(*STRING_LIST_TYPES)


def _decoded_struct(v: Column) -> Column:
    """All checks and fields of one parsed message, as one struct."""
    ok = is_object(v)
    for k in COUNT_FIELDS:
        ok = ok & _count_ok(v, k)
    for k in MESSAGE_ARRAY_FIELDS:
        ok = ok & _list_ok(v, k)
    fields = [
        F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in MESSAGE_SCHEMA.fields
    ]
    return F.struct(F.coalesce(ok, F.lit(False)).alias("_decodes"), *fields)


def with_decoded(topic: DataFrame) -> DataFrame:
    """Topic rows with ``_decodes`` (bool), ``_text`` and the 22 typed fields.

    The message is parsed once in a projection, and all checks and fields are
    built from that column inside a one-row ``explode``. The generator stops a
    filter on ``_decodes`` from being pushed below it, where the optimizer
    would substitute the parse into every check and parse the same text
    dozens of times.
    """
    text = F.col("msg_value").cast("string")
    parsed = F.when(F.is_valid_utf8(text), parse(text))
    staged = topic.select("*", text.alias("_text"), parsed.alias("_v")).select(
        *topic.columns, "_text", F.explode(F.array(_decoded_struct(F.col("_v")))).alias("_d")
    )
    return staged.select(
        *topic.columns, "_text", *[F.col(f"_d.{k}").alias(k) for k in ["_decodes"] + MESSAGE_FIELDS]
    ).withColumn("event_ts", event_time("crash_date", "crash_time"))


def decode_messages(topic: DataFrame) -> DataFrame:
    """Decoded messages: partition, offset, producer time and the 22 fields,
    plus the rebuilt ``event_ts``. Repeats are kept."""
    return with_decoded(topic).where(F.col("_decodes")).select(
        "kafka_partition", "kafka_offset", "kafka_ts", *MESSAGE_FIELDS, "event_ts"
    )


def quarantined_messages(topic: DataFrame) -> DataFrame:
    """Messages that do not decode, with their raw bytes and text."""
    return with_decoded(topic).where(~F.col("_decodes")).select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "msg_value",
        F.col("_text").alias("raw_text"),
        F.lit(UNDECODABLE).alias("reason"),
    )


def message_incidents(decoded: DataFrame) -> DataFrame:
    """One incident per ``incident_id``: the message with the smallest producer
    time, then partition, then offset. Messages without an id or a valid crash
    time are left out. A partial ``min`` over a struct picks the winner, so a
    re-delivered id never gathers its copies in one task."""
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    carried = [c for c in MESSAGE_FIELDS if c != "incident_id"] + ["event_ts"]
    best = (
        decoded.where(F.col("incident_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("incident_id")
        .agg(F.min(F.struct(*order, *carried)).alias("m"))
    )
    return best.select(
        "incident_id",
        *[F.col(f"m.{c}").alias(c) for c in order + carried if c != "crash_date"],
        F.to_date(F.col("m.event_ts")).alias("crash_date"),
        F.col("m.crash_date").alias("crash_date_text"),
    )


def _repaired_struct(v: Column) -> Column:
    """Whether a message only writes its counts in another way, and its fields with those
    counts read as the intake service reads them."""
    ok = is_object(v) & (json_type(v, "$.incident_id") == "STRING")
    for k in MESSAGE_ARRAY_FIELDS:
        ok = ok & _list_ok(v, k)
    for k in COUNT_FIELDS:
        t = json_type(v, f"$.{k}")
        ok = ok & (t.isNull() | (t == "VOID") | is_text_or_number(v, k))
    fields = []
    for f in MESSAGE_SCHEMA.fields:
        text = text_field(v, f.name)
        count = F.when(text.isNotNull(), casualty_count(text))
        value = count if f.name in COUNT_FIELDS else F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString())
        fields.append(value.alias(f.name))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("_repaired"), *fields)


def repaired_messages(topic: DataFrame) -> DataFrame:
    """Messages that do not decode, with ``_repaired`` and, where that is true, the 22
    fields and ``event_ts``. Repeats are kept. A count given as text or number is its
    leading integer; one that is absent or null stays NULL."""
    bad = with_decoded(topic).where(~F.col("_decodes")).select("kafka_partition", "kafka_offset", "kafka_ts", "msg_value", "_text")
    parsed = F.when(F.is_valid_utf8("_text"), parse("_text"))
    staged = bad.withColumn("_v", parsed).select(*bad.columns, F.explode(F.array(_repaired_struct(F.col("_v")))).alias("_d"))
    repaired = F.col("_d._repaired")
    fields = [F.when(repaired, F.col(f"_d.{k}")).alias(k) for k in MESSAGE_FIELDS]
    return staged.select(*bad.columns, repaired.alias("_repaired"), *fields).withColumn("event_ts", event_time("crash_date", "crash_time"))


__all__ = [
    "MESSAGE_TEXT_FIELDS",
    "decode_messages",
    "message_incidents",
    "quarantined_messages",
    "repaired_messages",
    "with_decoded",
]
