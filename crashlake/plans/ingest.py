"""Ingest jobs: poll pages, intake POSTs and the incident topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlake.functions import casualty_count, event_time, null_if_empty, packed_slots, surrogate_key, unknown_if_blank
from crashlake.functions.keys import first_item_key
from crashlake.functions.timestamps import message_timestamp
from crashlake.operators import normalize as N
from crashlake.operators.validate import strict_reason
from crashlake.schemas import COUNT_FIELDS, FACTOR_SLOTS, MESSAGE_FIELDS, RECORD_FIELDS, VEHICLE_SLOTS
from crashlake.sources import intake as I
from crashlake.sources import messages as M
from crashlake.sources import pages as P
from crashlake.sources.json_records import has_key, record_columns, text_field
from crashlake.sources.tables import read_api_pages, read_intake_posts, read_landing, read_topic_archive
from crashlake.sources.warehouse import Warehouse, with_load_time

POLL_COLUMNS = [
    "collision_id", "incident_id", "first_page_id", "event_ts", "crash_date", "borough",
    "on_street_name", "vehicle_types", "contributing_factors",
    "number_of_persons_injured", "number_of_persons_killed",
]


def _earliest(admitted: DataFrame, order) -> DataFrame:
    """One row per collision_id: smallest in ``order``, then the raw fields."""
    fields = list(order) + RECORD_FIELDS[1:] + ["event_ts"]
    best = admitted.groupBy("collision_id").agg(F.min(F.struct(*fields)).alias("r"))
    return best.select("collision_id", *[F.col(f"r.{c}").alias(c) for c in fields])


def _admitted(records: DataFrame) -> DataFrame:
    return records.withColumn("event_ts", event_time("crash_date", "crash_time")).where(
        F.col("event_ts").isNotNull() & F.col("collision_id").isNotNull()
    )


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split good pages into records, keep each collision's first delivery
    (smallest fetched_at, page_id, position) as a typed incident, quarantine bad
    pages, and append collisions not stored yet to the poll incidents table."""
    pages = read_api_pages(spark, data_dir)
    wh = Warehouse.for_dataset(spark, data_dir)
    wh.overwrite(P.page_quarantine(pages).drop("body"), "quarantine_api_pages")
    # The split records are stored once; the incidents are built from the
    # stored copy, so page bodies are parsed by this write only.
    wh.overwrite(P.page_records(pages).drop("rec"), "poll_records")
    recs = wh.read("poll_records")
    first = _earliest(_admitted(recs), ["fetched_at", "page_id", "position"])
    # The result must outlive the stored records, which the next run replaces.
    typed = first.select(*N.typed_incident_columns(), F.col("page_id").alias("first_page_id")).checkpoint()
    wh.append_new_keys(typed, "poll_incidents", ["collision_id"])
    return typed.select(*POLL_COLUMNS)


def _count_text(c: str):
    return F.regexp_extract(c, r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("int")


def flat_incidents(pages: DataFrame) -> DataFrame:
    """Each polled record as the ten-field flat row the poller sends; defaults apply
    only where the key is absent."""
    recs = P.page_records(pages)
    rec = F.col("rec")

    def field(key, default):
        return F.when(has_key(rec, key), text_field(rec, key)).otherwise(F.lit(default))

    def count(key):
        return F.when(has_key(rec, key), _count_text(text_field(rec, key))).otherwise(F.lit(0))

    date, time = field("crash_date", ""), field("crash_time", "00:00")
    return recs.select(
        "page_id",
        "position",
        F.concat(date, F.lit("T"), time, F.lit(":00Z")).alias("timestamp"),
        date.alias("crash_date"),
        time.alias("crash_time"),
        field("borough", "UNKNOWN").alias("borough"),
        text_field(rec, "latitude").try_cast("decimal(9,6)").alias("latitude"),
        text_field(rec, "longitude").try_cast("decimal(9,6)").alias("longitude"),
        field("on_street_name", "UNKNOWN").alias("street_name"),
        count("number_of_persons_injured").cast("int").alias("injured_persons"),
        count("number_of_persons_killed").cast("int").alias("killed_persons"),
        field("vehicle_type_code1", "UNKNOWN").alias("vehicle_type"),
    )


def flatten_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat rows of all polled records, with their load time, and return them."""
    flat = flat_incidents(read_api_pages(spark, data_dir))
    Warehouse.for_dataset(spark, data_dir).overwrite(with_load_time(flat), "flat_incidents")
    return flat


def previous_delivery(per_page: DataFrame) -> DataFrame:
    """For each (collision_id, page) row, the page and record of the same
    collision's latest delivery on an earlier page (NULL when none).

    A ``lag`` partitioned by collision alone would put every page of a
    collision in one task. Instead the lag runs within (collision, fetch day),
    and the first page of each day looks up the last page of the collision's
    nearest earlier day. That second lag runs over one row per collision and
    day, so a collision listed on a third of all pages is spread over its days
    first.
    """
    day = F.to_date(F.col("fetched_at"))
    order = [F.col("fetched_at"), F.col("page_id")]
    rows = per_page.withColumn("day", day)
    within = Window.partitionBy("collision_id", "day").orderBy(*order)
    lagged = rows.select(
        "*",
        F.lag("page_id").over(within).alias("prev_page"),
        F.lag("last_json").over(within).alias("prev_json"),
    )
    tails = rows.groupBy("collision_id", "day").agg(
        F.max_by(F.struct("page_id", "last_json"), F.struct(*order)).alias("tail")
    )
    across = Window.partitionBy("collision_id").orderBy("day")
    day_prev = tails.select(
        "collision_id", "day", F.lag("tail").over(across).alias("day_tail")
    )
    joined = lagged.join(day_prev, ["collision_id", "day"], "left")
    first_of_day = F.col("prev_page").isNull()
    return joined.select(
        "collision_id",
        "page_id",
        F.when(first_of_day, F.col("day_tail.page_id")).otherwise(F.col("prev_page")).alias("prev_page"),
        F.when(first_of_day, F.col("day_tail.last_json")).otherwise(F.col("prev_json")).alias("prev_json"),
    )


def poll_page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per good page: records, collisions never seen on an earlier page, and
    collisions seen earlier whose record differs from their latest earlier
    delivery (compared as JSON values). Each (collision, page) is first
    reduced to its last listing on that page."""
    pages = read_api_pages(spark, data_dir)
    recs = P.page_records(pages).select("page_id", "fetched_at", "position", "collision_id", "record_json")
    per_page = recs.groupBy("collision_id", "page_id", "fetched_at").agg(
        F.max_by("record_json", "position").alias("last_json")
    )
    prior = previous_delivery(per_page)
    flagged = recs.join(prior, ["collision_id", "page_id"], "left").select(
        "page_id",
        "fetched_at",
        F.col("prev_page").isNull().alias("is_new"),
        (F.col("prev_page").isNotNull() & (F.col("record_json") != F.col("prev_json"))).alias("is_revised"),
    )
    counts = flagged.groupBy("page_id").agg(
        F.count(F.lit(1)).cast("int").alias("record_count"),
        F.count_if("is_new").cast("int").alias("new_count"),
        F.count_if("is_revised").cast("int").alias("revised_count"),
    )
    good = P.classify_pages(pages).where(F.col("page_status") == "ok").select("page_id", "fetched_at")
    return good.join(counts, "page_id", "left").select(
        "page_id",
        "fetched_at",
        F.coalesce("record_count", F.lit(0)).alias("record_count"),
        F.coalesce("new_count", F.lit(0)).alias("new_count"),
        F.coalesce("revised_count", F.lit(0)).alias("revised_count"),
    )


def unwrap_intake_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.unwrap_envelopes(read_intake_posts(spark, data_dir))


def admit_intake_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.admit_envelopes(read_intake_posts(spark, data_dir))


def validate_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = I.carried_records(read_intake_posts(spark, data_dir))
    return recs.select("post_id", "position", strict_reason(F.col("rec")).alias("reason"))


def _message_struct(cols: dict):
    return F.to_json(F.struct(*[cols[k].alias(k) for k in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})


def intake_messages(posts: DataFrame) -> DataFrame:
    """One incident message per record of an accepted envelope, no
    deduplication. The message id is derived from (post_id, position), so a
    retried task or a rerun publishes the same ids."""
    recs = I.accepted_records(posts)
    raw = recs.select("post_id", "received_at", "position", *record_columns(F.col("rec")))
    cols = {
        "incident_id": surrogate_key("intake", "post_id", "position"),
        "timestamp": F.concat(F.col("crash_date"), F.lit("T"), F.col("crash_time"), F.lit(":00Z")),
        "crash_date": F.col("crash_date"),
        "crash_time": F.col("crash_time"),
        "location_id": surrogate_key(
            "location",
            unknown_if_blank("borough"),
            null_if_empty("zip_code"),
            unknown_if_blank("on_street_name"),
            unknown_if_blank("cross_street_name"),
            unknown_if_blank("off_street_name"),
        ),
        "borough": unknown_if_blank("borough"),
        "zip_code": null_if_empty("zip_code"),
        "on_street_name": unknown_if_blank("on_street_name"),
        "off_street_name": unknown_if_blank("off_street_name"),
        "cross_street_name": unknown_if_blank("cross_street_name"),
        "vehicle_types": packed_slots(VEHICLE_SLOTS),
        "contributing_factors": packed_slots(FACTOR_SLOTS),
    }
    cols["vehicle_type_id"] = first_item_key("vehicle", cols["vehicle_types"])
    cols["cont_factors_id"] = first_item_key("factor", cols["contributing_factors"])
    for c in COUNT_FIELDS:
        cols[c] = casualty_count(c)
    out = raw.select("post_id", "position", *[cols[k].alias(k) for k in MESSAGE_FIELDS])
    return out.withColumn("value", _message_struct({k: F.col(k) for k in MESSAGE_FIELDS}))


def ingest_intake_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intake service as a batch job: check every post, publish one message
    per record of accepted posts to the outgoing topic folder, and return the
    messages."""
    posts = read_intake_posts(spark, data_dir)
    wh = Warehouse.for_dataset(spark, data_dir)
    wh.overwrite(I.admit_envelopes(posts), "intake_verdicts")
    msgs = intake_messages(posts)
    msgs.select("value").write.mode("overwrite").text(wh.path("topic_intake_messages"))
    return msgs.select(
        "post_id", "position", "incident_id", "timestamp", "borough", "on_street_name",
        "vehicle_types", "contributing_factors", "number_of_persons_injured", "number_of_persons_killed",
    )


def publish_incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one unkeyed message per incident of the landing to the outgoing
    topic folder and return (incident_id, value)."""
    from crashlake.plans.landing import incidents

    inc = incidents(spark, data_dir)
    msgs = inc.select(
        "incident_id",
        _message_struct(
            {
                **{k: F.col(k) for k in MESSAGE_FIELDS if k in inc.columns},
                "timestamp": message_timestamp("event_ts"),
                "crash_date": F.col("crash_date").cast("string"),
                "location_id": N.location_key(),
                "vehicle_type_id": first_item_key("vehicle", "vehicle_types"),
                "cont_factors_id": first_item_key("factor", "contributing_factors"),
            }
        ).alias("value"),
    )
    wh = Warehouse.for_dataset(spark, data_dir)
    msgs.select("value").write.mode("overwrite").text(wh.path("topic_incident_messages"), compression="gzip")
    return msgs


DECODED_COLUMNS = [
    "kafka_partition", "kafka_offset", "incident_id", "event_ts", "crash_date", "crash_time", "borough",
    "on_street_name", "vehicle_types", "contributing_factors",
    "number_of_persons_injured", "number_of_persons_killed",
]


def decode_incident_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived topic with the explicit message schema and quarantine
    what does not decode, with partition, offset and raw value."""
    topic = read_topic_archive(spark, data_dir)
    wh = Warehouse.for_dataset(spark, data_dir)
    wh.overwrite(M.quarantined_messages(topic), "quarantine_messages")
    return M.decode_messages(topic).select(*DECODED_COLUMNS)


MESSAGE_INCIDENT_COLUMNS = [
    "incident_id", "event_ts", "crash_date", "borough", "zip_code", "on_street_name", "off_street_name",
    "cross_street_name", "vehicle_types", "contributing_factors",
    "number_of_persons_injured", "number_of_persons_killed",
]


def message_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    topic = read_topic_archive(spark, data_dir)
    return M.message_incidents(M.decode_messages(topic)).select(*MESSAGE_INCIDENT_COLUMNS)


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish undecodable messages again whose only fault is how their counts are written;
    the others stay in the table ``quarantine_lost_messages``. Returns each one's outcome."""
    found = M.repaired_messages(read_topic_archive(spark, data_dir)).checkpoint()
    wh = Warehouse.for_dataset(spark, data_dir)
    published = found.where("_repaired").select(_message_struct({k: F.col(k) for k in MESSAGE_FIELDS}).alias("value"))
    published.write.mode("overwrite").text(wh.path("topic_recovered_messages"))
    lost = found.where("not _repaired").select("kafka_partition", "kafka_offset", "kafka_ts", "msg_value", F.col("_text").alias("raw_text"))
    wh.overwrite(lost, "quarantine_lost_messages")
    return found.select(
        "kafka_partition", "kafka_offset", F.when(F.col("_repaired"), "recovered").otherwise("lost").alias("outcome"),
        "incident_id", "event_ts", "borough", "number_of_persons_injured", "number_of_persons_killed",
    )


def message_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids carried by two or more decoded messages, with how many
    distinct payloads they carried. Messages are first reduced to distinct
    (id, payload) pairs, so mass re-deliveries collapse map-side."""
    decoded = M.decode_messages(read_topic_archive(spark, data_dir)).where(F.col("incident_id").isNotNull())
    per_payload = decoded.groupBy(*MESSAGE_FIELDS).agg(
        F.count(F.lit(1)).alias("n"), F.min("kafka_ts").alias("lo"), F.max("kafka_ts").alias("hi")
    )
    per_id = per_payload.groupBy("incident_id").agg(
        F.sum("n").alias("deliveries"),
        F.count(F.lit(1)).alias("payloads"),
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
    )
    return per_id.where(F.col("deliveries") > 1)


def unify_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One incident per collision across bulk landings, poll pages and accepted
    intake records: the earliest arrival wins; ties go to bulk, then poll, then
    intake, then the lower page or post id and position, then the raw fields.
    The result is written as the unified incidents table."""
    raw_cols = RECORD_FIELDS
    bulk = read_landing(spark, data_dir).select(
        *raw_cols,
        F.col("landed_at").alias("arrival"),
        F.lit(0).alias("source_rank"),
        F.lit(None).cast("bigint").alias("source_id"),
        F.lit(None).cast("int").alias("position"),
    )
    poll = P.page_records(read_api_pages(spark, data_dir)).select(
        *raw_cols,
        F.col("fetched_at").alias("arrival"),
        F.lit(1).alias("source_rank"),
        F.col("page_id").alias("source_id"),
        "position",
    )
    posts = I.accepted_records(read_intake_posts(spark, data_dir)).select(
        *record_columns(F.col("rec")),
        F.col("received_at").alias("arrival"),
        F.lit(2).alias("source_rank"),
        F.col("post_id").alias("source_id"),
        "position",
    )
    candidates = _admitted(bulk.unionByName(poll).unionByName(posts))
    best = _earliest(candidates, ["arrival", "source_rank", "source_id", "position"])
    unified = best.select(
        "collision_id",
        F.element_at(F.array(F.lit("bulk"), F.lit("poll"), F.lit("intake")), F.col("source_rank") + 1).alias("source"),
        F.col("arrival").alias("first_seen_at"),
        "event_ts",
        unknown_if_blank("borough").alias("borough"),
        unknown_if_blank("on_street_name").alias("on_street_name"),
        casualty_count("number_of_persons_injured").alias("number_of_persons_injured"),
        casualty_count("number_of_persons_killed").alias("number_of_persons_killed"),
    )
    Warehouse.for_dataset(spark, data_dir).overwrite(unified, "unified_incidents")
    return unified


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused input per source and reason, for the data-quality view."""
    landing = N.admit_records(read_landing(spark, data_dir)).where(F.col("status") != N.ADMITTED).groupBy(
        F.lit("crash_records").alias("source"), F.col("status").alias("reason")
    ).count()
    pages = P.classify_pages(read_api_pages(spark, data_dir)).where(F.col("page_status") != "ok").groupBy(
        F.lit("api_pages").alias("source"), F.col("page_status").alias("reason")
    ).count()
    posts = I.admit_envelopes(read_intake_posts(spark, data_dir)).where(F.col("status") != "accepted").groupBy(
        F.lit("intake_posts").alias("source"), F.col("first_error").alias("reason")
    ).count()
    msgs = M.with_decoded(read_topic_archive(spark, data_dir)).where(~F.col("_decodes")).groupBy(
        F.lit("crash_messages").alias("source"), F.lit(M.UNDECODABLE).alias("reason")
    ).count()
    out = landing.unionByName(pages).unionByName(posts).unionByName(msgs)
    return out.select("source", "reason", F.col("count").cast("bigint").alias("row_count")).where(
        F.col("row_count") > 0
    )


def message_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crash month of the topic's incidents: how many there are, how many
    reached the topic within a day of the crash, how many only after the crash
    month had ended (a streaming month-end summary would miss them), and the
    longest delay in days. The delay is the UTC date of the first message minus
    the crash date."""
    inc = M.message_incidents(M.decode_messages(read_topic_archive(spark, data_dir)))
    sent_day = F.to_date(
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("kafka_ts").cast("timestamp_ntz"))
    )
    lag = F.datediff(sent_day, F.col("crash_date"))
    return (
        inc.select(
            F.trunc("crash_date", "month").alias("bucket"),
            lag.alias("lag_days"),
            (sent_day > F.last_day("crash_date")).alias("late"),
        )
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.count_if(F.col("lag_days") <= 1).alias("within_1_day"),
            F.count_if("late").alias("after_month_end"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )
