"""Quarantined messages that can be repaired are published again and then decode."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from crashlake.plans.ingest import recover_quarantined_messages
from crashlake.schemas import COUNT_FIELDS, TOPIC_SCHEMA
from crashlake.sources import messages as M
from crashlake.sources.tables import read_topic_archive
from crashlake.sources.warehouse import Warehouse


class Number(str):
    """A JSON number as it was written."""


def repaired(value):
    """What a message says if only its counts are written oddly, else None."""
    try:
        found = json.loads(bytes(value).decode(), parse_int=Number, parse_float=Number)
    except ValueError:
        return None
    if not isinstance(found, dict) or type(found.get("incident_id")) is not str:
        return None
    lists = [found.get(k) for k in ("vehicle_types", "contributing_factors")]
    if any(x is not None and not (isinstance(x, list) and all(type(i) in (str, type(None)) for i in x)) for x in lists):
        return None
    counts = []
    for k in COUNT_FIELDS:
        text = found.get(k)
        if text is not None and not isinstance(text, str):
            return None
        digits = re.match(r"\s*([+-]?[0-9]+)", text or "")
        n = 0 if text == "" else int(digits[1]) if digits else None
        counts.append(n if n is not None and abs(n) < 2**31 else None)
    return (found["incident_id"], *counts)


def topic_of(spark, values):
    now = dt.datetime(2025, 5, 1)
    rows = [{"kafka_partition": 0, "kafka_offset": i, "kafka_ts": now, "topic": "t", "msg_key": None, "msg_value": bytearray(v)} for i, v in enumerate(values)]
    return spark.createDataFrame([tuple(r[f.name] for f in TOPIC_SCHEMA.fields) for r in rows], TOPIC_SCHEMA)


def test_repairs_equal_the_rule_in_python(spark, small_dir):
    # Made up for the test: counts as texts, too large, or of other types; broken messages.
    base = {"incident_id": "i", "crash_date": "2024-03-01", "crash_time": "9:05", "vehicle_types": ["Taxi", None]}
    odd = ["2", "", " 7x", "x", 99999999999, "99999999999", 2.5, -3, True, [1], {"a": 1}]
    values = [json.dumps(base | {"number_of_persons_injured": v}).encode() for v in odd]
    values += [json.dumps(base | {"number_of_persons_killed": "1"} | x).encode() for x in ({"incident_id": 5}, {"incident_id": None}, {"vehicle_types": [3]}, {"contributing_factors": []})]
    values += [b"", b"null", b"[]", b"{bad", b"\xff\xfe", json.dumps(base | {"number_of_persons_killed": "1"}).encode() + b" {}"]
    values += [r.msg_value for r in read_topic_archive(spark, small_dir).collect()]
    topic = topic_of(spark, values)
    decoded = {r.kafka_offset for r in M.decode_messages(topic).collect()}
    got = {r.kafka_offset: (r.incident_id, *(r[c] for c in COUNT_FIELDS)) if r._repaired else None for r in M.repaired_messages(topic).collect()}
    assert got == {i: repaired(v) for i, v in enumerate(values) if i not in decoded}
    assert sum(v is not None for v in got.values()) > 8


def test_published_repairs_decode_to_what_was_returned(spark, odd_dir):
    columns = ["incident_id", "event_ts", "borough", "number_of_persons_injured", "number_of_persons_killed"]
    outcomes = recover_quarantined_messages(spark, odd_dir)
    wh = Warehouse.for_dataset(spark, odd_dir)
    values = [r.value.encode() for r in spark.read.text(wh.path("topic_recovered_messages")).collect()]
    again = M.decode_messages(topic_of(spark, values)).select(*columns)
    assert sorted(map(str, again.collect())) == sorted(map(str, outcomes.where("outcome = 'recovered'").select(*columns).collect()))
    assert wh.read("quarantine_lost_messages").count() == outcomes.where("outcome = 'lost'").count()
    assert outcomes.where("outcome = 'lost'").where(F.coalesce("incident_id", "borough").isNotNull()).isEmpty()
