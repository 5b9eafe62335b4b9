"""Envelopes, poll pages and topic messages built by hand. Every body and
message here is made up for the tests, some deliberately malformed."""

import json

from pyspark.sql import functions as F

from crashlake.operators.validate import strict_reason
from crashlake.schemas import INTAKE_POSTS_SCHEMA, MESSAGE_FIELDS, TOPIC_SCHEMA
from crashlake.sources import intake as I
from crashlake.sources import messages as M
from crashlake.sources import pages as P

REC = {"crash_date": "2024-03-03T00:00:00.000", "crash_time": "9:05", "collision_id": "7"}
NO_TIME = {"crash_date": "2024-03-03T00:00:00.000", "collision_id": "8"}


def _posts(spark, bodies):
    return spark.createDataFrame([(i, None, "application/json", b) for i, b in enumerate(bodies, 1)], INTAKE_POSTS_SCHEMA)


def test_unwrap_and_admit_envelopes(spark):
    bodies = [
        json.dumps({"data": [REC, REC]}),
        json.dumps({"data": []}),
        json.dumps(REC),
        json.dumps([REC]),
        "42",
        "",
        "null",
        '{"data": [',
        json.dumps({"data": [REC, NO_TIME, 5]}),
        json.dumps({"data": [REC, 5, NO_TIME]}),
        json.dumps({"data": REC}),
        json.dumps({"data": [dict(REC, crash_time=905)]}),
        json.dumps({"data": [dict(REC, crash_time="")]}),
    ]
    posts = _posts(spark, bodies)
    unwrapped = sorted(
        (r.post_id, r.position, r.reason, json.loads(r.record) if r.record else None)
        for r in I.unwrap_envelopes(posts).collect()
    )
    assert [u for u in unwrapped if u[0] in (1, 2, 3)] == [(1, 1, None, REC), (1, 2, None, REC), (3, 1, None, REC)]
    assert [u[:3] for u in unwrapped if u[0] in (4, 5, 6, 7, 8)] == [
        (p, None, "bad_envelope") for p in (4, 5, 6, 7, 8)
    ]
    verdicts = {
        r.post_id: (r.status, r.accepted_count, r.first_error, r.error_position)
        for r in I.admit_envelopes(posts).collect()
    }
    assert verdicts[1] == ("accepted", 2, None, None)
    assert verdicts[2] == ("accepted", 0, None, None)
    assert verdicts[3] == ("accepted", 1, None, None)
    assert verdicts[4] == ("bad_envelope", 0, "bad_envelope", None)
    assert verdicts[9] == ("refused", 0, "missing_date_or_time", 2)
    assert verdicts[10] == ("refused", 0, "not_an_object", 2)
    assert verdicts[11] == ("refused", 0, "missing_date_or_time", 1)
    assert verdicts[12] == ("accepted", 1, None, None)
    assert verdicts[13] == ("refused", 0, "missing_date_or_time", 1)


def test_strict_validation_order(spark):
    full = {
        "crash_date": "2024-03-03T00:00:00.000", "crash_time": "9:05", "borough": None, "on_street_name": "A",
        "off_street_name": None, "cross_street_name": None, "collision_id": "1",
        "vehicle_type_code1": "Sedan", "vehicle_type_code2": None, "vehicle_type_code_3": None,
        "contributing_factor_vehicle_1": "x", "contributing_factor_vehicle_2": None,
        "contributing_factor_vehicle_3": None,
        "number_of_persons_injured": "2", "number_of_persons_killed": "0",
        "number_of_pedestrians_injured": "1", "number_of_pedestrians_killed": "0",
        "number_of_cyclist_injured": "1", "number_of_cyclist_killed": "0",
        "number_of_motorist_injured": 0, "number_of_motorist_killed": "0",
    }
    cases = [
        (full, "valid"),
        ({k: v for k, v in full.items() if k != "borough"}, "missing:borough"),
        (dict(full, crash_date="2024-03-03"), "bad_date"),
        (dict(full, crash_time="25:61"), "valid"),
        (dict(full, crash_time="9.05"), "bad_time"),
        (dict(full, number_of_cyclist_killed="n/a"), "not_numeric:number_of_cyclist_killed"),
        (dict(full, number_of_persons_killed=None), "not_numeric:number_of_persons_killed"),
        (dict(full, number_of_persons_injured="3"), "injury_mismatch"),
        (dict(full, number_of_persons_killed="3"), "valid"),
        ("just text", "not_an_object"),
    ]
    df = spark.createDataFrame([(json.dumps(c),) for c, _ in cases], "t string")
    got = [r.reason for r in df.select(strict_reason(F.try_parse_json("t")).alias("reason")).collect()]
    assert got == [e for _, e in cases]


def test_pages_split_and_quarantine(spark):
    rows = [
        (1, None, "u", 200, json.dumps([REC, {"collision_id": "9", "location": {"latitude": "1"}}])),
        (2, None, "u", 429, None),
        (3, None, "u", 200, "[{"),
        (4, None, "u", 200, "[]"),
        (5, None, "u", 503, "<html>busy</html>"),
        (6, None, "u", 200, None),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp, request_url string, http_status int, body string")
    recs = P.page_records(pages).select("page_id", "position", "collision_id", "crash_time").collect()
    assert sorted(tuple(r) for r in recs) == [(1, 1, "7", "9:05"), (1, 2, "9", None)]
    bad = {r.page_id: r.reason for r in P.page_quarantine(pages).collect()}
    assert bad == {2: "bad_status", 3: "bad_body", 5: "bad_status", 6: "bad_body"}


def _message(**over):
    msg = {k: None for k in MESSAGE_FIELDS}
    msg.update(incident_id="i-1", crash_date="2024-03-03T00:00:00.000", crash_time="9:05",
               vehicle_types=["Sedan"], contributing_factors=["Unspecified", None], number_of_persons_injured=2)
    msg.update(over)
    return json.dumps(msg).encode()


def test_decode_and_quarantine_messages(spark):
    values = [
        _message(),
        _message(number_of_persons_injured="2"),
        _message(number_of_persons_killed=99999999999),
        _message(vehicle_types=[1, 2]),
        b"{bad",
        b"",
        b"null",
        b"[]",
        b"\xff\xfe{}",
        None,
        json.dumps({"incident_id": "i-2"}).encode(),
        _message(number_of_persons_injured=2.5),
    ]
    rows = [(0, i, None, "collisions.incidents", None, v) for i, v in enumerate(values)]
    topic = spark.createDataFrame(rows, TOPIC_SCHEMA)
    decoded = {r.kafka_offset: r for r in M.decode_messages(topic).collect()}
    assert sorted(decoded) == [0, 10]
    assert decoded[0].number_of_persons_injured == 2 and decoded[0].contributing_factors == ["Unspecified", None]
    assert decoded[10].event_ts is None
    bad = M.quarantined_messages(topic).select("kafka_offset", "reason").collect()
    assert sorted(r.kafka_offset for r in bad) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 11]


def test_previous_delivery_across_days_matches_brute_force(spark):
    import datetime as dt

    from crashlake.plans.ingest import previous_delivery

    # A collision listed on pages over several days, revised twice; others come and go.
    rows = []
    base = dt.datetime(2025, 5, 1, 22, 0)
    for i in range(40):
        at = base + dt.timedelta(minutes=50 * i)
        rows.append(("hot", i, at, json.dumps({"v": 1 if i < 15 else 2 if i < 30 else 3})))
        if i % 7 == 0:
            rows.append((f"c{i}", i, at, json.dumps({"v": 0})))
    per_page = spark.createDataFrame(rows, "collision_id string, page_id bigint, fetched_at timestamp, last_json string")
    got = {(r.collision_id, r.page_id): (r.prev_page, r.prev_json) for r in previous_delivery(per_page).collect()}
    expected = {}
    for cid in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == cid), key=lambda r: (r[2], r[1]))
        for k, r in enumerate(mine):
            expected[(cid, r[1])] = (mine[k - 1][1], mine[k - 1][3]) if k else (None, None)
    assert got == expected


def test_page_overlap_counts(spark, tmp_path):
    from crashlake.plans.ingest import poll_page_overlap

    a, b = dict(REC, collision_id="1"), dict(REC, collision_id="2")
    a2 = dict(a, crash_time="9:06")
    pages = [
        (1, "2025-05-01 00:00:00", 200, json.dumps([a, b])),
        (2, "2025-05-01 00:10:00", 200, json.dumps([a, b, b])),
        (3, "2025-05-02 00:20:00", 200, json.dumps([a2, b])),
        (4, "2025-05-02 00:30:00", 500, None),
        (5, "2025-05-02 00:40:00", 200, json.dumps([dict(a2), {"collision_id": "3"}])),
    ]
    df = spark.createDataFrame(pages, "page_id bigint, fetched_at string, http_status int, body string").selectExpr(
        "page_id", "cast(fetched_at as timestamp) as fetched_at", "'u' as request_url", "http_status", "body"
    )
    df.write.parquet(str(tmp_path / "api_pages.parquet"))
    got = {r.page_id: (r.record_count, r.new_count, r.revised_count) for r in poll_page_overlap(spark, str(tmp_path)).collect()}
    assert got == {1: (2, 2, 0), 2: (3, 0, 0), 3: (2, 0, 1), 5: (2, 1, 0)}
