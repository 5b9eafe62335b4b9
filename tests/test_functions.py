"""Column expressions on hand-built rows, including the odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from crashlake.functions import casualty_count, event_time, packed_slots, surrogate_key, unknown_if_blank
from crashlake.functions.keys import first_item_key


def test_event_time_shapes(spark):
    cases = [
        ("2024-03-03T00:00:00.000", "9:05", dt.datetime(2024, 3, 3, 9, 5)),
        ("2024-03-03", "09:05", dt.datetime(2024, 3, 3, 9, 5)),
        ("2024-02-29", "0:00", dt.datetime(2024, 2, 29, 0, 0)),
        ("2023-02-30T00:00:00.000", "1:00", None),
        ("2024-03-03", "24:00", None),
        ("2024-03-03", "25:61", None),
        ("2024-03-03", "9.05", None),
        ("2024-03-03", "12:30:00", None),
        ("2024-03-03", "7:5", None),
        ("2024-03-03", "noon", None),
        ("03/15/2023", "9:05", None),
        ("N/A", "9:05", None),
        ("2024-03-03X", "9:05", None),
        ("2024-03-03", "9:05\n", None),
        (None, "9:05", None),
        ("2024-03-03", None, None),
        ("", "", None),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t string")
    got = [r.ts for r in df.select(event_time("d", "t").alias("ts")).collect()]
    assert got == [e for _, _, e in cases]


def test_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2024-03-10", "2:30")], "d string, t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(event_time("d", "t").alias("ts")).first().ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


def test_casualty_counts(spark):
    cases = [
        (None, 0), ("", 0), ("2.7", 2), (" 4", 4), ("-1", -1), ("+1", 1), ("1e3", 1), ("0x1", 0),
        ("3x", 3), ("x", None), ("n/a", None), ("two", None), ("99999999999", None), ("1.0", 1),
        ("   ", None), ("007", 7),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r.n for r in df.select(casualty_count("c").alias("n")).collect()]
    assert got == [e for _, e in cases]


def test_packed_slots_keep_order_and_repeats(spark):
    df = spark.createDataFrame(
        [("", "Taxi", None, "Sedan", "Sedan "), (None, None, None, None, None)],
        "a string, b string, c string, d string, e string",
    )
    got = [r.v for r in df.select(packed_slots(["a", "b", "c", "d", "e"]).alias("v")).collect()]
    assert got == [["Taxi", "Sedan", "Sedan "], []]


def test_unknown_defaults_keep_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("brooklyn",)], "b string")
    got = [r.b for r in df.select(unknown_if_blank("b").alias("b")).collect()]
    assert got == ["UNKNOWN", "UNKNOWN", "   ", "brooklyn"]


def test_surrogate_keys(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", ""), (None, "a")], "x string, y string"
    ).select(surrogate_key("location", "x", "y").alias("k"))
    keys = [r.k for r in df.collect()]
    assert keys[0] == keys[1]
    assert len(set(keys[1:])) == 3
    assert all(len(k) == 36 and k.count("-") == 4 and k == k.lower() for k in keys)
    items = spark.createDataFrame([(["Sedan", "Bike"],), ([],)], "v array<string>")
    first = [r.k for r in items.select(first_item_key("vehicle", "v").alias("k")).collect()]
    same = spark.range(1).select(surrogate_key("vehicle", F.lit("Sedan"), F.lit(1)).alias("k")).first().k
    assert first == [same, None]


def _rule(d, t):
    """The crash-time rule written out in plain Python."""
    import re

    if d is None or t is None:
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}(T.*)?", d, flags=re.S) or not re.fullmatch(r"\d{1,2}:\d{2}", t):
        return None
    try:
        return dt.datetime(int(d[:4]), int(d[5:7]), int(d[8:10]), *map(int, t.split(":")))
    except ValueError:
        return None


def test_event_time_matches_the_rule_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    digit = st.sampled_from("0123456789")
    dates = st.one_of(
        st.tuples(st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", "T00:00:00.000", "T", "X", " "]))
        .map(lambda x: f"{x[0]:04d}-{x[1]:02d}-{x[2]:02d}{x[3]}"),
        st.text(alphabet="0123456789-T:/ ", max_size=14),
    )
    times = st.one_of(
        st.tuples(st.integers(0, 30), st.integers(0, 70), st.sampled_from(["", ":00", " ", "\n"]))
        .map(lambda x: f"{x[0]}:{x[1]:02d}{x[2]}"),
        st.lists(digit, min_size=1, max_size=2).map("".join).map(lambda h: h + ":5"),
        st.text(alphabet="0123456789:. ", max_size=6),
    )
    cases = []

    @settings(max_examples=400, deadline=None)
    @given(dates, times)
    def collect(d, t):
        cases.append((d, t))

    collect()
    df = spark.createDataFrame(cases, "d string, t string")
    got = [r.ts for r in df.select(event_time("d", "t").alias("ts")).collect()]
    assert got == [_rule(d, t) for d, t in cases]


def test_message_timestamp_and_week_start_ignore_the_session_zone(spark):
    from crashlake.functions.timestamps import message_timestamp, week_start

    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 40), dt.date(2024, 3, 10)), (dt.datetime(2024, 11, 3, 1, 30), dt.date(2024, 1, 1))],
        "ts timestamp_ntz, d date",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [(r.m, r.w) for r in df.select(message_timestamp("ts").alias("m"), week_start("d").alias("w")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2024-03-10T02:40:00Z", dt.date(2024, 3, 4)), ("2024-11-03T01:30:00Z", dt.date(2024, 1, 1))]
