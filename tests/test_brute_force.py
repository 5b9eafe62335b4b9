"""Queries without SQL, checked against a brute-force version."""

import json
import os

import duckdb

from crashlake.operators import dashboard as OD
from crashlake.plans import dashboards, ingest
from crashlake.plans.landing import incidents


def _expected(inc, r):
    e, a = r.endpoint, r.as_of
    kpis = {"accidents-count": "accidents", "injured-count": "injured", "killed-count": "killed"}
    if e in kpis:
        x = OD.kpi_tile(inc, a, kpis[e]).first()
        return {"current": x.current, "past": x.past}
    if e == "peak-time":
        x = OD.kpi_peak_time(inc, a).first()
        return {"current": x.current, "past": x.past}
    if e.startswith("accidentCountOfTopFactorOf"):
        x = OD.top_factor(inc, e[len("accidentCountOfTopFactorOf"):].lower(), a).collect()
        return {"factorName": x[0].factor_name, "accidentCount": x[0].accident_count} if x else None
    if e == "api/data":
        rows = OD.factor_trend(inc, r.period, r.factor, a).orderBy("bucket").collect()
        return [{"bucket": str(x.bucket), "accident_count": x.accident_count} for x in rows]
    if e == "accidents/peakTimeStatistics":
        rows = OD.factor_peak_times(inc, r.period, r.factor, a).orderBy("hour_of_day").collect()
        return [{"hour_of_day": x.hour_of_day, "accident_count": x.accident_count} for x in rows]
    rows = OD.casualties_over_time(inc).orderBy("bucket").collect()
    if e == "accidentCountOverTime":
        return [{"bucket": str(x.bucket), "accident_count": x.accident_count} for x in rows]
    return [
        {"bucket": str(x.bucket), "accident_count": x.accident_count, "total_injured": x.total_injured,
         "total_killed": x.total_killed}
        for x in rows
    ]


def test_request_log_answers_match_single_questions(spark, small_dir):
    answered = dashboards.answer_dashboard_requests(spark, small_dir).collect()
    log = duckdb.sql(f"SELECT count(*) FROM '{os.path.join(small_dir, 'dashboard_requests.parquet')}'").fetchall()
    assert len(answered) == log[0][0]
    inc = incidents(spark, small_dir).cache()
    seen = {}
    for r in answered:
        if r.status != "ok":
            assert r.result is None
            assert r.status in ("invalid_period", "missing_factor", "unknown_endpoint")
            continue
        key = (r.endpoint, r.period, r.factor, r.as_of)
        if key not in seen:
            seen[key] = _expected(inc, r)
        assert json.loads(r.result) == seen[key], key


def _python_unwrap(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return [(None, None, "bad_envelope")]
    if isinstance(v, dict):
        if isinstance(v.get("data"), list):
            return [(i + 1, x, None) for i, x in enumerate(v["data"])]
        return [(1, v, None)]
    return [(None, None, "bad_envelope")]


def test_unwrap_matches_python_json(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        posts = duckdb.sql(f"SELECT post_id, body FROM '{os.path.join(d, 'intake_posts.parquet')}'").fetchall()
        # Records compare as JSON values: key order, spacing and number spelling
        # (0 and 0.0) do not matter.
        expected = {
            (pid, pos, reason): rec for pid, body in posts for pos, rec, reason in _python_unwrap(body)
        }
        got = {
            (r.post_id, r.position, r.reason): json.loads(r.record) if r.record else None
            for r in ingest.unwrap_intake_posts(spark, d).collect()
        }
        assert got == expected
