"""Answering a log of dashboard requests in one batch job.

Each request names an endpoint and its parameters; the answer is the JSON the
endpoint returns, ready to cache or replay. The incidents are first reduced
to day x hour totals and day x hour x factor counts, whose size is bounded by
the calendar and the factor vocabulary rather than by the number of
incidents. Each distinct parameter set is then answered once, joined to the
pre-aggregates on month or year keys (equi-joins, no range or cross join),
and the answers are joined back to every request that asked for them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.functions.timestamps import week_start
from crashlake.operators.dashboard import FACTOR_ALIASES, LOOKBACK_MONTHS

KPI_ENDPOINTS = {"accidents-count": "n", "injured-count": "injured", "killed-count": "killed"}
PEAK_ENDPOINT = "peak-time"
SERIES_ENDPOINTS = {"accidentCountOverTime": False, "accidentCountOverTimeAndInjuriesAndKilled": True}
TOP_FACTOR_ENDPOINTS = {
    "accidentCountOfTopFactorOfDay": "day",
    "accidentCountOfTopFactorOfWeek": "week",
    "accidentCountOfTopFactorOfMonth": "month",
    "accidentCountOfTopFactorOfYear": "year",
}
FACTOR_PEAK_ENDPOINT = "accidents/peakTimeStatistics"
FACTOR_TREND_ENDPOINT = "api/data"
FACTOR_ENDPOINTS = [FACTOR_PEAK_ENDPOINT, FACTOR_TREND_ENDPOINT]
PARAMS = ["endpoint", "period", "factor", "as_of"]


def parameter_key() -> Column:
    """One text key per parameter set; NULL parameters are part of the key, so
    joins on it never lose a request with a missing period or factor."""
    return F.to_json(F.struct(*PARAMS), {"ignoreNullFields": "false"})


def _lookback_months() -> Column:
    return F.element_at(
        F.create_map(*[x for k, v in LOOKBACK_MONTHS.items() for x in (F.lit(k), F.lit(v))]), F.col("period")
    )


def _description() -> Column:
    aliases = F.create_map(*[x for k, v in FACTOR_ALIASES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.element_at(aliases, F.col("factor")), F.col("factor"))


def request_status() -> Column:
    e = F.col("endpoint")
    known = list(KPI_ENDPOINTS) + [PEAK_ENDPOINT] + list(SERIES_ENDPOINTS) + list(TOP_FACTOR_ENDPOINTS) + FACTOR_ENDPOINTS
    return (
        F.when(~e.isin(*known), F.lit("unknown_endpoint"))
        .when(e.isin(*FACTOR_ENDPOINTS) & _lookback_months().isNull(), F.lit("invalid_period"))
        .when(e.isin(*FACTOR_ENDPOINTS) & F.col("factor").isNull(), F.lit("missing_factor"))
        .otherwise(F.lit("ok"))
    )


def _pre_aggregates(incidents: DataFrame):
    hourly = incidents.groupBy("crash_date", F.hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("number_of_persons_injured").alias("injured"),
        F.sum("number_of_persons_killed").alias("killed"),
    ).withColumn("month", F.trunc("crash_date", "month"))
    factors = incidents.select(
        "crash_date", F.hour("event_ts").alias("hour"),
        F.explode(F.array_distinct("contributing_factors")).alias("factor_name"),
    ).where(F.col("factor_name").isNotNull())
    factor_hourly = factors.groupBy("crash_date", "hour", "factor_name").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "month", F.trunc("crash_date", "month")
    )
    return hourly, factor_hourly


def _kpi_answers(params: DataFrame, hourly: DataFrame) -> DataFrame:
    kpi = params.where(F.col("endpoint").isin(*KPI_ENDPOINTS, PEAK_ENDPOINT))
    cur = F.trunc("as_of", "month")
    months = kpi.select(
        "pkey", *PARAMS,
        F.explode(F.array(
            F.struct(cur.alias("month"), F.lit(True).alias("is_current")),
            F.struct(F.add_months(cur, -1).alias("month"), F.lit(False).alias("is_current")),
        )).alias("m"),
    ).select("pkey", *PARAMS, "m.month", "m.is_current")
    rows = months.join(hourly, "month").where(~F.col("is_current") | (F.col("crash_date") <= F.col("as_of")))
    totals = rows.groupBy("pkey", *PARAMS).agg(
        *[
            F.sum(F.when(F.col("is_current") == flag, F.col(c))).alias(f"{c}_{'cur' if flag else 'past'}")
            for c in ("n", "injured", "killed")
            for flag in (True, False)
        ]
    )
    per_hour = rows.groupBy("pkey", *PARAMS, "is_current", "hour").agg(F.sum("n").alias("n"))
    peak = per_hour.groupBy("pkey", *PARAMS, "is_current").agg(F.min(F.struct((-F.col("n")).alias("neg"), "hour")).alias("b"))
    peak = peak.groupBy("pkey", *PARAMS).agg(
        F.max(F.when(F.col("is_current"), F.col("b.hour"))).alias("peak_cur"),
        F.max(F.when(~F.col("is_current"), F.col("b.hour"))).alias("peak_past"),
    )
    answered = kpi.join(totals.drop(*PARAMS), "pkey", "left").join(peak.drop(*PARAMS), "pkey", "left")

    def tile(c):
        return F.to_json(F.struct(
            F.coalesce(F.col(f"{c}_cur"), F.lit(0)).cast("bigint").alias("current"),
            F.coalesce(F.col(f"{c}_past"), F.lit(0)).cast("bigint").alias("past"),
        ))

    result = F.when(F.col("endpoint") == PEAK_ENDPOINT, F.to_json(F.struct(
        F.col("peak_cur").alias("current"), F.col("peak_past").alias("past")
    ), {"ignoreNullFields": "false"}))
    for endpoint, c in KPI_ENDPOINTS.items():
        result = result.when(F.col("endpoint") == endpoint, tile(c))
    return answered.select("pkey", *PARAMS, result.alias("result"))


def _series_answers(params: DataFrame, hourly: DataFrame) -> DataFrame:
    monthly = hourly.groupBy("month").agg(
        F.sum("n").alias("n"), F.sum("injured").alias("injured"), F.sum("killed").alias("killed")
    )
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = calendar.join(monthly, "month", "left").select(
        "month",
        F.struct(
            F.col("month").alias("bucket"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("accident_count"),
        ).alias("short"),
        F.struct(
            F.col("month").alias("bucket"),
            F.coalesce("n", F.lit(0)).cast("bigint").alias("accident_count"),
            F.coalesce("injured", F.lit(0)).cast("bigint").alias("total_injured"),
            F.coalesce("killed", F.lit(0)).cast("bigint").alias("total_killed"),
        ).alias("long"),
    )
    series = filled.agg(
        F.to_json(F.array_sort(F.collect_list("short"))).alias("short"),
        F.to_json(F.array_sort(F.collect_list("long"))).alias("long"),
    ).select(F.explode(F.array(
        F.struct(F.lit("accidentCountOverTime").alias("endpoint"), F.col("short").alias("result")),
        F.struct(F.lit("accidentCountOverTimeAndInjuriesAndKilled").alias("endpoint"), F.col("long").alias("result")),
    )).alias("s")).select("s.*")
    return params.where(F.col("endpoint").isin(*SERIES_ENDPOINTS)).join(series, "endpoint", "left").select(
        "pkey", *PARAMS, "result"
    )


def _top_factor_answers(params: DataFrame, factor_hourly: DataFrame) -> DataFrame:
    tf = params.where(F.col("endpoint").isin(*TOP_FACTOR_ENDPOINTS))
    period = F.element_at(
        F.create_map(*[x for k, v in TOP_FACTOR_ENDPOINTS.items() for x in (F.lit(k), F.lit(v))]), F.col("endpoint")
    )
    start = (
        F.when(period == "day", F.col("as_of"))
        .when(period == "week", week_start(F.col("as_of")))
        .when(period == "month", F.trunc("as_of", "month"))
        .otherwise(F.trunc("as_of", "year"))
    )
    keyed = tf.withColumn("start", start).select(
        "pkey", *PARAMS, "start", F.explode(F.sequence(F.year("start"), F.year("as_of"))).alias("year")
    )
    daily = factor_hourly.groupBy("crash_date", "factor_name").agg(F.sum("n").alias("n")).withColumn(
        "year", F.year("crash_date")
    )
    rows = keyed.join(daily, "year").where((F.col("crash_date") >= F.col("start")) & (F.col("crash_date") <= F.col("as_of")))
    counts = rows.groupBy("pkey", *PARAMS, "factor_name").agg(F.sum("n").alias("n"))
    best = counts.groupBy("pkey", *PARAMS).agg(F.min(F.struct((-F.col("n")).alias("neg"), "factor_name")).alias("b"))
    answered = tf.join(best.drop(*PARAMS), "pkey", "left")
    result = F.when(F.col("b").isNotNull(), F.to_json(F.struct(
        F.col("b.factor_name").alias("factorName"), (-F.col("b.neg")).cast("bigint").alias("accidentCount")
    ))).otherwise(F.lit("null"))
    return answered.select("pkey", *PARAMS, result.alias("result"))


def _factor_chart_answers(params: DataFrame, factor_hourly: DataFrame) -> DataFrame:
    fc = params.where(F.col("endpoint").isin(*FACTOR_ENDPOINTS) & (request_status() == "ok")).withColumns(
        {"lo": F.add_months(F.col("as_of"), -_lookback_months()), "description": _description()}
    )
    keyed = fc.select(
        "pkey", *PARAMS, "lo", "description",
        F.explode(F.sequence(F.trunc(F.date_add("lo", 1), "month"), F.trunc("as_of", "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    rows = keyed.join(
        factor_hourly.withColumnRenamed("factor_name", "description"), ["month", "description"]
    ).where((F.col("crash_date") > F.col("lo")) & (F.col("crash_date") <= F.col("as_of")))
    day_bucket = F.when(F.col("period") == "1m", F.col("crash_date")).otherwise(F.trunc("crash_date", "month"))
    trend_counts = rows.where(F.col("endpoint") == FACTOR_TREND_ENDPOINT).groupBy(
        "pkey", *PARAMS, day_bucket.alias("bucket")
    ).agg(F.sum("n").alias("n"))
    peak_counts = rows.where(F.col("endpoint") == FACTOR_PEAK_ENDPOINT).groupBy("pkey", *PARAMS, "hour").agg(
        F.sum("n").alias("n")
    )
    first = F.date_add("lo", 1)
    trend_cal = fc.where(F.col("endpoint") == FACTOR_TREND_ENDPOINT).select(
        "pkey", *PARAMS,
        F.explode(
            F.when(F.col("period") == "1m", F.sequence(first, F.col("as_of"), F.expr("INTERVAL 1 DAY"))).otherwise(
                F.sequence(F.trunc(first, "month"), F.trunc("as_of", "month"), F.expr("INTERVAL 1 MONTH"))
            )
        ).alias("bucket"),
    )
    trend = trend_cal.join(trend_counts.drop(*PARAMS), ["pkey", "bucket"], "left").groupBy("pkey", *PARAMS).agg(
        F.to_json(F.array_sort(F.collect_list(F.struct(
            "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("accident_count")
        )))).alias("result")
    )
    peak_cal = fc.where(F.col("endpoint") == FACTOR_PEAK_ENDPOINT).select(
        "pkey", *PARAMS, F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    peak = peak_cal.join(peak_counts.drop(*PARAMS), ["pkey", "hour"], "left").groupBy("pkey", *PARAMS).agg(
        F.to_json(F.array_sort(F.collect_list(F.struct(
            F.col("hour").alias("hour_of_day"), F.coalesce("n", F.lit(0)).cast("bigint").alias("accident_count")
        )))).alias("result")
    )
    return trend.unionByName(peak)


def answer_requests(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with its status ('ok', 'invalid_period', 'missing_factor'
    or 'unknown_endpoint') and its answer as JSON text (NULL unless 'ok')."""
    params = requests.select(*PARAMS).distinct().withColumn("pkey", parameter_key()).checkpoint()
    # The pre-aggregates are bounded by calendar x hours x factors; storing them
    # once (in the session's checkpoint folder) lets every answer family read
    # them instead of re-deriving them from the incidents.
    hourly, factor_hourly = (df.checkpoint() for df in _pre_aggregates(incidents))
    answers = (
        _kpi_answers(params, hourly)
        .unionByName(_series_answers(params, hourly))
        .unionByName(_top_factor_answers(params, factor_hourly))
        .unionByName(_factor_chart_answers(params, factor_hourly))
    )
    answers = answers.select(parameter_key().alias("pkey"), "result")
    joined = requests.withColumn("pkey", parameter_key()).join(answers, "pkey", "left")
    return joined.select(
        "request_id",
        "requested_at",
        *PARAMS,
        request_status().alias("status"),
        F.when(request_status() == "ok", F.col("result")).alias("result"),
    )
