"""Dashboard analytics over the typed incidents.

Every question takes an explicit ``as_of`` date and never reads the clock.
A current day, week (from Monday), month or year runs from its calendar start
through ``as_of``; ``past`` is the whole previous calendar month. Filters on
``crash_date`` come first, so on a table partitioned by crash year and month
only the needed partitions are read. Calendars for zero-filling are generated
with ``sequence`` and are bounded by the lookback, not by the data.
"""

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.functions.timestamps import week_start

# Lookback tokens of the factor charts and their length in months.
LOOKBACK_MONTHS = {"1m": 1, "6m": 6, "1y": 12, "2y": 24}
# Factor aliases used by the factor charts and the descriptions they stand for.
FACTOR_ALIASES = {
    "passing": "Passing Too Closely",
    "following": "Following Too Closely",
    "inattention": "Driver Inattention/Distraction",
}
PERIODS = ["day", "week", "month", "year"]


def _date(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def period_start(period: str, as_of) -> Column:
    d = _date(as_of)
    if period == "day":
        return d
    if period == "week":
        return week_start(d)
    if period == "month":
        return F.trunc(d, "month")
    if period == "year":
        return F.trunc(d, "year")
    raise ValueError(f"unknown period {period!r}")


def month_windows(as_of):
    """(current start, past start, past end) for the month tiles."""
    d = _date(as_of)
    cur = F.trunc(d, "month")
    return cur, F.add_months(cur, -1), F.date_sub(cur, 1)


def _tile_frame(incidents: DataFrame, as_of) -> DataFrame:
    d = _date(as_of)
    cur, past_lo, past_hi = month_windows(d)
    return incidents.where((F.col("crash_date") >= past_lo) & (F.col("crash_date") <= d)).withColumn(
        "is_current", F.col("crash_date") >= cur
    )


def hourly_tiles(incidents: DataFrame, as_of) -> DataFrame:
    """Incidents, injured and killed per (period, hour of day), for the current
    month to date and the whole previous month: at most 48 rows, from which
    every general-page tile is derived."""
    t = _tile_frame(incidents, as_of)
    return t.groupBy("is_current", F.hour("event_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("number_of_persons_injured").alias("injured"),
        F.sum("number_of_persons_killed").alias("killed"),
    )


def _totals(hourly: DataFrame) -> DataFrame:
    def total(c, current):
        cond = F.col("is_current") if current else ~F.col("is_current")
        return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0)).cast("bigint")

    return hourly.agg(
        *[
            total(c, cur).alias(f"{name}_{'current' if cur else 'past'}")
            for name, c in (("accidents", "n"), ("injured", "injured"), ("killed", "killed"))
            for cur in (True, False)
        ]
    )


def _peak(hourly: DataFrame) -> DataFrame:
    best = hourly.groupBy("is_current").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hour"))).alias("b")
    )
    return best.agg(
        F.max(F.when(F.col("is_current"), F.col("b.hour"))).cast("int").alias("current"),
        F.max(F.when(~F.col("is_current"), F.col("b.hour"))).cast("int").alias("past"),
    )


def kpi_totals(incidents: DataFrame, as_of) -> DataFrame:
    """One row with current and past incident, injured and killed totals."""
    return _totals(hourly_tiles(incidents, as_of))


def kpi_tile(incidents: DataFrame, as_of, kpi: str) -> DataFrame:
    return kpi_totals(incidents, as_of).select(
        F.col(f"{kpi}_current").alias("current"), F.col(f"{kpi}_past").alias("past")
    )


def kpi_peak_time(incidents: DataFrame, as_of) -> DataFrame:
    """Hour of day with the most incidents in each period; the earlier hour wins
    a tie; NULL for an empty period."""
    return _peak(hourly_tiles(incidents, as_of))


def pct_change(current: Column, past: Column) -> Column:
    """(current - past) / past x 100, rounded half away from zero to 2 places,
    computed in exact integer arithmetic; 0 when past is 0 or NULL."""
    d, size = current - past, F.abs(past)
    hundredths = F.floor((F.abs(d) * 20000 + size) / (size * 2))
    exact = F.signum(d) * F.signum(past) * hundredths / F.lit(100.0)
    return F.when(past.isNull() | (past == 0), F.lit(0.0)).otherwise(exact).cast("double")


def direction(current: Column, past: Column) -> Column:
    return F.when(past.isNull(), F.lit(None).cast("string")).when(
        current > past, F.lit("up")
    ).otherwise(F.lit("down"))


def _changes(totals: DataFrame) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("kpi"),
                    F.col(f"{k}_current").alias("current"),
                    F.col(f"{k}_past").alias("past"),
                )
                for k in ("accidents", "injured", "killed")
            ]
        )
    )
    t = totals.select(rows.alias("r")).select("r.*")
    return t.select(
        "kpi",
        "current",
        "past",
        pct_change(F.col("current"), F.col("past")).alias("pct_change"),
        direction(F.col("current"), F.col("past")).alias("direction"),
    )


def kpi_change(incidents: DataFrame, as_of) -> DataFrame:
    """One row per numeric tile with its percentage change and direction."""
    return _changes(kpi_totals(incidents, as_of))


def kpi_board(incidents: DataFrame, as_of) -> DataFrame:
    """The four general-page tiles; the peak-time tile gets no change. All four
    come from one per-(period, hour) aggregate, checkpointed so the incidents
    are read and shuffled once."""
    hourly = hourly_tiles(incidents, as_of).checkpoint()
    peak = _peak(hourly).select(
        F.lit("peak_time").alias("kpi"),
        F.col("current").cast("bigint").alias("current"),
        F.col("past").cast("bigint").alias("past"),
        F.lit(None).cast("double").alias("pct_change"),
        F.lit(None).cast("string").alias("direction"),
    )
    return _changes(_totals(hourly)).unionByName(peak)


def _month_calendar(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    return bounds.select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("INTERVAL 1 MONTH"))).alias("bucket")
    )


def casualties_over_time(incidents: DataFrame) -> DataFrame:
    """Monthly incidents, injured and killed from the first month to the last,
    with empty months as zero."""
    monthly = incidents.groupBy(F.trunc("crash_date", "month").alias("bucket")).agg(
        F.count(F.lit(1)).alias("accident_count"),
        F.coalesce(F.sum("number_of_persons_injured"), F.lit(0)).cast("bigint").alias("total_injured"),
        F.coalesce(F.sum("number_of_persons_killed"), F.lit(0)).cast("bigint").alias("total_killed"),
    )
    bounds = monthly.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    calendar = _month_calendar(bounds, "lo", "hi")
    return calendar.join(monthly, "bucket", "left").select(
        "bucket",
        F.coalesce("accident_count", F.lit(0)).cast("bigint").alias("accident_count"),
        F.coalesce("total_injured", F.lit(0)).cast("bigint").alias("total_injured"),
        F.coalesce("total_killed", F.lit(0)).cast("bigint").alias("total_killed"),
    )


def accidents_over_time(incidents: DataFrame) -> DataFrame:
    return casualties_over_time(incidents).select("bucket", "accident_count")


def _factor_counts(incidents: DataFrame) -> DataFrame:
    """One row per (incident, distinct factor text)."""
    return incidents.select(
        "crash_date", F.explode(F.array_distinct("contributing_factors")).alias("factor_name")
    ).where(F.col("factor_name").isNotNull())


def _top(counts: DataFrame, count_col: str) -> Column:
    """Highest count, ties to the smallest name by code point, as a struct."""
    return F.min(
        F.when(F.col(count_col) > 0, F.struct((-F.col(count_col)).alias("neg"), F.col("factor_name")))
    )


def factor_board(incidents: DataFrame, as_of) -> DataFrame:
    """Top factor of the day, week, month and year to date, in one pass.

    The scan covers the earliest of the four period starts through ``as_of``;
    each factor is counted for the four periods at once, then a single global
    aggregate picks every period's leader.
    """
    d = _date(as_of)
    starts = {p: period_start(p, d) for p in PERIODS}
    lo = F.least(*starts.values())
    scoped = incidents.where((F.col("crash_date") >= lo) & (F.col("crash_date") <= d))
    per_factor = _factor_counts(scoped).groupBy("factor_name").agg(
        *[F.count_if(F.col("crash_date") >= starts[p]).alias(f"n_{p}") for p in PERIODS]
    )
    leaders = per_factor.agg(*[_top(per_factor, f"n_{p}").alias(p) for p in PERIODS])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("period"),
                    F.col(f"{p}.factor_name").alias("factor_name"),
                    (-F.col(f"{p}.neg")).cast("bigint").alias("accident_count"),
                )
                for p in PERIODS
            ]
        )
    )
    return leaders.select(rows.alias("r")).select("r.*").where(F.col("factor_name").isNotNull())


def top_factor(incidents: DataFrame, period: str, as_of) -> DataFrame:
    """The most frequent factor of one period to date, or no row."""
    d = _date(as_of)
    scoped = incidents.where((F.col("crash_date") >= period_start(period, d)) & (F.col("crash_date") <= d))
    per_factor = _factor_counts(scoped).groupBy("factor_name").agg(F.count(F.lit(1)).alias("n"))
    best = per_factor.agg(_top(per_factor, "n").alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.col("b.factor_name").alias("factor_name"),
        (-F.col("b.neg")).cast("bigint").alias("accident_count"),
    )


def factor_description(factor: str) -> str:
    """An alias stands for its description; any other value is a description."""
    return FACTOR_ALIASES.get(factor, factor)


def _window(interval: str, as_of):
    if interval not in LOOKBACK_MONTHS:
        raise ValueError(f"unknown lookback {interval!r}; use one of {sorted(LOOKBACK_MONTHS)}")
    d = _date(as_of)
    lo = F.add_months(d, -LOOKBACK_MONTHS[interval])
    return d, lo


def _qualifying(incidents: DataFrame, interval: str, factor: str, as_of) -> DataFrame:
    d, lo = _window(interval, as_of)
    return incidents.where(
        (F.col("crash_date") > lo)
        & (F.col("crash_date") <= d)
        & F.array_contains("contributing_factors", factor_description(factor))
    )


def _bucket_calendar(spark: SparkSession, interval: str, as_of) -> DataFrame:
    d, lo = _window(interval, as_of)
    first = F.date_add(lo, 1)
    if interval == "1m":
        seq = F.sequence(first, d, F.expr("INTERVAL 1 DAY"))
    else:
        seq = F.sequence(F.trunc(first, "month"), F.trunc(d, "month"), F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(seq).alias("bucket"))


def _bucket(interval: str) -> Column:
    return F.col("crash_date") if interval == "1m" else F.trunc("crash_date", "month")


def factor_trend(incidents: DataFrame, interval: str, factor: str, as_of) -> DataFrame:
    """Incidents citing one factor per day (``1m``) or month over a lookback,
    every bucket present, 0 when empty."""
    counts = _qualifying(incidents, interval, factor, as_of).groupBy(
        _bucket(interval).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("n"))
    calendar = _bucket_calendar(incidents.sparkSession, interval, as_of)
    return calendar.join(counts, "bucket", "left").select(
        "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("accident_count")
    )


def factor_peak_times(incidents: DataFrame, interval: str, factor: str, as_of) -> DataFrame:
    """Incidents citing one factor per hour of day over a lookback: 24 rows."""
    counts = _qualifying(incidents, interval, factor, as_of).groupBy(
        F.hour("event_ts").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("n"))
    hours = incidents.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return hours.join(counts, "hour_of_day", "left").select(
        "hour_of_day", F.coalesce("n", F.lit(0)).cast("bigint").alias("accident_count")
    )


def factor_trend_matrix(incidents: DataFrame, as_of) -> DataFrame:
    """Every selection of the factor line chart (three aliases by four
    lookbacks) from one scan of the longest window."""
    spark = incidents.sparkSession
    d = _date(as_of)
    longest = F.add_months(d, -max(LOOKBACK_MONTHS.values()))
    selections = F.array(
        *[
            F.struct(
                F.lit(interval).alias("interval"),
                F.lit(alias).alias("factor"),
                F.lit(desc).alias("description"),
                F.add_months(d, -months).alias("lo"),
            )
            for interval, months in LOOKBACK_MONTHS.items()
            for alias, desc in FACTOR_ALIASES.items()
        ]
    )
    scoped = incidents.where((F.col("crash_date") > longest) & (F.col("crash_date") <= d))
    tagged = scoped.select(
        "crash_date",
        F.explode(
            F.filter(
                selections,
                lambda s: F.array_contains(F.col("contributing_factors"), s["description"])
                & (F.col("crash_date") > s["lo"]),
            )
        ).alias("s"),
    )
    counts = tagged.groupBy(
        F.col("s.interval").alias("interval"),
        F.col("s.factor").alias("factor"),
        F.when(F.col("s.interval") == "1m", F.col("crash_date"))
        .otherwise(F.trunc("crash_date", "month"))
        .alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("n"))
    grid = None
    for interval in LOOKBACK_MONTHS:
        cal = _bucket_calendar(spark, interval, d).select(
            F.lit(interval).alias("interval"),
            F.explode(F.array(*[F.lit(a) for a in FACTOR_ALIASES])).alias("factor"),
            "bucket",
        )
        grid = cal if grid is None else grid.unionByName(cal)
    return grid.join(counts, ["interval", "factor", "bucket"], "left").select(
        "interval", "factor", "bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("accident_count")
    )


PARTIES = ["pedestrians", "cyclist", "motorist"]


def party_casualties_by_month(incidents: DataFrame) -> DataFrame:
    """Persons injured and killed per month, split into pedestrians, cyclists and
    motorists, from the first month to the last with empty months as zero."""
    measures = [f"number_of_{p}_{k}" for p in PARTIES for k in ("injured", "killed")]
    monthly = incidents.groupBy(F.trunc("crash_date", "month").alias("bucket")).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    bounds = monthly.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    calendar = _month_calendar(bounds, "lo", "hi")
    return calendar.join(monthly, "bucket", "left").select(
        "bucket",
        *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m.replace("number_of_", "")) for m in measures],
    )


def borough_overview(incidents: DataFrame) -> DataFrame:
    """Per borough and month: incidents, persons injured and killed (0 when
    nothing to add), and the leading contributing factor with its incident
    count (each incident counted once per distinct factor; ties go to the
    smaller name; NULL when no incident names a factor)."""
    keys = [F.col("borough"), F.trunc("crash_date", "month").alias("bucket")]
    base = incidents.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("number_of_persons_injured"), F.lit(0)).cast("bigint").alias("total_injured"),
        F.coalesce(F.sum("number_of_persons_killed"), F.lit(0)).cast("bigint").alias("total_killed"),
    )
    per_factor = (
        incidents.select(*keys, F.explode(F.array_distinct("contributing_factors")).alias("factor_name"))
        .where(F.col("factor_name").isNotNull())
        .groupBy("borough", "bucket", "factor_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_factor.groupBy("borough", "bucket").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "factor_name")).alias("t")
    )
    return base.join(top, ["borough", "bucket"], "left").select(
        "borough",
        "bucket",
        "incidents",
        "total_injured",
        "total_killed",
        F.col("t.factor_name").alias("top_factor"),
        (-F.col("t.neg")).cast("bigint").alias("top_factor_count"),
    )
