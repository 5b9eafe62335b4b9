"""Dashboard jobs over the incidents of the bulk landing.

``as_of`` defaults to the last day the bundled data covers; pass any date.
By default a job normalises the landing itself, for the collisions that its period
can hold, so its answer never depends on what was loaded before. With ``from_store=True`` it reads the stored
incidents table instead, where the job's date window becomes a partition
filter on crash year and month: the way to serve a dashboard over a large
history.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlake.operators import dashboard as D
from crashlake.operators.normalize import normalize_incidents
from crashlake.plans import landing
from crashlake.sources.tables import read_landing

DEFAULT_AS_OF = "2025-06-30"


def _as_date(as_of) -> dt.date:
    return as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))


def _months_back(d: dt.date, n: int) -> dt.date:
    """The first day of the month ``n`` months before ``d``'s month."""
    y, m = divmod(d.year * 12 + d.month - 1 - n, 12)
    return dt.date(y, m + 1, 1)


def window_start(kind: str, as_of, interval: str | None = None):
    """Earliest crash date a dashboard question can read (None: all history)."""
    d = _as_date(as_of)
    if kind == "tiles":
        return _months_back(d, 1)
    if kind == "day":
        return d
    if kind == "week":
        return d - dt.timedelta(days=d.weekday())
    if kind == "month":
        return d.replace(day=1)
    if kind == "year":
        return d.replace(month=1, day=1)
    if kind == "board":
        return min(window_start("week", d), window_start("year", d))
    if kind == "lookback":
        return _months_back(d, D.LOOKBACK_MONTHS[interval])
    if kind == "matrix":
        return _months_back(d, max(D.LOOKBACK_MONTHS.values()))
    return None


def incidents(spark: SparkSession, data_dir: str, since=None, from_store: bool = False) -> DataFrame:
    if from_store:
        from crashlake.plans.warehouse import incidents_since

        return incidents_since(spark, data_dir, since)
    if since is None:
        return landing.incidents(spark, data_dir)
    # A collision can only count if one of its deliveries is dated in the period. Only
    # those collisions are normalised, with all their deliveries, as an earlier one may
    # decide. Text comparison lets some malformed dates pass, which are refused later.
    raw = read_landing(spark, data_dir)
    dated = raw.where(F.col("crash_date") >= since.isoformat()).select("collision_id").distinct()
    wanted = raw.join(dated, "collision_id", "left_semi").select(*raw.columns)
    return normalize_incidents(wanted).where(F.col("crash_date") >= F.lit(since))


def kpi_accidents(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.kpi_tile(incidents(spark, data_dir, window_start("tiles", as_of), from_store), as_of, "accidents")


def kpi_injured(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.kpi_tile(incidents(spark, data_dir, window_start("tiles", as_of), from_store), as_of, "injured")


def kpi_killed(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.kpi_tile(incidents(spark, data_dir, window_start("tiles", as_of), from_store), as_of, "killed")


def kpi_peak_time(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.kpi_peak_time(incidents(spark, data_dir, window_start("tiles", as_of), from_store), as_of)


def kpi_change(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.kpi_change(incidents(spark, data_dir, window_start("tiles", as_of), from_store), as_of)


def kpi_board(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.kpi_board(incidents(spark, data_dir, window_start("tiles", as_of), from_store), as_of)


def accidents_over_time(spark: SparkSession, data_dir: str, from_store=False) -> DataFrame:
    return D.accidents_over_time(incidents(spark, data_dir, None, from_store))


def casualties_over_time(spark: SparkSession, data_dir: str, from_store=False) -> DataFrame:
    return D.casualties_over_time(incidents(spark, data_dir, None, from_store))


def top_factor_of_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.top_factor(incidents(spark, data_dir, window_start("day", as_of), from_store), "day", as_of)


def top_factor_of_week(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.top_factor(incidents(spark, data_dir, window_start("week", as_of), from_store), "week", as_of)


def top_factor_of_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.top_factor(incidents(spark, data_dir, window_start("month", as_of), from_store), "month", as_of)


def top_factor_of_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.top_factor(incidents(spark, data_dir, window_start("year", as_of), from_store), "year", as_of)


def factor_board(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.factor_board(incidents(spark, data_dir, window_start("board", as_of), from_store), as_of)


def factor_trend(spark: SparkSession, data_dir: str, interval: str = "1m",
                 factor: str = "passing", as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    since = window_start("lookback", as_of, interval)
    return D.factor_trend(incidents(spark, data_dir, since, from_store), interval, factor, as_of)


def factor_peak_times(spark: SparkSession, data_dir: str, interval: str = "1m",
                      factor: str = "passing", as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    since = window_start("lookback", as_of, interval)
    return D.factor_peak_times(incidents(spark, data_dir, since, from_store), interval, factor, as_of)


def factor_trend_matrix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, from_store=False) -> DataFrame:
    return D.factor_trend_matrix(incidents(spark, data_dir, window_start("matrix", as_of), from_store), as_of)


def answer_dashboard_requests(spark: SparkSession, data_dir: str, from_store=False) -> DataFrame:
    """Answer every logged dashboard request with its endpoint's JSON result."""
    from crashlake.operators.requests import answer_requests
    from crashlake.sources.tables import read_dashboard_requests

    return answer_requests(incidents(spark, data_dir, None, from_store), read_dashboard_requests(spark, data_dir))


def party_casualties_by_month(spark: SparkSession, data_dir: str, from_store=False) -> DataFrame:
    return D.party_casualties_by_month(incidents(spark, data_dir, None, from_store))


def borough_overview(spark: SparkSession, data_dir: str, from_store=False) -> DataFrame:
    return D.borough_overview(incidents(spark, data_dir, None, from_store))
