"""Months in which a borough's number of incidents changed lastingly."""

import datetime as dt
import math
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.operators.nearby import known_borough

SHORTEST_RUN = 3


def steady_runs(counts: list[int]) -> list[tuple[int, int]]:
    """Cut a series into runs (start, end) of three months or more, so that the squared
    distances from each run's mean, plus a charge for every run, are least.

    The charge grows with the usual change from month to month, so noise makes no run.
    For each number of runs the best cuts are found from those of shorter series. Sums
    are exact fractions; ties go to fewer runs and then to earlier cuts.
    """
    n = len(counts)
    if n < 2 * SHORTEST_RUN:
        return [(0, n)]
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)

    def spread(a: int, b: int) -> Fraction:
        return squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a)

    changes = sum((b - a) ** 2 for a, b in zip(counts, counts[1:]))
    charge = 3 * changes / (2 * (n - 1)) * math.log(n)
    best = {end: (spread(0, end), ()) for end in range(SHORTEST_RUN, n + 1)}
    chosen, cost = (), float(best[n][0]) + charge
    for runs in range(2, n // SHORTEST_RUN + 1):
        best = {
            end: min((best[cut][0] + spread(cut, end), (*best[cut][1], cut)) for cut in range((runs - 1) * SHORTEST_RUN, end - SHORTEST_RUN + 1))
            for end in range(runs * SHORTEST_RUN, n + 1)
        }
        if float(best[n][0]) + runs * charge < cost:
            chosen, cost = best[n][1], float(best[n][0]) + runs * charge
    return list(zip((0, *chosen), (*chosen, n)))


def trend_shifts(incidents: DataFrame) -> DataFrame:
    """Runs of steady months for each known borough. Incidents are counted by Spark; a task
    then gets one borough's months, a few hundred numbers."""
    month = F.trunc("crash_date", "month").alias("month")
    counts = incidents.select(known_borough().alias("borough"), month).where("borough is not null").groupBy("borough", "month").agg(F.count("*").alias("n")).checkpoint()
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    place = lambda day: 12 * day.year + day.month - 1

    def cut(table: pa.Table) -> pa.Table:
        series = [0] * (place(last) - place(first) + 1)
        for day, n in zip(table.column("month").to_pylist(), table.column("n").to_pylist()):
            series[place(day) - place(first)] = n
        day = lambda k: dt.date((place(first) + k) // 12, (place(first) + k) % 12 + 1, 1)
        runs = steady_runs(series)
        totals = [sum(series[a:b]) for a, b in runs]
        return pa.table({
            "borough": [table.column("borough")[0].as_py()] * len(runs), "first_month": [day(a) for a, _ in runs], "last_month": [day(b - 1) for _, b in runs],
            "incidents": totals, "monthly_mean": [t / (b - a) for t, (a, b) in zip(totals, runs)],
        })

    return counts.groupBy("borough").applyInArrow(cut, "borough string, first_month date, last_month date, incidents long, monthly_mean double")
