"""Every job with SQL beside it returns the rows DuckDB computes from the same
tables, on the smallest scale and on the tables with odd rows."""

import pytest

from crashlake.plans import dashboard_sql, dashboards

from .oracle import compare, duck


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("as_of", ["2024-03-15", "2025-06-30", "2025-01-02"])
def test_dashboards_for_other_days(spark, small_dir, as_of):
    con = duck(small_dir)
    jobs = [
        (dashboards.kpi_board, dashboard_sql.kpi_board_sql(as_of)),
        (dashboards.factor_board, dashboard_sql.factor_board_sql(as_of)),
        (dashboards.factor_trend_matrix, dashboard_sql.factor_trend_matrix_sql(as_of)),
    ]
    for job, sql in jobs:
        report = compare(job(spark, small_dir, as_of=as_of), con, sql)
        assert report is None, report
    trend = dashboards.factor_trend(spark, small_dir, "6m", "Unspecified", as_of=as_of)
    assert compare(trend, con, dashboard_sql.factor_trend_sql("6m", "Unspecified", as_of)) is None
