import pytest

from hirelake.plans import trends
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

WITH_SQL = ["hires_per_month_by_department", "cumulative_hires_by_department",
            "rolling_28d_hires", "hires_yoy_growth", "department_rank_by_year",
            "top_jobs_per_department", "department_job_diversity", "hires_by_weekday_hour",
            "first_and_last_hire_per_job", "longest_hire_gap", "hires_forecast",
            "hire_volume_anomalies"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_trends_match_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    df = getattr(trends, f"run_{name}")(spark, folder)
    assert_same(df, duck(folder), getattr(trends, f"{name.upper()}_SQL"))


def test_approx_distinct_within_bounds(spark):
    folder = data_dir("sf0.01")
    got = {(r.department_id, r.year): (r.rows, r.approx_employees)
           for r in trends.run_approx_distinct_employees(spark, folder).collect()}
    con = duck(folder)
    sql = "WITH" + trends.STRICT_HIRES_SQL + """
        SELECT department_id, CAST(year AS INTEGER), count(*), count(DISTINCT id)
        FROM strict_hires GROUP BY 1, 2"""
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(sql).fetchall()}
    assert set(got) == set(exact)
    within5 = 0
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows
        err = abs(got[k][1] - n) / n if n else got[k][1]
        assert err <= 0.15
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_longest_gap_spans_days(spark):
    # Made-up hires of two departments; the longest gap spans two days.
    rows = [(1, "a", "2021-01-01T10:00:00Z", 5, 1), (2, "b", "2021-01-01T11:00:00Z", 5, 1),
            (3, "c", "2021-01-04T09:00:00Z", 5, 1), (4, "d", "2021-01-04T09:00:00Z", 5, 1),
            (5, "e", "2021-01-06T09:00:00Z", 5, 1), (6, "f", "2021-01-01T00:00:00Z", 6, 1)]
    h = spark.createDataFrame(rows, "id bigint, name string, datetime string, "
                                    "department_id bigint, job_id bigint")
    got = {r.department_id: (r.gap_seconds, str(r.gap_start), str(r.gap_end))
           for r in trends.longest_hire_gap(h).collect()}
    assert got == {5: (3 * 86400 - 2 * 3600, "2021-01-01 11:00:00", "2021-01-04 09:00:00")}


def test_forecast_is_least_squares(spark):
    # Made-up hires: one in 2019 Q1 (t=0) and three in 2019 Q2 (t=1).
    rows = [(1, "a", "2019-01-05T00:00:00Z", 5, 1)] + \
           [(i, "b", "2019-04-05T00:00:00Z", 5, 1) for i in range(2, 5)]
    h = spark.createDataFrame(rows, "id bigint, name string, datetime string, "
                                    "department_id bigint, job_id bigint")
    import numpy as np
    y = np.zeros(20)
    y[0], y[1] = 1, 3
    slope, intercept = np.polyfit(np.arange(20), y, 1)
    r = trends.hires_forecast(h).first()
    assert r.total == 4
    assert abs(r.slope - slope) < 1e-9 and abs(r.intercept - intercept) < 1e-9
    assert abs(r.forecast - (intercept + 20 * slope)) < 1e-9
