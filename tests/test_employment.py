import datetime as dt

import pytest

from hirelake.plans import employment
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(employment.run_headcount_by_quarter, employment.HEADCOUNT_BY_QUARTER_SQL),
                                      (employment.run_tenure_survival, employment.TENURE_SURVIVAL_SQL)])
def test_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_only_the_first_notice_after_the_first_hire_counts(spark):
    # Made up: employee 1 is hired twice and has notices before, after and long after the first hire.
    hires = spark.createDataFrame([(1, 7, "2020-02-01T00:00:00Z"), (1, 8, "2021-02-01T00:00:00Z"), (2, None, "2020-02-01T00:00:00Z")],
                                  "id bigint, department_id bigint, datetime string")
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    leavers = spark.createDataFrame([(1, at(2019, 1, 1)), (1, at(2020, 5, 1)), (1, at(2022, 1, 1)), (None, at(2021, 1, 1)), (3, None)],
                                    "employee_id bigint, left_at timestamp")
    got = {tuple(r) for r in employment.headcount_by_quarter(hires, leavers).collect()}
    assert got == {(7, dt.date(2020, 1, 1), 1, 0, 1, 1), (7, dt.date(2020, 4, 1), 0, 1, -1, 0), (None, dt.date(2020, 1, 1), 1, 0, 1, 1)}
    (left,) = employment.tenure_survival(hires, leavers, dt.datetime(2021, 1, 1)).collect()
    assert tuple(left) == (7, 3, 1, 1, 0.0)
