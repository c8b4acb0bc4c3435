import datetime as dt

import pytest

from hirelake.plans import traffic
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["quota_violations", "caller_sessions"])
def test_traffic_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    df = getattr(traffic, f"run_{name}")(spark, folder)
    assert_same(df, duck(folder), getattr(traffic, f"{name.upper()}_SQL"))


def test_sessions_across_midnight_and_exact_gap(spark):
    # Made-up calls from two callers, one call delivered twice.
    t = dt.datetime(2021, 1, 1, 23, 50)
    rows = [("a", 1, t), ("a", 2, t + dt.timedelta(minutes=30)),           # exactly 30: same
            ("a", 3, t + dt.timedelta(minutes=60, seconds=1)),             # 30m01s: new
            ("a", 3, t + dt.timedelta(minutes=61)),
            ("b", 9, t + dt.timedelta(days=3)), ("b", 9, t + dt.timedelta(days=3)),
            ("b", 8, t + dt.timedelta(days=90))]
    df = spark.createDataFrame(rows, "caller string, request_id bigint, received_at timestamp")
    got = sorted((r.caller, r.calls, r.requests) for r in traffic.caller_sessions(df).collect())
    assert got == [("a", 2, 1), ("a", 2, 2), ("b", 1, 1), ("b", 2, 1)]
