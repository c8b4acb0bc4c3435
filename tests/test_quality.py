import datetime as dt

import pytest

from hirelake.functions.hire_time import iso_ok, iso_to_timestamp, strict_ok
from hirelake.plans import quality
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

DATETIMES = [  # text, passes the ISO rule, parses in the reports
    ("2021-11-07T02:48:42Z", True, True), ("2020-02-29T00:00:00Z", True, True),
    ("2021-11-07", True, False), ("2021-11-07 02:48:42", True, False),
    ("2021-11-07T02:48Z", True, False), ("2021-11-07T02:48:42.123Z", True, False),
    ("2021-12-31T23:30:00-05:00", True, False), ("2021-02-30T00:00:00Z", False, False),
    ("2021-11-07T25:00:00Z", False, False), ("2021-1-5T2:3:4Z", False, False),
    ("2021", False, False), ("07/11/2021", False, False), ("20211107T024842", False, False),
    ("0000-01-01", False, False), (" 2021-11-07", False, False), ("2021-11-07T02", True, False),
]


def test_datetime_rules(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(t,) for t, _, _ in DATETIMES], "t string")
    got = {r.t: (r.iso, r.strict) for r in
           df.select("t", iso_ok(F.col("t")).alias("iso"), strict_ok(F.col("t")).alias("strict"))
           .collect()}
    for t, iso, strict in DATETIMES:
        assert got[t] == (iso, strict), t


def test_iso_to_timestamp(spark):
    from pyspark.sql import functions as F
    cases = {
        "2021-12-31T12:00:00-05:00": dt.datetime(2021, 12, 31, 17, 0),
        "2021-11-07": dt.datetime(2021, 11, 7),
        "2021-11-07T02:48Z": dt.datetime(2021, 11, 7, 2, 48),
        "2021-11-07T02:48:42.1234567Z": dt.datetime(2021, 11, 7, 2, 48, 42, 123456),
        "2021-11-07 02:48:42+01:30": dt.datetime(2021, 11, 7, 1, 18, 42),
        "2021-02-30": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", iso_to_timestamp(F.col("t")).alias("ts")).collect()}
    assert got == cases


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["iso_datetime_check", "orphan_references",
                                  "duplicate_employee_ids", "dedup_hired_employees",
                                  "dimension_conflicts", "stored_rows_validation",
                                  "hire_time_formats", "column_profile"])
def test_quality_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    df = getattr(quality, f"run_{name}")(spark, folder)
    assert_same(df, duck(folder), getattr(quality, f"{name.upper()}_SQL"))


def test_formats_and_validation_agree(spark):
    folder = data_dir("odd")
    formats = {r.format_class: r.rows for r in quality.run_hire_time_formats(spark, folder).collect()}
    total = spark.read.parquet(f"{folder}/hired_employees.parquet").count()
    assert sum(formats.values()) == total
    bad_time = (quality.run_stored_rows_validation(spark, folder)
                .where("exists(errors, e -> e.code = 'iso_8601')").count())
    assert bad_time == formats.get("invalid", 0)
    stamps = quality.run_hire_timestamps(spark, folder).count()
    con = duck(folder)
    n_iso = con.execute("SELECT count(DISTINCT datetime) FROM hired_employees").fetchone()[0]
    assert stamps <= n_iso


def test_column_profile_counts(spark):
    folder = data_dir("odd")
    prof = {(r.table_name, r.column_name): r for r in quality.run_column_profile(spark, folder).collect()}
    con = duck(folder)
    for table, column in [("hired_employees", "name"), ("jobs", "job"), ("departments", "id")]:
        rows, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) "
            f"FROM {table}").fetchone()
        r = prof[(table, column)]
        assert (r.rows, r.nulls, r.distinct_values) == (rows, nulls, distinct)
    assert prof[("departments", "id")].empty is None
    assert len(prof) == 24


def test_dimension_conflicts(spark):
    # Made-up dimension rows with a repeated id and spelling variants.
    d = spark.createDataFrame([(1, "Sales"), (1, None), (2, "sales "), (3, "X"), (None, "Sales")],
                              "id bigint, department string")
    j = spark.createDataFrame([(1, "A")], "id bigint, job string")
    got = {(r.table_name, r.kind, r.key_value): (r.rows, r.labels)
           for r in quality.dimension_conflicts(d, j).collect()}
    assert got == {("departments", "id", "1"): (2, [None, "Sales"]),
                   ("departments", "name", "sales"): (3, ["1", "2"])}


def _py_instant(text):
    """Reference conversion of an ISO text (already accepted) to UTC."""
    import re
    m = re.fullmatch(r"(?s)(\d{4})-(\d{2})-(\d{2})(?:.(\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
                     r"(Z|([+-])(\d{2}):(\d{2}))?)?", text)
    y, mo, d, h, mi, s, frac, zone, sign, zh, zm = m.groups()
    micro = int((frac or "")[:6].ljust(6, "0"))
    t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micro)
    if sign:
        delta = dt.timedelta(hours=int(zh), minutes=int(zm))
        t = t - delta if sign == "+" else t + delta
    return t


def test_hire_timestamps_match_reference(spark):
    from tests.payload_reference import iso_ok as py_iso_ok
    import pyarrow.parquet as pq
    folder = data_dir("odd")
    texts = {r["datetime"] for r in pq.read_table(f"{folder}/hired_employees.parquet").to_pylist()
             if r["datetime"] is not None}
    want = {t: _py_instant(t) for t in texts if py_iso_ok(t)}
    got = {r.datetime: r.hire_ts for r in quality.run_hire_timestamps(spark, folder).collect()}
    assert got == want
