"""Reports that build on other jobs' rows, restated in SQL or Python over those rows."""

import math
from collections import defaultdict

import duckdb
import pytest

from hirelake.functions.hire_time import with_iso_timestamp
from hirelake.plans import backup, csv_load, ingest
from hirelake.sources.tables import read_table
from hirelake.specs import HIRED_EMPLOYEES
from tests.conftest import data_dir
from tests.oracle import assert_same

FOLDER = "sf0.01"


def over(**tables):
    """A database that holds the rows of Spark results under the given names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, rows in tables.items():
        con.register(name, rows.toArrow())
    return con


def report_tables(spark, hires):
    folder = data_dir(FOLDER)
    return over(hired_employees=hires.select(*HIRED_EMPLOYEES.columns),
                departments=read_table(spark, folder, "departments"), jobs=read_table(spark, folder, "jobs"))


def test_load_outcomes_are_summed_per_table(spark):
    folder = data_dir("sf0.1")
    loads = csv_load.run_csv_truncate_load(spark, folder).select("request_id", "outcome", "rows_loaded")
    con = over(outcomes=loads, load_requests=read_table(spark, folder, "load_requests"))
    assert_same(csv_load.run_csv_load_outcome_summary(spark, folder), con, """
        SELECT table_id, outcome, count(*), sum(rows_loaded)::BIGINT, count(DISTINCT caller)
        FROM outcomes JOIN load_requests USING (request_id) GROUP BY ALL""")


def test_errors_are_counted_per_reason(spark):
    counts = defaultdict(lambda: [0, set(), set()])
    for r in ingest.run_validate_rejected(spark, data_dir(FOLDER)).collect():
        for e in r.errors:
            count = counts[r.table_name, e.field, e.code]
            count[0] += 1
            count[1].add((r.request_id, r.entity, r.pos))
            count[2].add(r.request_id)
    got = ingest.run_reject_reason_summary(spark, data_dir(FOLDER)).collect()
    assert len(got) == len(counts) > 3
    assert {tuple(r) for r in got} == {(*key, n, len(records), len(requests)) for key, (n, records, requests) in counts.items()}


def test_requests_are_counted_on_the_day_of_their_first_delivery(spark):
    folder = data_dir(FOLDER)
    con = over(replies=ingest.run_api_ingest(spark, folder), insert_requests=read_table(spark, folder, "insert_requests"))
    assert_same(ingest.run_ingest_status_daily(spark, folder), con, """
        SELECT CAST(first AS DATE), status, count(*), sum(rows_inserted)::BIGINT, sum(rows_rejected)::BIGINT
        FROM replies JOIN (SELECT request_id, min(received_at) AT TIME ZONE 'UTC' AS first FROM insert_requests GROUP BY 1) USING (request_id)
        GROUP BY ALL""")


def test_lag_quantiles_are_lags_near_their_rank(spark):
    folder = data_dir("sf0.1")
    hires = with_iso_timestamp(ingest.run_accepted_hires(spark, folder), only_valid=True).select("request_id", "hire_ts")
    lags = defaultdict(list)
    for caller, lag in over(hires=hires, insert_requests=read_table(spark, folder, "insert_requests")).execute("""
            SELECT caller, (epoch_us(received_at) - epoch_us(hire_ts)) / 3.6e9
            FROM hires JOIN (SELECT request_id, min_by(caller, received_at) AS caller, min(received_at) AS received_at
                             FROM insert_requests GROUP BY 1) USING (request_id)""").fetchall():
        lags[caller].append(lag)
    got = {r.caller: r for r in ingest.run_approx_hire_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for caller, values in lags.items():
        values.sort()
        n, row = len(values), got[caller]
        assert row.records == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, lag in enumerate(values, start=1) if math.isclose(lag, value, abs_tol=1e-6)]
            assert ranks and min(abs(i - math.ceil(q * n)) for i in ranks) <= max(1, 0.01 * n)


def test_daily_backup_covers_every_row_of_every_table(spark):
    got = [(r.table_name, r.seq, r.rows) for r in backup.run_backup_all(spark, data_dir(FOLDER)).orderBy("seq").collect()]
    assert got == [(name, seq, read_table(spark, data_dir(FOLDER), name).count())
                   for seq, name in enumerate(("departments", "hired_employees", "jobs"), start=1)]
