import datetime as dt

import pytest

from hirelake.plans import backup
from tests.conftest import data_dir
from tests.oracle import duck

UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


@pytest.fixture(scope="module")
def listing(spark):
    rows = [
        ("backups/jobs/jobs_20240501_000000000000.avro", ts(2024, 5, 1, 8), 10),
        ("backups/jobs/jobs_20240502_000000000000.avro", ts(2024, 5, 2, 8), 10),
        ("backups/jobs/jobs_20240502_000000000001.avro", ts(2024, 5, 2, 8, 0, 1), 0),
        ("backups/departments/departments_20240501_000000000000.avro", ts(2024, 5, 3, 9), 5),
        ("backups/departments/departments_20240502_000000000000.avro", ts(2024, 5, 2, 8), 5),
        ("backups/jobs_legacy/jobs_20240503_000000000000.avro", ts(2024, 5, 3, 8), 5),
        ("backups/jobs/jobs_20240504_000000000000.tmp", ts(2024, 5, 4, 8), 5),
        ("backups/jobs/jobs_20240230_000000000000.avro", ts(2024, 5, 4, 8), 5),
        ("backups/jobs/README", ts(2024, 5, 4, 8), 5),
        ("backups/jobs/jobs_20240504_000000000002.avro", ts(2024, 5, 4, 9), 5),
    ]
    return spark.createDataFrame(rows, "path string, created timestamp, size_bytes bigint")


def test_latest_backup_by_creation_time(listing):
    got = sorted((r.table_name, str(r.stamp), r.path) for r in backup.latest_backup(listing).collect())
    assert got == [
        ("departments", "2024-05-01", "backups/departments/departments_20240501_000000000000.avro"),
        ("jobs", "2024-05-04", "backups/jobs/jobs_20240504_000000000002.avro")]


def test_restore_point(listing):
    got = {r.table_name: (str(r.stamp), r.shards, r.total_bytes)
           for r in backup.restore_point_as_of(listing, dt.datetime(2024, 5, 2, 12)).collect()}
    assert got == {"departments": ("2024-05-02", 1, 5), "jobs": ("2024-05-02", 2, 10)}


def test_listing_and_integrity(listing):
    rows = {r.path: r for r in backup.list_backups(listing).collect()}
    assert "backups/jobs_legacy/jobs_20240503_000000000000.avro" not in rows
    assert rows["backups/jobs/README"].is_shard is False
    assert rows["backups/jobs/jobs_20240230_000000000000.avro"].is_shard is False
    checks = {(r.table_name, str(r.stamp)): r for r in backup.backup_integrity_check(listing).collect()}
    assert checks[("jobs", "2024-05-02")].contiguous and checks[("jobs", "2024-05-02")].empty_shards == 1
    assert not checks[("jobs", "2024-05-04")].contiguous
    assert checks[("departments", "2024-05-01")].late_copy
    gaps = sorted((r.table_name, str(r.day)) for r in backup.backup_gaps(listing).collect())
    assert gaps == [("jobs", "2024-05-03")]


def test_listing_on_table_matches_sql(spark):
    folder = data_dir("sf0.001")
    con = duck(folder)
    got = {r.path for r in backup.run_list_backups(spark, folder).collect()}
    want = {r[0] for r in con.execute(
        "SELECT path FROM backup_objects WHERE regexp_matches(path, "
        "'^backups/(departments|hired_employees|jobs)/')").fetchall()}
    assert got == want
