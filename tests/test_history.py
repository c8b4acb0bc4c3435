"""The call history against a plain replay, one call after the other."""

import datetime as dt

import pytest

from hirelake.plans import recovery
from tests.conftest import data_dir
from tests.history_replay import replay

UTC = dt.timezone.utc


def test_checksums_tell_bags_of_rows_apart(spark):
    # Made up: repeats, nulls and swapped values.
    table = lambda *rows: spark.createDataFrame(rows, "id bigint, job string")
    live = table((1, "a"), (1, "a"), (2, None))
    same = {r.column_name: r.same_values for r in recovery.compare_tables(live, table((2, None), (1, "a"), (1, "a"))).collect()}
    assert same == {"id": True, "job": True, "*": True}
    for other, column in ((table((1, "a"), (2, "a"), (2, None)), "id"), (table((1, None), (1, "a"), (2, "a")), "*"), (table((1, "a"), (1, "a"), (2, "")), "job")):
        assert not {r.column_name: r.same_values for r in recovery.compare_tables(live, other).collect()}[column]
    assert recovery.compare_tables(table(), table()).where("same_values").count() == 3


def test_restored_tables_equal_the_live_ones_but_for_later_hires(spark):
    got = {(r.table_name, r.column_name): r for r in recovery.run_backup_restore_verification(spark, data_dir()).collect()}
    assert len(got) == 3 + 3 + 6
    assert all(r.same_values for (table, _), r in got.items() if table != "hired_employees")
    assert not got["hired_employees", "*"].same_values and got["hired_employees", "*"].live_rows > got["hired_employees", "*"].restored_rows
