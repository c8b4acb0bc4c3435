"""Daily backups and the report's history against a plain replay of the calls, day by day."""

import datetime as dt
import re

import pytest
from hirelake.plans import incremental_backup
from hirelake.session import new_work_dir
from tests.history_replay import replay

DAY = dt.timedelta(days=1)


def test_a_later_run_adds_only_new_backups_and_makes_up_for_late_calls(spark):
    # Made up: the second run knows one more row of the first day, and one that has gone again.
    def changes(*rows):
        return spark.createDataFrame([("jobs", dt.date(2022, 1, day), i, label, None, None, None, n) for day, i, label, n in rows],
                                     "table_name string, day date, id bigint, label string, datetime string, department_id bigint, job_id bigint, change bigint")
    root = new_work_dir(spark, "repeated-test")
    first = [(1, 1, "Clerk", 25_000), (3, 2, None, 1)]
    sizes = lambda: [tuple(r)[1:] for r in incremental_backup.backup_sizes(spark, root).orderBy("stamp").collect()]
    at = lambda day: dt.date(2022, 1, day)
    for _ in range(2):
        incremental_backup.back_up_changes(spark, changes(*first), root)
        assert sizes() == [(at(1), 25_000, 25_000, 0), (at(3), 25_001, 1, 0)]
    incremental_backup.back_up_changes(spark, changes(*first, (1, 3, "Cook", 1), (9, 1, "Clerk", -24_999)), root)
    assert sizes()[2:] == [(at(4), 25_002, 1, 0), (at(9), 3, 0, 24_999)]
    assert incremental_backup.restored_as_of(spark, root, "jobs", at(8)).count() == 25_002
    assert incremental_backup.restored_as_of(spark, root, "departments", at(8)).count() == 0
