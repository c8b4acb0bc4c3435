"""Recovering tables: to any moment of their history, and with proof that a restored table is right."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.plans.backup import backup_all, restored_rows
from hirelake.plans.catalog import create_tables, load_tables_from_folder, replace_table
from hirelake.plans.history import VALUES, stored_history, table_rows
from hirelake.plans.ingest import HIRE_COLUMNS, accepted_hires
from hirelake.session import new_database, new_work_dir, written
from hirelake.sources.tables import read_table
from hirelake.specs import BACKUP_ORDER, HIRED_EMPLOYEES, TABLES

BACKUP_HOUR = 8
"""Daily backups run at this hour (UTC)."""


def column_checksums(rows: DataFrame) -> DataFrame:
    """(column_name, n_rows, n_nulls, checksum) per column, and for whole rows as '*'.

    A checksum adds up two 64-bit hashes of each value, so it depends on how often each value occurs but not on the
    order of rows, and partial sums merge. One pass covers all columns."""
    def entry(name: str, columns: list[str]):
        parts = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
        sums = [F.coalesce(F.sum(F.xxhash64(*salted).cast("decimal(38,0)")), F.lit(0)).cast("string")
                for salted in ((F.lit(1), *parts), (*parts, F.lit("end")))]
        nulls = F.lit(None).cast("bigint") if name == "*" else F.count_if(F.col(name).isNull())
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), nulls.alias("n_nulls"), F.concat_ws(":", *sums).alias("checksum"))

    entries = [entry(c, [c]) for c in rows.columns] + [entry("*", rows.columns)]
    return rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def compare_tables(live: DataFrame, restored: DataFrame) -> DataFrame:
    """(column_name, live_rows, restored_rows, live_nulls, restored_nulls, live_checksum, restored_checksum, same_values) per
    column and, as '*', for whole rows. Neither table is changed."""
    sides = [column_checksums(rows).toDF("column_name", f"{side}_rows", f"{side}_nulls", f"{side}_checksum")
             for side, rows in (("live", live), ("restored", restored.select(*live.columns)))]
    return (sides[0].join(sides[1], "column_name")
            .select("column_name", "live_rows", "restored_rows", "live_nulls", "restored_nulls", "live_checksum", "restored_checksum",
                    ((F.col("live_rows") == F.col("restored_rows")) & (F.col("live_checksum") == F.col("restored_checksum"))).alias("same_values")))


def verify_restore(spark: SparkSession, database: str, root: str) -> DataFrame:
    """Restore each table's newest backup below ``root`` to a new database and compare it with the live table of ``database``:
    the columns of :func:`compare_tables` after table_name."""
    target, _ = new_database(spark, "verify")
    create_tables(spark, target)
    compared = None
    for name in BACKUP_ORDER:
        rows, expected = restored_rows(spark, root, name)
        replace_table(spark, f"{target}.{name}", rows, expected_rows=expected)
        part = compare_tables(spark.table(f"{database}.{name}"), spark.table(f"{target}.{name}")).select(F.lit(name).alias("table_name"), "*")
        compared = part if compared is None else compared.unionAll(part)
    return compared


def last_backup_time(moment: dt.datetime) -> dt.datetime:
    """The latest daily backup time not after ``moment``."""
    today = moment.replace(hour=BACKUP_HOUR, minute=0, second=0, microsecond=0)
    return today if today <= moment else today - dt.timedelta(days=1)


def back_up_history(spark: SparkSession, records: DataFrame, loads: DataFrame, upload_lines: DataFrame, at: dt.datetime, root: str) -> None:
    """Back up the three tables as they stood after all calls up to and including ``at``."""
    database, _ = new_database(spark, "as_of_backup")
    create_tables(spark, database)
    rows = written(table_rows(records, loads, upload_lines, until=at).select("table_name", *VALUES), "state")
    for name, spec in TABLES.items():
        own = rows.where(F.col("table_name") == name)
        replace_table(spark, f"{database}.{name}", own.select(*[F.col(v).alias(c) for v, c in zip(VALUES, spec.columns)]))
    backup_all(spark, database, root, at.date())


def recover(spark: SparkSession, records: DataFrame, loads: DataFrame, upload_lines: DataFrame, root: str,
            backed_up_at: dt.datetime, until: dt.datetime) -> DataFrame:
    """The rows of the three tables at ``until``: (table_name, *VALUES), from the newest backup below ``root``, made at
    ``backed_up_at``, and the calls after it.

    A table that a load has replaced since starts from that load's file and needs no backup."""
    later = table_rows(records, loads, upload_lines, until=until, after=backed_up_at).select("table_name", *VALUES)
    since = loads.where((F.col("called_at") > F.lit(backed_up_at)) & (F.col("called_at") <= F.lit(until)))
    replaced = {r.table_name for r in since.select("table_name").distinct().collect()}
    for name in sorted(set(TABLES) - replaced):
        restored, _ = restored_rows(spark, root, name)
        columns = dict(zip(VALUES, TABLES[name].columns))
        missing = {"datetime": "string"}
        later = later.unionAll(restored.select(F.lit(name).alias("table_name"), *[
            (F.col(columns[v]) if v in columns else F.lit(None).cast(missing.get(v, "bigint"))).alias(v) for v in VALUES]))
    return later


# --- Runners over a folder of Parquet tables -------------------------------

def run_backup_restore_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the tables in ``folder``, let accepted API hires arrive in the live one, restore and compare."""
    database, _ = new_database(spark, "live")
    load_tables_from_folder(spark, database, folder)
    root = new_work_dir(spark, "verified-backups")
    backup_all(spark, database, root, dt.datetime.now(dt.timezone.utc).date())
    accepted_hires(read_table(spark, folder, "insert_requests")).select(*HIRE_COLUMNS).write.insertInto(f"{database}.{HIRED_EMPLOYEES.name}")
    return verify_restore(spark, database, root)


def run_point_in_time_recovery(spark: SparkSession, folder: str,
                               until: dt.datetime = dt.datetime(2022, 6, 30, 12, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The tables at ``until``, recovered from the last daily backup before it and the later calls."""
    history, root, at = stored_history(spark, folder), new_work_dir(spark, "daily-backups"), last_backup_time(until)
    back_up_history(spark, *history, at, root)
    return recover(spark, *history, root, at, until)
