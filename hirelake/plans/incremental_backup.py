"""Daily backups that store only what changed since the previous one.

A backup of a table holds each row that came or went, with ``change``, how many more copies of it there are than
in the backup before. The sum of all changes up to a day is the table on that day. Shards are named as those of full
backups are, but a root holds backups of one kind only: restoring a full backup reads just the newest.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.timeutil import MICROS_PER_HOUR, utc_wallclock
from hirelake.plans.backup import claim_run, complete_shards, list_backup_files, publish_shards
from hirelake.plans.history import VALUES, row_changes, stored_history
from hirelake.plans.recovery import BACKUP_HOUR
from hirelake.session import new_work_dir, written
from hirelake.sources.avro import read_avro, write_avro
from hirelake.sources.files import Files
from hirelake.specs import BACKUP_ORDER, TABLES

COPIES_AT_ONCE = 10_000
"""Copies of one row are made in lists of this length, so that no row needs much memory."""


def backup_day(called_at: Column) -> Column:
    """The date of the first daily backup that includes a call; one at the very moment of a backup is in it."""
    to_midnight = (24 - BACKUP_HOUR) * MICROS_PER_HOUR - 1
    return F.to_date(F.timestamp_add("MICROSECOND", F.lit(to_midnight), utc_wallclock(called_at)))


def stored_changes(spark: SparkSession, root: str, name: str, until: dt.date | None = None) -> DataFrame:
    """(stamp, the table's columns, change) of every complete backup of table ``name`` below ``root``, up to ``until``."""
    folder = f"backups/{name}"
    if not Files(spark, root).exists(f"{root}/{folder}"):
        return spark.createDataFrame([], f"stamp date, {TABLES[name].ddl()}, change bigint")
    shards = complete_shards(list_backup_files(spark, root, folder))
    if until is not None:
        shards = shards.where(F.col("stamp") <= F.lit(until))
    rows = read_avro(spark, f"{root}/{folder}").select("*", F.col("_metadata.file_name").alias("file"))
    return (rows.join(shards.select(F.substring_index("path", "/", -1).alias("file"), "stamp"), "file")
            .select("stamp", *TABLES[name].columns, "change"))


def back_up_changes(spark: SparkSession, changes: DataFrame, root: str) -> None:
    """Write the backups that ``changes`` (:func:`~hirelake.plans.history.row_changes`) asks for and ``root`` lacks.

    Earlier backups are never touched. If calls of days already backed up have arrived since, the next backup makes up
    for them. Backups are completed in order of their dates, so a run that was cut off can be repeated."""
    root = root.rstrip("/")
    files = Files(spark, root)
    for name in BACKUP_ORDER:
        columns = TABLES[name].columns
        new = changes.where(F.col("table_name") == name).select(
            F.col("day").alias("stamp"), *[F.col(v).alias(c) for v, c in zip(VALUES, columns)], "change")
        stored = stored_changes(spark, root, name)
        last = stored.agg(F.max("stamp")).first()[0]
        if last is not None:
            following = F.lit(last + dt.timedelta(days=1))
            new = (new.withColumn("stamp", F.greatest("stamp", following))
                   .unionAll(stored.select(following, *columns, -F.col("change")))
                   .groupBy("stamp", *columns).agg(F.sum("change").alias("change")).where("change <> 0"))
        new = written(new, "backup-changes")
        staging = f"{root}/staging/{name}-{uuid.uuid4().hex}"
        # Ranges of dates and hashes: small days share a task, a day with a large load is split.
        write_avro(new.repartitionByRange("stamp", F.xxhash64(*columns)), staging, "stamp")
        for day in new.groupBy("stamp").count().orderBy("stamp").collect():
            run = claim_run(spark, root, name, day.stamp)
            publish_shards(files, f"{staging}/stamp={day.stamp}", root, name, day.stamp, run, day["count"])
        files.remove_folder(staging)


def restored_as_of(spark: SparkSession, root: str, name: str, day: dt.date) -> DataFrame:
    """Table ``name`` as its daily backup of ``day`` found it, each row as often as it occurred."""
    columns = TABLES[name].columns
    rows = stored_changes(spark, root, name, day).groupBy(*columns).agg(F.sum("change").alias("copies")).where("copies > 0")
    parts = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE))))
    in_part = F.least(F.col("copies") - F.col("start"), F.lit(COPIES_AT_ONCE)).cast("int")
    return parts.withColumn("copy", F.explode(F.array_repeat(F.lit(1), in_part))).select(*columns)


def backup_sizes(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, stamp, rows, added, removed) per backup below ``root``: the table's row count then, and how many row
    copies came and went since the backup before."""
    sizes = None
    for name in BACKUP_ORDER:
        part = (stored_changes(spark, root, name).groupBy(F.lit(name).alias("table_name"), "stamp")
                .agg(F.sum(F.greatest("change", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("removed")))
        sizes = part if sizes is None else sizes.unionAll(part)
    rows = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("table_name").orderBy("stamp"))
    return sizes.select("table_name", "stamp", rows.alias("rows"), "added", "removed")


def run_incremental_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Make every daily backup of the call history in ``folder``."""
    root = new_work_dir(spark, "incremental-backups")
    back_up_changes(spark, written(row_changes(*stored_history(spark, folder), backup_day), "row-changes"), root)
    return backup_sizes(spark, root)
