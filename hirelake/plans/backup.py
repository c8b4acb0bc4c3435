"""Backups of the tables to dated Avro files, and restores.

Layout. A backup is a set of shards named ``backups/{t}/{t}_{yyyyMMdd}_{12 digits}.avro``, all of one
table and date stamp, in a bucket or folder. Writing, listing and restoring use the same names.

Writing. ``backup_table`` writes a table's rows to a staging folder, one shard per task, and then
moves the shards to their names. Each backup of a date claims a number of its own, which begins the
shard numbers, so a second backup on the same date never overwrites the first. A small ``.complete``
object with the row count comes last; shards of a backup without it are never restored.

Choosing. A bucket listing has one row per object (path, created, size_bytes). A backup's time is its
latest shard's creation time. The newest backup is chosen by that time, not by the date in the name,
and every shard of it is restored. Buckets that other tools fill have no ``.complete`` objects; there
all shards of a stamp count as one backup.

The listing queries are small aggregations over the listing; only the chosen backup's paths ever
reach the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.timeutil import instant_micros, utc_month
from hirelake.sources.avro import read_avro, write_avro
from hirelake.sources.files import Files
from hirelake.sources.tables import read_table
from hirelake.specs import BACKUP_ORDER

SHARD_RE = r"^backups/(departments|hired_employees|jobs)/\1_(\d{8})_(\d{12})\.avro\z"
COMPLETE_RE = r"^backups/([a-z_]+)/\1_(\d{8})_(\d{4})\.(\d+)-rows\.complete\z"
RUN_SHARDS = 100_000_000
"""Shards that one backup of a date may have; its number times this begins its shard numbers."""
TABLE_PREFIX_RE = r"^backups/(departments|hired_employees|jobs)/"


def parse_listing(objects: DataFrame) -> DataFrame:
    """Objects under one of the tables' folders, with table_name, is_shard,
    stamp (DATE) and shard (BIGINT); stamp and shard are NULL for objects
    that are not shards."""
    path = F.col("path")
    table = F.regexp_extract(path, TABLE_PREFIX_RE, 1)
    stamp_text = F.regexp_extract(path, SHARD_RE, 2)
    stamp = F.to_date(F.try_make_timestamp_ntz(
        F.substring(stamp_text, 1, 4).cast("int"), F.substring(stamp_text, 5, 2).cast("int"),
        F.substring(stamp_text, 7, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0)))
    is_shard = path.rlike(SHARD_RE) & stamp.isNotNull()
    return (objects.where(path.rlike(TABLE_PREFIX_RE))
            .select(table.alias("table_name"), "path", "created", "size_bytes",
                    is_shard.alias("is_shard"),
                    F.when(is_shard, stamp).alias("stamp"),
                    F.when(is_shard, F.regexp_extract(path, SHARD_RE, 3).cast("bigint"))
                    .alias("shard")))


def list_backups(objects: DataFrame) -> DataFrame:
    """(table_name, path, created, size_bytes, is_shard, stamp, shard)."""
    return parse_listing(objects)


def shards(objects: DataFrame) -> DataFrame:
    return parse_listing(objects).where("is_shard")


def backups(objects: DataFrame) -> DataFrame:
    """One row per backup (table_name, stamp) with its time, shard count and size."""
    return (shards(objects).groupBy("table_name", "stamp")
            .agg(F.max("created").alias("backup_time"), F.count(F.lit(1)).alias("shards"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


def _newest(candidates: DataFrame) -> DataFrame:
    key = F.struct("backup_time", "stamp")
    return (candidates.groupBy("table_name")
            .agg(F.max_by(F.struct("stamp", "backup_time", "shards", "total_bytes"), key)
                 .alias("b"))
            .select("table_name", "b.stamp", "b.shards", "b.total_bytes", "b.backup_time"))


def latest_backup(objects: DataFrame) -> DataFrame:
    """Every shard of each table's newest backup:
    (table_name, stamp, path, created, backup_time)."""
    chosen = _newest(backups(objects)).select("table_name", "stamp", "backup_time")
    return (shards(objects).join(chosen, ["table_name", "stamp"])
            .select("table_name", "stamp", "path", "created", "backup_time"))


def restore_point_as_of(objects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per table, the newest backup completed by ``as_of`` (UTC):
    (table_name, stamp, shards, total_bytes, backup_time)."""
    limit = int((as_of.replace(tzinfo=dt.timezone.utc) if as_of.tzinfo is None else as_of)
                .timestamp() * 1_000_000)
    done = backups(objects).where(instant_micros(F.col("backup_time")) <= F.lit(limit))
    return _newest(done)


def backup_integrity_check(objects: DataFrame) -> DataFrame:
    """Per backup: shard count and numbering, empty shards, bytes and the
    spread of write times; late_copy when written over 2 days after its date."""
    s = shards(objects)
    out = (s.groupBy("table_name", "stamp")
           .agg(F.count(F.lit(1)).alias("shards"), F.max("shard").alias("max_shard"),
                F.min("shard").alias("min_shard"),
                F.count_distinct("shard").alias("distinct_shards"),
                F.count_if(F.col("size_bytes") == 0).alias("empty_shards"),
                F.sum("size_bytes").cast("bigint").alias("total_bytes"),
                F.min("created").alias("first_created"), F.max("created").alias("last_created")))
    span = ((instant_micros(F.col("last_created")) - instant_micros(F.col("first_created")))
            / F.lit(1_000_000)).cast("bigint")
    stamp_start = F.unix_date(F.col("stamp")).cast("bigint") * F.lit(86_400_000_000)
    late = instant_micros(F.col("last_created")) > stamp_start + F.lit(2 * 86_400_000_000)
    contiguous = ((F.col("min_shard") == 0) & (F.col("max_shard") == F.col("shards") - 1)
                  & (F.col("distinct_shards") == F.col("shards")))
    return out.select("table_name", "stamp", "shards", "max_shard", contiguous.alias("contiguous"),
                      "empty_shards", "total_bytes", "first_created", "last_created",
                      span.alias("span_seconds"), late.alias("late_copy"))


def backup_gaps(objects: DataFrame) -> DataFrame:
    """(table_name, day): days between a table's first and last backup stamp
    with no backup. Each table's calendar is generated from its own range
    (a few hundred days), then the stamps are removed with an anti join."""
    b = backups(objects).select("table_name", "stamp")
    span = b.groupBy("table_name").agg(F.min("stamp").alias("lo"), F.max("stamp").alias("hi"))
    days = span.select("table_name", F.explode(F.sequence("lo", "hi")).alias("day"))
    return days.join(b.withColumnRenamed("stamp", "day"), ["table_name", "day"], "left_anti")


def backup_storage_by_month(objects: DataFrame) -> DataFrame:
    """(table_name, month, objects, backups, total_bytes) by month of creation."""
    return (shards(objects)
            .groupBy("table_name", utc_month(F.col("created")).alias("month"))
            .agg(F.count(F.lit(1)).alias("objects"), F.count_distinct("stamp").alias("backups"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


# --- Writing and restoring backups -----------------------------------------

def claim_run(spark: SparkSession, root: str, name: str, as_of: dt.date) -> int:
    """A number that no other backup of table ``name`` and this date has."""
    files = Files(spark, root)
    return next(i for i in range(RUN_SHARDS) if files.create_new(f"{root}/backups/{name}/{name}_{as_of:%Y%m%d}_{i:04d}.started"))


def publish_shards(files: Files, staging: str, root: str, name: str, as_of: dt.date, run: int, rows: int) -> None:
    """Move the Avro files in ``staging`` to their names as shards of backup number ``run``, then mark it complete."""
    stem = f"{root}/backups/{name}/{name}_{as_of:%Y%m%d}"
    for i, shard in enumerate(files.names(staging, ".avro")):
        files.move(f"{staging}/{shard}", f"{stem}_{run * RUN_SHARDS + i:012d}.avro")
    files.write_text(f"{stem}_{run:04d}.{rows}-rows.complete", "complete\n")


def backup_table(spark: SparkSession, table: str, root: str, as_of: dt.date,
                 name: str | None = None) -> DataFrame:
    """Back up every row of catalog table ``table`` to a new dated backup below ``root``.

    Returns one row (table_name, as_of, rows). ``name`` is the table name
    used in the backup path (the table's own name by default).
    """
    from pyspark.sql import Observation
    name = name or table.split(".")[-1]
    root = root.rstrip("/")
    files, run = Files(spark, root), claim_run(spark, root, name, as_of)
    staging = f"{root}/staging/{name}-{uuid.uuid4().hex}"
    observed = Observation(f"backup-{uuid.uuid4().hex}")
    write_avro(spark.table(table).observe(observed, F.count(F.lit(1)).alias("rows")), staging)
    rows = int(observed.get["rows"])
    publish_shards(files, staging, root, name, as_of, run, rows)
    files.remove_folder(staging)
    return spark.createDataFrame([(name, as_of, rows)],
                                 "table_name string, as_of date, rows bigint")


def backup_all(spark: SparkSession, database: str, root: str, as_of: dt.date) -> DataFrame:
    """Back up departments, hired_employees and jobs in that order; the first
    failure stops the run, earlier backups stay. Returns
    (table_name, seq, as_of, rows)."""
    out = []
    for seq, table in enumerate(BACKUP_ORDER, start=1):
        r = backup_table(spark, f"{database}.{table}", root, as_of).first()
        out.append((r.table_name, seq, r.as_of, r.rows))
    return spark.createDataFrame(out, "table_name string, seq int, as_of date, rows bigint")


def list_backup_files(spark: SparkSession, bucket_root: str, prefix: str = "backups") -> DataFrame:
    """(path, created, size_bytes) for every object under
    ``{bucket_root}/{prefix}``, with paths relative to ``bucket_root``, as
    the listing queries expect. Only file metadata is read, never content.
    Spark reports modification time, so copying objects changes it."""
    root = bucket_root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{root}/{prefix}").select("path", "modificationTime", "length"))
    # Spark gives full paths; what follows the last "{root}/" is the object's name.
    relative = F.concat(F.lit(f"{prefix}/"), F.substring_index("path", f"{root.split(':')[-1]}/{prefix}/", -1))
    return files.select(relative.alias("path"), F.col("modificationTime").alias("created"),
                        F.col("length").alias("size_bytes"))


def complete_shards(objects: DataFrame) -> DataFrame:
    """The shards that belong to a complete backup: (table_name, stamp, shard, path, created, size_bytes, expected_rows).

    Of several backups of one date, the last complete one counts. Where a table has no ``.complete`` objects, all its
    shards do, and ``expected_rows`` is null."""
    found = [F.regexp_extract("path", COMPLETE_RE, i) for i in range(1, 5)]
    marks = (objects.where(F.col("path").rlike(COMPLETE_RE))
             .select(found[0].alias("table_name"), F.to_date(found[1], "yyyyMMdd").alias("stamp"), found[2].cast("bigint").alias("run"), found[3].cast("bigint").alias("expected_rows")))
    last = marks.groupBy("table_name", "stamp").agg(F.max("run").alias("run"), F.max_by("expected_rows", "run").alias("expected_rows"))
    marked = marks.select("table_name").distinct().withColumn("marked", F.lit(True))
    run = F.floor(F.col("shard") / RUN_SHARDS)
    return (shards(objects).join(last, ["table_name", "stamp"], "left").join(marked, "table_name", "left")
            .where((run == F.col("run")) | F.col("marked").isNull())
            .select("table_name", "stamp", "shard", "path", "created", "size_bytes", "expected_rows"))


def restored_rows(spark: SparkSession, root: str, name: str, objects: DataFrame | None = None) -> tuple[DataFrame, int | None]:
    """The rows of the newest complete backup of table ``name`` below ``root``, from every shard of it, and how many there
    must be (None if the backup doesn't say). ``objects`` is the bucket's listing, made here by default.
    Only the chosen shards' names reach the driver. Raises if there is no backup."""
    objects = list_backup_files(spark, root) if objects is None else objects
    complete = complete_shards(objects).where(F.col("table_name") == name)
    newest = _newest(complete.groupBy("table_name", "stamp").agg(F.max("created").alias("backup_time"), F.count(F.lit(1)).alias("shards"),
                                                                F.sum("size_bytes").alias("total_bytes")))
    chosen = complete.join(newest.select("stamp"), "stamp").select("path", "expected_rows").collect()
    if not chosen:
        raise FileNotFoundError(f"no complete backup of {name} under {root}")
    return read_avro(spark, [f"{root.rstrip('/')}/{r.path}" for r in chosen]), chosen[0].expected_rows


def restore_table(spark: SparkSession, table: str, root: str, mode: str = "append",
                  name: str | None = None, objects: DataFrame | None = None) -> int:
    """Restore catalog table ``table`` from its newest complete backup.

    ``mode="append"`` adds the backup's rows to the table (the table is
    created if missing); ``mode="replace"`` swaps the table's rows for them
    atomically, keeping its properties. Raises if the table has no backup, and before
    it changes the table if the shards don't hold as many rows as were backed up.
    Returns the number of rows restored.
    """
    from hirelake.plans.catalog import replace_table
    rows, expected = restored_rows(spark, root, name or table.split(".")[-1], objects)
    found = rows.count()
    if expected is not None and found != expected:
        raise ValueError(f"{found} rows instead of {expected}; {table} is unchanged")
    if mode == "replace":
        replace_table(spark, table, rows, expected_rows=found)
    elif mode == "append":
        if spark.catalog.tableExists(table):
            rows.select(*spark.table(table).columns).write.insertInto(table)
        else:
            rows.write.saveAsTable(table)
    else:
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    return found


# --- Runners over a folder of Parquet tables -------------------------------

def _objects(spark, folder):
    return read_table(spark, folder, "backup_objects")


def run_list_backups(spark, folder: str) -> DataFrame:
    return list_backups(_objects(spark, folder))


def run_latest_backup(spark, folder: str) -> DataFrame:
    return latest_backup(_objects(spark, folder))


def run_restore_point_as_of(spark, folder: str,
                            as_of: dt.datetime = dt.datetime(2022, 6, 30, 12, 0)) -> DataFrame:
    return restore_point_as_of(_objects(spark, folder), as_of)


def run_backup_integrity_check(spark, folder: str) -> DataFrame:
    return backup_integrity_check(_objects(spark, folder))


def run_backup_gaps(spark, folder: str) -> DataFrame:
    return backup_gaps(_objects(spark, folder))


def run_backup_storage_by_month(spark, folder: str) -> DataFrame:
    return backup_storage_by_month(_objects(spark, folder))


def _loaded_database(spark, folder: str, purpose: str,
                     tables: tuple[str, ...] = BACKUP_ORDER) -> tuple[str, str]:
    from hirelake.plans.catalog import load_tables_from_folder
    from hirelake.session import new_database, new_work_dir
    database, _ = new_database(spark, purpose)
    load_tables_from_folder(spark, database, folder, tables)
    return database, new_work_dir(spark, f"{purpose}-backups")


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def run_backup_table(spark, folder: str) -> DataFrame:
    database, root = _loaded_database(spark, folder, "backup", ("hired_employees",))
    return backup_table(spark, f"{database}.hired_employees", root, _today())


def run_backup_all(spark, folder: str) -> DataFrame:
    database, root = _loaded_database(spark, folder, "backupall")
    return backup_all(spark, database, root, _today())


def _roundtrip(spark, folder: str, mode: str) -> DataFrame:
    database, root = _loaded_database(spark, folder, f"restore{mode}", ("hired_employees",))
    table = f"{database}.hired_employees"
    backup_table(spark, table, root, _today())
    restore_table(spark, table, root, mode=mode)
    return spark.table(table)


def run_restore_append_roundtrip(spark, folder: str) -> DataFrame:
    return _roundtrip(spark, folder, "append")


def run_restore_replace_roundtrip(spark, folder: str) -> DataFrame:
    return _roundtrip(spark, folder, "replace")


# --- Reference SQL (DuckDB) stating what each listing query returns --------

SHARDS_SQL = r"""
shards AS (
  SELECT path, created, size_bytes, t AS table_name,
         CAST(strptime(stamp_text, '%Y%m%d') AS DATE) AS stamp, CAST(shard_text AS BIGINT) AS shard
  FROM (SELECT *, regexp_extract(path, '^backups/([a-z_]+)/', 1) AS t,
               regexp_extract(path, '_(\d{8})_(\d{12})\.avro$', 1) AS stamp_text,
               regexp_extract(path, '_(\d{8})_(\d{12})\.avro$', 2) AS shard_text
        FROM backup_objects)
  WHERE t IN ('departments', 'hired_employees', 'jobs')
    AND path = 'backups/' || t || '/' || t || '_' || stamp_text || '_' || shard_text || '.avro'
    AND stamp_text <> '' AND try_strptime(stamp_text, '%Y%m%d') IS NOT NULL
    AND strftime(try_strptime(stamp_text, '%Y%m%d'), '%Y%m%d') = stamp_text),
backups AS (
  SELECT table_name, stamp, max(created) AS backup_time, count(*) AS shards,
         sum(size_bytes)::BIGINT AS total_bytes
  FROM shards GROUP BY 1, 2)"""

LIST_BACKUPS_SQL = "WITH" + SHARDS_SQL + r"""
SELECT regexp_extract(o.path, '^backups/(departments|hired_employees|jobs)/', 1) AS table_name,
       o.path, o.created, o.size_bytes, s.path IS NOT NULL AS is_shard, s.stamp, s.shard
FROM backup_objects o LEFT JOIN shards s USING (path)
WHERE regexp_matches(o.path, '^backups/(departments|hired_employees|jobs)/')"""

LATEST_BACKUP_SQL = "WITH" + SHARDS_SQL + r""",
chosen AS (SELECT table_name, stamp, backup_time FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY backup_time DESC, stamp DESC) AS rn
  FROM backups) WHERE rn = 1)
SELECT s.table_name, s.stamp, s.path, s.created, c.backup_time
FROM shards s JOIN chosen c USING (table_name, stamp)"""

BACKUP_INTEGRITY_CHECK_SQL = "WITH" + SHARDS_SQL + r"""
SELECT table_name, stamp, count(*) AS shards, max(shard) AS max_shard,
       min(shard) = 0 AND max(shard) = count(*) - 1 AND count(DISTINCT shard) = count(*)
         AS contiguous,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_shards, sum(size_bytes)::BIGINT AS total_bytes,
       min(created) AS first_created, max(created) AS last_created,
       CAST(epoch(max(created)) - epoch(min(created)) AS BIGINT) AS span_seconds,
       max(created) > CAST(stamp AS TIMESTAMP) + INTERVAL 2 DAY AS late_copy
FROM shards GROUP BY table_name, stamp"""

BACKUP_GAPS_SQL = "WITH" + SHARDS_SQL + r""",
span AS (SELECT table_name, min(stamp) AS lo, max(stamp) AS hi FROM backups GROUP BY 1),
days AS (SELECT table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM span)
SELECT d.table_name, d.day FROM days d
WHERE NOT EXISTS (SELECT 1 FROM backups b WHERE b.table_name = d.table_name AND b.stamp = d.day)"""

BACKUP_STORAGE_BY_MONTH_SQL = "WITH" + SHARDS_SQL + r"""
SELECT table_name, CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS objects,
       count(DISTINCT stamp) AS backups, sum(size_bytes)::BIGINT AS total_bytes
FROM shards GROUP BY 1, 2"""

RESTORE_POINT_AS_OF_SQL = "WITH" + SHARDS_SQL + r"""
SELECT table_name, stamp, shards, total_bytes, backup_time FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY backup_time DESC, stamp DESC) AS rn
  FROM backups WHERE backup_time <= TIMESTAMPTZ '2022-06-30 12:00:00+00') WHERE rn = 1"""
