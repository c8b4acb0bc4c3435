"""CSV load service: route uploaded files to their fixed schema, check
them, and replace tables with their rows.

A load request names an uploaded file and a target table. Requests run in
requested_at order (ties by request_id) and each ends in one outcome, the
first that applies:

* 'unknown_file_type' - the file name routes to no schema;
* 'file_missing'      - no line of the file was uploaded;
* 'bad_target'        - the target is not one of the three tables;
* 'schema_mismatch'   - the file's schema is not the target's;
* 'bad_row'           - the file holds a bad line (fail-fast load);
* 'loaded'            - the target now holds exactly the file's good rows.

No outcome depends on what the tables held before, so outcomes are one
declarative pass over the requests and the per-file checks. A table's final
content is that of its last 'loaded' request; failed requests never touch a
table. Tables are replaced atomically (new folder, then repoint), so their
properties survive and a failure part-way leaves the former rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.sources.csv_lines import (parse_lines, read_csv_file, route, routed_lines,
                                        typed_rows)
from hirelake.functions.timeutil import utc_month
from hirelake.session import written
from hirelake.sources.tables import read_table
from hirelake.specs import HIRED_EMPLOYEES, TABLES

RUN_ORDER = ("requested_at", "request_id")


def csv_route_files(load_requests: DataFrame) -> DataFrame:
    """(file_name, schema, routable, n_requests) per requested file."""
    return (load_requests.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_requests"))
            .select("file_name", route(F.col("file_name")).alias("schema"),
                    route(F.col("file_name")).isNotNull().alias("routable"), "n_requests"))


def csv_parse_lines(upload_lines: DataFrame) -> DataFrame:
    """(file_name, line_no, schema, status, fields) per line of a routable file."""
    return routed_lines(upload_lines).select("file_name", "line_no", "schema", "status", "fields")


def file_checks(upload_lines: DataFrame) -> DataFrame:
    """Per uploaded file: data rows, bad lines and the first bad line.

    One scan and one partial aggregate over the lines; only one small row
    per file and task reaches the shuffle. Lines of files whose name routes
    to no schema are counted as present but not judged.
    """
    lines = upload_lines.withColumn("schema", route(F.col("file_name")))
    parsed = parse_lines(lines)
    routed = F.col("schema").isNotNull()
    bad = routed & ~F.col("status").isin("ok", "blank")
    return (parsed.groupBy("file_name")
            .agg(F.count_if(routed & (F.col("status") == "ok")).alias("data_rows"),
                 F.count_if(bad).alias("bad_lines"),
                 F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line")))


def csv_file_check(load_requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Whether a fail-fast load of each requested file would succeed."""
    files = load_requests.select("file_name").distinct()
    checks = file_checks(upload_lines).withColumn("uploaded", F.lit(True))
    j = files.join(checks, "file_name", "left")
    schema = route(F.col("file_name"))
    uploaded = F.coalesce(F.col("uploaded"), F.lit(False))
    zero = F.lit(0).cast("bigint")
    data_rows = F.coalesce(F.col("data_rows"), zero)
    bad_lines = F.coalesce(F.col("bad_lines"), zero)
    return j.select(
        "file_name", schema.alias("schema"), uploaded.alias("uploaded"),
        F.when(schema.isNotNull(), data_rows).otherwise(zero).alias("data_rows"),
        F.when(schema.isNotNull(), bad_lines).otherwise(zero).alias("bad_lines"),
        F.when(schema.isNotNull(), F.col("first_bad_line")).alias("first_bad_line"),
        (uploaded & schema.isNotNull() & (bad_lines == 0)).alias("loadable"))


def load_outcomes(load_requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Every load request with its schema, outcome and rows loaded, plus
    caller and requested_at."""
    checks = csv_file_check(load_requests, upload_lines).drop("schema")
    j = load_requests.join(checks, "file_name", "left")
    schema = route(F.col("file_name"))
    outcome = (F.when(schema.isNull(), "unknown_file_type")
               .when(~F.col("uploaded"), "file_missing")
               .when(~F.col("table_id").isin(*TABLES), "bad_target")
               .when(schema != F.col("table_id"), "schema_mismatch")
               .when(F.col("bad_lines") > 0, "bad_row")
               .otherwise("loaded"))
    return j.select("request_id", "caller", "requested_at", "file_name", "table_id",
                    schema.alias("schema"), outcome.alias("outcome"),
                    F.when(outcome == "loaded", F.col("data_rows")).alias("rows_loaded"))


def csv_truncate_load_outcomes(load_requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """(request_id, file_name, table_id, schema, outcome, rows_loaded) in run order."""
    return (load_outcomes(load_requests, upload_lines)
            .orderBy(*RUN_ORDER)
            .select("request_id", "file_name", "table_id", "schema", "outcome", "rows_loaded"))


def last_loaded(outcomes: DataFrame) -> DataFrame:
    """(table_id, request_id, file_name) of each table's last 'loaded' request."""
    key = F.struct("requested_at", "request_id")
    return (outcomes.where(F.col("outcome") == "loaded")
            .groupBy("table_id")
            .agg(F.max_by(F.struct("request_id", "file_name"), key).alias("last"))
            .select("table_id", "last.request_id", "last.file_name"))


def final_table_rows(outcomes: DataFrame, upload_lines: DataFrame, table: str) -> DataFrame:
    """The rows ``table`` holds after all requests: its last loaded file's
    good rows with source_file and line_no."""
    last = last_loaded(outcomes).where(F.col("table_id") == table).select("file_name")
    lines = upload_lines.join(last, "file_name", "left_semi")
    rows = typed_rows(routed_lines(lines), table)
    return rows.withColumnRenamed("file_name", "source_file")


def csv_load_replay_hires(load_requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Content of hired_employees after replaying all load requests."""
    outcomes = load_outcomes(load_requests, upload_lines)
    return final_table_rows(outcomes, upload_lines, HIRED_EMPLOYEES.name)


def apply_loads(spark: SparkSession, database: str, outcomes: DataFrame,
                upload_lines: DataFrame) -> list[str]:
    """Replace each table that got a 'loaded' request with its last load.

    Returns the names of the replaced tables.
    """
    from hirelake.plans.catalog import create_tables, replace_table
    create_tables(spark, database)
    targets = [r.table_id for r in last_loaded(outcomes).select("table_id").collect()]
    for table in targets:
        rows = final_table_rows(outcomes, upload_lines, table).drop("source_file", "line_no")
        replace_table(spark, f"{database}.{table}", rows)
    return targets


def csv_truncate_load(spark: SparkSession, load_requests: DataFrame, upload_lines: DataFrame,
                      database: str) -> DataFrame:
    """Run every load request against ``database`` and return the outcomes.

    Outcomes are computed once and stored; the tables are then replaced from
    their last successful load.
    """
    outcomes = written(load_outcomes(load_requests, upload_lines), "load-outcomes")
    apply_loads(spark, database, outcomes, upload_lines)
    return (outcomes.orderBy(*RUN_ORDER)
            .select("request_id", "file_name", "table_id", "schema", "outcome", "rows_loaded"))


def csv_load_outcome_summary(load_requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """(table_id, outcome, requests, rows_loaded, callers)."""
    return (load_outcomes(load_requests, upload_lines)
            .groupBy("table_id", "outcome")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
                 F.count_distinct("caller").alias("callers")))


def csv_quarantine_lines(load_requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Parsed lines of every uploaded, routable, requested file (once per file)."""
    files = load_requests.select("file_name").distinct()
    lines = upload_lines.join(files, "file_name", "left_semi")
    return routed_lines(lines)


def csv_quarantine(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, schema, reason, line) for every bad line."""
    return (parsed.where(~F.col("status").isin("ok", "blank"))
            .select("file_name", "line_no", "schema", F.col("status").alias("reason"), "line"))


def csv_quarantine_load(spark: SparkSession, load_requests: DataFrame, upload_lines: DataFrame,
                        database: str) -> DataFrame:
    """Lenient load: good rows go to typed staging tables per schema (with
    source file and line), bad lines to a quarantine table with their reason.
    Returns the quarantine table."""
    parsed = written(csv_quarantine_lines(load_requests, upload_lines), "quarantine-parse")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in TABLES:
        typed_rows(parsed, table).write.mode("append").saveAsTable(f"{database}.staging_{table}")
    csv_quarantine(parsed).write.mode("append").saveAsTable(f"{database}.quarantine")
    return spark.table(f"{database}.quarantine")


def with_previous_load(loads: DataFrame) -> DataFrame:
    """Add ``prev_request_id``, the load run just before each one.

    Predecessors are found in two levels so that no task orders all loads:
    within each UTC month of requested_at, and across months from one row
    per month (its last load), which stays small however many loads there
    are.
    """
    key = F.struct("requested_at", "request_id")
    monthly = loads.withColumn("_month", utc_month(F.col("requested_at")))
    in_month = Window.partitionBy("_month").orderBy(*RUN_ORDER)
    monthly = monthly.withColumn("_prev", F.lag("request_id").over(in_month))
    last = (monthly.groupBy("_month").agg(F.max_by("request_id", key).alias("_last")))
    across = Window.orderBy("_month")
    last = last.withColumn("_prev_month_last", F.lag("_last").over(across))
    return (monthly.join(last.select("_month", "_prev_month_last"), "_month")
            .withColumn("prev_request_id", F.coalesce(F.col("_prev"), F.col("_prev_month_last")))
            .drop("_month", "_prev", "_prev_month_last"))


def csv_load_changes(load_requests: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """For each successful replace of hired_employees, ids added, removed,
    changed and unchanged versus the previous successful replace.

    Equal rows of a file are counted once and for all. A load then sees its own
    file's counts as new and its predecessor's as old, so an id has changed when
    any of its rows has different counts. All steps are partial aggregates.
    """
    loads = written(load_outcomes(load_requests, upload_lines), "load-outcomes").where(
        (F.col("outcome") == "loaded") & (F.col("table_id") == HIRED_EMPLOYEES.name))
    loads = with_previous_load(loads.select("request_id", "file_name", "requested_at"))
    previous = loads.select(F.col("request_id").alias("prev_request_id"),
                            F.col("file_name").alias("prev_file"))
    sides = F.array(F.struct("file_name", F.lit(True).alias("is_new")),
                    F.struct(F.col("prev_file").alias("file_name"), F.lit(False).alias("is_new")))
    uses = (loads.join(previous, "prev_request_id", "left").select("request_id", F.inline(sides))
            .where(F.col("file_name").isNotNull()))

    lines = upload_lines.join(loads.select("file_name").distinct(), "file_name", "left_semi")
    columns = list(HIRED_EMPLOYEES.columns)
    counted = (typed_rows(routed_lines(lines), HIRED_EMPLOYEES.name)
               .groupBy("file_name", *columns).agg(F.count(F.lit(1)).alias("n")))
    zero = F.lit(0).cast("bigint")
    rows = (counted.join(uses, "file_name").groupBy("request_id", *columns)
            .agg(F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(zero)).alias("new"),
                 F.sum(F.when(F.col("is_new"), zero).otherwise(F.col("n"))).alias("old")))
    ids = (rows.groupBy("request_id", "id")
           .agg(F.sum("new").alias("new"), F.sum("old").alias("old"),
                F.bool_or(F.col("new") != F.col("old")).alias("differs")))
    known, in_new, in_old = F.col("id").isNotNull(), F.col("new") > 0, F.col("old") > 0
    counts = (ids.groupBy("request_id")
              .agg(F.count_if(known & in_new & ~in_old).alias("added"),
                   F.count_if(known & in_old & ~in_new).alias("removed"),
                   F.count_if(known & in_new & in_old & F.col("differs")).alias("changed"),
                   F.count_if(known & in_new & in_old & ~F.col("differs")).alias("unchanged"),
                   F.sum(F.when(~known, F.col("new"))).alias("null_id_rows")))
    return (loads.join(counts, "request_id", "left")
            .select("request_id", "file_name",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("added", "removed", "changed", "unchanged", "null_id_rows")]))


def load_csv(spark: SparkSession, path: str, table: str, spec_name: str | None = None) -> int:
    """Replace ``table`` with the rows of the CSV file(s) at ``path``.

    The schema comes from the last part of the path (``route``) unless ``spec_name``
    is given; a target of another schema is refused. The read is fail-fast
    and the replace atomic, so a bad file leaves the table as it was.
    Returns the number of rows loaded, counted on the write itself.
    """
    from pyspark.sql import Observation

    from hirelake.plans.catalog import replace_table, same_schema
    name = spec_name or _route_name(path)
    if name is None:
        raise ValueError(f"unknown file type: {path!r} names no known table")
    if not same_schema(spark, table, TABLES[name]):
        raise ValueError(f"{table} does not have the {name} schema; refusing to load {path!r}")
    observed = Observation("load")
    rows = read_csv_file(spark, path, name).observe(observed, F.count(F.lit(1)).alias("rows"))
    try:
        replace_table(spark, table, rows)
    except Exception as exc:
        raise RuntimeError(f"loading {path!r} into {table} failed; the table is unchanged") \
            from exc
    return int(observed.get["rows"])


def _route_name(path: str) -> str | None:
    from hirelake.specs import ROUTING_ORDER
    file_name = path.rstrip("/").rsplit("/", 1)[-1]
    for spec in ROUTING_ORDER:
        if spec.name in file_name:
            return spec.name
    return None


# --- Runners over a folder of Parquet tables -------------------------------

def _inputs(spark, folder):
    return read_table(spark, folder, "load_requests"), read_table(spark, folder, "upload_lines")


def run_csv_route_files(spark, folder: str) -> DataFrame:
    return csv_route_files(read_table(spark, folder, "load_requests"))


def run_csv_parse_lines(spark, folder: str) -> DataFrame:
    return csv_parse_lines(read_table(spark, folder, "upload_lines"))


def run_csv_file_check(spark, folder: str) -> DataFrame:
    return csv_file_check(*_inputs(spark, folder))


def run_csv_truncate_load(spark, folder: str) -> DataFrame:
    from hirelake.session import new_database
    database, _ = new_database(spark, "csvload")
    return csv_truncate_load(spark, *_inputs(spark, folder), database)


def run_csv_load_replay_hires(spark, folder: str) -> DataFrame:
    return csv_load_replay_hires(*_inputs(spark, folder))


def run_csv_quarantine_load(spark, folder: str) -> DataFrame:
    from hirelake.session import new_database
    database, _ = new_database(spark, "quarantine")
    return csv_quarantine_load(spark, *_inputs(spark, folder), database)


def run_csv_load_outcome_summary(spark, folder: str) -> DataFrame:
    return csv_load_outcome_summary(*_inputs(spark, folder))


def run_csv_load_changes(spark, folder: str) -> DataFrame:
    return csv_load_changes(*_inputs(spark, folder))


def run_replayed_hires_per_quarter(spark, folder: str) -> DataFrame:
    from hirelake.plans.reports import hires_per_quarter
    rows = csv_load_replay_hires(*_inputs(spark, folder))
    return hires_per_quarter(rows, read_table(spark, folder, "departments"),
                             read_table(spark, folder, "jobs"))


# --- Reference SQL (DuckDB) ------------------------------------------------

CSV_ROUTE_FILES_SQL = r"""
SELECT file_name,
       CASE WHEN contains(file_name, 'hired_employees') THEN 'hired_employees'
            WHEN contains(file_name, 'departments') THEN 'departments'
            WHEN contains(file_name, 'jobs') THEN 'jobs' END AS schema,
       contains(file_name, 'hired_employees') OR contains(file_name, 'departments')
         OR contains(file_name, 'jobs') AS routable,
       count(*) AS n_requests
FROM load_requests GROUP BY file_name"""
