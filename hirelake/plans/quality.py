"""Data-quality checks of the stored tables.

CSV loads check nothing, so the stored hires hold whatever the files held.
These queries measure that: hire-time formats, rows the API would reject,
references to missing dimension rows, repeated ids and rows, column
profiles and conflicting dimension entries.

Every check aggregates with partial (map-side) aggregation; distinct counts
are two-level aggregates, so a value held by a third of all rows is
combined on the map side rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hirelake.functions.hire_time import format_class, iso_ok, strict_ok, with_iso_timestamp
from hirelake.functions.names import normalize_name
from hirelake.sources.tables import read_table
from hirelake.specs import HIRED_EMPLOYEES

ERROR_TYPE = "array<struct<field:string,code:string>>"


def iso_datetime_check(hires: DataFrame) -> DataFrame:
    """(datetime, iso_ok, strict_ok, rows) per distinct non-NULL hire-time text."""
    texts = (hires.where(F.col("datetime").isNotNull()).groupBy("datetime")
             .agg(F.count(F.lit(1)).alias("rows")))
    return texts.select("datetime", iso_ok(F.col("datetime")).alias("iso_ok"),
                        strict_ok(F.col("datetime")).alias("strict_ok"), "rows")


def hire_time_formats(hires: DataFrame) -> DataFrame:
    """(format_class, rows, distinct_values): 'null', 'strict', 'iso_other'
    or 'invalid'. Classes are computed once per distinct text."""
    texts = hires.groupBy("datetime").agg(F.count(F.lit(1)).alias("n"))
    classed = texts.withColumn("format_class", format_class(F.col("datetime")))
    return (classed.groupBy("format_class")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count("datetime").alias("distinct_values")))


def hire_timestamps(hires: DataFrame) -> DataFrame:
    """(datetime, hire_ts): the UTC instant of every distinct ISO hire time."""
    texts = hires.select("datetime").where(F.col("datetime").isNotNull()).distinct()
    return with_iso_timestamp(texts, only_valid=True)


def stored_rows_validation(hires: DataFrame) -> DataFrame:
    """Stored rows the API would reject, with their errors: 'missing' for a
    NULL field and 'iso_8601' for a hire time the ISO rule rejects."""
    entries = []
    for f in HIRED_EMPLOYEES.fields:
        c = F.col(f.name)
        code = F.when(c.isNull(), F.lit("missing"))
        if f.check is not None:
            code = code.when(~f.check(c), F.lit(f.check_code))
        entries.append(F.when(code.isNotNull(),
                              F.struct(F.lit(f.name).alias("field"), code.alias("code"))))
    errors = F.array_compact(F.array(*entries)).cast(ERROR_TYPE)
    return (hires.select(*HIRED_EMPLOYEES.columns, errors.alias("errors"))
            .where(F.size("errors") > 0))


def orphan_references(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """(kind, ref_id, rows, distinct_employees) for non-NULL department and
    job ids that match no dimension row. The fact is aggregated per id
    before the anti join, so the join sees one row per id."""
    parts = []
    for kind, key, dim in (("department", "department_id", departments), ("job", "job_id", jobs)):
        per_id = (hires.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("id").alias("distinct_employees")))
        ids = dim.select(F.col("id").alias(key)).where(F.col(key).isNotNull())
        orphans = per_id.join(ids, key, "left_anti")
        parts.append(orphans.select(F.lit(kind).alias("kind"), F.col(key).alias("ref_id"),
                                    "rows", "distinct_employees"))
    return parts[0].unionByName(parts[1])


def duplicate_employee_ids(hires: DataFrame) -> DataFrame:
    """(id, rows, versions, exact_only) for ids in two or more rows."""
    per_version = (hires.where(F.col("id").isNotNull())
                   .groupBy(*HIRED_EMPLOYEES.columns).agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("id")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("rows") > 1)
            .withColumn("exact_only", F.col("versions") == 1))


def dedup_hired_employees(hires: DataFrame) -> DataFrame:
    """The distinct rows of hired_employees with how often each occurred."""
    return hires.groupBy(*HIRED_EMPLOYEES.columns).agg(F.count(F.lit(1)).alias("copies"))


PADDED_RE = r"(?U)^\s|\s\z"


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rows, nulls, distinct_values, empty, padded)
    for every column of every given table.

    Each table is unpivoted to (column, value) and counted per distinct
    value first, so one pass with partial aggregation serves all columns;
    values are compared as text, which keeps distinctness for every type.
    """
    parts = []
    for table, df in tables.items():
        cells = F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.col(f.name).cast("string").alias("v"),
                     F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                     F.lit(i).alias("ordinal"))
            for i, f in enumerate(df.schema.fields)])
        kv = df.select(F.inline(cells))
        per_value = (kv.groupBy("column_name", "ordinal", "is_text", "v")
                     .agg(F.count(F.lit(1)).alias("n")))
        text = F.col("is_text")
        prof = (per_value.groupBy("column_name", "ordinal", "is_text")
                .agg(F.sum("n").cast("bigint").alias("rows"),
                     F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0))
                     .cast("bigint").alias("nulls"),
                     F.count("v").alias("distinct_values"),
                     F.sum(F.when(F.col("v") == "", F.col("n")).otherwise(0))
                     .cast("bigint").alias("empty"),
                     F.sum(F.when(F.col("v").rlike(PADDED_RE), F.col("n")).otherwise(0))
                     .cast("bigint").alias("padded")))
        parts.append(prof.select(
            F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values",
            F.when(text, F.col("empty")).alias("empty"),
            F.when(text, F.col("padded")).alias("padded")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_conflicts(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Ids listed more than once (kind 'id', with their distinct labels) and
    normalised names shared by several ids (kind 'name', with those ids).
    Dimension tables are small; groups are bounded by their size."""
    parts = []
    for table, df, label in (("departments", departments, "department"), ("jobs", jobs, "job")):
        ids = df.where(F.col("id").isNotNull())
        labels = F.array_sort(F.collect_set(label))
        has_null = F.count_if(F.col(label).isNull()) > 0
        by_id = (ids.groupBy("id")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.when(has_null, F.concat(F.array(F.lit(None).cast("string")), labels))
                      .otherwise(labels).alias("labels"))
                 .where(F.col("rows") > 1)
                 .select(F.lit(table).alias("table_name"), F.lit("id").alias("kind"),
                         F.col("id").cast("string").alias("key_value"), "rows", "labels"))
        named = (df.withColumn("norm", normalize_name(F.col(label)))
                 .where(F.col("norm").isNotNull() & (F.col("norm") != "")))
        by_name = (named.groupBy("norm")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.array_sort(F.collect_set("id")).alias("ids"))
                   .where(F.size("ids") > 1)
                   .select(F.lit(table).alias("table_name"), F.lit("name").alias("kind"),
                           F.col("norm").alias("key_value"), "rows",
                           F.transform("ids", lambda x: x.cast("string")).alias("labels")))
        parts += [by_id, by_name]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- Runners over a folder of Parquet tables -------------------------------

def _hires(spark, folder):
    return read_table(spark, folder, "hired_employees")


def run_iso_datetime_check(spark, folder: str) -> DataFrame:
    return iso_datetime_check(_hires(spark, folder))


def run_hire_time_formats(spark, folder: str) -> DataFrame:
    return hire_time_formats(_hires(spark, folder))


def run_hire_timestamps(spark, folder: str) -> DataFrame:
    return hire_timestamps(_hires(spark, folder))


def run_stored_rows_validation(spark, folder: str) -> DataFrame:
    return stored_rows_validation(_hires(spark, folder))


def run_orphan_references(spark, folder: str) -> DataFrame:
    return orphan_references(_hires(spark, folder), read_table(spark, folder, "departments"),
                             read_table(spark, folder, "jobs"))


def run_duplicate_employee_ids(spark, folder: str) -> DataFrame:
    return duplicate_employee_ids(_hires(spark, folder))


def run_dedup_hired_employees(spark, folder: str) -> DataFrame:
    return dedup_hired_employees(_hires(spark, folder))


PROFILED_TABLES = ("departments", "jobs", "hired_employees", "insert_requests", "load_requests",
                   "upload_lines", "backup_objects")


def run_column_profile(spark, folder: str) -> DataFrame:
    return column_profile({t: read_table(spark, folder, t) for t in PROFILED_TABLES})


def run_dimension_conflicts(spark, folder: str) -> DataFrame:
    return dimension_conflicts(read_table(spark, folder, "departments"),
                               read_table(spark, folder, "jobs"))


# --- Reference SQL (DuckDB) stating what each query returns ----------------

ISO_DATETIME_CHECK_SQL = r"""
SELECT datetime,
       regexp_full_match(datetime, '(?s)\d{4}-\d{2}-\d{2}(.([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
         AND substr(datetime, 1, 4) <> '0000'
         AND try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NOT NULL AS iso_ok,
       coalesce(regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
         AND substr(datetime, 1, 4) <> '0000'
         AND try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) AS strict_ok,
       count(*) AS rows
FROM hired_employees WHERE datetime IS NOT NULL GROUP BY datetime"""

ORPHAN_REFERENCES_SQL = r"""
SELECT 'department' AS kind, department_id AS ref_id, count(*) AS rows,
       count(DISTINCT id) AS distinct_employees
FROM hired_employees
WHERE department_id IS NOT NULL
  AND department_id NOT IN (SELECT id FROM departments WHERE id IS NOT NULL)
GROUP BY department_id
UNION ALL
SELECT 'job', job_id, count(*), count(DISTINCT id)
FROM hired_employees
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM jobs WHERE id IS NOT NULL)
GROUP BY job_id"""

DUPLICATE_EMPLOYEE_IDS_SQL = r"""
SELECT id, count(*) AS rows,
       count(DISTINCT (name, datetime, department_id, job_id)) AS versions,
       count(DISTINCT (name, datetime, department_id, job_id)) = 1 AS exact_only
FROM hired_employees WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

DEDUP_HIRED_EMPLOYEES_SQL = r"""
SELECT id, name, datetime, department_id, job_id, count(*) AS copies
FROM hired_employees GROUP BY ALL"""

STORED_ROWS_VALIDATION_SQL = r"""
SELECT * FROM (
  SELECT id, name, datetime, department_id, job_id,
         list_filter([
           CASE WHEN id IS NULL THEN {'field': 'id', 'code': 'missing'} END,
           CASE WHEN name IS NULL THEN {'field': 'name', 'code': 'missing'} END,
           CASE WHEN datetime IS NULL THEN {'field': 'datetime', 'code': 'missing'}
                WHEN NOT (regexp_full_match(datetime, '(?s)\d{4}-\d{2}-\d{2}(.([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                          AND substr(datetime, 1, 4) <> '0000'
                          AND try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NOT NULL)
                THEN {'field': 'datetime', 'code': 'iso_8601'} END,
           CASE WHEN department_id IS NULL THEN {'field': 'department_id', 'code': 'missing'} END,
           CASE WHEN job_id IS NULL THEN {'field': 'job_id', 'code': 'missing'} END],
           lambda x: x IS NOT NULL) AS errors
  FROM hired_employees) WHERE len(errors) > 0"""

HIRE_TIME_FORMATS_SQL = r"""
WITH c AS (
  SELECT datetime,
         CASE WHEN datetime IS NULL THEN 'null'
              WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                   AND substr(datetime, 1, 4) <> '0000'
                   AND try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL THEN 'strict'
              WHEN regexp_full_match(datetime, '(?s)\d{4}-\d{2}-\d{2}(.([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                   AND substr(datetime, 1, 4) <> '0000'
                   AND try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'iso_other'
              ELSE 'invalid' END AS format_class
  FROM hired_employees)
SELECT format_class, count(*) AS rows, count(DISTINCT datetime) AS distinct_values
FROM c GROUP BY format_class"""

DIMENSION_CONFLICTS_SQL = r"""
WITH dims AS (
  SELECT 'departments' AS table_name, id, department AS label FROM departments
  UNION ALL SELECT 'jobs', id, job FROM jobs),
normed AS (
  SELECT *, lower(regexp_replace(regexp_replace(nfc_normalize(label), '^\s+|\s+$', '', 'g'),
                                 '\s+', ' ', 'g')) AS norm FROM dims)
SELECT table_name, 'id' AS kind, CAST(id AS VARCHAR) AS key_value, count(*) AS rows,
       CASE WHEN count(*) FILTER (WHERE label IS NULL) > 0
            THEN list_prepend(NULL, list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))))
            ELSE list_sort(list_distinct(list(label))) END AS labels
FROM dims WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1
UNION ALL
SELECT table_name, 'name', norm, count(*),
       list_transform(list_sort(list_distinct(list(id) FILTER (WHERE id IS NOT NULL))),
                      lambda x: CAST(x AS VARCHAR))
FROM normed WHERE norm IS NOT NULL AND norm <> ''
GROUP BY table_name, norm HAVING count(DISTINCT id) > 1"""

# Columns of the profiled tables and whether each holds text.
PROFILED_COLUMNS = {
    "departments": [("id", False), ("department", True)],
    "jobs": [("id", False), ("job", True)],
    "hired_employees": [("id", False), ("name", True), ("datetime", True),
                        ("department_id", False), ("job_id", False)],
    "insert_requests": [("request_id", False), ("caller", True), ("received_at", False),
                        ("body", True)],
    "load_requests": [("request_id", False), ("caller", True), ("requested_at", False),
                      ("file_name", True), ("table_id", True)],
    "upload_lines": [("file_name", True), ("line_no", False), ("line", True)],
    "backup_objects": [("path", True), ("created", False), ("size_bytes", False)],
}


def _profile_sql(table: str, column: str, text: bool) -> str:
    empty = f"count(*) FILTER (WHERE {column} = '')" if text else "NULL::BIGINT"
    padded = (f"count(*) FILTER (WHERE regexp_matches({column}, '^\\s|\\s$'))" if text
              else "NULL::BIGINT")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values, "
            f"{empty} AS empty, {padded} AS padded FROM {table}")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, c, text) for t, cols in PROFILED_COLUMNS.items() for c, text in cols)
