"""How long employees stay: headcount by quarter and survival by tenure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelake.functions.hire_time import with_strict_hire_ts
from hirelake.functions.timeutil import MICROS_PER_DAY, utc_micros, utc_wallclock
from hirelake.sources.tables import read_table


def employments(hires: DataFrame, leavers: DataFrame) -> DataFrame:
    """(id, department_id, hired_at, left_at) per employee id, in UTC: its earliest hire with a strict time, and the earliest
    notice not before that (null: none).

    On equal hire times the lowest department counts, NULL lowest. Both sides are reduced to one row
    per id and time before they meet, so repeated rows cost nothing."""
    known = with_strict_hire_ts(hires.where("id is not null").select("id", "department_id", "datetime"))
    first = (known.groupBy("id").agg(F.min(F.struct("hire_ts", "department_id")).alias("first"))
             .select("id", "first.department_id", F.col("first.hire_ts").alias("hired_at")))
    notices = (leavers.where("employee_id is not null and left_at is not null")
               .select(F.col("employee_id").alias("id"), utc_wallclock(F.col("left_at")).alias("notice")).distinct())
    return (first.join(notices, "id", "left").groupBy("id", "department_id", "hired_at")
            .agg(F.min(F.when(F.col("notice") >= F.col("hired_at"), F.col("notice"))).alias("left_at")))


def headcount_by_quarter(hires: DataFrame, leavers: DataFrame) -> DataFrame:
    """(department_id, quarter, hires, leavers, net, headcount) for each quarter in which a department hired or lost someone."""
    def change(at: str, hired: int):
        return F.struct(F.trunc(F.to_date(at), "quarter").alias("quarter"), F.lit(hired).alias("hired"))

    changes = employments(hires, leavers).select("department_id", F.inline(F.array(change("hired_at", 1), change("left_at", 0))))
    counts = (changes.where("quarter is not null").groupBy("department_id", "quarter")
              .agg(F.sum("hired").alias("hires"), F.count_if(F.col("hired") == 0).alias("leavers"))
              .withColumn("net", F.col("hires") - F.col("leavers")))
    return counts.withColumn("headcount", F.sum("net").over(Window.partitionBy("department_id").orderBy("quarter")))


def tenure_survival(hires: DataFrame, leavers: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """(department_id, period, at_risk, leavers, survival): the share of a department's employees that stay beyond each
    period of ``days`` in which someone left, by the product-limit estimate.

    Whoever still works there at ``as_of`` (UTC) counts as at risk up to then, and not as a leaver."""
    end = F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    staff = employments(hires, leavers).where(F.col("hired_at") < end)
    left = F.coalesce(F.col("left_at") < end, F.lit(False))
    tenure = utc_micros(F.when(left, F.col("left_at")).otherwise(end)) - utc_micros(F.col("hired_at"))
    periods = (staff.select("department_id", F.floor(tenure / (days * MICROS_PER_DAY)).cast("int").alias("period"), left.alias("left"))
               .groupBy("department_id", "period").agg(F.count(F.lit(1)).alias("employees"), F.count_if("left").alias("leavers")))
    by_period = Window.partitionBy("department_id").orderBy("period")
    at_risk = F.sum("employees").over(Window.partitionBy("department_id").orderBy(F.desc("period")))
    return (periods.withColumn("at_risk", at_risk)
            .withColumn("survival", F.product(1 - F.col("leavers") / F.col("at_risk")).over(by_period))
            .where("leavers > 0").select("department_id", "period", "at_risk", "leavers", "survival"))


def run_headcount_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return headcount_by_quarter(read_table(spark, folder, "hired_employees"), read_table(spark, folder, "leavers"))


def run_tenure_survival(spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    return tenure_survival(read_table(spark, folder, "hired_employees"), read_table(spark, folder, "leavers"), as_of)


# --- Reference SQL (DuckDB) ------------------------------------------------

EMPLOYMENTS_SQL = r"""
strict AS (
  SELECT id, department_id, try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM hired_employees
  WHERE id IS NOT NULL AND regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')),
first AS (
  SELECT id, department_id, ts FROM strict WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, department_id NULLS FIRST) = 1),
staff AS (
  SELECT id, department_id, ts AS hired_at,
         (SELECT min(left_at AT TIME ZONE 'UTC') FROM leavers l WHERE l.employee_id = first.id AND left_at AT TIME ZONE 'UTC' >= ts) AS left_at
  FROM first)"""

HEADCOUNT_BY_QUARTER_SQL = "WITH" + EMPLOYMENTS_SQL + r""",
changes AS (
  SELECT department_id, CAST(date_trunc('quarter', hired_at) AS DATE) AS quarter, 1 AS hired, 0 AS gone FROM staff
  UNION ALL
  SELECT department_id, CAST(date_trunc('quarter', left_at) AS DATE), 0, 1 FROM staff WHERE left_at IS NOT NULL),
counts AS (SELECT department_id, quarter, sum(hired)::BIGINT AS hires, sum(gone)::BIGINT AS leavers FROM changes GROUP BY ALL)
SELECT *, hires - leavers AS net, sum(hires - leavers) OVER (PARTITION BY department_id ORDER BY quarter)::BIGINT AS headcount FROM counts"""

TENURE_SURVIVAL_SQL = "WITH" + EMPLOYMENTS_SQL + r""",
tenures AS (
  SELECT department_id, coalesce(left_at < TIMESTAMP '2024-01-01', false) AS gone,
         CAST(floor((epoch_us(CASE WHEN left_at < TIMESTAMP '2024-01-01' THEN left_at ELSE TIMESTAMP '2024-01-01' END) - epoch_us(hired_at)) / 2592000000000) AS INT) AS period
  FROM staff WHERE hired_at < TIMESTAMP '2024-01-01'),
periods AS (
  SELECT department_id, period, count(*) FILTER (gone) AS leavers,
         sum(count(*)) OVER (PARTITION BY department_id ORDER BY period DESC)::BIGINT AS at_risk
  FROM tenures GROUP BY department_id, period)
SELECT department_id, period, at_risk, leavers,
       (SELECT product(1 - q.leavers / q.at_risk) FROM periods q
        WHERE q.department_id IS NOT DISTINCT FROM p.department_id AND q.period <= p.period) AS survival
FROM periods p WHERE leavers > 0"""
