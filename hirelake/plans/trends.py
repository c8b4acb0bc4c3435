"""Time-series views of the stored hires.

Every query counts only rows whose hire time is in the strict
yyyy-MM-ddTHH:mm:ssZ form, read as UTC. ``department_id`` is used as
stored: NULL and ids missing from departments are groups of their own
unless a query says otherwise.

Plan shape. Each query first aggregates the fact table down to one row per
(key, calendar unit) with partial aggregation before the shuffle, so a hot
department costs one row per task, not one task for all its rows. Windows
(running totals, rolling sums, ranks, lags) then run over those small
aggregates: at most one row per department and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.hire_time import with_strict_hire_ts
from hirelake.functions.timeutil import utc_micros
from hirelake.plans.reports import DEFAULT_YEAR, STRICT_HIRES_SQL
from hirelake.sources.tables import read_table


def strict_hires(hires: DataFrame, *columns: str) -> DataFrame:
    """The given columns plus hire_ts, for rows with a strict hire time."""
    return with_strict_hire_ts(hires.select(*columns, "datetime")).drop("datetime")


def _month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def hires_per_month_by_department(hires: DataFrame) -> DataFrame:
    """(department_id, month, hires, distinct_ids)."""
    h = strict_hires(hires, "id", "department_id")
    return (h.groupBy("department_id", _month(F.col("hire_ts")).alias("month"))
            .agg(F.count(F.lit(1)).alias("hires"), F.count_distinct("id").alias("distinct_ids")))


def cumulative_hires_by_department(hires: DataFrame) -> DataFrame:
    """(department_id, month, hires, cumulative_hires): running total per id."""
    h = strict_hires(hires, "department_id")
    monthly = (h.groupBy("department_id", _month(F.col("hire_ts")).alias("month"))
               .agg(F.count(F.lit(1)).alias("hires")))
    w = (Window.partitionBy("department_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_hires", F.sum("hires").over(w).cast("bigint"))


def rolling_28d_hires(hires: DataFrame) -> DataFrame:
    """(department_id, day, hires, hires_28d): hires of the 28 days ending
    each day with hires."""
    h = strict_hires(hires, "department_id")
    daily = (h.groupBy("department_id", F.to_date("hire_ts").alias("day"))
             .agg(F.count(F.lit(1)).alias("hires")))
    w = (Window.partitionBy("department_id").orderBy(F.unix_date("day"))
         .rangeBetween(-27, 0))
    return daily.withColumn("hires_28d", F.sum("hires").over(w).cast("bigint"))


def _yearly(hires: DataFrame) -> DataFrame:
    h = strict_hires(hires, "department_id")
    return (h.groupBy("department_id", F.year("hire_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("hires")))


def hires_yoy_growth(hires: DataFrame) -> DataFrame:
    """(department_id, year, hires, prev_hires, growth)."""
    yearly = _yearly(hires)
    w = Window.partitionBy("department_id").orderBy("year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("hires").over(w), F.lit(0)).cast("bigint")
    out = yearly.withColumn("prev_hires", prev)
    growth = F.when(F.col("prev_hires") != 0,
                    (F.col("hires") - F.col("prev_hires")) / F.col("prev_hires"))
    return out.withColumn("growth", growth.cast("double"))


def department_rank_by_year(hires: DataFrame) -> DataFrame:
    """(year, department_id, hires, rank, share) for non-NULL department ids."""
    yearly = _yearly(hires).where(F.col("department_id").isNotNull())
    w = Window.partitionBy("year").orderBy(F.desc("hires"))
    total = F.sum("hires").over(Window.partitionBy("year"))
    return yearly.select("year", "department_id", "hires",
                         F.rank().over(w).cast("int").alias("rank"),
                         (F.col("hires") / total).cast("double").alias("share"))


def top_jobs_per_department(hires: DataFrame, jobs: DataFrame,
                            year: int = DEFAULT_YEAR, top: int = 3) -> DataFrame:
    """The ``top`` most-hired job ids of each department id in ``year``,
    keeping ties; job is the title when jobs holds exactly one for the id."""
    h = strict_hires(hires, "department_id", "job_id").where(
        (F.year("hire_ts") == year) & F.col("department_id").isNotNull()
        & F.col("job_id").isNotNull())
    counts = h.groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("hires"))
    w = Window.partitionBy("department_id").orderBy(F.desc("hires"))
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)
    titles = (jobs.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.when(F.count_distinct("job") == 1, F.min("job")).alias("job")))
    return (ranked.join(titles, ranked.job_id == titles.id, "left")
            .select("department_id", "job_id", "job", "hires", "rank"))


def department_job_diversity(hires: DataFrame) -> DataFrame:
    """(department_id, year, rows, distinct_jobs, distinct_employees, repeated_ids)."""
    h = strict_hires(hires, "id", "department_id", "job_id").withColumn(
        "year", F.year("hire_ts"))
    per_id = (h.groupBy("department_id", "year", "id").agg(F.count(F.lit(1)).alias("n")))
    by_ids = (per_id.groupBy("department_id", "year")
              .agg(F.sum("n").cast("bigint").alias("rows"),
                   F.count("id").alias("distinct_employees"),
                   F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).alias("repeated_ids")))
    by_jobs = (h.groupBy("department_id", "year")
               .agg(F.count_distinct("job_id").alias("distinct_jobs")))
    cond = (by_ids.department_id.eqNullSafe(by_jobs.department_id)
            & (by_ids.year == by_jobs.year))
    return by_ids.join(by_jobs, cond).select(
        by_ids.department_id, by_ids.year, "rows", "distinct_jobs", "distinct_employees",
        "repeated_ids")


def hires_by_weekday_hour(hires: DataFrame) -> DataFrame:
    """(year, weekday, hour, hires); weekday 1 = Monday ... 7 = Sunday."""
    h = strict_hires(hires)
    return (h.groupBy(F.year("hire_ts").alias("year"),
                      (F.weekday("hire_ts") + 1).alias("weekday"),
                      F.hour("hire_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hires")))


def first_and_last_hire_per_job(hires: DataFrame) -> DataFrame:
    """(job_id, first_hire, last_hire, hires) for non-NULL job ids."""
    h = strict_hires(hires, "job_id").where(F.col("job_id").isNotNull())
    return (h.groupBy("job_id")
            .agg(F.min("hire_ts").alias("first_hire"), F.max("hire_ts").alias("last_hire"),
                 F.count(F.lit(1)).alias("hires")))


def longest_hire_gap(hires: DataFrame) -> DataFrame:
    """(department_id, gap_seconds, gap_start, gap_end): the longest stretch
    between consecutive distinct hire times of each department id.

    Consecutive times are paired in two levels so that no task sorts a whole
    department: within each (department, day), then across days, between a
    day's last time and the next day-with-hires' first time, over one row
    per department and day. Times are made distinct first and have whole
    seconds, so a (department, day) group never exceeds 86,400 rows however
    many hires share it.
    """
    t = (strict_hires(hires, "department_id").where(F.col("department_id").isNotNull())
         .select("department_id", "hire_ts").distinct()
         .withColumn("day", F.to_date("hire_ts")))
    in_day = Window.partitionBy("department_id", "day").orderBy("hire_ts")
    intra = (t.withColumn("gap_start", F.lag("hire_ts").over(in_day))
             .where(F.col("gap_start").isNotNull())
             .select("department_id", "gap_start", F.col("hire_ts").alias("gap_end")))
    days = (t.groupBy("department_id", "day")
            .agg(F.min("hire_ts").alias("first"), F.max("hire_ts").alias("last")))
    across = Window.partitionBy("department_id").orderBy("day")
    inter = (days.withColumn("gap_start", F.lag("last").over(across))
             .where(F.col("gap_start").isNotNull())
             .select("department_id", "gap_start", F.col("first").alias("gap_end")))
    gaps = intra.unionByName(inter).withColumn(
        "gap_seconds",
        ((utc_micros(F.col("gap_end")) - utc_micros(F.col("gap_start"))) / F.lit(1_000_000))
        .cast("bigint"))
    # Largest gap first; among equal gaps the earliest start.
    key = F.struct(F.col("gap_seconds"), (-utc_micros(F.col("gap_start"))).alias("neg_start"))
    best = F.max_by(F.struct("gap_seconds", "gap_start", "gap_end"), key)
    return (gaps.groupBy("department_id").agg(best.alias("b"))
            .select("department_id", "b.gap_seconds", "b.gap_start", "b.gap_end"))


FORECAST_FIRST_YEAR = 2019
FORECAST_QUARTERS = 20


def hires_forecast(hires: DataFrame, first_year: int = FORECAST_FIRST_YEAR,
                   quarters: int = FORECAST_QUARTERS) -> DataFrame:
    """(department_id, total, intercept, slope, forecast): a least-squares
    line through each department's quarterly hires (quarter t = 0 is Q1 of
    ``first_year``, empty quarters count 0) and its value one quarter on.

    The x values are fixed, so the fit needs only the sums of y and of t*y:
    one aggregate, no calendar of zero rows.
    """
    h = strict_hires(hires, "department_id").where(F.col("department_id").isNotNull())
    t = (F.year("hire_ts") - first_year) * 4 + F.quarter("hire_ts") - 1
    h = h.withColumn("t", t).where((F.col("t") >= 0) & (F.col("t") < quarters))
    n = float(quarters)
    mean_t = (n - 1) / 2
    sxx = n * (n * n - 1) / 12
    sums = h.groupBy("department_id").agg(F.count(F.lit(1)).alias("total"),
                                          F.sum("t").cast("double").alias("sum_ty"))
    slope = (F.col("sum_ty") - F.lit(mean_t) * F.col("total")) / F.lit(sxx)
    intercept = F.col("total") / F.lit(n) - F.lit(mean_t) * slope
    return sums.select("department_id", "total", intercept.alias("intercept"),
                       slope.alias("slope"), (intercept + slope * F.lit(n)).alias("forecast"))


def hire_volume_anomalies(hires: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Department-months whose hires are more than ``threshold`` population
    standard deviations from the department's mean monthly hires; months
    between a department's first and last month with hires count 0."""
    h = strict_hires(hires, "department_id").where(F.col("department_id").isNotNull())
    monthly = (h.groupBy("department_id", _month(F.col("hire_ts")).alias("month"))
               .agg(F.count(F.lit(1)).alias("hires")))
    span = monthly.groupBy("department_id").agg(F.min("month").alias("lo"),
                                                F.max("month").alias("hi"))
    calendar = span.select("department_id",
                           F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                           .alias("month"))
    full = (calendar.join(monthly, ["department_id", "month"], "left")
            .withColumn("hires", F.coalesce(F.col("hires"), F.lit(0)).cast("bigint")))
    w = Window.partitionBy("department_id")
    stats = (full.withColumn("mean", F.avg("hires").over(w))
             .withColumn("std", F.stddev_pop("hires").over(w)))
    out = stats.where((F.col("std") > 0)
                      & (F.abs(F.col("hires") - F.col("mean")) > F.lit(threshold) * F.col("std")))
    return out.select("department_id", "month", "hires", "mean", "std",
                      ((F.col("hires") - F.col("mean")) / F.col("std")).alias("z"))


def approx_distinct_employees(hires: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(department_id, year, rows, approx_employees): exact rows and a
    HyperLogLog++ estimate of distinct non-NULL employee ids. Sketches are
    merged after the shuffle, so memory per group is fixed."""
    h = strict_hires(hires, "id", "department_id")
    return (h.groupBy("department_id", F.year("hire_ts").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("id", rsd).alias("approx_employees")))


# --- Runners over a folder of Parquet tables -------------------------------

def _hires(spark, folder):
    return read_table(spark, folder, "hired_employees")


def run_hires_per_month_by_department(spark, folder: str) -> DataFrame:
    return hires_per_month_by_department(_hires(spark, folder))


def run_cumulative_hires_by_department(spark, folder: str) -> DataFrame:
    return cumulative_hires_by_department(_hires(spark, folder))


def run_rolling_28d_hires(spark, folder: str) -> DataFrame:
    return rolling_28d_hires(_hires(spark, folder))


def run_hires_yoy_growth(spark, folder: str) -> DataFrame:
    return hires_yoy_growth(_hires(spark, folder))


def run_department_rank_by_year(spark, folder: str) -> DataFrame:
    return department_rank_by_year(_hires(spark, folder))


def run_top_jobs_per_department(spark, folder: str) -> DataFrame:
    return top_jobs_per_department(_hires(spark, folder), read_table(spark, folder, "jobs"))


def run_department_job_diversity(spark, folder: str) -> DataFrame:
    return department_job_diversity(_hires(spark, folder))


def run_hires_by_weekday_hour(spark, folder: str) -> DataFrame:
    return hires_by_weekday_hour(_hires(spark, folder))


def run_first_and_last_hire_per_job(spark, folder: str) -> DataFrame:
    return first_and_last_hire_per_job(_hires(spark, folder))


def run_longest_hire_gap(spark, folder: str) -> DataFrame:
    return longest_hire_gap(_hires(spark, folder))


def run_hires_forecast(spark, folder: str) -> DataFrame:
    return hires_forecast(_hires(spark, folder))


def run_hire_volume_anomalies(spark, folder: str) -> DataFrame:
    return hire_volume_anomalies(_hires(spark, folder))


def run_approx_distinct_employees(spark, folder: str) -> DataFrame:
    return approx_distinct_employees(_hires(spark, folder))


# --- Reference SQL (DuckDB) stating what each query returns ----------------
HIRES_PER_MONTH_BY_DEPARTMENT_SQL = "WITH" + STRICT_HIRES_SQL + r"""
SELECT department_id, CAST(date_trunc('month', hire_ts) AS DATE) AS month,
       count(*) AS hires, count(DISTINCT id) AS distinct_ids
FROM strict_hires GROUP BY 1, 2"""

CUMULATIVE_HIRES_BY_DEPARTMENT_SQL = "WITH" + STRICT_HIRES_SQL + r""",
m AS (SELECT department_id, CAST(date_trunc('month', hire_ts) AS DATE) AS month,
             count(*) AS hires FROM strict_hires GROUP BY 1, 2)
SELECT department_id, month, hires,
       CAST(sum(hires) OVER (PARTITION BY department_id ORDER BY month) AS BIGINT)
         AS cumulative_hires
FROM m"""

ROLLING_28D_HIRES_SQL = "WITH" + STRICT_HIRES_SQL + r""",
d AS (SELECT department_id, CAST(hire_ts AS DATE) AS day, count(*) AS hires
      FROM strict_hires GROUP BY 1, 2)
SELECT a.department_id, a.day, a.hires, CAST(sum(b.hires) AS BIGINT) AS hires_28d
FROM d a JOIN d b ON a.department_id IS NOT DISTINCT FROM b.department_id
                 AND b.day BETWEEN a.day - INTERVAL 27 DAY AND a.day
GROUP BY 1, 2, 3"""

HIRES_YOY_GROWTH_SQL = "WITH" + STRICT_HIRES_SQL + r""",
y AS (SELECT department_id, CAST(year AS INTEGER) AS year, count(*) AS hires
      FROM strict_hires GROUP BY 1, 2)
SELECT a.department_id, a.year, a.hires, coalesce(b.hires, 0) AS prev_hires,
       CASE WHEN coalesce(b.hires, 0) = 0 THEN NULL
            ELSE (a.hires - b.hires)::DOUBLE / b.hires END AS growth
FROM y a LEFT JOIN y b ON a.department_id IS NOT DISTINCT FROM b.department_id
                      AND b.year = a.year - 1"""

DEPARTMENT_RANK_BY_YEAR_SQL = "WITH" + STRICT_HIRES_SQL + r""",
y AS (SELECT CAST(year AS INTEGER) AS year, department_id, count(*) AS hires
      FROM strict_hires WHERE department_id IS NOT NULL GROUP BY 1, 2)
SELECT year, department_id, hires,
       CAST(rank() OVER (PARTITION BY year ORDER BY hires DESC) AS INTEGER) AS rank,
       hires::DOUBLE / sum(hires) OVER (PARTITION BY year) AS share
FROM y"""

TOP_JOBS_PER_DEPARTMENT_SQL = "WITH" + STRICT_HIRES_SQL + r""",
c AS (SELECT department_id, job_id, count(*) AS hires FROM strict_hires
      WHERE year = 2021 AND department_id IS NOT NULL AND job_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY department_id ORDER BY hires DESC) AS INTEGER)
             AS rank FROM c),
t AS (SELECT id, CASE WHEN count(DISTINCT job) = 1 THEN min(job) END AS job
      FROM jobs WHERE id IS NOT NULL GROUP BY id)
SELECT r.department_id, r.job_id, t.job, r.hires, r.rank
FROM r LEFT JOIN t ON r.job_id = t.id WHERE r.rank <= 3"""

DEPARTMENT_JOB_DIVERSITY_SQL = "WITH" + STRICT_HIRES_SQL + r""",
ids AS (SELECT department_id, year, id, count(*) AS n FROM strict_hires GROUP BY 1, 2, 3)
SELECT s.department_id, CAST(s.year AS INTEGER) AS year, s.rows, j.distinct_jobs,
       s.distinct_employees, s.repeated_ids
FROM (SELECT department_id, year, CAST(sum(n) AS BIGINT) AS rows, count(id) AS distinct_employees,
             count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS repeated_ids
      FROM ids GROUP BY 1, 2) s
JOIN (SELECT department_id, year, count(DISTINCT job_id) AS distinct_jobs
      FROM strict_hires GROUP BY 1, 2) j
  ON s.department_id IS NOT DISTINCT FROM j.department_id AND s.year = j.year"""

HIRES_BY_WEEKDAY_HOUR_SQL = "WITH" + STRICT_HIRES_SQL + r"""
SELECT CAST(year AS INTEGER) AS year, CAST(isodow(hire_ts) AS INTEGER) AS weekday,
       CAST(hour(hire_ts) AS INTEGER) AS hour, count(*) AS hires
FROM strict_hires GROUP BY 1, 2, 3"""

FIRST_AND_LAST_HIRE_PER_JOB_SQL = "WITH" + STRICT_HIRES_SQL + r"""
SELECT job_id, min(hire_ts) AS first_hire, max(hire_ts) AS last_hire, count(*) AS hires
FROM strict_hires WHERE job_id IS NOT NULL GROUP BY job_id"""

LONGEST_HIRE_GAP_SQL = "WITH" + STRICT_HIRES_SQL + r""",
t AS (SELECT DISTINCT department_id, hire_ts FROM strict_hires WHERE department_id IS NOT NULL),
g AS (SELECT department_id, lag(hire_ts) OVER (PARTITION BY department_id ORDER BY hire_ts)
             AS gap_start, hire_ts AS gap_end FROM t),
s AS (SELECT department_id, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds,
             gap_start, gap_end,
             row_number() OVER (PARTITION BY department_id
                                ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start) AS rn
      FROM g WHERE gap_start IS NOT NULL)
SELECT department_id, gap_seconds, gap_start, gap_end FROM s WHERE rn = 1"""

HIRES_FORECAST_SQL = "WITH" + STRICT_HIRES_SQL + r""",
q AS (SELECT department_id, (year - 2019) * 4 + quarter - 1 AS t, count(*) AS y
      FROM strict_hires WHERE department_id IS NOT NULL AND year BETWEEN 2019 AND 2023
      GROUP BY 1, 2),
grid AS (SELECT d.department_id, t.t, coalesce(q.y, 0) AS y
         FROM (SELECT DISTINCT department_id FROM q) d CROSS JOIN range(20) t(t)
         LEFT JOIN q ON q.department_id = d.department_id AND q.t = t.t)
SELECT department_id, CAST(sum(y) AS BIGINT) AS total,
       regr_intercept(y, t) AS intercept, regr_slope(y, t) AS slope,
       regr_intercept(y, t) + regr_slope(y, t) * 20 AS forecast
FROM grid GROUP BY department_id"""

HIRE_VOLUME_ANOMALIES_SQL = "WITH" + STRICT_HIRES_SQL + r""",
m AS (SELECT department_id, CAST(date_trunc('month', hire_ts) AS DATE) AS month, count(*) AS hires
      FROM strict_hires WHERE department_id IS NOT NULL GROUP BY 1, 2),
span AS (SELECT department_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
cal AS (SELECT department_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE)
               AS month FROM span),
f AS (SELECT c.department_id, c.month, coalesce(m.hires, 0) AS hires
      FROM cal c LEFT JOIN m USING (department_id, month)),
s AS (SELECT *, avg(hires) OVER (PARTITION BY department_id) AS mean,
             stddev_pop(hires) OVER (PARTITION BY department_id) AS std FROM f)
SELECT department_id, month, hires, mean, std, (hires - mean) / std AS z
FROM s WHERE std > 0 AND abs(hires - mean) > 3 * std"""
