"""API traffic: quota use and caller sessions.

The gateway allows two calls per minute per caller and endpoint. Every
delivery counts as a call, redeliveries included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.timeutil import utc_minute
from hirelake.operators.sessions import sessionize
from hirelake.sources.tables import read_table

QUOTA_PER_MINUTE = 2
SESSION_GAP_SECONDS = 30 * 60


def calls(insert_requests: DataFrame, load_requests: DataFrame) -> DataFrame:
    """(endpoint, caller, at) for every call of either endpoint."""
    return (insert_requests.select(F.lit("insert_data").alias("endpoint"), "caller",
                                   F.col("received_at").alias("at"))
            .unionByName(load_requests.select(F.lit("load_csv").alias("endpoint"), "caller",
                                              F.col("requested_at").alias("at"))))


def quota_violations(insert_requests: DataFrame, load_requests: DataFrame,
                     quota: int = QUOTA_PER_MINUTE) -> DataFrame:
    """(endpoint, caller, minute, calls, excess) for caller-minutes over quota."""
    c = calls(insert_requests, load_requests)
    return (c.groupBy("endpoint", "caller", utc_minute(F.col("at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("calls"))
            .where(F.col("calls") > quota)
            .withColumn("excess", F.col("calls") - F.lit(quota)))


def caller_sessions(insert_requests: DataFrame,
                    gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(caller, session_start, session_end, calls, requests): each caller's
    deliveries split where more than ``gap_seconds`` pass without a call.

    Sessions depend only on the distinct call times, so calls are first
    collapsed per (caller, time), which folds identical redeliveries map-side;
    the session of each time is then joined back to the calls to count
    distinct requests.
    """
    calls_at = (insert_requests.groupBy("caller", "received_at")
                .agg(F.count(F.lit(1)).alias("n")))
    times = sessionize(calls_at, "caller", "received_at", gap_seconds)
    per_session = (times.groupBy("caller", "session_start")
                   .agg(F.max("received_at").alias("session_end"),
                        F.sum("n").cast("bigint").alias("calls")))
    requests = (insert_requests.select("caller", "received_at", "request_id")
                .join(times.select("caller", "received_at", "session_start"),
                      ["caller", "received_at"])
                .groupBy("caller", "session_start")
                .agg(F.count_distinct("request_id").alias("requests")))
    return per_session.join(requests, ["caller", "session_start"])


def run_quota_violations(spark, folder: str) -> DataFrame:
    return quota_violations(read_table(spark, folder, "insert_requests"),
                            read_table(spark, folder, "load_requests"))


def run_caller_sessions(spark, folder: str) -> DataFrame:
    return caller_sessions(read_table(spark, folder, "insert_requests"))


QUOTA_VIOLATIONS_SQL = r"""
WITH c AS (
  SELECT 'insert_data' AS endpoint, caller, received_at AS ts FROM insert_requests
  UNION ALL
  SELECT 'load_csv', caller, requested_at FROM load_requests)
SELECT endpoint, caller, date_trunc('minute', ts) AS minute, count(*) AS calls,
       count(*) - 2 AS excess
FROM c GROUP BY 1, 2, 3 HAVING count(*) > 2"""

CALLER_SESSIONS_SQL = r"""
WITH e AS (
  SELECT caller, request_id, received_at,
         CASE WHEN lag(received_at) OVER w IS NULL
                OR received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS is_start
  FROM insert_requests WINDOW w AS (PARTITION BY caller ORDER BY received_at)),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY caller ORDER BY received_at
                                    ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT caller, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS calls, count(DISTINCT request_id) AS requests
FROM s GROUP BY caller, sid"""
