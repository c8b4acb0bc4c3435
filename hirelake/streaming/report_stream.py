"""Streaming counts kept as per-batch partial aggregates.

Each micro-batch aggregates only its own rows and stores the partial
counts in its batch partition; the current result is the sum of all
partials. This needs no streaming state, so late or out-of-order rows are
counted in their own window whenever they arrive, memory does not grow with
the number of windows, and a replayed batch's committed partial replaces,
never adds to, an earlier attempt's.

* calls per caller and UTC minute;
* the quarterly hires report over hires accepted from streamed API
  requests, each request id counted once at its earliest delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.hire_time import with_strict_hire_ts
from hirelake.functions.timeutil import utc_minute
from hirelake.operators.validate import validate
from hirelake.plans.reports import DEFAULT_YEAR, QUARTERS, _quarters_by_name
from hirelake.sources.payloads import earliest_deliveries, entity_values, explode_records
from hirelake.specs import HIRED_EMPLOYEES
from hirelake.streaming.batches import (commit_batch, earlier_ids, new_attempt, read_store,
                                        write_batch)
from hirelake.streaming.ingest_stream import request_stream

CALL_PARTIAL_SCHEMA = "caller STRING, window_start TIMESTAMP, calls BIGINT"
SEEN_SCHEMA = "request_id BIGINT"
QUARTER_PARTIAL_SCHEMA = ("department_id BIGINT, job_id BIGINT, "
                          + ", ".join(f"{q} BIGINT" for q in QUARTERS))


def count_calls_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    attempt = new_attempt()
    partial = (batch.groupBy("caller", utc_minute(F.col("received_at")).alias("window_start"))
               .agg(F.count(F.lit(1)).alias("calls")))
    write_batch(partial, root, "call_partials", batch_id, attempt)
    commit_batch(batch.sparkSession, root, batch_id, attempt)


def calls_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """(caller, window_start, calls): the sum of all stored partials."""
    partials = read_store(spark, root, "call_partials", CALL_PARTIAL_SCHEMA)
    return (partials.groupBy("caller", "window_start")
            .agg(F.sum("calls").cast("bigint").alias("calls")))


def quarter_counts_batch(batch: DataFrame, batch_id: int, root: str, year: int) -> None:
    spark = batch.sparkSession
    attempt = new_attempt()
    firsts = earliest_deliveries(batch)
    seen = earlier_ids(spark, root, "seen_requests", SEEN_SCHEMA, batch_id,
                       batch.select("request_id"))
    firsts = firsts.join(seen, "request_id", "left_anti").cache()
    try:
        write_batch(firsts.select("request_id"), root, "seen_requests", batch_id, attempt)
        hires = (validate(explode_records(entity_values(firsts)))
                 .where(F.col("ok") & (F.col("table_name") == HIRED_EMPLOYEES.name)))
        h = with_strict_hire_ts(hires.select("department_id", "job_id", "datetime"))
        h = h.where(F.year("hire_ts") == year)
        q = F.quarter("hire_ts")
        partial = (h.groupBy("department_id", "job_id")
                   .agg(*[F.count_if(q == i + 1).alias(n) for i, n in enumerate(QUARTERS)]))
        write_batch(partial, root, "quarter_partials", batch_id, attempt)
        commit_batch(spark, root, batch_id, attempt)
    finally:
        firsts.unpersist()


def hires_per_quarter_from_partials(spark: SparkSession, root: str, departments: DataFrame,
                                    jobs: DataFrame) -> DataFrame:
    partials = read_store(spark, root, "quarter_partials", QUARTER_PARTIAL_SCHEMA)
    counts = (partials.groupBy("department_id", "job_id")
              .agg(*[F.sum(q).cast("bigint").alias(q) for q in QUARTERS]))
    return _quarters_by_name(counts, departments, jobs, [], F.col("department"), F.col("job"))


def start_calls_per_minute(requests: DataFrame, root: str, checkpoint: str,
                           available_now: bool = True):
    writer = (requests.writeStream
              .foreachBatch(lambda df, bid: count_calls_batch(df, bid, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_streaming_hires_per_quarter(requests: DataFrame, root: str, checkpoint: str,
                                      year: int = DEFAULT_YEAR, available_now: bool = True):
    writer = (requests.writeStream
              .foreachBatch(lambda df, bid: quarter_counts_batch(df, bid, root, year))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_calls_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    from hirelake.session import new_work_dir
    root = new_work_dir(spark, "stream-calls")
    for _ in range(2):
        start_calls_per_minute(request_stream(spark, folder), root,
                               f"{root}/_checkpoint").awaitTermination()
    return calls_per_minute(spark, root)


def run_streaming_hires_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    from hirelake.session import new_work_dir
    from hirelake.sources.tables import read_table
    root = new_work_dir(spark, "stream-quarters")
    for _ in range(2):
        start_streaming_hires_per_quarter(request_stream(spark, folder), root,
                                          f"{root}/_checkpoint").awaitTermination()
    return hires_per_quarter_from_partials(spark, root, read_table(spark, folder, "departments"),
                                           read_table(spark, folder, "jobs"))
