"""Weekly hire counts from streamed API hires with a lateness bound.

Accepted hires are counted in weekly (Monday-based, UTC) windows of their hire
time. A hire that arrives more than the bound after its hire time is dropped.
That depends on the hire alone, so the counts are the same however the stream
is cut in batches, and a hire time far in the future makes no other hire late.

Each micro-batch stores its own counts per week; the result is their sum. No
streaming state is kept, and a replayed batch never counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.hire_time import with_iso_timestamp
from hirelake.functions.timeutil import utc_micros
from hirelake.operators.validate import validate
from hirelake.sources.payloads import earliest_deliveries, entity_values, explode_records
from hirelake.specs import HIRED_EMPLOYEES
from hirelake.streaming.batches import commit_batch, earlier_ids, new_attempt, read_store, write_batch
from hirelake.streaming.ingest_stream import request_stream

ALLOWED_DAYS = 30
DAY = 86_400_000_000
WEEK = 7 * DAY
MONDAY = 4 * DAY  # the epoch is a Thursday
SEEN_SCHEMA = "request_id BIGINT"
WEEK_SCHEMA = "week BIGINT, hires BIGINT"


def weekly_hires(requests: DataFrame, allowed_days: int = ALLOWED_DAYS) -> DataFrame:
    """(week, hires) of the accepted hires of `requests` that came in time; a week is named
    by its start in microseconds since the epoch."""
    records = explode_records(entity_values(requests, carry=("received_at",)), carry=("received_at",))
    hires = validate(records).where(F.col("ok") & (F.col("table_name") == HIRED_EMPLOYEES.name))
    hired = utc_micros(F.col("hire_ts"))
    return (with_iso_timestamp(hires, only_valid=True)
            .where(F.unix_micros("received_at") - hired <= allowed_days * DAY)
            .groupBy((hired - F.pmod(hired - MONDAY, F.lit(WEEK))).alias("week"))
            .agg(F.count(F.lit(1)).alias("hires")))


def count_weeks_batch(batch: DataFrame, batch_id: int, root: str, allowed_days: int) -> None:
    """Store one micro-batch's counts; requests that an earlier batch held don't count again."""
    attempt = new_attempt()
    seen = earlier_ids(batch.sparkSession, root, "seen_requests", SEEN_SCHEMA, batch_id, batch.select("request_id"))
    write_batch(batch.select("request_id").distinct(), root, "seen_requests", batch_id, attempt)
    fresh = earliest_deliveries(batch).join(seen, "request_id", "left_anti")
    write_batch(weekly_hires(fresh, allowed_days), root, "week_partials", batch_id, attempt)
    commit_batch(batch.sparkSession, root, batch_id, attempt)


def start_weekly_hires(requests: DataFrame, root: str, checkpoint: str, allowed_days: int = ALLOWED_DAYS,
                       available_now: bool = True):
    """Start the weekly count over a streaming DataFrame of requests."""
    writer = (requests.writeStream
              .foreachBatch(lambda df, batch_id: count_weeks_batch(df, batch_id, root, allowed_days))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def hires_by_week(spark: SparkSession, root: str) -> DataFrame:
    """(week_start, week_end, hires): the sum of all stored counts."""
    return (read_store(spark, root, "week_partials", WEEK_SCHEMA).groupBy("week")
            .agg(F.sum("hires").cast("bigint").alias("hires"))
            .select(F.timestamp_micros("week").alias("week_start"),
                    F.timestamp_micros(F.col("week") + WEEK).alias("week_end"), "hires"))


def run_late_hires_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    from hirelake.session import new_work_dir
    root = new_work_dir(spark, "stream-weeks")
    for _ in range(2):
        start_weekly_hires(request_stream(spark, folder), root, f"{root}/_checkpoint").awaitTermination()
    return hires_by_week(spark, root)
