"""Ordered-gap operators that never sort a whole key in one task.

Sessions (runs of events per key separated by more than a gap) need each
event's predecessor. Sorting all events of a key in one task breaks down
when one key holds a large share of the data, so predecessors are found in
two levels: inside each (key, UTC day) by a window, and across days over
one summary row per (key, day), which is tiny however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.timeutil import utc_date


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` to every event: the time of the first event of
    its session. A new session starts when the gap to the key's previous
    event exceeds ``gap_seconds``; an equal gap continues the session.
    ``ts`` is a TIMESTAMP column.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    e = events.withColumn("_day", utc_date(F.col(ts))).withColumn("_t", F.unix_micros(ts))
    in_day = Window.partitionBy(key, "_day").orderBy("_t")
    # Range frames treat events at the same instant alike, so the result does
    # not depend on how ties happen to be ordered.
    e = e.withColumn("_prev", F.max("_t").over(in_day.rangeBetween(Window.unboundedPreceding, -1)))
    days = (e.groupBy(key, "_day")
            .agg(F.min("_t").alias("_first"),
                 F.max(F.when(F.col("_t") - F.col("_prev") > gap, F.col("_t")))
                 .alias("_last_intra_start"),
                 F.max("_t").alias("_last")))
    across = Window.partitionBy(key).orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_last").over(across))
    first_starts = F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > gap)
    days = days.withColumn("_first_starts", first_starts)
    last_start = F.greatest(F.col("_last_intra_start"),
                            F.when(F.col("_first_starts"), F.col("_first")))
    days = days.withColumn(
        "_carried", F.last(last_start, ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)))
    e = e.join(days.select(key, "_day", "_first_starts", "_carried"), [key, "_day"])
    is_start = F.when(F.col("_prev").isNull(), F.col("_first_starts")) \
        .otherwise(F.col("_t") - F.col("_prev") > gap)
    running = F.max(F.when(is_start, F.col("_t"))).over(
        in_day.rangeBetween(Window.unboundedPreceding, 0))
    start = F.coalesce(running, F.col("_carried"))
    return (e.withColumn("session_start", F.timestamp_micros(start))
            .drop("_day", "_t", "_prev", "_first_starts", "_carried"))
