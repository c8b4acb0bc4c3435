"""Validated ingest of API requests and the views derived from it.

A request is the earliest delivery of its request_id. Its body is split
into records per entity, every record is checked against its table's
record model, valid records are appended to their tables and rejects are
set aside with all their errors; each request gets one answer:

* 200 'Data inserted successfully' when nothing was rejected,
* 207 'Partial success' when some records were rejected but an entity
  went through without any reject,
* 400 'Failed to insert any records' when rejects left no clean entity,
* 400 'Invalid or missing JSON' for bodies that are not JSON or are an
  empty or false JSON value.

Valid records are written even when other records of the same request
fail. ``records_processed`` counts only the records of entities without
any reject, while ``rows_inserted`` and ``rows_rejected`` give the true
numbers.

Plan shape. Picking the earliest delivery is the only shuffle: it
hash-partitions by request_id, and everything after it (parsing,
exploding, validating, per-entity and per-request counting) keeps that
partitioning, so the per-request aggregates add no further exchange.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.hire_time import with_iso_timestamp
from hirelake.operators.validate import validate
from hirelake.functions.timeutil import (MICROS_PER_DAY, MICROS_PER_HOUR, instant_micros,
                                         utc_date, utc_micros, utc_month)
from hirelake.sources.payloads import (earliest_deliveries, entity_values, explode_records,
                                       parse_bodies)
from hirelake.sources.tables import read_table
from hirelake.specs import DEPARTMENTS, ENTITY_TABLES, HIRED_EMPLOYEES, JOBS

MESSAGES = {200: "Data inserted successfully", 207: "Partial success",
            400: "Failed to insert any records"}
INVALID_JSON = "Invalid or missing JSON"

HIRE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id"]


def validated_records(requests: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Every record of every request's earliest delivery, validated.

    Columns: request_id, entity, table_name, pos, record (VARIANT), errors,
    ok and the typed field values (id, name, datetime, department_id,
    job_id, label). With ``keep_empty`` entities with an empty array keep a
    placeholder row whose ``record`` is NULL.
    """
    firsts = earliest_deliveries(requests)
    records = explode_records(entity_values(firsts), keep_empty=keep_empty)
    return validate(records)


def validate_records(requests: DataFrame) -> DataFrame:
    """(request_id, entity, pos, ok, errors) per exploded record."""
    return validated_records(requests).select("request_id", "entity", "pos", "ok", "errors")


def validate_rejected(requests: DataFrame) -> DataFrame:
    """The failing records with the record as sent (JSON text) and all errors."""
    return (validated_records(requests).where(~F.col("ok"))
            .select("request_id", "entity", "table_name", "pos",
                    F.to_json("record").alias("record"), "errors"))


def accepted_hires_from(validated: DataFrame) -> DataFrame:
    return (validated.where(F.col("ok") & (F.col("table_name") == HIRED_EMPLOYEES.name))
            .select("request_id", "entity", "pos", *HIRE_COLUMNS))


def accepted_hires(requests: DataFrame) -> DataFrame:
    """Typed hire records that pass validation, ready to append."""
    return accepted_hires_from(validated_records(requests))


def accepted_dimension_records_from(validated: DataFrame) -> DataFrame:
    dims = [DEPARTMENTS.name, JOBS.name]
    return (validated.where(F.col("ok") & F.col("table_name").isin(dims))
            .select("request_id", "table_name", "pos", "id", "label"))


def accepted_dimension_records(requests: DataFrame) -> DataFrame:
    """Typed department and job records that pass validation."""
    return accepted_dimension_records_from(validated_records(requests))


def answer_frame(requests: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every request's earliest delivery as validated rows: one row per
    record, one placeholder row (NULL record) per entity with an empty array
    and per request without entities, each carrying ``invalid`` and the
    ``carry`` columns. Everything after the one shuffle that picks the
    earliest delivery keeps its partitioning by request_id, so the answers
    are computed without another exchange or join."""
    firsts = earliest_deliveries(requests)
    entities = entity_values(firsts, carry, every_request=True)
    return validate(explode_records(entities, keep_empty=True, carry=("invalid", *carry)))


def _entity_counts(frame: DataFrame) -> DataFrame:
    is_record = F.col("record").isNotNull()
    return (frame
            .groupBy("request_id", "entity")
            .agg(F.count_if(is_record).alias("records"),
                 F.count_if(is_record & F.col("ok")).alias("accepted"),
                 F.count_if(is_record & ~F.col("ok")).alias("rejected"))
            .withColumn("successful", F.col("rejected") == 0))


def entity_outcomes(requests: DataFrame) -> DataFrame:
    """(request_id, entity, records, accepted, rejected, successful) per
    known entity key present in a body, empty arrays included."""
    return _entity_counts(answer_frame(requests).where(F.col("entity").isNotNull()))


def _answer(invalid: Column, processed: Column, rejected: Column) -> tuple[Column, Column]:
    """(status, message) of a request: ``processed`` counts the records of entities without a reject."""
    status = F.when(invalid, 400).when(rejected > 0, F.when(processed > 0, 207).otherwise(400)).otherwise(200)
    message = (F.when(invalid, INVALID_JSON)
               .when(rejected > 0, F.when(processed > 0, MESSAGES[207]).otherwise(MESSAGES[400]))
               .otherwise(MESSAGES[200]))
    return status.cast("int"), message


def summarize(frame: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One answer per request from its :func:`answer_frame` rows."""
    is_record = F.col("record").isNotNull()
    per_entity = (frame.groupBy("request_id", "entity")
                  .agg(F.max("invalid").alias("invalid"),
                       *[F.first(c).alias(c) for c in carry],
                       F.count_if(is_record).alias("records"),
                       F.count_if(is_record & F.col("ok")).alias("accepted"),
                       F.count_if(is_record & ~F.col("ok")).alias("rejected")))
    per_request = (per_entity.groupBy("request_id")
                   .agg(F.max("invalid").alias("invalid"),
                        *[F.first(c).alias(c) for c in carry],
                        F.sum(F.when(F.col("rejected") == 0, F.col("records")).otherwise(0))
                        .alias("records_processed"),
                        F.sum("accepted").alias("rows_inserted"),
                        F.sum("rejected").alias("rows_rejected")))
    zero = F.lit(0).cast("bigint")

    def count(c: str):
        return F.when(F.col("invalid"), zero).otherwise(F.coalesce(F.col(c).cast("bigint"), zero))

    processed, inserted, rejected = (count("records_processed"), count("rows_inserted"),
                                     count("rows_rejected"))
    status, message = _answer(F.col("invalid"), processed, rejected)
    return per_request.select("request_id", status.alias("status"),
                              message.alias("message"), processed.alias("records_processed"),
                              inserted.alias("rows_inserted"), rejected.alias("rows_rejected"),
                              *carry, "invalid")


ANSWER_COLUMNS = ["request_id", "status", "message", "records_processed", "rows_inserted",
                  "rows_rejected"]


def ingest_summary(requests: DataFrame) -> DataFrame:
    """The per-request answers, without writing anything."""
    return summarize(answer_frame(requests)).select(*ANSWER_COLUMNS)


def api_replies(requests: DataFrame) -> DataFrame:
    """(request_id, status, reply): the JSON reply to each request. Next to the message it echoes the records of entities
    without a reject, and names the errors of each rejected record; records stand as they were sent.

    Records are turned back into JSON from their VARIANT values, which keep their types. The lists of a reply are no longer
    than its request's body, and gathering them keeps the partitioning by request_id."""
    frame = answer_frame(requests)
    is_record, record = F.col("record").isNotNull(), F.to_json("record")
    errors = F.to_json("errors", {"ignoreNullFields": "false"})
    rejected = F.concat(F.lit('{"record":'), record, F.lit(',"errors":'), errors, F.lit("}"))
    ordered = lambda keep, text: F.sort_array(F.collect_list(F.when(keep, F.struct("pos", text.alias("json")))))
    entities = {name: rank for rank, (name, _) in enumerate(ENTITY_TABLES)}
    rank = F.coalesce(*[F.when(F.col("entity") == name, n) for name, n in entities.items()])
    per_entity = (frame.groupBy("request_id", "entity")
                  .agg(F.max("invalid").alias("invalid"), ordered(is_record, record).alias("records"),
                       ordered(is_record & ~F.col("ok"), rejected).alias("rejects"))
                  .withColumn("rank", rank))
    entity_records = F.struct("rank", F.when(F.size("rejects") == 0, F.col("records")).otherwise(F.slice("records", 1, 0)).alias("found"))
    joined = lambda lists: F.flatten(F.transform(F.sort_array(F.collect_list(lists)), lambda x: x["found"]["json"]))
    per_request = (per_entity.groupBy("request_id")
                   .agg(F.max("invalid").alias("invalid"), joined(entity_records).alias("successful"),
                        joined(F.struct("rank", F.col("rejects").alias("found"))).alias("failed")))
    status, message = _answer(F.col("invalid"), F.size("successful"), F.size("failed"))
    listed = lambda name: F.concat(F.lit(f',"{name}":['), F.array_join("successful" if name == "successful_records" else "failed", ","), F.lit("]"))
    details = F.when(F.col("status") == 200, F.concat(F.lit(',"records_processed":'), F.size("successful").cast("string"))) \
        .otherwise(F.concat(listed("successful_records"), listed("errors")))
    reply = F.when(F.col("invalid"), F.concat(F.lit('{"error":"'), F.col("message"), F.lit('"}'))) \
        .otherwise(F.concat(F.lit('{"message":"'), F.col("message"), F.lit('"'), details, F.lit("}")))
    return (per_request.withColumns({"status": status, "message": message})
            .select("request_id", "status", reply.alias("reply")))


REJECT_COLUMNS = ["request_id", "entity", "table_name", "pos", "record", "errors"]


def create_ingest_tables(spark: SparkSession, database: str) -> None:
    """Create the three stored tables and the rejects and answers tables."""
    from hirelake.plans.catalog import create_tables
    create_tables(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.rejects (request_id BIGINT, "
              "entity STRING, table_name STRING, pos INT, record STRING, "
              "errors ARRAY<STRUCT<field: STRING, code: STRING>>) USING parquet")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.ingest_responses (request_id BIGINT, "
              "status INT, message STRING, records_processed BIGINT, rows_inserted BIGINT, "
              "rows_rejected BIGINT) USING parquet")


def write_ingest(firsts: DataFrame, database: str) -> DataFrame:
    """Validate ``firsts`` (one delivery per request), append accepted
    records to their tables, append rejects and answers; return the answers
    computed for these requests.

    The validated records are persisted once and feed the five writes.
    """
    entities = entity_values(firsts, every_request=True)
    validated = validate(explode_records(entities, keep_empty=True, carry=("invalid",)))
    validated = validated.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = validated.where(F.col("record").isNotNull())
        for spec in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES):
            cols = ["id", "label"] if spec is not HIRED_EMPLOYEES else HIRE_COLUMNS
            (rows.where(F.col("ok") & (F.col("table_name") == spec.name))
             .select(*[F.col(c).alias(n) for c, n in zip(cols, spec.columns)])
             .write.insertInto(f"{database}.{spec.name}"))
        (rows.where(~F.col("ok"))
         .select("request_id", "entity", "table_name", "pos",
                 F.to_json("record").alias("record"), "errors")
         .write.insertInto(f"{database}.rejects"))
        answers = summarize(validated).select(*ANSWER_COLUMNS)
        answers.write.insertInto(f"{database}.ingest_responses")
    finally:
        validated.unpersist()
    return answers


def api_ingest(spark: SparkSession, requests: DataFrame, database: str) -> DataFrame:
    """Ingest every request's earliest delivery into ``database`` and return
    the answers as stored."""
    create_ingest_tables(spark, database)
    write_ingest(earliest_deliveries(requests), database)
    return spark.table(f"{database}.ingest_responses")


def ingest_status_daily(requests: DataFrame) -> DataFrame:
    """(day, status, requests, rows_inserted, rows_rejected) per UTC day of
    each request's earliest delivery."""
    answered = summarize(answer_frame(requests, ("received_at",)), ("received_at",))
    return (answered.groupBy(utc_date(F.col("received_at")).alias("day"), "status")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
                 F.sum("rows_rejected").cast("bigint").alias("rows_rejected")))


def rejection_rate_by_caller(requests: DataFrame) -> DataFrame:
    """Per caller of the earliest deliveries: requests, invalid bodies,
    records, rejected records and the reject rate."""
    answered = summarize(answer_frame(requests, ("caller",)), ("caller",))
    out = (answered.groupBy("caller")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if(F.col("status").isNotNull()
                           & (F.col("message") == INVALID_JSON)).alias("invalid_bodies"),
                F.sum(F.when(F.col("invalid"), 0).otherwise(F.col("rows_inserted")
                                                           + F.col("rows_rejected")))
                .cast("bigint").alias("records"),
                F.sum("rows_rejected").cast("bigint").alias("rejected")))
    return out.withColumn("reject_rate", F.when(F.col("records") > 0,
                                                F.col("rejected") / F.col("records")))


def reject_reason_summary(requests: DataFrame) -> DataFrame:
    """(table_name, field, code, errors, records, requests) over all errors
    of rejected records."""
    rejected = validated_records(requests).where(~F.col("ok"))
    errs = rejected.select("request_id", "entity", "pos", "table_name",
                           F.explode("errors").alias("e"))
    return (errs.groupBy("table_name", F.col("e.field").alias("field"),
                         F.col("e.code").alias("code"))
            .agg(F.count(F.lit(1)).alias("errors"),
                 F.count_distinct("request_id", "entity", "pos").alias("records"),
                 F.count_distinct("request_id").alias("requests")))


def payload_size_stats(requests: DataFrame) -> DataFrame:
    """Per caller and UTC month of every delivery: calls, body bytes and
    the records the bodies carry."""
    parsed = parse_bodies(requests.withColumn("row_caller", F.col("caller"))
                          .withColumn("row_received_at", F.col("received_at")),
                          ("row_caller", "row_received_at"))
    v = F.col("v")

    def n_records(entity):
        x = F.try_variant_get(v, f"$.{entity}", "variant")
        arr = F.try_variant_get(x, "$", "array<variant>")
        return F.when(x.isNull(), 0).when(arr.isNotNull(), F.size(arr)).otherwise(1)

    records = n_records(ENTITY_TABLES[0][0])
    for entity, _ in ENTITY_TABLES[1:]:
        records = records + n_records(entity)
    per_row = parsed.select(
        F.col("row_caller").alias("caller"),
        utc_month(F.col("row_received_at")).alias("month"),
        F.octet_length("body").alias("bytes"), records.alias("records"))
    return (per_row.groupBy("caller", "month")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("bytes").cast("bigint").alias("total_bytes"),
                 F.max("bytes").cast("bigint").alias("max_bytes"),
                 F.sum("records").cast("bigint").alias("records")))


def redelivered_requests(requests: DataFrame) -> DataFrame:
    """Requests delivered more than once and whether the copies agree."""
    return (requests.groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 (F.min(F.sha2("body", 256)) == F.max(F.sha2("body", 256))).alias("same_body"),
                 (F.min("caller") == F.max("caller")).alias("same_caller"))
            .where(F.col("deliveries") > 1))


def _accepted_hires_with_arrival(requests: DataFrame) -> DataFrame:
    """Accepted hires with their request's earliest arrival and caller.

    The arrival columns ride along from the deduplicated request, so no join
    is needed.
    """
    carry = ("received_at", "caller")
    firsts = earliest_deliveries(requests)
    records = explode_records(entity_values(firsts, carry), carry=carry)
    hires = validate(records).where(F.col("ok") & (F.col("table_name") == HIRED_EMPLOYEES.name))
    return hires.select("request_id", "entity", "pos", *HIRE_COLUMNS, *carry)


def late_api_hires(requests: DataFrame) -> DataFrame:
    """Accepted API hires reported more than 180 days after, or before,
    their hire time."""
    h = with_iso_timestamp(_accepted_hires_with_arrival(requests), only_valid=True)
    lag = instant_micros(F.col("received_at")) - utc_micros(F.col("hire_ts"))
    h = h.withColumn("lag_days", (lag / F.lit(MICROS_PER_DAY)).cast("bigint"))
    return (h.where((F.col("lag_days") > 180) | (lag < 0))
            .select("request_id", "entity", "pos", "id", "received_at", "hire_ts", "lag_days"))


def approx_hire_lag_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of hours between hire time and arrival,
    per caller, with the exact record count. ``percentile_approx`` keeps a
    bounded sketch per group and merges partial sketches, so a hot caller
    costs no more memory than any other."""
    h = with_iso_timestamp(_accepted_hires_with_arrival(requests), only_valid=True)
    lag = instant_micros(F.col("received_at")) - utc_micros(F.col("hire_ts"))
    lag_hours = lag / F.lit(float(MICROS_PER_HOUR))
    q = F.percentile_approx(lag_hours, [0.5, 0.9, 0.99], accuracy)
    return (h.groupBy("caller").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
            .select("caller", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# --- Runners over a folder of Parquet tables -------------------------------

def _requests(spark, folder):
    return read_table(spark, folder, "insert_requests")


def run_explode_payloads(spark, folder: str) -> DataFrame:
    from hirelake.sources.payloads import explode_payloads
    return explode_payloads(_requests(spark, folder))


def run_validate_records(spark, folder: str) -> DataFrame:
    return validate_records(_requests(spark, folder))


def run_validate_rejected(spark, folder: str) -> DataFrame:
    return validate_rejected(_requests(spark, folder))


def run_accepted_hires(spark, folder: str) -> DataFrame:
    return accepted_hires(_requests(spark, folder))


def run_accepted_dimension_records(spark, folder: str) -> DataFrame:
    return accepted_dimension_records(_requests(spark, folder))


def run_entity_outcomes(spark, folder: str) -> DataFrame:
    return entity_outcomes(_requests(spark, folder))


def run_api_ingest(spark, folder: str) -> DataFrame:
    from hirelake.session import new_database
    database, _ = new_database(spark, "ingest")
    return api_ingest(spark, _requests(spark, folder), database)


def run_api_replies(spark, folder: str) -> DataFrame:
    return api_replies(_requests(spark, folder))


def run_ingest_status_daily(spark, folder: str) -> DataFrame:
    return ingest_status_daily(_requests(spark, folder))


def run_rejection_rate_by_caller(spark, folder: str) -> DataFrame:
    return rejection_rate_by_caller(_requests(spark, folder))


def run_reject_reason_summary(spark, folder: str) -> DataFrame:
    return reject_reason_summary(_requests(spark, folder))


def run_payload_size_stats(spark, folder: str) -> DataFrame:
    return payload_size_stats(_requests(spark, folder))


def run_redelivered_requests(spark, folder: str) -> DataFrame:
    return redelivered_requests(_requests(spark, folder))


def run_late_api_hires(spark, folder: str) -> DataFrame:
    return late_api_hires(_requests(spark, folder))


def run_approx_hire_lag_quantiles(spark, folder: str) -> DataFrame:
    return approx_hire_lag_quantiles(_requests(spark, folder))


# --- Reference SQL (DuckDB) ------------------------------------------------

REDELIVERED_REQUESTS_SQL = r"""
SELECT request_id, count(*) AS deliveries, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT body) = 1 AS same_body,
       count(DISTINCT caller) = 1 AS same_caller
FROM insert_requests GROUP BY request_id HAVING count(*) > 1"""
