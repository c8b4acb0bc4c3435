"""Accepting records for any table from its model alone.

A model is data: a table's name and its fields in order, each with a type (``int`` or ``text``) and
perhaps a rule. It can come from a JSON file or a configuration table::

    {"table": "badges", "fields": [{"name": "badge_id", "type": "int"},
                                   {"name": "issued_at", "type": "text", "rule": "iso_8601"}]}

The table is created from the model, and records are checked and typed by it with the same column
expressions as the built-in tables; nothing else names the fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.hire_time import iso_ok
from hirelake.operators.validate import ERROR_TYPE, validate
from hirelake.plans.catalog import create_table
from hirelake.session import written
from hirelake.sources.payloads import allow_duplicate_keys
from hirelake.specs import FieldSpec, TableSpec

RULES = {"iso_8601": iso_ok}
TYPES = ("int", "text")


def read_model(model: Mapping) -> TableSpec:
    """The table specification of a model; raises on types and rules that don't exist."""
    fields = []
    for field in model["fields"]:
        rule = field.get("rule")
        if field["type"] not in TYPES or (rule is not None and rule not in RULES):
            raise ValueError(f"unknown type or rule in field {dict(field)}")
        fields.append(FieldSpec(field["name"], field["type"], RULES.get(rule), rule))
    return TableSpec(model["table"], tuple(fields))


def check_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """(record, ok, errors, then the model's fields) for each of ``records`` (record: JSON text). Fields are typed
    where the record is valid, else NULL. Text that is no JSON object is a 'record_type' error."""
    allow_duplicate_keys(records)
    parsed = records.select(F.col("record").alias("_sent"), F.lit(spec.name).alias("table_name"), F.lit(0).alias("pos"),
                            F.coalesce(F.try_parse_json("record"), F.parse_json(F.lit("null"))).alias("record"))
    checked = validate(parsed, {spec.name: spec})
    return checked.select(F.col("_sent").alias("record"), "ok", "errors", *spec.columns)


def ingest_by_model(spark: SparkSession, records: DataFrame, model: Mapping, database: str) -> DataFrame:
    """Append the valid ``records`` (record: JSON text) to the model's table in ``database`` and the others, with their errors,
    to ``{table}_rejects``; both are created if missing. Returns all records as :func:`check_records` judges them."""
    spec = read_model(model)
    table = create_table(spark, database, spec)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table}_rejects (record STRING, errors {ERROR_TYPE}) USING parquet")
    checked = written(check_records(records, spec), "checked-records")
    checked.where("ok").select(*spec.columns).write.insertInto(table)
    checked.where("not ok").select("record", "errors").write.insertInto(f"{table}_rejects")
    return checked
