"""API request bodies: picking each request's earliest delivery and
splitting bodies into one row per record.

A body is a JSON object mapping entity names to arrays of records. Bodies
are parsed once into Spark's VARIANT type, which keeps each JSON value's own
type (string, integer, decimal, boolean, null, array, object). That is what
the record checks need: ``from_json`` with a target schema would coerce
``6`` to ``"6"`` and ``"1"`` to NULL and hide exactly the faults the
validation must report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.evaluation import evaluate_once
from hirelake.specs import ENTITY_TABLES

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(df: DataFrame) -> None:
    """A repeated JSON key keeps its last value, as the API's JSON parser does.

    Without this setting Spark would treat a body with a repeated key as
    invalid altogether.
    """
    df.sparkSession.conf.set(DUPLICATE_KEYS_CONF, "true")


def earliest_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest delivery (smallest received_at).

    A hash aggregate rather than a window: the partial aggregate runs before
    the shuffle and no task has to sort a whole key group. Rows with equal
    request_id and received_at are copies, so the pick is well defined.
    """
    first = F.min_by(F.struct("received_at", "caller", "body"), "received_at")
    return (requests.groupBy("request_id").agg(first.alias("d"))
            .select("request_id", "d.received_at", "d.caller", "d.body"))


def parsed_body(body: Column) -> Column:
    return F.try_parse_json(body)


# JSON texts of null, false, "", [], {} and zero in any spelling.
FALSE_BODY = (r'^[ \t\r\n]*(?:null|false|""|\[[ \t\r\n]*\]|\{[ \t\r\n]*\}'
              r'|-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?)[ \t\r\n]*\z')


def body_is_falsy(v: Column, body: Column) -> Column:
    """True when the body is missing, not JSON, or a JSON value Python treats
    as false: null, false, 0, '', [] or {}, however long it is written."""
    return v.isNull() | body.rlike(FALSE_BODY)


def parse_bodies(requests: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, *carry, body, v): each body parsed once into a VARIANT
    (NULL when it is not JSON)."""
    allow_duplicate_keys(requests)
    parsed = requests.select("request_id", *carry, "body", parsed_body(F.col("body")).alias("v"))
    return evaluate_once(parsed, keep=("request_id", *carry, "body"))


def entity_values(requests: DataFrame, carry: tuple[str, ...] = (),
                  every_request: bool = False) -> DataFrame:
    """(request_id, entity, table_name, value): one row per known entity key
    present in a body that is a JSON object. ``value`` is a VARIANT.
    Columns named in ``carry`` are kept alongside.

    A key lookup on anything but a JSON object gives NULL, so bodies that
    are not objects yield no entity without a separate type test.

    With ``every_request`` each request also carries ``invalid`` (see
    :func:`body_is_falsy`) and a request without any entity keeps one row
    whose entity and value are NULL, so per-request answers need no join.
    """
    parsed = parse_bodies(requests, carry)
    if every_request:
        parsed = parsed.withColumn("invalid", body_is_falsy(F.col("v"), F.col("body")))
        carry = ("invalid", *carry)
    v = F.col("v")
    present = F.array(*[
        F.struct(F.lit(entity).alias("entity"), F.lit(table).alias("table_name"),
                 F.try_variant_get(v, f"$.{entity}", "variant").alias("value"))
        for entity, table in ENTITY_TABLES])
    kept = F.filter(present, lambda s: s["value"].isNotNull())
    explode = F.inline_outer if every_request else F.inline
    return parsed.select("request_id", *carry, explode(kept))


def explode_records(entities: DataFrame, keep_empty: bool = False,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """(request_id, entity, table_name, pos, record): one row per element of
    each entity's array, ``pos`` 0-based; a value that is not an array gives
    one row with pos -1. ``record`` stays a VARIANT.

    With ``keep_empty`` an entity with an empty array keeps one row with a
    NULL ``pos`` and ``record``, so per-entity counts need no join.
    """
    value = F.col("value")
    elements = F.try_variant_get(value, "$", "array<variant>")
    staged = entities.select("request_id", *carry, "entity", "table_name", "value",
                             elements.alias("elements"))
    exploded = staged.select(
        "request_id", *carry, "entity", "table_name", "value",
        F.col("elements").isNotNull().alias("is_array"),
        F.posexplode_outer("elements").alias("p", "el"))
    if not keep_empty:
        exploded = exploded.where(~F.col("is_array") | F.col("p").isNotNull())
    return exploded.select(
        "request_id", *carry, "entity", "table_name",
        F.when(F.col("is_array"), F.col("p")).otherwise(F.lit(-1)).cast("int").alias("pos"),
        F.when(F.col("is_array"), F.col("el")).otherwise(F.col("value")).alias("record"))


def explode_payloads(requests: DataFrame) -> DataFrame:
    """The records of each request's earliest delivery, with the record as
    JSON text: (request_id, entity, table_name, pos, record)."""
    records = explode_records(entity_values(earliest_deliveries(requests)))
    return records.withColumn("record", F.to_json("record"))
