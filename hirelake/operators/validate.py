"""Record validation as one Spark job.

Each exploded record is checked against the record model of its table
(``hirelake.specs``): a record that is not a JSON object is a
'record_type' error; otherwise every field is checked in model order and
each failing field adds one (field, code) entry. All checks are column
expressions over VARIANT values, so validation is a narrow, code-generated
projection; no Python runs per record and no shuffle is needed.

The work is staged in three projections (field values, then each field's
JSON type, then values and error codes) so that every field is extracted
and typed once per record, however many checks read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.json_values import lax_int_typed, strict_text_typed
from hirelake.operators.evaluation import evaluate_once
from hirelake.specs import TABLES, TableSpec

ERROR_TYPE = "array<struct<field:string,code:string>>"


def _fields(specs: dict[str, TableSpec]) -> dict[str, str]:
    kinds: dict[str, str] = {}
    for spec in specs.values():
        for f in spec.fields:
            if kinds.setdefault(f.name, f.kind) != f.kind:
                raise ValueError(f"field {f.name} has two kinds; validate its tables apart")
    return kinds


def validate(records: DataFrame, specs: dict[str, TableSpec] = TABLES) -> DataFrame:
    """Add ``ok``, ``errors`` and one typed column per field of the models ``specs``.

    ``records`` has ``table_name``, ``pos`` and ``record`` (VARIANT). Typed
    columns of fields a table does not have are NULL; ``label`` holds the
    text of the second field of models with two (department or job), unless a model
    has a field of that name.
    """
    kinds = _fields(specs)
    record = F.col("record")
    staged = records.select(
        "*",
        (F.schema_of_variant(record).startswith("OBJECT") & (F.col("pos") >= 0))
        .alias("_is_object"),
        *[F.try_variant_get(record, f"$.{name}", "variant").alias(f"_x_{name}")
          for name in kinds])
    staged = staged.select("*", *[F.schema_of_variant(F.col(f"_x_{name}")).alias(f"_t_{name}")
                                  for name in kinds])
    value_cols, code_cols = [], []
    for name, kind in kinds.items():
        x, t = F.col(f"_x_{name}"), F.col(f"_t_{name}")
        value, code = lax_int_typed(x, t) if kind == "int" else strict_text_typed(x, t)
        value_cols.append(value.alias(f"_v_{name}"))
        code_cols.append(F.when(x.isNull(), F.lit("missing")).otherwise(code)
                         .alias(f"_c_{name}"))
    staged = staged.select("*", *value_cols, *code_cols)
    # Field rules run after the type check passes.
    for spec in specs.values():
        for f in spec.fields:
            if f.check is not None:
                c, v = F.col(f"_c_{f.name}"), F.col(f"_v_{f.name}")
                failed = ((F.col("table_name") == spec.name) & c.isNull()
                          & ~F.coalesce(f.check(v), F.lit(False)))
                staged = staged.withColumn(
                    f"_c_{f.name}", F.when(failed, F.lit(f.check_code)).otherwise(c))

    def entry(name: str):
        c = F.col(f"_c_{name}")
        return F.when(c.isNotNull(), F.struct(F.lit(name).alias("field"), c.alias("code")))

    errors = None
    for name, spec in specs.items():
        errs = F.array_compact(F.array(*[entry(f.name) for f in spec.fields]))
        is_table = F.col("table_name") == name
        errors = F.when(is_table, errs) if errors is None else errors.when(is_table, errs)
    record_type = F.array(F.struct(F.lit(None).cast("string").alias("field"),
                                   F.lit("record_type").alias("code")))
    errors = F.when(~F.col("_is_object"), record_type).otherwise(errors).cast(ERROR_TYPE)
    staged = staged.withColumn("errors", errors).withColumn("ok", F.size("errors") == 0)
    staged = evaluate_once(staged, keep=records.columns)

    ok = F.col("ok")
    typed = {name: F.when(ok, F.col(f"_v_{name}")) for name in kinds}
    pairs = [(name, spec.fields[1].name) for name, spec in specs.items() if len(spec.fields) == 2]
    if pairs and "label" not in kinds:
        second = F.coalesce(*[F.when(F.col("table_name") == name, F.col(f"_v_{f}").cast("string")) for name, f in pairs])
        typed["label"] = F.when(ok, second)
    return staged.select(*[c for c in records.columns if c not in typed], "errors", "ok",
                         *[value.alias(name) for name, value in typed.items()])
