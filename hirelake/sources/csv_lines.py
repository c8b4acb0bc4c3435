"""Uploaded CSV files: routing a file name to its fixed schema, and parsing
headerless ';'-delimited lines.

Files arrive as lines (file_name, line_no, line). Each line is parsed with
column expressions, so parsing runs in the JVM inside whole-stage code
generation and scales with the number of lines:

* ';' separates fields; a field starting with '"' is quoted, ends at a
  lone '"', and '""' inside it stands for '"'; a quoted field may hold ';';
* a trailing carriage return, and a byte order mark at the start of line 1,
  are removed first;
* an unquoted empty field is NULL, a quoted empty field is '';
* a line is 'blank' (skipped), 'open_quote' (a quote not closed on the
  line), 'field_count' (wrong number of fields), 'bad_integer' (an id field
  that is not an optional '-' and ASCII digits fitting 64 bits) or 'ok',
  tested in that order.

The same rules make a fail-fast load: one bad line fails the whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.operators.evaluation import evaluate_once
from hirelake.specs import ROUTING_ORDER, TABLES

# One field followed by its ';' (the line gets a ';' appended): a quoted
# field with doubled inner quotes, or an unquoted field not starting with '"'.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?:[^";][^;]*+)?);'
FIELD_RE = r'("[^"]*+(?:""[^"]*+)*+"|(?:[^";][^;]*+)?);'
# A well-formed line (with ';' appended) is a run of such fields.
LINE_RE = r"^(?:" + _FIELD + r")*+\z"
INT_TEXT_RE = r"^-?[0-9]+\z"

STATUSES = ("blank", "open_quote", "field_count", "bad_integer", "ok")


def route(file_name: Column) -> Column:
    """The schema a file loads with: the first of hired_employees,
    departments, jobs found in its name (case-sensitive), else NULL."""
    expr = None
    for spec in ROUTING_ORDER:
        hit = file_name.contains(spec.name)
        expr = F.when(hit, F.lit(spec.name)) if expr is None else expr.when(hit, spec.name)
    return expr.otherwise(F.lit(None).cast("string"))


def _clean(line: Column, line_no: Column) -> Column:
    no_bom = F.when((line_no == 1) & line.startswith("\ufeff"), F.substring(line, F.lit(2), F.length(line))) \
        .otherwise(line)
    return F.regexp_replace(no_bom, r"\r\z", "")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"')))
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def _expected_fields(schema: Column) -> Column:
    expr = None
    for spec in ROUTING_ORDER:
        n = F.lit(len(spec.fields))
        expr = F.when(schema == spec.name, n) if expr is None else expr.when(schema == spec.name, n)
    return expr


def _bad_integer(schema: Column, fields: Column) -> Column:
    expr = F.lit(False)
    for spec in ROUTING_ORDER:
        bad = F.lit(False)
        for i in spec.int_positions:
            v = F.get(fields, i)
            bad = bad | (v.isNotNull() & (~v.rlike(INT_TEXT_RE) | v.try_cast("bigint").isNull()))
        expr = F.when(schema == spec.name, bad).otherwise(expr)
    return expr


def parse_lines(lines: DataFrame, schema_col: str = "schema") -> DataFrame:
    """Add ``status`` and ``fields`` (array of unquoted texts) to lines that
    carry their file's routed schema in ``schema_col``."""
    clean = _clean(F.col("line"), F.col("line_no"))
    staged = lines.withColumn("_clean", clean)
    text = F.concat(F.col("_clean"), F.lit(";"))
    well_formed = text.rlike(LINE_RE)
    raw = F.regexp_extract_all(text, F.lit(FIELD_RE), 1)
    staged = staged.withColumn(
        "fields", F.when(well_formed & (F.col("_clean") != ""), F.transform(raw, _unquote)))
    # Each line is tokenised once; later checks and filters read the result.
    staged = evaluate_once(staged, keep=lines.columns)
    schema = F.col(schema_col)
    fields = F.col("fields")
    status = (F.when(F.col("_clean") == "", "blank")
              .when(fields.isNull(), "open_quote")
              .when(F.size(fields) != _expected_fields(schema), "field_count")
              .when(_bad_integer(schema, fields), "bad_integer")
              .otherwise("ok"))
    return evaluate_once(staged.withColumn("status", status).drop("_clean"),
                         keep=[*lines.columns, "fields"])


def routed_lines(upload_lines: DataFrame) -> DataFrame:
    """Lines of files whose name routes to a schema, parsed."""
    lines = upload_lines.withColumn("schema", route(F.col("file_name")))
    return parse_lines(lines.where(F.col("schema").isNotNull()))


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The 'ok' lines of one schema as typed rows of that table."""
    spec = TABLES[table]
    # get() rather than [] so that no evaluation order can index a short row.
    fields = F.col("fields")
    cols = [(F.get(fields, i).cast("bigint") if f.kind == "int" else F.get(fields, i))
            .alias(f.name) for i, f in enumerate(spec.fields)]
    return parsed.where((F.col("schema") == table) & (F.col("status") == "ok")).select(
        "file_name", "line_no", *cols)


def read_csv_file(spark, path: str, table: str) -> DataFrame:
    """Read headerless ';' CSV files at ``path`` with a table's fixed schema.

    Fail-fast: a short or long row, a header line or a non-integer id fails
    the read. ``nullValue`` is a character that never occurs, so that only a
    truly empty field becomes NULL while a quoted "" stays an empty string.
    """
    return (spark.read.schema(TABLES[table].schema)
            .options(sep=";", header=False, escape='"', quote='"', nullValue="\u0000",
                     emptyValue="", mode="FAILFAST", enforceSchema=True)
            .csv(path))
