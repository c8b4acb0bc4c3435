"""Table specifications: one declaration of each table's schema and its
record model, used by CSV loading, JSON validation and backups alike."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hirelake.functions.hire_time import iso_ok


@dataclass(frozen=True)
class FieldSpec:
    """One field of a record model: its name and its kind, 'int' or 'text'.

    ``check`` is an optional rule run after the type check passes: a
    function from the field's typed value (a Column) to a boolean Column.
    Where it is false the field fails with ``check_code``. Rules are column
    expressions, so they run inside the same code-generated projection as
    the type checks.
    """
    name: str
    kind: str
    check: Callable[[Column], Column] | None = None
    check_code: str | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    fields: tuple[FieldSpec, ...]
    properties: dict = field(default_factory=lambda: {"process": "migration"})

    @property
    def schema(self) -> StructType:
        return StructType([
            StructField(f.name, LongType() if f.kind == "int" else StringType(), True)
            for f in self.fields])

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def int_positions(self) -> list[int]:
        return [i for i, f in enumerate(self.fields) if f.kind == "int"]

    def ddl(self) -> str:
        return ", ".join(
            f"{f.name} {'BIGINT' if f.kind == 'int' else 'STRING'}" for f in self.fields)


HIRED_EMPLOYEES = TableSpec("hired_employees", (
    FieldSpec("id", "int"),
    FieldSpec("name", "text"),
    FieldSpec("datetime", "text", check=iso_ok, check_code="iso_8601"),
    FieldSpec("department_id", "int"),
    FieldSpec("job_id", "int"),
))

DEPARTMENTS = TableSpec("departments", (
    FieldSpec("id", "int"),
    FieldSpec("department", "text"),
))

JOBS = TableSpec("jobs", (
    FieldSpec("id", "int"),
    FieldSpec("job", "text"),
))

# The three stored tables, in the order the file router tests their names.
ROUTING_ORDER = (HIRED_EMPLOYEES, DEPARTMENTS, JOBS)

TABLES = {s.name: s for s in ROUTING_ORDER}

# Entity keys accepted in API bodies and the table each one feeds, in the
# order entities are processed. Both hire keys feed hired_employees.
ENTITY_TABLES = (
    ("departments", "departments"),
    ("jobs", "jobs"),
    ("hired_employees", "hired_employees"),
    ("employees", "hired_employees"),
)

# The daily backup run covers these tables in this order.
BACKUP_ORDER = ("departments", "hired_employees", "jobs")
