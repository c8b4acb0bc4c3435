"""Reading the stored tables.

Tables are Parquet datasets named after the table inside one folder. Reads
are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def hiring_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hired_employees, departments, jobs) read from one folder."""
    return (read_table(spark, folder, "hired_employees"),
            read_table(spark, folder, "departments"),
            read_table(spark, folder, "jobs"))
