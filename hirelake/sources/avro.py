"""Avro reading and writing.

Spark's Avro source is an external module. It is addressed by its class
name, which resolves whenever the module's classes are on the classpath,
also where the short name ``avro`` is not registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, *folder_columns: str) -> None:
    """Write ``df`` as Avro files under a new folder ``path`` (never
    overwriting): one file per task, so large tables give many shards.
    ``folder_columns`` give each of their values a folder of its own."""
    df.write.format(AVRO_FORMAT).mode("errorifexists").partitionBy(*folder_columns).save(path)


def read_avro(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read Avro files with the schema stored in them; only ``*.avro`` files."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.format(AVRO_FORMAT).option("pathGlobFilter", "*.avro").load(paths)
