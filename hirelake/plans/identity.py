"""Employee identity clusters: stored hire rows that describe one person.

Two distinct rows are linked when they share a non-NULL employee id, or
have the same non-NULL hire-time text and the same normalised name (NFC,
trimmed, single-spaced, lower case; NULL or empty names never link).
Clusters are the connected components of those links.

Rows sharing an id are linked by definition, so every id is one node of
the graph ("id nodes"); only rows without an id are nodes of their own.
Name-and-time keys then join nodes, and components are found by label
propagation (``operators.components``). Labels order id nodes first and
then by id, so a cluster's label carries its smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions.names import normalize_name
from hirelake.operators.components import connected_components
from hirelake.sources.tables import read_table
from hirelake.specs import HIRED_EMPLOYEES

COLUMNS = HIRED_EMPLOYEES.columns


def employee_identity_clusters(hires: DataFrame) -> DataFrame:
    """(id, name, datetime, department_id, job_id, cluster_id, cluster_size)
    per distinct row of hired_employees."""
    rows = hires.select(*COLUMNS).distinct()
    row = F.struct(*[F.col(c) for c in COLUMNS])
    node = F.when(F.col("id").isNotNull(),
                  F.struct(F.lit(0).alias("kind"), F.col("id").alias("id"),
                           F.lit(None).cast(rows.select(row.alias("r")).schema["r"].dataType)
                           .alias("row")))\
        .otherwise(F.struct(F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("id"),
                            row.alias("row")))
    rows = rows.withColumn("node", node)
    norm = normalize_name(F.col("name"))
    keyed = rows.withColumn("norm", norm)
    edges = (keyed.where(F.col("datetime").isNotNull() & F.col("norm").isNotNull()
                         & (F.col("norm") != ""))
             .select("node", F.struct("datetime", "norm").alias("key")))
    labels = connected_components(rows.select("node"), edges)
    labelled = rows.join(labels, "node")
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labelled.join(sizes, "label")
            .select(*COLUMNS, F.col("label.id").alias("cluster_id"), "cluster_size"))


def run_employee_identity_clusters(spark, folder: str) -> DataFrame:
    return employee_identity_clusters(read_table(spark, folder, "hired_employees"))
