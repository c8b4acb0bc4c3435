"""Loading CSV files as they land in a folder.

The stream reads only file metadata (path and modification time). Each
micro-batch routes its new files to their fixed schema by name (the path
below the landing folder, folders included) and, per
table, loads the newest one (ties broken by path) with the fail-fast CSV
reader, replacing the table atomically; older files of the same batch are
superseded. Data never passes through the driver: only file names do, and
the load itself is a distributed read and write. Outcomes are kept per
batch attempt and committed last, so a replayed batch loads the same file
again with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake.plans.csv_load import _route_name, load_csv
from hirelake.streaming.batches import commit_batch, new_attempt, read_store, write_batch

ARRIVAL_SCHEMA = ("path STRING, table_name STRING, outcome STRING, rows_loaded BIGINT, "
                  "detail STRING")


MALFORMED = "MALFORMED_RECORD_IN_PARSING"
"""Spark's name for a line that breaks the schema. Other errors, as of storage, say nothing of the file."""


def _relative(path: str, landing: str) -> str:
    """The file's name below the landing folder, folders included."""
    base = landing.removeprefix("file:").rstrip("/") + "/"
    at = path.find(base)
    return path[at + len(base):] if at >= 0 else path.rsplit("/", 1)[-1]


def load_arrivals(files: DataFrame, batch_id: int, database: str, root: str,
                  landing: str) -> None:
    spark = files.sparkSession
    attempt = new_attempt()
    landed = sorted(((r.modificationTime, r.path) for r in
                     files.select("path", "modificationTime").collect()), reverse=True)
    newest: dict[str, str] = {}
    outcomes = []
    for _, path in landed:
        table = _route_name(_relative(path, landing))
        if table is None:
            outcomes.append((path, None, "unknown_file_type", None, None))
        elif table in newest:
            outcomes.append((path, table, "superseded", None, newest[table]))
        else:
            try:
                n = load_csv(spark, path, f"{database}.{table}", spec_name=table)
                newest[table] = path
                outcomes.append((path, table, "loaded", n, None))
            except Exception as exc:
                if MALFORMED not in str(exc.__cause__):
                    raise  # the batch runs again
                outcomes.append((path, table, "bad_row", None, str(exc)))
    write_batch(spark.createDataFrame(outcomes, ARRIVAL_SCHEMA), root, "arrivals", batch_id,
                attempt)
    commit_batch(spark, root, batch_id, attempt)


def start_csv_arrival_stream(spark: SparkSession, landing: str, database: str, root: str,
                             checkpoint: str, available_now: bool = True):
    """Start loading files that land under ``landing`` into ``database``."""
    from hirelake.plans.catalog import create_tables
    create_tables(spark, database)
    files = (spark.readStream.format("binaryFile")
             .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
             .option("recursiveFileLookup", "true")
             .load(landing).select("path", "modificationTime"))
    writer = (files.writeStream
              .foreachBatch(lambda df, bid: load_arrivals(df, bid, database, root, landing))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def arrival_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_store(spark, root, "arrivals", ARRIVAL_SCHEMA)
