"""hirelake: hiring-data loading, validation, backup and reporting on Spark.

The package is a library of functions from DataFrames to DataFrames plus a
few jobs that read and write tables. Sub-packages:

* ``sources``   - readers for the raw inputs (tables, API payloads, uploaded
  CSV lines, backup listings, Avro backups).
* ``functions`` - column expressions (hire-time parsing, integer coercion of
  JSON values, name normalisation).
* ``operators`` - reusable relational building blocks (record validation,
  upserts, connected components, gap and session detection, profiling).
* ``plans``     - the jobs and reports themselves, one function per query.
* ``streaming`` - Structured Streaming forms of the ingest and load jobs.
"""

__all__ = ["specs"]
