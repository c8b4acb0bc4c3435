"""Results must not depend on the session time zone: all calendar fields
are taken in UTC."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from hirelake.plans import backup, ingest, traffic, trends
from tests.conftest import data_dir

QUERIES = [ingest.run_ingest_status_daily, traffic.run_quota_violations,
           backup.run_backup_storage_by_month, trends.run_hires_by_weekday_hour,
           ingest.run_late_api_hires]


def canon(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, TimestampNTZType):
            c = c.cast("string")
        cols.append(c.cast("string").alias(f.name))
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_in_any_session_zone(spark, query):
    folder = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = canon(query(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = canon(query(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
