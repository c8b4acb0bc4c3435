"""Plan checks: the shapes the jobs rely on for scale."""

from hirelake.plans import ingest
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_answers_shuffle_once(spark):
    requests = spark.read.parquet(f"{data_dir('sf0.001')}/insert_requests.parquet")
    plan = _plan(ingest.ingest_summary(requests))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_validation_runs_without_python(spark):
    requests = spark.read.parquet(f"{data_dir('sf0.001')}/insert_requests.parquet")
    plan = _plan(ingest.validate_records(requests))
    assert "Python" not in plan
