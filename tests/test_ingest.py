import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from hirelake.plans import ingest
from hirelake.sources.payloads import explode_payloads
from tests import payload_reference as ref
from tests.conftest import data_dir

# Made-up request bodies for the test, including faulty ones.
FIXTURE_BODIES = [
    '{"jobs": [{"id": 90, "job": "Glazier"}, {"id": null, "job": "Roofer"}, {"id": 92, "job": "Joiner"}], '
    '"employees": [{"id": 33, "name": "Noor Adeyemi", "datetime": "2021-06-30", "department_id": 4, "job_id": 90}]}',
    '{"jobs":[{"id":1,"job":""},{"id":"2","job":"Developer","extra":true}]}',
    '{"departments":[{"id":1,"department":"Legal"},{"id":2}]}',
    '{"departments":[{"id":1.5,"department":"X"}],"jobs":[{"id":3.0,"job":"Tester"}]}',
    '{"employees":[{"id":1,"name":"Ana","datetime":"07/11/2021","department_id":1,'
    '"job_id":null}]}',
    '{"employees":[{"id":1,"name":"Ana","datetime":"2021-11-07T02:48:42Z","department_id":1,'
    '"job_id":1}]}',
    '{"jobs":[5]}',
    '{"jobs":[{"id":9223372036854775808,"job":"Big"}]}',
    '{"jobs":[]}',
    '{"other":[1]}',
    '{}',
    '{bad',
    '{"jobs":{"id":1,"job":"not an array"}}',
    '{"jobs":[{"id":1,"job":"a"}],"jobs":[{"id":2,"job":"last key wins"}]}',
    'null',
    '[1]',
    ' 0.' + '0' * 80,
    '{"jobs":[{"id":1e20,"job":"Big"}]}',
]

EXPECTED = {  # request_id: (status, records_processed, rows_inserted, rows_rejected)
    1: (207, 1, 3, 1), 2: (200, 2, 2, 0), 3: (400, 0, 1, 1), 4: (207, 1, 1, 1),
    5: (400, 0, 0, 1), 6: (200, 1, 1, 0), 7: (400, 0, 0, 1), 8: (400, 0, 0, 1),
    9: (200, 0, 0, 0), 10: (200, 0, 0, 0), 11: (400, 0, 0, 0), 12: (400, 0, 0, 0),
    13: (400, 0, 0, 1), 14: (200, 1, 1, 0), 15: (400, 0, 0, 0), 16: (200, 0, 0, 0),
    17: (400, 0, 0, 0), 18: (400, 0, 0, 1),
}


@pytest.fixture(scope="module")
def fixture_requests(spark):
    import datetime as dt
    rows = [(i + 1, "caller-a", dt.datetime(2021, 1, 1, 0, i), b)
            for i, b in enumerate(FIXTURE_BODIES)]
    # A later redelivery with another body is ignored.
    rows.append((2, "caller-b", dt.datetime(2021, 2, 1), '{"jobs":[7]}'))
    return spark.createDataFrame(rows, "request_id bigint, caller string, "
                                       "received_at timestamp, body string")


def test_fixture_outcomes(fixture_requests):
    got = {r.request_id: (r.status, r.records_processed, r.rows_inserted, r.rows_rejected)
           for r in ingest.ingest_summary(fixture_requests).collect()}
    assert got == EXPECTED


def test_fixture_error_codes(fixture_requests):
    codes = {(r.request_id, r.pos): [(e.field, e.code) for e in r.errors]
             for r in ingest.validate_rejected(fixture_requests).collect()}
    assert codes[(1, 1)] == [("id", "int_type")]
    assert codes[(3, 1)] == [("department", "missing")]
    assert codes[(4, 0)] == [("id", "int_type")]
    assert codes[(5, 0)] == [("datetime", "iso_8601"), ("job_id", "int_type")]
    assert codes[(7, 0)] == [(None, "record_type")]
    assert codes[(8, 0)] == [("id", "int_range")]
    assert codes[(13, -1)] == [(None, "record_type")]


def test_accepted_values_are_coerced(fixture_requests):
    dims = {(r.request_id, r.pos): (r.id, r.label)
            for r in ingest.accepted_dimension_records(fixture_requests).collect()}
    assert dims[(2, 1)] == (2, "Developer")
    assert dims[(4, 0)] == (3, "Tester")
    assert dims[(2, 0)] == (1, "")
    assert dims[(14, 0)] == (2, "last key wins")


def _table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    raw = _table_rows(folder, "insert_requests")
    rows = [(r["request_id"], r["caller"], r["received_at"], r["body"]) for r in raw]
    requests = spark.read.parquet(f"{folder}/insert_requests.parquet")

    want = ref.summaries(rows)
    got = {r.request_id: (r.status, r.message, r.records_processed, r.rows_inserted,
                          r.rows_rejected)
           for r in ingest.ingest_summary(requests).collect()}
    assert got == want

    want_rec = {(rid, ent, pos): (tbl, rec, errs)
                for rid, ent, tbl, pos, rec, errs, _ in ref.records(rows)}
    got_rec = {(r.request_id, r.entity, r.pos): (r.table_name, r.record)
               for r in explode_payloads(requests).collect()}
    assert set(got_rec) == set(want_rec)
    for k, (tbl, rec) in got_rec.items():
        assert tbl == want_rec[k][0]
        assert json.loads(rec, parse_float=Decimal) == want_rec[k][1]

    got_err = {(r.request_id, r.entity, r.pos): [(e.field, e.code) for e in r.errors]
               for r in ingest.validate_records(requests).collect()}
    assert got_err == {k: v[2] for k, v in want_rec.items()}


def test_api_ingest_writes_tables(spark, fixture_requests, tmp_path):
    db = "ingest_test_db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    answers = ingest.api_ingest(spark, fixture_requests, db)
    assert answers.count() == len(EXPECTED)
    assert spark.table(f"{db}.hired_employees").count() == 2
    assert spark.table(f"{db}.jobs").count() == 6
    assert spark.table(f"{db}.departments").count() == 1
    assert spark.table(f"{db}.rejects").count() == sum(rejected for *_, rejected in EXPECTED.values())
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.jobs").collect()}
    assert props.get("process") == "migration"


def test_outcomes_and_accepted_values_match_brute_force(spark):
    folder = data_dir("odd")
    raw = _table_rows(folder, "insert_requests")
    rows = [(r["request_id"], r["caller"], r["received_at"], r["body"]) for r in raw]
    requests = spark.read.parquet(f"{folder}/insert_requests.parquet")
    recs = list(ref.records(rows))

    want_hires = sorted(
        (rid, ent, pos, v["id"], v["name"], v["datetime"], v["department_id"], v["job_id"])
        for rid, ent, tbl, pos, rec, errs, v in recs if tbl == "hired_employees" and not errs)
    got_hires = sorted(tuple(r) for r in ingest.accepted_hires(requests).collect())
    assert got_hires == want_hires

    want_dims = sorted((rid, tbl, pos, v["id"], v["department" if tbl == "departments" else "job"])
                       for rid, ent, tbl, pos, rec, errs, v in recs
                       if tbl != "hired_employees" and not errs)
    got_dims = sorted(tuple(r) for r in ingest.accepted_dimension_records(requests).collect())
    assert got_dims == want_dims

    counts = {}
    for rid, r in ref.earliest(rows).items():
        body, ok = ref.parse(r[3])
        if isinstance(body, dict):
            for ent, _ in ref.ENTITIES:
                if ent in body:
                    counts[(rid, ent)] = [0, 0, 0]
    for rid, ent, tbl, pos, rec, errs, v in recs:
        c = counts[(rid, ent)]
        c[0] += 1
        c[1 if not errs else 2] += 1
    want_outcomes = {k: (a, b, c, c == 0) for k, (a, b, c) in counts.items()}
    got_outcomes = {(r.request_id, r.entity): (r.records, r.accepted, r.rejected, r.successful)
                    for r in ingest.entity_outcomes(requests).collect()}
    assert got_outcomes == want_outcomes

    per_caller = {}
    summaries = ref.summaries(rows)
    for rid, r in ref.earliest(rows).items():
        p = per_caller.setdefault(r[1], [0, 0, 0, 0])
        p[0] += 1
        p[1] += summaries[rid][1] == "Invalid or missing JSON"
    for rid, ent, tbl, pos, rec, errs, v in recs:
        p = per_caller[ref.earliest(rows)[rid][1]]
        p[2] += 1
        p[3] += bool(errs)
    got_rate = {r.caller: (r.requests, r.invalid_bodies, r.records, r.rejected)
                for r in ingest.rejection_rate_by_caller(requests).collect()}
    assert got_rate == {k: tuple(v) for k, v in per_caller.items()}


def test_pluggable_field_rule(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from hirelake.operators.validate import validate
    from hirelake.sources.payloads import earliest_deliveries, entity_values, explode_records
    from hirelake.specs import DEPARTMENTS, FieldSpec, TableSpec

    # A job model whose title must not be blank; made up for the test.
    strict_jobs = TableSpec("jobs", (FieldSpec("id", "int"),
                                     FieldSpec("job", "text", check=lambda v: F.trim(v) != "",
                                               check_code="blank")))
    reqs = spark.createDataFrame(
        [(1, "c", dt.datetime(2022, 1, 1), '{"jobs":[{"id":1,"job":" "},{"id":2,"job":"Dev"}]}')],
        "request_id bigint, caller string, received_at timestamp, body string")
    records = explode_records(entity_values(earliest_deliveries(reqs)))
    got = {r.pos: [(e.field, e.code) for e in r.errors] for r in validate(
        records, {"departments": DEPARTMENTS, "jobs": strict_jobs}).collect()}
    assert got == {0: [("job", "blank")], 1: []}


def test_payload_sizes_and_late_hires_match_brute_force(spark):
    import datetime as dt

    from tests.test_quality import _py_instant
    folder = data_dir("odd")
    raw = _table_rows(folder, "insert_requests")
    requests = spark.read.parquet(f"{folder}/insert_requests.parquet")

    want = {}
    for r in raw:
        body, ok = ref.parse(r["body"])
        n = 0
        if isinstance(body, dict):
            for ent, _ in ref.ENTITIES:
                if ent in body:
                    n += len(body[ent]) if isinstance(body[ent], list) else 1
        t = r["received_at"].astimezone(dt.timezone.utc)
        key = (r["caller"], dt.date(t.year, t.month, 1))
        w = want.setdefault(key, [0, 0, 0, 0])
        size = len(r["body"].encode("utf-8"))
        w[0] += 1
        w[1] += size
        w[2] = max(w[2], size)
        w[3] += n
    got = {(r.caller, r.month): [r.calls, r.total_bytes, r.max_bytes, r.records]
           for r in ingest.payload_size_stats(requests).collect()}
    assert got == want

    rows = [(r["request_id"], r["caller"], r["received_at"], r["body"]) for r in raw]
    firsts = ref.earliest(rows)
    want_late = {}
    for rid, ent, tbl, pos, rec, errs, v in ref.records(rows):
        if tbl != "hired_employees" or errs or not ref.iso_ok(v["datetime"]):
            continue
        received = firsts[rid][2].astimezone(dt.timezone.utc).replace(tzinfo=None)
        hire = _py_instant(v["datetime"])
        delta = received - hire
        days = int((delta.days * 86400 + delta.seconds + delta.microseconds / 1e6) / 86400)
        if days > 180 or received < hire:
            want_late[(rid, ent, pos)] = (v["id"], hire, days)
    got_late = {(r.request_id, r.entity, r.pos): (r.id, r.hire_ts, r.lag_days)
                for r in ingest.late_api_hires(requests).collect()}
    assert got_late == want_late


def test_padded_empty_body_is_invalid(spark):
    import datetime as dt
    reqs = spark.createDataFrame(
        [(1, "c", dt.datetime(2022, 1, 1), "{" + " " * 200 + "}"),
         (2, "c", dt.datetime(2022, 1, 1), "\n[ ]\n"),
         (3, "c", dt.datetime(2022, 1, 1), " 0.0 "),
         (4, "c", dt.datetime(2022, 1, 1), '"false"')],
        "request_id bigint, caller string, received_at timestamp, body string")
    got = {r.request_id: r.status for r in ingest.ingest_summary(reqs).collect()}
    assert got == {1: 400, 2: 400, 3: 400, 4: 200}


def plain_replies(requests):
    """The replies as JSON values, by the plain restatement of validation."""
    entities, replies = {}, {}
    for request_id, entity, _, _, record, errors, _ in ref.records(requests):
        entities.setdefault(request_id, {}).setdefault(entity, []).append((record, errors))
    for request_id, (status, message, processed, _, _) in ref.summaries(requests).items():
        parts = entities.get(request_id, {}).values()
        if message == ingest.INVALID_JSON:
            reply = {"error": message}
        elif status == 200:
            reply = {"message": message, "records_processed": processed}
        else:
            reply = {"message": message,
                     "successful_records": [r for rows in parts if not any(e for _, e in rows) for r, _ in rows],
                     "errors": [{"record": r, "errors": [{"field": f, "code": c} for f, c in e]} for rows in parts for r, e in rows if e]}
        replies[request_id] = (status, reply)
    return replies


@pytest.mark.parametrize("source", ["fixture", "sf0.001", "odd"])
def test_replies_equal_the_plain_restatement(spark, fixture_requests, source):
    requests = fixture_requests if source == "fixture" else spark.read.parquet(f"{data_dir(source)}/insert_requests.parquet")
    got = {r.request_id: (r.status, json.loads(r.reply, parse_float=Decimal)) for r in ingest.api_replies(requests).collect()}
    assert got == plain_replies([tuple(r) for r in requests.select("request_id", "caller", "received_at", "body").collect()])
