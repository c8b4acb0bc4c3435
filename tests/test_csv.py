import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from hirelake.plans import csv_load
from hirelake.sources.csv_lines import route
from tests.conftest import data_dir

SCHEMAS = {"hired_employees": (5, [0, 3, 4]), "departments": (2, [0]), "jobs": (2, [0])}


def route_py(name):
    for t in ("hired_employees", "departments", "jobs"):
        if t in name:
            return t
    return None


def parse_py(line, line_no, schema):
    """Reference line parser, written independently of the Spark one."""
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return "blank", None
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    return "open_quote", None
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k] + '"')
                    j = k + 2
                    continue
                buf.append(line[j:k])
                break
            end = k + 1
            if end < n and line[end] != ";":
                return "open_quote", None
            fields.append("".join(buf))
            i = end
        else:
            k = line.find(";", i)
            k = n if k < 0 else k
            fields.append(line[i:k] if k > i else None)
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append(None)
            break
    count, ints = SCHEMAS[schema]
    if len(fields) != count:
        return "field_count", fields
    for p in ints:
        v = fields[p]
        if v is not None and not (re.fullmatch(r"-?[0-9]+", v, re.ASCII)
                                  and -2**63 <= int(v) < 2**63):
            return "bad_integer", fields
    return "ok", fields


# Made-up uploaded lines: (line, expected status, expected fields) under the
# jobs schema.
CASES = [
    ("1;", "ok", ["1", None]),
    (";x", "ok", [None, "x"]),
    ('2;""', "ok", ["2", ""]),
    ('1;"a;""b"""', "ok", ["1", 'a;"b"']),
    ("id;job", "bad_integer", ["id", "job"]),
    ("1", "field_count", ["1"]),
    ("1;a;b", "field_count", ["1", "a", "b"]),
    ("1,a", "field_count", ["1,a"]),
    ("1.0;a", "bad_integer", ["1.0", "a"]),
    (" 4;a", "bad_integer", [" 4", "a"]),
    ('5;"open', "open_quote", None),
    ("", "blank", None),
    ("7;a\r", "ok", ["7", "a"]),
    ("99999999999999999999;a", "bad_integer", ["99999999999999999999", "a"]),
    ('"3";x', "ok", ["3", "x"]),
]


def test_line_cases(spark):
    rows = [("jobs_x.csv", i + 2, line) for i, (line, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.status, r.fields) for r in csv_load.csv_parse_lines(df).collect()}
    for i, (line, status, fields) in enumerate(CASES):
        assert got[i + 2] == (status, fields), line
        assert parse_py(line, i + 2, "jobs") == (status, fields), line


def test_bom_on_first_line_only(spark):
    # Made-up lines of one file, each starting with a byte order mark.
    rows = [("jobs.csv", 1, "﻿1;a"), ("jobs.csv", 2, "﻿2;b")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: (r.status, r.fields) for r in csv_load.csv_parse_lines(df).collect()}
    assert got[1] == ("ok", ["1", "a"])
    assert got[2] == ("bad_integer", ["﻿2", "b"])


def test_routing(spark):
    names = ["2021/hired_employees_v2.csv", "jobs_by_departments.csv", "old_jobs.txt",
             "Jobs.csv", "employees.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(route(df.file_name)).collect()]
    assert got == ["hired_employees", "departments", "jobs", None, None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_matches_reference(spark, scale):
    folder = data_dir(scale)
    lines = pq.read_table(f"{folder}/upload_lines.parquet").to_pylist()
    want = {}
    for r in lines:
        schema = route_py(r["file_name"])
        if schema:
            status, fields = parse_py(r["line"], r["line_no"], schema)
            want[(r["file_name"], r["line_no"])] = (schema, status,
                                                   fields if status != "open_quote" else None)
    df = spark.read.parquet(f"{folder}/upload_lines.parquet")
    got = {(r.file_name, r.line_no): (r.schema, r.status, r.fields)
           for r in csv_load.csv_parse_lines(df).collect()}
    assert got == want


def test_truncate_load_outcomes_and_final_tables(spark, tmp_path):
    folder = data_dir("sf0.001")
    reqs = pq.read_table(f"{folder}/load_requests.parquet").to_pylist()
    lines = pq.read_table(f"{folder}/upload_lines.parquet").to_pylist()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    want, final = {}, {}
    for q in sorted(reqs, key=lambda q: (q["requested_at"], q["request_id"])):
        schema = route_py(q["file_name"])
        file_lines = by_file.get(q["file_name"], [])
        parsed = [parse_py(r["line"], r["line_no"], schema)[0] for r in file_lines] \
            if schema else []
        if schema is None:
            out = "unknown_file_type"
        elif not file_lines:
            out = "file_missing"
        elif q["table_id"] not in SCHEMAS:
            out = "bad_target"
        elif schema != q["table_id"]:
            out = "schema_mismatch"
        elif any(s not in ("ok", "blank") for s in parsed):
            out = "bad_row"
        else:
            out = "loaded"
        n = sum(s == "ok" for s in parsed) if out == "loaded" else None
        want[q["request_id"]] = (out, n)
        if out == "loaded":
            final[q["table_id"]] = n
    db = "csv_test_db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tmp_path}/db'")
    requests = spark.read.parquet(f"{folder}/load_requests.parquet")
    upload = spark.read.parquet(f"{folder}/upload_lines.parquet")
    got = {r.request_id: (r.outcome, r.rows_loaded)
           for r in csv_load.csv_truncate_load(spark, requests, upload, db).collect()}
    assert got == want
    for table, n in final.items():
        assert spark.table(f"{db}.{table}").count() == n


def _reference_state(folder):
    reqs = pq.read_table(f"{folder}/load_requests.parquet").to_pylist()
    lines = pq.read_table(f"{folder}/upload_lines.parquet").to_pylist()
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append(r)
    judged = {}
    for name, rs in by_file.items():
        schema = route_py(name)
        if schema:
            judged[name] = [(r["line_no"], r["line"]) + parse_py(r["line"], r["line_no"], schema)
                            for r in rs]
    return reqs, by_file, judged


def test_file_check_and_quarantine_match_reference(spark):
    folder = data_dir("sf0.01")
    reqs, by_file, judged = _reference_state(folder)
    want = {}
    for name in {q["file_name"] for q in reqs}:
        schema = route_py(name)
        uploaded = name in by_file
        lines = judged.get(name, []) if schema else []
        bad = [no for no, _, st, _ in lines if st not in ("ok", "blank")]
        data = sum(st == "ok" for _, _, st, _ in lines)
        want[name] = (schema, uploaded, data, len(bad), min(bad) if bad else None,
                      uploaded and schema is not None and not bad)
    requests = spark.read.parquet(f"{folder}/load_requests.parquet")
    upload = spark.read.parquet(f"{folder}/upload_lines.parquet")
    got = {r.file_name: (r.schema, r.uploaded, r.data_rows, r.bad_lines, r.first_bad_line,
                         r.loadable) for r in csv_load.csv_file_check(requests, upload).collect()}
    assert got == want
    want_q = sorted((name, no, route_py(name), st, line)
                    for name in {q["file_name"] for q in reqs} if name in judged
                    for no, line, st, _ in judged[name] if st not in ("ok", "blank"))
    got_q = sorted(tuple(r) for r in csv_load.csv_quarantine(
        csv_load.csv_quarantine_lines(requests, upload)).collect())
    assert got_q == want_q


def test_replay_and_changes_match_reference(spark):
    folder = data_dir("sf0.01")
    reqs, by_file, judged = _reference_state(folder)

    def outcome(q):
        schema = route_py(q["file_name"])
        if schema is None or q["file_name"] not in by_file or q["table_id"] not in SCHEMAS \
                or schema != q["table_id"]:
            return False
        return all(st in ("ok", "blank") for _, _, st, _ in judged[q["file_name"]])

    loads = [q for q in sorted(reqs, key=lambda q: (q["requested_at"], q["request_id"]))
             if q["table_id"] == "hired_employees" and outcome(q)]

    def rows_of(name):
        out = []
        for no, _, st, fields in judged[name]:
            if st == "ok":
                out.append((no, int(fields[0]) if fields[0] is not None else None, fields[1],
                            fields[2], int(fields[3]) if fields[3] is not None else None,
                            int(fields[4]) if fields[4] is not None else None))
        return out

    requests = spark.read.parquet(f"{folder}/load_requests.parquet")
    upload = spark.read.parquet(f"{folder}/upload_lines.parquet")
    got_replay = sorted((r.line_no, r.id, r.name, r.datetime, r.department_id, r.job_id)
                        for r in csv_load.csv_load_replay_hires(requests, upload).collect())
    assert got_replay == sorted(rows_of(loads[-1]["file_name"])) if loads else got_replay == []

    want_changes = {}
    prev = {}
    for q in loads:
        cur = {}
        nulls = 0
        for _, i, *vals in rows_of(q["file_name"]):
            if i is None:
                nulls += 1
            else:
                cur.setdefault(i, []).append(tuple(vals))
        cur = {k: sorted(v, key=repr) for k, v in cur.items()}
        added = sum(k not in prev for k in cur)
        removed = sum(k not in cur for k in prev)
        changed = sum(k in prev and prev[k] != v for k, v in cur.items())
        unchanged = sum(k in prev and prev[k] == v for k, v in cur.items())
        want_changes[q["request_id"]] = (q["file_name"], added, removed, changed, unchanged, nulls)
        prev = cur
    got_changes = {r.request_id: (r.file_name, r.added, r.removed, r.changed, r.unchanged,
                                  r.null_id_rows)
                   for r in csv_load.csv_load_changes(requests, upload).collect()}
    assert got_changes == want_changes


def test_changes_see_a_value_move_between_columns(spark):
    # Made-up uploads: a value moves to the next column, a row is repeated, one id is missing.
    at = [dt.datetime(2022, 1, d) for d in (1, 2, 3)]
    files = {"hired_employees_1.csv": ["1;A;x;5;", "2;B;x;1;1", "3;C;x;1;1"],
             "hired_employees_2.csv": ["1;A;x;;5", "2;B;x;1;1", "2;B;x;1;1", "4;D;x;1;1", ";E;x;1;1"]}
    names = ["hired_employees_1.csv", "hired_employees_2.csv", "hired_employees_2.csv"]
    requests = spark.createDataFrame(
        [(i, "c", t, f, "hired_employees") for i, (t, f) in enumerate(zip(at, names))],
        "request_id bigint, caller string, requested_at timestamp, file_name string, table_id string")
    lines = spark.createDataFrame([(f, i, x) for f, xs in files.items() for i, x in enumerate(xs)],
                                  "file_name string, line_no bigint, line string")
    got = {tuple(r) for r in csv_load.csv_load_changes(requests, lines).collect()}
    assert got == {(0, names[0], 3, 0, 0, 0, 0), (1, names[1], 1, 1, 2, 0, 1), (2, names[2], 0, 0, 0, 3, 1)}


def test_schema_comes_from_the_file_name_not_its_folders():
    assert csv_load._route_name("/data/hired_employees_in/jobs_1.csv") == "jobs"
