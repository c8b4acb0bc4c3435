"""A plain-Python restatement of request validation, used by the tests as a
brute-force check of the Spark job on small tables."""

from __future__ import annotations

import json
import re
from decimal import Decimal

ENTITIES = [("departments", "departments"), ("jobs", "jobs"),
            ("hired_employees", "hired_employees"), ("employees", "hired_employees")]
MODELS = {
    "departments": [("id", "int"), ("department", "text")],
    "jobs": [("id", "int"), ("job", "text")],
    "hired_employees": [("id", "int"), ("name", "text"), ("datetime", "iso"),
                        ("department_id", "int"), ("job_id", "int")],
}
ISO = re.compile(r"(?s)(?!0000)(\d{4})-(\d{2})-(\d{2})(?:.([01]\d|2[0-3])(?::([0-5]\d)"
                 r"(?::([0-5]\d)(?:\.(\d+))?)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?", re.ASCII)


def iso_ok(text: str) -> bool:
    import datetime as dt
    m = ISO.fullmatch(text)
    if not m:
        return False
    try:
        dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return False
    return True


def parse(body):
    if body is None:
        return None, False
    try:
        return json.loads(body, parse_float=Decimal), True
    except ValueError:
        return None, False


def check_int(v):
    if isinstance(v, bool):
        return int(v), None
    if isinstance(v, int):
        return (v, None) if -2**63 <= v < 2**63 else (None, "int_range")
    if isinstance(v, Decimal):
        if v == v.to_integral_value():
            i = int(v)
            return (i, None) if -2**63 <= i < 2**63 else (None, "int_range")
        return None, "int_type"
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v, re.ASCII):
        i = int(v)
        return (i, None) if -2**63 <= i < 2**63 else (None, "int_range")
    return None, "int_type"


def validate(table, record):
    if not isinstance(record, dict):
        return [(None, "record_type")], None
    errors, values = [], {}
    for name, kind in MODELS[table]:
        if name not in record:
            errors.append((name, "missing"))
            continue
        v = record[name]
        if kind == "int":
            val, code = check_int(v)
        else:
            val, code = (v, None) if isinstance(v, str) else (None, "string_type")
            if code is None and kind == "iso" and not iso_ok(v):
                code = "iso_8601"
        if code:
            errors.append((name, code))
        values[name] = val
    return errors, (values if not errors else None)


def earliest(rows):
    """rows: (request_id, caller, received_at, body) -> earliest per id."""
    best = {}
    for r in rows:
        if r[0] not in best or r[2] < best[r[0]][2]:
            best[r[0]] = r
    return best


def records(requests):
    """Yields (request_id, entity, table, pos, record, errors, values)."""
    for rid, r in sorted(earliest(requests).items()):
        body, ok = parse(r[3])
        if not isinstance(body, dict):
            continue
        for entity, table in ENTITIES:
            if entity not in body:
                continue
            value = body[entity]
            items = list(enumerate(value)) if isinstance(value, list) else [(-1, value)]
            for pos, rec in items:
                if pos == -1:
                    errors, values = [(None, "record_type")], None
                else:
                    errors, values = validate(table, rec)
                yield rid, entity, table, pos, rec, errors, values


def falsy(body_text):
    body, ok = parse(body_text)
    return (not ok) or (not body)


def summaries(requests):
    out = {}
    per = {}
    for rid, entity, table, pos, rec, errors, values in records(requests):
        e = per.setdefault(rid, {}).setdefault(entity, [0, 0])
        e[0] += 1
        e[1] += 1 if errors else 0
    for rid, r in earliest(requests).items():
        if falsy(r[3]):
            out[rid] = (400, "Invalid or missing JSON", 0, 0, 0)
            continue
        ents = per.get(rid, {})
        processed = sum(n for n, bad in ents.values() if bad == 0)
        rejected = sum(bad for n, bad in ents.values())
        inserted = sum(n - bad for n, bad in ents.values())
        if rejected:
            status = 207 if processed else 400
            msg = "Partial success" if processed else "Failed to insert any records"
        else:
            status, msg = 200, "Data inserted successfully"
        out[rid] = (status, msg, processed, inserted, rejected)
    return out
