"""A plain replay of calls on the three tables, one after the other."""

from collections import defaultdict

KINDS = {"load_csv": 0, "insert_data": 1}


def replay(records, loads, files, until=None):
    """``records`` and ``loads`` are lists of dicts, ``files`` maps a file name to its rows. Returns the tables and one log row per change."""
    by_request = defaultdict(list)
    for r in records:
        by_request[r["called_at"], r["request_id"]].append(r)
    calls = [(at, 1, i, rows) for (at, i), rows in by_request.items()] + [(x["called_at"], 0, x["request_id"], x) for x in loads]
    tables, log = {"departments": [], "jobs": [], "hired_employees": []}, []
    for at, kind, request_id, content in sorted(calls, key=lambda c: c[:3]):
        if until is not None and at > until:
            break
        if kind == 0:
            name = content["table_name"]
            before = len(tables[name])
            tables[name] = [dict(r, endpoint="load_csv", request_id=request_id) for r in files[content["file_name"]]]
            log.append(("load_csv", request_id, name, at, len(tables[name]), before, len(tables[name])))
            continue
        for name in sorted({r["table_name"] for r in content}):
            rows = [dict(r, endpoint="insert_data") for r in content if r["table_name"] == name]
            tables[name] += rows
            log.append(("insert_data", request_id, name, at, len(rows), 0, len(tables[name])))
    return tables, log
