"""Ingest by a model that the library does not know."""

import pytest

from hirelake.plans.model_ingest import check_records, ingest_by_model, read_model

BADGES = {"table": "badges", "fields": [{"name": "issued_at", "type": "text", "rule": "iso_8601"}, {"name": "badge_no", "type": "int"},
                                        {"name": "label", "type": "text"}]}

# Made-up records, some of them faulty.
RECORDS = ['{"badge_no": "17", "issued_at": "2022-02-03", "label": "Gate", "extra": 1}', '{"badge_no": 1.5, "issued_at": "03/02/2022"}',
           '[1]', "{", None, '{"badge_no": 18, "issued_at": "2022-02-03T04:05:06Z", "label": ""}']


def test_records_are_checked_and_stored_by_their_model(spark, tmp_path):
    spark.sql(f"CREATE DATABASE badge_db LOCATION '{tmp_path}/db'")
    records = spark.createDataFrame([(r,) for r in RECORDS], "record string")
    got = {r.record: ([tuple(e) for e in r.errors], r.issued_at, r.badge_no, r.label) for r in ingest_by_model(spark, records, BADGES, "badge_db").collect()}
    no_object = ([(None, "record_type")], None, None, None)
    assert got == {
        RECORDS[0]: ([], "2022-02-03", 17, "Gate"), RECORDS[5]: ([], "2022-02-03T04:05:06Z", 18, ""), "[1]": no_object, "{": no_object, None: no_object,
        RECORDS[1]: ([("issued_at", "iso_8601"), ("badge_no", "int_type"), ("label", "missing")], None, None, None)}
    assert sorted(tuple(r) for r in spark.table("badge_db.badges").collect()) == [("2022-02-03", 17, "Gate"), ("2022-02-03T04:05:06Z", 18, "")]
    assert spark.table("badge_db.badges_rejects").count() == 4


def test_no_records_and_unknown_rules(spark):
    empty = spark.createDataFrame([], "record string")
    assert check_records(empty, read_model(BADGES)).columns == ["record", "ok", "errors", "issued_at", "badge_no", "label"]
    assert check_records(empty, read_model(BADGES)).count() == 0
    with pytest.raises(ValueError, match="rule"):
        read_model({"table": "t", "fields": [{"name": "a", "type": "int", "rule": "positive"}]})
