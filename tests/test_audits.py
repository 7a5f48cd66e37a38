"""Constraint reports, audit rows and the end of a table, with values worked out by hand. All rows are invented."""

from __future__ import annotations

from stormkeep.operators import audits
from stormkeep.plans import jobs
from tests import builders as b

CHANGES = "table_name string, pre_delete long, post_delete long, post_update long, staged_rows long"


def test_rows_that_break_the_rules(spark, tmp_path):
    old, new = b.D1999_A, b.D2001_OLD
    details = [
        b.detail(old, 1), b.detail(old, 1),  # an exact repeat breaks no rule
        b.detail(old, 2, WFO="ABCD"), b.detail(old, 2, STATE="OHIO"), b.detail(new, 2),
        b.detail(old, None, BEGIN_DAY="123", DATA_SOURCE="LONG"), b.detail(old, None),
        b.detail(old, 3, BEGIN_DAY="12", WFO="ABC"),  # just as wide as allowed
        b.detail(old, 4, TOR_F_SCALE="EF10"), b.detail(old, 4, TOR_F_SCALE="EF10"),
    ]
    deaths = [b.fatality(b.F2001, 1, None), b.fatality(b.F2001, 2, 5, FATALITY_SEX="MF"), b.fatality(b.F2001, 2, 6)]
    lake = b.write_lake(spark, str(tmp_path), [old, new, b.F2001], details, deaths)
    found = [(r.EVENT_ID or 0, r.violations) for r in jobs.check_details_constraints(spark, lake).collect()]
    assert sorted(found) == [
        (0, ["null_key"]), (0, ["null_key", "width:BEGIN_DAY", "width:DATA_SOURCE"]),
        (2, ["duplicate_key"]), (2, ["duplicate_key", "width:WFO"]), (4, ["width:TOR_F_SCALE"]), (4, ["width:TOR_F_SCALE"])]
    found = [(r.FATALITY_ID, r.EVENT_ID, r.violations) for r in jobs.check_fatality_constraints(spark, lake).collect()]
    assert sorted(found) == [(1, None, ["null_key"]), (2, 5, ["width:FATALITY_SEX"])]


def test_audit_of_a_refresh(spark):
    """Details were replaced by fewer rows; fatalities lost a row on the way."""
    changes = spark.createDataFrame([("details", 10, 6, 9, 3), ("fatalities", 5, 5, 6, 2)], CHANGES)
    assert audits.audit_row(changes).first().asDict() == {
        "D_PreDelete": 10, "F_PreDelete": 5, "D_PostDelete": 6, "F_PostDelete": 5, "D_PostUpdate": 9, "F_PostUpdate": 6}
    assert sorted(map(tuple, audits.refresh_verdict(changes).collect())) == [
        ("details", 3, True, False, True), ("fatalities", 2, False, False, False)]


def test_last_rows_are_the_newest(spark, tmp_path):
    deaths = [b.fatality(b.F2001, i, 1, FATALITY_DATE=f"06/{1 + i * 7 % 25:02d}/2001 10:00:00") for i in range(25)]
    lake = b.write_lake(spark, str(tmp_path), [b.D2001_OLD, b.F2001], [b.detail(b.D2001_OLD, 1)], deaths)
    newest_first = sorted(range(25), key=lambda i: -(i * 7 % 25))
    assert [r.FATALITY_ID for r in jobs.last_rows(spark, lake).collect()] == newest_first[:20]
