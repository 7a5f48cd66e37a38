"""Release rules, validation, loads and refreshes on a small hand-made lake."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stormkeep.plans import jobs, loads
from stormkeep.plans.current import CurrentData

from . import builders as b


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return b.build_scenario(spark, str(tmp_path_factory.mktemp("lake")))


def keyed(df, *cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_listing_keeps_three_segment_paths_only(spark, lake):
    paths = {r.path for r in jobs.list_lake(spark, lake).collect()}
    assert "allfiles/details/archive/" + b.D2000_OLD.split("/")[-1] not in paths
    assert "allfiles/details/README.txt" in paths


def test_manifest_flags_non_releases(spark, lake):
    m = {r.path: r for r in jobs.build_manifest(spark, lake).collect()}
    assert m["newfiles/details/x.csv.gz.part"].is_release is False
    assert m["newfiles/details/x.csv.gz.part"].table_name is None
    assert m[b.D2000_NEW].created.isoformat() == "2001-03-01"
    assert m[b.LOCATIONS].table_name == "locations"


def test_refresh_plan_decisions(spark, lake):
    plan = {(r.table_name, r.data_year): r for r in jobs.refresh_plan(spark, lake).collect()}
    assert plan[("details", 2000)].action == "replace"
    assert plan[("details", 2001)].action == "ignore"
    assert plan[("details", 2001)].file_name is None
    assert plan[("details", 2002)].action == "add"
    assert plan[("fatalities", 2000)].action == "replace"
    assert ("details", 1999) not in plan


def test_year_coverage_names_doubled_and_missing(spark, lake):
    cov = {(r.table_name, r.data_year): r.status for r in jobs.year_coverage(spark, lake).collect()}
    assert cov[("details", 1999)] == "doubled"
    assert cov[("details", 2000)] == "ok"
    assert cov[("details", 2002)] == "missing"


def test_loaded_details_follow_the_current_releases(spark, lake):
    got = keyed(jobs.loaded_details(spark, lake), "data_year", "EVENT_ID")
    # 2000: revision holds 1 (changed), 4, 5; 6 conflicts through swapped nulls.
    # 2001: the stale landing file loses to the accepted one. 1999: later file wins.
    assert got == Counter({(2000, 1): 1, (2000, 4): 1, (2000, 5): 1, (2001, 10): 1, (2001, 11): 1,
                           (2002, 20): 1, (1999, 31): 1})


def test_quarantine_lists_every_copy_with_reason(spark, lake):
    cd = CurrentData(spark, lake)
    q = keyed(cd.release_rows("details").quarantine(), "EVENT_ID", "reason")
    assert q == Counter({(6, "duplicate_key"): 2})
    old = cd.release_rows("details", cd.selected.where(F.col("path") == b.D2000_OLD))
    q_old = keyed(old.quarantine(), "EVENT_ID", "reason")
    assert q_old == Counter({(2, "duplicate_key"): 2, (None, "null_key"): 1})
    counts = old.file_counts().first()
    assert (counts.file_rows, counts.loaded_rows, counts.quarantined_rows, counts.repeat_rows) == (6, 2, 3, 1)


def test_constraint_violations(spark, lake):
    v = jobs.check_fatality_constraints(spark, lake).collect()
    assert v == []  # the empty revision is current for 2000
    cd = CurrentData(spark, lake)
    old = cd.release_rows("fatalities", cd.selected.where(F.col("path") == b.F2000_OLD)).violations()
    assert [(r.FATALITY_ID, tuple(r.violations)) for r in old.collect()] == [(None, ("null_key",))]


def test_corrections_apply_once_and_add_no_rows(spark, lake, tmp_path):
    d, f = b.scenario_rows()
    folder = b.write_lake(spark, str(tmp_path), [b.F2000_OLD, b.D2000_OLD], d, f,
                          corrections=[(999, "05/08/2000 12:00:00"), (999, "05/08/2000 12:00:00"),
                                       (12345, "01/01/2000 00:00:00")])
    fixed = {r.FATALITY_ID: r for r in jobs.apply_corrections(spark, folder).collect()}
    assert set(fixed) == {100, 101, 102}
    assert fixed[102].corrected and fixed[102].FATALITY_DATE == "05/08/2000 12:00:00"
    assert not fixed[100].corrected
    cur = {r.FATALITY_ID: r.FATALITY_TIMESTAMP for r in jobs.curate_fatalities(spark, folder).collect()}
    assert cur[102].isoformat() == "2000-05-08T12:00:00"


def _store_rows(store, table):
    return keyed(store.read(table), "data_year", "source_file", *([
        "EVENT_ID"] if table == "details" else ["FATALITY_ID", "EVENT_ID"]))


def _loaded_rows(spark, lake, table):
    df = jobs.loaded_details(spark, lake) if table == "details" else jobs.loaded_fatalities(spark, lake)
    return keyed(df, "data_year", "source_file", *(["EVENT_ID"] if table == "details"
                                                   else ["FATALITY_ID", "EVENT_ID"]))


def test_named_tables_report_what_a_landing_changes(spark, lake):
    rows = {(r.table_name, r.data_year): (r.rows_before, r.rows_after, r.rewritten) for r in jobs.catalog_tables(spark, lake).collect()}
    assert rows == {("details", 1999): (1, 1, False), ("details", 2000): (2, 3, True), ("details", 2001): (2, 2, False),
                    ("details", 2002): (0, 1, True), ("fatalities", 2000): (3, 0, True), ("fatalities", 2001): (1, 1, False)}
    for table in ("details", "fatalities"):
        assert keyed(spark.table(f"storms.{table}"), "data_year", "source_file", "EVENT_ID") == keyed(
            CurrentData(spark, lake).loaded(table), "data_year", "source_file", "EVENT_ID")
