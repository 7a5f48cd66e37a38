"""Questions across events, deaths and releases, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stormkeep.operators import analytics, insights
from stormkeep.plans import jobs

from . import builders as b

D, F_ = b.D2001_OLD, b.F2001


@pytest.fixture(scope="module")
def scenario(spark, tmp_path_factory):
    return b.build_scenario(spark, str(tmp_path_factory.mktemp("lake")))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def deaths_lake(spark, tmp_path_factory):
    details = [
        b.detail(D, 1, DEATHS_DIRECT=2, DEATHS_INDIRECT=None, EPISODE_NARRATIVE="b"),
        b.detail(D, 2, DEATHS_DIRECT=1, EVENT_TYPE="Flood", STATE="IOWA", EPISODE_NARRATIVE="B", DAMAGE_CROPS="x"),
        b.detail(D, 3, DEATHS_DIRECT=None, EVENT_TYPE=None, EPISODE_ID=None),
        b.detail(D, 4, DEATHS_DIRECT=0, EPISODE_ID=11, BEGIN_DATE_TIME=None, STATE=None, EVENT_TYPE=None),
        b.detail(b.D1999_A, 2, DEATHS_DIRECT=1, EVENT_TYPE="Hail"),
    ]
    deaths = [
        b.fatality(F_, 10, 1, FATALITY_AGE=10), b.fatality(F_, 11, 1, FATALITY_AGE=21),
        b.fatality(b.F2000_OLD, 11, 1, FATALITY_AGE=None),  # listed again in another data year
        b.fatality(F_, 12, 2, FATALITY_TYPE="I", FATALITY_AGE=None), b.fatality(F_, 13, 2, FATALITY_TYPE="d"),
        b.fatality(F_, 14, 99, FATALITY_AGE=50),
    ]
    return b.write_lake(spark, str(tmp_path_factory.mktemp("deaths")), [D, b.D1999_A, F_, b.F2000_OLD], details, deaths)


def test_death_count_mismatches(spark, deaths_lake):
    assert rows(jobs.death_count_mismatches(spark, deaths_lake)) == [(1999, 2, 1, 0, 0, 1), (2001, 2, 1, 0, 0, 1)]


def test_deaths_by_event_type(spark, deaths_lake):
    assert rows(jobs.deaths_by_event_type(spark, deaths_lake)) == [
        ("Flood", 2, 0, 1, 40.0), ("Hail", 5, 3, 1, 21.0), (None, 1, 1, 0, 50.0)]


def test_episode_summary(spark, deaths_lake):
    found = {r.EPISODE_ID: r for r in jobs.episode_summary(spark, deaths_lake).collect()}
    first, last = dt.datetime(2000, 5, 7, 10), dt.datetime(2000, 5, 8, 11)
    assert tuple(found[10]) == (10, 3, ["Flood", "Hail"], ["IOWA", "TEXAS"], first, last, 2, 9,
                                Decimal("4500.00"), Decimal("0.00"), ["B", "b"])
    assert tuple(found[11])[1:7] == (1, [], [], None, last, 0)
    assert set(found) == {10, 11}


def test_release_changes(spark, scenario):
    """Events 2 and 6 conflict in their files and count as absent there."""
    assert rows(jobs.release_changes(spark, scenario)) == sorted([
        ("details", 2000, 1, None, "changed", ["DAMAGE_PROPERTY"]),
        ("details", 2000, 3, None, "removed", []),
        ("details", 2000, 4, None, "added", []), ("details", 2000, 5, None, "added", []),
        ("fatalities", 2000, 1, 100, "removed", []), ("fatalities", 2000, 4, 101, "removed", []),
        ("fatalities", 2000, 999, 102, "removed", []),
    ], key=repr)


def test_refresh_report(spark, scenario):
    found = {r.year: r for r in jobs.refresh_report(spark, scenario).collect()}
    year = found[2000]  # every event begins in May 2000 by its date text
    assert (year.events_before, year.events_after) == (5, 7)
    assert (year.property_before, year.property_after) == (Decimal("7500.00"), Decimal("2009000.00"))
    assert (year.fatalities_before, year.fatalities_after) == (3, 0)
    assert found[2001].fatalities_after == 1 and found[2001].events_after == 0


def test_given_releases(spark, scenario):
    assert jobs.read_details(spark, scenario, [b.D2000_OLD, b.F2001]).count() == 6
    replaced = jobs.replace_year(spark, scenario, 2001, release=b.D2001_STALE)
    assert (b.D2001_STALE, 12, "200107") in rows(replaced) and (D, 10, "200106") not in rows(replaced)


def test_few_event_types_are_counted_exactly(spark):
    for start in range(0, 3000, 100):
        types = spark.range(start, start + 18).selectExpr("concat('type ', id) AS EVENT_TYPE")
        types = types.union(spark.sql("SELECT '' UNION ALL SELECT NULL"))
        assert analytics.approx_distinct_event_types(types).first()[0] == 19
