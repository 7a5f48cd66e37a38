"""Storms and double reports, worked out by hand and against all pairs. All events are invented for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from stormkeep.operators import storms
from stormkeep.plans import jobs
from tests import builders as b

EVENTS = ("data_year int, EVENT_ID long, STATE string, CZ_TYPE string, CZ_FIPS int, EVENT_TYPE string, BEGIN_LOCATION string,"
          "BEGIN_TIMESTAMP timestamp_ntz, END_TIMESTAMP timestamp_ntz, DEATHS int, INJURIES int,"
          "DAMAGED_PROPERTY decimal(20,2), DAMAGED_CROPS decimal(20,2)")


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(1980, 1, 1) + dt.timedelta(days=day, hours=hour)


def some_events(days: int) -> list[tuple]:
    """Random events of two states; some have no begin, no end, an early end, or last for months."""
    rng = random.Random(3)
    out = []
    for i in range(600):
        begin = at(rng.randrange(days), rng.randrange(24))
        end = begin + dt.timedelta(hours=rng.choice([-5, 0, 1, 9, 30, 30, 200, 2000 if i % 20 == 0 else 3]))
        out.append((1980 + i % 2, i // 2 if i % 50 == 0 else i, rng.choice(["TEXAS", "IOWA", "IOWA", None]), "C", rng.choice([1, 1, None]),
                    rng.choice(["Hail", "Flood"]), rng.choice(["Town", None]), None if i % 40 == 1 else begin,
                    None if i % 7 == 0 else end, i % 3, None, Decimal(i), None))
    return out


def span(event) -> tuple[dt.datetime, dt.datetime]:
    begin, end = event[7:9]
    return begin, max(begin, end or begin)


def test_storms_are_chains_of_overlapping_events(spark):
    events, wanted = some_events(900), []
    for state in ("TEXAS", "IOWA"):
        for event in sorted((e for e in events if e[2] == state and e[7]), key=span):
            begin, end = span(event)
            if wanted and wanted[-1][0] == state and begin <= wanted[-1][2]:
                storm = wanted[-1]
            else:
                wanted.append(storm := [state, begin, end, 0, set(), 0, 0, Decimal(0), Decimal(0)])
            storm[2] = max(storm[2], end)
            storm[3], storm[5], storm[7] = storm[3] + 1, storm[5] + event[9], storm[7] + event[11]
            storm[4].add(event[5])
    found = storms.storms(spark.createDataFrame(events, EVENTS)).collect()
    assert sorted(map(tuple, found)) == sorted((*w[:4], sorted(w[4]), *w[5:]) for w in wanted)
    assert 20 < len(wanted) < 500
    assert storms.storms(spark.createDataFrame([], EVENTS)).count() == 0


def test_double_reports_against_all_pairs(spark):
    events, wanted = some_events(60), []
    for x in events:
        for y in events:
            if x[1] < y[1] and x[2:7] == y[2:7] and None not in (x[2], x[4], x[7], y[7]):
                (a, b_), (c, d) = span(x), span(y)
                if a <= d and c <= b_:
                    wanted.append((x[0], x[1], y[0], y[1], x[2], x[5], max(a, c), min(b_, d)))
    found = storms.double_reports(spark.createDataFrame(events, EVENTS)).collect()
    assert sorted(map(tuple, found)) == sorted(wanted) and len(wanted) > 50


def test_from_release_rows(spark, tmp_path):
    rows = [b.detail(b.D1999_A, 1, EPISODE_ID=None, CZ_FIPS=5), b.detail(b.D1999_A, 1, EPISODE_ID=None, CZ_FIPS=5),
            b.detail(b.D1999_A, 2, EPISODE_ID=None, CZ_FIPS=5, BEGIN_DATE_TIME="08-MAY-00 11:00:00", END_DATE_TIME=None),
            b.detail(b.D1999_A, 3, CZ_FIPS=5, EVENT_TYPE="Flood"), b.detail(b.D1999_A, 4, EPISODE_ID=None, STATE=None)]
    lake = b.write_lake(spark, str(tmp_path), [b.D1999_A], rows, [])
    first, last = dt.datetime(2000, 5, 7, 10), dt.datetime(2000, 5, 8, 11)
    assert [tuple(r) for r in jobs.storms_without_episode(spark, lake).collect()] == [
        ("TEXAS", first, last, 2, ["Hail"], 2, 6, Decimal("3000.00"), Decimal("0.00"))]
    assert [tuple(r) for r in jobs.double_reports(spark, lake).collect()] == [(1999, 1, 1999, 2, "TEXAS", "Hail", last, last)]
