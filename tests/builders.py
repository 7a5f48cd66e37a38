"""Small hand-made lakes written as a data folder, for scenario tests.

All rows are invented for the tests. Each builder writes the six input tables
under a folder and returns it.
"""

from __future__ import annotations

import datetime as dt

from stormkeep import schemas
from stormkeep.sources.tables import TABLE_SCHEMAS


def release(zone: str, table: str, year: int, created: str) -> str:
    return f"{zone}/{table}/Test_{table}-ftp_v1.0_d{year}_c{created}.csv.gz"


def detail(source_file: str, event_id, ym: str | None = "200005", **values) -> dict:
    row = {f.name: None for f in schemas.DETAILS_ROWS_SCHEMA.fields}
    row.update(source_file=source_file, EVENT_ID=event_id, BEGIN_YEARMONTH=ym, END_YEARMONTH=ym,
               BEGIN_DAY="7", END_DAY="8", STATE="TEXAS", EVENT_TYPE="Hail", CZ_TYPE="C",
               BEGIN_DATE_TIME="07-MAY-00 10:00:00", END_DATE_TIME="08-MAY-00 11:00:00",
               DEATHS_DIRECT=1, DEATHS_INDIRECT=0, INJURIES_DIRECT=2, INJURIES_INDIRECT=1,
               DAMAGE_PROPERTY="1.5K", DAMAGE_CROPS="0.00K", EPISODE_ID=10, CZ_NAME="TOWN",
               BEGIN_LAT=30.5, BEGIN_LON=-97.25)
    row.update(values)
    return row


def fatality(source_file: str, fatality_id, event_id, ym: str | None = "200005", **values) -> dict:
    row = {f.name: None for f in schemas.FATALITIES_ROWS_SCHEMA.fields}
    row.update(source_file=source_file, FATALITY_ID=fatality_id, EVENT_ID=event_id, FAT_YEARMONTH=ym,
               FAT_DAY="7", FAT_TIME="0", FATALITY_TYPE="D", FATALITY_DATE="05/07/2000 10:00:00",
               FATALITY_AGE=40, FATALITY_SEX="M", FATALITY_LOCATION="Outside", EVENT_YEARMONTH=ym)
    row.update(values)
    return row


def write_lake(spark, folder: str, listing: list[str], details: list[dict], fatalities: list[dict],
               corrections=(), event_types=(("Hail", "C"), ("Flood", "C"), ("Waterspout", "M")),
               pages=()) -> str:
    ts = dt.datetime(2026, 1, 1)
    frames = {
        "lake_files": [(p, 100, ts) for p in listing],
        "storm_details": [tuple(r[f.name] for f in schemas.DETAILS_ROWS_SCHEMA.fields) for r in details],
        "storm_fatalities": [tuple(r[f.name] for f in schemas.FATALITIES_ROWS_SCHEMA.fields)
                             for r in fatalities],
        "fatality_corrections": list(corrections),
        "event_types": list(event_types),
        "index_pages": list(pages),
    }
    for name, rows in frames.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


# A lake exercising the release rules: revision, stale landing, new year,
# doubled accepted year, empty revision, and dirty rows.
D2000_OLD = release("allfiles", "details", 2000, "20010101")
D2000_NEW = release("newfiles", "details", 2000, "20010301")
D2001_OLD = release("allfiles", "details", 2001, "20020101")
D2001_STALE = release("newfiles", "details", 2001, "20011201")
D2002_NEW = release("newfiles", "details", 2002, "20030101")
D1999_A = release("allfiles", "details", 1999, "20000101")
D1999_B = release("allfiles", "details", 1999, "20000201")
F2000_OLD = release("allfiles", "fatalities", 2000, "20010101")
F2000_EMPTY = release("newfiles", "fatalities", 2000, "20010401")
F2001 = release("allfiles", "fatalities", 2001, "20020101")
LOCATIONS = release("newfiles", "locations", 2000, "20010301")

LISTING = [D2000_OLD, D2000_NEW, D2001_OLD, D2001_STALE, D2002_NEW, D1999_A, D1999_B,
           F2000_OLD, F2000_EMPTY, F2001, LOCATIONS,
           "allfiles/details/README.txt", "newfiles/details/x.csv.gz.part",
           "allfiles/details/archive/" + D2000_OLD.split("/")[-1]]


def scenario_rows():
    d = [
        # accepted 2000: event 1 repeated exactly, event 2 conflicting, null key
        detail(D2000_OLD, 1), detail(D2000_OLD, 1), detail(D2000_OLD, 2, STATE="IOWA"),
        detail(D2000_OLD, 2, STATE="OHIO"), detail(D2000_OLD, None), detail(D2000_OLD, 3),
        # revision of 2000: event 1 changed, 3 dropped, 4 added, a late December row of 1999
        detail(D2000_NEW, 1, DAMAGE_PROPERTY="2M"), detail(D2000_NEW, 4), detail(D2000_NEW, 5, ym="199912"),
        # null values moved between two text columns must still count as differing
        detail(D2000_NEW, 6, BEGIN_LOCATION="X", END_LOCATION=None),
        detail(D2000_NEW, 6, BEGIN_LOCATION=None, END_LOCATION="X"),
        detail(D2001_OLD, 10, ym="200106"), detail(D2001_OLD, 11, ym=None),
        detail(D2001_STALE, 12, ym="200107"),
        detail(D2002_NEW, 20, ym="200201", EVENT_TYPE="hail "),
        detail(D1999_A, 30, ym="199901"), detail(D1999_B, 31, ym="199902"),
    ]
    f = [
        fatality(F2000_OLD, 100, 1), fatality(F2000_OLD, 100, 1), fatality(F2000_OLD, 101, 4),
        fatality(F2000_OLD, None, 1), fatality(F2000_OLD, 102, 999, FATALITY_DATE="UNKNOWN"),
        fatality(F2001, 200, 10, ym="200106", FATALITY_DATE="6/9/2001 4:05"),
    ]
    return d, f


def build_scenario(spark, folder: str) -> str:
    d, f = scenario_rows()
    return write_lake(spark, folder, LISTING, d, f,
                      corrections=[(999, "05/08/2000 12:00:00"), (999, "05/08/2000 12:00:00"),
                                   (12345, "01/01/2000 00:00:00")])
