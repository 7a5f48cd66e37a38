"""Declared schemas of the release files and of the tables derived from them.

Release files are bound by position: the column order below is the file order.
Keys are nullable on read; validation (``operators.validation``) enforces them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()

# The 51 columns of a details release file, in file order.
DETAILS_COLUMNS: list[tuple[str, T.DataType]] = [
    ("BEGIN_YEARMONTH", S), ("BEGIN_DAY", S), ("BEGIN_TIME", S),
    ("END_YEARMONTH", S), ("END_DAY", S), ("END_TIME", S),
    ("EPISODE_ID", L), ("EVENT_ID", L), ("STATE", S), ("STATE_FIPS", I),
    ("YEAR", I), ("MONTH_NAME", S), ("EVENT_TYPE", S), ("CZ_TYPE", S),
    ("CZ_FIPS", I), ("CZ_NAME", S), ("WFO", S), ("BEGIN_DATE_TIME", S),
    ("CZ_TIMEZONE", S), ("END_DATE_TIME", S), ("INJURIES_DIRECT", I),
    ("INJURIES_INDIRECT", I), ("DEATHS_DIRECT", I), ("DEATHS_INDIRECT", I),
    ("DAMAGE_PROPERTY", S), ("DAMAGE_CROPS", S), ("SOURCE", S),
    ("MAGNITUDE", D), ("MAGNITUDE_TYPE", S), ("FLOOD_CAUSE", S),
    ("CATEGORY", I), ("TOR_F_SCALE", S), ("TOR_LENGTH", D), ("TOR_WIDTH", D),
    ("TOR_OTHER_WFO", S), ("TOR_OTHER_CZ_STATE", S), ("TOR_OTHER_CZ_FIPS", I),
    ("TOR_OTHER_CZ_NAME", S), ("BEGIN_RANGE", I), ("BEGIN_AZIMUTH", S),
    ("BEGIN_LOCATION", S), ("END_RANGE", I), ("END_AZIMUTH", S),
    ("END_LOCATION", S), ("BEGIN_LAT", D), ("BEGIN_LON", D), ("END_LAT", D),
    ("END_LON", D), ("EPISODE_NARRATIVE", S), ("EVENT_NARRATIVE", S),
    ("DATA_SOURCE", S),
]

# The 11 columns of a fatalities release file, in file order.
FATALITIES_COLUMNS: list[tuple[str, T.DataType]] = [
    ("FAT_YEARMONTH", S), ("FAT_DAY", S), ("FAT_TIME", S),
    ("FATALITY_ID", L), ("EVENT_ID", L), ("FATALITY_TYPE", S),
    ("FATALITY_DATE", S), ("FATALITY_AGE", I), ("FATALITY_SEX", S),
    ("FATALITY_LOCATION", S), ("EVENT_YEARMONTH", S),
]

# Declared text widths (characters), as the relational tables declare them,
# in file column order.
DETAILS_WIDTHS: list[tuple[str, int]] = [
    ("BEGIN_YEARMONTH", 6), ("BEGIN_DAY", 2), ("BEGIN_TIME", 4),
    ("END_YEARMONTH", 6), ("END_DAY", 2), ("END_TIME", 4),
    ("MONTH_NAME", 10), ("CZ_TYPE", 1), ("WFO", 3),
    ("BEGIN_DATE_TIME", 20), ("END_DATE_TIME", 20), ("MAGNITUDE_TYPE", 2),
    ("TOR_F_SCALE", 3), ("TOR_OTHER_WFO", 3), ("TOR_OTHER_CZ_STATE", 2),
    ("BEGIN_AZIMUTH", 6), ("END_AZIMUTH", 6), ("DATA_SOURCE", 3),
]
FATALITIES_WIDTHS: list[tuple[str, int]] = [
    ("FAT_YEARMONTH", 6), ("FAT_DAY", 2), ("FAT_TIME", 4),
    ("FATALITY_TYPE", 1), ("FATALITY_DATE", 19), ("FATALITY_SEX", 1),
    ("EVENT_YEARMONTH", 6),
]

DETAILS_KEY = ["EVENT_ID"]
FATALITIES_KEY = ["FATALITY_ID", "EVENT_ID"]

# Year-month column that dates a row of each table.
YEARMONTH_COLUMN = {"details": "BEGIN_YEARMONTH", "fatalities": "FAT_YEARMONTH"}
KEYS = {"details": DETAILS_KEY, "fatalities": FATALITIES_KEY}
WIDTHS = {"details": DETAILS_WIDTHS, "fatalities": FATALITIES_WIDTHS}
LOADED_TABLES = ("details", "fatalities")


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


DETAILS_SCHEMA = struct_of(DETAILS_COLUMNS)
FATALITIES_SCHEMA = struct_of(FATALITIES_COLUMNS)
FILE_SCHEMAS = {"details": DETAILS_SCHEMA, "fatalities": FATALITIES_SCHEMA}

# Release rows as held in a table: the lake path of the file, then the file's columns.
SOURCE_FILE = ("source_file", S)
DETAILS_ROWS_SCHEMA = struct_of([SOURCE_FILE] + DETAILS_COLUMNS)
FATALITIES_ROWS_SCHEMA = struct_of([SOURCE_FILE] + FATALITIES_COLUMNS)
ROWS_SCHEMAS = {"details": DETAILS_ROWS_SCHEMA, "fatalities": FATALITIES_ROWS_SCHEMA}

# Stored tables: partitioned by the data year of the release file.
STORED_SCHEMAS = {
    t: struct_of([("data_year", I), SOURCE_FILE] + cols)
    for t, cols in (("details", DETAILS_COLUMNS), ("fatalities", FATALITIES_COLUMNS))
}

# Rows left out by validation: where they came from, why, and their values.
QUARANTINE_SCHEMAS = {
    t: struct_of([("table_name", S), ("data_year", I), SOURCE_FILE, ("reason", S)] + cols)
    for t, cols in (("details", DETAILS_COLUMNS), ("fatalities", FATALITIES_COLUMNS))
}

LAKE_FILES_SCHEMA = struct_of([("path", S), ("length", L), ("modified", T.TimestampType())])
INDEX_PAGES_SCHEMA = struct_of(
    [("page_id", L), ("url", S), ("fetched_at", T.TimestampType()), ("html", S)]
)
EVENT_TYPES_SCHEMA = struct_of([("event_type", S), ("cz_designator", S)])
DETAILS_TEXT_SCHEMA = struct_of([("record_id", L), SOURCE_FILE, ("record", S)])
ARRIVALS_SCHEMA = struct_of([("arrival_id", L), SOURCE_FILE, ("records", L), ("arrived_at", T.TimestampType())])
LISTINGS_SCHEMA = struct_of([("listing_id", L), ("path", S), ("listed_at", T.TimestampType())])
CORRECTIONS_SCHEMA = struct_of([("EVENT_ID", L), ("FATALITY_DATE", S)])

MANIFEST_SCHEMA = struct_of([
    ("zone", S), ("path", S), ("file_name", S), ("table_name", S),
    ("data_year", I), ("created", T.DateType()), ("is_release", T.BooleanType()),
])

DAMAGE = T.DecimalType(18, 2)
CURATED_DETAILS_COLUMNS = [
    "BEGIN_TIMESTAMP", "END_TIMESTAMP", "EPISODE_ID", "EVENT_ID", "STATE",
    "LOCALITY", "EVENT_TYPE", "DEATHS", "INJURIES", "DAMAGED_PROPERTY",
    "DAMAGED_CROPS", "BEGIN_LAT", "BEGIN_LON", "END_LAT", "END_LON", "year",
]
CURATED_FATALITIES_COLUMNS = (
    ["FATALITY_TIMESTAMP"] + [n for n, _ in FATALITIES_COLUMNS] + ["year"]
)
CURATED_DETAILS_SCHEMA = struct_of([
    ("BEGIN_TIMESTAMP", T.TimestampNTZType()), ("END_TIMESTAMP", T.TimestampNTZType()),
    ("EPISODE_ID", L), ("EVENT_ID", L), ("STATE", S), ("LOCALITY", S),
    ("EVENT_TYPE", S), ("DEATHS", I), ("INJURIES", I),
    ("DAMAGED_PROPERTY", DAMAGE), ("DAMAGED_CROPS", DAMAGE),
    ("BEGIN_LAT", D), ("BEGIN_LON", D), ("END_LAT", D), ("END_LON", D), ("year", I),
])
CURATED_FATALITIES_SCHEMA = struct_of(
    [("FATALITY_TIMESTAMP", T.TimestampNTZType())] + FATALITIES_COLUMNS + [("year", I)]
)
CURATED_SCHEMAS = {"details": CURATED_DETAILS_SCHEMA, "fatalities": CURATED_FATALITIES_SCHEMA}

# Chronological order of curated rows (ascending, nulls first).
CHRONOLOGICAL_ORDER = {
    "details": ["BEGIN_TIMESTAMP", "END_TIMESTAMP", "EPISODE_ID", "EVENT_ID"],
    "fatalities": ["FATALITY_TIMESTAMP", "EVENT_ID", "FATALITY_ID"],
}
