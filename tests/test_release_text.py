"""Raw CSV records typed column by column. All records are made up for the tests."""

from __future__ import annotations

import csv
import io

import pytest

from stormkeep import schemas
from stormkeep.sources.release_text import FIELD_COUNT, bad_value_report, typed_records

NAMES = [name for name, _ in schemas.DETAILS_COLUMNS]


def record(**texts: str) -> str:
    """A record whose fields are empty but for ``texts``, given as written in the file."""
    return ",".join(texts.get(name, "") for name in NAMES)


def typed(spark, *records: str | None):
    rows = spark.createDataFrame(
        [(i, "newfiles/details/x", r) for i, r in enumerate(records)], schemas.DETAILS_TEXT_SCHEMA)
    return typed_records(rows).orderBy("record_id")


@pytest.mark.parametrize("written, column, value, bad", [
    ('"a, ""b""\r\nc"', "EVENT_NARRATIVE", 'a, "b"\r\nc', []),
    ('""', "STATE", None, []),
    ('""""', "STATE", '"', []),
    ("  TEXAS ", "STATE", "  TEXAS ", []),
    ("\x01b\x01a", "STATE", "\x01b\x01a", []),
    ('"\x01,b"', "STATE", "\x01,b", []),
    (" +07 ", "YEAR", 7, []),
    ("   ", "YEAR", None, []),
    ("2147483647", "YEAR", 2147483647, []),
    ("2147483648", "YEAR", None, ["YEAR=2147483648"]),
    ("2147483648", "EVENT_ID", 2147483648, []),
    ("1.0", "YEAR", None, ["YEAR=1.0"]),
    ('" 1,200"', "CZ_FIPS", None, ["CZ_FIPS= 1,200"]),
    ("7\t", "YEAR", None, ["YEAR=7\t"]),
    ("-1.5e2", "MAGNITUDE", -150.0, []),
    ("1e999", "MAGNITUDE", None, ["MAGNITUDE=1e999"]),
    ("NaN", "MAGNITUDE", None, ["MAGNITUDE=NaN"]),
    ("5d", "MAGNITUDE", None, ["MAGNITUDE=5d"]),
])
def test_one_field(spark, written, column, value, bad):
    row = typed(spark, record(**{column: written})).first()
    assert row[column] == value and row.bad_values == bad
    assert all(row[n] is None for n in NAMES if n != column)


def test_records_that_break_the_field_rules(spark):
    broken = [None, "", record() + ",", record()[1:], record(STATE='"A'), record(STATE='A"B"'),
              record(STATE='"A"B'), record(STATE='"A"B"'), record(STATE="A\nB"), record(STATE='"')]
    for row in typed(spark, *broken).collect():
        assert row.bad_values == ["record"] and all(row[n] is None for n in NAMES), broken[row.record_id]


def test_texts_come_back_from_a_csv_writer(spark):
    texts = ['plain', 'with, comma', 'say ""', '"', ',",', "line\nbreak\r\n", "é \x01a,", "x" * 200_000, '"' * 20_001]
    lines = []
    for text in texts:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow([text if n in ("STATE", "DATA_SOURCE") else "" for n in NAMES])
        lines.append(out.getvalue())
    rows = typed(spark, *lines).collect()
    assert [r.STATE for r in rows] == texts and [r.DATA_SOURCE for r in rows] == texts


def test_bad_values_are_reported_in_column_order(spark):
    rows = typed(spark, record(END_LON="west", STATE_FIPS="?"), record(), "x")
    assert [tuple(r) for r in bad_value_report(rows).collect()] == [
        (0, "newfiles/details/x", "STATE_FIPS=?"), (0, "newfiles/details/x", "END_LON=west"),
        (2, "newfiles/details/x", "record")]
    assert FIELD_COUNT == 51 and typed(spark).count() == 0
