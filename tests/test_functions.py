"""Cleaning expressions on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stormkeep.functions import amounts, datetimes, text
from stormkeep.functions.sql import register_functions


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_event_timestamps_both_centuries_and_bad_text(spark):
    got = one_col(spark, [
        "09-MAR-55 01:02:03", "31-DEC-30 23:59:00", "01-JAN-31 00:00:00", "29-feb-00 12:00:00",
        "14-MAR-21 02:30:00", "30-FEB-21 00:00:00", "01-XXX-21 00:00:00", None,
        "9-MAR-55 01:02:03", "09-MAR-55 01:02:60", "09-MAR-55 24:00:00", "09-MAR-55 01:02:03 ",
    ], datetimes.event_timestamp)
    assert got == [
        dt.datetime(1955, 3, 9, 1, 2, 3), dt.datetime(2030, 12, 31, 23, 59), dt.datetime(1931, 1, 1),
        dt.datetime(2000, 2, 29, 12), dt.datetime(2021, 3, 14, 2, 30), None, None, None,
        None, None, None, None,
    ]


def test_spring_forward_wall_clock_kept_in_a_zone_with_dst(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["14-MAR-21 02:30:00"], datetimes.event_timestamp)
        assert got == [dt.datetime(2021, 3, 14, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_two_digit_year_window(spark):
    got = one_col(spark, ["09-MAR-55 x", "31-DEC-30 y", "01-JAN-31", "01-JAN-0", None, "01-JAN-ab"],
                  datetimes.datetime_text_year)
    assert got == [1955, 2030, 1931, None, None, None]


def test_month_numbers(spark):
    got = one_col(spark, [" January", "DEC", "jan", None, "xyz", "Ju", "sept"], datetimes.month_number)
    assert got == ["01", "12", "01", None, None, None, "09"]


def test_month_number_sql_function_gives_empty_text_for_null(spark):
    register_functions(spark)
    got = spark.sql("SELECT month_number(' January'), month_number('DEC'), "
                    "month_number(CAST(NULL AS STRING)), month_number('xyz')").first()
    assert tuple(got) == ("01", "12", "", None)


@pytest.mark.parametrize("value, expected", [
    ("12.50K", "12500.00"), ("3M", "3000000.00"), ("1.2B", "1200000000.00"), (".5K", "500.00"),
    ("250", "250.00"), ("0.00K", "0.00"), (None, "0.00"), ("1.005K", "1010.00"),
    ("1000K", None), ("2500", None), ("K", None), ("4k", None), ("7H", None), ("1,5K", None),
    ("", None), ("  12.5K", "12500.00"), ("5.K", "5000.00"), ("-2K", "-2000.00"),
    ("999.995K", None), ("12.5K ", None), ("1e3", None),
])
def test_damage_amounts(spark, value, expected):
    got = one_col(spark, [value], amounts.decode_amount)[0]
    assert (None if got is None else str(got)) == expected


def test_fatality_timestamps(spark):
    got = one_col(spark, [
        "03/09/2001 04:05:06", "3/09/2001 04:05:06", "3/09/2001 04:05", "3/9/2001 4:05",
        "12/25/2001 14:05", "x", None, "UNKNOWN", "00/00/0000 00:00:00", "2001-03-09 04:05:06",
        "02/30/2001 10:00", "03/09/2001 04:05:06 extra",
    ], datetimes.fatality_timestamp)
    assert got == [
        dt.datetime(2001, 3, 9, 4, 5, 6), dt.datetime(2001, 3, 9, 4, 5, 6), dt.datetime(2001, 3, 9, 4, 5),
        dt.datetime(2001, 3, 9, 4, 5), dt.datetime(2001, 12, 25, 14, 5), None, None, None, None, None,
        None, None,
    ]


def test_fatality_day_takes_text_before_first_blank(spark):
    got = one_col(spark, ["3/9/2001 4:05", "12/25/2001", "13/01/2001 1:00", None, "2001-03-09"],
                  datetimes.fatality_day)
    assert got == [dt.date(2001, 3, 9), dt.date(2001, 12, 25), None, None, None]


def test_date_keys(spark):
    df = spark.createDataFrame(
        [("199903", "7"), ("199903", "17"), ("199903", None), (None, "7"), ("199903", "123")],
        "ym string, d string")
    got = [r[0] for r in df.select(datetimes.date_key("ym", "d")).collect()]
    assert got == ["19990307", "19990317", None, None, "199903123"]


def test_yearmonth_year(spark):
    got = one_col(spark, ["199903", "19", None, "abcd01", "2001"], datetimes.yearmonth_year)
    assert got == [1999, None, None, None, 2001]


def test_plain_double_text(spark):
    values = [150.0, 29.7178, -97.7702, 0.0005, 12345678.5, 0.0, -0.0, None, 1e-10, 2.5e20]
    got = one_col(spark, values, text.plain_double_text, "double")
    assert got == ["150.0", "29.7178", "-97.7702", "0.0005", "12345678.5", "0.0", "-0.0", None,
                   "0.0000000001", "250000000000000000000.0"]
    for s, v in zip(got, values):
        if v is not None:
            assert float(s) == v


def test_decimal_type_of_amounts(spark):
    df = spark.createDataFrame([("1K",)], "v string").select(amounts.decode_amount("v").alias("x"))
    assert df.schema["x"].dataType.simpleString() == "decimal(18,2)"
    assert df.first()[0] == Decimal("1000.00")
