"""Typed values rendered back to the text a release file would hold."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormkeep.functions.datetimes import _text


def plain_double_text_sql(x: str) -> str:
    """Shortest decimal text that reads back to the same double, never in
    exponent form, with at least one digit after the point ('150.0', '0.0005').

    Spark renders doubles in shortest form but switches to exponent form below
    1e-3 and from 1e7; the point is then moved within the digits themselves.
    """
    s = f"CAST({x} AS STRING)"
    sign = f"CASE WHEN {s} LIKE '-%' THEN '-' ELSE '' END"
    first = f"regexp_extract({s}, '([0-9])[.]', 1)"
    rest = f"nullif(regexp_extract({s}, '[.]([0-9]+)E', 1), '0')"
    digits = f"concat({first}, coalesce({rest}, ''))"
    power = f"CAST(regexp_extract({s}, 'E(.+)', 1) AS INT)"
    small = f"concat('0.', repeat('0', -({power}) - 1), {digits})"
    padded = f"rpad({digits}, greatest(length({digits}), {power} + 1), '0')"
    large = f"concat(left({padded}, {power} + 1), '.', coalesce(nullif(substring({padded}, {power} + 2), ''), '0'))"
    return f"CASE WHEN {s} LIKE '%E-%' THEN concat({sign}, {small}) WHEN {s} LIKE '%E%' THEN concat({sign}, {large}) ELSE {s} END"


def plain_double_text(x: str) -> Column:
    return F.expr(plain_double_text_sql(_text(x)))


def as_text(name: str, dtype: T.DataType) -> Column:
    """A typed column as file text: integers as plain digits, doubles as
    :func:`plain_double_text`, text unchanged, null kept."""
    if isinstance(dtype, T.StringType):
        return F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return plain_double_text(name)
    return F.col(name).cast("string")
