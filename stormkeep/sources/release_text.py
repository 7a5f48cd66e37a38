"""Typed details rows from raw CSV records, with a list of every value that
could not be typed.

A record is split with built-in functions in time linear in its length. Text
between quote marks takes every second place when the record is split at them,
so commas inside quotes can be masked before the record is split into fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stormkeep import schemas
from stormkeep.functions.sqltext import ident

FIELD_COUNT = len(schemas.DETAILS_COLUMNS)

# \u0001 marks the masks: \u0001b stands for a comma inside quotes, \u0001a for \u0001 itself.
_CHUNKS = r"""split(replace(record, '\u0001', '\u0001a'), '"', -1)"""
_MASKED = (r"""array_join(transform(""" + _CHUNKS
           + r""", (part, i) -> IF(i % 2 = 1, replace(part, ',', '\u0001b'), part)), '"')""")

_INNER = "substring(field, 2, length(field) - 2)"
# Bare without quotes and line breaks, or quoted with inner quotes doubled.
_WELL_FORMED = (
    r"""IF(contains(field, '"'),
        length(field) >= 2 AND startswith(field, '"') AND endswith(field, '"')
          AND NOT contains(replace(""" + _INNER + r""", '""', ''), '"'),
        NOT contains(field, '\n') AND NOT contains(field, '\r'))""")
_CONTENT = (r"""nullif(replace(replace(IF(startswith(field, '"'), replace(""" + _INNER
            + r""", '""', '"'), field), '\u0001b', ','), '\u0001a', '\u0001'), '')""")

_INTEGER = r"'^[+-]?[0-9]+\\z'"
_DECIMAL = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z'"


def _typed(position: int, dtype: T.DataType) -> str:
    """SQL for the value of the field at ``position``; null if it does not fit the type."""
    content = f"content[{position}]"
    if isinstance(dtype, T.StringType):
        return content
    number = f"trim(BOTH ' ' FROM {content})"
    if isinstance(dtype, T.DoubleType):
        value = f"try_cast({number} AS DOUBLE)"
        return f"IF({number} RLIKE {_DECIMAL} AND abs({value}) < double('Infinity'), {value}, NULL)"
    return f"IF({number} RLIKE {_INTEGER}, try_cast({number} AS {dtype.simpleString()}), NULL)"


def typed_records(records: DataFrame) -> DataFrame:
    """``record_id``, ``source_file``, the 51 details columns and ``bad_values``.

    ``records`` has ``record_id``, ``source_file`` and ``record``, one CSV record
    without its line end. Empty fields are null. A number may have blanks around
    it; one that is not a number or out of range is null and listed as
    ``COLUMN=content``. A record that is null, badly quoted or not of 51 fields has
    no values, and ``record`` is its only bad value.
    """
    fields = records.selectExpr("record_id", "source_file", f"split({_MASKED}, ',', -1) AS fields")
    contents = fields.selectExpr(
        "record_id", "source_file",
        f"IF(size(fields) = {FIELD_COUNT} AND forall(fields, field -> {_WELL_FORMED}), "
        f"transform(fields, field -> {_CONTENT}), NULL) AS content")
    values = contents.selectExpr(
        "record_id", "source_file", "content",
        *[f"{_typed(i, dtype)} AS {ident(name)}" for i, (name, dtype) in enumerate(schemas.DETAILS_COLUMNS)])
    misfits = ", ".join(
        f"IF({ident(name)} IS NULL AND trim(BOTH ' ' FROM content[{i}]) <> '', concat('{name}=', content[{i}]), NULL)"
        for i, (name, dtype) in enumerate(schemas.DETAILS_COLUMNS) if not isinstance(dtype, T.StringType))
    return values.selectExpr(
        "record_id", "source_file", *[ident(name) for name, _ in schemas.DETAILS_COLUMNS],
        f"IF(content IS NULL, array('record'), array_compact(array({misfits}))) AS bad_values")


def bad_value_report(typed: DataFrame) -> DataFrame:
    """One row per value that could not be typed: its record, file and ``COLUMN=content``."""
    return typed.selectExpr("record_id", "source_file", "explode(bad_values) AS bad_value")
