"""Functions made callable from SQL over the registered views.

Registered as SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so
Catalyst inlines them and they run as native expressions, not Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stormkeep.functions.datetimes import month_number_sql

MONTH_NUMBER_FUNCTION = "month_number"


def month_number_sql_body() -> str:
    return f"CASE WHEN s IS NULL THEN '' ELSE {month_number_sql('s')} END"


def register_functions(spark: SparkSession) -> list[str]:
    """Register ``month_number(s)`` for SQL: '01'..'12', null for unknown text,
    and the empty string for a null input. Returns the registered names."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {MONTH_NUMBER_FUNCTION}(s STRING) "
        f"RETURNS STRING RETURN {month_number_sql_body()}"
    )
    return [MONTH_NUMBER_FUNCTION]
