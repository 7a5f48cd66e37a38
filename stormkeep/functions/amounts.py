"""Money text such as '12.50K' decoded to dollar amounts (``decimal(18,2)``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormkeep.functions.datetimes import _text
from stormkeep.functions.sqltext import quote_literal

# Upper-case suffixes and their multipliers.
SUFFIX_MULTIPLIERS = {"K": 1_000, "M": 1_000_000, "B": 1_000_000_000}

# A plain decimal number with optional sign and surrounding blanks; a leading
# '.' is allowed ('.5'), as is a trailing one ('5.').
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"

# The number before the multiplier is rounded to two decimals and must stay
# below this bound in absolute value (the source's DECIMAL(5,2) range).
NUMBER_LIMIT = 1000


def decode_amount_sql(text: str) -> str:
    mult = " ".join(f"WHEN '{s}' THEN {m}" for s, m in SUFFIX_MULTIPLIERS.items())
    has_suffix = f"substring({text}, -1, 1) IN ({', '.join(repr(s) for s in SUFFIX_MULTIPLIERS)})"
    number_text = f"CASE WHEN {has_suffix} THEN left({text}, length({text}) - 1) ELSE {text} END"
    scale = f"CAST(CASE substring({text}, -1, 1) {mult} ELSE 1 END AS DECIMAL(10,0))"
    rounded = f"round(try_cast(trim({number_text}) AS DECIMAL(38,30)), 2)"
    ok = f"({number_text}) RLIKE {quote_literal(NUMBER_PATTERN)} AND abs({rounded}) < {NUMBER_LIMIT}"
    value = f"try_cast(try_cast({rounded} AS DECIMAL(5,2)) * {scale} AS DECIMAL(18,2))"
    return (f"CASE WHEN {text} IS NULL THEN CAST(0 AS DECIMAL(18,2)) "
            f"WHEN {ok} THEN {value} ELSE CAST(NULL AS DECIMAL(18,2)) END")


def decode_amount(text: str) -> Column:
    """Dollar amount of damage text; null text is 0.00, undecodable text null.

    If the last character is an upper-case K, M or B, the text before it is a
    number (rounded half up to two decimals, below 1000 in absolute value)
    times 10^3, 10^6 or 10^9; otherwise the whole text is such a number.
    """
    return F.expr(decode_amount_sql(_text(text)))
