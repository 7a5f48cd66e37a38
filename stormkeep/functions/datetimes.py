"""Date and time text of the release files, turned into typed values.

Each cleaning rule is written once, as Spark SQL expression text over an
input expression (``*_sql`` functions); the Column functions wrap that text.
Everything is a built-in expression, so it runs inside whole-stage code
generation, and SQL users get the very same rules. Timestamps are local
wall-clock values (``timestamp_ntz``): the zone column of a row is never
applied, and building timestamps from parts keeps daylight-saving gaps such
as 02:30 on a spring-forward day intact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormkeep.functions.sqltext import ident, quote_literal

# Three-letter month abbreviations (lower case) and their two-digit numbers.
MONTH_NUMBERS = {
    "jan": "01", "feb": "02", "mar": "03", "apr": "04", "may": "05", "jun": "06",
    "jul": "07", "aug": "08", "sep": "09", "oct": "10", "nov": "11", "dec": "12",
}

# Two-digit years above this value are 19yy, the others 20yy (1931 to 2030).
CENTURY_PIVOT = 30

# 'dd-MON-yy HH:mm:ss' with two-digit day, hour, minute and second.
EVENT_DATETIME_PATTERN = (
    r"^([0-9]{2})-([A-Za-z]{3})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
)
# month/day/year hour:minute[:second]; month, day, hour one or two digits.
FATALITY_DATETIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"
)
# month/day/year with one- or two-digit month and day.
FATALITY_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
FOUR_DIGITS = r"^[0-9]{4}\z"
TWO_DIGITS = r"^[0-9]{2}\z"


# -- SQL text -----------------------------------------------------------------------
def month_number_sql(text: str) -> str:
    pairs = ", ".join(f"'{k}', '{v}'" for k, v in MONTH_NUMBERS.items())
    return f"try_element_at(map({pairs}), lower(substring(trim({text}), 1, 3)))"


def expand_two_digit_year_sql(yy: str) -> str:
    n = f"try_cast({yy} AS INT)"
    return (f"CASE WHEN {yy} RLIKE {quote_literal(TWO_DIGITS)} "
            f"THEN {n} + CASE WHEN {n} > {CENTURY_PIVOT} THEN 1900 ELSE 2000 END END")


def datetime_text_year_sql(text: str) -> str:
    return expand_two_digit_year_sql(f"substring({text}, 8, 2)")


def _wall_clock_sql(year: str, month: str, day: str, hour: str, minute: str, second: str) -> str:
    # make_timestamp accepts a second of 60 (rolling into the next minute) and
    # year 0; both are rejected here.
    return (f"CASE WHEN {second} <= 59 AND {year} >= 1 THEN "
            f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, {second}) END")


def _group(text: str, pattern: str, i: int) -> str:
    return f"regexp_extract({text}, {quote_literal(pattern)}, {i})"


def event_timestamp_sql(text: str) -> str:
    p = EVENT_DATETIME_PATTERN

    def part(i: int) -> str:
        return f"try_cast({_group(text, p, i)} AS INT)"

    month = f"try_cast({month_number_sql(_group(text, p, 2))} AS INT)"
    year = expand_two_digit_year_sql(_group(text, p, 3))
    ts = _wall_clock_sql(year, month, part(1), part(4), part(5), part(6))
    return f"CASE WHEN {text} RLIKE {quote_literal(p)} THEN {ts} END"


def fatality_timestamp_sql(text: str) -> str:
    p = FATALITY_DATETIME_PATTERN

    def part(i: int) -> str:
        return f"try_cast({_group(text, p, i)} AS INT)"

    sec = _group(text, p, 7)
    second = f"CASE WHEN {sec} = '' THEN 0 ELSE try_cast({sec} AS INT) END"
    ts = _wall_clock_sql(part(3), part(1), part(2), part(4), part(5), second)
    return f"CASE WHEN {text} RLIKE {quote_literal(p)} THEN {ts} END"


def fatality_day_sql(text: str) -> str:
    head = f"substring_index({text}, ' ', 1)"
    p = FATALITY_DATE_PATTERN

    def part(i: int) -> str:
        return f"try_cast({_group(head, p, i)} AS INT)"

    ts = _wall_clock_sql(part(3), part(1), part(2), "0", "0", "0")
    return f"CASE WHEN {head} RLIKE {quote_literal(p)} THEN CAST({ts} AS DATE) END"


def date_key_sql(yearmonth: str, day: str) -> str:
    return f"concat({yearmonth}, CASE WHEN length({day}) = 1 THEN lpad({day}, 2, '0') ELSE {day} END)"


def yearmonth_year_sql(yearmonth: str) -> str:
    head = f"substring({yearmonth}, 1, 4)"
    return f"CASE WHEN {head} RLIKE {quote_literal(FOUR_DIGITS)} THEN try_cast({head} AS INT) END"


# -- Column functions (take a column name or SQL expression text) ----------------------
def _text(x: str) -> str:
    """A bare column name is quoted; anything else is taken as SQL text."""
    return ident(x) if x.replace("_", "").isalnum() else x


def month_number(text: str) -> Column:
    """'01'..'12' from a month name or abbreviation; null when unknown or null.

    The text is trimmed of blanks and its first three characters lower-cased,
    so ' January', 'JAN' and 'jan' all give '01'.
    """
    return F.expr(month_number_sql(_text(text)))


def datetime_text_year(text: str) -> Column:
    """Four-digit year from characters 8-9 of 'dd-MON-yy ...' text, else null;
    yy above 30 is 19yy, otherwise 20yy. Only those two characters are checked."""
    return F.expr(datetime_text_year_sql(_text(text)))


def event_timestamp(text: str) -> Column:
    """Parse 'dd-MON-yy HH:mm:ss' (month case-insensitive) to ``timestamp_ntz``.

    Null text, unknown months, impossible dates and any other layout give null.
    """
    return F.expr(event_timestamp_sql(_text(text)))


def fatality_timestamp(text: str) -> Column:
    """Parse US 'M/d/yyyy H:mm[:ss]' date-time text to ``timestamp_ntz``.

    Month, day and hour take one or two digits, year four, minute and second
    two; seconds are optional. Nothing else may be in the text.
    """
    return F.expr(fatality_timestamp_sql(_text(text)))


def fatality_day(text: str) -> Column:
    """Calendar date from the text before the first blank, read as M/d/yyyy."""
    return F.expr(fatality_day_sql(_text(text)))


def date_key(yearmonth: str, day: str) -> Column:
    """'yyyyMMdd' text: year-month followed by the day, a one-character day
    left-padded with '0'. A null part gives null; other day lengths are kept."""
    return F.expr(date_key_sql(_text(yearmonth), _text(day)))


def yearmonth_year(yearmonth: str) -> Column:
    """Year (int) from the first four characters of 'yyyyMM' text, null unless
    they are four digits."""
    return F.expr(yearmonth_year_sql(_text(yearmonth)))


def starts_with_year(yearmonth: str, year: int) -> Column:
    """True when the year-month text begins with the four-digit ``year``."""
    return F.expr(f"substring({_text(yearmonth)}, 1, 4) = '{year:04d}'")
