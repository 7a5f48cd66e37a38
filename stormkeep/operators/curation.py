"""Curated tables: cleaned projections of the loaded release rows.

Each curated column is one SQL expression over the file columns. Applied to
loaded rows they form one ``select``; applied through
``ReleaseRows.validated`` they are evaluated before the key validation, so
the validation carries small fixed-width values instead of raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormkeep import context
from stormkeep.functions import amounts, datetimes as dt
from stormkeep.functions.sqltext import ident


def _c(name: str) -> str:
    return ident(name)


def curated_details_exprs() -> dict[str, str]:
    """Curated details columns as SQL over the details file columns: parsed
    begin/end timestamps, summed casualties, decoded damage, 15 kept columns
    (``CZ_NAME`` as ``LOCALITY``) and the calendar ``year`` of the begin time."""
    begin = dt.event_timestamp_sql(_c("BEGIN_DATE_TIME"))
    return {
        "BEGIN_TIMESTAMP": begin,
        "END_TIMESTAMP": dt.event_timestamp_sql(_c("END_DATE_TIME")),
        "EPISODE_ID": _c("EPISODE_ID"),
        "EVENT_ID": _c("EVENT_ID"),
        "STATE": _c("STATE"),
        "LOCALITY": _c("CZ_NAME"),
        "EVENT_TYPE": _c("EVENT_TYPE"),
        "DEATHS": "try_add(`DEATHS_DIRECT`, `DEATHS_INDIRECT`)",
        "INJURIES": "try_add(`INJURIES_DIRECT`, `INJURIES_INDIRECT`)",
        "DAMAGED_PROPERTY": amounts.decode_amount_sql(_c("DAMAGE_PROPERTY")),
        "DAMAGED_CROPS": amounts.decode_amount_sql(_c("DAMAGE_CROPS")),
        "BEGIN_LAT": _c("BEGIN_LAT"),
        "BEGIN_LON": _c("BEGIN_LON"),
        "END_LAT": _c("END_LAT"),
        "END_LON": _c("END_LON"),
        "year": f"year({begin})",
    }


def select_exprs(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.select(*[F.expr(e).alias(n) for n, e in exprs.items()])


def event_timestamp_exprs() -> dict[str, str]:
    e = curated_details_exprs()
    return {k: e[k] for k in ("BEGIN_TIMESTAMP", "END_TIMESTAMP")}


def casualty_exprs() -> dict[str, str]:
    e = curated_details_exprs()
    return {k: e[k] for k in ("DEATHS", "INJURIES")}


def damage_exprs() -> dict[str, str]:
    e = curated_details_exprs()
    return {k: e[k] for k in ("DAMAGED_PROPERTY", "DAMAGED_CROPS")}


def date_key_exprs() -> dict[str, str]:
    return {"BEGIN_DATE": dt.date_key_sql(_c("BEGIN_YEARMONTH"), _c("BEGIN_DAY")),
            "END_DATE": dt.date_key_sql(_c("END_YEARMONTH"), _c("END_DAY"))}


# -- curated details ----------------------------------------------------------
def curate_details(loaded: DataFrame) -> DataFrame:
    """Curated details from loaded rows (see :func:`curated_details_exprs`)."""
    return select_exprs(loaded, curated_details_exprs())


def compact_details_exprs() -> dict[str, str]:
    kept = ["BEGIN_YEARMONTH", "BEGIN_DAY", "END_YEARMONTH", "END_DAY", "EPISODE_ID",
            "EVENT_ID", "EVENT_TYPE", "STATE", "INJURIES_DIRECT", "INJURIES_INDIRECT",
            "DEATHS_DIRECT", "DEATHS_INDIRECT", "BEGIN_LAT", "BEGIN_LON"]
    return {**{c: _c(c) for c in kept}, **date_key_exprs()}


def compact_details(loaded: DataFrame) -> DataFrame:
    """Narrow typed subset for fast loading: 14 columns plus text date keys."""
    return select_exprs(loaded, compact_details_exprs())


# -- curated fatalities -------------------------------------------------------
def corrections_by_event(corrections: DataFrame) -> DataFrame:
    """One corrected date per event (listed copies carry the same date)."""
    return corrections.groupBy("EVENT_ID").agg(F.min("FATALITY_DATE").alias("_fixed_date"))


def apply_corrections(fatalities: DataFrame, corrections: DataFrame) -> DataFrame:
    """Override ``FATALITY_DATE`` for events listed in ``corrections`` on all
    their fatalities, and flag the row ``corrected``. No row is added or lost.

    The correction list is broadcast only when its size is proven small;
    otherwise the join shuffles on ``EVENT_ID``.
    """
    fixes = context.broadcast_if_small(corrections_by_event(corrections))
    joined = fatalities.join(fixes, "EVENT_ID", "left")
    corrected = F.col("_fixed_date").isNotNull()
    out_cols = [
        F.when(corrected, F.col("_fixed_date")).otherwise(F.col("FATALITY_DATE")).alias("FATALITY_DATE")
        if c == "FATALITY_DATE" else F.col(c)
        for c in fatalities.columns
    ]
    return joined.select(*out_cols, corrected.alias("corrected"))


def curated_fatalities_exprs() -> dict[str, str]:
    from stormkeep import schemas

    ts = dt.fatality_timestamp_sql(_c("FATALITY_DATE"))
    return {"FATALITY_TIMESTAMP": ts,
            **{n: _c(n) for n, _ in schemas.FATALITIES_COLUMNS},
            "year": f"year({ts})"}


def curate_fatalities(loaded: DataFrame, corrections: DataFrame) -> DataFrame:
    """Curated fatalities: the corrected date parsed into
    ``FATALITY_TIMESTAMP``, the 11 source columns (corrected date text), and
    the calendar ``year`` of the timestamp."""
    return select_exprs(apply_corrections(loaded, corrections), curated_fatalities_exprs())


def compact_fatalities(loaded: DataFrame) -> DataFrame:
    """Seven columns with the fatality date as a date (no corrections)."""
    return loaded.select(
        dt.fatality_day("FATALITY_DATE").alias("FATALITY_DATE"),
        "FATALITY_ID", "EVENT_ID", "FATALITY_TYPE", "FATALITY_AGE", "FATALITY_SEX",
        "FATALITY_LOCATION",
    )
