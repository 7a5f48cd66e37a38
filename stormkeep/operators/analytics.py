"""Questions asked of the loaded and curated tables.

Grouped counts use partial (map-side) aggregation, so a hot group such as
one state holding a large share of the rows is combined inside each task
before the shuffle. Only a top-k report orders and limits its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormkeep import context, schemas
from stormkeep.functions import datetimes as dt

DAMAGE_TOTAL = "decimal(38,2)"


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def count_by(df: DataFrame, keys: list, name: str) -> DataFrame:
    """Rows per distinct key tuple; nulls form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def events_by_state(loaded: DataFrame) -> DataFrame:
    return count_by(loaded, ["STATE"], "event_count").orderBy(F.desc("event_count"), "STATE")


def busiest_years(loaded: DataFrame) -> DataFrame:
    """Events per year of the year-month text, busiest first."""
    out = count_by(loaded.select(dt.yearmonth_year("BEGIN_YEARMONTH").alias("ym_year")),
                   ["ym_year"], "event_count")
    return out.orderBy(F.desc("event_count"), "ym_year")


def events_by_year(curated: DataFrame) -> DataFrame:
    return count_by(curated, ["year"], "event_count").orderBy(F.desc_nulls_last("year"))


def events_by_year_state_type(curated: DataFrame) -> DataFrame:
    return count_by(curated, ["year", "STATE", "EVENT_TYPE"], "event_count").orderBy(
        F.desc_nulls_last("year"), F.desc_nulls_last("STATE"), F.desc_nulls_last("EVENT_TYPE"))


def distinct_event_types(curated: DataFrame) -> DataFrame:
    """Distinct EVENT_TYPE values, a missing type counted as one value."""
    return curated.select("EVENT_TYPE").distinct().agg(F.count(F.lit(1)).alias("type_count"))


def count_event_types(curated: DataFrame) -> DataFrame:
    """Distinct non-missing EVENT_TYPE values (SQL ``COUNT(DISTINCT)``)."""
    return curated.agg(F.count_distinct("EVENT_TYPE").alias("type_count"))


def approx_distinct_event_types(curated: DataFrame) -> DataFrame:
    """Estimate of the distinct non-missing event types.

    Theta sketches of fixed size merge map-side, so the cost stays one pass however
    large the table. Up to 4,096 distinct values they hold each one and the count is
    exact; beyond, its error is about 1.6%.
    """
    # The prefix lets the sketch, which skips empty text, count it as a value.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), "EVENT_TYPE"), 12)
    return curated.agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_type_count"))


def fatalities_by_type(fatalities: DataFrame) -> DataFrame:
    return count_by(fatalities, ["FATALITY_TYPE"], "fatality_count").orderBy(F.desc("fatality_count"))


def casualties_by_year(curated: DataFrame) -> DataFrame:
    """Yearly series of events, deaths and injuries (null year is a group)."""
    return curated.groupBy("year").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("DEATHS"), F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.sum("INJURIES"), F.lit(0)).cast("bigint").alias("injuries"),
    ).orderBy(F.asc_nulls_first("year"))


def damage_by_year(curated: DataFrame) -> DataFrame:
    """Decoded property and crop damage per year, and rows left undecoded."""
    zero = F.lit(0).cast(DAMAGE_TOTAL)
    return curated.groupBy("year").agg(
        F.coalesce(F.sum("DAMAGED_PROPERTY").cast(DAMAGE_TOTAL), zero).alias("property"),
        F.coalesce(F.sum("DAMAGED_CROPS").cast(DAMAGE_TOTAL), zero).alias("crops"),
        F.count_if(F.col("DAMAGED_PROPERTY").isNull() | F.col("DAMAGED_CROPS").isNull()).alias("undecoded_rows"),
    ).orderBy(F.asc_nulls_first("year"))


def impactful_events(curated: DataFrame) -> DataFrame:
    """Events in a known episode that hurt people and caused damage, with a
    location point and a single named locality (no '/')."""
    cond = (
        F.col("EPISODE_ID").isNotNull()
        & (F.try_add(F.col("DEATHS"), F.col("INJURIES")) > 0)
        & ((F.col("DAMAGED_PROPERTY") != 0) | (F.col("DAMAGED_CROPS") != 0))
        & F.col("BEGIN_LAT").isNotNull()
        & F.col("LOCALITY").isNotNull()
        & ~F.col("LOCALITY").contains("/")
    )
    return curated.where(cond)


def top_rows(df: DataFrame, order: list[str], n: int, rank: str = "rank") -> DataFrame:
    """First ``n`` rows in ascending, nulls-first ``order``, numbered from 1.

    Planned as a top-k (each task keeps its best ``n``), so only ``n`` rows
    per task are moved; numbering then runs over at most ``n`` rows.
    """
    first = df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)
    w = Window.orderBy(*[F.asc_nulls_first(c) for c in order])
    return first.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def top_impactful_events(curated: DataFrame, n: int = 50) -> DataFrame:
    return top_rows(impactful_events(curated), schemas.CHRONOLOGICAL_ORDER["details"], n)


def fatalities_with_events(curated_fatalities: DataFrame, curated_details: DataFrame) -> DataFrame:
    """Every death with its event(s); a death without an event appears once
    with null event columns and ``has_event`` false."""
    events = curated_details.select(
        "EVENT_ID", "STATE", "EVENT_TYPE", "BEGIN_TIMESTAMP", "DEATHS",
        F.lit(True).alias("has_event"))
    joined = curated_fatalities.select(
        "FATALITY_ID", "EVENT_ID", "FATALITY_TIMESTAMP", "FATALITY_TYPE", "FATALITY_AGE",
        "FATALITY_SEX", "FATALITY_LOCATION").join(events, "EVENT_ID", "left")
    return joined.select(
        "FATALITY_ID", "EVENT_ID", "FATALITY_TIMESTAMP", "FATALITY_TYPE", "FATALITY_AGE",
        "FATALITY_SEX", "FATALITY_LOCATION", "STATE", "EVENT_TYPE", "BEGIN_TIMESTAMP", "DEATHS",
        F.coalesce(F.col("has_event"), F.lit(False)).alias("has_event"))


def orphan_fatalities(loaded_fatalities: DataFrame, loaded_details: DataFrame) -> DataFrame:
    """Deaths whose EVENT_ID matches no loaded details row in any year."""
    event_ids = loaded_details.select("EVENT_ID").distinct()  # partial aggregation shrinks the shuffle
    return (
        loaded_fatalities.select("data_year", "FATALITY_ID", "EVENT_ID", "source_file")
        .join(event_ids, "EVENT_ID", "left_anti")
        .select("data_year", "FATALITY_ID", "EVENT_ID", "source_file")
    )


def event_type_departures(loaded: DataFrame, event_types: DataFrame) -> DataFrame:
    """Events whose type is not in the dictionary ('unknown_type'), or whose
    CZ_TYPE differs from the type's designator ('designator'). Report only.

    The dictionary is broadcast behind a size check.
    """
    types = context.broadcast_if_small(
        event_types.select(F.col("event_type").alias("EVENT_TYPE"), F.col("cz_designator").alias("expected")))
    joined = loaded.select("data_year", "EVENT_ID", "EVENT_TYPE", "CZ_TYPE").join(types, "EVENT_TYPE", "left")
    known = F.col("expected").isNotNull()
    reason = (
        F.when(~known, F.lit("unknown_type"))
        .when(~F.col("CZ_TYPE").eqNullSafe(F.col("expected")), F.lit("designator"))
    )
    return joined.select(
        "data_year", "EVENT_ID", "EVENT_TYPE", "CZ_TYPE", "expected", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def year_source_exprs() -> dict[str, str]:
    """The three sources of an event's year, as SQL over the file columns."""
    return {
        "ym_year": dt.yearmonth_year_sql("`BEGIN_YEARMONTH`"),
        "col_year": "`YEAR`",
        "ts_year": f"year({dt.event_timestamp_sql('`BEGIN_DATE_TIME`')})",
    }


def with_year_agreement(df: DataFrame) -> DataFrame:
    """``agree``: all three year sources present and equal."""
    agree = (
        F.col("ym_year").isNotNull() & F.col("col_year").isNotNull() & F.col("ts_year").isNotNull()
        & (F.col("ym_year") == F.col("col_year")) & (F.col("col_year") == F.col("ts_year"))
    )
    return df.withColumn("agree", F.coalesce(agree, F.lit(False)))


def year_sources(loaded: DataFrame) -> DataFrame:
    """The three sources of an event's year side by side, and whether they agree."""
    out = loaded.select("data_year", "EVENT_ID",
                        *[F.expr(e).alias(n) for n, e in year_source_exprs().items()])
    return with_year_agreement(out)


def cross_year_rows(loaded: DataFrame, table_name: str) -> DataFrame:
    """Rows whose own year (from their year-month text) is missing or differs
    from their file's data year: the rows a year refresh can lose."""
    ym = schemas.YEARMONTH_COLUMN[table_name]
    rows = loaded.select("data_year", dt.yearmonth_year(ym).alias("row_year"))
    return (
        rows.where(F.col("row_year").isNull() | (F.col("row_year") != F.col("data_year")))
        .groupBy("data_year", "row_year").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "data_year", "row_year", "row_count")
    )


def delete_year(loaded: DataFrame, yearmonth_col: str, year: int) -> DataFrame:
    """Rows kept when one calendar year is removed by its year-month text;
    rows with a missing year-month stay. The file's data year plays no part."""
    return loaded.where(~F.coalesce(dt.starts_with_year(yearmonth_col, year), F.lit(False)))


def analyst_view(curated_details: DataFrame, curated_fatalities: DataFrame) -> DataFrame:
    """Events, casualties, damage and recorded deaths per (year, STATE,
    EVENT_TYPE): the combined table analysts chart and query.

    Death records are first counted per event (partial aggregation), so the
    join carries one row per event, not one per death.
    """
    deaths_per_event = curated_fatalities.groupBy("EVENT_ID").agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_if(F.col("FATALITY_TYPE") == "D").alias("_direct"),
        F.count_if(F.col("FATALITY_TYPE") == "I").alias("_indirect"),
    )
    joined = curated_details.join(deaths_per_event, "EVENT_ID", "left")
    return joined.groupBy("year", "STATE", "EVENT_TYPE").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("DEATHS"), F.lit(0)).cast("bigint").alias("deaths"),
        F.coalesce(F.sum("INJURIES"), F.lit(0)).cast("bigint").alias("injuries"),
        F.coalesce(F.sum("DAMAGED_PROPERTY").cast(DAMAGE_TOTAL), F.lit(0).cast(DAMAGE_TOTAL)).alias("property"),
        F.coalesce(F.sum("DAMAGED_CROPS").cast(DAMAGE_TOTAL), F.lit(0).cast(DAMAGE_TOTAL)).alias("crops"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("bigint").alias("death_records"),
        F.coalesce(F.sum("_direct"), F.lit(0)).cast("bigint").alias("direct_death_records"),
        F.coalesce(F.sum("_indirect"), F.lit(0)).cast("bigint").alias("indirect_death_records"),
    )


def partition_profile(df: DataFrame, label: str) -> DataFrame:
    """Rows per physical partition of ``df`` as read, with the smallest and
    largest partition sizes, to judge skew. The per-partition
    table has one row per partition, so the closing window is small."""
    sizes = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("row_count"))
    whole = Window.partitionBy(F.lit(label))
    return sizes.select(
        F.lit(label).alias("layout"), "partition_id", "row_count",
        F.min("row_count").over(whole).alias("min_rows"),
        F.max("row_count").over(whole).alias("max_rows"),
    )
