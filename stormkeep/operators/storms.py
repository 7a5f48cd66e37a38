"""Events that belong together by place and time alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAMAGE_TOTAL = "decimal(38,2)"
TOTALS = {"events": "bigint", "deaths": "bigint", "injuries": "bigint", "property": DAMAGE_TOTAL, "crops": DAMAGE_TOTAL}
WEEK_ZERO = "DATE'1900-01-01'"


def _end() -> Column:
    """An event's end; its begin where the end is unknown or earlier."""
    return F.greatest("BEGIN_TIMESTAMP", "END_TIMESTAMP")


# -- storms: chains of events that overlap -------------------------------------------
def _merged(spans: DataFrame, *keys: str) -> DataFrame:
    """Spans with equal ``keys`` that share an instant, or are linked by others that do, as one."""
    earlier = Window.partitionBy(*keys).orderBy("first_begin", "last_end")
    reached = F.max("last_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    begun = spans.withColumn("begins", F.when(F.col("first_begin") <= reached, 0).otherwise(1))
    numbered = begun.withColumn("storm", F.sum("begins").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "storm").agg(
        F.min("first_begin").alias("first_begin"), F.max("last_end").alias("last_end"),
        F.array_distinct(F.flatten(F.collect_set("event_types"))).alias("event_types"),
        *[F.sum(name).cast(kind).alias(name) for name, kind in TOTALS.items()]).drop("storm")


def storms(events: DataFrame) -> DataFrame:
    """One row per storm: events of a state whose times overlap, directly or through others.

    ``events`` has the curated details columns. Rows without a state or a begin take no
    part. Equal spans are summed before anything else, then those of a month are merged,
    so that what meets in one task for a whole state is its storms by month and not its
    events.
    """
    spans = events.where("STATE IS NOT NULL AND BEGIN_TIMESTAMP IS NOT NULL").groupBy(
        "STATE", F.col("BEGIN_TIMESTAMP").alias("first_begin"), _end().alias("last_end")).agg(
        F.collect_set("EVENT_TYPE").alias("event_types"),
        F.count(F.lit(1)).alias("events"),
        *[F.coalesce(F.sum(column), F.lit(0)).cast(TOTALS[name]).alias(name) for name, column in (
            ("deaths", "DEATHS"), ("injuries", "INJURIES"), ("property", "DAMAGED_PROPERTY"), ("crops", "DAMAGED_CROPS"))])
    monthly = _merged(spans.withColumn("month", F.trunc("first_begin", "month")), "STATE", "month").drop("month")
    return _merged(monthly, "STATE").select(
        "STATE", "first_begin", "last_end", "events", F.sort_array("event_types").alias("event_types"),
        "deaths", "injuries", "property", "crops")


# -- one happening entered twice -----------------------------------------------------
def _week(moment: str) -> str:
    return f"CAST(floor(date_diff(CAST({moment} AS DATE), {WEEK_ZERO}) / 7) AS INT)"


def double_reports(events: DataFrame) -> DataFrame:
    """Pairs of events with different ids, but one place and type and overlapping times.

    ``events`` has ``data_year``, ``EVENT_ID``, the columns of place and type, and both
    timestamps. Of two events that overlap, the later one begins during the earlier one.
    So every event is listed under each week that it lasts and meets only those that
    begin in that week: each pair is found once, and no place is compared as a whole.
    """
    timed = events.where("BEGIN_TIMESTAMP IS NOT NULL AND EVENT_TYPE IS NOT NULL AND STATE IS NOT NULL").select(
        "STATE", "CZ_TYPE", "CZ_FIPS", "EVENT_TYPE", "BEGIN_LOCATION",
        F.struct(F.col("EVENT_ID").alias("event"), F.col("data_year").alias("year"),
                 F.col("BEGIN_TIMESTAMP").alias("begin"), _end().alias("end")).alias("report"))
    earlier = timed.withColumnRenamed("report", "a").withColumn(
        "week", F.explode(F.expr(f"sequence({_week('a.begin')}, {_week('a.end')})"))).alias("x")
    later = timed.withColumnRenamed("report", "b").withColumn("week", F.expr(_week("b.begin"))).alias("y")
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("STATE", "CZ_TYPE", "CZ_FIPS", "EVENT_TYPE", "week")]
    place = F.col("x.BEGIN_LOCATION").eqNullSafe(F.col("y.BEGIN_LOCATION"))
    overlap = F.expr("a.event <> b.event AND b.begin <= a.end AND (a.begin < b.begin OR a.begin = b.begin AND a.event < b.event)")
    pairs = earlier.join(later, [*same, place, overlap])
    first, second = F.least("a", "b"), F.greatest("a", "b")  # reports compare by their ids first
    return pairs.select(
        first["year"].alias("first_year"), first["event"].alias("first_event"),
        second["year"].alias("second_year"), second["event"].alias("second_event"),
        F.col("x.STATE").alias("STATE"), F.col("x.EVENT_TYPE").alias("EVENT_TYPE"),
        F.col("b.begin").alias("overlap_begin"), F.least("a.end", "b.end").alias("overlap_end"))
