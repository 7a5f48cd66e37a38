"""Questions that bring events, deaths and releases together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.functions.sqltext import ident
from stormkeep.operators import analytics
from stormkeep.sources.lake import ACCEPTED_ZONE

DAMAGE_TOTAL = "decimal(38,2)"


def death_count_mismatches(details: DataFrame, fatalities: DataFrame) -> DataFrame:
    """Events whose direct or indirect deaths differ from the deaths listed one by one.

    A death listed in several data years counts once. Repeats are removed before
    the deaths are counted, so an event with very many deaths is no hot group.
    """
    listed = (
        fatalities.where(F.col("FATALITY_TYPE").isin("D", "I"))
        .select("EVENT_ID", "FATALITY_TYPE", "FATALITY_ID").distinct()
        .groupBy("EVENT_ID").agg(
            F.count_if(F.col("FATALITY_TYPE") == "D").alias("listed_direct"),
            F.count_if(F.col("FATALITY_TYPE") == "I").alias("listed_indirect"))
    )
    compared = details.join(listed, "EVENT_ID", "left").fillna(0, ["listed_direct", "listed_indirect"])
    return compared.where(
        "listed_direct <> coalesce(DEATHS_DIRECT, 0) OR listed_indirect <> coalesce(DEATHS_INDIRECT, 0)"
    ).select("data_year", "EVENT_ID", "DEATHS_DIRECT", "DEATHS_INDIRECT", "listed_direct", "listed_indirect")


def deaths_by_event_type(fatalities: DataFrame, details: DataFrame) -> DataFrame:
    """Deaths, their kind and median age per event type.

    A death counts once under every type that its event has in any data year, and
    under null if the event is unknown.
    """
    types = details.select("EVENT_ID", "EVENT_TYPE").distinct()
    return fatalities.join(types, "EVENT_ID", "left").groupBy("EVENT_TYPE").agg(
        F.count(F.lit(1)).alias("deaths"),
        F.count_if(F.col("FATALITY_TYPE") == "D").alias("direct"),
        F.count_if(F.col("FATALITY_TYPE") == "I").alias("indirect"),
        F.median("FATALITY_AGE").alias("median_age"))


def episode_summary(events: DataFrame) -> DataFrame:
    """One row per episode: its time span, kinds of events, places, harm and narratives.

    ``events`` has the curated details columns and ``EPISODE_NARRATIVE``. Sets are
    built map-side first, so a narrative repeated on every event travels once a task.
    """
    def values(name: str):
        return F.sort_array(F.collect_set(name))

    def total(name: str, dtype: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(dtype)

    return events.where(F.col("EPISODE_ID").isNotNull()).groupBy("EPISODE_ID").agg(
        F.count(F.lit(1)).alias("events"),
        values("EVENT_TYPE").alias("event_types"),
        values("STATE").alias("states"),
        F.min("BEGIN_TIMESTAMP").alias("first_begin"),
        F.max("END_TIMESTAMP").alias("last_end"),
        total("DEATHS", "bigint").alias("deaths"),
        total("INJURIES", "bigint").alias("injuries"),
        total("DAMAGED_PROPERTY", DAMAGE_TOTAL).alias("property"),
        total("DAMAGED_CROPS", DAMAGE_TOTAL).alias("crops"),
        values("EPISODE_NARRATIVE").alias("narratives"))


# -- changes between releases ------------------------------------------------------
def row_changes(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """Keys that two validated releases of the same data years do not share alike.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the
    columns with other values, in file order.
    """
    keys = ["data_year", *schemas.KEYS[table]]
    columns = [f.name for f in schemas.FILE_SCHEMAS[table].fields if f.name not in keys]
    old = before.select(*keys, F.struct(*columns).alias("old"))
    new = after.select(*keys, F.struct(*columns).alias("new"))
    differing = ", ".join(f"IF(old.{ident(c)} <=> new.{ident(c)}, NULL, '{c}')" for c in columns)
    fatality = "FATALITY_ID" if table == "fatalities" else "CAST(NULL AS BIGINT) AS FATALITY_ID"
    return old.join(new, keys, "full").selectExpr(
        f"'{table}' AS table_name", "data_year", "EVENT_ID", fatality,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(old IS NULL OR new IS NULL, CAST(array() AS ARRAY<STRING>), array_compact(array({differing})))"
        " AS changed_columns",
    ).where("change <> 'changed' OR size(changed_columns) > 0")


def yearly_figures(details: DataFrame, fatalities: DataFrame) -> DataFrame:
    """Events, deaths, injuries, damage and death records per year of the curated tables."""
    casualties = analytics.casualties_by_year(details.select("year", "DEATHS", "INJURIES"))
    damage = analytics.damage_by_year(details.select("year", "DAMAGED_PROPERTY", "DAMAGED_CROPS"))
    records = fatalities.groupBy("year").agg(F.count(F.lit(1)).alias("fatalities"))
    parts = [casualties, damage.drop("undecoded_rows"), records]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("year").agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast(t).alias(c) for c, t in FIGURES.items()])


FIGURES = {"events": "bigint", "deaths": "bigint", "injuries": "bigint", "property": DAMAGE_TOTAL,
           "crops": DAMAGE_TOTAL, "fatalities": "bigint"}


def compare_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Both states of :func:`yearly_figures` side by side; 0 where a state lacks the year."""
    states = [df.select("year", *[F.col(c).alias(f"{c}_{state}") for c in FIGURES])
              for state, df in (("before", before), ("after", after))]
    return states[0].unionByName(states[1], allowMissingColumns=True).groupBy("year").agg(
        *[F.coalesce(F.max(f"{c}_{state}"), F.lit(0)).cast(t).alias(f"{c}_{state}")
          for c, t in FIGURES.items() for state in ("before", "after")])


# -- history of the store ----------------------------------------------------------
def held_releases(selected: DataFrame, listing: DataFrame) -> DataFrame:
    """Every release that a store holds in turn when landed files are applied one by one.

    It starts with the latest accepted release of each table and data year. Landed
    files follow in order of arrival; one is taken if it is later than all before it.
    The listing is small, so its windows are too.
    """
    files = selected.join(listing.select("path", "modified"), "path")
    pair = Window.partitionBy("table_name", "data_year")
    accepted = F.col("zone") == ACCEPTED_ZONE
    newest = F.row_number().over(pair.orderBy((~accepted).asc(), F.desc("created"), "path"))
    files = files.withColumn("_place", newest).where(~accepted | (F.col("_place") == 1))
    arrival = pair.orderBy((~accepted).asc(), "modified", "path")
    earlier = F.max("created").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    taken = files.withColumn("_held", earlier).where("_held IS NULL OR created > _held")
    return taken.select(
        "table_name", "data_year", F.row_number().over(arrival).cast("int").alias("seq"),
        "path", "file_name", "created", "modified",
        F.when(accepted, "load").when(F.col("_held").isNull(), "add").otherwise("replace").alias("action"),
        (F.lead("path").over(arrival).isNull()).alias("is_current"))


def manifest_versions(held: DataFrame) -> DataFrame:
    """The manifest after the first load (version 1) and after each refresh that
    took a landed file: one row per version and release held at that time."""
    order = Window.orderBy("modified", "path")  # over the refreshes of a listing, a bounded set
    refreshes = held.where("action <> 'load'").select(
        "path", (F.row_number().over(order) + 1).alias("since"))
    dated = held.join(refreshes, "path", "left").fillna(1, ["since"])
    pair = Window.partitionBy("table_name", "data_year").orderBy("seq")
    last = refreshes.count() + 1
    until = F.coalesce(F.lead("since").over(pair) - 1, F.lit(last))
    return dated.withColumn("until", until).select(
        F.explode(F.sequence("since", "until")).alias("version"),
        "path", "file_name", "table_name", "data_year", "created", F.col("action").alias("origin"))
