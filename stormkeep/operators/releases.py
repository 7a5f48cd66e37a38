"""Release decisions over the lake manifest: which file is current, what is
new, what revises an accepted year, and what the next accepted manifest is.

Manifests are small (one row per release file, and the set of file names does
not grow with the data), so the windows here run over bounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormkeep.sources.lake import ACCEPTED_ZONE, LANDING_ZONE

MANIFEST_COLUMNS = ["zone", "path", "file_name", "table_name", "data_year", "created", "is_release"]


def current_releases(selected: DataFrame) -> DataFrame:
    """One release per (table_name, data_year): the latest created in either
    zone, the accepted copy on an equal date, then the smallest path."""
    w = Window.partitionBy("table_name", "data_year").orderBy(
        F.col("created").desc(),
        (F.col("zone") != F.lit(ACCEPTED_ZONE)).asc(),
        F.col("path").asc(),
    )
    return selected.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_releases(selected: DataFrame) -> DataFrame:
    """Per (zone, table_name, data_year): the newest release (smallest path
    on a tie) and ``n_files``, the number of releases held."""
    part = Window.partitionBy("zone", "table_name", "data_year")
    w = part.orderBy(F.col("created").desc(), F.col("path").asc())
    return (
        selected
        .withColumn("n_files", F.count(F.lit(1)).over(part))
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("zone", "table_name", "data_year", "path", "file_name", "created", "n_files")
    )


def zone_releases(selected: DataFrame, zone: str) -> DataFrame:
    return selected.where(F.col("zone") == zone)


def held_dates(selected: DataFrame) -> DataFrame:
    """Latest accepted release date per (table_name, data_year)."""
    return (
        zone_releases(selected, ACCEPTED_ZONE)
        .groupBy("table_name", "data_year")
        .agg(F.max("created").alias("held_created"))
    )


def newest_landing(selected: DataFrame) -> DataFrame:
    """Per (table_name, data_year) with landing releases: the newest landing
    release (smallest file name on a tie), its date and the landing count."""
    landing = zone_releases(selected, LANDING_ZONE)
    part = Window.partitionBy("table_name", "data_year")
    w = part.orderBy(F.col("created").desc(), F.col("file_name").asc())
    return (
        landing
        .withColumn("n_landed", F.count(F.lit(1)).over(part))
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("table_name", "data_year", "file_name", "path",
                F.col("created").alias("landed_created"), "n_landed")
    )


def refresh_plan(selected: DataFrame) -> DataFrame:
    """Decision per (table_name, data_year) with at least one landing release.

    'add' when nothing is accepted, 'replace' when the newest landing release
    is strictly later than the newest accepted one, otherwise 'ignore'.
    """
    plan = newest_landing(selected).join(held_dates(selected), ["table_name", "data_year"], "left")
    action = (
        F.when(F.col("held_created").isNull(), F.lit("add"))
        .when(F.col("landed_created") > F.col("held_created"), F.lit("replace"))
        .otherwise(F.lit("ignore"))
    )
    return plan.select(
        "table_name", "data_year", action.alias("action"),
        F.when(action != "ignore", F.col("file_name")).alias("file_name"),
        "held_created", "landed_created", "n_landed",
    )


def publisher_vs_held(published: DataFrame, selected: DataFrame) -> DataFrame:
    """Published releases with the latest accepted date of their table-year."""
    return published.join(held_dates(selected), ["table_name", "data_year"], "left")


def new_releases(published: DataFrame, selected: DataFrame) -> DataFrame:
    """Published releases whose (table, year) has no accepted release."""
    return (
        publisher_vs_held(published, selected)
        .where(F.col("held_created").isNull())
        .select("file_name", "table_name", "data_year", "created")
    )


def revised_releases(published: DataFrame, selected: DataFrame) -> DataFrame:
    """Published releases strictly later than the latest accepted release of
    their (table, year); equal or earlier dates are not revisions."""
    return (
        publisher_vs_held(published, selected)
        .where(F.col("created") > F.col("held_created"))
        .select("file_name", "table_name", "data_year", "created", "held_created")
    )


def _accepted_path(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "path", F.concat(F.lit(ACCEPTED_ZONE + "/"), F.col("table_name"), F.lit("/"), F.col("file_name"))
    )


def promote_revisions(selected: DataFrame) -> DataFrame:
    """Next accepted manifest after revisions.

    Every (table, year) whose newest landing release is strictly later than
    its newest accepted one gives up all its accepted files for that landing
    release; other accepted files stay, other landing files are not promoted.
    """
    plan = refresh_plan(selected).where(F.col("action") == "replace")
    kept = (
        zone_releases(selected, ACCEPTED_ZONE)
        .join(plan.select("table_name", "data_year"), ["table_name", "data_year"], "left_anti")
        .dropDuplicates(["table_name", "file_name"])
        .select("file_name", "table_name", "data_year", "created", F.lit("kept").alias("origin"))
    )
    promoted = plan.select(
        "file_name", "table_name", "data_year",
        F.col("landed_created").alias("created"), F.lit("promoted").alias("origin"),
    )
    return _accepted_path(kept.unionByName(promoted)).select(
        "path", "file_name", "table_name", "data_year", "created", "origin")


def promote_new(selected: DataFrame) -> DataFrame:
    """Next accepted manifest when every landing release is accepted and the
    landing zone is emptied; a landing file replaces an accepted file of the
    same table and name."""
    landing = zone_releases(selected, LANDING_ZONE)
    kept = (
        zone_releases(selected, ACCEPTED_ZONE)
        .join(landing.select("table_name", "file_name"), ["table_name", "file_name"], "left_anti")
        .dropDuplicates(["table_name", "file_name"])
        .withColumn("origin", F.lit("kept"))
    )
    promoted = landing.dropDuplicates(["table_name", "file_name"]).withColumn("origin", F.lit("promoted"))
    cols = ["file_name", "table_name", "data_year", "created", "origin"]
    return _accepted_path(kept.select(*cols).unionByName(promoted.select(*cols))).select(
        "path", "file_name", "table_name", "data_year", "created", "origin")


def year_coverage(selected: DataFrame, start_year: int, end_year: int,
                  tables: tuple[str, ...] = ("details", "fatalities")) -> DataFrame:
    """Accepted files per (table, year) over a closed year range.

    Names missing ('missing', 0 files) and doubled ('doubled', 2+) years that
    a total file count would hide; 'ok' for exactly one.
    """
    spark = selected.sparkSession
    grid = (
        spark.createDataFrame([(t,) for t in tables], "table_name string")
        .select("table_name", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("data_year"))
    )
    files = (
        zone_releases(selected, ACCEPTED_ZONE)
        .groupBy("table_name", "data_year")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    out = grid.join(files, ["table_name", "data_year"], "left").fillna(0, ["files"])
    status = (
        F.when(F.col("files") == 0, F.lit("missing"))
        .when(F.col("files") == 1, F.lit("ok"))
        .otherwise(F.lit("doubled"))
    )
    return out.select("table_name", "data_year", F.col("files").cast("bigint").alias("files"),
                      status.alias("status"))


def coverage_totals(coverage: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Per table: total accepted files against the expected one per year."""
    return coverage.groupBy("table_name").agg(
        F.sum("files").alias("files"),
        F.lit(1 + end_year - start_year).cast("bigint").alias("expected"),
        F.count_if(F.col("status") == "missing").alias("missing_years"),
        F.count_if(F.col("status") == "doubled").alias("doubled_years"),
    ).withColumn("total_matches", F.col("files") == F.col("expected"))
