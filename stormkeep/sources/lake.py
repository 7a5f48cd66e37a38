"""The lake listing as tables: which files are held, and which are releases.

The lake has two zones, ``allfiles`` (accepted) and ``newfiles`` (landing), each
with one folder per table. A release file is a full snapshot of one
(table, data year), named ``<prefix>_<table>-ftp_v1.0_d<yyyy>_c<yyyyMMdd>.csv.gz``
where ``d`` is the data year and ``c`` the release (created) date.

All functions here are DataFrame transforms; the listing itself can come from
a table (``lake_files``) or from a file system scan (:func:`scan_lake`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.functions.sqltext import quote_literal

ACCEPTED_ZONE = "allfiles"
LANDING_ZONE = "newfiles"

# Release file name: table (lower-case letters after the last '_'), data year,
# release date; matched at the end of the name, case-sensitively.
RELEASE_NAME_PATTERN = r"_([a-z]+)-ftp_v1\.0_d([0-9]{4})_c([0-9]{8})\.csv\.gz\z"


def release_table(name: Column) -> Column:
    """Table of a release file name, or null if the name is not a release."""
    return F.nullif(F.regexp_extract(name, RELEASE_NAME_PATTERN, 1), F.lit(""))


def release_year(name: Column) -> Column:
    """Data year of a release file name (int), or null."""
    digits = F.regexp_extract(name, RELEASE_NAME_PATTERN, 2)
    return F.when(digits != "", digits.try_cast("int"))


def release_created(name: Column) -> Column:
    """Release date of a release file name, or null when absent or not a real date."""
    digits = F.regexp_extract(name, RELEASE_NAME_PATTERN, 3)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def file_name_of(path: Column) -> Column:
    """Last segment of a '/'-separated path."""
    return F.substring_index(path, "/", -1)


def list_lake(lake_files: DataFrame) -> DataFrame:
    """Files held two folder levels deep: ``zone/folder/file_name``.

    Paths with more or fewer than three non-empty segments are not listed;
    every name and size is, empty files included.
    """
    seg = "split(path, '/')"
    return lake_files.where(
        f"size({seg}) = 3 AND length({seg}[0]) > 0 AND length({seg}[1]) > 0 AND length({seg}[2]) > 0"
    ).selectExpr("path", f"{seg}[0] AS zone", f"{seg}[1] AS folder", f"{seg}[2] AS file_name",
                 "length", "modified")


def build_manifest(listing: DataFrame) -> DataFrame:
    """Split listed file names into table, data year and release date.

    ``listing`` is the output of :func:`list_lake`. Names that are not
    releases keep null fields and ``is_release`` false.
    """
    pat = quote_literal(RELEASE_NAME_PATTERN)
    table = f"nullif(regexp_extract(file_name, {pat}, 1), '')"
    digits = f"regexp_extract(file_name, {pat}, 3)"
    created = f"CASE WHEN {digits} <> '' THEN try_to_date({digits}, 'yyyyMMdd') END"
    is_release = f"({table} IS NOT NULL AND {created} IS NOT NULL)"
    return listing.selectExpr(
        "zone", "path", "file_name",
        f"CASE WHEN {is_release} THEN {table} END AS table_name",
        f"CASE WHEN {is_release} THEN try_cast(regexp_extract(file_name, {pat}, 2) AS INT) END AS data_year",
        f"CASE WHEN {is_release} THEN {created} END AS created",
        f"{is_release} AS is_release",
    )


def select_releases(manifest: DataFrame, start_year: int = 1950,
                    end_year: int | None = None,
                    table: str | None = None) -> DataFrame:
    """Releases of the loaded tables from ``start_year`` on (both zones).

    Drops non-release names and tables that are never loaded (locations).
    """
    tables = [table] if table else list(schemas.LOADED_TABLES)
    cond = (
        F.col("is_release")
        & F.col("table_name").isin(tables)
        & (F.col("data_year") >= start_year)
    )
    if end_year is not None:
        cond = cond & (F.col("data_year") <= end_year)
    return manifest.where(cond)


def releases(lake_files: DataFrame, start_year: int = 1950,
             end_year: int | None = None, table: str | None = None) -> DataFrame:
    """Listing -> manifest -> selected releases, in one call."""
    return select_releases(build_manifest(list_lake(lake_files)), start_year, end_year, table)


def scan_lake(spark: SparkSession, root: str) -> DataFrame:
    """List a lake on a file system as a ``lake_files``-shaped table.

    Asks the file system for the files two folders below ``root``, empty ones
    too: an empty release says that its year has no events any more. Paths are
    relative to ``root``. The listing grows with the number of files only.
    """
    jvm = spark.sparkContext._jvm
    base_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = base_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = fs.makeQualified(base_path).toString().rstrip("/") + "/"
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/*/*")) or []
    rows = [(f.getPath().toString().removeprefix(base), f.getLen(), f.getModificationTime()) for f in found if f.isFile()]
    listed = spark.createDataFrame(rows, "path string, length bigint, modified bigint")
    return listed.withColumn("modified", F.timestamp_millis("modified"))
