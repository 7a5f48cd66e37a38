"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns
a DataFrame built from the folder's tables (see ``sources.tables``). Instead of
a folder, questions also take a ``StoredData``: they are then answered from the
validated tables of a store.

These are the entry points a scheduler or a notebook calls. Jobs that write
(layouts, exports, loads) write under a fresh run folder in the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.functions import datetimes as dt
from stormkeep.functions.sqltext import ident
from stormkeep.functions.text import as_text
from stormkeep.operators import analytics as an, curation, insights, storms
from stormkeep.operators import releases as rel
from stormkeep.plans.current import CurrentData
from stormkeep.sources import index_pages as pages, lake
from stormkeep.sources.release_text import bad_value_report, typed_records


# -- reading and manifest --------------------------------------------------------
def list_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files held in both lake zones, two folder levels deep."""
    return CurrentData.of(spark, data_dir).listing


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed file name split into table, data year and release date."""
    return CurrentData.of(spark, data_dir).manifest


def select_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases of details and fatalities from 1950 on, both zones."""
    return CurrentData.of(spark, data_dir).selected


def latest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest release per zone, table and data year, with the file count."""
    return rel.latest_releases(CurrentData.of(spark, data_dir).selected)


def read_details(spark: SparkSession, data_dir: str, paths: list[str] | None = None) -> DataFrame:
    """The records of the details release files ``paths`` (default: all) with the
    declared schema, tagged with the data year and release date of their file;
    nothing validated."""
    cd = CurrentData.of(spark, data_dir)
    files = cd.selected.where(F.col("table_name") == "details")
    if paths is not None:
        files = files.where(F.col("path").isin(paths))
    rows = cd.release_rows("details", files).rows
    name = lake.file_name_of(F.col("source_file"))
    cols = [n for n, _ in schemas.DETAILS_COLUMNS]
    return rows.select("source_file", lake.release_year(name).alias("data_year"),
                       lake.release_created(name).alias("created"), *cols)


def _read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    files = cd.selected.where(F.col("table_name") == table_name)
    rows = cd.release_rows(table_name, files).rows
    return rows.select(
        lake.file_name_of(F.col("source_file")).alias("file_name"),
        *[as_text(f.name, f.dataType).alias(f.name)
          for f in schemas.ROWS_SCHEMAS[table_name].fields if f.name != "source_file"],
    )


def read_raw_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every details release record with each column as file text."""
    return _read_raw(spark, data_dir, "details")


def read_raw_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fatalities release record with each column as file text."""
    return _read_raw(spark, data_dir, "fatalities")


def _loaded_with_quarantine(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validated rows of the current releases; the rows left out are written
    with their file and reason to a ``quarantine`` folder of the run."""
    from stormkeep.context import new_run_dir

    rows = CurrentData.of(spark, data_dir).release_rows(table)
    (rows.quarantine().write.mode("overwrite").partitionBy("data_year")
     .parquet(new_run_dir(spark, f"quarantine-{table}")))
    return rows.loaded()


def loaded_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored details rows: each data year's current release, validated."""
    return _loaded_with_quarantine(spark, data_dir, "details")


def loaded_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fatalities rows: each data year's current release, validated."""
    return _loaded_with_quarantine(spark, data_dir, "fatalities")


def load_release_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly delivered details records, typed from their raw CSV text, each with
    the values that could not be typed; these are also written as a report of
    their own (``bad_values``) beside the rows."""
    from stormkeep.context import new_run_dir

    root = new_run_dir(spark, "release-text")
    typed_records(CurrentData.of(spark, data_dir).tables.details_text).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    bad_value_report(rows).write.parquet(f"{root}/bad_values")
    return rows


# -- counts and groupings -------------------------------------------------------
def count_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.row_count(CurrentData.of(spark, data_dir).loaded("details", []))


def count_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.row_count(CurrentData.of(spark, data_dir).loaded("fatalities", []))


def events_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.events_by_state(CurrentData.of(spark, data_dir).loaded("details", ["STATE"]))


def busiest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.busiest_years(CurrentData.of(spark, data_dir).loaded("details", ["BEGIN_YEARMONTH"]))


def events_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.events_by_year(CurrentData.of(spark, data_dir).curated_details())


def events_by_year_state_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.events_by_year_state_type(CurrentData.of(spark, data_dir).curated_details())


def distinct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.distinct_event_types(CurrentData.of(spark, data_dir).curated_details())


def count_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.count_event_types(CurrentData.of(spark, data_dir).curated_details())


def approx_distinct_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_event_types(CurrentData.of(spark, data_dir).curated_details())


def fatalities_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.fatalities_by_type(CurrentData.of(spark, data_dir).loaded("fatalities", ["FATALITY_TYPE"]))


def casualties_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly deaths and injuries of the curated events (the headline series)."""
    return an.casualties_by_year(CurrentData.of(spark, data_dir).curated_details())


def damage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.damage_by_year(CurrentData.of(spark, data_dir).curated_details())


# -- cleaning -------------------------------------------------------------------
# Per-row cleaning jobs evaluate their expressions before the key validation
# (``CurrentData.validated``), so only the cleaned values are carried.
def _clean(spark: SparkSession, data_dir: str, table: str, exprs: dict[str, str]) -> DataFrame:
    keys = schemas.KEYS[table]
    out = CurrentData.of(spark, data_dir).validated(table, {**{k: ident(k) for k in keys}, **exprs})
    return out.select("data_year", *keys, *exprs)


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "details", curation.event_timestamp_exprs())


def expand_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "details", {
        "begin_year": dt.datetime_text_year_sql(ident("BEGIN_DATE_TIME")),
        "end_year": dt.datetime_text_year_sql(ident("END_DATE_TIME"))})


def normalize_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "details", {
        "month_num": dt.month_number_sql(ident("MONTH_NAME")),
        "begin_month_num": dt.month_number_sql("substring(`BEGIN_DATE_TIME`, 4, 3)")})


def decode_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "details", curation.damage_exprs())


def casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "details", curation.casualty_exprs())


def parse_fatality_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "fatalities", {
        "FATALITY_TIMESTAMP": dt.fatality_timestamp_sql(ident("FATALITY_DATE"))})


def date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "details", curation.date_key_exprs())


def fatality_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir, "fatalities", {
        "FATALITY_DAY": dt.fatality_day_sql(ident("FATALITY_DATE"))})


def year_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _clean(spark, data_dir, "details", an.year_source_exprs())
    return an.with_year_agreement(out)


def curate_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return CurrentData.of(spark, data_dir).curated_details()


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    fixed = curation.apply_corrections(cd.loaded("fatalities"), cd.tables.corrections)
    return fixed.select("data_year", "FATALITY_ID", "EVENT_ID", "FATALITY_DATE", "corrected")


def curate_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return CurrentData.of(spark, data_dir).curated_fatalities()


def compact_details(spark: SparkSession, data_dir: str) -> DataFrame:
    exprs = curation.compact_details_exprs()
    return CurrentData.of(spark, data_dir).validated("details", exprs).select(*exprs)


def compact_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.compact_fatalities(CurrentData.of(spark, data_dir).loaded("fatalities"))


# -- analytics ------------------------------------------------------------------
def impactful_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.impactful_events(CurrentData.of(spark, data_dir).curated_details())


def top_impactful_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_impactful_events(CurrentData.of(spark, data_dir).curated_details())


def fatalities_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    return an.fatalities_with_events(cd.curated_fatalities(), cd.curated_details())


def orphan_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    return an.orphan_fatalities(cd.loaded("fatalities"), cd.loaded("details", []))


def event_type_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    return an.event_type_departures(cd.loaded("details"), cd.tables.event_types)


def cross_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    return an.cross_year_rows(cd.loaded("details"), "details").unionByName(
        an.cross_year_rows(cd.loaded("fatalities"), "fatalities"))


def analyst_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, casualties, damage and death records per year, state and type,
    registered as the view ``analyst_view`` for SQL clients."""
    cd = CurrentData.of(spark, data_dir)
    view = an.analyst_view(cd.curated_details(), cd.curated_fatalities())
    view.createOrReplaceTempView("analyst_view")
    return view


def death_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose death counts disagree with the deaths listed one by one."""
    cd = CurrentData.of(spark, data_dir)
    return insights.death_count_mismatches(
        cd.loaded("details", ["DEATHS_DIRECT", "DEATHS_INDIRECT"]), cd.loaded("fatalities", ["FATALITY_TYPE"]))


def deaths_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of weather kill, how, and how old the victims are."""
    cd = CurrentData.of(spark, data_dir)
    return insights.deaths_by_event_type(
        cd.loaded("fatalities", ["FATALITY_TYPE", "FATALITY_AGE"]), cd.loaded("details", ["EVENT_TYPE"]))


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where each storm episode happened, and what harm it did."""
    exprs = {**curation.curated_details_exprs(), "EPISODE_NARRATIVE": ident("EPISODE_NARRATIVE")}
    return insights.episode_summary(CurrentData.of(spark, data_dir).validated("details", exprs))


def storms_without_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without an episode, as all old ones, put together to storms by state and time."""
    exprs = {**curation.curated_details_exprs(), "EPISODE_ID": ident("EPISODE_ID")}
    return storms.storms(CurrentData.of(spark, data_dir).validated("details", exprs).where("EPISODE_ID IS NULL"))


def double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that look like one happening entered twice under different ids."""
    curated = curation.curated_details_exprs()
    exprs = {c: curated[c] for c in ("BEGIN_TIMESTAMP", "END_TIMESTAMP")}
    exprs |= {c: ident(c) for c in ("EVENT_ID", "STATE", "CZ_TYPE", "CZ_FIPS", "EVENT_TYPE", "BEGIN_LOCATION")}
    return storms.double_reports(CurrentData.of(spark, data_dir).validated("details", exprs))


def month_number_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month mapping called from SQL over the registered raw details view,
    for every distinct month name and date-text month (null included)."""
    from stormkeep.functions.sql import register_functions

    register_functions(spark)
    CurrentData.of(spark, data_dir).tables.details.createOrReplaceTempView("storm_details_raw")
    return spark.sql(
        "SELECT input, month_number(input) AS result FROM ("
        " SELECT MONTH_NAME AS input FROM storm_details_raw"
        " UNION SELECT substring(BEGIN_DATE_TIME, 4, 3) AS input FROM storm_details_raw)"
    )


# -- releases and the publisher ---------------------------------------------------
def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.extract_links(CurrentData.of(spark, data_dir).tables.index_pages)


def publisher_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.publisher_releases(CurrentData.of(spark, data_dir).tables.index_pages)


def new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    return rel.new_releases(pages.publisher_releases(cd.tables.index_pages), cd.selected)


def revised_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    cd = CurrentData.of(spark, data_dir)
    return rel.revised_releases(pages.publisher_releases(cd.tables.index_pages), cd.selected)


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.refresh_plan(CurrentData.of(spark, data_dir).selected)


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed revision adds, removes and alters against the accepted release."""
    cd = CurrentData.of(spark, data_dir)
    revised = rel.refresh_plan(cd.selected).where("action = 'replace'")
    accepted = rel.current_releases(rel.zone_releases(cd.selected, lake.ACCEPTED_ZONE)).join(
        revised, ["table_name", "data_year"], "left_semi")
    landed = rel.zone_releases(cd.selected, lake.LANDING_ZONE).join(
        revised, ["table_name", "data_year", "file_name"], "left_semi")
    details, fatalities = (
        insights.row_changes(*[cd.release_rows(table, files.where(F.col("table_name") == table)).loaded()
                               for files in (accepted, landed)], table)
        for table in schemas.LOADED_TABLES)
    return details.unionByName(fatalities)


def _as_new_manifest(spark: SparkSession, manifest: DataFrame, label: str) -> DataFrame:
    """Write ``manifest`` as the next version of a store's manifest and read it back."""
    store = _store(spark, label)
    return store.manifest(store.publish(manifest, store.manifest_version())).select(
        "path", "file_name", "table_name", "data_year", "created", "origin")


def promote_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next accepted manifest after revisions, written as a new version."""
    return _as_new_manifest(spark, rel.promote_revisions(CurrentData.of(spark, data_dir).selected), "promote-revisions")


def promote_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next accepted manifest when every landed file is accepted, written as a new version."""
    return _as_new_manifest(spark, rel.promote_new(CurrentData.of(spark, data_dir).selected), "promote-new")


def year_coverage(spark: SparkSession, data_dir: str, start_year: int = 1950,
                  end_year: int = 2026) -> DataFrame:
    """Accepted files per table and year, naming missing and doubled years;
    the per-table total against one file per year is written beside it
    (``coverage_totals``), since equal totals can hide a missing and a
    doubled year."""
    from stormkeep.context import new_run_dir

    root = new_run_dir(spark, "coverage")
    rel.year_coverage(CurrentData.of(spark, data_dir).selected, start_year, end_year).write.parquet(
        f"{root}/coverage")
    coverage = spark.read.parquet(f"{root}/coverage")
    rel.coverage_totals(coverage, start_year, end_year).write.parquet(f"{root}/coverage_totals")
    return coverage.select("table_name", "data_year", "files", "status")


# -- numbering and layouts ------------------------------------------------------
def number_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global chronological 1-based row number of every curated details row."""
    from stormkeep.plans.layouts import number_rows

    numbered = number_rows(CurrentData.of(spark, data_dir).curated_details(), "details")
    return numbered.select("ROWNUM", *schemas.CHRONOLOGICAL_ORDER["details"])


def number_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global chronological 1-based row number of every curated fatalities row."""
    from stormkeep.plans.layouts import number_rows

    numbered = number_rows(CurrentData.of(spark, data_dir).curated_fatalities(), "fatalities")
    return numbered.select("ROWNUM", *schemas.CHRONOLOGICAL_ORDER["fatalities"])


def _bucket_job(spark: SparkSession, data_dir: str, table: str, ids: list[str]) -> DataFrame:
    """Write one bucketed layout per bucket size and read the assignment back."""
    from stormkeep.context import new_run_dir
    from stormkeep.plans.layouts import BUCKET_SIZES, Layouts, number_rows

    cd = CurrentData.of(spark, data_dir)
    curated = cd.curated_details() if table == "details" else cd.curated_fatalities()
    layouts = Layouts(spark, new_run_dir(spark, f"buckets-{table}"))
    numbered = number_rows(curated, table)
    out = None
    for size in BUCKET_SIZES[table]:
        from stormkeep.plans.layouts import write_bucketed

        layout = f"bucket_{size}"
        write_bucketed(numbered, size, layouts.path(table, layout))
        part = layouts.read(table, layout).select(
            F.lit(size).cast("bigint").alias("bucket_size"), "PARTN", "ROWNUM", *ids)
        out = part if out is None else out.unionByName(part)
    return out


def bucket_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated details in equal-depth buckets of 218920 and 88850 row numbers."""
    return _bucket_job(spark, data_dir, "details", ["EVENT_ID"])


def bucket_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated fatalities in equal-depth buckets of 2560 and 1020 row numbers."""
    return _bucket_job(spark, data_dir, "fatalities", ["FATALITY_ID", "EVENT_ID"])


def bucket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per bucket in every bucketed layout of both tables."""
    parts = []
    for table, job in (("details", bucket_details), ("fatalities", bucket_fatalities)):
        parts.append(job(spark, data_dir).groupBy("bucket_size", "PARTN").agg(
            F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), "bucket_size", "PARTN", "row_count"))
    return parts[0].unionByName(parts[1])


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 fatalities rows with the largest (PARTN, ROWNUM) of the
    2560-row bucketed layout, newest first."""
    from stormkeep.context import new_run_dir
    from stormkeep.plans.layouts import Layouts, number_rows, write_bucketed

    layouts = Layouts(spark, new_run_dir(spark, "last-rows"))
    numbered = number_rows(CurrentData.of(spark, data_dir).curated_fatalities(), "fatalities")
    write_bucketed(numbered, 2560, layouts.path("fatalities", "bucket_2560"))
    return (layouts.read("fatalities", "bucket_2560")
            .orderBy(F.desc("PARTN"), F.desc("ROWNUM")).limit(20)
            .select("PARTN", "ROWNUM", "FATALITY_ID", "EVENT_ID", "FATALITY_TIMESTAMP"))


def _built_layouts(spark: SparkSession, data_dir: str):
    from stormkeep.context import new_run_dir
    from stormkeep.plans.layouts import Layouts

    cd = CurrentData.of(spark, data_dir)
    layouts = Layouts(spark, new_run_dir(spark, "layouts"))
    layouts.write("details", cd.curated_details())
    layouts.write("fatalities", cd.curated_fatalities())
    return cd, layouts


def build_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven curated layouts and count rows per folder of each."""
    _, layouts = _built_layouts(spark, data_dir)
    return layouts.counts()


def benchmark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six benchmark questions answered on every layout; elapsed times
    are written beside the layouts (``benchmark_timings``)."""
    _, layouts = _built_layouts(spark, data_dir)
    answers, timings = layouts.benchmark()
    timings.write.mode("overwrite").parquet(f"{layouts.root}/benchmark_timings")
    return answers


def view_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw, curated and bucketed tables for SQL and count them."""
    from stormkeep.plans.views import register_views

    cd, layouts = _built_layouts(spark, data_dir)
    names = register_views(spark, cd, layouts)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per physical partition of the stored default details layout, with
    the smallest and largest partition, to judge skew."""
    from stormkeep.context import new_run_dir
    from stormkeep.plans.layouts import Layouts, write_default

    layouts = Layouts(spark, new_run_dir(spark, "profile"))
    write_default(CurrentData.of(spark, data_dir).curated_details(), layouts.path("details", "default"))
    return an.partition_profile(layouts.read("details", "default"), "details/default")


def write_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated details written one folder per year and read back."""
    from stormkeep.context import new_run_dir
    from stormkeep.plans.layouts import Layouts, write_by_year as write

    layouts = Layouts(spark, new_run_dir(spark, "by-year"))
    write(CurrentData.of(spark, data_dir).curated_details(), layouts.path("details", "by_year"))
    return layouts.read("details", "by_year").select(*schemas.CURATED_DETAILS_COLUMNS)


def write_curated_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated fatalities written as plain Parquet and read back."""
    from stormkeep.context import new_run_dir
    from stormkeep.plans.layouts import Layouts, write_default

    layouts = Layouts(spark, new_run_dir(spark, "curated"))
    write_default(CurrentData.of(spark, data_dir).curated_fatalities(), layouts.path("fatalities", "default"))
    return layouts.read("fatalities", "default")


def export_casualty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly casualty series exported as one CSV file with a header,
    read back with its four typed columns."""
    from stormkeep.context import new_run_dir
    from stormkeep.sources.files import export_csv, read_csv

    path = new_run_dir(spark, "export") + "/casualties_by_year"
    export_csv(casualties_by_year(spark, data_dir), path)
    return read_csv(spark, path, "year int, events bigint, deaths bigint, injuries bigint")


# -- quality -------------------------------------------------------------------------
def check_details_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return CurrentData.of(spark, data_dir).release_rows("details").violations()


def check_fatality_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return CurrentData.of(spark, data_dir).release_rows("fatalities").violations()


def _file_counts(cd: CurrentData, table: str) -> DataFrame:
    files = cd.current(table)
    counts = cd.release_rows(table, files).file_counts()
    return (files.select("table_name", "data_year", "file_name", F.col("path").alias("source_file"))
            .join(counts, "source_file", "left")
            .fillna(0, ["file_rows", "loaded_rows", "quarantined_rows", "repeat_rows"]))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: source rows of the current releases against stored,
    quarantined and repeated rows."""
    cd = CurrentData.of(spark, data_dir)
    parts = []
    for table in schemas.LOADED_TABLES:
        sums = _file_counts(cd, table).agg(
            F.sum("file_rows").alias("file_rows"),
            F.sum("quarantined_rows").alias("quarantined_rows"),
            F.sum("repeat_rows").alias("repeat_rows"))
        stored = cd.loaded(table, []).agg(F.count(F.lit(1)).alias("stored_rows"))
        parts.append(sums.unionByName(stored, allowMissingColumns=True).agg(
            *[F.max(c).cast("bigint").alias(c) for c in
              ("file_rows", "stored_rows", "quarantined_rows", "repeat_rows")]
        ).select(F.lit(table).alias("table_name"), "*"))
    out = parts[0].unionByName(parts[1]).fillna(0)
    return out.withColumn(
        "balanced",
        F.col("file_rows") == F.col("stored_rows") + F.col("quarantined_rows") + F.col("repeat_rows"))


def load_summary(spark: SparkSession, data_dir: str, start_year: int = 1950) -> DataFrame:
    """Per table: current releases planned, those with rows, those without."""
    from stormkeep.plans.loads import load_summary as summarise

    cd = CurrentData.of(spark, data_dir, start_year)
    report = _file_counts(cd, "details").unionByName(_file_counts(cd, "fatalities"))
    return summarise(report).select("table_name", "planned", "loaded", "empty")


def count_snapshot(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Counts of both loaded tables before and after removing one calendar
    year by year-month text; each snapshot is persisted as it is taken."""
    from stormkeep.context import new_run_dir

    cd = CurrentData.of(spark, data_dir)
    root = new_run_dir(spark, "snapshot")
    d = cd.loaded("details", ["BEGIN_YEARMONTH"])
    f = cd.loaded("fatalities", ["FAT_YEARMONTH"])

    def snap(phase: str, dd: DataFrame, ff: DataFrame) -> None:
        row = (dd.agg(F.count(F.lit(1)).alias("details_rows"))
               .unionByName(ff.agg(F.count(F.lit(1)).alias("fatalities_rows")), allowMissingColumns=True)
               .agg(F.max("details_rows").alias("details_rows"), F.max("fatalities_rows").alias("fatalities_rows")))
        row.select(F.lit(phase).alias("phase"), "*").write.mode("overwrite").parquet(f"{root}/phase={phase}")

    snap("PreDelete", d, f)
    snap("PostDelete", an.delete_year(d, "BEGIN_YEARMONTH", year), an.delete_year(f, "FAT_YEARMONTH", year))
    return spark.read.parquet(root).select("phase", "details_rows", "fatalities_rows")


def delete_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Loaded details without the calendar year ``year`` of their year-month."""
    d = CurrentData.of(spark, data_dir).loaded("details", ["BEGIN_YEARMONTH"])
    return an.delete_year(d, "BEGIN_YEARMONTH", year).select("data_year", "EVENT_ID", "BEGIN_YEARMONTH")


def replace_year(spark: SparkSession, data_dir: str, year: int = 2025,
                 release: str | None = None) -> DataFrame:
    """Delete a calendar year from the loaded details, then append the validated
    rows of the file ``release`` (default: the year's latest landed release). Not
    an upsert: an event of the release that is stored under another year stays."""
    cd = CurrentData.of(spark, data_dir)
    kept = an.delete_year(cd.loaded("details", ["BEGIN_YEARMONTH"]), "BEGIN_YEARMONTH", year)
    files = cd.selected.where(F.col("table_name") == "details")
    if release is None:
        files = rel.latest_releases(files.where(
            (F.col("zone") == lake.LANDING_ZONE) & (F.col("data_year") == year)))
    else:
        files = files.where(F.col("path") == release)
    incoming = cd.release_rows("details", files).loaded(["BEGIN_YEARMONTH"])
    cols = ["source_file", "EVENT_ID", "BEGIN_YEARMONTH"]
    return kept.select(*cols).unionByName(incoming.select(*cols))


# -- load pipelines --------------------------------------------------------------
def _store(spark: SparkSession, label: str):
    from stormkeep.context import new_run_dir
    from stormkeep.plans.store import Store

    return Store(spark, new_run_dir(spark, label))


def initial_load(spark: SparkSession, data_dir: str, start_year: int = 1950) -> DataFrame:
    """Rebuild both stored tables from every current release since
    ``start_year``; one row per current release with its row accounting."""
    from stormkeep.plans import loads

    return loads.initial_load(_store(spark, "initial-load"), CurrentData.of(spark, data_dir, start_year))


def _seeded(spark: SparkSession, data_dir: str, label: str):
    from stormkeep.plans import loads

    store = _store(spark, label)
    cd = CurrentData.of(spark, data_dir)
    loads.seed_accepted(store, cd)
    return store, cd


def refresh_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """From the accepted state, replace ``year`` of each table with a strictly
    later landed release; one audited row per table."""
    from stormkeep.plans import loads

    store, cd = _seeded(spark, data_dir, "refresh")
    return loads.refresh_year(store, cd, year).select(
        "table_name", "action", "file_name", "pre_delete", "post_delete", "post_update")


def add_year(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """From the accepted state, load the first release of ``year`` where one
    has landed and none is accepted; one audited row per table."""
    from stormkeep.plans import loads

    store, cd = _seeded(spark, data_dir, "add")
    return loads.add_year(store, cd, year).select(
        "table_name", "action", "file_name", "pre_delete", "post_delete", "post_update")


def audit_row(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """The six counts of a year refresh in one row."""
    from stormkeep.operators.audits import audit_row as combine
    from stormkeep.plans import loads

    store, cd = _seeded(spark, data_dir, "audit")
    return combine(loads.refresh_year(store, cd, year))


def refresh_verdict(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Per table: did the delete remove rows, did the reload restore the
    count, and does the load add up."""
    from stormkeep.operators.audits import refresh_verdict as judge
    from stormkeep.plans import loads

    store, cd = _seeded(spark, data_dir, "verdict")
    return judge(loads.refresh_year(store, cd, year))


def apply_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the accepted state, apply every landed file in one run."""
    from stormkeep.plans import loads

    store, cd = _seeded(spark, data_dir, "landing")
    return loads.apply_landing(store, cd)


def catalog_tables(spark: SparkSession, data_dir: str, database: str = "storms") -> DataFrame:
    """Keep ``details`` and ``fatalities`` as named tables of ``database``, from the accepted
    releases through a refresh with all that landed; per data year the rows that SQL finds
    before and after, and whether its partition was rewritten."""
    from stormkeep.plans import loads
    from stormkeep.plans.catalog import NamedTables

    store, cd = _seeded(spark, data_dir, "catalog")
    tables = NamedTables(store, database)

    def answered(state: str) -> DataFrame:
        path = f"{store.root}/reports/{state}"
        spark.sql(" UNION ALL ".join(
            f"SELECT '{t}' AS table_name, data_year, count(*) AS rows_{state} FROM {tables.name(t)} GROUP BY data_year"
            for t in schemas.LOADED_TABLES)).write.parquet(path)
        return spark.read.parquet(path)

    tables.create()
    before = answered("before")
    planned = loads.apply_landing(store, cd).where("action <> 'ignore'").select("table_name", "data_year", F.lit(True).alias("rewritten"))
    tables.refresh()
    both = before.join(answered("after"), ["table_name", "data_year"], "full").join(planned, ["table_name", "data_year"], "left")
    return both.fillna(0, ["rows_before", "rows_after"]).fillna(False, ["rewritten"]).select(
        "table_name", "data_year", "rows_before", "rows_after", "rewritten")


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed file to the accepted state and report, from the stored
    tables, each year's figures before and after."""
    from stormkeep.plans import loads

    store, cd = _seeded(spark, data_dir, "refresh-report")
    return loads.refresh_report(store, cd)


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every release that the store has held per table and data year, in order."""
    from stormkeep.plans import loads

    return loads.store_history(_store(spark, "history"), CurrentData.of(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the current releases left out by validation, each copy on
    its own: table, data year, file, reason ('null_key' or 'duplicate_key')
    and the key values."""
    cd = CurrentData.of(spark, data_dir)
    parts = []
    for table in schemas.LOADED_TABLES:
        q = cd.release_rows(table).quarantine()
        fid = F.col("FATALITY_ID") if table == "fatalities" else F.lit(None).cast("bigint")
        parts.append(q.select("table_name", "data_year", "source_file", "reason",
                              "EVENT_ID", fid.alias("FATALITY_ID")))
    return parts[0].unionByName(parts[1])
