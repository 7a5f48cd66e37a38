"""Loading releases into the store: the initial load, a year's revision, a
year's first release, and applying everything that has landed.

Every change follows the same order:

1. persist a count snapshot of both tables (before anything changes);
2. write the release's validated rows (exact repeats once, null or conflicting
   keys quarantined) into folders of the run, which no reader sees yet;
3. persist the counts after the change;
4. publish the manifest that names the new folders, in one step.

Decisions come from the manifest and the lake listing, which are small; the
rows themselves never leave the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.operators import insights, releases as rel
from stormkeep.plans.current import CurrentData, StoredData
from stormkeep.plans.store import Store
from stormkeep.sources.lake import ACCEPTED_ZONE, LANDING_ZONE

TABLES = schemas.LOADED_TABLES


def _accepted_manifest(files: DataFrame, origin: str) -> DataFrame:
    """Manifest rows for ``files`` (manifest-shaped release rows) as accepted."""
    return files.select(
        F.concat(F.lit(ACCEPTED_ZONE + "/"), F.col("table_name"), F.lit("/"), F.col("file_name")).alias("path"),
        "file_name", "table_name", "data_year", "created", F.lit(origin).alias("origin"))


def write_releases(store: Store, current: CurrentData, run: str, table: str, files: DataFrame,
                   manifest_rows: DataFrame) -> DataFrame:
    """Validate and write the rows of ``files``, one a data year; ``manifest_rows`` with
    what the run holds of them."""
    rows = current.release_rows(table, files)
    return store.holding(manifest_rows, run, store.write(table, run, rows.loaded(), rows.quarantine()))


def _table_counts(store: Store, manifest: DataFrame | None = None) -> DataFrame:
    """Stored row count of each table, one row per table."""
    parts = [store.read(t, manifest).agg(F.count(F.lit(1)).alias("rows")).withColumn("table_name", F.lit(t))
             for t in TABLES]
    return parts[0].unionByName(parts[1])


def initial_load(store: Store, current: CurrentData) -> DataFrame:
    """Rebuild both tables from every current release since the start year.

    Returns one row per current release: table_name, data_year, file_name,
    file_rows, loaded_rows, quarantined_rows. Also writes the quarantine, the
    year coverage and reconciliation reports, and the manifest (last).
    """
    run_id, version = store.new_run_id(), store.manifest_version()
    reports = []
    manifests = []
    for table in TABLES:
        files = current.current(table)
        manifests.append(write_releases(store, current, run_id, table, files, _accepted_manifest(files, "loaded")))
        counts = current.release_rows(table, files).file_counts()
        report = (
            files.select("table_name", "data_year", "file_name", F.col("path").alias("source_file"))
            .join(counts, "source_file", "left")
            .fillna(0, ["file_rows", "loaded_rows", "quarantined_rows", "repeat_rows"])
        )
        reports.append(report)
    report = reports[0].unionByName(reports[1])
    report.write.mode("overwrite").parquet(f"{store.root}/reports/run={run_id}/load")
    written = store.spark.read.parquet(f"{store.root}/reports/run={run_id}/load")
    manifest = manifests[0].unionByName(manifests[1])
    reconcile = reconcile_store(store, written, manifest)
    reconcile.write.mode("overwrite").parquet(f"{store.root}/reports/run={run_id}/reconcile")
    load_summary(written).write.mode("overwrite").parquet(f"{store.root}/reports/run={run_id}/summary")
    last = _last_year(current)
    accepted = manifests[0].unionByName(manifests[1]).withColumn("zone", F.lit(ACCEPTED_ZONE))
    coverage = rel.year_coverage(accepted, current.start_year, last)
    coverage.write.mode("overwrite").parquet(f"{store.root}/reports/run={run_id}/coverage")
    rel.coverage_totals(store.spark.read.parquet(f"{store.root}/reports/run={run_id}/coverage"),
                        current.start_year, last).write.mode("overwrite").parquet(
        f"{store.root}/reports/run={run_id}/coverage_totals")
    store.publish(manifest, version)
    return written.select("table_name", "data_year", "file_name", "file_rows",
                          "loaded_rows", "quarantined_rows")


def load_summary(load_report: DataFrame) -> DataFrame:
    """Per table: releases planned, those that delivered rows, those empty."""
    return load_report.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("planned"),
        F.count_if(F.col("file_rows") > 0).alias("loaded"),
    ).withColumn("empty", F.col("planned") - F.col("loaded"))


def _last_year(current: CurrentData) -> int:
    row = current.selected.agg(F.max("data_year")).first()
    return int(row[0]) if row and row[0] is not None else current.start_year


def reconcile_store(store: Store, load_report: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Per table: file rows of the loaded releases against stored rows plus
    quarantined and repeated rows."""
    stored = None
    for t in TABLES:
        s = store.read(t, manifest).agg(F.count(F.lit(1)).alias("stored_rows")).withColumn("table_name", F.lit(t))
        stored = s if stored is None else stored.unionByName(s)
    sums = load_report.groupBy("table_name").agg(
        F.sum("file_rows").cast("bigint").alias("file_rows"),
        F.sum("quarantined_rows").cast("bigint").alias("quarantined_rows"),
        F.sum("repeat_rows").cast("bigint").alias("repeat_rows"),
    )
    out = sums.join(stored, "table_name", "left")
    return out.select(
        "table_name", "file_rows", "stored_rows", "quarantined_rows", "repeat_rows",
        (F.col("file_rows") == F.col("stored_rows") + F.col("quarantined_rows") + F.col("repeat_rows")).alias("balanced"),
    )


def seed_accepted(store: Store, current: CurrentData) -> None:
    """Load, per table and data year, the latest accepted release; the
    manifest lists every accepted release. The state a refresh starts from."""
    run, version, manifests = store.new_run_id(), store.manifest_version(), []
    for table in TABLES:
        accepted = current.selected.where(
            (F.col("table_name") == table) & (F.col("zone") == ACCEPTED_ZONE))
        files = rel.current_releases(accepted)
        held = write_releases(store, current, run, table, files, _accepted_manifest(files, "accepted"))
        others = _accepted_manifest(accepted.join(files.select("path"), "path", "left_anti"), "accepted")
        manifests += [held, others]
    store.publish(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), manifests), version)


def _landing_candidates(current: CurrentData, year: int | None = None) -> DataFrame:
    landing = current.selected.where(F.col("zone") == LANDING_ZONE)
    if year is not None:
        landing = landing.where(F.col("data_year") == year)
    return landing


def _plan_against_manifest(store: Store, current: CurrentData, year: int | None) -> DataFrame:
    """refresh_plan over the store's manifest (accepted) and the landing zone."""
    accepted = store.manifest().select(
        F.lit(ACCEPTED_ZONE).alias("zone"), "path", "file_name", "table_name", "data_year",
        "created", F.lit(True).alias("is_release"))
    if year is not None:
        accepted = accepted.where(F.col("data_year") == year)
    both = accepted.unionByName(_landing_candidates(current, year).select(*accepted.columns))
    return rel.refresh_plan(both)


class TableChange:
    """What one run did to one table."""

    def __init__(self, table: str, pre: int):
        self.table = table
        self.pre = pre
        self.post_delete = pre
        self.post = pre
        self.applied: dict[int, tuple[str, int]] = {}  # data_year -> (file_name, staged rows)


def apply_plan(store: Store, current: CurrentData, plan_rows: list,
               actions: tuple[str, ...]) -> dict[str, TableChange]:
    """Apply the plan rows whose action is in ``actions``, table by table.

    ``plan_rows`` are collected rows of a refresh plan (one per table-year
    with landed files, so a bounded list). Snapshots are persisted before
    and after; the manifest is written last.
    """
    run_id, version = store.new_run_id(), store.manifest_version()
    manifest, held = store.manifest(version), store.held()
    store.write_snapshot(run_id, "PreDelete", _table_counts(store))
    changes: dict[str, TableChange] = {}
    for table in TABLES:
        per_year = {y: rows for (t, y), (_, rows, _) in held.items() if t == table}
        change = changes[table] = TableChange(table, sum(per_year.values()))
        todo = [r for r in plan_rows if r["table_name"] == table and r["action"] in actions]
        if not todo:
            continue
        years = sorted({r["data_year"] for r in todo})
        names = [r["file_name"] for r in todo]
        files = current.selected.where(
            (F.col("zone") == LANDING_ZONE) & (F.col("table_name") == table)
            & F.col("file_name").isin(names) & F.col("data_year").isin(years))
        promoted = write_releases(store, current, run_id, table, files, _accepted_manifest(files, "promoted"))
        staged = {y: rows for (_, y), (_, rows, _) in store.held(promoted).items()}
        change.post_delete = change.pre - sum(per_year.get(y, 0) for y in years)
        store.write_snapshot(run_id, f"PostDelete_{table}", store.spark.createDataFrame(
            [(table, change.post_delete)], "table_name string, rows bigint"))
        change.post = change.post_delete + sum(staged.values())
        for r in todo:
            change.applied[r["data_year"]] = (r["file_name"], staged[r["data_year"]])
        manifest = (manifest.join(files.select("table_name", "data_year"), ["table_name", "data_year"], "left_anti")
                    .unionByName(promoted))
    store.write_snapshot(run_id, "PostUpdate", _table_counts(store, manifest))
    if any(change.applied for change in changes.values()):
        store.publish(manifest, version)
    return changes


YEAR_CHANGE_DDL = ("table_name string, action string, file_name string, staged_rows bigint, "
                   "pre_delete bigint, post_delete bigint, post_update bigint")


def change_year(store: Store, current: CurrentData, year: int, action: str) -> DataFrame:
    """Apply ``action`` ('replace' or 'add') to data year ``year`` of each
    table where the plan calls for it; one row per table. The audit verdict
    of each table is written to the store's audit folder."""
    from stormkeep.operators.audits import refresh_verdict

    plan_rows = _plan_against_manifest(store, current, year).collect()
    changes = apply_plan(store, current, plan_rows, (action,))
    out = []
    for table in TABLES:
        c = changes[table]
        applied = c.applied.get(year)
        out.append((table, action if applied else "none", applied[0] if applied else None,
                    applied[1] if applied else 0, c.pre, c.post_delete, c.post))
    result = store.spark.createDataFrame(out, YEAR_CHANGE_DDL)
    refresh_verdict(result).write.mode("append").parquet(f"{store.root}/audit/verdicts")
    return result


def refresh_year(store: Store, current: CurrentData, year: int) -> DataFrame:
    """Replace data year ``year`` of each table with a strictly later landed
    release; nothing changes where no revision exists."""
    return change_year(store, current, year, "replace")


def add_year(store: Store, current: CurrentData, year: int) -> DataFrame:
    """Load the first release of data year ``year`` into each table that has
    no accepted release of it but a landed one."""
    return change_year(store, current, year, "add")


def apply_landing(store: Store, current: CurrentData) -> DataFrame:
    """Apply every landed file: add new years, replace revised ones, ignore
    stale ones. One row per plan row with the stored rows of that year."""
    plan = _plan_against_manifest(store, current, None)
    plan_rows = plan.collect()
    changes = apply_plan(store, current, plan_rows, ("add", "replace"))
    stored = None
    for t in TABLES:
        s = store.read(t).groupBy("data_year").agg(F.count(F.lit(1)).alias("stored_rows")).withColumn(
            "table_name", F.lit(t))
        stored = s if stored is None else stored.unionByName(s)
    applied = [(t, y, f) for t, c in changes.items() for y, (f, _) in c.applied.items()]
    applied_df = store.spark.createDataFrame(applied, "table_name string, data_year int, applied_file string")
    decided = store.spark.createDataFrame(plan_rows, plan.schema)
    out = (decided.join(applied_df, ["table_name", "data_year"], "left")
           .join(stored, ["table_name", "data_year"], "left"))
    result = out.select(
        "table_name", "data_year", "action", F.col("applied_file").alias("file_name"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint").alias("stored_rows"))
    # audit per table and year: the decision, the file applied and the rows held after
    audit = f"{store.root}/audit/landing-{store.new_run_id()}"
    result.write.mode("overwrite").parquet(audit)
    return store.spark.read.parquet(audit)


def refresh_report(store: Store, current: CurrentData) -> DataFrame:
    """Apply every landed file; each year's figures before and after, both
    answered from the stored tables and kept in the store's reports."""
    stored, root = StoredData(store, current.tables), f"{store.root}/reports/run={store.new_run_id()}"

    def figures(state: str) -> DataFrame:
        path = f"{root}/{state}"
        insights.yearly_figures(stored.curated_details(), stored.curated_fatalities()).write.parquet(path)
        return store.spark.read.parquet(path)

    before = figures("before")
    apply_landing(store, current)
    return insights.compare_figures(before, figures("after"))


def store_history(store: Store, current: CurrentData) -> DataFrame:
    """Every release held per table and data year when landed files are applied one
    by one, with its validated rows. One manifest version is written for the first
    load and one for each refresh; a rerun writes the same versions again."""
    held = insights.held_releases(current.selected, current.listing)
    (insights.manifest_versions(held).repartition("version").write.mode("overwrite")
     .partitionBy("version").parquet(store.manifest_root()))
    rows = [current.release_rows(table, held.where(F.col("table_name") == table)).loaded([])
            .groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("stored_rows"))
            for table in TABLES]
    return held.join(rows[0].unionByName(rows[1]), "path", "left").fillna(0, ["stored_rows"]).select(
        "table_name", "data_year", "seq", "path", "created", "modified", "action", "stored_rows", "is_current")
