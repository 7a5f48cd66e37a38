"""The stored tables under names of the session's catalog, for anyone who asks in SQL.

A named table has one partition for each data year that holds rows, which points to the
folder where the store keeps them. After a change of the store only the partitions of
changed years are added, moved or dropped; no row is copied.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stormkeep import schemas
from stormkeep.functions.sqltext import ident
from stormkeep.plans.store import Store

VERSION = "manifest_version"  # table property: the version of the manifest that the partitions show


class NamedTables:
    """``details`` and ``fatalities`` of ``store`` as tables of ``database``."""

    def __init__(self, store: Store, database: str):
        self.store, self.spark, self.database = store, store.spark, database

    def name(self, table: str) -> str:
        return f"{ident(self.database)}.{ident(table)}"

    def create(self) -> None:
        """Create both tables with typed columns and the partitions of the current store.

        Tables of these names are replaced if they only refer to files, as those made here
        do. One that owns its files is left alone, and an error says so.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ident(self.database)}")
        for table in schemas.LOADED_TABLES:
            name = self.name(table)
            if self.spark.catalog.tableExists(name):
                if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                    raise ValueError(f"{name} exists and owns its files; drop it or choose another database")
                self.spark.sql(f"DROP TABLE {name}")
            columns = ", ".join(f"{ident(f.name)} {f.dataType.simpleString()}" for f in schemas.STORED_SCHEMAS[table].fields)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (data_year) "
                           f"LOCATION '{self.store.root}/named/{table}' TBLPROPERTIES ('{VERSION}' = '0')")
        self.refresh()

    def _shown(self, table: str) -> int:
        return int(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)} ('{VERSION}')").first()["value"])

    def _runs(self, table: str, version: int) -> dict[int, str]:
        held = self.store.held(self.store.manifest(version)) if version else {}
        return {year: run for (t, year), (run, rows, _) in held.items() if t == table and rows}

    def refresh(self) -> dict[str, list[int]]:
        """Let the partitions follow the store; the data years of each table that changed."""
        version, changed = self.store.manifest_version() or 0, {}
        for table in schemas.LOADED_TABLES:
            name, before, after = self.name(table), self._runs(table, self._shown(table)), self._runs(table, version)

            def place(year: int) -> str:
                return f"LOCATION '{self.store.table_path(table)}/run={after[year]}/data_year={year}'"

            changed[table] = sorted(y for y in before.keys() | after.keys() if before.get(y) != after.get(y))
            if added := [y for y in changed[table] if y not in before]:
                self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION (data_year = {y}) {place(y)}" for y in added))
            for year in set(changed[table]) & before.keys():
                action = f"SET {place(year)}" if year in after else None
                self.spark.sql(f"ALTER TABLE {name} PARTITION (data_year = {year}) {action}" if action
                               else f"ALTER TABLE {name} DROP PARTITION (data_year = {year})")
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{VERSION}' = '{version}')")
            self.spark.catalog.refreshTable(name)
        return changed
