"""Typed access to the input tables of one data folder.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``):
the release rows (``storm_details``, ``storm_fatalities``, each row tagged with
the lake path of its file), the lake listing (``lake_files``), the publisher's
fetched index pages (``index_pages``), the event type dictionary
(``event_types``) and hand-kept fatality date fixes (``fatality_corrections``).
Every read applies the declared schema, never an inferred one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkeep import schemas

TABLE_SCHEMAS = {
    "storm_details": schemas.DETAILS_ROWS_SCHEMA,
    "storm_fatalities": schemas.FATALITIES_ROWS_SCHEMA,
    "lake_files": schemas.LAKE_FILES_SCHEMA,
    "index_pages": schemas.INDEX_PAGES_SCHEMA,
    "event_types": schemas.EVENT_TYPES_SCHEMA,
    "fatality_corrections": schemas.CORRECTIONS_SCHEMA,
    "details_text": schemas.DETAILS_TEXT_SCHEMA,
    "record_arrivals": schemas.ARRIVALS_SCHEMA,
    "lake_listings": schemas.LISTINGS_SCHEMA,
}

ROWS_TABLE = {"details": "storm_details", "fatalities": "storm_fatalities"}


@dataclass(frozen=True)
class SourceTables:
    """The input tables under ``data_dir``, read lazily with declared schemas."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        path = f"{self.data_dir.rstrip('/')}/{name}.parquet"
        schema = TABLE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def release_rows(self, table_name: str) -> DataFrame:
        """Rows of every release file of ``details`` or ``fatalities``."""
        return self.table(ROWS_TABLE[table_name])

    def rows_of_files(self, table_name: str, paths: list[str]) -> DataFrame:
        """Rows of the given release files; the list reaches the Parquet scan
        as a pushed-down ``IN`` filter."""
        return self.release_rows(table_name).where(F.col("source_file").isin(paths))

    @property
    def details(self) -> DataFrame:
        return self.table("storm_details")

    @property
    def fatalities(self) -> DataFrame:
        return self.table("storm_fatalities")

    @property
    def lake_files(self) -> DataFrame:
        return self.table("lake_files")

    @property
    def index_pages(self) -> DataFrame:
        return self.table("index_pages")

    @property
    def event_types(self) -> DataFrame:
        return self.table("event_types")

    @property
    def corrections(self) -> DataFrame:
        return self.table("fatality_corrections")

    @property
    def details_text(self) -> DataFrame:
        return self.table("details_text")
