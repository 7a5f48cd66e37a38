"""A lake on a file system: gzip CSV release files in ``zone/table/`` folders.

Offers the same reading surface as ``SourceTables`` (the lake listing and the
rows of chosen release files), so the manifest decisions, validation, loads
and questions run unchanged on the published files themselves. Only the
chosen files are opened: the current releases are decided from the listing
first, then read with the declared schema, one task per gzip file.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.sources import files, lake


class LakeFolder:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @cached_property
    def lake_files(self) -> DataFrame:
        return lake.scan_lake(self.spark, self.root)

    def rows_of_files(self, table_name: str, paths: list[str]) -> DataFrame:
        """Typed rows of the given release files (paths relative to the
        root), each tagged with its relative path as ``source_file``."""
        if not paths:
            return self.spark.createDataFrame([], schemas.ROWS_SCHEMAS[table_name])
        rows = files.read_release_csv(self.spark, [f"{self.root}/{p}" for p in paths], table_name)
        relative = F.regexp_extract(F.col("source_file"), r"([^/]+/[^/]+/[^/]+)$", 1)
        return rows.withColumn("source_file", relative)

    def release_rows(self, table_name: str) -> DataFrame:
        """Rows of every release file of the table in the lake."""
        manifest = lake.releases(self.lake_files, table=table_name)
        paths = [r.path for r in manifest.select("path").collect()]
        return self.rows_of_files(table_name, paths)
