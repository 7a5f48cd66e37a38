"""The current data of a lake: each data year's current release, validated.

For every (table, data year), the current release is the latest created
release in either zone, the accepted copy on an equal date. Its rows, with
exact repeats kept once and null or conflicting keys left out, are what every
later question sees.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkeep import context, schemas
from stormkeep.schemas import LOADED_TABLES
from stormkeep.operators import curation, releases as rel
from stormkeep.operators.validation import ReleaseRows
from stormkeep.plans.store import Store
from stormkeep.sources import lake
from stormkeep.sources.tables import SourceTables


class CurrentData:
    """Lazily built DataFrames of the current releases of a lake.

    ``source`` is a data folder of input tables (``SourceTables``) or any
    object with the same reading surface, such as a ``LakeFolder`` of
    published release files.
    """

    def __init__(self, spark: SparkSession, source, start_year: int = 1950):
        self.spark = spark
        self.tables = SourceTables(spark, source) if isinstance(source, str) else source
        self.start_year = start_year

    @classmethod
    def of(cls, spark: SparkSession, data: str | CurrentData, start_year: int = 1950) -> CurrentData:
        """``data`` itself if it is current data already, else that of the data folder."""
        return data if isinstance(data, CurrentData) else cls(spark, data, start_year)

    @cached_property
    def listing(self) -> DataFrame:
        return lake.list_lake(self.tables.lake_files)

    @cached_property
    def manifest(self) -> DataFrame:
        return lake.build_manifest(self.listing)

    @cached_property
    def selected(self) -> DataFrame:
        """Releases of the loaded tables from the start year, both zones."""
        return lake.select_releases(self.manifest, self.start_year)

    def current(self, table_name: str) -> DataFrame:
        return rel.current_releases(self.selected.where(F.col("table_name") == table_name))

    @cached_property
    def current_paths(self) -> dict[str, list[str]] | None:
        """Paths of the current releases of both tables, from one bounded
        collect of the manifest (one row per table and data year); ``None``
        when there are more than ``context.SMALL_SIDE_ROWS``."""
        both = rel.current_releases(self.selected).select("table_name", "path")
        rows = both.limit(context.SMALL_SIDE_ROWS + 1).collect()
        if len(rows) > context.SMALL_SIDE_ROWS:
            return None
        out: dict[str, list[str]] = {t: [] for t in LOADED_TABLES}
        for r in rows:
            out[r.table_name].append(r.path)
        return out

    def release_rows(self, table_name: str, files: DataFrame | None = None) -> ReleaseRows:
        """Rows of ``files`` (a frame with ``path``; default: the current
        releases of the table), read with the declared schema.

        The file set reaches the Parquet scan as an ``IN`` filter when it is
        small, and is semi-joined otherwise."""
        if files is None and self.current_paths is not None:
            return ReleaseRows(self.tables.rows_of_files(table_name, self.current_paths[table_name]),
                               table_name)
        files = self.current(table_name) if files is None else files
        paths = context.small_values(files, "path")
        if paths is not None:
            return ReleaseRows(self.tables.rows_of_files(table_name, paths), table_name)
        rows = self.tables.release_rows(table_name).join(
            files.select(F.col("path").alias("source_file")).distinct(), "source_file", "left_semi")
        return ReleaseRows(rows, table_name)

    def loaded(self, table_name: str, columns: list[str] | None = None) -> DataFrame:
        return self.release_rows(table_name).loaded(columns)

    def validated(self, table_name: str, exprs: dict[str, str]) -> DataFrame:
        """Validated rows of the current releases as ``data_year``,
        ``source_file`` and SQL expressions over the file columns, evaluated
        before the validation so only their values are carried."""
        return self.release_rows(table_name).validated(exprs)

    def curated_details(self) -> DataFrame:
        exprs = curation.curated_details_exprs()
        return self.validated("details", exprs).select(*exprs)

    def curated_fatalities(self) -> DataFrame:
        return curation.curate_fatalities(self.loaded("fatalities"), self.tables.corrections)


class StoredData(CurrentData):
    """The same questions, answered from the tables of a store.

    Their rows were validated when they were loaded, so a question reads only the
    columns it needs and shuffles nothing to check keys. ``source`` gives the lake
    listing and the dictionaries.
    """

    def __init__(self, store: Store, source):
        super().__init__(store.spark, source)
        self.store = store

    def loaded(self, table_name: str, columns: list[str] | None = None) -> DataFrame:
        names = [f.name for f in schemas.FILE_SCHEMAS[table_name].fields]
        if columns is not None:
            names = [n for n in names if n in columns or n in schemas.KEYS[table_name]]
        return self.store.read(table_name).select("data_year", "source_file", *names)

    def validated(self, table_name: str, exprs: dict[str, str]) -> DataFrame:
        return self.store.read(table_name).select(
            "data_year", "source_file", *[F.expr(e).alias(n) for n, e in exprs.items()])
