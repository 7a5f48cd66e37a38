"""Release files as published (gzip CSV with a header) and analyst exports.

CSV is read with the declared schema bound by position, doubled quotes as
escapes and multi-line records, so narratives holding commas, quotes and
line breaks survive. Every value stays as in the file; a bad value in a typed
column becomes null (``PERMISSIVE``), and the all-text reader keeps the raw
text for validation before typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stormkeep import schemas

# Values are kept exactly: Spark's CSV writer trims surrounding blanks unless
# told not to, and 'Hail' and 'Hail ' are different event types.
KEEP_BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", **KEEP_BLANKS}


def _with_source(df: DataFrame) -> DataFrame:
    return df.select(F.col("_metadata.file_path").alias("source_file"), *df.columns)


def read_release_csv(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Typed rows of release CSV files of ``table``, each tagged with its
    ``source_file``. A gzip file is one task; files are read in parallel."""
    df = spark.read.schema(schemas.FILE_SCHEMAS[table]).options(**CSV_OPTIONS).csv(paths)
    return _with_source(df)


def read_details_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    return read_release_csv(spark, paths, "details")


def read_fatalities_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    return read_release_csv(spark, paths, "fatalities")


def read_raw_csv(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Every column as text, plus the file name: the input of validation."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.FILE_SCHEMAS[table].fields])
    df = spark.read.schema(text).options(**CSV_OPTIONS).csv(paths)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *df.columns)


def write_release_csv(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write rows in release-file form (header, quoted text)."""
    (df.write.mode("overwrite").option("compression", compression)
     .options(header="true", escape='"', quoteAll="false", **KEEP_BLANKS).csv(path))


def export_csv(df: DataFrame, path: str) -> None:
    """Write a small result (a report, a yearly series) as one CSV file with
    a header line. Only for results whose size is bounded by their grouping
    (years, states), never for row-level tables."""
    df.coalesce(1).write.mode("overwrite").options(header="true", escape='"', **KEEP_BLANKS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(header="true", escape='"', **KEEP_BLANKS).csv(path)
