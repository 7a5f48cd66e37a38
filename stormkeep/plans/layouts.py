"""Curated tables stored in the layouts the benchmark compares, and the
benchmark questions answered on each.

Layouts per table (under ``root/<table>/<layout>``):

* ``default``        -- plain Parquet;
* ``by_year``        -- one folder per ``year`` (details only; a null year has
  its own folder);
* ``bucket_<size>``  -- one folder per equal-depth bucket ``PARTN`` of the
  global chronological row number ``ROWNUM``, rows in ``ROWNUM`` order.

The numbering runs once per table and feeds every bucket size. Its output is
already range-partitioned by ``ROWNUM``, so bucket folders are written from
contiguous ranges without another shuffle.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.operators import analytics as an
from stormkeep.operators import numbering

DETAILS_BUCKET_SIZES = (218920, 88850)
FATALITIES_BUCKET_SIZES = (2560, 1020)
BUCKET_SIZES = {"details": DETAILS_BUCKET_SIZES, "fatalities": FATALITIES_BUCKET_SIZES}


def layout_names(table: str) -> list[str]:
    names = ["default"] + (["by_year"] if table == "details" else [])
    return names + [f"bucket_{s}" for s in BUCKET_SIZES[table]]


def bucketed_schema(table: str):
    from pyspark.sql import types as T
    return T.StructType(
        [T.StructField("PARTN", T.LongType()), T.StructField("ROWNUM", T.LongType())]
        + schemas.CURATED_SCHEMAS[table].fields)


def number_rows(curated: DataFrame, table: str) -> DataFrame:
    """``ROWNUM`` and the curated columns, in chronological order."""
    return numbering.with_row_number(curated, schemas.CHRONOLOGICAL_ORDER[table])


def write_default(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_by_year(df: DataFrame, path: str) -> None:
    """One folder per year; a hot year is split over tasks by the rebalance."""
    df.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(path)


def write_bucketed(numbered: DataFrame, size: int, path: str) -> None:
    """One folder per bucket, rows in ``ROWNUM`` order inside each file."""
    (numbering.with_buckets(numbered, size)
     .sortWithinPartitions("PARTN", "ROWNUM")
     .write.mode("overwrite").partitionBy("PARTN").parquet(path))


class Layouts:
    """The stored layouts of both curated tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, layout: str) -> str:
        return f"{self.root}/{table}/{layout}"

    def write(self, table: str, curated: DataFrame) -> None:
        """Write every layout of ``table``. The curated rows are computed once, for the
        default layout; the others are made from what it holds."""
        write_default(curated, self.path(table, "default"))
        stored = self.read(table, "default")
        if table == "details":
            write_by_year(stored, self.path(table, "by_year"))
        numbered = number_rows(stored, table)
        for size in BUCKET_SIZES[table]:
            write_bucketed(numbered, size, self.path(table, f"bucket_{size}"))

    def read(self, table: str, layout: str) -> DataFrame:
        if layout.startswith("bucket_"):
            schema = bucketed_schema(table)
        else:
            schema = schemas.CURATED_SCHEMAS[table]
        return self.spark.read.schema(schema).parquet(self.path(table, layout))

    def counts(self) -> DataFrame:
        """Rows per (table, layout, part value); part value is the year,
        the bucket label, or null for the default layout's total."""
        parts = []
        for table in schemas.LOADED_TABLES:
            for layout in layout_names(table):
                df = self.read(table, layout)
                if layout == "default":
                    key = F.lit(None).cast("bigint")
                elif layout == "by_year":
                    key = F.col("year").cast("bigint")
                else:
                    key = F.col("PARTN")
                parts.append(
                    df.groupBy(key.alias("part_value")).agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(table).alias("table_name"), F.lit(layout).alias("layout"),
                            "part_value", "row_count"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def benchmark(self) -> tuple[DataFrame, DataFrame]:
        """Answer the six benchmark questions on every layout.

        Returns (answers, timings): per (table, layout, query) the number of
        result rows and the total (the single value, or the sum of the count
        column), and the elapsed seconds of each run.
        """
        questions = {
            "details": [
                ("B1 count_details", an.row_count, "row_count"),
                ("B2 distinct_event_types", an.distinct_event_types, "type_count"),
                ("B3 events_by_year", an.events_by_year, "event_count"),
                ("B4 events_by_year_state_type", an.events_by_year_state_type, "event_count"),
            ],
            "fatalities": [
                ("B5 count_fatalities", an.row_count, "row_count"),
                ("B6 fatalities_by_type", an.fatalities_by_type, "fatality_count"),
            ],
        }
        answers, timings = [], []
        for table, qs in questions.items():
            for layout in layout_names(table):
                for name, fn, col in qs:
                    start = time.perf_counter()
                    result = fn(self.read(table, layout))
                    row = result.agg(F.count(F.lit(1)).alias("n"), F.sum(col).alias("total")).first()
                    elapsed = time.perf_counter() - start
                    answers.append((table, layout, name.split()[0], int(row["n"]), int(row["total"] or 0)))
                    timings.append((table, layout, name.split()[0], float(elapsed)))
        ans = self.spark.createDataFrame(
            answers, "table_name string, layout string, query string, result_rows bigint, total bigint")
        tim = self.spark.createDataFrame(
            timings, "table_name string, layout string, query string, elapsed_sec double")
        return ans, tim
