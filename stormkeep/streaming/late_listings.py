"""Release files whose records arrive before the lake listing shows the file.

The stream of record blocks and the stream of listings meet in one state per release
file. Either may come first, months apart and in any grouping, so the state keeps the
blocks that came before the earliest listing known so far, and sums of all others. A
watermark would drop what comes late, so states do not expire; there is one for each
release file, a number that does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stormkeep.context import new_run_dir
from stormkeep.sources import lake
from stormkeep.streaming.landing import table_stream

# Times are microseconds, which pandas and the state keep exactly; -1 stands for none yet.
FILE = "path string, listed long, first long, last long, early long, records long"
STATE = "listed long, first long, last long, records long, early_at array<long>, early_records array<long>"


def _meet(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add what has come in of one file to its state, and report the file as known so far."""
    listed, first, last, records, early_at, early_records = state.get if state.exists else (-1, -1, -1, 0, [], [])
    early = dict(zip(early_at, early_records))
    for batch in batches:
        seen, blocks = batch[batch["is_listing"]]["at"], batch[~batch["is_listing"]]
        if len(seen):
            listed = min(int(seen.min()), listed if listed >= 0 else int(seen.min()))
        if len(blocks):
            first = min(int(blocks["at"].min()), first if first >= 0 else int(blocks["at"].min()))
            last = max(int(blocks["at"].max()), last)
            records += int(blocks["records"].sum())
            for at, n in blocks.groupby("at")["records"].sum().items():
                if listed < 0 or at < listed:
                    early[int(at)] = early.get(int(at), 0) + int(n)
    if listed >= 0:
        early = {at: n for at, n in early.items() if at < listed}
    state.update((listed, first, last, records, list(early), list(early.values())))
    yield pd.DataFrame([(key[0], listed, first, last, sum(early.values()), records)],
                       columns=["path", "listed", "first", "last", "early", "records"])


def files_met(arrivals: DataFrame, listings: DataFrame) -> DataFrame:
    """Streaming: per release file its earliest listing and its records, whenever one of them
    changes. ``arrivals`` has ``source_file``, ``records``, ``arrived_at``; ``listings`` has
    ``path`` and ``listed_at``."""
    blocks = arrivals.select(F.col("source_file").alias("path"), F.unix_micros("arrived_at").alias("at"), "records", F.lit(False).alias("is_listing"))
    seen = listings.select("path", F.unix_micros("listed_at").alias("at"), F.lit(0).cast("long").alias("records"), F.lit(True).alias("is_listing"))
    return blocks.unionByName(seen).groupBy("path").applyInPandasWithState(_meet, FILE, STATE, "update", GroupStateTimeout.NoTimeout)


def run_files_met(arrivals: DataFrame, listings: DataFrame, output: str, checkpoint: str):
    """Start the query; each batch leaves the files it changed under its own number, so a
    retried batch leaves the same. Returns the started ``StreamingQuery``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    return (files_met(arrivals, listings).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def listed_late(files: DataFrame) -> DataFrame:
    """Of the ``files`` that a run has written: releases with records before their listing, and
    when each was applied.

    A release is ready when it is listed and all its records are there. It is applied then
    if its table and data year hold no release yet, an older one, or a landed one of the
    same date while it is the accepted copy.
    """
    latest = files.groupBy("path").agg(F.max_by(F.struct("listed", "first", "last", "early", "records"), F.col("batch").cast("long")).alias("f"))
    listed = latest.select("path", "f.*").where("listed >= 0").withColumns({"length": F.lit(None).cast("long"), "modified": F.lit(None).cast("timestamp")})
    releases = lake.releases(listed).select("path", "zone", "table_name", "data_year", "created").join(
        listed.drop("length", "modified"), "path")
    ready, rank = F.greatest("listed", "last"), F.struct("created", F.col("zone") == lake.ACCEPTED_ZONE)
    before = Window.partitionBy("table_name", "data_year").orderBy("ready", "path").rowsBetween(Window.unboundedPreceding, -1)
    # What is held is the highest of those before, as a release is only applied above it.
    held = releases.withColumns({"ready": ready, "rank": rank}).withColumn("held", F.max("rank").over(before))
    applied = F.when(F.col("held").isNull() | (F.col("rank") > F.col("held")), F.timestamp_micros("ready"))
    return held.where("first >= 0 AND first < listed").select(
        F.col("path").alias("source_file"), "table_name", "data_year", F.timestamp_micros("first").alias("first_arrived_at"),
        F.timestamp_micros("last").alias("last_arrived_at"), F.timestamp_micros("listed").alias("listed_at"),
        F.col("early").alias("early_records"), "records", applied.alias("applied_at"))


def listed_late_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals and listings of a data folder to their end and report the
    releases whose records came first."""
    root = new_run_dir(spark, "listed-late")
    run_files_met(table_stream(spark, data_dir, "record_arrivals"), table_stream(spark, data_dir, "lake_listings"),
                  f"{root}/files", f"{root}/checkpoint").awaitTermination()
    return listed_late(spark.read.parquet(f"{root}/files"))
