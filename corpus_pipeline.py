"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps. ``run``
writes the result of each as Parquet in the shared checkpoint folder and reads
it again, so that a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormkeep import context
from stormkeep.llm import contamination, lines, mixing, simhash, toxicity
from stormkeep.llm.frames import table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.reject_toxic(docs, table(spark, data_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share, except where they occur first."""
    return lines.remove_widespread(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a benchmark passage is a good part."""
    return contamination.remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the training mix: sources at their target sizes, some documents twice."""
    return mixing.draw(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs, folder = table(spark, data_dir, "documents"), context.new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
