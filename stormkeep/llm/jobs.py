"""The text operators, applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns one result table. Tables:
``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``benchmark`` (``item_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormkeep.llm import (alignment, bytepairs, contamination, extraction, lines, mixing, neighbours, passages, personal,
                           quality, simhash, toxicity, vocabulary)
from stormkeep.llm.frames import table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages that an earlier document has."""
    return passages.remove_repeats(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, learnt without labels."""
    return quality.score(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each page as plain text."""
    return extraction.extract(table(spark, data_dir, "pages"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that many sources share."""
    return lines.line_report(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which."""
    found = contamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "hits")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    chosen = mixing.mix(table(spark, data_dir, "documents"))
    return chosen.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.search(table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; one fifth of the labels is held out from learning."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in each document, with counts by kind and a digest of
    what was found by its form alone."""
    found = personal.personal_data(table(spark, data_dir, "documents"))
    by_form = F.filter("spans", lambda s: s["by_form"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(by_form, lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(kinds, lambda k: k == kind), False)).cast("bigint").alias(f"n_{kind}")
              for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_form).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_ids(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document as byte-level BPE tokens, and what the tokens decode to, as digests.

    ``tokenizers`` is the folder of vocabulary files; by default the environment names it.
    """
    ranks = vocabulary.read_ranks(f"{vocabulary.folder(tokenizers)}/byte_bpe_multi_50k.tiktoken")
    decoded = bytepairs.decode(bytepairs.encode(table(spark, data_dir, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual their links are.

    ``tokenizers`` is the folder of vocabulary files; by default the environment names it.
    """
    folder = vocabulary.folder(tokenizers)
    with open(f"{folder}/piece_bpe_32k.model", "rb") as model:
        aligned = alignment.align(table(spark, data_dir, "documents"), vocabulary.read_merges(f"{folder}/byte_bpe_50k.json"),
                                  model.read(), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")
