"""Lines that very many sites share, such as licences and menus.

A line is known by its hash. A HyperLogLog sketch of the sites that carry it is
merged by aggregation, so that a line on a million pages costs no more than its
sketch. Lines whose estimate is near the threshold get an exact count. Of a
line at or above the threshold the first occurrence stays and all others go.

Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormkeep import context
from stormkeep.llm import frames

MIN_SITES = 10  # different sites from which a line counts as boilerplate
SKETCH_BITS = 10  # 1,024 registers: a standard error of about 3 %
NEAR = 0.2  # estimates within this share of the threshold are counted exactly


def _line_hashes(text: Column) -> Column:
    """A hash of each line, without regard to case and outer white space; null for blank lines."""
    def of(line: Column) -> Column:
        bare = F.lower(F.trim(F.regexp_replace(line, r"\s++", " ")))
        return F.when(bare != "", F.xxhash64(bare))

    return F.transform(F.split(text, "\n"), of)


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes ``line`` that occur with at least ``min_sites`` different values of ``site``.

    A null site is unknown and does not count.
    """
    lines = lines.select("line", "site").where("site is not null")
    sketches = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    sites = sketches.select("line", F.hll_sketch_estimate("sketch").alias("sites"))
    sure = sites.where(F.col("sites") > min_sites * (1 + NEAR)).select("line")
    near = sites.where(F.col("sites").between(min_sites * (1 - NEAR), min_sites * (1 + NEAR))).select("line")
    exact = lines.join(near, "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return sure.union(exact.select("line"))


def _kept(text: Column, removed: Column) -> Column:
    """The lines of ``text`` but those at the sorted positions ``removed``."""
    def between(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda at: at + 1))
        ends = F.concat(removed, F.array(F.size(lines)))
        return F.array_join(F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))), "\n")

    # Split once: the array of one element gives the lines a name.
    return F.transform(F.array(F.split(text, "\n")), between)[0]


def _cleaned(documents: DataFrame, min_sites: int, id_column: str, text_column: str,
             site_column: str) -> tuple[DataFrame, str]:
    """``documents`` with their texts cleaned, and the name of a new column with the positions removed."""
    key = frames.row_key(F.col(id_column), F.col(text_column))
    lines = documents.select(F.col(id_column).alias("id"), F.col(site_column).cast("string").alias("site"),
                             key.alias("key"), F.posexplode(_line_hashes(F.col(text_column))).alias("at", "line"))
    lines = context.cut_lineage(lines.where("line is not null"))
    shared = lines.join(widespread_lines(lines, min_sites), "line")
    place = F.struct(F.col("id").isNull().alias("none"), "id", "key", "at")
    first = shared.groupBy("line").agg(F.min(place).alias("first"))
    again = shared.join(first, "line").where((F.col("key") != F.col("first.key")) | (F.col("at") != F.col("first.at")))
    removed, named = frames.unused(documents, "removed"), frames.unused(documents, "key")
    cuts = again.groupBy(F.col("key").alias(named)).agg(F.sort_array(F.collect_set("at")).alias(removed))
    joined = documents.withColumn(named, key).join(cuts, named, "left").drop(named)
    changed = F.col(removed).isNotNull()
    joined = joined.withColumn(text_column, F.when(changed, _kept(F.col(text_column), F.col(removed))).otherwise(F.col(text_column)))
    if "n_chars" in documents.columns:
        joined = joined.withColumn("n_chars", F.when(changed, F.length(text_column)).otherwise(F.col("n_chars"))
                                   .cast(documents.schema["n_chars"].dataType))
    return joined, removed


def remove_widespread(documents: DataFrame, min_sites: int = MIN_SITES, id_column: str = "doc_id",
                      text_column: str = "text", site_column: str = "source") -> DataFrame:
    """``documents`` without the lines that at least ``min_sites`` different sites carry.

    The first occurrence of such a line stays: the one in the document of smallest
    id, null ids last, nearest the start. So a text that many sites copy is left
    whole once. Documents may become empty, but none is dropped. A column ``n_chars``
    follows a text that changes. Null texts stay
    null. Rows that repeat both id and text are one document and stay alike.
    """
    return _cleaned(documents, min_sites, id_column, text_column, site_column)[0].select(documents.columns)


def line_report(documents: DataFrame, min_sites: int = MIN_SITES, id_column: str = "doc_id",
                text_column: str = "text", site_column: str = "source") -> DataFrame:
    """``doc_id``, the cleaned ``text``, ``n_removed`` lines and their positions ``removed``,
    for every row of ``documents``; see ``remove_widespread``."""
    cleaned, removed = _cleaned(documents, min_sites, id_column, text_column, site_column)
    return cleaned.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                          F.coalesce(F.size(removed), F.lit(0)).cast("bigint").alias("n_removed"),
                          F.coalesce(removed, F.array().cast("array<int>")).alias("removed"))
