"""Mixing sources to target weights by systematic sampling.

Every source has a target size. The ratio of target to size is the number of
copies that each of its documents is expected to get. Documents of a source
are laid in a row, the expected copies are summed along it from a random
offset, and a document is emitted once for each whole number that its stretch
of the sum crosses. So a document gets the whole number below or above its
expected copies, and any stretch of the row gets its due share. The row is
ordered by size, which spreads the choice over short and long documents and
keeps the words taken near the target.

The prefix sum needs no task that sees a whole source: places before a
document are the documents of smaller sizes, then those of the same size in
earlier blocks, then those earlier in its own block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormkeep import context
from stormkeep.llm.frames import unused

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5  # size of the mix, as a share of all documents' sizes
MOST_COPIES = 2.0
BLOCK_ROWS = 500  # documents of one source and size that are numbered together, on average


def word_count(text: Column) -> Column:
    """The number of strings between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` with each source's ``target``.

    Sources in code point order, null last, get the ``weights`` in turn. They share
    ``share`` times the total size by weight; a target stops at ``most_copies``
    times its source's size, and the rest is shared by those below their bounds.
    Weights are above 0. The bounds are reached in the order of bound over weight,
    so one pass over the sources in this order finds who stops.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    known = sizes.select("source", "source_size", F.get(cycle, place % len(weights)).alias("weight"),
                         (F.lit(float(most_copies)) * F.col("source_size")).alias("bound"))
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = (F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("bound").over(before), F.lit(0.0)))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = known.withColumn("level", left / rest).withColumn("stops", F.col("level") * F.col("weight") >= F.col("bound"))
    level = F.max(F.when(~F.col("stops"), F.col("level"))).over(everything)
    return levelled.select("source", "source_size", F.when(F.col("stops"), F.col("bound"))
                           .otherwise(level * F.col("weight")).alias("target"))


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most_copies: float = MOST_COPIES, seed: int = 1, id_column: str = "doc_id",
        text_column: str = "text", source_column: str = "source", row_column: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` of every document.

    ``size`` counts words, ``copies`` is how often the mix takes the document. The
    same rows and seed give the same result, however they are partitioned. A null
    source is a source of its own. Null and empty texts have size 0 and are taken
    like others. Rows that repeat an id are chosen one by one. A ``row_column`` of
    hashes that tell the rows apart is returned too, as ``row``; it orders rows
    whose ids do not.
    """
    block, row = F.xxhash64(id_column), []
    if row_column:
        block, row = F.when(F.col(id_column).isNull(), F.col(row_column)).otherwise(block), ["row"]
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
                            word_count(F.col(text_column)).alias("size"), block.alias("block"),
                            *(F.col(row_column).alias(r) for r in row))
    rows = context.cut_lineage(rows)
    runs = rows.groupBy("source", "size").agg(F.count("*").alias("run"))
    targets = source_targets(runs.groupBy("source").agg(F.sum(F.col("size") * F.col("run")).alias("source_size")),
                             weights, share, most_copies)
    # A size that very many documents of a source share is split into blocks.
    split = runs.where(F.col("run") > BLOCK_ROWS).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.ceil(F.col("run") / BLOCK_ROWS).alias("blocks"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    rows = rows.join(split, same, "left").select(
        "doc_id", "source", "size", F.pmod("block", F.coalesce("blocks", F.lit(1))).alias("block"), *row)
    before = Window.partitionBy("source").orderBy("size", "block").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("source", "size", "block").agg(F.count("*").alias("n"))
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    starts = (starts.toDF("_source", "_size", "_block", "n", "start")
              .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source"))
    inside = Window.partitionBy("source", "size", "block").orderBy("doc_id", *row)
    placed = (rows.withColumn("place", F.row_number().over(inside) - 1)
              .join(starts, same & (F.col("block") == F.col("_block")))
              .withColumn("place", F.col("start") + F.col("place")))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor((F.col("place") + 1) * rate + offset) - F.floor(F.col("place") * rate + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target", crossed.cast("bigint").alias("copies"), *row)


def draw(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``documents``, each as often as ``mix`` takes it.

    Rows with and without an id are told apart by a hash of all their columns. Rows
    that are alike in every column are taken as often, all together, as all of them
    were chosen.
    """
    row, copies = unused(documents, "row"), unused(documents, "copies")
    known = [F.col(name) for name, kind in documents.dtypes if "map<" not in kind]  # maps have no hash
    marked = documents.withColumn(row, F.xxhash64(*known, *(c.isNull() for c in known)))
    chosen = context.cut_lineage(mix(marked, row_column=row, **options).groupBy("row").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("n")).where("copies > 0"))
    if not chosen.where("n > 1").isEmpty():
        marked = marked.dropDuplicates([row])
    taken = marked.join(chosen.select(F.col("row").alias(row), F.col("copies").alias(copies)), row)
    return taken.withColumn("_", F.explode(F.sequence(F.lit(1), F.col(copies)))).select(documents.columns)
