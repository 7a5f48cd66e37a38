"""Global row numbers in a sort order, and equal-depth buckets built on them.

A window ``row_number() OVER (ORDER BY ...)`` without a partition moves every
row into one task. Here the numbering is built in two passes over one
materialised, range-partitioned sort:

1. sort globally (range partitioning on the full order, so hot values of the
   first column are split by the later ones) and cut the lineage, so both
   passes see the very same partitions;
2. count rows per partition (a tiny table: one row per partition) and turn
   the counts into offsets with a running sum;
3. number each row as its partition's offset plus its position inside the
   partition, from ``monotonically_increasing_id``.

The offsets table has one row per partition, a bound that does not grow with
the data's skew, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormkeep import context

_POSITION_BITS = 33  # monotonically_increasing_id: partition index << 33 | position


def with_row_number(df: DataFrame, order: list[str], name: str = "ROWNUM") -> DataFrame:
    """``df`` plus a 1-based global row number in ascending, nulls-first
    ``order``; rows equal in every order column are numbered in any order."""
    ordered = df.orderBy(*[F.asc_nulls_first(c) for c in order])
    fixed = context.cut_lineage(ordered)
    mid = F.monotonically_increasing_id()
    located = fixed.select(
        "*",
        F.shiftright(mid, _POSITION_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if fixed.rdd.getNumPartitions() <= context.SMALL_SIDE_ROWS:
        offsets = F.broadcast(offsets)  # one row per partition
    numbered = located.join(offsets, "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(name),
        *df.columns,
    )


def bucket_label(rownum: str, size: int) -> F.Column:
    """Equal-depth bucket of a 1-based row number: ``size * floor(n / size)``.

    Row numbers start at 1, so bucket 0 holds ``size - 1`` rows and labels
    run 0, size, 2*size, ...
    """
    return (F.lit(size) * F.floor(F.col(rownum) / F.lit(size))).cast("bigint")


def with_buckets(numbered: DataFrame, size: int, rownum: str = "ROWNUM") -> DataFrame:
    """``PARTN`` then the numbered rows."""
    return numbered.select(bucket_label(rownum, size).alias("PARTN"), *numbered.columns)
