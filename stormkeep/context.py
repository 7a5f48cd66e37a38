"""Session-level helpers: where run folders live, and size-checked small sides.

Nothing here changes how the session executes queries. Work folders are made
under the shared folder that the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound of rows for a side that is broadcast or inlined into a filter.
# Listings, manifests and dictionaries sit far below it; a side above it is
# joined with a shuffle instead.
SMALL_SIDE_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of the session's ``spark.checkpoint.dir``.

    There is no fallback: a folder that only one machine sees would lose data
    on a cluster. The setting is read when the Spark context starts, so it has
    to be given to the session builder or to ``spark-submit``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set. Start the session with "
            ".config('spark.checkpoint.dir', <folder that all executors share>)."
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path for one run's outputs (not yet created)."""
    return f"{checkpoint_root(spark)}/stormkeep/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two passes must see the very same rows and partitions (global
    numbering) and where a lost executor must not force a recomputation of a
    long plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_count(df: DataFrame, limit: int = SMALL_SIDE_ROWS) -> int:
    """Row count of ``df`` if at most ``limit``, else ``limit + 1`` (cheap bound)."""
    return df.limit(limit + 1).count()


def broadcast_if_small(df: DataFrame, limit: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be small.

    Above the bound the side is returned unchanged, so the join falls back to
    a shuffle join (which adaptive execution may still turn into a broadcast
    from runtime statistics).
    """
    if bounded_count(df, limit) <= limit:
        return F.broadcast(df)
    return df


def small_values(df: DataFrame, column: str, limit: int = SMALL_SIDE_ROWS) -> list | None:
    """Distinct values of one column when there are at most ``limit`` of them.

    Returns ``None`` above the bound; callers then join instead of filtering
    with an inline ``IN`` list. Inline lists reach the Parquet scan as pushed
    filters, which a join does not.
    """
    rows = df.select(column).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [r[0] for r in rows]


def restrict_to(rows: DataFrame, allowed: DataFrame, column: str,
                limit: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Keep rows whose ``column`` occurs in ``allowed[column]``.

    A small allowed set becomes a pushed-down ``IN`` filter; a large one a
    left-semi join.
    """
    values = small_values(allowed, column, limit)
    if values is not None:
        return rows.where(F.col(column).isin(values))
    return rows.join(allowed.select(column).distinct(), column, "left_semi")
