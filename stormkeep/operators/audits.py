"""Audit rows of a year refresh: the six counts, and the verdict per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHASES = ("pre_delete", "post_delete", "post_update")
PHASE_NAMES = {"pre_delete": "PreDelete", "post_delete": "PostDelete", "post_update": "PostUpdate"}
TABLE_PREFIX = {"details": "D", "fatalities": "F"}


def audit_row(changes: DataFrame) -> DataFrame:
    """One row of six counts from per-table refresh rows (``table_name``,
    ``pre_delete``, ``post_delete``, ``post_update``)."""
    cols = []
    for phase in PHASES:
        for table, prefix in TABLE_PREFIX.items():
            cols.append(F.max(F.when(F.col("table_name") == table, F.col(phase))).cast("bigint")
                        .alias(f"{prefix}_{PHASE_NAMES[phase]}"))
    return changes.agg(*cols)


def refresh_verdict(changes: DataFrame) -> DataFrame:
    """Per table: ``deleted`` (the delete removed rows), ``restored`` (the
    reload gave back the old count, as a replay does) and ``load_ok`` (the
    count after loading is the count after deleting plus the staged rows)."""
    return changes.select(
        "table_name",
        F.col("staged_rows").cast("bigint").alias("staged_rows"),
        (F.col("post_delete") < F.col("pre_delete")).alias("deleted"),
        (F.col("post_update") == F.col("pre_delete")).alias("restored"),
        (F.col("post_update") == F.col("post_delete") + F.col("staged_rows")).alias("load_ok"),
    )
