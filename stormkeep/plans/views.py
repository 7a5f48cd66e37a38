"""Names registered for ad hoc SQL over the raw, curated and bucketed tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stormkeep.functions.sql import register_functions

VIEW_NAMES = ["details", "fatalities", "details_ltd", "fatalities_ltd",
              "details_parted", "fatalities_parted"]


def register_views(spark: SparkSession, current, layouts) -> list[str]:
    """Register the loaded tables (``details``, ``fatalities``), the curated
    tables (``details_ltd``, ``fatalities_ltd``) and the bucketed layouts of
    218920 and 2560 rows (``details_parted``, ``fatalities_parted``) as
    temporary views, plus the SQL helper functions. Returns the view names.

    ``layouts`` holds the curated rows of ``current``; the curated views show its
    default layout, so that queries do not validate and parse release rows again."""
    current.loaded("details").createOrReplaceTempView("details")
    current.loaded("fatalities").createOrReplaceTempView("fatalities")
    layouts.read("details", "default").createOrReplaceTempView("details_ltd")
    layouts.read("fatalities", "default").createOrReplaceTempView("fatalities_ltd")
    layouts.read("details", "bucket_218920").createOrReplaceTempView("details_parted")
    layouts.read("fatalities", "bucket_2560").createOrReplaceTempView("fatalities_parted")
    register_functions(spark)
    return list(VIEW_NAMES)
