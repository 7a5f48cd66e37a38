"""The publisher's fetched index pages as tables of links and releases.

Pages are rows (``page_id``, ``url``, ``fetched_at``, ``html``); links are
pulled out with a regular expression over the page text inside Spark, one
row per anchor, so any number of pages is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.sources import lake

# An <a ...> start tag carrying a double-quoted href; tag and attribute names
# are case-insensitive. Other attributes are stepped over with their quoted
# values, which may hold '>' or 'href='. Group 1 is the href text.
_OTHER_ATTRIBUTE = r"""\s+(?!href\s*=)[^\s=>"']+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>"']+))?"""
ANCHOR_HREF_PATTERN = rf'(?i)<a(?:{_OTHER_ATTRIBUTE})*+\s+href\s*=\s*"([^"]*)"'


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor occurrence: the page's id, url and fetch time, the
    href unchanged and ``link = url + '/' + href`` as plain text."""
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR_HREF_PATTERN), 1)
    return (
        pages.select("page_id", "url", "fetched_at", F.explode(hrefs).alias("href"))
        .select("page_id", "url", "fetched_at", "href",
                F.concat(F.col("url"), F.lit("/"), F.col("href")).alias("link"))
    )


def release_links(pages: DataFrame) -> DataFrame:
    """Links whose href is a release name of a loaded table."""
    name = F.col("href")
    return extract_links(pages).select(
        "*",
        lake.release_table(name).alias("table_name"),
        lake.release_year(name).alias("data_year"),
        lake.release_created(name).alias("created"),
    ).where(F.col("created").isNotNull() & F.col("table_name").isin(list(schemas.LOADED_TABLES)))


def publisher_releases(pages: DataFrame) -> DataFrame:
    """The current release list: the distinct release hrefs of the most recent
    fetch (larger page_id on a tie) among pages holding release links."""
    links = release_links(pages)
    latest = links.agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest")).select(
        F.col("_latest.page_id").alias("page_id"))
    return (
        links.join(latest, "page_id", "left_semi")
        .select(F.col("href").alias("file_name"), "link", "table_name", "data_year", "created", "fetched_at")
        .dropDuplicates(["file_name"])
    )
