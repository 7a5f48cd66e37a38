"""Values, links and files that are easy to lose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stormkeep.functions import amounts, datetimes, text
from stormkeep.sources import index_pages, lake

from . import builders as b


def test_doubles_read_back_exactly_without_exponent(spark):
    values = [1e-40, 1.5e40, 1.2345678901234567e-25, -2.5e-7, 12345678.9, 1e7, -1e22, 0.0005, 150.0, 5e-324, 1.7976931348623157e308]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in frame.select(text.plain_double_text("x")).collect()]
    assert [float(t) for t in got] == values
    assert all("E" not in t and "." in t for t in got)


def test_a_final_line_break_is_no_part_of_a_value(spark):
    frame = spark.createDataFrame([("250\n", "_details-ftp_v1.0_d2000_c20010101.csv.gz\n")], "a string, n string")
    row = frame.select(F.expr(amounts.decode_amount_sql("a")).alias("a"), lake.release_table(F.col("n")).alias("n")).first()
    assert row.a is None and row.n is None
    assert all(p.endswith("\\z") for p in (datetimes.EVENT_DATETIME_PATTERN, datetimes.FATALITY_DATE_PATTERN))


@pytest.mark.parametrize("html, hrefs", [
    ('<a title="a>b" href="one">', ["one"]), ('<a title=\'href="no"\' href="two">', ["two"]), ('<A HREF = "three">x<a href="">', ["three", ""]),
    ('<a title="x href="><b href="no">', []), ("<a name=x>", []), ('<abbr href="no">', []),
])
def test_links(spark, html, hrefs):
    page = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string").withColumn("fetched_at", F.current_timestamp())
    assert [r.href for r in index_pages.extract_links(page).collect()] == hrefs


def test_empty_files_are_listed(spark, tmp_path):
    folder = tmp_path / "newfiles" / "details"
    folder.mkdir(parents=True)
    (folder / "full.csv.gz").write_bytes(b"abc")
    (folder / "empty.csv.gz").touch()
    listed = {(r.path, r.length) for r in lake.scan_lake(spark, str(tmp_path)).collect()}
    assert listed == {("newfiles/details/full.csv.gz", 3), ("newfiles/details/empty.csv.gz", 0)}
