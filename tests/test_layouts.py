"""Global numbering, equal-depth buckets, stored layouts and their answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.operators import analytics as an
from stormkeep.operators import numbering
from stormkeep.plans.current import CurrentData
from stormkeep.plans.layouts import Layouts, layout_names, write_bucketed
from stormkeep.plans.views import register_views

from . import builders as b
from .conftest import data_dir


def test_row_numbers_equal_a_single_global_sort(spark):
    curated = CurrentData(spark, data_dir("sf0.01")).curated_details()
    order = schemas.CHRONOLOGICAL_ORDER["details"]
    ours = numbering.with_row_number(curated, order).select("ROWNUM", *order)
    brute = curated.select(F.row_number().over(Window.orderBy(*[F.asc_nulls_first(c) for c in order]))
                           .alias("ROWNUM"), *order)
    # rows equal in every order column may swap numbers, so compare the keys at each number
    assert [tuple(r) for r in ours.orderBy("ROWNUM").collect()] == \
        [tuple(r) for r in brute.orderBy("ROWNUM").collect()]


def test_row_numbers_keep_null_first_and_have_no_gaps(spark):
    df = spark.createDataFrame([(3,), (None,), (1,), (2,), (None,), (2,)], "k int")
    got = numbering.with_row_number(df.repartition(3), ["k"]).orderBy("ROWNUM").collect()
    assert [r.ROWNUM for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.k for r in got] == [None, None, 1, 2, 2, 3]


def test_bucket_labels_start_with_a_short_bucket(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "ROWNUM long")
    labels = [r.PARTN for r in numbering.with_buckets(df, 3).orderBy("ROWNUM").collect()]
    assert labels == [0, 0, 3, 3, 3, 6, 6]
    write_bucketed(df.withColumn("v", F.col("ROWNUM") * 10), 3, scratch)
    back = spark.read.parquet(scratch)
    assert sorted(r[0] for r in back.select("PARTN").distinct().collect()) == [0, 3, 6]
    assert Counter(r.PARTN for r in back.collect()) == Counter({0: 2, 3: 3, 6: 2})


def test_every_layout_gives_the_same_answers(spark, scratch):
    cd = CurrentData(spark, data_dir("sf0.01"))
    layouts = Layouts(spark, scratch)
    layouts.write("details", cd.curated_details())
    layouts.write("fatalities", cd.curated_fatalities())
    answers, timings = layouts.benchmark()
    by_query = {}
    for r in answers.collect():
        by_query.setdefault((r.table_name, r.query), set()).add((r.result_rows, r.total))
    assert all(len(v) == 1 for v in by_query.values()), by_query
    assert timings.count() == answers.count()
    counts = layouts.counts()
    totals = {(r.table_name, r.layout): r.n for r in
              counts.groupBy("table_name", "layout").agg(F.sum("row_count").alias("n")).collect()}
    assert len(set(v for (t, _), v in totals.items() if t == "details")) == 1
    by_year = layouts.read("details", "by_year")
    assert Counter(tuple(r) for r in by_year.select(*schemas.CURATED_DETAILS_COLUMNS).collect()) == \
        Counter(tuple(r) for r in cd.curated_details().collect())
    ev = an.events_by_year(layouts.read("details", "bucket_88850"))
    assert ev.agg(F.sum("event_count")).first()[0] == totals[("details", "default")]


def test_layouts_hold_the_rows_of_one_computation(spark, scratch):
    """Each computation of the rows marks them anew, so equal marks show that there was one."""
    names = schemas.CURATED_SCHEMAS["details"].names
    storm = {"EVENT_ID": 1, "STATE": "IOWA", "year": 2000}
    rows = [tuple(r.get(n) for n in names) for r in (storm, storm, {"EVENT_ID": 2}, {})]
    curated = spark.createDataFrame(rows, schemas.CURATED_SCHEMAS["details"])
    layouts = Layouts(spark, scratch)
    layouts.write("details", curated.withColumn("LOCALITY", F.expr("reflect('java.util.UUID', 'randomUUID')")))
    held = {name: Counter(tuple(r) for r in layouts.read("details", name).select(names).collect())
            for name in layout_names("details")}
    assert len(held["default"]) == 4 and all(rows == held["default"] for rows in held.values())
    layouts.write("fatalities", spark.createDataFrame([], schemas.CURATED_SCHEMAS["fatalities"]))
    assert layouts.counts().where("table_name = 'fatalities'").count() == 0


def test_curated_views_show_the_stored_rows(spark, tmp_path):
    """The lake has repeated, conflicting and null keys, null dates and an empty release."""
    cd = CurrentData(spark, b.build_scenario(spark, str(tmp_path / "lake")))
    layouts = Layouts(spark, str(tmp_path / "layouts"))
    curated = {"details": cd.curated_details(), "fatalities": cd.curated_fatalities()}
    for table, rows in curated.items():
        layouts.write(table, rows)
    register_views(spark, cd, layouts)
    for table, rows in curated.items():
        view = spark.table(f"{table}_ltd")
        assert view.dtypes == rows.dtypes
        assert Counter(tuple(r) for r in view.collect()) == Counter(tuple(r) for r in rows.collect())
        assert view.inputFiles() and all("/layouts/" in f for f in view.inputFiles())
