"""Records and listings that meet in any order, across batches and restarts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from stormkeep import schemas
from stormkeep.sources.lake import releases
from stormkeep.streaming import late_listings as ll

from .builders import D2000_NEW, D2000_OLD, F2001, LOCATIONS, release
from .conftest import data_dir

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def streamed(spark, folder, parts):
    """Stream ``(arrivals, listings)`` parts one after the other, each by a query that starts anew."""
    rows, out = {"a": schemas.ARRIVALS_SCHEMA, "l": schemas.LISTINGS_SCHEMA}, f"{folder}/out"
    for i, part in enumerate(parts):
        for (name, schema), values in zip(rows.items(), part):
            spark.createDataFrame([(j, *v) for j, v in enumerate(values)], schema).coalesce(1).write.parquet(f"{folder}/{name}/{i}")
        streams = [spark.readStream.schema(s).option("recursiveFileLookup", "true").parquet(f"{folder}/{n}") for n, s in rows.items()]
        ll.run_files_met(*streams, out, f"{folder}/checkpoint").awaitTermination()
    found = ll.listed_late(spark.read.parquet(out)).collect()
    return {r.source_file: tuple(None if v is None else v.astimezone(dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in r[3:])
            for r in found}


def test_both_orders_of_arrival_across_a_restart(spark, tmp_path):
    accepted_copy = release("allfiles", "details", 2000, "20010301")  # as new as the landed revision
    parts = [
        ([(D2000_NEW, 5, at(1)), (D2000_NEW, 2, at(3)), (F2001, 4, at(2)), (LOCATIONS, 9, at(1))],
         [(D2000_OLD, at(0)), (F2001, at(1)), (LOCATIONS, at(5))]),
        ([(D2000_OLD, 3, at(9)), (D2000_NEW, 1, at(4)), (accepted_copy, 6, at(5)), ("allfiles/details/never_listed", 1, at(0))],
         [(D2000_NEW, at(3.5)), (D2000_NEW, at(2)), (accepted_copy, at(6)), (D2000_OLD, at(7))]),
    ]
    expected = {
        D2000_NEW: (at(1), at(4), at(2), 5, 8, at(4)),  # a second, earlier listing counts
        accepted_copy: (at(5), at(5), at(6), 6, 6, at(6)),  # replaces the landed copy; the old release comes too late
    }
    assert streamed(spark, tmp_path / "forward", parts) == expected
    assert streamed(spark, tmp_path / "backward", parts[::-1]) == expected


def test_equals_a_walk_through_the_tables(spark):
    folder = data_dir()
    blocks, listed = defaultdict(list), {}
    for r in spark.read.parquet(f"{folder}/record_arrivals.parquet").collect():
        blocks[r.source_file].append((r.arrived_at, r.records))
    for r in spark.read.parquet(f"{folder}/lake_listings.parquet").collect():
        listed[r.path] = min(r.listed_at, listed.get(r.path, r.listed_at))
    known = spark.createDataFrame([(p, 1, t) for p, t in listed.items()], schemas.LAKE_FILES_SCHEMA)
    files = {r.path: r for r in releases(known).collect()}
    ready = sorted((max([listed[p], *[t for t, _ in blocks[p]]]), p) for p in files)
    held, applied = {}, {}
    for when, path in ready:
        r = files[path]
        rank = (r.created, r.zone == "allfiles")
        if (r.table_name, r.data_year) not in held or rank > held[r.table_name, r.data_year]:
            held[r.table_name, r.data_year], applied[path] = rank, when
    expected = {(p, files[p].table_name, files[p].data_year, min(b)[0], max(b)[0], listed[p],
                 sum(n for t, n in b if t < listed[p]), sum(n for _, n in b), applied.get(p))
                for p in files if (b := blocks[p]) and min(b)[0] < listed[p]}
    assert {tuple(r) for r in ll.listed_late_job(spark, folder).collect()} == expected and expected
