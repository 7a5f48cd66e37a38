"""Release files as CSV, exports, and listing a lake on a file system."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from stormkeep import schemas
from stormkeep.sources import files, lake

from . import builders as b

# Invented narrative text with the characters that break naive CSV reading.
TRICKY = 'Hail "golf ball" sized, then|a second line\nafter a break, and a comma'


def _write_release(path: str, header: list[str], rows: list[list[str]]) -> None:
    def q(v):
        return "" if v is None else '"' + str(v).replace('"', '""') + '"'
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(",".join(q(h) for h in header) + "\n")
        for r in rows:
            fh.write(",".join(q(v) for v in r) + "\n")


def test_details_csv_read_with_declared_schema(spark, tmp_path):
    header = [f.name for f in schemas.DETAILS_SCHEMA.fields]
    row = {n: None for n in header}
    row.update(BEGIN_YEARMONTH="200005", EVENT_ID="17", EPISODE_ID="3", STATE="TEXAS",
               DAMAGE_PROPERTY="1.5K", BEGIN_LAT="30.25", EVENT_NARRATIVE=TRICKY, DEATHS_DIRECT="x")
    name = "Test_details-ftp_v1.0_d2000_c20010101.csv.gz"
    _write_release(str(tmp_path / name), header, [[row[n] for n in header]])
    df = files.read_details_csv(spark, [str(tmp_path / name)])
    got = df.first()
    assert got.EVENT_ID == 17 and got.BEGIN_LAT == 30.25
    assert got.EVENT_NARRATIVE == TRICKY
    assert got.DEATHS_DIRECT is None  # a bad number becomes null
    assert got.source_file.endswith(name)
    raw = files.read_raw_csv(spark, [str(tmp_path / name)], "details").first()
    assert raw.DEATHS_DIRECT == "x" and raw.file_name == name


def test_release_csv_round_trip(spark, tmp_path):
    d, _ = b.scenario_rows()
    rows = spark.createDataFrame([tuple(r[f.name] for f in schemas.DETAILS_ROWS_SCHEMA.fields) for r in d],
                                 schemas.DETAILS_ROWS_SCHEMA).withColumn("EVENT_NARRATIVE", F.lit(TRICKY))
    out = str(tmp_path / "release")
    files.write_release_csv(rows.drop("source_file"), out)
    back = files.read_details_csv(spark, [out]).drop("source_file")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, rows.drop("source_file").collect()), key=str)


def test_export_is_one_csv_file_with_header(spark, tmp_path):
    df = spark.createDataFrame([(None, 2, 3, 4), (2001, 5, 6, 7)],
                               "year int, events bigint, deaths bigint, injuries bigint")
    out = str(tmp_path / "series")
    files.export_csv(df, out)
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "year,events,deaths,injuries"
    assert sorted(lines[1:]) == [",2,3,4", "2001,5,6,7"]


def test_scan_lake_lists_two_levels_below_root(spark, tmp_path):
    root = tmp_path / "lake"
    for p in [b.D2000_OLD, b.D2000_NEW, "allfiles/details/archive/old.csv.gz", "allfiles/readme.txt"]:
        f = root / p
        f.parent.mkdir(parents=True, exist_ok=True)
        f.write_bytes(b"x" * 10)
    listing = lake.list_lake(lake.scan_lake(spark, str(root)))
    paths = sorted(r.path for r in listing.collect())
    assert paths == sorted([b.D2000_OLD, b.D2000_NEW])
    manifest = lake.build_manifest(listing)
    assert {r.data_year for r in manifest.collect()} == {2000}


def _write_lake_folder(root, details, fatalities, listing):
    """Write each release of the scenario as a gzip CSV file in the lake."""
    by_file = {}
    for table, rows, schema in (("details", details, schemas.DETAILS_SCHEMA),
                                ("fatalities", fatalities, schemas.FATALITIES_SCHEMA)):
        for r in rows:
            by_file.setdefault(r["source_file"], (schema, []))[1].append(r)
    for path in listing:
        if not path.endswith(".csv.gz") or path.count("/") != 2:
            continue
        schema = schemas.FATALITIES_SCHEMA if "fatalities" in path else schemas.DETAILS_SCHEMA
        _, rows = by_file.get(path, (schema, []))
        header = [f.name for f in schema.fields]
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        _write_release(full, header, [[r[h] for h in header] for r in rows])
