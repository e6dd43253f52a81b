"""Round trip: members written into real ZIP archives read back unchanged."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections import defaultdict

from comparison import assert_same_rows

from pluvio.operators import cleaning
from pluvio.session import read_table
from pluvio.sources.zip_archives import archive_glob, read_zip_archives


def test_archive_glob():
    assert archive_glob("/lake/in/", 2013, 2015) == "/lake/in/{2013,2014,2015}.zip"


def test_zip_round_trip_and_cleaning(spark, odd):
    members = read_table(spark, odd, "station_files").dropDuplicates(["archive_name", "member_path"])
    by_archive = defaultdict(list)
    for r in members.collect():
        by_archive[r.archive_name].append(r)
    folder = tempfile.mkdtemp(prefix="pluvio-zips-")
    for name, rows in by_archive.items():
        with zipfile.ZipFile(os.path.join(folder, name), "w") as z:
            for i, r in enumerate(rows):
                packing = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2)[i % 3]
                z.writestr(r.member_path, bytes(r.content), packing)
    with open(os.path.join(folder, "2099.zip"), "wb") as outside:
        outside.write(b"not read: outside the range")

    read = read_zip_archives(spark, folder, 2013, 2023)
    assert_same_rows(
        read.select("archive_name", "member_path", "content").collect(),
        [(r.archive_name, r.member_path, bytes(r.content)) for rs in by_archive.values() for r in rs],
    )
    from_zip = cleaning.clean_station_files(read, 2013, 2023).collect()
    from_table = cleaning.clean_station_files(members, 2013, 2023).collect()
    assert_same_rows(from_zip, from_table)


def test_station_folder_reads_only_csv_names(spark):
    from pluvio.sources.zip_archives import read_station_folder

    folder = tempfile.mkdtemp(prefix="pluvio-loose-")
    # Made-up file contents; only the names matter here.
    for name in ("a.CSV", "b.csv", "xcsv", "notes.txt", "c.CSV.bak"):
        with open(os.path.join(folder, name), "wb") as f:
            f.write(name.encode())
    rows = read_station_folder(spark, folder, "2014.zip").collect()
    assert sorted(r.member_path for r in rows) == ["a.CSV", "b.csv", "xcsv"]
    assert {r.archive_name for r in rows} == {"2014.zip"}
    assert all(bytes(r.content) == r.member_path.encode() for r in rows)


def test_zip_folder_to_raw_zone(spark, odd):
    """The rows are those of an ingest from the members table, twice over, and one archive's members are unpacked by several tasks."""
    from pluvio.plans.ingest import ingest_years, ingest_zip_folder
    from pluvio.sources.lake import Warehouse

    members = read_table(spark, odd, "station_files")
    folder = tempfile.mkdtemp(prefix="pluvio-zips-")
    largest = members.groupBy("archive_name").count().orderBy("count", ascending=False).first().archive_name
    only = members.filter(members.archive_name == largest)
    with zipfile.ZipFile(os.path.join(folder, largest), "w", zipfile.ZIP_DEFLATED) as z:
        for r in only.dropDuplicates(["member_path"]).collect():
            z.writestr(r.member_path, bytes(r.content))
    year = int(largest[:4])
    warehouse = Warehouse.fresh(spark, "zip_test")
    expected = ingest_years(spark, only, Warehouse.fresh(spark, "zip_expected"), year, year).collect()
    assert expected
    for _ in range(2):
        assert_same_rows(ingest_zip_folder(spark, folder, warehouse, year, year).collect(), expected)
    tasks = read_zip_archives(spark, folder, year, year).selectExpr("spark_partition_id() AS task").distinct().count()
    assert tasks > 1
