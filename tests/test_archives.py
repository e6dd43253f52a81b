"""Archive member rules: year selection, the year-folder rule and the CSV name rule.

Member names and contents are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from pluvio.operators import cleaning
from pluvio.session import read_table
from pluvio.sources import archives

T0 = datetime(2021, 1, 1)


def _members(spark, rows):
    data = [(a, m, T0, b"x" * n) for a, m, n in rows]
    return spark.createDataFrame(data, "archive_name string, member_path string, modified_at timestamp, content binary")


def test_year_folder_rule_and_csv_names(spark):
    files = _members(
        spark,
        [
            ("2014.zip", "a.CSV", 1),
            ("2014.zip", "b.csv", 2),
            ("2014.zip", "xcsv", 3),
            ("2014.zip", "notes.txt", 4),
            ("2014.zip", "c.CSV.bak", 5),
            ("2014.zip", "sub/d.csv", 6),
            ("2020.zip", "2020/e.CSV", 7),
            ("2020.zip", "2020/deeper/f.CSV", 8),
            ("2020.zip", "g.CSV", 9),
            ("2020.zip", "2020/", 0),
            ("2020.zip", "2020/e.CSV", 7),
            ("2012.zip", "h.csv", 10),
            ("misc.zip", "i.csv", 11),
        ],
    )
    explode = {(r.archive_name, r.member_path): (r.archive_year, r.file_name, r.size_bytes) for r in archives.archive_members(files).collect()}
    assert explode == {
        ("2014.zip", "a.CSV"): (2014, "a.CSV", 1),
        ("2014.zip", "b.csv"): (2014, "b.csv", 2),
        ("2014.zip", "xcsv"): (2014, "xcsv", 3),
        ("2014.zip", "notes.txt"): (2014, "notes.txt", 4),
        ("2014.zip", "c.CSV.bak"): (2014, "c.CSV.bak", 5),
        ("2020.zip", "2020/e.CSV"): (2020, "e.CSV", 7),
        ("2012.zip", "h.csv"): (2012, "h.csv", 10),
    }
    scan = {(r.archive_name, r.member_path) for r in archives.station_file_list(files, 2013, 2023).collect()}
    assert scan == {("2014.zip", "a.CSV"), ("2014.zip", "b.csv"), ("2014.zip", "xcsv"), ("2020.zip", "2020/e.CSV")}
    summary = {r.archive_name: (r.members, r.bytes) for r in archives.archive_year_scan(files, 2013, 2023).collect()}
    assert summary == {"2014.zip": (6, 21), "2020.zip": (4, 24)}


def test_station_csv_members_are_the_csv_paths_as_listed(spark):
    files = _members(spark, [("2014.zip", "a.CSV", 3), ("2014.zip", "a.CSV", 3), ("2014.zip", "b.txt", 1)])
    members = archives.station_csv_members(files, 2013, 2023)
    assert [r.member_path for r in members.collect()] == ["a.CSV", "a.CSV"]


def test_heavily_copied_member_is_taken_once(spark, odd):
    files = read_table(spark, odd, "station_files")
    csv = files.filter(F.lower("member_path").endswith("csv")).orderBy("archive_name", "member_path").limit(1)
    repeated = csv.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), 300))).drop("_copy")
    copied = files.unionByName(repeated)
    assert copied.count() == files.count() + 300
    assert cleaning.clean_station_files(copied).count() == cleaning.clean_station_files(files).count()
    reports = [sorted(cleaning.ingest_quality_report(table).collect()) for table in (files, copied)]
    assert reports[0] == reports[1]
