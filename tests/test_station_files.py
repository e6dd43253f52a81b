"""Station-file jobs against a plain-Python reading of the same archives."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from comparison import assert_same_rows

import plain_station_reader as plain
from pluvio.plans import files
from pluvio.schemas import CAST_MEASURES, MEASURES

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _members(tables):
    return plain.load_members(os.path.join(tables, "station_files.parquet"))


def _parsed(tables):
    out = {}
    for (archive, member), (year, content) in plain.csv_members(_members(tables)).items():
        out[(archive, member)] = plain.parse_member(content)
    return out


def test_station_file_scan(spark, tables):
    expected = [(a, m, m.split("/")[-1]) for a, m in plain.csv_members(_members(tables))]
    assert_same_rows(files.station_file_scan(spark, tables).collect(), expected)


def test_archive_explode(spark, tables):
    kept = plain.kept_members(_members(tables))
    expected = [(a, y, m, m.split("/")[-1], len(c)) for (a, m), (y, c) in kept.items()]
    assert_same_rows(files.archive_explode(spark, tables).collect(), expected)


def test_archive_year_scan(spark, tables):
    per = {}
    for (a, m), (y, c) in _members(tables).items():
        if 2013 <= y <= 2023:
            n, b = per.get((a, y), (0, 0))
            per[(a, y)] = (n + 1, b + len(c))
    expected = [(a, y, n, b) for (a, y), (n, b) in per.items()]
    assert_same_rows(files.archive_year_scan(spark, tables).collect(), expected)


def test_station_code_and_headers(spark, tables):
    parsed = _parsed(tables)
    codes = [(a, m, p[0]) for (a, m), p in parsed.items()]
    assert_same_rows(files.station_code_extract(spark, tables).collect(), codes)
    headers = [(a, m, i + 1, p[1][i], p[2][i]) for (a, m), p in parsed.items() for i in range(19)]
    assert_same_rows(files.translate_headers(spark, tables).collect(), headers)


def test_line_level_steps(spark, tables):
    parsed = _parsed(tables)
    lines = [(a, m, r) for (a, m), p in parsed.items() for r in p[3]]
    assert_same_rows(
        files.station_csv_read(spark, tables).collect(), [(a, m, r["line_number"], r["fields"]) for a, m, r in lines]
    )
    assert_same_rows(
        files.tag_station_code(spark, tables).collect(),
        [(a, m, r["line_number"], parsed[(a, m)][0]) for a, m, r in lines],
    )
    assert_same_rows(
        files.strip_utc_suffix_lines(spark, tables).collect(),
        [(a, m, r["line_number"], None if r["raw_time"] is None else r["raw_time"].replace(" UTC", "")) for a, m, r in lines],
    )
    assert_same_rows(
        files.assemble_timestamp_lines(spark, tables).collect(), [(a, m, r["line_number"], r["date"]) for a, m, r in lines]
    )
    assert_same_rows(
        files.cast_measures_lines(spark, tables).collect(),
        [(a, m, r["line_number"], *[r[c] for c in CAST_MEASURES]) for a, m, r in lines],
    )
    assert_same_rows(
        files.parse_decimal_comma_lines(spark, tables).collect(),
        [(a, m, r["line_number"], c, r[c]) for a, m, r in lines for c in MEASURES],
    )
    assert_same_rows(
        files.drop_failed_lines(spark, tables).collect(),
        [(a, m, r["line_number"]) for a, m, r in lines if r["total_precipitation"] != -9999.0],
    )
    complete = [
        (a, m, r["line_number"])
        for a, m, r in lines
        if all(v is not None and v.strip() != "" for v in r["raw"].values())
    ]
    assert_same_rows(files.drop_incomplete_lines(spark, tables).collect(), complete)
    groups = Counter((a, m, *plain.reading_key(r)) for a, m, r in lines)
    assert_same_rows(
        files.dedup_lines_within_file(spark, tables).collect(), [(*k, n) for k, n in groups.items()]
    )


def test_clean_station_files(spark, tables):
    expected = plain.clean(os.path.join(tables, "station_files.parquet"))
    actual = files.clean_station_files(spark, tables)
    assert actual.columns[0] == "source_file" and actual.columns[-1] == "archive_year"
    assert_same_rows(actual.collect(), expected)


def test_quality_report_adds_up(spark, tables):
    expected = plain.quality_report(os.path.join(tables, "station_files.parquet"))
    rows = files.ingest_quality_report(spark, tables).collect()
    assert_same_rows(rows, expected)
    for r in rows:
        assert r.lines == r.failed + r.repeated + r.incomplete + r.kept
    kept = {(r.archive_name, r.member_path): r.kept for r in rows if r.kept > 0}
    per_file = {(r.archive_name, r.member_path): r.kept_readings for r in files.skip_empty_files(spark, tables).collect()}
    assert kept == per_file


def test_union_station_frames(spark, tables):
    clean = plain.clean(os.path.join(tables, "station_files.parquet"))
    readings = Counter((row[-1], row[1]) for row in clean)
    members = {}
    for row in clean:
        members.setdefault((row[-1], row[1]), set()).add(row[0])
    expected = [(y, c, n, len(members[(y, c)])) for (y, c), n in readings.items()]
    assert_same_rows(files.union_station_frames(spark, tables).collect(), expected)
