"""Station-file layouts that must parse to the same readings.

All station files below are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from pluvio.operators import cleaning
from pluvio.plans import files as file_jobs
from pluvio.schemas import HEADER_NAMES, MEASURES
from pluvio.session import read_table
from pluvio.sources import archives
from pluvio.sources.station_files import with_member_layout

NEW_LAYOUT = {"date": "Data", "time": "Hora UTC", "solar_radiation": "RADIACAO GLOBAL (Kj/m²)"}
ROWS = [
    ("2020/02/29", "1200 UTC", {"total_precipitation": "1,2", "dry_bulb_air_temperature": "25,5"}),
    ("2020/02/29", "1300 UTC", {"total_precipitation": ",8", "wind_speed": "3,1"}),
    ("2020/03/01", "0000 UTC", {"min_dew_point_temp": "-1,5"}),
]


def _columns():
    names = {}
    for text, name in HEADER_NAMES.items():
        names.setdefault(name, text)
    names.update(NEW_LAYOUT)
    return ["date", "time", *MEASURES], names


def _file(newline="\n", trailing="", extra=False, swap=None, code="Z0001"):
    order, names = _columns()
    if swap:
        i, j = order.index(swap[0]), order.index(swap[1])
        order[i], order[j] = order[j], order[i]
    header = [names[c] for c in order] + (["EXTRA"] if extra else [])
    lines = ["REGIAO:;X", "UF:;X", "ESTACAO:;X", f"CODIGO (WMO):;{code}", "A:;1", "B:;1", "C:;1", "D:;1"]
    lines.append(";".join(header) + trailing)
    for day, hour, values in ROWS:
        fields = {"date": day, "time": hour, **{m: "2" for m in MEASURES}, **values}
        lines.append(";".join([fields[c] for c in order] + (["9"] if extra else [])) + trailing)
    return (newline.join(lines) + newline).encode("cp1252")


def _readings(spark, content):
    t = datetime(2021, 2, 1)
    df = spark.createDataFrame(
        [("2020.zip", "2020/a.CSV", t, content)], "archive_name string, member_path string, modified_at timestamp, content binary"
    )
    rows = cleaning.clean_station_files(df).drop("source_file", "archive_name").collect()
    return sorted(tuple(r) for r in rows)


def test_layout_variants_give_the_same_readings(spark):
    base = _readings(spark, _file())
    assert len(base) == 3
    assert base[0][1] == datetime(2020, 2, 29, 12, 0) and base[0][2] == 1.2
    for variant in (
        _file(newline="\r\n"),
        _file(trailing=";"),
        _file(extra=True),
        _file(swap=("wind_speed", "min_dew_point_temp")),
        _file(newline="\r\n", trailing=";", swap=("total_precipitation", "solar_radiation")),
    ):
        assert _readings(spark, variant) == base


def test_header_only_and_truncated_files(spark):
    t = datetime(2021, 2, 1)
    header_only = b"\n".join(_file().split(b"\n")[:9]) + b"\n"
    truncated = b"REGIAO:;X\nUF:;X\nESTACAO:;X\n"
    rows = [
        ("2020.zip", "2020/h.CSV", t, header_only),
        ("2020.zip", "2020/t.CSV", t, truncated),
        ("2020.zip", "2020/e.CSV", t, b""),
    ]
    df = spark.createDataFrame(rows, "archive_name string, member_path string, modified_at timestamp, content binary")
    assert cleaning.clean_station_files(df).count() == 0
    report = {r.member_path: tuple(r)[2:] for r in cleaning.ingest_quality_report(df).collect()}
    assert report == {
        "2020/h.CSV": ("Z0001", 0, 0, 0, 0, 0),
        "2020/t.CSV": (None, 0, 0, 0, 0, 0),
        "2020/e.CSV": (None, 0, 0, 0, 0, 0),
    }
    codes = {
        r.member_path: r.station_code
        for r in with_member_layout(archives.station_csv_members(df)).select("member_path", "station_code").collect()
    }
    assert codes == {"2020/h.CSV": "Z0001", "2020/t.CSV": None, "2020/e.CSV": None}


def test_swapped_columns_are_named_by_header(spark, odd):
    headers = file_jobs.translate_headers(spark, odd)
    per_member = headers.groupBy("archive_name", "member_path").agg(
        F.collect_list(F.struct("position", "column_name")).alias("names")
    )
    # Every member names each known column at most once, wherever it stands.
    for r in per_member.collect():
        names = [n.column_name for n in r.names if n.column_name in set(HEADER_NAMES.values())]
        assert len(names) == len(set(names))
    assert read_table(spark, odd, "station_files").count() > 0
