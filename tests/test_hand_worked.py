"""A small hand-worked case from station files to the flagship answer.

All station files, codes and values below are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pluvio.operators import analyses
from pluvio.plans.ingest import ingest_years
from pluvio.plans.models_build import build_models
from pluvio.schemas import HEADER_NAMES, MEASURES
from pluvio.sources.lake import Warehouse

LAYOUT_A = {"date": "DATA (YYYY-MM-DD)", "time": "HORA (UTC)", "solar_radiation": "RADIACAO GLOBAL (KJ/m²)"}
LAYOUT_B = {"date": "Data", "time": "Hora UTC", "solar_radiation": "RADIACAO GLOBAL (Kj/m²)"}


def _header(layout: dict[str, str]) -> list[str]:
    by_name = {}
    for text, name in HEADER_NAMES.items():
        by_name.setdefault(name, text)
    by_name.update(layout)
    return [by_name[c] for c in ("date", "time", *MEASURES)]


def _station_file(code, layout, rows, newline="\n", trailing=""):
    """rows: (date, time, rain, radiation, dry, max, min); other measures are 1."""
    preamble = ["REGIAO:;X", "UF:;X", "ESTACAO:;TESTE", f"CODIGO (WMO):;{code}", "LATITUDE:;1", "LONGITUDE:;1", "ALTITUDE:;1", "DATA DE FUNDACAO:;2000-01-01"]
    lines = preamble + [";".join(_header(layout)) + trailing]
    for d, t, rain, rad, dry, mx, mn in rows:
        values = {m: "1" for m in MEASURES}
        values.update(
            total_precipitation=rain,
            solar_radiation=rad,
            dry_bulb_air_temperature=dry,
            max_air_temp_dry_bulb=mx,
            min_air_temp_dry_bulb=mn,
        )
        lines.append(";".join([d, t, *[values[m] for m in MEASURES]]) + trailing)
    return (newline.join(lines) + newline).encode("cp1252")


A = [
    ("2014-03-20", "23:00", "1,2", "10", "25,5", "26", "24,1"),
    ("2014-03-20", "23:00", "1,20", "10", "25,5", "26", "24,1"),
    ("2014-03-20", "23:00", ",8", "10", "25,5", "26", "24,1"),
    ("2014-03-21", "00:00", "2", "-9999", "-9999", "-9000", "-9000,1"),
    ("2014-03-22", "00:00", "-9999", "10", "20", "21", "19"),
    ("2014-03-23", "00:00", "7", "", "20", "21", "19"),
    ("2014-03-21", "01:00", "-9500", "10", "20", "21", "19"),
]
B = [("2014-03-20", "23:00", "1,2", "10", "25,5", "26", "24,1")]
C = [("2020/02/29", "1200 UTC", "0", "10", "30", "31", "29"), ("2020/12/21", "0000 UTC", "3,5", "10", "28", "29", "27")]
D = [("2021/01/01", "0000 UTC", "9", "10", "10", "11", "9")]
E = [("2020/07/01", "0000 UTC", "-9999", "-9999", "-9999", "-9999", "-9999")]


@pytest.fixture(scope="module")
def archive_members(spark):
    t = datetime(2021, 2, 1)
    a = _station_file("Z001", LAYOUT_A, A, newline="\r\n")
    rows = [
        ("2014.zip", "a.CSV", t, a),
        ("2014.zip", "a.CSV", t, a),
        ("2014.zip", "b.csv", t, _station_file("Z001", LAYOUT_A, B, trailing=";")),
        ("2014.zip", "notes.txt", t, b"made up"),
        ("2020.zip", "2020/c.CSV", t, _station_file("Z002", LAYOUT_B, C)),
        ("2020.zip", "c.CSV", t, _station_file("Z002", LAYOUT_B, C)),
        ("2020.zip", "2020/d.CSV", t, _station_file("Z999", LAYOUT_B, D)),
        ("2020.zip", "2020/e.CSV", t, _station_file("Z003", LAYOUT_B, E)),
        ("2020.zip", "2020/LEIA-ME.txt", t, b"made up"),
    ]
    return spark.createDataFrame(rows, "archive_name string, member_path string, modified_at timestamp, content binary")


@pytest.fixture(scope="module")
def seed(spark):
    rows = [
        ("Z001", "SERRA AZUL", "Operante", "SP", -23.5, -46.6, 785.0, "07/05/2000"),
        ("Z002", "RIO", "Pane", "AM", -3.1, -60.0, 50.0, "7/5/2000"),
        ("Z003", "SUL", None, "RS", -30.0, -51.0, 10.0, None),
    ]
    schema = "cd_estacao string, dc_nome string, cd_situacao string, sg_estado string, vl_latitude double, vl_longitude double, vl_altitude double, dt_inicio_operacao string"
    return spark.createDataFrame(rows, schema)


def test_from_archives_to_flagship(spark, archive_members, seed):
    warehouse = Warehouse.fresh(spark, "handworked")
    lake = ingest_years(spark, archive_members, warehouse, 2014, 2020)
    assert lake.count() == 8
    assert lake.filter(F.col("station_code") == "Z999").first().archive_year == 2020

    fact = build_models(spark, warehouse, seed)
    assert spark.table(warehouse.table("dim_calendar")).count() == 5
    assert fact.count() == 7
    sentinel_row = fact.filter(F.col("date_time") == datetime(2014, 3, 21, 0, 0)).first()
    assert sentinel_row.dry_bulb_air_temperature is None
    assert sentinel_row.max_air_temp_dry_bulb == -9000.0
    assert sentinel_row.min_air_temp_dry_bulb is None
    assert fact.filter(F.col("date_time") == datetime(2014, 3, 21, 1, 0)).first().total_precipitation is None
    seasons = {r.calendar_date.isoformat(): r.year_seasson for r in fact.select("calendar_date", "year_seasson").collect()}
    assert seasons["2014-03-20"] == "Summer" and seasons["2014-03-21"] == "Fall"
    assert seasons["2020-02-29"] == "Summer" and seasons["2020-12-21"] == "Summer"

    q3 = {(r.brazil_state, r.calendar_year): r.rain_mm for r in analyses.rain_by_state_year(fact).collect()}
    assert q3 == {("SP", 2014): 5.2, ("AM", 2020): 3.5}

    again = ingest_years(spark, archive_members, warehouse, 2014, 2020)
    assert again.count() == 8
    assert build_models(spark, warehouse, seed).count() == 7
