"""Deliveries with faulty headers, drafted stations and the comparison of the lake with its archives.

All station files, codes and values below are made up for the test.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pluvio.operators import archive_checks, cleaning
from pluvio.plans.ingest import IngestStopped, ingest_years, load_delivery, strict_ingest
from pluvio.schemas import LAKE_SCHEMA, SEED_SCHEMA
from pluvio.sources.archives import station_csv_members
from pluvio.sources.lake import STORED_SCHEMA, Warehouse, read_lake, write_yearly_parquet

HEADER = [
    "Data",
    "Hora UTC",
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)",
    "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)",
    "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)",
    "PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)",
    "RADIACAO GLOBAL (Kj/m²)",
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)",
    "TEMPERATURA DO PONTO DE ORVALHO (°C)",
    "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)",
    "TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)",
    "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)",
    "UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)",
    "UMIDADE RELATIVA DO AR, HORARIA (%)",
    "VENTO, DIREÇÃO HORARIA (gr) (° (gr))",
    "VENTO, RAJADA MAXIMA (m/s)",
    "VENTO, VELOCIDADE HORARIA (m/s)",
]


def _file(code="Z1", header=HEADER, hours=2, founded="2001-02-03", name="VILA", lines=None):
    preamble = ["REGIAO:;X", "UF:;SP", f"ESTACAO:;{name}", f"CODIGO (WMO):;{code}", "LATITUDE:;-1,5", "LONGITUDE:;-40", "ALTITUDE:;", f"FUNDACAO:;{founded}"]
    readings = [";".join(["2020/01/01", f"{hour:02d}00 UTC", *[str(n) for n in range(17)]]) for hour in range(hours)]
    return "\r\n".join([*preamble, ";".join(header), *readings][:lines]).encode("cp1252")


@pytest.fixture
def table(spark):
    def build(files):
        rows = [(f"{path[:4]}.zip", path, datetime(2021, 1, 1), content) for path, content in files]
        return spark.createDataFrame(rows, "archive_name string, member_path string, modified_at timestamp, content binary")

    return build


@pytest.mark.parametrize("spelling", ["first", "second"])
def test_each_header_names_its_own_measure(table, spelling):
    """The n-th measure of a test file has the value n."""
    header = HEADER
    if spelling == "second":
        header = ["DATA (YYYY-MM-DD)", "HORA (UTC)", *HEADER[2:6], "RADIACAO GLOBAL (KJ/m²)", *HEADER[7:]]
    row = cleaning.clean_station_files(table([("2020/a.csv", _file(header=header, hours=1))])).first().asDict()
    assert {name: value for name, value in row.items() if isinstance(value, float)} == {
        "total_precipitation": 0,
        "atmospheric_pressure": 1,
        "max_atmospheric_pressure": 2,
        "min_atmospheric_pressure": 3,
        "solar_radiation": 4,
        "dry_bulb_air_temperature": 5,
        "dew_point_temperature": 6,
        "max_air_temp_dry_bulb": 7,
        "min_air_temp_dry_bulb": 8,
        "max_dew_point_temp": 9,
        "min_dew_point_temp": 10,
        "max_relative_humidity": 11,
        "min_relative_humidity": 12,
        "relative_humidity": 13,
        "wind_direction": 14,
        "wind_max_gust": 15,
        "wind_speed": 16,
    }


def test_delivery_sets_faulty_files_aside(spark, table):
    worded = ["Data", "hora utc", *HEADER[2:]]
    twice = [*HEADER[:-1], HEADER[-2]]
    files = table(
        [
            ("2020/good.csv", _file()),
            ("2020/good.csv", _file()),
            ("2020/worded.csv", _file(header=worded)),
            ("2020/worded.csv", _file(header=worded)),
            ("2020/twice.csv", _file(header=twice)),
            ("2020/short.csv", _file(lines=5)),
            ("2020/empty.csv", _file(hours=0)),
            ("2020/notes.txt", b"notes"),
        ]
    )
    warehouse = Warehouse.fresh(spark, "delivery_test")
    for _ in range(2):
        rows = {r.member_path[5:-4]: tuple(r)[2:] for r in load_delivery(spark, files, warehouse).collect()}
        short = rows.pop("short")
        assert rows == {
            "good": ("loaded", [], [], 2),
            "empty": ("loaded", [], [], 0),
            "worded": ("quarantined", ["time"], ["hora utc"], 0),
            "twice": ("quarantined", ["wind_speed"], [], 0),
        }
        assert short[0] == "quarantined" and len(short[1]) == 19 and short[2:] == ([], 0)
        assert read_lake(spark, warehouse.lake_path).count() == 2
        aside = spark.read.parquet(warehouse.path("quarantine")).collect()
        assert sorted(r.member_path for r in aside) == ["2020/short.csv", "2020/twice.csv", "2020/worded.csv"]
        assert {bytes(r.content) for r in aside} == {_file(header=worded), _file(header=twice), _file(lines=5)}


def _lake(spark, warehouse):
    rows = spark.read.schema(STORED_SCHEMA).parquet(warehouse.lake_path).groupBy("archive_year", "source_file").count().collect()
    return {(r.archive_year, r.source_file): r["count"] for r in rows}


def test_deliveries_replace_only_their_own_files(spark, table):
    faulty = _file(header=["Data", "hora utc", *HEADER[2:]])
    warehouse = Warehouse.fresh(spark, "merge_test")
    write_yearly_parquet(cleaning.clean_station_files(table([("2019/only.csv", _file()), ("2020/a.csv", _file()), ("2020/b.csv", _file("B"))])), warehouse.lake_path)
    load_delivery(spark, table([("2020/c.csv", _file("C")), ("2020/bad.csv", faulty), ("2020/b.csv", faulty)]), warehouse)
    assert _lake(spark, warehouse) == {(2019, "2019/only.csv"): 2, (2020, "2020/a.csv"): 2, (2020, "2020/b.csv"): 2, (2020, "2020/c.csv"): 2}

    second = table([("2020/a.csv", _file(hours=5)), ("2020/worse.csv", faulty), ("2019/only.csv", _file(hours=0)), ("2021/new.csv", _file())])
    for _ in range(2):
        load_delivery(spark, second, warehouse)
        assert _lake(spark, warehouse) == {(2020, "2020/a.csv"): 5, (2020, "2020/b.csv"): 2, (2020, "2020/c.csv"): 2, (2021, "2021/new.csv"): 2}
        aside = spark.read.parquet(warehouse.path("quarantine")).collect()
        assert sorted(r.member_path for r in aside) == ["2020/b.csv", "2020/bad.csv", "2020/worse.csv"]
        assert {bytes(r.content) for r in aside} == {faulty}


def test_strict_ingest_refuses_whole_years(spark, table):
    faulty = _file(header=["Data", "hora utc", *HEADER[2:]])
    warehouse = Warehouse.fresh(spark, "strict_test")
    write_yearly_parquet(cleaning.clean_station_files(table([("2020/old.csv", _file(hours=7))])), warehouse.lake_path)
    files = table([("2019/a.csv", _file()), ("2020/a.csv", _file()), ("2020/z.csv", faulty), ("2020/B.csv", faulty), ("2020/B.csv", faulty), ("2021/a.csv", _file(hours=0)), ("2024/a.csv", _file())])
    for _ in range(2):
        found = strict_ingest(spark, files, warehouse, 2013, 2023).collect()
        assert sorted(map(tuple, found)) == [(2019, "loaded", [], 2), (2020, "refused", ["2020/B.csv", "2020/z.csv"], 0), (2021, "loaded", [], 0)]
        assert _lake(spark, warehouse) == {(2019, "2019/a.csv"): 2, (2020, "2020/old.csv"): 7}


def test_resumed_ingest_reloads_archives_published_again(spark, table):
    warehouse = Warehouse.fresh(spark, "resume_test")

    def stop(start, end):
        if start == 2020:
            raise IngestStopped

    with pytest.raises(IngestStopped):
        ingest_years(spark, table([("2019/a.csv", _file()), ("2020/a.csv", _file())]), warehouse, 2019, 2020, 1, stop)
    again = table([("2019/a.csv", _file(hours=3)), ("2020/a.csv", _file())]).withColumn("modified_at", F.lit(datetime(2022, 1, 1)))
    ingest_years(spark, again, warehouse, 2019, 2020, 1)
    assert _lake(spark, warehouse) == {(2019, "2019/a.csv"): 3, (2020, "2020/a.csv"): 2}


def test_long_file_is_read_across_blocks(table):
    hours = [f"{1 + n // 24:02d};{n % 24:02d}00 UTC" for n in range(24 * 28)]
    readings = [";".join(["2020/02/" + hour, *["1"] * 17]) for hour in hours]
    content = _file(hours=0) + ("\r\n" + "\r\n".join(readings)).encode()
    clean = cleaning.clean_station_files(table([("2020/long.csv", content)]))
    assert clean.select("date").distinct().count() == clean.count() == 24 * 28


def test_missing_stations_are_drafted_from_their_latest_file(spark, table):
    files = table(
        [
            ("2019/a.csv", _file("NEW", name="OLD NAME")),
            ("2020/a.csv", _file("NEW", name="FIRST PATH")),
            ("2020/b.csv", _file("NEW", name="LAST PATH", founded="07/05/49", hours=0)),
            ("2020/c.csv", _file("LISTED")),
            ("2020/d.csv", _file(" ")),
            ("2020/e.csv", _file("listed", founded="", name="")),
        ]
    )
    seed = spark.createDataFrame([("LISTED", *[None] * 7)], SEED_SCHEMA)
    drafted = archive_checks.draft_missing_stations(station_csv_members(files), seed)
    assert drafted.columns == [field.name for field in SEED_SCHEMA]
    assert sorted(map(tuple, drafted.collect())) == [
        ("NEW", "LAST PATH", None, "SP", -1.5, -40.0, None, "07/05/2049"),
        ("listed", None, None, "SP", -1.5, -40.0, None, None),
    ]


def test_differing_station_years_count_copies(table):
    def readings(*files):
        return cleaning.readings_for_lake(cleaning.clean_station_files(table(files)))

    archive = readings(("2020/a.csv", _file("A")), ("2020/b.csv", _file("A")), ("2020/c.csv", _file("A")), ("2020/d.csv", _file("B")))
    lake = readings(("2020/a.csv", _file("A")), ("2020/d.csv", _file("B")), ("2021/e.csv", _file("C", hours=1)))
    assert archive_checks.differing_station_years(archive, archive).count() == 0
    assert sorted(map(tuple, archive_checks.differing_station_years(archive, lake).collect())) == [
        (2020, "A", 6, 2, 4, 0),
        (2021, "C", 0, 1, 0, 1),
    ]


def test_readings_are_compared_with_their_missing_values(spark):
    """NULL equals NULL in the same column only; 0.0 equals -0.0, and NaN equals NaN."""

    def reading(code="A", when=datetime(2020, 1, 1), **values):
        row = {"station_code": code, "date": when, "archive_year": 2020, **values}
        return tuple(row.get(f.name, 1.0) for f in LAKE_SCHEMA.fields)

    def differing(archive, lake):
        sides = [spark.createDataFrame(rows, LAKE_SCHEMA) for rows in (archive, lake)]
        return sorted(map(tuple, archive_checks.differing_station_years(*sides).collect()), key=str)

    odd = [reading(wind_speed=None), reading(wind_speed=float("nan")), reading(None, None), reading(wind_speed=None, archive_year=None)]
    assert differing([*odd, reading(wind_speed=0.0)], [reading(wind_speed=-0.0), *odd]) == []
    assert differing([reading(wind_speed=None)], [reading(wind_max_gust=None)]) == [(2020, "A", 1, 1, 1, 1)]
    assert differing([reading(None, None)], [reading(None)] * 2) == [(2020, None, 1, 2, 1, 2)]
    assert differing([reading(wind_speed=2.0)], [reading(wind_max_gust=2.0)]) == [(2020, "A", 1, 1, 1, 1)]


def test_comparison_shuffles_no_measures(table):
    readings = cleaning.readings_for_lake(cleaning.clean_station_files(table([("2020/a.csv", _file())]))).localCheckpoint()
    plan = archive_checks.differing_station_years(readings, readings)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("wind_speed" in line for line in exchanges)


def test_first_rain_may_fall_into_the_next_year(spark):
    from pluvio.operators import gauges

    days = [("G", datetime(2019, 12, 30 + n) if n < 2 else datetime(2020, 1, n - 1), rain) for n, rain in enumerate([0.0, 0.0, 0.0, -9999.0, 3.0])]
    readings = spark.createDataFrame([*days, days[0]], "station_code string, date timestamp_ntz, total_precipitation double")
    found = gauges.first_rain_after_dry_season(readings, min_days=3).collect()
    assert list(map(tuple, found)) == [("G", 2019, date(2019, 12, 30), date(2020, 1, 3))]
    assert gauges.first_rain_after_dry_season(readings, min_days=4).count() == 0
