"""Stored tables and views: views follow their inputs, the seed loads from CSV as text.

Station codes, names and file contents below are made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from pluvio.plans.models_build import publish_source_views, store_seed
from pluvio.schemas import SEED_COLUMNS
from pluvio.session import new_run_folder, read_table
from pluvio.sources.lake import WRITERS, Warehouse, register_raw_zone, write_years, write_yearly_parquet
from pluvio.sources.seed import load_station_seed
from pluvio.streaming.ingest import run_ingest_stream

SEED_CSV = """cd_estacao,dc_nome,cd_situacao,sg_estado,vl_latitude,vl_longitude,vl_altitude,dt_inicio_operacao,extra
A0001,SERRA AZUL,Operante ,sp,-23.5,-46.6,785,07/05/2000,x
A0002,RIO,Pane,AM,,,,7/5/2000,y
"""


def test_seed_loads_from_csv_with_exact_text(spark):
    folder = tempfile.mkdtemp(prefix="pluvio-seed-")
    path = os.path.join(folder, "seed.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(SEED_CSV)
    seed = load_station_seed(spark, path, fmt="csv")
    assert tuple(seed.columns) == SEED_COLUMNS
    rows = {r.cd_estacao: r for r in seed.collect()}
    assert rows["A0001"].cd_situacao == "Operante " and rows["A0001"].sg_estado == "sp"
    assert rows["A0001"].vl_altitude == 785.0 and rows["A0002"].vl_latitude is None
    assert rows["A0002"].dt_inicio_operacao == "7/5/2000"


def test_views_follow_later_changes(spark, sf001):
    warehouse = Warehouse.fresh(spark, "views")
    write_yearly_parquet(read_table(spark, sf001, "landed_readings"), warehouse.lake_path)
    register_raw_zone(spark, warehouse)
    seed = read_table(spark, sf001, "station_seed")
    store_seed(spark, warehouse, seed)
    publish_source_views(spark, warehouse)
    view = warehouse.table("weather_stations")
    before = spark.table(view).count()
    store_seed(spark, warehouse, seed.unionByName(seed.limit(1).withColumn("cd_estacao", F.lit("NEW01"))))
    after = spark.table(view)
    assert after.count() == before + 1
    assert after.filter(F.col("station_code") == "NEW01").count() == 1
    all_data = spark.table(warehouse.table("all_data"))
    assert all_data.count() == read_table(spark, sf001, "landed_readings").count()
    assert "archive_year" not in all_data.columns


def _station_csv(code: str, day: str) -> bytes:
    header = (
        "Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB);"
        "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB);PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB);"
        "RADIACAO GLOBAL (Kj/m²);TEMPERATURA DO AR - BULBO SECO, HORARIA (°C);TEMPERATURA DO PONTO DE ORVALHO (°C);"
        "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C);TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C);"
        "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C);TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C);"
        "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%);UMIDADE REL. MIN. NA HORA ANT. (AUT) (%);"
        "UMIDADE RELATIVA DO AR, HORARIA (%);VENTO, DIREÇÃO HORARIA (gr) (° (gr));VENTO, RAJADA MAXIMA (m/s);"
        "VENTO, VELOCIDADE HORARIA (m/s)"
    )
    preamble = ["REGIAO:;X", "UF:;X", "ESTACAO:;X", f"CODIGO (WMO):;{code}", "A:;1", "B:;1", "C:;1", "D:;1"]
    line = ";".join([day, "1200 UTC"] + ["1"] * 17)
    return "\n".join(preamble + [header, line, ""]).encode("cp1252")


def test_stream_drops_a_year_once_its_folder_excludes_the_only_file(spark):
    root = new_run_folder(spark, "test-stream-folder")
    landing = f"{root}/landing"
    warehouse = Warehouse.fresh(spark, "streamfolder")
    schema = "archive_name string, member_path string, modified_at timestamp, content binary"
    t = datetime(2021, 2, 1)
    first = [("2020.zip", "a.CSV", t, _station_csv("Z0001", "2020/05/01"))]
    spark.createDataFrame(first, schema).write.mode("append").parquet(landing)
    lake = run_ingest_stream(spark, landing, warehouse, 2013, 2023)
    assert lake.filter(F.col("archive_year") == 2020).count() == 1
    second = [("2020.zip", "2020/LEIA-ME.txt", t, b"made up note")]
    spark.createDataFrame(second, schema).write.mode("append").parquet(landing)
    lake = run_ingest_stream(spark, landing, warehouse, 2013, 2023)
    assert lake.filter(F.col("archive_year") == 2020).count() == 0


def test_station_view_follows_the_station_list(spark, sf001, tmp_path):
    from pluvio.plans import models_build

    seed = read_table(spark, sf001, "station_seed")
    for name in ("station_seed", "landed_readings"):
        read_table(spark, sf001, name).limit(5).write.parquet(str(tmp_path / f"{name}.parquet"))
    view = models_build.materialize_view(spark, str(tmp_path))
    assert view.count() == 5
    name = spark.sql("SHOW DATABASES LIKE 'pluvio_views_*'").collect()
    seed.limit(1).withColumn("cd_situacao", F.lit("Pane")).withColumn("cd_estacao", F.lit("NEW")).write.mode("append").parquet(str(tmp_path / "station_seed.parquet"))
    counts = [spark.table(f"{row[0]}.weather_stations").filter("station_code = 'NEW' AND status = 'Malfunction'").count() for row in name]
    assert sum(counts) == 1


def test_years_are_written_side_by_side(spark):
    """Tasks needn't hold and sort their rows to write several years."""

    def setting(batches):
        for batch in batches:
            yield batch.append_column("writers", pa.array([TaskContext.get().getLocalProperty(WRITERS)] * len(batch)))

    path, before = f"{new_run_folder(spark, 'test-years')}/lake", spark.conf.get(WRITERS)
    rows = spark.range(6).selectExpr("id", "cast(2020 + id % 3 as int) as archive_year")
    write_years(rows.mapInArrow(setting, "id long, archive_year int, writers string"), path)
    assert {(r.archive_year, r.writers) for r in spark.read.parquet(path).collect()} == {(y, "32") for y in (2020, 2021, 2022)}
    assert spark.conf.get(WRITERS) == before
