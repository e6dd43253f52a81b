"""Lake loads: idempotent reruns, untouched years, resume after a stop."""

from __future__ import annotations

import os

import pytest
from comparison import assert_same_rows

from pluvio.plans import ingest
from pluvio.plans.models_build import lake_from_readings
from pluvio.session import read_table
from pluvio.sources.lake import Warehouse


def _year_files(lake_path: str) -> dict[str, tuple]:
    """File name, size and modification time of every data file, per year folder."""
    path = lake_path.replace("file:", "")
    out = {}
    for folder in sorted(os.listdir(path)):
        if not folder.startswith("archive_year="):
            continue
        full = os.path.join(path, folder)
        out[folder] = tuple(
            (f, os.path.getsize(os.path.join(full, f)), os.path.getmtime(os.path.join(full, f)))
            for f in sorted(os.listdir(full))
        )
    return out


def test_rerun_gives_same_rows(spark, sf001):
    warehouse = Warehouse.fresh(spark, "rerun")
    files = read_table(spark, sf001, "station_files")
    first = sorted(map(tuple, ingest.ingest_years(spark, files, warehouse, 2013, 2023).collect()), key=str)
    second = sorted(map(tuple, ingest.ingest_years(spark, files, warehouse, 2013, 2023).collect()), key=str)
    assert first == second and len(first) > 0


def test_reload_keeps_other_years_byte_for_byte(spark, sf001):
    warehouse = Warehouse.fresh(spark, "reloadcheck")
    lake_from_readings(spark, warehouse, read_table(spark, sf001, "landed_readings"))
    before = _year_files(warehouse.lake_path)
    files = read_table(spark, sf001, "station_files")
    ingest.ingest_years(spark, files, warehouse, 2021, 2023)
    after = _year_files(warehouse.lake_path)
    untouched = [y for y in before if int(y.split("=")[1]) < 2021]
    assert untouched and all(before[y] == after[y] for y in untouched)


def test_resume_equals_uninterrupted(spark, sf001):
    uninterrupted = ingest.ingest_years_job(spark, sf001).collect()
    resumed = ingest.resume_ingest_after_stop(spark, sf001).collect()
    assert_same_rows(resumed, uninterrupted)


def test_stop_is_reported_and_restart_skips_recorded_chunks(spark, sf001):
    warehouse = Warehouse.fresh(spark, "stopcheck")
    files = read_table(spark, sf001, "station_files")
    seen = []

    def stop_at_first(a, b):
        seen.append((a, b))
        raise ingest.IngestStopped("stop")

    with pytest.raises(ingest.IngestStopped):
        ingest.ingest_years(spark, files, warehouse, 2013, 2023, 4, stop_at_first)
    written = []
    ingest.ingest_years(spark, files, warehouse, 2013, 2023, 4, lambda a, b: written.append((a, b)))
    assert seen == [(2013, 2016)]
    assert written == [(2013, 2016), (2017, 2020), (2021, 2023)]
    rerun = []
    ingest.ingest_years(spark, files, warehouse, 2013, 2023, 4, lambda a, b: rerun.append((a, b)))
    assert rerun == written
