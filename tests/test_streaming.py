"""Streaming jobs end equal to their batch counterparts, across a stop and restart."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from comparison import assert_same_rows
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from pluvio.operators import analyses, cleaning, models
from pluvio.plans import dashboard
from pluvio.schemas import GAUGE_SCHEMA, LAKE_COLUMNS
from pluvio.session import new_run_folder, read_table
from pluvio.sources.lake import Warehouse
from pluvio.streaming import ingest
from pluvio.streaming.ingest import run_ingest_stream
from pluvio.streaming.rain import run_rain_by_state_day
from pluvio.streaming.silence import run_silence_alarms


def _arrive(df, landing, groups, which, key):
    bucket = F.abs(F.xxhash64(*key)) % groups
    for g in which:
        df.filter(bucket == g).write.mode("append").parquet(landing)


def test_rain_stream_matches_batch_after_restart(spark, sf001):
    root = new_run_folder(spark, "test-rain-stream")
    readings = read_table(spark, sf001, "landed_readings")
    stations = models.weather_stations(read_table(spark, sf001, "station_seed"))
    landing = f"{root}/landing"
    _arrive(readings, landing, 4, [0, 1], readings.columns)
    partial = run_rain_by_state_day(spark, landing, stations, f"{root}/state", max_files_per_trigger=3)
    assert partial.count() > 0
    _arrive(readings, landing, 4, [2, 3], readings.columns)
    final = run_rain_by_state_day(spark, landing, stations, f"{root}/state", max_files_per_trigger=3)
    batch = analyses.daily_rain_by_state(dashboard.analysis_fact(spark, sf001))
    assert_same_rows(final.collect(), batch.collect())


def plain_silences(rows):
    """By sorting all times of each station."""
    limit, times = timedelta(hours=72), {}
    for station, when in rows:
        times.setdefault(station, set()).add(when)
    latest, found = max(when for _, when in rows), []
    for station, heard in times.items():
        heard = sorted(heard)
        found += [(station, a, b) for a, b in zip(heard, heard[1:]) if b - a > limit]
        found += [(station, heard[-1], None)] if latest - heard[-1] > limit else []
    return found


def test_silence_alarms_match_all_times_after_restart(spark, sf001):
    root = new_run_folder(spark, "test-silence-stream")
    readings = read_table(spark, sf001, "gauge_readings")
    rows = [tuple(r) for r in readings.select("station_code", "date").collect()]
    _arrive(readings, f"{root}/landing", 4, [0, 1], readings.columns)
    assert run_silence_alarms(spark, f"{root}/landing", f"{root}/state", 6).count() > 0
    _arrive(readings, f"{root}/landing", 4, [2, 3], readings.columns)
    assert_same_rows(run_silence_alarms(spark, f"{root}/landing", f"{root}/state", 6).collect(), plain_silences(rows))


def test_silence_is_raised_by_others_and_corrected_by_late_readings(spark):
    root = new_run_folder(spark, "test-silence-late")
    day = lambda n, hour=0: datetime(2020, 1, n, hour)

    def after(*rows):
        spark.createDataFrame([(*r, None) for r in rows], GAUGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        return sorted(map(tuple, run_silence_alarms(spark, f"{root}/landing", f"{root}/state").collect()))

    assert after(("A", day(1)), ("B", day(4))) == []
    assert after(("B", day(4, 1))) == [("A", day(1), None)]
    assert after(("A", day(12)), ("B", day(6))) == [("A", day(1), day(12)), ("B", day(6), None)]
    assert after(("A", day(5)), ("B", day(8)), ("B", day(10))) == [("A", day(1), day(5)), ("A", day(5), day(12))]
    assert after(("A", day(3)), ("A", day(8)), ("A", day(8))) == [("A", day(8), day(12))]


def test_ingest_stream_matches_batch_after_restart(spark, odd):
    root = new_run_folder(spark, "test-ingest-stream")
    files = read_table(spark, odd, "station_files")
    landing = f"{root}/landing"
    warehouse = Warehouse.fresh(spark, "teststream")
    late = F.col("modified_at") >= F.lit("2022-06-01").cast("timestamp")
    files.filter(~late).write.mode("append").parquet(landing)
    run_ingest_stream(spark, landing, warehouse, 2013, 2023, max_files_per_trigger=4)
    files.filter(late).write.mode("append").parquet(landing)
    lake = run_ingest_stream(spark, landing, warehouse, 2013, 2023, max_files_per_trigger=4)
    batch = cleaning.clean_station_files(files, 2013, 2023).select(*LAKE_COLUMNS)
    assert_same_rows(lake.collect(), batch.collect())


def test_rain_snapshot_keeps_the_result(spark, sf001):
    from pluvio.streaming.rain import latest_snapshot_batch, read_rain_by_state_day, snapshot_rain_changes

    root = new_run_folder(spark, "test-rain-snapshot")
    readings = read_table(spark, sf001, "landed_readings")
    stations = models.weather_stations(read_table(spark, sf001, "station_seed"))
    landing = f"{root}/landing"
    _arrive(readings, landing, 4, [0, 1], readings.columns)
    run_rain_by_state_day(spark, landing, stations, f"{root}/state", max_files_per_trigger=2)
    upto = snapshot_rain_changes(spark, f"{root}/state")
    assert upto is not None
    assert latest_snapshot_batch(spark, f"{root}/state") == upto
    _arrive(readings, landing, 4, [2, 3], readings.columns)
    run_rain_by_state_day(spark, landing, stations, f"{root}/state", max_files_per_trigger=2)
    batch = analyses.daily_rain_by_state(dashboard.analysis_fact(spark, sf001)).collect()
    assert_same_rows(read_rain_by_state_day(spark, f"{root}/state").collect(), batch)
    snapshot_rain_changes(spark, f"{root}/state")
    assert_same_rows(read_rain_by_state_day(spark, f"{root}/state").collect(), batch)


def test_lake_years_are_rebuilt_once_a_run(spark, sf001, monkeypatch):
    """Also if the run before stopped after its last batch."""
    root, calls = new_run_folder(spark, "test-publish"), []
    rebuild = ingest.rebuild_lake_years

    def counted(spark, warehouse, years):
        calls.append(sorted(years))
        if len(calls) == 1:
            raise InterruptedError
        rebuild(spark, warehouse, years)

    monkeypatch.setattr(ingest, "rebuild_lake_years", counted)
    files, warehouse = read_table(spark, sf001, "station_files"), Warehouse.fresh(spark, "testpublish")
    files.repartition(3).write.parquet(f"{root}/landing")
    with pytest.raises(InterruptedError):
        run_ingest_stream(spark, f"{root}/landing", warehouse, 2013, 2023, max_files_per_trigger=1)
    for _ in range(2):
        lake = run_ingest_stream(spark, f"{root}/landing", warehouse, 2013, 2023, max_files_per_trigger=1)
    assert len(calls) == 2 and calls[0] == calls[1]
    assert_same_rows(lake.collect(), cleaning.clean_station_files(files, 2013, 2023).select(*LAKE_COLUMNS).collect())


def test_staged_readings_are_read_once_a_run(spark, sf001, monkeypatch):
    """Also to find out that a year has lost its readings, as its archive turned out to have a folder for them."""
    root, warehouse, read = new_run_folder(spark, "test-staged"), Warehouse.fresh(spark, "teststaged"), []
    parquet = DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **options: read.extend(paths) or parquet(self, *paths, **options))
    file = cleaning.clean_station_files(read_table(spark, sf001, "station_files")).select("archive_name", F.col("source_file").alias("member_path")).limit(1)
    member = read_table(spark, sf001, "station_files").join(file, ["archive_name", "member_path"]).limit(1)

    def years_after(*members):
        for archive, path in members:
            named = member.withColumns({"archive_name": F.lit(archive), "member_path": F.lit(path)})
            named.select(*ingest.STATION_FILES_SCHEMA.names).write.mode("append").parquet(f"{root}/landing")
        read.clear()
        lake = run_ingest_stream(spark, f"{root}/landing", warehouse, 2013, 2023, max_files_per_trigger=1)
        assert len([path for path in read if "/stream_ingest/readings" in path]) == 1
        return sorted(r.archive_year for r in lake.select("archive_year").distinct().collect())

    assert years_after(("2019.zip", "a.csv"), ("2020.zip", "a.csv")) == [2019, 2020]
    assert years_after(("2020.zip", "2020/notes.txt")) == [2019]
    assert years_after(("2020.zip", "2020/b.csv"), ("2021.zip", "notes.txt")) == [2019, 2020]
