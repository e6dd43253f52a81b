"""Invariants that hold for any input tables."""

from __future__ import annotations

import os

from comparison import assert_same_rows
from pyspark.sql import functions as F

from pluvio.operators import analyses, cleaning, models
from pluvio.plans import dashboard, files
from pluvio.session import read_table


def test_rain_totals_agree(spark, sf01):
    fact = dashboard.analysis_fact(spark, sf01)
    totals = [
        analyses.rain_by_region(fact).agg(F.sum("rain_mm")).first()[0],
        analyses.rain_by_state_year(fact).agg(F.sum("rain_mm")).first()[0],
        analyses.rain_by_year_season(fact).agg(F.sum("rain_mm")).first()[0],
        analyses.daily_rain_by_state(fact).agg(F.sum("rain_mm")).first()[0],
    ]
    assert max(totals) - min(totals) < 1e-6
    shares = analyses.rain_by_region(fact).agg(F.sum("rain_share")).first()[0]
    assert abs(shares - 1.0) < 1e-9


def test_results_ignore_partition_count(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = dashboard.rain_by_state_year(spark, sf01).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        thirteen = dashboard.rain_by_state_year(spark, sf01).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, three), key=str) == sorted(map(tuple, thirteen), key=str)


def test_results_ignore_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = dashboard.daily_rain_by_state(spark, sf001).collect()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = dashboard.daily_rain_by_state(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(local, utc)


def test_hourly_jobs_ignore_session_time_zone(spark, odd):
    from pluvio.plans import diagnostics

    utc = diagnostics.station_hourly_coverage(spark, odd).collect()
    events = dashboard.heavy_rain_events(spark, odd).collect()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert_same_rows(diagnostics.station_hourly_coverage(spark, odd).collect(), utc)
        assert_same_rows(dashboard.heavy_rain_events(spark, odd).collect(), events)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_calendar_join_keeps_rows(spark, odd):
    readings = read_table(spark, odd, "landed_readings")
    joined = models.join_calendar(models.project_readings(readings), models.dim_calendar(readings))
    assert joined.count() == readings.count()


def test_cleaning_twice_equals_once(spark, odd):
    once = cleaning.clean_station_files(read_table(spark, odd, "station_files"))
    as_readings = once.withColumnRenamed("source_file", "member_path")
    twice = cleaning.dedup_within_file(cleaning.drop_incomplete_readings(cleaning.drop_failed_readings(as_readings)))
    assert twice.count() == once.count()


def test_skipped_files_are_only_empty_ones(spark, odd):
    report = files.ingest_quality_report(spark, odd)
    contributing = files.skip_empty_files(spark, odd)
    assert report.filter(F.col("kept") > 0).count() == contributing.count()
    assert os.path.basename(odd) == "odd"
