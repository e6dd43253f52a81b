"""Every job that states its result in DuckDB SQL returns exactly those rows."""

from __future__ import annotations

import os

import pytest
from comparison import assert_same_rows, duckdb_rows

from pluvio.plans import dashboard, diagnostics, gauges, models_build, sensors

# (module, job function, SQL constant)
CHECKED = [
    (dashboard, "rain_by_state_year", "RAIN_BY_STATE_YEAR_SQL"),
    (dashboard, "summer_rain_by_year", "SUMMER_RAIN_BY_YEAR_SQL"),
    (dashboard, "rain_by_region", "RAIN_BY_REGION_SQL"),
    (dashboard, "rain_by_year_season", "RAIN_BY_YEAR_SEASON_SQL"),
    (dashboard, "temperature_by_state", "TEMPERATURE_BY_STATE_SQL"),
    (dashboard, "hottest_station_by_month", "HOTTEST_STATION_BY_MONTH_SQL"),
    (dashboard, "coldest_station_by_month", "COLDEST_STATION_BY_MONTH_SQL"),
    (dashboard, "rain_by_station_month", "RAIN_BY_STATION_MONTH_SQL"),
    (dashboard, "rainiest_station_by_year", "RAINIEST_STATION_BY_YEAR_SQL"),
    (dashboard, "daily_rain_by_state", "DAILY_RAIN_BY_STATE_SQL"),
    (dashboard, "rain_anomaly_by_state_month", "RAIN_ANOMALY_BY_STATE_MONTH_SQL"),
    (dashboard, "hourly_rain_profile_by_region", "HOURLY_RAIN_PROFILE_BY_REGION_SQL"),
    (dashboard, "station_temperature_trend", "STATION_TEMPERATURE_TREND_SQL"),
    (dashboard, "frost_hours_by_state_year", "FROST_HOURS_BY_STATE_YEAR_SQL"),
    (dashboard, "rain_by_state_season", "RAIN_BY_STATE_SEASON_SQL"),
    (dashboard, "cold_hours_by_state_year", "COLD_HOURS_BY_STATE_YEAR_SQL"),
    (dashboard, "heavy_rain_events", "HEAVY_RAIN_EVENTS_SQL"),
    (dashboard, "approx_distinct_stations_by_region_year", "APPROX_DISTINCT_STATIONS_BY_REGION_YEAR_SQL"),
    (models_build, "station_seed_load", "STATION_SEED_LOAD_SQL"),
    (models_build, "project_stations", "PROJECT_STATIONS_SQL"),
    (models_build, "station_status_labels", "STATION_STATUS_SQL"),
    (models_build, "state_regions", "STATE_REGION_SQL"),
    (models_build, "start_dates", "PARSE_START_DATE_SQL"),
    (models_build, "weather_stations", "WEATHER_STATIONS_SQL"),
    (models_build, "all_data_scan", "ALL_DATA_SCAN_SQL"),
    (models_build, "reading_dates", "TIMESTAMP_TO_DATE_SQL"),
    (models_build, "reading_month_year", "EXTRACT_MONTH_YEAR_SQL"),
    (models_build, "reading_sentinels_to_null", "SENTINEL_TO_NULL_SQL"),
    (models_build, "project_readings", "PROJECT_READINGS_SQL"),
    (models_build, "distinct_dates", "DISTINCT_DATES_SQL"),
    (models_build, "season_of_date", "SEASON_OF_DATE_SQL"),
    (models_build, "dim_calendar", "DIM_CALENDAR_SQL"),
    (models_build, "join_stations", "JOIN_STATIONS_SQL"),
    (models_build, "join_calendar", "JOIN_CALENDAR_SQL"),
    (models_build, "fact_weather_logs", "FACT_WEATHER_LOGS_SQL"),
    (models_build, "weekly_model_build", "WEEKLY_MODEL_BUILD_SQL"),
    (models_build, "materialize_table", "MATERIALIZE_TABLE_SQL"),
    (models_build, "materialize_view", "MATERIALIZE_VIEW_SQL"),
    (models_build, "yearly_parquet_sink", "YEARLY_PARQUET_SINK_SQL"),
    (models_build, "external_table", "EXTERNAL_TABLE_SQL"),
    (diagnostics, "unknown_station_readings", "UNKNOWN_STATION_READINGS_SQL"),
    (diagnostics, "silent_stations", "SILENT_STATIONS_SQL"),
    (diagnostics, "duplicate_seed_codes", "DUPLICATE_SEED_CODES_SQL"),
    (diagnostics, "cross_file_duplicate_readings", "CROSS_FILE_DUPLICATE_READINGS_SQL"),
    (diagnostics, "conflicting_hour_readings", "CONFLICTING_HOUR_READINGS_SQL"),
    (diagnostics, "late_year_readings", "LATE_YEAR_READINGS_SQL"),
    (diagnostics, "sentinel_counts_by_year", "SENTINEL_COUNTS_BY_YEAR_SQL"),
    (diagnostics, "station_hourly_coverage", "STATION_HOURLY_COVERAGE_SQL"),
    (diagnostics, "dry_spell_runs", "DRY_SPELL_RUNS_SQL"),
    (diagnostics, "dry_season_onset_by_station", "DRY_SEASON_ONSET_BY_STATION_SQL"),
    (gauges, "first_rain_after_dry_season", "FIRST_RAIN_AFTER_DRY_SEASON_SQL"),
    (gauges, "design_rain_by_station", "DESIGN_RAIN_BY_STATION_SQL"),
    (gauges, "fill_missing_rain_days", "FILL_MISSING_RAIN_DAYS_SQL"),
    (sensors, "clock_shift_by_station", "CLOCK_SHIFT_BY_STATION_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job,sql", CHECKED, ids=[c[1] for c in CHECKED])
def test_job_matches_sql(spark, data_root, scale, module, job, sql):
    tables = os.path.join(data_root, scale)
    actual = getattr(module, job)(spark, tables).collect()
    expected = duckdb_rows(tables, getattr(module, sql))
    assert_same_rows(actual, expected)


def test_heavy_rain_events_with_a_low_threshold(spark, data_root):
    from pluvio.operators import analyses

    tables = os.path.join(data_root, "odd")
    fact = dashboard.analysis_fact(spark, tables)
    actual = analyses.heavy_rain_events(fact, threshold_mm=2.0, hours_around=2).collect()
    sql = dashboard.HEAVY_RAIN_EVENTS_SQL.replace(">= 20)", ">= 2.0)").replace("INTERVAL 3 HOUR", "INTERVAL 2 HOUR")
    expected = duckdb_rows(tables, sql)
    assert len(expected) > 100
    assert_same_rows(actual, expected)


def test_dry_season_onset_with_short_runs(spark, data_root):
    from pluvio.operators import quality
    from pluvio.session import read_table

    tables = os.path.join(data_root, "odd")
    actual = quality.dry_season_onset_by_station(read_table(spark, tables, "landed_readings"), 3).collect()
    sql = diagnostics.DRY_SEASON_ONSET_BY_STATION_SQL.replace("run_days >= 30", "run_days >= 3")
    expected = duckdb_rows(tables, sql)
    assert len(expected) > 10
    assert_same_rows(actual, expected)


def test_frost_with_a_higher_threshold(spark, data_root):
    from pluvio.operators import analyses

    tables = os.path.join(data_root, "odd")
    fact = dashboard.analysis_fact(spark, tables)
    actual = analyses.frost_hours_by_state_year(fact, threshold=15.0).collect()
    sql = dashboard.FROST_HOURS_BY_STATE_YEAR_SQL.replace("BETWEEN -60 AND 0", "BETWEEN -60 AND 15.0")
    expected = duckdb_rows(tables, sql)
    assert len(expected) > 10
    assert_same_rows(actual, expected)
