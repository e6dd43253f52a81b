"""Failure codes, copied readings and stations listed twice, worked by hand on small made-up facts."""

from datetime import datetime

import pytest

from pluvio.operators import analyses

FACT = (
    "station_code string, brazil_state string, brazil_region string, date_time timestamp_ntz, calendar_year int, calendar_month int, "
    "total_precipitation double, dry_bulb_air_temperature double, max_air_temp_dry_bulb double, min_air_temp_dry_bulb double"
)


@pytest.fixture
def fact(spark):
    def make(*rows):
        full = []
        for code, when, rain, temperature in rows:
            full.append((code, "SP", "Southeast", when, when.year, when.month, rain, temperature, None, None))
        return spark.createDataFrame(full, FACT)

    return make


def test_heavy_rain_counts_each_reading_once(fact):
    at = lambda hour, minute=0: datetime(2020, 1, 1, hour, minute)
    rows = fact(
        ("A", at(5), 12.0, None), ("A", at(5), 12.0, None), ("A", at(5), 11.0, None),  # a copy and a conflict: 12 mm
        ("A", at(8), 15.0, None), ("A", at(8, 30), 6.0, None), ("A", at(8), -9000.0, None),  # 21 mm in one hour
        ("A", at(10), 1.5, None), ("A", at(12), 4.0, None),
    )
    found = analyses.heavy_rain_events(rows).collect()
    assert [(r.event_hour, r.rain_mm, r.window_rain_mm) for r in found] == [(at(8), 21.0, 34.5)]


def test_trend_profile_and_anomaly_leave_failure_codes_out(fact):
    rows = fact(
        ("A", datetime(2020, 1, 1, 3), 2.0, 20.0), ("A", datetime(2020, 1, 2, 3), -9000.0, -9000.0),
        ("A", datetime(2021, 1, 1, 3), 4.0, 21.0), ("A", datetime(2022, 1, 1, 3), 0.0, 22.0),
    )
    assert analyses.station_temperature_trend(rows).first().temp_change_per_year == pytest.approx(1.0)
    profile = analyses.hourly_rain_profile_by_region(rows).collect()
    assert [(r.hour_utc, r.mean_rain_mm, r.rain_readings) for r in profile] == [(3, 2.0, 3)]
    anomalies = analyses.rain_anomaly_by_state_month(rows).orderBy("calendar_year").collect()
    assert [(r.rain_mm, r.month_mean_mm, r.anomaly_mm) for r in anomalies] == [(2.0, 2.0, 0.0), (4.0, 2.0, 2.0), (0.0, 2.0, -2.0)]
