"""Gaps, storms, droughts, drifting sensors and wrong clocks. All stations and readings are made up for the tests."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from comparison import assert_same_rows

from pluvio.operators import gauges, sensor_checks
from pluvio.operators.linking import connected_groups
from pluvio.operators.neighbourhood import distance_km
from pluvio.session import read_table

SEED = "cd_estacao string, vl_latitude double, vl_longitude double"
RAIN = "station_code string, date timestamp_ntz, total_precipitation double"


def test_gaps_are_filled_from_gauges_of_that_day(spark):
    stations = spark.createDataFrame([("A", 0.0, 0.0), ("A", 5.0, 0.0), ("B", 0.0, 1.0), ("C", 0.0, 2.0), ("D", 0.0, 0.0), ("E", None, 1.0)], SEED)
    day = lambda n, hour=0: datetime(2020, 1, n, hour)
    readings = [("A", day(1), 1.0), ("A", day(2), -9999.0), ("A", day(3), None), ("A", day(4), 0.0)]
    readings += [("B", day(2), 10.0), ("B", day(2, 6), 2.0), ("B", day(2, 6), 1.0), ("C", day(2), 3.0), ("D", day(3), 7.0), ("E", day(2), 99.0), ("C", day(3), 5.0)]
    found = {(r.station_code, r.calendar_date.day): r for r in gauges.fill_missing_rain_days(spark.createDataFrame(readings, RAIN), stations).collect()}
    assert set(found) == {("A", 2), ("A", 3)}
    # B is one degree away and C two: weights 4 to 1.
    assert found["A", 2].rain_mm == pytest.approx((4 * 12 + 3) / 5) and found["A", 2].neighbours == 2
    assert found["A", 2].nearest_km == pytest.approx(6371 * math.pi / 180)
    assert (found["A", 3].rain_mm, found["A", 3].nearest_km, found["A", 3].neighbours) == (7.0, 0.0, 2)


def test_gap_without_any_other_gauge(spark):
    stations = spark.createDataFrame([("A", 0.0, 0.0)], SEED)
    readings = spark.createDataFrame([("A", datetime(2020, 1, 1), 1.0), ("A", datetime(2020, 1, 3), 1.0)], RAIN)
    assert [tuple(r) for r in gauges.fill_missing_rain_days(readings, stations).collect()] == [("A", date(2020, 1, 2), None, 0, None)]


def test_connected_groups_of_a_long_path(spark):
    path = [(i * 7919 % 1000, (i + 1) * 7919 % 1000) for i in range(998)] + [(5000, 5001)]
    found = {r.node: r.root for r in connected_groups(spark.createDataFrame(path, "a long, b long")).collect()}
    ends = {x for pair in path[:-1] for x in pair}
    assert found == {n: min(ends) for n in ends} | {5000: 5000, 5001: 5000}


def plain_storms(readings, positions):
    """The same by comparing all pairs of falls."""
    largest = {}
    for station, when, mm in readings:
        if mm is not None and 30 <= mm < math.inf and station in positions:
            largest[station, when] = max(mm, largest.get((station, when), 0))
    storm = {fall: fall for fall in largest}

    def root(fall):
        while storm[fall] != fall:
            fall = storm[fall]
        return fall

    for a, b in combinations(largest, 2):
        if abs(a[1] - b[1]) <= timedelta(hours=6) and distance_km(*positions[a[0]], *positions[b[0]]) <= 150:
            storm[root(a)] = root(b)
    groups = {}
    for fall in largest:
        groups.setdefault(root(fall), []).append(fall)
    rows = []
    for falls in groups.values():
        start, end = min(f[1] for f in falls), max(f[1] for f in falls)
        mean = lambda when: np.mean([positions[s] for s, t in falls if t == when], axis=0).tolist()
        first = min(s for s, t in falls if t == start)
        rows.append((start, first, end, len(falls), len({s for s, _ in falls}), max(largest[f] for f in falls), *mean(start), *mean(end)))
    return rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_storms_match_all_pairs(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    readings, stations = read_table(spark, tables, "gauge_readings"), read_table(spark, tables, "station_seed")
    positions = {}
    for r in stations.collect():
        if r.vl_latitude is not None and r.vl_longitude is not None:
            positions[r.cd_estacao] = min(positions.get(r.cd_estacao, (math.inf, 0)), (r.vl_latitude, r.vl_longitude))
    expected = plain_storms([tuple(r) for r in readings.select("station_code", "date", "total_precipitation").filter("total_precipitation >= 30").collect()], positions)
    assert_same_rows(gauges.storm_tracks(readings, stations).collect(), expected)


def test_two_storms_stay_apart_and_one_crossing_boxes_stays_whole(spark):
    stations = spark.createDataFrame([(f"W{i}", -10.0, -50.0 + i) for i in range(8)] + [("FAR", -10.0, -30.0)], SEED)
    moving = [(f"W{i}", datetime(2020, 1, 1) + timedelta(hours=6 * i), 40.0 + i) for i in range(8)]
    readings = [*moving, ("FAR", datetime(2020, 1, 1), 30.0), ("W0", datetime(2020, 1, 5), 31.0), ("W1", datetime(2020, 1, 5, 6), 29.9)]
    found = sorted(gauges.storm_tracks(spark.createDataFrame(readings, RAIN), stations).collect())
    assert [(r.first_station, r.falls, r.stations, r.peak_mm) for r in found] == [("FAR", 1, 1, 30.0), ("W0", 8, 8, 47.0), ("W0", 1, 1, 31.0)]
    assert (found[1].from_longitude, found[1].to_longitude) == (-50.0, -43.0)


@pytest.mark.parametrize("shape", [0.3, 1.0, 7.5, 80.0])
def test_gamma_distribution(shape):
    """Against the sum of many thin slices of the density."""
    edges = np.linspace(0, 3 * shape + 20, 2_000_001)
    middle = (edges[1:] + edges[:-1]) / 2
    below = np.cumsum(np.exp((shape - 1) * np.log(middle) - middle - math.lgamma(shape))) * (edges[1] - edges[0])
    at = [20_000, 100_000, 700_000, 1_500_000]
    # Between two points, as the density of shapes below 1 has no limit at 0.
    assert np.diff(gauges.gamma_share_below(edges[at], shape)) == pytest.approx(np.diff(below[np.array(at) - 1]), abs=1e-8)


def test_drought_index(spark):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(365 * 10)]
    readings = [("A", datetime(d.year, d.month, d.day), 0.1 if d.year == 2005 else 3.0 + d.year % 3) for d in days if (d.year, d.month) != (2003, 6)]
    found = {r.month: r for r in gauges.drought_index_by_station(spark.createDataFrame(readings, RAIN)).collect()}
    assert date(2000, 2, 1) not in found and date(2003, 7, 1) not in found and date(2003, 9, 1) in found
    assert found[date(2005, 5, 1)].rain_mm == pytest.approx(9.2)
    assert found[date(2005, 5, 1)].spi < -1.5 < 0 < found[date(2006, 5, 1)].spi + 1
    assert np.isnan(gauges.drought_index(np.array([0, 0, 0, 0, 1, 2, 3.0]))).all() and np.isnan(gauges.drought_index(np.ones(9))).all()


def plain_segments(series, penalty):
    best = [(0.0, 0, [])]
    for end in range(1, len(series) + 1):
        options = []
        for start in range(end):
            part = series[start:end]
            cost, count, cuts = best[start]
            options.append((cost + ((part - part.mean()) ** 2).sum() + penalty, count + 1, [*cuts, (start, end)]))
        best.append(min(options))
    return best[-1][2]


def test_segments_match_all_cuts():
    rng = np.random.default_rng(7)
    for n in (1, 2, 30, 90):
        series = rng.normal(size=n) + np.repeat(rng.normal(size=(n + 9) // 10) * 2, 10)[:n]
        for penalty in (0.5, 5.0, 50.0):
            assert sensor_checks.segments(series, penalty) == plain_segments(series, penalty)


def test_a_shifted_thermometer_is_dated_to_its_month(spark):
    stations = spark.createDataFrame([(c, float(i), 0.0) for i, c in enumerate("ABCDEFG")], SEED)
    rng = np.random.default_rng(8)
    readings = []
    for month in range(60):
        when = datetime(2015 + month // 12, month % 12 + 1, 3)
        season = 20 + 5 * math.cos(month / 6 * math.pi)
        readings += [(c, when, season + float(rng.normal()) * 0.1 + (2.0 if c == "A" and month >= 37 else 0.0)) for c in "ABCDEFG"]
        readings += [("A", when, -9999.0), ("B", when + timedelta(1), None)]
    table = spark.createDataFrame(readings, "station_code string, date timestamp_ntz, dry_bulb_air_temperature double")
    found = sorted(r for r in sensor_checks.sensor_drift_breaks(table, stations).collect() if r.station_code == "A")
    assert [(r.first_month, r.months) for r in found] == [(date(2015, 1, 1), 37), (date(2018, 2, 1), 23)]
    assert found[1].offset_c - found[0].offset_c == pytest.approx(2.0, abs=0.1)


def test_clock_three_hours_ahead(spark):
    stations = spark.createDataFrame([("A", 0.0, -45.0), ("B", 0.0, -45.0)], SEED)
    sun = lambda hour: max(0.0, math.cos((hour - 15) / 12 * math.pi)) * 1000
    hours = [datetime(2020, 1, 1) + timedelta(hours=h) for h in range(48)]
    readings = [(2020, "A", h, sun(h.hour)) for h in hours] * 2 + [(2020, "B", h + timedelta(hours=3), sun(h.hour)) for h in hours]
    table = spark.createDataFrame(readings, "archive_year int, station_code string, date timestamp_ntz, solar_radiation double")
    found = {r.station_code: r for r in sensor_checks.clock_shift_by_station(table, stations).collect()}
    assert found["A"].shift_hours == pytest.approx(0, abs=1e-9) and found["A"].readings == 48
    assert found["B"].shift_hours == pytest.approx(3)
