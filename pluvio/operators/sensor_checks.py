"""Faults that show only in long series: thermometers that shifted against their neighbours, clocks that are not on UTC."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.operators.neighbourhood import station_positions, with_nearest
from pluvio.schemas import SENTINEL_BOUND
from pluvio.session import bounded_broadcast

HOURS = 24


def segments(series: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut ``series`` so that the squared deviations from each segment's mean, plus ``penalty`` per segment, are least.

    Starts that already cost more than the best cut so far can never win again and are dropped. Of equally good cuts, one with the fewest
    segments is taken.
    """
    series = series - series.mean()
    total, squares = np.append(0, np.cumsum(series)), np.append(0, np.cumsum(series**2))
    best, previous, starts = [(-penalty, 0)], [0], np.array([0])
    for end in range(1, len(series) + 1):
        within = np.maximum(squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts), 0)
        costs = [(best[s][0] + w + penalty, best[s][1] + 1, s) for s, w in zip(starts, within)]
        cost, count, start = min(costs)
        best.append((cost, count))
        previous.append(start)
        open_cost = np.array([c - penalty for c, _, _ in costs])
        starts = np.append(starts[open_cost <= cost + 1e-9 * (1 + abs(cost))], end)
    cuts, end = [], len(series)
    while end:
        cuts.append((previous[end], end))
        end = previous[end]
    return cuts[::-1]


def sensor_drift_breaks(readings: DataFrame, station_list: DataFrame, neighbours: int = 5, min_months: int = 24) -> DataFrame:
    """Spans of months in which a station's temperature keeps the same difference from the nearest stations.

    A month's value is the mean of its usable temperatures, equal ones of one time counted once; its difference is that from the mean of the
    nearest stations with a value in that month. A change of ``offset_c`` between two spans is a shift of the sensor. Stations with fewer than
    ``min_months`` differences are left out.
    """
    value = F.col("dry_bulb_air_temperature")
    usable = readings.filter((value > SENTINEL_BOUND) & (value < math.inf)).select("station_code", "date", value.alias("value")).distinct()
    months = usable.groupBy("station_code", F.trunc(F.to_date("date"), "month").alias("month")).agg(F.avg("value").alias("value"))
    placed = months.join(bounded_broadcast(station_positions(station_list)), "station_code").withColumn("wanted", F.lit(True))
    around = F.aggregate("nearest", F.lit(0.0), lambda total, x: total + x["value"]) / F.size("nearest")
    differences = with_nearest(placed, "month", neighbours).filter(F.size("nearest") > 0)
    differences = differences.select("station_code", "month", (F.col("value") - around).alias("difference"))

    def cut(months: pd.DataFrame) -> pd.DataFrame:
        """One station's months: a few hundred at most."""
        months = months.sort_values("month", ignore_index=True)
        series, n = months["difference"].to_numpy(), len(months)
        rows = []
        if n >= min_months:
            noise = (np.diff(series) ** 2).sum() / (2 * (n - 1))
            for start, end in segments(series, 3 * noise * math.log(n)) if noise else [(0, n)]:
                rows.append((months["station_code"][0], months["month"][start], months["month"][end - 1], end - start, series[start:end].mean()))
        return pd.DataFrame(rows, columns=["station_code", "first_month", "last_month", "months", "offset_c"])

    return differences.groupBy("station_code").applyInPandas(cut, "station_code string, first_month date, last_month date, months int, offset_c double")


def clock_shift_by_station(readings: DataFrame, station_list: DataFrame) -> DataFrame:
    """Per station and archive year, by how many hours its clock is ahead of UTC, judged by when the sun stands highest.

    The sun's noon is the circular mean of the hours, each weighted by its mean radiation; in UTC it should be 12 less a fifteenth of the
    longitude. The shift lies between -12 (included) and 12. A station moved on by three hours shows three more.
    """
    value = F.col("solar_radiation")
    usable = readings.filter((value >= 0) & (value < math.inf)).select("archive_year", "station_code", "date", value.alias("value")).distinct()
    hours = usable.groupBy("archive_year", "station_code", F.hour("date").alias("hour")).agg(F.avg("value").alias("weight"), F.count("*").alias("n"))
    angle = F.col("hour") * (2 * math.pi / HOURS)
    sums = hours.groupBy("archive_year", "station_code").agg(
        F.sum("n").alias("readings"),
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.sin(angle)).alias("up"),
        F.sum(F.col("weight") * F.cos(angle)).alias("right"),
    )
    noon = F.atan2("up", "right") * (HOURS / (2 * math.pi))
    shift = F.pmod(noon - (12 - F.col("longitude") / 15) + 12, F.lit(float(HOURS))) - 12
    placed = sums.filter(F.col("weight") > 0).join(bounded_broadcast(station_positions(station_list)), "station_code")
    return placed.select("archive_year", "station_code", "readings", shift.alias("shift_hours"))
