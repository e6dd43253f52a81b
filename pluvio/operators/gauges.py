"""Seasons and extremes of the rain gauge network.

Usable rain is a finite value of at least 0. Repeated readings change nothing. Windows see one row per gauge and day, never
the readings themselves.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.expressions import timestamp_to_date
from pluvio.operators.linking import connected_groups
from pluvio.operators.neighbourhood import EARTH_RADIUS_KM, distance_km, station_positions, with_nearest
from pluvio.session import bounded_broadcast

EULER_GAMMA = 0.5772157


def _usable_rain() -> Column:
    rain = F.col("total_precipitation")
    return F.when((rain >= 0) & (rain < F.lit(math.inf)), rain)


def daily_rain(readings: DataFrame) -> DataFrame:
    """``station_code``, ``day`` and ``rain`` of the days with usable rain. Of several readings of one time the largest counts."""
    times = readings.groupBy("station_code", "date").agg(F.max(_usable_rain()).alias("rain")).filter(F.col("rain").isNotNull())
    return times.groupBy("station_code", timestamp_to_date("date").alias("day")).agg(F.sum("rain").alias("rain"))


def first_rain_after_dry_season(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Per station and year, the start of the first dry season and the first wet day after it.

    A dry season is a run of at least ``min_days`` consecutive days with usable rain, all of it 0. It belongs to the year it
    starts in. ``first_rain`` may fall into a later year, and is NULL if no wet day follows.
    """
    days = (
        readings.groupBy("station_code", timestamp_to_date("date").alias("day"))
        .agg(F.max(_usable_rain()).alias("rain"))
        .filter(F.col("rain").isNotNull())
    )
    latest_first = Window.partitionBy("station_code").orderBy(F.desc("day"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    next_rain = days.withColumn("first_rain", F.min(F.when(F.col("rain") > 0, F.col("day"))).over(later))
    # The days of a run share the sum of their date and their place from the latest.
    place = F.row_number().over(latest_first)
    runs = (
        next_rain.filter(F.col("rain") == 0)
        .withColumn("run", F.date_add("day", place))
        .groupBy("station_code", "run")
        .agg(F.min("day").alias("onset"), F.min("first_rain").alias("first_rain"), F.count(F.lit(1)).alias("days"))
        .filter(F.col("days") >= min_days)
    )
    first = runs.groupBy("station_code", F.year("onset").alias("calendar_year")).agg(
        F.min(F.struct("onset", "first_rain")).alias("first")
    )
    return first.select("station_code", "calendar_year", "first.onset", "first.first_rain")


def _return_level(years: int) -> Column:
    """The level exceeded once in so many years, of a Gumbel distribution fitted by moments."""
    reduced = EULER_GAMMA + math.log(math.log(years / (years - 1)))
    return F.col("mean_max") - F.col("deviation") * (math.sqrt(6) / math.pi * reduced)


def design_rain_by_station(readings: DataFrame, min_days: int = 330, min_years: int = 5) -> DataFrame:
    """Daily rain that each gauge exceeds once in 10, 25 and 50 years on average.

    Of several readings of one time the largest counts. Years with fewer than ``min_days`` days of usable rain are left out,
    and so are gauges with fewer than ``min_years`` such years.
    """
    maxima = (
        daily_rain(readings).groupBy("station_code", F.year("day").alias("year"))
        .agg(F.count(F.lit(1)).alias("days"), F.max("rain").alias("rain"))
        .filter(F.col("days") >= min_days)
    )
    fitted = maxima.groupBy("station_code").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.avg("rain").alias("mean_max"),
        F.stddev_samp("rain").alias("deviation"),
    )
    levels = [_return_level(years).alias(f"rain_{years}") for years in (10, 25, 50)]
    return fitted.filter(F.col("years") >= min_years).select("station_code", "years", "mean_max", *levels)


def fill_missing_rain_days(readings: DataFrame, station_list: DataFrame, neighbours: int = 3) -> DataFrame:
    """An estimate for each day without usable rain between a gauge's first and last day with some.

    It is the mean rain of the nearest gauges that reported on that day, weighted by the inverse square of their distance; gauges at the very
    same place alone decide if there are any. Without such gauges the estimate is NULL. Gauges without a position take no part.
    """
    days = daily_rain(readings).join(bounded_broadcast(station_positions(station_list)), "station_code").withColumnRenamed("rain", "value")
    next_day = F.lead("day").over(Window.partitionBy("station_code").orderBy("day"))
    gap = F.filter(F.sequence(F.date_add("day", 1), F.col("next_day")), lambda day: day < F.col("next_day"))
    missing = days.withColumn("next_day", next_day).filter(F.col("next_day") > F.date_add("day", 1)).withColumns(
        {"day": F.explode(gap), "value": F.lit(None).cast("double")}
    )
    searched = days.withColumn("wanted", F.lit(False)).unionByName(missing.drop("next_day").withColumn("wanted", F.lit(True)))
    found = with_nearest(searched, "day", neighbours)

    total = lambda pairs, part: F.aggregate(pairs, F.lit(0.0), lambda sum_, x: sum_ + part(x))
    here = F.filter("nearest", lambda x: x["km"] == 0)
    weight = lambda x: 1 / (x["km"] * x["km"])
    rain = F.when(F.size(here) > 0, total(here, lambda x: x["value"]) / F.size(here)).when(
        F.size("nearest") > 0, total("nearest", lambda x: x["value"] * weight(x)) / total("nearest", weight)
    )
    return found.select(
        "station_code",
        F.col("day").alias("calendar_date"),
        rain.alias("rain_mm"),
        F.size("nearest").alias("neighbours"),
        F.get("nearest", F.lit(0))["km"].alias("nearest_km"),
    )


def gamma_share_below(x: np.ndarray, shape: float) -> np.ndarray:
    """The share of a gamma distribution of scale 1 below each ``x`` > 0: a series for small ``x``, a continued fraction for large ones."""
    front = np.exp(shape * np.log(x) - x - math.lgamma(shape))
    small = np.minimum(x, shape + 1)
    term = total = np.full(len(x), 1 / shape)
    for k in range(1, 10_000):
        term = term * small / (shape + k)
        total = total + term
        if (term < total * 1e-16).all():
            break
    large = np.maximum(x, shape + 1)
    b = large + 1 - shape
    c, d = np.full(len(x), 1e300), 1 / b
    fraction = d
    for k in range(1, 10_000):
        a = -k * (k - shape)
        b = b + 2
        d = 1 / (a * d + b)
        c = b + a / c
        fraction = fraction * c * d
        if (np.abs(c * d - 1) < 1e-15).all():
            break
    return np.where(x < shape + 1, front * total, 1 - front * fraction)


def drought_index(rain: np.ndarray) -> np.ndarray:
    """How far each value is from the usual, in standard deviations of a normal distribution, within 3 either way.

    Zeros have their own share; the others follow a gamma distribution. All are NaN if fewer than four values are above 0 or these are equal.
    """
    wet = rain[rain > 0]
    if len(wet) < 4 or (wet == wet[0]).all():
        return np.full(len(rain), np.nan)
    a = math.log(wet.mean()) - np.log(wet).mean()
    shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
    below = np.zeros(len(rain))
    below[rain > 0] = gamma_share_below(wet * shape / wet.mean(), shape)
    dry = 1 - len(wet) / len(rain)
    normal = NormalDist()
    lowest, highest = normal.cdf(-3), normal.cdf(3)
    return np.array([normal.inv_cdf(min(max(share, lowest), highest)) for share in dry + (1 - dry) * below])


def drought_index_by_station(readings: DataFrame, months: int = 3, min_days: int = 25, min_years: int = 8) -> DataFrame:
    """Each gauge's rain of the last three months, rated against the same months of other years.

    A month counts if it has ``min_days`` days with usable rain, a value if all its months count, a season if it has ``min_years`` values.
    """
    first_day = F.trunc("day", "month")
    complete = daily_rain(readings).groupBy("station_code", first_day.alias("month")).agg(F.sum("rain").alias("rain"), F.count("*").alias("days"))
    latest = Window.partitionBy("station_code").orderBy("month").rowsBetween(1 - months, 0)
    sums = complete.filter(F.col("days") >= min_days).select(
        "station_code", "month", F.sum("rain").over(latest).alias("rain_mm"), F.min("month").over(latest).alias("first"), F.count("*").over(latest).alias("n")
    )
    # Months without a gap between them start as many months before the last one as there are.
    unbroken = sums.filter((F.col("n") == months) & (F.col("first") == F.add_months("month", 1 - months)))

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        """One month of the year of one gauge: a value per year."""
        if len(season) < min_years:
            season = season.iloc[:0]
        return season[["station_code", "month", "rain_mm"]].assign(spi=drought_index(season["rain_mm"].to_numpy()))

    rated = unbroken.withColumn("season", F.month("month")).groupBy("station_code", "season").applyInPandas(rate, "station_code string, month date, rain_mm double, spi double")
    return rated.withColumn("spi", F.nanvl("spi", F.lit(None).cast("double")))


def storm_tracks(readings: DataFrame, station_list: DataFrame, least_mm: float = 30, hours: int = 6, within_km: float = 150) -> DataFrame:
    """Storms: heavy falls of rain joined in space and time, with where and when each began and ended.

    Two falls are linked if they are at most ``hours`` and ``within_km`` apart; a storm is all that links join. Space is cut into cubes and time into
    steps, so small that all falls of one box are linked. So links are needed between boxes only, and no box lists its pairs.
    """
    largest = readings.groupBy("station_code", "date").agg(F.max(_usable_rain()).alias("mm")).filter(F.col("mm") >= least_mm)
    falls = largest.join(bounded_broadcast(station_positions(station_list)), "station_code")

    # The diagonal of a cube is a straight line, a little shorter than the way over ground.
    side = 0.99 * within_km / math.sqrt(3)
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    seconds = F.unix_timestamp(F.col("date").cast("timestamp"))
    box = {"step": F.floor(seconds / (hours * 3600)), **{axis: F.floor(value * (EARTH_RADIUS_KM / side)) for axis, value in place.items()}}
    cells = 2 * math.ceil(EARTH_RADIUS_KM / side) + 8

    def number(step: Column, x: Column, y: Column, z: Column) -> Column:
        return ((step * cells + x + cells // 2) * cells + y + cells // 2) * cells + z + cells // 2

    boxed = falls.withColumns(box).withColumns({"box": number(*map(F.col, box)), "seconds": seconds})
    boxes = boxed.select("box", *box).distinct()
    steps = F.sequence(F.lit(-2), F.lit(2))
    near = boxes.withColumn("to_step", F.explode(F.array(F.lit(0), F.lit(1))))
    for axis in place:
        near = near.withColumn(f"to_{axis}", F.explode(steps))
    near = near.select("box", number(*(F.col(c) + F.col(f"to_{c}") for c in box)).alias("other")).filter((F.col("box") != F.col("other")))
    near = near.join(boxes.select(F.col("box").alias("other")), "other")

    one = boxed.select("box", "seconds", "latitude", "longitude")
    two = boxed.select(F.col("box").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("seconds", "latitude", "longitude")))
    close = (F.abs(F.col("seconds") - F.col("other_seconds")) <= hours * 3600) & (
        distance_km(*map(F.col, ("latitude", "longitude", "other_latitude", "other_longitude")), functions=F) <= within_km
    )
    links = near.join(one, "box").join(two, "other").filter(close).select(F.col("box").alias("a"), F.col("other").alias("b")).distinct()
    storms = boxed.join(connected_groups(links), F.col("box") == F.col("node"), "left").withColumn("storm", F.coalesce("root", "box"))

    times = storms.groupBy("storm", "date").agg(
        F.min("station_code").alias("first_station"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count("*").alias("falls"),
        F.max("mm").alias("peak_mm"),
    )
    moment = F.struct("date", "first_station", "latitude", "longitude")
    tracks = times.groupBy("storm").agg(F.min(moment).alias("start"), F.max(moment).alias("end"), F.sum("falls").alias("falls"), F.max("peak_mm").alias("peak_mm"))
    stations = storms.groupBy("storm", "station_code").count().groupBy("storm").agg(F.count("*").alias("stations"))
    return tracks.join(stations, "storm").select(
        F.col("start.date").alias("started"),
        "start.first_station",
        F.col("end.date").alias("ended"),
        "falls",
        "stations",
        "peak_mm",
        F.col("start.latitude").alias("from_latitude"),
        F.col("start.longitude").alias("from_longitude"),
        F.col("end.latitude").alias("to_latitude"),
        F.col("end.longitude").alias("to_longitude"),
    )
