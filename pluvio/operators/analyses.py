"""Dashboard analyses over the fact table.

Every analysis is a grouped aggregate planned as pruned scan -> partial aggregate ->
shuffle -> final aggregate; rankings apply a window only after the aggregate has reduced
the data to one row per group. Sums use fixed-point integer partials (``exact_sum``), so
totals do not depend on partitioning. Every fact row counts: readings copied in the lake
and station codes listed twice in the station list count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.expressions import (
    exact_mean,
    exact_sum,
    plausible_rain,
    plausible_temperature,
    scaled_units,
    truncate_to_hour,
    units_to_value,
)

MONTH_PERIOD: tuple[str, ...] = ("calendar_year", "calendar_month")

# Lowest physically possible air temperature; anything lower is a failure code.
LOWEST_TEMPERATURE = -60.0


def rain_by_state_year(fact: DataFrame) -> DataFrame:
    """Total rain per state (as written, NULL a group of its own) and calendar year."""
    return fact.groupBy("brazil_state", "calendar_year").agg(exact_sum("total_precipitation").alias("rain_mm"))


def summer_rain_by_year(fact: DataFrame, end_year: int, years_back: int = 10) -> DataFrame:
    """Summer rain of each calendar year from ``end_year - years_back`` to ``end_year``.

    A year's summer is its own 1 Jan to 20 Mar plus 21 to 31 Dec. The year filter is a
    plain range on ``calendar_year``, so it prunes year partitions of a stored fact.
    """
    summer = fact.filter(
        (F.col("year_seasson") == "Summer") & F.col("calendar_year").between(end_year - years_back, end_year)
    )
    return summer.groupBy("calendar_year").agg(exact_sum("total_precipitation").alias("rain_mm"))


def rain_by_region(fact: DataFrame) -> DataFrame:
    """Rain per macro-region and the region's share of all rain.

    The share divides by the total over the (at most six) aggregated region rows, so the
    window runs on a handful of rows after the shuffle.
    """
    per_region = fact.groupBy("brazil_region").agg(exact_sum("total_precipitation").alias("rain_mm"))
    total = F.sum("rain_mm").over(Window.partitionBy())
    share = F.when((total != 0) & F.col("rain_mm").isNotNull(), F.col("rain_mm") / total)
    return per_region.select("brazil_region", "rain_mm", share.alias("rain_share"))


def rain_by_year_season(fact: DataFrame, by_state: bool = False) -> DataFrame:
    """Rain per calendar year and season, optionally per state too."""
    keys = ["calendar_year", "year_seasson"] + (["brazil_state"] if by_state else [])
    return fact.groupBy(*keys).agg(exact_sum("total_precipitation").alias("rain_mm"))


def temperature_by_state(fact: DataFrame) -> DataFrame:
    """Mean dry-bulb temperature, lowest minimum and highest maximum per state."""
    return fact.groupBy("brazil_state").agg(
        exact_mean("dry_bulb_air_temperature").alias("avg_temp"),
        F.min("min_air_temp_dry_bulb").alias("min_temp"),
        F.max("max_air_temp_dry_bulb").alias("max_temp"),
    )


def _extreme_station(fact: DataFrame, measure: str, out: str, highest: bool, by: Sequence[str]) -> DataFrame:
    by = list(by)
    agg = F.max if highest else F.min
    per_station = fact.groupBy(*by, "station_code", "station_name").agg(agg(measure).alias(out))
    per_station = per_station.filter(F.col(out).isNotNull())
    best = agg(out).over(Window.partitionBy(*by))
    return (
        per_station.withColumn("_best", best)
        .filter(F.col(out) == F.col("_best"))
        .select(*by, "station_code", "station_name", out)
    )


def hottest_station_by_month(fact: DataFrame, by: Sequence[str] = MONTH_PERIOD) -> DataFrame:
    """Per period, every station (and name) whose highest ``max_air_temp_dry_bulb`` is the period's highest.

    Ties all appear; a period whose values are all NULL has no row.
    """
    return _extreme_station(fact, "max_air_temp_dry_bulb", "max_temp", True, by)


def coldest_station_by_month(fact: DataFrame, by: Sequence[str] = MONTH_PERIOD) -> DataFrame:
    """Per period, every station (and name) whose lowest ``min_air_temp_dry_bulb`` is the period's lowest."""
    return _extreme_station(fact, "min_air_temp_dry_bulb", "min_temp", False, by)


def rain_by_station_month(fact: DataFrame) -> DataFrame:
    """Monthly rain total, fact-row count and non-NULL rain count per station."""
    return fact.groupBy("station_code", "calendar_year", "calendar_month").agg(
        exact_sum("total_precipitation").alias("rain_mm"),
        F.count(F.lit(1)).alias("readings"),
        F.count("total_precipitation").alias("rain_readings"),
    )


def rainiest_station_by_year(fact: DataFrame) -> DataFrame:
    """Per calendar year, every station whose rain total, rounded to 0.1 mm, is the year's largest.

    Stations whose rain values are all NULL take no part. The state is one of the
    station's listed states (the smallest, for a code listed with several).
    """
    per_station = (
        fact.groupBy("calendar_year", "station_code")
        .agg(exact_sum("total_precipitation").alias("rain_mm"), F.min("brazil_state").alias("brazil_state"))
        .filter(F.col("rain_mm").isNotNull())
    )
    rounded = F.round("rain_mm", 1)
    best = F.max(rounded).over(Window.partitionBy("calendar_year"))
    return (
        per_station.withColumn("_best", best)
        .filter(rounded == F.col("_best"))
        .select("calendar_year", "station_code", "brazil_state", "rain_mm")
    )


def daily_rain_by_state(fact: DataFrame) -> DataFrame:
    """Daily rain total and number of reporting stations per state.

    Two aggregation levels: per (state, day, station) first, which also makes the station
    count a plain count instead of a distinct aggregate; then per (state, day).
    """
    per_station = fact.groupBy("brazil_state", "calendar_date", "station_code").agg(
        F.sum(scaled_units("total_precipitation")).alias("_units")
    )
    return per_station.groupBy("brazil_state", "calendar_date").agg(
        units_to_value(F.sum("_units")).alias("rain_mm"),
        F.count(F.lit(1)).alias("stations"),
    )


def rain_anomaly_by_state_month(fact: DataFrame) -> DataFrame:
    """Each state-month's rain against the mean rain of the same calendar month in that state.

    ``month_mean_mm`` averages the state's totals for that calendar month over every year
    present; values that cannot be rain are left out; ``anomaly_mm`` is the difference and ``anomaly_ratio`` the total over the mean
    (NULL when the mean is zero or NULL). The window sees one row per year, never readings.
    """
    monthly = fact.groupBy("brazil_state", "calendar_year", "calendar_month").agg(
        exact_sum(plausible_rain("total_precipitation")).alias("rain_mm")
    )
    mean = F.avg("rain_mm").over(Window.partitionBy("brazil_state", "calendar_month"))
    with_mean = monthly.withColumn("month_mean_mm", mean)
    return with_mean.select(
        "brazil_state",
        "calendar_year",
        "calendar_month",
        "rain_mm",
        "month_mean_mm",
        (F.col("rain_mm") - F.col("month_mean_mm")).alias("anomaly_mm"),
        F.when(F.col("month_mean_mm") != 0, F.col("rain_mm") / F.col("month_mean_mm")).alias("anomaly_ratio"),
    )


def hourly_rain_profile_by_region(fact: DataFrame) -> DataFrame:
    """Mean rain per reading for each macro-region and UTC hour of day, and the share of wet readings.

    Shows when in the day rain falls. ``wet_share`` counts readings with rain above zero
    among those with a rain value that can occur (NULL where there is none).
    """
    rain = plausible_rain("total_precipitation")
    return fact.groupBy("brazil_region", F.hour("date_time").alias("hour_utc")).agg(
        exact_mean(rain).alias("mean_rain_mm"),
        F.count(rain).alias("rain_readings"),
        F.try_divide(F.count(F.when(rain > 0, 1)), F.count(rain)).alias("wet_share"),
    )


def station_temperature_trend(fact: DataFrame, min_years: int = 2) -> DataFrame:
    """Per station, the least-squares change of yearly mean dry-bulb temperature per year.

    Yearly means come first (one row per station-year), then the slope over the station's
    years from the usual sums; stations with fewer than ``min_years`` years have no row.
    Values that cannot be air temperatures are left out.
    """
    yearly = fact.groupBy("station_code", "calendar_year").agg(
        exact_mean(plausible_temperature("dry_bulb_air_temperature")).alias("_mean")
    ).filter(F.col("_mean").isNotNull())
    x = F.col("calendar_year").cast("double")
    y = F.col("_mean")
    sums = yearly.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("years"),
        F.sum(x).alias("_sx"),
        F.sum(y).alias("_sy"),
        F.sum(x * x).alias("_sxx"),
        F.sum(x * y).alias("_sxy"),
        F.min("calendar_year").alias("first_year"),
        F.max("calendar_year").alias("last_year"),
    )
    n = F.col("years")
    slope = F.try_divide(n * F.col("_sxy") - F.col("_sx") * F.col("_sy"), n * F.col("_sxx") - F.col("_sx") * F.col("_sx"))
    return sums.filter(n >= min_years).select(
        "station_code", "first_year", "last_year", "years", slope.alias("temp_change_per_year")
    )


def frost_hours_by_state_year(fact: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Readings whose hourly minimum temperature is at or below ``threshold`` per state and year.

    ``frost_readings`` counts such fact rows, ``stations`` the distinct stations with one,
    and ``coldest`` is the lowest minimum among them. Values below -60 °C are not
    temperatures (a surviving -9000 failure code, for example) and are left out. States and
    years without frost have no row. Stations are counted by first reducing to one row per
    (state, year, station).
    """
    frost = fact.filter(F.col("min_air_temp_dry_bulb").between(LOWEST_TEMPERATURE, threshold))
    per_station = frost.groupBy("brazil_state", "calendar_year", "station_code").agg(
        F.count(F.lit(1)).alias("_n"), F.min("min_air_temp_dry_bulb").alias("_coldest")
    )
    return per_station.groupBy("brazil_state", "calendar_year").agg(
        F.sum("_n").alias("frost_readings"),
        F.count(F.lit(1)).alias("stations"),
        F.min("_coldest").alias("coldest"),
    )


def heavy_rain_events(fact: DataFrame, threshold_mm: float = 20.0, hours_around: int = 3) -> DataFrame:
    """Station-hours with at least ``threshold_mm`` of rain and the rain of the hours around them.

    Every reading counts once: copies, and the rows of a station that is listed twice, are
    folded first. Of different readings of one station and time, the one with most rain
    counts. Values that cannot be rain are left out. Readings are then summed per station
    and UTC hour. Each event hour is expanded to the
    ``2 * hours_around + 1`` hours centred on it, which are joined back to the hourly totals
    on (station, hour): an equi-join keyed by hour, so a station with very many readings is
    spread over many tasks instead of forming one window partition. ``window_rain_mm`` sums
    the hourly totals found in that span.
    """
    readings = fact.groupBy("station_code", "date_time").agg(
        F.max(scaled_units(plausible_rain("total_precipitation"))).alias("_units"),
        F.min("brazil_state").alias("brazil_state"),
    )
    hourly = readings.groupBy("station_code", truncate_to_hour("date_time").alias("hour")).agg(
        F.sum("_units").alias("_units"), F.min("brazil_state").alias("brazil_state")
    )
    events = hourly.filter(units_to_value("_units") >= threshold_mm)
    offsets = F.sequence(F.lit(-hours_around), F.lit(hours_around))
    spans = events.select(
        "station_code",
        "brazil_state",
        F.col("hour").alias("event_hour"),
        units_to_value("_units").alias("rain_mm"),
        F.explode(offsets).alias("_offset"),
    ).withColumn("hour", F.col("event_hour") + F.make_dt_interval(hours=F.col("_offset")))
    around = spans.join(hourly.select("station_code", "hour", F.col("_units").alias("_around")), ["station_code", "hour"])
    return around.groupBy("station_code", "brazil_state", "event_hour", "rain_mm").agg(
        units_to_value(F.sum("_around")).alias("window_rain_mm")
    )


def cold_hours_by_state_year(readings: DataFrame, station_seed: DataFrame, share: float = 0.02) -> DataFrame:
    """Hours that are unusually cold for their station, per state and year.

    An hour of a station has its lowest minimum temperature, once however many readings there
    are. It is cold if that is at or below the station's threshold: the smallest of its values
    that at least ``share`` of them do not exceed. So warm regions have cold hours too, where
    frost never occurs. A station counts in every state it is listed under.
    """
    lowest = F.col("min_air_temp_dry_bulb")
    usable = readings.filter((lowest > -9000) & (lowest < float("inf")))
    hours = usable.groupBy("station_code", truncate_to_hour("date").alias("hour")).agg(F.min(lowest).alias("lowest"))
    limit = F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY lowest)")
    cold = hours.join(hours.groupBy("station_code").agg(limit.alias("limit")), "station_code").filter("lowest <= limit")
    per_station = cold.groupBy("station_code", F.year("hour").alias("calendar_year")).agg(
        F.count(F.lit(1)).alias("n"), F.min("lowest").alias("coldest")
    )
    states = station_seed.select(F.col("cd_estacao").alias("station_code"), F.col("sg_estado").alias("brazil_state")).distinct()
    return per_station.join(states, "station_code").groupBy("brazil_state", "calendar_year").agg(
        F.sum("n").alias("cold_hours"), F.count(F.lit(1)).alias("stations"), F.min("coldest").alias("coldest")
    )
