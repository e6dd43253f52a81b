"""The dimensional models: station dimension, calendar of observed dates, wide fact table.

The fact is a star join of the readings (large) with two small dimensions. Both
dimensions have a structural size bound (one row per listed station, one row per observed
day), so they are broadcast after a size check and the readings are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.expressions import (
    extract_month,
    extract_year,
    parse_start_date,
    season_of_date,
    sentinel_to_null,
    state_region,
    station_status,
    timestamp_to_date,
)
from pluvio.schemas import (
    CALENDAR_COLUMNS,
    FACT_COLUMNS,
    FACT_MEASURES,
    PROJECTED_READING_COLUMNS,
    READING_COLUMNS,
    STATION_COLUMNS,
)
from pluvio.session import bounded_broadcast


def all_data(lake: DataFrame) -> DataFrame:
    """Every raw reading with its 19 reading columns (the archive year is left out)."""
    return lake.select(*READING_COLUMNS)


def project_stations(seed: DataFrame) -> DataFrame:
    """The eight station-list columns the models use, under English names, values unchanged."""
    return seed.select(
        F.col("dc_nome").alias("station_name"),
        F.col("cd_estacao").alias("station_code"),
        F.col("cd_situacao").alias("situation"),
        F.col("sg_estado").alias("brazil_state"),
        F.col("vl_latitude").alias("latitude"),
        F.col("vl_longitude").alias("longitude"),
        F.col("vl_altitude").alias("altitude_in_meters"),
        F.col("dt_inicio_operacao").alias("start_text"),
    )


def weather_stations(seed: DataFrame) -> DataFrame:
    """Station dimension: English status, macro-region and parsed start date, one row per seed row."""
    p = project_stations(seed)
    return p.select(
        "station_name",
        "station_code",
        station_status("situation").alias("status"),
        "brazil_state",
        state_region("brazil_state").alias("brazil_region"),
        "latitude",
        "longitude",
        "altitude_in_meters",
        parse_start_date("start_text").alias("start_date"),
    )


def with_calendar_attributes(df: DataFrame, date_col: str = "calendar_date") -> DataFrame:
    """Add month, year and season of a date column (the calendar's derived attributes)."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "calendar_month": extract_month(d),
            "calendar_year": extract_year(d),
            "year_seasson": season_of_date(d),
        }
    )


def distinct_dates(readings: DataFrame) -> DataFrame:
    """Each distinct observed reading date (UTC date part) with its month and year.

    The distinct runs as a partial aggregate on every scan task before the shuffle, so
    only one row per day and task crosses the network.
    """
    dates = readings.select(timestamp_to_date("date").alias("calendar_date")).distinct()
    return dates.select(
        "calendar_date",
        extract_month("calendar_date").alias("calendar_month"),
        extract_year("calendar_date").alias("calendar_year"),
    )


def season_of_observed_dates(readings: DataFrame) -> DataFrame:
    """Each distinct observed reading date with its southern-hemisphere season."""
    dates = readings.select(timestamp_to_date("date").alias("calendar_date")).distinct()
    return dates.select("calendar_date", season_of_date("calendar_date").alias("year_seasson"))


def dim_calendar(readings: DataFrame) -> DataFrame:
    """Calendar of observed dates: date, month, year and season; dates with no reading are absent."""
    return distinct_dates(readings).withColumn("year_seasson", season_of_date("calendar_date")).select(
        *CALENDAR_COLUMNS
    )


def project_readings(readings: DataFrame) -> DataFrame:
    """Code, time, date and the four fact measures, with failure sentinels turned into NULL."""
    return readings.select(
        "station_code",
        F.col("date").alias("date_time"),
        timestamp_to_date("date").alias("calendar_date"),
        *[sentinel_to_null(m).alias(m) for m in FACT_MEASURES],
    )


def join_stations(projected: DataFrame, stations: DataFrame) -> DataFrame:
    """Attach station attributes by exact code: unknown codes vanish, repeated codes multiply."""
    dim = bounded_broadcast(stations.select(*[c for c in STATION_COLUMNS if c != "start_date"]))
    joined = projected.join(dim, on="station_code", how="inner")
    return joined.select(*PROJECTED_READING_COLUMNS, *[c for c in STATION_COLUMNS if c not in ("station_code", "start_date")])


def join_calendar(projected: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach month, year and season through the calendar of observed dates (inner join)."""
    dim = bounded_broadcast(calendar.select(*CALENDAR_COLUMNS))
    return projected.join(dim, on="calendar_date", how="inner")


def fact_weather_logs(readings: DataFrame, stations: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """The wide fact table: every reading of a known station, four measures, station and calendar attributes.

    With a stored ``calendar`` the calendar attributes come from joining it (as the model
    build does, after storing ``dim_calendar``). Without one they are computed from the
    reading's own date with the same expressions the calendar uses. The calendar holds
    every observed date exactly once, so both give the same rows; the second form saves a
    scan and a join for ad-hoc analyses.
    """
    with_stations = join_stations(project_readings(readings), stations)
    if calendar is None:
        fact = with_calendar_attributes(with_stations)
    else:
        fact = join_calendar(with_stations, calendar)
    return fact.select(*FACT_COLUMNS)
