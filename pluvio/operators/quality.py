"""Lake and station-list diagnostics: the data problems that change what the fact holds.

Each check aggregates before it joins or ranks. Distinct counts are planned as two plain
aggregations (first to the distinct rows, then to the group), so a station holding a large
share of the readings is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.functions.expressions import hours_in_month, timestamp_to_date, truncate_to_hour
from pluvio.schemas import LAKE_COLUMNS, MEASURES, SENTINEL_BOUND
from pluvio.session import bounded_broadcast


def unknown_station_readings(readings: DataFrame, seed: DataFrame) -> DataFrame:
    """Reading codes absent from the station list (exact text), with row counts and date span.

    The readings are reduced to one row per code before the anti join, so the join sees
    only as many rows as there are distinct codes.
    """
    per_code = readings.groupBy("station_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = seed.select(F.col("cd_estacao").alias("station_code")).distinct()
    return per_code.join(bounded_broadcast(listed), "station_code", "left_anti")


def silent_stations(readings: DataFrame, seed: DataFrame) -> DataFrame:
    """Listed station codes that no reading carries, with their number of station-list rows."""
    listed = seed.groupBy(F.col("cd_estacao").alias("station_code")).agg(F.count(F.lit(1)).alias("seed_rows"))
    reporting = readings.select("station_code").distinct()
    return listed.join(reporting, "station_code", "left_anti")


def duplicate_seed_codes(seed: DataFrame) -> DataFrame:
    """Station codes listed more than once, with the number of rows and of distinct names."""
    per_name = seed.groupBy("cd_estacao", "dc_nome").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_name.groupBy(F.col("cd_estacao").alias("station_code"))
        .agg(F.sum("_rows").alias("seed_rows"), F.count("dc_nome").alias("names"))
        .filter(F.col("seed_rows") >= 2)
    )


def cross_file_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Whole-row copies per station and archive year (rows, distinct rows, copies).

    Grouping by the full row first spreads a busy station over many tasks (its rows differ
    in time and values), then a second aggregate folds the row groups per station-year.
    """
    per_row = readings.groupBy(*LAKE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("station_code", "archive_year")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("copies", F.col("rows") - F.col("distinct_rows"))
        .filter(F.col("copies") > 0)
    )


def conflicting_hour_readings(readings: DataFrame) -> DataFrame:
    """Station timestamps carrying two or more different readings (whole-row copies alone do not count)."""
    per_variant = readings.groupBy("station_code", "date", *MEASURES).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_variant.groupBy("station_code", "date")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"))
        .filter(F.col("variants") >= 2)
    )


def late_year_readings(readings: DataFrame) -> DataFrame:
    """Readings stored under an archive year other than their own calendar year."""
    with_year = readings.select("archive_year", F.year("date").alias("calendar_year"))
    return (
        with_year.filter(F.col("calendar_year") != F.col("archive_year"))
        .groupBy("archive_year", "calendar_year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def sentinel_counts_by_year(readings: DataFrame) -> DataFrame:
    """Failure sentinels (values below -9000) per measure and archive year, with their share.

    One aggregation computes all 17 counts per year; the result is then unpivoted to one
    row per measure.
    """
    counts = readings.groupBy("archive_year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col(m) < SENTINEL_BOUND, 1)).alias(m) for m in MEASURES],
    )
    long = counts.unpivot(["archive_year", "rows"], list(MEASURES), "column_name", "sentinels")
    return long.select(
        "archive_year",
        "column_name",
        "rows",
        F.col("sentinels").cast("long").alias("sentinels"),
        (F.col("sentinels") / F.col("rows")).alias("share"),
    )


def station_hourly_coverage(readings: DataFrame) -> DataFrame:
    """Share of each month's hours in which a station has at least one reading."""
    hours = readings.select("station_code", truncate_to_hour("date").alias("_hour")).distinct()
    per_month = hours.groupBy(
        "station_code",
        F.year("_hour").alias("calendar_year"),
        F.month("_hour").alias("calendar_month"),
    ).agg(F.count(F.lit(1)).alias("hours"))
    month_hours = hours_in_month("calendar_year", "calendar_month")
    return per_month.select(
        "station_code",
        "calendar_year",
        "calendar_month",
        "hours",
        month_hours.alias("hours_in_month"),
        (F.col("hours") / month_hours).alias("coverage"),
    )


def dry_runs(readings: DataFrame) -> DataFrame:
    """Every maximal run of consecutive dry days per station: start, end and length.

    A station-day is dry when it has a usable rain value (not below -9000) and every usable
    value that day is 0. Runs are found with the gaps-and-islands rule: over a station's
    dry days in date order, ``date - row_number`` is constant within a run of consecutive
    days. The window sees one row per station-day, never the raw readings.
    """
    rain = F.col("total_precipitation")
    usable = F.when(~(rain < SENTINEL_BOUND), rain)
    days = readings.groupBy("station_code", timestamp_to_date("date").alias("day")).agg(
        F.count(usable).alias("_usable"),
        F.max(F.abs(usable)).alias("_wettest"),
    )
    dry = days.filter((F.col("_usable") > 0) & (F.col("_wettest") == 0)).select("station_code", "day")
    order = Window.partitionBy("station_code").orderBy("day")
    islands = dry.withColumn("_island", F.date_sub("day", F.row_number().over(order)))
    return islands.groupBy("station_code", "_island").agg(
        F.count(F.lit(1)).cast("int").alias("run_days"),
        F.min("day").alias("run_start"),
        F.max("day").alias("run_end"),
    ).drop("_island")


def dry_spell_runs(readings: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days per station (the earliest such run on ties)."""
    runs = dry_runs(readings)
    best = Window.partitionBy("station_code").orderBy(F.desc("run_days"), F.asc("run_start"))
    return (
        runs.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select("station_code", F.col("run_days").alias("longest_days"), "run_start", "run_end")
    )


def dry_season_onset_by_station(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Per station and year, the first date that starts a run of at least ``min_days`` dry days.

    A run belongs to the year it starts in; ``run_days`` is that run's length. Stations
    and years without such a run have no row.
    """
    long_runs = dry_runs(readings).filter(F.col("run_days") >= min_days)
    first = long_runs.groupBy("station_code", F.year("run_start").alias("calendar_year")).agg(
        F.min_by(F.struct("run_start", "run_days"), "run_start").alias("_first")
    )
    return first.select(
        "station_code",
        "calendar_year",
        F.col("_first.run_start").alias("onset_date"),
        F.col("_first.run_days").alias("run_days"),
    )
