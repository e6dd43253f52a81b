"""Cleaning station readings and accounting for what the cleaning removes.

Rules, in the order the ingest applies them:

1. a line whose rain value equals the failure sentinel -9999 is dropped (a blank rain
   value passes this rule);
2. within one member, lines equal in time and all 17 parsed values are kept once
   (``1,2`` equals ``1,20``; NULL equals NULL);
3. a line missing its timestamp or any measure is dropped: a blank radiation loses the
   whole line, valid rain included, while a -9999 in the same field does not.

Removing repeated readings also folds the copies of a member that is listed more than once. Equal readings meet in the
task that parses them, so only distinct ones are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.schemas import FAILED_SENSOR, LAKE_COLUMNS, MEASURES, MEMBER_KEY
from pluvio.sources.archives import station_csv_members
from pluvio.sources.station_files import raw_lines, with_parsed_values

READING_VALUES: tuple[str, ...] = ("date", *MEASURES)


def failed_reading() -> Column:
    """True for a reading whose rain value is exactly the failure sentinel."""
    return F.col("total_precipitation").eqNullSafe(F.lit(FAILED_SENSOR))


def complete_reading() -> Column:
    """True for a reading with a timestamp and all 17 measures."""
    cond = F.col("date").isNotNull()
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull()
    return cond


def drop_failed_readings(readings: DataFrame) -> DataFrame:
    """Drop readings whose rain value equals -9999; a missing rain value passes."""
    return readings.filter(~failed_reading())


def drop_incomplete_readings(readings: DataFrame) -> DataFrame:
    """Drop readings missing the timestamp or any of the 17 measures."""
    return readings.filter(complete_reading())


def dedup_within_file(readings: DataFrame, carried: tuple[str, ...] = ("station_code", "archive_year")) -> DataFrame:
    """Keep once the readings of one member equal in time and all 17 values.

    Implemented as a distinct over the member key, the carried per-member columns and the
    reading values, which spreads the readings of a long file over all tasks.
    """
    return readings.select(*MEMBER_KEY, *carried, *READING_VALUES).distinct()


def clean_members(members: DataFrame) -> DataFrame:
    """Station CSV members with their bytes -> valid readings tagged with file and archive year."""
    lines = with_parsed_values(raw_lines(members))
    kept = dedup_within_file(drop_incomplete_readings(drop_failed_readings(lines)))
    return kept.select(
        F.col("member_path").alias("source_file"),
        "station_code",
        *READING_VALUES,
        "archive_year",
        "archive_name",
    )


def clean_station_files(
    station_files: DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    apply_folder_rule: bool = True,
) -> DataFrame:
    """Station CSVs of the selected archives -> valid readings tagged with file and archive year.

    A member path listed more than once counts once. Equal readings of different
    members all stay.
    """
    return clean_members(station_csv_members(station_files, start_year, end_year, apply_folder_rule))


def readings_for_lake(clean: DataFrame) -> DataFrame:
    """Cleaned readings in lake layout (the source file is not stored)."""
    return clean.select(*LAKE_COLUMNS)


def files_with_readings(clean: DataFrame) -> DataFrame:
    """Members that contribute at least one clean reading, with the number they contribute."""
    return clean.groupBy("archive_name", F.col("source_file").alias("member_path"), "station_code").agg(
        F.count(F.lit(1)).alias("kept_readings")
    )


def union_station_frames(clean: DataFrame) -> DataFrame:
    """Stacked clean readings per archive year and station: readings and contributing files.

    A reading found in two members counts twice. Files are counted by first reducing to
    one row per (year, station, member), then counting those rows.
    """
    per_member = clean.groupBy("archive_year", "station_code", "archive_name", "source_file").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_member.groupBy("archive_year", "station_code").agg(
        F.sum("_n").alias("readings"),
        F.count(F.lit(1)).alias("files"),
    )


def ingest_quality_report(station_files: DataFrame, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Per station CSV member: reading lines and how many each cleaning rule removed.

    ``failed`` counts lines with rain -9999; of the rest, ``repeated`` counts lines beyond
    the first of each group equal in time and all 17 values; of the remaining,
    ``incomplete`` counts those missing the time or a measure; ``kept`` is what is left.
    Members with only a header appear with zeros. One pass over the members: each member's
    first line stands in for it, so no second decode and no join is needed.
    """
    members = station_csv_members(station_files, start_year, end_year)
    lines = with_parsed_values(raw_lines(members, keep_member_rows=True, fold_copies=True))
    reading = F.col("is_reading")
    flagged = lines.withColumns(
        {"_failed": reading & failed_reading(), "_complete": reading & complete_reading()}
    )
    groups = flagged.groupBy(*MEMBER_KEY, "station_code", "is_reading", *READING_VALUES, "_failed", "_complete").agg(
        F.count(F.lit(1)).alias("_n")
    )
    counts = groups.groupBy(*MEMBER_KEY, "station_code").agg(
        F.sum(F.when(reading, F.col("_n")).otherwise(0)).alias("lines"),
        F.sum(F.when(F.col("_failed"), F.col("_n")).otherwise(0)).alias("failed"),
        F.sum(F.when(reading & ~F.col("_failed"), F.col("_n") - 1).otherwise(0)).alias("repeated"),
        F.count(F.when(reading & ~F.col("_failed") & ~F.col("_complete"), 1)).alias("incomplete"),
        F.count(F.when(reading & ~F.col("_failed") & F.col("_complete"), 1)).alias("kept"),
    )
    return counts.select(
        *MEMBER_KEY,
        "station_code",
        *[F.col(c).cast("long").alias(c) for c in ("lines", "failed", "repeated", "incomplete", "kept")],
    )
