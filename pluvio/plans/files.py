"""Station-file jobs: from the table of archive members to parsed, cleaned readings.

Each job takes ``(spark, tables_dir)`` and reads ``station_files`` (one row per archive
member, with its raw bytes). The per-line jobs expose one parsing step each, keyed by
``(archive_name, member_path, line_number)``, which is how a data team traces a reading
back to its source line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.expressions import strip_utc_suffix
from pluvio.operators import cleaning
from pluvio.schemas import CAST_MEASURES, FILE_COLUMNS, LINE_KEY, MEASURES, MEMBER_KEY
from pluvio.session import read_table
from pluvio.sources import archives
from pluvio.sources.station_files import (
    header_positions,
    raw_lines,
    with_member_layout,
    with_parsed_values,
    with_raw_fields,
)

ARCHIVE_START_YEAR = 2013
ARCHIVE_END_YEAR = 2023


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_files")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines(archives.station_csv_members(_files(spark, tables_dir)), fold_copies=True)


def archive_year_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives of 2013 to 2023 with their distinct members and total bytes."""
    return archives.archive_year_scan(_files(spark, tables_dir), ARCHIVE_START_YEAR, ARCHIVE_END_YEAR)


def archive_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member the year-folder rule keeps, any file type."""
    return archives.archive_members(_files(spark, tables_dir))


def station_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station CSV files to parse."""
    return archives.station_file_list(_files(spark, tables_dir))


def station_code_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station file's code from line 4 of its preamble."""
    members = with_member_layout(archives.station_csv_members(_files(spark, tables_dir)))
    return members.select(*MEMBER_KEY, "station_code").distinct()


def translate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 19 header fields of each station file and their English column names."""
    return header_positions(archives.station_csv_members(_files(spark, tables_dir)))


def station_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading line as 19 raw text fields."""
    return with_raw_fields(_lines(spark, tables_dir)).select(*LINE_KEY, "fields")


def tag_station_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading line with its file's station code."""
    return _lines(spark, tables_dir).select(*LINE_KEY, "station_code")


def strip_utc_suffix_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading line's time field without the `` UTC`` suffix."""
    fielded = with_raw_fields(_lines(spark, tables_dir))
    return fielded.select(*LINE_KEY, strip_utc_suffix("raw_time").alias("time_text"))


def assemble_timestamp_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading line's date and time combined into one UTC timestamp."""
    return with_parsed_values(_lines(spark, tables_dir)).select(*LINE_KEY, "date")


def parse_decimal_comma_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every measure of every reading line as a double, one row per line and measure."""
    parsed = with_parsed_values(_lines(spark, tables_dir)).select(*LINE_KEY, *MEASURES)
    return parsed.unpivot(list(LINE_KEY), list(MEASURES), "column_name", "value")


def cast_measures_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading line's humidity measures and wind direction as doubles."""
    return with_parsed_values(_lines(spark, tables_dir)).select(*LINE_KEY, *CAST_MEASURES)


def drop_failed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines whose rain value is not the failure sentinel."""
    parsed = with_parsed_values(_lines(spark, tables_dir))
    return cleaning.drop_failed_readings(parsed).select(*LINE_KEY)


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines whose date, time and 17 measure fields are all non-empty."""
    fielded = with_raw_fields(_lines(spark, tables_dir))
    present = None
    for c in FILE_COLUMNS:
        cond = F.coalesce(F.trim(F.col(f"raw_{c}")) != "", F.lit(False))
        present = cond if present is None else present & cond
    return fielded.filter(present).select(*LINE_KEY)


def dedup_lines_within_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's distinct parsed readings with the number of lines that gave them."""
    parsed = with_parsed_values(_lines(spark, tables_dir))
    return parsed.groupBy(*MEMBER_KEY, *cleaning.READING_VALUES).agg(F.count(F.lit(1)).alias("copies"))


def clean_station_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid readings of every station CSV of every archive."""
    clean = cleaning.clean_station_files(_files(spark, tables_dir))
    return clean.drop("archive_name")


def skip_empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files contributing at least one clean reading, with their counts."""
    return cleaning.files_with_readings(cleaning.clean_station_files(_files(spark, tables_dir)))


def union_station_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings stacked over all files, counted per archive year and station."""
    return cleaning.union_station_frames(cleaning.clean_station_files(_files(spark, tables_dir)))


def ingest_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station file: reading lines and the losses to each cleaning rule."""
    return cleaning.ingest_quality_report(_files(spark, tables_dir))
