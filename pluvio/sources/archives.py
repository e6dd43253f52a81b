"""Yearly archives and their members.

The archives arrive as a table of members, one row per file inside ``<year>.zip``, with
the file's raw bytes. Selecting years is a filter on the archive name, which Parquet can
push down to skip row groups. Member-level answers never carry the bytes: they read only
the name columns (and the byte length where asked), so the scan prunes the content column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.functions.expressions import archive_year_of
from pluvio.schemas import MEMBER_KEY


def select_archive_years(station_files: DataFrame, start_year: int | None, end_year: int | None) -> DataFrame:
    """Members of the archives ``<year>.zip`` with ``start_year <= year <= end_year`` (inclusive).

    With both bounds given the filter is an ``IN`` list on ``archive_name``, which reaches
    the Parquet scan as a pushed filter. Members of archives with other names are dropped.
    """
    with_year = station_files.withColumn("archive_year", archive_year_of("archive_name"))
    if start_year is not None and end_year is not None:
        names = [f"{y}.zip" for y in range(start_year, end_year + 1)]
        with_year = with_year.filter(F.col("archive_name").isin(*names))
    elif start_year is not None:
        with_year = with_year.filter(F.col("archive_year") >= start_year)
    elif end_year is not None:
        with_year = with_year.filter(F.col("archive_year") <= end_year)
    return with_year.filter(F.col("archive_year").isNotNull())


def archive_year_scan(station_files: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """One row per archive in the year range: distinct member paths and their total bytes."""
    members = select_archive_years(station_files, start_year, end_year).select(
        "archive_name", "archive_year", "member_path", F.length("content").alias("_bytes")
    )
    distinct_members = members.groupBy("archive_name", "archive_year", "member_path").agg(F.max("_bytes").alias("_bytes"))
    return distinct_members.groupBy("archive_name", "archive_year").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("_bytes").cast("long").alias("bytes"),
    )


def _file_name(path: str = "member_path"):
    return F.element_at(F.split(F.col(path), "/"), -1)


def year_folder_rule(members: DataFrame) -> DataFrame:
    """Keep the members an ingest considers, by each archive's layout.

    If some member path of archive ``<year>.zip`` starts with ``<year>/``, only members
    directly inside that folder are kept; otherwise only top-level members. Directory
    entries (empty file names) are never members.

    The per-archive layout flag is computed from the name columns alone and broadcast
    back; it has one row per archive, and archive names are four-digit years, so it holds
    at most 10,000 rows.
    """
    prefix = F.concat(F.col("archive_year").cast("string"), F.lit("/"))
    flags = (
        members.select("archive_name", F.col("member_path").startswith(prefix).alias("_in_folder"))
        .groupBy("archive_name")
        .agg(F.max("_in_folder").alias("_has_year_folder"))
    )
    parts = F.split(F.col("member_path"), "/")
    directly_in_folder = (F.size(parts) == 2) & (F.get(parts, 0) == F.col("archive_year").cast("string"))
    top_level = F.size(parts) == 1
    kept = F.when(F.col("_has_year_folder"), directly_in_folder).otherwise(top_level) & (_file_name() != "")
    return members.join(F.broadcast(flags), "archive_name").filter(kept).drop("_has_year_folder")


def is_station_csv(file_name_col: str = "file_name"):
    """A station CSV: the file name ends in ``csv`` in any case (no dot needed)."""
    return F.lower(F.col(file_name_col)).endswith("csv")


def archive_members(station_files: DataFrame, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """Every member the folder rule keeps (any file type), one row per path, without its bytes."""
    members = select_archive_years(station_files, start_year, end_year)
    kept = year_folder_rule(members.select("archive_name", "archive_year", "member_path", F.length("content").alias("size_bytes")))
    return (
        kept.groupBy("archive_name", "archive_year", "member_path")
        .agg(F.max("size_bytes").cast("long").alias("size_bytes"))
        .select("archive_name", "archive_year", "member_path", _file_name().alias("file_name"), "size_bytes")
    )


def station_file_list(station_files: DataFrame, start_year: int | None = None, end_year: int | None = None) -> DataFrame:
    """The station CSV files to parse: kept members whose name ends in ``csv`` in any case."""
    members = select_archive_years(station_files, start_year, end_year)
    kept = year_folder_rule(members.select("archive_name", "archive_year", "member_path"))
    return (
        kept.withColumn("file_name", _file_name())
        .filter(is_station_csv())
        .select("archive_name", "member_path", "file_name")
        .distinct()
    )


def station_csv_members(
    station_files: DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    apply_folder_rule: bool = True,
) -> DataFrame:
    """Station CSV members with their bytes, as the table lists them: a path listed twice gives two equal rows.

    Nothing is shuffled here, and no step compares or sorts whole files. Readers of the members fold copies once only the
    wanted part of a file is left: its code, its header, a line or a reading.

    ``apply_folder_rule=False`` keeps every station CSV whatever its folder, for callers
    that see only part of an archive (a stream) and apply the rule later.
    """
    members = select_archive_years(station_files, start_year, end_year)
    if apply_folder_rule:
        members = year_folder_rule(members)
    kept = members.withColumn("file_name", _file_name()).filter(is_station_csv())
    return kept.select(*MEMBER_KEY, "archive_year", "file_name", "content")
