"""Diagnostic jobs over the lake readings and the station list.

They make visible what the fact silently drops or multiplies (unknown codes, codes
listed twice), what the lake holds more than once, and how healthy the sensors are.
Each job takes ``(spark, tables_dir)``; each ``*_SQL`` constant states the result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import archive_checks, quality
from pluvio.operators.cleaning import clean_station_files, readings_for_lake
from pluvio.schemas import LAKE_COLUMNS, MEASURES
from pluvio.session import read_table
from pluvio.sources.archives import station_csv_members
from pluvio.sources.seed import select_seed_columns


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_readings")


def _seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_seed_columns(read_table(spark, tables_dir, "station_seed"))


def unknown_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose code the station list lacks, which the fact would drop."""
    return quality.unknown_station_readings(_readings(spark, tables_dir), _seed(spark, tables_dir))


UNKNOWN_STATION_READINGS_SQL = (
    "SELECT station_code, COUNT(*) AS readings, MIN(date) AS first_date, MAX(date) AS last_date "
    "FROM landed_readings WHERE station_code NOT IN (SELECT cd_estacao FROM station_seed) GROUP BY station_code"
)


def silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stations with no reading in the lake."""
    return quality.silent_stations(_readings(spark, tables_dir), _seed(spark, tables_dir))


SILENT_STATIONS_SQL = (
    "SELECT cd_estacao AS station_code, COUNT(*) AS seed_rows FROM station_seed "
    "WHERE cd_estacao NOT IN (SELECT station_code FROM landed_readings) GROUP BY cd_estacao"
)


def duplicate_seed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes the list holds more than once."""
    return quality.duplicate_seed_codes(_seed(spark, tables_dir))


DUPLICATE_SEED_CODES_SQL = (
    "SELECT cd_estacao AS station_code, COUNT(*) AS seed_rows, COUNT(DISTINCT dc_nome) AS names "
    "FROM station_seed GROUP BY cd_estacao HAVING COUNT(*) >= 2"
)


def cross_file_duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row copies in the lake per station and archive year."""
    return quality.cross_file_duplicate_readings(_readings(spark, tables_dir))


CROSS_FILE_DUPLICATE_READINGS_SQL = (
    f"SELECT station_code, archive_year, SUM(n) AS rows, COUNT(*) AS distinct_rows, SUM(n) - COUNT(*) AS copies "
    f"FROM (SELECT {', '.join(LAKE_COLUMNS)}, COUNT(*) AS n FROM landed_readings GROUP BY ALL) "
    "GROUP BY station_code, archive_year HAVING SUM(n) - COUNT(*) > 0"
)


def conflicting_hour_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station timestamps with two or more different readings."""
    return quality.conflicting_hour_readings(_readings(spark, tables_dir))


CONFLICTING_HOUR_READINGS_SQL = (
    "SELECT station_code, date, COUNT(*) AS variants, SUM(n) AS rows FROM "
    f"(SELECT station_code, date, {', '.join(MEASURES)}, COUNT(*) AS n FROM landed_readings GROUP BY ALL) "
    "GROUP BY station_code, date HAVING COUNT(*) >= 2"
)


def late_year_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings stored under an archive year other than their calendar year."""
    return quality.late_year_readings(_readings(spark, tables_dir))


LATE_YEAR_READINGS_SQL = (
    "SELECT archive_year, CAST(year(date) AS INTEGER) AS calendar_year, COUNT(*) AS rows FROM landed_readings "
    "WHERE year(date) <> archive_year GROUP BY archive_year, year(date)"
)


def sentinel_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure sentinels per measure and archive year."""
    return quality.sentinel_counts_by_year(_readings(spark, tables_dir))


SENTINEL_COUNTS_BY_YEAR_SQL = " UNION ALL ".join(
    f"SELECT archive_year, '{m}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {m} < -9000) AS sentinels, "
    f"COUNT(*) FILTER (WHERE {m} < -9000) / COUNT(*) AS share FROM landed_readings GROUP BY archive_year"
    for m in MEASURES
)


def station_hourly_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's hours with at least one reading, per station."""
    return quality.station_hourly_coverage(_readings(spark, tables_dir))


STATION_HOURLY_COVERAGE_SQL = (
    "SELECT station_code, CAST(year(h) AS INTEGER) AS calendar_year, CAST(month(h) AS INTEGER) AS calendar_month, "
    "COUNT(*) AS hours, CAST(day(last_day(h)) * 24 AS INTEGER) AS hours_in_month, "
    "COUNT(*) / (day(last_day(h)) * 24) AS coverage FROM "
    "(SELECT DISTINCT station_code, date_trunc('hour', date) AS h FROM landed_readings) "
    "GROUP BY station_code, year(h), month(h), day(last_day(h))"
)


def dry_spell_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive dry days per station."""
    return quality.dry_spell_runs(_readings(spark, tables_dir))


DRY_RUNS_CTE = (
    "WITH days AS (SELECT station_code, CAST(date AS DATE) AS day, "
    "COUNT(*) FILTER (WHERE total_precipitation >= -9000) AS usable, "
    "MAX(abs(total_precipitation)) FILTER (WHERE total_precipitation >= -9000) AS wettest "
    "FROM landed_readings GROUP BY ALL), "
    "dry AS (SELECT station_code, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY station_code ORDER BY day) AS INTEGER) AS island "
    "FROM days WHERE usable > 0 AND wettest = 0), "
    "runs AS (SELECT station_code, CAST(COUNT(*) AS INTEGER) AS run_days, MIN(day) AS run_start, MAX(day) AS run_end "
    "FROM dry GROUP BY station_code, island) "
)

DRY_SPELL_RUNS_SQL = (
    DRY_RUNS_CTE
    + "SELECT station_code, run_days AS longest_days, run_start, run_end FROM "
    "(SELECT *, ROW_NUMBER() OVER (PARTITION BY station_code ORDER BY run_days DESC, run_start) AS rk FROM runs) "
    "WHERE rk = 1"
)

DRY_SEASON_MIN_DAYS = 30


def dry_season_onset_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year, the first date starting at least 30 consecutive dry days."""
    return quality.dry_season_onset_by_station(_readings(spark, tables_dir), DRY_SEASON_MIN_DAYS)


DRY_SEASON_ONSET_BY_STATION_SQL = (
    DRY_RUNS_CTE
    + "SELECT station_code, CAST(year(run_start) AS INTEGER) AS calendar_year, MIN(run_start) AS onset_date, "
    "arg_min(run_days, run_start) AS run_days FROM runs "
    f"WHERE run_days >= {DRY_SEASON_MIN_DAYS} GROUP BY station_code, year(run_start)"
)


def draft_missing_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft rows for stations that the list lacks, so that their readings reach the fact once the rows are added."""
    members = station_csv_members(read_table(spark, tables_dir, "station_files"))
    return archive_checks.draft_missing_stations(members, _seed(spark, tables_dir))


def lake_archive_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-years of the lake that differ from the archives of 2013 to 2023 and should be loaded again."""
    archive = readings_for_lake(clean_station_files(read_table(spark, tables_dir, "station_files"), 2013, 2023))
    return archive_checks.differing_station_years(archive, _readings(spark, tables_dir))
