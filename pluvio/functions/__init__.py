"""Column expressions used by the pipeline. All are built-in Spark expressions (no UDFs)."""

from pluvio.functions.expressions import (
    archive_year_of,
    assemble_timestamp,
    decode_cp1252,
    exact_mean,
    exact_sum,
    extract_month,
    extract_year,
    hours_in_month,
    parse_decimal_comma,
    parse_start_date,
    season_of_date,
    sentinel_to_null,
    state_region,
    station_status,
    strip_utc_suffix,
    timestamp_to_date,
)

__all__ = [
    "archive_year_of",
    "assemble_timestamp",
    "decode_cp1252",
    "exact_mean",
    "exact_sum",
    "extract_month",
    "extract_year",
    "hours_in_month",
    "parse_decimal_comma",
    "parse_start_date",
    "season_of_date",
    "sentinel_to_null",
    "state_region",
    "station_status",
    "strip_utc_suffix",
    "timestamp_to_date",
]
