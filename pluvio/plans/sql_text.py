"""SQL text of the station dimension and the fact, for views and for cross-engine checks.

The same vocabularies as the column functions (``pluvio.schemas``) generate this text, so
the SQL views and the DataFrame models cannot drift apart. The text is plain ANSI-style
SQL accepted by Spark SQL and by DuckDB.
"""

from __future__ import annotations

from pluvio.schemas import REGION_STATES, SENTINEL_BOUND, STATUS_LABELS


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def status_case(col: str) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in STATUS_LABELS.items())
    return f"CASE {whens} ELSE 'N/A' END"


def region_case(col: str) -> str:
    whens = " ".join(f"WHEN {col} IN ({_quoted(states)}) THEN '{region}'" for region, states in REGION_STATES.items())
    return f"CASE {whens} ELSE 'N/A' END"


def season_case(date_col: str) -> str:
    md = f"(month({date_col}) * 100 + day({date_col}))"
    return (
        f"CASE WHEN {md} BETWEEN 321 AND 620 THEN 'Fall' "
        f"WHEN {md} BETWEEN 621 AND 922 THEN 'Winter' "
        f"WHEN {md} BETWEEN 923 AND 1220 THEN 'Spring' ELSE 'Summer' END"
    )


def sentinel_case(col: str) -> str:
    return f"CASE WHEN {col} < {SENTINEL_BOUND:.1f} THEN NULL ELSE {col} END"


def weather_stations_select(seed_table: str, start_date_expr: str) -> str:
    """SELECT of the station dimension over a seed table; ``start_date_expr`` parses the start text."""
    return (
        "SELECT dc_nome AS station_name, cd_estacao AS station_code, "
        f"{status_case('cd_situacao')} AS status, sg_estado AS brazil_state, "
        f"{region_case('sg_estado')} AS brazil_region, vl_latitude AS latitude, "
        "vl_longitude AS longitude, vl_altitude AS altitude_in_meters, "
        f"{start_date_expr} AS start_date FROM {seed_table}"
    )


SPARK_START_DATE = "try_to_date(dt_inicio_operacao, 'd/M/yyyy')"
DUCKDB_START_DATE = "CAST(try_strptime(dt_inicio_operacao, '%d/%m/%Y') AS DATE)"


def exact_sum_sql(col: str) -> str:
    """Exact, order-free sum in whole 1/10,000 units, as the library sums."""
    return f"(SUM(CAST(ROUND({col} * 10000) AS BIGINT)) / CAST(10000 AS DOUBLE))"


# DuckDB text of the fact over the raw tables landed_readings and station_seed.
DUCKDB_FACT_CTE = (
    "WITH stations AS ("
    + weather_stations_select("station_seed", DUCKDB_START_DATE)
    + "), fact AS (SELECT r.station_code, r.date AS date_time, CAST(r.date AS DATE) AS calendar_date, "
    + ", ".join(
        f"{sentinel_case('r.' + m)} AS {m}"
        for m in ("total_precipitation", "dry_bulb_air_temperature", "max_air_temp_dry_bulb", "min_air_temp_dry_bulb")
    )
    + ", s.station_name, s.status, s.brazil_state, s.brazil_region, s.latitude, s.longitude, s.altitude_in_meters, "
    + "CAST(month(r.date) AS INTEGER) AS calendar_month, CAST(year(r.date) AS INTEGER) AS calendar_year, "
    + f"{season_case('r.date')} AS year_seasson "
    + "FROM landed_readings r JOIN stations s ON r.station_code = s.station_code) "
)
