"""Dashboard jobs: each reads the lake readings and the station list from a folder of
Parquet tables, builds the fact and answers one question.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is collected.
The ``*_SQL`` constants state each result in DuckDB SQL over the same tables, as an
independent check of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import analyses, climate, sketches
from pluvio.operators.models import fact_weather_logs, weather_stations
from pluvio.plans.sql_text import DUCKDB_FACT_CTE, exact_sum_sql
from pluvio.session import read_table
from pluvio.sources.seed import select_seed_columns

SUMMER_END_YEAR = 2023
SUMMER_YEARS_BACK = 10


def analysis_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact over ``landed_readings`` and ``station_seed``, calendar attributes computed inline."""
    readings = read_table(spark, tables_dir, "landed_readings")
    seed = select_seed_columns(read_table(spark, tables_dir, "station_seed"))
    return fact_weather_logs(readings, weather_stations(seed))


def rain_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total rain per state and calendar year (the flagship question)."""
    return analyses.rain_by_state_year(analysis_fact(spark, tables_dir))


RAIN_BY_STATE_YEAR_SQL = (
    DUCKDB_FACT_CTE
    + f"SELECT brazil_state, calendar_year, {exact_sum_sql('total_precipitation')} AS rain_mm "
    "FROM fact GROUP BY brazil_state, calendar_year"
)


def summer_rain_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summer rain for each year of the decade up to 2023."""
    return analyses.summer_rain_by_year(analysis_fact(spark, tables_dir), SUMMER_END_YEAR, SUMMER_YEARS_BACK)


SUMMER_RAIN_BY_YEAR_SQL = (
    DUCKDB_FACT_CTE
    + f"SELECT calendar_year, {exact_sum_sql('total_precipitation')} AS rain_mm FROM fact "
    f"WHERE year_seasson = 'Summer' AND calendar_year BETWEEN {SUMMER_END_YEAR - SUMMER_YEARS_BACK} "
    f"AND {SUMMER_END_YEAR} GROUP BY calendar_year"
)


def rain_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain per macro-region and its share of all rain."""
    return analyses.rain_by_region(analysis_fact(spark, tables_dir))


RAIN_BY_REGION_SQL = (
    DUCKDB_FACT_CTE
    + f", per_region AS (SELECT brazil_region, {exact_sum_sql('total_precipitation')} AS rain_mm "
    "FROM fact GROUP BY brazil_region) "
    "SELECT brazil_region, rain_mm, CASE WHEN SUM(rain_mm) OVER () <> 0 AND rain_mm IS NOT NULL "
    "THEN rain_mm / SUM(rain_mm) OVER () END AS rain_share FROM per_region"
)


def rain_by_year_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain per calendar year and season."""
    return analyses.rain_by_year_season(analysis_fact(spark, tables_dir))


RAIN_BY_YEAR_SEASON_SQL = (
    DUCKDB_FACT_CTE
    + f"SELECT calendar_year, year_seasson, {exact_sum_sql('total_precipitation')} AS rain_mm "
    "FROM fact GROUP BY calendar_year, year_seasson"
)


def rain_by_state_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rain per state, calendar year and season."""
    found = analyses.rain_by_year_season(analysis_fact(spark, tables_dir), by_state=True)
    return found.select("brazil_state", "calendar_year", "year_seasson", "rain_mm")


RAIN_BY_STATE_SEASON_SQL = (
    DUCKDB_FACT_CTE
    + f"SELECT brazil_state, calendar_year, year_seasson, {exact_sum_sql('total_precipitation')} AS rain_mm "
    "FROM fact GROUP BY brazil_state, calendar_year, year_seasson"
)


def temperature_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dry-bulb temperature, lowest minimum and highest maximum per state."""
    return analyses.temperature_by_state(analysis_fact(spark, tables_dir))


TEMPERATURE_BY_STATE_SQL = (
    DUCKDB_FACT_CTE
    + f"SELECT brazil_state, {exact_sum_sql('dry_bulb_air_temperature')} / COUNT(dry_bulb_air_temperature) "
    "AS avg_temp, MIN(min_air_temp_dry_bulb) AS min_temp, MAX(max_air_temp_dry_bulb) AS max_temp "
    "FROM fact GROUP BY brazil_state"
)


def hottest_station_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month, the station or stations with the highest hourly maximum temperature."""
    return analyses.hottest_station_by_month(analysis_fact(spark, tables_dir))


HOTTEST_STATION_BY_MONTH_SQL = (
    DUCKDB_FACT_CTE
    + ", per_station AS (SELECT calendar_year, calendar_month, station_code, station_name, "
    "MAX(max_air_temp_dry_bulb) AS max_temp FROM fact "
    "GROUP BY calendar_year, calendar_month, station_code, station_name) "
    "SELECT calendar_year, calendar_month, station_code, station_name, max_temp FROM "
    "(SELECT *, MAX(max_temp) OVER (PARTITION BY calendar_year, calendar_month) AS best FROM per_station) "
    "WHERE max_temp IS NOT NULL AND max_temp = best"
)


def coldest_station_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month, the station or stations with the lowest hourly minimum temperature."""
    return analyses.coldest_station_by_month(analysis_fact(spark, tables_dir))


COLDEST_STATION_BY_MONTH_SQL = (
    DUCKDB_FACT_CTE
    + ", per_station AS (SELECT calendar_year, calendar_month, station_code, station_name, "
    "MIN(min_air_temp_dry_bulb) AS min_temp FROM fact "
    "GROUP BY calendar_year, calendar_month, station_code, station_name) "
    "SELECT calendar_year, calendar_month, station_code, station_name, min_temp FROM "
    "(SELECT *, MIN(min_temp) OVER (PARTITION BY calendar_year, calendar_month) AS best FROM per_station) "
    "WHERE min_temp IS NOT NULL AND min_temp = best"
)


def rain_by_station_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rain total and reading counts per station."""
    return analyses.rain_by_station_month(analysis_fact(spark, tables_dir))


RAIN_BY_STATION_MONTH_SQL = (
    DUCKDB_FACT_CTE
    + f"SELECT station_code, calendar_year, calendar_month, {exact_sum_sql('total_precipitation')} AS rain_mm, "
    "COUNT(*) AS readings, COUNT(total_precipitation) AS rain_readings FROM fact "
    "GROUP BY station_code, calendar_year, calendar_month"
)


def rainiest_station_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year, the station or stations with the largest rain total."""
    return analyses.rainiest_station_by_year(analysis_fact(spark, tables_dir))


RAINIEST_STATION_BY_YEAR_SQL = (
    DUCKDB_FACT_CTE
    + f", per_station AS (SELECT calendar_year, station_code, MIN(brazil_state) AS brazil_state, "
    f"{exact_sum_sql('total_precipitation')} AS rain_mm FROM fact GROUP BY calendar_year, station_code) "
    "SELECT calendar_year, station_code, brazil_state, rain_mm FROM "
    "(SELECT *, MAX(ROUND(rain_mm, 1)) OVER (PARTITION BY calendar_year) AS best FROM per_station "
    "WHERE rain_mm IS NOT NULL) WHERE ROUND(rain_mm, 1) = best"
)


def daily_rain_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain total and reporting stations per state."""
    return analyses.daily_rain_by_state(analysis_fact(spark, tables_dir))


DAILY_RAIN_BY_STATE_SQL = (
    DUCKDB_FACT_CTE
    + f"SELECT brazil_state, calendar_date, {exact_sum_sql('total_precipitation')} AS rain_mm, "
    "COUNT(DISTINCT station_code) AS stations FROM fact GROUP BY brazil_state, calendar_date"
)


def approx_distinct_stations_by_region_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of reporting stations per macro-region and calendar year."""
    return sketches.approx_distinct_stations_by_region_year(analysis_fact(spark, tables_dir))


# Exact counts; the sketch is exact while a group holds few stations.
APPROX_DISTINCT_STATIONS_BY_REGION_YEAR_SQL = (
    DUCKDB_FACT_CTE
    + "SELECT brazil_region, calendar_year, COUNT(DISTINCT station_code) AS stations FROM fact "
    "GROUP BY brazil_region, calendar_year"
)


def approx_temperature_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hourly dry-bulb temperature per state."""
    return sketches.approx_temperature_quantiles_by_state(analysis_fact(spark, tables_dir))


def station_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped into climate zones by their monthly temperature and rain profiles."""
    return climate.station_climate_clusters(analysis_fact(spark, tables_dir))


def impute_missing_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact with missing dry-bulb temperatures filled from each station's own models."""
    return climate.impute_missing_temperature(analysis_fact(spark, tables_dir))


# The fact with NULL for rain and temperatures that cannot occur.
PLAUSIBLE_FACT_CTE = (
    DUCKDB_FACT_CTE + ", plausible AS (SELECT * REPLACE ("
    "CASE WHEN total_precipitation BETWEEN 0 AND 500 THEN total_precipitation END AS total_precipitation, "
    "CASE WHEN dry_bulb_air_temperature BETWEEN -60 AND 60 THEN dry_bulb_air_temperature END AS dry_bulb_air_temperature) FROM fact)"
)


def rain_anomaly_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state-month's rain against the mean of the same calendar month over all years."""
    return analyses.rain_anomaly_by_state_month(analysis_fact(spark, tables_dir))


RAIN_ANOMALY_BY_STATE_MONTH_SQL = (
    PLAUSIBLE_FACT_CTE
    + f", monthly AS (SELECT brazil_state, calendar_year, calendar_month, {exact_sum_sql('total_precipitation')} "
    "AS rain_mm FROM plausible GROUP BY brazil_state, calendar_year, calendar_month), "
    "with_mean AS (SELECT *, AVG(rain_mm) OVER (PARTITION BY brazil_state, calendar_month) AS month_mean_mm FROM monthly) "
    "SELECT brazil_state, calendar_year, calendar_month, rain_mm, month_mean_mm, rain_mm - month_mean_mm AS anomaly_mm, "
    "CASE WHEN month_mean_mm <> 0 THEN rain_mm / month_mean_mm END AS anomaly_ratio FROM with_mean"
)


def hourly_rain_profile_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rain and wet share per macro-region and UTC hour of day."""
    return analyses.hourly_rain_profile_by_region(analysis_fact(spark, tables_dir))


HOURLY_RAIN_PROFILE_BY_REGION_SQL = (
    PLAUSIBLE_FACT_CTE
    + "SELECT brazil_region, CAST(hour(date_time) AS INTEGER) AS hour_utc, "
    f"{exact_sum_sql('total_precipitation')} / COUNT(total_precipitation) AS mean_rain_mm, "
    "COUNT(total_precipitation) AS rain_readings, "
    "COUNT(*) FILTER (WHERE total_precipitation > 0) / COUNT(total_precipitation) AS wet_share "
    "FROM plausible GROUP BY brazil_region, hour(date_time)"
)


def station_temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, the yearly change of mean dry-bulb temperature over its years."""
    return analyses.station_temperature_trend(analysis_fact(spark, tables_dir))


STATION_TEMPERATURE_TREND_SQL = (
    PLAUSIBLE_FACT_CTE
    + f", yearly AS (SELECT station_code, calendar_year, {exact_sum_sql('dry_bulb_air_temperature')} "
    "/ COUNT(dry_bulb_air_temperature) AS m FROM plausible GROUP BY station_code, calendar_year), "
    "sums AS (SELECT station_code, COUNT(*) AS n, SUM(CAST(calendar_year AS DOUBLE)) AS sx, SUM(m) AS sy, "
    "SUM(CAST(calendar_year AS DOUBLE) * calendar_year) AS sxx, SUM(calendar_year * m) AS sxy, "
    "MIN(calendar_year) AS first_year, MAX(calendar_year) AS last_year FROM yearly WHERE m IS NOT NULL "
    "GROUP BY station_code) "
    "SELECT station_code, first_year, last_year, n AS years, (n * sxy - sx * sy) / (n * sxx - sx * sx) "
    "AS temp_change_per_year FROM sums WHERE n >= 2"
)


def frost_hours_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frost readings (hourly minimum at or below 0 °C), stations and coldest value per state and year."""
    return analyses.frost_hours_by_state_year(analysis_fact(spark, tables_dir))


FROST_HOURS_BY_STATE_YEAR_SQL = (
    DUCKDB_FACT_CTE
    + "SELECT brazil_state, calendar_year, COUNT(*) AS frost_readings, COUNT(DISTINCT station_code) AS stations, "
    "MIN(min_air_temp_dry_bulb) AS coldest FROM fact WHERE min_air_temp_dry_bulb BETWEEN -60 AND 0 "
    "GROUP BY brazil_state, calendar_year"
)


def heavy_rain_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-hours with at least 20 mm of rain and the rain of the three hours either side."""
    return analyses.heavy_rain_events(analysis_fact(spark, tables_dir))


HEAVY_RAIN_EVENTS_SQL = (
    PLAUSIBLE_FACT_CTE
    + ", once AS (SELECT station_code, date_time, MIN(brazil_state) AS brazil_state, "
    "MAX(CAST(ROUND(total_precipitation * 10000) AS BIGINT)) AS u FROM plausible GROUP BY station_code, date_time), "
    "hourly AS (SELECT station_code, date_trunc('hour', date_time) AS h, MIN(brazil_state) AS brazil_state, SUM(u) AS u FROM once "
    "GROUP BY station_code, date_trunc('hour', date_time)), "
    "events AS (SELECT * FROM hourly WHERE u / CAST(10000 AS DOUBLE) >= 20) "
    "SELECT e.station_code, e.brazil_state, e.h AS event_hour, e.u / CAST(10000 AS DOUBLE) AS rain_mm, "
    "SUM(n.u) / CAST(10000 AS DOUBLE) AS window_rain_mm FROM events e JOIN hourly n "
    "ON n.station_code = e.station_code AND n.h BETWEEN e.h - INTERVAL 3 HOUR AND e.h + INTERVAL 3 HOUR "
    "GROUP BY e.station_code, e.brazil_state, e.h, e.u"
)


def cold_hours_by_state_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours at or below the 2 % coldest of their station, per state and year."""
    return analyses.cold_hours_by_state_year(
        read_table(spark, tables_dir, "landed_readings"), read_table(spark, tables_dir, "station_seed")
    )


COLD_HOURS_BY_STATE_YEAR_SQL = (
    "WITH hours AS (SELECT station_code, date_trunc('hour', date) AS h, MIN(min_air_temp_dry_bulb) AS v FROM landed_readings "
    "WHERE min_air_temp_dry_bulb > -9000 AND isfinite(min_air_temp_dry_bulb) GROUP BY ALL), "
    "ranked AS (SELECT *, CUME_DIST() OVER (PARTITION BY station_code ORDER BY v) AS c FROM hours), "
    "limits AS (SELECT station_code, MIN(v) AS most FROM ranked WHERE c >= 0.02 GROUP BY station_code), "
    "states AS (SELECT DISTINCT cd_estacao, sg_estado FROM station_seed) "
    "SELECT sg_estado AS brazil_state, CAST(year(h) AS INTEGER) AS calendar_year, COUNT(*) AS cold_hours, "
    "COUNT(DISTINCT station_code) AS stations, MIN(v) AS coldest FROM hours JOIN limits USING (station_code) "
    "JOIN states ON cd_estacao = station_code WHERE v <= most GROUP BY sg_estado, year(h)"
)
