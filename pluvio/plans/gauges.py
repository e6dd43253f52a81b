"""Jobs over the rain gauge network. Each ``*_SQL`` constant states the result in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import gauges
from pluvio.session import read_table


def first_rain_after_dry_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the rain comes back after each year's dry season, which closes the planting window."""
    return gauges.first_rain_after_dry_season(read_table(spark, tables_dir, "gauge_readings"))


FIRST_RAIN_AFTER_DRY_SEASON_SQL = """
WITH days AS (
    SELECT station_code, CAST(date AS DATE) AS day, MAX(total_precipitation) AS rain FROM gauge_readings
    WHERE total_precipitation >= 0 AND isfinite(total_precipitation) GROUP BY ALL
), dry AS (
    SELECT station_code, day, day - CAST(ROW_NUMBER() OVER (PARTITION BY station_code ORDER BY day) AS INTEGER) AS run
    FROM days WHERE rain = 0
), runs AS (
    SELECT station_code, MIN(day) AS onset FROM dry GROUP BY station_code, run HAVING COUNT(*) >= 30
), onsets AS (
    SELECT station_code, YEAR(onset) AS calendar_year, MIN(onset) AS onset FROM runs GROUP BY station_code, YEAR(onset)
)
SELECT o.station_code, o.calendar_year, o.onset, MIN(d.day) AS first_rain
FROM onsets o LEFT JOIN days d ON d.station_code = o.station_code AND d.day > o.onset AND d.rain > 0 GROUP BY ALL
"""


def design_rain_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain to size drains and bridges for."""
    return gauges.design_rain_by_station(read_table(spark, tables_dir, "gauge_readings"))


DESIGN_RAIN_BY_STATION_SQL = """
WITH times AS (
    SELECT station_code, date, MAX(total_precipitation) AS rain FROM gauge_readings
    WHERE total_precipitation >= 0 AND isfinite(total_precipitation) GROUP BY ALL
), days AS (
    SELECT station_code, CAST(date AS DATE) AS day, SUM(rain) AS rain FROM times GROUP BY ALL
), maxima AS (
    SELECT station_code, MAX(rain) AS rain FROM days GROUP BY station_code, YEAR(day) HAVING COUNT(*) >= 330
), fitted AS (
    SELECT station_code, COUNT(*) AS years, AVG(rain) AS mean_max, STDDEV_SAMP(rain) * SQRT(6) / PI() AS scale
    FROM maxima GROUP BY station_code HAVING COUNT(*) >= 5
)
SELECT station_code, years, mean_max, mean_max - scale * (0.5772157 + LN(LN(10.0 / 9))) AS rain_10,
    mean_max - scale * (0.5772157 + LN(LN(25.0 / 24))) AS rain_25, mean_max - scale * (0.5772157 + LN(LN(50.0 / 49))) AS rain_50
FROM fitted
"""


def fill_missing_rain_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for the days a gauge was out of service, from the nearest gauges that reported."""
    return gauges.fill_missing_rain_days(read_table(spark, tables_dir, "gauge_readings"), read_table(spark, tables_dir, "station_seed"))


POSITIONS_CTE = """
positions AS (
    SELECT cd_estacao AS station_code, MIN(ROW(vl_latitude, vl_longitude)) AS p FROM station_seed
    WHERE vl_latitude IS NOT NULL AND vl_longitude IS NOT NULL GROUP BY cd_estacao
), placed AS (SELECT station_code, RADIANS(p[1]) AS lat, RADIANS(p[2]) AS lon, p[2] AS longitude FROM positions)
"""
DISTANCE_SQL = "2 * 6371 * ASIN(SQRT(POW(SIN((b.lat - a.lat) / 2), 2) + COS(a.lat) * COS(b.lat) * POW(SIN((b.lon - a.lon) / 2), 2)))"

FILL_MISSING_RAIN_DAYS_SQL = f"""
WITH {POSITIONS_CTE}, times AS (
    SELECT station_code, date, MAX(total_precipitation) AS rain FROM gauge_readings
    WHERE total_precipitation >= 0 AND isfinite(total_precipitation) GROUP BY ALL
), days AS (
    SELECT station_code, lat, lon, CAST(date AS DATE) AS day, SUM(rain) AS rain FROM times JOIN placed USING (station_code) GROUP BY ALL
), spans AS (
    SELECT station_code, lat, lon, CAST(UNNEST(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM days GROUP BY station_code, lat, lon
), missing AS (
    SELECT * FROM spans s WHERE NOT EXISTS (FROM days d WHERE d.station_code = s.station_code AND d.day = s.day)
), pairs AS (
    SELECT a.station_code, a.day, b.rain, {DISTANCE_SQL} AS km, b.station_code AS other
    FROM missing a LEFT JOIN days b ON a.day = b.day AND a.station_code <> b.station_code
), nearest AS (
    SELECT * FROM pairs QUALIFY ROW_NUMBER() OVER (PARTITION BY station_code, day ORDER BY km, other) <= 3
)
SELECT station_code, day AS calendar_date,
    CASE WHEN MIN(km) = 0 THEN AVG(rain) FILTER (km = 0) ELSE SUM(rain / (km * km)) FILTER (km > 0) / SUM(1 / (km * km)) FILTER (km > 0) END AS rain_mm,
    CAST(COUNT(rain) AS INTEGER) AS neighbours, MIN(km) AS nearest_km
FROM nearest GROUP BY station_code, day
"""


def drought_index_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How dry or wet the last three months were for the season, per gauge and month."""
    return gauges.drought_index_by_station(read_table(spark, tables_dir, "gauge_readings"))


def storm_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms that passed over the gauges, for flood reports."""
    return gauges.storm_tracks(read_table(spark, tables_dir, "gauge_readings"), read_table(spark, tables_dir, "station_seed"))
