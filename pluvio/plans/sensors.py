"""Checks of single sensors over long series. ``*_SQL`` constants state results in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.operators import sensor_checks
from pluvio.plans.gauges import POSITIONS_CTE
from pluvio.session import read_table


def sensor_drift_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a thermometer shifted against its neighbours, so that its series can be corrected."""
    return sensor_checks.sensor_drift_breaks(read_table(spark, tables_dir, "landed_readings"), read_table(spark, tables_dir, "station_seed"))


def clock_shift_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each station's clock is from UTC, since readings of a wrong clock fall on wrong days."""
    return sensor_checks.clock_shift_by_station(read_table(spark, tables_dir, "landed_readings"), read_table(spark, tables_dir, "station_seed"))


CLOCK_SHIFT_BY_STATION_SQL = f"""
WITH {POSITIONS_CTE}, usable AS (
    SELECT DISTINCT archive_year, station_code, date, solar_radiation AS v FROM landed_readings WHERE v >= 0 AND isfinite(v)
), hours AS (
    SELECT archive_year, station_code, HOUR(date) AS h, AVG(v) AS w, COUNT(*) AS n FROM usable GROUP BY ALL
), noon AS (
    SELECT archive_year, station_code, CAST(SUM(n) AS BIGINT) AS readings,
        ATAN2(SUM(w * SIN(2 * PI() * h / 24)), SUM(w * COS(2 * PI() * h / 24))) * 12 / PI() AS observed
    FROM hours GROUP BY archive_year, station_code HAVING SUM(w) > 0
)
SELECT archive_year, station_code, readings, x - 24 * FLOOR((x + 12) / 24) AS shift_hours
FROM (SELECT *, observed - 12 + longitude / 15 AS x FROM noon JOIN placed USING (station_code))
"""
