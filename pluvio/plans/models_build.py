"""Model jobs: the station and calendar dimensions, the fact, their stored tables and views.

The weekly build loads the station list as table ``seed_stations``, publishes the source
views ``all_data`` and ``weather_stations`` (SQL views, so they follow later changes of
their inputs), then rebuilds ``dim_calendar`` and, after it, ``fact_weather_logs`` in
full. Stored tables are written under the warehouse root, which lies in the cluster's
shared work folder, so they also cut the lineage of later queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.functions.expressions import (
    extract_month,
    extract_year,
    parse_start_date,
    sentinel_to_null,
    state_region,
    station_status,
    timestamp_to_date,
)
from pluvio.operators import models
from pluvio.plans.sql_text import (
    DUCKDB_FACT_CTE,
    DUCKDB_START_DATE,
    SPARK_START_DATE,
    region_case,
    season_case,
    sentinel_case,
    status_case,
    weather_stations_select,
)
from pluvio.schemas import CALENDAR_COLUMNS, FACT_COLUMNS, FACT_MEASURES, LAKE_COLUMNS, READING_COLUMNS
from pluvio.session import read_table
from pluvio.sources.lake import (
    Warehouse,
    read_lake,
    refresh_raw_zone,
    register_raw_zone,
    write_yearly_parquet,
)
from pluvio.sources.seed import select_seed_columns

# ---------------------------------------------------------------- building blocks


def parquet_source(tables_dir: str, name: str) -> str:
    """A table of Parquet files where they lie, for use in SQL."""
    return "parquet.`" + f"{tables_dir.rstrip('/')}/{name}.parquet".replace("`", "``") + "`"


def publish_source_views(spark: SparkSession, warehouse: Warehouse, readings: str | None = None, station_list: str | None = None) -> None:
    """Create or replace views ``all_data`` and ``weather_stations``.

    They read tables ``raw_zone`` and ``seed_stations``, or the sources given instead, and follow all later changes of these.
    """
    warehouse.ensure_database(spark)
    readings_sql = f"SELECT {', '.join(READING_COLUMNS)} FROM {readings or warehouse.table('raw_zone')}"
    spark.sql(f"CREATE OR REPLACE VIEW {warehouse.table('all_data')} AS {readings_sql}")
    stations_sql = weather_stations_select(station_list or warehouse.table("seed_stations"), SPARK_START_DATE)
    spark.sql(f"CREATE OR REPLACE VIEW {warehouse.table('weather_stations')} AS {stations_sql}")


def store_seed(spark: SparkSession, warehouse: Warehouse, seed: DataFrame) -> DataFrame:
    """Store the typed station list as table ``seed_stations`` (replacing it)."""
    warehouse.ensure_database(spark)
    return warehouse.store_table(select_seed_columns(seed), "seed_stations")


def rebuild_models(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rebuild ``dim_calendar`` and then ``fact_weather_logs`` in full from the published views.

    The calendar is stored first and the fact joins the stored calendar. The fact is
    partitioned by ``calendar_year`` so year filters of later analyses prune folders.
    """
    readings = spark.table(warehouse.table("all_data"))
    stations = spark.table(warehouse.table("weather_stations"))
    calendar = warehouse.store_table(models.dim_calendar(readings), "dim_calendar")
    fact = models.fact_weather_logs(readings, stations, calendar)
    stored = warehouse.store_table(fact, "fact_weather_logs", partition_by=["calendar_year"])
    return stored.select(*FACT_COLUMNS)


def build_models(spark: SparkSession, warehouse: Warehouse, seed: DataFrame, readings: str | None = None) -> DataFrame:
    """The weekly model build over the warehouse's ``raw_zone``, or over ``readings``; returns the stored fact."""
    store_seed(spark, warehouse, seed)
    publish_source_views(spark, warehouse, readings)
    return rebuild_models(spark, warehouse)


def lake_from_readings(spark: SparkSession, warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Store readings as the warehouse's lake and register ``raw_zone`` over it."""
    write_yearly_parquet(readings, warehouse.lake_path)
    return register_raw_zone(spark, warehouse)


def _seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_seed_columns(read_table(spark, tables_dir, "station_seed"))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_readings")


# ---------------------------------------------------------------- station list jobs


def station_seed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the station list into table ``seed_stations`` with its eight typed columns."""
    warehouse = Warehouse.fresh(spark, "seed")
    return store_seed(spark, warehouse, read_table(spark, tables_dir, "station_seed"))


STATION_SEED_LOAD_SQL = (
    "SELECT cd_estacao, dc_nome, cd_situacao, sg_estado, CAST(vl_latitude AS DOUBLE) AS vl_latitude, "
    "CAST(vl_longitude AS DOUBLE) AS vl_longitude, CAST(vl_altitude AS DOUBLE) AS vl_altitude, "
    "dt_inicio_operacao FROM station_seed"
)


def project_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station list's eight model columns under English names."""
    return models.project_stations(_seed(spark, tables_dir))


PROJECT_STATIONS_SQL = (
    "SELECT dc_nome AS station_name, cd_estacao AS station_code, cd_situacao AS situation, "
    "sg_estado AS brazil_state, vl_latitude AS latitude, vl_longitude AS longitude, "
    "vl_altitude AS altitude_in_meters, dt_inicio_operacao AS start_text FROM station_seed"
)


def station_status_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed station's status text and its English label."""
    seed = _seed(spark, tables_dir)
    return seed.select(
        F.col("cd_estacao").alias("station_code"),
        F.col("cd_situacao").alias("situation"),
        station_status("cd_situacao").alias("status"),
    )


STATION_STATUS_SQL = (
    f"SELECT cd_estacao AS station_code, cd_situacao AS situation, {status_case('cd_situacao')} AS status "
    "FROM station_seed"
)


def state_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed station's state code and macro-region."""
    seed = _seed(spark, tables_dir)
    return seed.select(
        F.col("cd_estacao").alias("station_code"),
        F.col("sg_estado").alias("brazil_state"),
        state_region("sg_estado").alias("brazil_region"),
    )


STATE_REGION_SQL = (
    f"SELECT cd_estacao AS station_code, sg_estado AS brazil_state, {region_case('sg_estado')} AS brazil_region "
    "FROM station_seed"
)


def start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed station's start-of-operation text and the date it gives."""
    seed = _seed(spark, tables_dir)
    return seed.select(
        F.col("cd_estacao").alias("station_code"),
        F.col("dt_inicio_operacao").alias("start_text"),
        parse_start_date("dt_inicio_operacao").alias("start_date"),
    )


PARSE_START_DATE_SQL = (
    f"SELECT cd_estacao AS station_code, dt_inicio_operacao AS start_text, {DUCKDB_START_DATE} AS start_date "
    "FROM station_seed"
)


def weather_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension, published as view ``weather_stations`` over table ``seed_stations``."""
    warehouse = Warehouse.fresh(spark, "stations")
    store_seed(spark, warehouse, read_table(spark, tables_dir, "station_seed"))
    stations_sql = weather_stations_select(warehouse.table("seed_stations"), SPARK_START_DATE)
    spark.sql(f"CREATE OR REPLACE VIEW {warehouse.table('weather_stations')} AS {stations_sql}")
    return spark.table(warehouse.table("weather_stations"))


WEATHER_STATIONS_SQL = weather_stations_select("station_seed", DUCKDB_START_DATE)

# ---------------------------------------------------------------- reading jobs


def all_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw reading with its 19 reading columns."""
    return models.all_data(_readings(spark, tables_dir))


ALL_DATA_SCAN_SQL = f"SELECT {', '.join(READING_COLUMNS)} FROM landed_readings"


def reading_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's UTC calendar date."""
    r = _readings(spark, tables_dir)
    return r.select("station_code", "date", timestamp_to_date("date").alias("calendar_date"))


TIMESTAMP_TO_DATE_SQL = "SELECT station_code, date, CAST(date AS DATE) AS calendar_date FROM landed_readings"


def reading_month_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's calendar month and year."""
    r = _readings(spark, tables_dir)
    return r.select(
        "station_code",
        "date",
        extract_month("date").alias("calendar_month"),
        extract_year("date").alias("calendar_year"),
    )


EXTRACT_MONTH_YEAR_SQL = (
    "SELECT station_code, date, CAST(month(date) AS INTEGER) AS calendar_month, "
    "CAST(year(date) AS INTEGER) AS calendar_year FROM landed_readings"
)


def reading_sentinels_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's four fact measures with failure sentinels turned into NULL."""
    r = _readings(spark, tables_dir)
    return r.select("station_code", "date", *[sentinel_to_null(m).alias(m) for m in FACT_MEASURES])


SENTINEL_TO_NULL_SQL = (
    "SELECT station_code, date, "
    + ", ".join(f"{sentinel_case(m)} AS {m}" for m in FACT_MEASURES)
    + " FROM landed_readings"
)


def project_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings reduced to code, time, date and the four fact measures."""
    return models.project_readings(_readings(spark, tables_dir))


PROJECT_READINGS_SQL = (
    "SELECT station_code, date AS date_time, CAST(date AS DATE) AS calendar_date, "
    + ", ".join(f"{sentinel_case(m)} AS {m}" for m in FACT_MEASURES)
    + " FROM landed_readings"
)


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct observed reading date with its month and year."""
    return models.distinct_dates(_readings(spark, tables_dir))


DISTINCT_DATES_SQL = (
    "SELECT DISTINCT CAST(date AS DATE) AS calendar_date, CAST(month(date) AS INTEGER) AS calendar_month, "
    "CAST(year(date) AS INTEGER) AS calendar_year FROM landed_readings"
)


def season_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct observed reading date with its southern-hemisphere season."""
    return models.season_of_observed_dates(_readings(spark, tables_dir))


SEASON_OF_DATE_SQL = (
    f"SELECT DISTINCT CAST(date AS DATE) AS calendar_date, {season_case('date')} AS year_seasson FROM landed_readings"
)


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar of observed dates, stored as table ``dim_calendar`` (rebuilt in full)."""
    warehouse = Warehouse.fresh(spark, "calendar")
    stored = warehouse.store_table(models.dim_calendar(_readings(spark, tables_dir)), "dim_calendar")
    return stored.select(*CALENDAR_COLUMNS)


DIM_CALENDAR_SQL = (
    "SELECT DISTINCT CAST(date AS DATE) AS calendar_date, CAST(month(date) AS INTEGER) AS calendar_month, "
    f"CAST(year(date) AS INTEGER) AS calendar_year, {season_case('date')} AS year_seasson FROM landed_readings"
)


def join_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected readings with the attributes of every station listed under the same code."""
    stations = models.weather_stations(_seed(spark, tables_dir))
    return models.join_stations(models.project_readings(_readings(spark, tables_dir)), stations)


JOIN_STATIONS_SQL = (
    DUCKDB_FACT_CTE
    + "SELECT station_code, date_time, calendar_date, total_precipitation, dry_bulb_air_temperature, "
    "max_air_temp_dry_bulb, min_air_temp_dry_bulb, station_name, status, brazil_state, brazil_region, "
    "latitude, longitude, altitude_in_meters FROM fact"
)


def join_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projected readings with month, year and season from the calendar of observed dates."""
    readings = _readings(spark, tables_dir)
    joined = models.join_calendar(models.project_readings(readings), models.dim_calendar(readings))
    return joined.select("station_code", "date_time", "calendar_date", "calendar_month", "calendar_year", "year_seasson")


JOIN_CALENDAR_SQL = (
    "SELECT station_code, date AS date_time, CAST(date AS DATE) AS calendar_date, "
    "CAST(month(date) AS INTEGER) AS calendar_month, CAST(year(date) AS INTEGER) AS calendar_year, "
    f"{season_case('date')} AS year_seasson FROM landed_readings"
)


def fact_weather_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide fact table, stored as table ``fact_weather_logs`` (rebuilt in full).

    The calendar attributes are computed from each reading's date with the calendar's own
    expressions, which gives the same rows as joining the calendar of the same readings
    and saves writing that calendar first. The weekly build joins its stored calendar.
    """
    warehouse = Warehouse.fresh(spark, "fact")
    readings = _readings(spark, tables_dir)
    stations = models.weather_stations(_seed(spark, tables_dir))
    fact = models.fact_weather_logs(readings, stations)
    return warehouse.store_table(fact, "fact_weather_logs", partition_by=["calendar_year"]).select(*FACT_COLUMNS)


FACT_WEATHER_LOGS_SQL = DUCKDB_FACT_CTE + "SELECT " + ", ".join(FACT_COLUMNS) + " FROM fact"

# ---------------------------------------------------------------- publishing jobs


def weekly_model_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weekly build over the landed readings, where they lie; returns the stored fact."""
    readings = parquet_source(tables_dir, "landed_readings")
    return build_models(spark, Warehouse.fresh(spark, "weekly"), read_table(spark, tables_dir, "station_seed"), readings)


WEEKLY_MODEL_BUILD_SQL = FACT_WEATHER_LOGS_SQL


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ``dim_calendar`` and ``fact_weather_logs`` as tables, from views over the readings and the station list."""
    warehouse = Warehouse.fresh(spark, "tables")
    publish_source_views(spark, warehouse, parquet_source(tables_dir, "landed_readings"), parquet_source(tables_dir, "station_seed"))
    return rebuild_models(spark, warehouse)


MATERIALIZE_TABLE_SQL = FACT_WEATHER_LOGS_SQL


def materialize_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish views ``all_data`` and ``weather_stations`` over the source tables; returns the ``weather_stations`` view."""
    warehouse = Warehouse.fresh(spark, "views")
    publish_source_views(spark, warehouse, parquet_source(tables_dir, "landed_readings"), parquet_source(tables_dir, "station_seed"))
    return spark.table(warehouse.table("weather_stations"))


MATERIALIZE_VIEW_SQL = WEATHER_STATIONS_SQL

# ---------------------------------------------------------------- lake storage jobs

REWRITTEN_YEARS = (2022, 2023)


def yearly_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all landed readings by archive year, rewrite two years, and read the location back."""
    warehouse = Warehouse.fresh(spark, "sink")
    readings = _readings(spark, tables_dir)
    write_yearly_parquet(readings, warehouse.lake_path)
    write_yearly_parquet(readings.filter(F.col("archive_year").isin(*REWRITTEN_YEARS)), warehouse.lake_path)
    return read_lake(spark, warehouse.lake_path)


YEARLY_PARQUET_SINK_SQL = f"SELECT {', '.join(LAKE_COLUMNS)} FROM landed_readings"

FIRST_REGISTERED_YEARS_END = 2017


def external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``raw_zone`` over a partly written lake, add the remaining years, register again.

    The second registration keeps the first definition; the refreshed table shows the
    year folders written after the first registration.
    """
    warehouse = Warehouse.fresh(spark, "external")
    readings = _readings(spark, tables_dir)
    early = F.col("archive_year") <= FIRST_REGISTERED_YEARS_END
    write_yearly_parquet(readings.filter(early), warehouse.lake_path)
    register_raw_zone(spark, warehouse)
    write_yearly_parquet(readings.filter(~early), warehouse.lake_path)
    register_raw_zone(spark, warehouse)
    refresh_raw_zone(spark, warehouse)
    return spark.table(warehouse.table("raw_zone")).select(*LAKE_COLUMNS)


EXTERNAL_TABLE_SQL = YEARLY_PARQUET_SINK_SQL
