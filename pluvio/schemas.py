"""Schemas, column lists and fixed vocabularies of the station data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 hourly measures, in the order the station files list them.
MEASURES: tuple[str, ...] = (
    "total_precipitation",
    "atmospheric_pressure",
    "max_atmospheric_pressure",
    "min_atmospheric_pressure",
    "solar_radiation",
    "dry_bulb_air_temperature",
    "dew_point_temperature",
    "max_air_temp_dry_bulb",
    "min_air_temp_dry_bulb",
    "max_dew_point_temp",
    "min_dew_point_temp",
    "max_relative_humidity",
    "min_relative_humidity",
    "relative_humidity",
    "wind_direction",
    "wind_max_gust",
    "wind_speed",
)

# The four measures the fact table carries; their failure sentinels become NULL there.
FACT_MEASURES: tuple[str, ...] = (
    "total_precipitation",
    "dry_bulb_air_temperature",
    "max_air_temp_dry_bulb",
    "min_air_temp_dry_bulb",
)

# Measures whose type varies between yearly files and is forced to double on ingest.
CAST_MEASURES: tuple[str, ...] = (
    "relative_humidity",
    "max_relative_humidity",
    "min_relative_humidity",
    "wind_direction",
)

# Columns named by a station file header: the date and time fields, then the measures.
FILE_COLUMNS: tuple[str, ...] = ("date", "time", *MEASURES)

# Header spellings of the published station files (line 9) and the column each one names.
# Date, time and solar radiation have two spellings each; matching is exact.
HEADER_NAMES: dict[str, str] = {
    "Data": "date",
    "Hora UTC": "time",
    "DATA (YYYY-MM-DD)": "date",
    "HORA (UTC)": "time",
    "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)": "total_precipitation",
    "PRESSAO ATMOSFERICA AO NIVEL DA ESTACAO, HORARIA (mB)": "atmospheric_pressure",
    "PRESSÃO ATMOSFERICA MAX.NA HORA ANT. (AUT) (mB)": "max_atmospheric_pressure",
    "PRESSÃO ATMOSFERICA MIN. NA HORA ANT. (AUT) (mB)": "min_atmospheric_pressure",
    "RADIACAO GLOBAL (Kj/m²)": "solar_radiation",
    "RADIACAO GLOBAL (KJ/m²)": "solar_radiation",
    "TEMPERATURA DO AR - BULBO SECO, HORARIA (°C)": "dry_bulb_air_temperature",
    "TEMPERATURA DO PONTO DE ORVALHO (°C)": "dew_point_temperature",
    "TEMPERATURA MÁXIMA NA HORA ANT. (AUT) (°C)": "max_air_temp_dry_bulb",
    "TEMPERATURA MÍNIMA NA HORA ANT. (AUT) (°C)": "min_air_temp_dry_bulb",
    "TEMPERATURA ORVALHO MAX. NA HORA ANT. (AUT) (°C)": "max_dew_point_temp",
    "TEMPERATURA ORVALHO MIN. NA HORA ANT. (AUT) (°C)": "min_dew_point_temp",
    "UMIDADE REL. MAX. NA HORA ANT. (AUT) (%)": "max_relative_humidity",
    "UMIDADE REL. MIN. NA HORA ANT. (AUT) (%)": "min_relative_humidity",
    "UMIDADE RELATIVA DO AR, HORARIA (%)": "relative_humidity",
    "VENTO, DIREÇÃO HORARIA (gr) (° (gr))": "wind_direction",
    "VENTO, RAJADA MAXIMA (m/s)": "wind_max_gust",
    "VENTO, VELOCIDADE HORARIA (m/s)": "wind_speed",
}

# Macro-regions and the two-letter state codes of each; any other code maps to "N/A".
REGION_STATES: dict[str, tuple[str, ...]] = {
    "North": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Northeast": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Central-West": ("DF", "GO", "MS", "MT"),
    "Southeast": ("ES", "MG", "RJ", "SP"),
    "South": ("PR", "RS", "SC"),
}

# Station status text and its English label; any other text maps to "N/A".
STATUS_LABELS: dict[str, str] = {
    "Pane": "Malfunction",
    "Operante": "Operating",
}

# Failure sentinel written by a broken sensor, and the bound below which the models
# treat a value as a failure.
FAILED_SENSOR = -9999.0
SENTINEL_BOUND = -9000.0

READING_FIELDS = [
    T.StructField("station_code", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASURES],
]

# One reading of the lake, as stored: 19 reading columns plus the archive year.
LAKE_SCHEMA = T.StructType([*READING_FIELDS, T.StructField("archive_year", T.IntegerType())])

# The raw reading columns every model reads (the lake without its partition column).
READING_COLUMNS: tuple[str, ...] = tuple(f.name for f in READING_FIELDS)
LAKE_COLUMNS: tuple[str, ...] = (*READING_COLUMNS, "archive_year")

# The station list as the seed file holds it (the columns the models use).
SEED_SCHEMA = T.StructType(
    [
        T.StructField("cd_estacao", T.StringType()),
        T.StructField("dc_nome", T.StringType()),
        T.StructField("cd_situacao", T.StringType()),
        T.StructField("sg_estado", T.StringType()),
        T.StructField("vl_latitude", T.DoubleType()),
        T.StructField("vl_longitude", T.DoubleType()),
        T.StructField("vl_altitude", T.DoubleType()),
        T.StructField("dt_inicio_operacao", T.StringType()),
    ]
)
SEED_COLUMNS: tuple[str, ...] = tuple(f.name for f in SEED_SCHEMA.fields)

STATION_COLUMNS: tuple[str, ...] = (
    "station_name",
    "station_code",
    "status",
    "brazil_state",
    "brazil_region",
    "latitude",
    "longitude",
    "altitude_in_meters",
    "start_date",
)

CALENDAR_COLUMNS: tuple[str, ...] = ("calendar_date", "calendar_month", "calendar_year", "year_seasson")

PROJECTED_READING_COLUMNS: tuple[str, ...] = (
    "station_code",
    "date_time",
    "calendar_date",
    *FACT_MEASURES,
)

FACT_COLUMNS: tuple[str, ...] = (
    "station_code",
    "date_time",
    "calendar_date",
    *FACT_MEASURES,
    "station_name",
    "status",
    "brazil_state",
    "brazil_region",
    "latitude",
    "longitude",
    "altitude_in_meters",
    "calendar_month",
    "calendar_year",
    "year_seasson",
)

MEMBER_KEY: tuple[str, ...] = ("archive_name", "member_path")
LINE_KEY: tuple[str, ...] = ("archive_name", "member_path", "line_number")

# The archive members table: one row per file inside a yearly archive, with its bytes.
STATION_FILES_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Readings of the rain gauge network.
GAUGE_SCHEMA = T.StructType(
    [
        T.StructField("station_code", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("total_precipitation", T.DoubleType()),
    ]
)

# Fixed schemas of the input tables, so reads need no schema inference.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "landed_readings": LAKE_SCHEMA,
    "station_seed": SEED_SCHEMA,
    "station_files": STATION_FILES_SCHEMA,
    "delivered_files": STATION_FILES_SCHEMA,
    "gauge_readings": GAUGE_SCHEMA,
}
