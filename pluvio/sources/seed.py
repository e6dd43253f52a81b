"""The station list (seed): loading it by column name into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.schemas import SEED_SCHEMA


def select_seed_columns(raw: DataFrame) -> DataFrame:
    """Keep the eight known station-list columns, by name, with their fixed types.

    Text columns are kept exactly as given (no trimming or case change); extra columns of
    the source are not carried.
    """
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SEED_SCHEMA.fields])


def load_station_seed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the station list from a Parquet table or from a comma-separated file with a header.

    A CSV seed is read with every column as text, so codes such as ``A07123`` and dates
    such as ``07/05/2000`` keep their exact spelling, and is then cast by column name.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return select_seed_columns(raw)
