"""What the published archives tell about the station list and the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.functions.expressions import parse_decimal_comma
from pluvio.schemas import LAKE_COLUMNS
from pluvio.session import bounded_broadcast
from pluvio.sources.station_files import preamble_fields


def _day_month_year(founded: Column) -> Column:
    """``YYYY-MM-DD`` or ``DD/MM/YY`` as ``DD/MM/YYYY``; two-digit years mean 1950 to 2049, other text gives NULL."""
    text = F.trim(founded)
    century = F.when(F.substring(text, 7, 2) >= "50", "19").otherwise("20")
    return (
        F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.regexp_replace(text, r"^(\d+)-(\d+)-(\d+)$", "$3/$2/$1"))
        .when(text.rlike(r"^\d\d/\d\d/\d\d$"), F.concat(F.substring(text, 1, 6), century, F.substring(text, 7, 2)))
        .when(text.rlike(r"^\d\d/\d\d/\d{4}$"), text)
    )


def draft_missing_stations(members: DataFrame, seed: DataFrame) -> DataFrame:
    """Station-list rows for stations that send files but are not on the list.

    All values of a station come from the preamble of one file: that of its latest archive, and there the last by path. The
    files tell no status, so that stays NULL.
    """
    files = preamble_fields(members).filter(F.col("station_code").isNotNull())
    values = [c for c in files.columns if c not in ("archive_name", "archive_year", "member_path", "station_code")]
    latest = files.groupBy("station_code").agg(F.max(F.struct("archive_year", "member_path", *values)).alias("file"))
    listed = seed.select(F.col("cd_estacao").alias("station_code")).distinct()
    return latest.join(bounded_broadcast(listed), "station_code", "left_anti").select(
        F.col("station_code").alias("cd_estacao"),
        F.col("file.name").alias("dc_nome"),
        F.lit(None).cast("string").alias("cd_situacao"),
        F.col("file.state").alias("sg_estado"),
        parse_decimal_comma(F.col("file.latitude")).alias("vl_latitude"),
        parse_decimal_comma(F.col("file.longitude")).alias("vl_longitude"),
        parse_decimal_comma(F.col("file.altitude")).alias("vl_altitude"),
        _day_month_year(F.col("file.founded")).alias("dt_inicio_operacao"),
    )


STATION_YEAR = ("archive_year", "station_code")


def _fingerprint() -> list[Column]:
    """128 bits that stand for a reading's time and measures. Hashes skip NULLs, so they are told which values are missing."""
    values = [part for c in LAKE_COLUMNS if c not in STATION_YEAR for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_hash_{seed}") for seed in (1, 2)]


def differing_station_years(archive: DataFrame, lake: DataFrame) -> DataFrame:
    """Station-years whose readings in the lake are not those of the archives, copies counted.

    Equal rows are counted on both sides first, which needs no join and spreads busy stations over all tasks. Readings of a station-year
    are taken as equal if their 128-bit fingerprints are, so that only these are shuffled. Among a billion different readings
    of one station-year, the chance that any two share one is about 1 in 10^21.
    """
    sides = archive.select(*STATION_YEAR, *_fingerprint(), F.lit(1).alias("a"), F.lit(0).alias("l")).unionByName(
        lake.select(*STATION_YEAR, *_fingerprint(), F.lit(0).alias("a"), F.lit(1).alias("l"))
    )
    rows = sides.groupBy(*STATION_YEAR, "_hash_1", "_hash_2").agg(F.sum("a").alias("a"), F.sum("l").alias("l"))
    return (
        rows.groupBy(*STATION_YEAR)
        .agg(
            F.sum("a").alias("archive_readings"),
            F.sum("l").alias("lake_readings"),
            F.sum(F.greatest(F.col("a") - F.col("l"), F.lit(0))).alias("only_in_archive"),
            F.sum(F.greatest(F.col("l") - F.col("a"), F.lit(0))).alias("only_in_lake"),
        )
        .filter((F.col("only_in_archive") > 0) | (F.col("only_in_lake") > 0))
    )
