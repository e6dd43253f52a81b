"""Where stations lie, and the nearest ones that have a value at a given time.

Which stations can stand in for another one changes from day to day, so there is no fixed table of neighbours. Each day (or month) is
searched on its own: it has one row per station at most, however long the series are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Distances that are held at once while searching.
BLOCK = 1 << 22


def station_positions(station_list: DataFrame) -> DataFrame:
    """``station_code``, ``latitude`` and ``longitude`` of every station with a complete position.

    Of several positions of one code the smallest counts, by latitude and then longitude.
    """
    position = F.struct(F.col("vl_latitude").alias("latitude"), F.col("vl_longitude").alias("longitude"))
    complete = F.col("vl_latitude").isNotNull() & F.col("vl_longitude").isNotNull() & ~F.isnan("vl_latitude") & ~F.isnan("vl_longitude")
    found = station_list.filter(complete & F.col("cd_estacao").isNotNull()).groupBy(F.col("cd_estacao").alias("station_code"))
    return found.agg(F.min(position).alias("p")).select("station_code", "p.latitude", "p.longitude")


def distance_km(latitude, longitude, other_latitude, other_longitude, functions=np):
    """Great-circle distance of positions in degrees; ``functions`` is numpy or ``pyspark.sql.functions``."""
    f = functions
    rad = np.pi / 180
    across = f.sin((other_latitude - latitude) * (rad / 2)) ** 2
    along = f.sin((other_longitude - longitude) * (rad / 2)) ** 2
    share = across + f.cos(latitude * rad) * f.cos(other_latitude * rad) * along
    arcsine = np.arcsin if f is np else f.asin
    least = np.minimum if f is np else f.least
    return 2 * EARTH_RADIUS_KM * arcsine(f.sqrt(least(share, 1.0 if f is np else f.lit(1.0))))


def _nearest(at: np.ndarray, value: np.ndarray, wanted: np.ndarray, count: int) -> list[list[dict]]:
    """For each of ``wanted`` (places in ``at``, positions in degrees), the ``count`` nearest other places with a value; ties in their order."""
    latitude, longitude = np.radians(at).T
    points = np.column_stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])
    having = np.flatnonzero(~np.isnan(value))
    last = len(having) - min(count + 1, len(having))
    rows, found = max(1, BLOCK // max(1, len(having))), []
    for start in range(0, len(wanted), rows):
        places = wanted[start : start + rows]
        # The angle's cosine finds the candidates of many stations at once; close ones are then told apart by the exact distance.
        cosines = points[places] @ points[having].T
        limits = np.partition(cosines, last, axis=1)[:, last] if len(having) else np.zeros(len(places))
        for place, near in zip(places, cosines >= limits[:, None] - 1e-13):
            others = having[near]
            others = others[others != place]
            km = distance_km(*at[place], *at[others].T)
            first = np.argsort(km, kind="stable")[:count]
            found.append([{"km": k, "value": v} for k, v in zip(km[first].tolist(), value[others[first]].tolist())])
    return found


def with_nearest(values: DataFrame, period: str, count: int) -> DataFrame:
    """The nearest other stations that have a value in the same period.

    ``values`` has one row per station and period: ``station_code``, ``latitude``, ``longitude``, ``value`` and ``wanted``. The result has a row for each
    wanted one, with ``value`` and ``nearest``: up to ``count`` pairs of ``km`` and ``value``, nearest first, ties by station_code.
    """
    kind = values.schema[period].dataType.simpleString()
    schema = f"station_code string, {period} {kind}, value double, nearest array<struct<km: double, value: double>>"

    def search(stations: pa.Table) -> pa.Table:
        stations = stations.sort_by("station_code")
        at = np.column_stack([stations["latitude"].to_numpy(), stations["longitude"].to_numpy()])
        wanted = np.flatnonzero(stations["wanted"].to_numpy())
        value = pc.fill_null(stations["value"], np.nan).to_numpy()
        nearest = pa.array(_nearest(at, value, wanted, count), pa.list_(pa.struct([("km", pa.float64()), ("value", pa.float64())])))
        return stations.select(["station_code", period, "value"]).take(wanted).append_column("nearest", nearest)

    # A few rows per period still mean work, so the tasks are not put together by the size of their rows.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = values.select(period, "station_code", "latitude", "longitude", "value", "wanted").repartition(tasks, period)
    return chosen.groupBy(period).applyInArrow(search, schema)
