"""Daily rain per state, kept up to date while readings stream into a landing folder.

The stream joins each reading to the (static) station list and keeps one running total
per (state, day, station) in the streaming state store. No watermark is set: a reading of
a day seen long ago still updates that day. Each micro-batch's updated keys are written
to a change log keyed by batch id; a replayed batch overwrites its own folder, so a
restart after a failure neither loses nor doubles anything. The current result is the
latest change of every key, rolled up to (state, day). A snapshot of the latest changes
(:func:`snapshot_rain_changes`) bounds what a read has to scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pluvio.functions.expressions import scaled_units, units_to_value
from pluvio.operators.models import project_readings
from pluvio.schemas import LAKE_SCHEMA
from pluvio.session import bounded_broadcast

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("brazil_state", T.StringType()),
        T.StructField("calendar_date", T.DateType()),
        T.StructField("station_code", T.StringType()),
        T.StructField("rain_units", T.LongType()),
        T.StructField("rain_values", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


MARKER_SCHEMA = T.StructType([T.StructField("upto", T.LongType())])


def _changes_path(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/changes"


def _checkpoint_path(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/checkpoint"


def start_rain_by_state_day(
    spark: SparkSession,
    landing_folder: str,
    stations: DataFrame,
    output_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over Parquet reading files arriving in ``landing_folder``.

    ``stations`` is the station dimension (``weather_stations``); ``output_root`` holds
    the change log and the stream checkpoint. With ``available_now`` the query processes
    what has arrived and stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(LAKE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    readings = project_readings(reader.parquet(landing_folder))
    states = bounded_broadcast(stations.select("station_code", "brazil_state"))
    per_station_day = (
        readings.join(states, "station_code")
        .groupBy("brazil_state", "calendar_date", "station_code")
        .agg(
            F.sum(scaled_units("total_precipitation")).alias("rain_units"),
            F.count("total_precipitation").alias("rain_values"),
        )
    )
    changes = _changes_path(output_root)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .parquet(f"{changes}/batch={batch_id}")
        )

    writer = (
        per_station_day.writeStream.outputMode("update")
        .option("checkpointLocation", _checkpoint_path(output_root))
        .foreachBatch(write_changes)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshot_path(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/snapshots"


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def latest_snapshot_batch(spark: SparkSession, output_root: str) -> int | None:
    """The batch id reached by the newest completed snapshot, if any."""
    markers = _read_or_empty(spark, f"{_snapshot_path(output_root)}/complete/upto=*", MARKER_SCHEMA)
    return markers.agg(F.max("upto")).first()[0]


def _latest_changes(spark: SparkSession, output_root: str) -> DataFrame:
    """The latest change per (state, day, station): newest snapshot plus later batches."""
    upto = latest_snapshot_batch(spark, output_root)
    changes = _read_or_empty(spark, f"{_changes_path(output_root)}/batch=*", CHANGE_SCHEMA)
    if upto is not None:
        base = _read_or_empty(spark, f"{_snapshot_path(output_root)}/upto={upto}", CHANGE_SCHEMA)
        changes = base.unionByName(changes.filter(F.col("batch_id") > upto))
    return changes.groupBy("brazil_state", "calendar_date", "station_code").agg(
        F.max_by(F.struct("rain_units", "rain_values", "batch_id"), "batch_id").alias("_latest")
    )


def snapshot_rain_changes(spark: SparkSession, output_root: str) -> int | None:
    """Fold the change log into a snapshot so reads no longer scan every batch.

    The snapshot holds the latest change per key up to the newest batch written so far
    and is published by a completion marker written after it, so a reader never sees a
    half-written snapshot. Change folders are kept; readers skip those the snapshot
    covers. Returns the batch id the snapshot reaches, or None when there is no change.
    """
    changes = _read_or_empty(spark, f"{_changes_path(output_root)}/batch=*", CHANGE_SCHEMA)
    upto = changes.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    latest = _latest_changes(spark, output_root).filter(F.col("_latest.batch_id") <= upto)
    snapshot = latest.select(
        "brazil_state",
        "calendar_date",
        "station_code",
        F.col("_latest.rain_units").alias("rain_units"),
        F.col("_latest.rain_values").alias("rain_values"),
        F.col("_latest.batch_id").alias("batch_id"),
    )
    snapshot.write.mode("overwrite").parquet(f"{_snapshot_path(output_root)}/upto={upto}")
    spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite").parquet(
        f"{_snapshot_path(output_root)}/complete/upto={upto}"
    )
    return upto


def read_rain_by_state_day(spark: SparkSession, output_root: str) -> DataFrame:
    """The current daily rain per state: latest change per (state, day, station), rolled up."""
    latest = _latest_changes(spark, output_root)
    return latest.groupBy("brazil_state", "calendar_date").agg(
        units_to_value(F.sum("_latest.rain_units")).alias("rain_mm"),
        F.count(F.lit(1)).alias("stations"),
    )


def run_rain_by_state_day(
    spark: SparkSession, landing_folder: str, stations: DataFrame, output_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every reading file that has arrived, then return the current totals."""
    query = start_rain_by_state_day(spark, landing_folder, stations, output_root, max_files_per_trigger)
    query.awaitTermination()
    return read_rain_by_state_day(spark, output_root)
