"""Alarms for gauges that have fallen silent, kept up to date while readings stream in.

What is kept of a station is when it was heard without a longer pause: a few spans of time, however many readings there were. Each batch adds its
own spans and joins those that a reading has brought together, so readings may come late, repeated and in any order. A silence is what lies between two
spans, or after the last one, measured by the latest time of the whole network; no reading of the silent station is needed for its alarm.

The spans of a batch go into one of two folders in turn, next to those of the batch before. A batch that is run again after a stop starts from the
same spans as the first time, so no alarm is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvio.schemas import GAUGE_SCHEMA
from pluvio.sources.lake import stored_rows

SILENT_HOURS = 72
SPANS = "station_code string, since timestamp_ntz, until timestamp_ntz, batch long"


def _later(time: str) -> Column:
    return F.col(time) + F.expr(f"INTERVAL {SILENT_HOURS} HOURS")


def _joined(spans: DataFrame) -> DataFrame:
    """Spans of a station that are no silence apart, as one."""
    ordered = Window.partitionBy("station_code").orderBy("since", "until")
    before = spans.withColumn("before", F.max("until").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    apart = F.col("since") > _later("before")
    numbered = before.withColumn("span", F.sum(F.when(apart, 1).otherwise(0)).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("station_code", "span").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("span")


def heard_spans(readings: DataFrame) -> DataFrame:
    """When each station was heard without a silence in between. The readings of a day are one span from the start."""
    days = readings.groupBy("station_code", F.to_date("date").alias("day")).agg(F.min("date").alias("since"), F.max("date").alias("until"))
    return _joined(days.drop("day"))


def silences(spans: DataFrame) -> DataFrame:
    """``station_code``, ``last_seen`` and ``heard_again`` (NULL while it lasts) of every silence of more than three days."""
    following = F.lead("since").over(Window.partitionBy("station_code").orderBy("since"))
    latest = spans.agg(F.max("until")).scalar()
    found = spans.select("station_code", F.col("until").alias("last_seen"), following.alias("heard_again"))
    return found.filter(F.col("heard_again").isNotNull() | (latest > _later("last_seen")))


def _folder(root: str, batch: int) -> str:
    return f"{root}/spans-{batch % 2}"


def start_silence_alarms(spark: SparkSession, landing_folder: str, root: str, max_files_per_trigger: int | None = None):
    """Take in all readings (Parquet files) that have arrived in ``landing_folder`` since the last run, and end."""
    schema = spark.createDataFrame([], SPANS).schema

    def add(readings: DataFrame, batch: int) -> None:
        new = heard_spans(readings)
        if batch:
            before = stored_rows(readings.sparkSession, _folder(root, batch - 1), schema)
            new = _joined(before.drop("batch").unionByName(new))
        new.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(_folder(root, batch))

    stream = spark.readStream.schema(GAUGE_SCHEMA)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = stream.parquet(landing_folder).writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(availableNow=True).start()


def read_silence_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The alarms after the latest batch."""
    schema = spark.createDataFrame([], SPANS).schema
    both = [stored_rows(spark, _folder(root, batch), schema) for batch in (0, 1)]
    batches = [spans.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0] for spans in both]
    return silences(both[batches.index(max(batches))].drop("batch"))


def run_silence_alarms(spark: SparkSession, landing_folder: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every reading that has arrived, then return the current alarms."""
    start_silence_alarms(spark, landing_folder, root, max_files_per_trigger).awaitTermination()
    return read_silence_alarms(spark, root)
