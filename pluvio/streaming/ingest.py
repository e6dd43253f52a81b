"""Continuous ingest: station files published into a landing folder -> the year-partitioned lake.

Members arrive over many micro-batches, and whether a member counts depends on its whole
archive (the year-folder rule: once an archive holds a ``<year>/`` folder only that
folder's files count). The stream therefore keeps two small staged tables in the
warehouse and rebuilds only the archive years that new batches touch, after each batch or,
where a run ends with what has arrived, once at its end:

* a member index (archive, year, path) of every member seen, any file type;
* the cleaned readings of every station CSV seen, tagged with archive and path.

Staged readings are read only to be written to the lake. Which years are left without any is counted in passing.

A member path listed twice is taken once, even across batches, by streaming duplicate
removal on ``(archive_name, member_path)`` (its state holds only the keys). Staged tables
are written per batch id and replaced when a batch is replayed; lake years are replaced
with dynamic partition overwrite. Stopping and restarting from the checkpoint therefore
leaves the same lake as one uninterrupted run, and once everything has arrived the lake
equals a batch ingest of the same members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pluvio.operators.cleaning import clean_station_files
from pluvio.schemas import LAKE_COLUMNS, LAKE_SCHEMA, STATION_FILES_SCHEMA
from pluvio.sources.archives import select_archive_years, year_folder_rule
from pluvio.sources.lake import Warehouse, register_raw_zone, stored_rows, write_yearly_parquet

MEMBER_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("archive_year", T.IntegerType()),
        T.StructField("member_path", T.StringType()),
    ]
)


def _staged(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"stream_ingest/{name}")


def _read_staged(spark: SparkSession, path: str, schema: T.StructType, years: list[int]) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(f"{path}/batch=*")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], schema)
    return df.filter(F.col("archive_year").isin(*years))


STAGED_READINGS_SCHEMA = T.StructType(
    [T.StructField("archive_name", T.StringType()), T.StructField("source_file", T.StringType()), *LAKE_SCHEMA.fields]
)

PUBLISHED_SCHEMA = T.StructType([T.StructField("upto", T.LongType())])


def rebuild_lake_years(spark: SparkSession, warehouse: Warehouse, years: list[int]) -> None:
    """Rewrite the given archive years of the lake from the staged members and readings.

    A year whose staged members now keep no reading loses its folder, as a batch ingest
    would never have written it.
    """
    if not years:
        return
    members = _read_staged(spark, _staged(warehouse, "members"), MEMBER_INDEX_SCHEMA, years)
    kept = year_folder_rule(members).select("archive_name", F.col("member_path").alias("source_file")).distinct()
    readings = _read_staged(spark, _staged(warehouse, "readings"), STAGED_READINGS_SCHEMA, years)
    lake_rows = readings.join(kept, ["archive_name", "source_file"], "left_semi").select(*LAKE_COLUMNS)
    written = Observation()
    counts = [F.count_if(F.col("archive_year") == year).alias(str(year)) for year in years]
    write_yearly_parquet(lake_rows.observe(written, *counts), warehouse.lake_path)
    register_raw_zone(spark, warehouse)
    for year in sorted(year for year in years if not written.get[str(year)]):
        empty = spark.createDataFrame([], LAKE_SCHEMA).drop("archive_year")
        view = f"_pluvio_empty_{abs(hash((warehouse.database, year)))}"
        empty.createOrReplaceTempView(view)
        spark.sql(
            f"INSERT OVERWRITE TABLE {warehouse.table('raw_zone')} PARTITION (archive_year = {int(year)}) "
            f"SELECT * FROM {view}"
        )
        spark.catalog.dropTempView(view)


def publish_staged(spark: SparkSession, warehouse: Warehouse) -> None:
    """Rebuild the lake years of all batches staged since this was last done. A stopped run is made up for by the next."""
    schema = T.StructType([*MEMBER_INDEX_SCHEMA.fields, T.StructField("batch", T.LongType())])
    staged = stored_rows(spark, _staged(warehouse, "members"), schema)
    published = stored_rows(spark, _staged(warehouse, "published"), PUBLISHED_SCHEMA).agg(F.max("upto")).first()[0]
    new = staged.filter(F.col("batch") > (-1 if published is None else published))
    years = new.groupBy("archive_year").agg(F.max("batch").alias("batch")).collect()
    if years:
        rebuild_lake_years(spark, warehouse, [r.archive_year for r in years])
        upto = spark.createDataFrame([(max(r.batch for r in years),)], PUBLISHED_SCHEMA)
        upto.write.mode("append").parquet(_staged(warehouse, "published"))


def start_ingest_stream(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    start_year: int,
    end_year: int,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    publish_each_batch: bool = True,
) -> StreamingQuery:
    """Start ingesting member files (Parquet rows shaped like ``station_files``) from ``landing_folder``.

    Without ``publish_each_batch`` the lake only shows the new files after :func:`publish_staged`.
    """
    warehouse.ensure_database(spark)
    reader = spark.readStream.schema(STATION_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    members = select_archive_years(reader.parquet(landing_folder), start_year, end_year)
    first_seen = members.dropDuplicates(["archive_name", "member_path"])

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read up to three times (member index, readings, touched years); keep it
        # for the duration of the batch. A lost copy is recomputed from the landed files.
        batch = batch.persist()
        try:
            index = batch.select("archive_name", "archive_year", "member_path")
            index.write.mode("overwrite").parquet(f"{_staged(warehouse, 'members')}/batch={batch_id}")
            clean = clean_station_files(batch.drop("archive_year"), start_year, end_year, apply_folder_rule=False)
            staged = clean.select("archive_name", "source_file", *LAKE_COLUMNS)
            staged.write.mode("overwrite").parquet(f"{_staged(warehouse, 'readings')}/batch={batch_id}")
            if publish_each_batch:
                years = [r.archive_year for r in index.select("archive_year").distinct().collect()]
                rebuild_lake_years(spark, warehouse, years)
        finally:
            batch.unpersist()

    writer = (
        first_seen.writeStream.option("checkpointLocation", _staged(warehouse, "checkpoint"))
        .foreachBatch(ingest_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest_stream(
    spark: SparkSession,
    landing_folder: str,
    warehouse: Warehouse,
    start_year: int,
    end_year: int,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every member file that has arrived, then return the lake's rows."""
    query = start_ingest_stream(
        spark, landing_folder, warehouse, start_year, end_year, max_files_per_trigger, publish_each_batch=False
    )
    query.awaitTermination()
    publish_staged(spark, warehouse)
    return register_raw_zone(spark, warehouse)
