"""Ingest jobs: yearly archives -> cleaned readings -> the year-partitioned lake -> ``raw_zone``.

One lazy plan parses and cleans every selected archive and ends in one write. The write
replaces only the year folders it produces, so a rerun with the same arguments gives the
same lake, and years outside the range are never touched.

Progress is recorded in a small Parquet table (``ingest_progress``) beside the lake. A run
that stops part-way (a lost driver, a killed job) is resumed by calling the job again
with the same arguments: year chunks already recorded are skipped unless their archives were
published again in the meantime, and a chunk that was
written but not recorded is simply written again, which replaces the same year folders.
The commit protocol publishes a year folder only at job commit, so an interrupted write
leaves no partial year visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.operators.cleaning import clean_members, clean_station_files
from pluvio.plans.models_build import build_models, lake_from_readings
from pluvio.schemas import LAKE_COLUMNS, MEMBER_KEY
from pluvio.session import new_run_folder, read_table
from pluvio.sources.archives import select_archive_years, station_csv_members
from pluvio.sources.lake import (
    SOURCE_COLUMNS,
    STORED_SCHEMA,
    Warehouse,
    lake_writer_rows,
    refresh_raw_zone,
    register_raw_zone,
    replace_members,
    write_yearly_parquet,
)
from pluvio.sources.station_files import with_header_faults
from pluvio.sources.zip_archives import read_zip_archives

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("chunk_start", T.IntegerType()),
        T.StructField("chunk_end", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("input", T.LongType()),
    ]
)


class IngestStopped(RuntimeError):
    """Raised by a progress callback to stop an ingest between chunks."""


def _progress_path(warehouse: Warehouse) -> str:
    return warehouse.path("ingest_progress")


def _recorded_chunks(spark: SparkSession, warehouse: Warehouse, start_year: int, end_year: int):
    """The open run of this year range, if any, and the chunks it has recorded.

    A run is closed by a row whose chunk bounds are NULL.
    """
    try:
        progress = spark.read.schema(PROGRESS_SCHEMA).parquet(_progress_path(warehouse))
        rows = (
            progress.filter((F.col("start_year") == start_year) & (F.col("end_year") == end_year))
            .select("run_id", "chunk_start", "chunk_end", "recorded_at", "input")
            .collect()
        )
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None, set()
        raise
    runs: dict[str, list] = {}
    for r in rows:
        runs.setdefault(r.run_id, []).append(r)
    open_runs = [rid for rid, rs in runs.items() if all(r.chunk_start is not None for r in rs)]
    if not open_runs:
        return None, set()
    latest = max(open_runs, key=lambda rid: max(r.recorded_at for r in runs[rid]))
    return latest, {(r.chunk_start, r.chunk_end, r.input) for r in runs[latest]}


def _state_of_archives(station_files: DataFrame, start_year: int, end_year: int) -> int:
    """A number that changes when an archive of these years gains or loses a member or has one published again."""
    members = select_archive_years(station_files, start_year, end_year)
    state = F.pmod(F.xxhash64("archive_name", "member_path", "modified_at"), F.lit(2**31))
    return members.agg(F.coalesce(F.sum(state), F.lit(0))).first()[0]


def _record(spark: SparkSession, warehouse: Warehouse, start_year: int, end_year: int, run_id: str, chunk) -> None:
    row = [(start_year, end_year, run_id, *(chunk or (None, None, None)))]
    df = spark.createDataFrame(row, "start_year int, end_year int, run_id string, chunk_start int, chunk_end int, input long")
    df.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(_progress_path(warehouse))


def year_chunks(start_year: int, end_year: int, years_per_commit: int | None) -> list[tuple[int, int]]:
    """Split an inclusive year range into commit units (one unit when ``years_per_commit`` is None)."""
    if years_per_commit is None:
        return [(start_year, end_year)]
    return [(y, min(y + years_per_commit - 1, end_year)) for y in range(start_year, end_year + 1, years_per_commit)]


def ingest_years(
    spark: SparkSession,
    station_files: DataFrame,
    warehouse: Warehouse,
    start_year: int,
    end_year: int,
    years_per_commit: int | None = None,
    on_chunk_written: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Load archives ``start_year`` to ``end_year`` into the warehouse lake and return ``raw_zone``.

    By default the whole range is one plan and one write: the archive table is scanned
    once. ``years_per_commit`` splits the range into several writes, which bounds the work
    a failure can lose when the archive table is laid out by archive (one folder per
    archive, so a chunk reads only its own archives). ``on_chunk_written`` is called after
    each chunk's data is committed and before its progress is recorded.
    """
    run_id, done = _recorded_chunks(spark, warehouse, start_year, end_year)
    if run_id is None:
        run_id = uuid.uuid4().hex
    for chunk in year_chunks(start_year, end_year, years_per_commit):
        state = _state_of_archives(station_files, *chunk)
        if (*chunk, state) in done:
            continue
        write_yearly_parquet(clean_station_files(station_files, *chunk), warehouse.lake_path)
        if on_chunk_written is not None:
            on_chunk_written(*chunk)
        _record(spark, warehouse, start_year, end_year, run_id, (*chunk, state))
    _record(spark, warehouse, start_year, end_year, run_id, None)
    return register_raw_zone(spark, warehouse)


def load_delivery(spark: SparkSession, delivered: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the files of a delivery into the lake, except those whose header does not name all columns.

    The readings of a loaded file replace those that the same file (archive and path) sent before, also if it has none now; all others stay. A faulty
    file would lose its readings without a word. It changes nothing in the lake and goes into the ``quarantine`` folder, bytes included, where it can be
    mended and delivered again; files that earlier deliveries left there stay. Loading a delivery again changes nothing.

    Returns one row per station file: what its header lacks, what was not recognised and how many readings it gave.
    """
    members = with_header_faults(station_csv_members(delivered))
    in_order = F.size("missing") == 0
    checked = new_run_folder(spark, "delivery-files")
    members.select(*MEMBER_KEY, "archive_year", "missing", "unrecognised").distinct().write.parquet(checked)
    checked = spark.read.parquet(checked)
    staged = new_run_folder(spark, "delivery")
    lake_writer_rows(clean_members(members.filter(in_order))).write.parquet(staged)
    readings = spark.read.schema(STORED_SCHEMA).parquet(staged)

    loaded = checked.filter(in_order).withColumnRenamed("member_path", "source_file")
    replace_members(readings, loaded, SOURCE_COLUMNS, warehouse.lake_path)
    faulty = members.filter(~in_order).dropDuplicates(list(MEMBER_KEY))
    replace_members(faulty, checked.filter(~in_order), MEMBER_KEY, warehouse.path("quarantine"))

    kept = readings.groupBy("archive_name", F.col("source_file").alias("member_path")).agg(F.count("*").alias("kept_readings"))
    return checked.join(kept, list(MEMBER_KEY), "left").select(
        *MEMBER_KEY,
        F.when(in_order, "loaded").otherwise("quarantined").alias("status"),
        "missing",
        "unrecognised",
        F.coalesce("kept_readings", F.lit(0)).cast("long").alias("readings"),
    )


def merge_delivery_into_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the delivered files into a lake that holds the readings of all station files; returns its rows with their source."""
    warehouse = Warehouse.fresh(spark, "merge")
    write_yearly_parquet(clean_station_files(read_table(spark, tables_dir, "station_files")), warehouse.lake_path)
    load_delivery(spark, read_table(spark, tables_dir, "delivered_files"), warehouse)
    return spark.read.schema(STORED_SCHEMA).parquet(warehouse.lake_path).select("source_file", *LAKE_COLUMNS)


def strict_ingest(spark: SparkSession, station_files: DataFrame, warehouse: Warehouse, start_year: int, end_year: int) -> DataFrame:
    """Load whole archives or nothing: a year with a station file whose header does not name all columns is refused.

    One row per archive year: ``status`` (``loaded`` or ``refused``), ``faulty_members`` (sorted paths) and ``readings``, how many the year brings into the
    lake. The lake keeps what it held of a refused year, and other years are loaded all the same.
    """
    members = with_header_faults(station_csv_members(station_files, start_year, end_year))
    checked = new_run_folder(spark, "strict-files")
    members.select("archive_year", "member_path", (F.size("missing") > 0).alias("faulty")).distinct().write.parquet(checked)
    checked = spark.read.parquet(checked)
    years = checked.groupBy("archive_year").agg(F.sort_array(F.collect_set(F.when(F.col("faulty"), F.col("member_path")))).alias("faulty_members"))
    loaded = [r.archive_year for r in checked.groupBy("archive_year").agg(F.max("faulty").alias("faulty")).filter(~F.col("faulty")).collect()]

    staged = new_run_folder(spark, "strict")
    lake_writer_rows(clean_members(members.filter(F.col("archive_year").isin(loaded)))).write.parquet(staged)
    readings = spark.read.schema(STORED_SCHEMA).parquet(staged)
    write_yearly_parquet(readings, warehouse.lake_path)
    kept = readings.groupBy("archive_year").agg(F.count("*").alias("readings"))
    status = F.when(F.size("faulty_members") > 0, "refused").otherwise("loaded")
    return years.join(kept, "archive_year", "left").select(
        "archive_year", status.alias("status"), "faulty_members", F.coalesce("readings", F.lit(0)).cast("long").alias("readings")
    )


def strict_ingest_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered archives of 2013 to 2023 into a fresh lake, as long as all of their files are in order."""
    files = read_table(spark, tables_dir, "delivered_files")
    return strict_ingest(spark, files, Warehouse.fresh(spark, "strict"), INGEST_START_YEAR, INGEST_END_YEAR)


def ingest_zip_folder(spark: SparkSession, folder: str, warehouse: Warehouse, start_year: int, end_year: int) -> DataFrame:
    """Load the archives ``<year>.zip`` of a folder into the lake and return table ``raw_zone``. The archives are only read."""
    return ingest_years(spark, read_zip_archives(spark, folder, start_year, end_year), warehouse, start_year, end_year)


def load_delivery_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the delivered files into a fresh lake and report on each of them."""
    return load_delivery(spark, read_table(spark, tables_dir, "delivered_files"), Warehouse.fresh(spark, "delivery"))


INGEST_START_YEAR = 2013
INGEST_END_YEAR = 2023


def ingest_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archives of 2013 to 2023 into a fresh lake and return its rows."""
    warehouse = Warehouse.fresh(spark, "ingest")
    files = read_table(spark, tables_dir, "station_files")
    return ingest_years(spark, files, warehouse, INGEST_START_YEAR, INGEST_END_YEAR)


RELOAD_START_YEAR = 2021
RELOAD_END_YEAR = 2023


def reload_years_into_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the archives of 2021 to 2023 into a lake holding the landed readings.

    A reloaded year that yields readings replaces that year's folder; every other folder,
    including a range year whose archive yields nothing, keeps its files unchanged.
    """
    warehouse = Warehouse.fresh(spark, "reload")
    lake_from_readings(spark, warehouse, read_table(spark, tables_dir, "landed_readings"))
    files = read_table(spark, tables_dir, "station_files")
    lake = ingest_years(spark, files, warehouse, RELOAD_START_YEAR, RELOAD_END_YEAR)
    refresh_raw_zone(spark, warehouse)
    return lake


RESUME_YEARS_PER_COMMIT = 3
RESUME_STOP_AFTER_CHUNKS = 2


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop an ingest of 2013 to 2023 part-way, then run it again with the same arguments.

    The first run stops after its second chunk is written but before that chunk is
    recorded (the worst moment); the second run skips the recorded chunk, rewrites the
    unrecorded one and finishes the range. The lake ends as one uninterrupted run leaves it.
    """
    warehouse = Warehouse.fresh(spark, "resume")
    files = read_table(spark, tables_dir, "station_files")
    written: list[tuple[int, int]] = []

    def stop_after_second(chunk_start: int, chunk_end: int) -> None:
        written.append((chunk_start, chunk_end))
        if len(written) == RESUME_STOP_AFTER_CHUNKS:
            raise IngestStopped(f"stopped after writing {chunk_start}-{chunk_end}")

    try:
        ingest_years(
            spark, files, warehouse, INGEST_START_YEAR, INGEST_END_YEAR, RESUME_YEARS_PER_COMMIT, stop_after_second
        )
    except IngestStopped:
        pass
    return ingest_years(spark, files, warehouse, INGEST_START_YEAR, INGEST_END_YEAR, RESUME_YEARS_PER_COMMIT)


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every archive of 2013 to 2023 into a fresh lake, then run the model build on it."""
    warehouse = Warehouse.fresh(spark, "refresh")
    files = read_table(spark, tables_dir, "station_files")
    ingest_years(spark, files, warehouse, INGEST_START_YEAR, INGEST_END_YEAR)
    return build_models(spark, warehouse, read_table(spark, tables_dir, "station_seed"))
