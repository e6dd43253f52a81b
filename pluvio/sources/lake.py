"""The readings lake and the catalog objects built on it.

The lake is Parquet partitioned by ``archive_year``. Writes use dynamic partition
overwrite, so loading some years replaces exactly those year folders and leaves every
other folder byte-for-byte as it was. A :class:`Warehouse` pairs a storage root with a
catalog database that holds ``raw_zone`` (the lake as a table), the stored model tables
and the published views.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pluvio.schemas import LAKE_COLUMNS, LAKE_SCHEMA
from pluvio.session import new_run_folder

# The archive and file that a reading came from. The lake keeps them beside its own columns, where the writer knows them, so
# that a file delivered again can replace what it sent before.
SOURCE_COLUMNS = ("archive_name", "source_file")
STORED_SCHEMA = T.StructType([*LAKE_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS)])

#: A task writes up to so many years side by side, so it doesn't hold its rows to sort them by year first.
YEARS_AT_ONCE = 32
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Warehouse:
    """Storage root plus catalog database for the lake, model tables and views."""

    root: str
    database: str

    def __post_init__(self) -> None:
        if not _IDENTIFIER.match(self.database):
            raise ValueError(f"not a plain database name: {self.database!r}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """A new, empty warehouse under the cluster's shared work folder."""
        root = new_run_folder(spark, label)
        wh = cls(root=root, database=f"pluvio_{label}_{uuid.uuid4().hex[:10]}")
        wh.ensure_database(spark)
        return wh

    @property
    def lake_path(self) -> str:
        return self.path("lake")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def ensure_database(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_path(self.path('catalog'))}")

    def store_table(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name``, replacing any earlier contents in full, and read it back."""
        writer = df.write.mode("overwrite").format("parquet").option("path", self.path(f"tables/{name}"))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(name))
        return df.sparkSession.table(self.table(name))


def lake_writer_rows(readings: DataFrame) -> DataFrame:
    """Readings in the lake's column order and types (all 17 measures as double), with their source if they name it."""
    known = [f for f in STORED_SCHEMA.fields if f.name not in SOURCE_COLUMNS or f.name in readings.columns]
    return readings.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in known])


def write_years(rows: DataFrame, path: str, **options: str) -> None:
    """Write ``rows`` as one folder for each ``archive_year``, replacing the folders of these years only."""
    spark = rows.sparkSession
    before = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, str(YEARS_AT_ONCE))
    try:
        rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **options).partitionBy("archive_year").parquet(path)
    finally:
        spark.conf.set(WRITERS, before)


def write_yearly_parquet(readings: DataFrame, path: str) -> None:
    """Write readings as Snappy Parquet partitioned by ``archive_year``.

    Only the year folders present in ``readings`` are replaced (dynamic partition
    overwrite); others stay untouched, so reloading a year is idempotent and never
    doubles rows. The commit protocol stages files and publishes each year folder at job
    commit, so a stopped write leaves no partial year visible.
    """
    write_years(lake_writer_rows(readings), path, compression="snappy")


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a yearly table, none if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_members(rows: DataFrame, members: DataFrame, key: tuple[str, str], path: str) -> None:
    """Put ``rows`` into the yearly table at ``path``, in place of all that ``members`` (``key`` and ``archive_year``) wrote before.

    Rows of other members stay, also those that do not name their source. Only the years of ``members`` are written, from a copy in the work
    folder, so a stopped run leaves each of them either as it was or as it will be, and a repeated one changes nothing.
    """
    spark = rows.sparkSession
    years = [r.archive_year for r in members.select("archive_year").distinct().collect()]
    before = stored_rows(spark, path, rows.schema).filter(F.col("archive_year").isin(years))
    others = before.join(members.select(*key).distinct(), list(key), "left_anti")
    staged = new_run_folder(spark, "merge")
    write_years(others.unionByName(rows), staged)
    merged = spark.read.schema(rows.schema).parquet(staged)
    emptied = [r.archive_year for r in before.select("archive_year").distinct().join(merged.select("archive_year").distinct(), "archive_year", "left_anti").collect()]
    write_years(merged, path)
    for year in emptied:  # a dynamic overwrite leaves years without new rows alone
        merged.drop("archive_year").limit(0).write.mode("overwrite").parquet(f"{path}/archive_year={year}")


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read the lake with its fixed schema (no inference), columns in lake order."""
    return spark.read.schema(LAKE_SCHEMA).parquet(path).select(*LAKE_COLUMNS)


def register_raw_zone(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Register the lake folder as table ``raw_zone`` unless it already exists.

    A second registration keeps the first definition. The file listing is refreshed,
    so year folders written after the first registration are queryable.
    """
    warehouse.ensure_database(spark)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LAKE_SCHEMA.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {warehouse.table('raw_zone')} ({cols}) USING parquet "
        f"PARTITIONED BY (archive_year) LOCATION {_quote_path(warehouse.lake_path)}"
    )
    refresh_raw_zone(spark, warehouse)
    return spark.table(warehouse.table("raw_zone")).select(*LAKE_COLUMNS)


def refresh_raw_zone(spark: SparkSession, warehouse: Warehouse) -> None:
    """Pick up year folders added or replaced since the table was registered."""
    name = warehouse.table("raw_zone")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
