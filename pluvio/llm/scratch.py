"""Intermediate tables that free their disk as soon as nothing reads them any more."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pluvio.session import new_run_folder

#: Whether Spark removes the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one run, as Parquet in the shared work folder: a lost executor costs only what it was doing."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.tables, self.written = spark, new_run_folder(spark, label), [], 0

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` as a stored table. The shuffle files that lead to it go at once, as the table replaces them."""
        path = f"{self.folder}/{self.written}"
        self.written += 1
        before = self.spark.conf.get(CLEANUP)
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((path, table))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``keep`` returned. What was computed from them has to be stored by now."""
        self._remove(lambda table: any(table is x for x in tables))

    def drop_all_but(self, *tables: DataFrame) -> None:
        self._remove(lambda table: all(table is not x for x in tables))

    def _remove(self, chosen: Callable[[DataFrame], bool]) -> None:
        for path, table in [x for x in self.tables if chosen(x[1])]:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
        self.tables = [x for x in self.tables if not chosen(x[1])]
