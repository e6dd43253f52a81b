"""pluvio: a Spark-native pipeline and analytics library for hourly weather-station readings.

The library turns yearly archives of station CSV files into a year-partitioned Parquet
lake, builds the station and calendar dimensions and one wide fact table from it, and
answers rainfall and temperature questions over that fact, all as Spark DataFrame plans.

Layout:

- ``pluvio.functions``: column expressions (parsing, sentinels, labels, seasons).
- ``pluvio.sources``: archive and station-file scans, the station list, the lake.
- ``pluvio.operators``: cleaning, the dimensional models, analyses, lake diagnostics,
  sketches and models trained on the readings.
- ``pluvio.plans``: runnable jobs, each taking ``(spark, tables_dir)``.
- ``pluvio.streaming``: continuous ingest and continuously updated totals.
"""

__version__ = "0.1.0"
