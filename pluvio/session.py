"""Session-level helpers: where jobs may write, how dimensions are joined, reading tables."""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows (the station and
# calendar rows are under 200 bytes, so well under 200 MB); beyond it the join is left to
# the planner (shuffle hash or sort-merge join, with adaptive skew handling).
BROADCAST_MAX_ROWS = 1_000_000


def shared_work_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that store tables or stream state write under it, so every executor and a
    restarted driver see the same files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "(or call sparkContext.setCheckpointDir) before running jobs that write."
        )
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job, fresh for every call."""
    return f"{shared_work_folder(spark)}/pluvio/{label}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension for broadcast after checking its size.

    The row count is taken first (a cheap job over a small table). Within the bound the
    dimension is broadcast so the large side joins without a shuffle; beyond it the
    DataFrame is returned unchanged and the planner picks a shuffle join.
    """
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``).

    The input tables are read with their fixed schemas, so no file footer is opened to
    infer one while the plan is built; other tables are read with inference.
    """
    from pluvio.schemas import TABLE_SCHEMAS

    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
