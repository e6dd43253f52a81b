"""Vectors of whole numbers, as the bytes of 64-bit integers, and exact sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, factor: int, add: int = 0, *carried: str) -> DataFrame:
    """``vec_id``, the columns ``carried`` and ``x``: each component ``c`` of ``embedding`` as ``floor(factor * c) + add``.

    Vectors that are null or empty or hold components null or not finite are left out, and so are those of another length than most (of
    equally frequent lengths, the smallest stays). A component of 2⁵² or more after scaling is an error, as it is no longer exact.
    """

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            size = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
            end = np.cumsum(size)
            unusable = np.append(0, np.cumsum(~np.isfinite(values)))
            kept = np.flatnonzero((size > 0) & (unusable[end] == unusable[end - size]))
            scaled = np.floor(values * factor)
            if (np.abs(scaled[np.isfinite(values)]) >= 2**52).any():
                raise ValueError("a vector has components too large for exact whole numbers")
            whole = np.where(np.isfinite(scaled), scaled, 0).astype(np.int64) + add
            x = pa.array([whole[end[i] - size[i] : end[i]].tobytes() for i in kept], pa.binary())
            rest = batch.take(pa.array(kept)).columns[:-1]
            yield pa.RecordBatch.from_arrays([*rest, x], [*batch.schema.names[:-1], "x"])

    chosen = vectors.select(F.col("vec_id").cast("long"), *carried, "embedding")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(scaled, f"{schema}, x binary")


def of_usual_length(x: DataFrame) -> DataFrame:
    """The rows whose ``x`` is as long as most."""
    usual = x.groupBy(F.length("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return x.where(F.length("x") == (usual["length"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """One row of integers per vector."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def summed(df: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "long") -> np.ndarray:
    """The sum of ``part`` over all batches of ``df``: an array of a fixed ``shape``, which each task fills and Spark adds up place by place."""

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if len(batch):
                total += part(batch)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.reshape(-1)[places])], ["place", "value"])

    out = np.zeros(shape, np.int64 if kind == "long" else np.float64)
    sums = df.mapInArrow(filled, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out.reshape(-1)[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out
