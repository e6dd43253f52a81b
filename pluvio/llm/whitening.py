"""Whitening of vectors: along each principal component their variance becomes 1, and no two components vary together.

Equal vectors are one group. The covariance is that of the groups, each weighted by one or by its number of vectors, and each group is
whitened once; its vectors then get the result by a join. Vectors are whole numbers, so that groups, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.graphs import stored
from pluvio.llm.whole_vectors import matrix, of_usual_length, summed, whole_vectors

#: Components are multiplied by ``SCALE`` and rounded down; ``ADD`` makes them positive.
SCALE, ADD = 64, 1_000_000
#: A component that varies less than this share of the first one is rounding, not variance.
LEAST_VARIANCE = 1e-12


def _sum_of_squares(y: np.ndarray) -> list[Decimal]:
    """Exact also where squares need more than 64 bits."""
    if y.size and int(np.abs(y).max()) ** 2 * y.shape[1] >= 2**63:
        y = y.astype(object)
    return [Decimal(int(total)) for total in (y * y).sum(axis=1)]


def whiten(vectors: DataFrame, components: int = 16, by_count: bool = False) -> DataFrame:
    """``vectors`` (``vec_id``, ``embedding``) along their first principal components, each with a variance of 1.

    One row per vector and component: ``vec_id``, ``component`` from 1 by falling variance, ``n`` (the weights of all groups), ``deviation`` (the
    exact sum over dimensions of ``(n * x - S)²``, where ``S`` are the weighted sums), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error`` (how far the covariance of the results is from the identity matrix, at most). Groups weigh one, or their
    number of vectors if ``by_count``.

    Vectors that are null or hold components null or not finite have no row, nor do those of another length than most. Repeated rows each have
    theirs. Only components that vary are returned, so there are none if all vectors are equal.
    """
    rows = stored(of_usual_length(stored(whole_vectors(vectors, SCALE, ADD))))
    groups = stored(rows.groupBy("x").agg((F.count("*") if by_count else F.lit(1).cast("long")).alias("weight")))
    result = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    one = groups.first()
    if one is None:
        return vectors.sparkSession.createDataFrame([], f"vec_id long, {result}")
    size = len(one["x"]) // 8

    def weights(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("weight").to_numpy(zero_copy_only=False)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        weight = weights(batch)
        return np.append(weight @ matrix(batch.column("x")), weight.sum())

    *total, n = summed(groups, sums, (size + 1,))
    total, n = np.array(total), int(n)

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        """``n`` times the distance from the mean: whole numbers, so nothing is lost by subtracting close ones."""
        return n * matrix(batch.column("x")) - total

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        z = centred(batch) / n
        return (z.T * weights(batch)) @ z

    variance, axes = np.linalg.eigh(summed(groups, scatter, (size, size), "double") / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    explained = variance / variance.sum() if variance.sum() > 0 else variance
    kept = int((variance[:components] > LEAST_VARIANCE * max(variance[0], 1e-300)).sum())
    axes = axes[:, :kept] / np.sqrt(variance[:kept])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                y = centred(batch)
                values = pa.array((y / n @ axes).tolist(), pa.list_(pa.float64()))
                deviation = pa.array(_sum_of_squares(y), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([*batch.columns, deviation, values], ["x", "weight", "deviation", "values"])

    done = stored(groups.mapInArrow(whitened, "x binary, weight long, deviation decimal(38,0), values array<double>"))

    def products(batch: pa.RecordBatch) -> np.ndarray:
        """The sums of all products of two components; the last row has those of single ones."""
        w = batch.column("values").flatten().to_numpy().reshape(len(batch), -1)
        return np.vstack([(w.T * weights(batch)) @ w, weights(batch) @ w])

    measured = summed(done, products, (kept + 1, kept), "double") / n
    covariance = measured[:-1] - np.outer(measured[-1], measured[-1])
    error = float(np.abs(covariance - np.eye(kept)).max()) if kept else 0.0

    parts = F.array(*(F.lit(float(share)) for share in explained[:kept])).cast("array<double>")
    each = rows.select("vec_id", "x").join(done.drop("weight"), "x").select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(parts, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
