"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook, by exact arithmetic.

Components are whole numbers. Products of many vectors at once are fast only for floating-point matrices, which are exact below 2⁵³. So
the numbers are split into limbs small enough for that, the limbs are multiplied, and the products are put together as 64-bit integers.
Results do not depend on how rows are dealt over tasks, nor on the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pluvio.llm.graphs import stored
from pluvio.llm.whole_vectors import matrix, of_usual_length, summed, whole_vectors

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Whole components below this keep squared distances of up to 2⁹ of them within 63 bits.
LARGEST = 2**26


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` for matrices of 64-bit integers, exact if the products fit 64 bits."""
    bits = (53 - max(1, x.shape[1]).bit_length()) // 2

    def limbs(a: np.ndarray) -> list[np.ndarray]:
        out = []
        while a.size and (a.min() < -(1 << bits) or a.max() >= 1 << bits):
            out.append((a & ((1 << bits) - 1)).astype(np.float64))
            a = a >> bits
        return [*out, a.astype(np.float64)]

    total = np.zeros((len(x), len(y)), np.int64)
    for i, a in enumerate(limbs(x)):
        for j, b in enumerate(limbs(y)):
            if (i + j) * bits < 64:
                total += (a @ b.T).astype(np.int64) << (i + j) * bits
    return total


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of ``book`` to each row of ``parts``, and its squared distance."""
    distance = (book * book).sum(axis=1) - 2 * exact_products(parts, book)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(parts)), nearest] + (parts * parts).sum(axis=1)


def encode(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, carried: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id``, ``embedding``), and the codebooks: an array by part, entry and place within the part.

    Each codebook starts as the parts of the ``entries`` smallest vec_ids (of equal ones, in the order of the vectors). In each round every part
    goes to its nearest entry, ties to the first, and each entry becomes the mean of its parts, rounded down; entries without parts stay. One row
    per vector: ``vec_id``, the columns ``carried``, ``code`` (a byte per part) and ``error``, the squared distance from the vector that the code stands for.

    Vectors that are null or hold components null or not finite have no row, nor do those of another length than most. Repeated rows each have one.
    With fewer vectors than ``entries``, codebooks are as much smaller; without any, they are empty. The length must be a multiple of ``parts``.
    """
    if entries > 256:
        raise ValueError("a code has one byte per part, for at most 256 entries")
    found = stored(of_usual_length(stored(whole_vectors(vectors, SCALE, 0, *carried))))
    first = found.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).toArrow().column("x").combine_chunks()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.drop("x").schema.fields) + ", code binary, error long"
    if not len(first):
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)

    def split(x: pa.Array) -> np.ndarray:
        whole = matrix(x)
        if whole.shape[1] % parts:
            raise ValueError(f"vectors of {whole.shape[1]} components cannot be cut into {parts} equal parts")
        if np.abs(whole).max() >= LARGEST:
            raise ValueError("a vector has components too large for exact distances")
        return whole.reshape(len(whole), parts, -1).swapaxes(0, 1)

    books = split(first).copy()
    for _ in range(rounds):

        def members(batch: pa.RecordBatch, books: np.ndarray = books) -> np.ndarray:
            """Per part and entry, the sum of its parts and, last, their number."""
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for part, book, sums in zip(split(batch.column("x")), books, total):
                nearest, _ = nearest_entries(part, book)
                np.add.at(sums, nearest, np.hstack([part, np.ones((len(part), 1), np.int64)]))
            return total

        total = summed(found, members, (*books.shape[:2], books.shape[2] + 1))
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)

    names = [*found.drop("x").columns, "code", "error"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest, distance = zip(*(nearest_entries(part, book) for part, book in zip(split(batch.column("x")), books)))
                codes = np.array(nearest, np.uint8).T
                results = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(np.sum(distance, axis=0))]
                yield pa.RecordBatch.from_arrays([*batch.drop_columns(["x"]).columns, *results], names)

    return found.mapInArrow(coded, schema), books
