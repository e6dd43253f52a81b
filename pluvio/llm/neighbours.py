"""The nearest vectors by inner product, with a forest of random-projection trees.

Trees are grown on a sample: each node splits its vectors in halves along the line between two of them. All vectors are then put into a
leaf of each tree. A query looks at the leaves of all trees in one order, best first: a leaf is as good as the worst side that the query
is on along its path. The leaves that come first are searched completely, with exact inner products. How many that are is measured on the sample: vectors
with structure need few, those without any need a large part.

Equal vectors are one while searching, with the smallest ids of those that have it. To turn large inner products into small
distances, each vector gets one more component that makes all equally long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.graphs import stored

#: Trees, and halvings in each.
TREES, HALVINGS = 8, 6
#: The share of true neighbours that queries should find, and how many vectors of the sample are asked to learn how many leaves that takes.
RECALL, ASKED = 0.95, 500
#: Vectors that the trees are grown on, and vectors or queries of a leaf that a task compares at once.
SAMPLE, BLOCK = 20_000, 4096
#: What a leaf has for a query: ids of vectors, and their inner products with the sign changed.
NEAR = pa.list_(pa.struct([("cost", pa.float64()), ("vec_id", pa.int64())]))


class Forest:
    """Trees as arrays: node ``i`` of a level leads to nodes ``2 i`` and ``2 i + 1`` of the next."""

    def __init__(self, vectors: np.ndarray, length: float, k: int, seed: int = 1):
        rng, self.length = np.random.default_rng(seed), length
        points = self.lifted(vectors)
        self.levels = [([], []) for _ in range(HALVINGS)]
        for _ in range(TREES):
            groups = [np.arange(len(points))]
            for lines, middles in self.levels:
                halves = []
                for group in groups:
                    a, b = points[rng.choice(group, 2)] if len(group) else np.zeros((2, points.shape[1]))
                    line = a - b if (a != b).any() else rng.normal(size=points.shape[1])
                    place = points[group] @ line
                    middle = np.median(place) if len(group) else 0.0
                    lines.append(line / np.linalg.norm(line))
                    middles.append(middle / np.linalg.norm(line))
                    halves += [group[place <= middle], group[place > middle]]
                groups = halves
        self.levels = [(np.array(lines).T, np.array(middles)) for lines, middles in self.levels]
        self.looked = self._leaves_needed(vectors, k)

    def _leaves_needed(self, vectors: np.ndarray, k: int) -> int:
        """How many leaves a query has to look at to find ``RECALL`` of its ``k`` nearest vectors."""
        asked = vectors[:ASKED]
        score = asked @ vectors.T
        np.fill_diagonal(score, -np.inf)
        nearest = np.argsort(-score, axis=1)[:, : min(k, len(vectors) - 1)]
        if not nearest.size:
            return TREES * 2**HALVINGS
        place = np.argsort(np.argsort(-self._closeness(asked), axis=1), axis=1)
        first = np.take_along_axis(place[:, None, :], self.leaves(vectors)[nearest], axis=2).min(axis=2)
        return int(np.quantile(first, RECALL, method="higher")) + 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / self.length
        return np.hstack([unit, np.sqrt(np.maximum(1 - (unit**2).sum(axis=1, keepdims=True), 0))])

    def _sides(self, points: np.ndarray) -> Iterator[np.ndarray]:
        for lines, middles in self.levels:
            yield (points @ lines - middles).reshape(len(points), TREES, -1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree; leaves are numbered through all trees."""
        node = np.zeros((len(vectors), TREES), np.int64)
        for side in self._sides(self.lifted(vectors)):
            node = 2 * node + (np.take_along_axis(side, node[:, :, None], 2)[:, :, 0] > 0)
        return node + np.arange(TREES) * 2**HALVINGS

    def _closeness(self, vectors: np.ndarray) -> np.ndarray:
        """How good each leaf is for each query: as good as the worst side on the way to it."""
        norm = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        points = np.hstack([vectors / norm, np.zeros((len(vectors), 1))])
        worst = np.full((len(vectors), TREES, 1), np.inf)
        for side in self._sides(points):
            worst = np.stack([np.minimum(worst, -side), np.minimum(worst, side)], axis=3).reshape(len(vectors), TREES, -1)
        return worst.reshape(len(vectors), -1)

    def searched(self, vectors: np.ndarray) -> np.ndarray:
        """The leaves that each query looks at."""
        return np.argpartition(-self._closeness(vectors), self.looked - 1, axis=1)[:, : self.looked]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as the bytes of doubles, and their lengths. Those null, zero or with components that are null or not finite are left out."""
    for batch in batches:
        ids, vectors = batch.columns
        values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        end = np.cumsum(pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False))
        rows = []
        for i, x in zip(ids.to_pylist(), np.split(values, end[:-1])):
            if i is not None and x.any() and np.isfinite(x).all():
                rows.append((i, len(x), x.tobytes(), float(np.linalg.norm(x))))
        columns = zip(*rows) if rows else [[]] * 4
        types = [("vec_id", pa.int64()), ("size", pa.int32()), ("vector", pa.binary()), ("norm", pa.float64())]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], schema=pa.schema(types))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (``vec_id``, ``embedding``) to each of ``queries`` (the same columns), without the query's own row.

    One row per query and neighbour: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``, the inner product in double precision. Equal scores are in
    the order of vec_id. The result is approximate; a query may find fewer than ``k`` only if there are fewer. Vectors that are null,
    zero or hold components null or not finite take no part, nor do those of another size than most.
    """
    schema = "vec_id long, size int, vector binary, norm double"
    usable = lambda df: df.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_usable, schema)
    found = stored(usable(vectors))
    facts = found.groupBy("size").agg(F.count("*").alias("n"), F.max("norm").alias("norm")).orderBy(F.desc("n"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if facts is None:
        return vectors.sparkSession.createDataFrame([], result)
    found = found.where(F.col("size") == facts["size"])
    # Any query needs the first k + 1 ids of equal vectors at most.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = found.withColumn("nth", nth).where(F.col("nth") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    distinct = stored(distinct)
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    grown = Forest(_matrix(sample), facts["norm"], k)
    forest = vectors.sparkSession.sparkContext.broadcast(grown)

    # What a leaf holds grows with the table, so it is dealt into blocks; and so are the queries that search it.
    asked = stored(usable(queries).where(F.col("size") == facts["size"]).select("vec_id", "vector"))
    searches = stored(asked.select("vector").distinct())
    per_leaf = 2**HALVINGS * BLOCK
    own, other = -(-n // per_leaf), max(1, int(searches.count() * grown.looked / (TREES * 2**HALVINGS) * 2 // BLOCK))

    def dealt(method: str):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    leaves = getattr(forest.value, method)(_matrix(batch.column(0)))
                    lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * leaves.shape[1], leaves.reshape(-1))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "leaves"])

        return deal

    def blocks_of(df: DataFrame, mine: str, parts: int, theirs: str, others: int) -> DataFrame:
        df = df.withColumn("leaf", F.explode("leaves")).withColumn(mine, F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int"))
        return df.withColumn(theirs, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).drop("leaves")

    held = blocks_of(distinct.mapInArrow(dealt("leaves"), "vector binary, ids array<long>, leaves array<long>"), "i", own, "j", other)
    looked = blocks_of(searches.mapInArrow(dealt("searched"), "vector binary, leaves array<long>"), "j", other, "i", own)

    def compare(searches: pa.Table, held: pa.Table) -> pa.Table:
        if not len(searches) or not len(held):
            return pa.table({"vector": pa.array([], pa.binary()), "near": pa.array([], NEAR)})
        x, y, ids = _matrix(searches["vector"]), _matrix(held["vector"]), held["ids"].combine_chunks()
        smallest = pc.list_element(ids, 0).to_numpy()
        score, most = x @ y.T, min(k + 1, len(y))
        limit = np.partition(score, len(y) - most, axis=1)[:, len(y) - most]
        places, costs = [], []
        for row, least, q in zip(score, limit, x):
            at = np.flatnonzero(row >= least - 1e-12 * abs(least))
            cost = -(y[at] * q).sum(axis=1)
            first = np.lexsort((smallest[at], cost))[:most]
            places.append(at[first])
            costs.append(cost[first])
        # One pair for each id of the vectors found, and where the pairs of each query begin.
        found = ids.take(pa.array(np.concatenate(places)))
        sizes = pc.list_value_length(found).to_numpy()
        pairs = pa.StructArray.from_arrays([pa.array(np.repeat(np.concatenate(costs), sizes)), found.flatten()], fields=list(NEAR.value_type))
        begin = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum([len(p) for p in places]))]
        return pa.table({"vector": searches["vector"], "near": pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pairs)})

    keys = ["leaf", "i", "j"]
    lists = looked.groupBy(keys).cogroup(held.groupBy(keys)).applyInArrow(compare, "vector binary, near array<struct<cost: double, vec_id: long>>")

    # Of all that leaves have found for a query, the k + 1 nearest ids. Once sorted, a pair is new if it differs from the one before;
    # array_distinct would compare it with all others.
    best = lists.groupBy("vector").agg(F.sort_array(F.flatten(F.collect_list("near"))).alias("near"))
    new = F.filter("near", lambda x, i: ~x.eqNullSafe(F.get("near", i - 1)))
    best = best.select("vector", F.slice(new, 1, k + 1).alias("near"))
    near = F.slice(F.filter("near", lambda x: x.vec_id != F.col("query_id")), 1, k)
    rows = asked.withColumnRenamed("vec_id", "query_id").join(best, "vector").select("query_id", F.posexplode(near).alias("at", "x"))
    return rows.select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.cost")).alias("score"))
