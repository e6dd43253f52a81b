"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the bag of its shingles (``SHINGLE`` consecutive words, A-Z in lower case); a shingle weighs as
often as it occurs. Each shingle is a Poisson process of that rate whose arrivals fall on random registers,
and a register keeps the shingle of its earliest arrival. Two documents agree in a register with their
*probability Jaccard* similarity. A process ends as soon as its next arrival is later than all that the
registers hold.

Documents that agree in a whole band of registers become candidates. Candidates are then compared exactly:
two documents are linked if their bags share at least ``similarity`` of their union. A *class* is what links
connect, directly or over other documents.

A document of fewer words than a shingle is one shingle. One without words, null or empty, is alone in its class.
Rows without a doc_id are left out; rows that repeat a doc_id are the same document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.graphs import components, stored
from pluvio.llm.text_blocks import Words, blocks, mix

SHINGLE = 5
#: 32 bands of 8 registers: two documents of similarity 0.8 become candidates with a chance of 99.7 %, at 0.9 of all but 10⁻⁸.
BANDS, ROWS = 32, 8
REGISTERS = BANDS * ROWS
#: A task compares up to twice so many documents, or documents with twice so many shingles, with each other.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the row of each shingle of a block."""
    count = np.diff(words.first)
    each = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), each)
    at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + words.first[row]
    last = words.first[row + 1] - 1
    out = np.zeros(len(row), np.uint64)
    padded = np.append(words.hash, np.uint64(0))
    for k in range(size):
        out = mix(out * np.uint64(31) + np.where(at + k <= last, padded[np.minimum(at + k, len(words))], np.uint64(k)))
    return out, row


def _counted(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted by row and hash: hash, row, and how many equal ones came before; where each distinct one begins."""
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    begins = np.flatnonzero(new)
    nth = np.arange(len(row)) - np.repeat(begins, np.diff(np.append(begins, len(row))))
    return hashes, row, nth, begins


def signatures(hashes: np.ndarray, weight: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row the shingle that came first in each register; the shingles of a row must be distinct."""
    first = np.full(rows * REGISTERS, np.inf)
    shingle = np.zeros(rows * REGISTERS, np.uint64)
    time, latest = np.zeros(len(row)), np.full(rows, np.inf)
    draw = hashes
    while len(row):
        draw = mix(draw + _STEP)
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        going = time < latest[row]
        hashes, weight, row, time, draw = hashes[going], weight[going], row[going], time[going], draw[going]
        register = row * REGISTERS + (mix(draw ^ _STEP) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        shingle[register[won]] = hashes[won]
        latest = first.reshape(rows, REGISTERS).max(axis=1)
    return shingle.reshape(rows, REGISTERS)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, offsets in blocks(batch.column(1)):
            hashes, row = shingles(Words(data, offsets))
            hashes, row, nth, begins = _counted(hashes, row)
            rows = end - begin
            count = np.bincount(row, minlength=rows)
            element = mix(hashes + nth.astype(np.uint64) * _STEP)
            content = []
            for salt in (1, 2):
                total = np.concatenate([[np.uint64(0)], np.cumsum(mix(element ^ np.uint64(salt)), dtype=np.uint64)])
                ends = np.cumsum(count)
                content.append(pa.array((total[ends] - total[ends - count]).view(np.int64)))
            weight = np.diff(np.append(begins, len(row))).astype(float)
            found = signatures(hashes[begins], weight, row[begins], rows).reshape(rows, BANDS, ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (rows, BANDS))
            for k in range(ROWS):
                band = mix(band * np.uint64(31) + found[:, :, k])
            bands = pa.ListArray.from_arrays(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32), band.reshape(-1).view(np.int64))
            ids = batch.column(0)[begin:end]
            content[0] = pc.if_else(pa.array(count > 0), content[0], ids)  # without words: like no other document
            yield pa.RecordBatch.from_arrays([ids, *content, pa.array(count), bands], ["doc_id", "content", "more", "n_shingles", "bands"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its shingles, each with how often it came before, as sorted 64-bit hashes."""
    for batch in batches:
        text = batch.schema.get_field_index("text")
        for begin, end, data, offsets in blocks(batch.column(text)):
            hashes, row = shingles(Words(data, offsets))
            hashes, row, nth, _ = _counted(hashes, row)
            element = mix(hashes + nth.astype(np.uint64) * _STEP)
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=end - begin))) * 8
            raw = element.tobytes()
            columns = batch.slice(begin, end - begin).columns
            columns[text] = pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:text], "elements", *batch.schema.names[text + 1 :]])


def linked(bags: list[np.ndarray], similarity: float) -> np.ndarray:
    """The smallest index that each bag is linked to, directly or over other bags."""
    sizes = np.array([len(b) for b in bags])
    owner = np.repeat(np.arange(len(bags)), sizes)
    value, at, count = np.unique(np.concatenate(bags), return_inverse=True, return_counts=True)
    shared = count[at] > 1
    column, owner = (np.cumsum(count > 1) - 1)[at[shared]], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(bags), len(bags)), np.float32)
    width = 2048
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (begin, begin + width))
        has = np.zeros((len(bags), width), np.float32)
        has[owner[a:b], column[a:b] - begin] = 1
        both += has @ has.T
    near = both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-3
    root = np.arange(len(bags))
    while True:
        lower = np.where(near, root[None, :], len(bags)).min(axis=1)
        lower = np.minimum(lower, root)[np.minimum(lower, root)]
        if (lower == root).all():
            return root
        root = lower


def _links(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, bags = None, [], []

        def found() -> pa.RecordBatch:
            root = linked(bags, similarity) if bags else []
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([ids[r] for r in root], pa.int64())], ["a", "b"])

        for batch in batches:
            for *group, doc, bag in zip(*(c.to_pylist() for c in batch.columns)):
                if group != key:
                    if bags:
                        yield found()
                    key, ids, bags = group, [], []
                ids.append(doc)
                bags.append(np.frombuffer(bag, np.uint64))
        yield found()

    return compare


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``class_id`` (the smallest doc_id in its class), ``n_shingles``.

    Equal bags of shingles are folded before anything else, so copies cost no comparisons. Documents that
    are candidates of each other, directly or over others, make a cluster. A large cluster is dealt into blocks,
    and each pair of blocks is compared in a task of its own, which returns a link per document only.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketches = stored(docs.mapInArrow(_sketches, "doc_id long, content long, more long, n_shingles long, bands array<long>"))
    bags = sketches.groupBy("content", "more").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("x"))
    bags = stored(bags.select("content", "more", "x.*"))
    members = bags.where("n_shingles > 0").select(F.explode("bands").alias("band"), "doc_id")
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = components(members.join(buckets, "band").select(F.col("doc_id").alias("a"), "b"))

    clusters = stored(clusters.join(bags.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))
    parts = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    parts = clusters.groupBy("root").agg(parts.alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks_of = clusters.join(parts, "root").select(F.col("node").alias("doc_id"), "root", "parts", own.alias("own"))
    texts = docs.join(blocks_of, "doc_id").select("root", "parts", "own", "doc_id", "text")
    texts = texts.mapInArrow(_elements, "root long, parts int, own int, doc_id long, elements binary")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    texts = texts.select("root", "own", "doc_id", "elements", other)
    texts = texts.select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "elements")
    links = texts.repartition("root", "i", "j").sortWithinPartitions("root", "i", "j", "doc_id").mapInArrow(_links(similarity), "a long, b long")
    found = components(links)

    found = bags.join(found, bags.doc_id == found.node, "left").select("content", "more", F.coalesce("root", "doc_id").alias("class_id"))
    return sketches.join(found, ["content", "more"]).select("doc_id", "class_id", "n_shingles")


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class, that of the smallest doc_id; all its columns stay as they are."""
    classes = near_duplicate_classes(docs, similarity)
    return docs.join(classes.where("doc_id = class_id").select("doc_id").distinct(), "doc_id", "left_semi")
