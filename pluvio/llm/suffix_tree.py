"""Scoring texts with a probabilistic suffix tree over words.

A context is up to ``DEPTH`` words that precede another. The tree grows level by level over the whole training text: a context can only
be frequent if its shorter suffix is. Of the contexts seen ``LEAST`` times or more, those are retained after which other words follow than
after their suffix, by a test of divergence. A word is scored by the longest retained context before it.

After a context, absolute discounting takes a little from each word seen more than once; that and what other words had goes to all other
words, in the proportions of the shorter context. At the root it goes to unknown words, which are one symbol together.
Every context's probabilities so add up to 1 over the known words, the end of text and that symbol.

Words are between white space, with A-Z in lower case; each text ends in an end symbol. A null text is empty.

The tree grows with the corpus, so it is a table. It holds by how much each sequence of words changes the score of a text wherever it
occurs; scoring joins it with the sequences of the texts. Tasks hold a fixed number of the most frequent ones, which spares the join
most of the text. Filters of a fixed size spare the join most sequences that aren't in the table; the result doesn't depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.scratch import Scratch
from pluvio.llm.text_blocks import SPACED, Tally, Words, blocks, mix

DEPTH = 3
#: So many words, and so many sequences, are held by tasks: the most frequent ones. All others are joined.
HELD = 3_000_000
#: How often a context is seen at least.
LEAST = 50
#: A context is retained if twice its divergence, in nats over all its occurrences, exceeds so much for each word kept with it.
DIVERGENCE = 4.0
DISCOUNT = 0.75
END = np.uint64(0x656E64)
FILTER_BITS = 27
#: A task packs its pairs of sequences whenever it has read so many.
PAIRS_AT_ONCE = 3_000_000
#: Pairs are counted in parts of about so many.
PART_PAIRS = 2_000_000


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words and ends of a block, the first of each text, and how many come before each in its text."""
    words = Words(data, offsets, SPACED)
    first = words.first + np.arange(len(offsets))
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(words)) + words.row] = words.hash
    return tokens, first, np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))


class Places:
    """Finds the places of keys in a sorted table. Keys are spread evenly, so their first bits tell where to look, up to a few entries."""

    def __init__(self, table: np.ndarray):
        self.table, self.last = table, len(table) - 1
        bits = max(len(table).bit_length() - 1, 1)
        self.shift = np.uint64(64 - bits)
        self.begin = np.zeros(1 << bits, np.int32)
        for at in range(0, 1 << bits, 1 << 16):  # in parts, so that no larger array is needed on the way
            part = self.begin[at : at + (1 << 16)]
            part[:] = np.searchsorted(table, np.arange(at, at + len(part), dtype=np.uint64) << self.shift)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if self.last < 0:
            return np.full(len(keys), -1)
        at = np.minimum(self.begin[(keys >> self.shift).astype(np.int64)], self.last)
        found = self.table[at]
        behind = np.flatnonzero((found < keys) & (at < self.last))
        while len(behind):
            at[behind] += 1
            found[behind] = self.table[at[behind]]
            behind = behind[(found[behind] < keys[behind]) & (at[behind] < self.last)]
        return np.where(found == keys, at, -1)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The key of a sequence of words from those of all but its last word and all but its first."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter)


def sequences(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """The keys of the sequences of 1, 2, ... words that end at each token. Those that begin before its text mean nothing."""
    key = tokens
    while True:
        yield key
        key = joined(np.roll(key, 1), key)


def _filter(keys: DataFrame, scratch: Scratch) -> np.ndarray:
    """A bit for each slot that one of the keys falls in."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bits = keys.select(slot.alias("slot")).select(F.floor(F.col("slot") / 64).alias("part"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bit"))
    bits = scratch.keep(bits.groupBy("part").agg(F.bit_or("bit").alias("bit")))
    part, bit = _arrays(bits)
    scratch.drop(bits)
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    out[part] = bit.view(np.uint64)
    return out


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


@dataclass
class SuffixTree:
    """The tree, and the ``words`` (sorted hashes) that tasks hold with their counts.

    ``steps`` has a row for each sequence of words that matters: its ``key``, ``n``, and two changes of log10 probabilities. ``after`` is
    that of any word after the sequence, if it is a ``retained`` context; ``own`` is that of its last word after the others, on top of theirs.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    steps: DataFrame | None = None

    def root(self, counts: np.ndarray) -> np.ndarray:
        """Log10 probability of words by their counts, without any context."""
        unknown = DISCOUNT * self.distinct if self.distinct else 1
        return np.log10(np.where(counts > 0, counts - DISCOUNT, unknown) / max(self.tokens, 1))

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))


def _counted(docs: DataFrame, keys) -> DataFrame:
    """Count the 64-bit keys that ``keys`` finds in each block: one row ``key, n`` per key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                tally.add(keys(data, offsets))
        for key, n in tally.batches():
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _arrays(df: DataFrame) -> list[np.ndarray]:
    return [c.to_numpy() for c in df.toArrow().columns]


def _by_key(table: DataFrame) -> list[np.ndarray]:
    """The keys of a table, its first column, in order, and the values that belong to them."""
    keys, *values = _arrays(table)
    order = np.argsort(keys.view(np.uint64))
    return [keys.view(np.uint64)[order], *(x[order] for x in values)]


def _least_held(table: DataFrame) -> int:
    """The smallest count ``n`` of the rows that tasks hold; the counts are looked at in steps of 9 %, so a few hundred rows tell."""
    levels = table.groupBy(F.floor(8 * F.log2("n")).alias("level")).agg(F.min("n").alias("n"), F.count("*").alias("rows")).collect()
    least, held = 1 << 62, 0
    for level in sorted(levels, key=lambda x: -x["n"]):
        held += level["rows"]
        if held > HELD:
            break
        least = level["n"]
    return least


def _pack(x: np.ndarray) -> bytes:
    """An array of whole numbers as bytes: all first bytes, all second bytes and so on, so that bytes which hardly vary take no room."""
    return len(x).to_bytes(4, "little") + pa.compress(x.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    return np.frombuffer(pa.decompress(data[4:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n).T.copy().view(np.uint64)[:, 0]


def _totals(context: np.ndarray, shorter: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, in the order of the keys of both together: these keys, the pairs and the sums of ``n``."""
    key = joined(context, shorter)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    sums = np.add.reduceat(n[order], first) if len(first) else n
    return key[first], context[order[first]], shorter[order[first]], sums


def pack_pairs(context: np.ndarray, shorter: np.ndarray, parts: int) -> Iterator[tuple[int, list[bytes]]]:
    """Count pairs and deal them over ``parts`` by their keys. A part names each context and each shorter sequence once."""
    key, context, shorter, n = _totals(context, shorter, np.ones(len(context), np.uint64))
    part = ((key >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    bounds = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)]), len(part))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        contexts, i = np.unique(context[begin:end], return_inverse=True)
        others, j = np.unique(shorter[begin:end], return_inverse=True)
        order = np.argsort(i * len(others) + j)
        zero = np.zeros(1, np.uint64)
        arrays = [np.diff(contexts, prepend=zero), np.bincount(i), np.diff(others, prepend=zero), j[order], n[begin:end][order]]
        yield int(part[begin]), list(map(_pack, arrays))


def unpack_pairs(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts, shorter sequences and counts of a part."""
    contexts, times, others, j, n = map(_unpack, packed)
    return np.repeat(np.cumsum(contexts), times.astype(np.int64)), np.cumsum(others)[j.astype(np.int64)], n


def _continued(docs: DataFrame, shorter: DataFrame, length: int, parts: int, scratch: Scratch) -> DataFrame:
    """Count the words after contexts of ``length`` words: ``context``, ``shorter`` (without the first word), ``key`` and ``n`` from 2 on.

    Most pairs of words occur once in a corpus, so what is sent to count them is packed.
    """
    filters = docs.sparkSession.sparkContext.broadcast((_filter(shorter.where(F.col("n") >= LEAST), scratch), _filter(shorter, scratch)))

    def packed(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for part, arrays in pack_pairs(*map(np.concatenate, zip(*found)), parts):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([arrays], pa.list_(pa.binary()))], ["part", "arrays"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, repeated = filters.value
        found, waiting = [], 0
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                tokens, _, before = _tokens(data, offsets)
                key = next(islice(sequences(tokens), length - 1, None))
                context = np.roll(key, 1)
                at = np.flatnonzero((before >= length) & _passes(frequent, context) & _passes(repeated, key))
                found.append((context[at], key[at]))
                waiting += len(at)
                if waiting >= PAIRS_AT_ONCE:
                    yield from packed(found)
                    found, waiting = [], 0
        if waiting:
            yield from packed(found)

    def total(table: pa.Table) -> pa.Table:
        pairs = [unpack_pairs(arrays) for arrays in table.column("arrays").to_pylist()]
        key, context, shorter, n = _totals(*map(np.concatenate, zip(*pairs)))
        columns = [pa.array(x[n > 1].view(np.int64)) for x in (context, shorter, n, key)]
        return pa.Table.from_arrays(columns, ["context", "shorter", "n", "key"])

    sent = docs.select("text").mapInArrow(count, "part int, arrays array<binary>")
    return sent.groupBy("part").applyInArrow(total, "context long, shorter long, n long, key long")


def grow(docs: DataFrame, shorter: DataFrame, length: int, parts: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Test the contexts of ``length`` words. ``shorter`` has the sequences of as many words: ``key``, ``n``, ``score`` of the last word.
    What follows them is counted in ``parts``.

    Returns the same for sequences that are one word longer, and the steps of this length.
    """
    contexts = shorter.where(F.col("n") >= LEAST).select(F.col("key").alias("context"), F.col("n").alias("total"))
    lower = shorter.select(F.col("key").alias("shorter"), F.col("score").alias("lower"))
    continued = scratch.keep(_continued(docs, shorter, length, parts, scratch))
    found = scratch.keep(continued.join(contexts, "context").join(lower, "shorter").drop("shorter"))
    scratch.drop(continued)
    p, q = (F.col("n") - DISCOUNT) / F.col("total"), F.pow(F.lit(10.0), "lower")
    sums = found.groupBy("context", "total").agg(F.sum(p).alias("p"), F.sum(q).alias("q"), F.sum(p * F.log(p / q)).alias("d"), F.count("*").alias("kept"))
    rest_p, rest_q = 1 - F.col("p"), F.greatest(1 - F.col("q"), F.lit(1e-12))
    divergence = F.col("total") * (F.col("d") + rest_p * F.log(rest_p / rest_q))
    retained = scratch.keep(sums.where(2 * divergence > DIVERGENCE * (F.col("kept") + 1)).select("context", "total", F.log10(rest_p / rest_q).alias("after")))
    own = F.log10(p) - F.col("lower") - F.col("after")
    longer = found.join(retained.drop("total"), "context", "left").select("key", "n", own.alias("own"), F.when(F.col("after").isNull(), F.col("lower")).otherwise(F.log10(p)).alias("score"))
    longer = scratch.keep(longer)
    scratch.drop(found)
    steps = retained.select(F.col("context").alias("key"), F.col("total").alias("n"), "after", F.lit(0.0).alias("own"), F.lit(True).alias("retained"))
    return longer, steps.union(longer.where("own is not null").select("key", "n", F.lit(0.0), "own", F.lit(False)))


def train(docs: DataFrame) -> tuple[SuffixTree, DataFrame]:
    """Learn from the ``text`` of ``docs``. Returns the tree and the table of all word counts (``key``, ``n``)."""
    scratch = Scratch(docs.sparkSession, "suffix-tree")
    counts = scratch.keep(_counted(docs, lambda data, offsets: _tokens(data, offsets)[0]))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words seen once are many and rarely looked up, so they are never held.
    words, n = _by_key(counts.where(F.col("n") >= _least_held(counts.where("n > 1"))))
    tree = SuffixTree(words, n, total, distinct)
    known = counts.where("n > 1").select("key", "n", F.log10((F.col("n") - DISCOUNT) / F.lit(max(total, 1))).alias("score"))
    found = []
    for length in range(1, DEPTH + 1):
        known, steps = grow(docs, known, length, 1 + total // PART_PAIRS, scratch)
        found.append(steps)
    sums = [F.max("n").alias("n"), F.sum("after").alias("after"), F.sum("own").alias("own"), F.max("retained").alias("retained")]
    tree.steps = scratch.keep(reduce(DataFrame.union, found).groupBy("key").agg(*sums))
    scratch.drop_all_but(tree.steps, counts)
    return tree, counts


def score(docs: DataFrame, tree: SuffixTree, counts: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_tokens``, ``n_known`` of them, ``base_score`` (words by their smoothed counts alone) and ``score``, log10 probabilities."""
    scratch = Scratch(docs.sparkSession, "scores")
    steps = tree.steps.select("key", "n", (F.col("after") + F.col("own")).alias("step"), "retained")
    frequent = F.col("n") >= _least_held(steps)
    others, contexts = _filter(steps.where(~frequent), scratch), _filter(steps.where(~frequent & F.col("retained")), scratch)
    held = _by_key(steps.where(frequent).select("key", "step", "retained"))
    shared = docs.sparkSession.sparkContext.broadcast((replace(tree, steps=None), *held, others, contexts))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, keys, step, retained, others, contexts = shared.value
        words, sequence = Places(tree.words), Places(keys)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin, end, data, offsets in blocks(batch.column(1)):
                tokens, first, before = _tokens(data, offsets)
                at = words(tokens)
                count = np.where(at >= 0, tree.counts[at] if len(tree.counts) else 0, -1)
                own, base = (np.where(at >= 0, f(np.maximum(count, 0)), 0.0) for f in (tree.root, tree.base))
                places, wanted, context = [], [], np.zeros(len(tokens), bool)
                for length, key in enumerate(islice(sequences(tokens), DEPTH + 1)):
                    at = np.where(before >= length, sequence(key), -1)
                    own += np.where(at >= 0, step[at] if len(step) else 0, 0)
                    # Only contexts that may be retained, and what follows them, can be in the table.
                    after, context = np.roll(context, 1), np.where(at >= 0, retained[at] if len(step) else False, _passes(contexts, key))
                    places.append(np.flatnonzero((before >= length) & (at < 0) & (after | context) & _passes(others, key)))
                    wanted.append(key[places[-1]])
                sums = [np.add.reduceat(x, first[:-1]) for x in (count > 0, own, base)]
                rest, places = np.flatnonzero(count < 0), np.concatenate(places)
                order = np.argsort(places, kind="stable")
                lists = [(rest, tokens[rest]), (places[order], np.concatenate(wanted)[order])]
                lists = [pa.ListArray.from_arrays(np.searchsorted(x, first).astype(np.int32), key.view(np.int64)) for x, key in lists]
                columns = [np.arange(number, number + end - begin), np.diff(first), sums[0].astype(np.int64), sums[2], sums[1]]
                number += end - begin
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], *map(pa.array, columns), *lists], ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare", "wanted"])

    schema = "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>, wanted array<long>"
    found = scratch.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema))
    # Words that tasks don't hold: their counts are joined. None of them is frequent, so no key is.
    n = F.coalesce("n", F.lit(0))
    known = F.log10((n - DISCOUNT) / tree.tokens) if tree.tokens else F.lit(0.0)
    unknown = F.lit(float(tree.root(np.zeros(1))[0]))
    rare = found.select("row", F.explode("rare").alias("key")).join(counts, "key", "left").groupBy("row").agg(
        F.sum((n > 0).cast("long")).alias("more_known"),
        F.sum(F.log10((n + 1) / (tree.tokens + tree.distinct + 1))).alias("more_base"),
        F.sum(F.when(n > 0, known).otherwise(unknown)).alias("more_score"),
    )
    wanted = found.select("row", F.explode("wanted").alias("key"))
    more = scratch.keep(wanted.join(steps.where(~frequent).select("key", "step"), "key").groupBy("row").agg(F.sum("step").alias("steps")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    found = found.drop("rare", "wanted").join(rare, "row", "left").join(more, "row", "left")
    more_score = F.coalesce("more_score", F.lit(0)) + F.coalesce("steps", F.lit(0))
    return found.select("doc_id", "n_tokens", plus("n_known", "more_known"), plus("base_score", "more_base"), plus("score", more_score))
