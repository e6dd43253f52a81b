"""Packing documents into training sequences of a fixed number of tokens, as few as possible.

Lengths are whole numbers up to the capacity, so their histogram is small however many documents there are.
The packing is planned on the histogram, by a linear grouping scheme:

1. Large lengths are sorted and cut into groups of equal cardinality; each is rounded up to the largest of its group.
2. With so few sizes, the best mix of *configurations* (how many of each size share a sequence) is a linear
   program, solved by column generation.
3. Actual documents take the places of the rounded ones, which frees what was rounded up.
4. What is left, above all small documents, goes where it fits best, longest first.

The plan speaks of the n-th document of a length. Spark numbers the documents of each length, spread over
tasks, and looks up their places.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pluvio.llm.graphs import numbered, stored
from pluvio.llm.text_blocks import SPACED, Words, blocks

CAPACITY = 2048
#: Groups of large lengths, and the shares of the capacity from which on a length may count as large; the best plan is taken.
GROUPS, LARGE = 40, (0.15, 0.35, 0.6)
#: Words whose tokens a worker remembers at least, and the size of its table to find them.
REMEMBERED, SLOT_BITS = 400_000, 20


class WordTokens:
    """The token ids of words between ASCII white space, each worked out once.

    For tokenizers that drop white space, write words in lower case and end them with a mark. ``encode`` gives what the tokenizer
    gives for the whole text. Latin words are cut by its own split pattern and go straight to its merges; all
    others go through the whole tokenizer, and so do texts that may hold a special token.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        parts = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        self.parts = regex.compile(parts[0]["pattern"]["Regex"]).findall
        # Byte-level vocabularies write printing Latin-1 characters as they are, and other bytes as characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.letters = dict(zip(plain, map(chr, plain))) | {b: chr(256 + i) for i, b in enumerate(others)}
        self.forget()

    def forget(self) -> None:
        self.part_ids: dict[str, list[int]] = {}
        #: Of each known word, in the order of the hashes: its hash, the place of its ids in ``ids``, and how many.
        self.known, self.start, self.count = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids = np.zeros(0, "<u4")
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)

    def _part(self, part: str) -> list[int]:
        ids = self.part_ids.get(part)
        if ids is None:
            written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
            if len(self.part_ids) > REMEMBERED // 4:
                self.part_ids.clear()
            ids = self.part_ids[part] = [t.id for t in self.tokenizer.model.tokenize(written)]
        return ids

    def _word(self, raw: bytes) -> list[int]:
        word = raw.decode()
        low = word if word.isascii() else word.lower()
        if low.isprintable() and (low.isascii() or max(low) < "\u0250" and is_normalized("NFC", low)):
            return [i for part in self.parts(low) for i in self._part(part)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among the known ones, or that of another word."""
        at = self.slots[hashes >> np.uint64(64 - SLOT_BITS)]
        miss = np.flatnonzero(self.known[at] != hashes)
        at[miss] = np.minimum(np.searchsorted(self.known, hashes[miss]), len(self.known) - 1)
        return at

    def _learn(self, raw: bytes, words: Words) -> None:
        """Work out the ids of the words of a block that aren't known yet."""
        if len(self.known) > REMEMBERED:
            self.forget()
        new, first = np.unique(np.where(self.known[self._find(words.hash)] == words.hash, np.uint64(0), words.hash), return_index=True)
        new, first = new[new > 0], first[new > 0]
        if not len(new):
            return
        found = [self._word(raw[a:b]) for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
        count = np.array([len(x) for x in found])
        known = np.concatenate([self.known, new])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(count) - count])[order]
        self.count = np.concatenate([self.count, count])[order]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), "<u4")])
        self.slots[self.known >> np.uint64(64 - SLOT_BITS)] = np.arange(len(known))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[bytes]:
        """The ids of each text of a block as little-endian 32-bit numbers."""
        raw = data.tobytes()
        words = Words(data, offsets, SPACED)
        lower = raw.lower()
        self._learn(lower, words)
        at = self._find(words.hash)
        count = self.count[at]
        ends = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(self.start[at] - ends[:-1], count) + np.arange(ends[-1])].tobytes()
        special = b"<|" in raw
        edges = (4 * ends[words.first]).tolist()
        for row, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            text = raw[offsets[row] : offsets[row + 1]] if special else b""
            if b"<|" in text:
                yield np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield ids[a:b]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _short(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Lists of ids as bytes, two for each id where that is enough: they are stored and shuffled."""
    ids = ids.astype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4")
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * ids.itemsize).astype(np.int32)), pa.py_buffer(ids.tobytes())])


@F.arrow_udf(ArrayType(IntegerType()))
def _ids(short: pa.Array, length: pa.Array) -> pa.Array:
    """The ids as numbers again."""
    length = length.to_numpy(zero_copy_only=False)
    lists = [np.frombuffer(x, f"<u{len(x) // n}") for x, n in zip(short.to_pylist(), length.tolist())]
    ids = np.concatenate(lists) if lists else np.zeros(0)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(length)).astype(np.int32), ids.astype("<i4"))


def _short_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int) -> DataFrame:
    last = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer)
        for batch in batches:
            for begin, stop, data, offsets in blocks(batch.column(1)):
                rows, texts = [], []
                for row, ids in enumerate(words.encode(data, offsets)):
                    texts += [ids, last]
                    n = len(ids) // 4 + 1
                    rows += [(row, piece, at, min(capacity, n - at)) for piece, at in enumerate(range(0, n, capacity))]
                row, piece, start, length = np.array(rows, np.int64).T.copy()
                # The pieces of a block follow each other, so their ids are one array.
                short = _short(np.frombuffer(b"".join(texts), "<u4"), np.append(0, np.cumsum(length)))
                columns = [batch.column(0)[begin:stop].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), short]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Tokenize whole documents, add ``end`` to each, and cut those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before it), ``length`` and the
    ``ids`` themselves. A null or empty text is the end id alone.
    ``tokenizer`` is the path of a tokenizers file, the same on all machines, of a vocabulary that drops white space.
    """
    return _short_pieces(docs, tokenizer, capacity, end).withColumn("ids", _ids("ids", "length"))


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """How many sequences of which configurations hold the demand, at the least total: a linear program.

    A configuration has a count for each size. New ones come from a knapsack over the current value of each size.
    """
    sizes, demand = np.array(sizes), np.array(demand, float)
    columns = np.diag(capacity // sizes).astype(float)
    for _ in range(60 * len(sizes)):
        value = np.linalg.solve(columns.T, np.ones(len(sizes)))
        best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            fits = np.flatnonzero(sizes <= room)
            best[room] = best[room - 1]
            if len(fits):
                gain = best[room - sizes[fits]] + value[fits]
                k = int(gain.argmax())
                if gain[k] > best[room] + 1e-12:
                    best[room], taken[room] = gain[k], fits[k]
        if best[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if taken[room] < 0:
                room -= 1
            else:
                new[taken[room]] += 1
                room -= sizes[taken[room]]
        amount, step = np.linalg.solve(columns, demand), np.linalg.solve(columns, new)
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        columns[:, int(ratio.argmin())] = new
    return list(zip(columns.T.astype(int), np.linalg.solve(columns, demand)))


class Packing:
    """Sequences in runs of equal ones: each run has a first sequence, how many there are, and how full they are."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left
        self.placed: list[tuple[int, int, int, int, int]] = []  # length, documents, first sequence, documents in each, offset

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def fill(self, length: int, n: int) -> None:
        """Best fit for ``n`` documents of one length."""
        while n:
            room = min((r for r, runs in self.runs.items() if r >= length and runs), default=0)
            if not room:
                room = self.capacity
                self.runs[room].append((self.open(-(-n // (room // length))), -(-n // (room // length))))
            first, count = self.runs[room].pop()
            each = room // length
            full = min(count, n // each)
            if full:
                self.placed.append((length, full * each, first, each, self.capacity - room))
                self.runs[room - each * length].append((first, full))
                n -= full * each
            if full < count and n and n < each:
                self.placed.append((length, n, first + full, n, self.capacity - room))
                self.runs[room - n * length].append((first + full, 1))
                full, n = full + 1, 0
            if full < count:
                self.runs[room].append((first + full, count - full))


def _plan(histogram: dict[int, int], capacity: int, large: int) -> Packing:
    packing = Packing(capacity)
    lengths = sorted(histogram, reverse=True)
    left = dict(histogram)
    total = sum(histogram[x] for x in lengths if x >= large)
    groups: list[list[list[int]]] = []  # of [length, documents], longest first
    few = sum(x >= large for x in lengths) <= GROUPS  # then each length is a size, and none is rounded
    size, full = total if few else -(-total // GROUPS), 0
    for x in (x for x in lengths if x >= large):
        n = histogram[x]
        full = size if few else full
        while n:
            if not groups or full >= size:
                groups.append([])
                full = 0
            groups[-1].append([x, min(n, size - full)])
            full += groups[-1][-1][1]
            n -= groups[-1][-1][1]
    # Groups of the same rounded length are one size.
    merged: dict[int, list[list[int]]] = {}
    for group in groups:
        merged.setdefault(group[0][0], []).extend(group)
    groups = list(merged.values())
    if groups:
        found = configurations([g[0][0] for g in groups], [sum(n for _, n in g) for g in groups], capacity)
        for counts, amount in found:
            amount = int(amount + 1e-6)
            slots = [g for g, k in zip(groups, counts) for _ in range(k)]
            while amount > 0:
                # So many sequences hold documents of the same lengths.
                need, heads = defaultdict(int), []
                for g in slots:
                    while g and not g[0][1]:
                        g.pop(0)
                    if g:
                        heads.append(g[0])
                        need[id(g[0])] += 1
                if not heads:
                    break
                n = min(amount, *(h[1] // need[id(h)] for h in heads))
                if not n:  # the last documents of a length are too few for all its places
                    heads, n = [h for i, h in enumerate(heads) if sum(h is x for x in heads[:i]) < h[1]], 1
                first, at = packing.open(n), 0
                for h in heads:
                    packing.placed.append((h[0], n, first, 1, at))
                    h[1] -= n
                    left[h[0]] -= n
                    at += h[0]
                packing.runs[capacity - at].append((first, n))
                amount -= n
    for x in lengths:
        packing.fill(x, left[x])
    return packing


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> Packing:
    """A packing for so many documents of each length, on the best of the limits between small and large."""
    return min((_plan(histogram, capacity, max(1, int(capacity * share))) for share in LARGE), key=lambda p: p.sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` from 1 to ``capacity``, others) with ``sequence_id`` and ``offset``.

    The pieces of a sequence follow each other without a gap, from offset 0. Rows that are repeated are packed each.
    """
    pieces = stored(pieces)
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    placed = sorted(plan(histogram, capacity).placed, key=lambda p: p[0])
    length, n, first, each, offset = np.array(placed, np.int64).reshape(-1, 5).T
    total = np.cumsum(n) - n
    rank = total - total[np.searchsorted(length, length)] if len(length) else total
    shared = pieces.sparkSession.sparkContext.broadcast((length << 48 | rank, rank, length, first, each, offset))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, begin, length, first, each, offset = shared.value
        for batch in batches:
            own, number = (batch.column(i).to_numpy(zero_copy_only=False) for i in (batch.schema.get_field_index("length"), batch.num_columns - 1))
            at = np.searchsorted(keys, own << 48 | number, "right") - 1
            nth = number - begin[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * length[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    places = numbered(pieces, "length", "number").select(*pieces.columns, "number")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return places.mapInArrow(look_up, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Tokenize ``docs`` and pack them: the columns of ``token_pieces`` with ``sequence_id`` and ``offset``."""
    return pack(_short_pieces(docs, tokenizer, capacity, end), capacity).withColumn("ids", _ids("ids", "length"))
