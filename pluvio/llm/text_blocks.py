"""Words of many texts at once, as arrays: the inner loop of the operations that read whole corpora.

A column of texts arrives from Spark as one buffer of UTF-8 bytes with offsets. ``blocks`` cuts it into
pieces of a megabyte (one longer text makes a piece of its own), and ``Words`` finds all words of a
piece with a fixed number of array passes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _lower_case() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def _only(keep: np.ndarray) -> np.ndarray:
    return np.where(keep, _lower_case(), 0).astype(np.uint8)


_BYTE = np.arange(256)
#: Byte to lower-case byte, or 0 between words. Letters and digits; all that is not ASCII counts as a letter.
ALPHANUMERIC = _only((_BYTE >= 128) | ((_BYTE >= 48) & (_BYTE < 58)) | ((_BYTE | 32) >= 97) & ((_BYTE | 32) < 123))
#: The same for words that white space separates. NUL, which is no white space, becomes byte 255.
SPACED = np.where(_BYTE == 0, 255, _only((_BYTE != 32) & ((_BYTE < 9) | (_BYTE > 13)))).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all 64-bit integers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = _powers(_MULTIPLIER, BLOCK_BYTES), _powers(_INVERSE, BLOCK_BYTES)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, end row, bytes, offsets of the rows in them)``; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    n = len(texts)
    if not n:
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a block: ``start`` and ``end`` byte, ``row`` and 64-bit ``hash`` of each, ``first`` word of each row.

    ``first`` has one entry more than there are rows. Equal words have equal hashes; different words of a
    corpus have different ones but for a chance of about n²/2⁶⁵.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray = ALPHANUMERIC):
        data = table[data]
        n = len(data)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = data != 0
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < n)]
        begins[edges] = inside[edges + 1]
        ends[edges - 1] = inside[edges]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        up, down = _POWERS if n <= BLOCK_BYTES else (_powers(_MULTIPLIER, n), _powers(_INVERSE, n))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * up[:n], out=total[1:])
        self.hash = mix((total[self.end] - total[self.start]) * down[self.start]) if n else np.zeros(0, np.uint64)

    def __len__(self) -> int:
        return len(self.start)


class Tally:
    """Counts by 64-bit key, merged whenever as many new entries as old ones have come in."""

    def __init__(self):
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.new: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, keys: np.ndarray) -> None:
        self.new.append(np.unique(keys, return_counts=True))
        self.waiting += len(self.new[-1][0])
        if self.waiting > 1_000_000 + len(self.keys):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.new)])
        counts = np.concatenate([self.counts, *(n for _, n in self.new)])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[begins], np.add.reduceat(counts, begins) if len(keys) else counts
        self.new, self.waiting = [], 0

    def batches(self, rows: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All keys and counts, in parts."""
        self.merge()
        for at in range(0, len(self.keys), rows):
            yield self.keys[at : at + rows], self.counts[at : at + rows]
