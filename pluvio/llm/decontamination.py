"""Benchmark decontamination: find passages of test items in training documents and remove them.

The words of all items form a generalised suffix automaton. A document's words are streamed through it,
which gives at every word the length of the longest passage that ends there and occurs in an item. A
*window* is ``window`` consecutive words of an item (an item with fewer words is one window); every
document word inside an occurrence of a window is *hit*.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. A null or empty text has no words, and
neither has an item without any. Items with a null id count for hits but are not listed. Items may be
repeated; rows of one id are one item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text_blocks import Words, blocks

#: One automaton holds items of so many words, or a single longer item; more items make more automata.
PART_WORDS = 200_000


class ItemAutomaton:
    """A suffix automaton over the words of several items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        data = pa.array([text for _, text in items], pa.large_string())
        texts = [w.hash[w.first[i] : w.first[i + 1]] for a, b, d, o in blocks(data) for w in [Words(d, o)] for i in range(b - a)]
        self.vocabulary = np.unique(np.concatenate([*texts, np.zeros(0, np.uint64)]))
        texts = [np.searchsorted(self.vocabulary, t) for t in texts]
        size = len(self.vocabulary)
        self.pairs = np.unique(np.concatenate([*(t[:-1] * size + t[1:] for t in texts if len(t)), np.zeros(0, np.int64)]))
        self.shortest = min((min(len(t), window) for t in texts if len(t)), default=0)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for t in texts:
            last = 0
            for word in t.tolist():
                last = self._extend(last, word)
        #: By state: the windows that end in it, as (words, ids of the items they are from).
        self.windows: dict[int, dict[int, set[str]]] = {}
        for (item, _), t in zip(items, texts):
            words = min(window, len(t))
            for end, state, _ in self._walk(t.tolist()) if words else ():
                if end + 1 >= words:
                    while self.length[self.link[state]] >= words:
                        state = self.link[state]
                    self.windows.setdefault(state, {}).setdefault(words, set()).update([item] if item is not None else [])

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the state ``last`` and return the state of the longer passage."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, word, known)
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter passages of ``known`` a state of their own."""
        short = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _walk(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """At each word: its place, the state, and the length of the longest passage that ends there."""
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield place, state, length

    def match(self, words: Words, hit: np.ndarray, found: list[set[str]]) -> None:
        """Mark the words inside windows in ``hit`` and add the items to the sets of their rows."""
        if not len(words) or not self.shortest:
            return
        size = len(self.vocabulary)
        ids = np.searchsorted(self.vocabulary, words.hash)
        ids[ids == size] = 0
        known = self.vocabulary[ids] == words.hash
        # Only where each two neighbours are neighbours in an item can a passage of several words lie.
        joined = np.zeros(len(words) + 1, bool)
        both = np.flatnonzero(known[:-1] & known[1:] & (words.row[:-1] == words.row[1:]))
        pair = ids[both] * size + ids[both + 1]
        at = np.searchsorted(self.pairs, pair)
        at[at == len(self.pairs)] = 0
        if len(self.pairs):
            joined[both[self.pairs[at] == pair] + 1] = True
        begins = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        long = ends - begins >= self.shortest
        for begin, end in zip(begins[long].tolist(), ends[long].tolist()):
            for place, state, length in self._walk(ids[begin:end].tolist()):
                while state > 0:
                    for n, items in self.windows.get(state, {}).items():
                        if n <= length:
                            hit[begin + place + 1 - n : begin + place + 1] = True
                            found[words.row[begin]] |= items
                    state = self.link[state]


class Items:
    """The automata of all items. A task holds one of them at a time, whatever the number of items."""

    def __init__(self, items: DataFrame, window: int, part_words: int = PART_WORDS):
        self.parts, part, n = [], [], 0
        context = items.sparkSession.sparkContext
        rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
        for item, text in rows.toLocalIterator():
            more = len(text) // 2 + 1
            if part and n + more > part_words:
                self.parts.append(context.broadcast(ItemAutomaton(part, window)))
                part, n = [], 0
            part.append((item, text))
            n += more
        self.parts.append(context.broadcast(ItemAutomaton(part, window)))

    def match(self, data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray, list[set[str]]]:
        words = Words(data, offsets)
        hit, found = np.zeros(len(words), bool), [set() for _ in range(len(offsets) - 1)]
        for part in self.parts:
            part.value.match(words, hit, found)
            if len(self.parts) > 1:
                part.__dict__.pop("_value", None)  # it is read again from the executor's disk when next used
        return words, hit, found


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` words inside windows, and the sorted ids of the ``items`` they are from."""
    automata = Items(items, window)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                words, hit, items = automata.match(data, offsets)
                hits = np.concatenate([[0], np.cumsum(hit)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:end], pa.array(np.diff(words.first)), pa.array(np.diff(hits)), pa.array(map(sorted, items), pa.list_(pa.string()))],
                    ["doc_id", "n_words", "n_hit", "items"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, "doc_id long, n_words long, n_hit long, items array<string>")


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the passages of ``items``.

    Every span of hit words is cut out of its text, again until no window is left, and ``n_chars`` (if
    there is such a column) is the new length. A document of which more than ``max_coverage`` of the
    words were hit is dropped. All others come back as they are, null and empty texts too.
    """
    automata = Items(items, window)
    place = docs.columns.index("text")
    count = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(text: bytes) -> str | None:
        """The text without windows, or None if too much of it was hit."""
        left, total = text, None
        while True:
            words, hit, _ = automata.match(np.frombuffer(left, np.uint8), np.array([0, len(left)]))
            total = total or len(words)
            if len(words) - hit.sum() < (1 - max_coverage) * total:
                return None
            if not hit.any():
                return left.decode()
            edge = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
            cuts = zip(words.start[edge[:-1] == 1].tolist(), words.end[edge[1:] == -1].tolist())
            kept, at = [], 0
            for start, end in cuts:
                kept.append(left[at:start])
                at = end
            left = b"".join([*kept, left[at:]])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(place)):
                part = batch.slice(row, end - row)
                words, hit, _ = automata.match(data, offsets)
                rows = np.unique(words.row[hit]).tolist()
                if rows:
                    new = {r: clean(data[offsets[r] : offsets[r + 1]].tobytes()) for r in rows}
                    columns = part.columns
                    columns[place] = pa.array([new.get(r, t) for r, t in enumerate(columns[place].to_pylist())], columns[place].type)
                    if count is not None:
                        lengths = columns[count].to_pylist()
                        columns[count] = pa.array([len(new[r] or "") if r in new else n for r, n in enumerate(lengths)], columns[count].type)
                    part = pa.RecordBatch.from_arrays(columns, schema=part.schema)
                    part = part.filter(pa.array([new.get(r, "") is not None for r in range(len(part))]))
                yield part

    return docs.mapInArrow(cleaned, docs.schema)
