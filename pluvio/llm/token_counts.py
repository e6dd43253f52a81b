"""How many tokens each section of a document has when the document is tokenized as a whole.

Each text is encoded once. The tokens' spans in it are then joined with the sections' spans. A token that crosses a boundary belongs to

* ``largest``: the section that has most of its bytes, the earlier one if several do;
* ``first``: the section that it begins in;
* ``last``: the section that it ends in.

So the counts of a document's sections add up to the tokens of the whole document.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvio.llm.text_blocks import blocks

#: How byte-level vocabularies with rank files split text: contractions, words, numbers, other signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(path: str):
    """The encoding of a rank file, and how many bytes each token has."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def attribute(ends: np.ndarray, boundaries: np.ndarray, rule: str = "largest") -> np.ndarray:
    """How many tokens each section has. Tokens and sections follow each other without gaps from 0; given are the ends of both."""
    starts = np.append(0, ends[:-1])
    first, last = np.searchsorted(boundaries, starts, "right"), np.searchsorted(boundaries, ends, "left")
    owner = last if rule == "last" else first
    if rule == "largest":
        owner = owner.copy()
        for i in np.flatnonzero(first < last).tolist():
            edges = np.clip(np.append(starts[i], boundaries[first[i] : last[i] + 1]), starts[i], ends[i])
            owner[i] = first[i] + int(np.diff(edges).argmax())
    return np.bincount(owner, minlength=len(boundaries))


def section_tokens(docs: DataFrame, ranks: str, separator: str = "\n", rule: str = "largest") -> DataFrame:
    """One row per section of each text: ``doc_id``, ``section`` from 0, its ``start`` and ``end`` character, and ``n_tokens``.

    ``separator`` ends a section and belongs to it. A null or empty text is one empty section without tokens. ``ranks`` is the path of
    a rank file, the same on all machines.
    """
    if rule not in ("largest", "first", "last"):
        raise ValueError(f"unknown rule: {rule}")
    mark = separator.encode()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(ranks)
        for batch in batches:
            for begin, end, data, offsets in blocks(batch.column(1)):
                parts = []
                for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    text = data[a:b].tobytes()
                    boundaries = np.cumsum([len(x) + len(mark) for x in text.split(mark)])
                    boundaries[-1] -= len(mark)
                    if len(boundaries) > 1 and boundaries[-1] == boundaries[-2]:
                        boundaries = boundaries[:-1]
                    tokens = np.cumsum(sizes[encoding.encode_to_numpy(text.decode())]) if text else np.zeros(0, np.int64)
                    characters = np.append(0, np.cumsum((data[a:b] & 0xC0) != 0x80))[boundaries]
                    n = attribute(tokens, boundaries, rule) if text else np.zeros(1, np.int64)
                    parts.append((np.full(len(n), row), np.arange(len(n)), np.append(0, characters[:-1]), characters, n))
                row, section, *columns = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[begin:end].take(pa.array(row)), pa.array(section.astype(np.int32)), *map(pa.array, columns)],
                    ["doc_id", "section", "start", "end", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "doc_id long, section int, start long, end long, n_tokens long")
