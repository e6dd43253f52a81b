"""Language identification with Bloom filters that hold a bitmask of languages for each n-gram.

Training counts the n-grams of four bytes of each language over all labelled texts. An n-gram belongs to
every language in which it is at least ``SHARE`` times as frequent as where it is most frequent. Every label is a language, however
few texts have it; what it has only a few times doesn't count as frequent there, so a stray label takes no n-grams from others. One Bloom filter
holds them all: each of its slots has a bit for every language, so the slots of an n-gram, joined by AND, give all its languages at
once. A text is in the language that has most of its n-grams, after taking off those that a filter as
full as that language's reports by mistake.

N-grams lie in a word or reach over one edge of it. A-Z count as a-z, bytes beyond ASCII as letters, all others as gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pluvio.llm.graphs import stored
from pluvio.llm.text_blocks import Tally, blocks, mix

#: Below one in so many of its language's n-grams, an n-gram isn't learned; that bounds the n-grams of a language.
RAREST = 1_000_000
SHARE = 0.3
SLOTS, HASHES = 1 << 20, 3
#: What is predicted for a text that is null or has no letter, and for all texts if no language was learned.
UNDETERMINED = "und"

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) < 123)
_TABLE = np.where(_LETTER, _BYTE | 32, np.where(_BYTE >= 128, _BYTE, 32)).astype(np.uint8)


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block's texts as 32-bit numbers, and the row of each."""
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(offsets))
    text = np.full(len(data) + 2 * rows + 2, 32, np.uint8)
    text[np.arange(len(data)) + 2 * row + 1] = _TABLE[data]
    gap = text == 32
    at = np.flatnonzero(~gap[1:-2] & ~gap[2:-1])  # two letters in the middle
    wide = text.astype(np.uint32)
    gram = wide[at] << 24 | wide[at + 1] << 16 | wide[at + 2] << 8 | wide[at + 3]
    return gram, np.searchsorted(offsets[1:] + 2 * np.arange(1, rows + 1), at, "right")


def _slots(gram: np.ndarray) -> list[np.ndarray]:
    draw = mix(gram.astype(np.uint64) + np.uint64(1))
    return [(draw >> np.uint64(20 * k)).astype(np.int64) & (SLOTS - 1) for k in range(HASHES)]


def _counts(languages: list[str]):
    """Count n-grams by language, in one table for each task."""
    number = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            labels = np.array([number.get(x, -1) for x in batch.column(1).to_pylist()], np.int64)
            for begin, end, data, offsets in blocks(batch.column(0)):
                gram, row = ngrams(data, offsets)
                label = labels[begin:end][row]
                known = label >= 0
                tally.add(label[known].astype(np.uint64) << np.uint64(32) | gram[known])
        for keys, n in tally.batches():
            gram = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(32)).astype(np.int32)), pa.array(gram), pa.array(n)], ["label", "gram", "n"])

    return count


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gram = batch.column(0).to_numpy(zero_copy_only=False)
        for slot in _slots(gram):
            yield pa.RecordBatch.from_arrays([pa.array(slot), *batch.columns[1:]], ["slot", "word", "mask"])


@dataclass
class LanguageFilter:
    """Languages, the most frequent first, and for each 64 of them the masks of all slots."""

    languages: list[str]
    masks: list[np.ndarray]
    mistaken: np.ndarray = field(init=False)

    def __post_init__(self):
        full = [np.mean(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        self.mistaken = np.minimum(np.array(full) ** HASHES, 0.99)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the share of the text's n-grams that the language has."""
        gram, row = ngrams(data, offsets)
        rows = len(offsets) - 1
        slots = _slots(gram)
        found = np.zeros((rows, len(self.languages)))
        for word, masks in enumerate(self.masks):
            has = masks[slots[0]] & masks[slots[1]] & masks[slots[2]]
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                found[:, i] = np.bincount(row, has >> np.uint64(i % 64) & np.uint64(1), rows)
        total = np.maximum(np.bincount(row, minlength=rows), 1)[:, None]
        return np.clip((found / total - self.mistaken) / (1 - self.mistaken), 0, 1)


def train(texts: DataFrame) -> LanguageFilter:
    """Learn the languages of ``texts`` (``text``, ``lang``). Rows without a text or a language teach nothing."""
    texts = texts.select(F.col("text"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    names = [r.lang for r in texts.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()]
    counts = texts.mapInArrow(_counts(names), "label int, gram long, n long").groupBy("gram", "label").agg(F.sum("n").alias("n"))
    counts = stored(counts)
    totals = {r.label: r.n for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    per = F.element_at(F.array(*(F.lit(float(totals.get(i, 1))) for i in range(len(names))), F.lit(1.0)), F.col("label") + 1)
    rates = counts.withColumn("rate", F.col("n") / per).where(F.col("rate") * RAREST >= 1)
    # Less the chance error of the count.
    highest = rates.groupBy("gram").agg(F.max(F.col("rate") * (1 - 1 / F.sqrt("n"))).alias("highest"))
    own = rates.join(highest, "gram").where(F.col("rate") >= SHARE * F.col("highest"))
    word = F.floor(F.col("label") / 64).cast("int")
    own = own.select("gram", word.alias("word"), F.expr("shiftleft(1L, label % 64)").alias("mask"))
    own = own.mapInArrow(_masks, "slot long, word int, mask long").groupBy("slot", "word").agg(F.bit_or("mask").alias("mask"))
    masks = [np.zeros(SLOTS, np.uint64) for _ in range(0, len(names), 64)]
    for batch in own.toArrow().to_batches():
        slot, part, mask = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        for i, m in enumerate(masks):
            m[slot[part == i]] = mask[part == i].view(np.uint64)
    return LanguageFilter(names, masks)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text has a letter of any script."""
    letters = np.append(0, np.cumsum(_LETTER[data]))[offsets]
    found = np.diff(letters) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)).tolist():
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace")))
    return found


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` instead of columns of these names.

    ``score`` is the share of the text's n-grams that the predicted language has. A text that is null or has no
    letter is ``und`` with score 0; one too short for any n-gram gets the most frequent language with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    place, shared = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for begin, end, data, offsets in blocks(batch.column(place)):
                share = np.hstack([model.shares(data, offsets), np.full((end - begin, 1), -1.0)])
                best = np.where(_has_letter(data, offsets), share.argmax(axis=1), len(names) - 1)
                score = np.maximum(share[np.arange(end - begin), best], 0)
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageFilter, least: float = 0.25, certain: int = 50) -> DataFrame:
    """``docs`` without what is no text of a learned language; a null ``lang`` becomes the predicted one.

    Dropped are null texts, texts without a letter, and those of ``certain`` characters or more of which less than ``least`` of the
    n-grams are in the language that fits best. A shorter text has too few n-grams to judge and stays. So does a text
    labelled with a language that wasn't learned, and every text if none was.
    """
    found = identify(docs, model).where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return found.select(docs.columns)
    unlearned = F.col("lang").isNotNull() & ~F.col("lang").isin(model.languages)
    found = found.where((F.col("score") >= least) | (F.length("text") < certain) | unlearned)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)
