"""Packing: tokens as the tokenizer gives them, sequences without gaps or overlaps, and close to the fewest possible."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pluvio.llm.packing import _ids, _short, configurations, pack, pack_documents, plan, token_pieces
from pluvio.llm.queries import ids_crc32

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up to hold what splits, joins or folds in unusual ways.
ODD = [
    None, "", " \n", "It's WE'LL don't.", "<|endoftext|> a<|ENDOFTEXT|>b", "ΟΔΟΣ. İstanbul été Ét́é naïve­x", "a\x00b \x1c c\x1cd b c",
    "日本語 中文。 🙂🙂 a‍b ſtraße ẞ ª º ʼn ǅ", "1234 ½² ...,,, x.. y,. (z)", "word " * 5000, "word " * 5000,
]


def check(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_pieces_are_those_of_whole_texts(spark, documents):
    from tokenizers import Tokenizer

    whole, expected = Tokenizer.from_file(TOKENIZER), {}
    for i, text in enumerate(ODD):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at : at + 2048]
            expected[i, piece] = (at, len(part), part.tolist())
    docs = documents(ODD).withColumn("length", F.lit("x")).withColumn("piece", F.lit(1))
    rows = pack_documents(docs, TOKENIZER).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids) for r in rows} == expected and len(rows) == len(expected)
    check(rows, 2048)


def test_ids_of_any_width_survive():
    for largest in (5, 65535, 65536, 2**31 - 1):
        lists = [[1, largest], [0], [largest, 2, 3]]
        short = _short(np.array([i for x in lists for i in x], np.uint32), np.array([0, 2, 3, 6]))
        assert _ids.func(short, pa.array([2, 1, 3])).to_pylist() == lists


def test_checksums_are_those_of_the_ids(spark):
    pieces = spark.createDataFrame([([5, 70000, 0],), ([0],)], "ids array<int>")
    expected = [zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces.collect()]
    assert [r.crc for r in pieces.select(ids_crc32("ids").alias("crc")).collect()] == expected


def test_few_sequences(spark):
    rng = random.Random(1)
    lengths = [min(100, int(rng.lognormvariate(3, 1)) + 1) for _ in range(5000)] + [100] * 2000 + [34] * 900 + [51] * 300
    pieces = spark.createDataFrame([(i // 2, 0, n, None) for i, n in enumerate(lengths)], "doc_id long, piece int, length long, sequence string")
    rows = pack(pieces, 100).collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    least = max(-(-sum(lengths) // 100), sum(n > 50 for n in lengths))
    assert least <= check(rows, 100) <= 1.01 * least + 1


def test_plan_finds_the_perfect_mix():
    assert plan({60: 100, 40: 100}, 100).sequences == 100
    assert plan({45: 300, 35: 300, 20: 300}, 100).sequences == 300
    assert plan({}, 100).sequences == 0
    total = sum(amount for _, amount in configurations([45, 35, 20], [300, 300, 300], 100))
    assert total == pytest.approx(300)


def test_empty_table(spark, documents):
    assert pack_documents(documents([]), TOKENIZER).count() == 0
    assert token_pieces(documents([None]), TOKENIZER).select("length").first()[0] == 1
