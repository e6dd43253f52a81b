"""Counts of texts against plain Python, and texts unlike their language. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pluvio.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    found = WORD.findall(text or "")
    windows = list(zip(found, found[1:], found[2:]))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark, documents):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "a a a a", "a b c a b c", "x y \U0001f600 | é\n|é", "\n\nline\n line\nline\nline\r\n", "$$$ *** <b>", " a b\x0bc "]
    texts += [" ".join(rng.choice("abcdefg") + rng.choice(["", "\n", "#"]) for _ in range(n)) for n in (3, 20, 200, 3000)]
    texts += [" ".join(str(i) for i in range(100_000)) + " 5 6 7"]
    table = documents(texts).withColumns({"n_words": F.lit("taken"), "_hashes": F.lit(1)})
    found = {r.doc_id: tuple(r)[2:] for r in quality_rules.text_counts(table).collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(texts)}


@pytest.fixture
def corpus():
    rng = random.Random(4)
    common, rare = "the of and to in that is was for it".split(), ["".join(rng.choices("abcdefghij", k=7)) for _ in range(3000)]
    return lambda n: " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n)) + "."


def test_texts_unlike_their_language(spark, documents, corpus):
    clean = [corpus(n) for n in [60, 100, 400] * 30]
    unlike = [corpus(200).upper(), corpus(200).replace(" ", " ### "), " ".join(f"word{i}" for i in range(200)), "1 2 3 4 5 6 7 8 9 " * 20]
    docs = documents(clean + unlike + [None, "", "SHORT"])
    judged = {r.doc_id: r for r in quality_rules.judge(docs, quality_rules.language_references(docs)).collect()}
    assert [i for i, r in judged.items() if not r.like_language] == list(range(len(clean), len(clean) + len(unlike)))
    assert judged[len(judged) - 1].word_distance is None


def test_languages_without_reference(spark, documents, corpus):
    """Too few words to compare with, no language at all, or no documents."""
    few = documents([corpus(100)], "few").unionByName(documents([corpus(100) for _ in range(40)], None))
    judged = quality_rules.judge(few, quality_rules.language_references(few)).collect()
    assert all(r.like_language for r in judged)
    assert {r.lang for r in judged if r.word_distance is not None} == {None}
    assert quality_rules.judge(few.limit(0), quality_rules.language_references(few.limit(0))).count() == 0
