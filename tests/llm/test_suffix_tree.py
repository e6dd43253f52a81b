"""The suffix tree: exact counts, probabilities that add up to one, and better than words alone on held-out texts."""

import math
import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvio.llm import suffix_tree
from pluvio.llm.suffix_tree import Places, pack_pairs, score, sequences, train, unpack_pairs


def texts(n, seed):
    """Made-up texts in which some words depend on one and on two words before them."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        words = ["a", "b"]
        for _ in range(rng.randint(5, 60)):
            if rng.random() < 0.1:
                words.append(f"r{rng.randrange(3000)}")
            else:
                words.append({"a": "bbbc", "b": "cccd", "c": "a" if words[-2] == "b" else "d"}.get(words[-1], "abcd"))
                words[-1] = rng.choice(words[-1])
        out.append(" ".join(words))
    return out


@pytest.fixture(autouse=True)
def small(monkeypatch):
    monkeypatch.setattr(suffix_tree, "HELD", 100)  # so that some words are joined


def test_counts_and_base_score_are_exact(spark, documents):
    learned, others = texts(300, 1), [*texts(40, 2), None, "", " \t", "A\x0bB é\xa0x É", "new words only"]
    tree, counts = train(documents(learned))
    docs = documents(others).withColumn("key", F.lit("x")).withColumn("row", F.lit(1))
    rows = score(docs.union(docs), tree, counts).orderBy("doc_id").collect()[::2]
    split = lambda t: [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").replace("\x0b", " ").replace("\t", " ").split(" ") if w] + [0]
    known = Counter(w for t in learned for w in split(t))
    assert 0 < len(tree.words) < len(known) == tree.distinct and known.total() == tree.tokens
    for r, text in zip(rows, others):
        words = split(text)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in known for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((known[w] + 1) / (known.total() + len(known) + 1)) for w in words))
    own, base = (sum(r[c] for r in rows[:40]) for c in ("score", "base_score"))
    assert own > 0.85 * base  # log probabilities: less negative is better


def test_probabilities_add_up_to_one(spark, documents):
    tree, counts = train(documents(texts(300, 1)))
    steps = {r.key: r for r in tree.steps.collect()}
    # After contexts of three, two, one and no words, over every known word and the symbol for all others.
    by_rank = tree.words[np.lexsort((tree.words, -tree.counts))]
    retained = lambda keys: [int(k.view(np.int64)) in steps and steps[int(k.view(np.int64))].after != 0 for k in keys]
    levels = islice(sequences(by_rank[[0, 1, 2, 3, 0, 2, 1, 3, 1, 0, 3, 2, 0]]), 2)
    assert [any(retained(keys[length:])) for length, keys in enumerate(levels)] == [True, True]
    known = {np.int64(r.key).view(np.uint64): r.n for r in counts.collect()}
    for context in ([0, 1, 2], [3, 0], [2, 3, 1], [1], []):
        total = 0.0
        for word in [*known, np.uint64(12345)]:
            tokens = np.array([*by_rank[context], word], np.uint64)
            log_p = tree.root(np.array([known.get(word, 0)]))[0]
            for length, keys in enumerate(islice(sequences(tokens), len(tokens)), 1):
                own = steps.get(int(keys[-1].view(np.int64)))
                before = steps.get(int(keys[-2].view(np.int64))) if length < len(tokens) else None
                log_p += (own.own if own else 0) + (before.after if before else 0)
            total += 10**log_p
        assert total == pytest.approx(1)


def test_contexts_grow_with_the_corpus(spark, documents):
    """What follows a word is learned from the same number of occurrences, however much other text there is."""
    filler = ["filler " * 1000] * 700
    tree, counts = train(documents([*["y z"] * 60, *["q"] * 60, *filler]))
    seen, unseen = (r.score for r in score(documents(["y z", "y q"]), tree, counts).orderBy("doc_id").collect())
    assert seen > unseen + 1


def test_empty_tables(spark, documents):
    tree, counts = train(documents([]))
    rows = score(documents(["a b"]), tree, counts).collect()
    assert (rows[0].n_tokens, rows[0].n_known) == (3, 0) and rows[0].score <= 0
    assert score(documents([]), tree, counts).count() == 0


def test_places_of_keys():
    """Keys are found wherever they lie in the table, also where many begin with the same bits, and at both ends."""
    rng = np.random.default_rng(1)
    spread = rng.integers(0, 2**64, 5000, np.uint64)
    table = np.unique(np.concatenate([spread[:3000], np.arange(50, dtype=np.uint64), np.uint64(2**64 - 2) - np.arange(9, dtype=np.uint64)]))
    keys = np.concatenate([spread, table, np.array([60, 2**64 - 1], np.uint64)])
    place = {int(key): i for i, key in enumerate(table)}
    assert Places(table)(keys).tolist() == [place.get(int(key), -1) for key in keys]
    assert Places(table[:0])(keys).max() == -1


def test_words_seen_once_are_not_held(spark, documents):
    """Tasks hold words that texts repeat; all others are joined, and score the same."""
    tree, counts = train(documents(["a a b", "c a b"]))
    assert len(tree.words) == 3 and sorted(tree.counts) == [2, 2, 3]
    row = score(documents(["c a"]), tree, counts).first()
    assert row.n_known == 3
    assert row.base_score == pytest.approx(sum(math.log10((n + 1) / (8 + 4 + 1)) for n in (1, 3, 2)))


def test_pairs_are_packed_small_and_whole():
    """Pairs that are sent to be counted take less than their two keys, and come back with their counts, each in one part."""
    rng = np.random.default_rng(1)
    words = rng.integers(0, 2**64, 3000, np.uint64)
    context, shorter = words[rng.integers(0, 300, 50_000)], words[rng.integers(0, 3000, 50_000)]
    packed = list(pack_pairs(context, shorter, 3))
    assert [part for part, _ in packed] == [0, 1, 2]
    found = [pair for _, arrays in packed for pair in zip(*(x.tolist() for x in unpack_pairs(arrays)))]
    expected = Counter(zip(context.tolist(), shorter.tolist()))
    assert len(found) == len(expected) and {(a, b): n for a, b, n in found} == expected
    assert sum(len(x) for _, arrays in packed for x in arrays) < 8 * len(expected)
    assert list(pack_pairs(words[:0], words[:0], 3)) == []


def test_only_what_follows_retained_contexts_is_joined(spark, documents, monkeypatch):
    """Scores are the same whether tasks hold all sequences or none."""
    learned, others = documents(texts(300, 1)), documents(texts(40, 2))
    tree, counts = train(learned)
    found = []
    for held in (0, 1_000_000):
        monkeypatch.setattr(suffix_tree, "HELD", held)
        found.append([r.score for r in score(others, tree, counts).orderBy("doc_id").collect()])
    assert found[0] == pytest.approx(found[1])
