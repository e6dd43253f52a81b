"""Near duplicates against a comparison of all pairs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from pluvio.llm import near_duplicates
from pluvio.llm.graphs import components
from pluvio.llm.near_duplicates import near_duplicate_classes, without_near_duplicates


def bag(text):
    words = (text or "").lower().split()
    n = min(5, len(words))
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if n else None


def by_pairs(texts, similarity=0.8):
    bags, root = [bag(t) for t in texts], list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if a and b and (a & b).total() >= similarity * (a | b).total():
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return [top(i) for i in range(len(texts))]


def edited(rng, words, n):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"x{rng.random()}".replace(".", "")
    return " ".join(words)


def made_up_texts():
    rng = random.Random(5)
    fresh = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts = [" ".join(fresh(rng.randint(1, 200))) for _ in range(40)]
    for n in (30, 80, 400):
        base = fresh(n)
        texts += [edited(rng, base, k) for k in (0, 0, 1, 1, n // 60, n // 60) for _ in range(4)]
    shared = " ".join(fresh(60))  # one passage in many documents does not make them duplicates
    texts += [shared + " " + " ".join(fresh(80)) for _ in range(40)]
    texts += [None, None, "", "", "!?", "one", "One", "one two", "a b c d " * 50, "a b c d " * 51, " ".join(fresh(50_000))]
    rng.shuffle(texts)
    return texts


def classes(df):
    return [r.class_id for r in df.orderBy("doc_id").collect()]


def test_classes_are_those_of_all_pairs(spark, documents, monkeypatch):
    texts = made_up_texts()
    expected = by_pairs(texts)
    docs = documents(texts).withColumn("content", F.lit("x")).withColumn("node", F.lit(1))
    assert classes(near_duplicate_classes(docs)) == expected
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)  # large clusters go through several blocks
    assert classes(near_duplicate_classes(docs)) == expected
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_empty_table_and_missing_ids(spark, documents):
    assert near_duplicate_classes(documents([])).count() == 0
    rows = near_duplicate_classes(documents([(1, "a b c"), (None, "a b c"), (1, "a b c")])).collect()
    assert [(r.doc_id, r.class_id) for r in rows] == [(1, 1), (1, 1)]


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(300, i) for i in range(301, 340)]
    ring = [(400 + i, 400 + (i + 1) % 9) for i in range(9)]
    rows = components(spark.createDataFrame([*chain, *star, *ring, (7, 7)], "a long, b long")).collect()
    assert dict(map(tuple, rows)) == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(300, 340), 300), **dict.fromkeys(range(400, 409), 400)}
