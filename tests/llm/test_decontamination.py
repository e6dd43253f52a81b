"""Decontamination against a plain search for every window in every text."""

import random
import re

from pyspark.sql import functions as F

from pluvio.llm import decontamination
from pluvio.llm.decontamination import find_contamination, remove_contamination

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def by_search(texts, items, size):
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(size, len(w))
            windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1 if n else 0):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        out.append((len(own), len(hit), sorted(found)))
    return out


def random_cases():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["a", "b", "É", "Cc", "d,"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 14))) for i in range(12)] + [(3, text(9)), (90, None), (91, ""), (92, "?!")]
    texts = [text(rng.randint(0, 90)) for _ in range(60)] + [None, "", "...", items[0][1], text(30_000)]
    return texts * 2, items


def table(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_finds_what_a_plain_search_finds(spark, documents):
    texts, items = random_cases()
    for size in (4, 6, 10):
        rows = find_contamination(documents(texts), table(spark, items), size).orderBy("doc_id").collect()
        assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == by_search(texts, items, size)


def test_several_automata_find_the_same(spark, documents, monkeypatch):
    texts, items = random_cases()
    parts = decontamination.Items(table(spark, items), 5, part_words=20)
    assert len(parts.parts) > 2
    monkeypatch.setattr(decontamination, "Items", lambda *_: parts)
    rows = find_contamination(documents(texts), table(spark, items), 5).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == by_search(texts, items, 5)


def test_removal_cuts_the_passage_and_keeps_the_rest(spark, documents):
    item = "one two three four five six seven eight nine ten eleven"
    filler = " ".join(f"w{i}" for i in range(40))
    texts = [
        f"{filler}. {item.upper()}! {filler}",
        item,
        filler,
        None,
        "",
        # cutting the inner copy makes another one
        f"{filler} one two three four five {item} six seven eight nine ten {filler}",
    ]
    docs = documents(texts).withColumn("items", F.lit("kept")).withColumn("item_id", F.lit(7))
    out = {r.doc_id: r for r in remove_contamination(docs, table(spark, [(1, item)])).collect()}
    assert sorted(out) == [0, 2, 3, 4, 5]
    assert out[0].text == f"{filler}. ! {filler}" and out[0].n_chars == len(out[0].text)
    assert [out[i].text for i in (2, 3, 4)] == [filler, None, ""]
    assert words(out[5].text) == words(filler) * 2
    assert out[0]["items"] == "kept" and out[0].item_id == 7


def test_empty_tables(spark, documents):
    assert find_contamination(documents([]), table(spark, [(1, "a b")])).count() == 0
    rows = find_contamination(documents(["a b"]), table(spark, [])).collect()
    assert [tuple(r) for r in rows] == [(0, 2, 0, [])]
    assert remove_contamination(documents(["a b"]), table(spark, [])).count() == 1
