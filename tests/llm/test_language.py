"""Languages on held-out texts, and texts that have none. The words are made up from common syllables."""

import random

from pyspark.sql import functions as F

from pluvio.llm.language import identify, keep_identified, train

SYLLABLES = {"en": "the ing tion and ers ough ly", "de": "sch ung ein ich keit ür", "el": "και της ου ματ ερ"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


def test_languages(spark, documents):
    rng = random.Random(2)
    learn = [documents([text(rng, lang, 60) for _ in range(40)], lang) for lang in SYLLABLES]
    model = train(learn[0].union(learn[1]).union(learn[2]).union(documents([None, "x"], None)))
    assert sorted(model.languages) == sorted(SYLLABLES)
    new = [(lang, text(rng, lang, 30)) for lang in SYLLABLES for _ in range(10)]
    odd = [("und", None), ("und", ""), ("und", "12 + 3?"), ("und", "٣٤")]
    docs = documents([t for _, t in [*new, *odd]], None).withColumn("score", F.lit("x"))
    rows = identify(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == [lang for lang, _ in [*new, *odd]]
    assert all(0 <= r.score <= 1 for r in rows)
    kept = keep_identified(docs, model)
    assert kept.columns == docs.columns and [r.lang for r in kept.orderBy("doc_id").collect()] == [lang for lang, _ in new]


def test_a_rare_language_is_learned(spark, documents):
    rng = random.Random(3)
    many = documents([text(rng, "en", 8) for _ in range(20_000)], "en")
    model = train(many.union(documents(["sch ung ein ich keit ür " * 10], "de")).union(documents([text(rng, "en", 30)], "stray")))
    assert model.languages == ["en", "de", "stray"]
    new = [(lang, text(rng, lang, 30)) for lang in ("en", "de") for _ in range(10)]
    rows = identify(documents([t for _, t in new], None), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == [lang for lang, _ in new]


def test_without_any_label_all_texts_stay(spark, documents):
    docs = documents(["some words that nobody has labelled with a language yet", "ab", "12", None], None)
    assert [r.doc_id for r in keep_identified(docs, train(docs)).orderBy("doc_id").collect()] == [0, 1]


def test_empty_tables(spark, documents):
    model = train(documents([]))
    assert identify(documents(["a"]), model).first().lang_pred == "und"
    assert identify(documents([]), model).count() == 0
