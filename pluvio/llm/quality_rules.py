"""Quality of texts: plain counts, and how far a text's characters and words are from those of its language.

Two histograms of a text are compared with those of all texts of its language by their Jensen-Shannon distance, from 0 for equal ones to 1
for ones with nothing in common: the classes of its characters, and the commonest words of the language. Symbols, capitals and word lists
change the first, invented or mangled words the second. Short texts differ by chance and are not compared.

Everything is an expression on the text of a row, without Python on executors. Only word counts per language are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvio.llm.graphs import stored
from pluvio.session import bounded_broadcast

SPACE = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]+"

#: Classes of characters, each taken out of what the ones before leave: small letters, capitals, other letters, digits and marks of sentences. The rest is the last class.
CHARACTER_CLASSES = (r"\p{Ll}+", r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+", r"[.,;:?'\"()\-]+")
#: So many of the commonest words of a language make a histogram, with all others as one more class.
COMMON_WORDS = 40
#: Texts and languages of fewer words are not compared.
LEAST_WORDS, LEAST_REFERENCE_WORDS = 50, 2000
#: Texts further than that from their language are not like it. Chance alone makes the squared distance of n words about ``CHANCE / n``, which is allowed on top.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.3, 0.3
CHANCE = COMMON_WORDS / (8 * math.log(2))


def _fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns that pass through a generator: the optimizer can then neither repeat their work in each expression that
    uses them nor move a filter on the result in front of it."""
    named = {f"_new_{name}": column for name, column in columns.items()}
    new = F.struct(*(F.col(f"_new_{name}").alias(name) for name in columns))
    return df.select("*", *(column.alias(name) for name, column in named.items())).select(*df.columns, F.inline(F.array(new)))


def words(text: Column) -> Column:
    """What white space (ASCII) separates. A null text has no words."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SPACE}]+"))


def _with_classes(df: DataFrame, name: str) -> DataFrame:
    """``df`` and ``_classes``, how many characters of column ``name`` there are of each class."""
    rests = [name, *(f"_rest_{i}" for i in range(len(CHARACTER_CLASSES)))]
    for pattern, before, rest in zip(CHARACTER_CLASSES, rests, rests[1:]):
        df = df.withColumn(rest, F.regexp_replace(before, pattern, ""))
    counts = [F.length(before) - F.length(rest) for before, rest in zip(rests, rests[1:])]
    return df.withColumn("_classes", F.array(*counts, F.length(rests[-1]))).drop(*rests[1:])


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """``df`` (with ``_hashes``, of words) and ``n_repeat_words``, the words in sequences of three that occur twice or more.

    All sequences are sorted as single numbers, the upper half from a hash, the lower half their place. Only those that share the upper
    half with another one are then compared in full.
    """
    upper = F.lit(-(2**31))
    sequence = lambda i: F.xxhash64(F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    places = F.sequence(F.lit(0), F.greatest(F.size("_hashes") - 3, F.lit(0)))
    df = _fixed(df, _sorted=F.sort_array(F.transform(places, lambda i: sequence(i).bitwiseAND(upper).bitwiseOR(i))))

    beside = lambda ordered, same: lambda x, i: same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1))
    close = F.filter("_sorted", beside("_sorted", lambda x, y: x.bitwiseXOR(y).bitwiseAND(upper) == 0))
    place = lambda x: x.bitwiseAND(F.lit(2**31 - 1)).cast("int")
    df = _fixed(df, _close=F.sort_array(F.transform(close, lambda x: F.struct(sequence(place(x)).alias("key"), place(x).alias("place")))))
    equal = F.filter("_close", beside("_close", lambda x, y: x["key"] == y["key"]))
    df = _fixed(df, _places=F.sort_array(F.transform(equal, lambda x: x["place"])))
    new = F.transform("_places", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("_places", i + 1) - x, F.lit(3))))
    return df.withColumn("n_repeat_words", F.aggregate(new, F.lit(0), lambda total, n: total + n).cast("long")).drop("_sorted", "_close", "_places")


def _counted(docs: DataFrame) -> DataFrame:
    df = _fixed(docs, _words=words(F.col("text")))
    df = _fixed(df, _solid=F.array_join("_words", ""), _hashes=F.transform("_words", lambda word: F.xxhash64(word)))
    df = _fixed(df.drop("_words"), _lines=F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: line.rlike(f"[^{SPACE}]")))
    counts = {
        "n_words": F.size("_hashes"),
        "word_chars": F.length("_solid"),
        "n_symbols": F.length("_solid") - F.length(F.regexp_replace("_solid", SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
    }
    return _with_repeated_words(df.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_lines"))


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` and counts of each text, all long; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in sequences of three that occur twice or more in the text, the first included).
    """
    return _counted(docs.select("doc_id", "text")).drop("_solid", "_hashes")


def language_references(docs: DataFrame) -> DataFrame:
    """One row per ``lang`` with the histograms of all its texts: ``common`` (word and share) and ``classes`` (shares of the characters).

    Null is a language like any other. Languages of fewer than ``LEAST_REFERENCE_WORDS`` words have no row.
    """
    counts = stored(docs.select("lang", F.explode(words(F.col("text"))).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")))
    total = F.sum("n").alias("_total")
    classes = [F.sum(F.col("n") * F.get("_classes", F.lit(i))).alias(f"_{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    characters = F.sum(F.col("n") * F.length("word")).alias("_characters")
    references = _with_classes(counts, "word").groupBy("lang").agg(total, characters, *classes).where(F.col("_total") >= LEAST_REFERENCE_WORDS)
    shares = F.array(*(F.col(f"_{i}") / F.col("_characters") for i in range(len(classes))))
    references = references.select("lang", "_total", shares.alias("classes"))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    first = counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    common = first.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("_first")).withColumnRenamed("lang", "_lang")
    joined = references.join(common, F.col("lang").eqNullSafe(F.col("_lang")))
    return joined.select("lang", "classes", F.transform("_first", lambda x: F.struct(x["word"].alias("word"), (x["n"] / F.col("_total")).alias("share"))).alias("common"))


def _distance(p: Column, q: Column) -> Column:
    """The Jensen-Shannon distance of two lists of shares, by logarithms to base 2."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda total, x: total + x) / 2))


def judge(docs: DataFrame, references: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``lang`` of ``docs`` with the counts of ``text_counts``, two distances and ``like_language``.

    ``character_distance`` and ``word_distance`` are those from the text's language in ``references``; both are null for texts of fewer than
    ``LEAST_WORDS`` words and where the language has no reference. ``like_language`` is false if one of them is too great.
    """
    found = references.select(F.col("lang").alias("_lang"), F.col("classes").alias("_reference"), F.col("common").alias("_common"))
    docs = docs.select("doc_id", "text", "lang")
    df = _counted(docs).join(bounded_broadcast(found), F.col("lang").eqNullSafe(F.col("_lang")), "left")
    times = F.array(*(F.size("_hashes") - F.size(F.array_remove("_hashes", F.xxhash64(F.get("_common", F.lit(i))["word"]))) for i in range(COMMON_WORDS)))
    df = _fixed(_with_classes(df, "_solid"), _times=times, _shares=F.transform("_common", lambda x: x["share"]))

    with_rest = lambda shares: F.concat(shares, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(shares, F.lit(0.0), lambda total, x: total + x))))
    compared = F.col("_common").isNotNull() & (F.col("n_words") >= LEAST_WORDS)
    characters = _distance(F.transform("_classes", lambda n: n / F.col("word_chars")), F.col("_reference"))
    common = _distance(with_rest(F.transform(F.slice("_times", F.lit(1), F.size("_shares")), lambda n: n / F.col("n_words"))), with_rest(F.col("_shares")))
    df = _fixed(df, character_distance=F.when(compared, characters), word_distance=F.when(compared, common))
    allowed = F.sqrt(MOST_WORD_DISTANCE**2 + CHANCE / F.col("n_words"))
    far = (F.col("character_distance") > MOST_CHARACTER_DISTANCE) | (F.col("word_distance") > allowed)
    return df.withColumn("like_language", ~F.coalesce(far, F.lit(False))).drop(*(c for c in df.columns if c.startswith("_")))
