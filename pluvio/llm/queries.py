"""The operations of this package on the tables of a folder: each query takes ``(spark, tables_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding). Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
import secrets
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pluvio.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    sharding,
    suffix_tree,
    surrogates,
    token_counts,
    vector_codes,
    whitening,
)
from pluvio.llm.graphs import stored
from pluvio.session import bounded_broadcast, read_table


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> bytes:
    """``SURROGATE_KEY``, or a key for this run only if there is none."""
    return (os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)).encode()


def fold(folds: int) -> Column:
    """A number below ``folds`` that depends on the doc_id only."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC32 of each list of ids as little-endian 32-bit numbers."""
    return pa.array([zlib.crc32(x.values.to_numpy().astype("<i4")) for x in ids], pa.int64())


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are inside passages of ten words of benchmark items, and of which items."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens in sequences of at most 2048, as few as possible; a checksum stands for the ids of each piece."""
    found = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return found.select("doc_id", "piece", "start", "length", ids_crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def private_data_replaced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, and which kinds of data they held."""
    found = surrogates.replace_private(read_table(spark, tables_dir, "documents"), surrogate_key(), "kinds")
    return found.select("doc_id", "text", "kinds", F.size("kinds").alias("n_replaced"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(3) == 1
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document, named after its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings to each one whose vec_id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards with equal numbers of them; documents of equal texts are neighbours."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("link")
    )
    found = sharding.balanced_shards(docs, 8)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all documents, learned from six sevenths of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tree, counts = suffix_tree.train(docs.where(fold(7) != 2))
    found = suffix_tree.score(docs, tree, counts)
    return found.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each line of each document has in the tokenized document."""
    return token_counts.section_tokens(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, and the known sentences that show it."""
    return licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings as codes of 16 bytes, what each code loses, and what those of one label lose together."""
    found, books = vector_codes.encode(read_table(spark, tables_dir, "embeddings"), carried=("label",))
    found = stored(found)
    by_label = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return found.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document, whether it fails by them alone, and whether it is kept: not failed, and like other texts of its language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = quality_rules.judge(docs, quality_rules.language_references(docs))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("like_language")).alias("kept")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings along their first 16 principal components, each with a variance of 1."""
    found = whitening.whiten(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
