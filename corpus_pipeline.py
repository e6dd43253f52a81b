"""From raw documents to packed training sequences.

``STAGES`` lists the steps as (name, function). Each function takes ``(spark, docs, tables_dir)`` and returns what it keeps,
with the columns of ``docs``; the last one returns the pieces of the packed sequences with their token ids. ``tables_dir`` holds ``documents``,
the input, and ``benchmark``, the test items that must not be trained on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import decontamination, language, near_duplicates, packing, surrogates
from pluvio.llm.queries import surrogate_key, tokenizer
from pluvio.session import new_run_folder, read_table

#: Texts go to Python and back in batches of about so many bytes. Spark's limit counts rows, and thousands of long texts fill the memory of an executor.
BATCH_BYTES = 2 << 20


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with a bound on the bytes of a batch. It is set on the session and stays, as the result is computed only when it is written."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, tables_dir)

    return bounded


@in_small_batches
def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what is no text in any of the languages that the documents are labelled with."""
    return language.keep_identified(docs, language.train(docs))


@in_small_batches
def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


@in_small_batches
def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts, and drop documents that are mostly benchmark."""
    return decontamination.remove_contamination(docs, read_table(spark, tables_dir, "benchmark"))


@in_small_batches
def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return surrogates.replace_private(docs, surrogate_key())


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", identified_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is stored in the shared folder, where the next stage reads it."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
