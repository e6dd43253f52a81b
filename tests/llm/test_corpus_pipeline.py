"""The stages from documents to packed sequences."""

import pyarrow as pa

import corpus_pipeline

BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_reach_python_in_batches_of_bounded_size(spark, documents):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    before = spark.conf.get(BATCH)
    try:
        docs = documents(["words " * 20_000] * 100).coalesce(1)
        corpus_pipeline.without_private_data(spark, docs, "")
        found = [r.bytes for r in docs.mapInArrow(sizes, "bytes long").collect()]
    finally:
        spark.conf.set(BATCH, before)
    assert sum(found) > 12_000_000 and max(found) < 2 * corpus_pipeline.BATCH_BYTES
