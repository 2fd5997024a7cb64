"""Test that the pipeline limits Arrow batches to the size its Python workers process at once."""

import pyarrow as pa

import corpus_pipeline


def test_arrow_batches_are_limited_to_about_two_megabytes(spark, small):
    session = spark.newSession()
    docs_df = session.read.parquet(f"{small}/documents.parquet")
    corpus_pipeline.keep_good_documents(session, docs_df, small)

    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    texts_df = session.range(0, 1000, 1, 1).selectExpr("repeat('word ', 2000)")
    assert (
        max(texts_df.mapInArrow(measure_batch_sizes, "size long").collect()).size
        < 3 << 20
    )
