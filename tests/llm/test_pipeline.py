"""Integration tests for the corpus pipeline. The data defects and the password are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm.queries import WORD_VOCABULARY, resolve_vocabulary_path
from halfstar.sources.scratch import materialize
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    with_clashing_columns,
)
from tests.test_lost_work import losing_shuffle_output


def generate_paragraphs(start_seed: int, count: int) -> str:
    return "\n".join(
        generate_text(seed, 30) for seed in range(start_seed, start_seed + count)
    )


CLEAN_DOCUMENTS = {n: generate_paragraphs(100 * n, 4) for n in range(40)} | {
    40: generate_text(-1, 300),
    41: generate_text(-2, 4000),
}
CLEAN_DOCUMENTS |= {
    42: generate_paragraphs(9000, 30),
    43: generate_paragraphs(7000, 24),
}
FAULTY_DOCUMENTS = {
    50: None,
    51: generate_text(-3).upper(),
    52: CLEAN_DOCUMENTS[0],
    53: f"{generate_paragraphs(8000, 10)}\n{CLEAN_DOCUMENTS[42]}",
    54: mutate_text(CLEAN_DOCUMENTS[40], 3, seed=1),
    55: f"{generate_text(-4)} password=made-up-123 {generate_text(-5)}",
    56: mutate_text(CLEAN_DOCUMENTS[43], 9, seed=2),
}


def write_documents(spark, data_dir, texts: dict) -> str:
    docs_df = documents(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    with_clashing_columns(docs_df).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def test_each_stage_handles_its_defects_and_preserves_clean_documents(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, CLEAN_DOCUMENTS | FAULTY_DOCUMENTS)
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    faulty_ids_after_stage = [
        {52, 53, 54, 55, 56},
        {53, 54, 55, 56},
        {53, 55},
        {53, 55},
    ]
    for (_, stage), faulty_ids in zip(corpus_pipeline.STAGES, faulty_ids_after_stage):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == source_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        texts = dict(docs_df.select("doc_id", "text").collect())
        assert (
            texts.keys() - CLEAN_DOCUMENTS == faulty_ids
            and CLEAN_DOCUMENTS.items() <= texts.items()
        )
    assert (
        texts[53].startswith(generate_paragraphs(8000, 10))
        and texts[53].count("\n") < 18
    )
    assert texts[55] == f"{generate_text(-4)} password=[REDACTED] {generate_text(-5)}"

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY))
    pieces = corpus_pipeline.run(spark, data_dir).orderBy("piece").collect()
    assert {row.doc_id for row in pieces} == set(texts) and len(pieces) > len(texts)
    for doc_id, text in texts.items():
        token_ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_stages_handle_edge_cases_duplicates_null_ids_and_very_long_texts(
    spark, tmp_path
):
    long_text = "\n".join(generate_text(seed, 1000) for seed in range(500, 620))
    null_id_text = generate_paragraphs(600, 4)
    rows = [
        (1, CLEAN_DOCUMENTS[1]),
        (1, CLEAN_DOCUMENTS[1]),
        (None, null_id_text),
        (2, long_text),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        filter_stages, [rows[:4], rows, rows[1:], rows], strict=True
    ):
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        assert_rows_equal(result_df.select("doc_id", "text"), expected)
    first_pieces_df = pack_stage(spark, docs_df, str(tmp_path)).filter("piece = 0")
    assert_rows_equal(first_pieces_df.select("doc_id"), [row[:1] for row in rows])


@pytest.mark.parametrize(
    "texts", [{}, {1: None, None: ""}], ids=["no rows", "no texts"]
)
def test_empty_input_returns_no_rows(spark, tmp_path, texts):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, texts)).collect()
        == []
    )


def test_result_is_unchanged_when_shuffle_output_is_lost(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, CLEAN_DOCUMENTS | FAULTY_DOCUMENTS)
    baseline = rows_of(corpus_pipeline.run(spark, data_dir))
    with losing_shuffle_output(spark) as recomputed:
        assert rows_of(corpus_pipeline.run(spark, data_dir)) == baseline
    assert len(recomputed) >= 10
