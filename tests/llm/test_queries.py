"""Test queries on the sample tables against SQL, Python references and ground-truth labels."""

import zlib
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from halfstar.llm import byte_bpe, queries, queries_sql
from halfstar.llm.word_split import SPLIT_PATTERN
from halfstar.session import create_small_df
from tests.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.llm import plain
from tests.tables import read_rows


@pytest.fixture(scope="module")
def texts(medium) -> dict[int, str]:
    return {row[0]: row[1] or "" for row in read_rows(medium, "documents")}


def digest(content) -> str:
    return sha256(content).hexdigest()


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.link_similar_documents, queries_sql.SHINGLE_COMPONENTS_SQL),
        (queries.judge_urls, queries_sql.URL_VERDICTS_SQL),
        (queries.mine_collocations, queries_sql.COLLOCATIONS_SQL),
        (queries.find_shared_openings, queries_sql.SHARED_PREFIXES_SQL),
    ],
    ids=["components", "urls", "collocations", "openings"],
)
def test_query_matches_sql(spark, medium, query, sql):
    assert_matches_sql(query(spark, medium), medium, sql)


def test_later_duplicates_of_multiline_texts_are_emptied(spark, medium, texts):
    deduplicated = dict(
        row[:2] for row in rows_of(queries.deduplicate_lines(spark, medium))
    )
    seen = set()
    for doc_id, text in sorted(texts.items()):
        assert set(deduplicated[doc_id].splitlines()) <= set(text.splitlines())
        assert not (
            text in seen and "\n" in text.strip() and deduplicated[doc_id].strip()
        )
        seen.add(text)


def test_byte_bpe_token_and_decoded_byte_digests_match_reference(spark, medium, texts):
    ranks = byte_bpe.read_ranks(
        queries.resolve_vocabulary_path(queries.BYTE_VOCABULARY)
    )
    tokenizer = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {
        n: np.array(tokenizer.encode_ordinary(text), "<u4") for n, text in texts.items()
    }
    expected = [
        (n, len(token_ids[n]), digest(token_ids[n]), digest(texts[n].encode()))
        for n in texts
    ]
    assert_rows_equal(queries.encode_and_decode(spark, medium), expected)


def test_trie_bpe_token_and_decoded_text_digests_match_reference(spark, medium, texts):
    tokenizer = Tokenizer.from_file(
        queries.resolve_vocabulary_path(queries.MERGE_VOCABULARY)
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = ",".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(digest(value.encode()) for value in digest_inputs),
            )
        )
    assert_rows_equal(queries.encode_by_shared_prefixes(spark, medium), expected)


def test_packing_has_correct_checksums_and_near_minimal_sequence_count(
    spark, medium, texts
):
    tokenizer = Tokenizer.from_file(
        queries.resolve_vocabulary_path(queries.WORD_VOCABULARY)
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece_tokens in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    4096 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed = queries.pack_documents(spark, medium).toArrow()
    assert_rows_equal(packed.drop_columns(["sequence_id", "offset"]), expected)
    assert (
        len(packed["sequence_id"].unique()) < sum(row[3] for row in expected) / 4096 + 2
    )


def test_quality_filter_agrees_with_labels(spark, medium):
    labels = {row[0]: row[1] for row in read_rows(medium, "labels")}
    rows = [
        row
        for row in queries.rate_quality(spark, medium).collect()
        if not row.base_failed
    ]
    assert np.mean([row.kept for row in rows if labels.get(row.doc_id) == 1]) >= 0.99
    assert np.mean([row.kept for row in rows if labels.get(row.doc_id) == 0]) <= 0.2


def test_identifies_language_of_held_out_documents(spark, medium):
    langs = {row[0]: row[2] for row in read_rows(medium, "documents")}
    rows = queries.identify_languages(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_embedding_link_counts_match_brute_force(spark, medium, tmp_path):
    # The sample data has no near-duplicates, so add synthetic ones.
    vectors = np.array([row[1] for row in read_rows(medium, "embeddings")])
    noise = (
        np.random.default_rng(1).normal(size=(150, vectors.shape[1]))
        * vectors.std()
        * 0.45
    )
    vectors = np.vstack([vectors, vectors[np.arange(150) % 50] + noise]).astype(
        np.float32
    )
    embeddings_df = create_small_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    link_counts = ((unit_vectors @ unit_vectors.T >= 0.9).sum(1) - 1).tolist()
    result_df = queries.deduplicate_embeddings(spark, str(tmp_path))
    assert_rows_equal(result_df.select("vec_id", "n_links"), enumerate(link_counts))
    assert sum(link_counts) > 100 and result_df.first().recall >= 0.98
