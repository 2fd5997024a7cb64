"""Test that duplicate line chunks are removed at any position and other text is preserved."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, struct

from halfstar.llm import bloom, line_chunks
from halfstar.llm.line_chunks import (
    ChunkingConfig,
    drop_repeated_chunks,
    remove_repeated_chunks,
)
from tests.compare import assert_rows_equal, rows_of
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    generate_text,
    with_clashing_columns,
)


def lines(start_seed: int, count: int) -> list[str]:
    return [
        generate_text(seed, 8, "bb") for seed in range(start_seed, start_seed + count)
    ]


PASSAGE = lines(0, 40)


def run_chunk_deduplication(spark, rows, **options) -> list[tuple]:
    deduplicated_df = remove_repeated_chunks(documents(spark, rows), **options)
    return rows_of(deduplicated_df.select("doc_id", "text"))


def reference_deduplicate_chunks(texts: list[str | None]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        doc_lines, removed_indices = (text or "").split("\n"), set()
        for first, last in pairwise(
            i for i, line in enumerate(doc_lines) if plain.words(line)
        ):
            if (chunk := tuple(doc_lines[first : last + 1])) in seen:
                removed_indices.update(range(first, last + 1))
            seen.add(chunk)
        remaining_lines = [
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        ]
        results.append((doc_id, text and "\n".join(remaining_lines)))
    return results


def test_chunk_boundaries_are_stable_when_lines_are_prepended():
    texts = [
        "\n".join(lines(100 * shift + 100, shift) + PASSAGE).encode()
        for shift in range(9)
    ]
    chunk_sets = [
        {text[a:b] for a, b, _ in spans}
        for text, spans in zip(texts, ChunkingConfig().chunks(texts))
    ]
    common_chunks = set.intersection(*chunk_sets)
    assert sum(chunk.count(b"\n") + 1 for chunk in common_chunks) >= 32
    assert all(
        1 <= chunk.count(b"\n") <= 16
        for doc_chunks in chunk_sets
        for chunk in doc_chunks
    )


@pytest.mark.parametrize("hash_bits", [63, 2], ids=["plain", "colliding hashes"])
def test_keeps_first_occurrence_of_each_chunk(spark, hash_bits):
    rng = random.Random(2)
    texts = list(EDGE_CASE_TEXTS)
    for i in range(60):
        doc_lines = lines(1000 + 20 * i, rng.randrange(8))
        start = rng.randrange(30)
        doc_lines[rng.randint(0, len(doc_lines)) : 0] = PASSAGE[
            start : start + rng.randrange(20)
        ]
        texts.append(
            rng.choice(["\n", "\n", "\n\n", "\r\n"]).join(
                doc_lines * rng.choice([1, 1, 3])
            )
        )
    chunking = ChunkingConfig(hash_bits=hash_bits)
    expected = reference_deduplicate_chunks(texts)
    assert (
        sorted(run_chunk_deduplication(spark, enumerate(texts), chunking=chunking))
        == expected
    )
    assert (
        20
        < sum(text != deduplicated for text, (_, deduplicated) in zip(texts, expected))
        < 60
    )


def test_short_embedded_duplicates_are_fully_removed_as_one_range(spark):
    rows, expected = [], []
    for i, line_count in enumerate([2, 3, 4, 5, 6] * 12):
        passage = lines(100 * i, line_count)
        for copy_index in range(3):
            prefix = lines(100 * i + 20 * copy_index + 10, (i + copy_index) % 4)
            suffix = lines(100 * i + 20 * copy_index + 20, (i + copy_index) % 3)
            text = "\n".join(prefix + passage + suffix)
            start = sum(len(line.encode()) + 1 for line in prefix)
            removed_range = (start, start + len("\n".join(passage).encode()))
            rows.append((len(rows), text))
            expected.append(
                ("\n".join(prefix + suffix), [removed_range])
                if copy_index
                else (text, [])
            )
    result_df = remove_repeated_chunks(documents(spark, rows)).select(
        "doc_id", "text", "removed"
    )
    assert [row[1:] for row in sorted(result_df.collect())] == expected


@pytest.mark.parametrize(
    "keep_first, expected",
    [(True, ["abcde", "x", "f", "gh", "ija"]), (False, ["c", "x", "", "", "ija"])],
)
def test_overlapping_duplicates_preserve_other_lines_despite_hash_collisions(
    spark, keep_first, expected
):
    rows = enumerate(map("\n".join, ["abcde", "abxde", "ffff", "ghghg", "ija"]))
    actual = run_chunk_deduplication(
        spark, rows, chunking=ChunkingConfig(hash_bits=1), keep_first=keep_first
    )
    assert sorted(actual) == list(enumerate(map("\n".join, expected)))


def test_single_duplicate_lines_are_preserved(spark):
    rows = [
        (n, "\n".join(["Home", *lines(100 * n, 5), "All rights reserved."]))
        for n in range(30)
    ]
    rows += [(30, "Home"), (31, "Home")]
    assert sorted(run_chunk_deduplication(spark, rows)) == rows


def test_handles_hot_key_and_very_long_text_with_saturated_bloom_filter(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 8)
    texts = ["\n".join(PASSAGE[:2])] * 5000 + [
        "the same line\n" * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    assert sorted(
        run_chunk_deduplication(spark, enumerate(texts))
    ) == reference_deduplicate_chunks(texts)


def test_bloom_filter_excludes_unmatched_rows_from_join_with_many_keys(spark):
    keys_df = spark.range(3_000_000).select(struct("id").alias("key"))
    candidates_df, unmatched_df = bloom.split_by_bloom_filter(
        keys_df, col("key"), keys_df.filter("key.id < 2500000")
    )
    assert (
        2_500_000 <= candidates_df.count() < 2_501_000
        and unmatched_df.filter("key.id < 2500000").isEmpty()
    )


def test_original_text_is_returned_only_when_lines_were_removed(spark):
    before = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb"),
        (3, "x\ny"),
        (None, "a\nb"),
        (4, "\na"),
    ]
    after = [
        (1, "a\nc"),
        (2, "a\nb"),
        (3, "another"),
        (None, "a"),
        (4, ""),
        (5, "a"),
        (6, None),
    ]
    originals_df = line_chunks.get_original_texts(
        *(documents(spark, rows) for rows in (after, before))
    )
    assert_rows_equal(originals_df.select("key.id", "text"), [(1, "a\nb\nc")])


def test_keep_first_false_removes_all_occurrences(spark):
    text = "\n".join(PASSAGE)
    assert run_chunk_deduplication(spark, [(1, text), (2, text)], keep_first=False) == [
        (1, ""),
        (2, ""),
    ]


def test_null_ids_sort_last_and_only_emptied_rows_are_dropped(spark):
    text = "\n".join(PASSAGE)
    rows = [(4, text), (4, text), (5, None), (6, " "), (None, text), (7, text + "\n")]
    deduplicated_df = drop_repeated_chunks(
        with_clashing_columns(documents(spark, rows))
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[:4])
    assert_clashing_columns_kept(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert run_chunk_deduplication(spark, []) == []
