"""Bloom filter tests: no false negatives, few false positives, and Spark/NumPy parity."""

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from halfstar.llm.bloom import BloomFilter
from tests.compare import get_physical_plan
from tests.llm.corpora import assert_clashing_columns_kept, with_clashing_columns

MEMBERS, ROWS = 20_000, 200_000


@pytest.mark.parametrize(
    "max_bytes, mistakes", [(1 << 20, 0.002), (MEMBERS, 0.04), (8, 1.0)]
)
def test_no_false_negatives_and_false_positive_rate_depends_on_size(
    spark, max_bytes, mistakes
):
    df = spark.range(ROWS).withColumn("hash", xxhash64("id"))
    bloom = BloomFilter(df.filter(col("id") < MEMBERS).select("hash"), max_bytes)
    split_dfs = bloom.split(df, df.hash)
    matched_ids, unmatched_ids = (
        set(split_df.toArrow()["id"].to_pylist()) for split_df in split_dfs
    )
    assert matched_ids >= set(range(MEMBERS)) and matched_ids ^ unmatched_ids == set(
        range(ROWS)
    )
    assert len(matched_ids) - MEMBERS <= mistakes * (ROWS - MEMBERS)
    bits = bloom.bits()
    hashes = df.toArrow().sort_by("id")["hash"].to_numpy().view(np.uint64)
    assert set(np.flatnonzero(bits.admits(hashes))) == matched_ids
    assert bits.words.nbytes <= max_bytes


def test_empty_filter_rejects_all_rows_without_shuffle(spark, as_if_large):
    df = with_clashing_columns(
        spark.range(100).selectExpr("id", "1 AS page", "2 AS words")
    )
    matched_df, unmatched_df = BloomFilter(spark.range(0)).split(df, xxhash64("id"))
    assert (matched_df.count(), unmatched_df.count(), unmatched_df.columns) == (
        0,
        100,
        df.columns,
    )
    assert_clashing_columns_kept(unmatched_df)
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)
