"""Bounded-size Bloom filters over a table of 64-bit hashes.

A filter approximates a set that grows with the corpus and so cannot safely be broadcast. It has no
false negatives. The false positive rate is about 1 in 1,000, and rises once the filter reaches its
size limit: 3% at 8 bits per member, and 20% at 4. Callers verify matches, so this only costs time.

All bits for a member are stored in one 64-bit word, so a membership test is a single lookup.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from halfstar.llm.frames import unique_column_name
from halfstar.sources.scratch import materialize

MAX_FILTER_BYTES = 64 << 20
BYTES_PER_MEMBER = 3
WORDS_PER_PAGE = 1 << 10

# A hash's upper 32 bits select the word; the 6-bit field at each of these offsets selects a bit.
BIT_FIELDS = (0, 6, 12, 18, 24)


def _bit_mask(hash_col: Column) -> Column:
    one = lit(1).cast("long")
    positions = (
        shiftright(hash_col, offset).bitwiseAND(63).cast("int") for offset in BIT_FIELDS
    )
    return reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, pos) for pos in positions)
    )


@dataclass(frozen=True)
class BloomBitArray:
    """A Bloom filter stored as an array of 64-bit words, for numpy code inside tasks."""

    words: np.ndarray

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned hashes that the filter might contain."""
        words = self.words[
            (hashes >> 32).astype(np.uint32) % np.uint32(len(self.words))
        ]
        bits = (words >> (hashes >> offset & 63) for offset in BIT_FIELDS)
        return (reduce(np.bitwise_and, bits) & 1).astype(bool)


class BloomFilter:
    """A Bloom filter over the single long column of `hashes`, which should be materialized."""

    def __init__(self, hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        n_bytes = min(hashes.count() * BYTES_PER_MEMBER, max_bytes)
        self.n_words = max(n_bytes, min(max_bytes, 8 * WORDS_PER_PAGE), 8) // 8
        hash_col = col("hash")
        members = hashes.toDF("hash").select(self._word(hash_col), _bit_mask(hash_col))
        self._members = members.toDF("word", "bits")

    def _word(self, hash_col: Column) -> Column:
        return (shiftrightunsigned(hash_col, 32) % self.n_words).cast("int")

    def bits(self) -> BloomBitArray:
        """Collect the filter to the driver as a bit array of at most `max_bytes`."""
        table = (
            self._members.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(self.n_words, np.int64)
        words[table["word"].to_numpy()] = table["bits"].to_numpy()
        return BloomBitArray(words.view(np.uint64))

    @cached_property
    def _pages(self) -> DataFrame:
        """All words, packed `WORDS_PER_PAGE` per row to use far less memory than one row each."""
        zero_words = self._members.sparkSession.range(self.n_words).select("id", lit(0))
        page = floor(col("word") / WORDS_PER_PAGE)
        partitioned = (
            self._members.union(zero_words).withColumn("page", page).repartition("page")
        )
        words = partitioned.groupBy("page", "word").agg(bit_or("bits").alias("bits"))
        sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"].alias(
            "words"
        )
        return materialize(words.groupBy("page").agg(sorted_words))

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle or UDF."""
        page, words = (unique_column_name(df, name) for name in ("page", "words"))
        word_index = self._word(hash_col)
        mask = _bit_mask(hash_col)
        pages = broadcast(self._pages.toDF(page, words))
        joined = df.join(pages, floor(word_index / WORDS_PER_PAGE) == col(page))
        may_match = col(words)[word_index % WORDS_PER_PAGE].bitwiseAND(mask) == mask
        return joined.filter(may_match).drop(page, words), joined.filter(
            ~may_match
        ).drop(page, words)


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose join key may be in `keys` and those whose key definitely is not.

    `keys` is a materialized table of any size with a `key` column. Only the first DataFrame
    returned needs to be joined with it.
    """
    bloom_filter = BloomFilter(keys.select(xxhash64("key")), MAX_FILTER_BYTES)
    return bloom_filter.split(df, xxhash64(key))
