"""Integrity checks for web archive replicas, using Merkle trees.

Each leaf hashes, in order, the records that start in one offset range, and each internal node
hashes its children. Replicas with the same root hash for an archive hold identical bytes. When the
roots differ, only the children of mismatched nodes are compared, down to the differing records.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    inline,
    lag,
    lit,
    min_by,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from halfstar.operators.joins import lookup_join, stack
from halfstar.sources.scratch import materialize

DETAIL_COLUMNS = ("length", "digest", "record_id", "uri")

# Moved records are first merged in offset buckets of this size, so that no single task has to
# process all of an archive's moved records.
MERGE_BYTES = 64 << 20


def _int_divide(name: str, divisor: int) -> Column:
    return call_function("div", col(name), lit(divisor))


def _filter_by_parent(df: DataFrame, parents_df: DataFrame) -> DataFrame:
    return df.join(
        parents_df.toDF("archive", "parent"), ["archive", "parent"], "left_semi"
    )


@dataclass(frozen=True)
class MerkleForest:
    """Materialized Merkle trees for every archive in every replica.

    `records` stores each record's leaf in `parent`. `levels` is ordered from leaves to roots, and
    each level has the columns `replica`, `archive`, `node`, `hash` and `parent`.
    """

    replicas: list[str]
    records: DataFrame
    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """Return the `root` hash for each `replica` and `archive`."""
        return self.levels[-1].select("replica", "archive", col("hash").alias("root"))

    def disputed_leaves(self) -> DataFrame:
        """Return the `archive` and `node` of leaves that are missing or differ in any replica."""
        differs = (count("*") < len(self.replicas)) | (F.min("hash") != F.max("hash"))
        mismatched_df = None
        for nodes_df in reversed(self.levels):
            if mismatched_df is not None:
                nodes_df = _filter_by_parent(nodes_df, mismatched_df)
            compared_df = nodes_df.groupBy("archive", "node").agg(
                differs.alias("differs")
            )
            mismatched_df = materialize(compared_df.filter("differs").drop("differs"))
        return mismatched_df


def _hash_groups(df: DataFrame, *fields: str) -> DataFrame:
    """Return one `node` per parent, with the hash of its child rows sorted by the first field."""
    content = to_json(array_sort(collect_list(struct(*fields))))
    groups = df.groupBy("replica", "archive", col("parent").alias("node"))
    return groups.agg(sha2(content, 256).alias("hash"))


def build_forest(
    replicas: Mapping[str, DataFrame],
    leaf_bytes: int = 1 << 16,
    fanout: int = 32,
    height: int = 3,
) -> MerkleForest:
    """Build one Merkle tree per archive from each replica's `warc.read_ranges` output.

    Every tree has `height` levels above its leaves, so a root hash depends only on its own archive
    and can be stored for later audits. The defaults cover 2 GB; the root of a larger archive has
    more children. Regardless of archive size, each aggregation group holds only one leaf's records
    or one node's children. Rows are deduplicated, and those with a null archive or offset are
    dropped.
    """
    record = struct(*DETAIL_COLUMNS).alias("record")
    replica_dfs = (
        ranges_df.select(lit(name).alias("replica"), "archive", "offset", record)
        for name, ranges_df in replicas.items()
    )
    valid_df = reduce(DataFrame.union, replica_dfs).dropna(subset=["archive", "offset"])
    records_df = valid_df.groupBy("replica", "archive", "offset").agg(
        F.max("record").alias("record")
    )
    records_df = materialize(
        records_df.withColumn("parent", _int_divide("offset", leaf_bytes))
    )
    nodes_df = _hash_groups(records_df, "offset", "record.length", "record.digest")
    levels = []
    for level in range(height + 1):
        parent = _int_divide("node", fanout) if level + 1 < height else lit(0)
        levels.append(materialize(nodes_df.withColumn("parent", parent)))
        nodes_df = _hash_groups(levels[-1], "node", "hash")
    return MerkleForest(list(replicas), records_df, levels)


def _diff_against_majority(forest: MerkleForest) -> DataFrame:
    """Return the record-level differences between each replica and the majority.

    `number` is the replica's index. `has` is true for a `record` found only in the replica at that
    offset, and false for a majority record that the replica lacks there.
    """

    def records_match(left: Column, right: Column) -> Column:
        same_length, same_digest = (
            left[name].eqNullSafe(right[name]) for name in ("length", "digest")
        )
        return same_length & same_digest & (left.isNull() == right.isNull())

    def make_diff_entry(is_present: bool, record_column: str) -> Column:
        return struct(lit(is_present).alias("has"), col(record_column).alias("record"))

    candidates_df = _filter_by_parent(forest.records, forest.disputed_leaves())
    per_replica = (
        F.max(when(col("replica") == name, col("record"))) for name in forest.replicas
    )
    versions_df = candidates_df.groupBy("archive", "offset").agg(
        array(*per_replica).alias("versions")
    )
    versions = col("versions")
    votes = transform(
        versions, lambda x: size(F.filter(versions, lambda v: records_match(v, x)))
    )
    majority = element_at(versions, array_position(votes, array_max(votes)).cast("int"))
    majority_df = versions_df.withColumn("due", majority)
    exploded_df = majority_df.select("*", posexplode(versions).alias("number", "found"))
    entries = inline(
        array(make_diff_entry(True, "found"), make_diff_entry(False, "due"))
    )
    mismatched_df = exploded_df.filter(~records_match(col("found"), col("due")))
    return mismatched_df.select("archive", "number", "offset", entries).dropna(
        subset=["record"]
    )


def _merge_runs(moved_df: DataFrame, *partition_columns: Column) -> DataFrame:
    """Merge each run of contiguous moved records with the same offset shift into one row."""
    offset = col("offset")
    keys = ["replica", "archive", "problem"]
    end = offset + col("length")
    shift = offset - col("expected_offset")
    window = Window.partitionBy(*keys, *partition_columns).orderBy("offset")
    continues_run = (lag(end).over(window) == offset) & (
        lag(shift).over(window) == shift
    )
    run_starts_df = moved_df.withColumn(
        "run", when(continues_run, None).otherwise(offset)
    )
    runs = run_starts_df.withColumn("run", F.max("run").over(window)).groupBy(
        *keys, "run"
    )
    return runs.agg(
        *(F.sum(name).alias(name) for name in ("length", "n_records")),
        F.max("last_offset").alias("last_offset"),
        *(
            min_by(name, offset).alias(name)
            for name in ("expected_offset", "record_id", "uri")
        ),
    ).withColumnRenamed("run", "offset")


def _find_damaged_records(forest: MerkleForest) -> DataFrame:
    is_present = col("has")
    found = col("found")
    expected = col("expected")
    # Among records with the same digest, pair the nth misplaced copy with the nth missing copy.
    digest_keys = "archive", "number", "record.digest"
    copy_number = row_number().over(
        Window.partitionBy(*digest_keys, is_present).orderBy("offset")
    )
    pair_window = Window.partitionBy(*digest_keys, "copy")
    found_offset, expected_offset = (
        F.min(when(cond, col("offset"))).over(pair_window)
        for cond in (is_present, ~is_present)
    )
    diff_df = _diff_against_majority(forest).withColumn("copy", copy_number)
    diff_df = diff_df.withColumn(
        "elsewhere", when(is_present, expected_offset).otherwise(found_offset)
    )
    # Report a moved record only at its actual offset, not also as missing from its expected one.
    reported_df = diff_df.filter(is_present | col("elsewhere").isNull())
    locations_df = reported_df.groupBy("archive", "number", "offset", "elsewhere").agg(
        F.max(when(is_present, col("record"))).alias("found"),
        F.max(when(~is_present, col("record"))).alias("expected"),
    )
    problem = (
        when(col("elsewhere").isNotNull(), "moved")
        .when(found.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    return locations_df.select(
        lit(forest.replicas)[col("number")].alias("replica"),
        "archive",
        "offset",
        coalesce(found, expected)["length"].alias("length"),
        problem.alias("problem"),
        col("elsewhere").alias("expected_offset"),
        *(coalesce(expected, found)[name].alias(name) for name in ("record_id", "uri")),
        lit(1).cast("long").alias("n_records"),
        col("offset").alias("last_offset"),
    )


def locate_damage(forest: MerkleForest) -> DataFrame:
    """Find where each replica differs from the majority. Ties go to the earlier replica.

    Each row has the `replica`, `archive`, `offset` and `length`, the expected `record_id` and
    `uri`, and the `problem`:

    - 'altered': the bytes at the offset differ.
    - 'missing': no record starts at the offset, e.g. because the file is truncated or absent.
    - 'unexpected': a record or corrupt byte range starts where the majority has none.
    - 'moved': records are intact but belong at `expected_offset`, e.g. after lost or added bytes.

    Losing one record shifts all later ones, so contiguous records with the same shift are merged
    into one row. It covers `n_records`, from `record_id` through the record at `last_offset`. All
    other rows describe a single record.
    """
    damaged_df = materialize(_find_damaged_records(forest))
    is_moved = col("problem") == "moved"
    partial_runs_df = _merge_runs(
        damaged_df.filter(is_moved), _int_divide("offset", MERGE_BYTES)
    )
    return stack(damaged_df.filter(~is_moved), _merge_runs(partial_runs_df))


def audit_replicas(replicas: Mapping[str, DataFrame], **tree_options: int) -> DataFrame:
    """Audit each replica's archives, returning one row if `intact`, else one per damaged location.

    Rows have the archive's `root` hash and the columns of `locate_damage`. The root is null if the
    archive is missing from the replica. `tree_options` is passed to `build_forest`. Empty replicas
    return no rows, other input columns are ignored, and nulls and duplicates are handled as in
    `build_forest`.
    """
    forest = build_forest(replicas, **tree_options)
    keys = ["replica", "archive"]
    roots_df = forest.roots()
    damage_df = materialize(locate_damage(forest))
    intact_df = roots_df.join(damage_df.select(*keys).distinct(), keys, "left_anti")
    return stack(intact_df, lookup_join(damage_df, keys, roots_df)).withColumn(
        "intact", col("problem").isNull()
    )
