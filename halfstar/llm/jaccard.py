"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A link is a pair that meets the similarity threshold. See `segments` for why signature filtering
has no false negatives. The join prunes the corpus in four steps:

1. Deduplicate documents with identical shingle sets into one node.
2. Prune nodes whose unique segments cover their whole budget, as they cannot have any links. This
   eliminates most nodes with a single count per segment.
3. Build an inverted index of the remaining nodes' segments and one-deletion variants. Each node
   probes its cheapest posting lists, and nodes that share a probed list are grouped into a
   neighbourhood without enumerating candidate pairs.
4. Verify each neighbourhood on the actual words, in bounded tiles that return one edge per node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    first,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.arrays import (
    to_list_array,
    label_components,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_slices,
)
from halfstar.llm.bloom import split_by_bloom_filter
from halfstar.llm.components import connected_components, with_component
from halfstar.llm.frames import (
    arrow_schema,
    column,
    row_key,
    unique_column_name,
    make_text_udf,
    iter_releasing_memory,
)
from halfstar.llm.segments import SetPartition, SimilarityConfig
from halfstar.operators.joins import lookup_join
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, release

SET_SCHEMA = """
    size long, digest binary,
    placements array<struct<band: int, budget: int, signatures: array<long>>>
"""
ENTRY_SCHEMA = """
    node_id long, band int, spare int, segment int, whole boolean, empty boolean, signature long
"""
EDGE_SCHEMA = "a long, b long, links long"

# Exceeds the number of size bands any set can reach.
BANDS = 128

# A tile holds two blocks. Each node adds a fixed overhead to its text size, which also limits the
# number of nodes per block.
BLOCK_BYTES = 4 << 20
NODE_BYTES = 4 << 10

# Posting lists of empty segments contain unrelated sets, so they are probed only as a last resort.
EMPTY_LIST_COST = 1 << 40


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `key` and `SET_SCHEMA` columns, with signatures for non-empty segments."""

    def compute_batch_signatures(batch: pa.Array) -> dict:
        sets = similarity.hashed_sets(batch)
        parts = SetPartition.of(sets, similarity)
        non_empty = parts.segment_sizes() > 0
        offsets = lengths_to_offsets(non_empty)[parts.offsets]
        signatures = to_list_array(parts.signature[non_empty].view(np.int64), offsets)
        placements = pa.StructArray.from_arrays(
            [parts.band, parts.budget, signatures], ["band", "budget", "signatures"]
        )
        return {
            "size": [len(shingles) for shingles in sets],
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "placements": to_list_array(
                placements, np.searchsorted(parts.row, range(len(sets) + 1))
            ),
        }

    return texts.select(
        "key",
        inline(array(make_text_udf(compute_batch_signatures, SET_SCHEMA)("text"))),
    )


def _count_unique_signatures(
    signatures: DataFrame, version_edges: DataFrame | None
) -> DataFrame:
    """Return the `count` of signatures that are unique to each `owner`.

    A signature shared only by two versions of the same document still counts as unique. They are
    already in one component, so their overlap should not make them candidates.
    """
    row_count = count("*").alias("n")
    owner = col("owner")
    is_earlier = col("copies") == 0
    current_owner = F.min(when(~is_earlier, owner)).alias("owner")
    if version_edges is None:
        return (
            signatures.groupBy("signature")
            .agg(row_count, current_owner)
            .filter("n = 1")
            .groupBy("owner")
            .count()
        )
    signature_stats = signatures.groupBy("signature").agg(
        row_count, current_owner, F.min(when(is_earlier, owner))
    )
    signature_stats = signature_stats.toDF("signature", "n", "owner", "earlier")
    owners = array_compact(array("owner", "earlier"))
    pair_counts = signature_stats.filter(
        "n = int(owner IS NOT NULL) + int(earlier IS NOT NULL)"
    )
    pair_counts = pair_counts.groupBy("owner", "earlier").count()
    pair_counts = materialize(
        pair_counts.selectExpr(
            "*", f"earlier div {BANDS} AS a", f"owner div {BANDS} AS b"
        )
    )
    unique_counts = pair_counts.filter(F.size(owners) == 1).unionByName(
        pair_counts.join(version_edges, ["a", "b"], "semi")
    )
    owner_counts = unique_counts.withColumn("owner", explode(owners))
    return owner_counts.groupBy("owner").agg(F.sum("count").alias("count"))


def _find_candidate_nodes(
    nodes: DataFrame, version_edges: DataFrame | None = None
) -> DataFrame:
    """Return candidate nodes and the `bands` where their unique segments fall short of budget."""
    placements = nodes.select("node_id", "key", "copies", inline("placements"))
    # Pack node and band into one long to keep rows narrow in the join's largest shuffle.
    placements = placements.withColumn("owner", col("node_id") * BANDS + col("band"))
    signatures = placements.select(
        "owner", "copies", explode("signatures").alias("signature")
    )
    unique_counts = _count_unique_signatures(signatures, version_edges)
    with_counts = placements.drop("signatures").join(unique_counts, "owner", "left")
    candidates = with_counts.filter(coalesce("count", lit(0)) < col("budget"))
    return candidates.groupBy("node_id", "key", "copies").agg(
        collect_list("band").alias("bands")
    )


def _build_index_entries(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build `ENTRY_SCHEMA` rows for each `whole` segment and its single-shingle deletions.

    `spare` is the maximum possible budget (2 per segment) minus the budget the node requires.
    """
    schema = arrow_schema(ENTRY_SCHEMA)

    def index_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = SetPartition.of(similarity.hashed_sets(batch["text"]), similarity)
        bands = batch["bands"].to_pylist()
        is_candidate = np.array(
            [band in bands[row] for row, band in zip(parts.row, parts.band)]
        )
        segment = np.concatenate([np.arange(len(parts.signature)), parts.segment])
        is_whole = np.arange(len(segment)) < len(parts.signature)
        deleted_hashes = np.concatenate([np.zeros_like(parts.signature), parts.hash])
        placement = offsets_to_row_indices(parts.offsets)[segment]
        columns = {
            "node_id": batch["node_id"].take(parts.row[placement]),
            "band": parts.band[placement],
            "spare": (2 * np.diff(parts.offsets) - parts.budget)[placement],
            "segment": segment - parts.offsets[placement],
            "whole": is_whole,
            "empty": parts.segment_sizes()[segment] == ~is_whole,
            "signature": (parts.signature[segment] - deleted_hashes).view(np.int64),
        }
        return pa.record_batch(columns, schema).filter(is_candidate[placement])

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            yield from (index_slice(batch[rows]) for rows in iter_slices(batch["text"]))

    # Repartition explicitly: Spark would coalesce by text size, but the entries are far larger.
    repartitioned = candidates.repartition(
        get_shuffle_partitions(candidates.sparkSession), "node_id"
    )
    return repartitioned.select("node_id", "bands", "text").mapInArrow(
        index_batches, ENTRY_SCHEMA
    )


def _allocate_probes(matched_entries: DataFrame) -> DataFrame:
    """Greedily select the posting lists, keyed by `signature` and `whole`, that each node probes.

    A segment's first budget step probes identical whole segments. Its second probes deletion
    variants equal to the segment, and whole segments equal to its own deletion variants. A step's
    cost is the cumulative length of its lists and those of earlier steps. Each node skips its
    `spare` most expensive steps.
    """

    def make_probe(step: int, is_whole: bool, list_length: Column) -> Column:
        cost = list_length + col("empty").cast("long") * EMPTY_LIST_COST
        return struct(
            lit(step).alias("step"), lit(is_whole).alias("whole"), cost.alias("cost")
        )

    whole_probes = array(
        make_probe(1, True, col("wholes") - 1), make_probe(2, False, col("deletions"))
    )
    probe_options = when(col("whole"), whole_probes).otherwise(
        array(make_probe(2, True, col("wholes")))
    )
    probes = matched_entries.repartition("node_id", "band").select(
        "node_id", "band", "spare", "segment", "signature", inline(probe_options)
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node_id", "band", "segment").orderBy("step")
    )
    cost_desc = desc("price"), desc("step"), "segment"
    rank = dense_rank().over(Window.partitionBy("node_id", "band").orderBy(*cost_desc))
    ranked = probes.withColumn("price", cumulative_cost).withColumn("rank", rank)
    return ranked.filter("rank > spare AND cost > 0").select(
        "node_id", "signature", "whole"
    )


def _candidate_edges(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Connect each probed list's members and probing nodes to its hub `b`, their lowest node id.

    Near-duplicates share many posting lists, so most of those lists have the same hub.
    """
    entries = materialize(_build_index_entries(candidates, similarity))
    list_lengths = entries.groupBy("signature").agg(
        count_if("whole").alias("wholes"), count_if(~col("whole")).alias("deletions")
    )
    shared_signatures = materialize(
        list_lengths.filter("wholes > 0 AND wholes + deletions > 1")
    )
    matched_entries = materialize(
        lookup_join(entries, ["signature"], shared_signatures, how="inner")
    )
    release(entries)
    probes = materialize(_allocate_probes(matched_entries))
    postings = matched_entries.select(*probes.columns)
    combined = probes.withColumn("probed", lit(True)).union(
        postings.withColumn("probed", lit(False))
    )
    all_hubs = combined.groupBy("signature", "whole").agg(
        F.min("node_id").alias("hub"), bool_or("probed").alias("probed")
    )
    hubs = materialize(all_hubs.filter("probed").drop("probed"))
    list_nodes = combined.drop("probed")
    with_hubs = lookup_join(list_nodes, ["signature", "whole"], hubs, how="inner")
    edges = materialize(with_hubs.select("node_id", "hub").toDF("a", "b").distinct())
    release(shared_signatures, matched_entries, probes, hubs)
    return edges


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce the graph to one edge per node plus hub-to-hub edges, preserving connectivity."""
    with_anchor = edges.withColumn("anchor", F.min("b").over(Window.partitionBy("a")))
    endpoint = when(col("b") == col("anchor"), col("a")).otherwise(col("b"))
    return with_anchor.select(endpoint, "anchor").toDF("a", "b").distinct()


def _assign_neighbourhoods(edges: DataFrame, max_nodes: int | None) -> DataFrame:
    """Return (`node_id`, `neighbourhood`) rows so that every candidate pair shares a neighbourhood.

    Each connected component becomes one neighbourhood, so no pair is compared twice. However,
    candidate edges can form long chains of mostly unrelated nodes. A component larger than
    `max_nodes` is split into the overlapping stars around its hubs if that leaves fewer pairs to
    compare.
    """
    components = connected_components(_sparsify_edges(edges)).toDF(
        "node_id", "neighbourhood"
    )
    if max_nodes is None:
        return components
    size = col("count").cast("double")
    large_components = materialize(
        components.groupBy("neighbourhood").count().filter(size > max_nodes)
    )
    if large_components.isEmpty():
        return components
    star_sizes = (
        edges.groupBy(col("b").alias("node_id")).count().join(components, "node_id")
    )
    pair_counts = star_sizes.groupBy("neighbourhood").agg(F.sum(size**2).alias("pairs"))
    to_split = materialize(
        large_components.join(pair_counts, "neighbourhood").filter(
            col("pairs") < size**2
        )
    )
    flagged = lookup_join(components, ["neighbourhood"], to_split)
    star_members = edges.toDF(*components.columns).join(
        flagged.dropna(), "node_id", "left_semi"
    )
    return materialize(
        flagged.filter(isnull("pairs")).select(*components.columns).union(star_members)
    )


def _verify(
    blocked: DataFrame, partners: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each node's `block` with those in the `partners` array and return `EDGE_SCHEMA` rows.

    In each tile, a linked node `a` gets an edge to the root of its local component, plus the number
    of documents it links with in the other block (or in its own, for diagonal tiles).
    """
    schema = arrow_schema(EDGE_SCHEMA)

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, block, copies = (
            tile[name].to_numpy() for name in ("node_id", "block", "copies")
        )
        adjacency = similarity.links(tile["text"].combine_chunks())
        roots = label_components(len(nodes), *np.nonzero(np.triu(adjacency)))
        count_mask = adjacency & (
            (block[:, None] != block) | (tile["low"][0] == tile["high"][0])
        )
        edges = {"a": nodes, "b": nodes[roots], "links": count_mask @ copies}
        return pa.table(edges, schema).filter(adjacency.any(1))

    tiles = blocked.withColumn("partner", explode(partners)).select(
        "neighbourhood",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
        *("node_id", "block", "copies", "text"),
    )
    grouped = tiles.groupBy("neighbourhood", "low", "high")
    return materialize(grouped.applyInArrow(verify_tile, EDGE_SCHEMA))


def _find_verified_edges(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    block_bytes: int,
) -> DataFrame:
    """Return edges that give each `neighbourhood` the same connectivity as all of its links.

    The first pass compares every block with block 0, which connects most of a large near-duplicate
    cluster. The second compares only the nodes outside the largest component with all others.
    With `count_links`, every pair of blocks is compared instead.
    """

    def get_block_count(num_bytes: Column) -> Column:
        return ceil(num_bytes / block_bytes).cast("int")

    def hash_to_block(count_column: str) -> Column:
        return pmod(F.hash("node_id"), col(count_column))

    block = col("block")
    num_blocks = col("blocks")
    block_counts = candidates.groupBy("neighbourhood").agg(
        get_block_count(F.sum("weight")).alias("blocks")
    )
    block_counts = materialize(block_counts)
    blocked = lookup_join(candidates, ["neighbourhood"], block_counts).withColumn(
        "block", hash_to_block("blocks")
    )
    if count_links:
        return _verify(blocked, sequence(lit(0), num_blocks - 1), similarity)
    first_block_partners = sequence(least(lit(1), num_blocks - 1), num_blocks - 1)
    edges = _verify(
        blocked,
        when(block == 0, first_block_partners).otherwise(array(lit(0))),
        similarity,
    )
    if block_counts.filter(num_blocks > 2).isEmpty():
        return edges

    labelled = materialize(
        with_component(blocked.filter(num_blocks > 2), connected_components(edges))
    )
    component_sizes = labelled.groupBy("neighbourhood", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_plans = component_sizes.groupBy("neighbourhood").agg(
        max_by("component", "weight").alias("main"),
        get_block_count(F.max("weight")).alias("inside"),
        get_block_count(F.sum("weight") - F.max("weight")).alias("outside"),
    )
    reblocked = lookup_join(
        labelled,
        ["neighbourhood"],
        materialize(block_plans.filter("outside > 0")),
        how="inner",
    )
    in_main = col("component") == col("main")
    num_outside_blocks = col("outside")
    reblocked = reblocked.withColumn(
        "block",
        when(in_main, num_outside_blocks + hash_to_block("inside")).otherwise(
            hash_to_block("outside")
        ),
    )
    partner_limit = when(in_main, num_outside_blocks).otherwise(
        num_outside_blocks + col("inside")
    )
    partners = array_remove(sequence(lit(0), partner_limit - 1), block)
    return edges.union(_verify(reblocked, partners, similarity))


def _drop_signatures(table: DataFrame) -> DataFrame:
    """Rewrite a materialized table without `placements`, freeing most of its storage."""
    pruned = materialize(table.drop("placements"))
    release(table)
    return pruned


def _build_version_edges(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges from each document's earlier node to its current node, excluding self-loops."""
    earlier = sets.filter(isnotnull("key.version"))
    earlier = earlier.select(_versioned_key(col("key")), "digest").toDF("key", "a")
    edges = earlier.join(sets.select("key", col("digest").alias("b")), "key").select(
        "a", "b"
    )
    for endpoint in ("a", "b"):
        node_lookup = nodes.select(col("digest").alias(endpoint), "node_id")
        edges = lookup_join(materialize(edges), [endpoint], node_lookup, how="inner")
        edges = edges.drop(endpoint).withColumnRenamed("node_id", endpoint)
    return edges.select("a", "b").filter("a != b")


def _compute_components(
    texts: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each row's `key`, `size` and `links`, plus its component's `first` key and `rows`."""
    texts = texts if earlier is None else texts.unionByName(earlier)
    is_current = isnull("key.version")
    sets = materialize(_compute_signatures(texts, similarity))
    distinct_sets = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min("key").alias("key"),
            count_if(is_current).alias("copies"),
            first("placements").alias("placements"),
        )
    )
    # Node ids are arbitrary labels. They are unique whichever task attempt is committed.
    nodes = materialize(
        distinct_sets.withColumn("node_id", monotonically_increasing_id())
    )
    sets = _drop_signatures(sets)
    version_edges = (
        None if earlier is None else materialize(_build_version_edges(sets, nodes))
    )
    candidate_nodes = materialize(_find_candidate_nodes(nodes, version_edges))
    nodes = _drop_signatures(nodes)

    candidate_texts, _ = split_by_bloom_filter(texts, col("key"), candidate_nodes)
    candidates = materialize(
        candidate_texts.dropDuplicates(["key"]).join(candidate_nodes, "key").drop("key")
    )
    candidate_edges = _candidate_edges(candidates, similarity)
    # Overlapping neighbourhoods would count a link more than once.
    max_nodes = None if count_links else 2 * block_bytes // NODE_BYTES
    grouped = candidates.join(
        _assign_neighbourhoods(candidate_edges, max_nodes), "node_id"
    )
    grouped = materialize(
        grouped.withColumn("weight", octet_length("text") + NODE_BYTES)
    )
    edges = _find_verified_edges(grouped, similarity, count_links, block_bytes)

    all_edges = (
        edges if version_edges is None else edges.select("a", "b").union(version_edges)
    )
    labelled = with_component(nodes, connected_components(all_edges))
    link_counts = edges.groupBy(col("a").alias("node_id")).agg(
        F.sum("links").alias("links")
    )
    labelled = materialize(
        labelled.join(link_counts, "node_id", "left").fillna({"links": 0})
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("key").alias("first"), F.sum("copies").alias("rows")
    )
    duplicates = lookup_join(
        labelled,
        ["component"],
        materialize(component_stats.filter("rows > 1")),
        how="inner",
    )
    link_counts = (col("links") + col("copies") - 1).alias("links")
    duplicates = materialize(duplicates.select("digest", "first", "rows", link_counts))
    result = materialize(
        lookup_join(sets.filter(is_current), ["digest"], duplicates).drop("digest")
    )
    release(
        sets,
        nodes,
        candidate_nodes,
        candidates,
        candidate_edges,
        grouped,
        labelled,
        duplicates,
    )
    return result


def _versioned_key(key: Column, earlier_text: Column | None = None) -> Column:
    """Add a `version` field to a `row_key`. It is null for the current text, which sorts first."""
    version = lit(None).cast("long") if earlier_text is None else xxhash64(earlier_text)
    return key.withField("version", version)


def _keyed_texts(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    key = _versioned_key(row_key(column(id_column), column(text)))
    return documents.select(key.alias("key"), column(text).alias("text"))


def jaccard_components(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (its connected component's lowest id).

    Texts that are null or contain no words have no shingles and no links. Links depend only on the
    text, so duplicate rows link with each other. Null ids sort last. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.

    `count_links` adds `n_links`, the number of other directly linked rows. This requires comparing
    all pairs of distinct texts in a near-duplicate cluster, which components alone do not need.
    """
    texts = _keyed_texts(documents, id_column, text)
    result = _compute_components(texts, similarity, count_links, block_bytes).select(
        col("key.id").alias(id_column),
        col("size").alias("n_shingles"),
        coalesce("first", "key")["id"].alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the lowest id in each of the `jaccard_components`, with all its columns.

    Exact duplicate rows are reduced to one. Rows with no words have no links, so all are kept.

    Removing shared passages upstream can hide near-duplicates. To catch these, pass `earlier` with
    each document's previous `text` and its current `row_key` as `key`. Documents are then matched
    on either version.
    """
    if earlier is not None:
        earlier = materialize(
            earlier.withColumn("key", _versioned_key(earlier.key, earlier.text))
        )
    components = _compute_components(
        _keyed_texts(documents, id_column, text), similarity, earlier=earlier
    )
    unversioned_key = col("key").dropFields("version")
    is_first = col("key") == col("first")
    keep_flags = components.filter("rows > 1").select(
        unversioned_key.alias("key"), is_first.alias("stays")
    )
    keep_flags = materialize(keep_flags.distinct())
    key = row_key(column(id_column), column(text))
    candidates, unaffected = split_by_bloom_filter(documents, key, keep_flags)
    key_column = unique_column_name(documents, "key")
    keep_column = unique_column_name(documents, "stays")
    flagged = candidates.join(
        keep_flags.toDF(key_column, keep_column), key == col(key_column), "left"
    )
    retained = flagged.filter(coalesce(keep_column, lit(True))).withColumn(
        key_column, key
    )
    return unaffected.union(
        retained.dropDuplicates([key_column]).drop(key_column, keep_column)
    )
