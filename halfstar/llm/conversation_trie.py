"""Build a trie of conversation prefixes and compute the tokens saved by prefix sharing.

A turn's id is the first 128 bits (big-endian) of the SHA-256 of its role and text, and a
conversation's key is its concatenated turn ids. Texts are therefore read once and never shuffled.

Spark deduplicates and sorts the keys, which spreads even the most common prefix across all tasks.
Each task inserts bounded runs of keys into adaptive radix trees. These can branch at any byte, but
only depths on a turn boundary are trie nodes. A node whose keys span multiple runs is emitted as
partial rows with additive metrics, which Spark then sums.

A conversation does not have to fit in one task either. It is split into *segments*, one per *layer*
of the trie. A segment's key starts with an *anchor*, an id for all preceding turns, which is the
root of a separate subtrie. The end of a full segment is only a stub for that root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    desc,
    explode,
    floor,
    format_string,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from halfstar.functions.metrics import null_to_zero
from halfstar.llm.frames import map_rows
from halfstar.llm.radix_tree import RadixTree, find_first_mismatch
from halfstar.operators.joins import lookup_join, stack
from halfstar.operators.ordering import add_row_number, add_previous_row
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialize, materialize_with

ID_BYTES = 16
SEGMENT_TURNS = 1024
TURNS_PER_TREE = 100_000

# Maximum number of consecutive ids that `add_end_digests` packs into one row.
IDS_PER_BLOCK = 1 << 14

_SEGMENT_KEYS = ["conv_id", "layer"]
_SUBTREE_COLUMNS = ("n_leaves", "saved_tokens")
_SUM_COLUMNS = ("n_convs", "n_children", *_SUBTREE_COLUMNS)
_PARTIAL_NODE_SCHEMA = """node_id binary, is_part boolean, conv_id long, depth long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, parent_id binary, parent_conv_id long"""


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node_id`."""

    nodes: DataFrame
    ends: DataFrame


class _SegmentKey(NamedTuple):
    """A distinct segment, with its conversations' totals from deeper layers."""

    key: bytes
    previous: bytes | None
    top: int
    tokens: list[int]
    conv_id: int
    n_convs: int
    n_leaves: int
    saved_tokens: int


@dataclass(slots=True)
class _Subtree:
    """Totals for a radix subtree, plus its top-level rows that are not yet linked to a parent."""

    member: _SegmentKey
    conv_id: int
    n_convs: int
    n_leaves: int
    saved_tokens: int
    n_children: int = 0
    orphans: list[tuple] = field(default_factory=list)

    def absorb(self, other: _Subtree | None) -> _Subtree:
        if other:
            self.conv_id = min(self.conv_id, other.conv_id)
            self.n_convs += other.n_convs
            self.n_leaves += other.n_leaves
            self.saved_tokens += other.saved_tokens
            self.n_children += other.n_children
            self.orphans += other.orphans
        return self


def _build_partial_nodes(run: list[_SegmentKey], segment_turns: int) -> Iterator[tuple]:
    """Yield a `_PARTIAL_NODE_SCHEMA` row for each node visited by a run of consecutive keys.

    A node is *continued* if the key preceding the run also visits it. An earlier run has already
    counted it as a child, charged its tokens to one conversation, and possibly counted it as a leaf.
    """
    tree = RadixTree()
    previous_key = run[0].previous or b""
    last_key = run[-1].key
    for entry in run:
        tree.insert(entry.key, entry)
    common_prefix = previous_key[: find_first_mismatch(previous_key, run[0].key)]
    pending = {}
    for node, parent in tree.bottom_up():
        subtree = pending.pop(node, None)
        if entry := node.value:
            subtree = _Subtree(entry, *entry[-4:]).absorb(subtree)
        for prefix_len in range(node.depth // ID_BYTES, parent.depth // ID_BYTES, -1):
            if prefix_len > segment_turns:
                subtree.n_children = 1
                continue
            prefix = node.key[: prefix_len * ID_BYTES]
            is_continued = common_prefix.startswith(prefix)
            is_partial = is_continued or last_key.startswith(prefix)
            node_id = hashlib.sha256(prefix).digest()[:ID_BYTES]
            parent_ref = (node_id, None) if is_partial else (None, subtree.conv_id)
            yield from (row + parent_ref for row in subtree.orphans)
            subtree.n_leaves += (not subtree.orphans and not subtree.n_children) - (
                prefix == previous_key
            )
            subtree.saved_tokens += (
                subtree.n_convs - 1 + is_continued
            ) * subtree.member.tokens[prefix_len - 1]
            sums = (
                subtree.n_convs,
                subtree.n_children,
                subtree.n_leaves,
                subtree.saved_tokens,
            )
            subtree.orphans = [
                (
                    node_id,
                    is_partial,
                    subtree.conv_id,
                    subtree.member.top + prefix_len - 1,
                    *sums,
                )
            ]
            subtree.n_children = int(not is_continued)
        pending[parent] = (
            pending[parent].absorb(subtree) if parent in pending else subtree
        )
    yield from (row + (None, None) for row in pending[tree.root].orphans)


def _split_into_runs(
    keys: Iterable[_SegmentKey], turns_per_tree: int
) -> Iterator[list[_SegmentKey]]:
    """Split the keys into bounded-size runs that are contiguous in sort order."""
    run, n_turns = [], 0
    for entry in keys:
        if run and (n_turns >= turns_per_tree or entry.previous != run[-1].key):
            yield run
            run, n_turns = [], 0
        run.append(entry)
        n_turns += len(entry.tokens)
    if run:
        yield run


def _hash_id(content: Column | str) -> Column:
    return unhex(left(sha2(content, 256), lit(2 * ID_BYTES)))


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column, segment_size: int
) -> DataFrame:
    """Build each conversation's `path` and `tokens` per layer. The last segment is never full."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content = concat(octet_length(role).cast("string"), lit(":"), role, text)
    hashed = turns.filter(isnotnull("conv_id")).select(
        col("conv_id").cast("long"),
        "turn",
        _hash_id(content).alias("id"),
        null_to_zero(tokens).cast("long").alias("tokens"),
    )
    order_by = [asc_nulls_first("turn"), "id"]
    hot_keys = HotKeys(turns if conversations is None else conversations, ["conv_id"])
    numbered = add_row_number(hashed, order_by, ["conv_id"], hot=hot_keys)
    position = col("place")
    turn_layer, next_turn_layer = (
        call_function("div", pos, lit(segment_size)) for pos in (position - 1, position)
    )
    exploded = numbered.withColumn(
        "layer", explode(sequence(turn_layer, next_turn_layer))
    )
    step = when(col("layer") == turn_layer, struct("place", "id", "tokens")).alias(
        "step"
    )
    steps = exploded.select(*_SEGMENT_KEYS, step)
    if conversations is not None:
        steps = stack(
            steps, conversations.select("conv_id", lit(0).alias("layer")).dropna()
        )
    grouped = steps.groupBy(*_SEGMENT_KEYS).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    path = array_join(transform("steps.id", lambda turn_id: F.hex(turn_id)), "")
    return grouped.select(*_SEGMENT_KEYS, unhex(path).alias("path"), "steps.tokens")


def _compute_anchors(segments: DataFrame, segment_size: int) -> DataFrame:
    """Compute the `anchor` and the preceding turn's token count for each segment after the first."""
    digest = sha2(concat(col("layer").cast("string").cast("binary"), "path"), 256)
    cumulative_window = Window.partitionBy("conv_id").orderBy("layer")
    halves = (conv(substring(digest, pos, 15), 16, 10).cast("long") for pos in (1, 16))
    anchor = format_string(
        "%016x%016x", *(bit_xor(half).over(cumulative_window) for half in halves)
    )
    return segments.filter(size("tokens") == segment_size).select(
        "conv_id",
        unhex(anchor).alias("anchor"),
        col("tokens")[segment_size - 1].alias("anchor_tokens"),
        (col("layer") + 1).alias("layer"),
    )


def _build_segment_keys(
    segments: DataFrame, anchor: Column, anchor_tokens: Column
) -> DataFrame:
    return segments.select(
        *_SEGMENT_KEYS,
        concat(anchor, "path").alias("key"),
        concat(array(anchor_tokens.cast("long")), "tokens").alias("tokens"),
        *(lit(0).cast("long").alias(name) for name in _SUBTREE_COLUMNS),
    )


def _build_nodes(
    segments: DataFrame, segment_size: int, turns_per_tree: int
) -> DataFrame:
    """Build nodes from `_build_segment_keys` rows, counting `_SUBTREE_COLUMNS` at segment ends."""
    keys = segments.groupBy(
        (col("layer") * segment_size).alias("top"), "key", "tokens"
    ).agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        *(F.sum(name).alias(name) for name in _SUBTREE_COLUMNS),
    )
    sorted_keys = add_previous_row(keys, ["key"], ["top"]).withColumn(
        "previous", col("previous.key")
    )

    def build_partition_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for run in _split_into_runs(map(_SegmentKey._make, rows), turns_per_tree):
            yield from _build_partial_nodes(run, segment_size)

    node_rows = materialize(
        map_rows(
            sorted_keys.select(*_SegmentKey._fields),
            build_partition_nodes,
            _PARTIAL_NODE_SCHEMA,
        )
    )
    grouped_partials = node_rows.filter("is_part").groupBy(
        "node_id", "depth", "parent_id"
    )
    sums = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    merged = materialize(grouped_partials.agg(F.min("conv_id").alias("conv_id"), *sums))
    nodes = stack(node_rows.filter("NOT is_part"), merged)
    parents = merged.select("node_id", "conv_id").toDF("parent_id", "parent_conv_id")
    unresolved = nodes.filter(isnotnull("parent_id")).drop("parent_conv_id")
    nodes = stack(
        nodes.filter(isnull("parent_id")),
        lookup_join(unresolved, ["parent_id"], parents),
    )
    return nodes.select("node_id", "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS)


def _add_descendant_totals(
    segments: DataFrame, segment_size: int, turns_per_tree: int
) -> DataFrame:
    """Roll up each subtrie's totals into all earlier segments of its lowest `conv_id`."""
    roots = _build_nodes(
        segments.filter("layer > 0"), segment_size, turns_per_tree
    ).filter(f"depth % {segment_size} = 0")
    subtrie_totals = roots.selectExpr(
        "conv_id", f"depth div {segment_size} - 1 AS layer", *_SUBTREE_COLUMNS
    )
    is_full = size("tokens") > segment_size
    joined = (
        segments.filter(is_full)
        .select(*_SEGMENT_KEYS)
        .join(subtrie_totals, _SEGMENT_KEYS, "left")
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("layer"))
    totals = joined.withColumns(
        {
            name: null_to_zero(F.sum(name).over(bottom_up_window))
            for name in _SUBTREE_COLUMNS
        }
    )
    full_segments = (
        segments.filter(is_full).drop(*_SUBTREE_COLUMNS).join(totals, _SEGMENT_KEYS)
    )
    return stack(segments.filter(~is_full), full_segments)


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    segment_turns: int = SEGMENT_TURNS,
    turns_per_tree: int = TURNS_PER_TREE,
) -> PrefixTrie:
    """Build a prefix trie from rows with an integer `conv_id`, `turn`, `role` and `text`.

    Each distinct prefix of turns is a node, with the root at `depth` 0, and `n_convs` counts the
    conversations that share it. A node also has their lowest `conv_id`, its parent's lowest as
    `parent_conv_id`, and `n_children`. `n_leaves` and `saved_tokens` cover the node and its
    descendants, where each node saves its tokens for all but one of its conversations.

    `tokens` is a turn's size and must depend only on its role and text. It defaults to the text's
    length in code points. Every `conv_id` in `conversations` is included even if it has no turns.
    `segment_turns` and `turns_per_tree` control how the work is split and never affect the result.

    A null role or text is treated as empty, null turns sort first, and rows with a null `conv_id`
    are dropped. Rows with the same turn number, including duplicates, are all kept and ordered by
    turn id. Texts and conversations can be any length. Other columns are ignored, and input with no
    conversations produces no nodes.
    """
    segment_size = segment_turns
    tokens = length("text") if tokens is None else tokens
    paths, metrics = materialize_with(
        _build_segments(turns, conversations, tokens, segment_size),
        deepest=F.max("layer"),
    )
    segments = segments_with_totals = _build_segment_keys(
        paths.filter("layer = 0"), lit(bytes(ID_BYTES)), lit(0)
    )
    if metrics["deepest"]:
        anchored = paths.filter("layer > 0").join(
            _compute_anchors(paths, segment_size), _SEGMENT_KEYS
        )
        deeper_segments = materialize(
            _build_segment_keys(anchored, col("anchor"), col("anchor_tokens"))
        )
        segments = stack(segments, deeper_segments)
        segments_with_totals = _add_descendant_totals(
            segments, segment_size, turns_per_tree
        )
    nodes = _build_nodes(segments_with_totals, segment_size, turns_per_tree)
    if metrics["deepest"]:
        nodes = _with_anchor_parents(nodes, segments, segment_size)
    last_segments = segments.filter(size("tokens") <= segment_size)
    return PrefixTrie(
        nodes, last_segments.select("conv_id", _hash_id("key").alias("node_id"))
    )


def _with_anchor_parents(
    nodes: DataFrame, segments: DataFrame, segment_size: int
) -> DataFrame:
    """Link each anchor to the last node of the preceding segment in any of its conversations."""
    is_anchor = isnull("parent_conv_id") & (col("depth") > 0)
    links = segments.filter(size("tokens") > segment_size).select(
        "conv_id",
        ((col("layer") + 1) * segment_size).alias("depth"),
        _hash_id(substring("key", 1, segment_size * ID_BYTES)).alias("parent_id"),
    )
    layer_end_nodes = nodes.filter(col("depth") % segment_size == segment_size - 1)
    parents = layer_end_nodes.select("node_id", "conv_id").toDF(
        "parent_id", "parent_conv_id"
    )
    anchors = (
        nodes.filter(is_anchor).drop("parent_conv_id").join(links, ["conv_id", "depth"])
    )
    resolved_anchors = lookup_join(
        materialize(anchors), ["parent_id"], materialize(parents)
    )
    return stack(nodes.filter(~is_anchor), resolved_anchors.drop("parent_id"))


def add_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256`, the hash of the ascending, comma-separated `conv_id`s ending at each node.

    SHA-256 cannot be computed from partial digests. Ids are therefore sorted and concatenated in
    blocks across the cluster, and each node's task only streams its blocks through the hash.
    """
    block = floor(col("conv_id") / IDS_PER_BLOCK).alias("block")
    ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
    blocks = trie.ends.groupBy("node_id", block).agg(ids.cast("binary").alias("ids"))
    sorted_blocks = (
        blocks.repartition("node_id")
        .sortWithinPartitions("node_id", "block")
        .drop("block")
    )

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node_id, node_blocks in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(node_blocks)[1])
            for _, block_bytes in node_blocks:
                digest.update(b"," + block_bytes)
            yield node_id, digest.hexdigest()

    digests = map_rows(
        sorted_blocks, compute_digests, "node_id binary, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": empty_digest}
    )
