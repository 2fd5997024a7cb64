"""Algorithms on the bipartite user-movie graph, where each rated pair is an edge."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    shiftleft,
    shiftright,
    struct,
)

from halfstar.functions.hashing import uniform_hash
from halfstar.functions.metrics import null_to_zero
from halfstar.operators.joins import lookup_join
from halfstar.operators.skew import HotKeys
from halfstar.sources.scratch import materialize, materialize_with, release

log = logging.getLogger(__name__)

MAX_BROADCAST_IDS = 100_000


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, as `is_user`, `id` and the neighbour's id `partner`."""
    directions = [(True, "user_id", "movie_id"), (False, "movie_id", "user_id")]
    edges = (
        struct(
            lit(is_user).alias("is_user"),
            col(src).alias("id"),
            col(dst).alias("partner"),
        )
        for is_user, src, dst in directions
    )
    return pairs.select(inline(array(*edges)))


def _select_side(vertices: DataFrame, key: str) -> DataFrame:
    side_df = vertices.filter(col("is_user") == (key == "user_id"))
    return side_df.select(col("id").alias(key), "n_core")


def _count_lost_edges(pairs: DataFrame, leaving: DataFrame, count: int) -> DataFrame:
    """Count each vertex's neighbours in `leaving`, the `count` vertices being removed."""
    edges = _symmetrise_pairs(pairs)
    keys = ["is_user", "id"]
    if count <= MAX_BROADCAST_IDS:
        removed_edges = edges.join(broadcast(leaving.select(*keys)), keys)
    else:
        removed_edges = lookup_join(edges, keys, leaving.select(*keys), how="inner")
    return removed_edges.groupBy(~col("is_user"), "partner").count().toDF(*keys, "lost")


def find_k_core(pairs: DataFrame, min_degree: int) -> tuple[DataFrame, DataFrame]:
    """Return the users and movies of the largest subgraph with all degrees >= `min_degree`.

    `pairs` must be a materialized table of distinct `user_id` and `movie_id`. Both results include
    `n_core`, the degree within the core. Vertices are pruned until none is below `min_degree`.
    Each iteration shuffles only the edges of the vertices just removed. The pairs are compacted
    whenever at least half of them have been removed.
    """
    meets_min_degree = col("n_core") >= min_degree
    input_pairs = pairs
    n_pairs = pairs.count()
    vertices = (
        _symmetrise_pairs(pairs)
        .groupBy("is_user", "id")
        .agg(F.count("*").alias("n_core"))
    )
    previous = vertices
    while True:
        vertices, stats = materialize_with(
            vertices, leaving=count_if(~meets_min_degree), ends=F.sum("n_core")
        )
        release(previous)
        if not stats["leaving"]:
            return _select_side(vertices, "user_id"), _select_side(vertices, "movie_id")
        if stats["ends"] <= n_pairs:
            compacted = pairs
            for key in ("user_id", "movie_id"):
                active_ids = _select_side(vertices, key).select(key)
                compacted = lookup_join(
                    compacted, [key], active_ids, how="inner", hot=HotKeys(pairs, [key])
                )
            compacted = materialize(compacted)
            if pairs is not input_pairs:
                release(pairs)
            pairs, n_pairs = compacted, stats["ends"] // 2
        log.info(
            "%d members leave the core; reading %d pairs", stats["leaving"], n_pairs
        )
        lost_counts = _count_lost_edges(
            pairs, vertices.filter(~meets_min_degree), stats["leaving"]
        )
        previous = vertices
        vertices = vertices.filter(meets_min_degree).join(
            lost_counts, ["is_user", "id"], "left"
        )
        vertices = vertices.withColumn(
            "n_core", col("n_core") - null_to_zero("lost")
        ).drop("lost")


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, dropping self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("a", "b"):
        parent_lookup = parents.toDF(endpoint, f"parent_{endpoint}")
        relabelled = lookup_join(
            relabelled, [endpoint], parent_lookup, hot=HotKeys(edges, [endpoint])
        )
    return _simple_edges(relabelled, "parent_a", "parent_b")


def _simple_edges(df: DataFrame, one: str, other: str) -> DataFrame:
    """Build distinct undirected edges (`a` < `b`) from two columns, excluding self-loops."""
    endpoints = least(one, other).alias("a"), greatest(one, other).alias("b")
    return df.filter(col(one) != col(other)).select(*endpoints).distinct()


def _choose_parents(
    links: DataFrame, src_col: str, dst_col: str, seed: int
) -> DataFrame:
    """Assign each source vertex a `parent` from its neighbours in the highest degree bucket.

    Preferring high-degree vertices contracts a star in one step. Ties within a bucket follow a
    global random order, which shortens a path by a constant factor regardless of its vertex ids.
    """
    degree_bucket = floor(F.log(4.0, F.count("*")))
    priority = shiftleft(degree_bucket, 56) + shiftright(
        uniform_hash([dst_col], seed), 7
    )
    priorities = links.groupBy(dst_col).agg(priority.alias("appeal"))
    candidates = lookup_join(links, [dst_col], priorities)
    return materialize(
        candidates.groupBy(src_col).agg(max_by(dst_col, "appeal").alias("parent"))
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `vertex` to a `root` that uniquely identifies its connected component.

    Each iteration contracts every vertex into itself or a neighbour and drops the resulting
    self-loops. The graph shrinks geometrically, so the iteration count grows with the logarithm of
    its size rather than with its diameter (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    levels = []
    edges, stats = materialize_with(edges, edges=F.count("*"))
    roots = edges.toDF("vertex", "root")
    for iteration in count():
        if not stats["edges"]:
            break
        endpoints = array("a", "b")
        adjacency = edges.select(explode(endpoints).alias("vertex"), "a", "b")
        adjacency = adjacency.select("vertex", explode(endpoints).alias("neighbour"))
        levels.append(_choose_parents(adjacency, "vertex", "neighbour", iteration))
        contracted, stats = materialize_with(
            _relabel_edges(edges, levels[-1]), edges=F.count("*")
        )
        log.info("%d edges are left to merge", stats["edges"])
        release(edges)
        edges = contracted
    if levels:
        roots = levels.pop().toDF("vertex", "root")
    for parents in reversed(levels):
        joined = lookup_join(parents, ["parent"], roots.toDF("parent", "root"))
        roots = materialize(
            joined.select("vertex", coalesce("root", "parent").alias("root"))
        )
    return roots


def connected_components(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return two tables mapping `user_id` and `movie_id` to their component id, `root`.

    `pairs` must be a materialized table of distinct `user_id` and `movie_id`. Each user is first
    contracted into one of their movies, which leaves a much smaller movie-only graph.
    """
    user_parents = _choose_parents(pairs, "user_id", "movie_id", seed=-1)
    roots = _find_component_roots(
        _simple_edges(
            lookup_join(pairs, ["user_id"], user_parents), "movie_id", "parent"
        )
    )

    def attach_root(vertices: DataFrame, key: str) -> DataFrame:
        joined = lookup_join(vertices, ["parent"], roots.toDF("parent", "root"))
        return joined.select(key, coalesce("root", "parent").alias("root"))

    movies = pairs.select("movie_id", col("movie_id").alias("parent")).distinct()
    return attach_root(user_parents, "user_id"), attach_root(movies, "movie_id")
