"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated into one node, and nodes are hash-partitioned into shards to
avoid skew. Each shard's graph is built once and stored with its clusters and the beam width needed
for worst-case queries. Each task then takes a pair of shards and queries each graph with all
vectors of the other, increasing the beam width until a recall audit against brute force passes.

Beam search returns few nodes, but a vector can have any number of matches. Each hit is therefore
expanded to its cluster (the `clump` column): its connected component over the graph edges above
the threshold. Candidate cluster pairs are compared exhaustively in double precision, as are the
clusters adjacent to any matching pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from halfstar.llm.arrays import (
    as_bytes,
    distinct,
    to_list_array,
    label_components,
    lengths_to_offsets,
    offsets_to_row_indices,
    get_sizes,
)
from halfstar.llm.components import connected_components, with_component
from halfstar.llm.frames import arrow_schema, column
from halfstar.llm.hnsw import BLOCK, HnswGraph
from halfstar.operators.joins import lookup_join
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, release

# `vector` and `links` are packed in the narrowest lossless dtype. The first node of each cluster
# stores its adjacent clusters in `borders`. `beam` and `recall` are measured on the probe queries.
INDEX_SCHEMA = """
    dimensions int, shard int, shards int, node_id long, copies long, audited boolean, place int,
    vector binary, links binary, clump int, borders array<int>, beam int, recall double
"""
SEARCH_RESULT_SCHEMA = """
    a long, b long, links long, dimensions int, queries int, graph int, beam int, recall double
"""

# The float32 rounding error allowed in a cosine, and the maximum number of cosines held in memory.
ROUNDING_TOLERANCE = 1e-4
CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class SearchConfig:
    """Cosine similarity threshold, HNSW parameters and recall audit settings.

    Each task loads two shards of up to about `shard_size` vectors. The audit uses the rows whose id
    is divisible by `audit_every`, plus `probes` synthetic queries that lie just within the
    threshold of an indexed vector. Both sets must reach the target `recall` against brute force.
    """

    threshold: float = 0.9
    shard_size: int = 50_000
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 32
    recall: float = 0.98
    audit_every: int = 100
    probes: int = 256


def _pack_matrix(matrix: np.ndarray, row_counts: np.ndarray) -> pa.Array:
    """Serialize a matrix into binary values, where value `i` holds the next `row_counts[i]` rows."""
    offsets = lengths_to_offsets(row_counts * matrix[0].nbytes)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))]
    return pa.Array.from_buffers(pa.large_binary(), len(row_counts), buffers)


def _unpack_matrix(packed: pa.ChunkedArray, dtype: np.dtype, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(packed)), dtype).reshape(-1, width)


class _Shard:
    """One shard's vectors, HNSW graph and clusters."""

    def __init__(self, rows: pa.Table, vectors: np.ndarray, search: SearchConfig):
        self.search, self.size = search, len(rows)
        self.nodes = rows["node_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.audited = rows["audited"].to_numpy()
        # Scale by a power of two so that squaring cannot overflow.
        exponents = np.frexp(np.abs(vectors).max(1, keepdims=True))[1]
        self.values = np.ldexp(vectors.astype(np.float64), -exponents)
        self.lengths = np.linalg.norm(self.values, axis=1)
        self.units = (self.values / self.lengths[:, None]).astype(np.float32)

    @classmethod
    def build(cls, nodes: pa.Table, search: SearchConfig) -> dict:
        """Index the nodes' vectors and return the derived `INDEX_SCHEMA` columns."""
        vectors = pc.list_flatten(nodes["vector"]).to_numpy().reshape(len(nodes), -1)
        shard = cls(nodes, vectors, search)
        shard.graph = HnswGraph.build(shard.units, search.degree, search.build_beam)
        layers = shard.graph.layers[::-1]
        cluster_ids, adjacent_clusters = shard._find_clumps(layers[0])
        shard._set_clumps(cluster_ids, adjacent_clusters)
        beam, recall = shard._widen(shard._probes(), search.first_beam)
        source_nodes = np.concatenate([np.arange(len(layer)) for layer in layers])
        links = np.concatenate(layers)[np.argsort(source_nodes, kind="stable")]
        return {
            "place": np.arange(shard.size),
            "vector": _pack_matrix(vectors, np.ones(shard.size, np.int64)),
            "links": _pack_matrix(
                links.astype(np.min_scalar_type(shard.size)), np.bincount(source_nodes)
            ),
            "clump": cluster_ids,
            "borders": adjacent_clusters,
            "beam": np.full(shard.size, beam),
            "recall": np.full(shard.size, recall),
        }

    @classmethod
    def load(cls, rows: pa.Table, search: SearchConfig) -> _Shard:
        """Deserialize a shard from its `INDEX_SCHEMA` rows."""
        rows = rows.sort_by("place").combine_chunks()
        width = 2 * search.degree
        (first_row,) = rows[:1].to_pylist()
        dtype = np.dtype(f"f{len(first_row['vector']) // first_row['dimensions']}")
        shard = cls(
            rows, _unpack_matrix(rows["vector"], dtype, first_row["dimensions"]), search
        )
        links = _unpack_matrix(rows["links"], np.min_scalar_type(shard.size), width)
        offsets = lengths_to_offsets(get_sizes(rows["links"]) // links[0].nbytes)
        levels = np.arange(len(links)) - offsets[offsets_to_row_indices(offsets)]
        layers = [
            links[levels == level].astype(np.int32) for level in range(levels.max() + 1)
        ]
        shard.graph = HnswGraph(shard.units, layers[::-1])
        shard.beam, shard.recall = first_row["beam"], first_row["recall"]
        shard._set_clumps(rows["clump"].to_numpy(), rows["borders"].combine_chunks())
        return shard

    def _find_clumps(self, links: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        dots = [np.einsum("ij,ij->i", self.values, self.values[dst]) for dst in links.T]
        cosines = np.transpose(dots) / (self.lengths[:, None] * self.lengths[links])
        src, slots = np.nonzero(cosines >= self.search.threshold + 1e-12)
        labels = label_components(self.size, src, links[src, slots])
        # Two matches of the same vector are at most twice the threshold angle apart.
        min_cosine = np.cos(min(np.pi, 2 * np.arccos(self.search.threshold)))
        src, slots = np.nonzero(
            (cosines >= min_cosine) & (labels[:, None] != labels[links])
        )
        src, dst = labels[src], labels[links[src, slots]]
        pairs = distinct(np.append(src * self.size + dst, dst * self.size + src))
        counts = np.bincount(pairs // self.size, minlength=self.size)
        return labels, to_list_array(pairs % self.size, lengths_to_offsets(counts))

    def _set_clumps(
        self, cluster_ids: np.ndarray, adjacent_clusters: pa.ListArray
    ) -> None:
        self.clump, self._borders = cluster_ids.astype(np.int64), adjacent_clusters
        self._members = np.argsort(cluster_ids, kind="stable")
        self._starts = lengths_to_offsets(np.bincount(cluster_ids, minlength=self.size))

    def members(self, cluster_id: int) -> np.ndarray:
        return self._members[self._starts[cluster_id] : self._starts[cluster_id + 1]]

    def next_to(self, cluster_id: int) -> list[int]:
        return self._borders[cluster_id].as_py()

    def hits(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return each query's candidate clusters, encoded as `query_idx * size + cluster_id`.

        Falls back to a brute-force scan when `beam` is at least the shard size.
        """
        results = [np.zeros(0, np.int64)]
        batch_size = BLOCK if beam < self.size else max(1, CELLS_PER_BATCH // self.size)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            if beam < self.size:
                nodes, cosines = self.graph.search(batch, beam)
            else:
                cosines = batch @ self.units.T
                nodes = np.broadcast_to(np.arange(self.size), cosines.shape)
            query_idx, slots = np.nonzero(
                cosines >= self.search.threshold - ROUNDING_TOLERANCE
            )
            results.append(
                distinct(
                    (start + query_idx) * self.size
                    + self.clump[nodes[query_idx, slots]]
                )
            )
        return np.concatenate(results)

    def _probes(self) -> np.ndarray:
        """Generate worst-case queries, each at the threshold angle from a sampled vector."""
        targets = self.units[
            np.linspace(0, self.size - 1, self.search.probes).astype(int)
        ]
        orthogonal = np.random.default_rng(0).standard_normal(targets.shape, np.float32)
        orthogonal -= targets * (orthogonal * targets).sum(1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-30
        )
        return (
            self.search.threshold * targets
            + (1 - self.search.threshold**2) ** 0.5 * orthogonal
        )

    def _widen(self, queries: np.ndarray, beam: int) -> tuple[int, float]:
        """Increase `beam` until the queries reach the target recall; return the width and recall."""
        ground_truth = self.hits(queries, self.size)
        while len(ground_truth):
            recall = float(np.isin(ground_truth, self.hits(queries, beam)).mean())
            if recall >= self.search.recall or beam >= self.size:
                return beam, recall
            beam += (beam + 1) // 2
        return beam, 1.0

    def audit(self, queries: np.ndarray) -> tuple[int, float]:
        """Check recall on `queries`, starting from the stored beam width and widening as needed.

        Returns the beam width and the lower of the measured and stored recalls.
        """
        beam, recall = self._widen(queries, self.beam)
        return beam, min(recall, self.recall)


class _ShardPair:
    """Verified matches between two shards, or within one shard if `left` is `right`."""

    def __init__(self, left: _Shard, right: _Shard):
        self.left, self.right = left, right
        self.links = {shard: np.zeros(shard.size, np.int64) for shard in (left, right)}
        self.edges = []

    def _compare(self, left_cluster: int, right_cluster: int) -> bool:
        """Add each match between two clusters to both nodes' counts; return whether any exist."""
        left, right = self.left, self.right
        left_idx = left.members(left_cluster)
        right_idx = right.members(right_cluster)
        is_same_cluster = left is right and left_cluster == right_cluster
        has_match = False
        batch_size = max(1, CELLS_PER_BATCH // len(right_idx))
        for batch in np.split(left_idx, range(batch_size, len(left_idx), batch_size)):
            cosines = left.values[batch] @ right.values[right_idx].T
            cosines /= left.lengths[batch, None] * right.lengths[right_idx]
            is_match = cosines >= left.search.threshold
            if is_same_cluster:
                is_match &= batch[:, None] < right_idx
            self.links[left][batch] += is_match @ right.copies[right_idx]
            self.links[right][right_idx] += left.copies[batch] @ is_match
            has_match |= is_match.any()
        return has_match

    def verify(self, pairs: list[tuple[int, int]]) -> None:
        """Compare candidate cluster pairs, expanding each match to its adjacent clusters."""
        visited = set()
        while pairs:
            pair = pairs.pop()
            left_cluster, right_cluster = (
                sorted(pair) if self.left is self.right else pair
            )
            if (left_cluster, right_cluster) not in visited:
                visited.add((left_cluster, right_cluster))
                if self._compare(left_cluster, right_cluster):
                    self.edges.append((left_cluster, right_cluster))
                    pairs += [
                        (left_cluster, adj) for adj in self.right.next_to(right_cluster)
                    ]
                    pairs += [
                        (adj, right_cluster) for adj in self.left.next_to(left_cluster)
                    ]

    def findings(self) -> dict:
        """Return each matched node `a`, its local component root `b` and its match count `links`."""
        shards = list(self.links)
        offset = 0 if self.left is self.right else self.left.size
        nodes = np.concatenate([shard.nodes for shard in shards])
        cluster_ids = np.concatenate(
            [shard.clump + i * offset for i, shard in enumerate(shards)]
        )
        edges = np.array(self.edges, np.int64).reshape(-1, 2)
        roots = label_components(len(nodes), edges[:, 0], edges[:, 1] + offset)[
            cluster_ids
        ]
        counts = np.concatenate(list(self.links.values()))
        return {
            "a": nodes[counts > 0],
            "b": nodes[roots][counts > 0],
            "links": counts[counts > 0],
        }


def _apply_to_groups(
    df: DataFrame, keys: list[str], func: Callable, schema: str
) -> DataFrame:
    """Apply an Arrow function to each group and materialize the result.

    The explicit partition count stops Spark from coalescing small but expensive groups.
    """
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return materialize(partitioned_df.groupBy(*keys).applyInArrow(func, schema))


def _build_index(nodes_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Build and materialize the index, storing each node's links from the bottom layer up."""
    schema = arrow_schema(INDEX_SCHEMA)

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        columns = dict(zip(shard.column_names, shard.columns)) | _Shard.build(
            shard, search
        )
        return pa.table({name: columns[name] for name in schema.names}).cast(schema)

    n_shards = greatest(ceil(count("*") / search.shard_size), lit(search.min_shards))
    counts_df = materialize(
        nodes_df.groupBy("dimensions").agg(n_shards.cast("int").alias("shards"))
    )
    sharded_df = lookup_join(
        nodes_df.drop("digest", "id"), ["dimensions"], counts_df
    ).withColumns(
        {"shard": pmod(F.hash("vector"), col("shards")), "lot": xxhash64("vector")}
    )
    return _apply_to_groups(
        sharded_df, ["dimensions", "shard"], build_shard, INDEX_SCHEMA
    )


def _search_index(index_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Search every shard pair and return `SEARCH_RESULT_SCHEMA` rows.

    Each pair produces one row per matched node and one audit row per graph.
    """
    schema = arrow_schema(SEARCH_RESULT_SCHEMA)

    def to_result_table(**columns) -> pa.Table:
        n_rows = len(next(iter(columns.values())))
        return pa.table(
            {name: columns.get(name, [None] * n_rows) for name in schema.names}, schema
        )

    def search_shard_pair(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        dimensions, low, high = (part.as_py() for part in key)
        tables = {
            shard_id: rows.filter(pc.field("shard") == shard_id)
            for shard_id in (low, high)
        }
        if not all(map(len, tables.values())):
            return schema.empty_table()
        shards = {
            shard_id: _Shard.load(table, search) for shard_id, table in tables.items()
        }
        candidate_pairs, audits = [], []
        for source_id, target_id in {low: high, high: low}.items():
            source = shards[source_id]
            target = shards[target_id]
            beam, recall = target.audit(source.units[source.audited])
            audit = {
                "queries": source_id,
                "graph": target_id,
                "beam": beam,
                "recall": recall,
            }
            audits.append(
                pa.Table.from_pylist([{"dimensions": dimensions, **audit}], schema)
            )
            query_idx, dst = np.divmod(target.hits(source.units, beam), target.size)
            src = source.clump[query_idx]
            if source is target:
                # A multi-node cluster always has internal matches, even if the search misses them.
                multi_node = np.flatnonzero(np.bincount(source.clump) > 1)
                src, dst = (
                    np.append(side[src != dst], multi_node) for side in (src, dst)
                )
            sides = (src, dst) if source_id == low else (dst, src)
            candidate_pairs += zip(*(side.tolist() for side in sides))
        shard_pair = _ShardPair(shards[low], shards[high])
        shard_pair.verify(candidate_pairs)
        return pa.concat_tables([to_result_table(**shard_pair.findings()), *audits])

    paired_df = index_df.withColumn(
        "other", explode(sequence(lit(0), col("shards") - 1))
    )
    pair_keys = {"low": least("shard", "other"), "high": greatest("shard", "other")}
    return _apply_to_groups(
        paired_df.withColumns(pair_keys),
        ["dimensions", *pair_keys],
        search_shard_pair,
        SEARCH_RESULT_SCHEMA,
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return is_finite & exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> tuple[DataFrame, DataFrame]:
    """Group near-duplicate vectors by cosine similarity.

    The search is approximate: it may miss matches, but never matches a pair below the threshold.

    Returns two DataFrames. The first has one row per input row, with its id, `n_links` (the number
    of other rows it matches), `component_id` (the lowest id in its connected component) and `kept`
    (whether that id is its own). The second has the audited `beam` and `recall` for each query
    shard (`queries`) and indexed shard (`graph`).

    Vectors that are null, empty or all zeros, or contain a null or non-finite element, match
    nothing. Vectors of different dimensions never match each other. Matching uses only the vector,
    so duplicate rows match each other. Null ids sort last, other columns are ignored, and empty
    input returns no rows.
    """
    vector = col("vector")
    digest = when(
        _is_valid_vector(vector), array(xxhash64(vector), xxhash64(lit(1), vector))
    )
    df = embeddings_df.select(column(id_column), column(vector_column)).toDF(
        "id", "vector"
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", vector.cast("array<double>"))
    df = df.withColumn("digest", digest)
    is_audited = col("id").try_cast("long") % search.audit_every == 0
    deduplicated_df = (
        df.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            (count_if(is_audited) > 0).alias("audited"),
            first("vector").alias("vector"),
        )
    )
    # Node ids are only labels. They stay unique regardless of which task attempt is committed.
    numbered_df = deduplicated_df.withColumn("node_id", monotonically_increasing_id())
    nodes_df = materialize(numbered_df.withColumn("dimensions", size(vector)))
    index_df = _build_index(nodes_df, search)
    search_df = _search_index(index_df, search)

    counts_df = search_df.groupBy(col("a").alias("node_id")).agg(
        F.sum("links").alias("links")
    )
    labelled_df = with_component(
        nodes_df.drop("vector"), connected_components(search_df)
    )
    labelled_df = labelled_df.join(counts_df, "node_id", "left").fillna({"links": 0})
    labelled_df = labelled_df.withColumn("n_links", col("links") + col("copies") - 1)
    labelled_df = materialize(labelled_df.filter("n_links > 0"))
    release(index_df, nodes_df)
    min_ids_df = materialize(
        labelled_df.groupBy("component").agg(F.min("id").alias("first"))
    )
    lookup_df = lookup_join(labelled_df, ["component"], min_ids_df).select(
        "digest", "n_links", "first"
    )
    component_id = coalesce("first", "id")
    result_df = lookup_join(
        df.drop("vector"), ["digest"], materialize(lookup_df)
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
    return result_df, search_df.filter(col("a").isNull()).drop("a", "b", "links")
