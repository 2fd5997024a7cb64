"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Each layer holds a subset of the vectors in the layer below. A search descends greedily, then runs
a beam search on the bottom layer (Malkov and Yashunin, "Efficient and robust approximate nearest
neighbor search using HNSW graphs", 2018). Queries and insertions are batched so that each step is
a single vectorized operation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from halfstar.llm.arrays import offsets_to_row_indices, run_offsets

LAYER_RATIO = 16
BLOCK = 512

# Sort key for an empty beam slot, encoding an infinite distance.
_EMPTY_SLOT_KEY = np.int64(0x7F800000 << 32)


def _top_k_index(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an index that selects the top `k` scores in each row, in descending order."""
    return np.arange(len(scores))[:, None], np.argsort(-scores, axis=1)[:, :k]


def _cosines(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _encode_sort_keys(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Pack distance, node and an 'unexpanded' flag into int64 keys that sort by descending cosine.

    The bit patterns of positive floats sort in the same order as their values.
    """
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | (nodes << 1 | 1)


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run a beam search on one layer, starting from each query's entry point.

    Returns the nearest nodes found and their cosine similarities, with -inf for empty slots.
    """
    results = np.empty((len(queries), beam), np.int64)
    keys = np.full((len(queries), beam + links.shape[1]), _EMPTY_SLOT_KEY)
    keys[:, :1] = _encode_sort_keys(
        entry_points[:, None], _cosines(vectors, entry_points[:, None], queries)
    )
    active, slots = np.arange(len(queries)), np.zeros(len(queries), int)
    visited = np.zeros((len(queries), len(links)), bool)
    visited[active, entry_points] = True
    while len(active):
        rows = np.arange(len(active))
        keys[rows, slots] -= 1
        neighbours = links[keys[rows, slots].astype(np.int32) >> 1]
        flat_idx = active[:, None] * len(links) + neighbours
        candidate_keys = _encode_sort_keys(
            neighbours, _cosines(vectors, neighbours, queries)
        )
        keys[:, beam:] = np.where(
            visited.take(flat_idx), _EMPTY_SLOT_KEY, candidate_keys
        )
        visited.put(flat_idx, True)
        keys.sort(axis=1)
        unexpanded = (keys[:, :beam].astype(np.uint8) & 1).view(bool)
        slots = unexpanded.argmax(1)
        if not (has_next := unexpanded[rows, slots]).all():
            results[active[~has_next]] = keys[~has_next, :beam]
            active, keys, queries, slots = (
                arr[has_next] for arr in (active, keys, queries, slots)
            )
    return results.astype(np.int32) >> 1, 2 - (results >> 32).astype(np.int32).view(
        np.float32
    )


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to `k` close neighbours in diverse directions per node, padding with self-loops.

    A candidate is pruned if it is at least as close to a selected neighbour as to the node. This
    prevents edges within a dense cluster from displacing the edges that lead out of it.
    """
    cosines = _cosines(vectors, candidates, vectors[nodes])
    cosines[candidates == nodes[:, None]] = -np.inf
    order = _top_k_index(cosines, candidates.shape[1])
    candidates = candidates[order]
    cosines = cosines[order]
    candidate_vectors = vectors.take(candidates, axis=0)
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) >= cosines[:, None, :]
    )
    selected = np.isfinite(cosines)
    for rank in range(candidates.shape[1] - 1):
        selected[:, rank + 1 :] &= ~(
            selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    top_k = (
        np.arange(len(nodes))[:, None],
        np.argsort(~selected, axis=1, kind="stable")[:, :k],
    )
    return np.where(selected[top_k], candidates[top_k], nodes[:, None])


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index over randomly ordered vectors, with layers stored from top to bottom.

    Each layer covers a prefix of the vectors and has one row of neighbours per node. Unused slots
    point to the node itself.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph, giving each vector up to `degree` edges plus as many reverse edges."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > LAYER_RATIO:
            layer_sizes.append(-(-layer_sizes[-1] // LAYER_RATIO))
        graph, n_inserted = cls(vectors, []), 1
        for size in reversed(layer_sizes):
            links = np.repeat(
                np.arange(size, dtype=np.int32)[:, None], 2 * degree, axis=1
            )
            if graph.layers:
                links[:n_inserted] = graph.layers[-1]
            graph.layers.append(links)
            while n_inserted < size:
                batch = np.arange(
                    n_inserted, min(size, 2 * n_inserted, n_inserted + BLOCK)
                )
                graph._insert(batch, degree, max(beam, degree))
                n_inserted += len(batch)
        return graph

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        vectors, links = self.vectors, self.layers[-1]
        nearest, cosines = self.search(vectors[batch], beam)
        # The batch is not in the graph yet, so compare its vectors with each other directly.
        cosines = np.hstack([cosines, vectors[batch] @ vectors[batch].T])
        candidates = np.hstack(
            [nearest, np.broadcast_to(batch, (len(batch), len(batch)))]
        )
        neighbours = _select_neighbours(
            vectors, batch, candidates[_top_k_index(cosines, beam)], degree
        )
        links[batch, :degree] = neighbours

        rows, slots = np.nonzero(neighbours != batch[:, None])
        sources = batch[rows]
        targets = neighbours[rows, slots]
        is_new = (links[targets] != sources[:, None]).all(1)
        order = np.flatnonzero(is_new)[np.argsort(targets[is_new], kind="stable")]
        sources = sources[order]
        offsets = run_offsets(targets[order])
        nodes = targets[order][offsets[:-1]]
        rows = offsets_to_row_indices(offsets)
        slots = np.minimum(np.arange(len(rows)) - offsets[rows], degree - 1)
        candidate_links = np.repeat(nodes[:, None], slots.max(initial=0) + 1, axis=1)
        candidate_links[rows, slots] = sources
        candidate_links = np.hstack([links[nodes], candidate_links])
        is_occupied = candidate_links != nodes[:, None]
        links[nodes] = candidate_links[
            _top_k_index(is_occupied.astype(np.int8), 2 * degree)
        ]
        overflow_rows = np.flatnonzero(is_occupied.sum(1) > 2 * degree)
        for chunk in np.split(overflow_rows, range(BLOCK, len(overflow_rows), BLOCK)):
            links[nodes[chunk]] = _select_neighbours(
                vectors, nodes[chunk], candidate_links[chunk], 2 * degree
            )

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam` nearest nodes found and their cosines, for up to `BLOCK` queries."""
        entry_points = np.zeros(len(queries), np.int32)
        for links in self.layers[:-1]:
            entry_points = _search_layer(self.vectors, links, queries, entry_points, 1)[
                0
            ][:, 0]
        return _search_layer(self.vectors, self.layers[-1], queries, entry_points, beam)
