"""Hierarchical navigable small world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Similarity is the inner product. Nodes are numbered by descending level, so each layer is a prefix
of the node ids, node 0 is the entry point, and all layers share one flat adjacency array. Inserts
and searches are batched so that each traversal step is a single vectorised operation.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
_SEARCH_BATCH_SIZE = 512
_PRUNE_BATCH_SIZE = 256
_EMPTY = np.iinfo(np.int64).max


@dataclass(frozen=True, eq=False)
class HnswGraph:
    """HNSW graph with `2 * degree` neighbour slots per node in layer 0, `degree` in the others."""

    vectors: np.ndarray
    degree: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    def layer(self, layer_idx: int) -> np.ndarray:
        """Return a view of a layer's adjacency lists, one row per node, padded with `NO_NODE`."""
        ends = self.degree * (self.layer_sizes[0] + self.layer_sizes.cumsum())
        start = ends[layer_idx - 1] if layer_idx else 0
        return self.neighbours[start : ends[layer_idx]].reshape(
            self.layer_sizes[layer_idx], -1
        )

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the `beam_width` approximate nearest neighbours of each query, nearest first."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            batch = (batch / np.abs(batch).max(axis=1, keepdims=True)).astype(
                np.float32
            )
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer_idx in reversed(range(len(self.layer_sizes))):
                width = min(beam_width, self.degree) if layer_idx else beam_width
                nodes = _beam_search(
                    self.vectors, self.layer(layer_idx), batch, nodes, width
                )
            results.append(nodes)
        return np.vstack(results)


def to_scaled_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32, scaled by a common factor so that products cannot overflow."""
    return (vectors / np.abs(vectors).max()).astype(np.float32)


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, rng: np.random.Generator
) -> HnswGraph:
    """Build an HNSW graph from `vectors`, which must be distinct and in random order."""
    levels = np.sort(rng.geometric(1 - 1 / degree, len(vectors)) - 1)[::-1]
    layer_sizes = np.bincount(levels)[::-1].cumsum()[::-1]
    neighbours = np.full(
        degree * (layer_sizes[0] + layer_sizes.sum()), NO_NODE, np.int32
    )
    graph = HnswGraph(to_scaled_float32(vectors), degree, layer_sizes, neighbours)
    start = 1
    while start < len(vectors):
        end = min(
            start + min(max(start // 4, degree), _SEARCH_BATCH_SIZE),
            layer_sizes[levels[start]],
        )
        _insert(graph, np.arange(start, end, dtype=np.int32), levels[start], beam_width)
        start = end
    return graph


def _insert(
    graph: HnswGraph, new_nodes: np.ndarray, level: int, beam_width: int
) -> None:
    """Insert a batch of same-level nodes, linking them to existing nodes and to each other."""
    vectors = graph.vectors
    new_vectors = graph.vectors[new_nodes]
    pairwise_scores = new_vectors @ new_vectors.T
    np.fill_diagonal(pairwise_scores, -np.inf)
    batch_neighbours = new_nodes[
        np.argsort(-pairwise_scores, axis=1)[:, : min(graph.degree, len(new_nodes) - 1)]
    ]
    nodes = np.zeros((len(new_nodes), 1), np.int32)
    for layer_idx in reversed(range(len(graph.layer_sizes))):
        layer = graph.layer(layer_idx)
        nodes = _beam_search(
            vectors, layer, new_vectors, nodes, beam_width if layer_idx <= level else 1
        )
        if layer_idx <= level:
            selected = _select_diverse_neighbours(
                vectors, new_nodes, np.hstack([nodes, batch_neighbours]), layer.shape[1]
            )
            layer[new_nodes, : selected.shape[1]] = selected
            _add_reverse_edges(vectors, layer, new_nodes, selected[:, : graph.degree])


def _add_reverse_edges(
    vectors: np.ndarray, layer: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
) -> None:
    """Link the selected neighbours back to each new node, pruning adjacency lists that overflow."""
    sources = np.repeat(new_nodes, selected.shape[1])
    targets = selected.ravel()
    is_new_edge = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
        axis=1
    )
    order = np.argsort(targets[is_new_edge], kind="stable")
    sources = sources[is_new_edge][order]
    targets = targets[is_new_edge][order]
    ranks = np.arange(len(targets)) - np.searchsorted(targets, targets)
    max_degree = layer.shape[1]
    edges_per_round = max(layer.shape[1] // 4, 1)
    for round_idx in range(ranks.max(initial=-1) // edges_per_round + 1):
        in_round = ranks // edges_per_round == round_idx
        base_nodes, row = np.unique(targets[in_round], return_inverse=True)
        candidates = np.full((len(base_nodes), edges_per_round), NO_NODE, np.int32)
        candidates[row, ranks[in_round] % edges_per_round] = sources[in_round]
        layer[base_nodes] = _select_diverse_neighbours(
            vectors, base_nodes, np.hstack([layer[base_nodes], candidates]), max_degree
        )


def _select_diverse_neighbours(
    vectors: np.ndarray, base_nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select up to `max_degree` neighbours for each base node using the HNSW heuristic.

    Candidates closer to the base node than to any previously selected neighbour take priority.
    """
    selected = []
    for start in range(0, len(base_nodes), _PRUNE_BATCH_SIZE):
        rows = slice(start, start + _PRUNE_BATCH_SIZE)
        scores = _dot_products(vectors, candidates[rows], vectors[base_nodes[rows]])
        order = np.argsort(-scores, axis=1)
        nodes, scores = (
            np.take_along_axis(a, order, axis=1) for a in (candidates[rows], scores)
        )
        node_vectors = vectors.take(nodes, axis=0)
        is_diverse = (
            node_vectors @ node_vectors.transpose(0, 2, 1).copy() <= scores[:, None, :]
        )
        is_diverse |= np.tri(nodes.shape[1], dtype=bool)
        is_selected = nodes != NO_NODE
        for rank in range(nodes.shape[1]):
            is_selected &= is_diverse[:, rank] | ~is_selected[:, rank, None]
        top_indices = np.argsort(~is_selected, axis=1, kind="stable")[:, :max_degree]
        selected.append(np.take_along_axis(nodes, top_indices, axis=1))
    return np.vstack(selected)


def _beam_search(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Search one layer, expanding the nearest unexpanded node in each beam until none remain."""
    is_visited = np.zeros((len(queries), len(layer) + 1), bool)
    is_visited[:, NO_NODE] = True
    beams = np.full((len(queries), beam_width), _EMPTY)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        row, column = np.nonzero(~is_visited[active[:, None], candidates])
        query_ids = active[row]
        nodes = candidates[row, column]
        is_visited[query_ids, nodes] = True
        scores = np.einsum(
            "ij,ij->i", vectors.take(nodes, axis=0), queries.take(query_ids, axis=0)
        )
        new_entries = np.full(candidates.shape, _EMPTY)
        new_entries[row, column] = _encode_beam_entries(scores, nodes)
        top_entries = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
            :, :beam_width
        ]

        expand_idx = np.arange(len(top_entries)), (top_entries & 1).argmin(axis=1)
        nearest = top_entries[expand_idx]
        top_entries[expand_idx] = nearest | 1
        beams[active] = top_entries
        is_unexpanded = nearest & 1 == 0
        active = active[is_unexpanded]
        candidates = layer[_decode_beam_nodes(nearest[is_unexpanded])]
    return _decode_beam_nodes(beams)


def _encode_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack scores and node ids into int64 keys that sort by descending score.

    The lowest bit is reserved for the "expanded" flag.
    """
    bits = (-scores).view(np.int32)
    return (bits ^ bits >> 31 & 0x7FFFFFFF).astype(np.int64) << 32 | nodes.astype(
        np.int64
    ) << 1


def _decode_beam_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _dot_products(
    vectors: np.ndarray, nodes: np.ndarray, base_vectors: np.ndarray
) -> np.ndarray:
    scores = np.einsum("ijk,ik->ij", vectors.take(nodes, axis=0), base_vectors)
    return np.where(nodes == NO_NODE, -np.inf, scores)
