"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the vectors of one shard.

Similarity is measured by inner product. Nodes must be in random order, because each layer consists of the first n
nodes. A layer is stored as a matrix of neighbour indices padded with -1. Searches and insertions are batched and
vectorised.
"""

import math
from typing import NamedTuple, Self

import numpy as np

_NO_NODE = -1
_BATCH_SIZE = 512
_UPPER_BEAM_WIDTH = 4


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return (node count, neighbours per node) for each layer, bottom up. The top layer is the single entry point."""
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] > 1:
        shapes.append((math.ceil(shapes[-1][0] / degree), degree))
    return shapes


def scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Cast vectors to float32, first scaling by the maximum absolute value (global or along `axis`) to avoid overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _select_top_k(
    scores: np.ndarray, k: int, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return the top `k` scores of each row in descending order, and the corresponding entries of `aligned_arrays`."""
    flat_indices = (
        np.argsort(-scores, axis=1, kind="stable")[:, :k]
        + scores.shape[1] * np.arange(len(scores))[:, None]
    )
    return [matrix.take(flat_indices) for matrix in (scores, *aligned_arrays)]


class HnswGraph(NamedTuple):
    """An HNSW index of float32 vectors and their per-layer adjacency lists, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> Self:
        """Build the graph in growing batches, linking each vector to `degree` of its `beam_width` nearest candidates."""
        graph = cls(
            vectors,
            [
                np.full(shape, _NO_NODE, np.int32)
                for shape in _layer_shapes(len(vectors), degree)
            ],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted, min(2 * n_inserted, n_inserted + _BATCH_SIZE, len(vectors))
            )
            graph._insert(batch, degree, beam_width)
            n_inserted += len(batch)
        return graph

    @classmethod
    def from_flat(cls, vectors: np.ndarray, links: np.ndarray, degree: int) -> Self:
        """Reconstruct a graph from the output of `flat_links`."""
        shapes = _layer_shapes(len(vectors), degree)
        layers = np.split(links, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(layers, shapes)]
        )

    def flat_links(self) -> np.ndarray:
        """Flatten all layers into a single array of neighbour indices."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return each query's `beam_width` approximate nearest neighbours (all nodes if fewer exist), nearest first."""
        results = []
        beam_width = min(beam_width, len(self.vectors))
        for start in range(0, len(queries), _BATCH_SIZE):
            query_batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(query_batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nodes = self._walk(layer, query_batch, nodes, _UPPER_BEAM_WIDTH)
            # Start with a full beam to guarantee `beam_width` results even when few nodes are reachable.
            seed_nodes = np.broadcast_to(
                np.arange(beam_width, dtype=np.int32), (len(query_batch), beam_width)
            )
            entry_points = np.hstack(
                [np.where(nodes < beam_width, _NO_NODE, nodes), seed_nodes]
            )
            results.append(
                self._walk(self.layers[0], query_batch, entry_points, beam_width)
            )
        return np.concatenate(results)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == _NO_NODE,
            -np.inf,
            (self.vectors[nodes] @ queries[:, :, None])[:, :, 0],
        )

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search of one layer from `candidates` until every node in the beam has been expanded."""
        is_unexpanded = np.zeros((len(queries), beam_width), bool)
        scores = np.full(is_unexpanded.shape, -np.inf, np.float32)
        nodes = np.full(is_unexpanded.shape, _NO_NODE, np.int32)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        active = np.arange(len(queries))
        while len(active):
            unvisited = np.where(
                visited[active[:, None], candidates], _NO_NODE, candidates
            )
            visited[active[:, None], candidates] = True
            scores[active], nodes[active], is_unexpanded[active] = _select_top_k(
                np.hstack([scores[active], self._scores(queries[active], unvisited)]),
                beam_width,
                np.hstack([nodes[active], unvisited]),
                np.hstack([is_unexpanded[active], unvisited != _NO_NODE]),
            )
            active = active[is_unexpanded[active].any(axis=1)]
            nearest = is_unexpanded[active].argmax(axis=1)
            is_unexpanded[active, nearest] = False
            candidates = layer[nodes[active, nearest]]
        return nodes

    def _choose(
        self, base_nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select `k` neighbours per base node, preferring candidates closer to it than to any selected neighbour."""
        scores, nodes = _select_top_k(
            self._scores(self.vectors[base_nodes], candidates),
            candidates.shape[1],
            candidates,
        )
        candidate_vectors = self.vectors[nodes]
        dominates = np.triu(
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :],
            1,
        )
        is_pruned = nodes == _NO_NODE
        for rank in range(nodes.shape[1]):
            is_pruned |= dominates[:, rank] & ~is_pruned[:, rank, None]
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], axis=1
        )

    def _insert(self, batch: np.ndarray, degree: int, beam_width: int) -> None:
        entry_points = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = batch[batch < len(layer)]
            entry_points = self._walk(
                layer,
                self.vectors[batch],
                entry_points,
                beam_width if len(new_nodes) else _UPPER_BEAM_WIDTH,
            )
            if len(new_nodes):
                # Nodes in the same batch cannot reach each other through the graph yet, so compare them directly.
                pairwise_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                np.fill_diagonal(pairwise_scores, -np.inf)
                batch_neighbours = _select_top_k(
                    pairwise_scores,
                    degree,
                    np.where(np.isinf(pairwise_scores), _NO_NODE, new_nodes),
                )[1]
                neighbours = self._choose(
                    new_nodes,
                    np.hstack([entry_points[: len(new_nodes)], batch_neighbours]),
                    degree,
                )
                layer[new_nodes, : neighbours.shape[1]] = neighbours
                self._link_back(
                    layer, new_nodes.repeat(neighbours.shape[1]), neighbours.ravel()
                )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges by reselecting each target's neighbours from its current ones and its nearest new sources."""
        is_new = (targets != _NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        sources = sources[is_new]
        targets = targets[is_new]
        max_degree = layer.shape[1]
        order = np.lexsort(
            (
                -np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets]),
                targets,
            )
        )
        unique_targets, group_starts, group_ids, n_incoming = np.unique(
            targets[order], return_index=True, return_inverse=True, return_counts=True
        )
        ranks = np.arange(len(order)) - group_starts[group_ids]
        incoming = np.full((len(unique_targets), max_degree), _NO_NODE, np.int32)
        incoming[group_ids[ranks < max_degree], ranks[ranks < max_degree]] = sources[
            order
        ][ranks < max_degree]
        rows_by_count = np.argsort(n_incoming)
        for start in range(0, len(unique_targets), _BATCH_SIZE):
            rows = rows_by_count[start : start + _BATCH_SIZE]
            candidates = np.hstack(
                [layer[unique_targets[rows]], incoming[rows, : n_incoming[rows[-1]]]]
            )
            layer[unique_targets[rows]] = self._choose(
                unique_targets[rows], candidates, max_degree
            )
