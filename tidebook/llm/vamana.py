"""A Vamana proximity graph with robust pruning, built over one shard of vectors.

See Subramanya et al., "DiskANN" (2019). Points are inserted in batches of increasing size, as in
Manohar et al., "ParlayANN" (2024), so that each search or pruning step is vectorized over a whole
batch. An edge value of -1 marks an empty slot.

Points have a norm of at most 1. The distance from a unit vector to a point is 1 minus their inner
product, which for two unit vectors equals half the squared Euclidean distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tidebook.llm.arrays import run_starts

BATCH_SIZE = 256
NUM_ENTRY_POINTS = 32


@dataclass(frozen=True)
class VamanaGraph:
    points: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam_width: int, alpha: float
    ) -> VamanaGraph:
        """Insert the points in order. They should be sorted by descending norm, with random ties.

        For each point, a greedy search finds candidate neighbours, pruning keeps at most ``degree``
        diverse ones, and reverse edges are added. A node may grow to 1.5 times ``degree`` edges
        before it is pruned again.
        """
        graph = cls(points, np.full((len(points), degree + degree // 2), -1, np.int32))
        num_inserted = 1
        while num_inserted < len(points):
            new_nodes = np.arange(
                num_inserted,
                min(num_inserted + min(BATCH_SIZE, 1 + num_inserted // 4), len(points)),
            )
            candidates = graph.search(
                normalize_vectors(points[new_nodes]),
                beam_width,
                min(num_inserted, NUM_ENTRY_POINTS),
            )[1]
            graph._prune(new_nodes, candidates, degree, alpha)
            graph._link_back(new_nodes, degree, alpha)
            num_inserted += len(new_nodes)
        return graph

    def search(
        self,
        queries: np.ndarray,
        beam_width: int,
        num_entry_points: int = NUM_ENTRY_POINTS,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit query's ``beam_width`` nearest nodes found, in order, and its expanded nodes.

        The beam search starts from the first ``num_entry_points`` nodes and always expands the
        nearest unexpanded node in the beam. Both results are padded with -1.
        """
        query_indices = np.arange(len(queries))
        num_entry_points = min(num_entry_points, len(self.points))
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, -1] = True
        # Each beam entry packs a distance, a node id and an "unexpanded" flag into one int64.
        empty_entry = np.iinfo(np.int64).max - 1
        beam = np.full((len(queries), beam_width), empty_entry)
        candidates = np.tile(np.arange(num_entry_points), (len(queries), 1))
        expanded = []
        while True:
            rows, slots = np.nonzero(~visited[query_indices[:, None], candidates])
            nodes = candidates[rows, slots].astype(np.int64)
            visited[rows, nodes] = True
            inner_products = np.einsum(
                "ij,ij->i", self.points.take(nodes, 0), queries.take(rows, 0)
            )
            distances = (
                np.maximum(1 - inner_products, 0).view(np.int32).astype(np.int64)
            )
            new_entries = np.full(candidates.shape, empty_entry)
            new_entries[rows, slots] = distances << 32 | nodes << 1 | 1
            beam = np.sort(np.hstack([beam, new_entries]), axis=1)[:, :beam_width]
            nearest = (beam & 1).argmax(axis=1)
            selected = beam[query_indices, nearest]
            is_unexpanded = selected & 1 == 1
            if not is_unexpanded.any():
                return _decode_node_ids(beam), np.column_stack(expanded)
            beam[query_indices, nearest] = selected & ~1
            expanded.append(np.where(is_unexpanded, _decode_node_ids(selected), -1))
            candidates = self.edges[_decode_node_ids(selected)]

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Link each node to its nearest candidates, skipping any ``alpha`` times closer to a selected one.

        A strict pass runs before the relaxed one, so that a dense cluster cannot exhaust the edge
        slots needed for links to other clusters.
        """
        node_indices = np.arange(len(nodes))
        candidate_points = self.points[candidates]
        pairwise_distances = 1 - normalize_vectors(
            candidate_points
        ) @ candidate_points.transpose(0, 2, 1)
        inner_products = np.einsum(
            "ijk,ik->ij", candidate_points, normalize_vectors(self.points[nodes])
        )
        distances = np.maximum(1 - inner_products, 0)
        distance_to_selected = np.where(candidates < 0, -1, np.inf).astype(np.float32)
        num_selected = np.zeros(len(nodes), int)
        self.edges[nodes] = -1
        for relaxation in (1, alpha**2):
            while True:
                is_eligible = (relaxation * distance_to_selected > distances) & (
                    num_selected < degree
                )[:, None]
                nearest = np.where(is_eligible, distances, np.inf).argmin(axis=1)
                rows = np.flatnonzero(is_eligible[node_indices, nearest])
                if not len(rows):
                    break
                nearest = nearest[rows]
                self.edges[nodes[rows], num_selected[rows]] = candidates[rows, nearest]
                num_selected[rows] += 1
                distance_to_selected[rows] = np.minimum(
                    distance_to_selected[rows], pairwise_distances[rows, nearest]
                )
                distance_to_selected[rows, nearest] = -1

    def _link_back(self, nodes: np.ndarray, degree: int, alpha: float) -> None:
        rows, slots = np.nonzero(self.edges[nodes] >= 0)
        targets = self.edges[nodes[rows], slots]
        sort_order = np.argsort(targets, kind="stable")
        sources = nodes[rows[sort_order]]
        targets = targets[sort_order]
        starts = run_starts(targets)
        unique_targets = targets[starts]
        counts = np.diff(starts, append=len(targets))
        out_degrees = (self.edges[unique_targets] >= 0).sum(axis=1)
        capacity = self.edges.shape[1]
        adjacency = np.pad(
            self.edges[unique_targets], [(0, 0), (0, counts.max())], constant_values=-1
        )
        target_rows = np.repeat(np.arange(len(unique_targets)), counts)
        adjacency[
            target_rows,
            out_degrees[target_rows]
            + np.arange(len(target_rows))
            - starts[target_rows],
        ] = sources
        self.edges[unique_targets] = adjacency[:, :capacity]
        overflow_rows = np.flatnonzero(out_degrees + counts > capacity)
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            batch = overflow_rows[start : start + BATCH_SIZE]
            self._prune(unique_targets[batch], adjacency[batch], degree, alpha)


def normalize_vectors(points: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("...i,...i->...", points, points))
    return points / np.maximum(norms, 1e-18)[..., None]


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1
