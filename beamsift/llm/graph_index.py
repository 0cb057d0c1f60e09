"""Per-shard Vamana proximity graph with robust pruning (Subramanya et al., 2019).

Points are inserted in batches, with search and pruning vectorized across each batch.
"""

from dataclasses import dataclass

import numpy as np

_LANES = 256
_ENTRY_POINTS = 16


@dataclass(frozen=True)
class GraphSettings:
    """Graph parameters: out-degree, build and search beam widths, and pruning factor (alpha).

    An edge is pruned if a selected neighbour is ``slack`` times closer to the edge's target than
    its source is.
    """

    degree: int = 32
    build_beam: int = 48
    search_beam: int = 96
    slack: float = 1.2
    seed: int = 0


class PrunedGraph:
    """A directed graph over distinct vectors for greedy approximate nearest-neighbour search."""

    def __init__(self, vectors: np.ndarray, settings: GraphSettings):
        self._settings = settings
        self._size = len(vectors)
        # Search runs in float32, so scale and centre the vectors first.
        self._unit = np.abs(vectors).max()
        self._centre = np.median(vectors / self._unit, axis=0)
        # The extra last row is a sentinel whose index pads unused edge slots.
        self._points = np.pad(self._scaled(vectors), ((0, 1), (0, 0)))
        self.edges = np.full((self._size + 1, settings.degree + 1), self._size)

        order = np.random.default_rng(settings.seed).permutation(self._size)
        self._entries, n_inserted = order[:1], 1
        while n_inserted < self._size:
            batch = order[n_inserted : n_inserted + min(n_inserted, _LANES)]
            self._insert(batch)
            n_inserted += len(batch)
            self._entries = order[: min(n_inserted, _ENTRY_POINTS)]
        # The last edge slot links all points in a ring, so they stay reachable after pruning.
        self.edges[order, -1] = np.roll(order, 1)
        self.edges[(self.edges[:, :-1] == self.edges[:, -1:]).any(axis=1), -1] = (
            self._size
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return each query's nearest points by beam search, or all points if they fit the beam."""
        scaled = self._scaled(queries)
        results = [
            self._walk(scaled[i : i + _LANES], beam)
            for i in range(0, len(scaled), _LANES)
        ]
        return np.vstack([nearest for nearest, _ in results])[
            :, : min(beam, self._size)
        ]

    def _scaled(self, vectors: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.clip(vectors / self._unit - self._centre, -1e15, 1e15).astype(
                np.float32
            )

    def _distances(self, origins: np.ndarray, point_ids: np.ndarray) -> np.ndarray:
        """Return squared distances from each origin to the points in its row of ``point_ids``."""
        diffs = self._points.take(point_ids, axis=0)
        diffs -= origins[:, None]
        return np.where(
            point_ids == self._size, np.inf, np.einsum("qpd,qpd->qp", diffs, diffs)
        )

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first beam search and return each query's final beam and expanded points."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), self._size + 1), bool)
        expanded = seen.copy()
        expanded[:, self._size] = True
        beam = np.empty((len(queries), 0), np.int64)
        frontier = np.tile(self._entries, (len(queries), 1))
        path = []
        while True:
            frontier = np.where(seen[rows, frontier], self._size, frontier)
            seen[rows, frontier] = True
            # Non-negative floats sort like their bits, so pack distance and id into one sort key.
            distance_bits = (
                self._distances(queries, frontier).view(np.int32).astype(np.int64)
            )
            beam = np.sort(np.hstack([beam, distance_bits << 32 | frontier]), axis=1)[
                :, :beam_width
            ]
            nearest = beam & 0xFFFFFFFF
            unexpanded = ~expanded[rows, nearest]
            if not unexpanded.any():
                return nearest, np.hstack(path)
            current = nearest[rows, unexpanded.argmax(axis=1)[:, None]]
            current[~unexpanded.any(axis=1)] = self._size
            expanded[rows, current] = True
            path.append(current)
            frontier = self.edges[current[:, 0]]

    def _prune(self, point_ids: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Apply RobustPrune: repeatedly select the nearest candidate and drop those it occludes."""
        rows = np.arange(len(point_ids))
        degree = self._settings.degree
        distances = self._distances(self._points[point_ids], candidates)
        order = np.argsort(distances, axis=1)
        candidates = candidates[rows[:, None], order]
        distances = distances[rows[:, None], order]
        diffs = self._points[candidates] - self._points[point_ids][:, None]
        active = candidates != self._size
        distances[~active] = 0
        neighbours = np.full((len(point_ids), degree), self._size)
        for slot in range(degree):
            if not active.any():
                break
            best = active.argmax(axis=1)
            neighbours[:, slot] = np.where(
                active[rows, best], candidates[rows, best], self._size
            )
            dot_products = (diffs @ diffs[rows, best][:, :, None])[:, :, 0]
            distances_to_best = (
                distances + distances[rows, best][:, None] - 2 * dot_products
            )
            active &= self._settings.slack**2 * distances_to_best > distances
            active[rows, best] = False
        return neighbours

    def _insert(self, batch: np.ndarray) -> None:
        degree = self._settings.degree
        _, candidates = self._walk(self._points[batch], self._settings.build_beam)
        self.edges[batch, :degree] = neighbours = self._prune(batch, candidates)

        # Add reverse edges, then prune any point that exceeds the degree limit.
        order = np.argsort(neighbours, axis=None)[
            : np.count_nonzero(neighbours != self._size)
        ]
        dst = neighbours.ravel()[order]
        src = batch[order // degree]
        targets, first_index, rows = np.unique(
            dst, return_index=True, return_inverse=True
        )
        slots = np.arange(len(dst)) - first_index[rows]
        reverse_edges = np.full((len(targets), slots.max() + 1), self._size)
        reverse_edges[rows, slots] = src
        merged = np.sort(
            np.hstack([self.edges[targets, :degree], reverse_edges]), axis=1
        )
        counts = np.count_nonzero(merged != self._size, axis=1)
        self.edges[targets, :degree] = merged[:, :degree]
        overflow_rows = np.argsort(counts, kind="stable")[
            np.count_nonzero(counts <= degree) :
        ]
        for i in range(0, len(overflow_rows), _LANES):
            chunk = overflow_rows[i : i + _LANES]
            pruned = self._prune(targets[chunk], merged[chunk, : counts[chunk].max()])
            self.edges[targets[chunk], :degree] = pruned
