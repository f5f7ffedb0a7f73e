"""Hierarchical navigable small-world graph over unit vectors, built and searched many vectors at a time."""

from __future__ import annotations

import math

import numpy as np

LINKS = 16
"""Neighbours a node names when it is added; the lowest layer keeps twice as many for each."""
BUILD_WIDTH = 40
"""Beam width with which neighbours of a new node are looked for."""
STEP = 4
"""Nodes of a beam whose neighbours are read at once."""
SEEN = 1 << 25
"""Marks of visited nodes held at once: so many bytes."""


class VectorGraph:
    """Nodes are unit vectors, `links[layer][node]` their neighbours (-1: none). Higher layers hold fewer nodes.

    Batches of new nodes find their neighbours in the graph as it stands and among
    themselves. A node keeps neighbours that lie in different directions.
    """

    def __init__(self, capacity: int, length: int) -> None:
        self.vectors = np.zeros((capacity, length), np.float32)
        self.links: list[np.ndarray] = []
        self.size = self.entry = 0
        self.random = np.random.default_rng(capacity)

    def add(self, vectors: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]] | None = None) -> None:
        """Add nodes; `found` are the neighbours that `approach` gave for them, looked up here if missing."""
        if not len(vectors):
            return
        found = self.approach(vectors) if found is None else found
        new = np.arange(self.size, self.size + len(vectors))
        level = (-np.log(1 - self.random.random(len(new))) / math.log(LINKS)).astype(int)
        if not self.size:
            self.entry = int(new[level.argmax()])
            self.links = [np.full((len(self.vectors), LINKS * (2 if k == 0 else 1)), -1, np.int32) for k in range(level.max() + 1)]
        self.vectors[new] = vectors
        self.size += len(new)
        for layer, links in enumerate(self.links):
            here = np.flatnonzero(level >= layer)
            if not len(here):
                break
            among = vectors[here] @ vectors[here].T
            np.fill_diagonal(among, -np.inf)
            near = np.argpartition(-among, min(LINKS, len(here)) - 1, axis=1)[:, :LINKS]
            ids, sims = new[here][near], np.take_along_axis(among, near, 1)
            ids = np.where(np.isfinite(sims), ids, -1)
            if found:
                ids, sims = np.hstack((ids, found[layer][0][here])), np.hstack((sims, found[layer][1][here]))
            chosen = self._spread(ids, sims, LINKS)
            links[new[here], :LINKS] = chosen
            self._link_back(links, np.repeat(new[here], LINKS), chosen.ravel())

    def _link_back(self, links: np.ndarray, source: np.ndarray, target: np.ndarray) -> None:
        """Offer each source to its target as a neighbour; a full target keeps those that lie apart."""
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(nodes), LINKS * 2), -1, np.int64)
        place = np.arange(len(target)) - np.repeat(first, count)
        fits = place < offered.shape[1]
        offered[np.repeat(np.arange(len(nodes)), count)[fits], place[fits]] = source[fits]
        for at in range(0, len(nodes), 2048):
            some = nodes[at:at + 2048]
            ids = np.hstack((links[some], offered[at:at + 2048]))
            ids[:, links.shape[1]:][(ids[:, links.shape[1]:, None] == links[some][:, None, :]).any(axis=2)] = -1
            sims = np.matmul(self.vectors[ids], self.vectors[some][:, :, None])[:, :, 0]
            links[some] = self._spread(ids, np.where(ids < 0, -np.inf, sims), links.shape[1])

    def _spread(self, ids: np.ndarray, sims: np.ndarray, most: int) -> np.ndarray:
        """Up to `most` neighbours in each row: first those closer to the node than to any chosen before, then the closest."""
        order = np.argsort(-sims, axis=1)
        ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
        vectors = self.vectors[ids]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        chosen, closest = np.zeros(ids.shape, bool), np.full(ids.shape, -np.inf, np.float32)
        for c in range(ids.shape[1]):
            take = (ids[:, c] >= 0) & (sims[:, c] > closest[:, c])
            chosen[:, c] = take
            closest[take] = np.maximum(closest[take], between[take, c])
        order = np.argsort(~chosen * 2 + (ids < 0), axis=1, kind="stable")[:, :most]
        best = np.full((len(ids), most), -1, ids.dtype)
        best[:, :order.shape[1]] = np.take_along_axis(ids, order, 1)
        return best

    def approach(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(nodes, similarities) near each query in every layer, the lowest first; nothing in an empty graph."""
        if not self.size:
            return []
        found = []
        at = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.links) - 1, -1, -1):
            found.append(self._beam(queries, at, layer, BUILD_WIDTH if layer == 0 else LINKS))
            at = found[-1][0][:, :STEP]
        return found[::-1]

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The `width` nodes found nearest to each query and their cosines, nearest first (-1: none)."""
        at = np.full((len(queries), 1), self.entry)
        for layer in range(len(self.links) - 1, 0, -1):
            at = self._beam(queries, at, layer, STEP)[0]
        return self._beam(queries, at, 0, width)

    def _beam(self, queries: np.ndarray, start: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = max(1, SEEN // self.size)
        if len(queries) > rows:
            parts = [self._beam(queries[i:i + rows], start[i:i + rows], layer, width) for i in range(0, len(queries), rows)]
            return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])
        ids = np.full((len(queries), width), -1, np.int64)
        sims = np.full((len(queries), width), -np.inf, np.float32)
        read = np.zeros((len(queries), width), bool)
        seen = np.zeros((len(queries), self.size), bool)
        active, near = np.arange(len(queries)), [start[:, i] for i in range(start.shape[1])]
        while len(active):
            fresh = []
            for nodes in near:  # one after the other, so that no node counts as new twice
                nodes = nodes.reshape(len(active), -1)
                new = (nodes >= 0) & ~seen[active[:, None], nodes]
                row, col = np.nonzero(new)
                seen[active[row], nodes[row, col]] = True
                value = np.full(nodes.shape, -np.inf, np.float32)
                value[row, col] = np.einsum("ij,ij->i", self.vectors[nodes[row, col]], queries[active[row]])
                fresh.append((nodes, value))
            all_ids = np.hstack([ids[active], *(n for n, _ in fresh)])
            all_sims = np.hstack([sims[active], *(v for _, v in fresh)])
            all_read = np.hstack([read[active], np.zeros((len(active), all_ids.shape[1] - width), bool)])
            if all_ids.shape[1] > width:
                order = np.argsort(-all_sims, axis=1, kind="stable")[:, :width]
                all_ids, all_sims, all_read = (np.take_along_axis(x, order, 1) for x in (all_ids, all_sims, all_read))
            waiting = ~all_read & np.isfinite(all_sims)
            expand = waiting & (np.cumsum(waiting, axis=1) <= STEP)
            ids[active], sims[active], read[active] = all_ids, all_sims, all_read | expand
            go_on = expand.any(axis=1)
            place = np.argsort(~expand[go_on], axis=1, kind="stable")[:, :STEP]
            chosen = np.where(np.take_along_axis(expand[go_on], place, 1), np.take_along_axis(all_ids[go_on], place, 1), -1)
            active = active[go_on]
            near = [np.where(c[:, None] >= 0, self.links[layer][c], -1) for c in chosen.T]
        return np.where(np.isfinite(sims), ids, -1), sims
