"""Hierarchical navigable small-world graphs, searched for many vectors at once."""

from __future__ import annotations

import numpy as np

LINKS = 12      # links that a new vector makes on each level
WIDTH = 24      # links that a vector keeps on each level
BUILD_BEAM = 48
EXPANDED = 4    # beam entries followed in one step
BATCH = 256


class SmallWorld:
    """Index of unit vectors. ``levels[0]`` links all of them; each level above
    holds about one in ``LINKS`` of the level below and leads a search close to
    its goal in a few long steps. A row of a level lists a vector's links,
    padded with -1. Searches start at vector ``top``."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray], top: int):
        self.vectors, self.levels, self.top = vectors, levels, top

    @classmethod
    def build(cls, vectors: np.ndarray) -> SmallWorld:
        draws = 1 - np.random.default_rng(7).random(len(vectors))
        heights = np.floor(-np.log(draws) / np.log(LINKS)).astype(int)
        order = np.argsort(-heights, kind="stable")
        world = cls(vectors, [], int(order[0]))
        for height in range(heights.max(), -1, -1):
            world._add_level(order[heights[order] >= height])
        return world

    def _add_level(self, members: np.ndarray) -> None:
        """Link the members, those of the level above first, in batches that
        are small beside what is linked already."""
        graph = np.full((len(self.vectors), WIDTH), -1, np.int32)
        above, self.levels = self.levels, [graph, *self.levels]
        done = 1
        while done < len(members):
            batch = members[done:done + min(BATCH, max(1, done // 2))]
            queries = self.vectors[batch]
            starts = self._descend(queries, above)
            # A start that this level does not link yet leads nowhere.
            starts = np.where((graph[starts] >= 0).any(axis=1), starts, members[0])
            ids, near = self._beam(graph, queries, starts, BUILD_BEAM)
            # Members of a batch don't find each other in the graph.
            among = queries @ queries.T
            among[np.triu_indices(len(batch))] = -2
            ids = np.concatenate([ids, np.broadcast_to(batch, among.shape)], axis=1)
            near = np.concatenate([near, among], axis=1)
            best = np.argsort(-near, axis=1)[:, :BUILD_BEAM]
            ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
            chosen = self._diverse(ids, near, LINKS)
            graph[batch, :LINKS] = chosen
            self._link_back(graph, np.repeat(batch, LINKS), chosen.ravel())
            done += len(batch)

    def _link_back(self, graph: np.ndarray, new: np.ndarray, old: np.ndarray) -> None:
        """Give the chosen vectors links to the new ones and prune them."""
        new, old = new[old >= 0], old[old >= 0]
        near = np.einsum("ij,ij->i", self.vectors[new], self.vectors[old])
        order = np.lexsort((-near, old))
        new, old = new[order], old[order]
        owners, first, count = np.unique(old, return_index=True, return_counts=True)
        place = np.arange(len(old)) - np.repeat(first, count)
        added = np.full((len(owners), WIDTH), -1, np.int32)
        fits = place < WIDTH
        added[np.repeat(np.arange(len(owners)), count)[fits], place[fits]] = new[fits]
        for i in range(0, len(owners), BATCH):
            mine = owners[i:i + BATCH]
            ids = np.concatenate([graph[mine], added[i:i + BATCH]], axis=1)
            near = np.where(ids >= 0, np.einsum("ij,ikj->ik", self.vectors[mine], self.vectors[ids]), -2)
            order = np.argsort(-near, axis=1)
            graph[mine] = self._diverse(np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1), WIDTH)

    def _diverse(self, ids: np.ndarray, near: np.ndarray, width: int) -> np.ndarray:
        """Of candidates in order of nearness, first those nearer to the vector
        than to any chosen before, which keeps links to all sides; then others."""
        vectors = self.vectors[ids]
        between = vectors @ vectors.transpose(0, 2, 1)
        real = near > -2
        chosen = np.zeros(ids.shape, bool)
        closest = np.full(ids.shape, -2, np.float32)
        for j in range(ids.shape[1]):
            take = real[:, j] & (near[:, j] > closest[:, j])
            chosen[:, j] = take
            closest = np.where(take[:, None], np.maximum(closest, between[:, j]), closest)
        order = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :width]
        picked = np.where(np.take_along_axis(real, order, 1), np.take_along_axis(ids, order, 1), -1)
        return np.pad(picked, ((0, 0), (0, width - picked.shape[1])), constant_values=-1)

    def _descend(self, queries: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        at = np.full(len(queries), self.top)
        for graph in reversed(levels):
            ids, near = self._beam(graph, queries, at, 1)
            at = ids[:, 0]
        return at

    def _beam(self, graph: np.ndarray, queries: np.ndarray, starts: np.ndarray,
              beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors that each query comes across, following
        the links of the best ones until all in the beam have been followed."""
        count = len(queries)
        seen = np.full((count, len(self.vectors)), -1, np.int16)
        ids, near = np.zeros((count, beam), np.int64), np.full((count, beam), -2, np.float32)
        ids[:, 0] = starts
        near[:, 0] = np.einsum("ij,ij->i", queries, self.vectors[starts])
        seen[np.arange(count), starts] = 0
        open_ = near > -2
        step = min(EXPANDED, beam)
        while len(rows := np.flatnonzero(open_.any(axis=1))):
            rank = np.where(open_[rows], near[rows], -3)
            pick = np.argpartition(-rank, step - 1, axis=1)[:, :step]
            usable = np.take_along_axis(open_[rows], pick, 1)
            open_[rows[:, None], pick] = False
            found = np.where(usable[:, :, None], graph[ids[rows[:, None], pick]], -1).reshape(len(rows), -1)
            fresh = (found >= 0) & (seen[rows[:, None], found] < 0)
            # A vector found twice in one step counts where it was written last.
            column = np.broadcast_to(np.arange(found.shape[1], dtype=np.int16), found.shape)
            r, c = np.nonzero(fresh)
            seen[rows[r], found[r, c]] = c
            fresh &= seen[rows[:, None], found] == column
            reached = np.einsum("ij,ikj->ik", queries[rows], self.vectors[found])
            all_ids = np.concatenate([ids[rows], found], axis=1)
            all_near = np.concatenate([near[rows], np.where(fresh, reached, -2)], axis=1)
            all_open = np.concatenate([open_[rows], fresh], axis=1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            ids[rows] = np.take_along_axis(all_ids, best, 1)
            near[rows] = np.take_along_axis(all_near, best, 1)
            open_[rows] = np.take_along_axis(all_open, best, 1)
        return ids, near

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) of at least this cosine. Where a beam is full
        of such vectors there may be more, so it is widened; once it would hold
        an eighth of the index, all vectors are compared instead."""
        pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for i in range(0, len(queries), BATCH):
            open_ = np.arange(i, min(i + BATCH, len(queries)))
            starts = self._descend(queries[open_], self.levels[1:])
            width = beam
            while len(open_) and 8 * width < len(self.vectors):
                ids, near = self._beam(self.levels[0], queries[open_], starts, width)
                full = (near >= least).all(axis=1)
                r, c = np.nonzero((near >= least) & ~full[:, None])
                pairs.append((open_[r], ids[r, c]))
                open_, starts, width = open_[full], starts[full], 2 * width
            if len(open_):
                r, c = np.nonzero(queries[open_] @ self.vectors.T >= least)
                pairs.append((open_[r], c))
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])

    def audited(self, queries: np.ndarray, least: float, recall: float, sample: int = 128,
                beam: int = 32) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`within`, with a beam wide enough that queries spread over
        the given ones find at least ``recall`` of what comparing with every
        vector finds."""
        spread = queries[np.linspace(0, len(queries) - 1, min(sample, len(queries))).astype(int)]
        there = int((spread @ self.vectors.T >= least).sum())
        while 8 * beam < len(self.vectors) and len(self.within(spread, least, beam)[0]) < recall * there:
            beam *= 2
        return self.within(queries, least, beam)
