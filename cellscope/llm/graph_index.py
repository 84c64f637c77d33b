"""A hierarchical navigable small-world graph over unit vectors, searched in batches.

Every vector is in the lowest layer, and a layer holds about one in sixteen of
the one below. A search walks greedily through the upper layers and keeps a beam
of the best candidates in the lowest. Many queries walk at once, so the work is array
operations.
"""

from __future__ import annotations

import numpy as np


class Graph:
    def __init__(self, dims: int, links: int = 16, beam: int = 48):
        self.links, self.beam = links, beam
        self.vectors = np.zeros((0, dims), np.float32)
        self.layers: list[np.ndarray] = []  # for each layer the neighbours of each vector, -1: none
        self.levels = np.zeros(0, np.int64)

    def _grow(self, vectors: np.ndarray) -> np.ndarray:
        """Make room for new vectors; their levels follow from their numbers."""
        new = np.arange(len(self.vectors), len(self.vectors) + len(vectors))
        levels = np.zeros(len(new), np.int64)
        step = self.links
        while (hit := (new % step == 0)).any() and step <= new[-1] + self.links:
            levels[hit] += 1
            step *= self.links
        self.vectors = np.vstack([self.vectors, vectors.astype(np.float32)])
        self.levels = np.concatenate([self.levels, levels])
        for i in range(max(len(self.layers), int(levels.max()) + 1)):
            width = self.links * (2 if i == 0 else 1)
            if i == len(self.layers):
                self.layers.append(np.full((0, width), -1, np.int32))
            more = np.full((len(self.vectors) - len(self.layers[i]), width), -1, np.int32)
            self.layers[i] = np.vstack([self.layers[i], more])
        return new

    def add(self, vectors: np.ndarray) -> None:
        """Insert vectors; each wave is at most as large as the graph it is linked into."""
        done = 0
        while done < len(vectors):
            wave = vectors[done : done + min(1024, max(64, len(self.vectors)))]
            done += len(wave)
            near, _ = self.search(wave, self.beam) if len(self.vectors) else (np.zeros((len(wave), 0), np.int64), None)
            new = self._grow(wave)
            for layer in range(len(self.layers)):
                inside = self.levels[new] >= layer
                if not inside.any():
                    break
                if layer:
                    self._link(new[inside], near[inside, :0], np.flatnonzero(self.levels >= layer), layer)
                else:
                    self._link(new, near, new, layer)

    def _link(self, own: np.ndarray, found: np.ndarray, shared: np.ndarray, layer: int) -> None:
        """Link each of ``own`` to the best of its row of ``found`` and of ``shared``, which all have in common."""
        table = self.layers[layer]
        width = table.shape[1]
        candidates = np.hstack([found, np.broadcast_to(shared, (len(own), len(shared)))])
        likeness = np.einsum("nd,ncd->nc", self.vectors[own], self.vectors[found])
        likeness = np.hstack([likeness, self.vectors[own] @ self.vectors[shared].T])
        likeness[(candidates == own[:, None]) | (candidates < 0)] = -2
        best = np.argpartition(-likeness, min(self.links, likeness.shape[1] - 1), axis=1)[:, : self.links]
        chosen = np.take_along_axis(candidates, best, 1)
        chosen[np.take_along_axis(likeness, best, 1) < -1.5] = -1
        table[own, : chosen.shape[1]] = chosen
        # each chosen vector links back, and keeps the best of its old and new links
        ends, starts = chosen[chosen >= 0], np.repeat(own, (chosen >= 0).sum(1))
        touched = np.unique(ends)
        old = table[touched]
        ends = np.concatenate([np.repeat(touched, (old >= 0).sum(1)), ends])
        starts = np.concatenate([old[old >= 0], starts])
        ends, starts = np.divmod(np.unique(ends * len(self.vectors) + starts), len(self.vectors))
        order = np.lexsort((-np.einsum("nd,nd->n", self.vectors[ends], self.vectors[starts]), ends))
        ends, starts = ends[order], starts[order]
        place = np.arange(len(ends)) - np.searchsorted(ends, ends)
        table[touched] = -1
        table[ends[place < width], place[place < width]] = starts[place < width]

    def search(self, queries: np.ndarray, beam: int, batch: int = 512) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best vectors found for each query, and their cosines; best first, -1: none."""
        parts = [self._search(queries[i : i + batch].astype(np.float32), beam) for i in range(0, len(queries), batch)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows, n = np.arange(len(queries)), len(self.vectors)
        top = np.flatnonzero(self.levels == self.levels.max())
        at = top[np.argmax(queries @ self.vectors[top].T, axis=1)]
        for layer in range(len(self.layers) - 1, 0, -1):
            while True:
                around = np.hstack([at[:, None], self.layers[layer][at]])
                likeness = np.einsum("qd,qcd->qc", queries, self.vectors[around])
                likeness[around < 0] = -2
                best = around[rows, np.argmax(likeness, axis=1)]
                if (best == at).all():
                    break
                at = best
        seen = np.zeros((len(queries), n + 1), bool)  # the last column stands for no neighbour
        seen[:, n] = True
        seen[rows, at] = True
        ids = np.full((len(queries), beam), -1, np.int64)
        scores = np.full((len(queries), beam), -2, np.float32)
        open_ = np.zeros((len(queries), beam), bool)
        ids[:, 0], scores[:, 0], open_[:, 0] = at, np.einsum("qd,qd->q", queries, self.vectors[at]), True
        while (active := np.flatnonzero(open_.any(1))).size:
            waiting = np.where(open_[active], scores[active], -3)
            take = np.argsort(-waiting, axis=1)[:, :4]  # walk from the best four at a time
            usable = np.take_along_axis(waiting, take, 1) > -2.5
            from_ = np.where(usable, np.take_along_axis(ids[active], take, 1), -1)
            rest = open_[active]
            np.put_along_axis(rest, take, False, 1)
            open_[active] = rest
            around = np.where(from_[:, :, None] >= 0, self.layers[0][from_], -1).reshape(len(active), -1).astype(np.int64)
            around.sort(axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around[seen[active[:, None], around]] = -1  # -1 is the last column
            seen[active[:, None], around] = True
            likeness = np.full(around.shape, -2, np.float32)
            query, place = np.nonzero(around >= 0)
            likeness[query, place] = np.einsum("nd,nd->n", queries[active[query]], self.vectors[around[query, place]])
            all_ids, all_scores = np.hstack([ids[active], around]), np.hstack([scores[active], likeness])
            all_open = np.hstack([open_[active], around >= 0])
            best = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            ids[active], scores[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)
            open_[active] = np.take_along_axis(all_open, best, 1)
        return ids, scores
