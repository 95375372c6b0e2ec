"""A cover tree that answers which rows have the highest inner products with queries within given limits."""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import ragged

#: A node of so many rows, or whose rows are all alike, is not divided.
LEAF = 64
#: Children of a node cover its rows within this share of its radius, unless that takes more of them than FANOUT.
SHRINK = 0.5
FANOUT = 32
#: Leaves that a search reads first and at most in one step: each step learns from the ones before which rows are still wanted.
STEP = 4
MOST_STEP = 256
ALIKE = 1e-7
#: Single precision holds all whole numbers up to this.
SINGLE = 1 << 24


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class CoverTree:
    """Rows lengthened by one component to equal norms, so that the inner product with a query depends on the angle alone.

    Components are whole numbers. Each node has a centre and the greatest angle between it and any of its rows.
    Centres are chosen farthest first, and a node's own centre is its first child's.
    """

    def __init__(self, rows: np.ndarray):
        squares = np.einsum("ij,ij->i", rows, rows)
        self.rows, self.norm = rows, max(1.0, float(np.sqrt(squares.max())))
        points = np.hstack([rows, np.sqrt(np.maximum(0, self.norm**2 - squares))[:, None]]) / self.norm
        self.order = np.arange(len(rows))
        begins, sizes, centres, radii, children = [0], [len(rows)], [0], [0.0], [(0, 0)]
        node = 0
        while node < len(begins):
            begin, size, centre = begins[node], sizes[node], centres[node]
            own = self.order[begin : begin + size]
            near = angles(points[own] @ points[centre])
            radii[node] = float(near.max())
            if size > LEAF and radii[node] > ALIKE:
                owner, chosen = np.zeros(size, np.int64), [centre]
                while near.max() > max(ALIKE, radii[node] * SHRINK) and len(chosen) < FANOUT:
                    chosen.append(int(own[near.argmax()]))
                    away = angles(points[own] @ points[chosen[-1]])
                    closer = away < near
                    near[closer], owner[closer] = away[closer], len(chosen) - 1
                self.order[begin : begin + size] = own[np.argsort(owner, kind="stable")]
                counts = np.bincount(owner, minlength=len(chosen))
                children[node] = (len(begins), len(chosen))
                begins += (begin + np.cumsum(counts) - counts).tolist()
                sizes += counts.tolist()
                centres += chosen
                radii += [0.0] * len(chosen)
                children += [(0, 0)] * len(chosen)
            node += 1
        self.begins, self.sizes, self.radii = np.array(begins), np.array(sizes), np.array(radii)
        self.first, self.count = np.array(children).T
        self.centres = points[centres][:, :-1]

    def bounds(self, queries: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Limits of the inner products between each query (or a single one) and any row of each node."""
        norm = np.sqrt(np.einsum("...i,...i->...", queries, queries))[..., None]
        cosine = np.clip(queries @ self.centres[nodes].T / np.maximum(norm, 1e-300), -1, 1)
        # The cosines of the angle to the centre plus and minus the radius, without leaving 0 to pi.
        near, far = np.cos(self.radii[nodes]), np.sqrt(1 - cosine**2) * np.sin(self.radii[nodes])
        least, most = np.where(cosine <= -near, -1, cosine * near - far), np.where(cosine >= near, 1, cosine * near + far)
        scale, slack = norm * self.norm, 2 * ALIKE * norm * self.norm
        return least * scale - slack, most * scale + slack

    def nearest_leaf(self, queries: np.ndarray) -> np.ndarray:
        """The leaf that each query reaches by always taking the child with the nearest centre."""
        at = np.zeros(len(queries), np.int64)
        while len(inner := np.flatnonzero(self.count[at])):
            counts = self.count[at[inner]]
            owner, child = np.repeat(inner, counts), ragged(self.first[at[inner]], counts)
            order = np.lexsort((np.einsum("ij,ij->i", self.centres[child], queries[owner]), owner))
            at[inner] = child[order[np.cumsum(counts) - 1]]
        return at

    def search(self, query: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int, allowed: np.ndarray, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``lows[i]`` to ``highs[i]``: scores and places of its first ``count`` allowed rows, by score from the highest, then by id."""
        slots, scores, places = self.search_all(query[None], lows[None], highs[None], count, np.zeros(1, bool), allowed, ids)
        return [(scores[slots == n], places[slots == n]) for n in range(len(lows))]

    def search_all(
        self, queries: np.ndarray, lows: np.ndarray, highs: np.ndarray, count: int, own: np.ndarray, values: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search for many queries at once, each with its row of windows; rows whose ``values`` equal the query's ``own`` are not allowed.

        Returns slots (query * windows + window), scores and places, in the order of :meth:`search`.
        Each query first looks into its nearest leaf. Nodes whose limits lie outside
        its windows, or below what is known to be there, are skipped; the rows of the
        other leaves are multiplied with all queries that want them.
        """
        windows = lows.shape[1]
        wanted, highs = lows.astype(float).ravel(), highs.astype(float)
        top = highs.max(axis=1)
        exact = np.float32 if self.norm * np.sqrt(np.einsum("ij,ij->i", queries, queries).max()) < SINGLE else np.float64
        short = queries.astype(exact)

        def first(found, asking, rows, scores):
            """The first rows of each slot among those found and new ones; raises what is wanted."""
            fits = values[rows] != own[asking]
            asking, rows, scores = asking[fits], rows[fits], scores[fits].astype(float)
            fit, window = np.nonzero((scores[:, None] >= wanted.reshape(-1, windows)[asking]) & (scores[:, None] <= highs[asking]))
            new = asking[fit] * windows + window, scores[fit], rows[fit]
            slots, scores, rows = (np.concatenate(both) for both in zip(found, new))
            order = np.lexsort((ids[rows], -scores, slots))
            slots = slots[order]
            place = np.arange(len(slots)) - np.searchsorted(slots, slots)
            kept, full = order[place < count], place == count - 1
            wanted[slots[full]] = scores[order[full]]
            return slots[place < count], scores[kept], rows[kept]

        none = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        leaf = self.nearest_leaf(queries)
        sizes = np.minimum(self.sizes[leaf], LEAF)
        asking, rows = np.repeat(np.arange(len(queries)), sizes), self.order[ragged(self.begins[leaf], sizes)]
        first(none, asking, rows, np.einsum("ij,ij->i", self.rows[rows], queries[asking]))

        def hopeful(nodes):
            least, most = self.bounds(queries, nodes)
            return (most >= wanted.reshape(-1, windows).min(axis=1)[:, None]) & (least <= top[:, None])

        level, leaves = np.zeros(1, np.int64), []
        while len(level):
            inner = self.count[level] > 0
            leaves.append(level[~inner])
            level = level[inner]
            level = level[hopeful(level).any(axis=0)]
            level = ragged(self.first[level], self.count[level])
        leaves, found, begin, step = np.concatenate(leaves), none, 0, STEP
        while begin < len(leaves):
            now = leaves[begin : begin + step]
            begin, step = begin + step, min(MOST_STEP, step * 4)
            hope = hopeful(now)
            now, asking = now[hope.any(axis=0)], np.flatnonzero(hope.any(axis=1))
            rows = self.order[ragged(self.begins[now], self.sizes[now])]
            scores = short[asking] @ self.rows[rows].astype(exact).T
            bar = wanted.reshape(-1, windows).min(axis=1)[asking].astype(exact)
            at = np.flatnonzero(scores >= bar[:, None])
            found = first(found, asking[at // max(1, len(rows))], rows[at % max(1, len(rows))], scores.ravel()[at])
        return found
