"""A hierarchical navigable small-world graph over unit vectors, searched many queries at a time.

Every vector has links to some of its nearest neighbours on the lowest layer, and each higher
layer holds a sixteenth of the one below. A search descends from the top layer and then
expands the best vectors found so far. It keeps a beam of fixed width per query, so its cost
hardly grows with the number of vectors. With numpy, a whole block of queries takes each step
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LINKS = 16
_BUILD_BEAM = 48
_CANDIDATES = 40
_QUERY_BLOCK = 256
_STEP = 4
# Vectors are compared in single precision during the search, and links in double precision at the end.
_MARGIN = 1e-4


class VectorGraph:
    """The graph of one shard; ``vectors`` has different unit vectors as rows, in double precision."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.random.default_rng(7).permutation(len(vectors))
        self.order, self._places = order, np.argsort(order)
        self._sorted = vectors[order].astype(np.float32)  # so that each layer is the first part of the one below
        self._seen = np.zeros((_QUERY_BLOCK, len(vectors)), dtype=np.int64)
        self._clock = 1
        sizes = [len(order)]
        while sizes[-1] > 4 * _LINKS:
            sizes.append(-(-sizes[-1] // _LINKS))
        self._layers = [np.full((size, 2 * _LINKS), -1, dtype=np.int64) for size in sizes]
        for depth in reversed(range(len(sizes) - 1)):  # the top layer is searched whole
            self._build(depth)

    def _build(self, depth: int) -> None:
        """Insert a layer's members in growing batches; each batch searches what is there already."""
        links, done = self._layers[depth], 0
        degrees = np.zeros(len(links), dtype=np.int64)
        while done < len(links):
            batch = np.arange(done, min(len(links), max(2 * done, 4 * _LINKS), done + 1024))
            queries = self._sorted[batch]
            among = queries @ queries.T
            np.fill_diagonal(among, -np.inf)
            near, similar = np.broadcast_to(batch, among.shape), among
            if done:
                found, of_found = self._search(queries, depth, done, min(_BUILD_BEAM, done))
                near, similar = np.concatenate([found, near], axis=1), np.concatenate([of_found, among], axis=1)
            best = _best(similar, _CANDIDATES)
            self._connect(links, degrees, batch, np.take_along_axis(near, best, 1), np.take_along_axis(similar, best, 1))
            done = batch[-1] + 1

    def _connect(self, links: np.ndarray, degrees: np.ndarray, batch: np.ndarray, near: np.ndarray, similar: np.ndarray) -> None:
        """Link new members to close ones that are not closer to a link chosen before, both ways."""
        around = self._sorted[near]
        between = around @ around.transpose(0, 2, 1)
        chosen, closest = np.zeros(near.shape, dtype=bool), np.full(near.shape, -np.inf)
        for k in range(near.shape[1]):
            take = (similar[:, k] > closest[:, k]) & (chosen.sum(axis=1) < _LINKS)
            chosen[:, k] = take
            closest[take] = np.maximum(closest[take], between[take, k])
        # Free places go to the closest of the others.
        rank = np.argsort(~chosen, axis=1, kind="stable")[:, :_LINKS]
        picked, usable = np.take_along_axis(near, rank, 1), np.isfinite(np.take_along_axis(similar, rank, 1))
        links[batch[:, None], np.arange(picked.shape[1])] = np.where(usable, picked, -1)
        degrees[batch] = picked.shape[1]
        row, other = np.repeat(batch, picked.shape[1])[usable.ravel()], picked[usable]
        order = np.argsort(other, kind="stable")
        row, other = row[order], other[order]
        first = np.flatnonzero(np.diff(other, prepend=-1))
        place = degrees[other] + np.arange(len(other)) - np.repeat(first, np.diff(first, append=len(other)))
        # A full list gives up a link of its second half, so no member is cut off for long.
        links[other, np.where(place < 2 * _LINKS, place, _LINKS + (row * 7 + other) % _LINKS)] = row
        np.maximum.at(degrees, other, np.minimum(place + 1, 2 * _LINKS))

    def _search(self, queries: np.ndarray, depth: int, size: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``beam`` of a layer's first ``size`` members for each query, and their similarities."""
        found = [self._search_block(queries[at:at + _QUERY_BLOCK], depth, size, beam) for at in range(0, len(queries), _QUERY_BLOCK)]
        return np.concatenate([ids for ids, _ in found]), np.concatenate([similar for _, similar in found])

    def _search_block(self, queries: np.ndarray, depth: int, size: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        if depth == len(self._layers) - 1 or size <= 4 * _LINKS:
            similar = queries @ self._sorted[:size].T
            best = _best(similar, min(beam, size))
            return best, np.take_along_axis(similar, best, 1)
        above = min(size, len(self._layers[depth + 1]))
        starts, of_starts = self._search_block(queries, depth + 1, above, min(_STEP, above))
        ids, similar = np.full((len(queries), beam), -1, dtype=np.int64), np.full((len(queries), beam), -np.inf, dtype=np.float32)
        width = min(beam, starts.shape[1])
        ids[:, :width], similar[:, :width] = starts[:, :width], of_starts[:, :width]
        links, opened, active = self._layers[depth], similar == -np.inf, np.arange(len(queries))
        begin = self._clock
        self._seen[active[:, None], starts] = begin
        self._clock += 1
        while len(active):
            waiting = np.where(opened[active], -np.inf, similar[active])
            best = _best(waiting, _STEP)
            good = np.take_along_axis(waiting, best, 1) > -np.inf
            going = good.any(axis=1)
            active, best, good = active[going], best[going], good[going]
            if not len(active):
                break
            opened[active[:, None], best] = True
            nodes = np.where(good, ids[active[:, None], best], -1)
            near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            at, column = np.nonzero((near >= 0) & (near < size))
            query, other = active[at], near[at, column]
            new = self._seen[query, other] < begin
            at, column, query, other = at[new], column[new], query[new], other[new]
            tickets = self._clock + np.arange(len(other))
            self._clock += len(other) + 1
            self._seen[query, other] = tickets
            once = self._seen[query, other] == tickets  # several of the opened vectors can have the same neighbour
            at, column, query, other = at[once], column[once], query[once], other[once]
            values = np.full(near.shape, -np.inf, dtype=np.float32)
            values[at, column] = np.einsum("kd,kd->k", queries[query], self._sorted[other])
            all_ids, all_values = np.concatenate([ids[active], near], axis=1), np.concatenate([similar[active], values], axis=1)
            all_opened = np.concatenate([opened[active], values == -np.inf], axis=1)
            kept = np.argpartition(-all_values, beam - 1, axis=1)[:, :beam]
            ids[active], similar[active], opened[active] = (np.take_along_axis(a, kept, 1) for a in (all_ids, all_values, all_opened))
        return ids, similar

    def within(self, queries: np.ndarray, threshold: float, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (query, vector) with a cosine of at least ``threshold``, and the queries that need :meth:`exactly`.

        These have as many vectors within the threshold as their beam is wide, or more; they are
        left out of the pairs.
        """
        beam = min(beam, len(self.vectors))
        ids, similar = self._search(queries.astype(np.float32), 0, len(self.vectors), beam)
        near = similar >= threshold - _MARGIN
        full = near.all(axis=1)
        query, column = np.nonzero(near & ~full[:, None])
        other = self.order[ids[query, column]]
        true = np.einsum("kd,kd->k", queries[query], self.vectors[other]) >= threshold
        return query[true], other[true], np.flatnonzero(full)

    def exactly(self, queries: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For blocks of queries their places, and which vectors lie within the threshold, by comparing all."""
        for at in range(0, len(queries), _QUERY_BLOCK):
            block = queries[at:at + _QUERY_BLOCK]
            yield np.arange(at, at + len(block)), block @ self.vectors.T >= threshold

    def audited_beam(self, threshold: float, recall: float, queries: np.ndarray | None = None, beam: int = 16,
                     sample: int = 256) -> int:
        """Widen the beam until a search for sampled vectors finds enough of what brute force finds.

        ``queries`` are vectors from elsewhere. Without them the graph's own are sampled, and
        the match of a vector with itself, which is always found, does not count.
        """
        asked = self.vectors if queries is None else queries
        picked = np.random.default_rng(11).permutation(len(asked))[:sample]

        def links(query: np.ndarray, near: np.ndarray) -> int:
            return len(near) if queries is not None else int((near != picked[query]).sum())

        while beam < len(self.vectors):
            query, near, full = self.within(asked[picked], threshold, beam)
            searched = np.delete(np.arange(len(picked)), full)
            of_query, of_near = np.nonzero(asked[picked[searched]] @ self.vectors.T >= threshold)
            if links(query, near) >= recall * links(searched[of_query], of_near):
                break
            beam *= 2
        return beam


def _best(values: np.ndarray, count: int) -> np.ndarray:
    """The columns of the ``count`` highest values of each row, best first."""
    count = min(count, values.shape[1])
    best = np.argpartition(-values, count - 1, axis=1)[:, :count]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(values, best, 1), axis=1), 1)
