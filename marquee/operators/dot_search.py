"""The items with the largest dot products for each of many queries, without computing them all.

Items are split into layers by length, longest first, and each layer into cells of similar vectors. A
product is at most the product of both lengths, so most queries are done after a few layers, and the
work for each hardly grows with the number of shorter items. Within a layer, the corners of a cell bound
the product of any of its items with a query, so a query looks only into cells that can still hold one
of its best items.
The result is exact: products are summed in the order of the features, and of equal ones the item
that comes first wins.
"""

from __future__ import annotations

import numpy as np

ITEMS_PER_CELL = 256
#: Vectors stay in a layer while they are longer than this share of its longest.
SHARE_OF_LONGEST = 0.8
#: Bounds that a task holds at once.
BOUNDS = 16 * 1024 * 1024


def _split(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Places of ``vectors`` in cells of at most ``size``, halved along their widest feature."""
    done, cells = [], [np.arange(len(vectors))]
    while cells:
        cell = cells.pop()
        if len(cell) <= size:
            done.append(np.sort(cell))
            continue
        held = vectors[cell]
        half = len(cell) // 2
        order = np.argpartition(held[:, np.argmax(held.std(axis=0))], half)
        cells += [cell[order[:half]], cell[order[half:]]]
    return done


def _layers(lengths: np.ndarray, size: int) -> list[np.ndarray]:
    """Places of vectors by falling length, in layers that each hold at least as many as all before."""
    order, layers, start = np.argsort(-lengths, kind="stable"), [], 0
    falling = -lengths[order]
    while start < len(order):
        alike = np.searchsorted(falling, SHARE_OF_LONGEST * falling[start], side="right")
        end = max(alike, 2 * start, size)
        layers.append(np.sort(order[start:end]))
        start = end
    return layers


class Items:
    """Vectors that are searched, in order of preference among equal products.

    With ``places``, products are compared after rounding to so many decimal places.
    """

    def __init__(self, vectors: np.ndarray, places: int | None = None, per_cell: int = ITEMS_PER_CELL):
        self.vectors, self.places = vectors, places
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        cells, self.layers = [], []  # of each layer: its cells, greatest length and earliest item
        for layer in _layers(lengths, per_cell):
            held = [layer[c] for c in _split(vectors[layer], per_cell)]
            self.layers.append((slice(len(cells), len(cells) + len(held)), lengths[layer].max(), layer[0]))
            cells += held
        self.high = np.array([vectors[c].max(axis=0) for c in cells])
        self.low = np.array([vectors[c].min(axis=0) for c in cells])
        self.cells = cells
        self.earliest = np.array([c[0] for c in cells])
        self.starts = np.cumsum([0, *map(len, cells)])
        self.slot = np.empty(len(vectors), np.int64)  # place of each item when cells follow each other
        self.slot[np.concatenate(cells)] = np.arange(len(vectors))
        self.largest = np.abs(vectors).max()

    def _key(self, products: np.ndarray) -> np.ndarray:
        return products if self.places is None else np.round(products, self.places)

    def best(self, queries: np.ndarray, n: int, hidden: tuple[np.ndarray, np.ndarray]
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``n`` best items of each query but for the ``hidden`` pairs (query, item), as arrays of
        query, item and product, best first within each query."""
        step = max(1, BOUNDS // len(self.cells))
        order = np.argsort(hidden[0], kind="stable")
        rows, items = hidden[0][order], hidden[1][order]
        found = []
        for at in range(0, len(queries), step):
            some = slice(*np.searchsorted(rows, [at, at + step]))
            row, item, product = self._best(queries[at:at + step], n, rows[some] - at, items[some])
            found.append((row + at, item, product))
        return tuple(map(np.concatenate, zip(*found)))

    def _best(self, w: np.ndarray, n: int, hidden_rows: np.ndarray, hidden_items: np.ndarray):
        slots = self.slot[hidden_items]
        order = np.argsort(slots)
        hidden_rows, slots = hidden_rows[order], slots[order]
        hidden_from = np.searchsorted(slots, self.starts)

        size = np.sqrt((w * w).sum(axis=1))
        # What rounding can change in a product or bound; 0 for a query of zeros, whose products are exact.
        noise = 16 * w.shape[1] * np.finfo(float).eps * self.largest * np.abs(w).sum(axis=1)
        slack = noise + (0 if self.places is None else 10.0 ** -self.places)

        product = np.full((len(w), n), -np.inf)
        item = np.full((len(w), n), len(self.vectors))
        least = np.full(len(w), -np.inf)  # below this, nothing is among the best

        def look(cell: int, asking: np.ndarray) -> None:
            members = self.cells[cell]
            near = w[asking] @ self.vectors[members].T
            mine = slice(hidden_from[cell], hidden_from[cell + 1])
            place = np.minimum(np.searchsorted(asking, hidden_rows[mine]), len(asking) - 1)
            asks = asking[place] == hidden_rows[mine]
            near[place[asks], slots[mine][asks] - self.starts[cell]] = -np.inf
            hit = np.flatnonzero(near.max(axis=1) >= least[asking])
            if not len(hit):
                return
            near, asking = near[hit], asking[hit]
            floor = least[asking]
            if len(members) > n:
                nth = np.partition(near, len(members) - n, axis=1)[:, len(members) - n]
                floor = np.maximum(floor, nth - slack[asking])
            row, column = np.nonzero((near >= floor[:, None]) & (near > -np.inf))
            new = members[column]
            exact = np.zeros(len(row))
            for t in range(w.shape[1]):
                exact += w[asking[row], t] * self.vectors[new, t]
            rows = np.concatenate([np.repeat(np.arange(len(asking)), n), row])
            items = np.concatenate([item[asking].ravel(), new])
            products = np.concatenate([product[asking].ravel(), exact])
            order = np.lexsort((items, -self._key(products), rows))
            rows = rows[order]
            kept = order[np.arange(len(order)) - np.searchsorted(rows, rows) < n]
            item[asking], product[asking] = items[kept].reshape(-1, n), products[kept].reshape(-1, n)
            least[asking] = self._key(product[asking, -1]) - slack[asking]

        def hopeful(bound: np.ndarray, earliest: int, asking: np.ndarray) -> np.ndarray:
            """Those of ``asking`` that may find one of their best where products reach ``bound`` at most."""
            level = bound >= least[asking]
            asking, bound = asking[level], bound[level]
            # Who can at most draw level needs an item that comes before the last one kept.
            ahead = self._key(bound) > self._key(product[asking, -1])
            return asking[ahead | (earliest < item[asking, -1])]

        for cells, longest, earliest in self.layers:
            near = hopeful(longest * size + noise, earliest, np.arange(len(w)))
            if not len(near):
                continue
            bounds = self.high[cells] @ np.maximum(w[near], 0).T
            if (w[near] < 0).any():
                bounds += self.low[cells] @ np.minimum(w[near], 0).T
            bounds += noise[near]
            first = bounds.argmax(axis=0)  # the most promising cell of each query
            order = np.argsort(first, kind="stable")
            order = order[bounds[first[order], order] >= least[near[order]]]
            for asking in np.split(order, np.flatnonzero(np.diff(first[order])) + 1):
                if len(asking):
                    look(cells.start + first[asking[0]], near[asking])
            open_cells = np.flatnonzero((bounds >= least[near]).any(axis=1))
            for cell in open_cells[np.argsort(-bounds[open_cells].sum(axis=1))]:
                others = first != cell
                asking = hopeful(bounds[cell, others], self.earliest[cells.start + cell], near[others])
                if len(asking):
                    look(cells.start + cell, asking)
        row, place = np.nonzero(product > -np.inf)
        return row, item[row, place], product[row, place]
