"""Exact search for the largest inner products in metric trees.

Each block of vectors becomes a tree of pages. A page keeps, for every entry, a
pivot, the radius that covers what lies below, and the distance to the pivot of
the page above. A search opens the page that could hold the nearest vector
first. The triangle inequality on stored distances rules out entries before
their distance to the query is computed, and ends the search when no page can
hold anything better.

One more component evens out all lengths, so that the largest inner product is
the smallest distance.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables, vectors

PAGE = 128


def _distances(points: np.ndarray, norms: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(norms + to @ to - 2 * (points @ to), 0))


class Page:
    """``rows`` of a leaf, or ``below``, the pages of an inner page, with pivots, radii and distances to the own pivot."""

    def __init__(self, x: np.ndarray, norms: np.ndarray, rows: np.ndarray, pivot: np.ndarray, fan: int = 16):
        self.pivot, self.below = pivot, []
        away = _distances(x[rows], norms[rows], pivot)
        self.radius = float(away.max())
        if len(rows) > PAGE:
            # Pivots spread over the page; every row goes to the nearest of them.
            chosen = rows[np.unique(np.argsort(away, kind="stable")[np.linspace(0, len(rows) - 1, fan).astype(int)])]
            apart = np.stack([_distances(x[rows], norms[rows], x[p]) for p in chosen])
            owner = apart.argmin(axis=0)
            parts = [(p, rows[owner == i]) for i, p in enumerate(chosen)]
            if max(len(part) for _, part in parts) == len(rows):  # copies of one vector: cut by number
                parts = [(rows[i], rows[i : i + PAGE]) for i in range(0, len(rows), PAGE)]
            self.below = [Page(x, norms, part, x[p], fan) for p, part in parts if len(part)]
            self.pivots = np.stack([b.pivot for b in self.below])
            self.pivot_norms = np.einsum("ij,ij->i", self.pivots, self.pivots)
            self.radii = np.array([b.radius for b in self.below])
            self.away = _distances(self.pivots, self.pivot_norms, pivot)
        else:
            order = np.argsort(rows)
            self.rows, self.away = rows[order], away[order]
            self.points = x[self.rows]


class MetricTree:
    """Rows of integer vectors, searched for their exact inner products with a query."""

    def __init__(self, x: np.ndarray):
        norms = np.einsum("ij,ij->i", x, x)
        self.top_norm = norms.max()
        even = np.column_stack([x, np.sqrt(self.top_norm - norms)])
        even_norms = np.full(len(x), self.top_norm)
        self.root = Page(even, even_norms, np.arange(len(x)), even.mean(axis=0))

    def nearest(self, query: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the largest inner products and these; ties go to earlier rows."""
        point = np.append(query, 0.0)
        norm = point @ point
        # Distances are rounded; what is ruled out must be farther by more than that.
        slack = 1e-6 * (1 + np.sqrt(norm + self.top_norm))
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        reach = np.inf
        start = float(_distances(self.root.pivot[None], np.array([self.root.pivot @ self.root.pivot]), point)[0])
        queue = [(max(start - self.root.radius, 0.0), 0, start, self.root)]
        count = 0
        while queue and queue[0][0] <= reach:
            _, _, away, page = heapq.heappop(queue)
            if page.below:
                near = np.flatnonzero(np.abs(away - page.away) - page.radii <= reach)
                distances = _distances(page.pivots[near], page.pivot_norms[near], point)
                for i, d, least in zip(near, distances, np.maximum(distances - page.radii[near], 0)):
                    if least <= reach:
                        count += 1
                        heapq.heappush(queue, (float(least), count, float(d), page.below[i]))
                continue
            near = np.flatnonzero((np.abs(away - page.away) <= reach) & (page.rows != without))
            if not len(near):
                continue
            rows = np.concatenate([rows, page.rows[near]])
            scores = np.concatenate([scores, page.points[near, :-1] @ query])
            best = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[best], scores[best]
            if len(rows) == k:
                reach = np.sqrt(max(norm + self.top_norm - 2 * scores[-1], 0)) + slack
        return rows, scores


def exact_nearest(
    table: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: float = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query row, other than itself.

    Components are multiplied by ``scale`` and rounded down. Columns:
    ``query_id``, ``rank`` from 1, the id and ``score``; ties go to the smaller
    id. Vectors that are null or hold null or non-finite components take no
    part. Products are exact as long as they stay below 2**53.
    """

    def find(ids, x, query_ids, queries):
        tree = MetricTree(x)
        place = {int(i): row for row, i in enumerate(ids)}
        for q, query in enumerate(queries):
            rows, scores = tree.nearest(query, k, place.get(int(query_ids[q]), -1))
            yield q, rows, scores.astype(np.int64)

    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double"))
    rows = vectors.usable(table, vector_column, allow_zero=True).select(id_column, whole.alias(vector_column))
    return vectors.search(rows, is_query, find, k, "long", id_column, vector_column)


def exact_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 embeddings with the largest integer inner product for every hundredth one."""
    return exact_nearest(tables.read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
