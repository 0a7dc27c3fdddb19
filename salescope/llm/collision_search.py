"""Approximate search for the largest inner products by counting hash collisions.

Each hash function is one projection on a line, kept as a sorted array. A query
opens a window around its own projection in every array. Vectors that fall into
enough windows are compared exactly. If there are too few, all windows widen,
which is as good as hashing again with wider buckets.

Lengths are evened out first by one more component, so that the largest inner
product is the smallest distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import tables, vectors


class CollisionIndex:
    """Sorted projections of a block of vectors.

    ``lines``: number of projections, at most one more than there are components;
    ``collisions``: share of the windows that a vector must be in; ``verified``:
    share of the block that must reach this before a search stops.
    """

    def __init__(self, x: np.ndarray, seed: int = 11, lines: int = 48, collisions: float = 0.85, verified: float = 0.15):
        self.n, dims = x.shape
        norms = np.einsum("ij,ij->i", x, x)
        self.length = np.sqrt(norms.max())
        even = np.column_stack([x, np.sqrt(np.maximum(norms.max() - norms, 0))]) / self.length
        self.lines = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims + 1, min(lines, dims + 1))))[0]
        projected = even @ self.lines
        order = np.argsort(projected, axis=0, kind="stable")
        self.order = order.T.ravel()
        # The sorted arrays lie end to end, each moved away from the others, so one search finds a place in all.
        self.shift = 8.0 * np.arange(self.lines.shape[1])
        self.sorted = (np.take_along_axis(projected, order, axis=0) + self.shift).T.ravel()
        self.needed = int(np.ceil(collisions * self.lines.shape[1]))
        self.verified = verified
        self.first_width, self.growth = 1.2 / np.sqrt(dims + 1), 1.1

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that collide often enough with a query; all rows if no narrower windows give enough."""
        enough = max(10 * k, int(self.verified * self.n))
        if enough >= self.n:
            return np.arange(self.n)
        length = np.linalg.norm(query)
        centre = (query / length) @ self.lines[:-1] + self.shift
        counts = np.zeros(self.n, np.int64)
        low = high = np.searchsorted(self.sorted, centre)
        width = self.first_width
        while True:
            new_low = np.minimum(np.searchsorted(self.sorted, centre - width), low)
            new_high = np.maximum(np.searchsorted(self.sorted, centre + width, "right"), high)
            ends = [(new_low, low), (high, new_high)] if (low < high).any() else [(new_low, new_high)]
            fresh = [self.order[a:b] for begin, end in ends for a, b in zip(begin.tolist(), end.tolist())]
            counts += np.bincount(np.concatenate(fresh), minlength=self.n)
            low, high = new_low, new_high
            found = np.flatnonzero(counts >= self.needed)
            if len(found) >= enough or width > 2:
                return found
            width *= self.growth


def nearest_by_collisions(
    table: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """About the ``k`` rows with the largest inner product for each query row, other than itself.

    Columns: ``query_id``, ``rank`` from 1, the id and ``score``, the inner
    product in double precision; ties go to the smaller id. Vectors that are
    null, zero or hold null or non-finite components take no part. With fewer
    than ``k`` other rows all are returned.
    """

    def find(ids, x, query_ids, queries):
        index = CollisionIndex(x)
        for q, query in enumerate(queries):
            rows = index.candidates(query, k)
            rows = rows[ids[rows] != query_ids[q]]
            scores = np.einsum("ij,j->i", x[rows], query)
            best = vectors.top(scores, k)
            yield q, rows[best], scores[best]

    rows = vectors.usable(table, vector_column, allow_zero=False)
    return vectors.search(rows, is_query, find, k, "double", id_column, vector_column)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_by_collisions(tables.read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
