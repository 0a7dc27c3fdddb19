"""The most frequent keys of a table of counts, as a small sorted array for every task.

Of the words or word sequences of a corpus a small part makes up most
occurrences. Sending just that part to all tasks, never more than a fixed number
of keys, spares most rows a shuffle; what is rarer is joined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, limit: int, key: str = "key", count: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` keys with the greatest counts, rising by key, and their counts.

    Counts are compared by eighths of a power of two, so keys that nearly tie at
    the end are all left out.
    """
    level = F.floor(F.log2(F.col(count)) * 8)
    sizes = counts.groupBy(level.alias("level")).count().collect()
    total, least = 0, None
    for row in sorted(sizes, key=lambda r: -r["level"]):
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rows = counts.where(level >= least).select(key, count).toArrow()
    keys, n = (rows.column(i).to_numpy() for i in (0, 1))
    keys = keys.astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], n[order]


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 for those that are missing; ``keys`` rises."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)
