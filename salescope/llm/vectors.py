"""Search a set of query vectors against all vectors of a table, block by block.

Both sides are dealt into blocks of a fixed number of rows by a hash of their
ids. Every pair of a query block and a block of vectors is one group, so a
group's memory does not grow with the table. A group returns the best of its
block for each query; the best of these are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8192


def usable(vectors: DataFrame, column: str, allow_zero: bool) -> DataFrame:
    """Rows whose vector is not null or empty and has only finite components; without the zero vector if told so."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    kept = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.coalesce(finite, F.lit(False)))
    return kept if allow_zero else kept.where(F.exists(column, lambda x: x != 0))


def matrix(lists: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = values
    return out


#: Called with the ids and vectors of a block and of its queries; yields a query's number, found rows and their scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def search(
    vectors: DataFrame,
    is_query: Column,
    find: Search,
    k: int,
    score_type: str,
    id_column: str,
    vector_column: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """The ``k`` best rows for each query: ``(query_id, rank, <id>, score)``, ties to the smaller id."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vec"), is_query.alias("q"))
    n, n_queries, dims = rows.agg(F.count("*"), F.count_if("q"), F.max(F.size("vec"))).first()
    blocks, query_blocks = max(1, math.ceil(n / rows_per_block)), max(1, math.ceil(n_queries / rows_per_block))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select(
            "id",
            "vec",
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    left = dealt(rows, "block", blocks, "query_block", query_blocks)
    right = dealt(rows.where("q"), "query_block", query_blocks, "block", blocks)

    def best(block: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        if block.num_rows and queries.num_rows:
            ids, query_ids = block["id"].to_numpy(), queries["id"].to_numpy()
            order = np.argsort(ids, kind="stable")  # so that a stable order by score leaves ties to the smaller id
            x = matrix(block["vec"], dims)[order]
            ids = ids[order]
            for q, rows, scores in find(ids, x, query_ids, matrix(queries["vec"], dims)):
                found[0].append(query_ids[q])
                found[1].append(ids[rows])
                found[2].append(scores)
        kind = pa.int64() if score_type == "long" else pa.float64()
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(kind))
        return pa.table([pa.array(c, t) for c, t in zip(found, types)], names=["query_id", "ids", "scores"])

    found = (
        left.groupBy("block", "query_block")
        .cogroup(right.groupBy("block", "query_block"))
        .applyInArrow(best, f"query_id long, ids array<long>, scores array<{score_type}>")
        .select("query_id", F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("scores").alias("score"))))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )


def top(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest scores, greatest first, ties in order of place."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
        return at[np.argsort(-scores[at], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")
