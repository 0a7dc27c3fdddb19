"""Exact and approximate quantiles and ranks of a column, without a one-task merge.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
in a single task. Here exact ranks are computed as a distributed job instead:

1. count rows per distinct value (map-side combined, so a value holding a
   third of all rows is still one row after the first stage);
2. deal the distinct values into buckets by ranges;
3. a running count inside each bucket plus the counts of all lower buckets
   gives, for every distinct value, how many rows lie below it.

Ranks and quantiles are exact wherever the ranges begin, and the plan is the
same for every size of input.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.session import materialize


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, _v, _cnt)``: rows per group and distinct non-null value,
    combined map-side."""
    by = list(by)
    vals = df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    return vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_cnt"))


def value_ranks(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """One row per group and distinct non-null value.

    Columns: ``*by``, ``value`` (as stored), ``cnt`` (rows with this value),
    ``below`` (rows of the group with a smaller value) and ``n`` (non-null
    rows of the group).

    The distinct-value counts are written once to the shared folder (one
    pass over the input), dealt by ranges into as many ``buckets`` as there are
    shuffle partitions unless a number is given.
    """
    by = list(by)
    order = [*by, "_v"]
    counts = value_counts(df, value, by)
    ranged = counts.repartitionByRange(buckets, *order) if buckets else counts.repartitionByRange(*order)
    counts = materialize(ranged.withColumn("_bucket", F.spark_partition_id()), "value_counts")

    in_bucket = Window.partitionBy(*by, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = counts.withColumn("_run", F.sum("_cnt").over(in_bucket))
    totals = counts.groupBy(*by, "_bucket").agg(F.sum("_cnt").alias("_btot"))
    lower = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_btot").over(lower), F.lit(0)).alias("_off"),
        F.sum("_btot").over(Window.partitionBy(*by)).alias("n"),
    )
    return within.join(offsets, by + ["_bucket"]).select(
        *by,
        F.col("_v").alias(value),
        F.col("_cnt").alias("cnt"),
        (F.col("_off") + F.col("_run") - F.col("_cnt")).alias("below"),
        "n",
    )


def average_rank_pct() -> Column:
    """Average rank over ``n`` of a ``value_ranks`` row: ties share the mean rank,
    so values 1, 2, 2, 3 give 0.25, 0.625, 0.625, 1.0."""
    return (F.col("below") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)) / F.col("n")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles: for sorted non-null values v0..v(n-1),
    the p-quantile is ``v(k) + (v(k+1) - v(k)) * f`` with ``k + f = (n-1)p``.

    Returns one row per group (exactly one row when ``by`` is empty; its
    quantiles are null for an empty input) with one double column per
    probability.
    """
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    r = value_ranks(df, value, by, buckets)
    pos, frac, hit_lo, hit_hi = [], [], [], []
    for p in probs:
        rn = (F.col("n") - 1).cast(T.DoubleType()) * F.lit(float(p))
        k = F.floor(rn)
        k1 = F.least(k + 1, F.col("n") - 1)
        pos.append(rn)
        frac.append(rn - k)
        hit_lo.append((F.col("below") <= k) & (k < F.col("below") + F.col("cnt")))
        hit_hi.append((F.col("below") <= k1) & (k1 < F.col("below") + F.col("cnt")))
    any_hit = hit_lo[0]
    for c in hit_lo[1:] + hit_hi:
        any_hit = any_hit | c
    v = F.col(value).cast(T.DoubleType())
    aggs = []
    for i in range(len(probs)):
        aggs += [
            F.max(F.when(hit_lo[i], v)).alias(f"_lo{i}"),
            F.max(F.when(hit_hi[i], v)).alias(f"_hi{i}"),
            F.max(frac[i]).alias(f"_f{i}"),
        ]
    hits = r.where(any_hit)
    agg = hits.groupBy(*by).agg(*aggs) if by else hits.agg(*aggs)
    return agg.select(
        *by,
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")).alias(name)
            for i, name in enumerate(names)
        ],
    )


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    relative_error: float = 1e-4,
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: each returned value's rank is
    within ``relative_error * n`` of the exact one. One pass, partial
    aggregation per partition, bounded memory."""
    by = list(by)
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    accuracy = int(math.ceil(1.0 / relative_error))
    sketch = F.percentile_approx(
        F.col(value).cast(T.DoubleType()), [float(p) for p in probs], accuracy
    ).alias("_qs")
    vals = df.where(F.col(value).isNotNull())
    agg = vals.groupBy(*by).agg(sketch) if by else vals.agg(sketch)
    return agg.select(*by, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
