"""Seeded synthetic sales lines, generated in parallel.

Each value is drawn from a uniform derived from a hash of (seed, column,
row id), so the table is the same whatever the partitioning and can be
generated at any size without a driver-side loop.

Distributions: customers uniform over ``CUST00001``..; dates uniform over
the days from ``start`` to ``end``; amount log-normal (mu 4, sigma 1)
clipped to [10, 5000] and rounded to cents; products uniform over
1000..9998; category and quantity by the weights below.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Category mix of generated sales lines.
CATEGORY_WEIGHTS = [
    ("Electronics", 0.25),
    ("Clothing", 0.30),
    ("Home", 0.20),
    ("Beauty", 0.15),
    ("Sports", 0.07),
    ("Books", 0.03),
]

# Units per generated sales line.
QUANTITY_WEIGHTS = [(1, 0.60), (2, 0.25), (3, 0.10), (4, 0.03), (5, 0.02)]


def uniform(seed: int, tag: str, row_id: Column) -> Column:
    """A uniform draw in (0, 1) from 53 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), row_id)
    return (F.shiftrightunsigned(h, 11).cast(T.DoubleType()) + F.lit(0.5)) / F.lit(float(1 << 53))


def _pick(u: Column, weights: list[tuple]) -> Column:
    expr = None
    cum = 0.0
    for value, w in weights[:-1]:
        cum += w
        expr = F.when(u < F.lit(cum), F.lit(value)) if expr is None else expr.when(u < F.lit(cum), F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def synthetic_transactions(
    spark: SparkSession,
    num_transactions: int = 2_000_000,
    num_customers: int = 5000,
    start: str = "2023-01-01",
    end: str = "2024-12-31",
    seed: int = 42,
    sort_by_date: bool = True,
) -> DataFrame:
    """Sales lines with ids 1..num_transactions."""
    ids = spark.range(1, num_transactions + 1).withColumnRenamed("id", "transaction_id")
    rid = F.col("transaction_id")
    start_d = F.lit(start).cast(T.DateType())
    days = F.datediff(F.lit(end).cast(T.DateType()), start_d) + 1
    u1, u2 = uniform(seed, "amount1", rid), uniform(seed, "amount2", rid)
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    amount = F.round(F.least(F.greatest(F.exp(F.lit(4.0) + normal), F.lit(10.0)), F.lit(5000.0)), 2)
    customer = F.floor(uniform(seed, "customer", rid) * F.lit(num_customers)).cast("int") + 1
    out = ids.select(
        "transaction_id",
        F.format_string("CUST%05d", customer).alias("customer_id"),
        F.date_add(start_d, F.floor(uniform(seed, "date", rid) * days).cast("int"))
        .cast(T.TimestampNTZType())
        .alias("transaction_date"),
        amount.alias("amount"),
        _pick(uniform(seed, "category", rid), CATEGORY_WEIGHTS).alias("category"),
        (F.lit(1000) + F.floor(uniform(seed, "product", rid) * F.lit(8999))).cast(T.LongType()).alias("product_id"),
        _pick(uniform(seed, "quantity", rid), QUANTITY_WEIGHTS).cast(T.IntegerType()).alias("quantity"),
    )
    return out.orderBy("transaction_date", "transaction_id") if sort_by_date else out
