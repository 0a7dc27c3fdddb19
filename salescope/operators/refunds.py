"""Match refunds with the purchases that they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import whole_days_between
from salescope.operators.cleaning import drop_duplicate_rows
from salescope.session import materialize

_PAIR = ("customer_id", "product_id")


def _earlier_slices(events: DataFrame) -> DataFrame:
    """For customers and products whose lines lie in several slices: the latest sale before each slice.

    Slices are ranges, so such a pair stands at the edge of a slice, and there
    are at most two of them per slice.
    """
    pair = F.struct(*_PAIR)
    edges = events.groupBy("slice").agg(F.array(F.min(pair), F.max(pair)).alias("edge"))
    spread = edges.select("slice", F.inline("edge")).groupBy(*_PAIR).agg(F.count_distinct("slice").alias("n")).where("n > 1")
    latest = (
        events.join(F.broadcast(spread.drop("n")), list(_PAIR))
        .groupBy(*_PAIR, "slice")
        .agg(F.max(F.when(~F.col("refund"), F.struct("at", "transaction_id", "amount"))).alias("latest"))
    )
    before = Window.partitionBy(*_PAIR).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return latest.select(*_PAIR, "slice", F.last("latest", ignorenulls=True).over(before).alias("earlier"))


def match_refunds(lines: DataFrame) -> DataFrame:
    """One row per refund (negative amount) with the customer's latest purchase
    of the same product up to then; ties go to the greater ``transaction_id``.

    Repeated lines count once. A refund without such a purchase, or without a
    customer or date, has null in the columns of the purchase. Purchases may be
    matched more than once, and amounts need not agree.

    Lines are dealt into slices by ranges of customer, product and time. Each
    slice looks back within itself; only what lies before it is joined. So a
    customer with a large part of all lines is spread over many tasks, and no
    refund is ever paired with more than one purchase on the way.
    """
    distinct = drop_duplicate_rows(lines).select(*_PAIR, F.col("transaction_date").alias("at"), "transaction_id", "amount")
    known = F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & F.col("at").isNotNull()
    order = ("at", "refund", "transaction_id")
    events = distinct.where(known & (F.col("amount") != 0)).withColumn("refund", F.col("amount") < 0)
    events = materialize(
        events.repartitionByRange(*_PAIR, *order).withColumn("slice", F.spark_partition_id()), "refunds_and_sales"
    )
    so_far = Window.partitionBy("slice", *_PAIR).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sale = F.when(~F.col("refund"), F.struct("at", "transaction_id", "amount"))
    inside = events.withColumn("own", F.last(sale, ignorenulls=True).over(so_far)).where("refund")
    matched = inside.join(_earlier_slices(events), [*_PAIR, "slice"], "left").withColumn("sale", F.coalesce("own", "earlier"))
    columns = [*_PAIR, "at", "transaction_id", "amount", "sale"]
    unknown = distinct.where(~known & (F.col("amount") < 0)).withColumn("sale", F.lit(None).cast(matched.schema["sale"].dataType))
    return matched.select(*columns).union(unknown.select(*columns)).select(
        "transaction_id",
        "customer_id",
        "product_id",
        F.col("at").alias("refund_date"),
        F.col("amount").alias("refund_amount"),
        F.col("sale.transaction_id").alias("sale_id"),
        F.col("sale.at").alias("sale_date"),
        F.col("sale.amount").alias("sale_amount"),
        whole_days_between("sale.at", "at").alias("days_to_refund"),
    )
