"""Streaming rollups of sales lines: daily sales, category daily series and
per-customer RFM metrics.

Each job keys its streaming state at the finest grain its result needs, so
state stays partitioned across the cluster, and late lines simply update the
state of their key however late they arrive (there is no watermark, so state
is kept for every key). Money is accumulated in whole cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import nan_as_null, whole_days_between
from salescope.streaming.sinks import read_changes, read_latest, start_update_query


def _cents(amount: str = "amount") -> F.Column:
    return F.round(nan_as_null(F.col(amount)) * F.lit(100.0)).cast(T.LongType())


def daily_sales_updates(lines: DataFrame) -> DataFrame:
    """Streaming state per (calendar day, customer): cents and distinct lines.

    A sale whose copy arrives again, in the same batch or a later one, is
    dropped by a stateful de-duplication on ``transaction_id`` (copies share
    their id), so it counts once.
    """
    unique = lines.dropDuplicates(["transaction_id"])
    return (
        unique.where(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("ds"), "customer_id")
        .agg(F.sum(_cents()).alias("cents"), F.count(F.lit(1)).alias("lines"))
    )


def run_daily_sales(lines: DataFrame, state_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Process all available sales lines and return the daily sales table
    ``ds, total_sales, num_transactions, unique_customers``."""
    start_update_query(daily_sales_updates(lines), state_dir, state_partitions=state_partitions).awaitTermination()
    return read_daily_sales(lines.sparkSession, state_dir)


def read_daily_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    state = read_latest(spark, state_dir, ["ds", "customer_id"])
    return state.groupBy("ds").agg(
        (F.coalesce(F.sum("cents"), F.lit(0)) / F.lit(100.0)).alias("total_sales"),
        F.sum("lines").cast(T.LongType()).alias("num_transactions"),
        F.count("customer_id").alias("unique_customers"),
    )


def category_series_updates(lines: DataFrame) -> DataFrame:
    """Streaming state per (category, calendar day): cents of all lines."""
    return (
        lines.where(F.col("transaction_date").isNotNull() & F.col("category").isNotNull())
        .groupBy("category", F.to_date("transaction_date").alias("ds"))
        .agg(F.sum(_cents()).alias("cents"))
    )


def run_category_daily_series(lines: DataFrame, state_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Process all available lines and return ``category, ds, y`` for days
    whose sum is positive (a day pushed to 0 or below by refunds drops out)."""
    start_update_query(category_series_updates(lines), state_dir, state_partitions=state_partitions).awaitTermination()
    return read_category_daily_series(lines.sparkSession, state_dir)


def read_category_daily_series(spark: SparkSession, state_dir: str) -> DataFrame:
    state = read_latest(spark, state_dir, ["category", "ds"])
    return state.where(F.col("cents") > 0).select(
        "category", "ds", (F.col("cents") / F.lit(100.0)).alias("y")
    )


def rfm_updates(lines: DataFrame) -> DataFrame:
    """Streaming state per (customer, sale id): latest date, cents of every
    line (copies included) — one state row per sale, so distinct sales are
    counted exactly. Lines without a customer keep their dates for the
    table-wide latest date."""
    return lines.groupBy("customer_id", "transaction_id").agg(
        F.max("transaction_date").alias("last_date"),
        F.sum(_cents()).alias("cents"),
    )


def run_rfm_metrics(lines: DataFrame, state_dir: str, state_partitions: int | None = None) -> DataFrame:
    """Process all available lines and return ``customer_id, recency,
    frequency, monetary`` as of the latest date seen in the whole stream."""
    start_update_query(rfm_updates(lines), state_dir, state_partitions=state_partitions).awaitTermination()
    return read_rfm_metrics(lines.sparkSession, state_dir)


def read_rfm_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    changes = read_changes(spark, state_dir)
    state = read_latest(spark, state_dir, ["customer_id", "transaction_id"], changes)
    per = state.groupBy("customer_id").agg(
        F.max("last_date").alias("_last"),
        F.count("transaction_id").alias("frequency"),
        (F.coalesce(F.sum("cents"), F.lit(0)) / F.lit(100.0)).alias("monetary"),
    )
    # The latest date of a sale never goes back, so superseded rows do no harm here
    # and one column of the stored rows is enough: no second grouping by sale and customer.
    latest = changes.agg(F.max("last_date").alias("_latest"))
    return (
        per.where(F.col("customer_id").isNotNull())
        .crossJoin(F.broadcast(latest))
        .select(
            "customer_id",
            whole_days_between("_last", "_latest").alias("recency"),
            F.col("frequency").cast(T.LongType()).alias("frequency"),
            "monetary",
        )
    )
