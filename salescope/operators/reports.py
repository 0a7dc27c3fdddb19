"""Sales reports over raw (uncleaned) sales lines.

Conventions shared by every report: NaN amounts count as null, text keys
match exactly as stored (case and spaces matter), rows with a null grouping
key are left out, repeated rows count every time, and money is summed in
whole cents (0 when a group has no amount).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import money_sum, normalize_nan, whole_days_between


def _total(amount: str) -> Column:
    return F.coalesce(money_sum(amount), F.lit(0.0))


def _mean(amount: str) -> Column:
    return money_sum(amount) / F.count(amount)


def daily_sales(
    df: DataFrame, date_col: str = "transaction_date", amount: str = "amount"
) -> DataFrame:
    """Per distinct date value (the full timestamp, not the calendar day):
    ``total_sales, avg_transaction, num_transactions, unique_customers``."""
    df = normalize_nan(df)
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(
            _total(amount).alias("total_sales"),
            _mean(amount).alias("avg_transaction"),
            F.count(amount).alias("num_transactions"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def customer_summary(
    df: DataFrame,
    customer: str = "customer_id",
    date_col: str = "transaction_date",
    amount: str = "amount",
    id_col: str = "transaction_id",
) -> DataFrame:
    """One row per customer: first and last purchase, counts, spend
    statistics and lifetime in completed days."""
    df = normalize_nan(df)
    return (
        df.where(F.col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            F.min(date_col).alias("first_purchase"),
            F.max(date_col).alias("last_purchase"),
            F.count(date_col).alias("purchase_count"),
            _total(amount).alias("total_spent"),
            _mean(amount).alias("avg_order_value"),
            F.stddev_samp(amount).alias("std_order_value"),
            F.count(id_col).alias("num_transactions"),
        )
        .withColumn(
            "customer_lifetime_days",
            whole_days_between("first_purchase", "last_purchase"),
        )
    )


def dataset_summary(
    df: DataFrame, date_col: str = "transaction_date", amount: str = "amount"
) -> DataFrame:
    """One row: ``total_transactions, unique_customers, first_date, last_date, total_sales``."""
    df = normalize_nan(df)
    return df.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        _total(amount).alias("total_sales"),
    )


def _kpi_aggs(amount: str) -> list[Column]:
    total = _total(amount)
    return [
        total.alias("total_sales"),
        (total / F.lit(1_000_000.0)).alias("total_sales_millions"),
        F.count(F.lit(1)).alias("num_transactions"),
        _mean(amount).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


def sales_kpis(df: DataFrame, amount: str = "amount") -> DataFrame:
    """One row: total sales (also in millions), lines, mean order value, customers."""
    return normalize_nan(df).agg(*_kpi_aggs(amount))


def filter_category(df: DataFrame, category: str) -> DataFrame:
    """Rows whose category is exactly ``category``; every row, null categories too, for ``All``."""
    return df if category == "All" else df.where(F.col("category") == category)


def category_kpis(
    df: DataFrame, category: str = "category", amount: str = "amount"
) -> DataFrame:
    """``sales_kpis`` for every category plus a row ``'All'`` over every row."""
    df = normalize_nan(df)
    every = df.agg(*_kpi_aggs(amount)).select(F.lit("All").alias(category), "*")
    per = df.where(F.col(category).isNotNull()).groupBy(category).agg(*_kpi_aggs(amount))
    return every.unionByName(per)


def monthly_sales(
    df: DataFrame, date_col: str = "transaction_date", amount: str = "amount"
) -> DataFrame:
    """Total sales per ``yyyy-MM`` month; months without rows are absent."""
    df = normalize_nan(df)
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(F.date_format(date_col, "yyyy-MM").alias("month"))
        .agg(_total(amount).alias("total_sales"))
    )


def category_sales(
    df: DataFrame, category: str = "category", amount: str = "amount"
) -> DataFrame:
    """Total sales per category, largest first, ties by category."""
    df = normalize_nan(df)
    return (
        df.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(_total(amount).alias("total_sales"))
        .orderBy(F.desc("total_sales"), F.asc(category))
    )


def category_transaction_share(df: DataFrame, category: str = "category") -> DataFrame:
    """Lines per category and their percentage of all lines with a category."""
    counts = (
        df.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(F.count(F.lit(1)).alias("num_transactions"))
    )
    total = counts.agg(F.sum("num_transactions").alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select(
        category,
        "num_transactions",
        (F.lit(100.0) * F.col("num_transactions") / F.col("_all")).alias("share_pct"),
    )


def weekday_sales(
    df: DataFrame, date_col: str = "transaction_date", amount: str = "amount"
) -> DataFrame:
    """Total and mean sales per weekday, Monday (0) first."""
    df = normalize_nan(df)
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(
            F.weekday(date_col).alias("day_of_week"),
            F.date_format(date_col, "EEEE").alias("day_name"),
        )
        .agg(_total(amount).alias("total_sales"), _mean(amount).alias("avg_sales"))
        .orderBy("day_of_week")
    )


def distinct_categories(df: DataFrame, category: str = "category") -> DataFrame:
    """Distinct category values as stored, null included, code-point order, null last."""
    return df.select(category).distinct().orderBy(F.asc_nulls_last(category))


def category_performance(
    df: DataFrame, category: str = "category", amount: str = "amount"
) -> DataFrame:
    """Sum, mean and count of amounts per category, by total descending."""
    df = normalize_nan(df)
    return (
        df.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(
            _total(amount).alias("total_sales"),
            _mean(amount).alias("avg_sales"),
            F.count(amount).alias("num_transactions"),
        )
        .orderBy(F.desc("total_sales"), F.asc(category))
    )


def category_monthly_sales(
    df: DataFrame,
    date_col: str = "transaction_date",
    category: str = "category",
    amount: str = "amount",
) -> DataFrame:
    """Total sales per (``yyyy-MM`` month, category) present."""
    df = normalize_nan(df)
    return (
        df.where(F.col(date_col).isNotNull() & F.col(category).isNotNull())
        .groupBy(F.date_format(date_col, "yyyy-MM").alias("month"), category)
        .agg(_total(amount).alias("total_sales"))
    )


def approx_daily_unique_customers(
    df: DataFrame,
    date_col: str = "transaction_date",
    customer: str = "customer_id",
    relative_sd: float = 0.01,
) -> DataFrame:
    """Per calendar day: exact line count and a HyperLogLog++ estimate of
    distinct customers (fixed memory per day, merged across partitions)."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(F.to_date(date_col).alias("ds"))
        .agg(
            F.count(F.lit(1)).alias("num_transactions"),
            F.approx_count_distinct(customer, relative_sd).cast(T.LongType()).alias("unique_customers"),
        )
    )
