"""Parquet tables of a data folder: ``<folder>/<name>.parquet``.

Readers return lazy DataFrames of the stored columns; Spark prunes columns
and pushes filters into the Parquet scan. Every operator reads a NaN amount
as null itself (``functions.normalize_nan``), so filters written against a
stored column can still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of a sales line, in table order.
SALES_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "category",
    "product_id",
    "quantity",
]

# Columns of a raw point-of-sale export line: delivery fields, then the seven
# sales fields exactly as received, all text.
FEED_COLUMNS = [
    "file_name",
    "line_no",
    "received_at",
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "category",
    "product_id",
    "quantity",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder as it is stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines as stored."""
    return read_table(spark, data_dir, "transactions")


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-style lines (``InvoiceNo``, ``CustomerID``, ``TotalPrice``, ...)."""
    return read_table(spark, data_dir, "invoice_lines")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines; every sales field stays text."""
    return read_table(spark, data_dir, "transaction_feed")


def read_demand_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued demand plan versions per category and day."""
    return read_table(spark, data_dir, "demand_plans")
