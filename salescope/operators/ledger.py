"""One ledger of the sales of all channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import drop_duplicate_rows
from salescope.session import materialize


def _filled(text: Column) -> Column:
    """Text without outer spaces; null if nothing remains."""
    return F.nullif(F.trim(text), F.lit(""))


def product_categories(shop_lines: DataFrame) -> DataFrame:
    """The category that each product is most often sold under; of equally frequent ones the first by code points."""
    counts = (
        shop_lines.select("product_id", _filled(F.col("category")).alias("category"))
        .where("product_id IS NOT NULL AND category IS NOT NULL")
        .groupBy("product_id", "category")
        .agg(F.count("*").alias("n"))
    )
    return counts.groupBy("product_id").agg(F.min_by("category", F.struct(-F.col("n"), "category")).alias("category"))


def sales_ledger(shop_lines: DataFrame, web_lines: DataFrame) -> DataFrame:
    """Shop lines and web-shop invoice lines with the same columns, refunds and
    cancellations included.

    Customers are written in upper case without outer spaces. A web line's
    product is the number in its stock code. The category is that of the product
    (``product_categories``) whatever the line says. Web lines that repeat in every
    column count once; shop lines are expected to be distinct.
    """
    customer = F.upper(_filled(F.col("customer_id")))
    shop = shop_lines.select(
        F.lit("shop").alias("channel"),
        F.col("transaction_id").cast("string").alias("sale_ref"),
        customer.alias("customer_id"),
        F.col("transaction_date").alias("sold_at"),
        "product_id",
        "quantity",
        "amount",
    )
    number = F.nullif(F.regexp_extract("StockCode", r"\ASKU-([0-9]+)\z", 1), F.lit(""))
    web = drop_duplicate_rows(web_lines).select(
        F.lit("web"),
        F.col("InvoiceNo").cast("string"),
        F.upper(_filled(F.col("CustomerID"))),
        "transaction_date",
        number.try_cast("bigint"),
        "Quantity",
        "TotalPrice",
    )
    # Once written, the size of this small table is known and the sales need no shuffle for the join.
    categories = materialize(product_categories(shop_lines), "product_categories")
    return (
        shop.union(web)
        .join(categories, "product_id", "left")
        .select("channel", "sale_ref", "customer_id", "sold_at", "product_id", "category", "quantity", "amount")
    )
