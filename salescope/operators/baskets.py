"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import spread


def products_bought_together(
    lines: DataFrame,
    basket: str = "InvoiceNo",
    product: str = "StockCode",
    quantity: str = "Quantity",
    products_at_once: int = 256,
) -> DataFrame:
    """Every pair of products that share a basket, with how often they do and how
    much more often than by chance (``lift``).

    A basket is the set of products with a positive quantity. ``support`` is the
    share of baskets with both, ``confidence_a_to_b`` the share of baskets with
    ``product_a`` that also have ``product_b``. ``product_a`` is the smaller one.

    Baskets are split into runs of ``products_at_once`` products, and every two
    runs of a basket are paired on their own, so a basket with thousands of
    products is shared by many tasks. Pairs are counted before they are shuffled.
    """
    bought = lines.where((F.col(quantity) > 0) & F.col(basket).isNotNull() & F.col(product).isNotNull())
    baskets = bought.groupBy(basket).agg(F.array_sort(F.collect_set(product)).alias("products"))

    n = F.lit(products_at_once)
    runs = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("products") - 1) / n).cast("int")), lambda i: F.slice("products", i * n + 1, n)
    )
    runs = baskets.select(runs.alias("runs"))
    # A run is paired with itself and with those after it, whose products are all greater.
    runs = runs.select("runs", F.posexplode("runs").alias("i", "left"))
    runs = spread(runs.select("left", F.explode(F.slice("runs", F.col("i") + 1, F.size("runs"))).alias("right")))
    pairs = (
        runs.select(F.explode("left").alias("product_a"), "right")
        .select("product_a", F.explode("right").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("invoices_together"))
    )

    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    a, b = (single.select(F.col("product").alias(f"product_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab")
    together, n_a, n_b = F.col("invoices_together"), F.col("n_a"), F.col("n_b")
    return (
        pairs.join(a, "product_a")
        .join(b, "product_b")
        .crossJoin(F.broadcast(baskets.agg(F.count("*").alias("n"))))
        .select(
            "product_a",
            "product_b",
            "invoices_together",
            (together / F.col("n")).alias("support"),
            (together / n_a).alias("confidence_a_to_b"),
            (together / n_b).alias("confidence_b_to_a"),
            ((together / F.col("n")) / ((n_a / F.col("n")) * (n_b / F.col("n")))).alias("lift"),
        )
    )
