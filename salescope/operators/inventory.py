"""Inventory advice from a demand forecast or plan, or from stock counts and recent sales."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import drop_duplicate_rows, positive_amounts


def service_level_z(service_level: float) -> float:
    """Normal quantile used for safety stock: 1.96 at a 0.95 service level,
    1.65 for any other level (so a higher level does not add stock)."""
    return 1.96 if service_level == 0.95 else 1.65


def stock_status(yhat: Column, yhat_upper: Column) -> Column:
    """``Critical`` above the upper bound, ``Low`` when ``yhat > 1.2 * yhat``
    (negative demand only), else ``Normal``; a null bound fails the first test."""
    return (
        F.when(yhat > yhat_upper, "Critical")
        .when(yhat > F.lit(1.2) * yhat, "Low")
        .otherwise("Normal")
    )


def inventory_recommendations(
    forecast: DataFrame,
    safety_stock_days: int = 7,
    service_level: float = 0.95,
    z: float | None = None,
    order_days: int = 30,
) -> DataFrame:
    """Add ``safety_stock = yhat * days * z / sqrt(days)``, ``reorder_point =
    yhat + safety_stock``, ``order_quantity = order_days * yhat`` and
    ``stock_status`` to every forecast row."""
    zv = service_level_z(service_level) if z is None else z
    yhat = F.col("yhat")
    safety = yhat * F.lit(float(safety_stock_days)) * F.lit(zv) / F.lit(math.sqrt(safety_stock_days))
    return forecast.withColumns(
        {
            "safety_stock": safety,
            "reorder_point": yhat + safety,
            "order_quantity": F.lit(float(order_days)) * yhat,
            "stock_status": stock_status(yhat, F.col("yhat_upper")),
        }
    )


def latest_stock(counts: DataFrame) -> DataFrame:
    """Units of each product over all warehouses by the latest count that has a
    result; negative counts are booking errors and mean an empty shelf."""
    last = F.max_by("units_on_hand", F.struct("counted_at", "snapshot_id"))
    latest = counts.where("units_on_hand IS NOT NULL").groupBy("warehouse_id", "product_id").agg(last.alias("units"))
    return latest.groupBy("product_id").agg(F.sum(F.greatest("units", F.lit(0))).cast("long").alias("units_on_hand"))


def recent_demand(lines: DataFrame, days: int = 30) -> DataFrame:
    """Units of each product sold per day over the last ``days`` calendar days of
    the data. Repeated lines count once, refunds not at all."""
    last = lines.agg(F.max("transaction_date")).first()[0]
    if last is None:
        return lines.limit(0).select("product_id", F.lit(0.0).alias("daily_units"))
    begin = (last - datetime.timedelta(days=days - 1)).replace(hour=0, minute=0, second=0, microsecond=0)
    sold = positive_amounts(drop_duplicate_rows(lines.where(F.col("transaction_date") >= F.lit(begin).cast("timestamp_ntz"))))
    return sold.groupBy("product_id").agg((F.coalesce(F.sum("quantity"), F.lit(0)) / F.lit(float(days))).alias("daily_units"))


def replenishment_orders(lines: DataFrame, counts: DataFrame, demand_days: int = 30) -> DataFrame:
    """What to order for every counted product: nothing while the stock is above
    the reorder point, else the demand of a month."""
    stock = latest_stock(counts).join(recent_demand(lines, demand_days), "product_id", "left")
    daily = F.coalesce("daily_units", F.lit(0.0))
    advice = inventory_recommendations(stock.withColumns({"yhat": daily, "yhat_upper": daily}))
    low = F.col("units_on_hand") <= F.col("reorder_point")
    return advice.select(
        "product_id", "units_on_hand", F.col("yhat").alias("daily_units"), "safety_stock", "reorder_point",
        F.when(low, F.col("order_quantity")).otherwise(0.0).alias("order_quantity"),
    )
