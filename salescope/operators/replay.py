"""Replay past sales under a reorder policy."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import drop_duplicate_rows, positive_amounts

#: Days that recent demand is summed over, and days from an order to its arrival.
WINDOW, DELIVERY = 30, 7
_PRODUCTS_AT_ONCE = 512

# The replay runs in Python workers, also where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def replay(units: np.ndarray) -> dict[str, np.ndarray]:
    """Run the policy over ``units`` sold, product x day, beginning with the day after the first ``WINDOW`` days.

    Every day orders arrive, sales are served as far as the stock reaches, and the
    demand of the last 30 days is ordered if what is in stock or on its way does
    not exceed the reorder point.
    """
    products, days = units.shape
    total = np.cumsum(np.pad(units, ((0, 0), (1, 0))), axis=1)
    stock = total[:, min(WINDOW, days)].copy()
    orders = np.zeros((products, days + DELIVERY + 1), np.int64)
    coming, served = np.zeros(products, np.int64), np.zeros(products, np.int64)
    count, lost = np.zeros(products, np.int64), np.zeros(products, np.int64)
    for day in range(WINDOW, days):
        stock += orders[:, day]
        coming -= orders[:, day]
        sold = np.minimum(stock, units[:, day])
        stock -= sold
        served += sold
        lost += sold < units[:, day]
        recent = total[:, day + 1] - total[:, day + 1 - WINDOW]
        due = (recent > 0) & (stock + coming <= recent / WINDOW * (1 + 7 * 1.96 / math.sqrt(7)))
        orders[:, day + DELIVERY] = np.where(due, recent, 0)
        coming += orders[:, day + DELIVERY]
        count += due
    return {"units_demanded": units[:, WINDOW:].sum(axis=1), "units_served": served, "orders": count, "lost_days": lost}


def reorder_policy_replay(lines: DataFrame) -> DataFrame:
    """Per product with a sale: units asked for and served, orders placed, and
    days with lost sales, had the inventory advice been followed.

    Lines are summed per product and day first. Products are then replayed some
    hundred at a time, so a task holds a bounded number of series.
    """
    sales = drop_duplicate_rows(positive_amounts(lines)).where(F.col("transaction_date").isNotNull())
    daily = sales.groupBy("product_id", F.to_date("transaction_date").alias("ds")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    first, last, products = sales.agg(
        F.to_date(F.min("transaction_date")), F.to_date(F.max("transaction_date")), F.approx_count_distinct("product_id")
    ).first()
    schema = "product_id long, units_demanded long, units_served long, orders long, lost_days long"
    if first is None:
        return lines.sparkSession.createDataFrame([], schema)
    days = (last - first).days + 1

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        ids, which = np.unique(rows["product_id"], return_inverse=True)
        units = np.zeros((len(ids), days), np.int64)
        units[which, rows["day"]] = rows["units"]
        return pd.DataFrame({"product_id": ids, **replay(units)})

    groups = F.pmod(F.xxhash64("product_id"), F.lit(max(1, math.ceil(products / _PRODUCTS_AT_ONCE))))
    dated = daily.select("product_id", F.date_diff("ds", F.lit(first)).alias("day"), "units", groups.alias("group"))
    return dated.groupBy("group").applyInPandas(run, schema)
