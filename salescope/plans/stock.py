"""Stock reports over the ``inventory_snapshots`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import inventory, replay
from salescope.plans.sql_common import SALES_LINES_SQL
from salescope.session import job_folder, write_table
from salescope.sources.tables import read_table, read_transactions


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a warehouse's daily product counts that found an empty shelf, per month.

    The last count of a day with a result is that day's count.
    """
    counts = read_table(spark, data_dir, "inventory_snapshots").where("units_on_hand IS NOT NULL")
    daily = counts.groupBy("warehouse_id", "product_id", F.to_date("counted_at").alias("day")).agg(
        F.max_by("units_on_hand", F.struct("counted_at", "snapshot_id")).alias("units")
    )
    monthly = daily.groupBy(F.date_format("day", "yyyy-MM").alias("month"), "warehouse_id").agg(
        F.count(F.lit(1)).alias("day_counts"), F.count_if(F.col("units") <= 0).alias("stockouts")
    )
    return monthly.withColumn("stockout_rate", F.lit(100.0) * F.col("stockouts") / F.col("day_counts"))


def replenishment_orders(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compare the stock of every counted product with its reorder point and say
    what to order. The table is written to ``output_dir``, replacing an earlier one."""
    orders = inventory.replenishment_orders(read_transactions(spark, data_dir), read_table(spark, data_dir, "inventory_snapshots"))
    return write_table(orders, output_dir or job_folder(spark, "replenishment_orders"))


def reorder_policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would the inventory advice have prevented stockouts? Past sales, replayed day by day."""
    return replay.reorder_policy_replay(read_transactions(spark, data_dir))


STOCKOUT_RATE_SQL = """
WITH daily AS (
  SELECT warehouse_id, product_id, counted_at::DATE AS day,
         arg_max(units_on_hand, (counted_at, snapshot_id)) AS units
  FROM inventory_snapshots WHERE units_on_hand IS NOT NULL GROUP BY ALL)
SELECT strftime(day, '%Y-%m') AS month, warehouse_id, count(*) AS day_counts,
       count(*) FILTER (units <= 0) AS stockouts,
       100.0::DOUBLE * count(*) FILTER (units <= 0) / count(*) AS stockout_rate
FROM daily GROUP BY ALL
"""

REPLENISHMENT_ORDERS_SQL = f"""
WITH latest AS (
  SELECT warehouse_id, product_id, arg_max(units_on_hand, (counted_at, snapshot_id)) AS units
  FROM inventory_snapshots WHERE units_on_hand IS NOT NULL GROUP BY ALL),
stock AS (SELECT product_id, sum(greatest(units, 0))::BIGINT AS units_on_hand FROM latest GROUP BY ALL),
lines AS (SELECT DISTINCT * FROM ({SALES_LINES_SQL})),
demand AS (
  SELECT product_id, sum(quantity) / 30.0::DOUBLE AS units FROM lines
  WHERE amount > 0 AND transaction_date >= (SELECT max(transaction_date)::DATE - 29 FROM lines) GROUP BY ALL),
advice AS (
  SELECT product_id, units_on_hand, coalesce(units, 0)::DOUBLE AS daily_units,
         coalesce(units, 0) * 7 * 1.96::DOUBLE / sqrt(7) AS safety_stock
  FROM stock LEFT JOIN demand USING (product_id))
SELECT *, daily_units + safety_stock AS reorder_point,
       CASE WHEN units_on_hand <= daily_units + safety_stock THEN 30 * daily_units ELSE 0 END AS order_quantity
FROM advice
"""
