"""Did the business improve from one year to the next?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import demand_plans, rfm, series
from salescope.operators.cleaning import positive_amounts
from salescope.plans.demand_plans import LATEST_PLANS_SQL
from salescope.plans.rfm import metrics_sql, segmentation_sql
from salescope.plans.series import CATEGORY_DAILY_SERIES_SQL
from salescope.plans.sql_common import SALES_LINES_SQL
from salescope.plans.stock import STOCKOUT_RATE_SQL, stockout_rate
from salescope.sources.tables import read_demand_plans, read_transactions


def _returning_customers(sales: DataFrame) -> DataFrame:
    """Per year: of the customers with a sale in its first half, the percentage with another in its second half."""
    early = F.month("transaction_date") <= 6
    halves = (
        positive_amounts(sales)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.year("transaction_date").alias("year"), "customer_id")
        .agg(F.bool_or(early).alias("early"), F.bool_or(~early).alias("late"))
    )
    return halves.where("early").groupBy("year").agg((F.avg(F.col("late").cast("double")) * 100).alias("figure"))


def business_impact(spark: SparkSession, data_dir: str, before: int = 2023, after: int = 2024) -> DataFrame:
    """Stockout rate, customer retention, forecast accuracy and revenue from the
    best customers in two years, and the change in percent.

    A figure with nothing to measure is null, and so is a change from null or 0.
    """
    sales = read_transactions(spark, data_dir)
    stock = stockout_rate(spark, data_dir).groupBy(F.left("month", F.lit(4)).cast("int").alias("year"))
    plans = demand_plans.latest_plans(read_demand_plans(spark, data_dir))
    pairs = plans.join(series.resample(sales, "D", keys=["category"]).select("category", "ds", "y"), ["category", "ds"])
    error = F.abs(F.col("y") - F.col("yhat")) / F.col("y") * 100
    champions = [
        rfm.rfm_segmentation(sales.where(F.year("transaction_date") == year))
        .where("customer_segment = 'Champions'")
        .agg(F.sum("monetary").alias("figure"))
        .select(F.lit(year).alias("year"), "figure")
        for year in (before, after)
    ]
    figures = {
        "Stockout Rate": stock.agg((F.lit(100.0) * F.sum("stockouts") / F.sum("day_counts")).alias("figure")),
        "Customer Retention": _returning_customers(sales),
        "Forecast Accuracy": pairs.groupBy(F.year("ds").alias("year")).agg((100 - F.avg(error)).alias("figure")),
        "Revenue from Champions": champions[0].union(champions[1]),
    }

    def in_year(year: int) -> F.Column:
        return F.max(F.when(F.col("year") == year, F.col("figure")))

    rows = [
        figure.agg(in_year(before).alias("before"), in_year(after).alias("after")).select(F.lit(name).alias("metric"), "before", "after")
        for name, figure in figures.items()
    ]
    change = F.try_divide(F.lit(100.0) * (F.col("after") - F.col("before")), F.col("before"))
    return reduce(DataFrame.union, rows).withColumn("improvement_pct", change)


def _champions_sql(year: int) -> str:
    lines = f"SELECT * FROM ({SALES_LINES_SQL}) WHERE year(transaction_date) = {year}"
    segments = segmentation_sql(metrics_sql(lines, "customer_id", "transaction_id", "amount"))
    return f"SELECT 'Revenue from Champions' AS metric, {year} AS year, (SELECT sum(monetary) FROM ({segments}) WHERE customer_segment = 'Champions') AS figure"


BUSINESS_IMPACT_SQL = f"""
WITH halves AS (
  SELECT year(transaction_date) AS year, bool_or(month(transaction_date) <= 6) AS early, bool_or(month(transaction_date) > 6) AS late
  FROM ({SALES_LINES_SQL}) WHERE amount > 0 AND customer_id IS NOT NULL GROUP BY year(transaction_date), customer_id),
figures AS (
  SELECT 'Stockout Rate' AS metric, month[:4]::INTEGER AS year, 100.0::DOUBLE * sum(stockouts) / sum(day_counts) AS figure
  FROM ({STOCKOUT_RATE_SQL}) GROUP BY ALL
  UNION ALL
  SELECT 'Customer Retention', year, 100.0::DOUBLE * count(*) FILTER (late) / count(*) FROM halves WHERE early GROUP BY year
  UNION ALL
  SELECT 'Forecast Accuracy', year(p.ds), 100 - avg(100 * abs(a.y - p.yhat) / a.y)
  FROM ({LATEST_PLANS_SQL}) p JOIN ({CATEGORY_DAILY_SERIES_SQL}) a ON a.category = p.category AND a.ds = p.ds GROUP BY year(p.ds)
  UNION ALL {_champions_sql(2023)} UNION ALL {_champions_sql(2024)}),
years AS (SELECT metric, max(figure) FILTER (year = 2023) AS before, max(figure) FILTER (year = 2024) AS after FROM figures GROUP BY metric)
SELECT *, 100.0::DOUBLE * (after - before) / nullif(before, 0) AS improvement_pct FROM years
"""
