"""Sales report jobs over the ``transactions`` table as delivered (uncleaned)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import reports
from salescope.plans.sql_common import SALES_LINES_SQL, money_mean, money_total
from salescope.sources.tables import read_transactions


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per transaction timestamp value: total, mean, lines, customers."""
    return reports.daily_sales(read_transactions(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase summary."""
    return reports.customer_summary(read_transactions(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, customers, date range and total sales of the sales table."""
    return reports.dataset_summary(read_transactions(spark, data_dir))


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sales figures."""
    return reports.sales_kpis(read_transactions(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar month."""
    return reports.monthly_sales(read_transactions(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per category, largest first."""
    return reports.category_sales(read_transactions(spark, data_dir))


def category_transaction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per category and their share."""
    return reports.category_transaction_share(read_transactions(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean sales per weekday, Monday first."""
    return reports.weekday_sales(read_transactions(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct category values, null included."""
    return reports.distinct_categories(read_transactions(spark, data_dir))


def filter_category(spark: SparkSession, data_dir: str, category: str = "Home") -> DataFrame:
    """The sales lines of one category, spelled exactly so; all lines for ``All``."""
    return reports.filter_category(read_transactions(spark, data_dir), category)


def category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per category and for all categories."""
    return reports.category_kpis(read_transactions(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, mean and count of sales per category."""
    return reports.category_performance(read_transactions(spark, data_dir))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per month and category."""
    return reports.category_monthly_sales(read_transactions(spark, data_dir))


def approx_daily_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and approximate distinct customers per calendar day."""
    return reports.approx_daily_unique_customers(read_transactions(spark, data_dir))


DAILY_SALES_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT transaction_date,
       {money_total('amount')} AS total_sales,
       {money_mean('amount')} AS avg_transaction,
       count(amount) AS num_transactions,
       count(DISTINCT customer_id) AS unique_customers
FROM t WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT customer_id,
       min(transaction_date) AS first_purchase,
       max(transaction_date) AS last_purchase,
       count(transaction_date) AS purchase_count,
       {money_total('amount')} AS total_spent,
       {money_mean('amount')} AS avg_order_value,
       stddev_samp(amount) AS std_order_value,
       count(transaction_id) AS num_transactions,
       date_sub('day', min(transaction_date), max(transaction_date)) AS customer_lifetime_days
FROM t WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

DATASET_SUMMARY_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT count(*) AS total_transactions,
       count(DISTINCT customer_id) AS unique_customers,
       min(transaction_date) AS first_date,
       max(transaction_date) AS last_date,
       {money_total('amount')} AS total_sales
FROM t
"""

_KPI_COLUMNS = f"""
       {money_total('amount')} AS total_sales,
       {money_total('amount')} / 1000000.0::DOUBLE AS total_sales_millions,
       count(*) AS num_transactions,
       {money_mean('amount')} AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
"""

SALES_KPIS_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT {_KPI_COLUMNS} FROM t
"""

CATEGORY_KPIS_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT 'All' AS category, {_KPI_COLUMNS} FROM t
UNION ALL
SELECT category, {_KPI_COLUMNS} FROM t WHERE category IS NOT NULL GROUP BY category
"""

MONTHLY_SALES_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT strftime(transaction_date, '%Y-%m') AS month, {money_total('amount')} AS total_sales
FROM t WHERE transaction_date IS NOT NULL
GROUP BY 1
"""

CATEGORY_SALES_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT category, {money_total('amount')} AS total_sales
FROM t WHERE category IS NOT NULL
GROUP BY category
ORDER BY total_sales DESC, category
"""

CATEGORY_TRANSACTION_SHARE_SQL = """
WITH c AS (SELECT category, count(*) AS num_transactions
           FROM transactions WHERE category IS NOT NULL GROUP BY category)
SELECT category, num_transactions,
       100.0::DOUBLE * num_transactions / (SELECT sum(num_transactions) FROM c) AS share_pct
FROM c
"""

WEEKDAY_SALES_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT (isodow(transaction_date) - 1)::INTEGER AS day_of_week,
       dayname(transaction_date) AS day_name,
       {money_total('amount')} AS total_sales,
       {money_mean('amount')} AS avg_sales
FROM t WHERE transaction_date IS NOT NULL
GROUP BY 1, 2
ORDER BY day_of_week
"""

DISTINCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM transactions ORDER BY category NULLS LAST
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT category, {money_total('amount')} AS total_sales,
       {money_mean('amount')} AS avg_sales,
       count(amount) AS num_transactions
FROM t WHERE category IS NOT NULL
GROUP BY category
ORDER BY total_sales DESC, category
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH t AS ({SALES_LINES_SQL})
SELECT strftime(transaction_date, '%Y-%m') AS month, category,
       {money_total('amount')} AS total_sales
FROM t WHERE transaction_date IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 2
"""

FILTER_CATEGORY_SQL = "SELECT * FROM transactions WHERE category = 'Home'"
