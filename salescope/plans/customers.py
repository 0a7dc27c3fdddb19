"""What customers do after a purchase: come back, return it, and buy other products with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import baskets, refunds, repeat_purchase, retention
from salescope.plans.sql_common import SALES_LINES_SQL
from salescope.session import job_folder, write_table
from salescope.sources import outputs
from salescope.sources.tables import read_invoice_lines, read_transactions


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund with the latest earlier purchase of that product by that customer."""
    return refunds.match_refunds(read_transactions(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on the same web-shop invoices."""
    return baskets.products_bought_together(read_invoice_lines(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first purchase and how many of them bought again in each later month."""
    return retention.retention_cohorts(read_transactions(spark, data_dir))


def repeat_purchase_prediction(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """How likely each customer is to buy again within 90 days. Keeps the scored
    customers, the fitted ``model`` and its ``log_loss`` under ``output_dir``."""
    out = output_dir or job_folder(spark, "repeat_purchase_prediction")
    scored, model = repeat_purchase.repeat_purchases(read_transactions(spark, data_dir))
    if model is not None:
        outputs.replace(spark, f"{out}/model", model.save)
    scored = write_table(scored, f"{out}/customers")
    write_table(repeat_purchase.log_loss(scored), f"{out}/log_loss")
    return scored


REFUND_MATCHING_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM ({SALES_LINES_SQL})),
refunds AS (SELECT row_number() OVER () AS n, * FROM lines WHERE amount < 0),
sales AS (SELECT * FROM lines WHERE amount > 0)
SELECT r.transaction_id, r.customer_id, r.product_id, r.transaction_date AS refund_date, r.amount AS refund_amount,
       s.transaction_id AS sale_id, s.transaction_date AS sale_date, s.amount AS sale_amount,
       floor(epoch(r.transaction_date - s.transaction_date) / 86400)::BIGINT AS days_to_refund
FROM refunds r
LEFT JOIN sales s ON s.customer_id = r.customer_id AND s.product_id = r.product_id AND s.transaction_date <= r.transaction_date
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY s.transaction_date DESC, s.transaction_id DESC) = 1
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines WHERE Quantity > 0),
n AS (SELECT count(DISTINCT InvoiceNo)::DOUBLE AS n FROM b),
c AS (SELECT StockCode, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.StockCode AS product_a, y.StockCode AS product_b, count(*) AS invoices_together
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode GROUP BY ALL)
SELECT p.*, invoices_together / n.n AS support, invoices_together / a.n AS confidence_a_to_b,
       invoices_together / b.n AS confidence_b_to_a, (invoices_together / n.n) / ((a.n / n.n) * (b.n / n.n)) AS lift
FROM p JOIN c a ON a.StockCode = product_a JOIN c b ON b.StockCode = product_b, n
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month FROM ({SALES_LINES_SQL})
  WHERE amount > 0 AND customer_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first FROM m),
a AS (SELECT first, date_diff('month', first, month)::INTEGER AS months_since, count(*) AS active FROM f GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS cohort_month, months_since,
       max(active) FILTER (months_since = 0) OVER (PARTITION BY first) AS cohort_customers, active AS active_customers,
       100.0::DOUBLE * active / max(active) FILTER (months_since = 0) OVER (PARTITION BY first) AS retention_pct
FROM a
"""
