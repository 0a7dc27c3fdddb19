"""The ledger job: shop exports, point-of-sale feed and web shop together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import ledger
from salescope.plans.feed import FEED_UPSERT_SQL, feed_upsert
from salescope.session import job_folder, write_table
from salescope.sources.tables import read_invoice_lines


def sales_ledger(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the sales table up to date with the feed, merge it with the web shop's
    invoice lines and write the ledger to ``output_dir``, replacing an earlier one."""
    merged = ledger.sales_ledger(feed_upsert(spark, data_dir), read_invoice_lines(spark, data_dir))
    return write_table(merged, output_dir or job_folder(spark, "sales_ledger"))


SALES_LEDGER_SQL = f"""
WITH shop AS ({FEED_UPSERT_SQL}),
web AS (SELECT DISTINCT InvoiceNo, StockCode, Quantity, CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
               CASE WHEN isnan(TotalPrice) THEN NULL ELSE TotalPrice END AS TotalPrice, CustomerID, transaction_date FROM invoice_lines),
counts AS (SELECT product_id, trim(category, ' ') AS category, count(*) AS n FROM shop
           WHERE product_id IS NOT NULL AND trim(category, ' ') <> '' GROUP BY ALL),
kinds AS (SELECT product_id, category FROM counts
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, category) = 1),
merged AS (
  SELECT 'shop' AS channel, transaction_id::VARCHAR AS sale_ref, customer_id, transaction_date AS sold_at, product_id, quantity, amount FROM shop
  UNION ALL
  SELECT 'web', InvoiceNo, CustomerID, transaction_date, TRY_CAST(nullif(regexp_extract(StockCode, '^SKU-([0-9]+)$', 1), '') AS BIGINT),
         Quantity, TotalPrice FROM web)
SELECT channel, sale_ref, nullif(upper(trim(customer_id, ' ')), '') AS customer_id, sold_at, product_id, category, quantity, amount
FROM merged LEFT JOIN kinds USING (product_id)
"""
