"""Cleaning jobs over the ``transactions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import cleaning, reports
from salescope.plans.sql_common import SALES_LINES_SQL, money_total
from salescope.session import job_folder, write_table
from salescope.sources.tables import read_transactions


def transaction_etl(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Batch ETL: clean and enrich raw sales lines, write the cleaned table,
    the customer summary and the daily sales of the cleaned rows under
    ``output_dir`` (a rerun replaces the earlier outputs), and return the data set summary of the cleaned rows."""
    out = output_dir or job_folder(spark, "transaction_etl")
    enriched = cleaning.load_and_clean(read_transactions(spark, data_dir))
    cleaned = write_table(enriched, f"{out}/cleaned_transactions")
    write_table(reports.customer_summary(cleaned), f"{out}/customer_summary")
    write_table(reports.daily_sales(cleaned), f"{out}/daily_sales")
    return reports.dataset_summary(cleaned)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard four-step cleaning of raw sales lines."""
    return cleaning.clean_transactions(read_transactions(spark, data_dir))


def load_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales lines with the ten calendar columns."""
    return cleaning.load_and_clean(read_transactions(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sales line once."""
    return cleaning.drop_duplicate_rows(read_transactions(spark, data_dir))


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with a customer, a date and an amount."""
    return cleaning.drop_missing_required(read_transactions(spark, data_dir))


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with a strictly positive amount."""
    return cleaning.positive_amounts(read_transactions(spark, data_dir))


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines inside the exact factor-3 interquartile fences."""
    return cleaning.iqr_outlier_filter(read_transactions(spark, data_dir))


def approx_iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines inside factor-3 fences from sketched quartiles (rank error
    at most 0.01% of the amounts), for tables too large for exact quartiles."""
    return cleaning.iqr_outlier_filter(
        read_transactions(spark, data_dir), method="approx", relative_error=1e-4
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning step removed, as one row."""
    return cleaning.cleaning_audit(read_transactions(spark, data_dir))


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sales line with the ten calendar columns."""
    return cleaning.temporal_features(read_transactions(spark, data_dir))


# Cleaned sales lines: distinct rows, complete, positive, inside the fences.
CLEANED_LINES_SQL = f"""
WITH t AS ({SALES_LINES_SQL}),
d AS (SELECT DISTINCT * FROM t),
c AS (SELECT * FROM d WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL),
p AS (SELECT * FROM c WHERE amount > 0),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM p)
SELECT p.* FROM p, q
WHERE p.amount BETWEEN q.q1 - 3.0::DOUBLE * (q.q3 - q.q1) AND q.q3 + 3.0::DOUBLE * (q.q3 - q.q1)
"""

CLEAN_TRANSACTIONS_SQL = CLEANED_LINES_SQL


def calendar_select_sql(ts: str) -> str:
    """DuckDB expressions of the ten calendar columns of ``ts``."""
    return f"""
       year({ts})::INTEGER AS year, month({ts})::INTEGER AS month, day({ts})::INTEGER AS day,
       (isodow({ts}) - 1)::INTEGER AS day_of_week, dayname({ts}) AS day_name,
       weekofyear({ts})::INTEGER AS week, quarter({ts})::INTEGER AS quarter,
       CASE WHEN isodow({ts}) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN day({ts}) = 1 THEN 1 ELSE 0 END AS is_month_start,
       CASE WHEN {ts}::DATE = last_day({ts}::DATE) THEN 1 ELSE 0 END AS is_month_end"""


LOAD_AND_CLEAN_SQL = f"""
SELECT *, {calendar_select_sql('transaction_date')} FROM ({CLEANED_LINES_SQL})
"""

TEMPORAL_FEATURES_SQL = f"""
SELECT *, {calendar_select_sql('transaction_date')} FROM ({SALES_LINES_SQL})
"""

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT * FROM ({SALES_LINES_SQL})"

DROP_MISSING_REQUIRED_SQL = f"""
SELECT * FROM ({SALES_LINES_SQL})
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
"""

POSITIVE_AMOUNTS_SQL = f"SELECT * FROM ({SALES_LINES_SQL}) WHERE amount > 0"

IQR_OUTLIER_FILTER_SQL = f"""
WITH t AS ({SALES_LINES_SQL}),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM t)
SELECT t.* FROM t, q
WHERE t.amount BETWEEN q.q1 - 3.0::DOUBLE * (q.q3 - q.q1) AND q.q3 + 3.0::DOUBLE * (q.q3 - q.q1)
"""

_NULL_CELLS = " + ".join(
    f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
    for c in (
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        "category",
        "product_id",
        "quantity",
    )
)

CLEANING_AUDIT_SQL = f"""
WITH t AS ({SALES_LINES_SQL}),
d AS (SELECT DISTINCT * FROM t)
SELECT (SELECT count(*) FROM t) AS input_rows,
       (SELECT count(*) FROM t) - (SELECT count(*) FROM d) AS duplicates_removed,
       (SELECT coalesce(sum({_NULL_CELLS}), 0) FROM d
         WHERE customer_id IS NULL OR transaction_date IS NULL OR amount IS NULL)::BIGINT AS missing_cells_removed,
       (SELECT count(*) FROM ({CLEANED_LINES_SQL})) AS final_rows
"""

TRANSACTION_ETL_SQL = f"""
SELECT count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       {money_total('amount')} AS total_sales
FROM ({CLEANED_LINES_SQL})
"""
