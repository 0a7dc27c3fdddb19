"""The nightly job behind a dashboard: every table that its pages show."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import reports, rfm, series
from salescope.plans.forecasting import forecast_at_frequency
from salescope.session import job_folder, materialize, run_together, write_table
from salescope.sources.tables import read_transactions

#: The first of these columns that a table has is summed up as its control total.
TOTALS = ("total_sales", "num_transactions", "total_monetary", "monetary", "customer_count", "y")


def dashboard_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the tables of all four pages under ``output_dir``, replacing those of
    an earlier run, and return one row per table as read back: its page, name,
    number of rows and a control total. A random sample of customers has no total.

    Customers are segmented once for all tables of their page."""
    out = output_dir or job_folder(spark, "dashboard")
    sales = read_transactions(spark, data_dir)
    segments = materialize(rfm.rfm_segmentation(sales), "dashboard_segments")
    pages = {
        "Sales Overview": {
            "dataset_summary": reports.dataset_summary(sales),
            "sales_kpis": reports.sales_kpis(sales),
            "daily_sales": reports.daily_sales(sales),
            "monthly_sales": reports.monthly_sales(sales),
            "category_sales": reports.category_sales(sales),
            "category_transaction_share": reports.category_transaction_share(sales),
            "weekday_sales": reports.weekday_sales(sales),
        },
        "RFM Segmentation": {
            "segment_distribution": rfm.segment_distribution(segments),
            "segment_summary": rfm.segment_summary(segments),
            "rfm_score_histogram": rfm.rfm_score_histogram(segments),
            "sample_customers": rfm.sample_customers(segments),
            "top_customers": rfm.top_customers(segments),
        },
        "Demand Forecast": {
            "daily_series": series.resample(sales, "D"),
            "forecast_at_frequency": forecast_at_frequency(spark, data_dir),
        },
        "Category Analysis": {
            "distinct_categories": reports.distinct_categories(sales),
            "category_kpis": reports.category_kpis(sales),
            "category_performance": reports.category_performance(sales),
            "category_monthly_sales": reports.category_monthly_sales(sales),
        },
    }

    def refresh(page: str, name: str) -> DataFrame:
        back = write_table(pages[page][name], f"{out}/{name}")
        total = next((c for c in TOTALS if c in back.columns and name != "sample_customers"), None)
        amount = F.sum(total).cast("double") if total else F.lit(None).cast("double")
        row = back.agg(F.count("*").alias("row_count"), amount.alias("total"))
        return row.select(F.lit(page).alias("page"), F.lit(name).alias("dataset"), "row_count", "total")

    written = run_together([partial(refresh, page, name) for page, tables in pages.items() for name in tables])
    return materialize(reduce(DataFrame.union, written), "dashboard_tables")
