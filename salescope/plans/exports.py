"""The processed data as CSV files for tools that cannot read Parquet."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning, reports
from salescope.plans.forecasting import demand_forecast
from salescope.session import job_folder, materialize, run_together
from salescope.sources.csv import read_csv_text, write_csv
from salescope.sources.tables import read_transactions

#: The columns of a forecast; those of the inventory advice follow them.
FORECAST_COLUMNS = 7


def processed_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export customer summary, daily sales, sales forecast and inventory
    recommendations of the cleaned sales as CSV, one folder each under
    ``output_dir``, in place of earlier exports. The sales are cleaned once for all.

    Returns a row per data set with the number of records and the column names
    that its files have when read back.
    """
    out = output_dir or job_folder(spark, "processed_csv_export")
    cleaned = cleaning.clean_transactions(read_transactions(spark, data_dir))
    advice = demand_forecast(spark, data_dir, cleaned=cleaned)
    exports = {
        "customer_summary": reports.customer_summary(cleaned),
        "daily_sales": reports.daily_sales(cleaned),
        "sales_forecast": advice.select(*advice.columns[:FORECAST_COLUMNS]),
        "inventory_recommendations": advice,
    }

    def export(name: str) -> DataFrame:
        write_csv(exports[name], f"{out}/{name}")
        back = read_csv_text(spark, f"{out}/{name}")
        columns = F.array(*[F.lit(c) for c in back.columns])
        return back.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("dataset"), "row_count", columns.alias("column_names"))

    written = run_together([partial(export, name) for name in exports])
    return materialize(reduce(DataFrame.union, written), "csv_exports")
