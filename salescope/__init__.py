"""salescope: retail sales analytics as Spark DataFrame jobs.

Cleaning, calendar features, sales reports, RFM customer segmentation,
anomaly flags, many-series demand forecasting with backtests, demand-plan
merging and inventory advice, raw feed ingestion and streaming rollups.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's DataFrame API; the ``plans`` package wires them into jobs that read
a folder of Parquet tables.
"""

__version__ = "0.1.0"
