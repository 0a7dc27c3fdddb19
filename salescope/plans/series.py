"""Revenue series jobs over the ``transactions`` table as delivered."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import series
from salescope.plans.sql_common import SALES_LINES_SQL, money_total
from salescope.sources.tables import read_transactions


log = logging.getLogger(__name__)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.resample(read_transactions(spark, data_dir), "D")


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar day, days with a positive sum only."""
    return _daily(spark, data_dir)


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per Monday-Sunday week, labelled by the closing Sunday."""
    return series.resample(read_transactions(spark, data_dir), "W")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, labelled by the month's last day."""
    return series.resample(read_transactions(spark, data_dir), "M")


def category_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily revenue series per category, as one long table."""
    return series.resample(read_transactions(spark, data_dir), "D", keys=["category"])


def product_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily revenue series per product, as one long table."""
    return series.resample(read_transactions(spark, data_dir), "D", keys=["product_id"])


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual days of the daily revenue series by centred 7-row z-score."""
    return series.detect_anomalies(_daily(spark, data_dir))


def category_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual days of every category's daily series at once."""
    cat = series.resample(read_transactions(spark, data_dir), "D", keys=["category"])
    return series.detect_anomalies(cat, keys=["category"])


def sales_anomalies_threshold_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the daily series with a z-score above 2, which a 7-row window can
    reach; logs how many there are and their share of all days."""
    flagged = series.detect_anomalies(_daily(spark, data_dir), threshold=2.0)
    rate = series.anomaly_rate(flagged).first()
    log.info("%d of %d days are anomalies (%.2f%%)", rate.anomalies, rate.series_days, rate.anomaly_pct or 0.0)
    return flagged


def category_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days of every category have a z-score above 2, and their share."""
    daily = category_daily_series(spark, data_dir)
    return series.anomaly_rate(series.detect_anomalies(daily, keys=["category"], threshold=2.0), ["category"])


def anomaly_free_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series without its flagged days, as fed to the forecaster."""
    return series.remove_anomalies(series.detect_anomalies(_daily(spark, data_dir)))


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training days of the daily series plus the 180 following days."""
    return series.future_dates(_daily(spark, data_dir), periods=180, freq="D")


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly, weekly and monthly Fourier terms of every training and forecast day."""
    days = series.future_dates(_daily(spark, data_dir), periods=180, freq="D").select("ds")
    return series.seasonal_features(days)


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin folds of the daily series (horizon 30, period 90, initial 365)."""
    return series.backtest_folds(_daily(spark, data_dir))


# ---- reference SQL -------------------------------------------------------


def series_sql(bucket: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    cond = f" AND {keys} IS NOT NULL" if keys else ""
    return f"""
SELECT {k}{bucket} AS ds, sum(amount::DECIMAL(18,2))::DOUBLE AS y
FROM ({SALES_LINES_SQL}) t
WHERE transaction_date IS NOT NULL{cond}
GROUP BY ALL
HAVING sum(amount::DECIMAL(18,2))::DOUBLE > 0
"""


DAILY_SERIES_SQL = series_sql("transaction_date::DATE")
WEEKLY_SERIES_SQL = series_sql("(transaction_date::DATE + (7 - isodow(transaction_date))::INTEGER)")
MONTHLY_SERIES_SQL = series_sql("last_day(transaction_date::DATE)")
CATEGORY_DAILY_SERIES_SQL = series_sql("transaction_date::DATE", "category")
PRODUCT_DAILY_SERIES_SQL = series_sql("transaction_date::DATE", "product_id")


def anomalies_sql(series_query: str, keys: str = "", threshold: float = 2.5) -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    k = f"{keys}, " if keys else ""
    return f"""
WITH s AS ({series_query}),
r AS (
  SELECT {k}ds, y,
         CASE WHEN count(*) OVER w = 7 THEN avg(y) OVER w END AS rolling_mean,
         CASE WHEN count(*) OVER w = 7 THEN stddev_samp(y) OVER w END AS rolling_std
  FROM s
  WINDOW w AS ({part}ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING))
SELECT {k}ds, y, rolling_mean, rolling_std,
       CASE WHEN rolling_std <> 0 THEN abs(y - rolling_mean) / rolling_std END AS z_score,
       coalesce(CASE WHEN rolling_std <> 0 THEN abs(y - rolling_mean) / rolling_std END > {threshold}, false) AS is_anomaly
FROM r
"""


SALES_ANOMALIES_SQL = anomalies_sql(DAILY_SERIES_SQL)
CATEGORY_SALES_ANOMALIES_SQL = anomalies_sql(CATEGORY_DAILY_SERIES_SQL, "category")
SALES_ANOMALIES_THRESHOLD_2_SQL = anomalies_sql(DAILY_SERIES_SQL, threshold=2.0)
CATEGORY_ANOMALY_RATE_SQL = f"""
SELECT category, count(*) AS series_days, count(*) FILTER (is_anomaly) AS anomalies,
       100.0::DOUBLE * count(*) FILTER (is_anomaly) / count(*) AS anomaly_pct
FROM ({anomalies_sql(CATEGORY_DAILY_SERIES_SQL, "category", 2.0)}) GROUP BY category
"""
ANOMALY_FREE_DAILY_SERIES_SQL = f"SELECT ds, y FROM ({SALES_ANOMALIES_SQL}) WHERE NOT is_anomaly"

FUTURE_DATES_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL})
SELECT ds, false AS is_future FROM s
UNION ALL
SELECT (SELECT max(ds) FROM s) + i::INTEGER AS ds, true AS is_future FROM range(1, 181) r(i)
WHERE EXISTS (SELECT * FROM s)
"""


def _fourier_sql(period: float, order: int) -> str:
    terms = []
    for n in range(1, order + 1):
        angle = f"(d::DOUBLE * {2.0 * math.pi * n!r}::DOUBLE / {float(period)!r}::DOUBLE)"
        terms += [f"sin({angle})", f"cos({angle})"]
    return "[" + ", ".join(terms) + "]"


SEASONAL_FEATURES_SQL = f"""
WITH d AS (SELECT ds, (ds - DATE '1970-01-01') AS d FROM ({FUTURE_DATES_SQL}))
SELECT ds, {_fourier_sql(365.25, 10)} AS yearly, {_fourier_sql(7.0, 3)} AS weekly,
       {_fourier_sql(30.5, 5)} AS monthly
FROM d
"""

BACKTEST_FOLDS_SQL = f"""
WITH s AS ({DAILY_SERIES_SQL}),
b AS (SELECT min(ds) AS mn, max(ds) AS mx FROM s),
c AS (SELECT (mx - 30 - 90 * i::INTEGER) AS cutoff FROM b, range(0, 100000) r(i)
      WHERE mx - 30 - 90 * i::INTEGER >= mn + 365)
SELECT c.cutoff, s.ds, s.y, (SELECT count(*) FROM s s2 WHERE s2.ds <= c.cutoff) AS train_rows
FROM c JOIN s ON s.ds > c.cutoff AND s.ds <= c.cutoff + 30
"""
