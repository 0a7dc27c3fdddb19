"""Demand plan jobs: merge plan versions, advise inventory, compare with actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import demand_plans as dp
from salescope.operators import evaluation, inventory, series
from salescope.plans.series import CATEGORY_DAILY_SERIES_SQL
from salescope.session import job_folder, write_table
from salescope.sources.tables import read_demand_plans, read_transactions


def _actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.resample(read_transactions(spark, data_dir), "D", keys=["category"])


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.latest_plans(read_demand_plans(spark, data_dir))


def latest_demand_plans(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merged plan table: the latest issued version per category and day,
    written to ``output_dir`` (default: under the shared folder)."""
    out = output_dir or job_folder(spark, "latest_demand_plans")
    return write_table(_latest(spark, data_dir), out)


def demand_plan_inventory(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Safety stock, reorder point, order quantity and stock status of the
    current plan, written as the inventory recommendations table."""
    out = output_dir or job_folder(spark, "plan_inventory_recommendations")
    recs = inventory.inventory_recommendations(_latest(spark, data_dir)).select(
        "category", "ds", "yhat", "yhat_lower", "yhat_upper",
        "safety_stock", "reorder_point", "order_quantity", "stock_status",
    )
    return write_table(recs, out)


def demand_plan_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MAPE, RMSE, R2 and Accuracy of the current plan per category."""
    pairs = _latest(spark, data_dir).join(_actuals(spark, data_dir).select("category", "ds", "y"), ["category", "ds"])
    return evaluation.forecast_accuracy(pairs, "y", "yhat", keys=["category"])


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past plan rows with the actual sales of their day."""
    return dp.plan_vs_actual(_latest(spark, data_dir), _actuals(spark, data_dir))


def plan_next_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 30 planned days after the last actual day, per category."""
    return dp.plan_next_periods(_latest(spark, data_dir), _actuals(spark, data_dir))


def plan_forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future planned days, their mean and total, and the plan's date range."""
    return dp.plan_forecast_summary(_latest(spark, data_dir), _actuals(spark, data_dir))


def plan_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of every plan version by horizon, each issue acting as a cutoff."""
    pairs = dp.plan_actual_pairs(read_demand_plans(spark, data_dir), _actuals(spark, data_dir))
    return evaluation.horizon_metrics(pairs, keys=["category"], latest=["issued_at", "plan_id"])


# ---- reference SQL -------------------------------------------------------

LATEST_PLANS_SQL = """
SELECT plan_id, category, ds, issued_at,
       CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat,
       CASE WHEN isnan(yhat_lower) THEN NULL ELSE yhat_lower END AS yhat_lower,
       CASE WHEN isnan(yhat_upper) THEN NULL ELSE yhat_upper END AS yhat_upper
FROM demand_plans
QUALIFY row_number() OVER (PARTITION BY category, ds ORDER BY issued_at DESC, plan_id DESC) = 1
"""

LATEST_DEMAND_PLANS_SQL = LATEST_PLANS_SQL

DEMAND_PLAN_INVENTORY_SQL = f"""
SELECT category, ds, yhat, yhat_lower, yhat_upper,
       yhat * 7.0::DOUBLE * 1.96::DOUBLE / sqrt(7.0::DOUBLE) AS safety_stock,
       yhat + yhat * 7.0::DOUBLE * 1.96::DOUBLE / sqrt(7.0::DOUBLE) AS reorder_point,
       30.0::DOUBLE * yhat AS order_quantity,
       CASE WHEN yhat > yhat_upper THEN 'Critical' WHEN yhat > 1.2::DOUBLE * yhat THEN 'Low' ELSE 'Normal' END AS stock_status
FROM ({LATEST_PLANS_SQL})
"""

DEMAND_PLAN_ACCURACY_SQL = f"""
WITH a AS ({CATEGORY_DAILY_SERIES_SQL}),
l AS ({LATEST_PLANS_SQL}),
p AS (SELECT l.category, a.y, l.yhat FROM l JOIN a ON l.category = a.category AND l.ds = a.ds
      WHERE a.y IS NOT NULL AND l.yhat IS NOT NULL)
SELECT category, count(*) AS n_pairs,
       avg(abs(y - yhat)) AS MAE,
       CASE WHEN min(abs(y)) > 0 THEN 100.0::DOUBLE * avg(abs((y - yhat) / y)) END AS MAPE,
       sqrt(avg((y - yhat) * (y - yhat))) AS RMSE,
       CASE WHEN var_pop(y) > 0 THEN 1.0::DOUBLE - sum((y - yhat) * (y - yhat)) / (var_pop(y) * count(*)) END AS R2,
       100.0::DOUBLE - CASE WHEN min(abs(y)) > 0 THEN 100.0::DOUBLE * avg(abs((y - yhat) / y)) END AS Accuracy
FROM p GROUP BY category
"""

_LAST_ACTUAL_SQL = f"SELECT category, max(ds) AS last_actual FROM ({CATEGORY_DAILY_SERIES_SQL}) GROUP BY category"

PLAN_VS_ACTUAL_SQL = f"""
WITH a AS ({CATEGORY_DAILY_SERIES_SQL}), l AS ({LATEST_PLANS_SQL}), la AS ({_LAST_ACTUAL_SQL})
SELECT l.category, l.ds, l.yhat, l.yhat_lower, l.yhat_upper, a.y
FROM l JOIN la ON l.category = la.category AND l.ds <= la.last_actual
LEFT JOIN a ON l.category = a.category AND l.ds = a.ds
"""

PLAN_NEXT_PERIODS_SQL = f"""
WITH l AS ({LATEST_PLANS_SQL}), la AS ({_LAST_ACTUAL_SQL})
SELECT category, ds, yhat, yhat_lower, yhat_upper FROM (
  SELECT l.*, row_number() OVER (PARTITION BY l.category ORDER BY l.ds) AS rn
  FROM l LEFT JOIN la ON l.category = la.category
  WHERE la.last_actual IS NULL OR l.ds > la.last_actual)
WHERE rn <= 30
"""

PLAN_FORECAST_SUMMARY_SQL = f"""
WITH l AS ({LATEST_PLANS_SQL}), la AS ({_LAST_ACTUAL_SQL})
SELECT l.category,
       count(*) FILTER (WHERE la.last_actual IS NULL OR l.ds > la.last_actual) AS future_periods,
       avg(l.yhat) FILTER (WHERE la.last_actual IS NULL OR l.ds > la.last_actual) AS avg_future_yhat,
       coalesce(sum(l.yhat) FILTER (WHERE la.last_actual IS NULL OR l.ds > la.last_actual), 0)::DOUBLE AS total_future_yhat,
       count(*) AS total_rows, min(l.ds) AS first_ds, max(l.ds) AS last_ds
FROM l LEFT JOIN la ON l.category = la.category
GROUP BY l.category
"""

_ERRS = ("mse", "mae", "mape", "smape", "coverage")


def _smoothed(m: str) -> str:
    """Trailing-w mean of error ``m`` at horizon ``hj`` with partial horizon ``j``."""
    return f"((hj.x_{m} - j.x_{m} + (hj.w - (hj.c - j.c)) * j.s_{m} / j.cnt) / hj.w)"

PLAN_BACKTEST_METRICS_SQL = f"""
WITH a AS ({CATEGORY_DAILY_SERIES_SQL}),
pl AS (SELECT category, ds, issued_at, plan_id,
              CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat,
              CASE WHEN isnan(yhat_lower) THEN NULL ELSE yhat_lower END AS yhat_lower,
              CASE WHEN isnan(yhat_upper) THEN NULL ELSE yhat_upper END AS yhat_upper FROM demand_plans),
p AS (SELECT pl.category, (pl.ds - pl.issued_at::DATE)::INTEGER AS horizon, issued_at, plan_id,
             (a.y - pl.yhat) * (a.y - pl.yhat) AS mse, abs(a.y - pl.yhat) AS mae,
             abs(a.y - pl.yhat) / abs(a.y) AS mape,
             2.0::DOUBLE * abs(a.y - pl.yhat) / (abs(a.y) + abs(pl.yhat)) AS smape,
             CASE WHEN pl.yhat_lower <= a.y AND a.y <= pl.yhat_upper THEN 1.0 ELSE 0.0 END::DOUBLE AS coverage
      FROM pl JOIN a ON pl.category = a.category AND pl.ds = a.ds WHERE pl.yhat IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY horizon, issued_at, plan_id) AS place FROM p),
h AS (SELECT category, horizon, count(*) AS cnt, {', '.join(f'sum({m}) AS s_{m}' for m in _ERRS)}
      FROM p GROUP BY category, horizon),
c AS (SELECT *, sum(cnt) OVER w AS c, sum(cnt) OVER w - cnt AS c_prev,
             {', '.join(f'sum(s_{m}) OVER w AS x_{m}' for m in _ERRS)},
             greatest(1, floor(0.1 * sum(cnt) OVER (PARTITION BY category)))::BIGINT AS w
      FROM h WINDOW w AS (PARTITION BY category ORDER BY horizon ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
hj AS (SELECT c1.*, (SELECT max(c2.horizon) FROM c c2 WHERE c2.category = c1.category
                       AND c2.horizon <= c1.horizon AND c2.c_prev <= c1.c - c1.w) AS jstar
       FROM c c1 WHERE c1.c >= c1.w)
SELECT hj.category, hj.horizon,
       {_smoothed('mse')} AS mse,
       sqrt({_smoothed('mse')}) AS rmse,
       {_smoothed('mae')} AS mae,
       {_smoothed('mape')} AS mape,
       (SELECT median(o.mape) FROM o WHERE o.category = hj.category AND o.place <= hj.c
          AND o.place > hj.c - greatest(hj.w, hj.cnt)) AS mdape,
       {_smoothed('smape')} AS smape,
       {_smoothed('coverage')} AS coverage
FROM hj JOIN c j ON j.category = hj.category AND j.horizon = hj.jstar
"""
