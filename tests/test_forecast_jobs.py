"""The forecasting jobs over small tables: which rows and days they return, their bounds, and the tables they write."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import cleaning, series
from salescope.plans import exports, forecasting
from salescope.sources.tables import read_transactions

FORECAST = ["ds", "yhat", "yhat_lower", "yhat_upper", "trend", "yearly", "weekly"]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def cleaned(spark, folder):
    return cleaning.clean_transactions(read_transactions(spark, folder)).cache()


def days_of(history, periods):
    """Training days and those that follow the last one."""
    last = max(history)
    return sorted(history) + [last + dt.timedelta(days=i) for i in range(1, periods + 1)]


def assert_bounds(rows):
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)


def test_demand_forecast_returns_advice_and_writes_its_tables(spark, folder, cleaned, tmp_path):
    advice = forecasting.demand_forecast(spark, folder, str(tmp_path))
    assert advice.columns == [*FORECAST, "safety_stock", "reorder_point", "order_quantity", "stock_status"]
    rows = sorted(advice.collect())
    history = [r.ds for r in series.resample(cleaned, "D").collect()]
    assert [r.ds for r in rows] == days_of(history, 180)
    assert_bounds(rows)
    for r in rows:
        assert r.reorder_point == pytest.approx(r.yhat + r.yhat * 7 * 1.96 / 7**0.5) and r.order_quantity == pytest.approx(30 * r.yhat)
        assert r.stock_status == ("Low" if r.yhat < 0 else "Normal")
    read = {name: spark.read.parquet(str(tmp_path / name)) for name in ("forecast", "inventory_recommendations", "model", "accuracy")}
    assert read["forecast"].count() == read["inventory_recommendations"].count() == len(rows)
    assert read["model"].count() == 1
    fitted = read["forecast"].join(series.resample(cleaned, "D"), "ds")
    wanted = fitted.agg(F.avg(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    assert read["accuracy"].first()["MAE"] == pytest.approx(wanted)


def test_each_category_is_forecast_as_if_alone(spark, folder, cleaned, tmp_path):
    rows = forecasting.category_demand_forecast(spark, folder, str(tmp_path)).collect()
    assert_bounds(rows)
    daily = series.resample(cleaned, "D", keys=["category"]).where("category IS NOT NULL")
    history = {}
    for r in daily.collect():
        history.setdefault(r.category, []).append(r.ds)
    history = {c: days for c, days in history.items() if len(days) > 1}
    found = {c: sorted(r.ds for r in rows if r.category == c) for c in {r.category for r in rows}}
    assert found == {c: days_of(days, 90) for c, days in history.items()}
    assert spark.read.parquet(str(tmp_path / "model")).count() == len(history)
    name = min(history)
    alone = forecasting.forecast.forecast(daily.where(F.col("category") == name).select("ds", "y"), 90)
    alone = {r.ds: r.yhat for r in alone.collect()}
    assert all(r.yhat == pytest.approx(alone[r.ds]) for r in rows if r.category == name)


def test_every_product_with_two_days_is_forecast(spark, folder, tmp_path):
    found = forecasting.product_demand_forecast(spark, folder, str(tmp_path))
    daily = series.resample(read_transactions(spark, folder), "D", keys=["product_id"])
    wanted = {r.product_id: r.n + 90 for r in daily.groupBy("product_id").agg(F.count("*").alias("n")).where("n > 1").collect()}
    counts = found.groupBy("product_id").agg(F.count("*").alias("n"), F.count_if(F.expr("yhat_lower <= yhat AND yhat <= yhat_upper")).alias("ok"))
    assert {r.product_id: r.n for r in counts.collect() if r.n == r.ok} == wanted


@pytest.mark.parametrize("freq,step", [("D", 1), ("W", 7), ("M", None)])
def test_forecast_at_a_frequency(spark, folder, tmp_path, freq, step):
    rows = sorted(forecasting.forecast_at_frequency(spark, folder, freq, 36, str(tmp_path)).collect())
    history = sorted(r.ds for r in series.resample(read_transactions(spark, folder), freq).collect())
    assert_bounds(rows)
    assert [r.ds for r in rows[:-36]] == history
    future = [r.ds for r in rows[-36:]]
    if step:
        assert future == [history[-1] + dt.timedelta(days=step * i) for i in range(1, 37)]
    else:
        assert len(set(future)) == 36 and all((d + dt.timedelta(days=1)).day == 1 for d in future)
    summary = spark.read.parquet(str(tmp_path / "summary")).first()
    assert summary.future_periods == 36 and summary.total_future_yhat == pytest.approx(sum(r.yhat for r in rows[-36:]))


def test_backtest_reports_each_horizon(spark, folder):
    rows = sorted(forecasting.forecast_backtest(spark, folder).collect())
    horizons = [r.horizon for r in rows]
    assert horizons == sorted(set(horizons)) and 1 <= horizons[0] and horizons[-1] == 30
    for r in rows:
        assert r.mse == pytest.approx(r.rmse**2) and 0 <= r.mae <= r.rmse * 1.0000001 and 0 <= r.coverage <= 1
    with pytest.raises(ValueError):
        forecasting.forecast_at_frequency(spark, folder, periods=10)


def test_csv_export_replaces_the_last_one(spark, folder, cleaned, tmp_path):
    found = [sorted(map(tuple, exports.processed_csv_export(spark, folder, str(tmp_path)).collect())) for _ in range(2)]
    assert found[0] == found[1]
    sizes = {name: (n, columns) for name, n, columns in found[0]}
    assert list(sizes) == ["customer_summary", "daily_sales", "inventory_recommendations", "sales_forecast"]
    assert sizes["customer_summary"][0] == cleaned.select("customer_id").distinct().count()
    assert sizes["sales_forecast"] == (sizes["inventory_recommendations"][0], FORECAST)
    assert len(sizes["inventory_recommendations"][1]) == 11
