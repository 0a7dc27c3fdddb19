"""Demand forecasting jobs: fit per series in parallel, forecast, backtest,
and turn forecasts into inventory advice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning, evaluation, forecast, inventory, series
from salescope.session import job_folder, materialize, write_table
from salescope.sources.tables import read_transactions

FORECAST_PERIODS = 180
CATEGORY_PERIODS = 90


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: the demand model fitted to every category's daily revenue."""
    cat = series.resample(read_transactions(spark, data_dir), "D", keys=["category"])
    return forecast.fit_models(cat, keys=["category"])


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: int = FORECAST_PERIODS,
    anomaly_threshold: float = 2.5,
    cleaned: DataFrame | None = None,
) -> DataFrame:
    """Forecast job over cleaned sales: daily series, anomalous days removed,
    fit, forecast ``periods`` days, in-sample accuracy and inventory advice.

    Writes ``model``, ``forecast``, ``inventory_recommendations`` and
    ``accuracy`` (in-sample: measured on the training days) under
    ``output_dir`` and returns the inventory recommendations. A job that has the
    cleaned sales already passes them as ``cleaned``.
    """
    out = output_dir or job_folder(spark, "demand_forecast")
    if cleaned is None:
        cleaned = cleaning.clean_transactions(read_transactions(spark, data_dir))
    daily = series.resample(cleaned, "D")
    training = write_table(
        series.remove_anomalies(series.detect_anomalies(daily, threshold=anomaly_threshold)),
        f"{out}/training_series",
    )
    models = write_table(forecast.fit_models(training), f"{out}/model")
    fc = write_table(forecast.forecast(training, periods, models=models), f"{out}/forecast")
    in_sample = fc.join(training, "ds", "left")
    write_table(evaluation.forecast_accuracy(in_sample, "y", "yhat"), f"{out}/accuracy")
    return write_table(inventory.inventory_recommendations(fc), f"{out}/inventory_recommendations")


def category_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, periods: int = CATEGORY_PERIODS
) -> DataFrame:
    """Fit and forecast every category's daily revenue of cleaned sales in
    one job; keeps the model table (one row per category) under ``output_dir``."""
    out = output_dir or job_folder(spark, "category_demand_forecast")
    cat = series.resample(cleaning.clean_transactions(read_transactions(spark, data_dir)), "D", keys=["category"])
    cat = write_table(cat, f"{out}/series")
    models = write_table(forecast.fit_models(cat, keys=["category"]), f"{out}/model")
    return forecast.forecast(cat, periods, keys=["category"], models=models)


def category_forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """In-sample accuracy of the per-category model: every category's daily
    revenue of cleaned sales is fitted, predicted on its training days and
    scored with MAE, MAPE, RMSE, R2 and Accuracy per category."""
    out = output_dir or job_folder(spark, "category_forecast_accuracy")
    cat = series.resample(cleaning.clean_transactions(read_transactions(spark, data_dir)), "D", keys=["category"])
    cat = write_table(cat, f"{out}/series")
    models = write_table(forecast.fit_models(cat, keys=["category"]), f"{out}/model")
    fitted = forecast.predict(models, cat.select("category", "ds"), keys=["category"])
    pairs = fitted.join(cat, ["category", "ds"])
    return evaluation.forecast_accuracy(pairs, "y", "yhat", keys=["category"])


def product_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, periods: int = CATEGORY_PERIODS
) -> DataFrame:
    """Fit and forecast every product's daily revenue: thousands of series
    fitted in parallel, one model row each."""
    out = output_dir or job_folder(spark, "product_demand_forecast")
    prod = write_table(
        series.resample(read_transactions(spark, data_dir), "D", keys=["product_id"]), f"{out}/series"
    )
    models = write_table(forecast.fit_models(prod, keys=["product_id"]), f"{out}/model")
    return forecast.forecast(prod, periods, keys=["product_id"], models=models)


def forecast_at_frequency(
    spark: SparkSession,
    data_dir: str,
    freq: str = "D",
    periods: int = FORECAST_PERIODS,
    output_dir: str | None = None,
) -> DataFrame:
    """Resample raw sales daily (D), weekly (W, closing Sundays) or monthly
    (M, month ends), fit and forecast ``periods`` periods of that frequency.
    Writes a summary of the future periods (count, mean and total yhat)."""
    if not 30 <= periods <= 365:
        raise ValueError("periods must lie between 30 and 365")
    out = output_dir or job_folder(spark, f"forecast_at_frequency_{freq}")
    s = write_table(series.resample(read_transactions(spark, data_dir), freq), f"{out}/series")
    models = write_table(forecast.fit_models(s), f"{out}/model")
    fc = write_table(forecast.forecast(s, periods, freq, models=models), f"{out}/forecast")
    last = s.agg(F.max("ds").alias("_last"))
    future = fc.crossJoin(F.broadcast(last)).where(F.col("ds") > F.col("_last"))
    write_table(
        future.agg(
            F.count(F.lit(1)).alias("future_periods"),
            F.avg("yhat").alias("avg_future_yhat"),
            F.coalesce(F.sum("yhat"), F.lit(0.0)).alias("total_future_yhat"),
        ),
        f"{out}/summary",
    )
    return fc


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 30,
    period: int = 90,
    initial: int = 365,
) -> DataFrame:
    """Refit the model at every rolling-origin cutoff of the daily series,
    forecast the fold's test days and report error metrics by horizon (days
    after the cutoff), smoothed over the trailing 10% of the pairs."""
    daily = materialize(series.resample(read_transactions(spark, data_dir), "D"), "daily_series")
    train = series.fold_training_rows(daily, horizon, period, initial)
    models = materialize(forecast.fit_models(train, keys=["cutoff"]), "backtest_models")
    tests = series.backtest_folds(daily, horizon, period, initial).select("cutoff", "ds", "y")
    pred = forecast.predict(models, tests.select("cutoff", "ds"), keys=["cutoff"])
    pairs = pred.join(tests, ["cutoff", "ds"]).withColumn("horizon", F.datediff("ds", "cutoff"))
    return evaluation.horizon_metrics(pairs, latest=["cutoff"])
