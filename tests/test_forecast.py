"""Forecaster checks on series built here with a known formula."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.operators import forecast, series

START = dt.date(2023, 1, 1)


def known_rows(key, noise_seed, days=731):
    rng = np.random.default_rng(noise_seed)
    rows = []
    for i in range(days):
        d = (START - dt.date(1970, 1, 1)).days + i
        trend = 1000 + 0.5 * i + max(i - 400, 0)
        season = 0.2 * math.sin(2 * math.pi * d / 365.25) + 0.1 * math.cos(2 * math.pi * d / 7) + 0.05 * math.sin(2 * math.pi * d / 30.5)
        curve = trend * (1 + season)
        rows.append((key, START + dt.timedelta(days=i), float(curve + rng.normal(0, 20)), curve))
    return rows


@pytest.fixture(scope="module")
def three(spark):
    rows = known_rows("a", 1) + known_rows("b", 2) + known_rows("c", 3)
    rows.append(("d", START, 5.0, 5.0))  # one day only: skipped
    rows.append((None, START, 5.0, 5.0))  # null key: skipped
    return spark.createDataFrame(rows, "k string, ds date, y double, curve double").cache()


def test_recovers_known_curve(three):
    models = forecast.fit_models(three.select("k", "ds", "y"), ["k"]).cache()
    assert sorted(r.k for r in models.collect()) == ["a", "b", "c"]
    pred = forecast.predict(models, three.select("k", "ds").where("k in ('a','b','c')"), ["k"])
    j = pred.join(three, ["k", "ds"])
    stats = j.groupBy("k").agg(
        F.avg(F.abs(F.col("yhat") - F.col("curve")) / F.col("curve")).alias("err"),
        F.avg(F.when((F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper")), 1.0).otherwise(0.0)).alias("cov"),
        F.sum(F.when((F.col("yhat_lower") <= F.col("yhat")) & (F.col("yhat") <= F.col("yhat_upper")), 0).otherwise(1)).alias("bad"),
    ).collect()
    for r in stats:
        assert r.err < 0.01 and 0.92 <= r.cov <= 0.98 and r.bad == 0


def test_grouped_fit_equals_separate_fit(three):
    together = {r.k: r for r in forecast.fit_models(three.select("k", "ds", "y").where("k in ('a','b')"), ["k"]).collect()}
    alone = forecast.fit_models(three.where("k = 'b'").select("ds", "y")).collect()[0]
    b = together["b"]
    assert b.beta == pytest.approx(alone.beta, rel=1e-9, abs=1e-12)
    assert (b.trend_slope, b.trend_offset, b.sigma) == pytest.approx((alone.trend_slope, alone.trend_offset, alone.sigma), rel=1e-9)


def test_future_rows_and_widening_interval(three):
    a = three.where("k = 'a'").select("ds", "y")
    fc = forecast.forecast(a, 90).orderBy("ds").collect()
    assert len(fc) == 731 + 90
    assert fc[-1].ds == START + dt.timedelta(days=730 + 90)
    width_last = fc[-1].yhat_upper - fc[-1].yhat_lower
    width_hist = fc[100].yhat_upper - fc[100].yhat_lower
    assert width_last > width_hist


def test_backtest_fold_ignores_later_data(three):
    a = three.where("k = 'a'").select("ds", "y")
    cutoff = dt.date(2024, 9, 2)
    changed = a.withColumn("y", F.when(F.col("ds") > F.lit(cutoff), F.col("y") * 3).otherwise(F.col("y")))

    def fold_prediction(s):
        train = series.fold_training_rows(s).where(F.col("cutoff") == F.lit(cutoff))
        models = forecast.fit_models(train, ["cutoff"])
        tests = series.backtest_folds(s).where(F.col("cutoff") == F.lit(cutoff)).select("cutoff", "ds")
        return {r.ds: r.yhat for r in forecast.predict(models, tests, ["cutoff"]).collect()}

    base, other = fold_prediction(a), fold_prediction(changed)
    assert base.keys() == other.keys() and len(base) == 30
    for d in base:
        assert base[d] == pytest.approx(other[d], rel=1e-12)


def test_additive_mode_and_weekly_frequency(spark, three):
    settings = forecast.ModelSettings(seasonality_mode="additive", yearly_seasonality=False)
    weekly = series.resample(
        three.where("k = 'a'").select(F.col("ds").cast("timestamp_ntz").alias("transaction_date"), F.col("y").alias("amount")), "W")
    fc = forecast.forecast(weekly, 10, "W", settings=settings).collect()
    fut = sorted(r.ds for r in fc)[-10:]
    assert all(d.weekday() == 6 for d in fut)
    assert all(r.yearly == 0.0 for r in fc)
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in fc)


def test_category_forecast_accuracy_pairs(spark):
    import os

    from salescope.plans.forecasting import category_forecast_accuracy
    from salescope.operators import cleaning
    from salescope.sources.tables import read_transactions

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    acc = {r.category: r for r in category_forecast_accuracy(spark, folder).collect()}
    days = {
        r.category: r.n
        for r in series.resample(cleaning.clean_transactions(read_transactions(spark, folder)), "D", keys=["category"])
        .groupBy("category").agg(F.count("*").alias("n")).collect()
        if r.n >= 2
    }
    assert {c: r.n_pairs for c, r in acc.items()} == days
    for r in acc.values():
        if r.MAPE is not None:
            assert r.Accuracy == pytest.approx(100 - r.MAPE)


@pytest.mark.parametrize("n", [10, 30, 66, 200])
def test_interval_covers_held_out_days_of_short_series(spark, n):
    draw = np.random.default_rng(n)
    rows = [
        (k, START + dt.timedelta(days=i), float(100 * draw.gamma(6, 1 / 6)))
        for k in range(40)
        for i in range(n + 90)
    ]
    sales = spark.createDataFrame(rows, "k int, ds date, y double")
    cut = START + dt.timedelta(days=n)
    models = forecast.fit_models(sales.where(F.col("ds") < F.lit(cut)), ["k"])
    held_out = sales.where(F.col("ds") >= F.lit(cut))
    both = forecast.predict(models, held_out.select("k", "ds"), ["k"]).join(held_out, ["k", "ds"])
    covered = both.agg(F.avg(F.expr("y BETWEEN yhat_lower AND yhat_upper").cast("double"))).first()[0]
    assert 0.85 <= covered <= 0.99


def test_monthly_forecast_stays_near_the_history():
    draw = np.random.default_rng(2)
    days = 19000 + (np.arange(24) * 30.44).astype(int)
    sales = 3000 * draw.gamma(60, 1 / 60, 24)
    model = forecast.fit_series(days, sales)
    ahead = 19000 + (np.arange(24, 36) * 30.44).astype(int)
    t = (ahead - model["t0"]) / model["t_span"]
    hinges = np.maximum(t[:, None] - np.array(model["changepoints"]), 0) @ np.array(model["deltas"])
    trend = model["trend_offset"] + model["trend_slope"] * t + hinges
    yhat = trend * (1 + forecast.fourier_matrix(ahead, forecast.ModelSettings()) @ np.array(model["beta"])) * model["y_scale"]
    assert np.all(np.abs(yhat / sales.mean() - 1) < 0.5)
