"""Hand-worked cases: small inputs built here, expected values worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from salescope.functions.columns import round_half_even, whole_days_between
from salescope.operators import cleaning, evaluation, inventory, reports, rfm, series
from salescope.operators.quantiles import average_rank_pct, value_ranks

SALES_SCHEMA = (
    "transaction_id bigint, customer_id string, transaction_date timestamp_ntz, amount double, "
    "category string, product_id bigint, quantity int"
)


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def small(spark):
    rows = [
        (1, "C1", ts("2024-01-01"), 10.0),
        (1, "C1", ts("2024-01-01"), 10.0),
        (2, None, ts("2024-01-02"), 20.0),
        (3, "C2", None, 20.0),
        (4, "C2", ts("2024-01-03"), None),
        (5, "C2", ts("2024-01-03"), -5.0),
        (6, "C2", ts("2024-01-04"), 0.0),
        (7, "C2", ts("2024-01-06"), 20.0),
        (8, "C3", ts("2024-01-07"), 30.0),
        (9, "C1", ts("2024-01-31"), 40.0),
        (10, "C3", ts("2024-02-01"), 1000.0),
    ]
    full = [(i, c, d, a, "Home", 1000, 1) for i, c, d, a in rows]
    return spark.createDataFrame(full, SALES_SCHEMA)


def test_cleaning_audit(small):
    r = cleaning.cleaning_audit(small).collect()[0]
    assert (r.input_rows, r.duplicates_removed, r.missing_cells_removed, r.final_rows) == (11, 1, 3, 4)


def test_clean_keeps_expected_rows(small):
    kept = sorted(r.transaction_id for r in cleaning.clean_transactions(small).collect())
    assert kept == [1, 7, 8, 9]


def test_weekly_and_monthly_series(small):
    clean = cleaning.clean_transactions(small)
    weekly = sorted((r.ds, r.y) for r in series.resample(clean, "W").collect())
    assert weekly == [(dt.date(2024, 1, 7), 60.0), (dt.date(2024, 2, 4), 40.0)]
    monthly = [(r.ds, r.y) for r in series.resample(clean, "M").collect()]
    assert monthly == [(dt.date(2024, 1, 31), 100.0)]


def test_customer_summary_of_cleaned(small):
    got = {r.customer_id: r for r in reports.customer_summary(cleaning.clean_transactions(small)).collect()}
    assert got["C1"].std_order_value == pytest.approx(21.213203, abs=1e-6)
    assert got["C1"].customer_lifetime_days == 30
    assert got["C2"].std_order_value is None and got["C2"].customer_lifetime_days == 0
    assert got["C3"].customer_lifetime_days == 0


def test_rfm_of_cleaned(small):
    seg = rfm.rfm_segmentation(cleaning.clean_transactions(small))
    got = {r.customer_id: (r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score, r.customer_segment) for r in seg.collect()}
    assert got == {
        "C1": (0, 2, 50.0, 5, 5, 5, "Champions"),
        "C2": (25, 1, 20.0, 1, 3, 1, "At Risk"),
        "C3": (24, 1, 30.0, 3, 3, 3, "Need Attention"),
    }


def test_calendar_columns(spark):
    df = spark.createDataFrame(
        [(1, "C", ts("2023-01-01"), 1.0, "x", 1, 1), (2, "C", ts("2024-12-30 13:00"), 1.0, "x", 1, 1),
         (3, "C", None, 1.0, "x", 1, 1)],
        SALES_SCHEMA,
    )
    got = {r.transaction_id: r for r in cleaning.temporal_features(df).collect()}
    a = got[1]
    assert (a.day_of_week, a.day_name, a.week, a.year, a.is_weekend, a.is_month_start, a.is_month_end) == (
        6, "Sunday", 52, 2023, 1, 1, 0)
    assert (got[2].week, got[2].year, got[2].is_month_end) == (1, 2024, 0)
    n = got[3]
    assert n.year is None and n.day_name is None and (n.is_weekend, n.is_month_start, n.is_month_end) == (0, 0, 0)


def test_whole_days_and_rounding(spark):
    r = spark.range(1).select(
        whole_days_between(F.lit("2024-01-01 23:00:00").cast("timestamp_ntz"),
                           F.lit("2024-01-02 01:00:00").cast("timestamp_ntz")).alias("d"),
        round_half_even(F.lit(0.25), 1).alias("a"),
        round_half_even(F.lit(1.015), 2).alias("b"),
        round_half_even(F.lit(0.545), 2).alias("c"),
    ).collect()[0]
    assert (r.d, r.a, r.b, r.c) == (0, 0.2, 1.01, 0.55)


def test_identical_customers_score_five(spark):
    m = spark.createDataFrame([(f"C{i}", 3, 2, 10.0) for i in range(5)],
                              "customer_id string, recency bigint, frequency bigint, monetary double")
    scores = rfm.rfm_scores(m).collect()
    assert {(r.r_score, r.f_score, r.m_score) for r in scores} == {(5, 5, 5)}


def test_segment_grid(spark):
    codes = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "r_score int, f_score int")
    got = {(r.r_score, r.f_score): r.seg for r in codes.select("*", rfm.segment_label(F.col("r_score"), F.col("f_score")).alias("seg")).collect()}
    grid = {
        5: ["New Customers", "Potential Loyalists", "Potential Loyalists", "Champions", "Champions"],
        4: ["Promising", "Potential Loyalists", "Potential Loyalists", "Loyal Customers", "Loyal Customers"],
        3: ["About to Sleep", "About to Sleep", "Need Attention", "Loyal Customers", "Loyal Customers"],
        2: ["Hibernating", "Hibernating", "At Risk", "At Risk", "Cannot Lose"],
        1: ["Hibernating", "Hibernating", "At Risk", "At Risk", "Cannot Lose"],
    }
    for r in range(1, 6):
        for f in range(1, 6):
            assert got[(r, f)] == grid[r][f - 1]


def test_average_rank(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,)], "v double")
    got = sorted((r.v, r.p) for r in value_ranks(df, "v").select("v", average_rank_pct().alias("p")).collect())
    assert got == [(1.0, 0.25), (2.0, 0.625), (3.0, 1.0)]


def test_centred_zscore(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(7)]
    s = spark.createDataFrame(list(zip(days, [10.0, 10.0, 10.0, 100.0, 10.0, 10.0, 10.0])), "ds date, y double")
    for thr, flagged in ((2.0, True), (2.5, False)):
        rows = {r.ds: r for r in series.detect_anomalies(s, threshold=thr).collect()}
        mid = rows[days[3]]
        assert mid.rolling_mean == pytest.approx(22.857143, abs=1e-6)
        assert mid.rolling_std == pytest.approx(34.016803, abs=1e-6)
        assert mid.z_score == pytest.approx(2.267787, abs=1e-6)
        assert mid.is_anomaly is flagged
        others = [rows[d] for d in days if d != days[3]]
        assert all(r.z_score is None and r.is_anomaly is False for r in others)
    flat = spark.createDataFrame([(d, 5.0) for d in days], "ds date, y double")
    mid = [r for r in series.detect_anomalies(flat).collect() if r.ds == days[3]][0]
    assert mid.z_score is None and mid.is_anomaly is False


def test_monthly_future_dates(spark):
    s = spark.createDataFrame([(dt.date(2024, 1, 31), 1.0), (dt.date(2024, 2, 29), 2.0)], "ds date, y double")
    fut = sorted(r.ds for r in series.future_dates(s, 3, "M").collect() if r.is_future)
    assert fut == [dt.date(2024, 3, 31), dt.date(2024, 4, 30), dt.date(2024, 5, 31)]


def test_backtest_cutoffs(spark):
    start = dt.date(2023, 1, 1)
    s = spark.createDataFrame([(start + dt.timedelta(days=i), 1.0) for i in range(731)], "ds date, y double")
    folds = series.backtest_folds(s)
    cutoffs = sorted({r.cutoff for r in folds.collect()})
    assert cutoffs == [dt.date(2024, 3, 6), dt.date(2024, 6, 4), dt.date(2024, 9, 2), dt.date(2024, 12, 1)]
    per = {r.cutoff: (r.n, r.train_rows) for r in folds.groupBy("cutoff").agg(F.count("*").alias("n"), F.max("train_rows").alias("train_rows")).collect()}
    assert per[dt.date(2024, 12, 1)] == (30, 731 - 30)
    assert per[dt.date(2024, 3, 6)] == (30, 431)


def test_forecast_accuracy_examples(spark):
    pairs = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0), (300.0, 300.0), (None, 50.0)], "y double, yhat double")
    r = evaluation.forecast_accuracy(pairs).collect()[0]
    assert (r.MAE, r.MAPE, r.RMSE, r.R2, r.Accuracy) == pytest.approx((10.0, 6.666667, 12.909944, 0.975, 93.333333), abs=1e-6)
    r2 = evaluation.forecast_accuracy(spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "y double, yhat double")).collect()[0]
    assert r2.R2 == pytest.approx(-0.5)
    zero = evaluation.forecast_accuracy(spark.createDataFrame([(0.0, 1.0), (2.0, 2.0)], "y double, yhat double")).collect()[0]
    assert zero.MAPE is None and zero.Accuracy is None
    const = evaluation.forecast_accuracy(spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "y double, yhat double")).collect()[0]
    assert const.R2 is None


def test_inventory_examples(spark):
    f = spark.createDataFrame([(100.0, 120.0), (100.0, 90.0), (-10.0, 5.0), (100.0, None)], "yhat double, yhat_upper double")
    rows = inventory.inventory_recommendations(f).collect()
    assert rows[0].safety_stock == pytest.approx(518.567257, abs=1e-6)
    assert rows[0].reorder_point == pytest.approx(618.567257, abs=1e-6)
    assert rows[0].order_quantity == 3000.0
    assert [r.stock_status for r in rows] == ["Normal", "Critical", "Low", "Normal"]
    r99 = inventory.inventory_recommendations(f, service_level=0.99).collect()[0]
    assert r99.safety_stock == pytest.approx(436.548966, abs=1e-6)


def test_resolve_columns_errors(spark):
    ok = spark.createDataFrame([("C1", "I1", ts("2024-01-01"), 5.0)], "CustomerID string, InvoiceNo string, transaction_date timestamp_ntz, TotalPrice double")
    assert rfm.resolve_columns(ok).columns == ["customer_id", "transaction_id", "transaction_date", "amount"]
    for drop in ("CustomerID", "transaction_date", "TotalPrice"):
        with pytest.raises(ValueError):
            rfm.resolve_columns(ok.drop(drop))
    no_id = rfm.rfm_metrics(ok.drop("InvoiceNo").union(ok.drop("InvoiceNo"))).collect()[0]
    assert no_id.frequency == 2
