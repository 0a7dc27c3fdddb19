"""Jobs that predict, replay or refresh, over small made-up tables and the smallest folder."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from salescope.operators.ledger import sales_ledger
from salescope.operators.repeat_purchase import log_loss, repeat_purchases
from salescope.operators.replay import reorder_policy_replay

START = dt.datetime(2023, 1, 1)
SALES = "transaction_id long, customer_id string, transaction_date timestamp_ntz, amount double, product_id long, quantity int"


def plain_replay(units, first, last):
    """One product: units by day number."""

    def recent(day):
        return sum(units.get(d, 0) for d in range(day - 29, day + 1))

    stock, ordered = recent(first + 29), {}
    asked = served = lost = 0
    for day in range(first + 30, last + 1):
        stock += ordered.get(day - 7, 0)
        sold = min(stock, units.get(day, 0))
        asked, served, lost = asked + units.get(day, 0), served + sold, lost + (sold < units.get(day, 0))
        stock -= sold
        on_order = sum(n for d, n in ordered.items() if d > day - 7)
        u = recent(day)
        if u > 0 and stock + on_order <= u / 30 * (1 + 7 * 1.96 / math.sqrt(7)):
            ordered[day] = u
    return asked, served, len(ordered), lost


def test_replay_equals_plain_version(spark):
    rng = random.Random(4)
    units = {1: {d: 1 for d in range(70)}, 2: {0: 5}, 3: {}}
    units |= {p: {d: rng.randint(1, 30) for d in range(120) if rng.random() < p / 20} for p in range(4, 20)}
    units[1][119] = 1
    rows = [(p * 1000 + d, None, START + dt.timedelta(days=d, hours=9), 2.0, p, n) for p, days in units.items() for d, n in days.items()]
    rows += [(9, None, START, -1.0, 2, 5), (10, None, None, 1.0, 2, 5), (11, None, START, 1.0, 3, None), rows[0]]
    found = {r.product_id: tuple(r)[1:] for r in reorder_policy_replay(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {p: plain_replay(days, 0, 119) for p, days in units.items()}
    steady = spark.createDataFrame([(d, None, START + dt.timedelta(days=d), 1.0, 1, 1) for d in range(70)], SALES)
    assert tuple(reorder_policy_replay(steady).first()) == (1, 40, 40, 1, 0)
    assert tuple(reorder_policy_replay(steady.where("transaction_id < 5")).first()) == (1, 0, 0, 0, 0)
    assert reorder_policy_replay(steady.limit(0)).count() == 0


def test_later_purchases_do_not_change_the_prediction(spark):
    rng = random.Random(5)
    rows = []
    for c in range(400):
        often = rng.uniform(0.002, 0.08)
        rows += [(len(rows), f"c{c}", START + dt.timedelta(days=d), 10.0, 1, 1) for d in range(400) if rng.random() < often]
    rows.append((-1, "last", START + dt.timedelta(days=400), 1.0, 1, 1))
    sales = spark.createDataFrame(rows, SALES)
    scored, model = repeat_purchases(sales)
    found = {r.customer_id: r for r in scored.collect()}
    cut = START + dt.timedelta(days=311)
    known = {r[1] for r in rows if r[2] < cut}
    assert set(found) == known and all(r.bought_again == any(x[1] == c and x[2] >= cut for x in rows) for c, r in found.items())
    loss = log_loss(scored).first()
    assert model is not None and loss.log_loss < 0.9 * loss.log_loss_of_mean and loss.customers == len(known)

    fewer = sales.where((F.col("transaction_date") < F.lit(cut)) | (F.col("transaction_id") < 0))
    again = {r.customer_id: r.buy_probability for r in repeat_purchases(fewer)[0].collect()}
    assert again == pytest.approx({c: r.buy_probability for c, r in found.items()})
    assert repeat_purchases(sales.limit(0))[0].count() == 0


def test_ledger_takes_the_category_of_the_product(spark):
    shop = spark.createDataFrame(
        [(1, " cust1 ", START, 1.0, " Home", 7, 1), (2, "  ", START, -1.0, "home", 7, 1), (3, None, None, None, "", 8, None),
         (4, "é", START, 1.0, "Home ", 7, 1), (5, "x", START, 1.0, "b", 9, 1), (6, "x", START, 1.0, "B", 9, 1)],
        "transaction_id long, customer_id string, transaction_date timestamp_ntz, amount double, category string, product_id long, quantity int",
    )
    lines = [("10", "SKU-00007", 1, 2.0, 2.0, "cust1", START)] * 2 + [("C11", "GIFT", -1, float("nan"), None, " ", START)]
    web = spark.createDataFrame(
        lines, "InvoiceNo string, StockCode string, Quantity int, UnitPrice double, TotalPrice double, CustomerID string, transaction_date timestamp_ntz"
    )
    found = {(r.channel, r.sale_ref): (r.customer_id, r.product_id, r.category, r.amount) for r in sales_ledger(shop, web).collect()}
    assert found == {
        ("shop", "1"): ("CUST1", 7, "Home", 1.0), ("shop", "2"): (None, 7, "Home", -1.0), ("shop", "3"): (None, 8, None, None),
        ("shop", "4"): ("É", 7, "Home", 1.0), ("shop", "5"): ("X", 9, "B", 1.0), ("shop", "6"): ("X", 9, "B", 1.0),
        ("web", "10"): ("CUST1", 7, "Home", 2.0), ("web", "C11"): (None, None, None, None),
    }


def test_ledger_does_not_shuffle_the_sales_by_product(spark):
    shop = spark.createDataFrame(
        [(1, "A", None, 1, 1, 2.0, "Home")],
        "transaction_id bigint, customer_id string, transaction_date timestamp_ntz, product_id bigint, quantity int, amount double, category string",
    )
    web = spark.createDataFrame(
        [("7", "SKU-00001", 1, 2.0, 2.0, "B", None)],
        "InvoiceNo string, StockCode string, Quantity int, UnitPrice double, TotalPrice double, CustomerID string, transaction_date timestamp_ntz",
    )
    merged = sales_ledger(shop, web)
    assert "hashpartitioning(product_id" not in merged._jdf.queryExecution().executedPlan().toString()
    assert [r.category for r in merged.collect()] == ["Home", "Home"]


def test_dashboard_tables_equal_their_jobs(spark, tmp_path):
    from salescope.plans import dashboard, reports, rfm

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    runs = [{r.dataset: tuple(r) for r in dashboard.dashboard_refresh(spark, folder, str(tmp_path)).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 18
    for job in (reports.category_kpis, reports.monthly_sales, rfm.segment_summary, rfm.rfm_score_histogram, rfm.top_customers):
        wanted, stored = job(spark, folder), spark.read.parquet(str(tmp_path / job.__name__))
        assert stored.columns == wanted.columns
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, wanted.collect()))
        assert runs[0][job.__name__][2] == stored.count()
    assert runs[0]["sample_customers"][3] is None and runs[0]["distinct_categories"][3] is None
