"""Refunds and baskets when one customer or one invoice is spread over many tasks."""

import datetime as dt
import random
from itertools import combinations

import pytest

from salescope.operators import baskets, refunds

DAY = dt.datetime(2024, 1, 1)


@pytest.fixture
def many_slices(spark):
    """Small tables keep all their shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_refunds_find_sales_in_earlier_slices(spark, many_slices):
    rng = random.Random(1)
    rows = []
    for i in range(1500):
        # One customer holds most lines; refunds come in runs without a sale between them.
        customer = "walk-in" if rng.random() < 0.8 else rng.choice(["a", "b", None])
        at = None if rng.random() < 0.02 else DAY + dt.timedelta(hours=rng.randint(0, 400))
        amount = rng.choice([5.0, None, 0.0, -1.0]) if i % 500 < 20 else rng.choice([-1.0, -2.0])
        rows.append((i, customer, at, amount, 1 if customer == "walk-in" else rng.randint(1, 2)))
    rows += rows[:50]
    lines = spark.createDataFrame(rows, "transaction_id long, customer_id string, transaction_date timestamp_ntz, amount double, product_id long")
    found = {r.transaction_id: r for r in refunds.match_refunds(lines).collect()}
    wanted = [r for r in dict.fromkeys(rows) if (r[3] or 0) < 0]
    assert len(found) == len(wanted) == refunds.match_refunds(lines).count()
    for i, customer, at, _, product in wanted:
        sales = [
            (r[2], r[0]) for r in rows
            if (r[3] or 0) > 0 and customer and at and r[1] == customer and r[4] == product and r[2] and r[2] <= at
        ]
        last = max(sales, default=(None, None))
        assert (found[i].sale_date, found[i].sale_id) == last
        assert found[i].days_to_refund == ((at - last[0]).days if sales else None)
    assert refunds.match_refunds(lines.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [3, 256])
def test_all_pairs_of_large_baskets(spark, at_once):
    rng = random.Random(2)
    sold = {n: {f"p{rng.randint(0, 40)}" for _ in range(size)} for n, size in enumerate([1, 2, 3, 4, 6, 7, 60, 2, 2])}
    rows = [(str(n), p, 1) for n, products in sold.items() for p in products] * 2
    rows += [("0", "returned", -1), ("9", "returned", 0), ("1", None, 1)]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Quantity int")
    found = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(lines, products_at_once=at_once).collect()}
    together = {}
    for products in sold.values():
        for pair in combinations(sorted(products), 2):
            together[pair] = together.get(pair, 0) + 1
    assert {p: r.invoices_together for p, r in found.items()} == together
    (a, b), r = next(iter(found.items()))
    share = {p: sum(p in products for products in sold.values()) / len(sold) for p in (a, b)}
    assert r.lift == pytest.approx(together[a, b] / len(sold) / share[a] / share[b])
    assert baskets.products_bought_together(lines.limit(0)).count() == 0
