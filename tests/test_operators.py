"""Operators without reference SQL, checked against brute-force versions,
round trips or their stated error bounds, on small rows built here."""

import datetime as dt
import gzip
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.operators import cleaning, evaluation, feed, reports, rfm
from salescope.operators.quantiles import approx_quantiles, exact_quantiles, value_ranks
from salescope.sources import csv as csv_io
from salescope.sources.synthetic import synthetic_transactions


def _np_quantile(values, p):
    v = sorted(values)
    rn = (len(v) - 1) * p
    k = math.floor(rn)
    k1 = min(k + 1, len(v) - 1)
    return v[k] + (v[k1] - v[k]) * (rn - k)


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_exact_quantiles_match_brute_force(spark, buckets):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 57, "c": 400}[g]
        for i in range(n):
            # a hot value holding a third of the rows, ties and a null
            v = 5.0 if i % 3 == 0 else round(rng.uniform(-50, 500), 2)
            rows.append((g, v))
        rows.append((g, None))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", probs, by=["g"], buckets=buckets).collect()}
    for g in ("a", "b", "c"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        for i, p in enumerate(probs):
            assert got[g][f"q{i}"] == pytest.approx(_np_quantile(vals, p), abs=1e-9)
    empty = exact_quantiles(df.where("v > 1e9"), "v", [0.5]).collect()
    assert len(empty) == 1 and empty[0].q0 is None


def test_value_ranks_match_brute_force(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = {r.v: (r.cnt, r.below, r.n) for r in value_ranks(df, "v", buckets=2).collect()}
    for v in set(vals):
        assert got[float(v)] == (vals.count(v), sum(1 for x in vals if x < v), len(vals))


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(3)
    vals = [rng.lognormvariate(4, 1) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    eps = 1e-3
    got = approx_quantiles(df, "v", [0.25, 0.75], relative_error=eps).collect()[0]
    s = sorted(vals)
    for p, q in ((0.25, got.q0), (0.75, got.q1)):
        lo = s[max(0, math.floor((p - eps) * len(s)) - 1)]
        hi = s[min(len(s) - 1, math.ceil((p + eps) * len(s)))]
        assert lo <= q <= hi


def test_approx_iqr_filter_allowed_error(spark, sf001):
    tx = spark.read.parquet(os.path.join(sf001, "transactions.parquet"))
    exact = cleaning.iqr_fences(tx).collect()[0]
    approx = cleaning.iqr_fences(tx, method="approx", relative_error=1e-4).collect()[0]
    iqr = exact.q3 - exact.q1
    assert abs(approx.q1 - exact.q1) <= 0.01 * iqr and abs(approx.q3 - exact.q3) <= 0.01 * iqr


def test_approx_daily_unique_customers_error(spark, sf001):
    tx = spark.read.parquet(os.path.join(sf001, "transactions.parquet"))
    approx = reports.approx_daily_unique_customers(tx)
    exact = tx.where("transaction_date is not null").groupBy(F.to_date("transaction_date").alias("ds")).agg(
        F.count_distinct("customer_id").alias("exact"), F.count("*").alias("n"))
    j = approx.join(exact, "ds").collect()
    assert len(j) == exact.count()
    for r in j:
        assert r.num_transactions == r.n
        assert abs(r.unique_customers - r.exact) <= max(1, 0.05 * r.exact)


def test_approx_rfm_scores_close_to_exact(spark, sf001):
    tx = spark.read.parquet(os.path.join(sf001, "transactions.parquet"))
    m = rfm.rfm_metrics(tx).cache()
    exact = {r.customer_id: r for r in rfm.rfm_scores(m).collect()}
    approx = {r.customer_id: r for r in rfm.rfm_scores(m, method="approx").collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        for s in ("r_score", "f_score", "m_score"):
            assert abs(getattr(a, s) - getattr(e, s)) <= 1


def _brute_horizon_metrics(pairs):
    """Direct transcription of the walk-back rule, one series."""
    by_h = {}
    for h, a, p, lo, hi in pairs:
        by_h.setdefault(h, []).append((a, p, lo, hi))
    hs = sorted(by_h)
    w = max(1, math.floor(0.1 * len(pairs)))

    def err(a, p, lo, hi):
        return {"mse": (a - p) ** 2, "mae": abs(a - p), "mape": abs(a - p) / abs(a),
                "smape": 2 * abs(a - p) / (abs(a) + abs(p)),
                "coverage": 1.0 if lo is not None and hi is not None and lo <= a <= hi else 0.0}

    out = {}
    for i, h in enumerate(hs):
        if sum(len(by_h[x]) for x in hs[: i + 1]) < w:
            continue
        total = {m: 0.0 for m in ("mse", "mae", "mape", "smape", "coverage")}
        taken = 0
        apes = []
        for j in range(i, -1, -1):
            errs = [err(*t) for t in by_h[hs[j]]]
            # The pairs issued last come last in the list of a horizon.
            missing = len(errs) if j == i else max(0, w - len(apes))
            apes += [e["mape"] for e in errs[::-1]][:missing]
            if taken + len(errs) <= w:
                for e in errs:
                    for m in total:
                        total[m] += e[m]
                taken += len(errs)
                if taken == w:
                    break
            else:
                for m in total:
                    total[m] += (w - taken) * sum(e[m] for e in errs) / len(errs)
                taken = w
                break
        res = {m: v / w for m, v in total.items()}
        res["rmse"] = math.sqrt(res["mse"])
        res["mdape"] = float(np.median(apes))
        out[h] = res
    return out


def test_horizon_metrics_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for key in ("A", "B"):
        for issue in range({"A": 45, "B": 900}[key]):
            h = rng.choice([0, 1, 2, 3, 5, 8, 13, 21] + list(range(30, 60)) * (key == "B"))
            a = rng.uniform(50, 150)
            p = a + rng.gauss(0, 20)
            lo, hi = (p - 30, p + 30) if rng.random() > 0.1 else (None, None)
            rows.append((key, h, a, p, lo, hi, issue))
    df = spark.createDataFrame(rows, "k string, horizon int, y double, yhat double, yhat_lower double, yhat_upper double, issue int")
    got = {(r.k, r.horizon): r for r in evaluation.horizon_metrics(df.repartition(5), keys=["k"], latest=["issue"]).collect()}
    for key in ("A", "B"):
        want = _brute_horizon_metrics([(h, a, p, lo, hi) for k, h, a, p, lo, hi, _ in rows if k == key])
        assert {h for k, h in got if k == key} == set(want)
        for h, res in want.items():
            for m, v in res.items():
                assert getattr(got[(key, h)], m) == pytest.approx(v, rel=1e-9, abs=1e-9), (key, h, m)


FEED_SCHEMA = (
    "file_name string, line_no bigint, received_at timestamp_ntz, transaction_id string, customer_id string, "
    "transaction_date string, amount string, category string, product_id string, quantity string"
)


def test_feed_validation_reasons(spark):
    # Made-up export lines exercising each validation rule.
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    lines = [
        ("f1", 1, t0, "101", "CUST00001", "2024-02-29 10:00:00", "12.50", " Home ", "1234", "2"),
        ("f1", 2, t0, "TX-00003f", "CUST00001", "2024-02-29", "1.00", "Home", None, None),
        ("f1", 3, t0, "102", " NA ", "2024-02-29", "1.00", "Home", None, None),
        ("f1", 4, t0, "103", "CUST00002", "2024-02-30 10:00:00", "1.00", "Home", None, None),
        ("f1", 5, t0, "104", "CUST00002", "31/12/2024", "1.00", "Home", None, None),
        ("f1", 6, t0, "105", "CUST00002", "2024-01-05T07:08:09", "12..5", "Home", None, None),
        ("f1", 7, t0, "106", "CUST00002", "2024-01-05", "$12.00", "Home", None, None),
        ("f1", 8, t0, "107", "CUST00002", "2024-01-05", "1e3", "Home", None, None),
        ("f1", 9, t0, "108", "CUST00002", "2024-01-05", "-3.5", "Home", "P-1234", None),
        ("f1", 10, t0, "109", "CUST00002", "2024-01-05", "3", "Home", "4521.0", None),
        ("f1", 11, t0, "110", "CUST00002", "2024-01-05", "3", "Home", "7", "2.0"),
        ("f1", 12, t0, "111", "CUST00002", "\t2024-01-05 ", "-3", "null", "", "-1"),
        ("f1", 13, t0, "99999999999999999999", "CUST00002", "2024-01-05", "3", "Home", None, None),
        ("f1", 14, t0, "101", "CUST00009", "2024-02-29 11:00:00", "13.00", "Home", "1234", "2"),
        # a later delivery of the same file: ignored entirely
        ("f1", 1, t0 + dt.timedelta(days=1), "101", "CUST00001", "2024-02-29 10:00:00", "99.99", "Home", "1234", "2"),
    ]
    df = spark.createDataFrame(lines, FEED_SCHEMA)
    reasons = {r.line_no: r.reason for r in feed.quarantine(df).collect()}
    assert reasons == {
        2: "bad_transaction_id", 3: "missing_customer", 4: "bad_date", 5: "bad_date", 6: "bad_amount",
        7: "bad_amount", 8: "bad_amount", 9: "bad_product_id", 10: "bad_product_id", 11: "bad_quantity",
        13: "bad_transaction_id",
    }
    typed = {r.transaction_id: r for r in feed.ingest(df).collect()}
    assert set(typed) == {101, 111}
    assert typed[101].line_no == 14 and typed[101].amount == 13.0
    r = typed[111]
    assert (r.transaction_date, r.amount, r.category, r.product_id, r.quantity) == (
        dt.datetime(2024, 1, 5), -3.0, None, None, -1)
    audit = {(r.file_name, r.received_at): r for r in feed.validation_audit(df).collect()}
    first, again = audit[("f1", t0)], audit[("f1", t0 + dt.timedelta(days=1))]
    assert (first.lines, first.valid_lines, first.rejected_lines, first.is_redelivery) == (14, 3, 11, False)
    assert (again.lines, again.valid_lines, again.is_redelivery) == (1, 1, True)


def files_of(folder):
    """Every visible data file below a folder with its time of change."""
    found = {}
    for place, folders, names in os.walk(folder):
        folders[:] = [f for f in folders if not f.startswith("_")]
        found |= {os.path.join(place, n): os.stat(os.path.join(place, n)).st_mtime_ns for n in names if n.endswith(".parquet")}
    return found


def test_upsert_rewrites_only_touched_parts(spark, tmp_path):
    from salescope.plans.feed import start_table, upsert_into

    table = str(tmp_path / "sales")
    base = spark.createDataFrame([(1, "a"), (2, "b"), (11, "c"), (21, None)], "transaction_id bigint, v string")
    start_table(base.withColumn("source", F.lit("table")), table, keys_per_part=10)

    def merge(*rows):
        updates = spark.createDataFrame(rows, "transaction_id bigint, v string")
        merged = upsert_into(spark, table, updates, keys_per_part=10).collect()
        assert len(merged) == spark.read.parquet(table).count()
        return {r.transaction_id: (r.v, r.source) for r in merged}, files_of(table)

    before = files_of(table)
    first, files = merge((2, "B"), (35, "c"))
    assert first == {1: ("a", "table"), 2: ("B", "feed"), 11: ("c", "table"), 21: (None, "table"), 35: ("c", "feed")}
    assert {f for f in before if "part=1/" in f or "part=2/" in f} == set(before) & set(files) and len(files) == 4
    assert merge((2, "B"), (35, "c")) == (first, files)
    later, _ = merge((21, None))
    assert later == first | {21: (None, "feed")}


def test_a_table_is_started_with_the_updates_merged(spark, tmp_path):
    """One shuffle and one write give the same rows as starting the table first and merging then."""
    from salescope.plans.feed import start_table, upsert_into

    nan = float("nan")
    rows = [(1, "a", -0.0), (1, "a", 0.0), (2, "b", nan), (2, "b", None), (None, "c", 1.0), (None, "c", 1.0), (None, "", 2.0),
            (5, "p", 1.0), (5, "q", 1.0), (5, "q", 1.0), (25, None, None), (26, "r", 3.0)]
    base = spark.createDataFrame(rows, "transaction_id bigint, v string, amount double").withColumn("source", F.lit("table"))
    updates = spark.createDataFrame([(5, "n", -0.0), (26, None, 4.0), (39, "z", 2.0)], "transaction_id bigint, v string, amount double")

    at_once, stepwise = str(tmp_path / "at_once"), str(tmp_path / "stepwise")
    merged = upsert_into(spark, at_once, updates, keys_per_part=10, start=base)
    start_table(base, stepwise, keys_per_part=10)
    wanted = upsert_into(spark, stepwise, updates, keys_per_part=10)
    assert merged.dtypes == wanted.dtypes
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, wanted.collect())) and merged.count() == 9
    assert not os.path.exists(f"{at_once}/_replaced")
    plan = feed.upsert(base, updates, repeats=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1

    files = files_of(at_once)
    again = upsert_into(spark, at_once, updates, keys_per_part=10, start=base)
    assert again.count() == 9 and files_of(at_once) == files


def test_upsert_finishes_a_stopped_merge(spark, tmp_path, monkeypatch):
    from salescope.plans.feed import start_table, upsert_into
    from salescope.sources import outputs

    table = str(tmp_path / "sales")
    base = spark.createDataFrame([(i, "a") for i in range(40)], "transaction_id bigint, v string")
    start_table(base.withColumn("source", F.lit("table")), table, keys_per_part=10)
    updates = spark.createDataFrame([(i, "b") for i in range(0, 60, 5)], "transaction_id bigint, v string")
    move, moves = outputs._move, []

    def stop_in_the_middle(*args):
        moves.append(args)
        if len(moves) == 4:
            raise KeyboardInterrupt
        move(*args)

    monkeypatch.setattr(outputs, "_move", stop_in_the_middle)
    with pytest.raises(KeyboardInterrupt):
        upsert_into(spark, table, updates, keys_per_part=10)
    monkeypatch.setattr(outputs, "_move", move)
    got = {r.transaction_id: r.v for r in upsert_into(spark, table, updates, keys_per_part=10).collect()}
    assert got == {i: "b" if i % 5 == 0 else "a" for i in range(40)} | {i: "b" for i in range(40, 60, 5)}


def test_a_rerun_replaces_the_outputs(spark, tmp_path):
    from salescope.plans.cleaning import transaction_etl

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _ in range(2):
        summary = transaction_etl(spark, folder, str(tmp_path)).first()
        for table in ("cleaned_transactions", "customer_summary", "daily_sales"):
            rows = spark.read.parquet(str(tmp_path / table))
            assert "snapshot" not in rows.columns
            sizes = {"cleaned_transactions": summary.total_transactions, "customer_summary": summary.unique_customers}
            assert rows.count() == sizes.get(table, rows.distinct().count())


def test_sample_customers(spark, sf001):
    seg = spark.createDataFrame([(f"C{i:05d}", i, 1, 1.0, "X") for i in range(1500)],
                                "customer_id string, recency bigint, frequency bigint, monetary double, customer_segment string")
    a = [r.customer_id for r in rfm.sample_customers(seg, seed=5).collect()]
    b = [r.customer_id for r in rfm.sample_customers(seg, seed=5).collect()]
    assert len(a) == 1000 == len(set(a)) and sorted(a) == sorted(b)
    few = rfm.sample_customers(seg.limit(10), seed=1).count()
    assert few == 10


def test_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows: quotes, commas and null tokens inside text fields.
    rows = [
        (1, 'CUST"1', dt.datetime(2024, 1, 2, 3, 4, 5), 12.5, "Home, Garden", 1000, 2),
        (2, None, None, None, None, None, None),
        (3, "CUST3", dt.datetime(2024, 1, 3), -4.25, "Books", 9997, 1),
    ]
    df = spark.createDataFrame(rows, "transaction_id bigint, customer_id string, transaction_date timestamp_ntz, "
                               "amount double, category string, product_id bigint, quantity int")
    csv_io.write_csv(df, folder + "/out")
    back = csv_io.read_sales_csv(spark, folder + "/out")
    assert sorted(back.collect()) == sorted(df.collect())


def test_synthetic_is_deterministic_and_shaped(spark):
    a = synthetic_transactions(spark, 20000, 500, seed=3, sort_by_date=False)
    b = synthetic_transactions(spark, 20000, 500, seed=3, sort_by_date=False).repartition(7)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("amount"), F.max("amount"), F.count_distinct("customer_id"),
                  F.min("product_id"), F.max("product_id"), F.min("transaction_date"), F.max("transaction_date")).collect()[0]
    assert stats[0] >= 10 and stats[1] <= 5000 and stats[2] <= 500
    assert 1000 <= stats[3] and stats[4] <= 9998
    assert stats[5] >= dt.datetime(2023, 1, 1) and stats[6] <= dt.datetime(2024, 12, 31)
    share = {r.category: r.n / 20000 for r in a.groupBy("category").agg(F.count("*").alias("n")).collect()}
    assert share["Clothing"] == pytest.approx(0.30, abs=0.02) and share["Books"] == pytest.approx(0.03, abs=0.01)


# Made-up sales for files with their columns in any order.
SALE = {"transaction_id": "1", "customer_id": " 007", "transaction_date": "2024-01-02", "amount": "9", "category": "Home, \\ ""x""",
        "product_id": "1000", "quantity": "2"}


def sales_file(path, columns, **values):
    sale = SALE | values
    quoted = ['"' + sale[c].replace('"', '""') + '"' for c in columns]
    path.write_text(",".join(columns) + "\n" + ",".join(quoted) + "\n")


def test_every_csv_file_is_read_by_its_own_header(spark, tmp_path):
    names = list(SALE)
    (tmp_path / "in put").mkdir()
    sales_file(tmp_path / "in put" / "a.csv", names)
    sales_file(tmp_path / "in put" / "b.csv", names[::-1], transaction_id="2", category="x\r\ny\rz \n")
    sales_file(tmp_path / "in put" / "c.csv", [*names[3:], *names[:3]], transaction_id="3", amount="NaN", category="N/A", quantity="")
    found = csv_io.read_sales_csv(spark, [str(tmp_path / "none"), str(tmp_path / "in put")])
    assert [t for _, t in found.dtypes] == ["bigint", "string", "timestamp_ntz", "double", "string", "bigint", "int"]
    day = dt.datetime(2024, 1, 2)
    assert sorted(map(tuple, found.collect())) == [
        (1, " 007", day, 9.0, SALE["category"], 1000, 2),
        (2, " 007", day, 9.0, "x\r\ny\rz \n", 1000, 2),
        (3, " 007", day, None, None, 1000, None),
    ]


def test_headers_are_found_without_reading_the_rows(spark, tmp_path):
    names = ",".join(SALE)
    (tmp_path / "a b%.csv").write_text(f"{names}\r\n1\n")
    (tmp_path / "b.csv").write_bytes(b"\xef\xbb\xbf" + f"{names}\n2\n".encode())
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(f"{names}\n3\n".encode()))
    (tmp_path / "d.csv").write_text("other\r4\r")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "_hidden.csv").write_text("hidden\n")
    (tmp_path / "blank.csv").write_text("\n5\n")
    spark.sparkContext.setJobGroup("headers", "first lines only")
    try:
        groups = csv_io._files_by_header(spark, str(tmp_path))
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [[os.path.basename(f) for f in g] for g in groups] == [["blank.csv"], ["d.csv"], ["a b%.csv", "b.csv", "c.csv.gz"]]
    assert not list(jobs)


def test_csv_errors_say_what_is_wrong(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        csv_io.read_sales_csv(spark, [str(tmp_path / "missing.csv")])
    sales_file(tmp_path / "date.csv", list(SALE), transaction_date="2024-02-30")
    with pytest.raises(Exception, match="no date: 2024-02-30"):
        csv_io.read_sales_csv(spark, str(tmp_path / "date.csv")).collect()
    sales_file(tmp_path / "number.csv", list(SALE), quantity="two")
    with pytest.raises(ValueError, match="quantity"):
        csv_io.read_sales_csv(spark, str(tmp_path / "number.csv"))
    sales_file(tmp_path / "column.csv", list(SALE)[1:])
    with pytest.raises(ValueError, match="transaction_id"):
        csv_io.read_sales_csv(spark, str(tmp_path / "column.csv"))
    sales_file(tmp_path / "day.csv", list(SALE), transaction_date="31/12/2024")
    assert csv_io.read_sales_csv(spark, str(tmp_path / "day.csv"), "dd/MM/yyyy").first().transaction_date == dt.datetime(2024, 12, 31)


def test_an_empty_series_has_no_future_dates(spark):
    from salescope.operators.series import future_dates

    assert future_dates(spark.createDataFrame([], "ds date, y double")).count() == 0


def test_upsert_shuffles_the_table_once(spark):
    table = spark.createDataFrame([(1, "a", "table"), (2, "b", "feed"), (None, "c", "table")], "k bigint, v string, source string")
    updates = spark.createDataFrame([(1, None), (3, "d")], "k bigint, v string")
    merged = feed.upsert(table, updates, "k")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {tuple(r) for r in merged.collect()} == {(1, None, "feed"), (2, "b", "feed"), (3, "d", "feed"), (None, "c", "table")}


def test_stored_rfm_state_is_grouped_once(spark, tmp_path):
    """One sale is restated in a later batch, customers may be missing, and the latest date has no customer."""
    from salescope.streaming.rollups import read_rfm_metrics
    from salescope.streaming.sinks import write_batch

    def day(n):
        return dt.datetime(2024, 1, n)

    schema = "customer_id string, transaction_id bigint, last_date timestamp_ntz, cents bigint"
    first = [("a", 1, day(1), 100), ("a", 2, None, None), ("b", 3, None, 5), (None, 4, day(9), 7)]
    for batch_id, rows in enumerate([first, [("a", 1, day(3), 250), ("", 5, day(2), -50)]]):
        write_batch(spark.createDataFrame(rows, schema), f"{tmp_path}/sink", batch_id)
    found = read_rfm_metrics(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(customer_id#") == 2
    assert {tuple(r) for r in found.collect()} == {("a", 6, 2, 2.5), ("b", None, 1, 0.05), ("", 7, 1, -0.5)}


def test_jobs_run_together_and_answer_in_order(spark):
    import threading

    from salescope.session import run_together

    both = threading.Barrier(2, timeout=60)

    def job(n):
        both.wait()
        return spark.range(n)

    assert [df.count() for df in run_together([lambda: job(3), lambda: job(5)])] == [3, 5]


def test_csv_export_cleans_the_sales_once(spark, tmp_path, monkeypatch):
    from salescope.operators import cleaning
    from salescope.plans.exports import processed_csv_export

    clean, calls = cleaning.clean_transactions, []
    monkeypatch.setattr(cleaning, "clean_transactions", lambda *args: calls.append(args) or clean(*args))
    processed_csv_export(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path))
    assert len(calls) == 1
