"""Hot keys: one customer holds a third of all lines and one sale is copied
many times. Results must stay whole and equal the reference SQL."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from salescope.plans import cleaning, reports, rfm
from salescope.sources.tables import FEED_COLUMNS
from salescope.streaming.feed import first_delivery_lines


@pytest.fixture(scope="module")
def hot_folder(spark):
    rng = random.Random(5)
    rows = []
    start = dt.datetime(2023, 1, 1)
    for i in range(1, 6001):
        cust = "CUST00007" if i % 3 == 0 else f"CUST{rng.randint(1, 300):05d}"
        when = start + dt.timedelta(days=rng.randint(0, 729), hours=rng.choice([0, 0, 9, 17]))
        amount = round(rng.lognormvariate(4, 1), 2) * (-1 if rng.random() < 0.02 else 1)
        rows.append((i, cust, when, amount, rng.choice(["Home", "Books", "home "]), 1000 + i % 50, 1 + i % 5))
    rows += [rows[10]] * 500  # one sale copied 500 times
    folder = tempfile.mkdtemp(prefix="hot-")
    df = spark.createDataFrame(
        rows,
        "transaction_id bigint, customer_id string, transaction_date timestamp_ntz, amount double, "
        "category string, product_id bigint, quantity int",
    )
    df.coalesce(1).write.parquet(os.path.join(folder, "transactions.parquet"))
    return folder


@pytest.mark.parametrize(
    "job,sql",
    [
        (rfm.segment_summary, rfm.SEGMENT_SUMMARY_SQL),
        (rfm.rfm_segmentation, rfm.RFM_SEGMENTATION_SQL),
        (rfm.segment_category_revenue, rfm.SEGMENT_CATEGORY_REVENUE_SQL),
        (reports.daily_sales, reports.DAILY_SALES_SQL),
        (cleaning.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
        (cleaning.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    ],
)
def test_hot_keys_match_sql(spark, hot_folder, job, sql):
    assert_same(job(spark, hot_folder), sql, hot_folder)


def test_lines_of_a_delivery_stay_in_their_tasks(spark):
    """Files known from earlier deliveries are looked up without gathering the lines in one task."""
    lines = spark.range(0, 4000, 1, 4).selectExpr(
        "concat('file', id % 5) AS file_name", "id AS line_no", "TIMESTAMP_NTZ'2024-01-02 00:00:00' AS received_at",
        *[f"CAST(NULL AS string) AS {c}" for c in FEED_COLUMNS[3:]],
    )
    folder = tempfile.mkdtemp(prefix="lines-")
    lines.write.parquet(f"{folder}/lines")
    known = spark.sql("SELECT 'file1' AS file_name, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS first_received_at")
    known.write.parquet(f"{folder}/known")
    kept, new_files = first_delivery_lines(spark.read.parquet(f"{folder}/lines"), spark.read.parquet(f"{folder}/known"))
    in_task = [r["count"] for r in kept.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 3200 and max(in_task) <= 1600
    assert {r["file_name"] for r in new_files.collect()} == {"file0", "file2", "file3", "file4"}
