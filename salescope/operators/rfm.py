"""RFM (recency, frequency, monetary) customer segmentation.

Metrics are computed per customer in one aggregation. Scores cut each metric
at its 20/40/60/80th percentiles over customers, so equal values always
score equally and a constant metric scores 5 everywhere. Segments come from
the recency and frequency scores only.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import (
    money_sum,
    money_text,
    normalize_nan,
    percent_text,
    round_half_even,
    whole_days_between,
)
from salescope.operators.quantiles import (
    approx_quantiles,
    average_rank_pct,
    exact_quantiles,
    value_ranks,
)
from salescope.session import materialize

# Accepted input column names, first match wins (exact, case-sensitive).
CUSTOMER_COLUMNS = ("customer_id", "CustomerID")
ID_COLUMNS = ("transaction_id", "invoice_no", "InvoiceNo", "transaction_reference")
MONEY_COLUMNS = ("amount", "TotalPrice")
DATE_COLUMN = "transaction_date"

# Segment labels by recency score R and frequency score F (M plays no part):
# (R scores, F scores, label).
SEGMENT_GRID = [
    ((5,), (1,), "New Customers"),
    ((5,), (2, 3), "Potential Loyalists"),
    ((5,), (4, 5), "Champions"),
    ((4,), (1,), "Promising"),
    ((4,), (2, 3), "Potential Loyalists"),
    ((4,), (4, 5), "Loyal Customers"),
    ((3,), (1, 2), "About to Sleep"),
    ((3,), (3,), "Need Attention"),
    ((3,), (4, 5), "Loyal Customers"),
    ((1, 2), (1, 2), "Hibernating"),
    ((1, 2), (3, 4), "At Risk"),
    ((1, 2), (5,), "Cannot Lose"),
]

QUINTILE_PROBS = (0.2, 0.4, 0.6, 0.8)
METRICS = ("recency", "frequency", "monetary")


def _first_present(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    for name in candidates:
        if name in columns:
            return name
    return None


def resolve_columns(df: DataFrame) -> DataFrame:
    """Select the customer, optional id, date and money columns under the
    standard names ``customer_id, transaction_id, transaction_date, amount``.

    Raises ``ValueError`` when the customer, date or money column is missing.
    """
    cols = df.columns
    customer = _first_present(cols, CUSTOMER_COLUMNS)
    ident = _first_present(cols, ID_COLUMNS)
    money = _first_present(cols, MONEY_COLUMNS)
    missing = []
    if customer is None:
        missing.append("customer (one of " + ", ".join(CUSTOMER_COLUMNS) + ")")
    if DATE_COLUMN not in cols:
        missing.append(DATE_COLUMN)
    if money is None:
        missing.append("money (one of " + ", ".join(MONEY_COLUMNS) + ")")
    if missing:
        raise ValueError("missing required columns: " + "; ".join(missing))
    out = [F.col(customer).alias("customer_id")]
    if ident is not None:
        out.append(F.col(ident).alias("transaction_id"))
    out += [F.col(DATE_COLUMN).alias("transaction_date"), F.col(money).alias("amount")]
    return normalize_nan(df.select(*out))


def rfm_metrics(df: DataFrame) -> DataFrame:
    """``customer_id, recency, frequency, monetary`` per non-null customer.

    recency: completed days from the customer's last purchase to the latest
    date of the whole input (rows without a customer count towards it).
    frequency: distinct transaction ids, or rows when the input has no id.
    monetary: sum of amounts, refunds included (0 when none).
    """
    r = resolve_columns(df)
    frequency = (
        F.count_distinct("transaction_id")
        if "transaction_id" in r.columns
        else F.count(F.lit(1))
    )
    # One pass serves both the customers and the table's latest date: the
    # null-customer group carries the dates of rows without a customer.
    per_group = r.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        frequency.alias("frequency"),
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("monetary"),
    )
    per_group = materialize(per_group, "customers")
    latest = per_group.agg(F.max("_last").alias("_latest"))
    return (
        per_group.where(F.col("customer_id").isNotNull())
        .crossJoin(F.broadcast(latest))
        .select(
            "customer_id",
            whole_days_between("_last", "_latest").alias("recency"),
            F.col("frequency").cast(T.LongType()).alias("frequency"),
            "monetary",
        )
    )


def _long_metrics(rfm: DataFrame) -> DataFrame:
    return rfm.select(
        "customer_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast(T.DoubleType()).alias("value"))
                    for m in METRICS
                ]
            )
        ).alias("_m"),
    ).select("customer_id", "_m.metric", "_m.value")


def rfm_cuts(rfm: DataFrame, method: str = "exact", relative_error: float = 1e-3) -> DataFrame:
    """One row with the quintile cuts ``r_q1..r_q4, f_q1..f_q4, m_q1..m_q4``.

    ``method="exact"`` interpolates linearly at rank (n-1)p; ``"approx"``
    uses a sketch whose cut ranks are within ``relative_error * n``.
    """
    long = _long_metrics(rfm)
    names = ["q1", "q2", "q3", "q4"]
    if method == "exact":
        cuts = exact_quantiles(long, "value", QUINTILE_PROBS, names, by=["metric"])
    elif method == "approx":
        cuts = approx_quantiles(
            long, "value", QUINTILE_PROBS, names, by=["metric"], relative_error=relative_error
        )
    else:
        raise ValueError(f"unknown cut method {method!r}")
    return cuts.agg(
        *[
            F.max(F.when(F.col("metric") == m, F.col(q))).alias(f"{m[0]}_{q}")
            for m in METRICS
            for q in names
        ]
    )


def _score_low_is_better(x: Column, cuts: Sequence[Column]) -> Column:
    return (
        F.when(x <= cuts[0], 5)
        .when(x <= cuts[1], 4)
        .when(x <= cuts[2], 3)
        .when(x <= cuts[3], 2)
        .otherwise(1)
    )


def _score_high_is_better(x: Column, cuts: Sequence[Column]) -> Column:
    return (
        F.when(x >= cuts[3], 5)
        .when(x >= cuts[2], 4)
        .when(x >= cuts[1], 3)
        .when(x >= cuts[0], 2)
        .otherwise(1)
    )


def _with_codes(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "rfm_score": (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast(T.IntegerType()),
            "rfm_segment": F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string")),
        }
    )


def rfm_scores(rfm: DataFrame, method: str = "exact", relative_error: float = 1e-3) -> DataFrame:
    """Add ``r_score, f_score, m_score`` (1-5), ``rfm_score`` and ``rfm_segment``.

    r_score is 5 at or below the 20th percentile of recency, down to 1 above
    the 80th; f and m scores are 5 at or above the 80th percentile. A null
    metric scores 1. The twelve cuts are computed first (one row) and applied
    as literals, so scoring is a single projection over the customers.
    """
    cut_row = rfm_cuts(rfm, method, relative_error).collect()[0]

    def lit(name: str) -> Column:
        v = cut_row[name]
        return F.lit(None).cast(T.DoubleType()) if v is None else F.lit(float(v))

    c = {m: [lit(f"{m[0]}_q{i}") for i in range(1, 5)] for m in METRICS}
    scored = rfm.select(
        *rfm.columns,
        _score_low_is_better(F.col("recency"), c["recency"]).cast(T.IntegerType()).alias("r_score"),
        _score_high_is_better(F.col("frequency"), c["frequency"]).cast(T.IntegerType()).alias("f_score"),
        _score_high_is_better(F.col("monetary"), c["monetary"]).cast(T.IntegerType()).alias("m_score"),
    )
    return _with_codes(scored)


def rfm_rank_scores(rfm: DataFrame) -> DataFrame:
    """Scores from the average percentile rank ``p`` of each metric instead of
    value cuts: r_score 5 when p <= 0.2 ... ; f and m 5 when p >= 0.8 ...

    Output: ``customer_id, r_score, f_score, m_score, rfm_score, rfm_segment``.
    """
    ranks = value_ranks(_long_metrics(rfm), "value", by=["metric"]).withColumn("p", average_rank_pct())
    # A greater value has a greater rank, so every bound of p is a bound of the value.
    low = [F.max(F.when((F.col("metric") == "recency") & (F.col("p") <= p), F.col("value"))) for p in QUINTILE_PROBS]
    high = [
        F.min(F.when((F.col("metric") == m) & (F.col("p") >= p), F.col("value")))
        for m in ("frequency", "monetary")
        for p in QUINTILE_PROBS
    ]
    cuts = [F.lit(v).cast(T.DoubleType()) for v in ranks.agg(*low, *high).first()]
    scored = rfm.select(
        "customer_id",
        _score_low_is_better(F.col("recency"), cuts[:4]).cast(T.IntegerType()).alias("r_score"),
        _score_high_is_better(F.col("frequency"), cuts[4:8]).cast(T.IntegerType()).alias("f_score"),
        _score_high_is_better(F.col("monetary"), cuts[8:]).cast(T.IntegerType()).alias("m_score"),
    )
    return _with_codes(scored)


def segment_label(r_score: Column, f_score: Column) -> Column:
    """Segment name for a recency and frequency score; unmatched codes pass through."""
    expr = None
    for rs, fs, label in SEGMENT_GRID:
        cond = r_score.isin(*rs) & f_score.isin(*fs)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.concat(r_score.cast("string"), f_score.cast("string")))


def segment_customers(scores: DataFrame) -> DataFrame:
    """Add ``customer_segment`` from ``r_score`` and ``f_score``."""
    return scores.withColumn("customer_segment", segment_label(F.col("r_score"), F.col("f_score")))


def rfm_segmentation(df: DataFrame, method: str = "exact") -> DataFrame:
    """Metrics, scores, codes and segment per customer of raw sales lines."""
    return segment_customers(rfm_scores(rfm_metrics(df), method))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: mean recency, frequency and monetary, customers, revenue,
    rounded to 1 decimal (halves to even), plus customer and revenue shares
    (revenue share from the rounded totals); revenue descending."""
    per = segmented.groupBy("customer_segment").agg(
        round_half_even(F.avg("recency"), 1).alias("avg_recency"),
        round_half_even(F.avg("frequency"), 1).alias("avg_frequency"),
        round_half_even(money_sum("monetary") / F.count("monetary"), 1).alias("avg_monetary"),
        F.count("monetary").alias("customer_count"),
        round_half_even(F.coalesce(money_sum("monetary"), F.lit(0.0)), 1).alias("total_monetary"),
    )
    totals = per.agg(
        F.sum("customer_count").alias("_all_customers"),
        F.sum("total_monetary").alias("_all_revenue"),
    )
    return (
        per.crossJoin(F.broadcast(totals))
        .select(
            "customer_segment",
            "avg_recency",
            "avg_frequency",
            "avg_monetary",
            "customer_count",
            "total_monetary",
            round_half_even(F.lit(100.0) * F.col("customer_count") / F.col("_all_customers"), 1).alias("pct_customers"),
            round_half_even(F.try_divide(F.lit(100.0) * F.col("total_monetary"), F.col("_all_revenue")), 1).alias("pct_revenue"),
        )
        .orderBy(F.desc("total_monetary"), F.asc("customer_segment"))
    )


def segment_distribution(segmented: DataFrame) -> DataFrame:
    """Customers per segment and their percentage (1 decimal), largest first."""
    counts = segmented.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    total = counts.agg(F.sum("customer_count").alias("_all"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(
            "customer_segment",
            "customer_count",
            round_half_even(F.lit(100.0) * F.col("customer_count") / F.col("_all"), 1).alias("percentage"),
        )
        .orderBy(F.desc("customer_count"), F.asc("customer_segment"))
    )


def rfm_score_histogram(scores: DataFrame) -> DataFrame:
    """Customers per (score_type, score) that occurs."""
    return (
        scores.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(s).alias("score_type"), F.col(s).alias("score"))
                        for s in ("r_score", "f_score", "m_score")
                    ]
                )
            ).alias("_s")
        )
        .groupBy("_s.score_type", "_s.score")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


def top_customers(segmented: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest ``rfm_score`` rows, ties by customer id (code-point order)."""
    return (
        segmented.orderBy(F.desc("rfm_score"), F.asc("customer_id"))
        .limit(n)
        .select("customer_id", "customer_segment", "recency", "frequency", "monetary", "rfm_score")
    )


def sample_customers(segmented: DataFrame, n: int = 1000, seed: int | None = None) -> DataFrame:
    """Exactly ``min(n, customers)`` distinct customers drawn without
    replacement: the ``n`` smallest seeded hashes of the customer id, a
    distributed top-n. The same seed gives the same sample."""
    if seed is None:
        seed = random.randrange(1 << 31)
    return (
        segmented.orderBy(F.xxhash64(F.col("customer_id"), F.lit(seed)), F.col("customer_id"))
        .limit(n)
        .select("customer_id", "recency", "frequency", "monetary", "customer_segment")
    )


def formatted_segment_report(summary: DataFrame) -> DataFrame:
    """``segment_summary`` with money as ``$1,234.50`` and shares as ``12.3%``."""
    return summary.select(
        "customer_segment",
        "avg_recency",
        "avg_frequency",
        money_text("avg_monetary").alias("avg_monetary"),
        "customer_count",
        money_text("total_monetary").alias("total_monetary"),
        percent_text("pct_customers").alias("pct_customers"),
        percent_text("pct_revenue").alias("pct_revenue"),
    )


def segment_category_revenue(df: DataFrame, segmented: DataFrame) -> DataFrame:
    """Revenue, customers and lines per (customer segment, category).

    Lines are first reduced to one row per (customer, category), so a
    customer holding a large share of all lines is a handful of rows before
    the join to segments.
    """
    df = normalize_nan(df)
    per_customer = (
        df.where(F.col("customer_id").isNotNull() & F.col("category").isNotNull())
        .groupBy("customer_id", "category")
        .agg(
            F.sum(F.round(F.col("amount") * 100).cast(T.LongType())).alias("_cents"),
            F.count(F.lit(1)).alias("_lines"),
        )
    )
    return (
        per_customer.join(segmented.select("customer_id", "customer_segment"), "customer_id")
        .groupBy("customer_segment", "category")
        .agg(
            (F.coalesce(F.sum("_cents"), F.lit(0)) / F.lit(100.0)).alias("revenue"),
            F.count(F.lit(1)).alias("customers"),
            F.sum("_lines").cast(T.LongType()).alias("num_transactions"),
        )
    )


def before_boundary(df: DataFrame, boundary: str, date_col: str = "transaction_date") -> DataFrame:
    """Rows dated strictly before ``boundary`` (null dates left out)."""
    return df.where(F.col(date_col) < F.lit(boundary).cast(T.TimestampNTZType()))


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (earlier segment, later segment) over the later run's
    customers; ``segment_before`` is null for customers absent earlier.

    Each input is a segmentation with its own latest date and cuts, e.g. of
    the rows before a boundary and of all rows.
    """
    b = before.select("customer_id", F.col("customer_segment").alias("segment_before"))
    a = after.select("customer_id", F.col("customer_segment").alias("segment_after"))
    return (
        a.join(b, "customer_id", "left")
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
