"""RFM segmentation jobs and reports over sales lines or invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import cleaning, reports, rfm
from salescope.plans.cleaning import CLEANED_LINES_SQL
from salescope.plans.reports import CUSTOMER_SUMMARY_SQL
from salescope.plans.sql_common import SALES_LINES_SQL, money_total
from salescope.sources.tables import read_invoice_lines, read_transactions


def _segment(tx: DataFrame) -> DataFrame:
    return rfm.segment_customers(rfm.rfm_scores(rfm.rfm_metrics(tx)))


def _segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segment(read_transactions(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, distinct-id frequency and monetary value per customer."""
    return rfm.rfm_metrics(read_transactions(spark, data_dir))


def rfm_metrics_rowcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM metrics of input without an id column: frequency counts lines."""
    tx = read_transactions(spark, data_dir).select("customer_id", "transaction_date", "amount")
    return rfm.rfm_metrics(tx)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores, total score and R-F code per customer."""
    return rfm.rfm_scores(rfm.rfm_metrics(read_transactions(spark, data_dir)))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quintile scores from sketched cuts (rank error at most 0.1% of
    customers), for customer counts too large for exact cuts."""
    return rfm.rfm_scores(rfm.rfm_metrics(read_transactions(spark, data_dir)), method="approx")


def rfm_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from each metric's average percentile rank."""
    return rfm.rfm_rank_scores(rfm.rfm_metrics(read_transactions(spark, data_dir)))


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics, scores and one of ten segments per customer."""
    return _segmentation(spark, data_dir)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customer segments bring the revenue: customers, means and shares."""
    return rfm.segment_summary(_segmentation(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment with their percentage."""
    return rfm.segment_distribution(_segmentation(spark, data_dir))


def rfm_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per recency, frequency and monetary score."""
    return rfm.rfm_score_histogram(rfm_scores(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty customers with the highest RFM score."""
    return rfm.top_customers(_segmentation(spark, data_dir))


def sample_customers(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Up to 1,000 customers' segmentation rows drawn at random."""
    return rfm.sample_customers(_segmentation(spark, data_dir), seed=seed)


def formatted_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment summary with money and shares as display text."""
    return rfm.formatted_segment_report(segment_summary(spark, data_dir))


def invoice_rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation of invoice lines, resolving their column names."""
    return _segment(read_invoice_lines(spark, data_dir))


def clean_rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation of the cleaned sales lines."""
    return _segment(cleaning.clean_transactions(read_transactions(spark, data_dir)))


def segment_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, customers and lines per segment and category."""
    tx = read_transactions(spark, data_dir)
    return rfm.segment_category_revenue(tx, _segment(tx))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase summary joined with RFM metrics, scores and segment."""
    tx = read_transactions(spark, data_dir)
    return reports.customer_summary(tx).join(_segment(tx), "customer_id")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between segments from the end of 2023 to the end of the data."""
    tx = read_transactions(spark, data_dir)
    return rfm.segment_migration(_segment(rfm.before_boundary(tx, "2024-01-01")), _segment(tx))


# ---- reference SQL -------------------------------------------------------


def metrics_sql(lines_sql: str, customer: str, ident: str | None, money: str) -> str:
    """RFM metrics over ``lines_sql`` (NaN money already read as null)."""
    frequency = f"count(DISTINCT {ident})" if ident else "count(*)"
    return f"""
SELECT t.{customer} AS customer_id,
       date_sub('day', max(t.transaction_date), any_value(l.latest)) AS recency,
       {frequency} AS frequency,
       {money_total('t.' + money)} AS monetary
FROM ({lines_sql}) t, (SELECT max(transaction_date) AS latest FROM ({lines_sql})) l
WHERE t.{customer} IS NOT NULL
GROUP BY t.{customer}
"""


def scores_sql(metrics: str) -> str:
    qs = "[0.2, 0.4, 0.6, 0.8]"

    def low(x: str, q: str) -> str:
        return (
            f"(CASE WHEN {x} <= {q}[1] THEN 5 WHEN {x} <= {q}[2] THEN 4 "
            f"WHEN {x} <= {q}[3] THEN 3 WHEN {x} <= {q}[4] THEN 2 ELSE 1 END)::INTEGER"
        )

    def high(x: str, q: str) -> str:
        return (
            f"(CASE WHEN {x} >= {q}[4] THEN 5 WHEN {x} >= {q}[3] THEN 4 "
            f"WHEN {x} >= {q}[2] THEN 3 WHEN {x} >= {q}[1] THEN 2 ELSE 1 END)::INTEGER"
        )

    return f"""
WITH m AS ({metrics}),
cuts AS (SELECT quantile_cont(recency, {qs}) AS rq, quantile_cont(frequency, {qs}) AS fq,
                quantile_cont(monetary, {qs}) AS mq FROM m),
s AS (SELECT m.*, {low('recency', 'rq')} AS r_score, {high('frequency', 'fq')} AS f_score,
             {high('monetary', 'mq')} AS m_score FROM m, cuts)
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       (r_score + f_score + m_score)::INTEGER AS rfm_score,
       r_score::VARCHAR || f_score::VARCHAR AS rfm_segment
FROM s
"""


def _segment_case() -> str:
    whens = []
    for rs, fs, label in rfm.SEGMENT_GRID:
        r_in = ", ".join(str(x) for x in rs)
        f_in = ", ".join(str(x) for x in fs)
        whens.append(f"WHEN r_score IN ({r_in}) AND f_score IN ({f_in}) THEN '{label}'")
    return "CASE " + " ".join(whens) + " ELSE rfm_segment END"


def segmentation_sql(metrics: str) -> str:
    return f"SELECT *, {_segment_case()} AS customer_segment FROM ({scores_sql(metrics)})"


RFM_METRICS_SQL = metrics_sql(SALES_LINES_SQL, "customer_id", "transaction_id", "amount")
RFM_METRICS_ROWCOUNT_SQL = metrics_sql(SALES_LINES_SQL, "customer_id", None, "amount")
RFM_SCORES_SQL = scores_sql(RFM_METRICS_SQL)
RFM_SEGMENTATION_SQL = segmentation_sql(RFM_METRICS_SQL)

INVOICE_LINES_SQL = """
SELECT CustomerID, InvoiceNo, transaction_date,
       CASE WHEN isnan(TotalPrice) THEN NULL ELSE TotalPrice END AS TotalPrice
FROM invoice_lines
"""
INVOICE_RFM_SEGMENTATION_SQL = segmentation_sql(
    metrics_sql(INVOICE_LINES_SQL, "CustomerID", "InvoiceNo", "TotalPrice")
)
CLEAN_RFM_SEGMENTATION_SQL = segmentation_sql(
    metrics_sql(CLEANED_LINES_SQL, "customer_id", "transaction_id", "amount")
)


def _round1(x: str) -> str:
    return f"(round_even(({x}) * 10, 0) / 10)"


SEGMENT_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTATION_SQL}),
per AS (
  SELECT customer_segment,
         {_round1('avg(recency)')} AS avg_recency,
         {_round1('avg(frequency)')} AS avg_frequency,
         {_round1('sum(monetary::DECIMAL(18,2))::DOUBLE / count(monetary)')} AS avg_monetary,
         count(monetary) AS customer_count,
         {_round1(money_total('monetary'))} AS total_monetary
  FROM seg GROUP BY customer_segment)
SELECT customer_segment, avg_recency, avg_frequency, avg_monetary, customer_count, total_monetary,
       {_round1('100.0::DOUBLE * customer_count / (SELECT sum(customer_count) FROM per)')} AS pct_customers,
       {_round1('100.0::DOUBLE * total_monetary / (SELECT sum(total_monetary) FROM per)')} AS pct_revenue
FROM per
ORDER BY total_monetary DESC, customer_segment
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH seg AS ({RFM_SEGMENTATION_SQL}),
c AS (SELECT customer_segment, count(*) AS customer_count FROM seg GROUP BY customer_segment)
SELECT customer_segment, customer_count,
       {_round1('100.0::DOUBLE * customer_count / (SELECT sum(customer_count) FROM c)')} AS percentage
FROM c
ORDER BY customer_count DESC, customer_segment
"""

RFM_SCORE_HISTOGRAM_SQL = f"""
WITH s AS ({RFM_SCORES_SQL})
SELECT 'r_score' AS score_type, r_score AS score, count(*) AS customer_count FROM s GROUP BY 2
UNION ALL
SELECT 'f_score', f_score, count(*) FROM s GROUP BY 2
UNION ALL
SELECT 'm_score', m_score, count(*) FROM s GROUP BY 2
"""


def _rank_p(metric: str) -> str:
    return f"""
SELECT customer_id,
       ((rank() OVER (ORDER BY {metric}) - 1) + (count(*) OVER (PARTITION BY {metric}) + 1) / 2.0::DOUBLE)
         / count(*) OVER () AS p
FROM m WHERE {metric} IS NOT NULL"""


RFM_RANK_SCORES_SQL = f"""
WITH m AS ({RFM_METRICS_SQL}),
rp AS ({_rank_p('recency')}), fp AS ({_rank_p('frequency')}), mp AS ({_rank_p('monetary')}),
s AS (
  SELECT m.customer_id,
    (CASE WHEN rp.p <= 0.2 THEN 5 WHEN rp.p <= 0.4 THEN 4 WHEN rp.p <= 0.6 THEN 3 WHEN rp.p <= 0.8 THEN 2 ELSE 1 END)::INTEGER AS r_score,
    (CASE WHEN fp.p >= 0.8 THEN 5 WHEN fp.p >= 0.6 THEN 4 WHEN fp.p >= 0.4 THEN 3 WHEN fp.p >= 0.2 THEN 2 ELSE 1 END)::INTEGER AS f_score,
    (CASE WHEN mp.p >= 0.8 THEN 5 WHEN mp.p >= 0.6 THEN 4 WHEN mp.p >= 0.4 THEN 3 WHEN mp.p >= 0.2 THEN 2 ELSE 1 END)::INTEGER AS m_score
  FROM m LEFT JOIN rp USING (customer_id) LEFT JOIN fp USING (customer_id) LEFT JOIN mp USING (customer_id))
SELECT customer_id, r_score, f_score, m_score, (r_score + f_score + m_score)::INTEGER AS rfm_score,
       r_score::VARCHAR || f_score::VARCHAR AS rfm_segment
FROM s
"""

TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_segment, recency, frequency, monetary, rfm_score
FROM ({RFM_SEGMENTATION_SQL})
ORDER BY rfm_score DESC, customer_id
LIMIT 20
"""

FORMATTED_SEGMENT_REPORT_SQL = f"""
SELECT customer_segment, avg_recency, avg_frequency,
       '$' || format('{{:,.2f}}', avg_monetary) AS avg_monetary,
       customer_count,
       '$' || format('{{:,.2f}}', total_monetary) AS total_monetary,
       format('{{:.1f}}', pct_customers) || '%' AS pct_customers,
       format('{{:.1f}}', pct_revenue) || '%' AS pct_revenue
FROM ({SEGMENT_SUMMARY_SQL})
"""

SEGMENT_CATEGORY_REVENUE_SQL = f"""
WITH t AS ({SALES_LINES_SQL}),
seg AS ({RFM_SEGMENTATION_SQL})
SELECT seg.customer_segment, t.category,
       {money_total('t.amount')} AS revenue,
       count(DISTINCT t.customer_id) AS customers,
       count(*) AS num_transactions
FROM t JOIN seg ON t.customer_id = seg.customer_id
WHERE t.category IS NOT NULL
GROUP BY 1, 2
"""

CUSTOMER_PROFILE_SQL = f"""
WITH seg AS ({RFM_SEGMENTATION_SQL}),
cs AS ({CUSTOMER_SUMMARY_SQL})
SELECT cs.*, seg.recency, seg.frequency, seg.monetary, seg.r_score, seg.f_score, seg.m_score,
       seg.rfm_score, seg.rfm_segment, seg.customer_segment
FROM cs JOIN seg ON cs.customer_id = seg.customer_id
"""

_BEFORE_LINES_SQL = f"SELECT * FROM ({SALES_LINES_SQL}) WHERE transaction_date < TIMESTAMP '2024-01-01 00:00:00'"

SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({RFM_SEGMENTATION_SQL}),
b AS ({segmentation_sql(metrics_sql(_BEFORE_LINES_SQL, 'customer_id', 'transaction_id', 'amount'))})
SELECT b.customer_segment AS segment_before, a.customer_segment AS segment_after, count(*) AS customer_count
FROM a LEFT JOIN b ON a.customer_id = b.customer_id
GROUP BY 1, 2
"""
