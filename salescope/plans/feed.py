"""Raw feed jobs: validate and ingest export files, quarantine bad lines,
audit deliveries and merge the feed into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning, feed
from salescope.plans.sql_common import SALES_LINES_SQL
from salescope.session import job_folder, materialize, write_table
from salescope.sources import outputs
from salescope.sources.tables import SALES_COLUMNS, read_feed, read_transactions, table_path

#: Sales ids are given out in order; so many of them share a part of the sales table.
KEYS_PER_PART = 1_000_000


def feed_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate the raw feed (every field read as text), write rejected lines
    to ``<output_dir>/quarantine`` and the typed rows, latest restatement per
    sale, to ``<output_dir>/sales``; returns the typed rows."""
    out = output_dir or job_folder(spark, "feed_ingest")
    validated = _validated(spark, data_dir)
    write_table(feed.quarantine_rows(validated), f"{out}/quarantine")
    return write_table(feed.latest_restatement(feed.typed_rows(validated)), f"{out}/sales")


def _validated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Validated lines of the earliest deliveries, written once, with all columns or those named."""
    validated = feed.validate_lines(feed.first_deliveries(read_feed(spark, data_dir)))
    return materialize(validated.select(*columns or "*"), "validated_feed")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines of the earliest deliveries with the failed check."""
    return feed.quarantine_rows(_validated(spark, data_dir))


def feed_validation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid and rejected lines per delivery; re-deliveries flagged."""
    return feed.validation_audit(read_feed(spark, data_dir))


def upsert_into(
    spark: SparkSession,
    table_dir: str,
    updates: DataFrame,
    key: str = "transaction_id",
    keys_per_part: int = KEYS_PER_PART,
    start: DataFrame | None = None,
) -> DataFrame:
    """Merge ``updates`` into the table at ``table_dir``: matched keys updated,
    new keys inserted. Only parts of the table in which a row changes are read
    and written again; merging the same updates again writes nothing. A merge
    that was stopped while it put new parts in place is finished first. If there
    is no table yet, it is started from the rows of ``start``, already merged."""
    if not outputs.exists(spark, table_dir):
        if start is None:
            raise ValueError(f"no table at {table_dir}")
        start_table(start, table_dir, key, keys_per_part, updates)
        return spark.read.parquet(table_dir).drop(outputs.PART)
    outputs.finish_parts(spark, table_dir)
    part = outputs.PART
    current = spark.read.parquet(table_dir)
    cols = [c for c in current.columns if c not in (key, "source", part)]
    new = updates.select(key, *cols).withColumn(part, outputs.part_of(key, keys_per_part))

    # An update is already in the table only as a row that an earlier feed supplied.
    u = new.select(part, key, *[F.col(c).alias(f"_u_{c}") for c in cols])
    supplied = current.where(F.col("source") == "feed")
    same = F.col("source").isNotNull()
    for c in cols:
        same = same & F.col(f"_u_{c}").eqNullSafe(F.col(c))
    touched = [r[0] for r in u.join(supplied, [part, key], "left").where(~same).select(part).distinct().collect()]
    if not touched:
        return current.drop(part)
    inside = F.col(part).isin(touched)
    merged = feed.upsert(current.where(inside).drop(part), new.where(inside).drop(part), key)
    outputs.replace_parts(merged.withColumn(part, outputs.part_of(key, keys_per_part)), table_dir)
    return spark.read.parquet(table_dir).drop(part)


def start_table(
    df: DataFrame,
    table_dir: str,
    key: str = "transaction_id",
    keys_per_part: int = KEYS_PER_PART,
    updates: DataFrame | None = None,
) -> None:
    """Write the distinct rows of ``df``, merged with ``updates`` if there are any,
    as a table that ``upsert_into`` can update.

    Equal rows have equal keys, so dealing the rows by ranges of the key serves
    the de-duplication, the merge and the layout: one shuffle."""
    if updates is None:
        rows = cleaning.drop_duplicate_rows(df.repartitionByRange(key))
    else:
        rows = feed.upsert(df, updates, key, repeats=True)
    parts = rows.withColumn(outputs.PART, outputs.part_of(key, keys_per_part))
    outputs.replace(df.sparkSession, table_dir, lambda folder: outputs.write_parts(parts, folder))


def feed_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the validated feed into the sales table, which is started from the
    de-duplicated transactions if it does not exist yet. By default each version
    of the transactions has its own table, so a second run changes nothing."""
    if table_dir is None:
        files = spark.read.format("binaryFile").load(table_path(data_dir, "transactions"))
        version = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
        table_dir = f"{job_folder(spark, 'feed_upsert')}/sales{version}"
    typed = feed.typed_rows(_validated(spark, data_dir, *feed.TYPED_FROM, "reason"))
    updates = materialize(feed.latest_restatement(typed).select(*SALES_COLUMNS), "feed_updates")
    sales = read_transactions(spark, data_dir).withColumn("source", F.lit("table"))
    return upsert_into(spark, table_dir, updates, start=sales)


# ---- reference SQL -------------------------------------------------------


def _clean(c: str) -> str:
    t = f"regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g')"
    return f"(CASE WHEN {t} IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'NaN', 'None') THEN NULL ELSE {t} END)"


_FIRST_DELIVERIES_SQL = """
SELECT f.* FROM transaction_feed f
JOIN (SELECT file_name, min(received_at) AS first FROM transaction_feed GROUP BY file_name) m
  ON f.file_name = m.file_name AND f.received_at = m.first
"""


def validated_sql(lines: str) -> str:
    return f"""
WITH c AS (
  SELECT *, {_clean('transaction_id')} AS c_id, {_clean('customer_id')} AS c_customer,
         {_clean('transaction_date')} AS c_date, {_clean('amount')} AS c_amount,
         {_clean('category')} AS c_category, {_clean('product_id')} AS c_product,
         {_clean('quantity')} AS c_quantity
  FROM ({lines})),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(c_id, '[0-9]+') THEN TRY_CAST(c_id AS BIGINT) END AS v_id,
    CASE WHEN regexp_full_match(c_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(c_date, '%Y-%m-%d')
         WHEN regexp_full_match(c_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(c_date, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(c_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(c_date, '%Y-%m-%dT%H:%M:%S')
    END AS v_date,
    CASE WHEN regexp_full_match(c_amount, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN c_amount::DOUBLE END AS v_amount,
    TRY_CAST(c_product AS BIGINT) AS v_product,
    TRY_CAST(c_quantity AS INTEGER) AS v_quantity
  FROM c)
SELECT *,
  CASE WHEN v_id IS NULL THEN 'bad_transaction_id'
       WHEN c_customer IS NULL THEN 'missing_customer'
       WHEN v_date IS NULL THEN 'bad_date'
       WHEN v_amount IS NULL THEN 'bad_amount'
       WHEN c_product IS NOT NULL AND NOT regexp_full_match(c_product, '[0-9]+') THEN 'bad_product_id'
       WHEN c_quantity IS NOT NULL AND NOT regexp_full_match(c_quantity, '-?[0-9]+') THEN 'bad_quantity'
  END AS reason
FROM v
"""


FEED_INGEST_SQL = f"""
SELECT v_id AS transaction_id, c_customer AS customer_id, v_date AS transaction_date,
       v_amount AS amount, c_category AS category, v_product AS product_id, v_quantity AS quantity,
       file_name, line_no, received_at
FROM ({validated_sql(_FIRST_DELIVERIES_SQL)})
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY v_id ORDER BY received_at DESC, file_name DESC, line_no DESC) = 1
"""

FEED_QUARANTINE_SQL = f"""
SELECT file_name, line_no, received_at, transaction_id, customer_id, transaction_date, amount,
       category, product_id, quantity, reason
FROM ({validated_sql(_FIRST_DELIVERIES_SQL)})
WHERE reason IS NOT NULL
"""

FEED_VALIDATION_AUDIT_SQL = f"""
WITH v AS ({validated_sql('SELECT * FROM transaction_feed')}),
per AS (SELECT file_name, received_at, count(*) AS lines,
               count(*) FILTER (WHERE reason IS NULL) AS valid_lines,
               count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
        FROM v GROUP BY file_name, received_at)
SELECT per.*, per.received_at > min(received_at) OVER (PARTITION BY file_name) AS is_redelivery FROM per
"""

FEED_UPSERT_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM ({SALES_LINES_SQL})),
f AS ({FEED_INGEST_SQL})
SELECT coalesce(f.transaction_id, b.transaction_id) AS transaction_id,
       {', '.join(f"CASE WHEN f.transaction_id IS NOT NULL THEN f.{c} ELSE b.{c} END AS {c}" for c in SALES_COLUMNS[1:])},
       CASE WHEN f.transaction_id IS NOT NULL THEN 'feed' ELSE 'table' END AS source
FROM b FULL OUTER JOIN f ON b.transaction_id = f.transaction_id
"""
