"""Raw point-of-sale export lines: validation, quarantine, typing, restatements.

Export files arrive as deliveries ``(file_name, received_at)``; a file may be
delivered again later with the same lines, and only its earliest delivery
counts. Every sales field arrives as text. A line is valid when:

* ``transaction_id`` is digits only and fits a 64-bit integer;
* ``customer_id`` is present;
* ``transaction_date`` is a real date written ``yyyy-MM-dd HH:mm:ss``,
  ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd`` (midnight);
* ``amount`` is present: an optional minus, digits, optionally a point and
  one or two digits;
* ``product_id`` is missing or digits; ``quantity`` is missing or an
  optional minus and digits.

Fields are trimmed of spaces and tabs first, and the tokens below count as
missing. A sale restated in several valid lines keeps the line with the
latest ``received_at``, then the greater ``file_name``, then ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import normalize_zero
from salescope.operators.cleaning import drop_duplicate_rows
from salescope.session import spread
from salescope.sources.tables import FEED_COLUMNS, SALES_COLUMNS

# Text that counts as a missing value once trimmed.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "None")

# Validation checks in the order a rejected line reports them.
REJECT_REASONS = (
    "bad_transaction_id",
    "missing_customer",
    "bad_date",
    "bad_amount",
    "bad_product_id",
    "bad_quantity",
)

TEXT_FIELDS = FEED_COLUMNS[3:]
DELIVERY = ("file_name", "received_at")

_DATE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?\z"
_AMOUNT_SHAPE = r"^-?\d+(\.\d{1,2})?\z"
_DIGITS = r"^\d+\z"
_INTEGER = r"^-?\d+\z"


def clean_field(c: Column) -> Column:
    """Trim spaces and tabs; missing tokens become null."""
    t = F.trim(c, F.lit(" \t"))
    return F.when(t.isin(*MISSING_TOKENS), F.lit(None).cast(T.StringType())).otherwise(t)


def _parsed_date(t: Column) -> Column:
    """The timestamp of a text date of one of the accepted shapes, else null.
    Once the shape matches, every field sits at a fixed position."""

    def field(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).try_cast(T.IntegerType())

    seconds = F.coalesce(field(18, 2), F.lit(0))
    return F.when(
        t.rlike(_DATE_SHAPE) & (seconds < 60),
        F.try_make_timestamp_ntz(
            field(1, 4),
            field(6, 2),
            field(9, 2),
            F.coalesce(field(12, 2), F.lit(0)),
            F.coalesce(field(15, 2), F.lit(0)),
            seconds.cast(T.DecimalType(16, 6)),
        ),
    )


def validate_lines(feed: DataFrame) -> DataFrame:
    """Every feed line with cleaned fields ``_c_<field>``, typed values
    ``_v_<field>`` and ``reason`` (the first failing check, null when valid).

    Lines are spread over the cores first. A filter on ``reason`` placed on
    this lazy result is pushed below the spread by the optimizer with the
    checks copied into it, so jobs that split valid from rejected lines
    write the validated lines once (``session.materialize``) and filter the
    written table."""
    c = {f: clean_field(F.col(f)) for f in TEXT_FIELDS}
    staged = spread(feed).select(*FEED_COLUMNS, *[c[f].alias(f"_c_{f}") for f in TEXT_FIELDS])
    tid = F.col("_c_transaction_id")
    date = F.col("_c_transaction_date")
    amount = F.col("_c_amount")
    product = F.col("_c_product_id")
    quantity = F.col("_c_quantity")
    typed = staged.select(
        "*",
        F.when(tid.rlike(_DIGITS), tid.try_cast(T.LongType())).alias("_v_transaction_id"),
        _parsed_date(date).alias("_v_transaction_date"),
        F.when(amount.rlike(_AMOUNT_SHAPE), amount.cast(T.DoubleType())).alias("_v_amount"),
        product.try_cast(T.LongType()).alias("_v_product_id"),
        quantity.try_cast(T.IntegerType()).alias("_v_quantity"),
    )
    reason = (
        F.when(F.col("_v_transaction_id").isNull(), REJECT_REASONS[0])
        .when(F.col("_c_customer_id").isNull(), REJECT_REASONS[1])
        .when(F.col("_v_transaction_date").isNull(), REJECT_REASONS[2])
        .when(F.col("_v_amount").isNull(), REJECT_REASONS[3])
        .when(product.isNotNull() & ~product.rlike(_DIGITS), REJECT_REASONS[4])
        .when(quantity.isNotNull() & ~quantity.rlike(_INTEGER), REJECT_REASONS[5])
    )
    return typed.withColumn("reason", reason)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery only.

    The earliest ``received_at`` per file is a small aggregate joined back on
    the file name; lines are never grouped by file, so one huge file does not
    land in one task.
    """
    first = feed.groupBy("file_name").agg(F.min("received_at").alias("_first"))
    return (
        feed.join(first, "file_name")
        .where(F.col("received_at") == F.col("_first"))
        .select(*feed.columns)
    )


INGEST_COLUMNS = SALES_COLUMNS + ["file_name", "line_no", "received_at"]

#: The columns of validated lines that hold the typed row, in the order of ``INGEST_COLUMNS``.
TYPED_FROM = [
    "_v_transaction_id",
    "_c_customer_id",
    "_v_transaction_date",
    "_v_amount",
    "_c_category",
    "_v_product_id",
    "_v_quantity",
    "file_name",
    "line_no",
    "received_at",
]


def typed_rows(validated: DataFrame) -> DataFrame:
    """Valid lines as typed sales rows plus their delivery fields."""
    return validated.where(F.col("reason").isNull()).select(
        *[F.col(c).alias(name) for c, name in zip(TYPED_FROM, INGEST_COLUMNS, strict=True)]
    )


def latest_restatement(rows: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: latest ``received_at``, then greater
    ``file_name``, then greater ``line_no``. A struct ``max`` combines
    map-side, so a sale restated many times is reduced before the shuffle."""
    order = ["received_at", "file_name", "line_no"]
    rest = [c for c in INGEST_COLUMNS if c not in order and c != "transaction_id"]
    best = rows.groupBy("transaction_id").agg(F.max(F.struct(*order, *rest)).alias("_w"))
    return best.select("transaction_id", *[F.col(f"_w.{c}").alias(c) for c in INGEST_COLUMNS[1:]])


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected lines with their fields exactly as delivered and the reason."""
    return validated.where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def ingest(feed: DataFrame) -> DataFrame:
    """Typed sales rows from the raw feed: earliest deliveries, valid lines,
    latest restatement per sale."""
    return latest_restatement(typed_rows(validate_lines(first_deliveries(feed))))


def quarantine(feed: DataFrame) -> DataFrame:
    """Rejected lines of the earliest deliveries, with reasons."""
    return quarantine_rows(validate_lines(first_deliveries(feed)))


def validation_audit(feed: DataFrame) -> DataFrame:
    """Per delivery: lines, valid and rejected lines, and whether an earlier
    delivery of the same file exists."""
    v = validate_lines(feed)
    per = v.groupBy(*DELIVERY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_lines"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected_lines"),
    )
    first = per.groupBy("file_name").agg(F.min("received_at").alias("_first"))
    return per.join(first, "file_name").select(
        *DELIVERY, "lines", "valid_lines", "rejected_lines",
        (F.col("received_at") > F.col("_first")).alias("is_redelivery"),
    )


def upsert(table: DataFrame, updates: DataFrame, key: str = "transaction_id", repeats: bool = False) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``table`` with the same key and
    are inserted when the key is new; ``source`` tells which side supplied
    the row, and rows without an update keep the ``source`` that the table has
    for them. Both sides must be unique on ``key``.

    The table is shuffled once: rows are dealt by ranges of the key, so the
    result can be written to a table whose parts are ranges too."""
    if repeats:
        table = normalize_zero(table)
    cols = [c for c in table.columns if c not in (key, "source")]
    kept_source = F.col("source") if "source" in table.columns else F.lit("table")
    t = table.select(key, *cols, kept_source.alias("source"), F.lit(False).alias("_new"))
    u = updates.select(key, *cols, F.lit("feed").alias("source"), F.lit(True).alias("_new"))

    same_key = Window.partitionBy(key)
    keyed = F.col(key).isNotNull()
    update = F.max(F.when(F.col("_new") & keyed, F.struct(*cols, "source"))).over(same_key)
    in_table = F.max(~F.col("_new") & keyed).over(same_key)
    dealt = t.union(u).repartitionByRange(key)
    rows = drop_duplicate_rows(dealt, sorted_by=key) if repeats else dealt
    rows = rows.select("*", update.alias("_update"), in_table.alias("_in_table"))
    hit = F.col("_update").isNotNull()
    return rows.where(~F.col("_new") | ~F.col("_in_table")).select(
        key, *[F.when(hit, F.col(f"_update.{c}")).otherwise(F.col(c)).alias(c) for c in [*cols, "source"]]
    )
