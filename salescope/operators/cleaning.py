"""Cleaning of raw sales lines.

The standard cleaning runs four steps in a fixed order: drop rows repeated in
every column, drop rows missing a customer, date or amount, keep strictly
positive amounts, then drop amounts outside the interquartile fences with
factor 3. Order matters: the quartiles only see de-duplicated, complete,
positive rows, so cleaning a cleaned table can remove more rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import calendar_columns
from salescope.functions.columns import normalize_nan
from salescope.operators.quantiles import approx_quantiles, exact_quantiles
from salescope.session import materialize

REQUIRED_COLUMNS = ("customer_id", "transaction_date", "amount")
IQR_FACTOR = 3.0


def drop_duplicate_rows(df: DataFrame, sorted_by: str | None = None) -> DataFrame:
    """Each distinct row once; null equals null and NaN is read as null.

    Runs as one aggregation over all columns, combined map-side, so a row
    repeated many times collapses before the shuffle. For a job that goes on to
    sort the rows by a column, name it as ``sorted_by``: repeats are then found
    in that sort, without a hash table of all rows.
    """
    df = normalize_nan(df)
    if sorted_by is None:
        return df.dropDuplicates()
    equal_rows = Window.partitionBy(sorted_by, *[c for c in df.columns if c != sorted_by]).orderBy(sorted_by)
    return df.withColumn("_copy", F.row_number().over(equal_rows)).where("_copy = 1").drop("_copy")


def drop_missing_required(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Rows whose required columns are all present; other nulls stay."""
    return normalize_nan(df).dropna(subset=list(required))


def positive_amounts(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows with ``amount > 0``: refunds, zeros, null and NaN amounts go.
    The comparison is on the stored column so it can reach a Parquet scan."""
    return normalize_nan(df.where((F.col(amount) > 0) & ~F.isnan(amount)))


def iqr_fences(
    df: DataFrame,
    amount: str = "amount",
    factor: float = IQR_FACTOR,
    method: str = "exact",
    relative_error: float = 1e-4,
) -> DataFrame:
    """One row: ``q1, q3, lower_fence, upper_fence`` of the non-null amounts."""
    if method == "exact":
        q = exact_quantiles(df, amount, [0.25, 0.75], ["q1", "q3"])
    elif method == "approx":
        q = approx_quantiles(df, amount, [0.25, 0.75], ["q1", "q3"], relative_error=relative_error)
    else:
        raise ValueError(f"unknown quantile method {method!r}")
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "q1",
        "q3",
        (F.col("q1") - F.lit(float(factor)) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(float(factor)) * iqr).alias("upper_fence"),
    )


def iqr_outlier_filter(
    df: DataFrame,
    amount: str = "amount",
    factor: float = IQR_FACTOR,
    method: str = "exact",
    relative_error: float = 1e-4,
) -> DataFrame:
    """Keep rows with ``Q1 - factor*IQR <= amount <= Q3 + factor*IQR``.

    Quartiles are taken over all non-null amounts, repeats counted; rows with
    a null amount go. The two fences are computed first (one row) and applied
    as literal bounds, which Spark can push into a Parquet scan as row-group
    filters.
    """
    f = iqr_fences(normalize_nan(df), amount, factor, method, relative_error).collect()[0]
    if f.lower_fence is None:
        return normalize_nan(df).where(F.lit(False))
    # Bounds on the stored column reach a Parquet scan; NaN fails the upper bound.
    inside = F.col(amount).between(F.lit(float(f.lower_fence)), F.lit(float(f.upper_fence)))
    return normalize_nan(df.where(inside))


def clean_transactions(
    df: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    amount: str = "amount",
    factor: float = IQR_FACTOR,
    method: str = "exact",
) -> DataFrame:
    """De-duplicate, drop missing, keep positive amounts, drop IQR outliers.

    The rows surviving the first three steps feed both the quartiles and the
    result; they are written once to the shared folder, so the table is
    de-duplicated (one shuffle) a single time and the final read can skip
    row groups with the fences as pushed filters.
    """
    kept = positive_amounts(drop_missing_required(drop_duplicate_rows(df), required), amount)
    return iqr_outlier_filter(materialize(kept, "cleaning_kept"), amount, factor, method)


def _null_cells(columns: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + F.when(F.col(c).isNull(), 1).otherwise(0)
    return total.cast(T.LongType())


def cleaning_audit(
    df: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    amount: str = "amount",
    factor: float = IQR_FACTOR,
) -> DataFrame:
    """One row: ``input_rows, duplicates_removed, missing_cells_removed, final_rows``.

    ``missing_cells_removed`` counts null cells (over all columns) of the
    de-duplicated rows that disappear with the rows missing a required value.
    """
    df = normalize_nan(df)
    cols = df.columns
    complete = F.lit(True)
    for c in required:
        complete = complete & F.col(c).isNotNull()
    # Distinct rows with their number of copies tell all four figures.
    distinct = materialize(df.groupBy(*cols).agg(F.count("*").alias("_copies")), "distinct_rows")
    rows = distinct.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("input_rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicates_removed"),
        F.coalesce(F.sum(F.when(~complete, _null_cells(cols))), F.lit(0)).alias("missing_cells_removed"),
    )
    kept = positive_amounts(drop_missing_required(distinct.drop("_copies"), required), amount)
    final = iqr_outlier_filter(kept, amount, factor).agg(F.count("*").alias("final_rows"))
    return rows.crossJoin(final)


def temporal_features(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Append year, month, day, day_of_week, day_name, week, quarter and the
    weekend, month-start and month-end flags derived from ``date_col``."""
    return normalize_nan(df).withColumns(calendar_columns(date_col))


def load_and_clean(df: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """The standard cleaning followed by the calendar columns."""
    return temporal_features(clean_transactions(df), date_col)
