"""Demand plans issued by the planning team: version merge and comparison with actuals.

A plan table holds versions: each issue covers the days after its issue day,
issues overlap, and a (category, day) has several versions. Categories match
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import normalize_nan

PLAN_VALUES = ("yhat", "yhat_lower", "yhat_upper")


def latest_plans(plans: DataFrame) -> DataFrame:
    """One row per (category, ds): the version with the latest ``issued_at``,
    ties to the greater ``plan_id``; all columns of that version unchanged.

    A ``max`` over a struct ordered by (issued_at, plan_id) is combined
    map-side, so a day with very many versions is reduced before the shuffle.
    """
    latest = normalize_nan(plans).groupBy("category", "ds").agg(
        F.max(F.struct("issued_at", "plan_id", *PLAN_VALUES)).alias("_v")
    )
    return latest.select(
        F.col("_v.plan_id").alias("plan_id"),
        "category",
        "ds",
        F.col("_v.issued_at").alias("issued_at"),
        *[F.col(f"_v.{c}").alias(c) for c in PLAN_VALUES],
    )


def last_actual_days(actuals: DataFrame) -> DataFrame:
    """``(category, last_actual)``: each category's greatest actual day."""
    return actuals.groupBy("category").agg(F.max("ds").alias("last_actual"))


def plan_vs_actual(latest: DataFrame, actuals: DataFrame) -> DataFrame:
    """Plan rows on or before their category's last actual day, with the
    actual ``y`` of that day (null for a gap). Categories without actuals
    have no rows."""
    last = last_actual_days(actuals)
    past = latest.join(last, "category").where(F.col("ds") <= F.col("last_actual"))
    return past.join(actuals.select("category", "ds", "y"), ["category", "ds"], "left").select(
        "category", "ds", *PLAN_VALUES, "y"
    )


def _with_last_actual(latest: DataFrame, actuals: DataFrame) -> DataFrame:
    return latest.join(last_actual_days(actuals), "category", "left")


def _is_future() -> F.Column:
    return F.col("last_actual").isNull() | (F.col("ds") > F.col("last_actual"))


def plan_next_periods(latest: DataFrame, actuals: DataFrame, periods: int = 30) -> DataFrame:
    """Per category, the ``periods`` earliest plan rows after its last actual
    day (all its rows when it has no actuals)."""
    future = _with_last_actual(latest, actuals).where(_is_future())
    first = Window.partitionBy("category").orderBy("ds")
    return (
        future.withColumn("_rn", F.row_number().over(first))
        .where(F.col("_rn") <= periods)
        .select("category", "ds", *PLAN_VALUES)
    )


def plan_forecast_summary(latest: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per category: future rows (after the last actual day), their mean and
    total ``yhat``, all rows, and the plan's first and last day."""
    fut = _is_future()
    return (
        _with_last_actual(latest, actuals)
        .groupBy("category")
        .agg(
            F.count(F.when(fut, 1)).alias("future_periods"),
            F.avg(F.when(fut, F.col("yhat"))).alias("avg_future_yhat"),
            F.coalesce(F.sum(F.when(fut, F.col("yhat"))), F.lit(0.0)).alias("total_future_yhat"),
            F.count(F.lit(1)).alias("total_rows"),
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
        )
    )


def plan_actual_pairs(plans: DataFrame, actuals: DataFrame) -> DataFrame:
    """Every plan version joined to the actual of its category and day, with
    ``horizon`` = days from the issue day to the planned day."""
    return normalize_nan(plans).join(actuals.select("category", "ds", "y"), ["category", "ds"]).select(
        "category",
        "ds",
        "issued_at",
        "plan_id",
        F.datediff(F.col("ds"), F.to_date("issued_at")).cast(T.IntegerType()).alias("horizon"),
        *PLAN_VALUES,
        "y",
    )
