"""Predict which customers will buy again."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import nan_as_null

#: Days before the cut over which purchases are counted, besides all of them.
RECENT = (30, 90, 180)
FEATURES = ["log_recency", "log_age", "log_days", "log_rate", "log_spent", *[f"log_days_{d}" for d in RECENT]]


def features_at(sales: DataFrame, cut: datetime.date, horizon: int) -> DataFrame:
    """What is known at the end of day ``cut`` of every customer who had bought by
    then, and ``bought_again``, whether they bought in the ``horizon`` days after it."""
    days_before = F.date_diff(F.lit(cut), F.col("day"))
    known = days_before >= 0
    counts = {f"days_{d}": F.count_distinct(F.when(known & (days_before < d), F.col("day"))) for d in RECENT}
    per_customer = sales.groupBy("customer_id").agg(
        F.min(F.when(known, days_before)).alias("recency"),
        F.max(F.when(known, days_before)).alias("age"),
        F.count_distinct(F.when(known, F.col("day"))).alias("days"),
        F.coalesce(F.sum(F.when(known, F.col("amount"))), F.lit(0.0)).alias("spent"),
        F.coalesce(F.bool_or((days_before < 0) & (days_before >= -horizon)), F.lit(False)).alias("bought_again"),
        *[c.alias(name) for name, c in counts.items()],
    )
    rate = F.col("days") / (F.col("age") + horizon / 3)
    return per_customer.where("days > 0").select(
        "customer_id",
        "bought_again",
        F.log(rate).alias("log_rate"),
        *[F.log1p(c).alias(f"log_{c}") for c in ("recency", "age", "days", "spent", *counts)],
    )


def repeat_purchases(lines: DataFrame, horizon: int = 90) -> tuple[DataFrame, PipelineModel | None]:
    """``(customer_id, buy_probability, bought_again)`` and the fitted model.

    The cut lies ``horizon`` days before the latest sale. A logistic regression
    learns from the customers known ``horizon`` days earlier who of them bought
    by the cut; what happens after the cut is only compared. If there is nothing
    to learn from, every customer has the probability 0.5 and there is no model.

    Refunds and lines without customer or date do not count; a purchase is a day.
    """
    amount = nan_as_null("amount")
    sales = lines.where((amount > 0) & F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    sales = sales.select("customer_id", F.to_date("transaction_date").alias("day"), amount.alias("amount"))
    last = sales.agg(F.max("day")).first()[0]
    # Without sales any day will do.
    cut = (last or datetime.date(2000, 1, 1)) - datetime.timedelta(days=horizon)
    now = features_at(sales, cut, horizon)
    past = features_at(sales, cut - datetime.timedelta(days=horizon), horizon)
    past = past.withColumn("label", F.col("bought_again").cast("double")).cache()
    if past.select("label").distinct().count() < 2:
        return now.select("customer_id", F.lit(0.5).alias("buy_probability"), "bought_again"), None
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-4, maxIter=50)]
    model = Pipeline(stages=steps).fit(past)
    past.unpersist()
    probability = vector_to_array("probability")[1]
    return model.transform(now).select("customer_id", probability.alias("buy_probability"), "bought_again"), model


def log_loss(scored: DataFrame) -> DataFrame:
    """One row: the mean log loss of the probabilities, and that of giving every customer the mean."""
    p = F.least(F.greatest("buy_probability", F.lit(0.001)), F.lit(0.999))
    share = F.avg(F.col("bought_again").cast("double"))
    return scored.agg(
        F.avg(-F.log(F.when(F.col("bought_again"), p).otherwise(1 - p))).alias("log_loss"),
        (-share * F.log(share) - (1 - share) * F.log(1 - share)).alias("log_loss_of_mean"),
        F.count("*").alias("customers"),
    )
