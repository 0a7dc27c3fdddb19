"""Do customers come back?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.cleaning import positive_amounts


def retention_cohorts(lines: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month.

    ``months_since`` is 0 for the first month; months without any sale of the
    cohort are absent. Refunds and lines without a customer or date do not count.

    A customer is reduced to the set of months with a sale, which is combined
    before the shuffle, so neither a customer with very many lines nor repeated
    lines matter.
    """
    sales = positive_amounts(lines).where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
    month = F.year("transaction_date") * 12 + F.month("transaction_date") - 1
    customers = sales.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = (
        customers.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    sizes = active.where("months_since = 0").select("first", F.col("active_customers").alias("cohort_customers"))
    return active.join(sizes, "first").select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
    )
