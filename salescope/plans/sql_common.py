"""SQL building blocks shared by the reference queries of the jobs."""

# Sales lines with NaN amounts read as null.
SALES_LINES_SQL = """
SELECT transaction_id, customer_id, transaction_date,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       category, product_id, quantity
FROM transactions
"""

# Exact money total (0 when no amount) and mean of a cents column.
def money_total(col: str) -> str:
    return f"coalesce(sum({col}::DECIMAL(18,2)), 0)::DOUBLE"


def money_mean(col: str) -> str:
    return f"(sum({col}::DECIMAL(18,2))::DOUBLE / count({col}))"
