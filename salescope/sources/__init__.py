"""Readers and writers for the tables the jobs consume and produce."""

from salescope.sources.tables import (
    FEED_COLUMNS,
    SALES_COLUMNS,
    read_demand_plans,
    read_feed,
    read_invoice_lines,
    read_table,
    read_transactions,
    table_path,
)

__all__ = [
    "FEED_COLUMNS",
    "SALES_COLUMNS",
    "read_demand_plans",
    "read_feed",
    "read_invoice_lines",
    "read_table",
    "read_transactions",
    "table_path",
]
