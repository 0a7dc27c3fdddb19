"""Column expressions shared by the operators."""

from salescope.functions.columns import (
    MONEY_SCALE,
    money_sum,
    money_text,
    nan_as_null,
    normalize_nan,
    percent_text,
    round_half_even,
    whole_days_between,
)
from salescope.functions.calendar import (
    calendar_columns,
    month_end,
    week_ending_sunday,
)
from salescope.functions.fourier import SEASONALITIES, epoch_day, fourier_terms

__all__ = [
    "MONEY_SCALE",
    "SEASONALITIES",
    "calendar_columns",
    "epoch_day",
    "fourier_terms",
    "money_sum",
    "money_text",
    "month_end",
    "nan_as_null",
    "normalize_nan",
    "percent_text",
    "round_half_even",
    "week_ending_sunday",
    "whole_days_between",
]
