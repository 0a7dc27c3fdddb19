"""Fourier seasonality terms on days since 1970-01-01."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasonal components of the demand model: name -> (period in days, order).
SEASONALITIES = {
    "yearly": (365.25, 10),
    "weekly": (7.0, 3),
    "monthly": (30.5, 5),
    "daily": (1.0, 4),
}


def epoch_day(d: str | Column) -> Column:
    """Whole days from 1970-01-01 to the date ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.unix_date(F.to_date(c))


def fourier_terms(day: Column, period: float, order: int) -> Column:
    """``[sin(2 pi 1 d / P), cos(2 pi 1 d / P), ..., cos(2 pi N d / P)]``."""
    terms = []
    for n in range(1, order + 1):
        angle = day.cast("double") * F.lit(2.0 * math.pi * n) / F.lit(float(period))
        terms.extend([F.sin(angle), F.cos(angle)])
    return F.array(*terms)
