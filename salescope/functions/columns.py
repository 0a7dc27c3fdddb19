"""Null handling, exact money sums, rounding and display formatting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money columns carry cents; sums are taken over whole cents so they do not
# depend on the order in which partitions are combined.
MONEY_SCALE = 2


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_as_null(c: str | Column) -> Column:
    """A double column with NaN read as null."""
    return F.nanvl(_col(c), F.lit(None).cast(T.DoubleType()))


def normalize_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column, keeping column order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(nan_as_null(F.col(field.name)).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def normalize_zero(df: DataFrame) -> DataFrame:
    """Replace -0.0 by 0.0 in every floating-point column, as grouping by it does."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.withColumns({c: F.col(c) + F.lit(0.0).cast(df.schema[c].dataType) for c in floats})


def money_sum(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Exact sum of a money column, summed as whole units of ``10**-scale``.

    Null (and NaN) values are skipped; an all-null group gives null.
    """
    factor = 10**scale
    units = F.round(nan_as_null(c) * F.lit(factor)).cast(T.LongType())
    return (F.sum(units) / F.lit(float(factor))).cast(T.DoubleType())


def round_half_even(c: str | Column, decimals: int = 1) -> Column:
    """Scale, round half to even, scale back (the way pandas rounds floats)."""
    factor = float(10**decimals)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Completed 24-hour spans from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast(T.LongType())


def money_text(c: str | Column) -> Column:
    """``$1,234.50``; negative values read ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))


def percent_text(c: str | Column) -> Column:
    """One-decimal percentage followed by ``%``, e.g. ``12.3%``."""
    return F.format_string("%.1f%%", _col(c))
