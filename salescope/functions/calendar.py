"""Calendar parts of a timestamp or date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """The ten calendar columns added to sales lines, keyed by output name.

    ``day_of_week`` runs Monday 0 to Sunday 6; ``week`` is the ISO-8601 week
    while ``year`` stays the calendar year. A null date gives null parts and
    0 for the three flags.
    """
    t = _col(ts)
    d = F.to_date(t)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "day_of_week": F.weekday(t),
        "day_name": F.date_format(t, "EEEE"),
        "week": F.weekofyear(t),
        "quarter": F.quarter(t),
        "is_weekend": F.when(F.weekday(t) >= 5, 1).otherwise(0),
        "is_month_start": F.when(F.dayofmonth(t) == 1, 1).otherwise(0),
        "is_month_end": F.when(d == F.last_day(d), 1).otherwise(0),
    }


def week_ending_sunday(d: str | Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``d``."""
    day = F.to_date(_col(d))
    return F.date_add(day, F.lit(6) - F.weekday(day))


def month_end(d: str | Column) -> Column:
    """Last day of the calendar month holding ``d``."""
    return F.last_day(F.to_date(_col(d)))
