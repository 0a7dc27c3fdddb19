"""Revenue time series: resampling, anomaly flags, forecast dates, backtest folds.

A series table is long: ``(*keys, ds, y)`` with one row per series and
bucket. An empty ``keys`` means a single series. Every windowed step is
partitioned by the series keys, so many series run in parallel; the input is
always the reduced series (one row per series and day), never raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.calendar import month_end, week_ending_sunday
from salescope.functions.columns import money_sum, normalize_nan
from salescope.functions.fourier import SEASONALITIES, epoch_day, fourier_terms

FREQUENCIES = ("D", "W", "M")


def bucket_date(ts: str | Column, freq: str = "D") -> Column:
    """Calendar day, closing Sunday of the Monday-Sunday week, or month end."""
    if freq == "D":
        return F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    if freq == "W":
        return week_ending_sunday(ts)
    if freq == "M":
        return month_end(ts)
    raise ValueError(f"frequency must be one of {FREQUENCIES}, got {freq!r}")


def resample(
    df: DataFrame,
    freq: str = "D",
    keys: Sequence[str] = (),
    date_col: str = "transaction_date",
    amount: str = "amount",
) -> DataFrame:
    """``(*keys, ds, y)``: amounts summed per series and bucket; only buckets
    whose sum is greater than 0 are kept, so gaps remain. Null keys and null
    dates are left out. Partial aggregation runs before the shuffle, so the
    raw lines never move."""
    keys = list(keys)
    df = normalize_nan(df)
    cond = F.col(date_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*keys, bucket_date(date_col, freq).alias("ds"))
        .agg(money_sum(amount).alias("y"))
        .where(F.col("y") > 0)
    )


def detect_anomalies(
    series: DataFrame, keys: Sequence[str] = (), threshold: float = 2.5, half_window: int = 3
) -> DataFrame:
    """Centred rolling z-score per series, over rows (not calendar days).

    ``rolling_mean`` and ``rolling_std`` (sample) cover ``2*half_window + 1``
    rows and are null unless all of them exist; ``z_score`` is null when the
    deviation is undefined or zero; ``is_anomaly`` is ``z_score > threshold``
    and false when the z-score is null. With seven rows the z-score cannot
    exceed 6/sqrt(7) = 2.268, so the default threshold of 2.5 never fires.
    """
    keys = list(keys)
    size = 2 * half_window + 1
    w = Window.partitionBy(*keys).orderBy("ds").rowsBetween(-half_window, half_window)
    full = F.count(F.lit(1)).over(w) == size
    out = series.select(
        *keys,
        "ds",
        "y",
        F.when(full, F.avg("y").over(w)).alias("rolling_mean"),
        F.when(full, F.stddev_samp("y").over(w)).alias("rolling_std"),
    )
    z = F.try_divide(F.abs(F.col("y") - F.col("rolling_mean")), F.col("rolling_std"))
    out = out.withColumn("z_score", F.when(F.col("rolling_std") != 0, z))
    return out.withColumn(
        "is_anomaly", F.coalesce(F.col("z_score") > F.lit(float(threshold)), F.lit(False))
    )


def anomaly_rate(flagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, series_days, anomalies, anomaly_pct)``: flagged days and their share of each series."""
    counted = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("series_days"), F.count_if("is_anomaly").alias("anomalies")
    )
    return counted.withColumn("anomaly_pct", F.try_divide(F.lit(100.0) * F.col("anomalies"), F.col("series_days")))


def remove_anomalies(flagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows not flagged, reduced to ``(*keys, ds, y)``."""
    return flagged.where(~F.col("is_anomaly")).select(*keys, "ds", "y")


def _future_date(last: Column, i: Column, freq: str) -> Column:
    if freq == "D":
        return F.date_add(last, i)
    if freq == "W":
        return F.date_add(F.next_day(last, "Sunday"), (i - 1) * 7)
    if freq == "M":
        is_end = last == F.last_day(last)
        return F.when(is_end, F.last_day(F.add_months(last, i))).otherwise(
            F.last_day(F.add_months(last, i - 1))
        )
    raise ValueError(f"frequency must be one of {FREQUENCIES}, got {freq!r}")


def future_dates(
    series: DataFrame, periods: int = 180, freq: str = "D", keys: Sequence[str] = ()
) -> DataFrame:
    """``(*keys, ds, is_future)``: each series' own dates plus ``periods``
    later dates at the frequency (days, Sundays or month ends), counted from
    that series' last date. History gaps are not filled. An empty series has
    no dates."""
    keys = list(keys)
    history = series.select(*keys, "ds", F.lit(False).alias("is_future"))
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    future = last.where("_last IS NOT NULL").select(
        *keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(int(periods)))).alias("_i")
    ).select(*keys, _future_date(F.col("_last"), F.col("_i"), freq).alias("ds"), F.lit(True).alias("is_future"))
    return history.unionByName(future)


def seasonal_features(
    dates: DataFrame,
    seasonalities: Sequence[str] = ("yearly", "weekly", "monthly"),
) -> DataFrame:
    """Add one array column of Fourier terms per seasonality, on days since 1970-01-01."""
    d = epoch_day("ds")
    return dates.withColumns(
        {name: fourier_terms(d, *SEASONALITIES[name]) for name in seasonalities}
    )


def _fold_frame(series: DataFrame, keys: list[str], horizon: int, period: int, initial: int) -> DataFrame:
    bounds = series.groupBy(*keys).agg(F.min("ds").alias("_min"), F.max("ds").alias("_max"))
    c0 = F.date_sub(F.col("_max"), horizon)
    first_allowed = F.date_add(F.col("_min"), initial)
    n_folds = F.when(
        c0 >= first_allowed, F.floor(F.datediff(c0, first_allowed) / F.lit(float(period))) + 1
    ).otherwise(0)
    bounds = bounds.select(*keys, c0.alias("_c0"), n_folds.cast(T.IntegerType()).alias("_folds"))
    if keys:
        return series.join(bounds, keys)
    return series.crossJoin(F.broadcast(bounds))


def backtest_folds(
    series: DataFrame,
    horizon: int = 30,
    period: int = 90,
    initial: int = 365,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Rolling-origin folds: ``(*keys, cutoff, ds, y, train_rows)``.

    Cutoffs are ``max(ds) - horizon``, then every ``period`` days earlier
    while at least ``min(ds) + initial``. A fold trains on ``ds <= cutoff``
    and tests on ``(cutoff, cutoff + horizon]``; one row per test day, and
    folds without test days are absent. Each row finds its folds by
    arithmetic on the day gap, so no range join is needed.
    """
    keys = list(keys)
    framed = _fold_frame(series, keys, horizon, period, initial)
    gap = F.datediff(F.col("_c0"), F.col("ds"))
    p = F.lit(float(period))
    lo = F.greatest(F.floor(gap / p) + 1, F.lit(0)).cast(T.IntegerType())
    hi = F.least(F.floor((gap + horizon) / p), F.col("_folds") - 1).cast(T.IntegerType())
    tests = framed.where(lo <= hi).select(
        *keys, "ds", "y", "_c0", F.explode(F.sequence(lo, hi)).alias("_fold")
    ).select(*keys, F.date_sub(F.col("_c0"), F.col("_fold") * period).alias("cutoff"), "ds", "y", "_fold")

    # Training days per fold: a day trains every fold whose cutoff is on or
    # after it, i.e. folds 0..floor(gap/period); a running sum from the last
    # fold down gives each fold's count.
    last_fold = F.least(F.floor(gap / p), F.col("_folds") - 1).cast(T.IntegerType())
    per_last = (
        framed.where(gap >= 0)
        .groupBy(*keys, last_fold.alias("_fold"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    all_folds = (
        framed.select(*keys, "_folds")
        .distinct()
        .where(F.col("_folds") > 0)
        .select(*keys, F.explode(F.sequence(F.lit(0), F.col("_folds") - 1)).alias("_fold"))
    )
    later_first = Window.partitionBy(*keys).orderBy(F.desc("_fold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    train_rows = (
        all_folds.join(per_last, keys + ["_fold"], "left")
        .select(*keys, "_fold", F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(later_first).alias("train_rows"))
    )
    return tests.join(train_rows, keys + ["_fold"]).select(
        *keys, "cutoff", "ds", "y", F.col("train_rows").cast(T.LongType()).alias("train_rows")
    )


def fold_training_rows(
    series: DataFrame,
    horizon: int = 30,
    period: int = 90,
    initial: int = 365,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``(*keys, cutoff, ds, y)``: every training day of every fold (days on
    or before the cutoff), for refitting a model per fold."""
    keys = list(keys)
    framed = _fold_frame(series, keys, horizon, period, initial)
    gap = F.datediff(F.col("_c0"), F.col("ds"))
    hi = F.least(F.floor(gap / F.lit(float(period))), F.col("_folds") - 1).cast(T.IntegerType())
    return framed.where(hi >= 0).select(
        *keys, "ds", "y", "_c0", F.explode(F.sequence(F.lit(0), hi)).alias("_fold")
    ).select(*keys, F.date_sub(F.col("_c0"), F.col("_fold") * period).alias("cutoff"), "ds", "y")
