"""Forecast error metrics: overall accuracy and rolling metrics by horizon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.session import materialize


def forecast_accuracy(
    pairs: DataFrame,
    actual: str = "y",
    predicted: str = "yhat",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Per series, over pairs where both values are present: ``n_pairs, MAE,
    MAPE`` (percent; null if an actual is 0), ``RMSE``, ``R2 = 1 - SSres/SStot``
    (null for constant actuals) and ``Accuracy = 100 - MAPE``."""
    keys = list(keys)
    a, p = F.col(actual), F.col(predicted)
    both = pairs.where(a.isNotNull() & p.isNotNull())
    err = a - p
    aggs = [
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs(err)).alias("MAE"),
        F.when(F.min(F.abs(a)) > 0, F.lit(100.0) * F.avg(F.abs(F.try_divide(err, a)))).alias("MAPE"),
        F.sqrt(F.avg(err * err)).alias("RMSE"),
        F.sum(err * err).alias("_ss_res"),
        (F.var_pop(a) * F.count(F.lit(1))).alias("_ss_tot"),
    ]
    agg = both.groupBy(*keys).agg(*aggs) if keys else both.agg(*aggs)
    return agg.select(
        *keys,
        "n_pairs",
        "MAE",
        "MAPE",
        "RMSE",
        F.when(F.col("_ss_tot") > 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).alias("R2"),
        (F.lit(100.0) - F.col("MAPE")).alias("Accuracy"),
    )


METRIC_ERRORS = ("mse", "mae", "mape", "smape", "coverage")


def _pair_errors(a: Column, p: Column, lower: Column, upper: Column) -> dict[str, Column]:
    err = a - p
    return {
        "mse": err * err,
        "mae": F.abs(err),
        "mape": F.try_divide(F.abs(err), F.abs(a)),
        "smape": F.try_divide(F.lit(2.0) * F.abs(err), F.abs(a) + F.abs(p)),
        "coverage": F.when((lower <= a) & (a <= upper), 1.0).otherwise(0.0),
    }


def _as_of(
    probes: DataFrame, candidates: DataFrame, keys: list[str], out: str
) -> DataFrame:
    """For each probe ``(*keys, _val, _pid)``, the payload ``_pay`` of the last
    candidate ``(*keys, _val, _pay)`` with ``_val <= probe _val`` (ties to the
    larger payload). A running ``last`` over the union, partitioned by keys."""
    u = candidates.select(*keys, "_val", F.lit(0).alias("_t"), "_pay", F.lit(None).cast("int").alias("_pid")).unionByName(
        probes.select(*keys, "_val", F.lit(1).alias("_t"), F.lit(None).cast("int").alias("_pay"), "_pid")
    )
    w = Window.partitionBy(*keys).orderBy("_val", "_t", "_pay").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        u.withColumn(out, F.last("_pay", ignorenulls=True).over(w))
        .where(F.col("_t") == 1)
        .select(*keys, F.col("_pid"), out)
    )


#: Ranges of error values in which the pairs of a window are counted before its median is looked up.
_RANGES = 32


def _trailing_medians(errors: DataFrame, windows: DataFrame, keys: list[str], latest: list[Column]) -> DataFrame:
    """``(*keys, _h, mdape)``: the median of ``_mape`` in each window.

    A window ``(_h, _j, _t)`` holds all pairs of the horizons after ``_j`` up to
    ``_h`` and the first ``_t`` pairs of ``_j`` in the order ``latest``.

    Windows overlap, so their pairs are not copied but counted by ranges of
    values: what whole horizons hold follows from running counts. That tells in
    which range the median lies, and only the pairs of that range are sorted.
    """
    first = Window.partitionBy(*keys, "_h").orderBy(*latest, "_mape")
    pairs = errors.select(*keys, F.col("_h").alias("_g"), "_mape", F.row_number().over(first).alias("_q"))
    pairs = pairs.where(F.col("_mape").isNotNull())
    probs = [i / _RANGES for i in range(1, _RANGES)]
    bounds = pairs.groupBy(*keys).agg(F.percentile_approx("_mape", probs, 4 * _RANGES).alias("_bounds"))
    pairs = pairs.join(bounds, keys) if keys else pairs.crossJoin(F.broadcast(bounds))
    in_range = F.size(F.filter("_bounds", lambda b: b < F.col("_mape")))
    pairs = materialize(pairs.withColumn("_b", in_range).drop("_bounds"), "backtest_errors")

    counts = [F.count_if(F.col("_b") == i).alias(f"_n{i}") for i in range(_RANGES)]
    running = Window.partitionBy(*keys).orderBy("_g").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    horizons = windows.select(*keys, F.col("_h").alias("_g")).union(windows.select(*keys, "_j")).distinct()
    so_far = pairs.groupBy(*keys, "_g").agg(*counts).join(horizons, [*keys, "_g"], "full")
    so_far = so_far.select(*keys, "_g", *[F.coalesce(F.sum(f"_n{i}").over(running), F.lit(0)).alias(f"_n{i}") for i in range(_RANGES)])

    partial = (
        windows.join(pairs.withColumnRenamed("_g", "_j"), [*keys, "_j"])
        .where(F.col("_q") <= F.col("_t"))
        .groupBy(*keys, "_h")
        .agg(*[c.alias(f"_p{i}") for i, c in enumerate(counts)])
    )
    upper = so_far.select(*keys, F.col("_g").alias("_h"), *[F.col(f"_n{i}").alias(f"_u{i}") for i in range(_RANGES)])
    lower = so_far.withColumnRenamed("_g", "_j")
    both = windows.join(upper, [*keys, "_h"]).join(lower, [*keys, "_j"]).join(partial, [*keys, "_h"], "left")
    inside = [F.col(f"_u{i}") - F.col(f"_n{i}") + F.coalesce(f"_p{i}", F.lit(0)) for i in range(_RANGES)]
    both = both.select(*keys, "_h", "_j", "_t", F.array(*inside).alias("_inside")).withColumn(
        "_n", F.aggregate("_inside", F.lit(0).cast("long"), lambda total, n: total + n)
    )

    # The two middle places (the same one twice for an odd number), each with the range that it falls in.
    places = both.where("_n > 0").select(
        "*", F.posexplode(F.array(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))).alias("_side", "_place")
    )
    start = F.struct(F.lit(0).alias("_b"), F.col("_place").alias("_left"), F.lit(False).alias("_found"))
    found = F.aggregate(
        "_inside",
        start,
        lambda at, n: F.when(at["_found"] | (at["_left"] < n), F.struct(at["_b"].alias("_b"), at["_left"].alias("_left"), F.lit(True).alias("_found")))
        .otherwise(F.struct((at["_b"] + 1).alias("_b"), (at["_left"] - n).alias("_left"), F.lit(False).alias("_found"))),
    )
    places = places.withColumn("_at", found).select(*keys, "_h", "_j", "_t", "_side", F.col("_at._b").alias("_b"), F.col("_at._left").alias("_left"))
    own = (F.col("_g") > F.col("_j")) & (F.col("_g") <= F.col("_h")) | (F.col("_g") == F.col("_j")) & (F.col("_q") <= F.col("_t"))
    by_value = Window.partitionBy(*keys, "_h", "_side").orderBy("_mape")
    return (
        places.join(pairs, [*keys, "_b"])
        .where(own)
        .withColumn("_r", F.row_number().over(by_value))
        .where(F.col("_r") == F.col("_left") + 1)
        .groupBy(*keys, "_h")
        .agg(F.avg("_mape").alias("mdape"))
    )


def horizon_metrics(
    pairs: DataFrame,
    keys: Sequence[str] = (),
    horizon: str = "horizon",
    actual: str = "y",
    predicted: str = "yhat",
    lower: str = "yhat_lower",
    upper: str = "yhat_upper",
    window_frac: float = 0.1,
    latest: Sequence[str] = (),
) -> DataFrame:
    """Error metrics by forecast horizon, smoothed over the trailing
    ``w = max(1, floor(window_frac * pairs))`` pairs of each series.

    For horizon h, walk back from h through the horizons, taking all pairs of
    each while fewer than w are taken; the horizon that would exceed w adds
    its mean error once per remaining slot; the total is divided by w.
    Horizons with fewer than w pairs up to them are absent. ``mdape`` is the
    median absolute percentage error over all pairs of h and, while fewer
    than w, single pairs of the next earlier horizons until there are w. Of a
    horizon the pairs that are greatest by the columns ``latest`` come first.

    Output: ``*keys, horizon, mse, rmse, mae, mape, mdape, smape, coverage``.
    """
    keys = list(keys)
    a, p = F.col(actual), F.col(predicted)
    errs = _pair_errors(a, p, F.col(lower), F.col(upper))
    base = pairs.where(a.isNotNull() & p.isNotNull()).select(
        *keys, F.col(horizon).cast(T.IntegerType()).alias("_h"), *latest, *[e.alias(f"_{m}") for m, e in errs.items()]
    )
    base = materialize(base, "backtest_pairs")
    per_h = base.groupBy(*keys, "_h").agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(f"_{m}").alias(f"_s_{m}") for m in METRIC_ERRORS]
    )
    running = Window.partitionBy(*keys).orderBy("_h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = per_h.select(
        *keys,
        "_h",
        "_cnt",
        *[f"_s_{m}" for m in METRIC_ERRORS],
        F.sum("_cnt").over(running).alias("_c"),
        *[F.sum(f"_s_{m}").over(running).alias(f"_x_{m}") for m in METRIC_ERRORS],
        F.greatest(F.lit(1), F.floor(F.lit(window_frac) * F.sum("_cnt").over(whole))).cast(T.LongType()).alias("_w"),
    )
    # j*: the last horizon whose earlier-pairs count is at most C(h) - w.
    probes = cum.where(F.col("_c") >= F.col("_w")).select(
        *keys, (F.col("_c") - F.col("_w")).alias("_val"), F.col("_h").alias("_pid")
    )
    candidates = cum.select(*keys, (F.col("_c") - F.col("_cnt")).alias("_val"), F.col("_h").alias("_pay"))
    jstar = _as_of(probes, candidates, keys, "_j").withColumnRenamed("_pid", "_h")
    h_side = cum.join(jstar, keys + ["_h"])
    j_side = cum.select(
        *keys,
        F.col("_h").alias("_j"),
        F.col("_cnt").alias("_jcnt"),
        F.col("_c").alias("_jc"),
        *[F.col(f"_s_{m}").alias(f"_js_{m}") for m in METRIC_ERRORS],
        *[F.col(f"_x_{m}").alias(f"_jx_{m}") for m in METRIC_ERRORS],
    )
    joined = h_side.join(j_side, keys + ["_j"])
    slots = F.col("_w") - (F.col("_c") - F.col("_jc"))
    smoothed = joined.select(
        *keys,
        "_h",
        "_j",
        *[
            (
                (F.col(f"_x_{m}") - F.col(f"_jx_{m}") + slots * F.col(f"_js_{m}") / F.col("_jcnt")) / F.col("_w")
            ).alias(m)
            for m in METRIC_ERRORS
        ],
    )

    windows = joined.select(
        *keys, "_h", "_j", F.when(F.col("_j") == F.col("_h"), F.col("_cnt")).otherwise(slots).alias("_t")
    )
    mdape = _trailing_medians(base, materialize(windows, "backtest_windows"), keys, [F.desc(c) for c in latest])
    return smoothed.join(mdape, keys + ["_h"], "left").select(
        *keys,
        F.col("_h").alias("horizon"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        "mape",
        "mdape",
        "smape",
        "coverage",
    )


def curve_recovery(
    forecast: DataFrame,
    keys: Sequence[str],
    truth: str = "curve",
    observed: str = "y",
) -> DataFrame:
    """Per series: ``mean_abs_pct_error`` of ``yhat`` against a known noiseless
    ``truth`` column, and ``coverage``, the share of rows whose ``observed``
    value lies inside ``[yhat_lower, yhat_upper]``."""
    keys = list(keys)
    inside = (F.col("yhat_lower") <= F.col(observed)) & (F.col(observed) <= F.col("yhat_upper"))
    return forecast.groupBy(*keys).agg(
        F.avg(F.abs(F.col("yhat") - F.col(truth)) / F.abs(F.col(truth))).alias("mean_abs_pct_error"),
        F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"),
    )
