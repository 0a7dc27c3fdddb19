"""Many-series demand forecasting: trend plus Fourier seasonality.

The model (per series, on ``y / max|y|`` and time scaled to [0, 1]):

* trend ``g(t) = m + k t + sum_j delta_j max(t - c_j, 0)`` with up to 25
  changepoints ``c_j`` evenly spaced over the first 80% of the rows;
* seasonality ``s(t)``: Fourier terms on days since 1970-01-01, yearly
  (365.25 days, order 10), weekly (7, 3), monthly (30.5, 5) and optionally
  daily (1, 4);
* ``yhat = g (1 + s)`` (multiplicative) or ``g + s`` (additive);
* priors ``delta ~ Laplace(0, 0.05)``, ``beta ~ Normal(0, 10)`` (narrower where
  a series is too short to show a component, see ``seasonal_scales``),
  ``k, m ~ Normal(0, 5)``, fitted as a maximum a posteriori estimate by
  Gauss-Newton steps with the Laplace prior handled by reweighting;
* 95% interval ``yhat +- z sqrt(sigma^2 (1 + p / n) + (sigma^2 L / n +
  (2/3) S lambda^2 h^3) (1 + s)^2)`` in scaled units. ``p`` is the effective
  number of coefficients of ``n`` observations, ``L = 12 (t - 1/2)^2``
  the uncertainty of a straight line's slope, ``S`` the changepoint count,
  ``lambda`` the mean absolute changepoint delta and ``h = max(t - 1, 0)`` the
  distance past the history (``(1 + s)^2`` is dropped in additive mode, and
  ``p`` and ``L`` count as 0 inside the history). So the
  interval widens with future slope changes like the past ones, and on short
  series also with what they leave open about the coefficients.

Fitting runs once per series in ``groupBy(keys).applyInPandas`` over the
reduced series (one row per series and day), so thousands of series fit in
parallel and a task never holds raw sales lines. Prediction is pure column
arithmetic on the model table, joined to the forecast dates.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.fourier import SEASONALITIES, epoch_day, fourier_terms
from salescope.operators.series import future_dates

# The per-series fit runs in Python workers; shipping this module's code with
# the task lets it run where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ModelSettings:
    """Settings of the demand model; the defaults are the standard model."""

    seasonality_mode: str = "multiplicative"
    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    yearly_seasonality: bool = True
    weekly_seasonality: bool = True
    daily_seasonality: bool = False
    monthly_seasonality: bool = True
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    interval_width: float = 0.95
    max_iter: int = 100
    tol: float = 1e-5
    laplace_eps: float = 1e-3

    def components(self) -> list[tuple[str, float, int]]:
        """Enabled seasonal components as (name, period, order), in model order."""
        on = {
            "yearly": self.yearly_seasonality,
            "weekly": self.weekly_seasonality,
            "monthly": self.monthly_seasonality,
            "daily": self.daily_seasonality,
        }
        return [(name, *SEASONALITIES[name]) for name in ("yearly", "weekly", "monthly", "daily") if on[name]]

    @property
    def multiplicative(self) -> bool:
        if self.seasonality_mode not in ("multiplicative", "additive"):
            raise ValueError(f"unknown seasonality mode {self.seasonality_mode!r}")
        return self.seasonality_mode == "multiplicative"

    @property
    def z(self) -> float:
        return NormalDist().inv_cdf(0.5 + self.interval_width / 2.0)


DEFAULT_SETTINGS = ModelSettings()

MODEL_FIELDS = [
    T.StructField("first_ds", T.DateType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("t0", T.LongType()),
    T.StructField("t_span", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("trend_slope", T.DoubleType()),
    T.StructField("trend_offset", T.DoubleType()),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("n_coefficients", T.DoubleType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
]


def fourier_matrix(days: np.ndarray, settings: ModelSettings) -> np.ndarray:
    """Seasonal regressors, the same terms as ``fourier_terms`` in Spark."""
    cols = []
    d = days.astype(float)
    for _, period, order in settings.components():
        for n in range(1, order + 1):
            angle = d * (2.0 * math.pi * n) / float(period)
            cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def seasonal_scales(n: int, span: float, settings: ModelSettings) -> np.ndarray:
    """Prior standard deviation of every seasonal coefficient.

    It is ``seasonality_prior_scale`` once ``n`` observations over ``span`` days
    cover a whole period and are 12 to a coefficient, and falls steeply below
    that, so noise is not taken for a season.
    """
    scales = []
    for _, period, order in settings.components():
        seen = min(1.0, (span + 1.0) / period, n / (24.0 * order))
        scales += [settings.seasonality_prior_scale * max(seen, 0.1) ** 8] * (2 * order)
    return np.array(scales)


def fit_series(days: np.ndarray, y: np.ndarray, settings: ModelSettings = DEFAULT_SETTINGS) -> dict | None:
    """MAP fit of one series given epoch days and values; None when it has
    fewer than two distinct days."""
    ok = np.isfinite(y)
    days, y = np.asarray(days, dtype=np.int64)[ok], np.asarray(y, dtype=float)[ok]
    order = np.argsort(days, kind="stable")
    days, y = days[order], y[order]
    n = len(y)
    if n < 2 or days[-1] == days[0]:
        return None
    t0 = int(days[0])
    span = float(days[-1] - days[0])
    t = (days - t0) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale

    hist = int(math.floor(n * settings.changepoint_range))
    n_cp = max(0, min(settings.n_changepoints, hist - 1))
    cps = t[np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]] if n_cp > 0 else np.zeros(0)
    A = np.empty((n, 2 + n_cp))
    A[:, 0] = 1.0
    A[:, 1] = t
    if n_cp:
        A[:, 2:] = np.maximum(t[:, None] - cps[None, :], 0.0)
    X = fourier_matrix(days, settings)
    nt, nb = A.shape[1], X.shape[1]
    mult = settings.multiplicative

    theta = np.zeros(nt + nb)
    theta[:2] = np.linalg.lstsq(A[:, :2], ys, rcond=None)[0]
    prior = np.empty(nt + nb)
    prior[:2] = 1.0 / settings.trend_prior_scale**2
    prior[2:nt] = 1.0 / settings.changepoint_prior_scale**2
    prior[nt:] = 1.0 / seasonal_scales(n, span, settings) ** 2
    tau = settings.changepoint_prior_scale

    def model(th: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        g = A @ th[:nt]
        s = X @ th[nt:]
        return g, s, (g * (1.0 + s) if mult else g + s)

    _, _, yhat = model(theta)
    sigma2 = max(float(np.mean((ys - yhat) ** 2)), 1e-8)
    converged = False
    it = 0
    for it in range(1, settings.max_iter + 1):
        g, s, yhat = model(theta)
        J = np.hstack([A * (1.0 + s)[:, None], X * g[:, None]]) if mult else np.hstack([A, X])
        if it > 3 and n_cp:
            # Laplace prior as a reweighted ridge around the current deltas,
            # on the smoothed magnitude sqrt(delta^2 + eps^2).
            prior[2:nt] = 1.0 / (tau * np.sqrt(theta[2:nt] ** 2 + settings.laplace_eps**2))
        JtJ = J.T @ J
        H = JtJ + sigma2 * np.diag(prior)
        rhs = J.T @ (ys - yhat) - sigma2 * prior * theta
        sol = np.linalg.solve(H, np.column_stack([rhs, JtJ]))
        step = sol[:, 0]
        # Gauss-Newton step, halved while it does not lower the penalized
        # objective (the multiplicative model is bilinear in trend and season).
        before = float(np.sum((ys - yhat) ** 2)) + sigma2 * float(prior @ (theta * theta))
        prev = yhat
        for _ in range(6):
            candidate = theta + step
            _, _, yhat = model(candidate)
            after = float(np.sum((ys - yhat) ** 2)) + sigma2 * float(prior @ (candidate * candidate))
            if after <= before:
                break
            step = step / 2.0
        theta = candidate
        dof = float(np.trace(sol[:, 1:]))
        sigma2 = max(float(np.sum((ys - yhat) ** 2)) / max(n - dof, 1.0), 1e-8)
        # Stop when the fitted curve no longer moves; deltas pushed towards
        # zero by the Laplace prior keep shrinking without changing the fit.
        if it > 3 and float(np.max(np.abs(yhat - prev))) < settings.tol:
            converged = True
            break
    return {
        "t0": t0,
        "t_span": span,
        "y_scale": y_scale,
        "trend_offset": float(theta[0]),
        "trend_slope": float(theta[1]),
        "deltas": [float(v) for v in theta[2:nt]],
        "changepoints": [float(v) for v in cps],
        "beta": [float(v) for v in theta[nt:]],
        "sigma": math.sqrt(sigma2),
        "n_coefficients": dof,
        "n_obs": n,
        "iterations": it,
        "converged": converged,
    }


def fit_models(
    series: DataFrame, keys: Sequence[str] = (), settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Model table: one row per series with at least two days; series with a
    null key or fewer than two days are skipped. Columns: ``*keys`` then
    ``first_ds, last_ds, t0, t_span, y_scale, trend_slope, trend_offset,
    deltas, changepoints, beta, sigma, n_coefficients, n_obs, iterations,
    converged``."""
    keys = list(keys)
    clash = set(keys) & {f.name for f in MODEL_FIELDS}
    if clash:
        raise ValueError(f"series keys collide with model columns: {sorted(clash)}")
    group = keys or ["_series"]
    data = series.select(*keys, epoch_day("ds").alias("_d"), F.col("y").cast(T.DoubleType()).alias("y"))
    if not keys:
        data = data.withColumn("_series", F.lit(0))
    for k in keys:
        data = data.where(F.col(k).isNotNull())
    key_fields = [series.schema[k] for k in keys] if keys else [T.StructField("_series", T.IntegerType(), False)]
    schema = T.StructType(key_fields + MODEL_FIELDS)
    columns = [f.name for f in schema.fields]
    epoch = pd.Timestamp("1970-01-01")

    def fit_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for _, one in pdf.groupby(group, sort=False):
            model = fit_series(one["_d"].to_numpy(), one["y"].to_numpy(), settings)
            if model is None:
                continue
            row = {g: one[g].iloc[0] for g in group}
            row["first_ds"] = (epoch + pd.Timedelta(days=int(one["_d"].min()))).date()
            row["last_ds"] = (epoch + pd.Timedelta(days=int(one["_d"].max()))).date()
            row.update(model)
            rows.append(row)
        return pd.DataFrame(rows, columns=columns)

    # Fitting is CPU-bound while the reduced series are small: series are
    # hashed into buckets (one Python call fits a bucket's series in turn)
    # and the buckets are spread explicitly over the cluster's cores, since
    # size-based coalescing would otherwise pack every fit into one task. A
    # bucket holds about (series rows / buckets) rows; one series is at most
    # one row per day.
    spark = series.sparkSession
    parts = max(spark.sparkContext.defaultParallelism * 2, 1) if keys else 1
    # Many buckets per partition keep the hash placement of buckets even.
    buckets = parts * 16 if keys else 1
    bucketed = data.withColumn("_bucket", F.pmod(F.xxhash64(*group), F.lit(buckets)))
    fitted = bucketed.repartition(parts, "_bucket").groupBy("_bucket").applyInPandas(fit_bucket, schema)
    return fitted.drop("_series") if not keys else fitted


def _sum(terms: list[Column]) -> Column:
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total


def predict(
    models: DataFrame,
    dates: DataFrame,
    keys: Sequence[str] = (),
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """``(*keys, ds, yhat, yhat_lower, yhat_upper, trend, <components>)`` for
    every date row of a fitted series. Components are fractions of the trend
    in multiplicative mode and units of ``y`` in additive mode; a disabled
    yearly or weekly component is 0.

    The sums over changepoints and Fourier terms are unrolled into plain
    column arithmetic (the term counts are fixed by the settings), so the
    whole projection compiles into generated code.
    """
    keys = list(keys)
    if keys:
        # The date rows are few bytes but many rows of arithmetic each; spread
        # them over the cores rather than letting size-based coalescing pack
        # them into one task.
        parts = max(dates.sparkSession.sparkContext.defaultParallelism * 2, 1)
        joined = dates.repartition(parts, *keys).join(models, keys)
    else:
        joined = dates.crossJoin(F.broadcast(models))
    d = epoch_day("ds").cast(T.DoubleType())
    t = (d - F.col("t0")) / F.col("t_span")
    hinges = [
        F.coalesce(F.get(F.col("deltas"), j) * F.greatest(t - F.get(F.col("changepoints"), j), F.lit(0.0)), F.lit(0.0))
        for j in range(settings.n_changepoints)
    ]
    trend_s = F.col("trend_offset") + F.col("trend_slope") * t + _sum(hinges)
    comps: dict[str, Column] = {}
    offset = 0
    for name, period, order in settings.components():
        terms = []
        for n in range(1, order + 1):
            angle = d * F.lit(2.0 * math.pi * n) / F.lit(float(period))
            terms.append(F.get(F.col("beta"), offset) * F.sin(angle))
            terms.append(F.get(F.col("beta"), offset + 1) * F.cos(angle))
            offset += 2
        comps[name] = _sum(terms)
    n_cp = F.size("deltas")
    abs_sum = _sum([F.coalesce(F.abs(F.get(F.col("deltas"), j)), F.lit(0.0)) for j in range(settings.n_changepoints)])
    # First projection: the per-row sums, each computed once.
    parts = joined.select(
        *keys,
        "ds",
        "sigma",
        "n_coefficients",
        "n_obs",
        "y_scale",
        trend_s.alias("_g"),
        F.greatest(t - F.lit(1.0), F.lit(0.0)).alias("_h"),
        (F.lit(2.0 / 3.0) * n_cp * (abs_sum / F.greatest(n_cp, F.lit(1))) ** 2).alias("_slope"),
        *[c.alias(f"_s_{name}") for name, c in comps.items()],
    )
    g, h, scale = F.col("_g"), F.col("_h"), F.col("y_scale")
    s_total = _sum([F.col(f"_s_{name}") for name in comps])
    mult = settings.multiplicative
    yhat_s = g * (F.lit(1.0) + s_total) if mult else g + s_total
    noise = F.col("sigma") * F.col("sigma")
    # What the fit leaves open counts past the history; inside it, the residuals already show it.
    open_noise = F.when(h > 0, noise / F.col("n_obs")).otherwise(F.lit(0.0))
    line_var = open_noise * F.lit(12.0) * (h + F.lit(0.5)) * (h + F.lit(0.5))
    slope_var = F.col("_slope") * h * h * h + line_var
    if mult:
        slope_var = slope_var * (F.lit(1.0) + s_total) * (F.lit(1.0) + s_total)
    half = F.lit(settings.z) * F.sqrt(noise + open_noise * F.col("n_coefficients") + slope_var)
    scaled = parts.select(
        *keys, "ds", (yhat_s * scale).alias("yhat"), (half * scale).alias("_half"), (g * scale).alias("trend"),
        *[(F.col(f"_s_{n}") if mult else F.col(f"_s_{n}") * scale).alias(n) for n in comps],
    )
    out = {
        "yhat": F.col("yhat"),
        "yhat_lower": F.col("yhat") - F.col("_half"),
        "yhat_upper": F.col("yhat") + F.col("_half"),
        "trend": F.col("trend"),
    }
    for name in ("yearly", "weekly", "monthly", "daily"):
        if name in comps:
            out[name] = F.col(name)
        elif name in ("yearly", "weekly"):
            out[name] = F.lit(0.0)
    return scaled.select(*keys, "ds", *[v.alias(k) for k, v in out.items()])


FORECAST_COLUMNS = ["ds", "yhat", "yhat_lower", "yhat_upper", "trend", "yearly", "weekly"]


def forecast(
    series: DataFrame,
    periods: int,
    freq: str = "D",
    keys: Sequence[str] = (),
    settings: ModelSettings = DEFAULT_SETTINGS,
    models: DataFrame | None = None,
) -> DataFrame:
    """Fit (unless ``models`` is given) and predict every training date plus
    ``periods`` later dates per series: ``*keys`` and ``FORECAST_COLUMNS``."""
    keys = list(keys)
    if models is None:
        models = fit_models(series, keys, settings)
    dates = future_dates(series, periods, freq, keys).select(*keys, "ds")
    return predict(models, dates, keys, settings).select(*keys, *FORECAST_COLUMNS)
