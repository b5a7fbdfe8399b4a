"""Forecast tables read as probability distributions.

A forecast table holds ``(model, meter_id, origin_ts, step, ts, params)`` with unconstrained
parameters; ``model_specs`` names each model's family.  Each family below turns parameters
into CDF, log density, mean, quantiles and CRPS:

- ``normal``: ``loc = p0``, ``sd = 0.001 + softplus(0.05 p1)``.
- ``mixture``: three components of ``[logit, loc, raw scale]``; softmax weights, softplus scales.
- ``quantile_grid``: ordered quantiles ``q0 = p0, qk = q(k-1) + softplus(pk)`` at evenly spaced
  levels; the CDF is piecewise linear through the knots, 0 at or below the first and 1 at or
  above the last.
- ``bernstein_flow``: see ``loadcast.functions.kernels.Flow``.

Normal, mixture and grid are native column expressions (closed forms; the grid uses array
functions).  The flow and mixture quantiles need root finding or quadrature and run as
vectorised NumPy kernels in Arrow-batched pandas UDFs.  The climatological ensemble is scored
from ranks of its members, never by attaching a member array to each observation.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.functions import kernels
from loadcast.functions.arrays import count_at_most, count_below_of
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ship_by_value
from loadcast.functions.numeric import (
    crps_a,
    normal_crps,
    softplus,
    std_normal_cdf,
    std_normal_logpdf,
)

KEY, TS = "meter_id", "ts"
FORECAST_KEY = ("model", KEY, "origin_ts", "step")
FAMILIES = ("normal", "mixture", "quantile_grid", "bernstein_flow")
DX = 0.01
EPS = 2.0**-23
CELL_RANGES = 32  # value ranges of a calendar cell that are ordered on their own
DEFAULT_LEVELS = tuple(round(k / 100, 2) for k in range(1, 100))


def p(i: int) -> Column:
    """Parameter i (0-based) of the row."""
    return F.col("params")[i]


# ---------------------------------------------------------------- rows and observations

def forecast_rows(forecasts: DataFrame, specs: DataFrame, families: Sequence[str] | None = None) -> DataFrame:
    """Distinct forecast rows without NaN or missing parameters, with their family and grid levels.

    ``model_specs`` is a configuration table with one row per model; it is broadcast after a
    size check.
    """
    ok = forecasts.where(~F.exists("params", lambda x: x.isNull() | F.isnan(x)))
    spec = specs.select("model", "family", "n_params", "min_level", "max_level")
    if families is not None:
        spec = spec.where(F.col("family").isin(list(families)))
    return ok.join(broadcast_if_small(spec), "model", "inner").dropDuplicates()


def observations(merged: DataFrame, scale: Column | float = 1.0, value: str = "load") -> DataFrame:
    """``(meter_id, ts, y)`` with ``y = load / scale`` for every non-null merged load."""
    s = scale if isinstance(scale, Column) else F.lit(float(scale))
    obs = merged.where(F.col(value).isNotNull()).select(KEY, TS, F.try_divide(F.col(value), s).alias("y"))
    return obs.where(F.col("y").isNotNull())


def with_observations(rows: DataFrame, obs: DataFrame) -> DataFrame:
    """Forecast rows joined to their observation on ``(meter_id, ts)``; rows without one are dropped."""
    return rows.join(obs, [KEY, TS], "inner")


# ---------------------------------------------------------------- normal

def normal_loc() -> Column:
    return p(0)


def normal_sd() -> Column:
    return F.lit(0.001) + softplus(F.lit(0.05) * p(1))


def normal_z(y: Column) -> Column:
    return (y - normal_loc()) / normal_sd()


# ---------------------------------------------------------------- mixture (three components)

N_COMPONENTS = 3


def _logits() -> list[Column]:
    return [p(3 * i) for i in range(N_COMPONENTS)]


def mixture_log_weights() -> list[Column]:
    lg = _logits()
    m = F.greatest(*lg)
    lse = m + F.log(sum((F.exp(x - m) for x in lg), F.lit(0.0)))
    return [x - lse for x in lg]


def mixture_locs() -> list[Column]:
    return [p(3 * i + 1) for i in range(N_COMPONENTS)]


def mixture_sds() -> list[Column]:
    return [softplus(p(3 * i + 2)) for i in range(N_COMPONENTS)]


def with_mixture(df: DataFrame) -> DataFrame:
    """Add ``weights``, ``locs`` and ``sds`` arrays (component order)."""
    return df.withColumns(
        {
            "weights": F.array(*[F.exp(w) for w in mixture_log_weights()]),
            "locs": F.array(*mixture_locs()),
            "sds": F.array(*mixture_sds()),
        }
    )


def _w(i: int) -> Column:
    return F.col("weights")[i]


def _loc(i: int) -> Column:
    return F.col("locs")[i]


def _sd(i: int) -> Column:
    return F.col("sds")[i]


def mixture_cdf(y: Column) -> Column:
    """Σ wᵢ Φ((y - μᵢ)/σᵢ).  Φ is written once and mapped over the three standardised values,
    which keeps the generated code small; a component whose scale underflowed to 0 is a
    point mass (a step at μᵢ)."""
    z = F.array(*[F.try_divide(y - _loc(i), _sd(i)) for i in range(N_COMPONENTS)])
    phi = F.transform(z, std_normal_cdf)
    terms = [
        _w(i) * F.coalesce(phi[i], F.when(y >= _loc(i), F.lit(1.0)).otherwise(F.lit(0.0)))
        for i in range(N_COMPONENTS)
    ]
    return sum(terms, F.lit(0.0))


def mixture_log_pdf(y: Column) -> Column:
    """ln Σ wᵢ φ(zᵢ)/σᵢ by log-sum-exp, finite wherever a term's logarithm is."""
    terms = [
        lw + std_normal_logpdf(F.try_divide(y - _loc(i), _sd(i))) - F.log(_sd(i))
        for i, lw in enumerate(mixture_log_weights())
    ]
    m = F.greatest(*terms)
    return m + F.log(sum((F.coalesce(F.exp(t - m), F.lit(0.0)) for t in terms), F.lit(0.0)))


def mixture_mean() -> Column:
    return sum((_w(i) * _loc(i) for i in range(N_COMPONENTS)), F.lit(0.0))


def mixture_sd() -> Column:
    """√ Σ wᵢ (σᵢ² + (μᵢ - μ)²) with μ the mixture's mean."""
    off = [_loc(i) - mixture_mean() for i in range(N_COMPONENTS)]
    return F.sqrt(sum((_w(i) * (_sd(i) * _sd(i) + off[i] * off[i]) for i in range(N_COMPONENTS)), F.lit(0.0)))


def mixture_crps(y: Column) -> Column:
    """Σ wᵢ A(y - μᵢ, σᵢ) - ½ ΣΣ wᵢwⱼ A(μᵢ - μⱼ, √(σᵢ² + σⱼ²)) (Grimit et al. 2006).

    A is even in its first argument, so each pair is counted once and doubled, and the
    diagonal terms A(0, √2 σᵢ) = 2√2 σᵢ φ(0) need no CDF.  The six A terms are one
    ``zip_with`` over (m, s) arrays, so A is written once.
    """
    pairs = [(i, j) for i in range(N_COMPONENTS) for j in range(i + 1, N_COMPONENTS)]
    ms = [y - _loc(i) for i in range(N_COMPONENTS)] + [_loc(i) - _loc(j) for i, j in pairs]
    ss = [_sd(i) for i in range(N_COMPONENTS)] + [F.sqrt(_sd(i) * _sd(i) + _sd(j) * _sd(j)) for i, j in pairs]
    a = F.zip_with(F.array(*ms), F.array(*ss), crps_a)
    first = sum((_w(i) * a[i] for i in range(N_COMPONENTS)), F.lit(0.0))
    diag = sum((_w(i) * _w(i) * _sd(i) for i in range(N_COMPONENTS)), F.lit(0.0)) * F.lit(2.0 / math.sqrt(math.pi))
    cross = sum((F.lit(2.0) * _w(i) * _w(j) * a[N_COMPONENTS + k] for k, (i, j) in enumerate(pairs)), F.lit(0.0))
    return first - F.lit(0.5) * (diag + cross)


# ---------------------------------------------------------------- quantile grid

def noncrossing(params: Column) -> Column:
    """q0 = p0, qk = q(k-1) + softplus(pk): a running sum that never decreases."""
    return F.aggregate(
        F.slice(params, 2, F.size(params)),
        F.array(params[0]),
        lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + softplus(x))),
    )


def with_grid(df: DataFrame, values: Column | None = None) -> DataFrame:
    """Add ``values`` (ordered quantiles, by default those of ``params``) and the level step of the grid."""
    n = F.col("n_params")
    return df.withColumns(
        {
            "values": noncrossing(F.col("params")) if values is None else values,
            "_lstep": (F.col("max_level") - F.col("min_level")) / (n - F.lit(1)),
        }
    )


def with_ready_grid(df: DataFrame, min_level: float, max_level: float, quantiles: str = "quantiles") -> DataFrame:
    """Rows whose ``quantiles`` are final values at evenly spaced levels, as quantile-grid rows.

    Nothing is summed or transformed.  Rows with a missing quantile are dropped.
    """
    whole = df.where(F.col(quantiles).isNotNull() & ~F.exists(quantiles, lambda q: q.isNull() | F.isnan(q)))
    levels = {"n_params": F.size(quantiles), "min_level": F.lit(float(min_level)), "max_level": F.lit(float(max_level))}
    return with_grid(whole.withColumns(levels), F.col(quantiles))


def _level(k: Column) -> Column:
    """Level of knot k (0-based)."""
    return F.col("min_level") + k * F.col("_lstep")


def grid_cdf(x: Column) -> Column:
    v = F.col("values")
    first, last = v[0], F.element_at(v, -1)
    k = F.size(F.filter(v, lambda t: t <= x))
    a, b = F.element_at(v, k), F.element_at(v, k + 1)
    la, lb = _level((k - 1).cast("double")), _level(k.cast("double"))
    inner = la + (lb - la) * (x - a) / (b - a)
    return F.when(x <= first, F.lit(0.0)).when(x >= last, F.lit(1.0)).otherwise(inner)


def grid_log_pdf(y: Column, dx: float = DX, eps: float = EPS) -> Column:
    return F.log((grid_cdf(y + F.lit(dx)) - grid_cdf(y - F.lit(dx)) + F.lit(eps)) / F.lit(2 * dx))


def grid_quantile(level: Column) -> Column:
    """Linear interpolation between knots; NULL outside [min_level, max_level]."""
    v = F.col("values")
    n = F.col("n_params")
    t = (level - F.col("min_level")) / F.col("_lstep")
    t = F.when(F.abs(t - F.round(t)) < F.lit(1e-9), F.round(t)).otherwise(t)
    j = F.least(F.greatest(F.floor(t), F.lit(0)), n - F.lit(2)).cast("int")
    a, b = F.element_at(v, j + 1), F.element_at(v, j + 2)
    x = a + (t - j) * (b - a)
    tol = F.lit(1e-12)
    inside = (level >= F.col("min_level") - tol) & (level <= F.col("max_level") + tol)
    return F.when(inside, x)


def grid_mean() -> Column:
    """Exact mean: point masses lo at the first knot and 1 - hi at the last, linear in between."""
    v = F.col("values")
    first, last = v[0], F.element_at(v, -1)
    total = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x)
    middle = F.col("_lstep") * (total - (first + last) / F.lit(2.0))
    return F.col("min_level") * first + middle + (F.lit(1.0) - F.col("max_level")) * last


def grid_sd() -> Column:
    """Exact standard deviation of the same distribution as ``grid_mean``."""
    def spread(mean: Column) -> Column:
        off = F.transform("values", lambda v: v - mean)
        first, last = off[0], F.element_at(off, -1)
        pairs = F.zip_with(F.slice(off, 1, F.size(off) - 1), F.slice(off, 2, F.size(off) - 1), lambda a, b: (a * a + a * b + b * b) / 3.0)
        middle = F.aggregate(pairs, F.lit(0.0), lambda acc, x: acc + x) * F.col("_lstep")
        return F.sqrt(F.col("min_level") * first * first + middle + (F.lit(1.0) - F.col("max_level")) * last * last)

    # The mean is bound once, as the only element of an array.
    return F.transform(F.array(grid_mean()), spread)[0]


def grid_crps(y: Column) -> Column:
    """∫ (F - 1{x ≥ y})², summed exactly over the linear segments and the two outer pieces."""
    v = F.col("values")
    first, last = v[0], F.element_at(v, -1)

    def seg(acc: Column, k: Column) -> Column:
        a, b = F.element_at(v, k + 1), F.element_at(v, k + 2)
        fa, fb = _level(k.cast("double")), _level((k + 1).cast("double"))
        w = b - a
        left = w * (fa * fa + fa * fb + fb * fb) / 3.0
        ga, gb = F.lit(1.0) - fa, F.lit(1.0) - fb
        right = w * (ga * ga + ga * gb + gb * gb) / 3.0
        c = fa + (fb - fa) * F.try_divide(y - a, w)
        gc = F.lit(1.0) - c
        split = (y - a) * (fa * fa + fa * c + c * c) / 3.0 + (b - y) * (gc * gc + gc * gb + gb * gb) / 3.0
        return acc + F.when(b <= y, left).when(a >= y, right).otherwise(split)

    inner = F.aggregate(F.sequence(F.lit(0), F.col("n_params") - 2), F.lit(0.0), seg)
    return inner + F.greatest(first - y, F.lit(0.0)) + F.greatest(y - last, F.lit(0.0))


# ---------------------------------------------------------------- pandas UDF wrappers of the kernels

ship_by_value(kernels)

def _matrix(series: pd.Series) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Group row positions of a Series of arrays by length, returning (positions, matrices)."""
    arrays = series.to_numpy()
    lengths = np.fromiter((len(a) for a in arrays), dtype=int, count=len(arrays))
    groups, mats = [], []
    for n in np.unique(lengths):
        idx = np.nonzero(lengths == n)[0]
        groups.append(idx)
        mats.append(np.stack([np.asarray(arrays[i], dtype=float) for i in idx]) if n else np.empty((len(idx), 0)))
    return groups, mats


@F.pandas_udf(T.StructType([T.StructField("cdf", T.DoubleType()), T.StructField("log_pdf", T.DoubleType())]))
def _flow_eval(params: pd.Series, y: pd.Series) -> pd.DataFrame:
    cdf = np.full(len(params), np.nan)
    lp = np.full(len(params), np.nan)
    yy = y.to_numpy(dtype=float)
    for idx, m in zip(*_matrix(params)):
        c, l = kernels.flow_cdf_logpdf(m, yy[idx])
        cdf[idx], lp[idx] = c, l
    return pd.DataFrame({"cdf": cdf, "log_pdf": lp})


def _per_row_udf(fn):
    @F.pandas_udf(T.DoubleType())
    def run(params: pd.Series) -> pd.Series:
        out = np.full(len(params), np.nan)
        for idx, m in zip(*_matrix(params)):
            out[idx] = fn(m)
        return pd.Series(out)

    return run


_flow_mean = _per_row_udf(kernels.flow_mean)
_flow_sd = _per_row_udf(kernels.flow_sd)


@F.pandas_udf(T.DoubleType())
def _flow_crps(params: pd.Series, y: pd.Series) -> pd.Series:
    out = np.full(len(params), np.nan)
    yy = y.to_numpy(dtype=float)
    for idx, m in zip(*_matrix(params)):
        out[idx] = kernels.flow_crps(m, yy[idx])
    return pd.Series(out)


def _levels_udf(fn):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def run(params: pd.Series, levels: pd.Series) -> pd.Series:
        out = [None] * len(params)
        lv = np.asarray(levels.iloc[0], dtype=float) if len(levels) else np.empty(0)
        for idx, m in zip(*_matrix(params)):
            q = fn(m, lv)
            for r, i in enumerate(idx):
                out[i] = q[r]
        return pd.Series(out)

    return run


_flow_quantiles = _levels_udf(kernels.flow_quantiles)
_mixture_quantiles = _levels_udf(kernels.mixture_quantiles)


# ---------------------------------------------------------------- per-family evaluation

def _levels_literal(levels: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in levels])


def _z_literal(levels: Sequence[float]) -> Column:
    std = NormalDist()
    return F.array(*[F.lit(std.inv_cdf(float(x)) if 0 < x < 1 else float("nan")) for x in levels])


def family_frame(rows: DataFrame, family: str) -> DataFrame:
    """Rows of one family with the derived columns its expressions need."""
    f = rows.where(F.col("family") == family)
    if family == "mixture":
        return with_mixture(f)
    if family == "quantile_grid":
        return with_grid(f)
    return f


def evaluate(frame: DataFrame, family: str, y: str = "y") -> DataFrame:
    """Add ``cdf`` and ``log_pdf`` at ``y`` for rows of one family (see ``family_frame``)."""
    yc = F.col(y)
    if family == "normal":
        z = normal_z(yc)
        return frame.withColumns({"cdf": std_normal_cdf(z), "log_pdf": std_normal_logpdf(z) - F.log(normal_sd())})
    if family == "mixture":
        return frame.withColumns({"cdf": mixture_cdf(yc), "log_pdf": mixture_log_pdf(yc)})
    if family == "quantile_grid":
        return frame.withColumns({"cdf": grid_cdf(yc), "log_pdf": grid_log_pdf(yc)})
    if family == "bernstein_flow":
        r = frame.withColumn("_fe", _flow_eval(F.col("params"), yc))
        return r.withColumns({"cdf": F.col("_fe.cdf"), "log_pdf": F.col("_fe.log_pdf")}).drop("_fe")
    raise ValueError(f"unknown family {family!r}")


def mean_of(frame: DataFrame, family: str) -> DataFrame:
    """Add the predictive ``mean``."""
    if family == "normal":
        return frame.withColumn("mean", normal_loc())
    if family == "mixture":
        return frame.withColumn("mean", mixture_mean())
    if family == "quantile_grid":
        return frame.withColumn("mean", grid_mean())
    if family == "bernstein_flow":
        return frame.withColumn("mean", _flow_mean(F.col("params")))
    raise ValueError(f"unknown family {family!r}")


def sd_of(frame: DataFrame, family: str) -> DataFrame:
    """Add the predictive standard deviation ``sd``."""
    if family == "normal":
        return frame.withColumn("sd", normal_sd())
    if family == "mixture":
        return frame.withColumn("sd", mixture_sd())
    if family == "quantile_grid":
        return frame.withColumn("sd", grid_sd())
    if family == "bernstein_flow":
        return frame.withColumn("sd", _flow_sd(F.col("params")))
    raise ValueError(f"unknown family {family!r}")


def crps_of(frame: DataFrame, family: str, y: str = "y") -> DataFrame:
    """Add ``crps`` at ``y``: closed forms, exact segment sums for grids, quadrature for flows."""
    yc = F.col(y)
    if family == "normal":
        return frame.withColumn("crps", normal_crps(normal_z(yc), normal_sd()))
    if family == "mixture":
        return frame.withColumn("crps", mixture_crps(yc))
    if family == "quantile_grid":
        return frame.withColumn("crps", grid_crps(yc))
    if family == "bernstein_flow":
        return frame.withColumn("crps", _flow_crps(F.col("params"), yc))
    raise ValueError(f"unknown family {family!r}")


def quantiles_of(frame: DataFrame, family: str, levels: Sequence[float]) -> DataFrame:
    """Add ``quantiles``, an array aligned with ``levels``."""
    lv = _levels_literal(levels)
    if family == "normal":
        q = F.transform(_z_literal(levels), lambda z: normal_loc() + normal_sd() * z)
    elif family == "quantile_grid":
        q = F.transform(lv, grid_quantile)
    elif family == "mixture":
        q = _mixture_quantiles(F.col("params"), lv)
    elif family == "bernstein_flow":
        q = _flow_quantiles(F.col("params"), lv)
    else:
        raise ValueError(f"unknown family {family!r}")
    return frame.withColumn("quantiles", q)


def union_families(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def present_families(specs: DataFrame) -> list[str]:
    """Families named in the (small) model configuration table."""
    names = {r["family"] for r in specs.select("family").distinct().collect()}
    unknown = names - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown families in model_specs: {sorted(unknown)}")
    return [f for f in FAMILIES if f in names]


# ---------------------------------------------------------------- composed evaluations

def scored_rows(rows: DataFrame, obs: DataFrame, families: Sequence[str], what: Sequence[str] = ("cdf", "log_pdf"),
                levels: Sequence[float] | None = None,
                store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Forecast rows with observations and the requested statistics of every family, as one frame.

    ``what`` may hold ``cdf``/``log_pdf``, ``mean``, ``sd``, ``crps`` and ``quantiles`` (needs ``levels``).
    Each family reads the forecast-observation join; ``store`` (e.g. write to the shared
    checkpoint folder and read back) makes that join, with its shuffles, run once for all
    families instead of once per family.
    """
    frames = []
    joined = with_observations(rows, obs)
    if store is not None and len(families) > 1:
        joined = store(joined)
    for fam in families:
        f = family_frame(joined, fam)
        if "cdf" in what or "log_pdf" in what:
            f = evaluate(f, fam)
        if "mean" in what:
            f = mean_of(f, fam)
        if "sd" in what:
            f = sd_of(f, fam)
        if "crps" in what:
            f = crps_of(f, fam)
        if "quantiles" in what:
            f = quantiles_of(f, fam, levels or DEFAULT_LEVELS)
        keep = ["model", KEY, "origin_ts", "step", TS, "y", "family", "n_params", "min_level", "max_level"]
        stats = [c for c in ("cdf", "log_pdf", "mean", "sd", "crps", "quantiles") if c in f.columns]
        frames.append(f.select(*keep, *stats))
    return union_families(frames)


def forecast_quantiles(rows: DataFrame, families: Sequence[str], levels: Sequence[float] = DEFAULT_LEVELS) -> DataFrame:
    """One row per forecast row and level with its quantile (NULL outside a grid's levels)."""
    frames = [quantiles_of(family_frame(rows, fam), fam, levels).select(*FORECAST_KEY, TS, "quantiles") for fam in families]
    q = union_families(frames)
    lv = _levels_literal(levels)
    return q.select(*FORECAST_KEY, TS, F.explode(F.arrays_zip(lv.alias("level"), F.col("quantiles").alias("quantile"))).alias("_lq")).select(
        *FORECAST_KEY, TS, F.col("_lq.level").alias("level"), F.col("_lq.quantile").alias("quantile")
    )


# ---------------------------------------------------------------- climatological ensemble

def ensemble_crps(members: Column, y: Column) -> Column:
    """CRPS of an empirical ensemble: mean |xᵢ - y| - Σ (2i - n - 1) x₍ᵢ₎ / n² over sorted members."""
    s = F.array_sort(members)
    n = F.size(s)
    spread = F.aggregate(
        F.zip_with(s, F.sequence(F.lit(1), n), lambda x, i: (F.lit(2) * i - n - F.lit(1)) * x),
        F.lit(0.0), lambda acc, v: acc + v,
    )
    mad = F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.abs(x - y))
    return F.when(n > 0, mad / n - spread / (n * n))


def count_members(rows: DataFrame, members: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Add ``_le``, the members of the row's cell up to ``_x``, and ``_n``, all of them.

    ``rows`` are members (``_kind`` 0) and others (``_kind`` 1), which count no member; rows of cells
    without members go.  A cell is cut into value ranges of about equal size.  Rows are ordered within
    a range only, and the members of the ranges before it are added, so no task holds a whole cell.
    """
    levels = F.array(*[F.lit(i / CELL_RANGES) for i in range(1, CELL_RANGES)])
    cuts = members.groupBy(*cell).agg(F.percentile_approx("value", levels, 1000).alias("_cuts")).where(F.col("_cuts").isNotNull())
    # One row per calendar cell, and one per range of it: bounded by the calendar, so both are broadcast.
    dealt = rows.join(F.broadcast(cuts), list(cell)).withColumn(
        "_range", count_below_of(F.col("_cuts"), CELL_RANGES - 1, F.col("_x"))).drop("_cuts")
    sizes = dealt.groupBy(*cell, "_range").agg(F.sum(1 - F.col("_kind")).alias("_own"))
    whole = Window.partitionBy(*cell)
    before = F.sum("_own").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_own")
    sizes = sizes.select(*cell, "_range", before.alias("_before"), F.sum("_own").over(whole).alias("_n"))
    running = Window.partitionBy(*cell, "_range").orderBy("_x", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = dealt.withColumn("_le", F.sum(1 - F.col("_kind")).over(running)).join(F.broadcast(sizes), [*cell, "_range"])
    return counted.withColumn("_le", F.col("_le") + F.col("_before")).drop("_before", "_range")


def ensemble_scores(
    members: DataFrame,
    obs: DataFrame,
    cell: Sequence[str] = ("day_of_year", "slot"),
    dx: float = DX,
    eps: float = EPS,
) -> DataFrame:
    """Empirical CDF and log density of each observation's cell ensemble, from ranks.

    Members and three probes per observation (``y - dx``, ``y``, ``y + dx``) are ordered
    together, members before probes on ties, and a running member count gives
    ``F(x) = share of members ≤ x`` for each probe.  ``members`` and ``obs`` are read more than
    once and should be stored.
    """
    # Members of cells without observations score nothing; the cells are bounded by the calendar.
    members = members.join(F.broadcast(obs.select(*cell).distinct()), list(cell), "left_semi")
    m = members.select(*cell, F.col("value").alias("_x"), F.lit(0).alias("_kind"),
                       F.lit(None).cast("long").alias(KEY), F.lit(None).cast("timestamp_ntz").alias(TS),
                       F.lit(None).cast("double").alias("y"), F.lit(None).cast("int").alias("_probe"))
    probes = obs.select(
        *cell, KEY, TS, F.col("y"),
        F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_probe"),
    ).select(*cell, (F.col("y") + F.col("_probe") * F.lit(dx)).alias("_x"), F.lit(1).alias("_kind"), KEY, TS, "y",
             "_probe")
    ranked = count_members(m.unionByName(probes), members, cell)
    share = F.col("_le") / F.col("_n")
    per = ranked.where((F.col("_kind") == 1) & (F.col("_n") > 0)).groupBy(*cell, KEY, TS).agg(
        F.first("y").alias("y"),
        F.max(F.when(F.col("_probe") == -1, share)).alias("_lo"),
        F.max(F.when(F.col("_probe") == 0, share)).alias("cdf"),
        F.max(F.when(F.col("_probe") == 1, share)).alias("_hi"),
        F.first("_n").alias("n_members"),
    )
    return per.select(
        KEY, TS, "y", "cdf",
        F.log((F.col("_hi") - F.col("_lo") + F.lit(eps)) / F.lit(2 * dx)).alias("log_pdf"),
        F.col("n_members").cast("int").alias("n_members"),
    )


def ensemble_quantile_table(
    members: DataFrame, levels: Sequence[float] = DEFAULT_LEVELS, cell: Sequence[str] = ("day_of_year", "slot")
) -> DataFrame:
    """Per cell, the inverse-CDF quantiles of its members at ``levels`` (an array aligned with them).

    The member at rank ``max(1, ceil(p·n))`` is the smallest value whose share is at least p.
    The result has one row per calendar cell, whatever the number of meters.
    """
    ranked = count_members(members.withColumns({"_x": F.col("value"), "_kind": F.lit(0)}), members, cell).withColumnRenamed("_le", "_rank")
    # Wanted ranks grow with the level, so the levels a member answers form one run: those
    # with (k - 1 + ε)/n < p ≤ (k + ε)/n for its rank k (all p ≤ (k + ε)/n when k = 1).
    order = sorted(range(len(levels)), key=lambda i: levels[i])
    ascending = [float(levels[i]) for i in order]
    k, n, eps = F.col("_rank"), F.col("_n"), F.lit(1e-9)
    hi = count_at_most(ascending, (k + eps) / n)
    lo = F.when(k == 1, F.lit(0)).otherwise(count_at_most(ascending, (k - 1 + eps) / n))
    original = F.array(*[F.lit(i) for i in order])
    picked = (
        ranked.withColumns({"_lo": lo, "_hi": hi})
        .where(F.col("_hi") > F.col("_lo"))
        .select(*cell, "value", F.explode(F.sequence("_lo", F.col("_hi") - 1)).alias("_j"))
        .withColumn("_i", F.element_at(original, F.col("_j") + 1))
    )
    return picked.groupBy(*cell).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_i", "value"))), lambda s: s["value"]).alias("quantiles")
    )


ship_by_value(__import__(__name__, fromlist=["_"]))
