"""Numerical column expressions: softplus, the standard normal distribution, safe logs.

Spark has no ``erf``, so the standard normal CDF is written as a column expression from the
double-precision rational approximation of Hart et al. (1968, algorithm 5666) in the form
published by West (2005), "Better approximations to cumulative normal functions".  It agrees
with ``0.5 * erfc(-z / sqrt(2))`` to about 1e-15 absolute.  Everything stays inside Catalyst,
so the expressions take part in whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LN_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)
SQRT_PI = math.sqrt(math.pi)

# Coefficients of the rational approximation (West 2005, after Hart 5666), highest power first.
_NUM = [
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
]
_DEN = [
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
]
_SWITCH = 7.07106781186547
_CUTOFF = 37.0
_SQRT_2PI = 2.506628274631


def _horner(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0]) * x + F.lit(coefs[1])
    for c in coefs[2:]:
        acc = acc * x + F.lit(c)
    return acc


def std_normal_cdf(z: Column) -> Column:
    """Standard normal CDF Φ(z) as a column expression."""
    a = F.abs(z)
    e = F.exp(-a * a / 2.0)
    near = e * _horner(_NUM, a) / _horner(_DEN, a)
    cont = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cont = a + F.lit(k) / cont
    far = e / cont / _SQRT_2PI
    lower = F.when(a > _CUTOFF, F.lit(0.0)).when(a < _SWITCH, near).otherwise(far)
    return F.when(z > 0, F.lit(1.0) - lower).otherwise(lower)


def std_normal_logpdf(z: Column) -> Column:
    """ln φ(z)."""
    return -(z * z) / 2.0 - F.lit(LN_SQRT_2PI)


def std_normal_pdf(z: Column) -> Column:
    """φ(z)."""
    return F.exp(std_normal_logpdf(z))


def softplus(x: Column) -> Column:
    """ln(1 + e^x), computed without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def sigmoid(x: Column) -> Column:
    """1 / (1 + e^-x)."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL, leaving other values unchanged."""
    return F.when(~F.isnan(c), c)


def no_negative_zero(c: Column) -> Column:
    """Write -0.0 as 0.0."""
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def pinball(y: Column, q: Column, tau: Column | float) -> Column:
    """Pinball loss max(τe, (τ - 1)e) with e = y - q."""
    t = tau if isinstance(tau, Column) else F.lit(float(tau))
    e = y - q
    return F.greatest(t * e, (t - F.lit(1.0)) * e)


def normal_crps(z: Column, sd: Column) -> Column:
    """CRPS of N(loc, sd²) at y, with z = (y - loc) / sd (Gneiting and Raftery 2007)."""
    return sd * (z * (F.lit(2.0) * std_normal_cdf(z) - F.lit(1.0)) + F.lit(2.0) * std_normal_pdf(z) - F.lit(1.0 / SQRT_PI))


def crps_a(m: Column, s: Column) -> Column:
    """A(m, s) = m(2Φ(m/s) - 1) + 2sφ(m/s), the building block of mixture CRPS."""
    r = F.try_divide(m, s)
    a = m * (F.lit(2.0) * std_normal_cdf(r) - F.lit(1.0)) + F.lit(2.0) * s * std_normal_pdf(r)
    return F.when(s > 0, a).otherwise(F.abs(m))
