"""Vectorised NumPy kernels for the distribution families that need root finding or quadrature.

They run inside Arrow-batched pandas UDFs on the executors, one batch of forecast rows at a
time: Bernstein-polynomial flows (CDF, log density, quantiles, mean, CRPS) and quantiles of
Gaussian mixtures.  Every function takes a ``[rows, n_params]`` matrix of raw parameters.
"""

from __future__ import annotations

from math import comb
from statistics import NormalDist

import numpy as np

LN_SQRT_2PI = 0.5 * np.log(2.0 * np.pi)
_STD = NormalDist()
_GL_X, _GL_W = np.polynomial.legendre.leggauss(16)

# Rational approximation of the standard normal CDF (West 2005, after Hart 5666), highest power first.
_NUM = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
        112.079291497871, 221.213596169931, 220.206867912376]
_DEN = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
        296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]


def norm_cdf(z: np.ndarray) -> np.ndarray:
    """Standard normal CDF, the same approximation as the column expression."""
    z = np.asarray(z, dtype=float)
    a = np.abs(z)
    e = np.exp(-a * a / 2.0)
    num = np.polyval(_NUM, a)
    den = np.polyval(_DEN, a)
    cont = a + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        cont = a + k / cont
    lower = np.where(a < 7.07106781186547, e * num / den, e / cont / 2.506628274631)
    lower = np.where(a > 37.0, 0.0, lower)
    return np.where(z > 0, 1.0 - lower, lower)


def norm_ppf(p: np.ndarray) -> np.ndarray:
    """Inverse standard normal CDF of each level (levels are few, so a scalar loop is fine)."""
    p = np.asarray(p, dtype=float)
    out = np.full(p.shape, np.nan)
    flat = p.ravel()
    res = out.ravel()
    for i, v in enumerate(flat):
        if 0.0 < v < 1.0:
            res[i] = _STD.inv_cdf(float(v))
    return res.reshape(p.shape)


def softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0) + np.log1p(np.exp(-np.abs(x)))


# ---------------------------------------------------------------- Bernstein flow

class Flow:
    """Monotone Bernstein flow: z = h(a·y - b) is standard normal.

    ``a = 0.001 + softplus(p0)``, ``b = p1`` and θ0 < … < θM are ``p2`` followed by a running
    sum of softplus of the remaining parameters.  On [0, 1] ``h`` is the Bernstein polynomial
    with coefficients θ; outside it continues linearly with the end slopes.
    """

    def __init__(self, params: np.ndarray):
        p = np.asarray(params, dtype=float)
        self.a = 0.001 + softplus(p[:, 0])
        self.b = p[:, 1]
        inc = softplus(p[:, 3:])
        self.theta = np.concatenate([p[:, 2:3], p[:, 2:3] + np.cumsum(inc, axis=1)], axis=1)
        self.m = self.theta.shape[1] - 1
        m = self.m
        self.binom = np.array([comb(m, k) for k in range(m + 1)], dtype=float)
        self.binom1 = np.array([comb(m - 1, k) for k in range(m)], dtype=float)
        self.slope0 = m * (self.theta[:, 1] - self.theta[:, 0])
        self.slope1 = m * (self.theta[:, -1] - self.theta[:, -2])

    @staticmethod
    def _bernstein(coef: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Σ_k coef_k u^k (1 - u)^(n - k) for u in [0, 1], by Horner in u/(1-u) or (1-u)/u (both ≤ 1)."""
        n = coef.shape[1] - 1
        extra = (None,) * (u.ndim - 1)
        c = coef[(slice(None),) + extra + (slice(None),)]
        uc = np.clip(u, 0.0, 1.0)
        low = uc <= 0.5
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(low, uc / (1.0 - uc), (1.0 - uc) / np.where(uc > 0, uc, 1.0))
        acc_low = np.broadcast_to(c[..., n], uc.shape).copy()
        acc_high = np.broadcast_to(c[..., 0], uc.shape).copy()
        for k in range(n - 1, -1, -1):
            acc_low = acc_low * t + c[..., k]
            acc_high = acc_high * t + c[..., n - k]
        return np.where(low, acc_low * (1.0 - uc) ** n, acc_high * uc**n)

    def h(self, u: np.ndarray, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """h at ``u`` of shape [rows] or [rows, k]."""
        th = self.theta[rows]
        sel = (slice(None),) + (None,) * (u.ndim - 1)
        inner = self._bernstein(th * self.binom, u)
        lo = th[:, 0][sel] + self.slope0[rows][sel] * u
        hi = th[:, -1][sel] + self.slope1[rows][sel] * (u - 1.0)
        return np.where(u < 0.0, lo, np.where(u > 1.0, hi, inner))

    def dh(self, u: np.ndarray, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """h'(u)."""
        th = self.theta[rows]
        sel = (slice(None),) + (None,) * (u.ndim - 1)
        inner = self._bernstein(self.m * np.diff(th, axis=1) * self.binom1, u)
        s0 = self.slope0[rows][sel] + 0.0 * u
        s1 = self.slope1[rows][sel] + 0.0 * u
        return np.where(u < 0.0, s0, np.where(u > 1.0, s1, inner))

    def cdf_logpdf(self, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        u = self.a * y - self.b
        z = self.h(u)
        with np.errstate(divide="ignore", invalid="ignore"):
            logpdf = -0.5 * z * z - LN_SQRT_2PI + np.log(self.dh(u)) + np.log(self.a)
        return norm_cdf(z), logpdf

    def u_at(self, z: np.ndarray) -> np.ndarray:
        """Solve h(u) = z for u; ``z`` has shape [rows] or [rows, k]."""
        extra = (None,) * (z.ndim - 1)
        sel = (slice(None),) + extra
        t0, tm = self.theta[:, 0][sel], self.theta[:, -1][sel]
        below = (z - t0) / self.slope0[sel]
        above = 1.0 + (z - tm) / self.slope1[sel]
        lo = np.zeros_like(z)
        hi = np.ones_like(z)
        for _ in range(14):
            mid = 0.5 * (lo + hi)
            up = self.h(mid) < z
            lo = np.where(up, mid, lo)
            hi = np.where(up, hi, mid)
        u = 0.5 * (lo + hi)
        # h is increasing on the bracket, so Newton steps kept inside it converge quadratically.
        for _ in range(6):
            with np.errstate(divide="ignore", invalid="ignore"):
                step = (self.h(u) - z) / self.dh(u)
            u = np.clip(np.where(np.isfinite(step), u - step, u), lo, hi)
        return np.where(z <= t0, below, np.where(z >= tm, above, u))

    def quantiles(self, levels: np.ndarray) -> np.ndarray:
        z = np.broadcast_to(norm_ppf(levels), (self.a.shape[0], len(levels))).copy()
        u = self.u_at(z)
        return (u + self.b[:, None]) / self.a[:, None]

    def _panels(self, edges: np.ndarray, panels: int) -> tuple[np.ndarray, np.ndarray]:
        """Gauss–Legendre nodes and weights over consecutive edges [rows, e] with ``panels`` panels each."""
        left, right = edges[:, :-1], edges[:, 1:]
        frac = np.arange(panels) / panels
        a = left[..., None] + (right - left)[..., None] * frac
        w = ((right - left) / panels)[..., None]
        nodes = a[..., None] + w[..., None] * (_GL_X + 1.0) / 2.0
        weights = np.broadcast_to(w[..., None] * _GL_W / 2.0, nodes.shape)
        n = edges.shape[0]
        return nodes.reshape(n, -1), weights.reshape(n, -1)

    def _edges(self) -> np.ndarray:
        """Panel edges in u over the whole distribution, tails included.

        They lie at fixed quantiles, so the CDF changes little within a panel however steep the
        flow is, and at 0 and 1, where ``h`` turns linear.
        """
        half = np.array([1.0, 2.0, 3.0, 4.0, 5.0, 7.0, 10.0, 16.0, 37.0])
        z = np.concatenate([-half[::-1], [0.0], half])
        u = self.u_at(np.broadcast_to(z, (self.a.shape[0], len(z))).copy())
        turns = [np.clip(t, u[:, :1], u[:, -1:]) for t in (0.0, 1.0)]
        return np.sort(np.concatenate([u, *turns], axis=1), axis=1)

    def mean(self, panels: int = 1) -> np.ndarray:
        """E[X] = median + ∫ (1 - F) dx above it - ∫ F dx below it."""
        median = self.u_at(np.zeros(self.a.shape[0]))
        nodes, weights = self._panels(np.sort(np.concatenate([self._edges(), median[:, None]], axis=1), axis=1), panels)
        side = np.sign(nodes - median[:, None])
        return (median + self.b + (side * norm_cdf(-side * self.h(nodes)) * weights).sum(1)) / self.a

    def crps(self, y: np.ndarray, panels: int = 1) -> np.ndarray:
        """∫ (F(x) - 1{x ≥ y})² dx, integrated in u = a·x - b."""
        uy = self.a * y - self.b
        edges = np.sort(np.concatenate([self._edges(), uy[:, None]], axis=1), axis=1)
        nodes, weights = self._panels(edges, panels)
        beyond = norm_cdf(np.where(nodes >= uy[:, None], -1.0, 1.0) * self.h(nodes))
        return (beyond**2 * weights).sum(1) / self.a

    def sd(self, panels: int = 1) -> np.ndarray:
        """Standard deviation: E[(X - m)²] = ∫ 2 |x - m| P(X lies beyond x, away from m) dx."""
        middle = self.a * self.mean(panels) - self.b
        edges = np.sort(np.concatenate([self._edges(), middle[:, None]], axis=1), axis=1)
        nodes, weights = self._panels(edges, panels)
        away = nodes - middle[:, None]
        beyond = norm_cdf(-np.sign(away) * self.h(nodes))
        return np.sqrt((2.0 * np.abs(away) * beyond * weights).sum(1)) / self.a


def _chunks(n: int, size: int = 256):
    for s in range(0, n, size):
        yield slice(s, min(n, s + size))


def flow_cdf_logpdf(params: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return Flow(params).cdf_logpdf(np.asarray(y, dtype=float))


def flow_quantiles(params: np.ndarray, levels: np.ndarray) -> np.ndarray:
    out = np.empty((params.shape[0], len(levels)))
    for s in _chunks(params.shape[0]):
        out[s] = Flow(params[s]).quantiles(np.asarray(levels, dtype=float))
    return out


def flow_mean(params: np.ndarray) -> np.ndarray:
    out = np.empty(params.shape[0])
    for s in _chunks(params.shape[0], 128):
        out[s] = Flow(params[s]).mean()
    return out


def flow_sd(params: np.ndarray) -> np.ndarray:
    out = np.empty(params.shape[0])
    for s in _chunks(params.shape[0], 128):
        out[s] = Flow(params[s]).sd()
    return out


def flow_crps(params: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = np.empty(params.shape[0])
    y = np.asarray(y, dtype=float)
    for s in _chunks(params.shape[0], 128):
        out[s] = Flow(params[s]).crps(y[s])
    return out


# ---------------------------------------------------------------- Gaussian mixture

def mixture_parts(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights (softmax of the logits), locations and scales (softplus) of each component."""
    p = np.asarray(params, dtype=float)
    logits, locs, raw = p[:, 0::3], p[:, 1::3], p[:, 2::3]
    w = np.exp(logits - logits.max(axis=1, keepdims=True))
    w /= w.sum(axis=1, keepdims=True)
    return w, locs, softplus(raw)


def mixture_cdf(w: np.ndarray, locs: np.ndarray, sds: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Mixture CDF at x of shape [rows, k]."""
    with np.errstate(divide="ignore", invalid="ignore"):
        z = (x[..., None] - locs[:, None, :]) / sds[:, None, :]
    step = (x[..., None] >= locs[:, None, :]).astype(float)
    c = np.where(sds[:, None, :] > 0, norm_cdf(np.nan_to_num(z)), step)
    return (w[:, None, :] * c).sum(-1)


def mixture_pdf(w: np.ndarray, locs: np.ndarray, sds: np.ndarray, x: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        z = (x[..., None] - locs[:, None, :]) / sds[:, None, :]
        d = np.exp(-0.5 * z * z - LN_SQRT_2PI) / sds[:, None, :]
    return (w[:, None, :] * np.nan_to_num(d)).sum(-1)


def mixture_quantiles(params: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Quantiles of each row, a few rows at a time, since the search holds many values per row, level and component."""
    out = np.empty((params.shape[0], len(levels)))
    for s in _chunks(params.shape[0]):
        out[s] = _mixture_roots(params[s], np.asarray(levels, dtype=float))
    return out


def _mixture_roots(params: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Root of F(x) = p, bracketed by the smallest and largest component quantile.

    Newton steps, replaced by the middle of the bracket where they leave it or are not at most
    half as long as the step before.  Each root leaves the search once it is found to about 1e-10.
    """
    w, locs, sds = mixture_parts(params)
    comp = locs[:, None, :] + sds[:, None, :] * norm_ppf(levels)[None, :, None]
    roots = 0.5 * (comp.min(-1) + comp.max(-1))
    at = np.arange(roots.size)
    x, lo, hi, p = roots.ravel(), comp.min(-1).ravel(), comp.max(-1).ravel(), np.tile(levels, len(roots))
    parts = [np.repeat(a, len(levels), axis=0) for a in (w, locs, sds)]
    step = hi - lo
    for _ in range(300):
        f = mixture_cdf(*parts, x[:, None])[:, 0] - p
        lo, hi = np.where(f < 0, x, lo), np.where(f < 0, hi, x)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            new = x - f / mixture_pdf(*parts, x[:, None])[:, 0]
            newton = (new >= lo) & (new <= hi) & (np.abs(new - x) <= 0.5 * step)
        new = np.where(newton, new, 0.5 * (lo + hi))
        step, near = np.abs(new - x), 1e-10 * np.abs(new)
        roots.flat[at] = new
        left = ~((newton & (step <= near)) | (hi - lo <= near))
        if not left.any():
            break
        at, x, lo, hi, p, step = (a[left] for a in (at, new, lo, hi, p, step))
        parts = [a[left] for a in parts]
    order = np.argsort(levels)
    roots[:, order] = np.maximum.accumulate(roots[:, order], axis=1)
    return roots
