"""Distribution families and scores against closed forms, published constants and brute-force integration."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.functions import kernels
from loadcast.functions.numeric import std_normal_cdf
from loadcast.operators import distributions as D

STD = NormalDist()
LEVELS = [k / 100 for k in range(1, 100)]


def inv_softplus(v: float) -> float:
    return math.log(math.expm1(v))


def frame(spark, family, params, ys, n_params=None, lo=None, hi=None):
    rows = [("m", 1, i, family, n_params or len(p), lo, hi, [float(x) for x in p], float(y)) for i, (p, y) in enumerate(zip(params, ys))]
    df = spark.createDataFrame(rows, "model string, meter_id long, step int, family string, n_params int, "
                                     "min_level double, max_level double, params array<double>, y double")
    return D.family_frame(df, family)


def test_normal_cdf_column_matches_erfc(spark):
    zs = [x / 7 for x in range(-300, 301)]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(std_normal_cdf(F.col("z"))).collect()]
    assert max(abs(g - 0.5 * math.erfc(-z / math.sqrt(2))) for g, z in zip(got, zs)) < 1e-15


def test_normal_example_scale_and_crps(spark):
    f = frame(spark, "normal", [[0.0, 0.0]], [0.0])
    assert abs(f.select(D.normal_sd()).first()[0] - 0.6941471806) < 1e-10
    # standard normal: loc 0 and sd 1 need raw scale with 0.001 + softplus(0.05 p1) = 1
    p1 = inv_softplus(0.999) / 0.05
    r = D.crps_of(frame(spark, "normal", [[0.0, p1]], [0.0]), "normal").first()
    assert abs(r.crps - 0.2336949773) < 1e-9


def test_mixture_crps_example(spark):
    w = [0.3, 0.7]
    params = [math.log(w[0]), -1.0, inv_softplus(0.5), math.log(w[1]), 2.0, inv_softplus(1.0), -745.0, 0.0, 0.0]
    r = D.crps_of(frame(spark, "mixture", [params], [0.5]), "mixture").first()
    assert abs(r.crps - 0.6087770202) < 1e-6


def test_grid_crps_example_and_brute_force(spark):
    # values (0, 1, 3) at levels (0.1, 0.5, 0.9): q0 = 0, increments 1 and 2 through softplus
    params = [0.0, inv_softplus(1.0), inv_softplus(2.0)]
    f = frame(spark, "quantile_grid", [params] * 4, [2.0, -1.0, 0.5, 4.0], lo=0.1, hi=0.9)
    got = [r.crps for r in D.crps_of(f, "quantile_grid").orderBy("step").collect()]
    assert abs(got[0] - 0.51) < 1e-12
    xs, lv = [0.0, 1.0, 3.0], [0.1, 0.5, 0.9]

    def cdf(x):
        if x <= xs[0]:
            return 0.0
        if x >= xs[-1]:
            return 1.0
        return float(np.interp(x, xs, lv))

    for y, g in zip([2.0, -1.0, 0.5, 4.0], got):
        grid = np.linspace(-3, 6, 180001)
        vals = np.array([(cdf(x) - (x >= y)) ** 2 for x in grid])
        assert abs(np.trapezoid(vals, grid) - g) < 1e-4


def test_ensemble_crps_example_and_brute_force(spark):
    rng = np.random.default_rng(5)
    cases = [([4.0, 2.0, 1.0, 3.0], 2.5)] + [(rng.normal(size=int(k)).tolist(), float(rng.normal())) for k in (1, 2, 7, 30)]
    df = spark.createDataFrame(cases, "members array<double>, y double")
    got = [r[0] for r in df.select(D.ensemble_crps(F.col("members"), F.col("y"))).collect()]
    assert abs(got[0] - 0.375) < 1e-12
    for (m, y), g in zip(cases, got):
        grid = np.linspace(min(m + [y]) - 1, max(m + [y]) + 1, 200001)
        cdf = (np.asarray(m)[None, :] <= grid[:, None]).mean(1)
        brute = np.trapezoid((cdf - (grid >= y)) ** 2, grid)
        assert abs(g - brute) < 1e-3


def test_flow_with_even_coefficients_is_normal(spark):
    m = 17
    params = [inv_softplus(0.999), 0.0, -3.0] + [inv_softplus(6.0 / m)] * m
    ys = [0.1, 0.4, 0.5, 0.77, 1.3]
    f = D.evaluate(frame(spark, "bernstein_flow", [params] * len(ys), ys), "bernstein_flow")
    for r in f.orderBy("step").collect():
        z = (r.y - 0.5) * 6
        assert abs(r.cdf - 0.5 * math.erfc(-z / math.sqrt(2))) < 1e-12
        assert abs(r.log_pdf - (-z * z / 2 - 0.5 * math.log(2 * math.pi) + math.log(6))) < 1e-9


def test_flow_crps_against_brute_force():
    rng = np.random.default_rng(3)
    params = rng.normal(size=(6, 20))
    ys = rng.normal(size=6)
    got = kernels.flow_crps(params, ys)
    flow = kernels.Flow(params)
    for i in range(6):
        lo_q, hi_q = flow.quantiles(np.array([1e-9, 1 - 1e-9]))[i]
        f = kernels.Flow(params[i:i + 1])

        def cdf(x):
            return kernels.norm_cdf(f.h(f.a[0] * x[None, :] - f.b[0]))[0]

        left = np.linspace(min(lo_q, ys[i]) - 1, ys[i], 400001)
        right = np.linspace(ys[i], max(hi_q, ys[i]) + 1, 400001)
        brute = np.trapezoid(cdf(left) ** 2, left) + np.trapezoid((1 - cdf(right)) ** 2, right)
        assert abs(got[i] - brute) < 1e-6 * max(1.0, brute)


@pytest.mark.parametrize("family,n", [("normal", 2), ("mixture", 9), ("quantile_grid", 99), ("bernstein_flow", 20)])
def test_cdf_of_quantile_is_level(spark, family, n):
    rng = np.random.default_rng(11)
    params = rng.normal(scale=0.5, size=(5, n)).tolist()
    lo, hi = (0.01, 0.99) if family == "quantile_grid" else (None, None)
    f = D.quantiles_of(frame(spark, family, params, [0.0] * 5, lo=lo, hi=hi), family, LEVELS)
    rows = f.select("step", "params", "n_params", "min_level", "max_level", "family", *[c for c in f.columns if c in ("weights", "locs", "sds", "values", "_lstep")],
                    F.posexplode("quantiles").alias("i", "q")).withColumn("y", F.col("q"))
    ev = D.evaluate(rows, family).collect()
    # A grid's CDF jumps at its first and last knot (0 at or below, 1 at or above), so only
    # interior levels come back exactly.
    ends = {0, len(LEVELS) - 1} if family == "quantile_grid" else set()
    for r in ev:
        if r.i not in ends:
            assert abs(r.cdf - LEVELS[r.i]) < 1e-6
    by_step = {}
    for r in ev:
        by_step.setdefault(r.step, []).append((r.i, r.q))
    for qs in by_step.values():
        vals = [q for _, q in sorted(qs)]
        assert all(b >= a - 1e-12 for a, b in zip(vals, vals[1:]))


def test_ensemble_scores_from_ranks(spark):
    members = spark.createDataFrame([(1, 0, float(v)) for v in (1, 2, 3, 4)] + [(2, 0, 5.0)],
                                    "day_of_year int, slot int, value double")
    t = __import__("datetime").datetime(2010, 1, 1)
    obs = spark.createDataFrame([(1, 0, 10, t, 2.5), (1, 0, 11, t, 2.0), (2, 0, 12, t, 5.0), (3, 0, 13, t, 1.0)],
                                "day_of_year int, slot int, meter_id long, ts timestamp_ntz, y double")
    got = {r.meter_id: r for r in D.ensemble_scores(members, obs).collect()}
    assert set(got) == {10, 11, 12}
    assert got[10].cdf == 0.5 and got[11].cdf == 0.5 and got[12].cdf == 1.0
    eps = 2.0**-23
    assert abs(got[11].log_pdf - math.log((0.5 - 0.25 + eps) / 0.02)) < 1e-12
    assert abs(got[10].log_pdf - math.log(eps / 0.02)) < 1e-12


def test_ensemble_quantile_table_matches_brute_force(spark):
    import math
    import random

    rnd = random.Random(9)
    rows = []
    for doy in (1, 2, 3):
        for slot in (0, 7):
            n = rnd.choice([1, 2, 5, 10, 37])
            rows += [(doy, slot, m, float(rnd.choice([0.5, 1.0, rnd.random()]))) for m in range(n)]
    members = spark.createDataFrame(rows, "day_of_year int, slot int, meter_id long, value double")
    levels = (0.9, 0.1, 0.5, 0.01, 0.99, 0.3, 1.0, 0.25)
    got = {(r.day_of_year, r.slot): r.quantiles for r in D.ensemble_quantile_table(members, levels).collect()}
    cells = {}
    for doy, slot, _, v in rows:
        cells.setdefault((doy, slot), []).append(v)
    for cell, vals in cells.items():
        vals.sort()
        want = [vals[max(1, math.ceil(p * len(vals) - 1e-9)) - 1] for p in levels]
        assert got[cell] == want
