"""Deviation bands, calibration of central bands, and scores of finished quantile values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.functions import kernels
from loadcast.operators import distributions as D
from loadcast.plans import evaluation

from .test_distributions import frame, inv_softplus


@pytest.mark.parametrize("family, params, levels, mean, sd", [
    ("normal", [0.0, 0.0], (None, None), 0.0, 0.6941471806),
    ("mixture", [0.0, -1.0, inv_softplus(1.0), 0.0, 1.0, inv_softplus(1.0), -745.0, 9.0, 0.0], (None, None), 0.0, 1.4142135624),
    ("quantile_grid", [0.0, inv_softplus(1.0), inv_softplus(2.0)], (0.1, 0.9), 1.3, 1.0376254944),
    ("bernstein_flow", [inv_softplus(0.999), 0.0, -3.0, *[inv_softplus(6 / 17)] * 17], (None, None), 0.5, 1 / 6),
])
def test_mean_and_deviation_of_each_family(spark, family, params, levels, mean, sd):
    rows = frame(spark, family, [params], [0.0], lo=levels[0], hi=levels[1])
    got = D.sd_of(D.mean_of(rows, family), family).first()
    assert (got["mean"], got["sd"]) == (pytest.approx(mean, abs=1e-9), pytest.approx(sd, abs=1e-9))


def test_deviation_and_crps_of_steep_flows_match_a_fine_grid():
    rng = np.random.default_rng(3)
    params = np.concatenate([rng.normal(0, 3, (40, 1)), rng.normal(0, 1, (40, 1)), rng.normal(-3, 2, (40, 1)), rng.normal(0, 4, (40, 17))], axis=1)
    y = rng.normal(0, 1, 40)
    flow = kernels.Flow(params)
    # Substituting normal quantiles makes both moments smooth integrals, whatever the flow's tails.
    z = np.linspace(-12, 12, 2_401)
    x = (flow.u_at(np.tile(z, (40, 1))) + flow.b[:, None]) / flow.a[:, None]
    mass = np.diff(kernels.norm_cdf(z))
    middle = (x[:, 1:] + x[:, :-1]) / 2
    mean = middle @ mass
    assert flow.mean() == pytest.approx(mean, rel=1e-4, abs=1e-5)
    assert flow.sd() == pytest.approx(np.sqrt(((middle - mean[:, None]) ** 2) @ mass), rel=1e-4)
    # E|X - y| - E|X - X'| / 2, the second term from the sorted values.
    rank = kernels.norm_cdf((z[1:] + z[:-1]) / 2)
    assert flow.crps(y) == pytest.approx(np.abs(middle - y[:, None]) @ mass - (middle * (2 * rank - 1)) @ mass, rel=1e-3, abs=1e-5)


def test_bands_over_the_stored_forecasts(spark, small):
    bands = evaluation.mean_sd_bands(spark, small)
    assert bands.where("not (lo2 <= lo1 and lo1 <= mean and mean <= hi1 and hi1 <= hi2)").count() == 0
    shares = evaluation.check_calibration(spark, small).collect()
    assert {r.n_rows for r in shares if r.model == shares[0].model} == {bands.where(F.col("model") == shares[0].model).count()}
    assert all(r.below + r.inside + r.above == pytest.approx(1) for r in shares)
    inside = {(r.model, r.band): r.inside for r in shares}
    assert all(inside[m, 0.6] <= inside[m, 0.99] for m, _ in inside)
