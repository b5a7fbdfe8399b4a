"""Jobs and operators on tiny made-up tables, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from loadcast.plans import evaluation

from .test_distributions import inv_softplus

DAY = dt.datetime(2010, 12, 1)
SD = 0.001 + math.log1p(1)  # of a normal forecast whose raw scale is 0
N = NormalDist()
ONE = inv_softplus(1.0)
MIXTURE = [0.0, -1.0, ONE, 0.0, 1.0, ONE, -745.0, 9.0, 0.0]  # half N(-1, 1), half N(1, 1)
GRID = [0.0, ONE, inv_softplus(2.0)]  # 0, 1 and 3 at the levels 0.1, 0.5 and 0.9
FLOW = [inv_softplus(0.999), 0.0, -3.0, *[inv_softplus(6 / 17)] * 17]  # N(0.5, 1/6) within the unit interval


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Four models' forecasts of one meter's first two half hours; the loads are 1.5 and 0.5."""
    folder = str(tmp_path_factory.mktemp("tables"))
    specs = [("n", "normal", 2, None, None), ("m", "mixture", 9, None, None), ("g", "quantile_grid", 3, 0.1, 0.9), ("f", "bernstein_flow", 20, None, None)]
    spark.createDataFrame(specs, "model string, family string, n_params int, min_level double, max_level double").write.parquet(f"{folder}/model_specs.parquet")
    rows = [(m, 7, DAY, step, DAY + dt.timedelta(minutes=30 * (step - 1)), p)
            for m, p in (("n", [1.0, 0.0]), ("m", MIXTURE), ("g", GRID), ("f", FLOW)) for step in (1, 2)]
    rows += rows[:1] + [("n", 7, DAY, 3, DAY + dt.timedelta(hours=1), [math.nan, math.nan])]  # written twice; diverged
    spark.createDataFrame(rows, "model string, meter_id long, origin_ts timestamp_ntz, step int, ts timestamp_ntz, params array<double>").write.parquet(f"{folder}/forecasts.parquet")
    reads = [(7, 70001, 1.0, "a"), (7, 70001, 0.5, "b"), (7, 70002, 0.5, "a"), (8, 70001, 9.0, "a")]
    spark.createDataFrame(reads, "meter_id long, code long, load double, source_file string").write.parquet(f"{folder}/meter_readings.parquet")
    return folder


def test_log_densities(spark, tables):
    normal = {r.step: r for r in evaluation.evaluate_normal(spark, tables).collect()}
    mixture = {r.step: r for r in evaluation.evaluate_mixture(spark, tables).collect()}
    assert normal.keys() == mixture.keys() == {1, 2}
    for step, y in ((1, 1.5), (2, 0.5)):
        assert normal[step].log_pdf == pytest.approx(math.log(NormalDist(1.0, SD).pdf(y)))
        assert mixture[step].log_pdf == pytest.approx(math.log(0.5 * N.pdf(y + 1) + 0.5 * N.pdf(y - 1)))


def test_prediction_bands(spark, tables):
    got = {r.model: r for r in evaluation.prediction_bands(spark, tables).where("step = 1").collect()}
    band = lambda r: [r.lo99, r.lo60, r.median, r.hi60, r.hi99]
    levels = (0.005, 0.2, 0.5, 0.8, 0.995)
    assert band(got["n"]) == pytest.approx([NormalDist(1.0, SD).inv_cdf(p) for p in levels])
    assert got["g"].lo99 is None and got["g"].hi99 is None and band(got["g"])[1:4] == pytest.approx([0.25, 1.0, 2.5])
    assert band(got["f"])[1:4] == pytest.approx([NormalDist(0.5, 1 / 6).inv_cdf(p) for p in levels[1:4]])
    assert got["m"].median == pytest.approx(0, abs=1e-9) and got["m"].lo60 == pytest.approx(-got["m"].hi60)
    assert all(r.y == 1.5 and r.ts == DAY for r in got.values())


def test_horizon_profile(spark, tables):
    (row,) = evaluation.horizon_profile(spark, tables).collect()
    # The first load lies beyond the unit interval, where the flow goes on as a line: z = 6 (y - 0.5).
    density = lambda y: math.log(6 * N.pdf(6 * (y - 0.5)))
    assert (row.model, row.n_steps) == ("f", 2) and row.joint_log_pdf == pytest.approx(density(1.5) + density(0.5))
    assert row.cdfs == pytest.approx([N.cdf(6.0), 0.5]) and row.medians == pytest.approx([0.5, 0.5])


def test_errors_of_mean_and_median(spark, tables):
    means, medians = {"n": 1.0, "m": 0.0, "g": 1.3, "f": 0.5}, {"n": 1.0, "m": 0.0, "g": 1.0, "f": 0.5}
    for job, centre, power in ((evaluation.mae_of_mean, means, 1), (evaluation.mse_of_mean, means, 2),
                               (evaluation.mae_of_median, medians, 1), (evaluation.mse_of_median, medians, 2)):
        got = {r[0]: r[1:] for r in job(spark, tables, scale=3.0).collect()}
        for model, c in centre.items():
            assert got[model] == (2, pytest.approx(3.0**power * (abs(1.5 - c) ** power + abs(0.5 - c) ** power) / 2, abs=1e-6))


def test_scores_by_step(spark, tables):
    got = {(r.model, r.step): r for r in evaluation.score_by_step(spark, tables).collect()}
    assert len(got) == 8 and got["n", 1].n_rows == 1
    z = 0.5 / SD
    assert got["n", 1].mean_crps == pytest.approx(SD * (z * (2 * N.cdf(z) - 1) + 2 * N.pdf(z) - 1 / math.sqrt(math.pi)))
    assert got["n", 2].mean_nll == pytest.approx(-math.log(NormalDist(1.0, SD).pdf(0.5)))
    assert got["g", 1].mean_abs_err == pytest.approx(0.5) and got["m", 1].mean_abs_err == pytest.approx(1.5)
