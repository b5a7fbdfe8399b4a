"""The climatological ensemble where a cell is large or several forecasts share a half hour."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from loadcast.operators import distributions as D
from loadcast.plans import evaluation


def test_cell_split_over_many_ranges_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    values = np.round(rng.gamma(2.0, 0.2, 3000), 3)  # many ties
    ys = [*np.round(rng.gamma(2.0, 0.2, 200), 3).tolist(), -1.0, 99.0, float(values.min()), float(values.max())]
    at = dt.datetime(2010, 3, 1)
    members = spark.createDataFrame([(60, 0, float(v)) for v in values], "day_of_year int, slot int, value double").repartition(4)
    obs = spark.createDataFrame([(60, 0, i, at, y) for i, y in enumerate(ys)], "day_of_year int, slot int, meter_id long, ts timestamp_ntz, y double")
    got = {r.meter_id: r for r in D.ensemble_scores(members, obs).collect()}
    assert len(got) == len(ys)
    share = lambda x: (values <= x).mean()
    for i, y in enumerate(ys):
        assert got[i].cdf == pytest.approx(share(y), abs=1e-12) and got[i].n_members == 3000
        want = math.log((share(y + 0.01) - share(y - 0.01) + 2.0**-23) / 0.02)
        assert got[i].log_pdf == pytest.approx(want, abs=1e-6)
    levels = (0.5, 0.01, 0.99, 0.333)
    ordered = np.sort(values)
    quantiles = D.ensemble_quantile_table(members, levels).first().quantiles
    assert quantiles == [ordered[math.ceil(p * 3000 - 1e-9) - 1] for p in levels]


def test_every_forecast_of_a_half_hour_has_a_baseline_row(spark):
    ts, early, late = dt.datetime(2010, 12, 1, 12), dt.datetime(2010, 12, 1), dt.datetime(2010, 12, 1, 6)
    members = spark.createDataFrame([(335, 24, v) for v in (1.0, 2.0, 3.0)], "day_of_year int, slot int, value double")
    keys = spark.createDataFrame([(1, ts, early, 25, 2.0), (1, ts, late, 13, 2.0), (2, ts, early, 25, 0.5)],
                                 "meter_id long, ts timestamp_ntz, origin_ts timestamp_ntz, step int, y double")
    rows = evaluation.ensemble_rows(members, keys, (0.5,)).collect()
    assert sorted((r.meter_id, r.origin_ts, r.step, round(r.cdf, 6), r.quantiles[0]) for r in rows) == [
        (1, early, 25, 0.666667, 2.0), (1, late, 13, 0.666667, 2.0), (2, early, 25, 0.0, 2.0)]
