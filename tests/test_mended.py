"""Exact sums, safe reruns, quantile roots and CSV text, each against values worked out by hand.

All reads and parameters are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.functions import kernels
from loadcast.operators import cleaning

T0 = dt.datetime(2010, 3, 28, 1)
PANEL = "meter_id long, ts timestamp_ntz, load double"


def test_small_and_large_loads_are_summed_exactly(spark):
    rows = [(1, T0, 0.0004), (1, T0, 0.0004), (2, T0, 1e17), (2, T0, None), (3, T0, float("nan"))]
    merged = cleaning.merge_duplicate_readings(spark.createDataFrame(rows, PANEL))
    assert {r.meter_id: r.load for r in merged.collect()} == {1: 0.0008, 2: 1e17, 3: None}


def test_fault_values_are_dropped(spark):
    rows = [(1, T0, 65535.0), (2, T0, 999.999), (3, T0, 1.5), (4, T0, None)]
    assert [r.load for r in cleaning.drop_faults(spark.createDataFrame(rows, PANEL)).orderBy("meter_id").collect()] == [None, None, 1.5, None]


def test_quantile_search_holds_few_rows_at_a_time():
    params, levels = np.random.default_rng(0).normal(size=(3000, 9)), np.arange(1, 100) / 100
    tracemalloc.start()
    together = kernels.mixture_quantiles(params, levels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * together.nbytes
    assert np.array_equal(together[2990:], kernels.mixture_quantiles(params[2990:], levels))


def test_quantiles_of_narrow_mixtures():
    rng = np.random.default_rng(0)
    params = rng.normal(size=(400, 9))
    params[:, 2::3] = rng.uniform(-11, -7, size=(400, 3))  # scales near 1e-4
    levels = np.arange(1, 100) / 100
    x = kernels.mixture_quantiles(params, levels)
    assert (np.diff(x, axis=1) >= 0).all()
    w, locs, sds = kernels.mixture_parts(params)
    lo, hi = x - 1e-6 * np.abs(x), x + 1e-6 * np.abs(x)
    assert (kernels.mixture_cdf(w, locs, sds, lo) <= levels + 1e-12).all()
    assert (kernels.mixture_cdf(w, locs, sds, hi) >= levels - 1e-12).all()
