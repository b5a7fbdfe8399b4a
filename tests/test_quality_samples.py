"""Quality checks find planted faults; windows, samples and batches have the promised shapes."""

from __future__ import annotations

import datetime as dt

from loadcast.operators import quality

T0 = dt.datetime(2024, 1, 1)


def _labelled(spark, rows):
    return spark.createDataFrame(rows, "meter_id long, ts timestamp_ntz, load double, is_holiday int, weekday int, split string")


def test_checks_find_planted_faults(spark):
    day = [(1, T0 + dt.timedelta(minutes=30 * i), 1.0, 0, 0, "train") for i in range(48)]
    short = [(2, T0 + dt.timedelta(minutes=30 * i), 1.0, 0, 0, "train") for i in range(47)]
    test = [(1, T0 + dt.timedelta(days=1, minutes=30 * i), 1.0, 0, 1, "test") for i in range(48)]
    faults = [(3, T0 + dt.timedelta(days=1), -0.5, 0, 1, "test"), (3, T0 + dt.timedelta(days=1, minutes=30), None, 0, 1, "test")]
    leak = [(2, T0 + dt.timedelta(days=1, minutes=60), 2.0, 0, 1, "train")]
    df = _labelled(spark, day + short + test + faults + leak)
    values = {(r.meter_id, r.rule) for r in quality.check_values(df).collect()}
    assert values == {(3, "negative_load"), (3, "null_load")}
    assert [r.ts for r in quality.check_time_leakage(df).collect()] == [T0 + dt.timedelta(days=1, minutes=60)]
    assert {(r.meter_id, r.only_in) for r in quality.check_series_coverage(df).collect()} == {(2, "train"), (3, "test")}
    comp = {(r.kind, r.meter_id, r.n_rows) for r in quality.check_completeness(df.drop("split")).collect()}
    assert ("meter", 3, 2) in comp and ("day", 2, 47) in comp
    report = {(r.split, r.rule): r.violations for r in quality.validate_splits(df).collect()}
    assert len(report) == 10
    assert report[("test", "null_value")] == 1 and report[("test", "negative_load")] == 1
    assert report[("all", "shared_time")] == 1 and report[("all", "meter_coverage")] == 2
    assert report[("train", "unequal_rows")] == 0 and report[("train", "short_day")] == 2
    assert report[("test", "unequal_rows")] == 1 and report[("test", "short_day")] == 1


def test_profile_matches_pandas(spark):
    import random

    rnd = random.Random(1)
    rows = [(rnd.randrange(5), T0 + dt.timedelta(minutes=30 * i), rnd.choice([None, round(rnd.uniform(0, 2), 3)]),
             rnd.randrange(2), rnd.randrange(7), rnd.choice(["train", "test"])) for i in range(500)]
    df = _labelled(spark, rows)
    got = {(r.split, r.name): r for r in quality.profile_columns(df).collect()}
    pdf = df.toPandas()
    for (split, name), r in got.items():
        s = pdf[pdf.split == split][name].dropna().astype(float)
        assert r.n == len(s) and r.n_distinct == s.nunique()
        assert abs(r.mean - s.mean()) < 1e-12 and abs(r.std - s.std()) < 1e-12
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert abs(r[col] - s.quantile(q)) < 1e-12
    approx = {(r.split, r.name): r for r in quality.approx_profile_columns(df).collect()}
    for k, r in approx.items():
        assert r.n == got[k].n and abs(r.n_distinct - got[k].n_distinct) <= 0.05 * got[k].n_distinct + 1


def _series(spark, n, meter=1):
    return spark.createDataFrame([(meter, T0 + dt.timedelta(minutes=30 * i), float(i)) for i in range(n)],
                                 "meter_id long, ts timestamp_ntz, load double")


def test_exact_quantiles_edge_cases(spark):
    import numpy as np

    rows = [("one", 5.0), ("two", 1.0), ("two", 3.0)] + [("ties", float(v)) for v in [2] * 50 + [7] * 3 + [1] * 10]
    rows += [("wide", float(v)) for v in np.random.default_rng(3).normal(size=997)]
    df = spark.createDataFrame(rows, "g string, value double")
    counts = quality.value_counts(df, ["g"], "value")
    got = {(r.g, r._p): r._q for r in quality.exact_quantiles(counts, ["g"], "value", (0.0, 0.25, 0.5, 0.9, 1.0), buckets=8).collect()}
    for g in ("one", "two", "ties", "wide"):
        vals = np.array([v for k, v in rows if k == g])
        for p in (0.0, 0.25, 0.5, 0.9, 1.0):
            assert abs(got[(g, p)] - np.quantile(vals, p)) < 1e-12


def test_exact_quantiles_inverse_cdf(spark):
    import math

    import numpy as np

    rows = [("one", 5.0), ("two", 1.0), ("two", 3.0)] + [("ties", float(v)) for v in [2] * 50 + [7] * 3 + [1] * 10]
    rows += [("wide", float(v)) for v in np.random.default_rng(5).normal(size=501)]
    df = spark.createDataFrame(rows, "g string, value double")
    counts = quality.value_counts(df, ["g"], "value")
    probs = (0.0, 0.1, 0.5, 0.9, 1.0)
    q = quality.exact_quantiles(counts, ["g"], "value", probs, buckets=8, rule="inverse_cdf")
    got = {(r.g, r._p): r._q for r in q.collect()}
    for g in ("one", "two", "ties", "wide"):
        vals = sorted(v for k, v in rows if k == g)
        for p in probs:
            # smallest value whose share of values at or below it reaches p
            want = next(v for v in vals if sum(x <= v for x in vals) >= p * len(vals) - 1e-9)
            assert got[(g, p)] == want
            assert got[(g, p)] == vals[max(1, math.ceil(p * len(vals) - 1e-9)) - 1]
