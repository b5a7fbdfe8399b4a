"""Property tests: results do not depend on partitioning, splits are disjoint and exhaustive,
CDFs never decrease."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loadcast.operators import cleaning, splits
from loadcast.operators import distributions as D

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2009, 7, 14)

reads = st.lists(
    st.tuples(st.integers(1, 4), st.integers(19501, 19620),
              st.one_of(st.none(), st.floats(-1, 99, allow_nan=False).map(lambda v: round(v, 3)), st.just(float("nan")))),
    min_size=1, max_size=60,
)


@SETTINGS
@given(rows=reads, parts=st.integers(1, 6))
def test_merge_and_fill_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(m, c, v, "File1.txt") for m, c, v in rows], "meter_id long, code long, load double, source_file string")

    def run(frame):
        merged = cleaning.merge_duplicate_readings(cleaning.timestamps_from_codes(frame))
        filled = cleaning.interpolate_gaps(cleaning.regularize_grid(merged.select("meter_id", "ts", "load")))
        return sorted(map(tuple, merged.collect())), sorted(map(tuple, filled.collect()))

    assert run(df.coalesce(1)) == run(df.repartition(parts))


@SETTINGS
@given(hours=st.lists(st.integers(0, 24 * 400), min_size=2, max_size=40, unique=True), size=st.floats(0.05, 0.95))
def test_splits_are_disjoint_and_exhaustive(spark, hours, size):
    panel = spark.createDataFrame([(1, T0 + dt.timedelta(hours=h), 1.0) for h in hours], "meter_id long, ts timestamp_ntz, load double")
    by_days = splits.split_by_days(panel, size).collect()
    assert len(by_days) == len(hours) and {r.side for r in by_days} <= {"left", "right"}
    left = [r.ts for r in by_days if r.side == "left"]
    right = [r.ts for r in by_days if r.side == "right"]
    assert not left or not right or max(left) < min(right)
    months = splits.split_by_months(panel, size).collect()
    train = [r.ts for r in months if r.split == "train"]
    test = [r.ts for r in months if r.split == "test"]
    assert len(train) + len(test) == len(hours) and (not train or not test or max(train) < min(test))
    folds = splits.blocked_kfold(panel, 5).collect()
    ordered = [r.fold for r in sorted(folds, key=lambda r: r.ts)]
    assert ordered == sorted(ordered) and min(ordered) >= 0 and max(ordered) <= 4


@SETTINGS
@given(params=st.lists(st.floats(-3, 3), min_size=5, max_size=5), ys=st.lists(st.floats(-20, 20), min_size=2, max_size=8))
def test_grid_cdf_is_monotone(spark, params, ys):
    rows = [("m", 1, i, "quantile_grid", 5, 0.1, 0.9, params, y) for i, y in enumerate(sorted(ys))]
    df = spark.createDataFrame(rows, "model string, meter_id long, step int, family string, n_params int, "
                                     "min_level double, max_level double, params array<double>, y double")
    cdfs = [r.cdf for r in D.evaluate(D.family_frame(df, "quantile_grid"), "quantile_grid").orderBy("step").collect()]
    assert all(0.0 <= c <= 1.0 for c in cdfs)
    assert all(b >= a - 1e-12 for a, b in zip(cdfs, cdfs[1:]))
