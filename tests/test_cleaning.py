"""Cleaning operators on small hand-made reads, including odd rows (repeats, NaN, clock changes)."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from loadcast.operators import cleaning

R = "meter_id long, code long, load double, source_file string"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_codes_decode_to_wall_clock(spark):
    df = spark.createDataFrame([(1, c, 1.0, "File1.txt") for c in (19501, 19548, 73048, 29849, 29850)], R)
    got = {r.code: r.ts for r in cleaning.timestamps_from_codes(df).collect()}
    assert got[19501] == ts("2009-07-14 00:00")
    assert got[19548] == ts("2009-07-14 23:30")
    assert got[73048] == ts("2010-12-31 23:30")
    assert got[29849] == ts("2009-10-26 00:00")
    assert got[29850] == ts("2009-10-26 00:30")


def test_merge_sums_clock_change_and_repeats(spark):
    rows = [
        (1, 29849, 1.0, "File1.txt"),
        (1, 29901, 2.0, "File1.txt"),
        (2, 19501, 0.1, "File1.txt"),
        (2, 19501, 0.1, "File2.txt"),  # repeated row counts again
        (2, 19502, float("nan"), "File1.txt"),
        (2, 19502, None, "File1.txt"),
        (3, 19503, -0.2, "File1.txt"),
    ]
    out = cleaning.merge_duplicate_readings(cleaning.timestamps_from_codes(spark.createDataFrame(rows, R)))
    got = {(r.meter_id, r.ts): (r.load, r.n_rows) for r in out.collect()}
    assert got[(1, ts("2009-10-26 00:00"))] == (3.0, 2)
    assert got[(2, ts("2009-07-14 00:00"))] == (0.2, 2)
    assert got[(2, ts("2009-07-14 00:30"))] == (None, 2)
    assert got[(3, ts("2009-07-14 01:00"))] == (-0.2, 1)


def _panel(spark, values, meter=1, start="2009-07-14 00:00"):
    t0 = ts(start)
    rows = [(meter, t0 + dt.timedelta(minutes=30 * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "meter_id long, ts timestamp_ntz, load double")


def test_interpolation_example(spark):
    grid = _panel(spark, [None, 1.0, None, None, None, 5.0, None, None, None])
    got = [r.load for r in cleaning.interpolate_gaps(grid).orderBy("ts").collect()]
    assert got == [None, 1.0, 2.0, 3.0, None, 5.0, 5.0, 5.0, None]


def test_grid_then_fill_a_day_with_two_missing_slots(spark):
    values = [1.0] * 20 + [1.0, None, None, 4.0] + [4.0] * 24
    present = [(1, ts("2009-07-14 00:00") + dt.timedelta(minutes=30 * i), v) for i, v in enumerate(values) if v is not None]
    merged = spark.createDataFrame(present, "meter_id long, ts timestamp_ntz, load double")
    grid = cleaning.regularize_grid(merged)
    assert grid.count() == 48
    filled = {r.ts: r.load for r in cleaning.interpolate_gaps(grid).collect()}
    assert filled[ts("2009-07-14 10:30")] == 2.0
    assert filled[ts("2009-07-14 11:00")] == 3.0


def test_grid_keeps_meters_apart_and_single_rows(spark):
    a = _panel(spark, [1.0, 2.0], meter=1)
    b = spark.createDataFrame([(2, ts("2009-07-14 05:00"), 7.0), (2, ts("2009-07-14 07:00"), 9.0)],
                              "meter_id long, ts timestamp_ntz, load double")
    c = spark.createDataFrame([(3, ts("2009-07-15 05:00"), 1.0)], "meter_id long, ts timestamp_ntz, load double")
    grid = cleaning.regularize_grid(a.unionByName(b).unionByName(c))
    counts = {r.meter_id: r["count"] for r in grid.groupBy("meter_id").count().collect()}
    assert counts == {1: 2, 2: 5, 3: 1}
    filled = {(r.meter_id, r.ts): r.load for r in cleaning.interpolate_gaps(grid).collect()}
    assert filled[(2, ts("2009-07-14 05:30"))] == 7.5
    assert filled[(2, ts("2009-07-14 06:00"))] == 8.0
    assert filled[(2, ts("2009-07-14 06:30"))] is None


def test_interpolation_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    values = [None if rnd.random() < 0.3 else round(rnd.uniform(0, 3), 3) for _ in range(300)]
    got = [r.load for r in cleaning.interpolate_gaps(_panel(spark, values)).orderBy("ts").collect()]
    want = list(values)
    known = [i for i, v in enumerate(values) if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if not before:
            continue
        i0 = before[-1]
        if i - i0 > 2:
            continue
        if not after:
            want[i] = values[i0]
        else:
            i1 = after[0]
            want[i] = values[i0] + (values[i1] - values[i0]) * (i - i0) / (i1 - i0)
    assert all((a is None and b is None) or math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got, want))


def test_keep_category_and_completeness(spark):
    reads = spark.createDataFrame(
        [(1, 19501, 1.0, "F"), (1, 19501, 1.0, "F"), (1, 19502, None, "F"), (2, 19501, 1.0, "F"),
         (2, 19502, 1.0, "F"), (2, 19503, 1.0, "F"), (3, 19501, 1.0, "F"), (9, 19501, 1.0, "F")],
        R,
    )
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 1)], "meter_id long, category int")
    kept = cleaning.keep_category(reads, groups)
    assert kept.count() == 6  # meter 3 is business, meter 9 is not allocated
    complete = cleaning.drop_incomplete_series(kept)
    assert sorted({r.meter_id for r in complete.collect()}) == [1, 2]  # ties at the maximum both stay
    assert complete.count() == 6
    assert {r.meter_id for r in cleaning.drop_incomplete_series(kept, min_rows=4).collect()} == set()


def test_sample_series_exact_count_and_stable(spark):
    reads = spark.createDataFrame([(m, 19501 + k, 1.0, "F") for m in range(40) for k in range(3)], R)
    a = cleaning.sample_series(reads, 0.3, seed=5)
    ids = {r.meter_id for r in a.collect()}
    assert len(ids) == 12 and a.count() == 36
    b = cleaning.sample_series(reads.repartition(7), 0.3, seed=5)
    assert {r.meter_id for r in b.collect()} == ids
    other = {r.meter_id for r in cleaning.sample_series(reads, 0.3, seed=6).collect()}
    assert other != ids
    assert cleaning.sample_series(reads, 1.0).count() == reads.count()


def test_collect_series_keeps_nulls_in_order(spark):
    panel = _panel(spark, [3.0, None, 1.0]).orderBy(F.desc("ts"))
    row = cleaning.collect_series(panel).first()
    assert row.load == [3.0, None, 1.0]
    assert row.ts == sorted(row.ts)
