"""Calendar features, holidays, the as-of join, and the three time splits."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadcast.operators import features, splits

P = "meter_id long, ts timestamp_ntz, load double"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_calendar_and_cyclic_round_trip(spark):
    rows = [(1, ts("2024-01-01 00:00") + dt.timedelta(minutes=30 * 7 * i), 1.0) for i in range(2000)]
    cal = features.calendar_features(spark.createDataFrame(rows, P))
    first = cal.orderBy("ts").first()
    assert (first.weekday, first.day_of_year, first.month, first.minute_of_day, first.slot) == (0, 1, 1, 0, 0)
    enc = features.cyclic_features(cal.drop(*features.CALENDAR))
    back = features.calendar_from_cyclic(enc).select("ts", *features.CYCLIC_RANGES)
    joined = back.join(cal.select("ts", *[F.col(c).alias(f"e_{c}") for c in features.CYCLIC_RANGES]), "ts")
    for c in features.CYCLIC_RANGES:
        assert joined.where(F.col(c) != F.col(f"e_{c}")).count() == 0
    encoded = [c for c in enc.columns if c.endswith(("_sin", "_cos"))]
    zeros = [v for r in enc.select(*encoded).collect() for v in r if v == 0.0]
    assert zeros and all(math.copysign(1.0, v) > 0 for v in zeros)  # written as 0.0, never -0.0


def test_holidays_repeated_dates_do_not_repeat_rows(spark):
    panel = spark.createDataFrame([(1, ts("2010-12-25 10:00"), 1.0), (1, ts("2010-12-24 10:00"), 1.0)], P)
    hol = spark.createDataFrame([(dt.date(2010, 12, 25), "Feast"), (dt.date(2010, 12, 25), "Feast (again)")],
                                "holiday_date date, name string")
    got = {r.ts: r.is_holiday for r in features.flag_holidays(panel, hol).collect()}
    assert got == {ts("2010-12-25 10:00"): 1, ts("2010-12-24 10:00"): 0}


def test_asof_join_backward(spark):
    base = ts("2024-01-01 00:00")
    panel = spark.createDataFrame([(1, base + dt.timedelta(hours=h), 0.0) for h in (0, 1, 2, 3, 5)], P)
    cov = spark.createDataFrame(
        [(base, 10.0), (base + dt.timedelta(hours=2), 12.0), (base + dt.timedelta(hours=2), 11.0),
         (base + dt.timedelta(hours=4), 14.0), (base + dt.timedelta(hours=4), 14.0),
         (base + dt.timedelta(hours=5), None)],
        "ts timestamp_ntz, temp_c double",
    )
    got = [r.temp_c for r in features.join_covariates_asof(panel, cov).orderBy("ts").collect()]
    assert got == [10.0, 10.0, 12.0, 12.0, 14.0]


def test_asof_join_across_days_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    base = ts("2024-01-01 00:00")
    # covariates on a few scattered days only, some null, some repeated at one time
    cov_rows = []
    for day in (1, 2, 6, 9):
        for h in sorted(rnd.sample(range(24), 3)):
            cov_rows.append((base + dt.timedelta(days=day, hours=h), rnd.choice([None, float(rnd.randint(-5, 30))])))
    cov_rows += [(base + dt.timedelta(days=6), 3.0), (base + dt.timedelta(days=6), 4.0)]
    steps = [0, 5, 48, 49, 100, 150, 288, 300, 400, 432, 433, 480, 520]
    panel_rows = [(m, base + dt.timedelta(minutes=30 * k), 1.0) for m in (1, 2) for k in steps]
    panel = spark.createDataFrame(panel_rows, P)
    cov = spark.createDataFrame(cov_rows, "ts timestamp_ntz, temp_c double")
    got = {(r.meter_id, r.ts): r.temp_c for r in features.join_covariates_asof(panel, cov).collect()}

    def brute(t):
        best = None
        for c_ts, v in cov_rows:
            if v is not None and c_ts <= t and (best is None or (c_ts, v) > best):
                best = (c_ts, v)
        return None if best is None else best[1]

    assert got == {(m, t): brute(t) for m, t, _ in panel_rows}


@pytest.mark.parametrize(
    "end,k_size,cut",
    [("2010-12-31 23:30", 2 / 18, "2010-11-01"), ("2010-12-01 00:00", 2 / 18, "2010-10-01")],
)
def test_month_cut_examples(spark, end, k_size, cut):
    panel = spark.createDataFrame([(1, ts("2009-07-14 00:00"), 1.0), (1, ts(end), 2.0)], P)
    out = splits.split_by_months(panel, test_size=k_size)
    c = ts(cut + " 00:00")
    got = {r.ts: r.split for r in out.collect()}
    assert got[ts(end)] == ("test" if ts(end) >= c else "train")
    probe = spark.createDataFrame([(1, ts("2009-07-14 00:00"), 1.0), (1, ts(end), 2.0),
                                   (1, c - dt.timedelta(minutes=30), 0.0), (1, c, 0.0)], P)
    lab = {r.ts: r.split for r in splits.split_by_months(probe, test_size=k_size).collect()}
    assert lab[c] == "test" and lab[c - dt.timedelta(minutes=30)] == "train"


def test_month_cut_rolls_forward_when_k_is_zero(spark):
    panel = spark.createDataFrame([(1, ts("2001-01-01 00:00"), 1.0), (1, ts("2001-01-30 23:30"), 1.0)], P)
    assert {r.split for r in splits.split_by_months(panel, 0.15).collect()} == {"train"}


def test_blocked_folds_sizes(spark):
    rows = [(1, ts("2009-01-01 06:00") + dt.timedelta(days=d), 1.0) for d in range(475)]
    folds = splits.blocked_kfold(spark.createDataFrame(rows, P), 20)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [24] * 15 + [23] * 5


def test_split_by_days_cut_and_errors(spark):
    rows = [(1, ts("2024-01-01 12:00") + dt.timedelta(hours=12 * i), 1.0) for i in range(20)]
    out = splits.split_by_days(spark.createDataFrame(rows, P), 0.5)
    left = [r.ts for r in out.where("side = 'left'").collect()]
    assert max(left) < ts("2024-01-06 12:00") <= min(r.ts for r in out.where("side = 'right'").collect())
    with pytest.raises(ValueError):
        splits.split_by_days(spark.createDataFrame(rows, P), 1.0)


def test_broadcast_only_under_the_row_limit(spark):
    from loadcast.operators.joins import broadcast_if_small

    big = spark.range(200).withColumnRenamed("id", "k")
    side = spark.range(50).withColumnRenamed("id", "k").withColumn("v", F.col("k") * 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = big.join(broadcast_if_small(side, max_rows=50), "k")
        large = big.join(broadcast_if_small(side, max_rows=49), "k")
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan(small)
        assert "BroadcastHashJoin" not in plan(large)
        assert sorted(r.v for r in small.collect()) == sorted(r.v for r in large.collect()) == [2 * i for i in range(50)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
