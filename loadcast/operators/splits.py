"""Time-based splits of a panel: calendar months, a share of days, and blocked folds.

Every split uses one cut for all meters.  The bounds are single-row aggregates used as
scalar subqueries, so labelling rows is a narrow projection with no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TS = "ts"


def month_cut(panel: DataFrame, test_size: float = 0.15, ts: str = TS) -> Column:
    """Scalar first test time: ``k = round_half_even(test_size × months touched)`` months back.

    The cut is the first day of the last date's month plus (1 - k) months, or minus k months
    when the last date is the first of a month.
    """
    b = panel.agg(F.to_date(F.min(ts)).alias("s"), F.to_date(F.max(ts)).alias("e"))
    months = (F.year("e") - F.year("s")) * 12 + F.month("e") - F.month("s") + 1
    k = F.bround(months * F.lit(float(test_size)), 0).cast("int")
    shift = F.when(F.dayofmonth("e") == 1, -k).otherwise(F.lit(1) - k)
    cut = F.add_months(F.trunc("e", "month"), shift)
    return b.select(cut.cast("timestamp_ntz").alias("cut")).scalar()


def split_by_months(
    panel: DataFrame, test_size: float = 0.15, cut: str | dt.datetime | None = None, ts: str = TS,
    times: DataFrame | None = None,
) -> DataFrame:
    """``split`` = 'test' from the month cut on, else 'train'; ``cut`` overrides the computed cut.

    The cut depends on the first and last time alone.  Where ``panel`` holds a part of the rows only, both are
    taken from ``times``, a table of all of them.
    """
    if cut is not None:
        c = F.to_timestamp_ntz(F.lit(str(cut)))
    else:
        c = month_cut(panel if times is None else times, test_size, ts)
    return panel.withColumn("split", F.when(F.col(ts) >= c, F.lit("test")).otherwise(F.lit("train")))


def _day_bounds(panel: DataFrame, ts: str) -> DataFrame:
    return panel.agg(F.min(ts).alias("t0"), F.max(ts).alias("t1")).withColumn(
        "n_days", F.timestamp_diff("DAY", F.col("t0"), F.col("t1")) + 1
    )


def split_by_days(panel: DataFrame, split_size: float, ts: str = TS, labels: tuple[str, str] = ("left", "right"),
                  col: str = "side") -> DataFrame:
    """Cut at ``t0 + floor(n_days × split_size)`` days; rows before are ``left``, the rest ``right``.

    Days count from the first timestamp's time of day and include days without data.
    """
    cut = day_cut(panel, split_size, ts)
    return panel.withColumn(col, F.when(F.col(ts) < cut, F.lit(labels[0])).otherwise(F.lit(labels[1])))


def day_cut(panel: DataFrame, split_size: float, ts: str = TS) -> Column:
    """Scalar cut time ``t0 + floor(n_days × split_size)`` days of ``split_by_days``."""
    if not 0 < split_size < 1:
        raise ValueError("split_size must lie strictly between 0 and 1")
    b = _day_bounds(panel, ts)
    return b.select(
        F.timestamp_add("DAY", F.floor(F.col("n_days") * F.lit(float(split_size))).cast("int"), F.col("t0"))
    ).scalar()


def blocked_kfold(panel: DataFrame, n_folds: int = 20, ts: str = TS) -> DataFrame:
    """``fold`` (0-based) of each row among ``n_folds`` contiguous day blocks.

    With q, r = divmod(n_days, n_folds) the first r folds hold q + 1 days and the rest q.
    """
    if n_folds < 1:
        raise ValueError("n_folds must be positive")
    b = _day_bounds(panel, ts)
    t0 = b.select("t0").scalar()
    n_days = b.select("n_days").scalar()
    d = F.timestamp_diff("DAY", t0, F.col(ts))
    q = F.floor(n_days / F.lit(n_folds)).cast("long")
    r = n_days - q * F.lit(n_folds)
    long_span = r * (q + 1)
    fold = F.when(d < long_span, F.floor(d / (q + 1))).otherwise(
        r + F.floor((d - long_span) / F.greatest(q, F.lit(1)))
    )
    return panel.withColumn("fold", fold.cast("int"))
