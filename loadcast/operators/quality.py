"""Data-quality checks and column statistics of panels and splits.

Checks return the offending rows (or counts of them) instead of raising, so a planted fault
is visible; ``strict`` wrappers raise when anything is found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.arrays import count_below

KEY, TS, LOAD = "meter_id", "ts", "load"
PROFILED = (KEY, LOAD, "is_holiday", "weekday")


class ValidationError(RuntimeError):
    """Raised by strict checks when a rule is broken."""


def check_values(panel: DataFrame, value: str = LOAD) -> DataFrame:
    """Rows breaking a value rule: ``null_load`` (null or NaN) and ``negative_load`` (< 0)."""
    v = F.col(value)
    rules = F.array_compact(
        F.array(
            F.when(v.isNull() | F.isnan(v), F.lit("null_load")),
            F.when(v < 0, F.lit("negative_load")),
        )
    )
    return panel.select(KEY, TS, F.explode(rules).alias("rule"))


def check_completeness(panel: DataFrame, per_day: int = 48) -> DataFrame:
    """Meters with fewer rows than the largest meter, and meter-days without ``per_day`` rows.

    ``kind`` is 'meter' (``day`` null) or 'day'; ``n_rows`` counts rows, null loads included.
    Day counts are one aggregate; meter counts are summed from them.
    """
    days = panel.groupBy(KEY, F.to_date(TS).alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    meters = days.groupBy(KEY).agg(F.sum("n_rows").alias("n_rows"))
    largest = meters.agg(F.max("n_rows")).scalar()
    short_meters = meters.where(F.col("n_rows") < largest).select(
        F.lit("meter").alias("kind"), KEY, F.lit(None).cast("date").alias("day"), "n_rows"
    )
    short_days = days.where(F.col("n_rows") != per_day).select(F.lit("day").alias("kind"), KEY, "day", "n_rows")
    return short_meters.unionByName(short_days)


def check_time_leakage(labelled: DataFrame, split: str = "split") -> DataFrame:
    """Distinct timestamps present in both the 'train' and the 'test' split."""
    per_ts = labelled.groupBy(TS).agg(
        F.max(F.when(F.col(split) == "train", 1)).alias("_tr"), F.max(F.when(F.col(split) == "test", 1)).alias("_te")
    )
    return per_ts.where((F.col("_tr") == 1) & (F.col("_te") == 1)).select(TS)


def check_series_coverage(labelled: DataFrame, split: str = "split") -> DataFrame:
    """Meters with rows in exactly one split; ``only_in`` names it."""
    per_meter = labelled.groupBy(KEY).agg(F.min(split).alias("_lo"), F.max(split).alias("_hi"))
    return per_meter.where(F.col("_lo") == F.col("_hi")).select(KEY, F.col("_lo").alias("only_in"))


def _long_values(df: DataFrame, cols: tuple[str, ...], split: str) -> DataFrame:
    return df.select(split, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [split], list(cols), "name", "value"
    )


def value_counts(long: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(*keys, value, _w)``: each distinct value of a group with its number of rows (map-side combined)."""
    return long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w"))


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, probs: tuple[float, ...],
                    buckets: int = 1024, rule: str = "linear") -> DataFrame:
    """Exact quantiles per key group from ``value_counts`` rows.  Returns ``(*keys, _p, _q)`` rows.

    ``rule='linear'`` interpolates linearly between the order statistics around position
    p(n - 1); ``rule='inverse_cdf'`` takes the smallest value whose share of rows at or below
    it is at least p (the order statistic of rank max(1, ceil(p·n))).

    No group is ordered in one task: a sketch of each group's distinct values (``buckets``
    boundaries, broadcast) cuts them into ordered buckets by binary search; row counts per
    bucket give each bucket its first rank, and only the buckets holding a wanted rank are
    ordered, inside their bucket, with running row counts.
    """
    v = F.col(value)
    cuts = [i / buckets for i in range(1, buckets)]
    sketch = counts.groupBy(*keys).agg(
        F.sum("_w").alias("_n"),
        F.array_sort(F.array_distinct(F.percentile_approx(v, cuts, 10 * buckets))).alias("_bounds"),
    )
    bucketed = counts.join(F.broadcast(sketch.drop("_n")), keys).withColumn(
        "_b", count_below(F.col("_bounds"), v, buckets)
    ).drop("_bounds")
    per_bucket = bucketed.groupBy(*keys, "_b").agg(F.sum("_w").alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.withColumn("_start", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    if rule == "linear":
        pos = F.col("_p") * (F.col("_n") - 1)
    elif rule == "inverse_cdf":
        pos = F.greatest(F.ceil(F.col("_p") * F.col("_n") - F.lit(1e-9)) - 1, F.lit(0)).cast("double")
    else:
        raise ValueError("rule must be 'linear' or 'inverse_cdf'")
    wanted = sketch.select(*keys, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("_p")).withColumn(
        "_pos", pos
    ).withColumn(
        "_k", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.least(F.ceil("_pos"), F.col("_n") - 1))))
    )
    located = wanted.join(starts, keys).where(
        (F.col("_k") >= F.col("_start")) & (F.col("_k") < F.col("_start") + F.col("_c"))
    )
    needed = located.select(*keys, "_b").distinct()
    inside = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = bucketed.join(F.broadcast(needed), [*keys, "_b"], "left_semi").withColumn("_upto", F.sum("_w").over(inside))
    picked = located.join(ranged, [*keys, "_b"]).where(
        (F.col("_k") >= F.col("_start") + F.col("_upto") - F.col("_w")) & (F.col("_k") < F.col("_start") + F.col("_upto"))
    )
    at = picked.groupBy(*keys, "_p", "_pos").agg(
        F.min(F.struct("_k", v.alias("_v"))).alias("_lo"), F.max(F.struct("_k", v.alias("_v"))).alias("_hi")
    )
    frac = F.col("_pos") - F.col("_lo._k")
    return at.select(*keys, "_p", (F.col("_lo._v") + frac * (F.col("_hi._v") - F.col("_lo._v"))).alias("_q"))


def profile_columns(df: DataFrame, cols: tuple[str, ...] = PROFILED, split: str = "split") -> DataFrame:
    """Per (split, column): count, mean, sample sd, min, interpolated quartiles, max, distinct count.

    Quartiles interpolate linearly between order statistics at position p(n - 1) and are
    exact (``exact_quantiles``); the distinct count is the number of distinct-value rows.
    """
    v = F.col("value")
    long = _long_values(df, cols, split).where(v.isNotNull())
    out = long.groupBy(split, "name").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    counts = value_counts(long, [split, "name"], "value")
    distinct = counts.groupBy(split, "name").agg(F.count(F.lit(1)).alias("n_distinct"))
    q = exact_quantiles(counts, [split, "name"], "value", (0.25, 0.5, 0.75))
    qs = q.groupBy(split, "name").agg(
        F.array_sort(F.collect_list(F.struct("_p", "_q"))).alias("_s")
    ).select(split, "name", F.col("_s")["_q"].alias("_q"))
    return _profile_columns_out(out.join(distinct, [split, "name"]).join(qs, [split, "name"], "left"), split)


def approx_profile_columns(
    df: DataFrame, cols: tuple[str, ...] = PROFILED, split: str = "split", accuracy: int = 10000, rsd: float = 0.01
) -> DataFrame:
    """As ``profile_columns`` with sketch quartiles (rank error ≤ n / accuracy) and HyperLogLog++ distinct counts."""
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    out = _long_values(df, cols, split).where(v.isNotNull()).groupBy(split, "name").agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
        F.approx_count_distinct(v, rsd).alias("n_distinct"),
    )
    return _profile_columns_out(out, split)


def _profile_columns_out(out: DataFrame, split: str) -> DataFrame:
    return out.select(
        F.col(split).alias("split"),
        "name",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].cast("double").alias("q25"),
        F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"),
        "max",
        F.col("n_distinct").cast("long").alias("n_distinct"),
    )


def peak_load(df: DataFrame, split: str = "split", value: str = LOAD) -> DataFrame:
    """Largest non-null, non-NaN load of each split."""
    v = F.col(value)
    return df.groupBy(F.col(split).alias("split")).agg(F.max(F.when(~F.isnan(v), v)).alias("max_load"))


def validate_splits(labelled: DataFrame, split: str = "split", per_day: int = 48) -> DataFrame:
    """Violation counts per (split, rule), with a row for every rule and split even when clean.

    Rules per split: ``null_value`` (rows with any null), ``negative_load``, ``unequal_rows``
    (meters below the split's largest count) and ``short_day`` (meter-days without
    ``per_day`` rows).  Across splits (split 'all'): ``shared_time`` and ``meter_coverage``.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in labelled.columns])
    row_rules = labelled.groupBy(F.col(split).alias("split")).agg(
        F.count_if(any_null).alias("null_value"), F.count_if(F.col(LOAD) < 0).alias("negative_load")
    )
    days = labelled.groupBy(F.col(split).alias("split"), KEY, F.to_date(TS).alias("_d")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    meters = days.groupBy("split", KEY).agg(F.sum("_n").alias("_n"))
    meters = meters.join(meters.groupBy("split").agg(F.max("_n").alias("_max")), "split")
    unequal = meters.groupBy("split").agg(F.count_if(F.col("_n") < F.col("_max")).alias("unequal_rows"))
    short = days.groupBy("split").agg(F.count_if(F.col("_n") != per_day).alias("short_day"))
    per_split = row_rules.join(unequal, "split", "left").join(short, "split", "left")
    per_split = per_split.unpivot(
        ["split"], ["null_value", "negative_load", "unequal_rows", "short_day"], "rule", "violations"
    )
    grid = labelled.sparkSession.createDataFrame(
        [(s, r) for s in ("train", "test") for r in ("null_value", "negative_load", "unequal_rows", "short_day")],
        "split string, rule string",
    )
    per_split = grid.join(per_split, ["split", "rule"], "left")
    across = labelled.sparkSession.createDataFrame([("all", "shared_time"), ("all", "meter_coverage")], "split string, rule string")
    shared = check_time_leakage(labelled, split).agg(F.count(F.lit(1)).alias("v")).scalar()
    coverage = check_series_coverage(labelled, split).agg(F.count(F.lit(1)).alias("v")).scalar()
    across = across.withColumn("violations", F.when(F.col("rule") == "shared_time", shared).otherwise(coverage))
    out = per_split.unionByName(across)
    return out.select("split", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def raise_on_violations(report: DataFrame) -> DataFrame:
    """Strict mode: raise ``ValidationError`` listing every rule with violations."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['split']}/{r['rule']}={r['violations']}" for r in bad)
        raise ValidationError(f"split validation failed: {detail}")
    return report
