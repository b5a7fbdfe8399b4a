"""Cleaning raw meter reads into a regular half-hourly panel.

The steps follow the order of the preparation stage: keep one meter category, drop meters
with fewer reads than required, decode the packed time codes, sum reads that share a meter
and half hour, put every meter on a regular grid and fill short gaps.

Partitioning: the only wide steps are the per-meter count (partially aggregated on the map
side) and the ``(meter_id, ts)`` merge, which is also partially aggregated, so a bulk meter
with many sub-circuit rows per code is summed before the shuffle.  After the merge a meter
holds at most one row per half hour of its own time range, which bounds every per-meter
window below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.codes import DEFAULT_ORIGIN, ts_from_code
from loadcast.functions.numeric import nan_to_null

KEY = "meter_id"
TS = "ts"
LOAD = "load"
# Loads that the meters report on a fault.
METER_FAULTS = (999.999, 1234.567, 65535.0)


def keep_category(readings: DataFrame, groups: DataFrame, category: int = 1) -> DataFrame:
    """Reads of meters allocated to ``category`` (semi join; rows are never repeated or altered)."""
    ids = groups.where(F.col("category") == F.lit(category)).select(KEY)
    return readings.join(ids, KEY, "left_semi")


def drop_incomplete_series(readings: DataFrame, min_rows: int | None = None) -> DataFrame:
    """Keep the meters with at least ``min_rows`` rows; by default the largest row count.

    Repeated rows and rows with a missing load count.  The per-meter counts are joined back
    with a semi join, and the default threshold is a scalar subquery over the counts.
    """
    counts = readings.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    threshold: Column = F.lit(min_rows) if min_rows is not None else counts.agg(F.max("_n")).scalar()
    keep = counts.where(F.col("_n") >= threshold).select(KEY)
    return readings.join(keep, KEY, "left_semi")


def sample_series(readings: DataFrame, subset: float, seed: int = 0) -> DataFrame:
    """Keep every row of a seeded choice of exactly ``floor(subset * n)`` of the n meters.

    The choice takes the meters with the smallest ``xxhash64(seed, meter_id)``, so it depends
    only on the seed and the set of ids.  To find the cut without ordering all ids in one
    task, ids are counted in 65,536 hash-prefix buckets; only the bucket holding the cut is
    ranked, inside its own partition.
    """
    if not 0 < subset <= 1:
        raise ValueError("subset must lie in (0, 1]")
    if subset == 1:
        return readings
    ids = (
        readings.select(KEY)
        .distinct()
        .withColumn("_h", F.xxhash64(F.lit(int(seed)), F.col(KEY)))
        .withColumn("_b", F.shiftrightunsigned(F.col("_h"), 48))
    )
    buckets = ids.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    # At most 65,536 rows: a prefix sum on one partition is bounded by the bucket count.
    ordered = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_c").over(ordered), F.lit(0))).withColumn(
        "_k", F.floor(F.lit(float(subset)) * F.sum("_c").over(Window.partitionBy()))
    )
    ranked = ids.join(F.broadcast(buckets), "_b").withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy("_b").orderBy("_h", KEY))
    )
    chosen = ranked.where(F.col("_rank") <= F.col("_k")).select(KEY)
    return readings.join(chosen, KEY, "left_semi")


def timestamps_from_codes(
    readings: DataFrame, origin: str = DEFAULT_ORIGIN, step_minutes: int = 30, code: str = "code"
) -> DataFrame:
    """Add ``ts`` decoded from the packed code and turn NaN loads into NULL."""
    return readings.withColumn(TS, ts_from_code(F.col(code), origin, step_minutes)).withColumn(
        LOAD, nan_to_null(F.col(LOAD))
    )


def exact_total(c: Column) -> Column:
    """Decimal sum of the non-null, non-NaN values; NULL if there are none.

    Twelve decimal places and 26 digits before them are kept, so no usual load is rounded and the
    sum does not depend on partitioning or row order.
    """
    return F.sum(nan_to_null(c).cast("decimal(38,12)"))


def drop_faults(readings: DataFrame, faults: tuple[float, ...] = METER_FAULTS) -> DataFrame:
    """Reads with the loads that meters report on a fault set to NULL."""
    return readings.withColumn(LOAD, F.when(~F.col(LOAD).isin(*faults), F.col(LOAD)))


def merge_duplicate_readings(decoded: DataFrame) -> DataFrame:
    """One row per ``(meter_id, ts)``: summed load and the number of input rows."""
    return decoded.groupBy(KEY, TS).agg(
        exact_total(F.col(LOAD)).cast("double").alias(LOAD), F.count(F.lit(1)).alias("n_rows")
    )


def regularize_grid(panel: DataFrame, step_minutes: int = 30, value_cols: tuple[str, ...] = (LOAD,)) -> DataFrame:
    """Every ``step`` from each meter's first to last time; values NULL where nothing was read.

    Each row emits itself and the missing times up to the meter's next row, found with
    ``lead`` over the meter's time order; nothing is aggregated.  Times must be unique per
    meter and lie on the step grid, as merged reads do.
    """
    step = F.expr(f"INTERVAL {int(step_minutes)} MINUTES")
    w = Window.partitionBy(KEY).orderBy(TS)
    nxt = F.lead(TS).over(w)
    upto = F.greatest(F.col(TS), F.coalesce(F.col("_next") - step, F.col(TS)))
    out = (
        panel.select(KEY, TS, *value_cols)
        .withColumn("_next", nxt)
        .withColumn("_g", F.explode(F.sequence(F.col(TS), upto, step)))
    )
    own = F.col("_g") == F.col(TS)
    return out.select(KEY, F.col("_g").alias(TS), *[F.when(own, F.col(c)).alias(c) for c in value_cols])


def interpolate_gaps(grid: DataFrame, limit: int = 2, value: str = LOAD) -> DataFrame:
    """Fill the first ``limit`` nulls of each gap by linear interpolation over row positions.

    A run of nulls between two values gets, in its first ``limit`` rows, the line between
    them; a run after the last value repeats that value ``limit`` times; leading nulls and
    the rest of long runs stay null.  The forward and backward scans are running frames
    (ascending and descending), which Spark evaluates in one pass each, within one exchange.
    """
    fwd = Window.partitionBy(KEY).orderBy(F.col(TS).asc())
    bwd = Window.partitionBy(KEY).orderBy(F.col(TS).desc())
    run_f = fwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_b = bwd.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col(value)
    known_pos = F.when(v.isNotNull(), F.col("_pos"))
    df = (
        grid.withColumn("_pos", F.row_number().over(fwd))
        .withColumn("_i0", F.last(known_pos, ignorenulls=True).over(run_f))
        .withColumn("_v0", F.last(v, ignorenulls=True).over(run_f))
        .withColumn("_i1", F.last(known_pos, ignorenulls=True).over(run_b))
        .withColumn("_v1", F.last(v, ignorenulls=True).over(run_b))
    )
    since = F.col("_pos") - F.col("_i0")
    line = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * since / (F.col("_i1") - F.col("_i0"))
    filled = (
        F.when(v.isNotNull(), v)
        .when(F.col("_i0").isNull() | (since > limit), F.lit(None).cast("double"))
        .when(F.col("_i1").isNull(), F.col("_v0"))
        .otherwise(line)
    )
    keep = [c for c in grid.columns if c != value]
    return df.select(*keep, filled.alias(value))


def prepare_panel(
    readings: DataFrame,
    groups: DataFrame,
    category: int = 1,
    min_rows: int | None = None,
    subset: float = 1.0,
    seed: int = 0,
    origin: str = DEFAULT_ORIGIN,
    step_minutes: int = 30,
    limit: int = 2,
) -> DataFrame:
    """Raw reads to a clean regular panel ``(meter_id, ts, load)`` of complete meters.

    category filter → completeness filter → optional meter sample → time decoding → merge of
    reads per half hour → regular grid → gap filling.
    """
    kept = keep_category(readings, groups, category)
    kept = drop_incomplete_series(kept, min_rows)
    kept = sample_series(kept, subset, seed)
    merged = merge_duplicate_readings(timestamps_from_codes(kept, origin, step_minutes))
    grid = regularize_grid(merged.select(KEY, TS, LOAD), step_minutes)
    return interpolate_gaps(grid, limit)


def collect_series(panel: DataFrame, cols: tuple[str, ...] = (LOAD,)) -> DataFrame:
    """One row per meter with arrays of ``ts`` and of each column, in ascending time; nulls kept.

    A meter's array holds one element per row of its own time range, so its size is bounded
    by the calendar, not by the number of meters.
    """
    rows = F.array_sort(F.collect_list(F.struct(TS, *cols))).alias("_rows")
    out = panel.groupBy(KEY).agg(rows)
    return out.select(KEY, *[F.col("_rows")[c].alias(c) for c in (TS, *cols)])
