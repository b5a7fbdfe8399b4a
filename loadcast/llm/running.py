"""Running totals within groups of any size, in Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def hash_range(*columns: str) -> Column:
    """Range 0 to ``RANGES - 1`` of a row's hash: a fixed shuffle for :func:`running_start`."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - (RANGES.bit_length() - 1))


def running_start(rows: DataFrame, group: str, value: Column, part: Column, order: list[Column]) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows of the same group that come before.

    Rows are ordered by ``part``, which cuts a group into up to ``RANGES`` even ranges, and then
    by ``order``.  Only the totals of ranges are summed over a whole group and rows are sorted
    within one range, so no task holds a large group.  ``rows`` is read twice and should be
    stored; ``group`` must not be null.
    """
    rows = rows.withColumns({"_part": part, "_value": value})
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_at")).agg(F.sum("_value").alias("_total"))
        .select("_group", "_at", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(totals, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_at")))
        .withColumn("start", F.col("_offset") + F.col("_within"))
        .drop("_part", "_value", "_within", "_group", "_at", "_offset")
    )
