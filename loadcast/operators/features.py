"""Calendar, holiday and weather features of a panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import CYCLIC_RANGES, calendar_value, cyclic_pair, decode_cyclic
from loadcast.operators.joins import broadcast_if_small

TS = "ts"
CALENDAR = ("weekday", "day_of_year", "month", "minute_of_day", "slot")


def calendar_features(panel: DataFrame, names: tuple[str, ...] = CALENDAR, ts: str = TS) -> DataFrame:
    """Add weekday (Monday 0), day_of_year, month, minute_of_day and half-hour slot of ``ts``."""
    return panel.withColumns({n: calendar_value(n, F.col(ts)) for n in names})


def cyclic_features(
    panel: DataFrame, ranges: dict[str, tuple[int, int]] | None = None, ts: str = TS
) -> DataFrame:
    """Add ``<name>_sin`` and ``<name>_cos`` for each calendar value in ``ranges``.

    The angle is 2π(x - lo) / (hi - lo + 1), so every value in [lo, hi] has its own angle and
    the encoding can be inverted.  Missing calendar columns are computed from ``ts``.
    """
    ranges = ranges or CYCLIC_RANGES
    cols = {}
    for name, (lo, hi) in ranges.items():
        x = F.col(name) if name in panel.columns else calendar_value(name, F.col(ts))
        s, c = cyclic_pair(x, lo, hi)
        cols[f"{name}_sin"] = s
        cols[f"{name}_cos"] = c
    return panel.withColumns(cols)


def calendar_from_cyclic(encoded: DataFrame, ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Recover each calendar value from its sine and cosine columns."""
    ranges = ranges or CYCLIC_RANGES
    return encoded.withColumns(
        {name: decode_cyclic(F.col(f"{name}_sin"), F.col(f"{name}_cos"), lo, hi) for name, (lo, hi) in ranges.items()}
    )


def flag_holidays(panel: DataFrame, holidays: DataFrame, date_col: str = "holiday_date", ts: str = TS) -> DataFrame:
    """``is_holiday`` = 1 when the date of ``ts`` is in the holiday table, else 0.

    The distinct holiday dates (at most one row per calendar day) are broadcast after a size
    check; repeated dates never repeat panel rows.
    """
    dates = holidays.select(F.col(date_col).alias("_hd")).where(F.col("_hd").isNotNull()).distinct()
    dates = broadcast_if_small(dates.withColumn("_hf", F.lit(1)))
    out = panel.join(dates, F.to_date(F.col(ts)) == F.col("_hd"), "left")
    return out.withColumn("is_holiday", F.coalesce(F.col("_hf"), F.lit(0)).cast("int")).drop("_hd", "_hf")


def asof_lookup(times: DataFrame, covariate: DataFrame, value: str, cov_ts: str = "ts") -> DataFrame:
    """``(_t, _asof)``: for each distinct time of ``times._t``, the latest non-null covariate at or before it.

    Exact repeats of a covariate row count once; distinct values at the same time resolve to
    the larger.  Covariate and panel times are scanned together inside each calendar day
    (one window partition per day, in parallel); a time with no covariate earlier in its own
    day takes the last value of the nearest earlier day that has one.  That carry is a
    running scan over one row per day, so no task ever orders the times themselves.
    """
    day = F.date_trunc("day", F.col("_t"))
    cov = (
        covariate.where(F.col(value).isNotNull())
        .groupBy(F.col(cov_ts).alias("_t"))
        .agg(F.max(value).alias("_v"))
        .withColumn("_k", F.lit(0))
    )
    wanted = times.select("_t").distinct().withColumn("_v", F.lit(None).cast("double")).withColumn("_k", F.lit(1))
    in_day = Window.partitionBy("_d").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (
        cov.unionByName(wanted)
        .withColumn("_d", day)
        .withColumn("_in_day", F.last("_v", ignorenulls=True).over(in_day))
        .where(F.col("_k") == 1)
    )
    day_last = cov.groupBy(day.alias("_d")).agg(F.max_by("_v", "_t").alias("_last"))
    open_days = scanned.where(F.col("_in_day").isNull()).select("_d").distinct()
    # One row per calendar day: the running scan over days is bounded by the calendar span.
    by_day = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        day_last.join(open_days, "_d", "full")
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(by_day))
        .select("_d", "_carry")
    )
    out = scanned.join(broadcast_if_small(carry), "_d", "left")
    return out.select("_t", F.coalesce("_in_day", "_carry").alias("_asof"))


def join_covariates_asof(
    panel: DataFrame, covariate: DataFrame, value: str = "temp_c", ts: str = TS, cov_ts: str = "ts"
) -> DataFrame:
    """Attach the latest non-null covariate value at or before each panel time (backward as-of).

    The as-of value is found once per distinct panel time (``asof_lookup``; calendar-sized,
    whatever the number of meters) and joined back to the panel on equal times, by
    broadcast when the lookup is small enough and by a shuffle join otherwise.
    """
    lookup = asof_lookup(panel.select(F.col(ts).alias("_t")), covariate, value, cov_ts)
    out = panel.join(broadcast_if_small(lookup), F.col(ts) == F.col("_t"), "left")
    return out.withColumn(value, F.col("_asof").cast("double")).drop("_t", "_asof")


def add_features(
    panel: DataFrame,
    holidays: DataFrame,
    weather: DataFrame | None = None,
    with_weather: bool = False,
    ts: str = TS,
) -> DataFrame:
    """The featured panel: holiday flag, weekday and, on request, the as-of temperature."""
    out = flag_holidays(panel, holidays, ts=ts).withColumn("weekday", calendar_value("weekday", F.col(ts)))
    if with_weather:
        if weather is None:
            raise ValueError("with_weather needs a weather table")
        return join_covariates_asof(out, weather, "temp_c", ts=ts)
    return out.withColumn("temp_c", F.lit(None).cast("double"))
