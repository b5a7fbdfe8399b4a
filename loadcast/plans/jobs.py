"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``meter_readings``, ``meter_groups``, ``weather_hourly``,
``public_holidays``, ``model_specs`` and ``forecasts`` as Parquet.  Jobs that store
intermediate results write them to a fresh folder below the session's checkpoint folder and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import cleaning, climatology, features, quality, samples, scaling, splits
from loadcast.plans import datasets as datasets_plan
from loadcast.session import scratch_dir
from loadcast.sources import datasets, panel_csv
from loadcast.sources import tables as T

T_VIOLATIONS = "split string, rule string, violations long"

KEY, TS, LOAD = "meter_id", "ts", "load"


# ---------------------------------------------------------------- shared inputs

def readings(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.READINGS)


def decoded(spark: SparkSession, d: str) -> DataFrame:
    """Reads with their time, as they are before the merge."""
    return cleaning.timestamps_from_codes(readings(spark, d))


def merged(spark: SparkSession, d: str) -> DataFrame:
    """Reads decoded and summed per ``(meter_id, ts)``: the merged panel with ``n_rows``."""
    return cleaning.merge_duplicate_readings(decoded(spark, d))


def merged_panel(spark: SparkSession, d: str) -> DataFrame:
    return merged(spark, d).select(KEY, TS, LOAD)


def filled_panel(spark: SparkSession, d: str) -> DataFrame:
    """Merged panel on a regular grid with short gaps filled."""
    return cleaning.interpolate_gaps(cleaning.regularize_grid(merged_panel(spark, d)))


def month_split(spark: SparkSession, d: str) -> DataFrame:
    return splits.split_by_months(merged_panel(spark, d))


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def stored(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` written once as Parquet below the shared checkpoint folder and read back.

    Used where several branches of one job read the same expensive intermediate: the stored
    table cuts the lineage, so its shuffles run once and a lost executor does not recompute them.
    """
    return spark.read.parquet(write_parquet(df, scratch_dir(spark, name), partition_by))


# ---------------------------------------------------------------- cleaning

def timestamps_from_codes(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.timestamps_from_codes(readings(spark, d)).select(KEY, "code", TS, LOAD, "source_file")


def merge_duplicate_readings(spark: SparkSession, d: str) -> DataFrame:
    return merged(spark, d).select(KEY, TS, LOAD, "n_rows")


def keep_category(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.keep_category(readings(spark, d), T.read_table(spark, d, T.GROUPS), 1).select(
        KEY, "code", LOAD, "source_file"
    )


def drop_incomplete_series(spark: SparkSession, d: str) -> DataFrame:
    kept = cleaning.keep_category(readings(spark, d), T.read_table(spark, d, T.GROUPS), 1)
    return cleaning.drop_incomplete_series(kept).select(KEY, "code", LOAD, "source_file")


def sample_series(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.sample_series(readings(spark, d), subset=0.5, seed=0).select(KEY, "code", LOAD, "source_file")


def regularize_grid(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.regularize_grid(merged_panel(spark, d)).select(KEY, TS, LOAD)


def interpolate_gaps(spark: SparkSession, d: str) -> DataFrame:
    return filled_panel(spark, d).select(KEY, TS, LOAD)


def collect_series(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.collect_series(merged_panel(spark, d))


def prepare_panel(spark: SparkSession, d: str, min_rows: int | None = None, out: str | None = None,
                  faults: bool = True) -> DataFrame:
    """Raw reads to the clean panel, written as a Parquet table and read back.

    Each run writes a new version below ``out``, so a rerun works whatever a stopped run left
    there; ``datasets.read_version`` reads the newest complete one.  Without ``faults``, loads
    that stand for a meter fault are dropped first.
    """
    reads = readings(spark, d) if faults else cleaning.drop_faults(readings(spark, d))
    panel = cleaning.prepare_panel(reads, T.read_table(spark, d, T.GROUPS), min_rows=min_rows)
    folder = out or scratch_dir(spark, "panel")
    datasets.write_version(panel.select(KEY, TS, LOAD), folder)
    return datasets.read_version(spark, folder)


# ---------------------------------------------------------------- features

def calendar_features(spark: SparkSession, d: str) -> DataFrame:
    return features.calendar_features(merged_panel(spark, d))


def cyclic_features(spark: SparkSession, d: str) -> DataFrame:
    enc = features.cyclic_features(features.calendar_features(merged_panel(spark, d)))
    return enc.select(KEY, TS, LOAD, *[f"{n}_{f}" for n in features.CYCLIC_RANGES for f in ("sin", "cos")])


def calendar_from_cyclic(spark: SparkSession, d: str) -> DataFrame:
    enc = features.cyclic_features(features.calendar_features(merged_panel(spark, d)).drop(*features.CALENDAR))
    return features.calendar_from_cyclic(enc).select(KEY, TS, *features.CYCLIC_RANGES)


def flag_holidays(spark: SparkSession, d: str) -> DataFrame:
    return features.flag_holidays(merged_panel(spark, d), T.read_table(spark, d, T.HOLIDAYS)).select(
        KEY, TS, LOAD, "is_holiday"
    )


def join_covariates_asof(spark: SparkSession, d: str) -> DataFrame:
    out = features.join_covariates_asof(merged_panel(spark, d), T.read_table(spark, d, T.WEATHER))
    return out.select(KEY, TS, LOAD, "temp_c")


FEATURED = (KEY, TS, LOAD, "is_holiday", "weekday", "temp_c")


def featured_panel(spark: SparkSession, d: str, panel: DataFrame | None = None, with_weather: bool = False) -> DataFrame:
    base = merged_panel(spark, d) if panel is None else panel
    weather = T.read_table(spark, d, T.WEATHER) if with_weather else None
    return features.add_features(base, T.read_table(spark, d, T.HOLIDAYS), weather, with_weather).select(*FEATURED)


def add_features(spark: SparkSession, d: str, with_weather: bool = False, out: str | None = None) -> DataFrame:
    """The featured panel, written as a Parquet table and read back."""
    path = write_parquet(featured_panel(spark, d, with_weather=with_weather), out or scratch_dir(spark, "featured"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------- splits

def split_by_months(spark: SparkSession, d: str) -> DataFrame:
    return month_split(spark, d).select(KEY, TS, LOAD, "split")


def split_by_days(spark: SparkSession, d: str, split_size: float = 0.9) -> DataFrame:
    return splits.split_by_days(merged_panel(spark, d), split_size).select(KEY, TS, LOAD, "side")


def blocked_kfold(spark: SparkSession, d: str, n_folds: int = 20) -> DataFrame:
    return splits.blocked_kfold(merged_panel(spark, d), n_folds).select(KEY, TS, LOAD, "fold")


# ---------------------------------------------------------------- climatology

def climatology_skill(spark: SparkSession, d: str) -> DataFrame:
    return climatology.climatology_skill(merged_panel(spark, d), level=0.9, split_size=0.9)


def climatology_members(spark: SparkSession, d: str, scale=None) -> DataFrame:
    train = month_split(spark, d).where(F.col("split") == "train")
    return climatology.fit_climatology(train, scale=scale, merged=True)


def fit_climatology(spark: SparkSession, d: str) -> DataFrame:
    return climatology_members(spark, d).select("day_of_year", "slot", KEY, TS, "value")


def forecast_climatology(spark: SparkSession, d: str) -> DataFrame:
    sp = month_split(spark, d)
    members = climatology.fit_climatology(sp.where(F.col("split") == "train"), merged=True)
    return climatology.forecast_climatology(members, sp.where(F.col("split") == "test"))


# ---------------------------------------------------------------- stored splits and validation

SPLIT_COLS = (TS, KEY, LOAD, "is_holiday", "weekday", "split")


def labelled_featured(spark: SparkSession, d: str, panel: DataFrame | None = None, test_size: float = 0.15) -> DataFrame:
    """The featured panel (no weather) with its month split; loads rounded to three decimals."""
    f = featured_panel(spark, d, panel=panel)
    sp = splits.split_by_months(f, test_size)
    return sp.withColumn(LOAD, F.round(F.col(LOAD), 3)).select(*SPLIT_COLS)


def split_train_test(spark: SparkSession, d: str, test_size: float = 0.15, out: str | None = None) -> DataFrame:
    """Featured panel split by months, written as one data set per split and read back."""
    path = datasets.write_splits(labelled_featured(spark, d, test_size=test_size), out or scratch_dir(spark, "splits"))
    return spark.read.parquet(path).select(*SPLIT_COLS)


def stored_splits(spark: SparkSession, d: str) -> DataFrame:
    return split_train_test(spark, d)


def write_splits(spark: SparkSession, d: str) -> DataFrame:
    """Month split written partitioned by split; only the 'test' folder is read back."""
    path = datasets.write_splits(month_split(spark, d).select(KEY, TS, LOAD, "split"), scratch_dir(spark, "split"))
    return datasets.read_split(spark, path, "test").select(TS, KEY, LOAD, "split")


def peak_load(spark: SparkSession, d: str) -> DataFrame:
    return quality.peak_load(stored_splits(spark, d))


def profile_columns(spark: SparkSession, d: str) -> DataFrame:
    return quality.profile_columns(stored_splits(spark, d))


def approx_profile_columns(spark: SparkSession, d: str) -> DataFrame:
    return quality.approx_profile_columns(stored_splits(spark, d))


def check_values(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_values(filled_panel(spark, d))


def check_completeness(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_completeness(merged_panel(spark, d))


def check_time_leakage(spark: SparkSession, d: str, cut: str | None = None) -> DataFrame:
    return quality.check_time_leakage(splits.split_by_months(merged_panel(spark, d), cut=cut))


def check_series_coverage(spark: SparkSession, d: str) -> DataFrame:
    return quality.check_series_coverage(month_split(spark, d))


def validate_splits(spark: SparkSession, d: str, strict: bool = False, out: str | None = None) -> DataFrame:
    """Violation counts per split and rule; statistics and peak loads are written alongside."""
    labelled = stored_splits(spark, d)
    base = out or scratch_dir(spark, "validation")
    datasets.write_report(quality.profile_columns(labelled), f"{base}/statistics")
    datasets.write_report(quality.peak_load(labelled), f"{base}/peak_load", fmt="json")
    report = quality.validate_splits(labelled)
    path = datasets.write_report(report, f"{base}/violations", fmt="json")
    result = spark.read.schema(T_VIOLATIONS).json(path)
    return quality.raise_on_violations(result) if strict else result


def write_report(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Statistics and peak loads written to files and read back, with the training peak on every row."""
    labelled = stored_splits(spark, d)
    base = out or scratch_dir(spark, "report")
    stats = datasets.write_report(quality.profile_columns(labelled), f"{base}/statistics")
    peaks = datasets.write_report(quality.peak_load(labelled), f"{base}/peak_load", fmt="json")
    back = datasets.read_report(spark, stats, datasets.STATS_SCHEMA)
    return datasets.with_train_peak(back, datasets.read_report(spark, peaks, datasets.PEAK_SCHEMA, fmt="json"))


def write_panel_csv(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Merged panel written as CSV with a header; the data lines are read back as text."""
    path = panel_csv.write_panel_csv(merged_panel(spark, d), out or scratch_dir(spark, "panel-csv"))
    return panel_csv.read_csv_lines(spark, path, [KEY, TS, LOAD])


# ---------------------------------------------------------------- scaling

def scale_by_train_max(spark: SparkSession, d: str) -> DataFrame:
    return scaling.scale_by_train_max(month_split(spark, d)).select(KEY, TS, "split", LOAD, "load_scaled")


def minmax_scale(spark: SparkSession, d: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    return scaling.minmax_scale(month_split(spark, d), lo, hi).select(KEY, TS, "split", LOAD, "load_scaled")


def weather_samples(spark: SparkSession, d: str) -> DataFrame:
    panel = features.join_covariates_asof(merged_panel(spark, d), T.read_table(spark, d, T.WEATHER))
    return samples.supervised_samples(
        panel, history_cols=(LOAD, "temp_c"), target_cols=(LOAD,), meta_cols=(), channel_names=True
    ).withColumnRenamed("history_temp_c", "history_temp")


def scale_sample_channels(spark: SparkSession, d: str) -> DataFrame:
    out = scaling.scale_sample_channels(weather_samples(spark, d))
    return out.select(KEY, "origin_ts", "history_load", "history_temp", "target_load")


# ---------------------------------------------------------------- samples

def sliding_windows(spark: SparkSession, d: str, history: int = 336, horizon: int = 48, shift: int | None = None) -> DataFrame:
    return samples.sliding_windows(filled_panel(spark, d), history, horizon, shift)


def sample_panel(spark: SparkSession, d: str) -> DataFrame:
    """Featured panel with the cyclic day-of-year and weekday encodings, ready for windowing."""
    f = featured_panel(spark, d)
    return features.cyclic_features(f, {k: features.CYCLIC_RANGES[k] for k in ("weekday", "day_of_year")})


def supervised_samples(spark: SparkSession, d: str) -> DataFrame:
    s = samples.supervised_samples(sample_panel(spark, d))
    return s.select(KEY, "origin_ts", "history", "target", *samples.META)


def transform_channels(spark: SparkSession, d: str, fn=None) -> DataFrame:
    s = samples.supervised_samples(sample_panel(spark, d), meta_cols=())
    return samples.transform_channels(s, fn).select(KEY, "origin_ts", "history", "target")


def shuffle_batches(spark: SparkSession, d: str, batch_size: int = 32, seed: int = 0, drop_remainder: bool = False) -> DataFrame:
    s = samples.supervised_samples(sample_panel(spark, d), meta_cols=())
    return samples.shuffle_batches(s, batch_size, seed, drop_remainder)


def build_datasets(spark: SparkSession, d: str, out: str | None = None, panel: DataFrame | None = None) -> DataFrame:
    """Scaled train, validation and test samples from the splits of fault-free reads, written per split."""
    if panel is None:
        reads = cleaning.timestamps_from_codes(cleaning.drop_faults(readings(spark, d)))
        labelled = split_train_test_from(spark, d, cleaning.merge_duplicate_readings(reads).select(KEY, TS, LOAD))
    else:
        labelled = panel
    data = datasets_plan.build_datasets(labelled)
    path = datasets_plan.write_samples(data, out or scratch_dir(spark, "samples"))
    return spark.read.parquet(path).select(*datasets_plan.SAMPLE_COLS)


def split_train_test_from(spark: SparkSession, d: str, panel: DataFrame, test_size: float = 0.15,
                          out: str | None = None) -> DataFrame:
    """``split_train_test`` over a given panel instead of the merged reads."""
    path = datasets.write_splits(labelled_featured(spark, d, panel=panel, test_size=test_size),
                                 out or scratch_dir(spark, "splits"))
    return spark.read.parquet(path).select(*SPLIT_COLS)
