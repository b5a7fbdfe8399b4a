"""Jobs over the forecast table: distributions, quantiles, bands, profiles, scores and baseline.

Observations come from the merged reads of the forecast meters only: the reads are
semi-joined to the forecast table's meters before they are summed, since the meter is a
grouping key of the merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import cleaning, climatology, quality, scores, splits
from loadcast.operators import distributions as D
from loadcast.operators.joins import broadcast_if_small
from loadcast.plans import jobs
from loadcast.sources import datasets
from loadcast.sources import tables as T
from loadcast.session import scratch_dir

KEY, TS = "meter_id", "ts"
FK = D.FORECAST_KEY
BAND_LEVELS = (0.5, 0.2, 0.8, 0.005, 0.995)


def specs(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.MODEL_SPECS)


def forecast_table(spark: SparkSession, d: str) -> DataFrame:
    return T.read_table(spark, d, T.FORECASTS)


def rows(spark: SparkSession, d: str, families: Sequence[str] | None = None) -> DataFrame:
    return D.forecast_rows(forecast_table(spark, d), specs(spark, d), families)


def families(spark: SparkSession, d: str) -> list[str]:
    return D.present_families(specs(spark, d))


def observations(spark: SparkSession, d: str, scale: Column | float = 1.0) -> DataFrame:
    """Merged loads of the forecast meters divided by ``scale``."""
    meters = forecast_table(spark, d).select(KEY).distinct()
    raw = jobs.readings(spark, d).join(meters, KEY, "left_semi")
    merged = cleaning.merge_duplicate_readings(cleaning.timestamps_from_codes(raw))
    return D.observations(merged, scale)


def _store(spark: SparkSession):
    """Writer of the forecast-observation join shared by the family branches of one job."""
    return lambda df: jobs.stored(spark, df, "scored-input", ("family",))


def family_scored(spark: SparkSession, d: str, family: str) -> DataFrame:
    joined = D.with_observations(rows(spark, d, [family]), observations(spark, d))
    return D.evaluate(D.family_frame(joined, family), family)


# ---------------------------------------------------------------- distributions

def evaluate_normal(spark: SparkSession, d: str) -> DataFrame:
    out = family_scored(spark, d, "normal")
    return out.select(*FK, "y", D.normal_loc().alias("loc"), D.normal_sd().alias("sd"), "cdf", "log_pdf")


def evaluate_mixture(spark: SparkSession, d: str) -> DataFrame:
    return family_scored(spark, d, "mixture").select(*FK, "y", "weights", "locs", "sds", "cdf", "log_pdf")


def evaluate_quantile_grid(spark: SparkSession, d: str) -> DataFrame:
    return family_scored(spark, d, "quantile_grid").select(*FK, "y", "cdf", "log_pdf")


def evaluate_bernstein_flow(spark: SparkSession, d: str) -> DataFrame:
    return family_scored(spark, d, "bernstein_flow").select(*FK, "y", "cdf", "log_pdf")


def noncrossing_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Ordered quantiles of every distinct grid row (NaN parameters give NaN values)."""
    grid = specs(spark, d).where(F.col("family") == "quantile_grid").select("model")
    f = forecast_table(spark, d).join(broadcast_if_small(grid), "model", "left_semi").dropDuplicates()
    return f.select(*FK, D.noncrossing(F.col("params")).alias("quantiles"))


def forecast_quantiles(spark: SparkSession, d: str, levels: Sequence[float] = D.DEFAULT_LEVELS) -> DataFrame:
    return D.forecast_quantiles(rows(spark, d), families(spark, d), levels).select(*FK, "level", "quantile")


def prediction_bands(spark: SparkSession, d: str) -> DataFrame:
    """Observation, median and central 60% and 99% bands per forecast step."""
    s = D.scored_rows(rows(spark, d), observations(spark, d), families(spark, d), what=("quantiles",),
                      levels=BAND_LEVELS, store=_store(spark))
    q = F.col("quantiles")
    return s.select(*FK, TS, "y", q[0].alias("median"), q[1].alias("lo60"), q[2].alias("hi60"),
                    q[3].alias("lo99"), q[4].alias("hi99"))


def mean_sd_bands(spark: SparkSession, d: str) -> DataFrame:
    """Observation, predictive mean and the bands one and two standard deviations around it."""
    s = all_scored(spark, d, ("mean", "sd"))
    off = lambda k: F.col("mean") + k * F.col("sd")
    return s.select(*FK, TS, "y", "mean", "sd", off(-1).alias("lo1"), off(1).alias("hi1"), off(-2).alias("lo2"), off(2).alias("hi2"))


def check_calibration(spark: SparkSession, d: str, bands: Sequence[float] = (0.6, 0.99)) -> DataFrame:
    """Can the forecast bands be trusted?  Shares of loads below, inside and above them, and their width."""
    levels = sorted({level for band in bands for level in scores.band_levels(band)})
    return scores.calibration(all_scored(spark, d, ("cdf", "quantiles"), levels), levels, bands)


def horizon_profile(spark: SparkSession, d: str) -> DataFrame:
    """Flow forecasts as independent steps: joint log density, and per-step CDFs and medians."""
    fam = ["bernstein_flow"]
    s = D.scored_rows(rows(spark, d, fam), observations(spark, d), fam, what=("cdf", "quantiles"), levels=(0.5,))
    ordered = F.array_sort(F.collect_list(F.struct("step", "cdf", F.col("quantiles")[0].alias("median"))))
    per = s.groupBy("model", KEY, "origin_ts").agg(
        F.count(F.lit(1)).cast("int").alias("n_steps"), F.sum("log_pdf").alias("joint_log_pdf"), ordered.alias("_s")
    )
    return per.select("model", KEY, "origin_ts", "n_steps", "joint_log_pdf",
                      F.col("_s")["cdf"].alias("cdfs"), F.col("_s")["median"].alias("medians"))


# ---------------------------------------------------------------- scores

def all_scored(spark: SparkSession, d: str, what: Sequence[str], levels: Sequence[float] = D.DEFAULT_LEVELS,
               scale: Column | float = 1.0) -> DataFrame:
    return D.scored_rows(rows(spark, d), observations(spark, d, scale), families(spark, d), what, levels,
                         store=_store(spark))


def pinball_by_level(spark: SparkSession, d: str) -> DataFrame:
    s = all_scored(spark, d, ("quantiles",))
    levels = F.array(*[F.lit(float(p)) for p in D.DEFAULT_LEVELS]).alias("level")
    pairs = s.select("model", "y", F.inline(F.arrays_zip(levels, F.col("quantiles").alias("quantile"))))
    return scores.pinball_by_level(pairs).select("model", "level", "n_rows", "mean_loss")


def multi_quantile_loss(spark: SparkSession, d: str) -> DataFrame:
    fam = ["quantile_grid"]
    grid = D.family_frame(D.with_observations(rows(spark, d, fam), observations(spark, d)), "quantile_grid")
    return scores.multi_quantile_loss(grid).select("model", "n_rows", "mean_loss")


def negative_log_likelihood(spark: SparkSession, d: str) -> DataFrame:
    return scores.negative_log_likelihood(all_scored(spark, d, ("cdf",))).select("model", "n_samples", "loss")


def mean_quantile_score(spark: SparkSession, d: str) -> DataFrame:
    return scores.mean_quantile_score(all_scored(spark, d, ("quantiles",))).select("model", "n_rows", "score")


def crps(spark: SparkSession, d: str) -> DataFrame:
    return scores.mean_crps(all_scored(spark, d, ("crps",))).select("model", "n_rows", "crps")


def mae_of_mean(spark: SparkSession, d: str, scale: float = 1.0) -> DataFrame:
    return scores.error_of(all_scored(spark, d, ("mean",)), F.col("mean"), scale).select("model", "n_rows", "mae")


def mse_of_mean(spark: SparkSession, d: str, scale: float = 1.0) -> DataFrame:
    s = all_scored(spark, d, ("mean",))
    return scores.error_of(s, F.col("mean"), scale, squared=True, name="mse").select("model", "n_rows", "mse")


def mae_of_median(spark: SparkSession, d: str, scale: float = 1.0) -> DataFrame:
    s = all_scored(spark, d, ("quantiles",), levels=(0.5,))
    return scores.error_of(s, F.col("quantiles")[0], scale).select("model", "n_rows", "mae")


def mse_of_median(spark: SparkSession, d: str, scale: float = 1.0) -> DataFrame:
    s = all_scored(spark, d, ("quantiles",), levels=(0.5,))
    return scores.error_of(s, F.col("quantiles")[0], scale, squared=True, name="mse").select("model", "n_rows", "mse")


def score_by_step(spark: SparkSession, d: str) -> DataFrame:
    s = all_scored(spark, d, ("cdf", "crps", "quantiles"), levels=(0.5,))
    return scores.score_by_step(s, levels=(0.5,)).select("model", "step", "n_rows", "mean_crps", "mean_nll", "mean_abs_err")


def score_by_meter(spark: SparkSession, d: str) -> DataFrame:
    return scores.score_by_meter(all_scored(spark, d, ("crps",))).select("model", KEY, "n_rows", "mean_crps", "rank")


# ---------------------------------------------------------------- climatological baseline

def ensemble_rows(members: DataFrame, obs_keys: DataFrame, levels: Sequence[float] = D.DEFAULT_LEVELS) -> DataFrame:
    """Baseline rows shaped like scored model rows: y, cdf, log_pdf and quantiles from the cell ensemble.

    ``obs_keys`` holds ``(meter_id, ts, origin_ts, step, y)``; only those whose cell has members are
    kept.  Several forecasts of one half hour each get a row; the half hour is scored once.
    """
    ens = D.ensemble_scores(members, climatology.with_cell(obs_keys.select(KEY, TS, "y").dropDuplicates([KEY, TS])))
    cells = F.broadcast(climatology.cells_of(obs_keys))
    qt = D.ensemble_quantile_table(members.join(cells, ["day_of_year", "slot"], "left_semi"), levels)
    # One quantile row per calendar cell (at most 366 × 48), whatever the number of meters.
    out = climatology.with_cell(ens.join(obs_keys.select(KEY, TS, "origin_ts", "step"), [KEY, TS])).join(
        F.broadcast(qt), ["day_of_year", "slot"]
    )
    return out.select(
        F.lit("baseline").alias("model"), KEY, "origin_ts", "step", TS, "y",
        "cdf", "log_pdf", F.lit(None).cast("double").alias("crps"), "quantiles",
    )


def evaluate_ensemble(spark: SparkSession, d: str) -> DataFrame:
    """Test observations (scaled by the training peak) scored by their climatological ensemble."""
    # The peak, the members and the observations all need the merged loads: stored once, read three times.
    sp = jobs.stored(spark, jobs.month_split(spark, d), "split")
    train = sp.where(F.col("split") == "train")
    peak = climatology.peak(train)
    members = jobs.stored(spark, climatology.fit_climatology(train, scale=peak, merged=True), "members")
    test = sp.where(F.col("split") == "test")
    obs = jobs.stored(spark, climatology.with_cell(D.observations(test, peak)), "observations")
    return D.ensemble_scores(members, obs).select(KEY, TS, "y", "cdf", "log_pdf")


def scoreboard(scored: DataFrame, members: DataFrame, scale: float | Column = 1.0,
               levels: Sequence[float] = D.DEFAULT_LEVELS) -> DataFrame:
    """Models and the climatology baseline over the same scored forecast steps."""
    sc = 1.0 if isinstance(scale, Column) else scale
    keys = scored.select(KEY, TS, "origin_ts", "step", "y").dropDuplicates([KEY, "origin_ts", "step", TS])
    base = ensemble_rows(members, keys, levels)
    models = scored.select("model", KEY, "origin_ts", "step", TS, "y", "cdf", "log_pdf", "crps", "quantiles")
    both = models.unionByName(base.select(*models.columns))
    if isinstance(scale, Column):
        return _scoreboard_scaled(both, scale, levels)
    return scores.scoreboard_rows(both, sc, levels)


def _scoreboard_scaled(both: DataFrame, scale: Column, levels: Sequence[float]) -> DataFrame:
    out = scores.scoreboard_rows(both, 1.0, levels)
    return out.withColumns(
        {"mae_of_median": F.col("mae_of_median") * scale, "mse_of_median": F.col("mse_of_median") * scale * scale}
    )


def write_metrics(board: DataFrame, path: str) -> str:
    """One JSON metrics report per model (``<path>/model=<name>``)."""
    board.write.mode("errorifexists").partitionBy("model").json(path)
    return path


BOARD_SCHEMA = "n_rows long, loss double, mean_quantile_score double, crps double, mae_of_median double, mse_of_median double, model string"


def model_scoreboard(spark: SparkSession, d: str, scale: float = 1.0, out: str | None = None) -> DataFrame:
    """Published loss and scores per model plus the baseline; one metrics report per model is written."""
    scored = all_scored(spark, d, ("cdf", "crps", "quantiles"), scale=scale)
    # Members of a calendar cell without forecasts score nothing, so their reads are not merged.
    reads = jobs.decoded(spark, d)
    cells = F.broadcast(climatology.cells_of(forecast_table(spark, d)))
    needed = climatology.with_cell(reads).join(cells, ["day_of_year", "slot"], "left_semi")
    merged = cleaning.merge_duplicate_readings(needed)
    train = splits.split_by_months(merged, times=reads).where(F.col("split") == "train")
    # Members feed both the ensemble scores and the quantile table: stored once, read twice.
    members = jobs.stored(spark, climatology.fit_climatology(train, scale=scale, merged=True), "members")
    board = scoreboard(scored, members, scale)
    path = write_metrics(board, out or scratch_dir(spark, "metrics"))
    return spark.read.schema(BOARD_SCHEMA).json(path).select(*scores.SCOREBOARD)


def end_to_end_evaluation(spark: SparkSession, d: str, test_size: float = 0.15, out: str | None = None) -> DataFrame:
    """Raw files to the scoreboard.

    prepare the panel (every residential meter kept) → add features → split by months →
    statistics and peak loads → observations of the test split scaled by the training peak →
    score the stored forecasts and the climatology baseline fitted on the training split.
    Every intermediate table is written below one run folder.
    """
    base = out or scratch_dir(spark, "evaluation")
    panel = jobs.prepare_panel(spark, d, min_rows=1, out=f"{base}/panel")
    featured = jobs.labelled_featured(spark, d, panel=panel, test_size=test_size)
    split_path = datasets.write_splits(featured, f"{base}/splits")
    labelled = spark.read.parquet(split_path).select(*jobs.SPLIT_COLS)
    datasets.write_report(quality.profile_columns(labelled), f"{base}/statistics")
    peaks_path = datasets.write_report(quality.peak_load(labelled), f"{base}/peak_load", fmt="json")
    peaks = datasets.read_report(spark, peaks_path, datasets.PEAK_SCHEMA, fmt="json")
    scale = peaks.where(F.col("split") == "train").agg(F.max("max_load")).scalar()
    test = datasets.read_split(spark, split_path, "test")
    obs = D.observations(test, scale)
    scored = D.scored_rows(rows(spark, d), obs, families(spark, d), ("cdf", "crps", "quantiles"),
                           store=lambda df: spark.read.parquet(jobs.write_parquet(df, f"{base}/scored-input")))
    members_path = jobs.write_parquet(
        climatology.fit_climatology(labelled.where(F.col("split") == "train"), scale=scale), f"{base}/members"
    )
    members = spark.read.parquet(members_path)
    board = scoreboard(scored, members, scale)
    path = write_metrics(board, f"{base}/metrics")
    return spark.read.schema(BOARD_SCHEMA).json(path).select(*scores.SCOREBOARD)
