"""Jobs merge reads, rank members and cut windows once, and only those that a result needs.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.operators import distributions as D
from loadcast.plans import evaluation, jobs


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Two meters with one read at noon of every day of two years; one read comes in two parts."""
    folder = str(tmp_path_factory.mktemp("reads"))
    rows = [(m, day * 100 + 25, float(m + day % 7), "File1.txt") for m in (1, 2) for day in range(1, 731)]
    rows.append((1, 125, 0.5, "File2.txt"))
    spark.createDataFrame(rows, "meter_id long, code long, load double, source_file string").write.parquet(f"{folder}/meter_readings.parquet")
    return folder


def test_ensemble_evaluation_merges_reads_once(spark, tables, monkeypatch):
    plans, store = [], jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda spark, df, *more: plans.append(plan(df)) or store(spark, df, *more))
    out = evaluation.evaluate_ensemble(spark, tables).collect()
    assert len(out) == 2 * 122
    assert sum("Aggregate [meter_id" in p and "code" in p for p in plans) == 1


def test_members_of_cells_without_observations_are_not_ranked(spark):
    members = spark.createDataFrame([(60, 0, 1.0), (60, 0, 3.0), (61, 0, 2.0)], "day_of_year int, slot int, value double")
    obs = spark.createDataFrame([(60, 0, 7, dt.datetime(2010, 3, 1), 2.0)],
                                "day_of_year int, slot int, meter_id long, ts timestamp_ntz, y double")
    out = D.ensemble_scores(members, obs)
    assert "LeftSemi" in plan(out)
    assert [(r.meter_id, r.cdf, r.n_members) for r in out.collect()] == [(7, 0.5, 2)]
