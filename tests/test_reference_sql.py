"""Every job that has reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from loadcast.plans import evaluation, jobs
from loadcast.plans.reference_sql import reference_sql
from tests.frames import assert_same_rows

TABLES = ("meter_readings", "meter_groups", "weather_hourly", "public_holidays", "model_specs", "forecasts")
SQL = reference_sql()


def _job(name):
    return getattr(jobs, name, None) or getattr(evaluation, name)


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, small, name):
    got = _job(name)(spark, small).toPandas()
    want = _duck(small, SQL[name])
    want.columns = list(got.columns) if len(want.columns) == len(got.columns) else want.columns
    assert_same_rows(got, want, rtol=1e-9, atol=1e-9)
