"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "meter_readings"
GROUPS = "meter_groups"
WEATHER = "weather_hourly"
HOLIDAYS = "public_holidays"
MODEL_SPECS = "model_specs"
FORECASTS = "forecasts"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
