"""Whitespace-separated delivery files: raw meter reads and the meter allocation table.

Neither format has a fixed separator (fields are split on runs of spaces), which the CSV
reader cannot express, so lines are read as text and tokenised with a regular expression
inside the scan's projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.numeric import nan_to_null

READS_GLOB = "File*.txt"


def _tokens(value: str = "value"):
    return F.split(F.trim(F.col(value)), r"\s+")


def read_raw_readings(spark: SparkSession, folder: str, glob: str = READS_GLOB) -> DataFrame:
    """Every ``File*.txt`` of ``folder`` as ``(meter_id, code, load)``; repeated lines stay repeated.

    Lines hold meter id, packed time code and load separated by whitespace, without a header.
    ``NaN`` loads become NULL.  A folder without a matching file is an error.
    """
    lines = spark.read.option("pathGlobFilter", glob).text(folder)
    if not lines.inputFiles():
        raise FileNotFoundError(f"no file matching {glob} in {folder}")
    t = _tokens()
    return lines.where(F.trim("value") != "").select(
        t[0].cast("long").alias("meter_id"),
        t[1].cast("long").alias("code"),
        nan_to_null(t[2].cast("double")).alias("load"),
    )


ALLOCATION_NAMES = {"id": "meter_id", "code": "category"}
ALLOCATION_TYPES = {"meter_id": "long", "category": "int"}


def read_allocations(spark: SparkSession, path: str) -> DataFrame:
    """The allocation file (header ``Id Code``, then one meter and category per line).

    Header names are matched case-insensitively and lower-cased, then mapped to
    ``meter_id`` and ``category``; the header line itself is dropped wherever it appears.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    first = lines.first()
    if first is None:
        raise ValueError(f"allocation file {path} is empty")
    header = [h.lower() for h in first["value"].split()]
    names = [ALLOCATION_NAMES.get(h, h) for h in header]
    t = _tokens()
    is_header = F.lower(F.array_join(t, " ")) == F.lit(" ".join(header))
    cols = [t[i].cast(ALLOCATION_TYPES.get(n, "string")).alias(n) for i, n in enumerate(names)]
    return lines.where(~is_header).select(*cols)
