"""Packed day-and-slot time codes of raw meter reads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ORIGIN = "2009-01-01 00:00:00"


def ts_from_code(code: Column, origin: str = DEFAULT_ORIGIN, step_minutes: int = 30) -> Column:
    """Wall-clock time of a code ``DDDSS``: origin + (DDD - 1) days + (SS - 1) steps.

    Slots past the end of a day (49 and 50 on an autumn clock change) roll into the next day.
    """
    day = F.floor(code / 100).cast("long")
    slot = code - day * 100
    minutes = (day - 1) * 1440 + (slot - 1) * step_minutes
    return F.timestamp_add("MINUTE", minutes, F.to_timestamp_ntz(F.lit(origin)))
