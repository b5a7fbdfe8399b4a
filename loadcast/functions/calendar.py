"""Calendar values of wall-clock timestamps and their cyclic (sine, cosine) encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast.functions.numeric import no_negative_zero

# Calendar features with their value range [lo, hi], in the order they are encoded.
CYCLIC_RANGES: dict[str, tuple[int, int]] = {
    "weekday": (0, 6),
    "day_of_year": (1, 366),
    "month": (1, 12),
    "minute_of_day": (0, 1439),
}


def calendar_value(name: str, ts: Column) -> Column:
    """One calendar value of ``ts``: weekday (Monday 0), day_of_year, month, minute_of_day or slot."""
    if name == "weekday":
        return F.weekday(ts).cast("int")
    if name == "day_of_year":
        return F.dayofyear(ts).cast("int")
    if name == "month":
        return F.month(ts).cast("int")
    if name == "minute_of_day":
        return (F.hour(ts) * 60 + F.minute(ts)).cast("int")
    if name == "slot":
        return ((F.hour(ts) * 60 + F.minute(ts)) / 30).cast("int")
    raise ValueError(f"unknown calendar value {name!r}")


def cyclic_angle(x: Column, lo: int, hi: int) -> Column:
    """Angle 2π(x - lo) / (hi - lo + 1), so that lo and hi + 1 coincide."""
    return F.lit(2.0 * math.pi) * (x - F.lit(lo)) / F.lit(float(hi - lo + 1))


def cyclic_pair(x: Column, lo: int, hi: int) -> tuple[Column, Column]:
    """(sin, cos) of the cyclic angle, with -0.0 written as 0.0."""
    a = cyclic_angle(x, lo, hi)
    return no_negative_zero(F.sin(a)), no_negative_zero(F.cos(a))


def decode_cyclic(s: Column, c: Column, lo: int, hi: int) -> Column:
    """Invert ``cyclic_pair``: the integer in [lo, hi] whose angle is atan2(s, c)."""
    period = hi - lo + 1
    k = F.round(F.atan2(s, c) * F.lit(period / (2.0 * math.pi))).cast("long")
    return (F.pmod(k, F.lit(period)) + F.lit(lo)).cast("int")
