"""Look up a value per key for many rows, however many of them share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it has more than this share of all rows; so there are fewer than 1 / HOT_SHARE hot keys.
HOT_SHARE = 0.001


def look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per ``key``.  ``rows`` is read often and should be stored.

    The few hot keys are broadcast, so their rows stay where they are; all others meet by a
    shuffle, and the table never passes through the driver.  Rows with a null key or one that the
    table lacks are left out.
    """
    often = rows.groupBy(key).count().where(F.col("count") > HOT_SHARE * rows.count()).select(key)
    hot = F.broadcast(table.join(F.broadcast(often), key, "left_semi").checkpoint())
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(table.hint("merge"), key))
