"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import ensure_checkpoint_dir

# Rows above which a side is joined by shuffle instead of being copied to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``max_rows`` rows, else unmarked.

    The side is checkpointed first (to the shared checkpoint folder), so the count and the
    join read the same stored rows and the side's plan runs once.  Beyond the limit the
    join falls back to a shuffle (sort-merge) join on its keys.
    """
    ensure_checkpoint_dir(side.sparkSession)
    saved = side.checkpoint(eager=True)
    if saved.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(saved)
    return saved
