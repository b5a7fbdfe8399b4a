"""Even shards of indivisible groups by Karmarkar-Karp differencing.

Every group starts as a partition of its own, with all its bytes in one of the shards.  The two
partial partitions whose shards differ most are combined again and again, the fullest shard of
one with the emptiest of the other, so that differences cancel.  Groups are combined in parallel
batches of bounded size, and the batches' partitions, a row of shard totals each, are combined in
the same way.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.lookup import look_up
from loadcast.llm.running import hash_range, running_start
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ensure_checkpoint_dir


def combine_partitions(totals: np.ndarray) -> np.ndarray:
    """Combine partitions (rows of shard totals) into one; the final shard of every row's shard."""
    n, k = totals.shape
    order = np.argsort(-totals, axis=1, kind="stable")
    sums = list(np.take_along_axis(totals, order, axis=1))
    queue = [(int(s[-1] - s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(queue)
    merged = []
    while len(queue) > 1:
        (_, a), (_, b) = heapq.heappop(queue), heapq.heappop(queue)
        both = sums[a] + sums[b][::-1]
        place = np.argsort(-both, kind="stable")
        merged.append((a, b, place))
        sums[a] = sums[b] = None
        sums.append(both[place])
        heapq.heappush(queue, (int(sums[-1][-1] - sums[-1][0]), len(sums) - 1))
    # Walk back from the whole to its parts: where has each sorted shard of a part gone?
    final = [None] * len(sums)
    final[-1] = np.arange(k)
    for i in range(len(merged) - 1, -1, -1):
        a, b, place = merged[i]
        went = np.empty(k, int)
        went[place] = final[n + i]
        final[a], final[b], final[n + i] = went, went[::-1], None
    out = np.empty((n, k), int)
    np.put_along_axis(out, order, np.stack(final[:n]), axis=1)
    return out


def place_groups(groups: DataFrame, shards: int, batch_groups: int = 20_000, batch_partitions: int = 500) -> DataFrame:
    """Shard of each group: ``groups`` (``group``, ``bytes``, one row each, stored) with ``shard``."""
    key = groups.schema["group"].dataType.simpleString()
    batches = max(1, -(-groups.count() // batch_groups))

    def first(batch: pd.DataFrame) -> pd.DataFrame:
        totals = np.zeros((len(batch), shards), np.int64)
        totals[:, 0] = batch["bytes"]
        return batch.assign(part=combine_partitions(totals)[:, 0])[["group", "bytes", "node", "part"]]

    def further(batch: pd.DataFrame) -> pd.DataFrame:
        totals = batch.pivot(index="node", columns="part", values="bytes").reindex(columns=range(shards)).fillna(0)
        went = combine_partitions(totals.to_numpy(np.int64))
        return pd.DataFrame({"node": np.repeat(totals.index, shards), "part": np.tile(np.arange(shards), len(totals)), "went": went.ravel()})

    batch = F.pmod(F.xxhash64("group"), F.lit(batches)).alias("node")
    placed = groups.select("group", "bytes", batch).groupBy("node").applyInPandas(first, f"group {key}, bytes long, node long, part long").checkpoint()
    while batches > 1:
        totals = placed.groupBy("node", "part").agg(F.sum("bytes").alias("bytes"))
        went = totals.groupBy(F.floor(F.col("node") / batch_partitions)).applyInPandas(further, "node long, part long, went long")
        went = broadcast_if_small(went)
        placed = placed.join(went, ["node", "part"]).select("group", "bytes", F.floor(F.col("node") / batch_partitions).alias("node"), F.col("went").alias("part")).checkpoint()
        batches = -(-batches // batch_partitions)
    return placed.select("group", F.col("part").cast("int").alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal size, equal texts together.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus ``overhead``), ``text_crc32``, ``shard`` and
    ``slot``, the gapless place in the shard from 0.  A null text counts as empty; repeated rows
    get slots of their own.  A text whose copies outweigh a shard fills that shard beyond its
    share, as copies stay together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("group"),
    ).checkpoint()
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes")).checkpoint()
    placed = look_up(rows, place_groups(groups, shards), "group").drop("group").checkpoint()
    order = [F.xxhash64("id", "text_crc32"), F.col("id"), F.col("text_crc32")]
    numbered = running_start(placed, "shard", F.lit(1), hash_range("id", "text_crc32"), order)
    return numbered.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("start").cast("long").alias("slot"))
