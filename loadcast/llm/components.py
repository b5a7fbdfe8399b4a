"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has ``(a, b)``, one row per undirected link, never null.  Returns ``(node, root)``.
    Each round takes the smallest root among a node's neighbours and then the root's own root,
    so a chain shortens by half and more; rounds end when no root changes.  Every round is
    stored in the shared checkpoint folder, which cuts lineage and survives lost executors.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root")).checkpoint()
    changed = True
    while changed:
        seen = roots.select(F.col("node").alias("b"), "root")
        near = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        hop = roots.select(F.col("node").alias("via"), F.col("root").alias("far"))
        new = (
            roots.join(near, "node")
            .select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
            .join(hop, "via")
            .select("node", "old", F.least("via", "far").alias("root"))
            .checkpoint()
        )
        changed = new.where("root <> old").limit(1).count() > 0
        roots = new.select("node", "root")
    return roots
