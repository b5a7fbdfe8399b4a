"""Remove lines that spread over many sites, in Spark's own functions.

A line's spread is the number of distinct sites that show it.  A HyperLogLog sketch of the sites
is built per line hash and merged by aggregation, so a line on millions of pages travels as one
small sketch per task.  Where the estimate is too close to the threshold to tell, the distinct
sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.llm.text import WHITE_SPACE, free_name
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ensure_checkpoint_dir

SKETCH_BITS = 10
# Three standard errors of a sketch with 2**SKETCH_BITS registers.
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it."""
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def site_lines(docs: DataFrame, id_col: str, text_col: str, site_col: str) -> DataFrame:
    """One row ``(id, site, line)`` per line that is not blank; ``line`` and ``site`` are hashes."""
    site = F.when(F.col(site_col).isNotNull(), F.xxhash64(site_col))
    cut = docs.select(F.col(id_col).alias("id"), site.alias("site"), F.explode(F.split(text_col, "\n")).alias("line"))
    return cut.where(F.btrim("line", F.lit(WHITE_SPACE)) != "").withColumn("line", line_hash(F.col("line")))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines on at least ``min_sites`` sites, each with the smallest id that shows it."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    sketched = (
        lines.groupBy("line").agg(estimate.alias("sites"), F.min("id").alias("first"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1).checkpoint()
    )
    near = broadcast_if_small(sketched.where(F.col("sites") <= min_sites * (1 + MARGIN) + 1).select("line"))
    counted = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("exact"))
    return sketched.join(counted, "line", "left").where(F.coalesce("exact", "sites") >= min_sites).select("line", "first")


def drop_spread_lines(
    docs: DataFrame, min_sites: int = 3, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
    count_cols: tuple[str, str] = ("n_lines", "n_dropped"),
) -> DataFrame:
    """``docs`` without the lines that stand on ``min_sites`` sites or more, plus counts.

    The document with the smallest id that shows such a line keeps it, so no text is lost
    altogether.  All columns stay, and the numbers of lines and of dropped lines are added as
    ``count_cols``, in place of columns that have these names already.  Blank lines are
    never counted nor dropped, a null site is no site, and a null text stays null.  Repeated rows
    are treated alike.  Texts are read four times and shuffled once at most.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = site_lines(docs, id_col, text_col, site_col)
    spread = broadcast_if_small(spread_lines(lines, min_sites))
    doc, found, (n_lines, n_dropped) = free_name(docs, "_id"), free_name(docs, "_spread"), count_cols
    dropped = (
        lines.join(spread, "line").where(~F.col("id").eqNullSafe(F.col("first")))
        .groupBy(F.col("id").alias(doc)).agg(F.collect_set("line").alias(found))
    )
    parts = F.split(text_col, "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains(found, line_hash(line)) | (F.btrim(line, F.lit(WHITE_SPACE)) == ""))
    return (
        docs.join(dropped, F.col(id_col).eqNullSafe(F.col(doc)), "left")
        .withColumn(n_lines, F.coalesce(F.size(parts), F.lit(0)))
        .withColumn(text_col, F.when(F.col(found).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .withColumn(n_dropped, F.col(n_lines) - F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)))
        .drop(doc, found)
    )
