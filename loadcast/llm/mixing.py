"""Mix sources to target weights by a low-discrepancy schedule, in Spark's own functions.

Every source's documents stand in a fixed shuffled order and are cut into blocks of equally many
words.  Successive multiples of the golden ratio, taken modulo one, fall into the sources' shares
of the unit interval and deal out the slots of the mix: however far one reads into it, each source
has had its share to within a few blocks.  The n-th slot of a source takes its n-th block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.running import RANGES, hash_range, running_start
from loadcast.llm.text import word_count
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ensure_checkpoint_dir

GOLDEN_RATIO = 0.6180339887498949


class Mixture(NamedTuple):
    """``documents``: one row per document with its source's figures, and ``row``, which names it.

    ``pieces``: what the mix takes, in order of ``slot``: ``words`` words of ``row`` from ``first``.
    """

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Words that each source gives: shares by weight of ``share`` times all words, but no more than ``limit`` times its own.

    Sources take the weights in turn, in order of code points, null last.  The excess over the
    limit goes to the others by weight.  The table has a row per source, so it is ordered as one.
    """
    everything, by_room = Window.partitionBy(), Window.orderBy("_room", "source_no")
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.col("source_no") - 1) % len(weights) + 1
    ranked = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
        .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("_cap", limit * F.col("source_size"))
        .withColumn("_room", F.col("_cap") / F.col("_weight"))
    )
    # In order of the level at which each source is full: what the fuller ones leave, spread over
    # this and the later ones.  That level peaks at the first source that is not filled.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    return (
        ranked.withColumn("_level", left / F.sum("_weight").over(later))
        .withColumn("target", F.least("_cap", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "source_no", "source_size", F.col("target").cast("double").alias("target"))
    )


def schedule_slots(sources: DataFrame, block: int, blocks: int) -> DataFrame:
    """Slots of the mix as ``(slot, source_no, block)``: each source gets blocks 0, 1, ... up to its target."""
    spark = sources.sparkSession
    points = blocks + blocks // 50 + 16
    to_here = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = (
        sources.where("target >= 1")
        .withColumn("_need", F.ceil(F.floor("target") / block))
        .withColumn("_stop", F.sum("target").over(to_here) / F.sum("target").over(Window.partitionBy()))
        .withColumn("_from", F.lag("_stop", 1, 0.0).over(Window.orderBy("source_no")))
        .select("source_no", "_need", "_from", "_stop")
    )
    # The unit interval is cut into cells, so that a point meets only the sources of its cell.
    cells = F.sequence(F.floor(F.col("_from") * RANGES), F.least(F.floor(F.col("_stop") * RANGES), F.lit(RANGES - 1)))
    point = (F.col("slot") + 1) * GOLDEN_RATIO % 1
    dealt = (
        spark.range(points).withColumnRenamed("id", "slot").withColumn("_point", point)
        .withColumn("_cell", F.floor(F.col("_point") * RANGES))
        .join(shares.withColumn("_cell", F.explode(cells)), "_cell")
        .where("_point >= _from and _point < _stop").select("slot", "source_no", "_need")
    )
    ranked = running_start(dealt, "source_no", F.lit(1), F.floor(F.col("slot") * RANGES / points), [F.col("slot")])
    slots = ranked.where("start < _need").select("slot", "source_no", F.col("start").alias("block"))
    # A source that the points leave a few blocks short gets them at the end.
    had = slots.groupBy(F.col("source_no").alias("_no")).agg(F.count("*").alias("_had"))
    short = (
        shares.join(had, F.col("source_no") == F.col("_no"), "left").withColumn("_had", F.coalesce("_had", F.lit(0)))
        .where("_had < _need").select("source_no", F.explode(F.sequence("_had", F.col("_need") - 1)).alias("block"))
    )
    return slots.unionByName(short.withColumn("slot", points + F.col("block")))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> Mixture:
    """Plan a mix of ``share`` times all words, with sources weighted in turn by ``weights``.

    A source is read again from its start when the mix asks for more than it has, up to ``limit``
    times its words.  A null or empty text has no words and is never taken; a null source is a
    source like any other; repeated rows are documents of their own.  An empty table gives an
    empty mix.  The order depends on ids and sizes alone, so a rerun gives the same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    sources = broadcast_if_small(source_targets(sizes, weights, share, limit))
    rows, wanted = sizes.count(), sources.agg(F.sum("target")).first()[0] or 0
    block = max(1, int(wanted / max(rows, 1)))

    placed = sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = [F.xxhash64("id", "size"), F.col("id"), F.col("size"), F.col("row")]
    placed = running_start(placed, "source_no", F.col("size"), hash_range("id", "size"), order)

    # Each reading of a source continues where the last one ended.
    begins = F.col("start") + F.col("_pass") * F.col("source_size")
    stops = F.least(begins + F.col("size"), F.floor("target"))
    cut = (
        placed.where("size > 0").withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(max(0, int(-(-limit // 1)) - 1)))))
        .withColumns({"_begin": begins, "_stop": stops}).where("_begin < _stop")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("_begin") / block), F.floor((F.col("_stop") - 1) / block))))
        .withColumn("_first", F.greatest("_begin", F.col("block") * block))
        .select("row", "source_no", "block", (F.col("_first") - F.col("_begin")).alias("first"),
                (F.least("_stop", (F.col("block") + 1) * block) - F.col("_first")).alias("words"))
    )
    slots = schedule_slots(sources, block, int(wanted // block) + 1)
    pieces = cut.join(slots, ["source_no", "block"]).select("slot", "row", "first", "words")
    return Mixture(placed.select("id", "source", "size", "row", "source_size", "target"), pieces)


def words_taken(mixture: Mixture) -> DataFrame:
    """The mixture's documents with ``taken``: the words that the mix takes of each, repeats counted.

    ``slots`` are the places in the mix where readings of the document start, in order; null if it is not taken.
    """
    begun = F.array_sort(F.collect_list(F.when(F.col("first") == 0, F.col("slot"))))
    taken = mixture.pieces.groupBy("row").agg(F.sum("words").alias("taken"), begun.alias("slots"))
    return mixture.documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def first_words(text: Column, count: Column) -> Column:
    """The start of a text up to the end of its ``count``-th word, white space kept."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), count), "")
