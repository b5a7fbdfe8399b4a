"""From raw documents to token ids for training: filter, clean, deduplicate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the same
columns; the last returns token ids.  ``run`` stores every stage's result as Parquet and reads it
back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import bpe, jobs, line_dedup, mixing, near_copies, quality
from loadcast.llm.text import free_name
from loadcast.session import scratch_dir
from loadcast.sources.tables import read_table


def row_name() -> Column:
    """Names a document by its id, source and text, as ids may be missing or shared.  Those without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("source", "text").alias("content"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.  Rows of one id share a verdict: one good text keeps them.

    Null and empty texts fail.  Rows without an id count as one id.
    """
    passed = free_name(docs, "_kept")
    verdicts = quality.judge_texts(docs, quality.fit_line_model(docs, read_table(spark, tables_dir, "labels")))
    kept = verdicts.where("kept").select(F.col("doc_id").alias(passed))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(passed)), "left_semi")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand on many sites; the first document with a line keeps it.

    Null and empty texts stay as they are, and repeated rows are treated alike.
    """
    cleaned = line_dedup.drop_spread_lines(docs, count_cols=(free_name(docs, "_lines"), free_name(docs, "_dropped")))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    All texts without a word are copies of each other.  Of repeated rows one stays.
    """
    name, chosen = row_name(), free_name(docs, "_first")
    groups = near_copies.group_near_copies(docs.select(name.alias("name"), "text"), id_col="name")
    first = groups.where(F.col("name") == F.col("component_id")).select(F.col("name").alias(chosen))
    kept = docs.join(first, name == F.col(chosen), "left_semi")
    # Only repeated rows need the further shuffle of texts.
    single = first.groupBy(chosen).count().where("count > 1").isEmpty()
    return kept if single else kept.dropDuplicates(["doc_id", "source", "text"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them, always whole, in the order of the mix.

    The document at which a source reaches its target is taken or left, whichever is nearer to it.
    However far one reads into a stored part of the result, the sources have had their shares.
    Texts without a word are never taken.
    """
    name = row_name()
    doc, slots, n_rows, slot = (free_name(docs, stem) for stem in ("_id", "_slots", "_rows", "_slot"))
    # Only what the mix needs, so that no other column can clash.
    taken = mixing.words_taken(mixing.mix_sources(docs.select(name.alias("id"), "source", "text"), id_col="id")).where("taken > 0")
    times = F.round(F.sum("taken") / F.col("size")).cast("int")
    begun = F.slice(F.array_sort(F.flatten(F.collect_list("slots"))), F.lit(1), times)
    wanted = taken.groupBy(F.col("id").alias(doc), "size").agg(begun.alias(slots), F.count("*").alias(n_rows)).drop("size")
    wanted = wanted.where(F.size(slots) > 0).checkpoint()
    # Repeated rows are taken together, so one of them stands for all.
    single = wanted.where(F.col(n_rows) > 1).isEmpty()
    rows = docs if single else docs.dropDuplicates(["doc_id", "source", "text"])
    copies = rows.join(wanted, name == F.col(doc)).withColumn(slot, F.explode(slots))
    return copies.repartitionByRange(slot).sortWithinPartitions(slot).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``.  Null and empty texts have none; repeated rows are each encoded."""
    return bpe.encode_texts(docs, jobs.default_vocabulary())


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near-copy dedup", drop_near_copies),
    ("source mix", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; results are stored in the shared checkpoint folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
