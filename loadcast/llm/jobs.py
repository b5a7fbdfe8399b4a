"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They read the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import (
    alignment, bpe, collocations, language_model, line_dedup, mixing, near_copies, nearest, piece_bpe, quality, secret_scan, sharding,
    web_archive,
)
from loadcast.session import scratch_dir
from loadcast.sources.tables import read_table


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def default_pieces() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _spans(findings: Column | str) -> Column:
    names = F.array(*map(F.lit, secret_scan.KINDS))
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", F.element_at(names, f.kind + 1), f.start.cast("string"), f.stop.cast("string"))), ",")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold secrets, and where?  Counts and spans per document."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_spans(F.filter("findings", lambda f: f.kind < 3)), 256).alias("base_sha256"),
        _spans("findings").alias("spans"), count(3).alias("n_random"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely is each document under a model learnt from four fifths of them?"""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return language_model.score_texts(read_table(spark, tables_dir, "documents"), held_out)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of their decoded text."""
    return bpe.check_round_trip(read_table(spark, tables_dir, "documents"), default_vocabulary())


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words does a weighted mix of the sources take from each document, and where in the mix does it come first?"""
    taken = mixing.words_taken(mixing.mix_sources(read_table(spark, tables_dir, "documents")))
    return taken.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken", F.array_min("slots").alias("first_slot"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping, and what is wrong with the others?"""
    docs = read_table(spark, tables_dir, "documents")
    return quality.judge_texts(docs, quality.fit_line_model(docs, read_table(spark, tables_dir, "labels")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the pages into web archives and read their records back."""
    packages = web_archive.write_archives(read_table(spark, tables_dir, "pages"), scratch_dir(spark, "archives"))
    records = web_archive.read_archives(packages, payloads=False)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to", "url")


def lines_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that it shares with many sites."""
    return line_dedup.drop_spread_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "text", "n_lines", "n_dropped")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    grouped = near_copies.group_near_copies(read_table(spark, tables_dir, "documents"))
    return grouped.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of near equal bytes, equal texts together."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document by a SentencePiece model, with digests of its ids and of their decoded text."""
    encoded = piece_bpe.encode_texts(read_table(spark, tables_dir, "documents"), default_pieces())
    decoded = piece_bpe.decode_texts(encoded, default_pieces())
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do the tokens of two tokenizers correspond in every document?"""
    aligned = alignment.align_texts(read_table(spark, tables_dir, "documents"), default_vocabulary(), default_pieces(), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest fixed phrases of every language."""
    return collocations.rank_collocations(collocations.frequent_phrases(read_table(spark, tables_dir, "documents")))
