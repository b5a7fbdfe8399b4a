"""The pipeline's stages in turn over stored tables."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadcast.llm import mixing


def test_stages_keep_the_columns_and_take_effect(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        assert docs.columns == (columns if number < 4 else ["doc_id", "ids"])
        if number == 2:
            assert docs.select("doc_id").distinct().count() == counts[-1]
    assert counts[0] > counts[1] == counts[2] >= counts[3] > 0 and counts[4] == counts[5] > 0


def test_near_copies_go_but_texts_without_an_id_of_their_own_stay(spark, small):
    # Made-up texts: four different ones lack an id or share it, the others are copies of these.
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("sun", "sea", "sky", "oak")]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[0]), (8, texts[1]), (9, texts[2]), (7, texts[3])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string"), small)
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(texts[0], None), (texts[1], 8), (texts[2], 7), (texts[3], 7)])


def test_the_mix_takes_documents_whole(spark, small):
    # Made-up texts of 20 to 79 words; some lack an id, and one row is repeated.
    rows = [(None if i % 9 == 0 else i, " ".join(f"w{i}" for _ in range(20 + i)), f"s{i % 3}") for i in range(60)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string")
    got = corpus_pipeline.mix_to_weights(spark, docs, small).collect()
    times, words = collections.Counter(r.text for r in got), collections.Counter()
    for r in got:
        words[r.source] += len(r.text.split())
    assert set(times) <= {text for _, text, _ in rows}
    assert all(n <= (4 if text == rows[5][1] else 2) for text, n in times.items())
    targets = {r.source: r.target for r in mixing.mix_sources(docs).documents.select("source", "target").distinct().collect()}
    assert all(abs(words[s] - target) <= 79 / 2 + 1 for s, target in targets.items())


COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = ["_kept", "_id", "_first", "_slot", "_slots", "_rows", "_spread", "_lines", "_name", "id", "size", "row", "n_lines", "n_rows", "slot", "block", "fingerprint"]


@pytest.mark.parametrize("number", range(5))
def test_stages_bear_odd_rows_and_any_further_column(spark, small, number):
    # Made-up texts, among them null, empty and repeated ones.
    good = [" ".join(f"{word}{i}" for i in range(40)) + "." for word in ("sun", "sea", "sky")]
    rows = [(1, good[0], "en", "a", 1), (None, good[1], None, None, None), (3, None, "en", "a", 0), (4, "", "en", "b", 0), (5, good[2], "en", "b", 1), (5, good[2], "en", "b", 1)]
    docs = spark.createDataFrame(rows, COLUMNS).select("*", *(F.lit(i).alias(c) for i, c in enumerate(CLASHING)))
    stage = corpus_pipeline.STAGES[number][1]
    got = stage(spark, docs, small)
    found = got.collect()
    if number == 4:
        assert [len(r.ids) > 0 for r in sorted(found, key=lambda r: r.doc_id or 0)] == [True, True, False, False, True, True]
    else:
        assert got.columns == docs.columns
        assert all(r[c] == i for r in found for i, c in enumerate(CLASHING))
        assert {good[0], good[1], good[2]} <= {r.text for r in found}
        assert len(found) == {0: 4, 1: 6, 2: 4}.get(number, len(found))
    assert stage(spark, docs.limit(0), small).count() == 0


def test_the_mix_begins_like_it_ends(spark, small):
    # Made-up texts of three sources, weighed 5, 2 and 1.
    docs = spark.createDataFrame([(i, " ".join(f"w{i}" for _ in range(20 + i % 7)), f"s{i % 3}") for i in range(1500)], "doc_id long, text string, source string")
    got = corpus_pipeline.mix_to_weights(spark, docs, small).toPandas()
    start, whole = (part["source"].value_counts(normalize=True) for part in (got[: len(got) // 10], got))
    assert (start - whole).abs().max() < 0.03
