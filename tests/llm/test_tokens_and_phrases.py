"""Piece encoding, token alignment and phrase mining against libraries and brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from loadcast.llm import alignment, bpe, collocations, jobs, packing, piece_bpe

SCHEMA = "doc_id long, text string, lang string, id string, ids string, block long, phrase string, a long, groups string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    letters, words = "abcdefgh  ▁\n\t.,é中文🎉'0123ABC\0<>/", ["in", "the", "thatndou", "New", "york", "of", "été", "x1"]
    odd = [None, "", " ", "   ", "▁", "a  b   c ", " " * 5000, "a" * 9000, "</s><s><0x41><|endoftext|>", "x\r\n​", "=" * 900, "\n\n \n"]
    mixed = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(150)]
    prose = [rng.choice(". ").join(" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(5)) for _ in range(60)]
    return odd + mixed + prose + prose[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns, whose names the operators use inside."""
    return spark.createDataFrame([(i, t, (None, "en", "fr")[i % 3], "x", "y", 1, "p", 2, "g") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_pieces_equal_the_library(spark, docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.default_pieces())
    encoded = piece_bpe.encode_texts(docs, jobs.default_pieces())
    decoded = {r.doc_id: r for r in piece_bpe.decode_texts(encoded, jobs.default_pieces()).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_eos=True)
        assert (decoded[i].ids, decoded[i].text) == (want, library.decode(want))
    assert piece_bpe.encode_texts(docs.limit(0), jobs.default_pieces()).count() == 0


def test_pieces_of_a_long_text_are_found_in_stretches(monkeypatch):
    monkeypatch.setattr(piece_bpe, "STRETCH", 50)
    monkeypatch.setattr(piece_bpe, "CACHED_WORDS", 20)
    library = sentencepiece.SentencePieceProcessor(model_file=jobs.default_pieces())
    text = " ".join(f"word{i}  and\nmore{'s' * (i % 90)}" for i in range(300))
    encoder = piece_bpe.PieceEncoder(piece_bpe.read_model(jobs.default_pieces()))
    assert np.frombuffer(encoder.encode(text), np.int32).tolist() == library.encode(text)


def test_decoding_of_any_ids_equals_the_library():
    library, model, rng = sentencepiece.SentencePieceProcessor(model_file=jobs.default_pieces()), piece_bpe.read_model(jobs.default_pieces()), random.Random(1)
    runs = [[rng.randrange(1 if i % 2 else 3, 32000 if i % 2 else 300) for _ in range(rng.randint(0, 7))] for i in range(500)]
    found = piece_bpe.decode_pieces(model, np.concatenate([np.array(r, int) for r in runs]), np.cumsum([0, *map(len, runs)]))
    assert found == [library.decode(r) for r in runs]


def test_alignment_equals_brute_force(docs, texts):
    left = tokenizers.Tokenizer.from_file(jobs.default_vocabulary())
    left.encode_special_tokens = True
    right, table = sentencepiece.SentencePieceProcessor(model_file=jobs.default_pieces()), bpe.printable_bytes()
    spell_left = lambda i: bytes(table[c] for c in left.id_to_token(i))
    spell_right = lambda i: bytes([int(right.id_to_piece(i)[3:-1], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, spell):
        ends = np.cumsum([0, *(len(spell(i)) for i in ids)]).tolist()
        return list(zip(ids, ends, ends[1:]))

    links, groups, counts = {}, {}, collections.Counter()
    for i, text in enumerate(texts):
        a, b = (left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)) if text else ([], [])
        if b"".join(map(spell_right, b)) != (" " + (text or "")).encode():
            a = b = []
        a, b = spans(a, spell_left), spans(b, spell_right)
        near = collections.defaultdict(list)
        for y, s, e in b:
            for at in range(s, e):
                near[at].append((s, y))
        links[i] = [(x, y) for x, s, e in a for _, y in sorted({p for at in range(s, e) for p in near[at]})]
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, lo, hi: ",".join(str(x) for x, s, e in side if lo <= s and e <= hi)
        groups[i] = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *shared], shared))
        counts.update(set(links[i]))
    most = collections.defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    found = {r.doc_id: r for r in alignment.align_texts(docs, jobs.default_vocabulary(), jobs.default_pieces()).collect()}
    assert len(found) == len(texts)
    for i in range(len(texts)):
        r = found[i]
        assert r.groups == groups[i] and r.n_groups == (groups[i].count(";") + 1 if groups[i] else 0)
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(links[i]), sum(counts[p] == most[p[0]] for p in links[i]), sum(counts[p] for p in links[i]))
    assert alignment.align_texts(docs.limit(0), jobs.default_vocabulary(), jobs.default_pieces()).count() == 0


def test_long_chains_of_overlapping_tokens_form_one_group():
    # Cuts of one side never meet those of the other before the last.
    ends = np.arange(2, 2002, 2), np.append(np.arange(1, 2001, 2), 2000)
    assert all(set(g.tolist()) == {0} for g in alignment.group_tokens(ends))
    assert len(alignment.link_tokens(ends)[0]) == 2000


@pytest.mark.parametrize("width", [1, 2, 7, 31, 63])
def test_filters_give_back_keys_and_counts(width):
    rng = np.random.default_rng(width)
    keys = np.unique(rng.integers(0, 1 << width, 700, dtype=np.uint64))
    shuffled = collocations.permute(keys, width)
    assert len(np.unique(shuffled)) == len(keys) and int(shuffled.max()) < 1 << width
    assert np.array_equal(collocations.permute(shuffled, width, back=True), keys)
    counts = rng.integers(1, 1000, len(keys))
    found = collocations.unpack_filter(collocations.pack_filter(keys, counts, width), width)
    assert np.array_equal(found[0], keys) and np.array_equal(found[1], counts)


def test_collocations_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 3000)
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    found, total = collections.Counter(), collections.Counter()
    for i, text in enumerate(texts):
        lang = ("und", "en", "fr")[i % 3]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[j : j + n])) for n in range(1, 5) for j in range(len(words) - n + 1))
    frequent = {k: a for k, a in found.items() if a >= 3}
    inner = collections.defaultdict(int)
    for (lang, words), a in frequent.items():
        for n in range(2, len(words)):
            for j in range(len(words) - n + 1):
                inner[lang, words[j : j + n]] = max(inner[lang, words[j : j + n]], a)
    ranked = collections.defaultdict(list)
    for (lang, words), a in frequent.items():
        if len(words) > 1 and 100 * inner[lang, words] < 80 * a:
            score, k = min((2_000_000 * a // (found[lang, words[:k]] + found[lang, words[k:]]), k) for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), found[lang, words[:k]], found[lang, words[k:]]))
    want = {(lang, i + 1, w.decode(), -a, left, right, total[lang], -s)
            for lang, rows in ranked.items() for i, (s, a, w, left, right) in enumerate(sorted(rows)[:40])}
    got = collocations.rank_collocations(collocations.frequent_phrases(docs, min_count=3), top=40).collect()
    assert len(got) == len(want) > 60 and set(map(tuple, got)) == want


def test_a_block_travels_in_few_bytes():
    # Words of a text made up for the test: a few are frequent, most are rare.
    words = np.minimum(np.random.default_rng(5).zipf(1.3, 200_000), 50_000)
    block = pa.table({"block": [1], "line": [packing.pack_numbers(words)]})
    known = pa.table({"at": [list(range(50_000))], "id": [list(range(1, 50_001))]})
    row = collocations.number_words(block, known)
    assert row.nbytes < 5 * len(words)
    assert all(np.array_equal(packing.unpack_numbers(row[c][0].as_py())[: len(words)], words) for c in ("line", "heads"))


def test_no_frequent_word_gives_no_phrase(docs):
    for rows in (docs.limit(0), docs.where("doc_id < 4")):
        assert collocations.rank_collocations(collocations.frequent_phrases(rows, min_count=3)).count() == 0
