"""Score texts by an n-gram language model run as a weighted automaton with failure arcs.

A run of words met in training is a state; from it an arc leads on each word that followed it
there, and a failure arc drops its first word.  The state before a word is the longest known run
of the words just before it, so a text is scored in one pass from left to right: take the word's
arc if there is one, else fall back at the failure arc's weight and try again, and add up the
log-probabilities.

Training counts are spread over the cluster by hash and never gathered.  Neighbouring texts of a
partition form a block of bounded size, which travels compressed as one row; each block asks for
the counts of its own distinct n-grams, gets them back in the order it asked, and builds the part
of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.packing import distinct_sorted, pack_counts, pack_keys, unpack_counts, unpack_keys
from loadcast.llm.text import hash_words, mix64, split_words, text_slices

BLOCK_BYTES = 4 << 20
# Strength of the fallback for states of one, two and three words: the likeliest for held-out text.
# States of four words make it no likelier.
PRIOR = (10000.0, 300.0, 0.3)
END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text, and before its first word
NONE = np.uint64(0)
STRETCH = 256  # tokens of a text that one lane of the traversal goes through


def find_ngrams(texts: pa.Array, order: int, width: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the runs of 1 to ``order`` tokens that end at each token, shape (order, tokens).

    Also where each text's tokens start.  A text's last token is its end.  Letters A to Z are
    lower-cased.  A run may begin with the start of the text, but not before it: its key is ``NONE``
    then.  Keys are hashes of ``width`` bits, odd for single words and even for longer runs.
    """
    words, starts = split_words(pc.ascii_lower(texts))
    ends = starts[1:] + np.arange(len(texts))
    token = np.full(len(words) + len(texts), END)
    inner = np.ones(len(token), bool)
    inner[ends] = False
    token[inner] = hash_words(words)
    begins = np.append(0, ends + 1)
    short = lambda hashes: hashes >> np.uint64(64 - width)
    runs, run = [short(token) | np.uint64(1)], token
    for size in range(2, order + 1):
        # The run that ended one token earlier, and this token; two tokens may be the start and the first one.
        before = np.append(NONE, run[:-1])
        before[begins[:-1]] = END if size == 2 else NONE
        run = np.where(before == NONE, NONE, mix64(before * np.uint64(3) + token))
        runs.append(np.where(before == NONE, NONE, short(run) & ~np.uint64(1)))
    return np.stack(runs), begins


def ask_counts(block: int, runs: np.ndarray, starts: np.ndarray, training: np.ndarray, buckets: int, width: int) -> pa.RecordBatch:
    """A block's n-grams and their counts in its training texts, cut into the ranges of ``buckets``."""
    keys, _ = distinct_sorted(runs)
    learnt, often = distinct_sorted(runs[:, np.repeat(training, np.diff(starts))])
    own = np.zeros(len(keys), np.int64)
    own[np.searchsorted(keys, learnt)] = often
    # Ranges of keys, so that a block's answers in order of bucket are in order of its keys.
    edges = np.searchsorted(keys >> np.uint64(width - 32), (np.arange(buckets + 1) * (1 << 32) // buckets).astype(np.uint64))
    used = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays([
        pa.array(used), pa.array(np.full(len(used), block)),
        pa.array([pack_keys(keys[edges[b] : edges[b + 1]]) for b in used], pa.binary()),
        pa.array([pack_counts(own[edges[b] : edges[b + 1]]) for b in used], pa.binary()),
    ], ["bucket", "block", "keys", "counts"])


def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with their other columns as compressed blocks of about ``BLOCK_BYTES``, a row each.

    A block's number comes from its content and its place, so that a rerun of the task gives it the same one.
    """
    place = TaskContext.get().partitionId() << 32
    for nth, part in enumerate(text_slices(batches, "text", BLOCK_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
            stream.write_batch(part)
        packed = sink.getvalue().to_pybytes()
        yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh64_intdigest(packed, place + nth) >> 1]), pa.array([packed])], ["block", "rows"])


def unpack_block(block: pa.Table) -> pa.Table:
    """The rows that :func:`pack_blocks` put into a block, in one chunk."""
    return pa.concat_tables([pa.ipc.open_stream(rows).read_all() for rows in block["rows"].to_pylist()]).combine_chunks()


ASKED = "bucket long, block long, keys binary, counts binary"


def _totals(asked: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """For every asking row, which of the bucket's distinct keys it holds; their total counts."""
    keys = [unpack_keys(k) for k in asked["keys"].to_pylist()]
    distinct, _ = distinct_sorted(np.concatenate(keys))
    at, totals = [np.searchsorted(distinct, k) for k in keys], np.zeros(len(distinct), np.int64)
    for places, packed in zip(at, asked["counts"].to_pylist()):
        totals[places] += unpack_counts(packed, len(places))
    return at, totals


def answer_counts(asked: pa.Table) -> pa.Table:
    """Total training counts of a bucket's n-grams, sent back to every block in the order it asked."""
    at, totals = _totals(asked)
    answers = pa.array([pack_counts(totals[places]) for places in at], pa.binary())
    return pa.table({"block": asked["block"], "bucket": asked["bucket"], "size": pa.array(list(map(len, at))), "counts": answers})


def summarise_words(asked: pa.Table) -> pa.Table:
    """Tokens, distinct words and words met once among a bucket's training words."""
    _, totals = _totals(asked)
    return pa.table({"tokens": [int(totals.sum())], "distinct": [int((totals > 0).sum())], "once": [int((totals == 1).sum())]})


@dataclass
class Automaton:
    """States are known runs of words; state 0 is the empty run, which every word can follow.

    ``arcs`` are sorted pairs of a state and a word, packed as ``state << 32 | word``.  An arc leads to
    ``target`` at ``weight``; without one, the failure arc leads to ``fallback`` at ``failure``, where the
    same word is tried again.  Weights are log10 probabilities.
    """

    arcs: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    fallback: np.ndarray
    failure: np.ndarray
    start: int


def build_automaton(runs: np.ndarray, starts: np.ndarray, counts: np.ndarray, tokens: int, once: int, prior: tuple[float, ...]) -> tuple[Automaton, np.ndarray]:
    """The part of the automaton that some texts can reach, and the number of the word at every token.

    ``runs`` and ``starts`` are what :func:`find_ngrams` returns, ``counts`` the training counts of ``runs``.
    From the state of a run h, word w weighs (count of hw + prior * weight of w after falling back) /
    (count of h + prior).  Words never met share the weight of the words met once.
    """
    order, n = runs.shape
    distinct, first, word = np.unique(runs[0], return_index=True, return_inverse=True)
    unknown, met = (once + 1) / (tokens + 1), counts[0][first]
    chance = np.where(met > 0, (1 - unknown) * met / max(tokens, 1), unknown)
    # A text's start is followed by its first word as often as there are texts, and so as there are ends.
    ends = int(counts[0][starts[1] - 1]) if len(starts) > 1 else 0
    state = np.where(counts[0] > 0, word + 1, 0)
    begin = len(distinct) + 1
    arcs, targets, chances = [np.arange(len(distinct))], [np.where(met > 0, np.arange(len(distinct)) + 1, 0)], [chance]
    fallback, times = [np.zeros(begin + 1, np.int64)], [[1], met, [ends]]
    strength = [np.full(begin + 1, prior[0] if prior else 1.0)]
    lower, size = chance[word], begin + 1
    for k in range(1, order):
        # A run's arc leaves the state of its words but the last, which stands one token earlier.
        source = np.append(0, state[:-1])
        source[starts[:-1]] = begin if k == 1 else 0
        held = np.append(0, counts[k - 1][:-1])
        held[starts[:-1]] = ends if k == 1 else 0
        at = np.flatnonzero(counts[k] > 0)
        _, one, which = np.unique(runs[k][at], return_index=True, return_inverse=True)
        chance = (counts[k] + prior[k - 1] * lower) / (held + prior[k - 1])
        pick, new = at[one], np.zeros(n, np.int64)
        arcs.append(source[pick] << 32 | word[pick])
        chances.append(chance[pick])
        if k < order - 1:
            new[at] = size + which
            fallback.append(state[pick])
            times.append(counts[k][pick])
            strength.append(np.full(len(pick), prior[k]))
            targets.append(size + np.arange(len(pick)))
            size += len(pick)
        else:
            targets.append(state[pick])
        lower, state = chance, new
    arcs, targets, chances = map(np.concatenate, (arcs, targets, chances))
    by = np.argsort(arcs)
    strength = np.concatenate(strength)
    failure = np.log10(strength / (np.concatenate(times) + strength))
    return Automaton(arcs[by], targets[by], np.log10(chances[by]), np.concatenate(fallback), failure, begin), word


def traverse(automaton: Automaton, word: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """Log10 probability of every token, going through the texts from left to right with the state carried along.

    Long texts are cut into stretches that move side by side.  A state knows less than ``order``
    words, so a stretch that begins that many words early reaches the same states.
    """
    sizes = np.diff(starts)
    pieces = -(-sizes // STRETCH)
    text = np.repeat(np.arange(len(sizes)), pieces)
    offset = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    from_, stop = starts[text] + offset, starts[text] + np.minimum(offset + STRETCH, sizes[text])
    at = np.maximum(from_ - order, starts[text])
    state = np.where(at == starts[text], automaton.start, 0)
    score, lane = np.zeros(len(word)), np.argsort(at - stop, kind="stable")
    at, from_, stop, state = at[lane], from_[lane], stop[lane], state[lane]
    while len(at):
        total, todo = np.zeros(len(at)), np.arange(len(at))
        while len(todo):
            wanted = state[todo] << 32 | word[at[todo]]
            arc = np.minimum(np.searchsorted(automaton.arcs, wanted), len(automaton.arcs) - 1)
            hit = automaton.arcs[arc] == wanted
            done, missed = todo[hit], todo[~hit]
            total[done] += automaton.weight[arc[hit]]
            total[missed] += automaton.failure[state[missed]]
            state[done], state[missed] = automaton.target[arc[hit]], automaton.fallback[state[missed]]
            todo = missed
        own = at >= from_
        score[at[own]] = total[own]
        at += 1
        # Longest stretches come first, so those that are done are the last.
        left = int(np.searchsorted(at - stop, 0))
        at, from_, stop, state = at[:left], from_[:left], stop[:left], state[:left]
    return score


def score_texts(
    docs: DataFrame, held_out: Column, prior: tuple[float, ...] = PRIOR,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score every whole text by a model learnt from the rows where ``held_out`` is not true.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` and ``score``: log10 probabilities of the text by
    single words with half a count added to each, and by the automaton.  A null or empty text is
    its end alone; repeated rows are each counted and scored.  ``prior[k]`` is the strength of the
    fallback for states of ``k + 1`` words; the longest states have as many words as it has entries.
    """
    order = len(prior) + 1
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    buckets = int(size // BLOCK_BYTES) + 1
    # Wide enough that about one run in ten thousand shares its key with another one of the corpus.
    width = min(64, max(40, (order * int(size)).bit_length() + 11))

    def ask_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", BLOCK_BYTES):
            yield ask_counts(0, *find_ngrams(part.column("text"), 1, width), np.ones(len(part), bool), buckets, width)

    words = rows.where(~F.col("held_out")).select("text").mapInArrow(ask_words, ASKED)
    words = words.groupBy("bucket").applyInArrow(summarise_words, "tokens long, distinct long, once long")
    tokens, distinct, once = (n or 0 for n in words.agg(F.sum("tokens"), F.sum("distinct"), F.sum("once")).first())

    def ask(block: pa.Table) -> pa.Table:
        texts = unpack_block(block)
        runs, starts = find_ngrams(pa.concat_arrays(texts["text"].chunks), order, width)
        return pa.Table.from_batches([ask_counts(block["block"][0].as_py(), runs, starts, ~texts["held_out"].to_numpy(), buckets, width)])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        texts = unpack_block(block)
        runs, starts = find_ngrams(pa.concat_arrays(texts["text"].chunks), order, width)
        answers = answers.sort_by("bucket")
        known = np.concatenate([unpack_counts(c, n) for c, n in zip(answers["counts"].to_pylist(), answers["size"].to_pylist())])
        counts = np.where(runs == NONE, 0, known[np.unique(runs, return_inverse=True)[1].reshape(runs.shape)])
        automaton, word = build_automaton(runs, starts, counts, tokens, once, prior)
        base = np.log10((counts[0] + 0.5) / (tokens + 0.5 * (distinct + 1)))
        columns = ((counts[0] > 0).astype(np.int64), base, traverse(automaton, word, starts, order))
        total = [np.diff(starts), *(np.add.reduceat(c, starts[:-1]) for c in columns)]
        return pa.Table.from_arrays([texts["id"], texts["held_out"], *map(pa.array, total)], ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    dealt = rows.mapInArrow(pack_blocks, "block long, rows binary").groupBy("block")
    answers = dealt.applyInArrow(ask, ASKED).groupBy("bucket").applyInArrow(answer_counts, "block long, bucket long, size long, counts binary")
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string("held_out boolean, n_tokens long, n_known long, base_score double, score double")])
    scored = dealt.cogroup(answers.groupBy("block")).applyInArrow(score, schema)
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
