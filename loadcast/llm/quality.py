"""Quality rules for texts: counts of the usual defects, and a line labeller that judges the rest.

A linear-chain conditional random field labels every line content or boilerplate from its look
(length, symbols, capitals, repeated words) and its neighbours' labels.  Viterbi decoding gives
the likeliest labelling of the whole text, and a text stays if enough of its words are content.
The field is trained on documents labelled good or poor, whose lines take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.text import mix64, split_words, text_slices
from loadcast.operators.joins import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class LineModel(NamedTuple):
    """Weights of the field: label scores per feature, shape (features, 2), and of label pairs."""

    weights: np.ndarray
    moves: np.ndarray


class Lines(NamedTuple):
    """Lines of a run of texts.  ``starts`` has where each text's lines start, ``word_starts`` each line's words."""

    lines: pa.Array
    starts: np.ndarray
    word_starts: np.ndarray
    words: pa.Array
    word_ids: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    lists = pc.split_pattern(texts, "\n")
    lines = pa.concat_arrays([lists.flatten()])
    words, word_starts = split_words(lines)
    ids = words.dictionary_encode().indices.to_numpy()
    return Lines(lines, np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy())), word_starts, words, ids)


def _bytes_of(strings: pa.Array, chosen: bytes | range) -> np.ndarray:
    """Number of the chosen bytes in each string."""
    table = np.zeros(256, np.int64)
    table[list(chosen)] = 1
    ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    if ends[-1] == ends[0]:
        return np.zeros(len(strings), np.int64)
    seen = np.append(0, np.cumsum(table[np.frombuffer(strings.buffers()[2], np.uint8)[ends[0] : ends[-1]]]))
    return np.diff(seen[ends - ends[0]])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[starts])


def repeated_words(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, its words that lie in a window of ``WINDOW`` words found twice or more in it."""
    n = len(ids) - WINDOW + 1
    if n <= 0:
        return np.zeros(len(starts) - 1, np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    spread = [mix64(np.arange(ids.max() + 1) + (k << 40)) for k in range(1, WINDOW + 1)]
    key = mix64(text[:n] + 1)
    for k, table in enumerate(spread):
        key += table[ids[k : k + n]]
    inside = text[:n] == text[WINDOW - 1 :]
    found = np.sort(key[inside])
    twice = np.unique(found[1:][found[1:] == found[:-1]])
    covered = np.zeros(len(ids) + 1, np.int64)
    if len(twice):
        again = np.flatnonzero(inside & (twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key))
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    return _sums(np.cumsum(covered[:-1]) > 0, starts)


def count_defects(texts: pa.Array, read: Lines) -> dict[str, np.ndarray]:
    """The columns ``COUNTS`` of each text."""
    text_words = read.word_starts[read.starts]
    real = np.flatnonzero(np.diff(read.word_starts) > 0)
    text = np.repeat(np.arange(len(texts)), np.diff(read.starts))[real]
    which = read.lines.dictionary_encode().indices.to_numpy()[real]
    distinct = np.unique(text * (len(read.lines) + 1) + which) // (len(read.lines) + 1)
    return {
        "n_words": np.diff(text_words),
        "word_chars": _sums(pc.utf8_length(read.words).to_numpy(), text_words),
        "n_symbols": _bytes_of(texts, SYMBOLS),
        "n_dup_lines": np.bincount(text, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts)),
        "n_repeat_words": repeated_words(read.word_ids, text_words),
    }


def line_features(read: Lines) -> np.ndarray:
    """Features of every line, shape (lines, features), all of about unit size."""
    size = np.maximum(pc.binary_length(read.lines).to_numpy(), 1)
    words = np.diff(read.word_starts)
    same = np.append(False, read.word_ids[1:] == read.word_ids[:-1])[: len(read.word_ids)]
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    return np.stack([
        np.ones(len(size)),
        np.log1p(words) / 3,
        size / np.maximum(words, 1) / 10,
        10 * _bytes_of(read.lines, SYMBOLS) / size,
        5 * _bytes_of(read.lines, marks) / size,
        2 * _bytes_of(read.lines, range(65, 91)) / size,
        _sums(same, read.word_starts) / np.maximum(words, 1),
        pc.match_substring_regex(read.lines, r"[.!?]\s*$").to_numpy(zero_copy_only=False),
    ], axis=1).astype(float)


def _by_step(starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For line 0, 1, ... of the texts: the texts that have one, and its index."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    for t, n in enumerate(longer):
        yield order[:n], starts[order[:n]] + t


def viterbi(scores: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Likeliest label (1: content) of every line, for all texts at once."""
    best, came = scores.copy(), np.zeros(scores.shape, int)
    steps = list(_by_step(starts))
    for _, at in steps[1:]:
        ways = best[at - 1][:, :, None] + moves
        came[at] = ways.argmax(axis=1)
        best[at] += ways.max(axis=1)
    labels = best.argmax(axis=1)
    last = np.zeros(len(scores), bool)
    last[starts[1:][np.diff(starts) > 0] - 1] = True
    for _, at in reversed(steps[:-1]):
        follow = at[~last[at]]
        labels[follow] = came[follow + 1, labels[follow + 1]]
    return labels


def train_lines(features: np.ndarray, labels: np.ndarray, starts: np.ndarray, rounds: int = 200, rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent on the mean log-likelihood per line, with weight decay."""
    steps, n = list(_by_step(starts)), len(labels)
    truth = np.eye(2)[labels]
    linked = np.ones(n, bool)
    linked[starts[:-1][np.diff(starts) > 0]] = False
    after = np.flatnonzero(linked)
    seen_moves = truth[after - 1].T @ truth[after]
    params = np.zeros((features.shape[1] + 2, 2))
    mean, power = np.zeros_like(params), np.zeros_like(params)
    for r in range(1, rounds + 1):
        scores, moves = features @ params[:-2], params[-2:]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for _, at in steps[1:]:
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves, axis=1)
        for _, at in reversed(steps[1:]):
            behind[at - 1] = np.logaddexp.reduce(moves + (scores[at] + behind[at])[:, None, :], axis=2)
        share = ahead + behind
        total = np.logaddexp.reduce(share, axis=1, keepdims=True)
        pairs = ahead[after - 1][:, :, None] + moves + (scores[after] + behind[after])[:, None, :] - total[after][:, :, None]
        slope = np.concatenate([features.T @ (truth - np.exp(share - total)), seen_moves - np.exp(pairs).sum(axis=0)]) / n - decay * params
        mean, power = 0.9 * mean + 0.1 * slope, 0.999 * power + 0.001 * slope**2
        params += rate * (mean / (1 - 0.9**r)) / (np.sqrt(power / (1 - 0.999**r)) + 1e-8)
    return LineModel(params[:-2], params[-2:])


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chars: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> LineModel:
    """Train the labeller on at most ``max_documents`` labelled documents of up to ``max_chars`` characters.

    Without labels of both kinds every line counts as content.
    """
    chosen = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("good"))
    chosen = broadcast_if_small(chosen.orderBy(F.xxhash64("id"), "id").limit(max_documents))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.length("text") <= max_chars)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            read = read_lines(part.column("text"))
            features = line_features(read).astype(np.float32)
            flat = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), features.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("good"), pa.ListArray.from_arrays(pa.array(read.starts.astype(np.int32)), flat)], ["id", "good", "lines"])

    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string("good int, lines array<array<float>>")])
    found = rows.join(chosen, "id").mapInArrow(run, schema).toArrow().sort_by("id")
    good = found["good"].to_numpy()
    if len(set(good.tolist())) < 2:
        return LineModel(np.zeros((8, 2)) + [0, 1], np.zeros((2, 2)))
    lists = pa.concat_arrays(found["lines"].chunks) if found["lines"].num_chunks else found["lines"]
    lengths = pc.list_value_length(lists).to_numpy()
    features = lists.flatten().flatten().to_numpy().reshape(-1, 8).astype(float)
    return train_lines(features, np.repeat(good, lengths), np.append(0, np.cumsum(lengths)))


def judge_texts(
    docs: DataFrame, model: LineModel, min_words: int = 10, max_repeated: float = 0.2, min_content: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Judge every whole text: ``id_col``, the counts, ``base_failed``, ``content_share`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or more than ``max_repeated``
    of them in repeated windows; of the others those stay whose share of words in content lines is
    ``min_content`` or more.  A null text counts as empty and fails; repeated rows are each judged.
    """
    weights, moves = model

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = pa.concat_arrays([part.column("text")])
            read = read_lines(texts)
            counts = count_defects(texts, read)
            content = viterbi(line_features(read) @ weights, moves, read.starts)
            share = _sums(np.diff(read.word_starts) * content, read.starts) / np.maximum(counts["n_words"], 1)
            yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS), pa.array(share)], ["id", *COUNTS, "content_share"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string(", ".join(f"{c} long" for c in COUNTS) + ", content_share double")])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words"))
    judged = rows.mapInArrow(run, schema).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= min_content)).withColumnRenamed("id", id_col)
