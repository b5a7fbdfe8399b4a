"""Align the tokens of two tokenizers over a corpus, to carry token-level knowledge from one to the other.

Both tokenizers cut the same bytes.  Every token points to the token of the other side that covers
its last byte, which is the overlapping one that reaches farthest right; where two tokens end
together, the pointers stop.  Doubling the pointers (each step jumps twice as far) brings all
tokens to the end of their group at once: the smallest stretches that both sides cut the same way.

How often a pair of token ids is linked is counted over the whole corpus.  Texts are worked on in
blocks; a block stores its distinct pairs once, gets their counts back by a join, and adds them up
for each of its texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm import bpe
from loadcast.llm.text import join_tokens, text_slices
from loadcast.session import scratch_dir

BLOCK_BYTES = 4 << 20
# The fast byte-level encoder cannot take longer runs of white space.
LONG_SPACES = re.compile(r"\s{1000}")
NOTHING = np.zeros(0, np.int64)


class TokenPair:
    """Both tokenizers, for use in a task: token ids of a text, and the bytes of every id."""

    def __init__(self, vocabulary: dict, model: bytes):
        import sentencepiece
        import tiktoken

        self.vocabulary, self.slow = vocabulary, None
        ranks = {token: i for i, token in enumerate(vocabulary["tokens"]) if i not in vocabulary["special"].values()}
        self.fast = tiktoken.Encoding("bytes", pat_str=bpe.PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = ((i, self.pieces.id_to_piece(i)) for i in range(self.pieces.get_piece_size()))
        spelt = [bytes([int(name[1:-1], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in names]
        self.bytes = tuple(pa.array(side, pa.large_binary()) for side in (vocabulary["tokens"], spelt))
        self.sizes = tuple(pc.binary_length(side).to_numpy() for side in self.bytes)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text, with a space before it, on both sides; none if a side does not give the same bytes."""
        left = [self.encode_bytes(" " + text) if text else NOTHING for text in texts]
        right = [np.array(self.pieces.encode(text), np.int64) if text else NOTHING for text in texts]
        expected = [(" " + text).encode() if text else b"" for text in texts]
        for ids, side in zip((left, right), self.bytes):
            joined = join_tokens(side, np.concatenate([NOTHING, *ids]), np.cumsum([0, *map(len, ids)]))
            expected = [text if text == own else None for text, own in zip(expected, joined)]
            if None in expected:
                return self.encode([text if known is not None else "" for text, known in zip(texts, expected)])
        return left, right

    def encode_bytes(self, text: str) -> np.ndarray:
        if LONG_SPACES.search(text):
            self.slow = self.slow or bpe.Encoder(self.vocabulary | {"special": {}})
            return self.slow.encode([text])[0].astype(np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


def group_tokens(ends: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group number of every token of both sides, given where tokens end in the bytes they share."""
    left, right = ends
    n = len(left)
    # The token over one's last byte is the farthest-right one that overlaps.  Of two that end together the left one stays.
    over_left, over_right = np.searchsorted(right, left), np.searchsorted(left, right)
    target = np.concatenate([n + over_left, over_right])
    shared = np.flatnonzero(right[over_left] == left) if n else []
    target[shared] = shared
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    number = np.zeros(n + 1, np.int64)
    number[shared] = np.arange(len(shared))
    return number[target[:n]], number[target[n:]]


def link_tokens(ends: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping pairs of a left and a right token."""
    left, right = ends
    first = np.searchsorted(right, np.append(0, left[:-1])[: len(left)], "right")
    count = np.searchsorted(right, left) - first + 1
    start = np.cumsum(count) - count
    return np.repeat(np.arange(len(left)), count), np.arange(count.sum()) - np.repeat(start - first, count)


def write_groups(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray], marks: pa.Array) -> pa.Array:
    """Tokens of both sides in the order of their groups, each with the mark before it.

    ``marks`` holds the texts of all ids after ``;``, ``,`` and ``|`` in turn: a new group, a further token, the right side.
    """
    (a, b), (of_a, of_b), n = ids, groups, len(marks) // 3
    bounds = np.arange((of_a[-1] if len(a) else -1) + 2)
    place_a = np.arange(len(a)) + np.searchsorted(of_b, bounds)[of_a]
    place_b = np.arange(len(b)) + np.searchsorted(of_a, bounds + 1)[of_b]
    out = np.empty(len(a) + len(b), np.int64)
    out[place_a] = a + n * (np.diff(of_a, prepend=-1) == 0)
    out[place_b] = b + n * (2 - (np.diff(of_b, prepend=-1) == 0))
    return marks.take(pa.array(out))


def write_marks(n: int) -> pa.Array:
    """The texts of ``n`` ids after each mark, as :func:`write_groups` takes them."""
    return pa.array([mark + str(i) for mark in ";,|" for i in range(n)], pa.large_string())


ROWS = ("n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
        "links array<int>, times array<int>, pairs array<long>, found array<int>")


def align_block(pair: TokenPair, marks: pa.Array, ids: pa.Array, texts: pa.Array, block: int, digest: bool) -> pa.RecordBatch:
    """Rows of a block: one per text, with places in the block's list of distinct id pairs, and one with that list."""
    encoded = pair.encode(texts.to_pylist())
    starts = [np.cumsum([0, *map(len, side)]) for side in encoded]
    tokens = tuple(np.concatenate([NOTHING, *side]) for side in encoded)
    ends = tuple(np.cumsum(sizes[t]) for sizes, t in zip(pair.sizes, tokens))
    groups = group_tokens(ends)
    strings = write_groups(tokens, groups, marks)
    a, b = link_tokens(ends)
    row = np.searchsorted(starts[0], a, "right") - 1
    pairs, at = np.unique(tokens[0][a] << 32 | tokens[1][b], return_inverse=True)
    keys, times = np.unique(row * max(len(pairs), 1) + at, return_counts=True)
    rows, links = np.divmod(keys, max(len(pairs), 1))
    n = len(texts)
    places = np.frombuffer(strings.buffers()[1], np.int64)[starts[0] + starts[1]].tolist()
    whole = memoryview(strings.buffers()[2] or b"")
    # The first group of a text has a mark before it, too.
    written = [whole[a + 1 : b] for a, b in pairwise(places)]
    written = [hashlib.sha256(text).hexdigest() if digest and text else str(text, "ascii") for text in written]
    last = np.append(-1, groups[0])[starts[0]]
    counts = [np.diff(starts[0]), np.diff(starts[1]), np.diff(last), np.bincount(row, minlength=n)]
    cuts = pa.array(np.append(np.searchsorted(rows, np.arange(n + 1)), len(rows)).astype(np.int32))
    listed = lambda values, kind: pa.array([None] * n + [values], pa.list_(kind))
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([ids, pa.nulls(1, ids.type)]), *(pa.array([*c.tolist(), None], pa.int64()) for c in counts),
        pa.array([*written, None], pa.string()), pa.array(np.full(n + 1, block)),
        *(pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (links, times)),
        listed(pairs, pa.int64()), listed(np.bincount(links, minlength=len(pairs)).astype(np.int32), pa.int32()),
    ], ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "links", "times", "pairs", "found"])


def align_texts(
    docs: DataFrame, vocabulary: str, model: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Align the tokens of every whole text by a byte-level vocabulary (a) and a SentencePiece model (b).

    ``vocabulary`` and ``model`` are their files.  Returns ``id_col``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (overlapping tokens), ``n_best`` (links whose id pair is in as many texts
    as any pair of its a id), ``count_sum`` (texts with each link's pair, summed over the links), and
    ``groups``: the ids of every group, as in ``a1,a2|b1;a3|b2,b3``, or its SHA-256 with ``digest``.
    Null and empty texts, and those that a tokenizer does not give back byte by byte, have no tokens;
    repeated rows are each aligned and counted.
    """
    spark = docs.sparkSession
    with open(model, "rb") as file:
        shared = spark.sparkContext.broadcast({"vocabulary": bpe.read_vocabulary(vocabulary), "model": file.read()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        if "pair" not in known:
            known["pair"] = TokenPair(known["vocabulary"], known["model"])
            known["marks"] = write_marks(max(map(len, known["pair"].bytes)))
        first = TaskContext.get().partitionId() << 32
        for i, part in enumerate(text_slices(batches, "text", BLOCK_BYTES)):
            yield align_block(known["pair"], known["marks"], part.column("id"), part.column("text"), first + i, digest)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_field = T.StructField("id", rows.schema["id"].dataType)
    folder = scratch_dir(spark, "alignment")
    # Stored, as a block's number must stay the same for all that follows.
    rows.mapInArrow(run, T.StructType([id_field, *T._parse_datatype_string(ROWS)])).write.parquet(folder)
    stored = spark.read.parquet(folder)

    listed = stored.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "found")).alias("at", "entry"))
    listed = listed.select("block", "at", F.col("entry.pairs").alias("pair"), F.col("entry.found").alias("found"))
    # An a id has at most as many pairs as the other side has ids.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = listed.groupBy("pair").agg(F.sum("found").alias("n")).select("pair", "n", (F.col("n") == most).alias("best"))
    answers = listed.join(counts, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("known"))
    answers = answers.select(F.col("block").alias("of"), "known.n", "known.best")

    def add_up(texts: pa.Table, answer: pa.Table) -> pa.Table:
        n, best = (answer[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) if len(answer) else np.zeros(0, int) for name in ("n", "best"))
        lists = [texts[name].combine_chunks() for name in ("links", "times")]
        sizes = lists[0].value_lengths().to_numpy()
        links, times = (values.flatten().to_numpy() for values in lists)
        row = np.repeat(np.arange(len(sizes)), sizes)
        total = lambda values: pa.array(sums(values * times, row, len(sizes)))
        return texts.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups"]).append_column("n_best", total(best[links])).append_column("count_sum", total(n[links]))

    schema = T.StructType([id_field, *T._parse_datatype_string("n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long")])
    aligned = stored.where("pairs IS NULL").drop("pairs", "found").groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(add_up, schema)
    return aligned.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def sums(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Exact whole-number sums of the values of each row; ``rows`` ascend."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(total[np.searchsorted(rows, np.arange(n + 1))])
