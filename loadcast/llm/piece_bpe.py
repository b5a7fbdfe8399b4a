"""Exact encoding with SentencePiece BPE models by backtracking, and decoding.

Such a model merges the adjacent pair whose joined piece scores highest, again and again.  A
sequence of pieces is the result of that exactly if every two neighbours, merged anew from their
characters, come out as the same two pieces.  So a text can be read from left to right: take the
longest piece that starts here (found by an Aho-Corasick automaton), check it against the piece
before it, and try shorter ones if they do not fit.  Where none fits, the piece before was wrong:
its end is marked as failed in a bitfield and never tried again, which keeps the search linear.

No piece reaches over the start of a word, so words are encoded on their own and common ones
come from a cache of bounded size.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.text import join_tokens, text_slices

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 500_000
LONGEST_CACHED = 64
CHECKED_PAIRS = 1_000_000
STRETCH = 1 << 20
NEVER = -np.inf


def merge(text: str, scores: dict[str, float]) -> list[tuple[float, str, str]]:
    """Merge a short text by the plain rule: join the best pair, of equal ones the first, until none is left.

    Returns every state on the way: the score of the merge that ends it, its first and its last part.
    The last state has no further merge; a text that becomes one piece is then its first and last part.
    """
    parts, states = list(text), []
    while True:
        found = [scores.get(a + b, NEVER) for a, b in pairwise(parts)]
        best = max(found, default=NEVER)
        states.append((best, parts[0], parts[-1]))
        if best == NEVER:
            return states
        at = found.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def read_model(path: str) -> dict:
    """Scores, ids and bytes of a model file's pieces.

    Only BPE models with byte fallback that take texts as they are, with one space put before,
    are accepted, as the encoder knows no other.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kind, form, rules = proto.ModelProto.SentencePiece, model.trainer_spec, model.normalizer_spec
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
    types = {p.type for p in model.pieces}
    if form.model_type != form.BPE or not form.byte_fallback or form.treat_whitespace_as_suffix or not plain or types & {kind.USER_DEFINED, kind.UNUSED}:
        raise ValueError(f"{path} is not a plain BPE model with byte fallback")
    scores, ids, data, byte_ids = {}, {}, [], [0] * 256
    for i, piece in enumerate(model.pieces):
        if piece.type == kind.NORMAL:
            scores[piece.piece], ids[piece.piece] = piece.score, i
            data.append(piece.piece.replace(SPACE, " ").encode())
        elif piece.type == kind.BYTE:
            byte_ids[int(piece.piece[1:-1], 16)] = i
            data.append(bytes([int(piece.piece[1:-1], 16)]))
        else:
            data.append(form.unk_surface.encode() if piece.type == kind.UNKNOWN else b"")
    # Pieces that their own characters never merge into cannot occur in any text.
    made = {p: states for p in scores if (states := merge(p, scores))[-1][1] == p}
    return {"scores": scores, "ids": ids, "made": made, "bytes": pa.array(data, pa.large_binary()), "byte_ids": byte_ids, "end": form.eos_id}


class PieceEncoder:
    """Encoder of one model.  Build it once per worker; it keeps caches."""

    def __init__(self, model: dict):
        self.scores, self.byte_ids = model["scores"], [struct.pack("=i", i) for i in model["byte_ids"]]
        self.known = {c for piece in self.scores for c in piece}
        self.ids = {c: self.spell(c) for c in self.known} | {p: struct.pack("=i", i) for p, i in model["ids"].items()}
        self.states = {c: [(NEVER, c, c)] for c in self.known} | model["made"]
        starts = self.states
        self.longest = ahocorasick.Automaton()
        for piece in starts:
            self.longest.add_word(piece, piece)
        self.longest.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in starts), None) for p in starts}
        alone = re.escape("".join(c for c in map(chr, range(128)) if c not in self.known and c != " "))
        crossing = any(SPACE in piece.lstrip(SPACE) for piece in self.scores)
        word = f"[^{alone}]+" if crossing else f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+"
        self.words = re.compile(f"{word}|[{alone}]" if alone else word)
        self.word_end = re.compile(f"[{alone}]" if crossing else f"[^{SPACE}](?={SPACE})")
        self.fitting: dict[tuple[str, str | None], str | None] = {}
        self.cache: dict[str, bytes] = {}

    def stays(self, left: str, right: str) -> bool:
        """Whether two pieces come out as they are when their joined text is merged anew.

        The merges within each piece are known, so they are replayed side by side, the better one
        first, until a pair across the border would come before both.
        """
        inner_left, inner_right = self.states[left], self.states[right]
        i = j = 0
        while True:
            (before, _, last), (after, first, _) = inner_left[i], inner_right[j]
            across = self.scores.get(last + first, NEVER)
            if across > before and across >= after:
                return False
            if before >= after:
                if before == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def fit(self, left: str, piece: str | None) -> str | None:
        """The longest start of ``piece`` that can follow the piece before it."""
        while piece and left and not self.stays(left, piece):
            piece = self.shorter[piece]
        return piece

    def search(self, text: str) -> list[str]:
        """Pieces of a text whose characters all occur in pieces."""
        longest, fitting, size = self.longest.iter_long, self.fitting, len(text)
        failed, pieces, last, at = bytearray(size // 8 + 1), [], "", 0
        matches = longest(text)
        piece = match = next(matches)[1]
        while True:
            try:
                fit = fitting[last, piece]
            except KeyError:
                if len(fitting) >= CHECKED_PAIRS:
                    fitting.clear()
                fit = fitting[last, piece] = self.fit(last, piece)
            if fit is None:
                failed[at >> 3] |= 1 << (at & 7)
                at, piece = at - len(last), self.shorter[last]
                pieces.pop()
                last, match = pieces[-1] if pieces else "", None
                continue
            end = at + len(fit)
            if failed[end >> 3] >> (end & 7) & 1:
                piece = self.shorter[fit]
                continue
            pieces.append(fit)
            if end == size:
                return pieces
            if fit is not match:
                matches = longest(text, end)
            at, last = end, fit
            piece = match = next(matches)[1]

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as 32-bit integers.  Characters without a piece become their bytes."""
        if self.known.issuperset(word):
            return b"".join(map(self.ids.__getitem__, self.search(word)))
        runs = groupby(word, self.known.__contains__)
        return b"".join((self.encode_word if known else self.spell)("".join(run)) for known, run in runs)

    def spell(self, text: str) -> bytes:
        """Ids of a text's single bytes."""
        return b"".join(map(self.byte_ids.__getitem__, text.encode()))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers, worked out a stretch of words at a time."""
        if not text:
            return b""
        text, start, found = SPACE + text.replace(" ", SPACE), 0, []
        while start < len(text):
            cut = self.word_end.search(text, start + STRETCH) if len(text) > start + STRETCH else None
            stop = cut.end() if cut else len(text)
            words = self.words.findall(text, start, stop)
            new = {w for w in words if w not in self.cache}
            if len(self.cache) + len(new) > CACHED_WORDS:
                self.cache.clear()
                new = set(words)
            self.cache.update((w, self.encode_word(w)) for w in new)
            found.append(b"".join(map(self.cache.__getitem__, words)))
            for word in new:
                if len(word) > LONGEST_CACHED:
                    del self.cache[word]
            start = stop
        return b"".join(found)


def decode_pieces(model: dict, ids: np.ndarray, starts: np.ndarray) -> list[str]:
    """Text of each run of token ids; run ``i`` goes from ``starts[i]`` to ``starts[i + 1]``.

    The space put before a text goes; every byte that forms no character becomes U+FFFD.
    """
    codecs.register_error("each_byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))
    texts = []
    for joined, start in zip(join_tokens(model["bytes"], ids, starts), starts):
        if joined.startswith(b" "):
            # A space that was spelt as a byte stays.
            first = next(i for i in ids[start:] if model["bytes"][i].as_py())
            joined = joined if first == model["byte_ids"][ord(" ")] else joined[1:]
        texts.append(joined.decode("utf-8", "each_byte"))
    return texts


def share_model(spark: SparkSession, path: str) -> Broadcast:
    """The model of a file for use in tasks.  Its size is that of the file."""
    return spark.sparkContext.broadcast(read_model(path))


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", end: bool = True) -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids``, with the end id last if ``end``.

    ``model`` is a SentencePiece model file.  A null or empty text has no ids but the end;
    repeated rows are each encoded.
    """
    shared = share_model(docs.sparkSession, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps broadcast values between tasks, and with it this encoder and its caches.
        known = shared.value
        if "encoder" not in known:
            known["encoder"] = PieceEncoder(known)
        last = np.array([known["end"]] * end, np.int32).tobytes()
        for part in text_slices(batches, "text", 4 << 20):
            found = [known["encoder"].encode(text.as_py()) + last for text in part.column("text")]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("id"), ids], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of every row of token ids: ``id_col``, the ids and ``text``; null ids give an empty text."""
    shared = share_model(encoded.sparkSession, model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            starts = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
            texts = decode_pieces(shared.value, ids.flatten().to_numpy(), starts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    schema = T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())])
    decoded = rows.mapInArrow(run, schema)
    return decoded.select(F.col("id").alias(id_col), F.col("ids").alias(ids_col), "text")
