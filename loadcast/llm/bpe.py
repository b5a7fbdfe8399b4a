"""Byte-pair encoding as a streaming transducer, and its decoder.

A merge list fixes how far to the right of a token boundary the text can still influence it.
That distance, the sufficient lookahead, is computed from the merges alone.  A piece of text is
then encoded window by window: tokens that end at least the lookahead before the window's end
are final and leave; the rest starts the next window.  Memory depends on the merge list and the
window, never on the text.  The decoder turns token bytes into text as they arrive and holds
back at most the three bytes of an unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.text import text_slices

# The split of a text into pieces that the merges never cross, as byte-level vocabularies define it.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_UNITS = 400_000
CACHED_CHARS = 100  # longer units hardly ever repeat, and many of them would fill the memory
NEVER = np.iinfo(np.int32).max


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file, and that byte.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> dict:
    """Token bytes by id, merges as id triples in order, and special tokens of a tokenizer file.

    Only byte-level BPE without normaliser or added prefix is accepted, as the encoder knows no other.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    before = spec["pre_tokenizer"]
    if spec["model"]["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"] or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    to_byte, ids = printable_bytes(), spec["model"]["vocab"]
    tokens = [b""] * (1 + max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]))
    for token, i in ids.items():
        tokens[i] = bytes(to_byte[c] for c in token)
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    for text, i in special.items():
        tokens[i] = text.encode()
    return {"tokens": tokens, "merges": [(ids[a], ids[b], ids[a + b]) for a, b in pairs], "special": special}


def sufficient_lookahead(tokens: list[bytes], merges: list[tuple[int, int, int]]) -> int:
    """Bytes after a token boundary beyond which no text can undo it.

    A merge can only be prevented by an earlier one that takes one of its two parts, and so on
    down the list.  ``reach[t]`` bounds how far right of its own end the forming of token ``t``
    can depend on the text; merges are visited in order, so all that a merge depends on is known.
    """
    reach, taken_right, taken_left = ([0] * len(tokens) for _ in range(3))
    lookahead = 0
    for a, b, joined in merges:
        size = len(tokens[b])
        far = max(reach[b], taken_right[b], reach[a] - size, taken_left[a] - size)
        reach[joined] = max(reach[joined], far)
        taken_right[a] = max(taken_right[a], size + far)
        taken_left[b] = max(taken_left[b], far)
        lookahead = max(lookahead, len(tokens[joined]) - 1 + far)
    return lookahead


class Encoder:
    """Streaming encoder of one vocabulary.  Build it once per worker; it keeps a cache."""

    def __init__(self, vocabulary: dict):
        self.tokens = vocabulary["tokens"]
        merges = np.array(vocabulary["merges"], np.int64).reshape(-1, 3)
        keys = merges[:, 0] << 32 | merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.pairs, self.rank, self.joined = keys[order], order, merges[:, 2]
        self.byte_id = np.zeros(256, np.int64)
        for i, token in enumerate(self.tokens):
            if len(token) == 1:
                self.byte_id[token[0]] = i
        self.lookahead = sufficient_lookahead(self.tokens, vocabulary["merges"])
        self.window = max(4096, 4 * self.lookahead)
        self.special = vocabulary["special"]
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache = {s: np.int32(i).tobytes() for s, i in self.special.items()}

    def ranks(self, ids: np.ndarray, own: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the merge list of the pair that starts at each given position, or ``NEVER``."""
        out = np.full(len(at), NEVER)
        inside = np.flatnonzero(at + 1 < len(ids))
        inside = inside[own[at[inside]] == own[at[inside] + 1]]
        key = ids[at[inside]] << 32 | ids[at[inside] + 1]
        found = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        out[inside] = np.where(self.pairs[found] == key, self.rank[found], NEVER)
        return out

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to many byte strings at once; all their ids, and where each string's ids end.

        Every round joins the earliest-listed pair of each string, at all its places from the left.
        """
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.byte_id[np.frombuffer(b"".join(pieces), np.uint8)]
        own = np.repeat(np.arange(len(pieces)), sizes)
        rank = self.ranks(ids, own, np.arange(len(ids)))
        done_ids, done_own = [], []
        while len(ids):
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            over = best == NEVER
            if over.any():
                done_ids.append(ids[over])
                done_own.append(own[over])
                ids, own, rank, best = ids[~over], own[~over], rank[~over], best[~over]
            hit = np.flatnonzero(rank == best)
            # Of overlapping places (a a a) every second one counts, from the left.
            first = np.append(True, np.diff(hit) > 1)[: len(hit)]
            hit = hit[(hit - hit[np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))]) % 2 == 0]
            ids[hit] = self.joined[rank[hit]]
            left = np.ones(len(ids), bool)
            left[hit + 1] = False
            ids, own, rank = ids[left], own[left], rank[left]
            # Only pairs that hold a joined token are new.
            hit -= np.arange(len(hit))
            new = np.concatenate([hit, hit[hit > 0] - 1])
            rank[new] = self.ranks(ids, own, new)
        ids, own = np.concatenate(done_ids or [ids]), np.concatenate(done_own or [own])
        return ids[np.argsort(own, kind="stable")], np.cumsum(np.bincount(own, minlength=len(pieces)))

    def stream(self, chunks: Iterable[bytes]) -> Iterator[np.ndarray]:
        """Ids of one piece that arrives in chunks, each array as soon as its tokens are final."""
        held = b""
        for chunk in chunks:
            held += chunk
            while len(held) >= self.window:
                ids, _ = self.merge([held[: self.window]])
                ends = np.cumsum([len(self.tokens[i]) for i in ids])
                final = int(np.searchsorted(ends, self.window - self.lookahead, "right"))
                yield ids[:final]
                held = held[ends[final - 1] :]
        yield self.merge([held])[0]

    def units(self, text: str) -> list[str]:
        """The text cut where no piece can cross; units repeat far more often than texts do.

        A single space between two other characters always starts a piece.  Where white space
        comes in runs, the pieces themselves are the units.  Special tokens stand alone.
        """
        if any(s in text for s in self.special):
            parts = self.special_split.split(text)
            return [u for i, part in enumerate(parts) for u in ([part] if i % 2 else PIECES.findall(part))]
        if " ".join(text.split()) != text.replace("\n", " "):
            return PIECES.findall(text)
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text.  Units met before come from a bounded cache."""
        split = [self.units(text) for text in texts]
        new = set().union(*split).difference(self.cache)
        if len(self.cache) + len(new) > CACHED_UNITS:
            self.cache = {s: np.int32(i).tobytes() for s, i in self.special.items()}
            new = set().union(*split).difference(self.cache)
        long = [u for u in new if len(u) * 4 >= self.window]
        short = list(new.difference(long))
        pieces = list(map(PIECES.findall, short))
        ids, ends = self.merge([p.encode() for unit in pieces for p in unit])
        flat, ends = ids.astype(np.int32).tobytes(), np.append(0, 4 * ends)[np.cumsum([0, *map(len, pieces)])].tolist()
        self.cache.update(zip(short, map(flat.__getitem__, map(slice, ends, ends[1:]))))
        for unit in long:
            chunks = ([p[i : i + 4096] for i in range(0, len(p), 4096)] for p in map(str.encode, PIECES.findall(unit)))
            self.cache[unit] = np.concatenate([ids for piece in chunks for ids in self.stream(piece)]).astype(np.int32).tobytes()
        get = self.cache.__getitem__
        found = [np.frombuffer(b"".join(map(get, units)), np.int32) for units in split]
        for unit in new:
            if len(unit) > CACHED_CHARS:
                del self.cache[unit]
        return found


def decode_stream(tokens: list[bytes], ids: np.ndarray, chunk: int = 65_536) -> Iterator[str]:
    """Text of a run of ids, piece by piece.  Bytes that form no character become U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for i in range(0, len(ids), chunk):
        yield decoder.decode(b"".join(map(tokens.__getitem__, ids[i : i + chunk].tolist())))
    yield decoder.decode(b"", final=True)


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary of a tokenizer file for use in tasks.  Its size is that of the file."""
    return spark.sparkContext.broadcast(read_vocabulary(path))


def encode_batches(vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``ids`` to record batches with a ``text`` column; nulls are encoded as empty texts."""
    # A worker keeps broadcast values between tasks, and with it this encoder and its cache.
    shared = vocabulary.value
    if "encoder" not in shared:
        shared["encoder"] = Encoder(shared)
    for part in text_slices(batches, "text", 4 << 20):
        ids = shared["encoder"].encode(part.column("text").to_pylist())
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
        yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "ids"])


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids``.  ``vocabulary`` is a tokenizer file.

    A null or empty text has no ids; repeated rows are each encoded.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    encoded = rows.mapInArrow(lambda batches: (b.select(["id", "ids"]) for b in encode_batches(shared, batches)), schema)
    return encoded.select(F.col("id").alias(id_col), "ids")


def decode_texts(encoded: DataFrame, vocabulary: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Text of every row of token ids: ``id_col`` and ``text``; null ids give an empty text."""
    shared = share_vocabulary(encoded.sparkSession, vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(decode_stream(shared.value["tokens"], np.array(ids or [], int))) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    schema = T.StructType([rows.schema["id"], T.StructField("text", T.StringType())])
    return rows.mapInArrow(run, schema).select(F.col("id").alias(id_col), "text")


def check_round_trip(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids in one pass: token count and SHA-256 of ids and decoded text.

    The digests let a rerun, another engine or the stored texts be compared without storing either.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, numbers = shared.value["tokens"], [str(i) for i in range(len(shared.value["tokens"]))]
        for batch in encode_batches(shared, batches):
            ends, flat = batch.column("ids").offsets.to_numpy(), batch.column("ids").values.to_numpy()
            counts, of_ids, of_text = [], [], []
            for a, b in zip(ends, ends[1:]):
                decoded = hashlib.sha256()
                for text in decode_stream(tokens, flat[a:b]):
                    decoded.update(text.encode())
                counts.append(b - a)
                of_ids.append(hashlib.sha256(",".join(map(numbers.__getitem__, flat[a:b].tolist())).encode()).hexdigest())
                of_text.append(decoded.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_text)],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string("n_tokens long, ids_sha256 string, decoded_sha256 string")])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
