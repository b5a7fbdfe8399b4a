"""Near copies by SimHash fingerprints, joined through Golay-code fuzzy hashing.

Fingerprints of 64 bits link when they differ in two bits at most.  Each is cut into three
segments.  Two wrong bits leave at least one segment whole, and among the pairs (first, second),
(second, third), (third, first) there is always one whose first member is whole and whose second
has one wrong bit at most.  The second member is read as a word of the perfect Golay code of 23
bits: words one bit apart always have a codeword in common among those within four bits of each,
and the nearest codeword of either is one of them.  A join on (whole segment, codeword) therefore
meets every link, and the bit distance is then checked.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.components import connected_components
from loadcast.llm.lookup import look_up
from loadcast.llm.text import text_slices
from loadcast.operators.joins import broadcast_if_small
from loadcast.session import ensure_checkpoint_dir

MAX_BITS = 2
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and length
GOLAY_POLYNOMIAL = 0b101011100011
BIT_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in more than half of their hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, itertools.repeat(seed)), np.uint64)
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    set_bits = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BIT_OF_BYTE
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes), bitorder="little").tobytes(), "little")


def golay_syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's polynomial: zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (GOLAY_POLYNOMIAL << bit - 11)
    return words


def golay_errors() -> np.ndarray:
    """For each syndrome the error patterns of up to four bits that cause it, shortest first.

    There are six at most; shorter lists repeat their first pattern.
    """
    patterns = [sum(1 << b for b in bits) for n in range(5) for bits in itertools.combinations(range(23), n)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for pattern, syndrome in zip(patterns, golay_syndrome(np.array(patterns)).tolist()):
        found[syndrome].append(pattern)
    return np.array([(errors + errors[:1] * 6)[:6] for errors in found])


def fuzzy_keys(prints: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Join keys of each fingerprint, shape (fingerprints, 3, 6).  The first of six has its nearest codeword."""
    bits = prints.view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    keys = []
    for i, whole in enumerate(parts):
        word = parts[(i + 1) % 3]
        codewords = word[:, None] ^ errors[golay_syndrome(word)]
        keys.append((i << 22 | whole)[:, None] << 12 | codewords >> 11)
    return np.stack(keys, axis=1)


def _prints(shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = np.array([fingerprint(t, shingle) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return run


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    errors = golay_errors()
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        keys = fuzzy_keys(prints, errors)
        new = np.concatenate([np.ones((*keys.shape[:2], 1), bool), keys[:, :, 1:] != keys[:, :, :1]], axis=2)
        row, _, nth = np.nonzero(new)
        yield pa.RecordBatch.from_arrays([pa.array(prints[row]), pa.array(keys[new]), pa.array(nth == 0)], ["fingerprint", "key", "nearest"])


def link_fingerprints(prints: DataFrame, crowded: int = 4096) -> DataFrame:
    """All links ``(a, b)`` between the distinct fingerprints of ``prints`` (stored), ``a < b``.

    A key shared by more than ``crowded`` fingerprints would pair them all.  Those fingerprints
    meet at their midpoints instead: two that differ in two bits both turn into the same third by
    flipping one bit, and no more than 65 distinct ones can meet there.
    """
    keys = prints.select("fingerprint").mapInArrow(_keys, "fingerprint long, key long, nearest boolean")
    busy = broadcast_if_small(keys.groupBy("key").count().where(F.col("count") > crowded).select("key"))
    calm = keys.join(busy, "key", "left_anti")
    met = calm.where("nearest").select("key", F.col("fingerprint").alias("a")).join(calm.select("key", F.col("fingerprint").alias("b")), "key")

    flips = F.array(F.lit(0).cast("long"), *(F.expr(f"shiftleft(1L, {bit})") for bit in range(64)))
    crowd = keys.join(busy, "key", "left_semi").select("fingerprint").distinct()
    middle = crowd.select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("key"))
    halfway = middle.select("key", F.col("fingerprint").alias("a")).join(middle.select("key", F.col("fingerprint").alias("b")), "key")

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = met.union(halfway).where(F.col("a") != F.col("b")).where(near)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_copies(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document: ``id_col``, ``fingerprint``, ``component_id``.

    A group is what links of at most two differing bits connect, named by its smallest id.
    Letters A to Z are lower-cased and words joined by one space; a shorter text is one shingle,
    and one without words (or null) has fingerprint 0.  Repeated rows fall into one group; a
    group whose rows all lack an id has a null name.  Copies share a fingerprint and are linked
    as one, so a large group costs no more than its distinct fingerprints.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    prints = rows.mapInArrow(_prints(shingle), T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = distinct.join(connected_components(link_fingerprints(distinct)), F.col("fingerprint") == F.col("node"), "left")
    groups = groups.select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")).checkpoint()
    names = groups.groupBy("root").agg(F.min("id").alias("component_id"))
    named = groups.join(names.hint("merge"), "root").select("fingerprint", "component_id").checkpoint()
    return look_up(prints, named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
