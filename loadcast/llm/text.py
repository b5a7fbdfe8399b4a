"""Arrow helpers that the text operators run inside their tasks, and native column helpers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of characters other than the six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column | str) -> Column:
    """Number of words of a text, in Spark's own functions; a null or blank text has none."""
    trimmed = F.btrim(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), F.lit(WHITE_SPACE))
    spaced = F.translate(trimmed, "\t\n\x0b\x0c\r", "     ")
    # A word starts the text or follows a space: count the ends by dropping repeated spaces.
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(spaced, " +"))).cast("long")


def free_name(rows: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``rows`` has that name."""
    taken = {c.lower() for c in rows.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``max_bytes`` at most.

    Null texts become empty.  A single longer text makes a slice of its own.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words start (one more entry than texts)."""
    lists = pc.ascii_split_whitespace(texts)
    words, rows = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(real), rows.filter(real).to_numpy()
    return words, np.searchsorted(rows, np.arange(len(texts) + 1))


def join_tokens(tokens: pa.Array, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """The joined bytes of each run of token ids; run ``i`` goes from ``starts[i]`` to ``starts[i + 1]``."""
    spelt = tokens.take(pa.array(ids))
    whole = spelt.buffers()[2].to_pybytes() if len(ids) else b""
    ends = np.frombuffer(spelt.buffers()[1], np.int64)[starts].tolist() if len(ids) else [0] * len(starts)
    return [whole[a:b] for a, b in zip(ends, ends[1:])]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def hash_words(words: pa.Array, chunk: int = 1 << 18) -> np.ndarray:
    """64-bit hash of every string, without making Python objects.

    A polynomial over the bytes, each replaced by a random number, spread by :func:`mix64`.
    """
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    table, step = mix64(np.arange(1, 257)), np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros(len(words), np.uint64)
    for at in range(0, len(words), chunk):
        starts, sizes = ends[at : at + chunk + 1], np.diff(ends[at : at + chunk + 1])
        power = np.cumprod(np.full(int(sizes.max(initial=0)), step))
        place = np.arange(starts[-1] - starts[0]) - np.repeat(starts[:-1] - starts[0], sizes)
        terms = table[np.frombuffer(words.buffers()[2], np.uint8)[starts[0] : starts[-1]]] * power[place]
        real = np.flatnonzero(sizes)
        if len(real):
            out[at + real] = np.add.reduceat(terms, starts[:-1][real] - starts[0])
    return mix64(out)
