"""Find secrets in texts: known forms, and strings that pass for random data.

A string without a known form is suspicious when it looks like encoded random bytes.  Its
encoding is inferred from its characters, its characters become symbol values, and a battery
of three tests asks whether the values could be uniform and independent: chi-squared over
pooled symbols, runs above and below the middle, and lag-one serial correlation.  Structured
strings (paths, identifiers, joined words) fail.  How strict the tests may be depends on how
many strings of the same encoding and length the corpus holds, so the cut-off is set per such
class by the Benjamini-Hochberg rule: of the strings dismissed as structured, at most the
stated share is expected to be random after all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.llm.text import split_words, text_slices
from loadcast.session import ensure_checkpoint_dir

KINDS = ("assign", "access", "hex", "random")
MIN_RANDOM = 20  # characters below which the tests cannot tell random from structured

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG_RUN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}")
ASSIGN_HINT = r"(?i)password|passwd|secret|token|api_?key"

# Alphabets in order of their symbols' values; the URL-safe form of base64 shares the values.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("hex", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
_FINDING = "array<struct<start:int,kind:int,stop:int,class:int,p:double>>"


def _chi2_tail(x: float, df: int) -> float:
    """Upper tail of the chi-squared distribution by the cube-root normal approximation."""
    z = ((x / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
    return 0.5 * math.erfc(z / math.sqrt(2))


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def infer_encoding(s: str) -> tuple[int, np.ndarray] | None:
    """Index in ``ENCODINGS`` and symbol values of a string, or None if it looks like no encoding.

    An encoding of random bytes mixes digits with letters, and base64 both cases as well;
    a string without that mix is a word or a number.
    """
    s = s.replace("-", "+").replace("_", "/")
    if not any(c.isdigit() for c in s):
        return None
    for i, (name, alphabet) in enumerate(ENCODINGS):
        if set(s) <= set(alphabet):
            letters = [c for c in s if c.isalpha()]
            if letters and (name != "base64" or {c.islower() for c in letters} == {True, False}):
                return i, np.array([alphabet.index(c) for c in s])
    return None


def randomness(values: np.ndarray, symbols: int) -> float:
    """p-value of the battery for 'uniform and independent': thrice the smallest of three p-values."""
    n = len(values)
    cells = 2
    while cells < symbols and n >= 10 * cells:
        cells *= 2
    seen = np.bincount(values * cells // symbols, minlength=cells)
    uniform = _chi2_tail(float(((seen - n / cells) ** 2).sum() * cells / n), cells - 1)
    high = values >= symbols // 2
    a, b = int(high.sum()), int(n - high.sum())
    if a and b and n > 2:
        runs, mean = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-12))
        order = _two_sided((runs - mean) / spread)
    else:
        order = 0.0
    centred = values - values.mean()
    power = float((centred**2).sum())
    serial = _two_sided(float((centred[1:] * centred[:-1]).sum()) / power * math.sqrt(n)) if power else 0.0
    return min(1.0, 3 * min(uniform, order, serial))


def find_secrets(text: str) -> list[tuple[int, int, int, int | None, float | None]]:
    """Findings of one text as (start, kind, stop, class, p), offsets in code points.

    Known forms have no class.  Others carry their test class (encoding and doubling of the
    length) and p-value, still to be judged against the corpus; those that touch a known form
    are left out.
    """
    found = [(m.start(), 0, m.end(), None, None) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), None, None) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), None, None) for m in HEX.finditer(text)]
    known = sorted((a, b) for a, _, b, _, _ in found)
    for m in LONG_RUN.finditer(text):
        if any(a < m.end() and m.start() < b for a, b in known):
            continue
        if encoded := infer_encoding(m[0]):
            which, values = encoded
            p = randomness(values, len(ENCODINGS[which][1]))
            found.append((m.start(), 3, m.end(), 64 * which + len(m[0]).bit_length(), p))
    return sorted(found, key=lambda f: f[:2])


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("class", pa.int32()), ("p", pa.float64())])
    for part in text_slices(batches, "text"):
        texts = part.column("text")
        words, starts = split_words(texts)
        # Every form but an assignment lies inside one long word.
        long_words = np.concatenate(([0], np.cumsum(pc.binary_length(words).to_numpy() >= MIN_RANDOM)))
        worth = (long_words[starts[1:]] > long_words[starts[:-1]]) | pc.match_substring_regex(texts, ASSIGN_HINT).to_numpy(zero_copy_only=False)
        found = [
            [dict(zip(("start", "kind", "stop", "class", "p"), f)) for f in find_secrets(texts[i].as_py())] if look else []
            for i, look in enumerate(worth)
        ]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.list_(item))], ["id", "findings"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_dismissals: float = 0.05) -> DataFrame:
    """Secrets of every text: ``id_col`` and ``findings``, an array of (start, kind, stop) in text order.

    ``kind`` indexes ``KINDS``; offsets count code points, ``stop`` exclusive.  A null or empty
    text has no findings; repeated rows are each reported.  Texts are read once: the scan's
    short results are stored, counted per class of strings to set the cut-offs, and filtered.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("findings", T._parse_datatype_string(_FINDING))])
    scanned = rows.mapInArrow(_scan, schema).checkpoint()

    tested = scanned.select(F.explode(F.filter("findings", lambda f: f.p.isNotNull())).alias("f"))
    # p-values rounded up to sixteenths of a decade: the table has a few hundred rows at most.
    grid = F.greatest(F.floor(-F.log10(F.greatest(F.col("f.p"), F.lit(1e-12))) * 16), F.lit(0))
    upto = Window.partitionBy("class").orderBy(F.desc("step"))
    cuts = (
        tested.groupBy(F.col("f.class").alias("class"), grid.alias("step")).count()
        .withColumn("below", F.sum("count").over(upto))
        .withColumn("all", F.sum("count").over(Window.partitionBy("class")))
        .where(F.pow(F.lit(10.0), -F.col("step") / 16) <= false_dismissals * F.col("below") / F.col("all"))
        .groupBy("class").agg(F.min("step").alias("step"))
    )
    # A p-value at or below its class's cut is dismissed as structured.
    dismissed = {r["class"]: 10.0 ** (-r["step"] / 16) for r in cuts.collect()}
    def keep(f):
        level = F.lit(-1.0)
        for group, p in sorted(dismissed.items()):
            level = F.when(f["class"] == group, p).otherwise(level)
        return f.p.isNull() | (f.p > level)

    return scanned.select(
        F.col("id").alias(id_col),
        F.transform(F.filter("findings", keep), lambda f: F.struct(f.start.alias("start"), f.kind.alias("kind"), f.stop.alias("stop"))).alias("findings"),
    )
